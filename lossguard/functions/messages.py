"""Encoding of outgoing alert messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lossguard.functions.times import format_time
from lossguard.schemas import ALERT_MONEY


def alert_json(event_id: Column, tax_number: Column, amount: Column,
               from_time: Column, to_time: Column) -> Column:
    """JSON body of an alert: eventId, individualTaxNumber, amount, fromDateTime, toDateTime.

    ``amount`` is written as a JSON number with two decimals (e.g. -2100.00);
    times use the wire format in UTC with the fraction dropped.
    """
    return F.to_json(F.struct(
        event_id.alias("eventId"),
        tax_number.alias("individualTaxNumber"),
        amount.cast(ALERT_MONEY).alias("amount"),
        format_time(from_time).alias("fromDateTime"),
        format_time(to_time).alias("toDateTime"),
    ))
