"""Alert outputs: history rows and outgoing messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossguard.config import ALERT_TOPIC
from lossguard.functions.messages import alert_json
from lossguard.schemas import ALERT_MONEY

HISTORY_COLUMNS = ["individual_tax_number", "from_date_time", "to_date_time", "event_id", "loss_amount"]


def history_rows(alerts: DataFrame) -> DataFrame:
    """Alert history rows: the loss is stored as a positive amount, times keep their fraction."""
    return alerts.select(
        "individual_tax_number", "from_date_time", "to_date_time", "event_id",
        F.abs(F.col("amount")).cast(ALERT_MONEY).alias("loss_amount"),
    )


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Outgoing messages: key is the tax number, value the alert JSON (negative amount)."""
    return alerts.select(
        "event_id",
        F.col("individual_tax_number").alias("key"),
        alert_json(F.col("event_id"), F.col("individual_tax_number"), F.col("amount"),
                   F.col("from_date_time"), F.col("to_date_time")).alias("value"),
    )


def _header(name: str, value) -> Column:
    return F.struct(F.lit(name).alias("key"), value.cast("binary").alias("value"))


def alert_messages_with_headers(alerts: DataFrame, source: str = "lossguard") -> DataFrame:
    """Alert messages with record headers, in the shape Spark's Kafka sink writes.

    Headers carry the alert id, the message type and the producing job, so
    consumers can route and de-duplicate without parsing the value.
    """
    return alert_messages(alerts).select(
        "event_id",
        F.lit(ALERT_TOPIC).alias("topic"),
        "key", "value",
        F.array(
            _header("eventId", F.col("event_id")),
            _header("type", F.lit("big-loss")),
            _header("source", F.lit(source)),
        ).alias("headers"),
    )
