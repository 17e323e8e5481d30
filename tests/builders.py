"""Small hand-made inputs in the monitor's table shapes."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from lossguard import schemas

DAY = dt.datetime(2024, 1, 2)


def at(hhmmss: str) -> dt.datetime:
    """A time on 2024-01-02 (UTC), ``HH:MM:SS`` with an optional fraction."""
    return dt.datetime.fromisoformat(f"2024-01-02T{hhmmss}")


def ledger(spark, rows):
    """rows: (tax, time, amount as str or None)."""
    data = [(tax, f"gr-{i}", "prv-01", "loss", when, Decimal(a) if a is not None else None)
            for i, (tax, when, a) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.GAME_ROUND_RESULTS)


def limits(spark, rows):
    """rows: (tax, losses_limit, losses_time_window)."""
    data = [(tax, None, None, None, None, lim, win) for tax, lim, win in rows]
    return spark.createDataFrame(data, schemas.INDIVIDUAL_LIMITS)


def history(spark, rows):
    """rows: (tax, to_time)."""
    data = [(tax, to - dt.timedelta(hours=1), to, f"seed-{i}", Decimal("100.00"))
            for i, (tax, to) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.BIG_LOSS_EVENTS)


def message(tax, when, key="__same__", partition=0, offset=0, appended=None, raw=None):
    value = raw if raw is not None else json.dumps(
        {"individualTaxNumber": tax, "checkDateTime": when}, separators=(",", ":"))
    key = tax if key == "__same__" else key
    ts = appended or (dt.datetime.fromisoformat(when.replace(" ", "T")) if raw is None else DAY)
    return (key.encode() if key is not None else None,
            value.encode() if value is not None else None,
            "loss-check-events", partition, offset, ts)


def messages(spark, rows):
    return spark.createDataFrame(rows, schemas.LOSS_CHECK_MESSAGES)
