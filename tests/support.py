"""Helpers shared by the tests: table folders, DuckDB runs, multiset comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = ["loss_check_messages", "game_round_results", "individual_limits",
               "big_loss_events", "wallet_transactions", "provider_thresholds"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, base_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    out = Counter()
    for r in rows:
        out[tuple(_norm(v) for v in r)] += 1
    return out


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def diff(actual, expected, limit: int = 5) -> str:
    a, e = normalise(actual), normalise(expected)
    missing = list((e - a).items())[:limit]
    extra = list((a - e).items())[:limit]
    return f"missing {sum((e - a).values())}: {missing}\nextra {sum((a - e).values())}: {extra}"


def same_rows(actual, expected) -> bool:
    return normalise(actual) == normalise(expected)
