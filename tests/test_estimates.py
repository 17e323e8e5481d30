"""Sketch-based estimates stay within their stated error bounds."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from support import data_dir

from lossguard.functions.times import utc_day
from lossguard.operators import approx
from lossguard.operators.checks import check_lateness
from lossguard.sources.tables import MonitorTables


@pytest.fixture(scope="module")
def tables(spark):
    return MonitorTables(spark, data_dir("sf0.01"))


def _rank_ok(values, v, q, slack=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_or_below = sum(1 for x in values if x <= v)
    return below <= q * n + slack * n and at_or_below >= q * n - slack * n


def test_frequent_players(tables):
    rows = [r[0] for r in tables.ledger.select("individual_tax_number").collect()]
    n, exact = len(rows), Counter(rows)
    got = {r.individual_tax_number: r.round_estimate for r in approx.frequent_players(tables.ledger).collect()}
    for person, c in exact.items():
        if c >= 0.01 * n:
            assert person in got
        if c < 0.009 * n:
            assert person not in got
    for person, est in got.items():
        assert abs(est - exact[person]) <= 0.001 * n


def test_round_amount_quantiles(tables):
    per = {}
    for p, a in tables.ledger.where(F.col("amount").isNotNull()).select("provider_id", "amount").collect():
        per.setdefault(p, []).append(a)
    for r in approx.round_amount_quantiles(tables.ledger).collect():
        values = per[r.provider_id]
        assert r.n == len(values)
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert v in values and _rank_ok(values, v, q)


def test_check_lag_quantiles(tables):
    per = {}
    for d, lag in check_lateness(tables.messages).select(
            utc_day(F.col("check_date_time")), "lag_seconds").collect():
        per.setdefault(d, []).append(lag)
    for r in approx.check_lag_quantiles(tables.messages).collect():
        values = per[r.check_day]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(values, v, q)


def test_players_by_provider_day(tables):
    exact = {(r[0], r[1]): r[2] for r in tables.ledger.where(F.col("result_date").isNotNull()).groupBy(
        "provider_id", utc_day(F.col("result_date"))).agg(F.count_distinct("individual_tax_number")).collect()}
    got = approx.players_by_provider_day(tables.ledger).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.player_estimate - exact[(r.provider_id, r.result_day)]) <= 0.05 * exact[(r.provider_id, r.result_day)]
