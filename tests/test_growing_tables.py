"""What the reports store, and what one task holds, stays in proportion to the tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from builders import at, ledger, limits
from lossguard import schemas, session
from lossguard.config import LossPolicy
from lossguard.operators import ledger as ledger_ops
from lossguard.operators import sessions, trailing, wallet
from lossguard.operators.running import running_sums, trailing_sums


def _stored_bytes(spark) -> int:
    return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in
               os.walk(session.shared_dir(spark).removeprefix("file:")) for name in names if not name.startswith("."))


@pytest.fixture(scope="module")
def rounds(spark):
    rows = [(f"p{i % 7}", at("00:00:00") + dt.timedelta(minutes=i), "-900.00") for i in range(2000)]
    return ledger(spark, rows).cache()


def test_running_sums_cross_buckets_and_count_equal_times_together(spark):
    events = spark.createDataFrame([("a", 5, 1), ("a", 5, 2), ("a", 25_000_000, 4), ("a", 61_000_000, None), ("b", 7, 8)],
                                   "k string, t long, v long")
    got = sorted((r.k, r.t, r.v) for r in running_sums(events, ["k"], "t", ["v"], bucket_seconds=10).collect())
    assert got == [("a", 5, 3), ("a", 5, 3), ("a", 25_000_000, 7), ("a", 61_000_000, 7), ("b", 7, 8)]


def test_trailing_sums_count_rounds_across_whole_buckets(spark):
    rounds = [("a", 3, 13, 1), ("a", 10, 20, 2), ("a", 10, 47, 4), ("a", 13, 14, None), ("a", 35, 36, 8), ("a", 47, 99, 16),
              ("b", 36, 40, 32)]
    got = trailing_sums(spark.createDataFrame([(k, t * 1_000_000, e * 1_000_000, v) for k, t, e, v in rounds],
                                              "k string, t long, e long, v long"), ["k"], "t", "e", "v", 3, bucket_seconds=10)
    expected = [(k, t * 1_000_000, sum(w or 0 for j, s, f, w in rounds if j == k and s <= t < f)) for k, t, _, _ in rounds]
    assert sorted((r.k, r.t, r.v) for r in got.collect()) == sorted(expected)


def test_trailing_sums_are_sorted_in_as_many_tasks_as_the_ledger_needs(spark, rounds, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    points = trailing._breaching_points(rounds, limits(spark, [("p1", 500.0, 24)]), LossPolicy())
    assert points.rdd.getNumPartitions() == 20


def test_rounds_that_cannot_matter_are_not_summed(spark, monkeypatch):
    summed, real = [], trailing.trailing_sums
    monkeypatch.setattr(trailing, "trailing_sums", lambda some, *rest: summed.append(some) or real(some, *rest))
    rounds = ledger(spark, [("over", at("01:00:00"), "-900.00"), ("over", at("09:00:00"), "-900.00"),
                            ("within", at("09:00:00"), "-100.00"), ("winner", at("09:00:00"), "900.00")])
    rules = limits(spark, [(person, 500.0, 2) for person in ("over", "within", "winner")])
    checks = spark.createDataFrame([("over", at("05:00:00"))], "individual_tax_number string, check_date_time timestamp")
    got = trailing.unchecked_breaches(rounds, rules, checks).collect()
    assert [(r.individual_tax_number, r.trailing_net) for r in got] == [("over", Decimal("-900.00"))]
    assert summed[0].count() == 1
    assert trailing.first_breach_times(rounds, rules).count() == 1
    assert summed[1].count() == 2


def test_only_persons_over_their_limit_are_scanned_for_alerts(spark, rounds, monkeypatch):
    scanned, real = [], trailing._scan_points
    monkeypatch.setattr(trailing, "_scan_points", lambda some, *rest: scanned.append(some) or real(some, *rest))
    rules = limits(spark, [(f"p{i}", 500.0 if i == 1 else 1e9, 24) for i in range(7)])
    alerts = trailing.continuous_loss_alerts(rounds, rules).collect()
    assert alerts and {r.individual_tax_number for r in alerts} == {"p1"}
    assert {r.individual_tax_number for r in scanned[0].collect()} == {"p1"}


@pytest.mark.parametrize("report", [
    lambda rounds, rules: ledger_ops.rolling_net(rounds),
    trailing.first_breach_times,
    lambda rounds, rules: trailing.unchecked_breaches(rounds, rules, rounds.sparkSession.createDataFrame(
        [("p1", at("01:00:00"))], "individual_tax_number string, check_date_time timestamp")),
])
def test_trailing_sums_store_no_copy_of_the_rounds(spark, rounds, report):
    before = _stored_bytes(spark)
    assert report(rounds, limits(spark, [("p1", 500.0, 24)])).count() > 0
    assert _stored_bytes(spark) == before


@pytest.mark.parametrize(("scan", "most"), [(trailing.continuous_loss_alerts, 600), (trailing.default_limit_simulation, 900)])
def test_scans_store_little_per_round(spark, rounds, scan, most):
    before = _stored_bytes(spark)
    assert scan(rounds, limits(spark, [("p1", 500.0, 24)])).count() > 0
    assert _stored_bytes(spark) - before < most * rounds.count()


def test_tasks_follow_the_number_of_rows(spark, rounds, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    moves = spark.createDataFrame(
        [("p", f"t{i}", at("10:00:00"), "bet", "web", False, f"r{i}", Decimal(-1), "x") for i in range(2000)],
        schemas.WALLET_TRANSACTIONS)
    assert wallet.settled_rounds(moves).rdd.getNumPartitions() == 20
    assert wallet.unfinished_rounds(moves).rdd.getNumPartitions() == 20
    assert sessions.play_sessions(rounds).rdd.getNumPartitions() == 20
