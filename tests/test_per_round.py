"""Per-round trailing checks against the literal per-round loop."""

import datetime as dt

import pytest
import rule_model as rm
from builders import at, ledger, limits
from support import data_dir

from lossguard.operators import trailing
from lossguard.operators.limits import normalized_limits
from lossguard.sources.tables import MonitorTables


@pytest.fixture(scope="module")
def odd(spark):
    t = MonitorTables(spark, data_dir("odd"))
    limits = {r.individual_tax_number: r.asDict() for r in normalized_limits(t.limits).collect()}
    rows = [tuple(r) for r in t.ledger.select("individual_tax_number", "result_date", "amount").collect()]
    return t, limits, rows


def test_first_breach_times(spark, odd):
    t, limits, rows = odd
    expected = [(a, b, c, e, f) for a, b, c, d, e, f in rm.per_round(rows, limits, reset=False)]
    got = [tuple(r) for r in trailing.first_breach_times(t.ledger, t.limits).collect()]
    assert sorted(got) == sorted(expected)


@pytest.mark.parametrize("partitions", [1, 16])
def test_continuous_alerts_survive_any_partitioning(spark, odd, partitions):
    t, limits, rows = odd
    expected = [(a, b, c, d) for a, b, c, d, e, f in rm.per_round(rows, limits, reset=True)]
    got = [tuple(r) for r in trailing.continuous_loss_alerts(t.ledger, t.limits, partitions=partitions).collect()]
    assert sorted(got) == sorted(expected)


def test_continuous_alerts_carry_state_across_arrow_batches(spark, odd):
    t, limits, rows = odd
    expected = [(a, b, c, d) for a, b, c, d, e, f in rm.per_round(rows, limits, reset=True)]
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key)
    spark.conf.set(key, "64")
    try:
        got = [tuple(r) for r in trailing.continuous_loss_alerts(t.ledger, t.limits, partitions=4).collect()]
    finally:
        spark.conf.set(key, previous)
    assert sorted(got) == sorted(expected)


def test_breach_after_the_last_check_is_unchecked_even_if_an_earlier_one_was_checked(spark):
    rounds = ledger(spark, [("1", at("01:00:00"), "-150"), ("1", at("02:00:00"), "200"), ("1", at("09:00:00"), "-170"),
                            ("2", at("01:00:00"), "-150"), ("3", at("01:00:00"), "-150")])
    checks = spark.createDataFrame([("1", at("01:30:00")), ("2", at("01:00:00"))],
                                   "individual_tax_number string, check_date_time timestamp")
    rules = limits(spark, [(person, 100.0, 2) for person in "123"])
    got = trailing.unchecked_breaches(rounds, rules, checks).collect()
    assert sorted((r[0], r.first_breach_at, r.last_check_at) for r in got) == [
        ("1", at("09:00:00"), at("01:30:00")), ("3", at("01:00:00"), None)]


@pytest.mark.parametrize("partitions", [1, 9])
def test_simulated_defaults_match_the_plain_loop_under_each_pair(spark, odd, monkeypatch, partitions):
    t, limits, rows = odd
    got = {(r.default_limit, r.default_window_hours): tuple(r)[2:] for r in trailing.default_limit_simulation(
        t.ledger, t.limits, (500, 2000), (3, 12, 48), partitions=partitions).collect()}
    expected = {}
    for limit in (500.0, 2000.0):
        for hours in (3, 12, 48):
            monkeypatch.setattr(rm, "DEFAULT_LIMIT", limit)
            monkeypatch.setattr(rm, "DEFAULT_HOURS", hours)
            alerts = rm.per_round(rows, limits, reset=True)
            expected[limit, hours] = (len(alerts), len({a[0] for a in alerts}), sum(-a[2] for a in alerts))
    assert got == expected
    assert len(set(expected.values())) > 2


def test_simulation_of_an_empty_ledger_reports_zeros(spark):
    got = trailing.default_limit_simulation(ledger(spark, []), limits(spark, [("1", 10.0, 2)]), (1000,), (6, 12))
    assert sorted(tuple(r) for r in got.collect()) == [(1000.0, 6, 0, 0, 0), (1000.0, 12, 0, 0, 0)]


def test_unchecked_breach_counts_losses_of_earlier_days(spark):
    later = at("01:00:00") + dt.timedelta(days=3)
    rounds = ledger(spark, [("1", at("01:00:00"), "-150"), ("1", later, "-60")])
    checks = spark.createDataFrame([("1", at("02:00:00"))], "individual_tax_number string, check_date_time timestamp")
    got = trailing.unchecked_breaches(rounds, limits(spark, [("1", 200.0, 96)]), checks).collect()
    assert [(r.first_breach_at, float(r.trailing_net)) for r in got] == [(later, -210.0)]
