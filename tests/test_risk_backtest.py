"""Risk scores of past days against scores computed day by day, and the pair count against a plain loop."""

import datetime as dt
from collections import defaultdict

import pytest
from builders import at, history, ledger, limits
from pyspark.sql import functions as F
from support import data_dir

from lossguard.operators import backtest, profile
from lossguard.operators.evaluate import check_cutoffs, evaluate_checks
from lossguard.operators.history import last_alert_ends
from lossguard.operators.ledger import latest_round_checks
from lossguard.operators.limits import effective_limits
from lossguard.sources.tables import MonitorTables

TAX = "individual_tax_number"


def _auc(rows):
    good, bad = [r.risk_score for r in rows if r.alerted], [r.risk_score for r in rows if not r.alerted]
    if good and bad:
        return sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_day_sees_only_what_came_before_it(spark, scale):
    t = MonitorTables(spark, data_dir(scale))
    by_day = defaultdict(list)
    for row in backtest.risk_score_backtest(t.ledger, t.limits, t.history).collect():
        by_day[row.score_day].append(row)
    alerts = {(r[TAX], r.to_date_time.date()) for r in t.history.collect()}
    assert set(by_day) <= {day for _, day in alerts}
    for day, rows in by_day.items():
        assert all(r.alerted == ((r[TAX], day) in alerts) for r in rows)
        assert len({r.day_auc for r in rows}) == 1
        assert rows[0].day_auc == (None if _auc(rows) is None else pytest.approx(_auc(rows)))
    for day in sorted(by_day)[:: max(1, len(by_day) // 3)]:
        midnight = dt.datetime.combine(day, dt.time())
        known = t.ledger.where(F.col("result_date") < F.lit(midnight))
        before = t.history.where(F.col("to_date_time") < F.lit(midnight))
        last = {r[TAX]: r.d for r in known.groupBy(TAX).agg(F.max("result_date").alias("d")).collect()}
        assert {r[TAX] for r in by_day[day]} == set(last)
        expected = _scores_at_latest_round(known, t.limits, before)
        assert {r[TAX]: r.risk_score for r in by_day[day]} == pytest.approx(expected)


def _scores_at_latest_round(rounds, rules, alerts):
    checks = latest_round_checks(rounds).withColumn("message_key", F.col(TAX))
    decided = evaluate_checks(check_cutoffs(effective_limits(checks, rules), last_alert_ends(alerts)), rounds)
    return {r[TAX]: r.risk_score for r in profile.loss_risk_scores(decided, alerts).collect()}


def test_days_without_rounds_keep_the_score_and_midnight_belongs_to_the_new_day(spark):
    day = dt.timedelta(days=1)
    rounds = ledger(spark, [("a", at("23:00:00"), "-500"), ("a", at("00:00:00") + day, "-500"), ("b", None, "-9"),
                            ("b", at("10:00:00") + 3 * day, "-1"), ("c", at("09:00:00"), "7")])
    stored = history(spark, [("c", at("12:00:00") + day), ("a", at("12:00:00") + 3 * day)])
    got = backtest.risk_score_backtest(rounds, limits(spark, [("a", 1000.0, None)]), stored).collect()
    first, last = (at("00:00:00") + day).date(), (at("00:00:00") + 3 * day).date()
    assert sorted(tuple(r) for r in got) == [
        (first, "a", 0.5, False, 0.0), (first, "c", 0.0, True, 0.0),
        (last, "a", 1.0, True, 1.0), (last, "c", 0.0, False, 1.0)]


def test_pairs_are_counted_across_buckets_ties_and_infinite_scores(spark):
    rows = [(g, s, (i * 7 + g) % 3 == 0) for g in (1, 2) for i, s in enumerate(
        [0.0, 0.0, 0.0, 0.0001, 0.0002, 0.0002, 0.5, 0.5004, 0.5004, 2.0, 2000.0, 3000.0, float("inf"), float("inf")])]
    scored = spark.createDataFrame(rows + [(3, 1.0, True)], "g int, risk_score double, alerted boolean")
    got = dict(tuple(r) for r in backtest.area_under_curve(scored, "g", "risk_score", "alerted").collect())
    by_group = {g: _auc(scored.where(F.col("g") == g).collect()) for g in (1, 2)}
    assert got == pytest.approx(by_group)


def test_no_alerts_give_no_rows(spark):
    got = backtest.risk_score_backtest(ledger(spark, [("a", at("10:00:00"), "-5")]), limits(spark, []), history(spark, []))
    assert got.count() == 0
