"""The loss decision on single checks, one case per branch or boundary of the rule."""

import datetime as dt
from decimal import Decimal

import pytest
from builders import at, history, ledger, limits, messages, message

from lossguard.config import LossPolicy
from lossguard.operators.checks import latest_checks
from lossguard.operators.evaluate import check_cutoffs, evaluate_checks
from lossguard.operators.history import last_alerts
from lossguard.operators.limits import effective_limits

P = "0000000042"  # a made-up tax number

# (limits row or None, prior alert end or None, rounds, expected alert (amount, from, to) or None)
CASES = {
    "defaults": (None, None, [("09:00:00", "-1500"), ("10:00:00", "-600")], ("-2100.00", "09:00:00", "10:00:00")),
    "equal_is_no_breach": (None, None, [("09:00:00", "-2000")], None),
    "one_cent_over": (None, None, [("09:00:00", "-2000.01")], ("-2000.01", "09:00:00", "09:00:00")),
    "wins_offset_losses": (None, None, [("09:00:00", "-2500"), ("10:00:00", "600")], None),
    "net_win": (None, None, [("09:00:00", "5000")], None),
    "cutoff_is_exclusive": (None, None, [("08:00:00", "-5000"), ("09:00:00", "-100")], None),
    "just_after_cutoff": (None, None, [("08:00:00.001", "-5000")], ("-5000.00", "08:00:00.001", "08:00:00.001")),
    "no_upper_bound": (None, None, [("21:00:00", "-2500")], ("-2500.00", "21:00:00", "21:00:00")),
    "no_rounds": (None, None, [], None),
    "personal_limit_and_window": ((500.0, 2), None, [("17:00:00", "-900"), ("19:00:00", "-600")],
                                  ("-600.00", "19:00:00", "19:00:00")),
    "zero_limit_is_unset": ((0.0, 12), None, [("09:00:00", "-1500")], None),
    "zero_window_is_unset": ((500.0, 0), None, [("07:00:00", "-900"), ("09:00:00", "-600")],
                             ("-600.00", "09:00:00", "09:00:00")),
    "independent_fallbacks": ((None, 2), None, [("17:00:00", "-5000"), ("19:00:00", "-1500")], None),
    "prior_alert_resets": ((500.0, 12), "10:00:00", [("09:00:00", "-400"), ("10:00:00", "-600"), ("11:00:00", "-100")],
                           None),
    "no_reset_on_default_window": ((500.0, None), "10:00:00",
                                   [("09:00:00", "-400"), ("10:00:00", "-600"), ("11:00:00", "-100")],
                                   ("-1100.00", "09:00:00", "11:00:00")),
    "last_round_counted_again": ((500.0, 12), "10:00:00.500", [("10:00:00.500", "-600")],
                                 ("-600.00", "10:00:00.500", "10:00:00.500")),
    "old_alert_never_widens": ((500.0, 2), "10:00:00", [("17:00:00", "-900"), ("19:00:00", "-600")],
                               ("-600.00", "19:00:00", "19:00:00")),
    "round_away_then_compare": (None, None, [("09:00:00", "-2000.001")], ("-2000.01", "09:00:00", "09:00:00")),
    "negative_limit_kept": ((-1.0, 12), None, [("09:00:00", "-0.01")], ("-0.01", "09:00:00", "09:00:00")),
    "wins_set_from_and_to": (None, None, [("09:00:00", "100"), ("10:00:00", "-2500"), ("11:00:00", "100")],
                             ("-2300.00", "09:00:00", "11:00:00")),
    "exact_sum": (None, None, [("09:00:00", "-1999.70"), ("10:00:00", "-0.15"), ("11:00:00", "-0.15")], None),
}


def decide(spark, case, policy=LossPolicy()):
    lim, prior, rounds, _ = CASES[case]
    msgs = messages(spark, [message(P, "2024-01-02 20:00:00")])
    lims = limits(spark, [(P, *lim)] if lim else [("0000000001", 1.0, 1)])
    hist = history(spark, [(P, at(prior))] if prior else [("0000000001", at("01:00:00"))])
    led = ledger(spark, [(P, at(t), a) for t, a in rounds] or [("0000000001", at("01:00:00"), "1")])
    cut = check_cutoffs(effective_limits(latest_checks(msgs), lims, policy), last_alerts(hist), policy)
    return evaluate_checks(cut, led, policy).where("breach").collect()


@pytest.mark.parametrize("case", sorted(CASES))
def test_golden_decision(spark, case):
    expected = CASES[case][3]
    got = decide(spark, case)
    if expected is None:
        assert got == []
    else:
        assert len(got) == 1
        row = got[0]
        assert row.net_amount == Decimal(expected[0])
        assert row.from_date_time == at(expected[1])
        assert row.to_date_time == at(expected[2])


def test_corrections_change_the_flagged_cases(spark):
    assert decide(spark, "no_reset_on_default_window", LossPolicy(always_reset=True)) == []
    assert decide(spark, "last_round_counted_again", LossPolicy(exact_cutoff=True)) == []
    assert decide(spark, "no_upper_bound", LossPolicy(bound_at_check=True)) == []
    assert len(decide(spark, "defaults", LossPolicy.corrected())) == 1


def test_raising_a_positive_limit_never_adds_alerts(spark):
    rounds = [(P, at(f"{h:02d}:00:00"), str(-150 * h)) for h in range(9, 20)]
    led = ledger(spark, rounds)
    msgs = messages(spark, [message(P, "2024-01-02 20:00:00")])
    hist = history(spark, [("0000000001", at("01:00:00"))])
    counts = []
    for limit in (100.0, 1000.0, 5000.0, 50000.0):
        cut = check_cutoffs(effective_limits(latest_checks(msgs), limits(spark, [(P, limit, 24)])),
                            last_alerts(hist))
        counts.append(evaluate_checks(cut, led).where("breach").count())
    assert counts == sorted(counts, reverse=True)
    assert counts[0] == 1 and counts[-1] == 0


def test_time_zone_of_session_does_not_matter_for_cutoffs(spark):
    from lossguard.functions.times import trunc_to_second, minus_hours
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 20, 0, 0, 500000), 3)], "t timestamp, h int")
    row = df.select(trunc_to_second(F.col("t")).alias("a"), minus_hours(F.col("t"), F.col("h")).alias("b")).first()
    assert row.a == dt.datetime(2024, 1, 2, 20, 0, 0)
    assert row.b == dt.datetime(2024, 1, 2, 17, 0, 0, 500000)
