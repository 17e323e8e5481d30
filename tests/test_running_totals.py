"""Running totals looked up at probe times equal a brute-force scan."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lossguard.operators.running import running_totals_at

BASE = dt.datetime(2024, 1, 1)
fact = st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 400),
                 st.one_of(st.none(), st.integers(-5000, 5000)))
probe = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-10, 410))


def sec(s):
    return BASE + dt.timedelta(seconds=s)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(facts=st.lists(fact, max_size=40), probes=st.lists(probe, min_size=1, max_size=12, unique=True))
def test_running_totals_match_brute_force(spark, facts, probes):
    fdf = spark.createDataFrame(
        [(k, sec(s), Decimal(v) / 100 if v is not None else None) for k, s, v in facts],
        "k string, t timestamp, v decimal(24,6)")
    pdf = spark.createDataFrame([(k, sec(s)) for k, s in probes], "k string, p timestamp")
    got = {(r.k, r.p): r for r in running_totals_at(fdf, pdf, ["k"], ["p"], time_col="t", value_col="v",
                                                     bucket_seconds=7).collect()}
    assert len(got) == len(probes)
    for k, s in probes:
        mine = [(sec(fs), v) for fk, fs, v in facts if fk == k]
        upto = [(w, v) for w, v in mine if w <= sec(s)]
        r = got[(k, sec(s))]
        assert r.p_count == len(upto)
        assert r.p_sum == sum((Decimal(v) / 100 for _, v in upto if v is not None), Decimal(0))
        assert r.p_last == max((w for w, _ in upto), default=None)
        assert r.p_next == min((w for w, _ in mine if w > sec(s)), default=None)
        assert r.key_count == len(mine)
