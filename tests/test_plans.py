"""The physical plans keep the work in the JVM, avoid pair explosions and prune the ledger scan."""

import contextlib
import io
import datetime as dt

from pyspark.sql import functions as F
from support import data_dir

from lossguard.config import LossPolicy
from lossguard.operators.checks import latest_per_key, valid_checks, with_batch_start
from lossguard.plans import monitor, reports
from lossguard.sources.tables import MonitorTables
from lossguard.operators.feedback import earliest_cutoff, rounds_after
from lossguard.operators.limits import effective_limits

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_loss_decision_stays_in_the_jvm(spark):
    plan = _plan(monitor.loss_alerts(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan
    ledger_scans = [line for line in plan.splitlines()
                    if line.startswith("ReadSchema:") and "result_date" in line]
    assert ledger_scans
    for line in ledger_scans:
        assert line.strip() == "ReadSchema: struct<individual_tax_number:string,result_date:timestamp," \
                               "amount:decimal(24,6)>"


def test_reports_have_no_pair_explosion(spark):
    for query in (reports.rolling_12h_net, reports.first_breach_times, reports.provider_loss_alerts,
                  monitor.history_overlaps):
        plan = _plan(query(spark, data_dir("sf0.001")))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_stream_batches_push_the_earliest_cutoff_into_the_ledger_scan(spark):
    t = MonitorTables(spark, data_dir("sf0.001"))
    checks = latest_per_key(with_batch_start(valid_checks(t.messages)), ["batch_start", "message_key"])
    checks = checks.where(F.col("batch_start") >= F.lit(dt.datetime(2025, 3, 20)))
    effective = effective_limits(checks, t.limits)
    ledger = rounds_after(t.ledger, earliest_cutoff(effective, LossPolicy()))
    assert "GreaterThan(result_date" in _plan(ledger)


def test_latest_check_per_key_is_a_partial_aggregate_not_a_window(spark):
    plan = _plan(monitor.latest_checks(spark, data_dir("sf0.001")))
    assert "Window" not in plan
    assert plan.count("SortAggregate") + plan.count("HashAggregate") >= 2  # partial and final

