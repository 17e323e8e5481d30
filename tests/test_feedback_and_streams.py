"""Batches decided in order with alert feedback: one plan, the stream, restarts and retries."""

import datetime as dt
import os
from collections import defaultdict

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
import rule_model as rm
from pyspark.sql import functions as F
from support import data_dir

from lossguard.functions.times import utc_day
from lossguard.operators.checks import classify_for_stream, latest_per_key, valid_checks, with_batch_start
from lossguard.operators.feedback import evaluate_batches
from lossguard.operators.limits import normalized_limits
from lossguard.sources.streams import file_stream
from lossguard.sources.tables import MonitorTables
from lossguard.sources.writers import FileMessageSink, MessageSink
from lossguard.schemas import LOSS_CHECK_MESSAGES
from lossguard.streaming.monitor import LossMonitorStream


def _model_alerts(spark, tables, tagged, **policy):
    checks = latest_per_key(tagged, ["batch_start", "message_key"]).collect()
    batches = defaultdict(list)
    for r in checks:
        batches[r.batch_start].append(r.asDict())
    limits = {r.individual_tax_number: r.asDict() for r in normalized_limits(tables.limits).collect()}
    hist = {r[0]: r[1] for r in tables.history.groupBy("individual_tax_number").agg(F.max("to_date_time")).collect()}
    ledger = rm.Ledger([tuple(r) for r in tables.ledger.select(
        "individual_tax_number", "result_date", "amount").collect()])
    return rm.run_batches(list(batches.items()), limits, hist, ledger, **policy)


def _key(a):
    return (a["batch_start"], a["message_key"] or "", a["amount"], a["from_date_time"], a["to_date_time"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_daily_batches_in_one_plan_equal_a_day_by_day_loop(spark, scale):
    t = MonitorTables(spark, data_dir(scale))
    tagged = valid_checks(t.messages).withColumn(
        "batch_start", F.to_timestamp(utc_day(F.col("message_timestamp"))))
    expected = _model_alerts(spark, t, tagged)
    got = evaluate_batches(latest_per_key(tagged, ["batch_start", "message_key"]), t.limits, t.history,
                           t.ledger, "test").collect()
    assert sorted(map(_key, (r.asDict() for r in got))) == sorted(map(_key, expected))
    assert len({r.event_id for r in got}) == len(got)


def _split_messages(scale, target, parts):
    table = pq.read_table(os.path.join(data_dir(scale), "loss_check_messages.parquet"))
    ts = table.column("timestamp")
    lo, hi = pc.min(ts).as_py(), pc.max(ts).as_py()
    step = (hi - lo) / parts
    bounds = [lo + step * i for i in range(parts)] + [hi + dt.timedelta(seconds=1)]
    # cut at a message that has another one in its 10-second interval, so that the interval is split
    times = sorted(set(ts.to_pylist()))
    split = [b for a, b in zip(times, times[1:]) if int(a.timestamp()) // 10 == int(b.timestamp()) // 10]
    bounds = [bounds[0], *(next(b for b in split if b >= bound) for bound in bounds[1:-1]), bounds[-1]]
    files = []
    for i in range(parts):
        low = pa.scalar(bounds[i], type=ts.type)
        high = pa.scalar(bounds[i + 1], type=ts.type)
        mask = pc.and_(pc.greater_equal(ts, low), pc.less(ts, high))
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        files.append(path)
    return files


def _stream_alerts(spark, job):
    return [r.asDict() for r in job.stored_alerts(spark).collect()]


def test_stream_with_restart_equals_the_literal_batch_loop(spark, scratch_dir):
    scale = "sf0.001"
    t = MonitorTables(spark, data_dir(scale))
    expected = _model_alerts(spark, t, with_batch_start(valid_checks(t.messages)))
    source = os.path.join(scratch_dir, "incoming")
    os.makedirs(source)
    os.makedirs(os.path.join(scratch_dir, "staged"))
    staged = _split_messages(scale, os.path.join(scratch_dir, "staged"), 3)
    job = LossMonitorStream(t, os.path.join(scratch_dir, "monitor"),
                            FileMessageSink(os.path.join(scratch_dir, "messages")), "test-stream")
    # first run sees one file, then the job stops; the second run resumes from the checkpoint
    os.link(staged[0], os.path.join(source, "a.parquet"))
    job.start(file_stream(spark, source, LOSS_CHECK_MESSAGES, 1), availableNow=True).awaitTermination()
    first = len(_stream_alerts(spark, job))
    for i, path in enumerate(staged[1:]):
        os.link(path, os.path.join(source, f"b{i}.parquet"))
    job.start(file_stream(spark, source, LOSS_CHECK_MESSAGES, 1), availableNow=True).awaitTermination()
    job.finish(spark)
    job.finish(spark)  # changes nothing
    got = _stream_alerts(spark, job)
    assert first <= len(got)
    assert sorted(map(_key, got)) == sorted(map(_key, expected))
    published = FileMessageSink(os.path.join(scratch_dir, "messages")).read(spark)
    assert published.count() == len(got)
    assert {r.event_id for r in published.collect()} == {a["event_id"] for a in got}
    whole = LossMonitorStream(t, os.path.join(scratch_dir, "whole"), FileMessageSink(os.path.join(scratch_dir, "m")), "test-stream")
    whole.start(file_stream(spark, data_dir(scale) + "/loss_check_messages.parquet", LOSS_CHECK_MESSAGES), availableNow=True).awaitTermination()
    whole.finish(spark)
    assert {a["event_id"] for a in _stream_alerts(spark, whole)} == {a["event_id"] for a in got}


def test_a_split_interval_gives_one_alert_for_a_key(spark, scratch_dir):
    from builders import at, history, ledger, limits, message, messages

    class Tables:
        pass

    t = Tables()
    t.limits, t.history = limits(spark, [("0000000042", 100.0, 5)]), history(spark, [])
    t.ledger = ledger(spark, [("0000000042", at("19:00:00"), "-150.00")])
    job = LossMonitorStream(t, os.path.join(scratch_dir, "monitor"), FileMessageSink(os.path.join(scratch_dir, "out")), "split")

    def process(number, *rows):
        job.process(classify_for_stream(messages(spark, rows)), number)
        return sorted((str(r.batch_start), str(r.check_date_time)) for r in job.stored_alerts(spark).collect())

    first, second = (message("0000000042", f"2024-01-02 20:00:0{s}", offset=s) for s in (1, 6))
    alert = ("2024-01-02 20:00:00", "2024-01-02 20:00:06")
    assert process(0, first, message("x", "2024-01-02 20:00:03", partition=1)) == []
    assert process(1, second) == []
    # Partition 1 may still hold messages of the interval; once it has moved on, the latest check counts.
    assert process(2, message("y", "2024-01-02 20:00:11", offset=7)) == []
    assert process(3, message("z", "2024-01-02 20:00:12", partition=1, offset=1)) == [alert]
    # A message that comes after all keeps the interval's alert.
    assert process(4, message("0000000042", "2024-01-02 20:00:09", partition=2), message("q", "2024-01-02 20:05:00", offset=9)) == [alert]


class _FailingSink(MessageSink):
    def publish(self, messages, batch_id):
        raise RuntimeError("broker unavailable")


def test_failed_publish_is_retried_from_the_stored_alerts(spark, scratch_dir):
    from builders import at, history, ledger, limits, message, messages

    class Tables:
        def __init__(self, rounds):
            self.spark, self.ledger = spark, ledger(spark, rounds)
            self.limits, self.history = limits(spark, [("0000000042", 100.0, 5)]), history(spark, [])

    # The second message ends the interval of the first.
    batch = classify_for_stream(messages(spark, [message("0000000042", "2024-01-02 20:00:00"),
                                                 message("0000000007", "2024-01-02 20:01:00", offset=1)]))
    work, lost = os.path.join(scratch_dir, "monitor"), ("0000000042", at("19:00:00"), "-150.00")
    failing = LossMonitorStream(Tables([lost]), work, _FailingSink(), "retry")
    with pytest.raises(RuntimeError):
        failing.process(batch, 0)
    stored = failing.stored_alerts(spark).collect()
    assert [str(r.amount) for r in stored] == ["-150.00"]
    # A win that arrives before the retry must not change what is already in the history.
    out = FileMessageSink(os.path.join(scratch_dir, "out"))
    retry = LossMonitorStream(Tables([lost, ("0000000042", at("19:30:00"), "500.00")]), work, out, "retry")
    retry.process(batch, 0)
    retry.process(batch, 0)  # a published batch is not redone
    assert retry.stored_alerts(spark).collect() == stored
    assert [r.event_id for r in out.read(spark).collect()] == [r.event_id for r in stored]


@pytest.mark.parametrize("policy", [{"always_reset": True}, {"exact_cutoff": True},
                                    {"always_reset": True, "exact_cutoff": True}])
def test_batch_feedback_under_each_policy(spark, policy):
    from lossguard.config import LossPolicy

    t = MonitorTables(spark, data_dir("odd"))
    tagged = valid_checks(t.messages).withColumn(
        "batch_start", F.to_timestamp(utc_day(F.col("message_timestamp"))))
    expected = _model_alerts(spark, t, tagged, **policy)
    got = evaluate_batches(latest_per_key(tagged, ["batch_start", "message_key"]), t.limits, t.history,
                           t.ledger, "test", LossPolicy(**policy)).collect()
    assert sorted(map(_key, (r.asDict() for r in got))) == sorted(map(_key, expected))


def test_batch_feedback_rejects_an_upper_bound(spark):
    from lossguard.config import LossPolicy

    t = MonitorTables(spark, data_dir("sf0.001"))
    with pytest.raises(ValueError):
        evaluate_batches(latest_per_key(with_batch_start(valid_checks(t.messages)), ["batch_start", "message_key"]),
                         t.limits, t.history, t.ledger, "test", LossPolicy(bound_at_check=True))


def test_strict_stream_fails_on_an_invalid_message(spark, scratch_dir):
    from builders import message, messages

    from lossguard.operators.checks import InvalidCheckMessages

    t = MonitorTables(spark, data_dir("sf0.001"))
    # a made-up malformed message next to a valid one
    rows = messages(spark, [message("0000000042", "2024-01-02 20:00:00", offset=1),
                            message(None, None, key="k", offset=2, raw="{bad")])
    strict = LossMonitorStream(t, os.path.join(scratch_dir, "strict"),
                               FileMessageSink(os.path.join(scratch_dir, "out")), "strict", strict=True)
    with pytest.raises(InvalidCheckMessages):
        strict.process(classify_for_stream(rows), 0)
    lenient = LossMonitorStream(t, os.path.join(scratch_dir, "lenient"),
                                FileMessageSink(os.path.join(scratch_dir, "out2")), "lenient")
    lenient.process(classify_for_stream(rows), 0)
    assert [r.reason for r in lenient.quarantined(spark).collect()] == ["bad_json"]
