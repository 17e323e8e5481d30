"""Daily runs on lasting tables: one call, several calls, repeated calls and interrupted ones."""

import os

import pytest
from builders import at, history, ledger, limits, message, messages
from support import data_dir

from lossguard.operators.checks import InvalidCheckMessages
from lossguard.plans.streams import daily_backfill_alerts
from lossguard.sources.tables import MonitorTables
from lossguard.sources.writers import FileMessageSink, MessageSink
from lossguard.streaming.schedule import ScheduledMonitor


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _job(tables, folder, **options):
    return ScheduledMonitor(tables, folder, FileMessageSink(f"{folder}/messages"), **options)


def test_separate_calls_end_like_one(spark, scratch_dir):
    t = MonitorTables(spark, data_dir("sf0.001"))
    whole, split = (_job(t, os.path.join(scratch_dir, name)) for name in ("whole", "split"))
    log = _rows(whole.run())
    days = sorted(r[0] for r in log)
    split.run(until=days[len(days) // 3])
    assert len(_rows(split.log())) == len(days) // 3 + 1
    assert _rows(split.run()) == log
    assert _rows(split.alerts()) == _rows(whole.alerts())
    expected = _rows(daily_backfill_alerts(spark, data_dir("sf0.001")).drop("event_id"))
    assert _rows(whole.alerts().drop("event_id", "run_day")) == expected and sum(r[4] for r in log) == len(expected)
    sent = whole.sink.read(spark).count()
    assert _rows(whole.run()) == log and whole.sink.read(spark).count() == sent == len(expected)


class _Tables:
    """Two days of made-up messages, one of them malformed; the person loses on both days."""

    def __init__(self, spark, loss="-150.00"):
        self.spark, self.history = spark, history(spark, [])
        self.limits = limits(spark, [("0000000042", 100.0, 48)])
        self.ledger = ledger(spark, [("0000000042", at("19:00:00"), loss)])
        rows = [message("0000000042", "2024-01-02 20:00:00", offset=1), message("0000000042", "2024-01-02 20:00:00", offset=1),
                message(None, None, key="k", offset=2, raw="{bad"), message(None, "2024-01-03 01:00:00", key=None, offset=3),
                message("0000000042", "2024-01-03 02:00:00", offset=4)]
        self.messages = messages(spark, rows)


class _FailingSink(MessageSink):
    def publish(self, messages, batch_id):
        raise RuntimeError("broker unavailable")


def test_interrupted_run_keeps_its_stored_alerts(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "runs")
    failing = ScheduledMonitor(_Tables(spark), folder, _FailingSink())
    with pytest.raises(RuntimeError):
        failing.run()
    stored = _rows(failing.alerts())
    assert len(stored) == 1 and failing.log().count() == 0
    # A correction of the ledger before the next call doesn't change what is stored.
    resumed = _job(_Tables(spark, loss="-170.00"), folder)
    log = _rows(resumed.run())
    assert [(str(r[0]), *r[1:5], str(r[5])) for r in log] == [("2024-01-02", 2, 1, 1, 1, "150.00"), ("2024-01-03", 2, 0, 2, 0, "0.00")]
    assert _rows(resumed.alerts()) == stored
    assert [r.key for r in resumed.sink.read(spark).collect()] == ["0000000042"]
    assert [r.reason for r in resumed.quarantined().collect()] == ["bad_json"] and resumed.history().count() == 1


def test_strict_run_writes_nothing(spark, scratch_dir):
    job = _job(_Tables(spark), os.path.join(scratch_dir, "strict"), strict=True)
    with pytest.raises(InvalidCheckMessages):
        job.run()
    assert job.log().count() == job.alerts().count() == job.quarantined().count() == 0
