"""Jobs that run as streams or write tables: they write, then return what they wrote.

Unless it is given a target of its own, each call writes under a fresh folder
inside the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lossguard import schemas
from lossguard.config import ALERT_TOPIC
from lossguard.operators import checks as check_ops
from lossguard.operators import ledger as ledger_ops
from lossguard.operators.alerts import HISTORY_COLUMNS, history_rows
from lossguard.operators.feedback import BATCH_ALERT_COLUMNS
from lossguard.plans.monitor import BATCH_RUN_ID, decide_loss_alerts
from lossguard.session import new_work_dir, use_utc
from lossguard.sources.streams import table_stream
from lossguard.sources.tables import MonitorTables
from lossguard.sources.writers import (AlertHistory, BatchTable, FileMessageSink, MessageSink, upsert_by_key,
                                       write_snapshot)
from lossguard.streaming.checks import CheckDecoderStream
from lossguard.streaming.monitor import LossMonitorStream, run_daily_backfill
from lossguard.streaming.schedule import ScheduledMonitor
from lossguard.streaming.settle import RoundSettlementStream

STREAM_ID = "loss_monitor"


def _tables(spark: SparkSession, base_dir: str) -> MonitorTables:
    use_utc(spark)
    return MonitorTables(spark, base_dir)


def loss_monitor_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the streaming monitor over the whole check stream (from the earliest message) and return its alerts."""
    t = _tables(spark, base_dir)
    work = new_work_dir(spark, "loss-monitor-stream")
    job = LossMonitorStream(t, work, FileMessageSink(f"{work}/messages"), STREAM_ID)
    job.start(table_stream(spark, base_dir, "loss_check_messages"), availableNow=True).awaitTermination()
    job.finish(spark)
    return job.stored_alerts(spark).select(*BATCH_ALERT_COLUMNS)


def scheduled_monitor_runs(spark: SparkSession, base_dir: str, target: str | None = None, sink: MessageSink | None = None,
                           strict: bool = False) -> DataFrame:
    """Run the monitor for every day that ``target`` hasn't finished; return its run log.

    ``target`` keeps the alert history, quarantine and log between calls. Alerts
    are published to ``sink``, by default to files in the target.
    """
    t = _tables(spark, base_dir)
    target = target or new_work_dir(spark, "scheduled-monitor")
    return ScheduledMonitor(t, target, sink or FileMessageSink(f"{target}/{ALERT_TOPIC}"), strict=strict).run()


def daily_backfill_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-run the monitor over past checks one UTC day at a time; write and return the alerts."""
    t = _tables(spark, base_dir)
    return run_daily_backfill(t, new_work_dir(spark, "daily-backfill"), "daily_backfill")


def stream_decoded_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode the whole check stream continuously into a checks table; return that table."""
    use_utc(spark)
    job = CheckDecoderStream(new_work_dir(spark, "check-decoder"))
    job.start(table_stream(spark, base_dir, "loss_check_messages"), availableNow=True).awaitTermination()
    return job.checks(spark)


def rejected_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the quarantine of undecodable messages and return it."""
    t = _tables(spark, base_dir)
    return write_snapshot(check_ops.rejected_checks(t.messages), f"{new_work_dir(spark, 'quarantine')}/checks")


def alert_history_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the batch run's alerts to the alert history and return the appended rows."""
    t = _tables(spark, base_dir)
    history = AlertHistory(spark, t.history.select(*HISTORY_COLUMNS), f"{new_work_dir(spark, 'history')}/runs")
    return history.append_run(history_rows(decide_loss_alerts(t)), BATCH_RUN_ID)


def alert_history_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the batch run's alerts into the alert history by event id; return the merged table."""
    t = _tables(spark, base_dir)
    merged = upsert_by_key(t.history.select(*HISTORY_COLUMNS), history_rows(decide_loss_alerts(t)), ["event_id"])
    return write_snapshot(merged, f"{new_work_dir(spark, 'history-merge')}/history")


def ledger_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite the ledger partitioned by UTC result day; return the written table."""
    t = _tables(spark, base_dir)
    table = BatchTable(spark, f"{new_work_dir(spark, 'ledger-by-day')}/game_round_results",
                       schemas.GAME_ROUND_RESULTS, "result_day", T.DateType())
    # Rewriting a day replaces it: each day is a batch of the table.
    table.commit(table.write(ledger_ops.with_result_day(t.ledger).sortWithinPartitions("result_day")))
    return table.read()


def ledger_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write ledger rows unfit for loss sums to a quarantine table and return it."""
    t = _tables(spark, base_dir)
    return write_snapshot(ledger_ops.ledger_rejects(t.ledger), f"{new_work_dir(spark, 'ledger-quarantine')}/rows")


def stream_settled_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settle rounds from the whole wallet feed as a stream; return the upserted round table."""
    use_utc(spark)
    job = RoundSettlementStream(new_work_dir(spark, "round-settlement"))
    job.start(table_stream(spark, base_dir, "wallet_transactions"), availableNow=True).awaitTermination()
    return job.rounds(spark)
