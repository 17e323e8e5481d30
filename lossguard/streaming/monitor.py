"""The loss monitor as a Structured Streaming query, and its daily backfill.

Every micro-batch of check messages is handled by one ``foreachBatch`` call:

1. invalid messages go to the quarantine (or fail the query in strict mode);
2. valid checks are grouped into arrival intervals of ``batch_seconds`` and the
   latest check per message key is kept within each. An interval waits in a
   table of pending checks until every topic partition has moved past its end,
   so it is decided once, whatever messages a micro-batch happens to hold;
3. the checks of ended intervals are decided against the limits, the ledger and the alert
   history, which is the stored history plus the alerts of all earlier
   batches of this stream (see ``operators.feedback``);
4. the alerts are committed to the stream's alert history, then published
   from there.

Outputs are written per micro-batch as new attempts of batch tables. A batch
that fails before its alerts are committed is decided again; one that fails
while publishing publishes the stored alerts again and decides nothing, so
history and messages always hold the same alerts. A published batch is never
redone. Limits, ledger and history are re-opened for
every batch, so the stream sees the tables as they are when the batch runs.
Several intervals may end with one micro-batch (after a pause or on a restart);
they are decided in order within the one plan.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lossguard.config import BATCH_INTERVAL_SECONDS, LossPolicy
from lossguard.functions.times import utc_day
from lossguard.operators.alerts import HISTORY_COLUMNS, alert_messages, history_rows
from lossguard.operators.checks import (POSITION, InvalidCheckMessages, classify_for_stream, classify_messages,
                                        latest_per_key, with_batch_start)
from lossguard.operators.feedback import BATCH, BATCH_ALERT_COLUMNS, evaluate_batches
from lossguard.schemas import ALERT_MONEY, REJECTED_CHECKS
from lossguard.session import materialize, use_utc
from lossguard.sources.tables import MonitorTables
from lossguard.sources.writers import BatchTable, MessageSink

ALERT_ROWS = T.StructType([
    T.StructField(BATCH, T.TimestampType()),
    T.StructField("message_key", T.StringType()),
    T.StructField("individual_tax_number", T.StringType()),
    T.StructField("check_date_time", T.TimestampType()),
    T.StructField("amount", ALERT_MONEY),
    T.StructField("from_date_time", T.TimestampType()),
    T.StructField("to_date_time", T.TimestampType()),
    T.StructField("event_id", T.StringType()),
])

#: Checks of intervals that haven't ended, and how far each topic partition has been read.
PENDING_ROWS = T.StructType([
    T.StructField(BATCH, T.TimestampType()),
    T.StructField("message_key", T.StringType()),
    T.StructField("individual_tax_number", T.StringType()),
    T.StructField("check_date_time", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("read_until", T.TimestampType()),
])


@dataclass
class LossMonitorStream:
    """The streaming loss monitor writing under ``work_dir``.

    A partition without new messages holds intervals back for ``max_wait_seconds``
    of the other partitions' time at most. What it delivers later is still
    decided, but a key that has an alert in that interval keeps it.
    """

    tables: MonitorTables
    work_dir: str
    sink: MessageSink
    stream_id: str
    policy: LossPolicy = field(default_factory=LossPolicy)
    batch_seconds: int = BATCH_INTERVAL_SECONDS
    strict: bool = False
    max_wait_seconds: int = 60

    @property
    def checkpoint_path(self) -> str:
        return f"{self.work_dir}/checkpoint"

    def _alerts(self, spark: SparkSession) -> BatchTable:
        return BatchTable(spark, f"{self.work_dir}/alerts", ALERT_ROWS, "batch_id")

    def _quarantine(self, spark: SparkSession) -> BatchTable:
        return BatchTable(spark, f"{self.work_dir}/quarantine", REJECTED_CHECKS, "batch_id")

    def _pending(self, spark: SparkSession) -> BatchTable:
        return BatchTable(spark, f"{self.work_dir}/pending", PENDING_ROWS, "batch_id")

    def _published(self, spark: SparkSession) -> BatchTable:
        """Commit log of the micro-batches whose alerts are out; it holds no rows."""
        return BatchTable(spark, f"{self.work_dir}/published", ALERT_ROWS, "batch_id")

    def stored_alerts(self, spark: SparkSession) -> DataFrame:
        """Every alert the stream has stored (committed), with its micro-batch id."""
        return self._alerts(spark).read()

    def quarantined(self, spark: SparkSession) -> DataFrame:
        return self._quarantine(spark).read().drop("batch_id")

    def history(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """The alert history as the stream sees it: stored history plus its own earlier alerts."""
        own = self.stored_alerts(spark)
        if before_batch is not None:
            own = own.where(F.col("batch_id") < before_batch)
        return self.tables.history.select(*HISTORY_COLUMNS).unionByName(history_rows(own))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of decoded messages (``classify_for_stream`` rows)."""
        spark = batch.sparkSession
        use_utc(spark)
        if self._published(spark).done(batch_id):
            return
        if not self._alerts(spark).done(batch_id):
            batch = batch.persist()
            try:
                if batch.isEmpty():
                    self._published(spark).commit(uuid.uuid4().hex, [batch_id])
                    return
                self._quarantine_invalid(batch, batch_id)
                self._decide(self._ended_intervals(batch, batch_id), batch_id)
            finally:
                batch.unpersist()
        self._publish(spark, batch_id)

    def finish(self, spark: SparkSession) -> None:
        """Decide the checks that still wait for their interval to end, for when no messages will follow for now.

        Run it while the query is stopped. Calling it again changes nothing.
        """
        use_utc(spark)
        last = self._last_pending(spark)
        if last is None:
            return
        waiting, pending = self._pending_of(spark, last), self._pending(spark)
        batch_id = -1 - last  # no micro-batch has a negative id
        if not self._published(spark).done(batch_id):
            if not self._alerts(spark).done(batch_id):
                self._decide(waiting.where(F.col(BATCH).isNotNull()), batch_id)
            self._publish(spark, batch_id)
        pending.commit(pending.write(waiting.where(F.col(BATCH).isNull()), last), [last])

    def _last_pending(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The latest micro-batch, before ``before`` if given, that stored pending checks."""
        rows = self._pending(spark).read()
        return rows.where(F.col("batch_id") < before if before is not None else F.lit(True)).agg(F.max("batch_id")).first()[0]

    def _pending_of(self, spark: SparkSession, batch_id: int | None) -> DataFrame:
        rows = self._pending(spark).read().where(F.col("batch_id") == F.lit(batch_id)).drop("batch_id")
        return rows if batch_id is not None else spark.createDataFrame([], PENDING_ROWS)

    def _ended_intervals(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Latest checks per key of the intervals that have ended by now; the others are stored as pending."""
        spark = batch.sparkSession
        carried = self._pending_of(spark, self._last_pending(spark, batch_id))
        incoming = latest_per_key(with_batch_start(batch.where(F.col("valid")), self.batch_seconds), [BATCH, "message_key"])
        checks = latest_per_key(
            carried.where(F.col(BATCH).isNotNull()).select(*incoming.columns).unionByName(incoming)
            .withColumn("topic", F.lit("")), [BATCH, "message_key"])
        progress = materialize(
            carried.where(F.col(BATCH).isNull()).select("topic", "partition", "read_until")
            .unionByName(batch.select("topic", "partition", F.col("message_timestamp").alias("read_until")))
            .groupBy("topic", "partition").agg(F.max("read_until").alias("read_until")))
        slowest, fastest = progress.agg(F.min("read_until"), F.max("read_until")).first()
        reached = max(slowest, fastest - dt.timedelta(seconds=self.max_wait_seconds))
        checks = materialize(checks.withColumn(
            "ended", F.col(BATCH) + F.make_dt_interval(secs=F.lit(self.batch_seconds)) <= F.lit(reached)))
        waiting = checks.where(~F.col("ended")).drop("ended").unionByName(progress, allowMissingColumns=True)
        pending = self._pending(spark)
        pending.commit(pending.write(waiting, batch_id), [batch_id])
        return checks.where("ended").drop("ended")

    def _quarantine_invalid(self, batch: DataFrame, batch_id: int) -> None:
        rejected = batch.where(~F.col("valid")).select(*REJECTED_CHECKS.fieldNames()).dropDuplicates(POSITION)
        first = rejected.first()
        if first is None:  # most batches have nothing to quarantine
            return
        if self.strict:
            raise InvalidCheckMessages(
                f"invalid check message at {first.topic}/{first.partition}/{first.offset}: {first.reason}")
        quarantine = self._quarantine(batch.sparkSession)
        quarantine.commit(quarantine.write(rejected, batch_id), [batch_id])

    def _decide(self, checks: DataFrame, batch_id: int) -> None:
        """Store the alerts of these checks under ``batch_id``."""
        spark, alerts = checks.sparkSession, self._alerts(checks.sparkSession)
        # A batch checks few persons: only their limits and alerts need to be shuffled.
        persons = checks.where(F.col("individual_tax_number").isNotNull()).select("individual_tax_number").distinct()
        limits = self.tables.limits.join(persons, "individual_tax_number", "left_semi")
        history = self.history(spark, batch_id if batch_id >= 0 else None).join(persons, "individual_tax_number", "left_semi")
        decided = evaluate_batches(checks, limits, history, self.tables.ledger, self.stream_id, self.policy)
        earlier = alerts.read().select(F.col(BATCH).alias("interval"), F.col("message_key").alias("alerted_key"))
        decided = decided.join(earlier, (F.col(BATCH) == F.col("interval")) & F.col("message_key").eqNullSafe(F.col("alerted_key")), "left_anti")
        alerts.commit(alerts.write(decided, batch_id), [batch_id])

    def _publish(self, spark: SparkSession, batch_id: int) -> None:
        stored = self._alerts(spark).read().where(F.col("batch_id") == batch_id)
        self.sink.publish(alert_messages(stored), batch_id)
        self._published(spark).commit(uuid.uuid4().hex, [batch_id])

    def start(self, messages: DataFrame, **trigger) -> StreamingQuery:
        """Start the query on a stream of raw check messages (``trigger`` as in ``DataStreamWriter.trigger``).

        The state that removes copies keeps every topic position for good: with
        a time limit, a partition that lags behind the others would lose its
        messages. ``process`` receives decoded batches.
        """
        deduped = classify_for_stream(messages).dropDuplicates(POSITION)
        writer = deduped.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint_path)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.queryName(f"loss_monitor_{self.stream_id}").start()


def run_daily_backfill(tables: MonitorTables, work_dir: str, run_id: str,
                       policy: LossPolicy = LossPolicy()) -> DataFrame:
    """Re-run the monitor over past checks one UTC day at a time, in a single plan.

    Each day's alerts feed later days. The alerts are written to the run's
    alert history partitioned by day, replacing a day that is written again,
    and the stored alerts are returned.
    """
    spark = tables.spark
    use_utc(spark)
    valid = classify_messages(tables.messages).where(F.col("valid"))
    days = valid.withColumn(BATCH, F.to_timestamp(utc_day(F.col("message_timestamp"))))
    checks = latest_per_key(days, [BATCH, "message_key"])
    alerts = evaluate_batches(checks, tables.limits, tables.history, tables.ledger, run_id, policy)
    store = BatchTable(spark, f"{work_dir}/alerts", ALERT_ROWS, "batch_day", T.DateType())
    # Every day with messages is committed, so a rerun replaces days that no longer alert;
    # only the append time is read for this.
    day_list = [r[0] for r in tables.messages.select(utc_day(F.col("timestamp"))).distinct().collect()]
    store.commit(store.write(alerts.withColumn("batch_day", F.to_date(F.col(BATCH)))), day_list)
    return store.read().select(*BATCH_ALERT_COLUMNS)
