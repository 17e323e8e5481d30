"""The loss monitor as a daily scheduled job on tables that last between runs.

Each UTC day of message arrival is one run. A call handles the days that the
target has not finished, in order: it quarantines invalid messages, stores the
alerts, publishes them from there, and writes the run log last. A day counts as
finished once it is in the log. If a call stops before that, the next one keeps
the alerts that are stored already, with their ids, and publishes them again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lossguard.config import LossPolicy
from lossguard.functions.times import utc_day
from lossguard.operators.alerts import HISTORY_COLUMNS, alert_messages, history_rows
from lossguard.operators.checks import POSITION, InvalidCheckMessages, classify_messages, latest_per_key
from lossguard.operators.feedback import BATCH, evaluate_batches
from lossguard.schemas import REJECTED_CHECKS
from lossguard.session import materialize, use_utc
from lossguard.sources.tables import MonitorTables
from lossguard.sources.writers import BatchTable, MessageSink
from lossguard.streaming.monitor import ALERT_ROWS

RUN_DAY = "run_day"
RUN_LOG = T.StructType([
    T.StructField("message_count", T.LongType()),
    T.StructField("rejected_count", T.LongType()),
    T.StructField("check_count", T.LongType()),
    T.StructField("alert_count", T.LongType()),
    T.StructField("total_loss", T.DecimalType(38, 2)),
])


@dataclass
class ScheduledMonitor:
    """Daily monitor runs that keep their history, quarantine and log under ``target``.

    A new target's history starts as the stored alert history. In strict mode a
    call fails on the first invalid message and writes nothing.
    """

    tables: MonitorTables
    target: str
    sink: MessageSink
    policy: LossPolicy = field(default_factory=LossPolicy)
    strict: bool = False

    def _table(self, name: str, schema: T.StructType) -> BatchTable:
        return BatchTable(self.tables.spark, f"{self.target.rstrip('/')}/{name}", schema, RUN_DAY, T.DateType())

    def log(self) -> DataFrame:
        """One row for each finished day."""
        return self._table("log", RUN_LOG).read().select(RUN_DAY, *RUN_LOG.fieldNames())

    def alerts(self) -> DataFrame:
        return self._table("alerts", ALERT_ROWS).read()

    def quarantined(self) -> DataFrame:
        return self._table("quarantine", REJECTED_CHECKS).read()

    def history(self) -> DataFrame:
        """The alert history with the alerts of all stored runs."""
        return self.tables.history.select(*HISTORY_COLUMNS).unionByName(history_rows(self.alerts()))

    def run(self, until: dt.date | None = None) -> DataFrame:
        """Run every unfinished day, up to ``until`` if given, and return the whole log."""
        use_utc(self.tables.spark)
        finished = {r[0] for r in self.log().select(RUN_DAY).collect()}
        arrived = self.tables.messages.select(utc_day(F.col("timestamp")).alias("day")).distinct().collect()
        days = sorted(r.day for r in arrived if r.day not in finished and (until is None or r.day <= until))
        if days:
            self._run_days(days)
        return self.log()

    def _run_days(self, days: list[dt.date]) -> None:
        # The range is a literal, so files of other days are not read.
        first, after = (F.lit(dt.datetime.combine(d, dt.time(), dt.timezone.utc)) for d in (days[0], days[-1] + dt.timedelta(days=1)))
        messages = self.tables.messages.where((F.col("timestamp") >= first) & (F.col("timestamp") < after)
                                              & utc_day(F.col("timestamp")).isin(days))
        decoded = classify_messages(messages).withColumn(RUN_DAY, utc_day(F.col("message_timestamp")))
        rejected = decoded.where(~F.col("valid")).select(RUN_DAY, *REJECTED_CHECKS.fieldNames()).dropDuplicates(POSITION)
        if self.strict and (bad := rejected.first()) is not None:
            raise InvalidCheckMessages(f"invalid check message at {bad.topic}/{bad.partition}/{bad.offset}: {bad.reason}")
        quarantine = self._table("quarantine", REJECTED_CHECKS)
        quarantine.commit(quarantine.write(rejected), days)

        checks = materialize(latest_per_key(
            decoded.where("valid").withColumn(BATCH, F.to_timestamp(RUN_DAY)), [BATCH, "message_key"]))
        alerts = self._table("alerts", ALERT_ROWS)
        # Days of an interrupted call may have their alerts already.
        undecided = [d for d in days if not alerts.done(d)]
        if undecided:
            decided = evaluate_batches(checks.where(F.to_date(BATCH).isin(undecided)), self.tables.limits, self.history(),
                                       self.tables.ledger, "scheduled", self.policy)
            alerts.commit(alerts.write(decided.withColumn(RUN_DAY, F.to_date(BATCH))), undecided)
        stored = alerts.read().where(F.col(RUN_DAY).isin(days))
        self.sink.publish(alert_messages(stored), days[0].toordinal())
        log = self._table("log", RUN_LOG)
        log.commit(log.write(self._summary(messages, rejected, checks, stored)), days)

    @staticmethod
    def _summary(messages: DataFrame, rejected: DataFrame, checks: DataFrame, alerts: DataFrame) -> DataFrame:
        """The log's rows: counts of each day with messages."""
        day = utc_day(F.col("timestamp")).alias(RUN_DAY)
        counts = [messages.select(day, *POSITION).dropDuplicates(POSITION).groupBy(RUN_DAY).agg(F.count("*").alias("message_count")),
                  rejected.groupBy(RUN_DAY).agg(F.count("*").alias("rejected_count")),
                  checks.groupBy(F.to_date(BATCH).alias(RUN_DAY)).agg(F.count("*").alias("check_count")),
                  alerts.groupBy(RUN_DAY).agg(F.count("*").alias("alert_count"),
                                              F.sum(F.abs("amount")).cast("decimal(38,2)").alias("total_loss"))]
        joined = counts[0]
        for other in counts[1:]:
            joined = joined.join(other, RUN_DAY, "left")
        return joined.fillna(0, RUN_LOG.fieldNames()[:4]).withColumn(
            "total_loss", F.coalesce("total_loss", F.lit(0).cast("decimal(38,2)")))
