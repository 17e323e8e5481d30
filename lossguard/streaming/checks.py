"""Continuous decoding of the check stream into a checks table and a quarantine table.

Exact copies of a topic position are dropped by the stream's de-duplication
state (bounded by a watermark on the append time); each micro-batch then
writes its valid checks and its rejected messages into its own batch,
as new attempts of batch tables committed at the end, so a retried batch
replaces what it wrote and a restart continues from the checkpoint without
loss or duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lossguard.operators.checks import POSITION, classify_for_stream
from lossguard.schemas import CHECKS, REJECTED_CHECKS
from lossguard.session import use_utc
from lossguard.sources.writers import BatchTable

@dataclass
class CheckDecoderStream:
    work_dir: str

    @property
    def checkpoint_path(self) -> str:
        return f"{self.work_dir}/checkpoint"

    def _checks(self, spark: SparkSession) -> BatchTable:
        return BatchTable(spark, f"{self.work_dir}/checks", CHECKS, "batch_id")

    def _quarantine(self, spark: SparkSession) -> BatchTable:
        return BatchTable(spark, f"{self.work_dir}/quarantine", REJECTED_CHECKS, "batch_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        use_utc(spark)
        checks, quarantine = self._checks(spark), self._quarantine(spark)
        if checks.done(batch_id):
            return
        batch = batch.persist()
        try:
            valid = batch.where(F.col("valid")).select(*CHECKS.fieldNames())
            rejected = batch.where(~F.col("valid")).select(*REJECTED_CHECKS.fieldNames())
            quarantine.commit(quarantine.write(rejected, batch_id), [batch_id])
            checks.commit(checks.write(valid, batch_id), [batch_id])
        finally:
            batch.unpersist()

    def start(self, messages: DataFrame, **trigger) -> StreamingQuery:
        deduped = classify_for_stream(messages).dropDuplicates(POSITION)
        writer = deduped.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint_path)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()

    def checks(self, spark: SparkSession) -> DataFrame:
        return self._checks(spark).read().drop("batch_id")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return self._quarantine(spark).read().drop("batch_id")
