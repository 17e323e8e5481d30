"""Settling game rounds continuously from the wallet feed.

A streaming aggregation keyed by round (customer and round reference) keeps,
in Spark's state store, the set of the round's transactions. Exact copies of
a transaction are equal and collapse in the set, so a repeated transaction
is counted once however the feed is split into batches, and a restart
resumes from the checkpointed state. In update mode every micro-batch emits
the rounds it touched; their settled values are derived from the set with
built-in array functions, and finished rounds are upserted.

The target table is upserted merge-on-read: every micro-batch writes its
snapshots as its own batch (a retried batch replaces it), and the current
table keeps, per round, the snapshot of the latest batch. Rounds are
small and keyed by customer and round, so no single person's activity lands
in one state partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lossguard.session import use_utc
from lossguard.sources.writers import BatchTable

ROUND_KEY = ["individual_tax_number", "game_round_id"]

SETTLED = T.StructType([
    T.StructField("individual_tax_number", T.StringType()),
    T.StructField("game_round_id", T.StringType()),
    T.StructField("provider_name", T.StringType()),
    T.StructField("result_type", T.StringType()),
    T.StructField("result_date", T.TimestampType()),
    T.StructField("amount", T.DecimalType(24, 6)),
    T.StructField("transaction_count", T.LongType()),
])


def settle_round_sets(rounds: DataFrame) -> DataFrame:
    """Settled values of rounds given as (round key, ``txns`` set); unfinished rounds dropped."""
    txns = F.col("txns")
    amounts = F.filter(F.transform(txns, lambda t: t["amount"]), lambda a: a.isNotNull())
    total = F.when(F.size(amounts) > 0, F.aggregate(
        amounts, F.lit(0).cast("decimal(38,6)"), lambda acc, a: acc + a))
    providers = F.filter(F.transform(txns, lambda t: t["provider_name"]), lambda p: p.isNotNull())
    finished = F.exists(txns, lambda t: F.coalesce(t["is_final"], F.lit(False)))
    return rounds.where(finished).select(
        *ROUND_KEY,
        F.when(F.array_min(providers) == F.array_max(providers), F.array_min(providers)).alias("provider_name"),
        F.when(total > 0, F.lit("win")).otherwise(F.lit("loss")).alias("result_type"),
        F.array_max(F.transform(txns, lambda t: t["transaction_date"])).alias("result_date"),
        total.cast("decimal(24,6)").alias("amount"),
        F.size(F.array_distinct(F.transform(txns, lambda t: t["transaction_id"]))).cast("long")
        .alias("transaction_count"),
    )


@dataclass
class RoundSettlementStream:
    """Upserts settled rounds under ``work_dir`` as wallet transactions stream in."""

    work_dir: str

    @property
    def checkpoint_path(self) -> str:
        return f"{self.work_dir}/checkpoint"

    def _changes(self, spark: SparkSession) -> BatchTable:
        return BatchTable(spark, f"{self.work_dir}/rounds", SETTLED, "batch_id")

    def _write(self, touched: DataFrame, batch_id: int) -> None:
        spark = touched.sparkSession
        use_utc(spark)
        changes = self._changes(spark)
        if not changes.done(batch_id):
            changes.commit(changes.write(settle_round_sets(touched), batch_id), [batch_id])

    def start(self, wallet: DataFrame, **trigger) -> StreamingQuery:
        tx = F.struct("transaction_id", "transaction_date", "is_final", "amount", "provider_name")
        touched = (
            wallet.where(F.col("game_round_reference").isNotNull())
            .groupBy(F.col("customer_id").alias("individual_tax_number"),
                     F.col("game_round_reference").alias("game_round_id"))
            .agg(F.collect_set(tx).alias("txns"))
        )
        writer = touched.writeStream.foreachBatch(self._write).outputMode("update").option(
            "checkpointLocation", self.checkpoint_path)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start()

    def rounds(self, spark: SparkSession) -> DataFrame:
        """The target table now: per round, the snapshot of the latest batch that changed it."""
        changes = self._changes(spark).read()
        latest = changes.groupBy(*ROUND_KEY).agg(
            F.max_by(F.struct(*[c for c in SETTLED.fieldNames() if c not in ROUND_KEY]), F.col("batch_id"))
            .alias("r"))
        return latest.select(*ROUND_KEY, "r.*")
