"""Sinks. Every write is idempotent per batch and nothing is ever deleted.

A ``BatchTable`` receives its rows one batch at a time. Each write of a
batch lands in a new attempt folder (``<batch>=<b>/attempt=<id>``) and counts
only once the attempt is committed in the table's small commit log. Readers
see, per batch, the latest committed attempt: rewriting a batch (a retry, a
rerun of a day) replaces it for every reader without removing the earlier
files, and an attempt that failed half-way is never seen.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lossguard.config import ALERT_TOPIC, PUBLISH_RETRIES

ATTEMPT = "attempt"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table written by this module; empty when nothing was written yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except Exception as err:  # the folder does not exist before the first write
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


@dataclass(frozen=True)
class BatchTable:
    """A parquet table written batch by batch, with a commit log of attempts.

    ``schema`` is the row schema without the batch column; ``batch_col`` of
    type ``batch_type`` names the batch (a micro-batch id, a day, a run).
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    batch_col: str
    batch_type: T.DataType = T.LongType()

    @property
    def _commits_path(self) -> str:
        return f"{self.path}/_commits"

    @property
    def _commit_schema(self) -> T.StructType:
        return T.StructType([T.StructField(ATTEMPT, T.StringType()),
                             T.StructField("committed_at", T.TimestampType()),
                             T.StructField(self.batch_col, self.batch_type)])

    def write(self, df: DataFrame, batch=None) -> str:
        """Write ``df`` as a new attempt; ``batch`` fills the batch column unless ``df`` has it."""
        attempt = uuid.uuid4().hex
        rows = df if batch is None else df.withColumn(self.batch_col, F.lit(batch).cast(self.batch_type))
        (rows.withColumn(ATTEMPT, F.lit(attempt)).write.mode("append")
         .partitionBy(self.batch_col, ATTEMPT).parquet(f"{self.path}/data"))
        return attempt

    def commit(self, attempt: str, batches=None) -> None:
        """Make ``attempt`` the current content of ``batches`` (default: every batch it holds)."""
        if batches is None:
            batches = [r[0] for r in self.attempt(attempt).select(self.batch_col).distinct().collect()]
        if not batches:
            return
        values = F.array(*[F.lit(b).cast(self.batch_type) for b in batches])
        self._commit_frame(attempt, self.spark.range(0, len(batches), 1, 1).select(
            F.element_at(values, (F.col("id") + 1).cast("int")).alias(self.batch_col)))

    def _commit_frame(self, attempt: str, batches: DataFrame) -> None:
        rows = batches.select(F.lit(attempt).alias(ATTEMPT), F.current_timestamp().alias("committed_at"),
                              F.col(self.batch_col).cast(self.batch_type).alias(self.batch_col))
        rows.write.mode("append").partitionBy(self.batch_col).parquet(self._commits_path)

    def compact(self, target_path: str) -> "BatchTable":
        """Copy the current content into a fresh table at ``target_path``, one attempt for all batches.

        Readers of the copy list one folder per batch instead of one per
        attempt. The source table is left as it is; nothing is deleted.
        """
        target = BatchTable(self.spark, target_path, self.schema, self.batch_col, self.batch_type)
        committed = read_or_empty(self.spark, self._commits_path, self._commit_schema).select(
            self.batch_col).distinct()
        target._commit_frame(target.write(self.read()), committed)
        return target

    def done(self, batch) -> bool:
        """Whether ``batch`` has a committed attempt (reads only that batch's commit folder)."""
        one = T.StructType(self._commit_schema.fields[:2])
        return read_or_empty(self.spark, f"{self._commits_path}/{self.batch_col}={batch}", one) \
            .limit(1).count() > 0

    def _data(self) -> DataFrame:
        schema = T.StructType(self.schema.fields + [T.StructField(self.batch_col, self.batch_type),
                                                   T.StructField(ATTEMPT, T.StringType())])
        return read_or_empty(self.spark, f"{self.path}/data", schema)

    def attempt(self, attempt: str) -> DataFrame:
        """Rows of one attempt, committed or not, with the batch column."""
        return self._data().where(F.col(ATTEMPT) == attempt).drop(ATTEMPT)

    def read(self) -> DataFrame:
        """Rows of the latest committed attempt of every batch, with the batch column."""
        commits = read_or_empty(self.spark, self._commits_path, self._commit_schema)
        current = commits.groupBy(self.batch_col).agg(
            F.max_by(ATTEMPT, "committed_at").alias("_current"))
        data = self._data()
        keep = (data[self.batch_col].eqNullSafe(current[self.batch_col])) & (data[ATTEMPT] == current["_current"])
        return data.join(current, keep, "left_semi").drop(ATTEMPT)


class MessageSink:
    """Where alert messages are published."""

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        raise NotImplementedError


@dataclass(frozen=True)
class KafkaMessageSink(MessageSink):
    """Publish ``key``/``value`` (and optional ``headers``) to a Kafka topic.

    The producer retries failed sends; a batch that fails is retried by the
    stream, so messages are delivered at least once.
    """

    bootstrap_servers: str
    topic: str = ALERT_TOPIC
    retries: int = PUBLISH_RETRIES

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        cols = ["key", "value"] + (["headers"] if "headers" in messages.columns else [])
        # Spark's Kafka writer sends a "headers" column as record headers when present.
        (messages.select(*cols).write.format("kafka")
         .option("kafka.bootstrap.servers", self.bootstrap_servers)
         .option("topic", self.topic)
         .option("kafka.retries", str(self.retries))
         .save())


@dataclass(frozen=True)
class FileMessageSink(MessageSink):
    """Publish messages as JSON files by batch (for offline runs); delivery is at least once."""

    path: str

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        (messages.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append")
         .partitionBy("batch_id").json(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([T.StructField("event_id", T.StringType()),
                               T.StructField("key", T.StringType()),
                               T.StructField("value", T.StringType()),
                               T.StructField("batch_id", T.LongType())])
        return read_or_empty(spark, self.path, schema, fmt="json")


@dataclass(frozen=True)
class AlertHistory:
    """An alert history: the given base table plus the runs appended to it.

    Each run is a batch of a ``BatchTable``, so appending a run again
    replaces that run instead of adding rows.
    """

    spark: SparkSession
    base: DataFrame
    path: str

    def _runs(self) -> BatchTable:
        return BatchTable(self.spark, self.path, self.base.schema, "run_id", T.StringType())

    def append_run(self, rows: DataFrame, run_id: str) -> DataFrame:
        runs = self._runs()
        runs.commit(runs.write(rows, run_id), [run_id])
        return self.run(run_id)

    def run(self, run_id: str) -> DataFrame:
        return self._runs().read().where(F.col("run_id") == run_id).drop("run_id")

    def table(self) -> DataFrame:
        return self.base.unionByName(self._runs().read().drop("run_id"))


def upsert_by_key(existing: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """One row per key: the update where there is one, else the existing row.

    Rows of ``existing`` sharing a key must be identical copies. Applying the
    same updates again gives the same table.
    """
    kept = existing.dropDuplicates(key).join(updates.select(*key).distinct(), key, "left_anti")
    return kept.select(*existing.columns).unionByName(updates.dropDuplicates(key))


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new table at ``path`` (which must not exist) and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
