"""Streaming sources: the check stream and the wallet feed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lossguard import schemas
from lossguard.config import CHECK_TOPIC


def _single_file_glob(path: str) -> str:
    # A file stream watches a folder or a glob; a one-character class turns a
    # single file into a glob that matches only that file.
    return path[:-1] + f"[{path[-1]}]"


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder, or one file) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = "://" not in path or path.startswith("file:")
    if local and os.path.isfile(path.replace("file:", "")):
        return reader.option("basePath", os.path.dirname(path)).parquet(_single_file_glob(path))
    return reader.parquet(path)


def table_stream(spark: SparkSession, base_dir: str, name: str, **kwargs) -> DataFrame:
    """One of the monitor's tables, replayed as a stream with its declared schema."""
    return file_stream(spark, f"{base_dir.rstrip('/')}/{name}.parquet", schemas.TABLES[name], **kwargs)


def kafka_check_stream(spark: SparkSession, bootstrap_servers: str, topic: str = CHECK_TOPIC,
                       starting_offsets: str = "earliest") -> DataFrame:
    """The check stream from Kafka, in the same columns as ``loss_check_messages``.

    Needs the Spark Kafka connector on the classpath. Offsets are tracked in
    the query's checkpoint, so ``starting_offsets`` only applies to a new
    checkpoint.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
        .select("key", "value", "topic", "partition", "offset", "timestamp")
    )
