"""Batch readers for the monitor's tables, always with explicit schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lossguard import schemas


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class MonitorTables:
    """The monitor's inputs, opened lazily from one folder."""

    spark: SparkSession
    base_dir: str

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def messages(self) -> DataFrame:
        """Check messages, dealt by position.

        Removing copies of a position needs this shuffle anyway; placed before
        the decoding, it also spreads the JSON work of a file that is read by one task.
        """
        return self._read("loss_check_messages").repartition("partition", "offset")

    @property
    def ledger(self) -> DataFrame:
        return self._read("game_round_results")

    @property
    def limits(self) -> DataFrame:
        return self._read("individual_limits")

    @property
    def history(self) -> DataFrame:
        return self._read("big_loss_events")

    @property
    def wallet(self) -> DataFrame:
        return self._read("wallet_transactions")

    @property
    def providers(self) -> DataFrame:
        return self._read("provider_thresholds")
