"""Reports and quality checks over the game-round ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossguard.functions.times import MICROS_PER_HOUR, utc_day
from lossguard.operators.running import running_sums

LEDGER_COLUMNS = ["individual_tax_number", "game_round_id", "provider_id", "result_type",
                  "result_date", "amount"]
TOTAL = "decimal(38,6)"


def _sum0(c) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)


def daily_person_results(ledger: DataFrame) -> DataFrame:
    """Rounds and net, loss and win sums per person and UTC day."""
    amount = F.col("amount")
    return (
        ledger.where(F.col("result_date").isNotNull())
        .groupBy("individual_tax_number", utc_day(F.col("result_date")).alias("result_day"))
        .agg(
            F.count(F.lit(1)).alias("round_count"),
            _sum0(amount).alias("net_amount"),
            _sum0(F.when(amount < 0, amount)).alias("loss_amount"),
            _sum0(F.when(amount > 0, amount)).alias("win_amount"),
            F.min("result_date").alias("first_at"),
            F.max("result_date").alias("last_at"),
        )
    )


def provider_daily_results(ledger: DataFrame) -> DataFrame:
    """Rounds, distinct players and net result per provider (as stored) and UTC day."""
    return (
        ledger.where(F.col("result_date").isNotNull())
        .groupBy("provider_id", utc_day(F.col("result_date")).alias("result_day"))
        .agg(
            F.count(F.lit(1)).alias("round_count"),
            F.count_distinct("individual_tax_number").alias("player_count"),
            _sum0(F.col("amount")).alias("net_amount"),
        )
    )


def top_net_losers(ledger: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` persons with the largest net loss over the whole ledger.

    The ranking is a top-k: each task keeps its best ``n`` before the merge,
    so only ``n`` rows per task move.
    """
    per_person = ledger.groupBy("individual_tax_number").agg(
        _sum0(F.col("amount")).alias("net_amount"), F.count(F.lit(1)).alias("round_count"))
    top = per_person.orderBy("net_amount", "individual_tax_number").limit(n)
    rank = F.row_number().over(Window.orderBy("net_amount", "individual_tax_number"))
    return top.select(rank.cast("int").alias("loss_rank"), "individual_tax_number", "net_amount",
                      "round_count")


def rolling_net(ledger: DataFrame, hours: int = 12) -> DataFrame:
    """For every round, the person's net and round count over the trailing ``hours``.

    The window is (result_date - hours, result_date], so rounds at the same
    instant and repeated rows all count.
    """
    at = F.unix_micros("result_date")
    dated = ledger.where(F.col("result_date").isNotNull())
    rounds = dated.select("individual_tax_number", "game_round_id", "result_date", "amount", at.alias("at"),
                          F.col("amount").alias("net"), F.lit(1).cast("long").alias("rounds"))
    passed = dated.select("individual_tax_number", (at + F.lit(hours * MICROS_PER_HOUR)).alias("at"),
                          (-F.col("amount")).alias("net"), F.lit(-1).cast("long").alias("rounds"))
    sums = running_sums(rounds.unionByName(passed, allowMissingColumns=True), ["individual_tax_number"], "at",
                        ["net", "rounds"])
    return sums.where(F.col("result_date").isNotNull()).select(
        "individual_tax_number", "game_round_id", "result_date", "amount",
        F.col("net").cast(TOTAL).alias("trailing_net"), F.col("rounds").alias("trailing_count"))


def ledger_duplicates(ledger: DataFrame) -> DataFrame:
    """Rows stored more than once (all six columns equal, NULL equal to NULL)."""
    return ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") > 1)


def reject_reason() -> Column:
    """First reason a ledger row cannot be trusted for loss sums, NULL when it can."""
    return (
        F.when(F.col("result_date").isNull(), F.lit("null_date"))
        .when(F.col("amount").isNull(), F.lit("null_amount"))
        .when(~F.coalesce(F.col("result_type").isin("win", "loss"), F.lit(False)), F.lit("bad_type"))
        .when(((F.col("result_type") == "win") & (F.col("amount") < 0))
              | ((F.col("result_type") == "loss") & (F.col("amount") > 0)), F.lit("sign_mismatch"))
    )


def ledger_rejects(ledger: DataFrame) -> DataFrame:
    """Rows that cannot be trusted for loss sums, with the first reason that applies."""
    return ledger.select(*LEDGER_COLUMNS, reject_reason().alias("reason")) \
        .where(F.col("reason").isNotNull())


def ledger_quality_report(ledger: DataFrame) -> DataFrame:
    """Daily data-quality counts; identical rows are first collapsed with their copy count."""
    grouped = ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    c = F.col("_c")
    amount = F.col("amount")
    sub_cent = amount.isNotNull() & (amount * 100 != F.floor(amount * 100))
    return grouped.groupBy(utc_day(F.col("result_date")).alias("result_day")).agg(
        F.sum(c).alias("rows"),
        F.sum(F.when(amount.isNull(), c).otherwise(0)).alias("null_amount"),
        F.sum(F.when(F.col("provider_id").isNull(), c).otherwise(0)).alias("null_provider"),
        F.sum(F.when(F.col("result_type").isNull(), c).otherwise(0)).alias("null_type"),
        F.sum(F.when(sub_cent, c).otherwise(0)).alias("sub_cent"),
        F.sum(c - 1).alias("extra_copies"),
    )


def with_result_day(ledger: DataFrame) -> DataFrame:
    """The ledger with its UTC result day, the partition column of the day-partitioned copy."""
    return ledger.select(*LEDGER_COLUMNS, utc_day(F.col("result_date")).alias("result_day"))


def latest_round_checks(ledger: DataFrame) -> DataFrame:
    """One check per person, at the time of their latest dated round."""
    return ledger.where(F.col("result_date").isNotNull()).groupBy("individual_tax_number").agg(
        F.max("result_date").alias("check_date_time"))
