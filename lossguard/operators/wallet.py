"""Wallet transactions: settling rounds, payment flows and personal bet/deposit limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossguard.functions.times import minus_hours, utc_day
from lossguard.operators.limits import normalized_limits
from lossguard.operators.running import running_totals_at
from lossguard.session import tasks_for

ROUND = ["customer_id", "game_round_reference"]


def _one_per_transaction(wallet: DataFrame, cluster: list[str]) -> DataFrame:
    """Drop exact copies (rows sharing a transaction id are identical).

    The data is hash-partitioned on ``cluster`` once; grouping on
    ``cluster + transaction_id`` and the later grouping on ``cluster`` both
    reuse that partitioning, so de-duplication costs no extra shuffle. Use it
    only for fine keys such as a round, which no single person can skew.
    """
    cols = [c for c in wallet.columns if c not in (*cluster, "transaction_id")]
    return (
        wallet.repartition(tasks_for(wallet), *cluster)
        .groupBy(*cluster, "transaction_id")
        .agg(*[F.first(c).alias(c) for c in cols])
    )


def wallet_rounds(wallet: DataFrame) -> DataFrame:
    """Every wallet round with its totals and whether a final transaction settled it."""
    rounds = _one_per_transaction(wallet.where(F.col("game_round_reference").isNotNull()), ROUND)
    return rounds.groupBy(*ROUND).agg(
        F.coalesce(F.bool_or("is_final"), F.lit(False)).alias("finished"),
        F.sum("amount").alias("amount"),
        F.max("transaction_date").alias("result_date"),
        F.min("transaction_date").alias("first_at"),
        F.min("provider_name").alias("_pmin"),
        F.max("provider_name").alias("_pmax"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def settled_rounds(wallet: DataFrame) -> DataFrame:
    """Finished wallet rounds in ledger shape; unfinished rounds give no row."""
    rounds = wallet_rounds(wallet).where(F.col("finished"))
    return rounds.select(
        F.col("customer_id").alias("individual_tax_number"),
        F.col("game_round_reference").alias("game_round_id"),
        F.when(F.col("_pmin") == F.col("_pmax"), F.col("_pmin")).alias("provider_name"),
        F.when(F.col("amount") > 0, F.lit("win")).otherwise(F.lit("loss")).alias("result_type"),
        "result_date",
        F.col("amount").cast("decimal(24,6)").alias("amount"),
        "transaction_count",
    )


def unfinished_rounds(wallet: DataFrame) -> DataFrame:
    """Wallet rounds none of whose transactions is final."""
    rounds = wallet_rounds(wallet).where(~F.col("finished"))
    return rounds.select(
        F.col("customer_id").alias("individual_tax_number"),
        F.col("game_round_reference").alias("game_round_id"),
        F.col("amount").cast("decimal(24,6)").alias("amount"),
        "transaction_count",
        "first_at",
        F.col("result_date").alias("last_at"),
    )


def wallet_ledger_reconciliation(wallet: DataFrame, ledger: DataFrame) -> DataFrame:
    """Wallet rounds missing from the ledger or disagreeing with it, and ledger rounds unfinished in the wallet."""
    rounds = wallet_rounds(wallet).select(
        F.col("customer_id").alias("individual_tax_number"),
        F.col("game_round_reference").alias("game_round_id"),
        "finished", F.col("amount").cast("decimal(24,6)").alias("wallet_amount"))
    booked = ledger.groupBy("individual_tax_number", "game_round_id").agg(
        F.min("amount").alias("ledger_amount"),
        F.max("amount").alias("_max"),
        F.lit(True).alias("_booked"),
    )
    joined = rounds.join(booked, ["individual_tax_number", "game_round_id"], "left")
    booked_flag = F.coalesce(F.col("_booked"), F.lit(False))
    differs = F.col("ledger_amount").isNull() \
        | ~F.col("ledger_amount").eqNullSafe(F.col("wallet_amount")) \
        | ~F.col("_max").eqNullSafe(F.col("wallet_amount"))
    status = (
        F.when(F.col("finished") & ~booked_flag, F.lit("missing_in_ledger"))
        .when(F.col("finished") & differs, F.lit("amount_differs"))
        .when(~F.col("finished") & booked_flag, F.lit("unfinished_in_wallet"))
    )
    return joined.select("individual_tax_number", "game_round_id", "wallet_amount", "ledger_amount",
                         status.alias("status")).where(F.col("status").isNotNull())


def daily_wallet_flows(wallet: DataFrame) -> DataFrame:
    """Deposits and withdrawals per customer and UTC day."""
    payments = wallet.where(F.col("transaction_type").isin("deposit", "withdrawal")) \
        .withColumn("flow_day", utc_day(F.col("transaction_date")))
    payments = payments.dropDuplicates(["transaction_id"])
    kind = F.col("transaction_type")
    deposits = F.coalesce(F.sum(F.when(kind == "deposit", F.col("amount"))), F.lit(0))
    withdrawals = F.coalesce(F.sum(F.when(kind == "withdrawal", F.abs(F.col("amount")))), F.lit(0))
    return payments.groupBy("customer_id", "flow_day").agg(
        deposits.cast("decimal(38,6)").alias("deposits"),
        withdrawals.cast("decimal(38,6)").alias("withdrawals"),
        F.count(F.lit(1)).alias("payment_count"),
    ).select("customer_id", "flow_day", "deposits", "withdrawals",
             (F.col("deposits") - F.col("withdrawals")).cast("decimal(38,6)").alias("net_flow"),
             "payment_count")


def personal_limit_alerts(latest: DataFrame, limits: DataFrame, wallet: DataFrame,
                          transaction_type: str, limit_col: str, window_col: str) -> DataFrame:
    """Checks whose person moved more than their personal limit since their window began.

    Only persons with both a limit and a window have a rule (there are no
    defaults). Totals after each check's window start come from running
    totals of the absolute amounts, so a check never pairs with every later
    transaction.
    """
    rules = normalized_limits(limits).where(
        F.col(limit_col).isNotNull() & F.col(window_col).isNotNull()
    ).select("individual_tax_number", F.col(limit_col).alias("limit_value"),
             F.col(window_col).alias("_hours"))
    checks = latest.join(rules, "individual_tax_number").select(
        "individual_tax_number", "message_key", "check_date_time", "limit_value",
        minus_hours(F.col("check_date_time"), F.col("_hours")).alias("_start"))
    moves = wallet.where(F.col("transaction_type") == transaction_type).dropDuplicates(
        ["transaction_id"]).select(F.col("customer_id").alias("individual_tax_number"), "transaction_date",
             F.abs(F.col("amount")).alias("amount"))
    looked = running_totals_at(moves, checks, ["individual_tax_number"], ["_start"],
                               time_col="transaction_date")
    count = F.col("key_count") - F.col("_start_count")
    total = (F.col("key_sum") - F.col("_start_sum")).cast("decimal(24,6)")
    return looked.where(count > 0).select(
        "message_key", "individual_tax_number", "check_date_time", total.alias("total"),
        "limit_value", F.col("_start_next").alias("first_at"), F.col("key_last").alias("last_at"),
    ).where(F.col("total") > F.col("limit_value"))
