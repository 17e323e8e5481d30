"""Explicit schemas of every table the monitor reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(24, 6)
ALERT_MONEY = T.DecimalType(18, 2)

LOSS_CHECK_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

GAME_ROUND_RESULTS = T.StructType([
    T.StructField("individual_tax_number", T.StringType()),
    T.StructField("game_round_id", T.StringType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("result_type", T.StringType()),
    T.StructField("result_date", T.TimestampType()),
    T.StructField("amount", MONEY),
])

INDIVIDUAL_LIMITS = T.StructType([
    T.StructField("individual_tax_number", T.StringType()),
    T.StructField("bets_limit", T.DoubleType()),
    T.StructField("bets_time_window", T.IntegerType()),
    T.StructField("deposits_limit", T.DoubleType()),
    T.StructField("deposits_time_window", T.IntegerType()),
    T.StructField("losses_limit", T.DoubleType()),
    T.StructField("losses_time_window", T.IntegerType()),
])

BIG_LOSS_EVENTS = T.StructType([
    T.StructField("individual_tax_number", T.StringType()),
    T.StructField("from_date_time", T.TimestampType()),
    T.StructField("to_date_time", T.TimestampType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("loss_amount", ALERT_MONEY),
])

WALLET_TRANSACTIONS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("transaction_date", T.TimestampType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("is_final", T.BooleanType()),
    T.StructField("game_round_reference", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("provider_name", T.StringType()),
])

PROVIDER_THRESHOLDS = T.StructType([
    T.StructField("provider_id", T.StringType()),
    T.StructField("provider_name", T.StringType()),
    T.StructField("window_seconds", T.IntegerType()),
    T.StructField("loss_threshold", MONEY),
])

# Decoded check message (a check request).
CHECKS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("message_key", T.StringType()),
    T.StructField("individual_tax_number", T.StringType()),
    T.StructField("check_date_time", T.TimestampType()),
    T.StructField("message_timestamp", T.TimestampType()),
])

REJECTED_CHECKS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("message_key", T.StringType()),
    T.StructField("raw_value", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("message_timestamp", T.TimestampType()),
])

TABLES = {
    "loss_check_messages": LOSS_CHECK_MESSAGES,
    "game_round_results": GAME_ROUND_RESULTS,
    "individual_limits": INDIVIDUAL_LIMITS,
    "big_loss_events": BIG_LOSS_EVENTS,
    "wallet_transactions": WALLET_TRANSACTIONS,
    "provider_thresholds": PROVIDER_THRESHOLDS,
}
