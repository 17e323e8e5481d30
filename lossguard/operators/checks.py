"""Check messages: decoding, validation, de-duplication and latest check per key.

A message is valid when its value is UTF-8 text holding one JSON object whose
``checkDateTime`` is a string of exactly ``yyyy-MM-dd HH:mm:ss`` naming a real
UTC time. Unknown fields are ignored and field order does not matter. Values
are parsed once into a VARIANT, so validation and field access stay in the
JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossguard.config import BATCH_INTERVAL_SECONDS
from lossguard.functions.times import epoch_window_start, parse_check_time, seconds_between

POSITION = ["topic", "partition", "offset"]

# Rejection reasons, in the order they are tested.
NULL_VALUE = "null_value"
BAD_JSON = "bad_json"
MISSING_TIME = "missing_time"
BAD_TIME = "bad_time"


class InvalidCheckMessages(ValueError):
    """Raised in strict mode when a run meets a message that cannot be decoded."""


def classify_messages(messages: DataFrame) -> DataFrame:
    """Decode every raw message and name the first reason it is invalid (NULL when valid).

    Output: topic, partition, offset, message_key, raw_value,
    individual_tax_number, check_date_time, message_timestamp, reason.
    Exact copies of a position are not removed here. The value is parsed
    once; later projections read the parsed document.
    """
    parsed = messages.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("raw_value"),
        F.col("timestamp").alias("message_timestamp"),
        F.col("value").isNull().alias("_null"),
        # The parser ignores text after a value. In an array with a mark behind
        # it, such text moves or removes the mark.
        F.md5("value").alias("_mark"),
        F.try_parse_json(F.concat(F.lit("["), F.col("value").cast("string"), F.lit(',"'), F.md5("value"), F.lit('"]'))).alias("_doc"),
    )
    doc = F.col("_doc")
    text = F.col("raw_value")
    fields = parsed.select(
        "topic", "partition", "offset", "message_key", "raw_value", "message_timestamp", "_null",
        (F.coalesce(F.try_variant_get(doc, "$[1]", "string") == F.col("_mark"), F.lit(False)) & text.rlike(r"^[ \t\r\n]*\{") & F.is_valid_utf8(text)).alias("_object"),
        F.try_variant_get(doc, "$[0].checkDateTime", "variant").alias("_time_field"),
        F.try_variant_get(doc, "$[0].checkDateTime", "string").alias("_time_text"),
        F.try_variant_get(doc, "$[0].individualTaxNumber", "string").alias("_tax"),
    )
    timed = fields.withColumn("_time", parse_check_time(F.col("_time_text")))
    time_field = F.col("_time_field")
    reason = (
        F.when(F.col("_null"), F.lit(NULL_VALUE))
        .when(~F.col("_object"), F.lit(BAD_JSON))
        .when(time_field.isNull() | F.is_variant_null(time_field), F.lit(MISSING_TIME))
        .when(F.col("_time").isNull(), F.lit(BAD_TIME))
    )
    return timed.select(
        "topic", "partition", "offset", "message_key", "raw_value",
        F.when(F.col("_object"), F.col("_tax")).alias("individual_tax_number"),
        F.col("_time").alias("check_date_time"),
        "message_timestamp",
        reason.alias("reason"),
        # Same as "reason IS NULL", as a plain conjunction: a filter on it
        # that is pushed into the scan shares one parse of the value.
        (F.col("_object") & F.col("_time").isNotNull()).alias("valid"),
    )


def classify_for_stream(messages: DataFrame) -> DataFrame:
    """Classified messages that keep the raw text only when it is needed (rejections).

    Streams de-duplicate positions in their state store; decoding first means
    the state and its shuffle carry a few small columns per valid message
    instead of the whole value.
    """
    return classify_messages(messages).withColumn(
        "raw_value", F.when(~F.col("valid"), F.col("raw_value")))


def decoded_checks(messages: DataFrame) -> DataFrame:
    """Valid messages as typed check requests, one row per topic position.

    Unneeded columns are dropped before the de-duplication shuffle, so large
    extra JSON fields never travel.
    """
    return (
        classify_messages(messages)
        .where(F.col("valid"))
        .select("topic", "partition", "offset", "message_key", "individual_tax_number",
                "check_date_time", "message_timestamp")
        .dropDuplicates(POSITION)
    )


def rejected_checks(messages: DataFrame) -> DataFrame:
    """Invalid messages with their reason, one row per topic position (the quarantine)."""
    return (
        classify_messages(messages)
        .where(~F.col("valid"))
        .select("topic", "partition", "offset", "message_key", "raw_value", "reason",
                "message_timestamp")
        .dropDuplicates(POSITION)
    )


def valid_checks(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Valid checks without de-duplication, for operators that copies cannot change.

    In strict mode the query fails at run time on the first invalid message;
    the check sits in a filter so that column pruning cannot remove it.
    """
    classified = classify_messages(messages)
    if strict:
        failure = F.raise_error(F.concat(
            F.lit("invalid check message at "), F.col("topic"), F.lit("/"),
            F.col("partition").cast("string"), F.lit("/"), F.col("offset").cast("string"),
            F.lit(": "), F.col("reason")))
        classified = classified.where(
            F.when(F.col("valid"), F.lit(True)).otherwise(failure.cast("boolean")))
    return classified.where(F.col("valid")).select(
        "topic", "partition", "offset", "message_key", "individual_tax_number",
        "check_date_time", "message_timestamp")


def _latest_order() -> Column:
    # Greatest check time wins; ties go to the lowest partition, then offset.
    return F.struct(F.col("check_date_time"), -F.col("partition"), -F.col("offset"), F.col("topic"))


def latest_per_key(checks: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Latest check per message key (NULL keys form one group).

    A hash aggregate with map-side partial aggregation, so a hot key is
    reduced inside every task before the shuffle and never lands whole in one
    task. Exact copies cannot change a maximum, so no de-duplication is needed.
    """
    group_cols = group_cols or ["message_key"]
    payload = F.struct("individual_tax_number", "check_date_time", "partition", "offset")
    kept = checks.groupBy(*group_cols).agg(F.max_by(payload, _latest_order()).alias("_kept"))
    return kept.select(*group_cols, "_kept.*")


def latest_checks(messages: DataFrame) -> DataFrame:
    """Latest valid check per message key, all messages taken as one batch."""
    return latest_per_key(valid_checks(messages))


def with_batch_start(checks: DataFrame, seconds: int = BATCH_INTERVAL_SECONDS) -> DataFrame:
    """Tag each check with the epoch-aligned arrival interval it belongs to."""
    return checks.withColumn("batch_start", epoch_window_start(F.col("message_timestamp"), seconds))


def latest_checks_per_batch(messages: DataFrame, seconds: int = BATCH_INTERVAL_SECONDS) -> DataFrame:
    """Latest check per message key within each arrival interval of ``seconds``."""
    tagged = with_batch_start(valid_checks(messages), seconds)
    return latest_per_key(tagged, ["batch_start", "message_key"])


def key_payload_mismatches(messages: DataFrame) -> DataFrame:
    """Valid messages whose key is missing or names another person than the payload."""
    checks = decoded_checks(messages)
    kind = (
        F.when(F.col("message_key").isNull(), F.lit("null_key"))
        .when(F.col("individual_tax_number").isNull(), F.lit("null_tax"))
        .when(F.col("message_key") != F.col("individual_tax_number"), F.lit("different"))
    )
    return (
        checks.select("partition", "offset", "message_key", "individual_tax_number",
                      "check_date_time", kind.alias("kind"))
        .where(F.col("kind").isNotNull())
    )


def check_lateness(messages: DataFrame) -> DataFrame:
    """How long after its own check time each valid message was appended, in seconds."""
    return decoded_checks(messages).select(
        "partition", "offset", "message_key", "check_date_time", "message_timestamp",
        seconds_between(F.col("message_timestamp"), F.col("check_date_time")).alias("lag_seconds"),
    )


def message_redeliveries(messages: DataFrame) -> DataFrame:
    """Messages (same key and value bytes) delivered at more than one topic position."""
    positions = messages.select("key", "value", "timestamp", *POSITION).dropDuplicates(POSITION)
    grouped = positions.groupBy("key", "value").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )
    return grouped.where(F.col("deliveries") > 1).select(
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("raw_value"),
        "deliveries", "first_at", "last_at",
    )
