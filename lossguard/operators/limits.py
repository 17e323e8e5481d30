"""Personal limits: normalisation, resolution against checks, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossguard.config import LossPolicy

LIMIT_COLUMNS = ["bets_limit", "bets_time_window", "deposits_limit", "deposits_time_window",
                 "losses_limit", "losses_time_window"]


def normalized_limits(limits: DataFrame) -> DataFrame:
    """One row per person; 0 reads as unset (NULL), negative values are kept.

    Rows sharing a tax number are identical copies, so any one of them stands
    for the person. Each column falls back independently.
    """
    one_per_person = limits.dropDuplicates(["individual_tax_number"])
    return one_per_person.select(
        "individual_tax_number",
        *[F.nullif(F.col(c), F.lit(0).cast(limits.schema[c].dataType)).alias(c) for c in LIMIT_COLUMNS],
    )


def effective_limits(latest: DataFrame, limits: DataFrame, policy: LossPolicy = LossPolicy()) -> DataFrame:
    """Loss limit and look-back window that apply to each latest check.

    A left equi-join on the exact tax number; a NULL tax number matches
    nothing. The limit falls back to the default, the window stays NULL.
    """
    norm = normalized_limits(limits).select(
        "individual_tax_number", "losses_limit", "losses_time_window",
        F.lit(True).alias("has_limits_row"))
    joined = latest.join(norm, "individual_tax_number", "left")
    return joined.select(
        "message_key", "individual_tax_number", "check_date_time",
        F.coalesce(F.col("losses_limit"), F.lit(float(policy.default_limit))).alias("loss_limit"),
        F.col("losses_time_window").alias("window_hours"),
        F.coalesce(F.col("has_limits_row"), F.lit(False)).alias("has_limits_row"),
        *[c for c in latest.columns if c not in ("message_key", "individual_tax_number", "check_date_time")],
    )


def limits_anomalies(limits: DataFrame) -> DataFrame:
    """Every (person, field) of the normalised limits that holds a negative value."""
    norm = normalized_limits(limits)
    pairs = F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("field_value"))
        for c in LIMIT_COLUMNS
    ])
    return (
        norm.select("individual_tax_number", F.explode(pairs).alias("p"))
        .select("individual_tax_number", "p.field", "p.field_value")
        .where(F.col("field_value") < 0)
    )


def persons_without_limits(checks: DataFrame, limits: DataFrame) -> DataFrame:
    """Checked persons with no limits row, who therefore run on default limits."""
    per_person = (
        checks.where(F.col("individual_tax_number").isNotNull())
        .groupBy("individual_tax_number")
        .agg(F.count(F.lit(1)).alias("check_count"), F.max("check_date_time").alias("last_check_at"))
    )
    return per_person.join(limits.select("individual_tax_number"), "individual_tax_number", "left_anti")
