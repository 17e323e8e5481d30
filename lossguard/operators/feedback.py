"""Deciding many batches of checks in order, each batch's alerts feeding later batches.

A stream (or a backfill) decides one batch of checks after another; alerts
stored by a batch move the cutoffs of later batches. Run literally, that is
one job per batch. It can instead be decided in a single plan:

* Without an upper bound on rounds, every alert of person p covers p's
  rounds up to p's latest round, so every alert the run stores for p ends at
  the same time ``M_p`` (p's greatest result_date).
* Earlier alerts only matter through the latest end time, so a check of p
  sees either the stored history alone (before p's first alert of the run)
  or the stored history plus ``M_p`` (after it).
* Each check is therefore decided both ways ("before" and "after"); p's
  first alerting batch ``b1`` is the earliest batch whose "before" decision
  alerts, batches up to ``b1`` keep "before" and later batches take "after".
  Alerts of one batch never see each other, which this preserves.

This holds whenever rounds have no upper bound (``bound_at_check`` off).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossguard.config import LossPolicy
from lossguard.functions.times import minus_hours, minus_seconds
from lossguard.operators.evaluate import TAX, alert_rows, cutoff_expr, evaluate_checks
from lossguard.operators.history import last_alert_ends
from lossguard.operators.limits import effective_limits
from lossguard.session import materialize

BATCH = "batch_start"
BATCH_ALERT_COLUMNS = [BATCH, "message_key", TAX, "check_date_time", "amount", "from_date_time",
                       "to_date_time", "event_id"]


def evaluate_batches(batch_checks: DataFrame, limits: DataFrame, history: DataFrame,
                     ledger: DataFrame, run_id: str, policy: LossPolicy = LossPolicy()) -> DataFrame:
    """Alerts of batches decided in ``batch_start`` order with alert feedback.

    ``batch_checks`` holds one row per (batch_start, message_key) with the
    check's tax number and time. ``history`` is the alert history before the
    first batch. Returns one row per alert, with ``batch_start``. The ledger
    is read only after the earliest possible cutoff of these checks.
    """
    if policy.bound_at_check:
        raise ValueError("alert feedback in one plan needs rounds without an upper bound")
    stored = last_alert_ends(history).withColumnRenamed("last_to_date_time", "_stored_last")
    checks = materialize(
        effective_limits(batch_checks, limits, policy).where(F.col(TAX).isNotNull()).join(stored, TAX, "left"))
    rounds = rounds_after(ledger, earliest_cutoff(checks, policy))
    latest_round = (
        rounds.where(F.col("result_date").isNotNull())
        .join(checks.select(TAX).distinct(), TAX, "left_semi")
        .groupBy(TAX).agg(F.max("result_date").alias("_latest_round"))
    )
    history_moves = F.lit(True) if policy.always_reset else F.col("window_hours").isNotNull()
    before = checks.withColumn("_after", F.lit(False)).withColumn("last_to_date_time", F.col("_stored_last"))
    # Only persons whose cutoff can move with their history need the "after" decision.
    after = checks.where(history_moves).join(latest_round, TAX, "left").withColumn(
        "_after", F.lit(True)).withColumn(
        "last_to_date_time", F.greatest(F.col("_stored_last"), F.col("_latest_round"))).drop("_latest_round")
    both = before.unionByName(after).withColumn("cutoff", cutoff_expr(policy)).drop("_stored_last")
    decided = materialize(evaluate_checks(both, rounds, policy))

    # Earliest batch whose "before" decision alerts, per person: a small
    # aggregate (partially combined in every task) joined back by person.
    first_alerts = decided.where(~F.col("_after") & F.col("breach")).groupBy(TAX).agg(
        F.min(BATCH).alias("_b1"))
    chosen = decided.join(first_alerts, TAX, "left").where(
        F.when(~history_moves | F.col("_b1").isNull() | (F.col(BATCH) <= F.col("_b1")), ~F.col("_after"))
        .otherwise(F.col("_after"))
    )
    return alert_rows(chosen, run_id, BATCH).select(*BATCH_ALERT_COLUMNS)


def rounds_after(ledger: DataFrame, lower: int | None) -> DataFrame:
    """Ledger rows that can count for cutoffs at or after ``lower`` (all rows when None).

    ``lower`` is in microseconds since 1970. It is a literal, so the filter reaches the parquet scan and skips
    files and row groups that end before it.
    """
    return ledger if lower is None else ledger.where(F.col("result_date") > F.timestamp_micros(F.lit(lower)))


def earliest_cutoff(checks: DataFrame, policy: LossPolicy = LossPolicy()) -> int | None:
    """A time (microseconds since 1970) no later than any cutoff of these checks (with limits resolved), or None.

    A cutoff is never earlier than the check time minus its window (the last
    alert can only move it forward; truncation moves it back by less than a
    second), so ledger rows at or before this bound can never be counted.
    """
    hours = F.coalesce(F.col("window_hours"), F.lit(policy.default_window_hours))
    bound = minus_seconds(minus_hours(F.col("check_date_time"), hours), F.lit(1))
    return checks.agg(F.unix_micros(F.min(bound))).first()[0]
