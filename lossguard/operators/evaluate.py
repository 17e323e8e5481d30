"""The loss decision for a set of checks.

For a check of person p at time t:

    limit  = p's loss limit, or the default when unset
    cutoff = later of (t - window, p's last alert end)  if p has a window
             t - default window                          otherwise
             (then truncated to the whole second)
    rounds = p's rounds with result_date > cutoff (no upper bound)
    net    = exact sum of their amounts, rounded away from zero to cents
    alert  iff rounds exist and net < 0 and |net| > limit

``LossPolicy`` switches three behaviours of this rule on or off. All checks
of a run are decided together in one plan; sums come from
``running_totals_at`` so a check never pairs with every round after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossguard.config import LossPolicy
from lossguard.functions.ids import uuid_from
from lossguard.functions.money import breaches, round_away_from_zero
from lossguard.functions.times import minus_hours, trunc_to_second
from lossguard.operators.running import running_totals_at

TAX = "individual_tax_number"
ALERT_COLUMNS = ["message_key", TAX, "check_date_time", "amount", "from_date_time",
                 "to_date_time", "event_id"]


def cutoff_expr(policy: LossPolicy) -> Column:
    """Exclusive start of the look-back period of a check row.

    Needs ``check_date_time``, ``window_hours`` and ``last_to_date_time``.
    ``greatest`` skips a NULL last alert.
    """
    t = F.col("check_date_time")
    hours = F.col("window_hours")
    personal = hours.isNotNull()
    window_start = minus_hours(t, F.coalesce(hours, F.lit(policy.default_window_hours)))
    reset = F.greatest(window_start, F.col("last_to_date_time"))
    raw = reset if policy.always_reset else F.when(personal, reset).otherwise(window_start)
    return raw if policy.exact_cutoff else trunc_to_second(raw)


def check_cutoffs(effective: DataFrame, last: DataFrame, policy: LossPolicy = LossPolicy()) -> DataFrame:
    """Checks with a tax number, their last alert end and their cutoff."""
    checks = effective.where(F.col(TAX).isNotNull()).join(
        last.select(TAX, "last_to_date_time"), TAX, "left")
    return checks.withColumn("cutoff", cutoff_expr(policy)).withColumn(
        "uses_personal_window", F.col("window_hours").isNotNull())


def rounds_of(ledger: DataFrame) -> DataFrame:
    """The three ledger columns a loss sum reads."""
    return ledger.select(TAX, "result_date", "amount")


def period_totals(checks: DataFrame, rounds: DataFrame, policy: LossPolicy = LossPolicy(),
                  bucket_seconds: int | None = None) -> DataFrame:
    """Net result of every check's period, for checks with a ``cutoff``.

    Every input row is returned once (rows must be distinct), with
    ``round_count``, ``net_amount`` (NULL when no rounds), ``from_date_time``
    and ``to_date_time`` added.
    """
    times = ["cutoff", "check_date_time"] if policy.bound_at_check else ["cutoff"]
    kwargs = {"bucket_seconds": bucket_seconds} if bucket_seconds else {}
    looked = running_totals_at(rounds, checks, [TAX], times, **kwargs)
    if policy.bound_at_check:
        count = F.col("check_date_time_count") - F.col("cutoff_count")
        total = F.col("check_date_time_sum") - F.col("cutoff_sum")
        last_round = F.col("check_date_time_last")
    else:
        count = F.col("key_count") - F.col("cutoff_count")
        total = F.col("key_sum") - F.col("cutoff_sum")
        last_round = F.col("key_last")
    has_rounds = count > 0
    return looked.select(
        *checks.columns,
        count.alias("round_count"),
        F.when(has_rounds, round_away_from_zero(total)).alias("net_amount"),
        F.when(has_rounds, F.col("cutoff_next")).alias("from_date_time"),
        F.when(has_rounds, last_round).alias("to_date_time"),
    )


def evaluate_checks(cutoffs: DataFrame, ledger: DataFrame, policy: LossPolicy = LossPolicy(),
                    bucket_seconds: int | None = None) -> DataFrame:
    """Decide every check that has a cutoff; adds the period totals and ``breach``."""
    totals = period_totals(cutoffs, rounds_of(ledger), policy, bucket_seconds)
    breach = F.coalesce(breaches(F.col("net_amount"), F.col("loss_limit")), F.lit(False))
    return totals.withColumn("breach", breach)


def alert_rows(evaluated: DataFrame, run_id: str, batch_col: str | None = None) -> DataFrame:
    """Alerts of the breaching checks, with ids derived from run, batch and the check itself.

    The check's person and time keep the ids of one key's alerts apart when a
    run is repeated on later checks.
    """
    batch = F.col(batch_col) if batch_col else F.lit(None).cast("timestamp")
    alerts = evaluated.where(F.col("breach")).select(
        *([batch_col] if batch_col else []),
        "message_key", TAX, "check_date_time",
        F.col("net_amount").alias("amount"), "from_date_time", "to_date_time",
        uuid_from(F.lit(run_id), batch, F.col("message_key"), F.col(TAX),
                  F.unix_micros("check_date_time")).alias("event_id"),
    )
    return alerts
