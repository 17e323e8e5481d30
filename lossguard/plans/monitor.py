"""The batch loss monitor and its intermediate views.

All valid check messages are taken as one batch: the latest check per
message key is decided against the limits, the stored alert history and the
whole ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossguard.config import LossPolicy
from lossguard.operators import alerts as alert_ops
from lossguard.operators import checks as check_ops
from lossguard.operators import history as history_ops
from lossguard.operators import limits as limit_ops
from lossguard.operators.evaluate import ALERT_COLUMNS, alert_rows, check_cutoffs as cutoffs_op, evaluate_checks
from lossguard.operators.feedback import earliest_cutoff, rounds_after
from lossguard.session import materialize, use_utc
from lossguard.sources.tables import MonitorTables

BATCH_RUN_ID = "batch"


def _tables(spark: SparkSession, base_dir: str) -> MonitorTables:
    use_utc(spark)
    return MonitorTables(spark, base_dir)


def _effective(t: MonitorTables, policy: LossPolicy) -> DataFrame:
    return limit_ops.effective_limits(check_ops.latest_checks(t.messages), t.limits, policy)


def _cutoffs(t: MonitorTables, policy: LossPolicy) -> DataFrame:
    return cutoffs_op(_effective(t, policy), history_ops.last_alert_ends(t.history), policy)


def _evaluated(t: MonitorTables, policy: LossPolicy) -> DataFrame:
    return _evaluate(_cutoffs(t, policy), t, policy)


def _evaluate(cutoffs: DataFrame, t: MonitorTables, policy: LossPolicy) -> DataFrame:
    """Decide the checks; the ledger is read only after their earliest cutoff."""
    cutoffs = materialize(cutoffs)
    return evaluate_checks(cutoffs, rounds_after(t.ledger, earliest_cutoff(cutoffs, policy)), policy)


def decide_loss_alerts(t: MonitorTables, policy: LossPolicy = LossPolicy(),
                       run_id: str = BATCH_RUN_ID) -> DataFrame:
    """Alerts of one batch run over all messages."""
    return alert_rows(_evaluated(t, policy), run_id).select(*ALERT_COLUMNS)


# Checks -----------------------------------------------------------------

def decoded_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid check messages as typed check requests, one per topic position."""
    return check_ops.decoded_checks(_tables(spark, base_dir).messages)


def rejected_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check messages that cannot be decoded, with the first reason, one per topic position."""
    return check_ops.rejected_checks(_tables(spark, base_dir).messages)


def latest_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest valid check per message key, all messages taken as one batch."""
    return check_ops.latest_checks(_tables(spark, base_dir).messages)


def latest_checks_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest valid check per message key within each 10-second arrival batch."""
    return check_ops.latest_checks_per_batch(_tables(spark, base_dir).messages)


def key_payload_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages whose key is missing or names another person than the payload."""
    return check_ops.key_payload_mismatches(_tables(spark, base_dir).messages)


def check_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many seconds after its own check time each valid message was appended."""
    return check_ops.check_lateness(_tables(spark, base_dir).messages)


def message_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages delivered at more than one topic position (same key and value)."""
    return check_ops.message_redeliveries(_tables(spark, base_dir).messages)


# Limits -----------------------------------------------------------------

def normalized_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """One limits row per person, with 0 read as unset."""
    return limit_ops.normalized_limits(_tables(spark, base_dir).limits)


def effective_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loss limit and look-back window that apply to each latest check."""
    t = _tables(spark, base_dir)
    return _effective(t, LossPolicy()).select(
        "message_key", "individual_tax_number", "check_date_time", "loss_limit", "window_hours",
        "has_limits_row")


def limits_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal limits and windows that hold negative values, one row per person and field."""
    return limit_ops.limits_anomalies(_tables(spark, base_dir).limits)


def persons_without_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checked persons with no limits row, who therefore run on the default limits."""
    t = _tables(spark, base_dir)
    return limit_ops.persons_without_limits(check_ops.decoded_checks(t.messages), t.limits)


# Decision ---------------------------------------------------------------

def check_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exclusive start of the look-back period of each latest check with a tax number."""
    t = _tables(spark, base_dir)
    return _cutoffs(t, LossPolicy()).select(
        "message_key", "individual_tax_number", "check_date_time", "cutoff", "uses_personal_window")


def period_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each check's rounds after its cutoff: count, rounded net result, first and last round."""
    t = _tables(spark, base_dir)
    return _evaluated(t, LossPolicy()).where(F.col("round_count") > 0).select(
        "message_key", "individual_tax_number", "round_count", "net_amount", "from_date_time",
        "to_date_time")


def loss_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks whose person is over their loss limit, all messages decided as one batch."""
    return decide_loss_alerts(_tables(spark, base_dir), LossPolicy())


def loss_alerts_always_reset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss alerts where an earlier alert restarts the sum for every person."""
    return decide_loss_alerts(_tables(spark, base_dir), LossPolicy(always_reset=True))


def loss_alerts_exact_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss alerts with the cutoff kept at full precision."""
    return decide_loss_alerts(_tables(spark, base_dir), LossPolicy(exact_cutoff=True))


def loss_alerts_bound_at_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss alerts counting only rounds that ended by the check time."""
    return decide_loss_alerts(_tables(spark, base_dir), LossPolicy(bound_at_check=True))


def loss_alerts_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss alerts with all three corrections of the rule switched on."""
    return decide_loss_alerts(_tables(spark, base_dir), LossPolicy.corrected())


def check_evaluations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit row for every latest check, including checks without a tax number."""
    t = _tables(spark, base_dir)
    policy = LossPolicy()
    effective = materialize(_effective(t, policy))
    decided = _evaluate(cutoffs_op(effective, history_ops.last_alert_ends(t.history), policy), t, policy)
    columns = ["message_key", "individual_tax_number", "check_date_time", "loss_limit",
               "window_hours", "cutoff", "round_count", "net_amount", "breach"]
    without_tax = effective.where(F.col("individual_tax_number").isNull()).select(
        "message_key", "individual_tax_number", "check_date_time", "loss_limit", "window_hours",
        F.lit(None).cast("timestamp").alias("cutoff"), F.lit(0).cast("long").alias("round_count"),
        F.lit(None).cast("decimal(18,2)").alias("net_amount"), F.lit(False).alias("breach"))
    return decided.select(*columns).unionByName(without_tax)


# Outputs ----------------------------------------------------------------

def alert_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each alert as a keyed JSON message for the outgoing alert topic."""
    return alert_ops.alert_messages(decide_loss_alerts(_tables(spark, base_dir)))


def alert_messages_with_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert messages with record headers (alert id, type, producer) for the alert topic."""
    return alert_ops.alert_messages_with_headers(decide_loss_alerts(_tables(spark, base_dir)))


# History reports ----------------------------------------------------------

def last_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's latest stored alert end and number of distinct alerts."""
    return history_ops.last_alerts(_tables(spark, base_dir).history)


def alert_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored alerts per UTC day: count, persons, total and largest loss."""
    return history_ops.alert_daily_summary(_tables(spark, base_dir).history)


def history_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert ids stored more than once in the alert history."""
    return history_ops.history_duplicates(_tables(spark, base_dir).history)


def history_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of one person's stored alerts whose periods overlap (rounds counted twice)."""
    return history_ops.history_overlaps(_tables(spark, base_dir).history)


def history_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outgoing messages re-created from stored alerts, for replay after a lost publish."""
    return history_ops.history_messages(_tables(spark, base_dir).history)
