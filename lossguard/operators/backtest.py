"""How well yesterday's risk scores predict today's alerts.

A person's score only changes on days with rounds or alerts of their own. So
the ledger and the history are first reduced to one row per person and active
day, the scores are worked out for these rows, and each then holds for all
days up to the person's next active day. No day is computed on its own, and no
day sees anything that happened later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lossguard.config import LossPolicy
from lossguard.functions.money import round_away_from_zero
from lossguard.functions.times import utc_day
from lossguard.operators.evaluate import cutoff_expr, rounds_of
from lossguard.operators.limits import effective_limits
from lossguard.operators.profile import risk_score
from lossguard.operators.running import running_totals_at
from lossguard.session import materialize

TAX = "individual_tax_number"
SCORE_BUCKETS = 1000  # buckets per unit of score, between which counts are carried forward
TOP_SCORE = 1000      # higher scores share the last bucket


def _active_days(ledger: DataFrame, history: DataFrame) -> DataFrame:
    """Per person and day with rounds or alerts: the latest of each by the end of that day.

    ``until`` is the person's next such day, or NULL.
    """
    rounds = ledger.select(TAX, utc_day(F.col("result_date")).alias("day"), F.col("result_date").alias("last_round"),
                           F.lit(None).cast("timestamp").alias("last_alert"))
    alerts = history.select(TAX, utc_day(F.col("to_date_time")).alias("day"),
                            F.lit(None).cast("timestamp").alias("last_round"), F.col("to_date_time").alias("last_alert"))
    days = rounds.unionByName(alerts).where(F.col("day").isNotNull()).groupBy(TAX, "day").agg(
        F.max("last_round").alias("last_round"), F.max("last_alert").alias("last_alert"))
    by_day = Window.partitionBy(TAX).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        TAX, "day", F.lead("day").over(by_day).alias("until"),
        F.max("last_round").over(so_far).alias("last_round"), F.max("last_alert").over(so_far).alias("last_alert"),
    ).where(F.col("last_round").isNotNull())


def _scored_days(ledger: DataFrame, limits: DataFrame, history: DataFrame, policy: LossPolicy) -> DataFrame:
    """The active days with the risk score at the end of each."""
    checks = _active_days(ledger, history).select(
        TAX, F.col(TAX).alias("message_key"), F.col("last_round").alias("check_date_time"),
        F.col("last_alert").alias("last_to_date_time"), "day", "until")
    # The look-back may start after the last round; then there is nothing to sum.
    probes = effective_limits(checks, limits, policy).select(
        TAX, "day", "until", "loss_limit", F.col("check_date_time").alias("last_round"),
        F.least(cutoff_expr(policy), "check_date_time").alias("cutoff"))
    looked = running_totals_at(rounds_of(ledger), probes, [TAX], ["last_round", "cutoff"], restrict_to_probe_keys=False)
    net = round_away_from_zero(F.col("last_round_sum") - F.col("cutoff_sum"))
    return looked.select(TAX, "day", "until", risk_score(net, F.col("loss_limit")).alias("risk_score"))


def area_under_curve(scored: DataFrame, group: str, score: str, positive: str) -> DataFrame:
    """Per ``group``: the share of (positive, negative) pairs in which the positive row scores higher.

    Equal scores count half; a group without such pairs has no row. Pairs are
    counted from how many negatives score lower, never listed. Equal scores
    are combined first. Counts are then carried between buckets of scores, so
    that no task has to sort a whole group.
    """
    counts = scored.groupBy(group, score).agg(
        F.count_if(F.col(positive)).alias("pos"), F.count_if(~F.col(positive)).alias("neg"))
    counts = materialize(counts.withColumn(
        "bucket", F.floor(F.least(F.col(score), F.lit(float(TOP_SCORE))) * SCORE_BUCKETS)))

    def lower(order: str, *keys: str):
        return F.coalesce(F.sum("neg").over(
            Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    buckets = counts.groupBy(group, "bucket").agg(F.sum("neg").alias("neg")).select(
        group, "bucket", lower("bucket", group).alias("before"))
    ranked = counts.withColumn("within", lower(score, group, "bucket")).join(buckets, [group, "bucket"])
    # Twice the pairs won, so that halves stay whole numbers.
    won = F.sum(F.col("pos").cast("decimal(19,0)") * (2 * (F.col("before") + F.col("within")) + F.col("neg")))
    pairs = F.sum("pos").cast("double") * F.sum("neg")
    return ranked.groupBy(group).agg(won.cast("double").alias("won"), pairs.alias("pairs")).where("pairs > 0").select(
        group, (F.col("won") / (2 * F.col("pairs"))).alias("auc"))


def risk_score_backtest(ledger: DataFrame, limits: DataFrame, history: DataFrame,
                        policy: LossPolicy = LossPolicy()) -> DataFrame:
    """Risk scores at the start of every day with stored alerts, and who was alerted on that day.

    One row per such day and person with an earlier round. The score is that
    of ``loss_risk_scores`` over the rounds and alerts before the day's
    midnight (UTC). ``day_auc`` is the chance that an alerted person scored
    higher than one who was not; NULL if the day lacks either.
    """
    alerted = materialize(history.select(TAX, utc_day(F.col("to_date_time")).alias("score_day"))
                          .where(F.col("score_day").isNotNull()).distinct())
    first, last = alerted.agg(F.min("score_day"), F.max("score_day")).first()
    if first is None:
        first = last = F.lit(None).cast("date")
    start = F.greatest(F.date_add("day", 1), F.lit(first))
    end = F.least(F.col("until"), F.lit(last))  # skips a NULL
    days = F.when(start <= end, F.sequence(start, end))
    scored = _scored_days(ledger, limits, history, policy).select(
        TAX, "risk_score", F.explode(days).alias("score_day"))
    scored = scored.join(alerted.select("score_day").distinct(), "score_day", "left_semi").join(
        alerted.withColumn("alerted", F.lit(True)), ["score_day", TAX], "left").select(
        "score_day", TAX, "risk_score", F.coalesce("alerted", F.lit(False)).alias("alerted"))
    scored = materialize(scored)
    return scored.join(area_under_curve(scored, "score_day", "risk_score", "alerted"), "score_day", "left").select(
        "score_day", TAX, "risk_score", "alerted", F.col("auc").alias("day_auc"))
