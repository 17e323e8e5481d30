"""Person-level views across ledger, limits, alert history and checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossguard.config import LossPolicy
from lossguard.functions.money import round_away_from_zero
from lossguard.operators.evaluate import check_cutoffs, evaluate_checks
from lossguard.operators.history import last_alert_ends
from lossguard.operators.limits import effective_limits

TAX = "individual_tax_number"


def person_summary(ledger: DataFrame, limits: DataFrame, history: DataFrame, checks: DataFrame) -> DataFrame:
    """One profile row per person seen in any source.

    Each source is first reduced per person (partial aggregation), then the
    small per-person rows are stacked and combined in one more aggregation,
    instead of chaining full outer joins.
    """
    empty = {
        "round_count": F.lit(None).cast("long"), "net_amount": F.lit(None).cast("decimal(38,6)"),
        "has_limits": F.lit(None).cast("boolean"), "alert_count": F.lit(None).cast("long"),
        "check_count": F.lit(None).cast("long"), "last_round_at": F.lit(None).cast("timestamp"),
        "last_check_at": F.lit(None).cast("timestamp"),
    }

    def part(df: DataFrame, **given) -> DataFrame:
        return df.select(TAX, *[given.get(k, v).alias(k) for k, v in empty.items()])

    rounds = ledger.groupBy(TAX).agg(
        F.count(F.lit(1)).alias("rc"), F.coalesce(F.sum("amount"), F.lit(0)).alias("net"),
        F.max("result_date").alias("lr"))
    alerts = history.groupBy(TAX).agg(F.count_distinct("event_id").alias("ac"))
    checked = checks.where(F.col(TAX).isNotNull()).groupBy(TAX).agg(
        F.count(F.lit(1)).alias("cc"), F.max("check_date_time").alias("lc"))
    stacked = (
        part(rounds, round_count=F.col("rc"), net_amount=F.col("net").cast("decimal(38,6)"),
             last_round_at=F.col("lr"))
        .unionByName(part(limits.select(TAX).distinct(), has_limits=F.lit(True)))
        .unionByName(part(alerts, alert_count=F.col("ac")))
        .unionByName(part(checked, check_count=F.col("cc"), last_check_at=F.col("lc")))
    )
    return stacked.where(F.col(TAX).isNotNull()).groupBy(TAX).agg(
        F.coalesce(F.max("round_count"), F.lit(0)).alias("round_count"),
        F.coalesce(F.max("net_amount"), F.lit(0)).cast("decimal(38,6)").alias("net_amount"),
        F.coalesce(F.max("has_limits"), F.lit(False)).alias("has_limits"),
        F.coalesce(F.max("alert_count"), F.lit(0)).alias("alert_count"),
        F.coalesce(F.max("check_count"), F.lit(0)).alias("check_count"),
        F.max("last_round_at").alias("last_round_at"),
        F.max("last_check_at").alias("last_check_at"),
    )


def risk_score(net: Column, limit: Column) -> Column:
    """Share of the loss limit already lost; any loss is infinitely risky under a limit below 0."""
    loss = F.greatest(-net, F.lit(0).cast("decimal(18,2)")).cast("double")
    return F.when(limit > 0, loss / limit).otherwise(F.when(loss > 0, F.lit(float("inf"))).otherwise(0.0))


def loss_risk_scores(evaluated: DataFrame, history: DataFrame, policy: LossPolicy = LossPolicy()) -> DataFrame:
    """Risk that a person is about to breach their loss limit.

    ``evaluated`` holds each person's decision at their latest round (the
    look-back net and limit, before any new alert). The score is the share of
    the limit already lost in the look-back period, so 1.0 means at the
    limit; persons already in breach are reported with band ``breach``.
    Earlier alerts raise the band by one step, since repeat breaches are the
    strongest predictor of the next one.
    """
    prior = history.groupBy(TAX).agg(F.count_distinct("event_id").alias("prior_alerts"))
    net = F.coalesce(F.col("net_amount"), F.lit(0).cast("decimal(18,2)"))
    scored = evaluated.join(prior, TAX, "left").select(
        TAX, F.col("check_date_time").alias("as_of"), "loss_limit", "window_hours",
        round_away_from_zero(net).alias("period_net"), F.coalesce("round_count", F.lit(0)).alias("round_count"),
        F.coalesce("prior_alerts", F.lit(0)).alias("prior_alerts"), risk_score(net, F.col("loss_limit")).alias("risk_score"),
        F.col("breach"),
    )
    step = F.when(F.col("prior_alerts") > 0, F.lit(1)).otherwise(F.lit(0))
    level = (
        F.when(F.col("risk_score") >= 0.8, F.lit(2))
        .when(F.col("risk_score") >= 0.5, F.lit(1))
        .otherwise(F.lit(0)) + step
    )
    band = (
        F.when(F.col("breach"), F.lit("breach"))
        .when(level >= 2, F.lit("high"))
        .when(level == 1, F.lit("medium"))
        .otherwise(F.lit("low"))
    )
    return scored.withColumn("risk_band", band)


def risk_scores_as_of(ledger: DataFrame, limits: DataFrame, history: DataFrame, as_of,
                      policy: LossPolicy = LossPolicy()) -> DataFrame:
    """Risk scores of every person with rounds, using only what was known at ``as_of``.

    Rounds and alerts after ``as_of`` are ignored, so the scores can be
    compared with what happened next (a backtest).
    """
    known_rounds = ledger.where(F.col("result_date") <= F.lit(as_of))
    known_alerts = history.where(F.col("to_date_time") <= F.lit(as_of))
    checks = known_rounds.select(TAX).distinct().select(
        TAX, F.col(TAX).alias("message_key"), F.lit(as_of).cast("timestamp").alias("check_date_time"))
    effective = effective_limits(checks, limits, policy)
    evaluated = evaluate_checks(check_cutoffs(effective, last_alert_ends(known_alerts), policy), known_rounds, policy)
    return loss_risk_scores(evaluated, known_alerts, policy)
