"""Ledger, wallet, provider and person reports, and the alternative loss checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossguard.config import LossPolicy
from lossguard.operators import approx, backtest, ledger as ledger_ops, profile, providers, review, sessions, trailing, wallet as wallet_ops
from lossguard.operators.checks import decoded_checks, latest_checks
from lossguard.operators.evaluate import ALERT_COLUMNS, alert_rows, check_cutoffs, evaluate_checks
from lossguard.operators.history import last_alert_ends
from lossguard.operators.limits import effective_limits
from lossguard.session import use_utc
from lossguard.sources.tables import MonitorTables


def _tables(spark: SparkSession, base_dir: str) -> MonitorTables:
    use_utc(spark)
    return MonitorTables(spark, base_dir)


# Ledger -----------------------------------------------------------------

def daily_person_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounds and net, loss and win sums per person and UTC day."""
    return ledger_ops.daily_person_results(_tables(spark, base_dir).ledger)


def provider_daily_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounds, distinct players and net result per provider and UTC day."""
    return ledger_ops.provider_daily_results(_tables(spark, base_dir).ledger)


def top_net_losers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 persons with the largest net loss over the whole ledger."""
    return ledger_ops.top_net_losers(_tables(spark, base_dir).ledger)


def rolling_12h_net(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every round, the person's net result and round count over the trailing 12 hours."""
    return ledger_ops.rolling_net(_tables(spark, base_dir).ledger, hours=12)


def ledger_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows stored more than once, with their copy count."""
    return ledger_ops.ledger_duplicates(_tables(spark, base_dir).ledger)


def ledger_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write ledger rows unfit for loss sums to a quarantine table, with a reason, and return it."""
    return ledger_ops.ledger_rejects(_tables(spark, base_dir).ledger)


def ledger_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily data-quality counts of the ledger (NULLs, sub-cent amounts, extra copies)."""
    return ledger_ops.ledger_quality_report(_tables(spark, base_dir).ledger)


def latest_round_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """One check per person at the time of their latest round."""
    return ledger_ops.latest_round_checks(_tables(spark, base_dir).ledger)


def _evaluate_at_latest_round(t: MonitorTables, policy: LossPolicy = LossPolicy()) -> DataFrame:
    checks = ledger_ops.latest_round_checks(t.ledger).withColumn(
        "message_key", F.col("individual_tax_number"))
    effective = effective_limits(checks, t.limits, policy)
    return evaluate_checks(check_cutoffs(effective, last_alert_ends(t.history), policy), t.ledger, policy)


def latest_round_loss_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every active person decided at their latest round instead of on request."""
    t = _tables(spark, base_dir)
    return alert_rows(_evaluate_at_latest_round(t), "latest_round").select(*ALERT_COLUMNS)


def loss_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each active person's share of their loss limit already lost, banded, before any alert."""
    t = _tables(spark, base_dir)
    return profile.loss_risk_scores(_evaluate_at_latest_round(t), t.history)


def risk_score_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk scores as of every day with stored alerts, against who was alerted on that day."""
    t = _tables(spark, base_dir)
    return backtest.risk_score_backtest(t.ledger, t.limits, t.history)


# Wallet -----------------------------------------------------------------

def settled_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finished wallet rounds settled into ledger-shaped round results."""
    return wallet_ops.settled_rounds(_tables(spark, base_dir).wallet)


def unfinished_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wallet rounds with transactions but no final settlement."""
    return wallet_ops.unfinished_rounds(_tables(spark, base_dir).wallet)


def wallet_ledger_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wallet rounds missing from or disagreeing with the ledger, and ledger rounds unfinished in the wallet."""
    t = _tables(spark, base_dir)
    return wallet_ops.wallet_ledger_reconciliation(t.wallet, t.ledger)


def daily_wallet_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deposits and withdrawals per customer and UTC day."""
    return wallet_ops.daily_wallet_flows(_tables(spark, base_dir).wallet)


def bet_limit_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks whose person's bets since their bet window began exceed their bet limit."""
    t = _tables(spark, base_dir)
    return wallet_ops.personal_limit_alerts(latest_checks(t.messages), t.limits, t.wallet,
                                            "bet", "bets_limit", "bets_time_window")


def deposit_limit_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks whose person's deposits since their deposit window began exceed their deposit limit."""
    t = _tables(spark, base_dir)
    return wallet_ops.personal_limit_alerts(latest_checks(t.messages), t.limits, t.wallet,
                                            "deposit", "deposits_limit", "deposits_time_window")


def settled_loss_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The batch loss decision against rounds settled from the wallet."""
    t = _tables(spark, base_dir)
    policy = LossPolicy()
    effective = effective_limits(latest_checks(t.messages), t.limits, policy)
    settled = wallet_ops.settled_rounds(t.wallet)
    decided = evaluate_checks(check_cutoffs(effective, last_alert_ends(t.history), policy), settled, policy)
    return alert_rows(decided, "settled").select(*ALERT_COLUMNS)


# Providers ----------------------------------------------------------------

def provider_loss_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks whose person lost more than a provider's threshold with that provider."""
    t = _tables(spark, base_dir)
    return providers.provider_loss_alerts(latest_checks(t.messages), t.ledger, t.providers)


# Estimates --------------------------------------------------------------

def approx_players_by_provider_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact rounds and estimated distinct players per provider and day (HyperLogLog++)."""
    return approx.players_by_provider_day(_tables(spark, base_dir).ledger)


def approx_round_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of round results per provider."""
    return approx.round_amount_quantiles(_tables(spark, base_dir).ledger)


def approx_check_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated daily percentiles of how late check messages arrive."""
    return approx.check_lag_quantiles(_tables(spark, base_dir).messages)


def approx_frequent_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons holding at least 1% of all ledger rows, each count within 0.1% of the total."""
    return approx.frequent_players(_tables(spark, base_dir).ledger)


# People -----------------------------------------------------------------

def person_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile row per person seen in the ledger, limits, alert history or checks."""
    t = _tables(spark, base_dir)
    return profile.person_summary(t.ledger, t.limits, t.history, decoded_checks(t.messages))


# Per-round checks ---------------------------------------------------------

def first_breach_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first round time at which each person's trailing net loss exceeded their limit."""
    t = _tables(spark, base_dir)
    return trailing.first_breach_times(t.ledger, t.limits)


def continuous_loss_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts if the loss check ran after every round, each alert restarting the sum."""
    t = _tables(spark, base_dir)
    return trailing.continuous_loss_alerts(t.ledger, t.limits)


def default_limit_simulation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts and alerted persons that other default loss limits and windows would bring."""
    t = _tables(spark, base_dir)
    return trailing.default_limit_simulation(t.ledger, t.limits)


def unchecked_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persons over their loss limit as of a round that ended after their last check."""
    t = _tables(spark, base_dir)
    return trailing.unchecked_breaches(t.ledger, t.limits, decoded_checks(t.messages))


# Sessions and reviews ----------------------------------------------------

def play_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's play sessions with length, net result and deepest loss."""
    return sessions.play_sessions(_tables(spark, base_dir).ledger)


def stored_alert_recheck(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored alerts against the ledger as it stands now."""
    t = _tables(spark, base_dir)
    return review.stored_alert_recheck(t.history, t.ledger)


def alert_aftermath(spark: SparkSession, base_dir: str) -> DataFrame:
    """Play and deposits in the day before and the day after each stored alert."""
    t = _tables(spark, base_dir)
    return review.alert_aftermath(t.history, t.ledger, t.wallet)


def tax_number_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checks that name nobody as written, but a known person once their tax number is cleaned."""
    t = _tables(spark, base_dir)
    return review.tax_number_repairs(decoded_checks(t.messages), t.ledger, t.limits)
