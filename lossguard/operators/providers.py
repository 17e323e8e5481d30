"""Loss thresholds per game provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossguard.functions.money import breaches, round_away_from_zero
from lossguard.functions.times import minus_seconds
from lossguard.operators.running import running_totals_at


def active_thresholds(providers: DataFrame) -> DataFrame:
    return providers.where(F.col("window_seconds").isNotNull() & F.col("loss_threshold").isNotNull()) \
        .select("provider_id", "window_seconds", "loss_threshold")


def provider_loss_alerts(latest: DataFrame, ledger: DataFrame, providers: DataFrame) -> DataFrame:
    """Checks whose person lost more than a provider's threshold with that provider.

    Each check is paired only with the providers its person actually played
    (an equi-join through the person's distinct providers), never with the
    whole provider list.
    """
    thresholds = active_thresholds(providers)
    played = ledger.where(F.col("provider_id").isNotNull()).select(
        "individual_tax_number", "provider_id").distinct()
    played = played.join(thresholds, "provider_id")
    checks = latest.where(F.col("individual_tax_number").isNotNull()).select(
        "individual_tax_number", "message_key", "check_date_time")
    probes = checks.join(played, "individual_tax_number").select(
        "individual_tax_number", "provider_id", "message_key", "check_date_time", "loss_threshold",
        minus_seconds(F.col("check_date_time"), F.col("window_seconds")).alias("_start"))
    rounds = ledger.select("individual_tax_number", "provider_id", "result_date", "amount")
    looked = running_totals_at(rounds, probes, ["individual_tax_number", "provider_id"], ["_start"])
    count = F.col("key_count") - F.col("_start_count")
    net = round_away_from_zero(F.col("key_sum") - F.col("_start_sum"))
    return looked.where(count > 0).select(
        "message_key", "individual_tax_number", "provider_id", "check_date_time",
        net.alias("amount"), F.col("_start_next").alias("from_date_time"),
        F.col("key_last").alias("to_date_time"), "loss_threshold",
    ).where(breaches(F.col("amount"), F.col("loss_threshold"))).drop("loss_threshold")
