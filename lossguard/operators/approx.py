"""Cheap estimates with stated error bounds, for dashboards and sizing."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossguard.functions.times import utc_day
from lossguard.operators.checks import check_lateness

# The distinct-count sketch has 2^14 registers: a relative standard error below 1%, and small counts are exact.
SKETCH_BITS = 14
# Quantile sketch accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 1000


def players_by_provider_day(ledger: DataFrame) -> DataFrame:
    """Exact round count and estimated distinct players per provider and UTC day."""
    return (
        ledger.where(F.col("result_date").isNotNull())
        .groupBy("provider_id", utc_day(F.col("result_date")).alias("result_day"))
        .agg(
            F.count(F.lit(1)).alias("round_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("individual_tax_number", SKETCH_BITS)).cast("double")
            .alias("player_estimate"),
        )
    )


def round_amount_quantiles(ledger: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of round results per provider."""
    amounts = ledger.where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return amounts.groupBy("provider_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "provider_id", "n",
        *[F.col("_q")[i].cast("decimal(24,6)").alias(name) for i, name in enumerate(["q50", "q90", "q99"])],
    )


def check_lag_quantiles(messages: DataFrame) -> DataFrame:
    """Daily 50th, 95th and 99th percentile of how late check messages arrive."""
    lags = check_lateness(messages)
    q = F.percentile_approx("lag_seconds", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return lags.groupBy(utc_day(F.col("check_date_time")).alias("check_day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "check_day", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p95", "p99"])])


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary with ``capacity`` counters.

    Merging by adding counters and cutting at the (capacity+1)-th largest
    keeps every count an underestimate by at most n/(capacity+1), where n is
    the number of rows summarised (Agarwal et al., Mergeable Summaries).
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["item"].value_counts(dropna=False)
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        yield pd.DataFrame({"item": counters.index.astype(object), "estimate": counters.values})
    return summarise


def frequent_players(ledger: DataFrame, share: float = 0.01, tolerance: float = 0.001) -> DataFrame:
    """Persons holding at least ``share`` of all ledger rows, each count within ``tolerance`` of N.

    Every task summarises its rows in a bounded sketch; the sketches are
    added per person across tasks. Counts are underestimates by at most
    N/(capacity+1) < tolerance*N/2, so reporting estimates of at least
    (share - tolerance/2)*N keeps every person at ``share`` and drops every
    person below ``share - tolerance``.
    """
    capacity = int(2 / tolerance) + 1
    total = ledger.count()
    sketches = ledger.select(F.col("individual_tax_number").alias("item")).mapInPandas(
        _misra_gries(capacity), "item string, estimate long")
    merged = sketches.groupBy("item").agg(F.sum("estimate").alias("estimate"))
    floor = (share - tolerance / 2) * total
    return merged.where(F.col("estimate") >= F.lit(floor)).select(
        F.col("item").alias("individual_tax_number"), F.col("estimate").cast("double").alias("round_estimate"))
