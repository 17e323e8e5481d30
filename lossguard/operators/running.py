"""Running totals of a time series, looked up at arbitrary probe times.

Most loss questions reduce to "the sum, count, previous and next event of a
person's rounds up to time t", asked at many times t: after a cutoff
(``total - sum_at(cutoff)``), inside a trailing window
(``sum_at(t) - sum_at(t - w)``) or between two bounds. Answering each
question with a range join would pair every probe with every round after
it. Instead this operator computes prefix sums once and looks them up.

A plain ``Window.partitionBy(person)`` would put each person's whole history
in one task, and one person may hold a large share of all rounds. Time is
therefore cut into buckets of ``bucket_seconds``:

1. rounds are reduced to one row per (person, bucket) with sum, count, first
   and last time (map-side partial aggregation, so hot persons are combined
   inside every task before the shuffle);
2. a window over each person's buckets turns these into "everything before
   this bucket" totals; its size is bounded by the time span divided by the
   bucket width, not by the number of rounds;
3. inside the buckets that hold probes, a window over (person, bucket) adds
   the rounds of the probe's own bucket up to the probe time.

Every task therefore holds at most one bucket of one person.

Where every round is a probe, ``running_sums`` is lighter: a trailing sum is a
running sum in which each round is taken away again once its window has passed,
so each round travels twice and nothing is looked up. ``trailing_sums`` gives the
trailing sum alone, for which most rounds travel once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossguard.session import materialize

DEFAULT_BUCKET_SECONDS = 60
SUM_BUCKET_SECONDS = 6 * 3600
TRAILING_BUCKET_SECONDS = 24 * 3600


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    # Any monotone map of time to integers works as a bucket id.
    return F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000))


def running_totals_at(
    facts: DataFrame,
    probes: DataFrame,
    keys: list[str],
    probe_times: list[str],
    *,
    time_col: str = "result_date",
    value_col: str = "amount",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    restrict_to_probe_keys: bool = True,
) -> DataFrame:
    """Look up running totals of ``facts`` at the times named in ``probes``.

    ``facts`` holds ``keys``, ``time_col`` and ``value_col``; rows with a NULL
    time are ignored and NULL values add nothing to sums but count as rows.
    ``probes`` holds ``keys``, one or more time columns ``probe_times`` and any
    payload columns; each probe row must be distinct, and is returned once
    with these columns added for every probe time column ``p``:

    * ``p_sum``: sum of values of the key's facts with time <= p (0 if none);
    * ``p_count``: number of such facts;
    * ``p_last``: greatest fact time <= p;
    * ``p_next``: least fact time > p;

    and, for the key as a whole, ``key_sum``, ``key_count``, ``key_first``
    and ``key_last``. A NULL probe time gives NULL lookups for that column; a
    probe whose only probe time is NULL is dropped.
    """
    payload = [c for c in probes.columns if c not in keys]
    tcol = "_t"
    probe_struct = F.struct(*[F.col(c) for c in payload]) if payload else F.lit(None)

    fact_rows = (
        facts.where(F.col(time_col).isNotNull())
        .select(*keys, F.col(time_col).alias(tcol), F.col(value_col).alias("_v"))
        .withColumn("_b", _bucket(F.col(tcol), bucket_seconds))
    )
    # One row per (probe, probe time column).
    long_parts = []
    for i, p in enumerate(probe_times):
        long_parts.append(probes.select(
            *keys, probe_struct.alias("_probe"), F.lit(i).alias("_side"), F.col(p).alias("_pt")))
    long = long_parts[0]
    for part in long_parts[1:]:
        long = long.unionByName(part)
    long = long.where(F.col("_pt").isNotNull()).withColumn("_b", _bucket(F.col("_pt"), bucket_seconds))
    # The probe rows feed several branches below; write them once instead of
    # re-deriving them (and everything upstream) in each branch.
    long = materialize(long)
    probe_buckets = long.select(*keys, "_b").distinct()
    if restrict_to_probe_keys:
        fact_rows = fact_rows.join(long.select(*keys).distinct(), keys, "left_semi")

    # 1-2. Per-bucket summaries and totals of all earlier buckets.
    # One aggregate over the facts and a marker row per probe: every bucket
    # that holds facts or probes, with the facts' totals.
    markers = long.select(*keys, "_b", F.lit(None).cast("timestamp").alias(tcol),
                          F.lit(None).cast(fact_rows.schema["_v"].dataType).alias("_v"),
                          F.lit(True).alias("_probe_mark"))
    summary = fact_rows.withColumn("_probe_mark", F.lit(None).cast("boolean")).unionByName(markers).groupBy(
        *keys, "_b").agg(
        F.sum("_v").alias("_s"), F.count(tcol).alias("_n"),
        F.min(tcol).alias("_tmin"), F.max(tcol).alias("_tmax"),
        F.max("_probe_mark").alias("_probed"))
    by_key = Window.partitionBy(*keys).orderBy("_b")
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    # "Every later bucket" as a growing frame over the reverse order: Spark
    # recomputes a frame that ends at UNBOUNDED FOLLOWING for every row.
    after = Window.partitionBy(*keys).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    prefix = summary.select(
        *keys, "_b", "_probed",
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_before_s"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before_n"),
        F.max("_tmax").over(before).alias("_before_last"),
        F.min("_tmin").over(after).alias("_after_first"),
        F.coalesce(F.sum("_s").over(whole), F.lit(0)).alias("key_sum"),
        F.coalesce(F.sum("_n").over(whole), F.lit(0)).alias("key_count"),
        F.min("_tmin").over(whole).alias("key_first"),
        F.max("_tmax").over(whole).alias("key_last"),
    ).where(F.col("_probed").isNotNull()).drop("_probed")

    # 3. Inside each probed bucket: facts up to the probe time.
    in_bucket_facts = fact_rows.join(probe_buckets, [*keys, "_b"], "left_semi").select(
        *keys, "_b", F.col(tcol).alias("_ord"), F.lit(0).alias("_is_probe"),
        F.col(tcol), "_v",
        F.lit(None).cast(long.schema["_probe"].dataType).alias("_probe"),
        F.lit(None).cast("int").alias("_side"))
    in_bucket_probes = long.select(
        *keys, "_b", F.col("_pt").alias("_ord"), F.lit(1).alias("_is_probe"),
        F.lit(None).cast("timestamp").alias(tcol),
        F.lit(None).cast(fact_rows.schema["_v"].dataType).alias("_v"),
        "_probe", "_side")
    # Facts at the probe time sort before the probe, so they count as "<= p".
    order = Window.partitionBy(*keys, "_b").orderBy("_ord", "_is_probe")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = Window.partitionBy(*keys, "_b").orderBy(F.desc("_ord"), F.desc("_is_probe")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = in_bucket_facts.unionByName(in_bucket_probes).select(
        *keys, "_b", "_is_probe", "_probe", "_side",
        F.sum("_v").over(upto).alias("_in_s"),
        F.count(tcol).over(upto).alias("_in_n"),
        F.max(tcol).over(upto).alias("_in_last"),
        F.min(tcol).over(from_here).alias("_in_next"),
    ).where(F.col("_is_probe") == 1)

    looked_up = local.join(prefix, [*keys, "_b"], "inner").select(
        *keys, "_probe", "_side",
        (F.col("_before_s") + F.coalesce(F.col("_in_s"), F.lit(0))).alias("_sum"),
        (F.col("_before_n") + F.col("_in_n")).alias("_count"),
        F.coalesce(F.col("_in_last"), F.col("_before_last")).alias("_last"),
        F.coalesce(F.col("_in_next"), F.col("_after_first")).alias("_next"),
        "key_sum", "key_count", "key_first", "key_last",
    )

    key_cols = ["key_sum", "key_count", "key_first", "key_last"]
    if len(probe_times) == 1:
        p = probe_times[0]
        out = looked_up.select(
            *keys, "_probe",
            F.col("_sum").alias(f"{p}_sum"), F.col("_count").alias(f"{p}_count"),
            F.col("_last").alias(f"{p}_last"), F.col("_next").alias(f"{p}_next"), *key_cols)
    else:
        aggs = []
        for i, p in enumerate(probe_times):
            side = F.col("_side") == i
            aggs += [
                F.max(F.when(side, F.col("_sum"))).alias(f"{p}_sum"),
                F.max(F.when(side, F.col("_count"))).alias(f"{p}_count"),
                F.max(F.when(side, F.col("_last"))).alias(f"{p}_last"),
                F.max(F.when(side, F.col("_next"))).alias(f"{p}_next"),
            ]
        aggs += [F.max(c).alias(c) for c in key_cols]
        out = looked_up.groupBy(*keys, "_probe").agg(*aggs)
    return out.select(*keys, *[F.col(f"_probe.{c}").alias(c) for c in payload],
                      *[c for c in out.columns if c not in (*keys, "_probe")])


def running_sums(events: DataFrame, keys: list[str], time_col: str, value_cols: list[str],
                 bucket_seconds: int = SUM_BUCKET_SECONDS, tasks: int | None = None) -> DataFrame:
    """``events`` with each of ``value_cols`` replaced by its running sum over the key's events.

    ``time_col`` holds microseconds; events of the same time count together.
    NULL values add nothing. Each bucket of time starts from the sum of the
    earlier ones, which enters it as one more row, so no task need hold a key's whole history.
    ``tasks`` fixes the number of tasks that sort the buckets.
    """
    start = F.col(time_col) - F.pmod(F.col(time_col), F.lit(bucket_seconds * 1_000_000))
    placed = events.withColumn("_start", start).withColumn("_carried", F.lit(False))
    before = Window.partitionBy(*keys).orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy(*keys, "_start").agg(*(F.sum(c).alias(c) for c in value_cols)).select(
        *keys, "_start", F.col("_start").alias(time_col), F.lit(True).alias("_carried"),
        *(F.sum(c).over(before).alias(c) for c in value_cols))
    upto = Window.partitionBy(*keys, "_start").orderBy(time_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {c: F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in value_cols}
    dealt = placed.unionByName(carried, allowMissingColumns=True)
    if tasks:
        dealt = dealt.repartition(tasks, *keys, "_start")
    return dealt.select(
        "_carried", *(sums.get(c, F.col(c)) for c in events.columns)).where("not _carried").drop("_carried")


def trailing_sums(rounds: DataFrame, keys: list[str], time_col: str, end_col: str, value_col: str, tasks: int,
                  bucket_seconds: int = TRAILING_BUCKET_SECONDS) -> DataFrame:
    """``rounds`` with ``value_col`` replaced by the sum over the key's rounds that count at their time.

    A round counts from ``time_col`` until just before ``end_col``, both in microseconds. It travels to the
    buckets of time in which it begins and ends; of the buckets in between, only the sums do. ``tasks`` is
    the number of tasks that sort the buckets, so what a task sorts need not grow with the table.
    """
    length = F.lit(bucket_seconds * 1_000_000)
    time, end, value = F.col(time_col), F.col(end_col), F.col(value_col)
    first, last = time - F.pmod(time, length), end - F.pmod(end, length)
    edges = rounds.withColumn("_start", F.explode(F.array_distinct(F.array(first, last))))
    between = F.sequence(F.col("_first") + length, F.col("_last") - length, length)
    whole = (rounds.where(last - first > length).groupBy(*keys, first.alias("_first"), last.alias("_last"))
             .agg(F.sum(value).alias(value_col)).select(*keys, value_col, F.explode(between).alias("_start"))
             .groupBy(*keys, "_start").agg(F.sum(value_col).alias(value_col))
             .withColumn(time_col, F.col("_start") - 1))
    dealt = edges.unionByName(whole, allowMissingColumns=True).repartition(tasks, *keys, "_start")
    events = dealt.select("*", F.inline(F.array(
        F.struct(F.greatest(time, F.col("_start")).alias("_at"), value.alias("_change"), (time >= F.col("_start")).alias("_begins")),
        F.struct(end.alias("_at"), (-value).alias("_change"), F.lit(False).alias("_begins")),
    ))).where(F.col("_at") < F.col("_start") + length)
    upto = Window.partitionBy(*keys, "_start").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.coalesce(F.sum("_change").over(upto), F.lit(0)).alias(value_col)
    return events.select("_begins", *(total if c == value_col else F.col(c) for c in rounds.columns)).where("_begins").drop("_begins")
