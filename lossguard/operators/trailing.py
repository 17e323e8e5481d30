"""Loss checks as if run after every round: trailing sums and first breaches.

``first_breach_times`` is declarative: trailing sums are running sums that a
round leaves again once its window has passed.

``continuous_loss_alerts`` adds a reset: after an alert the sum restarts at
the alert, so each decision depends on the previous alert. That is a scan in
time order with a tiny state (the last alert). The per-round totals are
computed declaratively; the scan then runs over time-ordered, range-
partitioned points, so one person's history may span many tasks. A task
starts with an empty state; when a partition continues a person from the
previous one, it is re-run with that partition's final state, until no
starting state changes. Only one small state row per partition ever reaches
Spark's driver.

``default_limit_simulation`` asks the same of many default limits and windows.
One scan carries a state for each of them, so the ledger is read, summed and
sorted once however many defaults are tried.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lossguard.config import LossPolicy
from lossguard.functions.money import breaches, round_away_from_zero
from lossguard.functions.times import MICROS_PER_HOUR
from lossguard.operators.limits import normalized_limits
from lossguard.operators.running import running_sums, running_totals_at, trailing_sums
from lossguard.session import materialize, tasks_for

TAX = "individual_tax_number"
MICRO_UNITS = 1_000_000  # amounts move through the scan as integer millionths
POINTS_PER_TASK = 250_000  # round times one scan task walks through


def _own_rules(limits: DataFrame) -> DataFrame:
    """Each person's own limit and positive window, if any."""
    return normalized_limits(limits).select(
        TAX, F.col("losses_limit").alias("own_limit"),
        F.when(F.col("losses_time_window") > 0, F.col("losses_time_window")).alias("own_hours"))


def _dated(ledger: DataFrame) -> DataFrame:
    """Dated rounds as ``at`` (microseconds) and ``amount``."""
    return ledger.select(TAX, F.unix_micros("result_date").alias("at"), "amount").where("at is not null")


def _with_rules(ledger: DataFrame, limits: DataFrame) -> DataFrame:
    """Dated rounds with the person's own limit and window."""
    return _dated(ledger).join(_own_rules(limits).hint("shuffle_hash"), TAX, "left")


def _after(hours: F.Column) -> F.Column:
    """When a round at ``at`` has left a window of so many hours."""
    return F.col("at") + hours.cast("long") * F.lit(MICROS_PER_HOUR)


def _breaching_points(ledger: DataFrame, limits: DataFrame, policy: LossPolicy, checks: DataFrame | None = None) -> DataFrame:
    """Round times ``d`` at which a person's trailing net loss exceeds their limit.

    With ``checks`` (a person's ``last_check_at``), only times after the last one.
    Rounds that cannot matter are left out before the sums: those of persons whose
    losses all together stay within the limit, and those that have left the window
    by the last check.
    """
    default_hours, default_limit = F.lit(policy.default_window_hours), F.lit(float(policy.default_limit))
    rounds = _dated(ledger)
    lost = rounds.where("amount < 0").groupBy(TAX).agg(F.sum("amount").alias("lost"))
    persons = lost.join(_own_rules(limits), TAX, "left").select(
        TAX, F.coalesce("own_hours", default_hours).alias("window_hours"), F.coalesce("own_limit", default_limit).alias("loss_limit"),
        "lost").where(breaches(round_away_from_zero(F.col("lost")), F.col("loss_limit"))).drop("lost")
    persons = (persons.withColumn("last_check_at", F.lit(None).cast("timestamp")) if checks is None
               else persons.join(checks, TAX, "left"))
    last_check = F.unix_micros("last_check_at")
    # Rounds that name nobody find no row there; they count together, under the defaults.
    rounds = rounds.join(persons.hint("shuffle_hash"), TAX, "left").where(F.col("loss_limit").isNotNull() | F.col(TAX).isNull())
    rounds = rounds.withColumn("window_hours", F.coalesce("window_hours", default_hours)).select(
        TAX, "at", _after(F.col("window_hours")).alias("until"), F.col("amount").alias("net"),
        F.coalesce("loss_limit", default_limit).alias("loss_limit"), "window_hours", "last_check_at")
    rounds = rounds.where(last_check.isNull() | (F.col("until") > last_check))
    sums = trailing_sums(rounds, [TAX], "at", "until", "net", tasks_for(ledger))
    return sums.where(last_check.isNull() | (F.col("at") > last_check)).select(
        TAX, F.timestamp_micros("at").alias("d"), "loss_limit", "window_hours", "last_check_at",
        round_away_from_zero(F.col("net")).alias("net")).where(breaches(F.col("net"), F.col("loss_limit")))


def first_breach_times(ledger: DataFrame, limits: DataFrame, policy: LossPolicy = LossPolicy()) -> DataFrame:
    """First round time at which each person's trailing net loss exceeds their limit."""
    first = _breaching_points(ledger, limits, policy).groupBy(TAX).agg(
        F.min_by(F.struct("d", "net", "loss_limit", "window_hours"), F.col("d")).alias("f"))
    return first.select(
        TAX, F.col("f.d").alias("first_breach_at"), F.col("f.net").alias("trailing_net"),
        F.col("f.loss_limit").alias("loss_limit"), F.col("f.window_hours").cast("int").alias("window_hours"))


_SCAN_OUT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("rule", T.IntegerType()),
    T.StructField("pid", T.IntegerType()),
    T.StructField(TAX, T.StringType()),
    T.StructField("at_us", T.LongType()),
    T.StructField("cents", T.LongType()),
    T.StructField("after_us", T.LongType()),
    T.StructField("first_tax", T.StringType()),
    T.StructField("reset_us", T.LongType()),
    T.StructField("reset_units", T.LongType()),
])


def _scan(entries: dict, rules: list[tuple[float, int, int]]):
    """Per-partition scan under every rule; ``entries`` maps a partition to its starting state per rule.

    A rule is a default limit, a default window in microseconds and the number
    of the ``lo`` columns that belong to that window.

    The helpers are defined inside, so the whole scan ships to Python
    workers by value.
    """

    def _cents(units: np.ndarray) -> np.ndarray:
        """Whole cents of negative amounts in millionths, rounded away from zero."""
        return -((-units + 9_999) // 10_000)

    def _scan_block(cols: dict, entry):
        """Alerts of one time-ordered block of points, and the state it ends with.

        Vectorised: breaches without a reset are flagged for all rows at once,
        and the loop only jumps from one alert to the next. After an alert at
        time r, rows with d < r + window sum from r instead (the "tethered"
        rows); only that stretch is searched with the alert's own base.
        ``entry`` is (person, r, total up to r) or None. An alert is (person,
        time, cents, time after which its rounds were summed).
        """
        tax, d, w, limit = cols[TAX], cols["d_us"], cols["w_us"], cols["loss_limit"]
        c_d, c_lo = cols["d_units"], cols["lo_units"]
        n = len(d)
        x0 = c_d - c_lo
        cents0 = _cents(x0)
        hits0 = np.flatnonzero((x0 < 0) & (-cents0 / 100 > limit))
        starts = np.flatnonzero(np.r_[True, tax[1:] != tax[:-1]]) if n else np.array([], dtype=int)
        ends = np.r_[starts[1:], n]
        # A person without a breach and without a state from before cannot have an alert.
        busy = set((np.searchsorted(starts, hits0, side="right") - 1).tolist())
        if n and entry is not None and entry[0] == tax[0]:
            busy.add(0)
        alerts, last = [], None
        for person in sorted(busy):
            s, e = starts[person], ends[person]
            state = entry[1:] if s == 0 and entry is not None and entry[0] == tax[s] else None
            i = s
            while i < e:
                if state is not None:
                    r, c_r = state
                    k = i + int(np.searchsorted(d[i:e], r + w[s], side="left"))
                    if k > i:
                        x = c_d[i:k] - c_r
                        cents = _cents(x)
                        hit = np.flatnonzero((x < 0) & (-cents / 100 > limit[i:k]))
                        if len(hit):
                            j = i + int(hit[0])
                            alerts.append((tax[j], int(d[j]), int(cents[hit[0]]), r))
                            state, i = (int(d[j]), int(c_d[j])), j + 1
                            continue
                    if k < e:
                        state = None
                    i = k
                    if i >= e:
                        break
                p = int(np.searchsorted(hits0, i))
                if p == len(hits0) or hits0[p] >= e:
                    break
                j = int(hits0[p])
                alerts.append((tax[j], int(d[j]), int(cents0[j]), int(d[j] - w[j])))
                state, i = (int(d[j]), int(c_d[j])), j + 1
            if e == n and state is not None:
                last = (tax[s], *state)
        return alerts, last

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, pid, first_tax, last_tax, carry = [], None, None, None, {}
        for pdf in batches:
            if pdf.empty:
                continue
            if pid is None:
                pid, first_tax = int(pdf["pid"].iloc[0]), pdf[TAX].iloc[0]
                carry = dict(entries.get(pid, {}))
            shared = {c: pdf[c].to_numpy() for c in (TAX, "d_us", "d_units")}
            own_limit, own_window = pdf["own_limit"], pdf["own_w_us"]
            for rule, (limit, window, j) in enumerate(rules):
                cols = shared | {
                    "loss_limit": own_limit.fillna(limit).to_numpy(), "w_us": own_window.fillna(window).to_numpy("int64"),
                    "lo_units": pdf[f"lo{j}_units"].to_numpy()}
                alerts, carry[rule] = _scan_block(cols, carry.get(rule))
                rows += [("alert", rule, pid, who, at, cents, after, None, None, None)
                         for who, at, cents, after in alerts]
            last_tax = pdf[TAX].iloc[-1]
        if pid is not None:
            for rule in range(len(rules)):
                state = carry[rule]
                state = state[1:] if state is not None and state[0] == last_tax else (None, None)
                rows.append(("state", rule, pid, last_tax, None, None, None, first_tax, *state))
        yield pd.DataFrame(rows, columns=_SCAN_OUT.fieldNames())

    return run


def _scan_points(ledger: DataFrame, limits: DataFrame, windows: list[int]) -> DataFrame:
    """Every round's time with the person's total up to it and up to the start of each default window.

    ``own_limit`` and ``own_w_us`` are NULL where a default applies. Persons
    with their own window have the total at its start under each default window.
    """
    starts = [f"lo{j}_units" for j in range(len(windows))]
    units = (F.col("amount") * F.lit(MICRO_UNITS)).cast("long")

    def event(at: F.Column, column: str) -> F.Column:
        mine = F.lit(column == "d_units")
        return F.struct(at.alias("d_us"), mine.alias("is_round"), F.when(mine, F.col("own_limit")).alias("own_limit"),
                        F.when(mine, F.col("own_hours")).alias("own_hours"),
                        *(F.when(F.lit(c == column), units).alias(c) for c in ["d_units", *starts]))

    passed = [event(F.when(F.col("own_hours").isNull() | F.lit(j == 0), _after(F.coalesce("own_hours", F.lit(hours)))),
                    starts[j]) for j, hours in enumerate(windows)]
    events = _with_rules(ledger, limits).select(TAX, F.inline(F.array(event(F.col("at"), "d_units"), *passed)))
    sums = running_sums(events.where(F.col("d_us").isNotNull()), [TAX], "d_us", ["d_units", *starts],
                        tasks=2 * tasks_for(ledger)).where("is_round")
    return sums.select(
        TAX, "d_us", "d_units", "own_limit", (F.col("own_hours").cast("long") * F.lit(MICROS_PER_HOUR)).alias("own_w_us"),
        *(F.when(F.col("own_hours").isNull(), F.col(c)).otherwise(F.col(starts[0])).alias(c) for c in starts))


def alerts_after_every_round(ledger: DataFrame, limits: DataFrame, policies: Sequence[LossPolicy],
                             partitions: int | None = None) -> DataFrame:
    """The alerts of ``continuous_loss_alerts`` under each of ``policies``, with the time ``after`` which rounds were summed.

    Column ``rule`` is the position of the policy. Of a policy only the
    default limit and the default window count here. ``partitions`` fixes the
    number of scan tasks; by default it follows the number of rounds,
    about ``POINTS_PER_TASK`` per task.
    """
    windows = sorted({p.default_window_hours for p in policies})
    rules = [(float(p.default_limit), p.default_window_hours * MICROS_PER_HOUR, windows.index(p.default_window_hours))
             for p in policies]
    points = _scan_points(ledger, limits, windows)
    if partitions is None:
        partitions = max(1, -(-ledger.count() // POINTS_PER_TASK))
    ordered = materialize(points.repartitionByRange(partitions, TAX, "d_us").sortWithinPartitions(TAX, "d_us"))
    ordered = ordered.withColumn("pid", F.spark_partition_id())

    entries: dict[int, dict[int, tuple]] = {}  # starting states of each partition's latest run
    exits: dict[int, dict[int, object]] = {}   # final states of each partition's latest run
    latest_run: dict[int, int] = {}            # which run holds each partition's final alerts
    runs: list[DataFrame] = []
    todo: list[int] | None = None              # None: every partition
    while True:
        source = ordered if todo is None else ordered.where(F.col("pid").isin(todo))
        out = materialize(source.mapInPandas(_scan(dict(entries), rules), _SCAN_OUT))
        runs.append(out)
        for state in out.where(F.col("kind") == "state").collect():
            exits.setdefault(state.pid, {})[state.rule] = state
            latest_run[state.pid] = len(runs) - 1
        wanted: dict[int, dict[int, tuple]] = {}
        pids = sorted(exits)
        for prev, cur in zip(pids, pids[1:]):
            for rule, before in exits[prev].items():
                first_tax = exits[cur][rule].first_tax
                if before[TAX] == first_tax and before.reset_us is not None:
                    wanted.setdefault(cur, {})[rule] = (
                        first_tax, before.reset_us, before.reset_units)
        todo = [p for p in pids if wanted.get(p) != entries.get(p)]
        if not todo:
            break
        entries = wanted

    alerts = None
    for i, out in enumerate(runs):
        mine = [p for p, run in latest_run.items() if run == i]
        if not mine and alerts is not None:
            continue
        part = out.where((F.col("kind") == "alert") & F.col("pid").isin(mine))
        alerts = part if alerts is None else alerts.unionByName(part)
    return alerts.select(
        "rule", TAX,
        F.timestamp_micros(F.col("at_us")).alias("alert_at"),
        (F.col("cents").cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)").alias("amount"),
        F.timestamp_micros(F.col("after_us")).alias("after"),
    )


def continuous_loss_alerts(ledger: DataFrame, limits: DataFrame, policy: LossPolicy = LossPolicy(),
                           partitions: int | None = None) -> DataFrame:
    """Alerts if the loss check ran after every round, each alert restarting the sum.

    A person's first alert is a breach of the plain trailing sum, so only persons with such a breach are scanned.
    """
    over = materialize(_breaching_points(ledger, limits, policy).select(TAX).distinct())
    ledger = ledger.join(over.hint("shuffle_hash"), TAX, "left_semi")
    alerts = alerts_after_every_round(ledger, limits, [policy], partitions).drop("rule")
    rounds = running_totals_at(ledger.select(TAX, "result_date", "amount"), alerts, [TAX], ["after"], bucket_seconds=3600)
    return rounds.select(TAX, "alert_at", "amount", F.col("after_next").alias("from_date_time"))


def default_limit_simulation(ledger: DataFrame, limits: DataFrame,
                             default_limits: Sequence[float] = (1000, 2000, 3000, 5000),
                             default_windows: Sequence[int] = (6, 12, 24, 48),
                             partitions: int | None = None) -> DataFrame:
    """Alerts, alerted persons and their total loss under each pair of a default limit and window (hours).

    The alerts are those of ``continuous_loss_alerts``. Personal settings still
    win, so a pair only changes the outcome of persons who lack one. Pairs
    without alerts are reported with zeros.
    """
    policies = [LossPolicy(default_limit=limit, default_window_hours=hours)
                for limit in default_limits for hours in default_windows]
    alerts = alerts_after_every_round(ledger, limits, policies, partitions)
    persons = alerts.groupBy("rule", TAX).agg(F.count(F.lit(1)).alias("n"), F.sum(F.abs("amount")).alias("loss"))
    totals = persons.groupBy("rule").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("persons"), F.sum("loss").alias("loss"))
    pairs = ledger.sparkSession.createDataFrame(
        [(i, float(p.default_limit), p.default_window_hours) for i, p in enumerate(policies)],
        "rule int, default_limit double, default_window_hours int")
    return pairs.join(totals, "rule", "left").select(
        "default_limit", "default_window_hours",
        F.coalesce("n", F.lit(0)).cast("long").alias("alert_count"),
        F.coalesce("persons", F.lit(0)).cast("long").alias("person_count"),
        F.coalesce("loss", F.lit(0)).cast("decimal(38,2)").alias("total_loss"))


def unchecked_breaches(ledger: DataFrame, limits: DataFrame, checks: DataFrame,
                       policy: LossPolicy = LossPolicy()) -> DataFrame:
    """Persons over their loss limit as of a round that ended after their last check.

    The monitor only decides when a check is requested, so no alert could be
    raised for such a round, whether the person was within the limit at the
    last check or over it already. ``first_breach_at`` is the first such round.
    Persons who were never checked count from their first breach. ``checks``
    are decoded check requests.
    """
    last_check = checks.where(F.col(TAX).isNotNull()).groupBy(TAX).agg(
        F.max("check_date_time").alias("last_check_at"))
    missed = _breaching_points(ledger, limits, policy, last_check)
    first = missed.groupBy(TAX).agg(F.min_by(F.struct("d", "net", "loss_limit", "last_check_at"), "d").alias("f"))
    return first.select(TAX, F.col("f.d").alias("first_breach_at"), F.col("f.net").alias("trailing_net"),
                        "f.loss_limit", "f.last_check_at")
