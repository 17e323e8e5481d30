"""Play sessions: a person's rounds without a longer break between them.

One person may hold a large share of all rounds, so no task walks through a
whole person. Each day of a person is cut into pieces of sessions, and a piece
keeps what is needed to join it to the next: its times, its sum and the lowest
value of its running sum. There are at most as many pieces as breaks fit into a
day, however many rounds were played.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossguard.functions.times import utc_day
from lossguard.session import tasks_for

TAX = "individual_tax_number"
BREAK_MINUTES = 30
_SUM = "decimal(38,6)"


def _starts_anew(start: Column, last_end: Column, minutes: int) -> Column:
    return F.when(F.unix_micros(start) - F.unix_micros(last_end) > minutes * 60_000_000, 1).otherwise(0)


def play_sessions(ledger: DataFrame, break_minutes: int = BREAK_MINUTES) -> DataFrame:
    """One row per session with its times, number of rounds, net result and deepest loss.

    A session ends when more than ``break_minutes`` pass before the person's next
    round. ``deepest_net`` is the lowest value of the running sum from 0 on;
    rounds of one time enter it together. Rounds without a time are left out, and
    a round without an amount counts as a round that changes no sum.
    """
    tasks = tasks_for(ledger)
    moments = (ledger.where(F.col("result_date").isNotNull())
               .select(TAX, utc_day(F.col("result_date")).alias("day"), "result_date", "amount")
               .repartition(tasks, TAX, "day").groupBy(TAX, "day", "result_date")
               .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(_SUM).alias("net"), F.count("*").alias("rounds")))
    day = Window.partitionBy(TAX, "day").orderBy("result_date")
    pieces = (moments.withColumn("anew", _starts_anew(F.col("result_date"), F.lag("result_date").over(day), break_minutes))
              .withColumn("piece", F.sum("anew").over(day))
              .withColumn("running", F.sum("net").over(Window.partitionBy(TAX, "day", "piece").orderBy("result_date")))
              .groupBy(TAX, "day", "piece")
              .agg(F.min("result_date").alias("start"), F.max("result_date").alias("end"), F.sum("rounds").alias("rounds"),
                   F.sum("net").cast(_SUM).alias("net"), F.min("running").alias("lowest"))
              .repartition(tasks, TAX))
    person = Window.partitionBy(TAX).orderBy("start")
    sessions = (pieces.withColumn("anew", _starts_anew(F.col("start"), F.lag("end").over(person), break_minutes))
                .withColumn("session", F.sum("anew").over(person)))
    before = F.sum("net").over(Window.partitionBy(TAX, "session").orderBy("start")) - F.col("net")
    return (sessions.withColumn("lowest", before + F.col("lowest")).groupBy(TAX, "session")
            .agg(F.min("start").alias("started_at"), F.max("end").alias("ended_at"), F.sum("rounds").alias("round_count"),
                 F.sum("net").cast(_SUM).alias("net_amount"),
                 F.least(F.min("lowest"), F.lit(0)).cast(_SUM).alias("deepest_net"))
            .drop("session"))
