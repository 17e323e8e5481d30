"""The alert history: last alert per person and history reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossguard.functions.messages import alert_json
from lossguard.functions.times import utc_day


def distinct_alerts(history: DataFrame) -> DataFrame:
    """One row per alert id; rows sharing an id are identical copies."""
    return history.dropDuplicates(["event_id"])


def last_alert_ends(history: DataFrame) -> DataFrame:
    """Each person's latest alert end time, with its full precision."""
    return history.groupBy("individual_tax_number").agg(F.max("to_date_time").alias("last_to_date_time"))


def last_alerts(history: DataFrame) -> DataFrame:
    """Each person's latest alert end time (full precision) and number of distinct alerts."""
    return history.groupBy("individual_tax_number").agg(
        F.max("to_date_time").alias("last_to_date_time"),
        F.count_distinct("event_id").alias("alert_count"),
    )


def alert_daily_summary(history: DataFrame) -> DataFrame:
    """Alerts per UTC day of their end: count, persons alerted, total and largest loss."""
    return (
        distinct_alerts(history)
        .groupBy(utc_day(F.col("to_date_time")).alias("alert_day"))
        .agg(
            F.count(F.lit(1)).alias("alert_count"),
            F.count_distinct("individual_tax_number").alias("person_count"),
            F.sum("loss_amount").cast("decimal(38,2)").alias("total_loss"),
            F.max("loss_amount").alias("max_loss"),
        )
    )


def history_duplicates(history: DataFrame) -> DataFrame:
    """Alert ids stored more than once."""
    return (
        history.groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("individual_tax_number").alias("individual_tax_number"))
        .where(F.col("copies") > 1)
        .select("event_id", "individual_tax_number", "copies")
    )


def history_overlaps(history: DataFrame) -> DataFrame:
    """Pairs of one person's alerts whose closed periods share at least one instant.

    An interval join on (person, UTC day): every alert is replicated onto
    the days its period covers, and meets only the alerts of the same person
    that start on one of those days. Each overlapping pair is produced once,
    on the start day of its later-starting alert (ties on start broken by
    id), so the work follows the number of overlaps and never pairs all of a
    person's alerts with each other.
    """
    alerts = distinct_alerts(history).select(
        "individual_tax_number", "event_id", "from_date_time", "to_date_time")
    covering = alerts.select(
        "individual_tax_number",
        F.col("event_id").alias("id_a"),
        F.col("from_date_time").alias("from_a"),
        F.col("to_date_time").alias("to_a"),
        F.explode(F.sequence(utc_day(F.col("from_date_time")),
                             F.greatest(utc_day(F.col("from_date_time")),
                                        utc_day(F.col("to_date_time"))))).alias("day"),
    )
    starting = alerts.select(
        "individual_tax_number",
        F.col("event_id").alias("id_b"),
        F.col("from_date_time").alias("from_b"),
        F.col("to_date_time").alias("to_b"),
        utc_day(F.col("from_date_time")).alias("day"),
    )
    later_start = (F.col("from_b") > F.col("from_a")) | (
        (F.col("from_b") == F.col("from_a")) & (F.col("id_b") > F.col("id_a")))
    pairs = covering.join(starting, ["individual_tax_number", "day"]).where(
        later_start & (F.col("from_b") <= F.col("to_a")))
    start = F.col("from_b")
    end = F.least(F.col("to_a"), F.col("to_b"))
    return pairs.select(
        "individual_tax_number",
        F.least(F.col("id_a"), F.col("id_b")).alias("event_id_a"),
        F.greatest(F.col("id_a"), F.col("id_b")).alias("event_id_b"),
        ((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)).alias("overlap_seconds"),
    )


def history_messages(history: DataFrame) -> DataFrame:
    """Outgoing alert messages re-created from stored history rows, for replay."""
    return distinct_alerts(history).select(
        "event_id",
        F.col("individual_tax_number").alias("key"),
        alert_json(F.col("event_id"), F.col("individual_tax_number"), -F.col("loss_amount"),
                   F.col("from_date_time"), F.col("to_date_time")).alias("value"),
    )
