"""Looking back at stored alerts, and at checks that could never lead to one."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossguard.functions.money import round_away_from_zero
from lossguard.operators.running import running_totals_at

TAX = "individual_tax_number"
_SUM = "decimal(38,6)"


def stored_alert_recheck(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every stored alert's loss as the ledger has it now, and whether that confirms the alert.

    Later corrections and late rounds change it. The rounds are the person's from
    the alert's first to its last time, both included.
    """
    alerts = history.dropDuplicates(["event_id"]).select(
        TAX, "event_id", "loss_amount", "to_date_time",
        F.timestamp_micros(F.unix_micros("from_date_time") - 1).alias("before"))
    seen = running_totals_at(ledger.select(TAX, "result_date", "amount"), alerts, [TAX], ["before", "to_date_time"])
    rounds = F.greatest(F.col("to_date_time_count") - F.col("before_count"), F.lit(0))
    loss = F.when(rounds > 0, -round_away_from_zero(F.col("to_date_time_sum") - F.col("before_sum"))).cast("decimal(18,2)")
    status = F.when(rounds == 0, "no_rounds").when(loss == F.col("loss_amount"), "confirmed").otherwise("changed")
    return seen.select("event_id", TAX, rounds.cast("long").alias("round_count"), "loss_amount",
                       loss.alias("ledger_loss"), status.alias("status"))


def alert_aftermath(history: DataFrame, ledger: DataFrame, wallet: DataFrame, hours: int = 24) -> DataFrame:
    """Rounds, net result and deposits in the ``hours`` before and after each stored alert's end.

    ``after_complete`` says whether the ledger reaches to the end of that time.
    """
    span = F.make_dt_interval(hours=F.lit(hours))
    end = F.col("to_date_time")
    alerts = history.dropDuplicates(["event_id"]).select(
        TAX, "event_id", end, (end - span).alias("start"), (end + span).alias("stop"))
    times = ["start", "to_date_time", "stop"]
    played = running_totals_at(ledger.select(TAX, "result_date", "amount"), alerts, [TAX], times)
    deposits = wallet.where("transaction_type = 'deposit'").dropDuplicates(["transaction_id"]).select(
        F.col("customer_id").alias(TAX), "transaction_date", "amount")
    paid = running_totals_at(deposits, alerts, [TAX], times, time_col="transaction_date")

    def between(total: str, first: str, last: str, kind: str, name: str) -> Column:
        return (F.col(f"{last}_{total}") - F.col(f"{first}_{total}")).cast(kind).alias(name)

    money = paid.select("event_id", between("sum", "start", "to_date_time", _SUM, "deposits_before"),
                        between("sum", "to_date_time", "stop", _SUM, "deposits_after"))
    newest = F.timestamp_micros(F.lit(ledger.agg(F.unix_micros(F.max("result_date"))).first()[0]).cast("long"))
    return played.join(money, "event_id").select(
        "event_id", TAX, "to_date_time",
        between("count", "start", "to_date_time", "long", "rounds_before"),
        between("count", "to_date_time", "stop", "long", "rounds_after"),
        between("sum", "start", "to_date_time", _SUM, "net_before"),
        between("sum", "to_date_time", "stop", _SUM, "net_after"),
        "deposits_before", "deposits_after", F.coalesce(newest >= F.col("stop"), F.lit(False)).alias("after_complete"))


def cleaned_tax_number(text: Column) -> Column:
    """A tax number without white space, in ASCII digits and with its leading zeros; NULL if it can't be one."""
    digits = [chr(c) for c in range(128, sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Nd"]
    plain = F.translate(F.regexp_replace(text, r"\p{IsWhite_Space}", ""), "".join(digits),
                        "".join(str(unicodedata.digit(d)) for d in digits))
    return F.when(plain.rlike(r"\A[0-9]{1,10}\z"), F.lpad(plain, 10, "0"))


def tax_number_repairs(checks: DataFrame, ledger: DataFrame, limits: DataFrame) -> DataFrame:
    """Tax numbers in checks that nobody has as written, but a known person has once they are cleaned."""
    known = ledger.select(TAX).union(limits.select(TAX)).distinct()
    sent = checks.where(F.col(TAX).isNotNull()).groupBy(TAX).agg(
        F.count("*").alias("check_count"), F.max("check_date_time").alias("last_check_at"))
    unknown = sent.join(known, TAX, "left_anti").select(
        F.col(TAX).alias("sent_tax_number"), cleaned_tax_number(F.col(TAX)).alias(TAX), "check_count", "last_check_at")
    return unknown.join(known, TAX, "left_semi").select(
        "sent_tax_number", F.col(TAX).alias("repaired_tax_number"), "check_count", "last_check_at")
