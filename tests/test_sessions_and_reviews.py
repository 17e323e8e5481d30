"""Play sessions and alert reviews against plain loops, and single clauses on made-up rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from builders import at, ledger, limits, message, messages
from rule_model import round_away
from support import data_dir, same_rows

from lossguard.operators.checks import decoded_checks
from lossguard.operators.alerts import history_rows
from lossguard.operators.review import alert_aftermath, stored_alert_recheck, tax_number_repairs
from lossguard.operators.sessions import play_sessions
from lossguard.plans import monitor
from lossguard.sources.tables import MonitorTables

TAX = "individual_tax_number"


def _sessions(rows, gap=dt.timedelta(minutes=30)):
    by_person = defaultdict(lambda: defaultdict(list))
    for tax, when, amount in rows:
        if when is not None:
            by_person[tax][when].append(amount)
    for tax, moments in by_person.items():
        current = None
        for when in sorted(moments):
            if current is None or when - current[2] > gap:
                if current:
                    yield tuple(current)
                current = [tax, when, when, 0, Decimal(0), Decimal(0)]
            current[2], current[3] = when, current[3] + len(moments[when])
            current[4] += sum(a for a in moments[when] if a is not None)
            current[5] = min(current[5], current[4])
        yield tuple(current)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sessions_match_a_plain_loop(spark, scale):
    rounds = MonitorTables(spark, data_dir(scale)).ledger
    expected = list(_sessions([tuple(r) for r in rounds.select(TAX, "result_date", "amount").collect()]))
    for parts in (1, 7):
        assert same_rows([tuple(r) for r in play_sessions(rounds.repartition(parts)).collect()], expected)


def test_session_over_midnight_with_ties_and_exact_breaks(spark):
    midnight = dt.datetime(2024, 1, 3)
    rows = [("a", midnight - dt.timedelta(minutes=50), "-10"), ("a", midnight - dt.timedelta(minutes=20), "5"),
            ("a", midnight + dt.timedelta(minutes=10), "-7"), ("a", midnight + dt.timedelta(minutes=10), "20"),
            ("a", midnight + dt.timedelta(minutes=40, microseconds=1), None), ("a", None, "-99")]
    got = [tuple(r)[3:] for r in play_sessions(ledger(spark, rows)).orderBy("started_at").collect()]
    assert got == [(4, Decimal(8), Decimal(-10)), (1, Decimal(0), Decimal(0))]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recheck_and_aftermath_match_a_plain_loop(spark, scale):
    t = MonitorTables(spark, data_dir(scale))
    rounds, deposits = defaultdict(list), defaultdict(list)
    for tax, when, amount in t.ledger.where("result_date is not null").select(TAX, "result_date", "amount").collect():
        rounds[tax].append((when, amount))
    for r in t.wallet.where("transaction_type = 'deposit' and transaction_date is not null").dropDuplicates(["transaction_id"]).collect():
        deposits[r.customer_id].append((r.transaction_date, r.amount))
    newest = max(when for items in rounds.values() for when, _ in items)
    day, recheck, aftermath = dt.timedelta(hours=24), [], []
    for a in t.history.dropDuplicates(["event_id"]).collect():
        tax, end = a[TAX], a.to_date_time
        found = [amount for when, amount in rounds[tax] if a.from_date_time <= when <= end]
        loss = -round_away(sum((x for x in found if x is not None), Decimal(0))) if found else None
        status = "no_rounds" if not found else "confirmed" if loss == a.loss_amount else "changed"
        recheck.append((a.event_id, tax, len(found), a.loss_amount, loss, status))
        spans = [[x for when, x in items if low < when <= high] for items in (rounds[tax], deposits[tax])
                 for low, high in ((end - day, end), (end, end + day))]
        sums = [sum((x for x in span if x is not None), Decimal(0)) for span in spans]
        aftermath.append((a.event_id, tax, end, len(spans[0]), len(spans[1]), *sums, newest >= end + day))
    assert same_rows([tuple(r) for r in stored_alert_recheck(t.history, t.ledger).collect()], recheck)
    assert same_rows([tuple(r) for r in alert_aftermath(t.history, t.ledger, t.wallet).collect()], aftermath)


def test_fresh_alerts_are_confirmed(spark):
    t = MonitorTables(spark, data_dir("sf0.001"))
    fresh = history_rows(monitor.loss_alerts(spark, data_dir("sf0.001")))
    assert {r.status for r in stored_alert_recheck(fresh, t.ledger).collect()} == {"confirmed"}


def test_tax_numbers_are_cleaned(spark):
    # Numbers made up for the test: spaces, digits of other scripts, lost zeros, and some beyond repair.
    sent = ["0000000042", "42", " 00 0000 0042　", "００００００００４２", "\U0001d7d2\U0001d7d0", "٤٢", "42x", "", "00000000042", "43"]
    rows = [message(number, f"2024-01-02 20:00:{i:02d}", offset=i) for i, number in enumerate(sent)]
    rows += [message("42", "2024-01-02 21:00:00", offset=90), message(None, "2024-01-02 21:00:00", offset=91)]
    got = tax_number_repairs(decoded_checks(messages(spark, rows)), ledger(spark, [("0000000042", at("10:00:00"), "1")]),
                             limits(spark, [("7", None, None)])).collect()
    assert {r.sent_tax_number: r.check_count for r in got} == {sent[1]: 2, sent[2]: 1, sent[3]: 1, sent[4]: 1, sent[5]: 1}
    assert {r.repaired_tax_number for r in got} == {"0000000042"}
    assert max(r.last_check_at for r in got) == at("21:00:00")
