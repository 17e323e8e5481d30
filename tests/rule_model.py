"""A plain-Python model of the loss rule, deciding batches one after another.

It is the literal reading of the rule: for every batch in order, every
check computes its cutoff from the history so far, sums the person's rounds
after it, and alerts; the batch's alerts then join the history. The tests
compare the Spark jobs with it.
"""

from __future__ import annotations

import bisect
import datetime as dt
from collections import defaultdict
from decimal import ROUND_UP, Decimal

DEFAULT_LIMIT = 2000.0
DEFAULT_HOURS = 12


def trunc_second(t: dt.datetime) -> dt.datetime:
    return t.replace(microsecond=0)


def round_away(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_UP)


class Ledger:
    def __init__(self, rows):
        per = defaultdict(list)
        for tax, when, amount in rows:
            if when is not None:
                per[tax].append((when, amount))
        self.times, self.prefix = {}, {}
        for tax, items in per.items():
            items.sort(key=lambda r: r[0])
            self.times[tax] = [w for w, _ in items]
            acc, pref = Decimal(0), [Decimal(0)]
            for _, a in items:
                acc += a if a is not None else Decimal(0)
                pref.append(acc)
            self.prefix[tax] = pref

    def after(self, tax, cutoff, upto=None):
        times = self.times.get(tax, [])
        i = bisect.bisect_right(times, cutoff)
        j = len(times) if upto is None else bisect.bisect_right(times, upto)
        if j <= i:
            return None
        pref = self.prefix[tax]
        return j - i, pref[j] - pref[i], times[i], times[j - 1]


def decide(check, limits, last_alert, ledger, always_reset=False, exact_cutoff=False, bound_at_check=False):
    """Return (count, net, from, to, breach) or None when no rounds count."""
    tax, t = check["individual_tax_number"], check["check_date_time"]
    if tax is None:
        return None
    lim = limits.get(tax, {})
    limit = lim.get("losses_limit") or DEFAULT_LIMIT
    hours = lim.get("losses_time_window") or None
    start = t - dt.timedelta(hours=hours if hours is not None else DEFAULT_HOURS)
    last = last_alert.get(tax)
    if (hours is not None or always_reset) and last is not None:
        start = max(start, last)
    cutoff = start if exact_cutoff else trunc_second(start)
    found = ledger.after(tax, cutoff, t if bound_at_check else None)
    if found is None:
        return None
    count, total, first, latest = found
    net = round_away(total)
    return count, net, first, latest, bool(net < 0 and float(abs(net)) > limit)


def run_batches(batches, limits, history_last, ledger, **policy):
    """``batches``: list of (batch_start, checks); returns alerts as dicts with batch_start."""
    last = dict(history_last)
    out = []
    for batch_start, checks in sorted(batches, key=lambda b: b[0]):
        new = []
        for c in checks:
            d = decide(c, limits, last, ledger, **policy)
            if d and d[4]:
                new.append({"batch_start": batch_start, "message_key": c["message_key"],
                            "individual_tax_number": c["individual_tax_number"],
                            "check_date_time": c["check_date_time"], "amount": d[1],
                            "from_date_time": d[2], "to_date_time": d[3]})
        for a in new:
            prev = last.get(a["individual_tax_number"])
            last[a["individual_tax_number"]] = max(prev, a["to_date_time"]) if prev else a["to_date_time"]
        out.extend(new)
    return out


def per_round(rows, limits, reset: bool):
    """First breach (reset=False) or every alert with restart (reset=True), per person.

    ``rows``: (tax, result_date, amount). Returns a list of
    (tax, at, rounded net, first round time, limit, window hours).
    """
    dated = defaultdict(list)
    for tax, when, amount in rows:
        if when is not None:
            dated[tax].append((when, amount))
    out = []
    for tax, items in dated.items():
        items.sort(key=lambda r: r[0])
        lim = limits.get(tax, {})
        limit = lim.get("losses_limit") or DEFAULT_LIMIT
        hours = lim.get("losses_time_window")
        hours = hours if hours is not None and hours > 0 else DEFAULT_HOURS
        window = dt.timedelta(hours=hours)
        last_reset = None
        for d in sorted({w for w, _ in items}):
            lower = d - window
            if reset and last_reset is not None and last_reset > lower:
                lower = last_reset
            taken = [(w, a) for w, a in items if lower < w <= d]
            total = sum((a for _, a in taken if a is not None), Decimal(0))
            net = round_away(total)
            if net < 0 and float(abs(net)) > limit:
                out.append((tax, d, net, taken[0][0], limit, hours))
                if not reset:
                    break
                last_reset = d
    return out
