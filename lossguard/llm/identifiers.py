"""Personal identifiers in text: fixed patterns, and more of them learnt from their contexts.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
form. These and long random strings of hex digits, as in keys and tokens, are
seeds that teach the corpus's own habits: the two words before a seed are a
lexical pattern ("passport no", "token ="). Patterns and the strings that follow them
form a graph. Spark scores both sides in turn: a pattern is as good as the
strings it introduces, a string as good as the best pattern that introduces it.
What confident patterns introduce, and no fixed pattern covers, is marked as an
unseen identifier.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossguard.session import materialize

KINDS = ("email", "ip", "card", "phone")
#: Kind given to identifiers that only their context reveals.
LEARNT = "other"
ROUNDS = 3
#: A pattern counts once it introduces this many different strings, and reveals others from this score on.
MIN_STRINGS, CONFIDENT = 5, 0.8

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
#: A string that may be an identifier: a word with three digits or more.
_CANDIDATE = re.compile(r"(?<!\S)(?=[^\s0-9]*+[0-9][^\s0-9]*+[0-9][^\s0-9]*+[0-9])\S++")
_EDGE = ".,;:!?()[]{}<>\"'"
#: A secret's form: 20 hex digits or more, with at least three digits and three letters among them.
_SECRET = re.compile(r"(?=(?:[a-f]*[0-9]){3})(?=(?:[0-9]*[a-f]){3})[0-9a-f]{20,}|(?=(?:[A-F]*[0-9]){3})(?=(?:[0-9]*[A-F]){3})[0-9A-F]{20,}")
_SPAN = "struct<kind: string, start: int, end: int>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each @ with what may stand before it, as far back as the last match, and a domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _is_card(found: str) -> bool:
    """12 to 19 digits with a valid Luhn check digit."""
    digits = [int(c) for c in found if c not in " -"]
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def find_identifiers(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of what the fixed patterns find, by start, then in the order of ``KINDS``."""
    found = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(p) <= 3 and int(p or "0") <= 255 for p in (p.lstrip("0") for p in m[0].split(".")))]
        found += [("card", *m.span()) for m in _CARD.finditer(text) if 12 <= len(m[0]) <= 37 and _is_card(m[0])]
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text)
                      if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def _context(text: str, start: int) -> str:
    """The two words before a place, without marks next to it, in lower case and with 0 for every digit."""
    size, words = 60, []
    while len(words) <= 2 and size < 2 * start + 60:  # the first word found may be cut
        words = text[max(0, start - size):start].rstrip(_EDGE + " \t\r\n").split()
        size *= 2
    return _DIGIT.sub("0", " ".join(words[-2:]).lower())


def _mentions(text: str, found: list[tuple[str, int, int]]) -> list[tuple[int, int, str, str, bool, bool]]:
    """Start, end, context and text of each string that may be an identifier; whether it is a seed, and found by form."""
    mentions = [(s, e, _context(text, s), text[s:e], True, True) for _, s, e in found]
    taken = [(s, e) for _, s, e in found]
    if _DIGIT.search(text):
        at = 0
        for m in _CANDIDATE.finditer(text):
            start = m.start() + len(m[0]) - len(m[0].lstrip(_EDGE))
            end = m.end() - len(m[0]) + len(m[0].rstrip(_EDGE))
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if start < end and not any(s < end and e > start for s, e in taken[at:at + len(KINDS)]):
                secret = _SECRET.fullmatch(text, start, end) is not None
                mentions.append((start, end, _context(text, start), text[start:end], secret, False))
    return mentions


def _scan_column(text: Column) -> Column:
    """Spans of the fixed patterns, and all mentions that may teach or reveal."""

    @F.pandas_udf(f"found array<{_SPAN}>, mentions array<struct<start: int, end: int, context: string, string: string, seed: boolean, found: boolean>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts.fillna(""):
            found = find_identifiers(value)
            rows.append(([dict(zip(("kind", "start", "end"), f, strict=True)) for f in found],
                         [dict(zip(("start", "end", "context", "string", "seed", "found"), m, strict=True)) for m in _mentions(value, found)]))
        return pd.DataFrame(rows, columns=["found", "mentions"])

    return scan(text)


def confident_contexts(mentions: DataFrame) -> DataFrame:
    """Contexts whose strings are nearly all identifiers, after ``ROUNDS`` rounds of mutual scoring.

    ``mentions`` is ``context, string, seed``. Seeds score 1. A context's score is
    the mean over its different strings; a context with few strings scores 0.
    """
    edges = materialize(mentions.where("context != ''").groupBy("context", F.xxhash64("string").alias("string"))
                        .agg(F.max("seed").alias("seed")))
    strings = edges.groupBy("string").agg(F.max(F.col("seed").cast("double")).alias("score"))
    for step in range(ROUNDS):
        contexts = materialize(edges.join(strings, "string").groupBy("context").agg(
            F.avg("score").alias("quality"), F.count("*").alias("strings"))
            .where((F.col("strings") >= MIN_STRINGS) & (F.col("quality") > 0)))
        if step < ROUNDS - 1:
            strings = (edges.join(contexts, "context", "left").groupBy("string")
                       .agg(F.greatest(F.max(F.col("seed").cast("double")), F.coalesce(F.max("quality"), F.lit(0.0))).alias("score")))
    return contexts.where(F.col("quality") >= CONFIDENT).select("context")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mark_identifiers(docs: DataFrame) -> DataFrame:
    """``doc_id, found, learnt`` for every row: spans by fixed pattern and spans revealed by context.

    Spans are in code points with an exclusive end. NULL and empty texts have
    none. Rows that repeat a document id must repeat its text as well.
    """
    scanned = materialize(docs.select("doc_id", _scan_column(F.col("text")).alias("scan")).select("doc_id", "scan.*"))
    mentions = scanned.select("doc_id", F.inline("mentions"))
    revealed = (mentions.where("not found").join(confident_contexts(mentions), "context")
                .groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct(
                    F.lit(LEARNT).alias("kind"), "start", "end"))).alias("learnt")))
    return scanned.select("doc_id", "found").join(revealed, "doc_id", "left").select(
        "doc_id", "found", F.coalesce("learnt", F.array().cast(f"array<{_SPAN}>")).alias("learnt"))


def identifier_report(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the fixed patterns' spans, and all spans as text."""
    kinds = F.col("found")["kind"]
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    order = F.array_sort(F.concat("found", "learnt"), lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0))
    return mark_identifiers(docs).select(
        "doc_id", *counts, F.sha2(_joined(F.col("found")), 256).alias("base_sha256"), _joined(order).alias("spans"),
        F.size("learnt").cast("long").alias("n_learnt"))
