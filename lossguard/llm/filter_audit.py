"""How the filters of a corpus act on each other.

Filters are applied one after another, and what a filter removes depends on
those before it. Each filter gets a table of the documents that fail it. For
any set of earlier filters, a later filter's failing documents split in two: a
left anti join with the earlier tables gives those it still removes, and a left
semi join gives those that are gone already. The order among the earlier ones
doesn't matter, so a few sets answer for every order.

Only failing ids travel, once, whatever the number of orders; all sets are
compared where a document's rows meet.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossguard.llm.texts import stored, words

#: Name of the filter that removes a text which a document with a smaller id has too.
DUPLICATE = "E"
_ORDER = "array<struct<filter_order string, step int, filter string, earlier int>>"


def text_filters(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: few words, repeated words, many capitals, symbols."""
    found = words(text)
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(found) < 200,
        "B": 100 * F.size(F.array_distinct(found)) < 50 * F.size(found),
        "C": 100 * capitals > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failing_ids(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``filter, row_id, part, good, toxic`` for each filter a document fails, and ``part, documents`` of all."""
    text = F.coalesce("text", F.lit(""))
    fails = F.filter(F.array(*(F.when(failed, F.lit(name)) for name, failed in text_filters(text).items())), F.isnotnull)
    # A row without an id gets one of its own, which is then stored with it.
    judged = stored(docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), -1 - F.monotonically_increasing_id()).alias("row_id"),
        F.coalesce("source", F.lit("")).alias("part"), fails.alias("fails"), F.sha2(text, 256).alias("digest")), "judged")
    first = judged.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    # Joined by id as well, so a text that many documents share doesn't meet in one task.
    copies = judged.where("doc_id is not null").join(first, ["digest", "doc_id"], "left_anti")
    columns = ["row_id", "doc_id", "part"]
    failures = judged.select(F.explode("fails").alias("filter"), *columns).unionByName(
        copies.select(F.lit(DUPLICATE).alias("filter"), *columns))
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (stored(failures.join(known, "doc_id", "left").drop("doc_id"), "failures"),
            judged.groupBy("part").agg(F.count("*").alias("documents")))


def _orders(filters: str) -> Column:
    """Every order of the filters, step by step; ``earlier`` has a bit for each filter before the step."""
    steps = [{"filter_order": "".join(order), "step": i + 1, "filter": order[i],
              "earlier": sum(1 << filters.index(f) for f in order[:i])}
             for order in permutations(filters) for i in range(len(order))]
    return F.from_json(F.lit(json.dumps(steps)), _ORDER)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, for each source.

    One row per ``part`` (the source, empty for NULL), ``filter_order`` and
    ``step``. Of the part's documents, ``kept`` remain after the step, ``removed``
    go at it, ``redundant`` fail its filter but went earlier, ``unique_fails`` fail
    no other filter, ``good_lost`` and ``toxic_lost`` of the removed ones are
    labelled so, and ``shapley`` sums the filter's removals over all orders. A NULL
    text is empty; without labels nothing counts as lost. Repeated rows count each
    time, and a row without an id is a document that copies nobody. No documents
    give no rows.
    """
    filters = "ABCD" + DUPLICATE
    failures, parts = failing_ids(docs, labels)
    bit = F.element_at(F.create_map(*(F.lit(x) for i, f in enumerate(filters) for x in (f, 1 << i))), F.col("filter"))
    # Dealt by document before the sets are listed: one row travels for each failure.
    placed = failures.withColumn("bit", bit).repartition("row_id")
    sets = F.filter(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1)), lambda s: s.bitwiseAND(F.col("bit")) == 0)
    later = placed.select("row_id", "part", "filter", "good", "toxic", F.explode(sets).alias("earlier"))
    before = placed.select(F.col("row_id").alias("failed_id"), F.col("bit").alias("failed_bit"))
    same = (F.col("row_id") == F.col("failed_id")) & (F.col("earlier").bitwiseAND(F.col("failed_bit")) != 0)
    removed, gone = later.join(before, same, "left_anti"), later.join(before, same, "left_semi")
    key, none = ["part", "filter", "earlier"], F.lit(0).cast("long")
    counts = (removed.groupBy(*key).agg(F.count("*").alias("removed"), none.alias("redundant"),
                                        F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost"))
              .unionByName(gone.groupBy(*key).agg(F.count("*").alias("redundant")), allowMissingColumns=True)
              .groupBy(*key).agg(*(F.sum(c).alias(c) for c in ("removed", "redundant", "good_lost", "toxic_lost"))))
    steps = (parts.select("part", "documents", F.inline(_orders(filters))).join(counts, key, "left")
             .fillna(0, ["removed", "redundant", "good_lost", "toxic_lost"]))
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    by_filter = Window.partitionBy("part", "filter")
    last = F.when(F.col("step") == len(filters), F.col("removed"))
    return steps.select(
        "part", "filter_order", "step", (F.col("documents") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        "redundant", F.max(last).over(by_filter).alias("unique_fails"), "good_lost", "toxic_lost",
        F.sum("removed").over(by_filter).alias("shapley"))
