"""Near-duplicate documents: groups linked by the Jaccard similarity of their word 5-grams.

Documents with the same set of 5-grams (shingles) count as one set, so copies
cost nothing. The join is size-aware:

* Small sets list pairs of shared shingles that stand close together when the
  rarest comes first; two similar sets share such a pair, and unrelated sets
  hardly ever do.
* For large sets the pairs would be too many. They enter the inverted lists of
  their rarest shingles instead.
* The size at which one gives way to the other is the one that makes the fewest
  entries over the whole corpus.

Sets that meet in a list or pair form a neighbourhood. Only there are whole sets
compared, by scanning the neighbourhood's inverted lists, and only enough links
come out to hold each group together, never all pairs.

To find rare shingles without counting all of them, each set is represented by
its ``SKETCH`` smallest shingle hashes. Of the smallest hashes of two similar
sets' union each is shared with a probability of the similarity, so fewer than
``LEAST_SHARED`` shared ones out of ``SKETCH`` occur once in 10^10 links at the
threshold. Sets up to ``WHOLE`` shingles are compared in full at this step too.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossguard.llm.components import connected_components
from lossguard.llm.texts import let, lower_ascii, split_by_id, words
from lossguard.session import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
SKETCH = 48
LEAST_SHARED = 15
WHOLE = SKETCH * SIMILAR_PERCENT // 100
#: Shingles that one task compares at once; larger neighbourhoods are dealt into blocks.
BLOCK_SHINGLES = 400_000


def shingles(text: Column) -> Column:
    """Sorted hashes of the distinct runs of five words; a shorter text is one run."""

    def runs(w: Column) -> Column:
        starts = F.when(F.size(w) > 0, F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE_WORDS, F.lit(0))))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS))))

    found = let(words(lower_ascii(text)), runs)
    return F.sort_array(F.array_distinct(F.coalesce(found, F.array().cast("array<bigint>"))))


def _sketches(docs: DataFrame) -> DataFrame:
    sketch = let(shingles(F.col("text")), lambda s: F.struct(
        F.size(s).cast("long").alias("n_shingles"), F.xxhash64(s).alias("set_id"),
        F.slice(s, 1, SKETCH).alias("sketch")))
    return docs.select("doc_id", sketch.alias("set")).select("doc_id", "set.*")


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """Sets that may have a partner, with the sketch's shared shingles, rarest first, and how many must match."""
    entries = sets.select("node", "n_shingles", F.explode("sketch").alias("shingle"))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    need = F.when(F.col("n_shingles") <= WHOLE, F.ceil(F.col("n_shingles") * SIMILAR_PERCENT / 100)).otherwise(LEAST_SHARED)
    return (entries.join(shared, "shingle").groupBy("node", "n_shingles")
            .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("rare"))
            .withColumn("need", need.cast("int")).where(F.size("rare") >= F.col("need")))


def _reach() -> Column:
    """How far apart two shingles of a listed pair stand in ``rare``.

    Similar sets have ``need`` shingles in common, in the same order, and only
    the others, ``free`` of them, can stand in between. So fewer than half of
    the gaps between common neighbours are wider than this in either set, and
    at least one gap is narrow enough in both.
    """
    free = F.size("rare") - F.col("need")
    return (F.floor(free / F.greatest(F.floor(F.col("need") / 2), F.lit(1))) + 1).cast("int")


def _pair_limit(possible: DataFrame) -> int:
    """The set size up to which listing pairs makes fewer entries than scanning lists."""
    free = F.size("rare") - F.col("need")
    pairs = _reach() * F.size("rare") - _reach() * (_reach() + 1) / 2
    scanned = F.aggregate(F.slice("rare", F.lit(1), free + 1), F.lit(0).cast("long"), lambda acc, s: acc + s["sets"])
    costs = (possible.groupBy(F.least("n_shingles", F.lit(1000)).alias("size"))
             .agg(F.sum(pairs - scanned).alias("extra")).orderBy("size").collect())
    totals = np.cumsum([0.0, *(float(c["extra"]) for c in costs)])
    best = int(np.argmin(totals))
    return int(costs[best - 1]["size"]) if best else 0


def _neighbourhoods(possible: DataFrame, pair_limit: int) -> DataFrame:
    """``node, component`` of sets that meet in a shared pair or list, directly or through others."""
    free = F.size("rare") - F.col("need")
    # A similar partner of a small set can be larger by this much.
    small = possible.where(F.col("n_shingles") * SIMILAR_PERCENT <= pair_limit * 100)
    pairs = F.flatten(F.transform("rare", lambda x, i: F.transform(
        F.slice("rare", i + 2, _reach()), lambda y: F.xxhash64(x["shingle"], y["shingle"]))))
    keys = small.select("node", F.explode(pairs).alias("key")).union(
        possible.where(F.col("n_shingles") > pair_limit).select(
            "node", F.explode(F.slice("rare", F.lit(1), free + 1)["shingle"]).alias("key")))
    heads = keys.groupBy("key").agg(F.min("node").alias("head"))
    return connected_components(keys.join(heads, "key").where("node != head")
                                .select(F.col("node").alias("a"), F.col("head").alias("b")).distinct())


def _link_sets(sets: pd.DataFrame) -> pd.DataFrame:
    """Links that hold the similar sets of one task together: each set to the first of its group."""
    nodes, sizes = sets["node"].to_numpy(), sets["shingles"].map(len).to_numpy()
    order = np.argsort(nodes, kind="stable")
    nodes, sizes = nodes[order], sizes[order]
    codes = np.unique(np.concatenate(sets["shingles"].to_numpy()[order]), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(nodes)), sizes)
    by_code = np.argsort(codes, kind="stable")
    lists, starts = owner[by_code], np.searchsorted(codes[by_code], np.arange(codes.max() + 2))
    ends, first = np.cumsum(sizes), np.arange(len(nodes))
    for i in range(len(nodes)):
        own = codes[ends[i] - sizes[i]:ends[i]]
        lengths = starts[own + 1] - starts[own]
        scanned = np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(lists[scanned], minlength=len(nodes))
        linked = first[100 * common >= SIMILAR_PERCENT * (sizes + sizes[i] - common)]
        if (linked != linked[0]).any():
            groups = np.unique(linked)
            first[np.isin(first, groups)] = groups[0]
    apart = first != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[apart], "b": nodes[first[apart]]})


def _split_crowded(full: DataFrame, possible: DataFrame, pair_limit: int) -> DataFrame:
    """``full`` with smaller neighbourhoods in place of those that fill more than one block.

    Each block of a neighbourhood meets all others, so what is sent grows with the square of its size.
    Passages that many texts quote chain unlike texts together. A set with too many shingles that no
    other set of the neighbourhood has is similar to none of them; without such sets the chains break.
    """
    crowds = materialize(full.groupBy("component").agg(F.sum(F.size("shingles")).alias("total"))
                         .where(F.col("total") > BLOCK_SHINGLES).select("component"))
    if crowds.isEmpty():
        return full
    crowded = full.join(crowds, "component", "left_semi")
    own = (crowded.select("component", "node", F.explode("shingles").alias("shingle")).groupBy("component", "shingle")
           .agg(F.count("*").alias("sets"), F.min("node").alias("node")).where("sets = 1")
           .groupBy("node").agg(F.count("*").alias("own")))
    common = F.size("shingles") - F.coalesce("own", F.lit(0))
    left = materialize(crowded.join(own, "node", "left").where(100 * common >= SIMILAR_PERCENT * F.size("shingles"))
                       .select("node", "shingles"))
    parts = _neighbourhoods(possible.join(left.select("node"), "node", "left_semi"), pair_limit)
    return materialize(full.join(crowds, "component", "left_anti").unionByName(left.join(parts, "node")))


def _links(docs: DataFrame, possible: DataFrame, pair_limit: int) -> DataFrame:
    """Compare whole sets inside each neighbourhood, block against block."""
    near = materialize(_neighbourhoods(possible, pair_limit).withColumnRenamed("node", "doc_id"))
    likely, _ = split_by_id(docs.select("doc_id", "text"), near)
    full = materialize(likely.join(near, "doc_id")
                       .select(F.col("doc_id").alias("node"), "component", shingles(F.col("text")).alias("shingles"))
                       .dropDuplicates(["node"]))
    full = _split_crowded(full, possible, pair_limit)
    blocks = full.groupBy("component").agg(
        F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (full.join(blocks, "component").withColumn("own", own).withColumn("other", other)
             .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "node", "shingles"))
    return dealt.groupBy("component", "i", "j").applyInPandas(_link_sets, "a long, b long")


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest document id that links reach. A text
    without words, or NULL, has no shingles and is alone. Rows that repeat a
    document id must repeat its text as well. Other columns are ignored.
    """
    sketches = materialize(_sketches(docs))
    sets = sketches.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    possible = materialize(_rare_shingles(sets))
    groups = connected_components(_links(docs, possible, _pair_limit(possible)))
    return (sketches.join(sets.select("set_id", "node"), "set_id", "left").join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of every group of near duplicates, in the columns of ``docs``.

    Of rows that repeat both id and text one stays.
    """
    groups = similar_groups(docs).groupBy("doc_id").agg(
        F.max(F.col("doc_id") != F.col("component_id")).alias("is_other"), F.count("*").alias("rows"))
    # Only texts that may go, or that are there twice, need to travel.
    doubtful = materialize(groups.where("is_other or rows > 1"))
    likely, others = split_by_id(docs, doubtful)
    kept = likely.join(doubtful.where("is_other"), "doc_id", "left_anti").select(docs.columns)
    return kept.dropDuplicates(["doc_id", "text"]).unionByName(others)
