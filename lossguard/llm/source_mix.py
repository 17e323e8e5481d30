"""Mix sources to target weights by Sainte-Laguë apportionment of equal-token blocks.

Blocks are at most a hundredth of the smallest target, so that a small source
gets its share in a corpus of any size.

Each source's documents form one stream in a seeded random order. The mix is a
row of shards with the same number of equal blocks of words each; every block
goes to the source with the highest quotient target / (2 * blocks so far + 1),
which gives whole-number quotas per shard. Each shard takes the next blocks of
every source's stream up to its quotas, so all shards have the mix of the whole,
and the seed alone decides which documents they hold. A source whose target exceeds its size runs through its stream again, up to
``MAX_REPEATS`` times.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossguard.llm.texts import count_words
from lossguard.session import materialize

MAX_REPEATS = 3
#: Least blocks in the whole mix, as far as there are words: a source's words come within one block of its quota.
BLOCKS = 1_000_000
#: Least blocks in the smallest source's target, as far as there are words.
SOURCE_BLOCKS = 100
#: Least blocks in a shard, and most shards.
SHARD_BLOCKS, SHARDS = 10_000, 100
#: Slices of a source's stream whose sizes are summed first, so that no task holds a whole source.
SLICES = 4096


def target_sizes(sizes: list[int], weights: list[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Share the total size by weight; what a source can't take goes to the others by weight.

    A source takes ``max_repeats`` times its size at most.
    """
    total, caps = float(sum(sizes)), [float(max_repeats * s) for s in sizes]
    full: set[int] = set()
    while True:
        rest = total - sum(caps[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        shares = [caps[i] if i in full else rest * w / weight for i, w in enumerate(weights)]
        over = {i for i in range(len(sizes)) if i not in full and shares[i] > caps[i]}
        if not over:
            return shares
        full |= over


def apportion(targets: list[float], blocks: int) -> list[int]:
    """Sainte-Laguë quotas: the ``blocks`` highest quotients target / (2k + 1), ties to the earlier source.

    Final quotas lie above ``share * (blocks - sources / 2) - 1``, so that many
    are given at once and only the last few one by one.
    """
    shares = np.asarray(targets, dtype=float)
    if blocks <= 0 or shares.sum() <= 0:
        return [0] * len(targets)
    quotas = np.maximum(0, np.floor(shares / shares.sum() * (blocks - len(targets) / 2) - 1)).astype(int)
    while quotas.sum() < blocks:
        quotas[np.argmax(shares / (2 * quotas + 1))] += 1
    return quotas.tolist()


def shard_quotas(targets: list[float], blocks: int, shard_blocks: int = SHARD_BLOCKS) -> list[list[int]]:
    """Blocks that each shard takes from each source.

    Quotas never shrink as the number of blocks grows, so a shard takes what
    the apportionment up to its end has over the one up to its start.
    """
    ends = [*range(shard_blocks, blocks, shard_blocks), blocks]
    totals = [[0] * len(targets), *(apportion(targets, end) for end in ends)]
    return [[b - a for a, b in zip(before, after, strict=True)] for before, after in zip(totals, totals[1:])]


def _block_size(total: int, targets: list[float], blocks: int) -> int:
    """Words in a block: small beside the whole mix and beside every source's target."""
    smallest = min((t for t in targets if t > 0), default=1.0)
    return max(1, min(-(-total // blocks), int(smallest / SOURCE_BLOCKS)))


def _stream_position(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``before``: words of the source ahead of each document in its seeded order.

    Sizes are summed per slice of the order first; only slices meet per source.
    """
    docs = docs.withColumn("place", F.xxhash64(F.lit(seed), "doc_id"))
    docs = docs.withColumn("slice", F.pmod(F.shiftright("place", 40), F.lit(SLICES)))
    slices = docs.groupBy("source_no", "slice").agg(F.sum("size").alias("slice_size"))
    ahead = slices.select("source_no", "slice", (F.sum("slice_size").over(
        Window.partitionBy("source_no").orderBy("slice")) - F.col("slice_size")).alias("slice_before"))
    inside = F.sum("size").over(Window.partitionBy("source_no", "slice").orderBy("place", "doc_id", "text_hash")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    return (docs.withColumn("inside", inside).join(ahead, ["source_no", "slice"])
            .withColumn("before", F.col("slice_before") + F.col("inside")).drop("slice", "inside", "slice_before"))


def mix_sources(docs: DataFrame, weight_cycle: tuple[float, ...] = (1, 2, 3), seed: int = 17,
                blocks: int = BLOCKS) -> DataFrame:
    """Words that the mix takes of each document, repeats counted.

    Sources in code point order, NULL last, weigh as ``weight_cycle`` repeated.
    Returns ``doc_id, text_hash, size, source_size, target, taken, shards`` with a
    row for each row of ``docs``; ``shards`` names the shard (from 0) in which each
    copy of the document begins; rows alike in id and text may swap places. A NULL
    text has size 0 and is never taken. The driver sees one size per source.
    """
    sized = materialize(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"),
                                    count_words(F.col("text")).alias("size")))
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [int(r["size"]) for r in found]
    if not found:
        return sized.select("doc_id", "text_hash", "size", F.lit(0).cast("long").alias("source_size"),
                            F.lit(0.0).alias("target"), F.lit(0).cast("long").alias("taken"),
                            F.array().cast("array<int>").alias("shards"))
    targets = target_sizes(sizes, [weight_cycle[i % len(weight_cycle)] for i in range(len(found))])
    block = _block_size(sum(sizes), targets, blocks)
    count = sum(sizes) // block
    per_shard = shard_quotas(targets, count, max(SHARD_BLOCKS, -(-count // SHARDS)))
    ends = (np.cumsum(np.array(per_shard, dtype=int), axis=0) * block).T.tolist()
    wanted = [min(e[-1], MAX_REPEATS * s) for e, s in zip(ends, sizes, strict=True)]
    plan = docs.sparkSession.createDataFrame(
        [(i, r["source"], *plan) for i, (r, *plan) in enumerate(zip(found, sizes, targets, wanted, ends, strict=True))],
        "source_no int, planned_source string, source_size long, target double, wanted long, shard_ends array<long>")
    placed = _stream_position(sized.join(plan, sized["source"].eqNullSafe(F.col("planned_source"))), seed)
    return placed.withColumn("taken", _taken()).select(
        "doc_id", "text_hash", "size", "source_size", "target", "taken", _shards().alias("shards"))


def _taken() -> Column:
    """Whole passes over the source, and the part of the last pass that meets the document."""
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("wanted") / F.col("source_size"))).otherwise(0)
    rest = F.col("wanted") - passes * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return (passes * F.col("size") + part).cast("long")


def _shards() -> Column:
    """For each copy that the mix takes, the shard whose blocks hold its first word."""
    def shard_of(copy: Column) -> Column:
        place = F.col("before") + copy * F.col("source_size")
        return F.size(F.filter("shard_ends", lambda end: end <= place))

    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    return F.when(F.col("taken") > 0, F.transform(F.sequence(F.lit(0), copies - 1), shard_of)).otherwise(
        F.array().cast("array<int>"))


def apply_mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed corpus in the columns of ``docs``: each document as often as the mix takes it.

    A document that the last block of its source cuts is kept whole, so at
    most one document of each source is longer than its share. Documents that
    the mix leaves out go.
    """
    mixed = (mix_sources(docs, seed=seed).where("taken > 0")
             .groupBy(F.col("doc_id").alias("mixed_id"), F.col("text_hash").alias("mixed_text"))
             .agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("mix_copies")))
    joined = docs.join(mixed, (docs["doc_id"].eqNullSafe(F.col("mixed_id")))
                       & (F.xxhash64(docs["text"]) == F.col("mixed_text")))
    return joined.withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(docs.columns)
