"""Pack tokenized documents into as few training sequences of equal capacity as possible.

Long pieces are packed by linear grouping: they are ordered by length, cut into
groups of equal size, and every length is rounded up to the longest of its
group. With so few different lengths, a linear programme over all ways to fill a
sequence says how often to use each way. The actual pieces, which are no longer
than the rounded ones, then take those places, and all other pieces go, longest
first, wherever the least room is left.

Both plans need only how many pieces there are of each length, at most one
number per length up to the capacity, so they are made in one place whatever the
size of the corpus. Spark numbers the pieces of each length in parts, and every
piece finds its place in the plan by its number.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lossguard.llm.text_encoder import lower_case_encoder, packed
from lossguard.llm.texts import stored

CAPACITY = 4096
END_ID = 1
#: Pieces above a quarter of the capacity are long, so a sequence holds three of them at most.
_LONG_SHARE, _LONG_PER_SEQUENCE = 4, 3
#: Groups of long pieces; more waste less by rounding, and cost more to plan.
GROUPS = 64


class Run(NamedTuple):
    """Consecutive pieces, by number, that fill consecutive sequences with ``per`` pieces each from ``offset`` on."""

    first: int
    count: int
    per: int
    sequence: int
    offset: int


def encode_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every document's pieces.

    A document is its ids and ``END_ID``; a NULL or empty text is ``END_ID``
    alone. Only a longer one is cut, into pieces of ``capacity`` ids and a rest.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            ids = lower_case_encoder(tokenizer_path)(texts.fillna("").tolist())
            yield pd.Series([x + packed([END_ID]) for x in ids], dtype=object)

    whole = docs.select("doc_id", encode("text").alias("whole"))
    last = (F.octet_length("whole") / 4).cast("long") - 1
    cut = whole.select("doc_id", "whole", F.posexplode(F.sequence(F.lit(0).cast("long"), last, F.lit(capacity).cast("long")))
                       .alias("piece", "start"))
    ids = F.substring("whole", (F.col("start") * 4 + 1).cast("int"), F.lit(4 * capacity))
    return cut.select("doc_id", "piece", "start", (F.octet_length(ids) / 4).cast("long").alias("length"), ids.alias("ids"))


def cheapest_mix(fillings: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """How often to use each filling so that together they hold ``demand`` with the fewest sequences.

    ``fillings`` has a column for each filling with its pieces of every size. The
    result need not be whole numbers. Simplex method: start from fillings of one
    size each, and exchange one for a better one as long as there is one.
    """
    single = (fillings > 0).sum(axis=0) == 1
    basis = [int(np.argmax(np.where(single, row, 0))) for row in fillings]
    while True:
        used = fillings[:, basis]
        amount = np.linalg.solve(used, demand)
        gain = np.linalg.solve(used.T, np.ones(len(basis))) @ fillings - 1
        best = int(np.argmax(gain))
        if gain[best] < 1e-7:
            break
        change = np.linalg.solve(used, fillings[:, best])
        ratio = np.full(len(basis), np.inf)
        np.divide(np.maximum(amount, 0), change, out=ratio, where=change > 1e-9)
        basis[int(np.argmin(ratio))] = best
    result = np.zeros(fillings.shape[1])
    result[basis] = np.maximum(amount, 0)
    return result


def plan_long_pieces(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> tuple[list[Run], list[tuple[int, int, int]]]:
    """Runs for long pieces, and the pieces they leave over as ``(length, first number, count)``, longest first.

    ``counts`` says how many pieces there are of each length. Pieces are numbered
    from the longest on.
    """
    lengths = sorted(counts, reverse=True)
    firsts = np.cumsum([0, *(counts[n] for n in lengths)])
    rest = [(n, int(first), counts[n]) for n, first in zip(lengths, firsts)]
    long = [chunk for chunk in rest if capacity / _LONG_SHARE < chunk[0] < capacity]
    if not long:
        return [], rest
    begin, end = long[0][1], long[-1][1] + long[-1][2]
    edges = np.unique(np.linspace(begin, end, groups + 1).astype(int))
    size_at = {int(a): lengths[int(np.searchsorted(firsts, a, side="right")) - 1] for a in edges[:-1]}
    # Neighbouring groups of one size count as one.
    starts = [int(a) for i, a in enumerate(edges[:-1]) if i == 0 or size_at[int(a)] != size_at[int(edges[i - 1])]]
    sizes, demand = np.array([size_at[a] for a in starts]), np.diff([*starts, end])
    ways = [way for n in range(1, _LONG_PER_SEQUENCE + 1) for way in combinations_with_replacement(range(len(sizes)), n)
            if sizes[list(way)].sum() <= capacity]
    fillings = np.zeros((len(sizes), len(ways)))
    for number, way in enumerate(ways):
        np.add.at(fillings[:, number], list(way), 1)
    times = np.floor(cheapest_mix(fillings, demand) + 1e-6).astype(int)
    runs, taken, sequence = [], np.zeros(len(sizes), dtype=int), 0
    for way in np.flatnonzero(times).tolist():
        for size in np.flatnonzero(fillings[:, way]).tolist():
            per = int(fillings[size, way])
            count = min(per * int(times[way]), int(demand[size] - taken[size]))
            runs.append(Run(starts[size] + int(taken[size]), count, per, sequence, 0))
            taken[size] += count
        sequence += int(times[way])
    left = [(a + int(t), a + int(d)) for a, t, d in zip(starts, taken, demand)]
    over = [(n, max(first, a), min(first + count, b) - max(first, a)) for n, first, count in long for a, b in left
            if max(first, a) < min(first + count, b)]
    return runs, sorted(over + [chunk for chunk in rest if chunk not in long], reverse=True)


def plan_best_fit(chunks: list[tuple[int, int, int]], fills: dict[int, int], capacity: int) -> list[Run]:
    """Runs that put every piece of ``chunks`` where the least room is left that holds it.

    ``fills`` says how many sequences are filled up to each length; these are
    numbered from the least filled on, and new ones follow.
    """
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)
    sizes: list[int] = []
    runs, sequences = [], 0

    def offer(room: int, sequence: int, count: int) -> None:
        if room and count:
            if not rooms[room]:
                insort(sizes, room)
            rooms[room].append((sequence, count))

    for fill in sorted(fills):
        offer(capacity - fill, sequences, fills[fill])
        sequences += fills[fill]
    for length, number, count in chunks:
        while count:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                new = max(1, count // (capacity // length))
                offer(capacity, sequences, new)
                sequences += new
                continue
            room = sizes[at]
            sequence, free = rooms[room].pop()
            if not rooms[room]:
                del sizes[at]
            per = min(room // length, count)
            used = min(free, count // per)
            runs.append(Run(number, used * per, per, sequence, capacity - room))
            offer(room - per * length, sequence, used)
            offer(room, sequence + used, free - used)
            number, count = number + used * per, count - used * per
    return runs


def _numbered(rows: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """``rows`` with ``number``, which counts the rows of each ``value`` from 0.

    Rows are counted in parts, since one value may hold a large share of them.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(*keys), F.lit(parts)))
    earlier = Window.partitionBy(value).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy(value, "part").agg(F.count("*").alias("rows")).select(
        value, "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(value, "part").orderBy(*keys)) - 1
    return (dealt.withColumn("inside", inside).join(before, [value, "part"])
            .withColumn("number", F.col("before") + F.col("inside")).drop("part", "inside", "before"))


def _counts(rows: DataFrame, value: str) -> dict[int, int]:
    """Rows of each value; there are no more values than ids in a sequence."""
    return {r[0]: r[1] for r in rows.groupBy(value).count().collect()}


def _first_numbers(counts: dict[int, int], descending: bool) -> np.ndarray:
    """For each value, how many rows come before its first one."""
    ordered = sorted(counts, reverse=descending)
    firsts = np.zeros(max(counts, default=0) + 1, dtype=np.int64)
    firsts[ordered] = np.cumsum([0, *(counts[v] for v in ordered)])[:-1]
    return firsts


def _place(runs: list[Run], firsts: np.ndarray, length: Column, number: Column) -> Column:
    """``sequence, offset`` that the runs give a piece; both NULL if none does."""
    first, count, per, sequence, offset = np.array(sorted(runs) or [(-1, 0, 1, 0, 0)], dtype=np.int64).T

    @F.pandas_udf("sequence long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        n = number.to_numpy() + firsts[length.to_numpy()]
        run = np.maximum(np.searchsorted(first, n, side="right") - 1, 0)
        inside = n - first[run]
        found = pd.DataFrame({"sequence": sequence[run] + inside // per[run],
                              "offset": offset[run] + inside % per[run] * length.to_numpy()}, dtype="Int64")
        return found.where(pd.Series(inside < count[run]))

    return place(length, number)


def pack_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each belongs to and its ``offset`` there.

    ``pieces`` has ``doc_id``, ``piece``, ``length`` (1 to ``capacity``) and any
    columns of other names than ``number``, ``part``, ``place``, ``before``,
    ``inside`` and the two new ones. Pieces fill a sequence without gaps from
    offset 0. Repeated rows take a place each. No pieces give no rows.
    """
    columns = pieces.columns
    numbered = stored(_numbered(stored(pieces, "pieces"), "length", ["doc_id", "piece"]), "numbered")
    counts = _counts(numbered, "length")
    firsts = _first_numbers(counts, descending=True)
    runs, rest = plan_long_pieces(counts, capacity)
    placed = stored(numbered.withColumn("place", _place(runs, firsts, F.col("length"), F.col("number"))), "long")
    long = placed.where("place.sequence is not null").withColumn("planned", F.col("place.sequence"))

    # What the actual long pieces leave free decides where the others go.
    filled = stored(long.groupBy("planned").agg(F.sum("length").alias("fill")), "filled")
    fills = _counts(filled, "fill")
    fill_firsts = F.lit(_first_numbers(fills, descending=False).tolist() or [0])
    sequences = _numbered(filled, "fill", ["planned"]).select(
        "planned", (F.element_at(fill_firsts, (F.col("fill") + 1).cast("int")) + F.col("number")).alias("sequence_id"))
    before = Window.partitionBy("planned").orderBy("number", "length").rowsBetween(Window.unboundedPreceding, -1)
    first_part = long.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).join(sequences, "planned")

    others = _place(plan_best_fit(rest, fills, capacity), firsts, F.col("length"), F.col("number"))
    second_part = (placed.where("place.sequence is null").withColumn("place", others)
                   .withColumns({"sequence_id": F.col("place.sequence"), "offset": F.col("place.offset")}))
    return first_part.select(*columns, "sequence_id", "offset").unionByName(second_part.select(*columns, "sequence_id", "offset"))
