"""Exact top-k search by inner product over an impact-ordered index.

Vectors are quantised to integers. A posting is one component of one vector,
and its impact is the component's size. Postings are grouped into segments by
the leading bit of the impact and processed from the highest segment down, for
all queries of a block at once. After each segment every vector has a partial
score and a proven bound on what is still to come: the lengths of what is left
of the query and of the vector, multiplied. A query stops as soon as no more
than a few vectors can still reach its k-th best score; those are rescored
exactly, in integers. Nothing is cut off without that proof.

Vectors are dealt into shards and queries into blocks; each shard meets each
block in a task of bounded size and returns k rows per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
TOP = 10
SHARD_VECTORS, BLOCK_QUERIES = 8192, 1024
#: A query's search ends when at most this many vectors are left to rescore.
RESCORE = 64


def quantised(embedding: Column) -> Column:
    """floor(SCALE * x) of each component; NULL if any component is NULL or not finite."""
    values = F.transform(embedding, lambda x: x.cast("double"))
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(F.when(~bad, values), lambda x: F.floor(x * SCALE)))


def segments(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The postings from the highest impact down, and the length of what each vector has left after them."""
    size, left = np.abs(vectors), (vectors ** 2).sum(1)
    level = np.frexp(size)[1]
    for leading_bit in range(int(level.max(initial=0)), 0, -1):
        segment = np.where(level == leading_bit, vectors, 0.0)
        left = left - (segment ** 2).sum(1)
        yield segment, np.sqrt(np.maximum(left, 0))


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, top: int) -> pd.DataFrame:
    """The best ``top`` vectors of one shard for each query; ties go to the smaller id, a query never finds itself."""
    partial = np.zeros((len(queries), len(vectors)))
    partial[query_ids[:, None] == ids[None, :]] = -np.inf
    found, active = [], np.arange(len(queries))
    exact_queries, exact_vectors = queries.astype(np.int64), vectors.astype(np.int64)
    lengths, longest = np.sqrt((queries ** 2).sum(1)), np.sqrt((vectors ** 2).sum(1).max(initial=0))
    # No sum of products in doubles is further from the truth than this.
    rounding = 0.5 + 8 * vectors.shape[1] * np.finfo(float).eps * lengths * longest
    last = int(np.frexp(np.abs(vectors).max(initial=0))[1]) <= 0
    for segment, left in segments(vectors) if not last else [(vectors, np.zeros(len(vectors)))]:
        partial[active] += queries[active] @ segment.T
        open_part, exhausted = lengths[active, None] * left[None, :], not left.any()
        lowest = partial[active] - open_part
        kth = np.partition(lowest, -top, axis=1)[:, -top] if len(vectors) > top else np.full(len(active), -np.inf)
        # Rounding must not exclude a vector that ties with the k-th.
        possible = partial[active] + open_part >= (kth - rounding[active])[:, None]
        done = exhausted | (possible.sum(1) <= max(RESCORE, top))
        for q, members in zip(active[done], possible[done], strict=True):
            at = np.flatnonzero(members & (ids != query_ids[q]))
            scores = exact_vectors[at] @ exact_queries[q]
            best = np.lexsort((ids[at], -scores))[:top]
            found.append(pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[at[best]], "score": scores[best]}))
        active = active[~done]
        if not len(active):
            break
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def top_matches(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``top`` highest integer inner products of each query.

    Queries are the rows that ``is_query`` picks, candidates all rows but the
    query's own id. Vectors that are NULL or hold a NULL or non-finite
    component take no part. All vectors must have the same length.
    """
    whole = vectors.select("vec_id", quantised(F.col("embedding")).alias("x"), is_query.alias("is_query")).where("x is not null")
    counts = whole.agg(F.count("*"), F.count(F.when(F.col("is_query"), 1))).first()
    shards, blocks = -(-counts[0] // SHARD_VECTORS) or 1, -(-counts[1] // BLOCK_QUERIES) or 1
    part = F.xxhash64("vec_id")

    def deal(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.select("vec_id", "x", F.pmod(part, F.lit(n_own)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other))

    def find(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(shard):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        matrix = [np.stack(side["x"].to_numpy()).astype(float) for side in (queries, shard)]
        return search(matrix[0], queries["vec_id"].to_numpy(), matrix[1], shard["vec_id"].to_numpy(), top)

    best = (deal(whole.where("is_query"), "block", blocks, "shard", shards).groupBy("shard", "block")
            .cogroup(deal(whole, "shard", shards, "block", blocks).groupBy("shard", "block"))
            .applyInPandas(find, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
