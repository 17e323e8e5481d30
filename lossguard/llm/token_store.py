"""Token ids of a corpus in a compact binary table, and back.

Documents are encoded in the order of their ids and packed into shards of whole
documents. A shard's ids are cut into blocks of fixed size; each block is turned
into four byte planes (all lowest bytes, all second bytes, ...), which compress
far better than whole integers, and each plane is one zstandard frame. The
shard keeps an index of the frames' lengths, so any block can be read alone.

The table is Parquet: Spark commits its files as a whole, on any storage, so a
lost executor leaves no partial shard behind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossguard.llm.text_encoder import library_encoder, packed

END_ID = 2
BLOCK_IDS = 65_536
#: A shard is closed once it holds this many ids.
SHARD_IDS = 1_000_000
PLANES = 4
_SHARD = ("part int, shard int, n_ids long, doc_ids array<long>, lengths array<long>, "
          "frame_bytes array<int>, data binary")


def pack_ids(ids: bytes) -> tuple[list[int], bytes]:
    """Byte planes of each block, compressed: the frames' lengths, and the frames in a row."""
    compress = zstandard.ZstdCompressor(level=1).compress
    frames = []
    for start in range(0, len(ids), 4 * BLOCK_IDS):
        block = np.frombuffer(ids[start:start + 4 * BLOCK_IDS], dtype=np.uint8).reshape(-1, PLANES)
        frames += [compress(np.ascontiguousarray(plane)) for plane in block.T]
    return [len(f) for f in frames], b"".join(frames)


def unpack_ids(frame_bytes: list[int], data: bytes) -> bytes:
    """The ids that ``pack_ids`` packed."""
    decompress = zstandard.ZstdDecompressor().decompress
    ends = np.cumsum(frame_bytes).tolist()
    planes = [np.frombuffer(decompress(data[end - size:end]), dtype=np.uint8)
              for size, end in zip(frame_bytes, ends, strict=True)]
    return b"".join(np.stack(planes[i:i + PLANES], axis=1).tobytes() for i in range(0, len(planes), PLANES))


def write_token_shards(docs: DataFrame, tokenizer_path: str, target: str) -> None:
    """Encode ``docs`` (``doc_id, text``) and write the shards to the new folder ``target``.

    Each document ends with ``END_ID``; a NULL or empty text is that id alone.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = library_encoder(tokenizer_path)
        part, shard, held, doc_ids, lengths = TaskContext.get().partitionId(), 0, bytearray(), [], []
        end = packed([END_ID])

        def close() -> pd.DataFrame:
            frame_bytes, data = pack_ids(bytes(held))
            return pd.DataFrame([(part, shard, len(held) // 4, doc_ids, lengths, frame_bytes, data)],
                                columns=["part", "shard", "n_ids", "doc_ids", "lengths", "frame_bytes", "data"])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].tolist(), encode(batch["text"].fillna("").tolist()), strict=True):
                held += ids + end
                doc_ids.append(doc_id)
                lengths.append(len(ids) // 4 + 1)
                if len(held) >= 4 * SHARD_IDS:
                    yield close()
                    shard, held, doc_ids, lengths = shard + 1, bytearray(), [], []
        if doc_ids:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(pack, _SHARD).write.option("compression", "uncompressed").parquet(target)


def _shard_starts(shards: DataFrame) -> DataFrame:
    """``part, shard, shard_start``: how many ids all shards before each one hold."""
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    # One row for each task that wrote the table.
    before = F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_ids")
    return (shards.select("part", "shard", inside.alias("inside"))
            .join(parts.select("part", before.alias("before")), "part")
            .select("part", "shard", (F.col("before") + F.col("inside")).alias("shard_start")))


def read_token_shards(spark: SparkSession, folder: str, value: Column | None = None) -> DataFrame:
    """``doc_id, start, n_tokens`` and ``ids`` of every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers. A ``value`` made of ``ids`` takes
    their place where they are read, so the ids themselves don't travel.
    """
    shards = spark.read.parquet(folder)

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, ends = unpack_ids(row.frame_bytes, row.data), np.cumsum(row.lengths)
                yield pd.DataFrame({
                    "part": row.part, "shard": row.shard, "doc_id": row.doc_ids, "offset": ends - row.lengths,
                    "ids": [ids[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), row.lengths.tolist(), strict=True)]})

    value = F.col("ids") if value is None else value
    stored = (shards.select("part", "shard", "doc_ids", "lengths", "frame_bytes", "data")
              .mapInPandas(unpack, "part int, shard int, doc_id long, offset long, ids binary")
              .select("part", "shard", "doc_id", "offset", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), value))
    return stored.join(_shard_starts(shards), ["part", "shard"]).select(
        "doc_id", (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", stored.columns[-1])


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every stored document."""
    return read_token_shards(spark, folder, F.crc32("ids").alias("ids_crc32"))
