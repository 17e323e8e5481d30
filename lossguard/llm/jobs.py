"""Named jobs on stored tables: each takes a session and the folder that holds them as ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossguard.llm import (
    bpe,
    fill_middle,
    filter_audit,
    identifiers,
    jaccard_join,
    line_dedup,
    link_trust,
    quality_model,
    quality_rules,
    sequence_packing,
    source_mix,
    token_store,
    topk_search,
)
from lossguard.session import new_work_dir


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page's url by path rules and by its host's place in the link graph."""
    return link_trust.judge_urls(_table(spark, base_dir, "pages"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, exactly or but for a word."""
    return line_dedup.dedupe_lines(_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, from a classifier that learns from good examples only."""
    return quality_model.score_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 vectors with the highest inner product for every hundredth vector."""
    return topk_search.top_matches(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def stored_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store all documents as token ids, read the store back, and digest each document's ids."""
    target = f"{new_work_dir(spark, 'tokens')}/shards"
    token_store.write_token_shards(_table(spark, base_dir, "documents"), bpe.vocabulary_path(), target)
    return token_store.token_digests(spark, target)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all sources to their target weights takes of every document."""
    return source_mix.mix_sources(_table(spark, base_dir, "documents")).drop("text_hash")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return jaccard_join.similar_groups(_table(spark, base_dir, "documents"))


def personal_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of personal identifiers in every document."""
    return identifiers.identifier_report(_table(spark, base_dir, "documents"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Junk statistics of every document and whether the quality rules keep it."""
    judged = quality_rules.judge_documents(_table(spark, base_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "lost_chars")


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    docs = _table(spark, base_dir, "documents")
    coded = docs.select("doc_id", bpe.round_trip(F.col("text"), bpe.vocabulary_path()).alias("coded"))
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training sequence and place of every document's token ids, with a digest of them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = sequence_packing.encode_pieces(_table(spark, base_dir, "documents"), path)
    return sequence_packing.pack_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five filters removes from every source, in every order of the filters."""
    return filter_audit.audit_filters(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def fill_middle_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document as a fill-in-the-middle example, and of the text that it restores to."""
    examples = fill_middle.fill_in_middle(_table(spark, base_dir, "documents"))
    restored = fill_middle.original_text(F.col("text"), F.col("form"))
    return examples.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                           F.sha2("text", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
