"""Quality rules: junk statistics of each text, and lines that a host repeats on many documents.

A document fails the base rules when it is too short or mostly made of
repeated word triples. Beyond that, lines are counted across documents: a line
that more than a set share of a host's distinct texts carry is boilerplate, is
removed from all of them but one, and a document that loses most of its text
that way is rejected. Exact copies of a text count once, so a text does not
turn into boilerplate by being copied; the text with the smallest document id
keeps its boilerplate lines, so no line vanishes from a host altogether.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossguard.llm.texts import let, replace_text, words
from lossguard.session import materialize

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityLimits:
    """Fewest words, largest share of words in repeated triples, and the boilerplate limits.

    A line is boilerplate when at least ``min_line_docs`` distinct texts of the
    host and more than ``line_doc_share`` of them carry it. A document is
    depleted when such lines hold more than ``max_lost_share`` of its characters.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_line_docs: int = 20
    line_doc_share: float = 0.10
    max_lost_share: float = 0.5


def repeated_triple_words(tokens: Column) -> Column:
    """Words covered by windows of three words that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted by hash.
        repeated = F.filter(windows, lambda w, j: F.coalesce(w["h"] == F.get(windows, j - 1)["h"], F.lit(False))
                            | F.coalesce(w["h"] == F.get(windows, j + 1)["h"], F.lit(False)))
        starts = F.sort_array(F.transform(repeated, lambda w: w["i"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
            lambda acc: acc["n"])

    def windows(w: Column) -> Column:
        starts = F.when(F.size(w) >= 4, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        return F.sort_array(F.transform(starts, lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))))

    return let(let(tokens, windows), covered).cast("long")


def normal_line(line: Column) -> Column:
    """A line in lower case without white space at its ends: lines equal in this form count as one."""
    return F.btrim(F.lower(line), F.lit(" \t\x0b\f\r"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """One row per document: its host, the text's hash, base counts, and hash and length of each line."""
    text = F.coalesce("text", F.lit(""))
    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    lines = F.transform(with_word, lambda line: F.struct(
        F.xxhash64(normal_line(line)).alias("line"), F.length(line).alias("chars")))
    by_word = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_triple_words(w).alias("n_repeat_words")))
    return docs.select(
        "doc_id", F.col("source").alias("host"), F.xxhash64(text).alias("text_hash"), by_word.alias("by_word"),
        F.length(text).alias("text_chars"),
        F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        let(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        lines.alias("lines")).select("doc_id", "host", "text_hash", "by_word.*", "n_symbols", "n_dup_lines", "text_chars", "lines")


def boilerplate_lines(stats: DataFrame, limits: QualityLimits) -> DataFrame:
    """Lines above the host's limits, with the one text that keeps them."""
    texts = stats.groupBy("host", "text_hash").agg(F.min("doc_id").alias("doc_id"),
                                                   F.first("lines").alias("lines"))
    hosts = texts.groupBy("host").agg(F.count("*").alias("host_texts"))
    counted = (texts.select("host", "text_hash", "doc_id",
                            F.explode(F.array_distinct(F.col("lines.line"))).alias("line"))
               .groupBy("host", "line")
               .agg(F.count("*").alias("line_texts"), F.min_by("text_hash", "doc_id").alias("keeper"))
               .where(F.col("line_texts") >= limits.min_line_docs))
    return (counted.join(hosts, counted["host"].eqNullSafe(hosts["host"]))
            .where(F.col("line_texts") > limits.line_doc_share * F.col("host_texts"))
            .select(counted["host"], "line", "keeper"))


def _lost_lines(stats: DataFrame, limits: QualityLimits) -> DataFrame:
    """Per host and text: the boilerplate lines it loses, and how many characters they hold."""
    common = boilerplate_lines(stats, limits).withColumnsRenamed({"host": "common_host", "line": "common_line"})
    texts = stats.dropDuplicates(["host", "text_hash"]).select(
        "host", "text_hash", F.explode("lines").alias("entry")).select("host", "text_hash", "entry.*")
    return (texts.join(common, texts["host"].eqNullSafe(F.col("common_host"))
                       & (texts["line"] == F.col("common_line")) & (texts["text_hash"] != F.col("keeper")))
            .groupBy("host", "text_hash")
            .agg(F.sum("chars").alias("lost_chars"), F.collect_set("line").alias("lost_lines")))


def judge_documents(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """One row per document with its counts, the base verdict, lost lines and whether it is kept.

    Every row is judged on its own, repeated rows included. A NULL or empty
    text has no words and fails. NULL hosts form one host. Columns of ``docs``
    other than ``doc_id``, ``text`` and ``source`` are ignored.
    """
    stats = materialize(text_statistics(docs))
    lost = _lost_lines(stats, limits).withColumnsRenamed({"host": "lost_host", "text_hash": "lost_text"})
    failed = (F.col("n_words") < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words"))
    return (stats.drop("lines")
            .join(lost, stats["host"].eqNullSafe(F.col("lost_host"))
                  & (stats["text_hash"] == F.col("lost_text")), "left")
            .withColumn("base_failed", failed)
            .withColumn("lost_chars", F.coalesce("lost_chars", F.lit(0)).cast("long"))
            .withColumn("kept", ~F.col("base_failed")
                        & (F.col("lost_chars") <= limits.max_lost_share * F.col("text_chars"))))


def keep_good_documents(docs: DataFrame, limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents that pass, without their boilerplate lines, in the columns of ``docs``."""
    kept = (judge_documents(docs, limits).where("kept")
            .select(F.col("host").alias("kept_host"), F.col("text_hash").alias("kept_text"), "lost_lines")
            .dropDuplicates(["kept_host", "kept_text"]))
    joined = docs.join(kept, docs["source"].eqNullSafe(F.col("kept_host"))
                       & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("kept_text")))
    remaining = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(
        F.col("lost_lines"), F.xxhash64(normal_line(line)))), "\n")
    text = F.when(F.col("lost_lines").isNull(), F.col("text")).otherwise(remaining)
    return replace_text(joined, text).select(docs.columns)
