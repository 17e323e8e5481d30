"""Texts that only quote the same passage are not compared block against block, and texts without a partner stay where they are."""

from hashlib import sha256
from pathlib import Path

from pyspark.sql import functions as F

from lossguard.llm import jaccard_join


def _quoting_texts(spark):
    """Made-up texts: forty that quote one passage, the last two of them near copies."""
    passage = " ".join(f"quoted{i}" for i in range(44))
    rows = [(n, f"{passage} " + " ".join(f"own{n}x{i}" for i in range(40))) for n in range(39)]
    return spark.createDataFrame([*rows, (39, rows[38][1] + " end")], "doc_id long, text string")


def test_unlike_texts_leave_a_crowded_neighbourhood(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 500)
    docs = _quoting_texts(spark)
    sets = jaccard_join._sketches(docs).withColumnRenamed("doc_id", "node")
    possible = jaccard_join._rare_shingles(sets)
    full = docs.select(F.col("doc_id").alias("node"), F.lit(0).cast("long").alias("component"),
                       jaccard_join.shingles(F.col("text")).alias("shingles"))
    left = jaccard_join._split_crowded(full, possible, 1000)
    assert {r.node for r in left.collect()} == {38, 39}


def test_groups_are_the_same_when_neighbourhoods_are_crowded(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 500)
    groups = {r.doc_id: r.component_id for r in jaccard_join.similar_groups(_quoting_texts(spark)).collect()}
    assert groups == {n: min(n, 38) for n in range(40)}


def _shuffled_bytes(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return sum(path.stat().st_size for folder in folders for path in Path(str(folder)).rglob("shuffle_*.data"))


def test_texts_without_a_copy_are_not_shuffled(spark):
    """Made-up texts of 300 words that nothing else has, and one that comes three times."""
    rows = [(n, " ".join(sha256(b"%d %d" % (n, i)).hexdigest() for i in range(300))) for n in range(400)]
    docs = spark.createDataFrame([*rows, (400, rows[7][1] + " end"), rows[7]], "doc_id long, text string").cache()
    size = sum(len(text) for _, text in rows)
    before = _shuffled_bytes(spark)
    assert sorted(r.doc_id for r in jaccard_join.keep_one_of_each_group(docs).collect()) == list(range(400))
    assert _shuffled_bytes(spark) - before < size / 4
