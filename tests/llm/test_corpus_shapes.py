"""Filter audit, fill-in-the-middle and packing against plain Python versions, on small and odd rows."""

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lossguard.llm import fill_middle, filter_audit, sequence_packing

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, source string, part string, form string, length int, step int"


def _docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "x", "y", 1, 2) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Made up for the test: ties, repeated rows, NULL and empty texts, marks, one very long text."""
    rng = random.Random(8)
    vocabulary = ["Ab", "cd", "e,", "fgh", "ij", "NOP", "é", "日本", "a#b", "\n", "\t", "x1"]
    rows = [(i, " ".join(rng.choices(vocabulary[:rng.randint(2, 12)], k=rng.choice([3, 40, 210, 400]))), rng.choice(["a", "a", "b", None]))
            for i in range(150)]
    rows += [(200 + i, rows[i % 7][1], "b") for i in range(20)]
    return rows + [(300, None, "a"), (301, "", None), (302, "a <S> b", "b"), (303, "<", "b"), (304, "word " * 50_000, "c"),
                   (305, " ".join(f"w{i}" for i in range(300)), "d"), rows[3], rows[3]]


def test_examples_match_plain_python_and_restore(spark, rows):
    made = fill_middle.fill_in_middle(_docs(spark, rows))
    got = made.withColumn("back", fill_middle.original_text(made.text, made.form)).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    texts = {i: t or "" for i, t, _ in rows}
    for r in got:
        text = texts[r.doc_id]
        digest = hashlib.sha256(f"1:{r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected = (text, "plain", None, None)
        elif h[3] % 100 < 20:
            expected = (f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(prefix), len(middle))
        else:
            expected = (f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(prefix), len(middle))
        assert (r.text, r.form, r.prefix_chars, r.middle_chars) == expected
        assert r.n_units == len(units) and r.back == text


def test_audit_matches_filters_applied_one_by_one(spark, rows):
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, 320, 2)}
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))

    def failed(i, text):
        w = re.findall(WORD, text)
        tests = {"A": len(w) < 200, "B": 100 * len(set(w)) < 50 * len(w), "D": re.search(r"[#$%&*|]", text),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "E": first[text] < i}
        return {name for name, hit in tests.items() if hit}

    by_part = collections.defaultdict(list)
    for i, text, source in rows:
        by_part[source or ""].append((failed(i, text or ""), *labels.get(i, (False, False))))
    expected, shapley = {}, collections.Counter()
    for part, docs in by_part.items():
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                out = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                shapley[part, f] += len(out)
                expected[part, "".join(order), step] = (
                    len(left), len(out), sum(f in d[0] for d in docs) - len(out), sum(d[0] == {f} for d in docs),
                    sum(d[1] for d in out), sum(d[2] for d in out))
    table = spark.createDataFrame([(i, int(g), int(t)) for i, (g, t) in labels.items()], "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(_docs(spark, rows), table).collect()}
    assert got == {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in expected.items()}


def test_rows_without_an_id_copy_nobody(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = [(None, "same text", "a"), (None, "same text", "a"), (4, "same text", "a"), (5, "same text", "a")]
    got = filter_audit.audit_filters(_docs(spark, rows), none).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.kept, r.removed) for r in got] == [(3, 1)]
    assert fill_middle.fill_in_middle(_docs(spark, rows)).count() == 4


def test_no_documents_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(_docs(spark, []), none).count() == 0
    assert fill_middle.fill_in_middle(_docs(spark, [])).count() == 0
    none = spark.createDataFrame([], "doc_id long, piece int, length long")
    assert sequence_packing.pack_sequences(none).count() == 0


def _check_packing(packed, capacity):
    """Sequences are filled without gaps; returns how many there are."""
    sequences = collections.defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_documents_are_cut_encoded_and_packed(spark, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    odd = rows + [(400, "ΑΣ Σ <|endoftext|> İx\u0301 <|ENDOFTEXT|>", "a")]
    pieces = sequence_packing.encode_pieces(_docs(spark, odd), path)
    packed = sequence_packing.pack_sequences(pieces.withColumn("crc", F.crc32("ids")).drop("ids")).collect()
    expected = []
    for i, text, _ in odd:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        expected += [(i, n, a, len(ids[a:a + 4096]), zlib.crc32(ids[a:a + 4096].tobytes())) for n, a in enumerate(range(0, len(ids), 4096))]
    assert sorted(tuple(r)[:5] for r in packed) == sorted(expected)
    assert _check_packing(packed, 4096) == -(-sum(r.length for r in packed) // 4096)


@pytest.mark.parametrize("low, high, slack", [(1, 4096, 1.03), (1100, 2900, 1.06), (700, 701, 1.01), (2049, 4096, 1.0)])
def test_packing_is_close_to_the_fewest_sequences(spark, low, high, slack):
    lengths = np.random.default_rng(low).integers(low, high + 1, size=3000).tolist()
    table = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    packed = sequence_packing.pack_sequences(table).collect()
    assert sorted(r.length for r in packed) == sorted(lengths)
    # No packing has fewer sequences than pieces that can't share one, nor than the ids fill.
    least = max(-(-sum(lengths) // 4096), sum(n > 2048 for n in lengths), -(-len(lengths) // (4096 // low)))
    assert _check_packing(packed, 4096) <= slack * least


def test_fewest_fillings_are_found():
    # Sizes 5, 4 and 3 in a capacity of 9: 5+4 ten times and 3+3+3 five times hold everything.
    ways = [w for n in (1, 2, 3) for w in itertools.combinations_with_replacement(range(3), n) if sum((5, 4, 3)[i] for i in w) <= 9]
    fillings = np.array([[w.count(size) for w in ways] for size in range(3)], dtype=float)
    assert sequence_packing.cheapest_mix(fillings, np.array([10, 10, 15])).sum() == pytest.approx(15)
