"""Text operators against brute-force versions, round trips and held-out labels, on small and odd rows."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lossguard.llm import (
    bpe,
    components,
    identifiers,
    jaccard_join,
    line_dedup,
    link_trust,
    quality_model,
    quality_rules,
    source_mix,
    token_store,
    topk_search,
)
from lossguard.llm.text_encoder import TextEncoder

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, size int, line long, node long"


def _docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "x", 1, 2, 3) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    """Made up for the test: near copies, repeated rows, NULL and empty texts, ties, one very long text."""
    rng = random.Random(4)
    vocabulary = ["Ab", "cd", "e,", "fgh", "ij", "k", "lm", "Nop", "é", "日本"]
    rows = []
    for i in range(120):
        lines = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 4))]
        rows.append((i, "\n".join(lines), rng.choice(["a", "a", "a", "b", None])))
    for i in range(120, 180):
        text = rng.choice(rows[:20])[1].split(" ")
        text[rng.randrange(len(text))] = "changed"
        rows.append((i, " ".join(text), "a"))
    rows += [(200, None, "a"), (201, "", None), (202, " \n\t ", "b"), (203, "one", "b"), (204, "one", "b"),
             (205, "word " * 30_000, "c"), (206, rows[0][1], "a"), rows[3], rows[3]]
    return rows


def _shingles(text):
    w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def _groups(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(1)
    links = [(rng.randrange(99), rng.randrange(99)) for _ in range(60)] + [(200 + i, 201 + i) for i in range(40)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {n for a, b in links for n in (a, b) if a != b}
    assert got == _groups([x for x in links if x[0] != x[1]], nodes)


def test_near_duplicate_groups_match_all_pairs(spark, odd_rows):
    sets = {i: _shingles(t) for i, t, _ in odd_rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    groups = _groups(links, sets)
    docs = _docs(spark, odd_rows)
    got = sorted(map(tuple, jaccard_join.similar_groups(docs).collect()))
    assert got == sorted((i, len(sets[i]), groups[i]) for i, _, _ in odd_rows)
    kept = jaccard_join.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def _one_word_apart(a, b):
    first = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[first + 1:] == b[first + 1:] or a[first:] == b[first + 1:] or a[first + 1:] == b[first:]


def test_repeated_lines_match_all_pairs(spark):
    rng = random.Random(2)
    rows = [(i, "\n".join(" ".join(rng.choices("A b c d".split(), k=rng.randint(1, 6))) for _ in range(rng.randint(0, 3))), "a")
            for i in range(150)] + [(500, None, None), (501, "", None)]
    seen, expected = [], set()
    for i, text, _ in rows:
        for n, line in enumerate((text or "").split("\n")):
            words = line.lower().split()
            if words:
                near = any(_one_word_apart(words, s) for s in seen if min(len(words), len(s)) >= 3)
                expected |= {(i, n)} if near or words in seen else set()
                seen.append(words)
    docs = _docs(spark, rows)
    assert {tuple(r) for r in line_dedup.repeated_lines(docs, 3).collect()} == expected
    removed = {r.doc_id: r for r in line_dedup.dedupe_lines(docs, 3).collect()}
    for i, text, _ in rows:
        left = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in expected)
        assert removed[i].text == left and removed[i].removed_lines == sum(d == i for d, _ in expected)


def test_a_document_of_very_many_lines(spark):
    # Made up for the test: each line is its own, but every third one comes again with another last word.
    lines = [" ".join(f"w{i}x{k}" for k in range(8)) + (f" end{i}" if i % 3 == 0 else "") for i in range(30_000)]
    again = [line.rsplit(" ", 1)[0] + " other" for line in lines[::3]]
    (got,) = line_dedup.dedupe_lines(_docs(spark, [(1, "\n".join(lines + again), "a")])).collect()
    assert got.removed_lines == len(again) and got.text == "\n".join(lines)


def test_short_unspaced_and_tabbed_lines_repeat_too(spark):
    # Lines made up for the test; each is followed by whether it repeats an earlier one.
    lines = [("Read more", False), ("read  more", True), ("Read less", False), ("", False), ("", False), (" \t", False),
             ("今天天气很好我们一起去公园散步然后回家吃晚饭", False), ("今天天气很好我们一起去公园散步然后回家吃午饭", True),
             ("二零二零年报告", False), ("二零二一年报告", False),
             ("id\tname\tcity\tstreet\tphone\tmail\tage\tnote", False), ("id\tname\tcity\tstreet\tphone\tmail\tage\ttext", True),
             ("Internationale Umweltschutzorganisationen veröffentlichen 12 Empfehlungen", False),
             ("Internationale Umweltschutzorganisationen veröffentlichen 15 Empfehlungen", True),
             ("https://example.com/a/rather/long/address/of/one/page", False),
             ("https://example.org/another/quite/long/address/of/a/page", False)]
    docs = _docs(spark, [(i, line, "a") for i, (line, _) in enumerate(lines)])
    assert {r.doc_id for r in line_dedup.repeated_lines(docs).collect()} == {i for i, (_, again) in enumerate(lines) if again}


def test_texts_that_lose_lines_stay_where_they_are(spark, monkeypatch):
    sent, real = [], line_dedup.split_by_id

    def split(rows, *ids):
        parts = real(rows, *ids)
        sent.extend(parts[:1] if "text" in rows.columns else [])
        return parts

    monkeypatch.setattr(line_dedup, "split_by_id", split)
    # Made up for the test: all documents end alike, and each begins with a line of its own.
    got = line_dedup.dedupe_lines(_docs(spark, [(i, f"line {i}\nRead more", "a") for i in range(200)])).collect()
    assert {(r.doc_id, r.text) for r in got} == {(i, f"line {i}" if i else "line 0\nRead more") for i in range(200)}
    assert [rows.count() for rows in sent] == [0]


def test_quality_counts_match_plain_python(spark, odd_rows):
    texts = {i: t or "" for i, t, _ in odd_rows}
    got = quality_rules.judge_documents(_docs(spark, odd_rows)).collect()
    assert len(got) == len(odd_rows)
    for r in got:
        w = re.findall(WORD, texts[r.doc_id])
        triples = list(zip(w, w[1:], w[2:]))
        often = collections.Counter(triples)
        repeated = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
        lines = [x for x in texts[r.doc_id].split("\n") if re.search(WORD, x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", texts[r.doc_id])), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))


def test_boilerplate_goes_and_depleted_documents_are_rejected(spark):
    def own(i):
        return " ".join(f"w{i}x{k}" for k in range(60))

    banner = " ".join(f"banner{k}" for k in range(80))
    rows = [(i, f"{own(i)}\nAccept all cookies", "site") for i in range(40)]
    rows += [(100 + i, f"{banner}\n{own(100 + i)[:120]}", "site") for i in range(30)]
    kept = {r.doc_id: r.text for r in quality_rules.keep_good_documents(_docs(spark, rows)).collect()}
    assert set(kept) == {*range(40), 100}
    assert kept[0].endswith("cookies") and kept[1] == own(1) and banner in kept[100]


def test_apportionment_hands_out_the_highest_quotients():
    for targets, blocks in (([53.0, 24.0, 23.0], 7), ([1.0, 1.0, 1.0], 4), ([0.0, 5.0], 3), ([900.0, 60.0, 40.0], 101)):
        plain = [0] * len(targets)
        for _ in range(blocks):
            plain[max(range(len(targets)), key=lambda i: targets[i] / (2 * plain[i] + 1))] += 1
        assert source_mix.apportion(targets, blocks) == plain
        shards = source_mix.shard_quotas(targets, blocks, 2)
        assert np.sum(shards, axis=0).tolist() == plain and all(min(s) >= 0 for s in shards)


def test_mix_meets_its_targets(spark, odd_rows):
    docs = _docs(spark, odd_rows)
    first, again = (sorted(map(tuple, source_mix.mix_sources(docs).collect())) for _ in range(2))
    assert first == again and len(first) == len(odd_rows)
    by_target = collections.defaultdict(int)
    for _, _, size, _, target, taken, shards in first:
        assert 0 <= taken <= 3 * size and len(shards) == -(-taken // max(size, 1))
        by_target[target] += taken
    assert all(abs(taken - target) <= 5 for target, taken in by_target.items())
    assert source_mix.apply_mix(docs).columns == docs.columns


def test_small_source_gets_its_share_of_a_large_mix(spark):
    # Made up for the test: blocks as large as in a corpus of billions of words beside a source of 500.
    rows = [(1, "word " * 500, "a"), *((i, "word " * 50_000, "b") for i in range(2, 12))]
    taken = {r.doc_id: r.taken for r in source_mix.mix_sources(_docs(spark, rows), (1, 1), blocks=100).collect()}
    assert abs(taken[1] - 1500) <= 15 and abs(sum(taken.values()) - 500_500) <= 15


def test_every_shard_has_the_mix_of_the_whole(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SHARD_BLOCKS", 1000)
    rows = [(i, "word " * (1 + i % 7), "ab"[i % 5 == 0]) for i in range(4000)]
    got = source_mix.mix_sources(_docs(spark, rows), (1, 2), blocks=4000).collect()
    words = collections.defaultdict(int)
    for r in got:
        for copy, shard in enumerate(r.shards):
            words[shard, r.target] += min(r.size, r.taken - copy * r.size)
    shards, targets = ({key[i] for key in words} for i in (0, 1))
    assert shards == set(range(max(shards) + 1)) and len(shards) > 3
    full = sorted(shards)[:-1]
    for target in targets:
        share = target / sum(targets)
        for shard in full:
            assert abs(words[shard, target] / sum(words[shard, t] for t in targets) - share) < 0.02


def test_encoding_equals_the_tokenizers_library(spark, odd_rows):
    rng = random.Random(5)
    pieces = ["a", "the", " ", "  ", "\n", "\t", "'s", "é", "👍", "½", "́", "2024", "!!", "<|endoftext|>", "\x85", "　", "ing"]
    rows = odd_rows + [(1000 + i, "".join(rng.choices(pieces, k=9)), "a") for i in range(300)]
    # Words far longer than any real one, made up for the test.
    rows += [(2000 + n, "".join(rng.choices("abcdefgh", k=n)) + " " + "ab" * n, "a") for n in (99, 101, 5000, 20_000)]
    path = bpe.vocabulary_path()
    library = Tokenizer.from_file(path)
    texts = {i: t or "" for i, t, _ in rows}
    ids = {i: np.array(library.encode(t, add_special_tokens=False).ids, dtype="<u4") for i, t in texts.items()}
    encoded = bpe.encode_documents(_docs(spark, rows), path)
    got = encoded.select("doc_id", "ids", bpe.decode_column(F.col("ids"), path).alias("back")).collect()
    assert len(got) == len(rows)
    assert all(bytes(r.ids) == ids[r.doc_id].tobytes() and r.back == texts[r.doc_id] for r in got)
    both = _docs(spark, rows).select("doc_id", bpe.round_trip(F.col("text"), path).alias("r")).collect()
    assert all(bytes(x.r.ids) == ids[x.doc_id].tobytes() and x.r.decoded == texts[x.doc_id] for x in both)


def test_encoder_remembers_each_string_once():
    asked = []
    encoder = TextEncoder(lambda words: asked.extend(words) or [w.encode() for w in words], {})
    assert list(encoder.encode(["ab cd cd. cd", "ab cd"])) == [b"ab cd cd. cd", b"ab cd"]
    assert sorted(asked) == [" ab", " cd", ".", "ab"]
    assert sorted(encoder._known) == [" ab", " cd", " cd.", ".", "ab"]


def test_token_store_round_trip(spark, odd_rows, scratch_dir):
    path = bpe.vocabulary_path()
    library = Tokenizer.from_file(path)
    token_store.write_token_shards(_docs(spark, odd_rows), path, f"{scratch_dir}/shards")
    got = sorted(map(tuple, token_store.token_digests(spark, f"{scratch_dir}/shards").collect()))
    start = 0
    for (doc_id, at, n, crc), (i, text, _) in zip(got, sorted(odd_rows, key=lambda r: r[0]), strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, token_store.END_ID], dtype="<u4")
        assert (doc_id, at, n, crc) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += n


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(size=(400, 8)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0] * 7 + [None]), (902, [float("nan")] * 8)]
    got = collections.defaultdict(list)
    for r in topk_search.top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(vectors * 1024).astype(int)
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:10]
        assert got[q] == [(i, scores[i]) for i in best]
    assert len(got) == 20


def test_scores_of_very_long_vectors_are_exact(spark):
    # Products of these components add up to more than a double can hold exactly.
    rng = random.Random(8)
    vectors = {i: [rng.uniform(-30_000, 30_000) for _ in range(24)] for i in range(300)}
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    got = collections.defaultdict(list)
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    for r in topk_search.top_matches(rows, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append((-r.score, r.vec_id))
    for q in range(0, 300, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        assert got[q] == scores[:10]


def test_url_rules_and_host_verdicts(spark):
    # Hosts made up for the test.
    link = '<a href="https://www.bad.net/es/1">x</a>'
    rows = [(1, "https://Shop.COM/a?b#c", ""), (2, "http://www.example.com/en/x", ""), (3, "http://m.example.com/en/x", ""),
            (4, "https://www.bad.net/es/1", ""), (5, "http://friend.org/", link), (6, "http://plain.org", None),
            (7, None, None), (8, "no scheme", ""), (9, "http://notcom/", "")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in link_trust.judge_urls(pages).collect()}
    assert got == {
        1: ("shop.com", "/a", "com/", "allow"), 2: ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        3: ("m.example.com", "/en/x", "example.com/en/", "block"), 4: ("www.bad.net", "/es/1", "net/es/", "block"),
        5: ("friend.org", "/", None, "block"), 6: ("plain.org", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("notcom", "/", None, "allow")}


def test_internal_links_do_not_shield_a_host(spark):
    # Hosts made up for the test: one link to a blocked host among a hundred to the host's own pages.
    html = '<a href="https://www.bad.net/es/1">x</a>' + '<a href="/own">y</a>' * 100
    pages = spark.createDataFrame([(1, "https://www.bad.net/es/1", ""), (2, "http://friend.org/", html)], "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in link_trust.judge_urls(pages).collect()} == {1: "block", 2: "block"}


def test_identifier_forms_match_the_plain_patterns():
    """Random strings of the characters that matter, made up for the test."""
    rng = random.Random(9)
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def passes(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        if kind == "ip":
            return all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or "0") <= 255 for p in found.split("."))
        if kind == "card":
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    texts = ["".join(rng.choices(["1", "0", "25", "4111", ".", "-", " ", "@", "a", "+", "(", ")", "é"], k=rng.randint(1, 40))) for _ in range(20_000)]
    for text in [*texts, "0" * 5000 + ".1.1.1", "1." * 3000, "1" * 6000]:
        plain = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if passes(k, m[0])]
        assert identifiers.find_identifiers(text) == sorted(plain, key=lambda f: (f[1], list(patterns).index(f[0])))


def test_secrets_teach_their_context(spark):
    # Keys made up for the test.
    rng = random.Random(10)
    keys = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(12)]
    rows = [(i, f'Some text {"x" * i} token = "{key}" and more', "a") for i, key in enumerate(keys)]
    rows += [(50, 'Set token = "QX-482-1377" here', "a"), (51, "The year 2024 and 48213 more", "a")]
    got = {r.doc_id: r.n_learnt for r in identifiers.identifier_report(_docs(spark, rows)).collect()}
    assert got == {**{i: 1 for i in range(12)}, 50: 1, 51: 0}


def test_identifiers_by_form_and_by_context(spark):
    # Identifiers made up for the test.
    text = "Mail a.b@mail.example.com or x@y, call +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.256 10.0.0.1"
    assert [k for k, _, _ in identifiers.find_identifiers(text)] == ["email", "phone", "card", "ip"]
    rows = [(i, f"text {i} contact id: user{i}@mail.example.com end", "a") for i in range(30)]
    rows += [(50, "again contact id: QX-48213-77, end", "a"), (51, "number 48213-77 of many", "a"), (52, None, "a"), (53, "", "a")]
    got = {r.doc_id: r for r in identifiers.identifier_report(_docs(spark, rows)).collect()}
    assert len(got) == len(rows) and got[0].n_email == 1
    assert got[50].spans == "other:18:29" and got[51].spans == "" and got[52].spans == ""
    assert got[53].base_sha256 == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("share", [0.3, 0.8])
def test_class_prior_is_estimated_without_bad_examples(share):
    rng = np.random.default_rng(3)
    def rows(n, middle):
        return rng.normal(middle, 1, (n, 6)).astype(np.float32)
    good, n = rows(3000, 1.5), int(6000 * share)
    unlabelled = rng.permutation(np.concatenate([rows(n, 1.5), rows(6000 - n, -1.5)]))
    assert quality_model.estimate_prior(good, unlabelled) == pytest.approx(share, abs=0.05)


def test_classifier_separates_held_out_documents(spark):
    # Documents made up for the test: plain sentences are good, symbol junk is not.
    rng = random.Random(6)
    words = ["the", "house", "stands", "near", "water", "and", "people", "walk", "there"]
    docs, labels = [], []
    for i in range(400):
        good = i % 4 != 0
        docs.append((i, " ".join(w if good else w + rng.choice(["%%%", "$$$", " |"]) for w in rng.choices(words, k=80)), "a"))
        labels.append((i, int(good)))
    docs += [(900, None, "a"), (901, "", "a")]
    got = quality_model.score_documents(_docs(spark, docs), spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    truth = dict(labels)
    held = [(r.predicted, truth[r.doc_id]) for r in got if r.held_out and r.doc_id in truth]
    assert len(got) == len(docs) and all(0 <= r.score <= 1 for r in got)
    assert sum(p == t for p, t in held) / len(held) > 0.95


def test_empty_tables_give_empty_results(spark, scratch_dir):
    docs = _docs(spark, [])
    path = bpe.vocabulary_path()
    token_store.write_token_shards(docs, path, f"{scratch_dir}/none")
    for result in (quality_rules.judge_documents(docs), quality_rules.keep_good_documents(docs), line_dedup.dedupe_lines(docs),
                   jaccard_join.similar_groups(docs), source_mix.mix_sources(docs), source_mix.apply_mix(docs),
                   identifiers.identifier_report(docs), bpe.encode_documents(docs, path),
                   token_store.token_digests(spark, f"{scratch_dir}/none"),
                   quality_model.score_documents(docs, spark.createDataFrame([], "doc_id long, quality int")),
                   link_trust.judge_urls(spark.createDataFrame([], "page_id long, url string, html string")),
                   topk_search.top_matches(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") > 0)):
        assert result.count() == 0
