"""Remove lines that repeat an earlier line of the corpus, exactly or but for one word.

Lines are compared as lower-case words between white space; in scripts that put
no spaces between words, each character is a word of its own. Two lines match
when they are equal, however short, or when they are long enough and one word is
substituted, added or missing. The search for the latter joins deletion
neighbourhoods: a line stands for itself and for each variant without one word,
and lines with an equal variant match. Variants are hashes, each worked out in
constant time from the hash of the whole line.

Variants of every line would outgrow the corpus, so they are made only where a
partner is possible: when one word differs, the first words of the line or the
last are the same in both, so lines that share neither end with another are out.
A variant belongs to its earliest line, and a line with an earlier owner goes.
That takes one aggregate and no pairs, however many lines are alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossguard.llm.texts import FILTER_BITS, has_bit, let, replace_text, split_by_id, stored, words

#: In shorter lines one other word makes another statement, so only exact repeats go.
MIN_WORDS = 8
#: Letters of an average word: a line of few but long words is as long as one of ``MIN_WORDS`` words.
WORD_LETTERS = 5
#: A character of a script without spaces between words: Thai, Lao, Burmese, Khmer, Japanese, Chinese.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
#: Sums of hashes wrap here, within the range of a long.
_WRAP = (1 << 61) - 1
#: Bits of one bitmap that Spark's ``bitmap_construct_agg`` makes.
PAGE_BITS = 1 << 15


def _plain(line: Column) -> Column:
    """The line's words in lower case with one space between them, as are characters of scripts without spaces."""
    lower = F.btrim(F.lower(line), F.lit(" \t\x0b\f\r"))
    spaced = F.when(_is_ascii(line), lower).otherwise(F.regexp_replace(lower, UNSPACED, " $0 "))

    def single_spaced(text: Column) -> Column:
        odd = F.startswith(text, F.lit(" ")) | F.endswith(text, F.lit(" ")) | F.contains(text, F.lit("  "))
        for space in "\t\x0b\f\r":
            odd = odd | F.contains(text, F.lit(space))
        return F.when(odd, F.array_join(words(text), " ")).otherwise(text)

    return let(spaced, single_spaced)


def _is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def _letters(w: Column) -> Column:
    return F.length(F.array_join(w, ""))


def _is_long(line: Column, size: Column, letters: Column, min_words: int) -> Column:
    """Whether a line can match another that differs by a word; two unspaced characters count as one word."""
    # Such a character has two bytes more than an ASCII one, so counting them is rarely needed.
    most = (F.octet_length(line) - F.length(line)) / 2
    return ((size - most / 2 >= min_words) | (letters >= min_words * WORD_LETTERS)
            | (size - F.floor(F.regexp_count(line, F.lit(UNSPACED)) / 2) >= min_words))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with its document and number, counted from 0."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "text"))


def _shared_part(length: Column) -> Column:
    """Words at each end by which lines of about this length find each other: at most half of them.

    Half the length is cut to its two leading binary digits, so neighbouring lengths mostly get the same number.
    """
    half = F.greatest(F.floor(length / 2), F.lit(1)).cast("int")
    low_digits = F.greatest(F.length(F.bin(half)) - 2, F.lit(0))
    step = F.pow(F.lit(2), low_digits).cast("int")
    return (half - half % step).cast("int")


def _ends(plain: Column, size: Column) -> Column:
    """Hashes of the line's first words and of its last words, in turn.

    A line with one word more than its partner may have longer ends than the
    other; it then gives the shorter ones as well.
    """
    def ends(n: Column) -> Column:
        return F.array(*(F.xxhash64(n, F.lit(side), F.call_function("substring_index", plain, F.lit(" "), count))
                         for side, count in enumerate((n, -n))))

    def both(own: Column, shorter: Column) -> Column:
        return F.when(own == shorter, ends(own)).otherwise(F.concat(ends(own), ends(shorter)))

    return let(_shared_part(size), lambda own: let(_shared_part(size - 1), lambda shorter: both(own, shorter)))


def _variants(w: Column, start: Column, end: Column, min_words: int) -> Column:
    """The line and what is left without each word from ``start`` to ``end``, as ``kind`` and ``variant`` (a hash).

    With fewer than ``min_words`` words, only a word that holds at most that
    part of the line's letters is left out.

    A text's hash is the sum of the hashes of its neighbouring word pairs, so
    leaving out word i takes away two pairs and adds one. Kind 0 is the whole
    line, kind 1 a shortened one; these two match. Kind 2 is a shortened line
    with the place of the missing word and matches its like: lines that have
    another word there.
    """

    def pair(i: Column, j: Column) -> Column:
        return F.xxhash64(F.get(w, i), F.get(w, j)).bitwiseAND(F.lit(_WRAP))

    def entry(kind: int, variant: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), variant.alias("variant"))

    def from_total(total: Column) -> Column:
        def without(i: Column) -> Column:
            left = (total + 2 * (_WRAP + 1) - pair(i - 1, i) - pair(i, i + 1) + pair(i - 1, i + 1)).bitwiseAND(F.lit(_WRAP))
            return let(left, lambda x: F.array(entry(1, F.xxhash64(F.size(w) - 1, x)), entry(2, F.xxhash64(F.size(w), x, i))))

        whole = F.array(entry(0, F.xxhash64(F.size(w), total)))
        places = F.sequence(start, end)
        minor = let(_letters(w), lambda n: F.filter(places, lambda i: F.length(F.get(w, i)) * min_words <= n))
        return F.concat(whole, F.flatten(F.transform(F.when(F.size(w) >= min_words, places).otherwise(minor), without)))

    total = F.aggregate(F.sequence(F.lit(0), F.size(w)), F.lit(0).cast("long"),
                        lambda acc, i: (acc + pair(i - 1, i)).bitwiseAND(F.lit(_WRAP)))
    return let(total, from_total)


def one_word_apart(a: Column, b: Column) -> Column:
    """True when the word arrays are equal or one word is substituted, added or missing."""

    def tails_match(first: Column) -> Column:
        def tail(w: Column, skip: int) -> Column:
            return F.slice(w, first + skip, F.size(w) + 1)

        return (first == 0) | (tail(a, 1) == tail(b, 1)) | (tail(a, 1) == tail(b, 0)) | (tail(a, 0) == tail(b, 1))

    same = F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return let(F.array_position(same, False).cast("int"), tails_match)


def _marked_lines(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``docs`` with ``marked``, the numbers of the lines that may be in ``places`` (``doc_id, line_no``).

    No line of ``places`` is left out. The bits of a document's lines are all on
    one page of the filter, so texts are read where they are.
    """
    page = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS // PAGE_BITS))

    def bit(line_no: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id", line_no), F.lit(PAGE_BITS))

    pages = stored(places.groupBy(page.alias("filter_page")).agg(
        F.bitmap_construct_agg(bit(F.col("line_no"))).alias("filter_bits")), "lines")
    numbers = F.sequence(F.lit(0), F.size(F.split("text", "\n")) - 1)
    marked = F.when(F.col("filter_bits").isNotNull(), F.filter(numbers, lambda i: has_bit(F.col("filter_bits"), bit(i))))
    return (docs.join(F.broadcast(pages), page == F.col("filter_page"), "left")
            .select(*(docs[c] for c in docs.columns), F.coalesce(marked, F.array().cast("array<int>")).alias("marked")))


def _shared_values(rows: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Values that several rows have in ``column``, and the rows that may have one of them.

    The values travel alone; most rows have one of their own and stay where they are.
    """
    shared = stored(rows.groupBy(column).count().where("count > 1").select(column), "lines")
    return shared, split_by_id(rows, shared, column)[0]


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, line_no`` of each line that repeats an earlier one.

    Earlier means a smaller document id, then a smaller line number. Rows that
    are alike in both have no order among them and stay or go together. Blank
    lines stay. Lines of fewer than ``min_words`` words or so go only for exact repeats.
    """
    def described(plain: Column) -> Column:
        def with_letters(letters: Column) -> Column:
            size = F.length(plain) - letters + 1
            ends = F.when(_is_long(F.col("text"), size, letters, min_words), let(size, lambda n: _ends(plain, n)))
            return F.struct(F.xxhash64(plain).alias("line"), ends.alias("ends"))

        return F.when(plain != "", let(F.length(F.replace(plain, F.lit(" "), F.lit(""))), with_letters))

    lines = _lines(docs).select("doc_id", "line_no", let(_plain(F.col("text")), described).alias("found"))
    # A filter ahead of the write would work out every line's words once more.
    seen = stored(lines, "lines").where("found is not null").select("doc_id", "line_no", "found.*")
    place = F.struct("doc_id", "line_no")
    distinct = stored(seen.groupBy("line").agg(F.min(place).alias("first"), F.first("ends").alias("ends"),
                                               F.count("*").alias("copies")), "lines")

    shared, likely = _shared_values(distinct.select("line", "first", F.posexplode("ends").alias("side", "end")), "end")
    # Where the first words are shared, the differing word is further back, and the other way round.
    wanted = stored(likely.join(shared, "end").groupBy("line", "first").agg(
        F.max(F.col("side") % 2 == 0).alias("same_start"), F.max(F.col("side") % 2 == 1).alias("same_end"))
        .select("first.*", "line", "same_start", "same_end"), "lines")
    # The wanted lines are picked before they become rows, so that a text is split once.
    picked = let(F.split("text", "\n"), lambda all_lines: F.transform("marked", lambda i: F.struct(
        i.alias("line_no"), F.get(all_lines, i).alias("text"))))
    texts = stored(_marked_lines(docs.select("doc_id", "text"), wanted).select("doc_id", F.inline(picked))
                   .join(wanted, ["doc_id", "line_no"]).withColumn("plain", _plain(F.col("text")))
                   .where(F.xxhash64("plain") == F.col("line")).dropDuplicates(["doc_id", "line_no", "line"])
                   .select("line", place.alias("first"), "same_start", "same_end", F.split("plain", " ").alias("words")), "lines")

    least = _shared_part(F.size("words") - 1)
    start = F.when(F.col("same_end"), 0).otherwise(least)
    end = F.size("words") - 1 - F.when(F.col("same_start"), 0).otherwise(least)
    _, variants = _shared_values(texts.select("line", "first", F.inline(_variants(F.col("words"), start, end, min_words))), "variant")
    variants = stored(variants, "lines")
    owners = variants.groupBy("variant").agg(*(
        F.min(F.when(F.col("kind") == kind, F.struct("first", "line"))).alias(f"owner_{kind}") for kind in range(3)))
    partner = F.when(F.col("kind") == 0, F.col("owner_1")).when(F.col("kind") == 1, F.col("owner_0")).otherwise(F.col("owner_2"))
    found = (variants.join(owners, "variant").withColumn("owner", partner).where("first > owner.first")
             .select("line", F.col("owner.line").alias("earlier")).distinct())
    known = texts.select(F.col("line").alias("earlier"), F.col("words").alias("earlier_words"))
    near = (found.join(texts.select("line", "words"), "line").join(known, "earlier")
            .where(one_word_apart(F.col("words"), F.col("earlier_words"))).select("line", F.lit(True).alias("near")))
    again = distinct.where("copies > 1").select("line", "first")
    doomed = stored(near.unionByName(again, allowMissingColumns=True).groupBy("line")
                    .agg(F.max("near").alias("near"), F.max("first").alias("first")), "lines")
    return (split_by_id(seen.select("doc_id", "line_no", "line"), doomed, "line")[0].join(doomed, "line")
            .where(F.col("near") | (place > F.col("first"))).select("doc_id", "line_no"))


def dedupe_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated lines taken out of the texts, and ``removed_lines``, their number.

    Every document stays, even one that has lost all its lines. NULL and empty
    texts stay as they are. Extra columns pass through.
    """
    gone = stored(repeated_lines(docs, min_words), "lines")
    marked = _marked_lines(docs, gone)
    # Only documents with a line that is marked but not gone are joined with their lines.
    wrong = (marked.select("doc_id", F.explode("marked").alias("line_no"))
             .join(gone, ["doc_id", "line_no"], "left_anti").select("doc_id"))
    unsure, sure = split_by_id(marked, wrong)
    lists = gone.groupBy(F.col("doc_id").alias("gone_from")).agg(F.collect_set("line_no").alias("gone_lines"))
    exact = unsure.join(lists, unsure["doc_id"] == F.col("gone_from"), "left").drop("gone_from", "marked")
    joined = exact.unionByName(sure.withColumnRenamed("marked", "gone_lines"))
    left = let(F.split("text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone_lines"), lambda i: F.get(lines, i)), "\n"))
    removed = F.coalesce(F.size("gone_lines"), F.lit(0))
    return (replace_text(joined.withColumn("removed_lines", removed), F.when(F.col("removed_lines") > 0, left).otherwise(F.col("text")))
            .drop("gone_lines"))
