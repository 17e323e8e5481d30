"""Column helpers that the text operators share.

White space means the six ASCII characters space, tab, line feed, vertical
tab, form feed and carriage return; a word is a longest run of anything else.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossguard.session import new_work_dir

SPACES = r"[\x20\x09-\x0D]+"
NO_SPACES = r"[^\x20\x09-\x0D]+"
#: Bits of the filter that ``split_by_id`` broadcasts: 16 MB, whatever the number of ids.
FILTER_BITS = 1 << 27


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.transform(F.array(value), body).getItem(0)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL."""
    found = F.split(F.coalesce(text, F.lit("")), SPACES)
    return F.filter(found, lambda word: word != "")


def count_words(text: Column) -> Column:
    """Number of words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(NO_SPACES)), F.lit(0)).cast("long")


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Give documents a new text and bring their length column, if any, up to date."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a table in the shared folder and read it from there.

    For larger intermediate tables: columns that a later step doesn't need are
    not read, and the planner knows the table's size.
    """
    target = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)


def has_bit(bits: Column, position: Column) -> Column:
    """Whether a bitmap that ``bitmap_construct_agg`` made has this bit; False for NULL."""
    byte = F.hex(F.substring(bits, F.shiftright(position, 3).cast("int") + 1, F.lit(1)))
    # A byte's two hexadecimal digits hold four bits each, the higher ones first.
    digit = F.ascii(F.substring(byte, F.when(position % 8 < 4, 2).otherwise(1), F.lit(1)))
    value = F.when(digit < ord("A"), digit - ord("0")).otherwise(digit - ord("A") + 10)
    return F.coalesce(F.getbit(value, (position % 4).cast("int")) == 1, F.lit(False))


def split_by_id(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Rows whose ``key`` may be in ``ids``, and the others, which are not.

    Only the first part needs to travel when a few rows are joined.
    Hashed ids set bits in a filter of fixed size; with far more ids than bits
    nearly all rows come out in the first part, which costs time alone.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    page, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    pages = stored(ids.groupBy(page.alias("filter_page")).agg(F.bitmap_construct_agg(bit).alias("filter_bits")), "ids")
    marked = (rows.join(F.broadcast(pages), page == F.col("filter_page"), "left")
              .withColumn("is_likely", has_bit(F.col("filter_bits"), bit)))
    return tuple(marked.where(part).select(*(rows[c] for c in rows.columns)) for part in ("is_likely", "not is_likely"))
