"""Turn documents into fill-in-the-middle examples.

A document is cut into units (runs of letters, and single other characters) and
two places between them divide it into prefix, middle and suffix. Marks name
the pieces, and the middle comes last, so that a model learns to write it from
both sides. Where a document is cut, and whether at all, follows from its id
and a seed alone, so every run makes the same examples.

The work is a chain of Arrow kernels over columns: texts become lists of units,
the flat units are sorted into the three pieces by their ordinal, and each piece
is joined again. No step looks at single documents in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK = "<P>", "<S>", "<M>"
_ANY_MARK = "<[PSM]>"
_UNIT = r"([A-Za-z]+|[^A-Za-z])"
#: Ends a unit while texts are cut; this byte occurs in no UTF-8 text.
_UNIT_END = b"\xff"
#: Bytes of text that are cut at once. A unit takes some 50 bytes while it is sorted.
_SLICE_BYTES = 1_000_000
_EXAMPLE = "text string, n_units long, form string, prefix_chars long, middle_chars long"


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that the seed and the id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def _slices(text: pa.Array) -> Iterator[slice]:
    """Runs of rows with about ``_SLICE_BYTES`` of text; a longer text is a run of its own."""
    block = np.cumsum(pc.binary_length(text).to_numpy(zero_copy_only=False)) // _SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(text)]
    return (slice(a, b) for a, b in zip(edges, edges[1:]) if b > a)


def _examples(text: pa.Array, draws: list[np.ndarray], plain_percent: int, spm_percent: int) -> pa.StructArray:
    marked = pc.replace_substring_regex(text, pattern=_UNIT, replacement=b"\\1" + _UNIT_END)
    # Behind the last mark stands one more, empty unit; it ends up in the suffix.
    units = pc.split_pattern(marked.view(pa.binary()), pattern=_UNIT_END)
    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units).to_numpy()
    starts = units.offsets.to_numpy()
    n_units = np.diff(starts) - 1
    ordinal = np.arange(len(flat)) - starts[parent]
    cuts = np.sort([draws[0] % (n_units + 1), draws[1] % (n_units + 1)], axis=0)
    role = (ordinal >= cuts[0][parent]).astype(np.int8) + (ordinal >= cuts[1][parent])
    pieces = []
    for number, size in enumerate((cuts[0], cuts[1] - cuts[0], n_units + 1 - cuts[1])):
        offsets = pa.array(np.append(0, np.cumsum(size)), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, flat.filter(pa.array(role == number)))
        pieces.append(pc.binary_join(lists, b"").view(pa.string()))
    prefix, middle, suffix = pieces
    psm = pc.binary_join_element_wise(PREFIX_MARK, prefix, SUFFIX_MARK, suffix, MIDDLE_MARK, middle, "")
    spm = pc.binary_join_element_wise(SUFFIX_MARK, suffix, PREFIX_MARK, prefix, MIDDLE_MARK, middle, "")
    stays = pc.or_(pc.match_substring_regex(text, _ANY_MARK),
                   pa.array((n_units == 0) | (draws[2] % 100 >= 100 - plain_percent)))
    suffix_first = pa.array(draws[3] % 100 < spm_percent)
    none = pa.scalar(None, pa.int64())
    return pa.StructArray.from_arrays([
        pc.if_else(stays, text, pc.if_else(suffix_first, spm, psm)),
        pa.array(n_units, pa.int64()),
        pc.if_else(stays, "plain", pc.if_else(suffix_first, "spm", "psm")),
        pc.if_else(stays, none, pc.utf8_length(prefix).cast(pa.int64())),
        pc.if_else(stays, none, pc.utf8_length(middle).cast(pa.int64())),
    ], names=["text", "n_units", "form", "prefix_chars", "middle_chars"])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """``docs`` with texts in fill-in-the-middle order.

    ``form`` says how: ``psm`` (prefix, suffix, middle), ``spm`` (suffix first)
    or ``plain`` (unchanged). ``plain_percent`` of the documents stay plain, and
    so do empty texts and those that hold a mark themselves; of the others
    ``spm_percent`` start with the suffix. A NULL text counts as empty, a NULL id
    as an empty one. Repeated rows give equal examples. The new columns
    ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars`` (NULL if plain)
    replace columns of the same name.
    """

    @F.arrow_udf(_EXAMPLE)
    def examples(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for text, *draws in batches:
            draws = [d.to_numpy(zero_copy_only=False) for d in draws]
            done = [_examples(text[rows], [d[rows] for d in draws], plain_percent, spm_percent) for rows in _slices(text)]
            yield pa.concat_arrays(done)

    made = docs.withColumn("text", examples(F.coalesce("text", F.lit("")), *_draws(F.col("doc_id"), seed)))
    names = ["n_units", "form", "prefix_chars", "middle_chars"]
    return made.withColumns({name: F.col(f"text.{name}") for name in names}).withColumn("text", F.col("text.text"))


def original_text(text: Column, form: Column) -> Column:
    """The text that an example was made of, exactly."""
    parts = F.split(text, _ANY_MARK)
    first, second, third = (parts.getItem(i) for i in (1, 2, 3))
    return (F.when(form == "psm", F.concat(first, third, second))
            .when(form == "spm", F.concat(second, third, first)).otherwise(text))
