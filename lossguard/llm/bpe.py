"""Byte-level BPE encoding by speculation and verification, and decoding.

A word is first cut greedily into the longest tokens that fit. That is the BPE
encoding exactly when each pair of neighbouring tokens is: merging the pair's
joined text gives the same two tokens. All pairs of a batch are tested at once
against the verdicts known so far, and only words with a failing pair are
merged step by step.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossguard.llm.text_encoder import TextEncoder, byte_letters, packed, special_tokens, spelled

#: Pairs of tokens whose verdict is remembered; each takes about 100 bytes.
_VERDICTS = 300_000
#: Letters beyond which a word is merged with a heap.
_LONG_WORD = 100


def vocabulary_path(folder: str | None = None) -> str:
    """The 50k byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class SpeculativeBpe:
    """The word encoder that proposes, verifies and repairs."""

    def __init__(self, spec: dict):
        self._ids: dict[str, int] = spec["model"]["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self._ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        self._tokens = {i: token for token, i in self._ids.items()}
        # The longest token for each two letters that tokens start with.
        self._reach: dict[str, int] = {}
        for token in self._ids:
            self._reach[token[:2]] = max(len(token), self._reach.get(token[:2], 1))
        self._end = max(self._tokens) + 1
        self._verdicts: dict[int, bool] = {}

    def __call__(self, words: list[str]) -> list[bytes]:
        if not words:
            return []
        letters = [spelled(w) for w in words]
        proposed = [self._propose(w) for w in letters]
        lengths = np.fromiter(map(len, proposed), dtype=np.int64, count=len(proposed))
        starts = np.cumsum(lengths) - lengths
        left = np.concatenate([np.asarray(p, dtype=np.int64) for p in proposed])
        # The last token is paired with the end: a token must also encode to itself.
        right = np.append(left[1:], self._end)
        right[starts[1:] - 1] = self._end
        pairs, at = np.unique(left * (self._end + 1) + right, return_inverse=True)
        valid = np.fromiter(map(self._fits, pairs.tolist()), dtype=bool, count=len(pairs))[at]
        good = np.logical_and.reduceat(valid, starts)
        return [packed(p if ok else self._merge(w)) for w, p, ok in zip(letters, proposed, good.tolist(), strict=True)]

    def _propose(self, word: str) -> list[int]:
        ids, reach, found, start = self._ids, self._reach.get, [], 0
        while start < len(word):
            end = min(len(word), start + reach(word[start:start + 2], 1))
            while word[start:end] not in ids:
                end -= 1
            found.append(ids[word[start:end]])
            start = end
        return found

    def _fits(self, pair: int) -> bool:
        known = self._verdicts.get(pair)
        if known is None:
            if len(self._verdicts) > _VERDICTS:
                self._verdicts.clear()
            tokens = [t for t in divmod(pair, self._end + 1) if t != self._end]
            known = self._verdicts[pair] = self._merge("".join(self._tokens[t] for t in tokens)) == tokens
        return known

    def _merge(self, word: str) -> list[int]:
        """Exact BPE: join the neighbours of the lowest rank, leftmost first, until none can be joined."""
        if len(word) > _LONG_WORD:
            return [self._ids[p] for p in self._merged_by_heap(list(word)) if p]
        parts, rank, never = list(word), self._ranks.get, self._end * 2
        ranked = [rank(pair, never) for pair in zip(parts, parts[1:])]
        while ranked and (lowest := min(ranked)) < never:
            i = ranked.index(lowest)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranked[i]
            if i:
                ranked[i - 1] = rank((parts[i - 1], parts[i]), never)
            if i < len(ranked):
                ranked[i] = rank((parts[i], parts[i + 1]), never)
        return [self._ids[p] for p in parts]

    def _merged_by_heap(self, parts: list[str]) -> list[str]:
        """The same for long words: places wait in a heap by rank, and links lead over joined parts.

        A part that is joined to its left neighbour becomes empty; places whose
        parts have changed since are passed over.
        """
        ranks, size = self._ranks, len(parts)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if j == size or ranks.get((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j] = parts[i] + parts[j], ""
            after[i] = after[j]
            if after[i] < size:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < size and (parts[left], parts[right]) in ranks:
                    heapq.heappush(heap, (ranks[parts[left], parts[right]], left))
        return parts


class Codec:
    """Encodes and decodes texts with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special, values = special_tokens(spec), {letter: b for b, letter in byte_letters().items()}
        self.encode = TextEncoder(SpeculativeBpe(spec), special).encode
        self._tokens = {i: bytes(values[c] for c in t) for t, i in (spec["model"]["vocab"] | special).items()}

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _codec(path: str) -> Codec:
    """A Python worker keeps its codec, and the words it knows, between tasks."""
    return Codec(path)


def encode_column(text: Column, path: str) -> Column:
    """Token ids of a text as little-endian unsigned 32-bit integers; NULL counts as empty."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(list(_codec(path).encode(texts.fillna("").tolist())), dtype=object)

    return encode(text)


def decode_column(ids: Column, path: str) -> Column:
    """The text that token ids stand for; bytes that aren't UTF-8 become U+FFFD."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(_codec(path).decode)

    return decode(ids)


def round_trip(text: Column, path: str) -> Column:
    """``ids`` of a text and the text that they decode to, in one pass through Python."""

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ids = list(_codec(path).encode(texts.fillna("").tolist()))
            yield pd.DataFrame({"ids": ids, "decoded": list(map(_codec(path).decode, ids))}, dtype=object)

    return both(text)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``ids`` and ``n_tokens`` in place of the text; an empty or NULL text has no ids.

    The two replace columns of the same name.
    """
    return (docs.withColumn("ids", encode_column(F.col("text"), path)).drop("text")
            .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")))
