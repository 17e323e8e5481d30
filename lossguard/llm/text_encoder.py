"""Encode texts by looking up each stretch between spaces once.

A space before another character starts a new word in the vocabularies used
here, whatever surrounds it. So texts are cut there, the distinct stretches of
many texts are encoded, and the ids are put back in the texts' order by Arrow.
"""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

#: How the byte-level vocabulary's training split text into words; white space as Unicode has it.
BYTE_LEVEL_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_WORD_START = re.compile(r" (?=\S)")
#: Characters of text that are cut at once.
_CHUNK_CHARS = 8_000_000
#: Bytes that remembered strings may take before the memo starts anew, and what one takes besides its text.
_MEMO_BYTES, _ENTRY_BYTES = 120_000_000, 170

WordEncoder = Callable[[list[str]], list[bytes]]


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes, in order,
    for the characters from U+0100.
    """
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_LETTERS = {b: c for b, c in byte_letters().items() if chr(b) != c}
_SPACE = byte_letters()[ord(" ")]


def spelled(word: str) -> str:
    """A word in the vocabulary's letters, one for each of its bytes."""
    if word.isascii() and word.isprintable():
        return word.replace(" ", _SPACE)
    return word.encode("utf-8").decode("latin-1").translate(_LETTERS)


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Memo(dict):
    """Ids of strings, forgotten as a whole when they take too much memory."""

    used = 0

    def make_room(self) -> None:
        if self.used > _MEMO_BYTES:
            self.clear()
            self.used = 0

    def learn(self, strings: list[str], encoded: list[bytes]) -> None:
        self.update(zip(strings, encoded, strict=True))
        self.used += sum(map(len, strings)) + sum(map(len, encoded)) + _ENTRY_BYTES * len(strings)


class TextEncoder:
    """Encodes texts with a word encoder; ids come as little-endian unsigned 32-bit integers in bytes.

    ``split`` cuts a string into words. ``keeps_spaces`` says that a space belongs
    to the word behind it; otherwise white space has no ids.
    """

    def __init__(self, encode_words: WordEncoder, special: dict[str, int],
                 split: Callable[[str], list[str]] = BYTE_LEVEL_WORDS.findall, keeps_spaces: bool = True):
        self._encode_words, self._split, self._lead = encode_words, split, " " if keeps_spaces else ""
        self._special = {text: packed([i]) for text, i in special.items()}
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._known = Memo()  # words and whole stretches alike

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        start, chars = 0, 0
        for end, text in enumerate(texts, 1):
            chars += len(text)
            if chars > _CHUNK_CHARS or end == len(texts):
                yield from self._encode_chunk(texts[start:end])
                start, chars = end, 0

    def _encode_chunk(self, texts: list[str]) -> list[bytes]:
        special = [self._has_special(text) for text in texts]
        cut = pc.split_pattern(pa.array(texts, pa.string(), mask=np.array(special)), " ")
        stretches = pc.list_flatten(cut).dictionary_encode()
        distinct = stretches.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._known.make_room()
        if self._lead:  # white space behind a space may belong to either, so it isn't looked up
            distinct = [" " + s if s and not s[0].isspace() else None for s in distinct]
        self._learn([s for s in distinct if s is not None])
        found = pa.array(list(map(self._known.get, distinct)), pa.binary()).take(stretches.indices)
        if self._lead:  # no space stands before a text's first stretch
            firsts = [text.split(" ", 1)[0] for text, has in zip(texts, special, strict=True) if not has]
            first = np.zeros(len(found), dtype=bool)
            first[cut.offsets.to_numpy()[:-1][~np.array(special)]] = True
            found = pc.replace_with_mask(found, pa.array(first), pa.array(self._encode_strings(firsts), pa.binary()))
        joined = pc.binary_join(pa.ListArray.from_arrays(cut.offsets, found), b"").to_pylist()
        return [self._encode_parts(text) if has else self._encode_cut(text) if ids is None else ids
                for text, has, ids in zip(texts, special, joined, strict=True)]

    def _encode_cut(self, text: str) -> bytes:
        first, *rest = _WORD_START.split(text)
        return b"".join(self._encode_strings([first, *(" " + s for s in rest)]))

    def _encode_parts(self, text: str) -> bytes:
        return b"".join(self._special.get(part) or self._encode_strings([part])[0] for part in self._split_special.split(text))

    def _has_special(self, text: str) -> bool:
        return any(s in text for s in self._special)

    def _encode_strings(self, strings: list[str]) -> list[bytes]:
        self._learn(strings)
        return list(map(self._known.__getitem__, strings))

    def _learn(self, strings: list[str]) -> None:
        known, lead, split = self._known, self._lead, self._split
        words, mixed = set(), {}
        for s in strings:
            if s not in known:
                if s.isalpha() or s[:1] == lead and s[1:].isalpha():
                    words.add(s)
                elif s not in mixed:
                    mixed[s] = split(s)
        words.update(w for w in chain.from_iterable(mixed.values()) if w not in known)
        if words:
            known.learn(list(words), self._encode_words(list(words)))
        several = [s for s in mixed if s not in known]
        known.learn(several, [b"".join(map(known.__getitem__, mixed[s])) for s in several])


def special_tokens(spec: dict) -> dict[str, int]:
    return {t["content"]: t["id"] for t in spec["added_tokens"]}


def _library_words(path: str) -> WordEncoder:
    """Word encoder that asks the tokenizers library's BPE model."""
    tokenize = Tokenizer.from_file(path).model.tokenize

    def encode(words: list[str]) -> list[bytes]:
        ids, ends = [], [0]
        for word in words:
            ids += [t.id for t in tokenize(spelled(word))]
            ends.append(4 * len(ids))
        data = np.array(ids, dtype="<u4").tobytes()
        return [data[start:end] for start, end in pairwise(ends)]

    return encode


@lru_cache(maxsize=1)
def library_encoder(path: str) -> Callable[[list[str]], Iterator[bytes]]:
    """Encodes texts as the tokenizers library does with a byte-level file; a process keeps it between tasks."""
    with open(path, encoding="utf-8") as file:
        return TextEncoder(_library_words(path), special_tokens(json.load(file))).encode


@lru_cache(maxsize=1)
def lower_case_encoder(path: str) -> Callable[[list[str]], Iterator[bytes]]:
    """The same for a file whose vocabulary is lower-case and drops white space."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")
    encoder = TextEncoder(_library_words(path), {}, regex.compile(pattern).findall, keeps_spaces=False)
    library, special = Tokenizer.from_file(path), special_tokens(spec)

    def encode(texts: list[str]) -> Iterator[bytes]:
        # The vocabulary lowers each character alone, Python a sigma by its place in the word.
        lowered = [unicodedata.normalize("NFC", text).replace("Σ", "σ").lower() for text in texts]
        for text, ids in zip(texts, encoder.encode(lowered), strict=True):
            has_special = any(s in text for s in special)
            yield packed(library.encode(text, add_special_tokens=False).ids) if has_special else ids

    return encode
