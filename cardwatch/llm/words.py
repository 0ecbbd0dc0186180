"""Word hashes of whole Arrow text columns, without a Python loop over words.

A word is a maximal run of bytes that a :class:`WordRule` counts as word
bytes; A-Z count as a-z. Its hash is a 64-bit polynomial over its bytes, so
equal words have equal hashes in every process and on every machine. All bytes
of a batch are hashed at once with numpy; texts are taken in slices of about a
megabyte to keep the arrays small, and no text is cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (a bijection: distinct values stay distinct)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class WordRule(NamedTuple):
    """Which bytes of UTF-8 text belong to words, and each byte's hash weight."""

    is_word: np.ndarray
    weight: np.ndarray


def word_rule(separators: bytes) -> WordRule:
    """Words are runs of the bytes that are not in ``separators``."""
    is_word = np.ones(256, dtype=bool)
    is_word[np.frombuffer(separators, dtype=np.uint8)] = False
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    return WordRule(is_word, mix(lower + np.uint64(1)))


#: Words between white space: space, tab, and the line and page breaks.
SPACED = word_rule(b" \t\n\x0b\x0c\r")
#: Words of letters and digits; every non-ASCII character counts as a letter.
ALNUM = word_rule(bytes(b for b in range(128) if not chr(b).isalnum()))


class Words(NamedTuple):
    """Hashes of all words, and where each text's words begin (one entry more than texts)."""

    hashes: np.ndarray
    begins: np.ndarray


_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _power_tables(length: int) -> list[np.ndarray]:
    if len(_powers[0]) < length:
        size = max(length, SLICE_BYTES)
        tables = []
        for base in (_BASE, _INVERSE):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        if size > 4 * SLICE_BYTES:
            return tables
        _powers[:] = tables
    return _powers


def _hash_slice(data: np.ndarray, offsets: np.ndarray, rule: WordRule) -> Words:
    """``data``: bytes of the texts; ``offsets``: where each begins, and the end."""
    inside = rule.is_word[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    first[cuts] = inside[cuts]
    cuts = cuts[cuts > 0]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(rule.weight[data] * power[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def hash_texts(texts: pa.Array | pa.ChunkedArray, rule: WordRule) -> Iterator[tuple[int, int, Words]]:
    """Yield (first text, end text, their words) for slices that cover all texts.

    A NULL text has no words. A text longer than a slice is a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(texts):
        end = int(np.searchsorted(offsets, offsets[begin] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, begin + 1), len(texts))
        low, high = offsets[begin], offsets[end]
        yield begin, end, _hash_slice(data[low:high], offsets[begin : end + 1] - low, rule)
        begin = end


def windows(words: Words, size: int) -> Words:
    """Hashes of every run of ``size`` words that lies in one text.

    A text with fewer words, but not none, has one window: all its words.
    """
    hashes, begins = words
    counts = np.diff(begins)
    n = len(hashes)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    rolled = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        rolled = rolled * np.uint64(_BASE) + padded[k : k + n]
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        whole = np.uint64(0)
        for value in hashes[begins[text] : begins[text + 1]]:
            whole = np.uint64((int(whole) * _BASE + int(value)) % (1 << 64))
        rolled[begins[text]] = whole
    new_begins = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(new_begins[-1]) + np.repeat(begins[:-1] - new_begins[:-1], made)
    lengths = np.repeat(np.minimum(counts, size), made).astype(np.uint64)
    return Words(mix(rolled[at] + lengths), new_begins)
