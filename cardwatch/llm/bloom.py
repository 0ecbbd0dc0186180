"""Blocked Bloom filters: a key's bits all lie in one 64-bit word.

The number of words follows from the number of keys up to a largest size, which a
filter never outgrows: beyond it, more keys only let more false positives through. Filters are built and probed with column functions;
``may_hold`` probes the same filter from numpy.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Power of two of a filter's words unless told otherwise (2 MB), and bits set for each key.
WORD_BITS, PROBES = 18, 3
#: Bits that a filter should have for each key.
ROOM = 12


def word_bits_for(keys: int, largest: int) -> int:
    """Power of two of the words that so many keys need: at least ``WORD_BITS``, at most ``largest``."""
    return min(largest, max(WORD_BITS, (keys * ROOM // 64).bit_length()))


def word_of(key: Column, word_bits: int = WORD_BITS) -> Column:
    """Index of the word that holds the bits of a 64-bit hash."""
    return key.bitwiseAND((1 << word_bits) - 1).cast("int")


def bits_of(key: Column, word_bits: int = WORD_BITS) -> Column:
    """The bits of a 64-bit hash within its word."""
    bits = F.lit(0).cast("long")
    for k in range(PROBES):
        place = F.shiftrightunsigned(key, word_bits + 6 * k).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def filter_words(keys: DataFrame, key: str, word_bits: int = WORD_BITS) -> DataFrame:
    """(word, bits) of the words in use for the hashes in column ``key``."""
    return keys.where(F.col(key).isNotNull()).groupBy(word_of(F.col(key), word_bits).alias("word")).agg(
        F.bit_or(bits_of(F.col(key), word_bits)).alias("bits"))


def as_array(words: DataFrame, word_bits: int = WORD_BITS) -> np.ndarray:
    """A filter as one array of fixed size, to be sent to the workers."""
    table = words.toArrow()
    out = np.zeros(1 << word_bits, dtype=np.uint64)
    out[table["word"].to_numpy()] = table["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return out


def key_bits(keys: np.ndarray, word_bits: int) -> np.ndarray:
    """The bits of unsigned 64-bit ``keys`` within their words."""
    bits = np.zeros(len(keys), dtype=np.uint64)
    for k in range(PROBES):
        bits |= np.uint64(1) << ((keys >> np.uint64(word_bits + 6 * k)) & np.uint64(63))
    return bits


def may_hold(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit ``keys`` the filter may hold."""
    word_bits = len(words).bit_length() - 1
    bits = key_bits(keys, word_bits)
    return words[keys & np.uint64((1 << word_bits) - 1)] & bits == bits
