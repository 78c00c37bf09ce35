"""Fingerprints that stay alike when a text is edited: context-triggered piecewise hashes.

A rolling hash over a few bytes decides where a text is cut, so that an edit
only moves the cuts beside it.  Every piece becomes a short signature, and the
signatures in order are the fingerprint.  The block size, about how many bytes a
piece has, doubles with the length of the text; each fingerprint holds the
signatures for its own block size and for the next one, so texts of up to twice
the length can be compared.  Pieces are never much shorter or longer than the
block size, which keeps texts that repeat one phrase comparable too.  Two
fingerprints are as alike as the edit distance between their signatures is small.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

#: Bytes that decide about a cut, and the odd numbers that mix them.
WINDOW = 7
MULTIPLIER, MIXER = 0x01000193, 0x9E3779B1
#: The block size is the smallest power of two that cuts a text into so many blocks at most.
MOST_BLOCKS = 64
#: Shortest and longest piece in quarters of the block size.
SHORTEST, LONGEST = 1, 16
DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _rolling(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the window that ends at each byte."""
    hashes = np.zeros(len(data), dtype=np.uint32)
    for back in range(min(WINDOW, len(data))):
        hashes[back:] += data[: len(data) - back] * np.uint32(pow(MULTIPLIER, back + 1, 1 << 32))
    return hashes * np.uint32(MIXER)


def _signatures(data: bytes, hashes: np.ndarray, level: int) -> str:
    """Two digits for each piece of ``data`` when it is cut about every ``2 ** level`` bytes."""
    triggers = memoryview(np.flatnonzero(hashes <= (1 << 32 - level) - 1) + 1)
    shortest, longest = max(1, (SHORTEST << level) // 4), max(1, (LONGEST << level) // 4)
    digits, start = [], 0
    while start < len(data):
        at = bisect_left(triggers, start + shortest)
        end = min(triggers[at] if at < len(triggers) else len(data), start + longest)
        code = xxhash.xxh64_intdigest(data[start:end])
        digits += DIGITS[code & 63], DIGITS[code >> 6 & 63]
        start = end
    return "".join(digits)


def piecewise_hash(data: bytes) -> str:
    """Fingerprint of ``data``: the exponent of its block size and the signatures for this and the doubled size."""
    hashes = _rolling(np.frombuffer(data, dtype=np.uint8))
    level = max(0, (len(data) - 1) // MOST_BLOCKS).bit_length()
    return f"{level}:{_signatures(data, hashes, level)}:{_signatures(data, hashes, level + 1)}"


def _common(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence; one bit of ``rows`` stands for each element of ``a``."""
    places: dict[str, int] = {}
    for i, code in enumerate(a):
        places[code] = places.get(code, 0) | 1 << i
    everything = rows = (1 << len(a)) - 1
    for code in b:
        found = rows & places.get(code, 0)
        rows = (rows + found | rows - found) & everything
    return len(a) - rows.bit_count()


def fingerprint_likeness(a: str, b: str) -> float:
    """From 0 (nothing in common) to 1 (equal): one less the share of signatures to delete or insert.

    Fingerprints without a common block size have nothing in common.
    """
    if a == b:
        return 1.0
    levels = []
    for fingerprint in (a, b):
        level, *signatures = fingerprint.split(":")
        levels.append({int(level) + i: [s[k : k + 2] for k in range(0, len(s), 2)] for i, s in enumerate(signatures)})
    shared = [(x, levels[1][level]) for level, x in levels[0].items() if level in levels[1] and (x or levels[1][level])]
    return max((2 * _common(x, y) / (len(x) + len(y)) for x, y in shared), default=0.0)


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Fingerprint of every whole text; null is an empty text.

    Equal texts have equal fingerprints, in whatever rows they stand.  Memory
    grows with the longest single text, about ten bytes for each of its own.
    """
    return pa.array([piecewise_hash(value.as_buffer().to_pybytes() if value.is_valid else b"") for value in text], pa.string())


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """How alike two columns of fingerprints are, from 0 to 1; null if one is missing."""
    pairs = zip(a.to_pylist(), b.to_pylist())
    return pa.array([None if x is None or y is None else fingerprint_likeness(x, y) for x, y in pairs], pa.float64())
