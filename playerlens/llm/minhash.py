"""Document fingerprints: one-permutation MinHash with optimal densification, packed to the low bits.

Each word shingle is hashed once. The hash's top bits choose one of ``BINS``
bins, and every bin keeps its least hash. An empty bin copies from a full one,
found along the bin's own fixed random order, so that two texts fill the same
gaps alike. Only the low ``KEPT_BITS`` bits of each bin are stored; the share of
bins that agree by chance is taken out again when two fingerprints are compared.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 512
KEPT_BITS = 8
#: Words of more bytes count letter by letter, so that texts written without blanks have many shingles, too.
LONG_WORD = 48
#: Words hashed at once; bounds the memory of a long text.
BLOCK = 1 << 17

_SHIFT = np.uint64(64 - BINS.bit_length() + 1)
_STARTS = np.arange(BINS, dtype=np.uint64) << _SHIFT
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: For each bin, the order in which it looks for a full one.
_DONORS = np.random.default_rng(2017).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def fingerprint(text: str | None, shingle_words: int = 5) -> str:
    """The packed fingerprint in base64; empty for a null text or one without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return ""
    if max(map(len, words)) > LONG_WORD:
        letters = lambda word: [c.encode("utf-8", "surrogatepass") for c in word.decode("utf-8", "surrogatepass")]
        words = [part for word in words for part in (letters(word) if len(word) > LONG_WORD else (word,))]
    size, digest = min(shingle_words, len(words)), xxhash.xxh3_64_intdigest
    least = np.full(BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    full = np.zeros(BINS, dtype=bool)
    for start in range(0, len(words) - size + 1, BLOCK):
        part = words[start:start + BLOCK + size - 1]
        single = np.fromiter(map(digest, part), dtype=np.uint64, count=len(part))
        n = len(part) - size + 1
        value = np.full(n, size, dtype=np.uint64)
        for k in range(size):
            value = value * _ODD + single[k:k + n]
        value = np.sort(_mixed(value))
        first = np.searchsorted(value, _STARTS)
        lowest = value[np.minimum(first, n - 1)]
        here = (first < n) & (lowest >> _SHIFT == np.arange(BINS, dtype=np.uint64))
        least[here] = np.minimum(least[here], lowest[here])
        full |= here
    empty, tried = np.flatnonzero(~full), 0
    while len(empty):
        found = full[_DONORS[empty, tried:tried + 8]]
        done = found.any(axis=1)
        least[empty[done]] = least[_DONORS[empty[done], tried + found[done].argmax(axis=1)]]
        empty, tried = empty[~done], tried + 8
    bits = np.unpackbits((least & np.uint64((1 << KEPT_BITS) - 1)).astype(np.uint8)[:, None], axis=1)[:, 8 - KEPT_BITS:]
    return base64.b64encode(np.packbits(bits).tobytes()).decode()


def similarity(one: str, other: str) -> float:
    """Estimated Jaccard similarity of two texts' shingles, 0 to 1, corrected for low bits that agree by chance."""
    if not one or not other:
        return float(one == other)
    x, y = (np.unpackbits(np.frombuffer(base64.b64decode(f), dtype=np.uint8)).reshape(BINS, KEPT_BITS) for f in (one, other))
    agree, chance = (x == y).all(axis=1).mean(), 2.0 ** -KEPT_BITS
    return float(min(max((agree - chance) / (1 - chance), 0.0), 1.0))


def fingerprint_column(text: Column | str, shingle_words: int = 5) -> Column:
    """The fingerprint of each whole text. Equal texts have equal fingerprints; null counts as empty."""

    @F.arrow_udf("string")
    def minhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], type=pa.string())

    return minhash(text)


def similarity_column(one: Column | str, other: Column | str) -> Column:
    """The estimated similarity of two fingerprint columns; two empty ones are alike, a null one counts as empty."""

    @F.arrow_udf("double")
    def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([similarity(a or "", b or "") for a, b in zip(left.to_pylist(), right.to_pylist())], type=pa.float64())

    return likeness(one, other)
