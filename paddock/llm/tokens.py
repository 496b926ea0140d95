"""Vectorised word hashing for text columns held in Arrow batches.

Whole batches are hashed with a few numpy passes over their UTF-8 bytes, so a
task needs no Python object per word. Hashes are 64 bits wide, equal for equal
byte sequences on every machine, and depend on nothing but the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective 64-bit scrambler (the SplitMix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64) + np.uint64(seed) * _ODD + _ODD
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(256), 7)
_BASE = np.uint64(0xD1342543DE82EF95)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            with np.errstate(over="ignore"):
                self.up, self.down = (
                    np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]), dtype=np.uint64)
                    for base in (_BASE, inverse)
                )
        return self.up, self.down


_POWERS = _Powers()


@dataclass(frozen=True)
class Alphabet:
    """Which bytes belong to words, and what each byte counts as."""

    is_word: np.ndarray
    fold: np.ndarray


def alphabet(separators: bytes) -> Alphabet:
    """Words are runs of bytes outside ``separators``; A-Z count as a-z."""
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    return Alphabet(is_word, fold)


# Words between white space, punctuation included.
SPACED = alphabet(bytes([32, 9, 10, 11, 12, 13]))
# Words of letters, digits and anything outside ASCII.
ALPHANUMERIC = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass(frozen=True)
class Words:
    """Word hashes of consecutive texts: those of text i are at
    ``hashes[bounds[i]:bounds[i + 1]]``; ``starts`` and ``ends`` are byte
    offsets within the block, whose bytes are in ``raw``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    raw: np.ndarray


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; null has none."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column of about BLOCK_BYTES each."""
    sizes = byte_lengths(texts)
    first, total = 0, 0
    for i, size in enumerate(sizes):
        if i > first and total + size > BLOCK_BYTES:
            yield first, i
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)


def hash_words(texts: pa.Array, letters: Alphabet) -> Words:
    """Hash every word of a block of texts; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string()).cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    edges = offsets - offsets[0]
    inside = letters.is_word[raw]
    before = np.concatenate([[False], inside[:-1]])[: len(inside)]
    before[edges[:-1][edges[:-1] < len(raw)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.concatenate([inside[1:], [False]])[: len(inside)]
    after[edges[1:][edges[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    up, down = _POWERS.upto(len(raw) + 1)
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[letters.fold[raw]] * up[: len(raw)], dtype=np.uint64)])
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, edges), starts, ends, raw)


def shingles(words: Words, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, as (hashes, bounds). A text of
    fewer words gives its whole sequence as one run if ``short``."""
    counts = np.diff(words.bounds)
    made = np.maximum(counts - size + 1, 0)
    with np.errstate(over="ignore"):
        runs = np.zeros(max(len(words.hashes) - size + 1, 0), np.uint64)
        for k in range(size):
            runs += words.hashes[k : k + len(runs)] * _POWERS.upto(size + 1)[0][k + 1]
    whole = (counts > 0) & (counts < size) if short else np.zeros(len(counts), bool)
    bounds = np.concatenate([[0], np.cumsum(made + whole)])
    owner = np.repeat(np.arange(len(counts)), made + whole)
    at = np.arange(len(owner)) - bounds[owner] + words.bounds[owner]
    out = np.zeros(len(owner), np.uint64)
    full = ~whole[owner]
    out[full] = mix(runs[at[full]], size)
    for i in np.flatnonzero(whole):
        total = 0
        for k, h in enumerate(words.hashes[words.bounds[i] : words.bounds[i + 1]]):
            total += int(h) * int(_POWERS.upto(size + 1)[0][k + 1])
        out[bounds[i]] = mix(np.array([total & 0xFFFFFFFFFFFFFFFF], np.uint64), int(counts[i]))[0]
    return out, bounds


def sequence_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One hash for each run hashes[first:last] of words, in order."""
    up, down = _POWERS.upto(len(hashes) + 1)
    with np.errstate(over="ignore"):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)])
        return mix((sums[last] - sums[first]) * down[first], 11)
