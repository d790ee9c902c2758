"""Words of many texts at once, as flat numpy arrays.

Spark hands texts to Python workers in Arrow batches. The functions here read a
batch's UTF-8 bytes in place and find, hash and count its words with array
operations, so that no Python code runs per word. A null text has no words.

Words are compared by 64-bit hashes: in ten billion different words, about
three pairs are expected to share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in pieces of about this many bytes, which bounds the memory of a task.
PIECE_BYTES = 4 << 20
#: Hashing needs eight bytes for each byte of text, so it goes on in steps of this many.
HASH_BYTES = 1 << 20


class Alphabet:
    """Which bytes make up words, and whether A-Z count as a-z."""

    def __init__(self, separators: bytes, fold_case: bool):
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        values = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
        if fold_case:
            values[65:91] = values[97:123]
        self.raw = values.copy()
        values[~self.is_word] = 0
        self.values = values


_SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_MARKS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Words between white space, as written.
SPACED = Alphabet(_SPACES, fold_case=False)
#: Words between white space, without regard to the case of A-Z.
SPACED_FOLDED = Alphabet(_SPACES, fold_case=True)
#: Runs of letters and digits, without regard to the case of A-Z.
LETTERS = Alphabet(_MARKS, fold_case=True)


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_runs(data: np.ndarray, starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A hash for the bytes from each start up to the next; bytes whose value is 0 don't count."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        upto = int(np.searchsorted(starts, first + HASH_BYTES))
        end = starts[upto] if upto < len(starts) else len(data)
        up, down = _powers(1 << int(max(HASH_BYTES, end - first) - 1).bit_length())
        inside = starts[at:upto] - first
        out[at:upto] = np.add.reduceat(values[data[first:end]] * up[: end - first], inside) * down[inside]
        at = upto
    return mix(out)


class Words:
    """The words of a piece of a batch.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end`` are byte offsets in ``data``.
    """

    def __init__(self, texts: pa.Array, alphabet: Alphabet):
        self.alphabet = alphabet
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.empty(0, np.uint8)
        self.text_at = at - at[0]
        inside = alphabet.is_word[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.text_at[(self.text_at > 0) & (self.text_at < len(inside))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.text_at)
        self.count = np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        """The text's number, for each word."""
        return np.repeat(np.arange(len(self.count)), self.count)

    def hashes(self) -> np.ndarray:
        return hash_runs(self.data, self.start, self.alphabet.values) if len(self.start) else np.empty(0, np.uint64)

    def per_text(self, of_byte: np.ndarray) -> np.ndarray:
        """Sums, for each text, of what is given for each byte."""
        out = np.zeros(len(self.count), np.int64)
        filled = np.diff(self.text_at) > 0
        if filled.any():
            out[filled] = np.add.reduceat(of_byte, self.text_at[:-1][filled], dtype=np.int64)
        return out


class Stretches:
    """Hashes of stretches of successive words, from the number of the first and how many they are."""

    def __init__(self, words: Words):
        n = len(words.start)
        up, self.down = _powers(1 << int(max(HASH_BYTES, n + 1) - 1).bit_length())
        self.total = np.append(np.uint64(0), np.cumsum(words.hashes() * up[:n], dtype=np.uint64))

    def __call__(self, first: np.ndarray, size: int) -> np.ndarray:
        return mix((self.total[first + size] - self.total[first]) * self.down[first])


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the number of each run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total *= np.uint64(0xA24BAED4963EE407)
        total += hashes[k : n + k]
    last = np.repeat(first[1:], np.diff(first))[:n]
    at = np.flatnonzero(np.arange(n) + size <= last)
    return mix(total[at]), at


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``limit`` bytes of text, one row at least."""
    texts = batch.column(column)
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), np.int64)
    part = (np.cumsum(sizes) - sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)
