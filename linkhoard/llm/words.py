"""Words of Arrow text columns as NumPy arrays of 64-bit hashes.

Works on the UTF-8 bytes of a whole column at once.  Letters A-Z hash like
a-z; all other characters hash as they are.  Null texts have no words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of a word: digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128
                         for b in range(256)])
# Bytes of a word: everything but blanks (space, tab, line feed, vertical tab, form feed, return).
NOT_BLANK = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])

BASE = 0x9E3779B97F4A7C15          # odd, so it has an inverse modulo 2**64
BLOCK = 1 << 20                    # bytes hashed at a time


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each row in them."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of several documents in reading order.

    ``bounds[i]:bounds[i + 1]`` are the words of document ``i``; ``start`` and
    ``end`` are byte offsets in the joined text; ``heads`` are hashes of the words' first bytes.
    """

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    heads: np.ndarray | None = None

    def documents(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray,
                fold: bool = True, head: int = 0) -> Words:
    """Split texts into their maximal runs of ``in_word`` bytes.

    ``fold``: A-Z count as a-z.  ``head``: also hash the first so many bytes.
    """
    letters = np.arange(256, dtype=np.uint64)
    if fold:
        letters[65:91] += np.uint64(32)
    letters = mix(letters + np.uint64(1))
    found, at = [], 0
    power = inverse = np.zeros(0, np.uint64)
    while at < len(data):
        stop = min(len(data), at + BLOCK)
        if stop < len(data):       # end the block between words
            size = BLOCK
            while True:
                gaps = np.flatnonzero(~in_word[data[stop - min(size, 4096):stop]])
                if len(gaps):
                    stop = stop - min(size, 4096) + gaps[-1] + 1
                    break
                gaps = np.flatnonzero(~in_word[data[stop:stop + size]])
                if len(gaps):
                    stop += gaps[0] + 1
                    break
                stop = min(len(data), stop + size)
                if stop == len(data):
                    break
        block = data[at:stop]
        inside = in_word[block]
        breaks = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, stop)] - at
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[breaks] = inside[breaks]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        breaks = breaks[breaks > 0] - 1
        last[breaks] = inside[breaks]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        if len(power) < len(block):
            steps = np.full(len(block), BASE, np.uint64)
            steps[0] = 1
            power = np.cumprod(steps, dtype=np.uint64)
            steps[1:] = pow(BASE, -1, 1 << 64)
            inverse = np.cumprod(steps, dtype=np.uint64)
        total = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(letters[block] * power[:len(block)], out=total[1:])
        opening = np.minimum(end, start + head)
        found.append((mix((total[end] - total[start]) * inverse[start]), start + at, end + at,
                      mix((total[opening] - total[start]) * inverse[start]) if head else start))
        at = stop
    if not found:
        found.append((np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2, np.zeros(0, np.uint64)))
    hashes, start, end, heads = map(np.concatenate, zip(*found))
    return Words(hashes, start, end, np.searchsorted(start, offsets), heads if head else None)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the bounds of each document's runs.

    A document of fewer words, but not none, has one run: all its words.
    """
    n = len(words.hashes)
    counts = np.diff(words.bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], runs)
    left = np.repeat(counts, runs)
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        value = mix(words.hashes[np.minimum(first + k, n - 1)] + np.uint64(k + 1)) if n else total
        total += value if k == 0 else np.where(left > k, value, np.uint64(0))
    return mix(total), bounds


def batches_of(batches, text: str, limit: int = 8 << 20):
    """Cut record batches into slices of at most ``limit`` bytes of text (or one row)."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(at, stop - at)
            at = stop
