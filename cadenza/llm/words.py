"""Vectorised word hashing of whole texts inside Spark tasks.

Words are maximal runs of bytes outside ASCII white space, with A-Z lower-cased.
All functions work on an Arrow batch at once and hold a bounded slice of it in
wide arrays, so memory does not depend on the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE = 1 << 20

def _values(blank: np.ndarray) -> np.ndarray:
    """What each byte adds to a word's hash: its value plus one, A-Z as a-z; zero separates words."""
    values = np.arange(1, 257, dtype=np.uint64)
    values[65:91] += np.uint64(32)
    values[blank] = 0
    return values


_BYTES = np.arange(256)
_ALPHANUMERIC = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
#: Words end at ASCII white space.
WORDS = _values(np.isin(_BYTES, [9, 10, 11, 12, 13, 32]))
#: Words without punctuation: runs of letters, digits and everything beyond ASCII.
TERMS = _values(~_ALPHANUMERIC)
#: Runs of ASCII punctuation.
SYMBOLS = _values(_ALPHANUMERIC | np.isin(_BYTES, range(33)))
_BASE = 0x9E3779B97F4A7C15
_tables: dict[str, np.ndarray] = {}


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_tables.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _tables[name] = np.multiply.accumulate(steps)
    return _tables["up"], _tables["down"]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and each row's bounds in them; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    if not len(offsets):
        return whole[:0], np.zeros(1, np.int64)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, the byte where it starts, and each row's bounds in the list of words."""
    blank, hashes, starts, at = values == 0, [], [], 0
    while at < len(data):
        end = min(at + SLICE, len(data))
        while end < len(data):
            blanks = np.flatnonzero(blank[data[at:end]])
            row = offsets[np.searchsorted(offsets, end, "right") - 1]
            cut = max(at + blanks[-1] + 1 if len(blanks) else at, row)
            if cut > at:
                end = int(cut)
                break
            end = min(2 * end - at, len(data))  # one word longer than the slice
        part = data[at:end]
        first = ~blank[part]
        first[1:] &= blank[part[:-1]]
        rows = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        first[rows] = ~blank[part[rows]]
        begin = np.flatnonzero(first)
        if len(begin):
            up, down = _powers(max(len(part), SLICE))
            hashes.append(mix64(np.add.reduceat(values[part] * up[: len(part)], begin) * down[begin]))
            starts.append(begin + at)
        at = end
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return hashes, starts, np.searchsorted(starts, offsets)


def stems(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, size: int, values: np.ndarray = WORDS) -> np.ndarray:
    """The first ``size`` bytes of each word, packed into an integer."""
    stem, inside = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    if not len(starts):
        return stem
    end = offsets[np.searchsorted(offsets, starts, "right")]
    for k in range(size):
        value = values[data[np.minimum(starts + k, len(data) - 1)]]
        inside &= (value > 0) & (starts + k < end)
        stem = stem * np.uint64(512) + np.where(inside, value, np.uint64(0))
    return stem


def row_slices(offsets: np.ndarray, most: int = 4 * SLICE) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``most`` bytes; a longer text stands alone."""
    at, rows = 0, len(offsets) - 1
    while at < rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield at, end
        at = end


def shingle_sets(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's sorted set of hashed ``size``-word shingles, end to end, and the rows' bounds.

    A row with fewer words has one shingle, its whole sequence; a row without words has none.
    """
    n = np.diff(bounds)
    sums = np.zeros(len(words), np.uint64)
    place = np.arange(len(words)) - np.repeat(bounds[:-1], n)
    left = np.repeat(n, n) - place
    for k in range(size):
        factor = np.uint64(pow(_BASE, 2 * k + 3, 1 << 64))
        take = len(words) - k
        if take > 0:
            sums[:take] += np.where(left[:take] > k, words[k:] * factor, np.uint64(0))
    keep = (left >= size) | (place == 0)
    hashed, row = mix64(sums[keep]), np.repeat(np.arange(len(n)), n)[keep]
    order = np.lexsort((hashed, row))
    hashed, row = hashed[order], row[order]
    new = np.ones(len(hashed), bool)
    new[1:] = (hashed[1:] != hashed[:-1]) | (row[1:] != row[:-1])
    return hashed[new], np.searchsorted(row[new], np.arange(len(n) + 1))
