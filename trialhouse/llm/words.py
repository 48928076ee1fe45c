"""Words of whole text columns as NumPy arrays of 64-bit hashes.

Arrow hands a worker its texts as one UTF-8 buffer.  Words are found and hashed
there by array operations, about a megabyte at a time, so a very long text
needs no more working memory than its own words.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)


def lower(byte: int) -> int:
    return byte + 32 if 65 <= byte <= 90 else byte


def _codes(is_word) -> np.ndarray:
    """A random non-zero number per word byte (A-Z as a-z), 0 for separators."""
    draw = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    return np.array([draw[lower(b)] if is_word(b) else 0 for b in range(256)], np.uint64)


# Everything but blanks and the ASCII control spaces.
SPACED = _codes(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# Letters, digits and everything outside ASCII.
ALNUM = _codes(lambda b: 0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80)

_POWERS = np.cumprod(np.full(4096, 0x5851F42D4C957F2D, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    x = (x ^ (x >> _SHIFT)) * _MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text starts; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def hash_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the index of its first word (and the end)."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    hashes, starts, low = [], [], 0
    while low < len(data):
        high = min(low + BLOCK, len(data))
        while high < len(data) and not edge[high]:  # a block ends at a separator or a text's end
            stop = np.flatnonzero((codes[data[high:high + BLOCK]] == 0) | edge[high:high + BLOCK][:len(data) - high])
            if len(stop):
                high += int(stop[0])
                break
            high = min(high + BLOCK, len(data))
        value = codes[data[low:high]]
        begins = value != 0
        begins[1:] &= (value[:-1] == 0) | edge[low + 1:high]
        first = np.flatnonzero(begins)
        if len(first):
            place = np.arange(len(value)) - np.repeat(np.r_[0, first], np.diff(np.r_[0, first, len(value)]))
            hashes.append(mix(np.add.reduceat(value * _POWERS[place & 4095], first)))
            starts.append(first + low)
        low = high
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def word_hash(word: str, codes: np.ndarray) -> int:
    """The hash that ``hash_words`` gives to one word."""
    data, offsets = text_buffer(pa.array([word]))
    return int(hash_words(data, offsets, codes)[0][0])


def shingle_sets(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words of each text, sorted, as hashes; and where each text's set starts.

    A text with fewer words has its whole sequence as its one run; one without
    words has an empty set.
    """
    sets = []
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled = mix(rolled + words[k:k + len(rolled)] + np.uint64(k))
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= size:
            s = np.sort(rolled[a:b - size + 1])
            sets.append(s[np.r_[True, s[1:] != s[:-1]]])
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for w in words[a:b]:
                whole = mix(whole + w)
            sets.append(whole)
        else:
            sets.append(words[:0])
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    return (np.concatenate(sets) if sets else words[:0]), np.r_[0, np.cumsum(lengths)]


def apart_from(spans: list[tuple[str, int, int]]) -> Callable[[int, int], bool]:
    """Whether a stretch from ``start`` to ``end`` overlaps none of the spans (``kind, start, end``)."""
    taken = sorted((start, end) for _, start, end in spans)
    starts, ends = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))

    def apart(start: int, end: int) -> bool:
        before = bisect_left(starts, end)  # spans that begin before the stretch ends
        return not before or ends[before - 1] <= start
    return apart


def slices(batch: pa.RecordBatch, column: str, most: int = 8 << 20):
    """Consecutive parts of a batch with about ``most`` bytes of text each, one row at least."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    low = 0
    while low < batch.num_rows:
        done = size[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(size, done + most, "right")))
        yield batch.slice(low, high - low)
        low = high
