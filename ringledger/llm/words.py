"""Words of whole Arrow text columns as 64-bit hashes, computed on the UTF-8 bytes with numpy.

A word is a run of bytes of one class (by default everything but ASCII white space); A-Z counts as
a-z. Equal words have equal hashes anywhere in the corpus, so tasks can exchange hashes instead of
strings. Texts are read whole; memory is bounded by windows of about a megabyte (or one longer word).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_class(excluded: bytes) -> np.ndarray:
    """A lookup table that is true for the bytes a word may hold."""
    table = np.ones(256, bool)
    table[np.frombuffer(excluded, np.uint8)] = False
    return table


NOT_SPACE = byte_class(b"\t\n\v\f\r ")
ALPHANUMERIC = byte_class(bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80))
                          ) | np.isin(np.arange(256), np.arange(65, 91))


def _letter_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection, so equality is kept)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_VALUES = _letter_values()
_POWERS: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for offsets below n; kept for the usual window size."""
    if n > WINDOW:
        return _powers(_BASE, n), _powers(_INVERSE, n)
    if not _POWERS:
        _POWERS.update(up=_powers(_BASE, WINDOW), down=_powers(_INVERSE, WINDOW))
    return _POWERS["up"], _POWERS["down"]


class Words(NamedTuple):
    """The words of a column of texts, text after text."""

    hashes: np.ndarray  #: uint64, one for each word
    counts: np.ndarray  #: int64, words of each text
    starts: np.ndarray  #: int64, byte offset of each word in its text
    ends: np.ndarray    #: int64, byte offset behind each word in its text


def flat_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, each closed by a line feed, and where each text starts and the last ends."""
    large = pc.fill_null(texts, "").cast(pa.large_string())
    closed = pc.binary_join_element_wise(large, pa.scalar("", large.type), pa.scalar("\n", large.type))
    if isinstance(closed, pa.ChunkedArray):
        closed = closed.combine_chunks()
    if not len(closed):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(closed.buffers()[1], np.int64)[closed.offset:closed.offset + len(closed) + 1]
    return np.frombuffer(closed.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Hash every word of every text; a null text has no words."""
    data, offsets = flat_text(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, none)
    hashes, starts, ends = [], [], []
    at = 0
    while at < len(data):
        to = _window_end(data, at, word_bytes)
        part = data[at:to]
        inside = np.zeros(len(part) + 2, np.int8)
        inside[1:-1] = word_bytes[part]
        edges = np.diff(inside)
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        up, down = _power_tables(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUES[part] * up[:len(part)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        ends.append(last + at)
        at = to
    starts, ends = np.concatenate(starts), np.concatenate(ends)
    bounds = np.searchsorted(starts, offsets)
    counts = np.diff(bounds)
    origin = np.repeat(offsets[:-1], counts)
    return Words(np.concatenate(hashes), counts, starts - origin, ends - origin)


def _window_end(data: np.ndarray, at: int, word_bytes: np.ndarray) -> int:
    """The end of a window that starts at ``at`` and cuts no word."""
    to = at + WINDOW
    if to >= len(data):
        return len(data)
    back = np.flatnonzero(~word_bytes[data[max(at, to - 4096):to]])
    if len(back):
        return max(at, to - 4096) + int(back[-1]) + 1
    while to < len(data):
        gap = np.flatnonzero(~word_bytes[data[to:to + WINDOW]])
        if len(gap):
            return to + int(gap[0]) + 1
        to += WINDOW
    return len(data)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` consecutive words, ignoring where texts end."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i, factor in enumerate(_powers(0xD6E8FEB86659FD93, length + 1)[1:]):
        total += hashes[i:i + n] * factor
    return mix(total + np.uint64(length))


def shingles(words: Words, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word shingles of each text, with repeats, and how many each text has.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    ends = np.cumsum(words.counts)
    begins = ends - words.counts
    rolled = sequence_hashes(words.hashes, length)
    long = words.counts >= length
    number = np.where(long, words.counts - length + 1, np.minimum(words.counts, 1))
    total = int(number.sum())
    out_ends = np.cumsum(number)
    place = np.arange(total) + np.repeat(begins - (out_ends - number), number)
    result = np.zeros(total, np.uint64)
    full = np.repeat(long, number)
    result[full] = rolled[place[full]]
    for n in range(1, length):
        which = np.flatnonzero(words.counts == n)
        if len(which):
            parts = words.hashes[begins[which][:, None] + np.arange(n)]
            factors = _powers(0xD6E8FEB86659FD93, n + 1)[1:]
            result[out_ends[which] - 1] = mix((parts * factors).sum(axis=1, dtype=np.uint64) + np.uint64(n))
    return result, number


def distinct_by_text(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each text's values."""
    parts, at = [], 0
    for n in counts.tolist():
        parts.append(np.unique(values[at:at + n]) if n > 1 else values[at:at + n])
        at += n
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return (np.concatenate(parts) if parts else values[:0]), sizes


def text_slices(batches, column: str, limit: int = 16 << 20):
    """Cut Arrow batches so that each holds about ``limit`` bytes of text (one text at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(bounds, bounds[1:]):
            yield batch.slice(a, b - a)
