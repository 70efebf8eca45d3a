"""Word hashes of whole Arrow batches, computed with array operations.

A word's hash is a polynomial of its bytes.  One running sum over a stretch of text
gives the hash of every word in it, so the cost per byte does not depend on the
number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in stretches of about this many bytes, cut between words, so that
# the arrays made from them stay small.
STRETCH = 1 << 18
_BASE = 0x9E3779B97F4A7C15


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that equal differences do not stay visible."""
    mixed = values ^ (values >> np.uint64(32))
    mixed = mixed * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed = mixed * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def odd_numbers(count: int, seed: int) -> np.ndarray:
    """Fixed odd 64-bit multipliers."""
    return np.random.default_rng(seed).integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


# For each byte: a number for its value with A-Z lowered, and whether it is white space.
_NUMBERS = odd_numbers(256, 1)[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]
_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Powers of the base and its inverse, by their number; made once in each task.
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``length`` powers of the base, and of its inverse."""
    size = 1 << max(length.bit_length(), STRETCH.bit_length())
    if size not in _POWERS:
        bases = (_BASE, pow(_BASE, -1, 1 << 64))
        _POWERS.clear()
        _POWERS[size] = tuple(np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)])) for base in bases)
    return _POWERS[size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins and ends; nulls are empty."""
    column = texts.cast(pa.large_binary())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), ends


def stretches(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``STRETCH`` bytes that end between texts or words."""
    at, stop = int(ends[0]), int(ends[-1])
    while at < stop:
        cut = min(at + STRETCH, stop)
        if cut < stop:
            bound = int(ends[np.searchsorted(ends, cut, "right") - 1])
            if bound > at:
                cut = bound
            else:
                while cut < stop and not _BLANK[data[cut]]:
                    cut += 1
        yield at, cut
        at = cut


def word_places(data: np.ndarray, ends: np.ndarray, at: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one byte of every word between ``at`` and ``stop``."""
    solid = ~_BLANK[data[at:stop]]
    edges = ends[(ends > at) & (ends < stop)] - at
    gap_before, gap_after = np.ones(stop - at, bool), np.ones(stop - at, bool)
    gap_before[1:], gap_after[:-1] = ~solid[:-1], ~solid[1:]
    gap_before[edges] = True
    gap_after[edges - 1] = True
    return np.flatnonzero(solid & gap_before) + at, np.flatnonzero(solid & gap_after) + at + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, at: int, stop: int) -> np.ndarray:
    """Hashes of the words at ``starts`` to ``stops``, with A-Z in lower case."""
    values, (power, inverse) = _NUMBERS[data[at:stop]], _powers(stop - at)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * power[: stop - at], dtype=np.uint64)])
    return scrambled((sums[stops - at] - sums[starts - at]) * inverse[starts - at])


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for each text the index of its first one, with the total last."""
    data, ends = text_bytes(texts)
    places, hashes = [], []
    for at, stop in stretches(data, ends):
        starts, stops = word_places(data, ends, at, stop)
        places.append(starts)
        hashes.append(word_hashes(data, starts, stops, at, stop))
    if not places:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), ends)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds the arrays made from them."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
    # Workers wait for later tasks; what they no longer use goes back to the machine.
    pa.default_memory_pool().release_unused()
