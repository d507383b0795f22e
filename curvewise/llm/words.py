"""Hashes of words and word shingles over whole Arrow columns of text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; bounds the memory of the intermediate arrays.
PIECE = 1 << 18
#: Bytes of text whose words a task holds at a time.
SLICE = 1 << 20

_rng = np.random.default_rng(20240229)
_CODES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_CODES[_SPACES] = 0
_UNPUNCTUATED = _CODES.copy()
_UNPUNCTUATED[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full(4095, _STEP)]), dtype=np.uint64)
_FAR_STEP = np.uint64(pow(int(_STEP), 4096, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def slices(batch: pa.RecordBatch, limit: int = SLICE) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``limit`` bytes of text, so that memory doesn't grow with the batch.

    A text is never cut; an empty batch gives one empty part.
    """
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for low, high in zip(cuts, cuts[1:]):
        yield batch.slice(low, high - low)


@dataclass(frozen=True)
class Words:
    """Word hashes of all rows, end to end; row ``i`` has ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def _pieces(data: np.ndarray, offsets: np.ndarray):
    """Ranges of about PIECE bytes that end at white space or at the end of a row."""
    low, end = int(offsets[0]), int(offsets[-1])
    while low < end:
        high = min(low + PIECE, end)
        if high < end:
            spaces = np.flatnonzero(_SPACES[data[low:high]])
            row = int(offsets[np.searchsorted(offsets, high, side="right") - 1])
            cut = max(low + int(spaces[-1]) + 1 if len(spaces) else low, row)
            while cut <= low:
                row = int(offsets[np.searchsorted(offsets, high, side="right")])
                spaces = np.flatnonzero(_SPACES[data[high : min(high + PIECE, row)]])
                cut = high + int(spaces[0]) + 1 if len(spaces) else min(high + PIECE, row)
                if not len(spaces) and cut < row:
                    high, cut = cut, low
            high = cut
        yield low, high
        low = high


def hash_words(texts: pa.Array | pa.ChunkedArray, punctuation: bool = True) -> Words:
    """Words are runs without ASCII white space; A-Z count as a-z. NULL has no words.

    With ``punctuation=False`` ASCII punctuation after a word makes no difference.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, ends, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)
    codes = _CODES if punctuation else _UNPUNCTUATED
    starts, hashes = [], []
    for low, high in _pieces(data, offsets):
        bytes_ = data[low:high]
        ink = ~_SPACES[bytes_]
        begins = ink.copy()
        begins[1:] &= ~ink[:-1]
        rows = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low
        begins[rows] = ink[rows]
        at = np.flatnonzero(begins)
        if not len(at):
            continue
        place = np.arange(at[0], high - low) - np.repeat(at, np.diff(at, append=high - low))
        values = codes[bytes_[at[0] :]] * _POWERS[place & 4095]
        if (far := int(place.max()) >> 12):
            values *= np.cumprod(np.concatenate([[np.uint64(1)], np.full(far, _FAR_STEP)]), dtype=np.uint64)[place >> 12]
        hashes.append(mix(np.add.reduceat(values, at - at[0])))
        starts.append(at + low)
    if not starts:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets).astype(np.int64))


#: One factor for each place in a run of words, so that their order counts.
_FACTORS = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Each row's distinct shingles of ``width`` words (256 at most), sorted.

    Rows with fewer words have their whole sequence as the only shingle; rows without words have none.
    """
    n = max(len(words.hashes) - width + 1, 0)
    runs = np.zeros(n, np.uint64)
    for i in range(width):
        runs += words.hashes[i : i + n] * _FACTORS[i]
    runs = mix(runs)
    sets = []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if high - low >= width:
            found = np.sort(runs[low : high - width + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif high > low:
            short = sum((words.hashes[low + i : low + i + 1] * _FACTORS[i] for i in range(high - low)), np.zeros(1, np.uint64))
            sets.append(mix(short + np.uint64(high - low)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def table_shingle_sets(table: pa.Table, width: int) -> list[np.ndarray]:
    """``shingle_sets`` of the table's texts, hashed slice by slice."""
    batches = (part for batch in table.select(["text"]).to_batches() for part in slices(batch))
    return [found for part in batches for found in shingle_sets(hash_words(part["text"]), width)]
