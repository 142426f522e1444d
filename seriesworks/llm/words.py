"""Word hashes of whole texts, computed on the UTF-8 bytes of an Arrow column with numpy.

A text is cut into words at delimiter bytes after A-Z are lower-cased. Every word gets a 64-bit
polynomial hash of its bytes; runs of words get a 64-bit hash of their word hashes. Nothing here
loops over words or characters in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes hashed at once; longer columns are hashed in blocks that end at a delimiter.
BLOCK = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def delimiter_table(*ranges: tuple[int, int]) -> np.ndarray:
    """True for the bytes that separate words, given as inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Words are runs of anything but ASCII white space.
WHITE_SPACE = delimiter_table((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of lower-case letters, digits and non-ASCII characters.
NON_WORD = delimiter_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit hashes so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _tables(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Value of each byte, powers of the base, and the lower-casing map."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    powers = np.full(length + 1, _STEP, dtype=np.uint64)
    powers[0] = 1
    return values[lower], np.cumprod(powers, dtype=np.uint64), lower


@dataclass
class Words:
    """Words of several texts in order: hash and first byte of each, and the words before each text."""
    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text; nulls count as empty texts."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    bounds = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_hashes(column: pa.Array, delimiters: np.ndarray) -> Words:
    """Hash every word of every text of a string column."""
    data, bounds = text_buffers(column)
    starts, hashes, at = [], [], 0
    while at < len(data):
        end = _block_end(data, bounds, at, delimiters)
        s, h = _hash_block(data[at:end], bounds[(bounds > at) & (bounds < end)] - at, delimiters)
        starts.append(s + at)
        hashes.append(h)
        at = end
    all_starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    all_hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return Words(all_hashes, np.searchsorted(all_starts, bounds), all_starts)


def _block_end(data: np.ndarray, bounds: np.ndarray, at: int, delimiters: np.ndarray) -> int:
    """Where to end the block from ``at``: after a text if possible, else at a delimiter."""
    if len(data) - at <= BLOCK:
        return len(data)
    end = bounds[np.searchsorted(bounds, at + BLOCK, side="right") - 1]
    if end > at:
        return int(end)
    start = at + BLOCK
    while start < len(data):
        stop = min(start + BLOCK, len(data))
        found = np.flatnonzero(delimiters[data[start:stop]])
        text_end = bounds[np.searchsorted(bounds, start)]
        here = min(start + found[0] if len(found) else stop, text_end)
        if len(found) or text_end <= stop:
            return int(here)
        start = stop
    return len(data)


def _hash_block(data: np.ndarray, cuts: np.ndarray, delimiters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values, powers, lower = _tables(max(BLOCK, 1 << (len(data) - 1).bit_length()))
    inside = ~delimiters[lower[data]]
    before = np.empty(len(data) + 1, dtype=bool)
    before[0] = False
    before[1:] = inside
    is_start = inside & ~before[:-1]
    after = np.append(inside[1:], False)
    is_end = inside & ~after
    if len(cuts):
        is_start[cuts] = inside[cuts]
        is_end[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(is_start), np.flatnonzero(is_end) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values[data] * powers[:len(data)], out=sums[1:])
    # Shift every word's polynomial to one common power, so that a word hashes alike at any place.
    shift = _inverse_powers(len(powers) - 1)[starts]
    return starts, mix((sums[ends] - sums[starts]) * shift)


@lru_cache(maxsize=4)
def _inverse_powers(length: int) -> np.ndarray:
    inverse = np.full(length + 1, pow(int(_STEP), -1, 1 << 64), dtype=np.uint64)
    inverse[0] = 1
    return np.cumprod(inverse, dtype=np.uint64)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes; empty if there are fewer words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(length):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i:i + count]
    return mix(total)


def slices(batch: pa.RecordBatch, column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text; a longer text stays whole."""
    if not batch.num_rows:
        return
    _, bounds = text_buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
        end = min(end, batch.num_rows)
        yield batch.slice(at, end - at)
        at = end
