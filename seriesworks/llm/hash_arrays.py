"""Tables of sorted 64-bit keys with values, written by Spark tasks and memory-mapped by workers.

Keys are spread evenly over their range (hashes, or numbers passed through ``mix``), so their top bits
cut a table into shards of like size. Every shard is a file of ascending keys and one file per value
column. A lookup sorts its keys and opens one shard after another, so a worker never holds more of the
table than a shard.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesworks.config import fresh_dir
from seriesworks.llm.storage import file_store, mapped

SHARD_ROWS = 1 << 22


def shard_bits(rows: int, at_once: int = SHARD_ROWS) -> int:
    """Bits that cut so many rows into shards of at most about ``at_once``."""
    return max(0, -(-rows // at_once) - 1).bit_length()


def shard_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def count_pairs(first: np.ndarray, second: np.ndarray,
                n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers in order, with how often they occur or the sums of their counts ``n``."""
    if not len(first):
        return first, second, np.zeros(0, np.int64)
    if max(first.max(), second.max()) < 1 << 32:
        # Both fit one key, which sorts much faster than two columns.
        codes = first.astype(np.uint64) << np.uint64(32) | second.astype(np.uint64)
        if n is None:
            codes, n = np.unique(codes, return_counts=True)
        else:
            order = np.argsort(codes)
            codes = codes[order]
            new = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
            codes, n = codes[new], np.add.reduceat(n[order], new)
        return (codes >> np.uint64(32)).astype(np.int64), (codes & np.uint64(0xFFFFFFFF)).astype(np.int64), n
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])))
    n = np.diff(new, append=len(first)) if n is None else np.add.reduceat(n[order], new)
    return first[new], second[new], n


def write_shard(folder: str, shard: int, columns: dict[str, np.ndarray]) -> None:
    """Write one shard; a repeated attempt puts equal files in place of the first."""
    store, root = file_store(folder)
    store.create_dir(root, recursive=True)
    for name, values in columns.items():
        own = f"{root}/.{name}-{shard}-{uuid.uuid4().hex}"
        with store.open_output_stream(own) as output:
            output.write(np.ascontiguousarray(values).data)
        store.move(own, f"{root}/{name}-{shard}")


@dataclass
class HashArrays:
    """Where a table lies, how many top bits name a shard, its value types, and the rows before each shard."""
    folder: str
    bits: int
    kinds: dict[str, str]
    before: np.ndarray

    def find(self, keys: np.ndarray, *names: str) -> list[np.ndarray]:
        """The place of each key in the table (-1 if absent) and its values (0 if absent)."""
        back, wanted = pd.factorize(keys)
        order = np.argsort(wanted)
        wanted = wanted[order]
        places = np.full(len(wanted), -1)
        values = [np.zeros(len(wanted), self.kinds[name]) for name in names]
        shards = shard_of(wanted, self.bits)
        store, root = file_store(self.folder)
        cuts = np.append(np.flatnonzero(np.diff(shards, prepend=-1)), len(wanted))
        for start, end in zip(cuts[:-1], cuts[1:]):
            shard = int(shards[start])
            if self.before[shard] == self.before[shard + 1]:
                continue
            known = mapped(store, f"{root}/key-{shard}", "<u8")
            at = np.minimum(np.searchsorted(known, wanted[start:end]), len(known) - 1)
            hit = known[at] == wanted[start:end]
            places[start:end][hit] = at[hit] + self.before[shard]
            for name, out in zip(names, values):
                out[start:end][hit] = mapped(store, f"{root}/{name}-{shard}", self.kinds[name])[at[hit]]
        sorted_place = np.empty(len(order), np.int64)
        sorted_place[order] = np.arange(len(order))
        back = sorted_place[back]
        return [places[back], *[v[back] for v in values]]


def arrays_of(folder: str, bits: int, kinds: dict[str, str], sizes: dict[int, int]) -> HashArrays:
    """The table whose shards were written with so many rows each."""
    counts = np.zeros((1 << bits) + 1, np.int64)
    counts[[shard + 1 for shard in sizes]] = list(sizes.values())
    return HashArrays(folder, bits, kinds, np.cumsum(counts))


def write_arrays(rows: DataFrame, kinds: dict[str, str], purpose: str, count: int | None = None) -> HashArrays:
    """Write ``rows`` (distinct ``key`` and the columns of ``kinds``) as hash arrays in the shared folder."""
    folder = fresh_dir(rows.sparkSession, purpose)
    bits = shard_bits(rows.count() if count is None else count)
    names = ["key", *kinds]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current, sizes = [], None, {}

        def close() -> None:
            if held:
                columns = {n: np.concatenate(c) for n, c in zip(names, zip(*held))}
                sizes[current] = len(columns["key"])
                write_shard(folder, current, columns)
        for batch in batches:
            shards = batch.column("shard").to_numpy()
            cuts = np.append(np.flatnonzero(np.diff(shards, prepend=-1)), len(shards))
            for start, end in zip(cuts[:-1], cuts[1:]):
                if shards[start] != current:
                    close()
                    held, current = [], int(shards[start])
                held.append([batch.column(n).to_numpy()[start:end].astype(kinds.get(n, "<i8")) for n in names])
        close()
        yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64()), pa.array(sizes.values(), pa.int64())],
                                         names=["shard", "rows"])
    shard = F.shiftrightunsigned("key", 64 - bits) if bits else F.lit(0).cast("long")
    unsigned = F.col("key").bitwiseXOR(F.lit(-1 << 63))
    spread = (rows.select(shard.alias("shard"), *names).repartition(1 << bits, "shard")
              .sortWithinPartitions("shard", unsigned))
    # One row per shard.
    sizes = spread.mapInArrow(write, "shard long, rows long").collect()
    return arrays_of(folder, bits, kinds, {r["shard"]: r["rows"] for r in sizes})
