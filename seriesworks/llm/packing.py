"""Pack documents into training sequences of a fixed number of tokens.

Documents are encoded once; only those longer than a sequence are cut. Pieces that fill a sequence
stand alone. All others are dealt at random to groups of a bounded number of pieces, and each group
is packed on its own: best fit gives a first packing, and a local search between underfull
sequences then raises the sum of squared fills until no exchange helps or no fewer sequences can hold
the tokens. A group of thousands of pieces wastes about as little as the whole corpus would.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.llm.encoding import TEXT_BYTES, encoder, tokenizer_file
from seriesworks.llm.storage import stored
from seriesworks.llm.words import slices

PIECES = "row long, doc_id long, piece int, start long, length long, ids_crc32 long"


def _piece_cutter(tokenizer: str, capacity: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, row = encoder(tokenizer), np.array([end_id], "<u4").tobytes(), 0
        for batch in batches:
            for rows in slices(batch, "text", TEXT_BYTES):
                base = rows.column("part")[0].as_py() << 40
                out: list[list[int]] = [[], [], [], [], [], []]
                for doc, ids in zip(rows.column("doc_id").to_pylist(), encode.encode(rows.column("text"))):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        for column, value in zip(out, (base + row, doc, piece, at // 4, len(own) // 4, zlib.crc32(own))):
                            column.append(value)
                        row += 1
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)],
                                                 names=[f.split()[0] for f in PIECES.split(", ")])
    return cut


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put items, longest first, into the fullest bin that has room; bins hold item numbers."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if a bin has room r
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fitting = rooms >> lengths[item]
        if fitting:
            room = (fitting & -fitting).bit_length() - 1 + lengths[item]
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_ = capacity, len(bins)
            bins.append([])
        bins[bin_].append(item)
        left = room - lengths[item]
        by_room.setdefault(left, []).append(bin_)
        rooms |= 1 << left
    return bins


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Exchange items between underfull bins while that raises the sum of squared fills.

    The fuller bin of an exchange gives nothing, one or two items and takes one longer item from an
    emptier bin, so that it fills up and the other empties. Each step takes the item that fills
    best. The search ends when no step is left, or when the bins are as few as the tokens need.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    least = -(-sum(fill) // capacity)
    used = sum(1 for f in fill if f)
    open_ = [b for b in range(len(bins)) if 0 < fill[b] < capacity]
    offered = sorted((lengths[i], i, b) for b in open_ for i in bins[b])
    waiting = sorted(open_, key=lambda b: fill[b])
    while waiting and used > least:
        target = waiting.pop()
        room = capacity - fill[target]
        if not room or not fill[target]:
            continue
        best = None
        for given in [(), *combinations(bins[target], 1), *combinations(bins[target], 2)]:
            size = sum(lengths[i] for i in given)
            at = bisect_right(offered, (size + room, len(lengths), 0)) - 1
            while at >= 0 and offered[at][0] > size + (best[0] if best else 0):
                length, item, source = offered[at]
                gain = length - size
                if source != target and fill[target] + gain > fill[source]:
                    best = (gain, given, item, source)
                    break
                at -= 1
            if best and best[0] == room:
                break
        if not best:
            continue
        gain, given, item, source = best
        moved = [(item, source, target)] + [(i, target, source) for i in given]
        for i, old, new in moved:
            _drop(offered, (lengths[i], i, old))
            bins[old].remove(i)
            bins[new].append(i)
            insort(offered, (lengths[i], i, new))
        fill[target] += gain
        fill[source] -= gain
        used -= not fill[source]
        if fill[target] == capacity:
            for i in bins[target]:
                _drop(offered, (lengths[i], i, target))
        for b in (source, target):
            if 0 < fill[b] < capacity:
                insort(waiting, b, key=lambda x: fill[x])
    return [b for b in bins if b]


def _drop(ordered: list[tuple[int, int, int]], entry: tuple[int, int, int]) -> None:
    del ordered[bisect_right(ordered, entry) - 1]


def _pack_group(capacity: int):
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        lengths = rows["length"].tolist()
        bins = improve(best_fit(lengths, capacity), lengths, capacity)
        order = np.fromiter((i for b in bins for i in b), np.int64, len(rows))
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        packed = rows.iloc[order].reset_index(drop=True)
        packed["sequence_id"] = packed["group"].astype("int64") * (1 << 32) + number
        packed["offset"] = packed.groupby("sequence_id")["length"].cumsum() - packed["length"]
        return packed.drop(columns=["row", "group"])
    return pack


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   group_size: int = 8192, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every token of every document in a sequence; one row per piece of a document.

    Null and empty texts are documents of the end id alone. Repeated rows are packed each, and
    other columns are ignored.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"),
                            F.col(text_column).cast("string").alias("text"),
                            F.spark_partition_id().cast("long").alias("part"))
    pieces = stored(rows.mapInArrow(_piece_cutter(tokenizer, capacity, end_id), PIECES), "pieces")
    part = pieces.where(F.col("length") < capacity)
    groups = -(-max(1, part.count()) // group_size)
    packed = (part.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("long")).groupBy("group")
              .applyInPandas(_pack_group(capacity), "doc_id long, piece int, start long, length long, "
                                                    "ids_crc32 long, sequence_id long, offset long"))
    full = pieces.where(F.col("length") == capacity).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (-1 - F.col("row")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack ``documents`` into sequences of 2048 tokens, each document closed by id 0."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
