"""Exact nearest neighbours by largest inner product, as a join of blocks of vectors.

Vectors are stored in blocks with an int8 copy. A tile, one block of queries against one block of
candidates, starts with the int8 products: with the length of what rounding took from each vector
they bound every inner product from both sides. Only pairs that can still be among a query's best
are computed in double precision; heaps keep each query's best over the tiles of a task, and one
ranking merges the tasks. Every candidate is covered, so nothing is missed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesworks.llm.storage import stored

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
BLOCKS = "dimension int, ids binary, vectors binary, small binary, scale binary, lost binary"


def _to_blocks(size: int, copies: int):
    """Valid vectors in blocks of ``size``; of equal vectors a block keeps the ``copies`` smallest ids."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                yield from _block(batch.slice(at, size), copies)
    return blocks


def _block(rows: pa.RecordBatch, copies: int) -> Iterator[pa.RecordBatch]:
    vectors, ids = rows.column("vector"), rows.column("id")
    known = vectors.is_valid().to_numpy(zero_copy_only=False) & ids.is_valid().to_numpy(zero_copy_only=False)
    lengths = np.where(known, vectors.value_lengths().fill_null(0).to_numpy(), 0)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # nulls become NaN
    starts = np.cumsum(vectors.value_lengths().fill_null(0).to_numpy()) - vectors.value_lengths().fill_null(0).to_numpy()
    names = ids.fill_null(0).to_numpy()
    for dimension in np.unique(lengths[lengths > 0]):
        own = np.flatnonzero(lengths == dimension)
        x = flat[starts[own][:, None] + np.arange(dimension)]
        good = np.isfinite(x).all(axis=1) & (x != 0).any(axis=1)
        x, own = x[good], names[own[good]]
        order = np.argsort(own, kind="stable")
        x, own = x[order], own[order]
        if copies and len(own):
            _, same = np.unique(x, axis=0, return_inverse=True)
            by_value = np.argsort(same.ravel(), kind="stable")
            sizes = np.bincount(same.ravel())
            rank = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            keep = np.sort(by_value[rank < copies])
            x, own = x[keep], own[keep]
        if not len(own):
            continue
        scale = np.abs(x).max(axis=1) / 127
        scale[scale == 0] = 1  # of vectors too small to divide; what is lost stays in the bound
        small = np.rint(x / scale[:, None]).astype(np.int8)
        lost = np.sqrt(((x - small * scale[:, None]) ** 2).sum(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(dimension)], pa.int32())] + [pa.array([a.tobytes()], pa.binary()) for a in
                                                        (own.astype(np.int64), x, small, scale, lost)],
            names=["dimension", "ids", "vectors", "small", "scale", "lost"])


class _Side:
    """The arrays of one block."""

    def __init__(self, row: dict):
        d = row["dimension"]
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.ids, self.scale, self.lost = read("ids", np.int64), read("scale", np.float64), read("lost", np.float64)
        self.vectors = read("vectors", np.float64).reshape(-1, d)
        self.small = read("small", np.int8).reshape(-1, d)
        self.length = np.sqrt((self.vectors ** 2).sum(axis=1))


def _search(k: int):
    """The best of a group of candidate blocks for each query of a group of query blocks."""
    def search(asked: pa.Table, corpus: pa.Table) -> pa.Table:
        found = []
        for q in range(asked.num_rows):
            queries = _Side(asked.slice(q, 1).to_pylist()[0])
            heaps: list[list[tuple[float, int]]] = [[] for _ in queries.ids]  # (score, -id), worst first
            for c in range(corpus.num_rows):
                _tile(queries, _Side(corpus.slice(c, 1).to_pylist()[0]), k, heaps)
            sizes = [len(h) for h in heaps]
            best = [hit for h in heaps for hit in h]
            found.append(pa.table({"query_id": pa.array(np.repeat(queries.ids, sizes), pa.int64()),
                                   "vec_id": pa.array([-n for _, n in best], pa.int64()),
                                   "score": pa.array([s for s, _ in best], pa.float64())}))
        return pa.concat_tables(found) if found else FOUND.empty_table()
    return search


def _tile(queries: _Side, others: _Side, k: int, heaps: list[list[tuple[float, int]]]) -> None:
    # Products of int8 values are whole numbers; single precision holds them up to 1,000 dimensions.
    exact = np.float32 if queries.small.shape[1] <= 1000 else np.float64
    about = (queries.small.astype(exact) @ others.small.astype(exact).T).astype(np.float64)
    about *= queries.scale[:, None] * others.scale
    bound = queries.lost[:, None] * others.length + (queries.length + queries.lost)[:, None] * others.lost
    bound += 1e-12 * queries.length[:, None] * others.length
    own = queries.ids[:, None] == others.ids
    low = np.where(own, -np.inf, about - bound)
    least = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps])
    if len(others.ids) > k:
        least = np.maximum(least, np.partition(low, -k, axis=1)[:, -k])
    q, o = np.nonzero((about + bound >= least[:, None]) & ~own)
    for at in range(0, len(q), 1 << 16):
        i, j = q[at:at + (1 << 16)], o[at:at + (1 << 16)]
        scores = (queries.vectors[i] * others.vectors[j]).sum(axis=1)
        for n, score, name in zip(i.tolist(), scores.tolist(), others.ids[j].tolist()):
            if len(heaps[n]) < k:
                heapq.heappush(heaps[n], (score, -name))
            elif (score, -name) > heaps[n][0]:
                heapq.heapreplace(heaps[n], (score, -name))


def _grouped(blocks: DataFrame, group: int) -> tuple[DataFrame, int]:
    """Blocks dealt to groups of ``group`` on average, and the number of groups."""
    groups = -(-blocks.count() // group) or 1
    return blocks.withColumn("own", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int")), groups


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding", block_size: int = 4096, group: int = 4) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, nearest first.

    Ties go to the smaller id; a query is no candidate of its own. Vectors that are null, zero or
    hold null or non-finite values take no part, nor do rows without an id; vectors of different
    lengths are not compared. Ids are expected not to repeat. A task searches about ``group`` blocks of
    candidates for about as many blocks of queries, so the number of tasks grows with both tables and
    the memory of a task with neither.
    """
    pick = lambda df: df.select(F.col(id_column).cast("long").alias("id"),
                                F.col(vector_column).cast("array<double>").alias("vector"))
    corpus, stripes = _grouped(stored(pick(vectors).mapInArrow(_to_blocks(block_size, k + 1), BLOCKS), "vector-blocks"), group)
    asked, bands = _grouped(stored(pick(queries).mapInArrow(_to_blocks(block_size, 0), BLOCKS), "query-blocks"), group)
    # Each group of candidates meets each group of queries of its dimension once.
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.withColumnRenamed("own", "band").withColumn("stripe", every(stripes))
    corpus = corpus.withColumnRenamed("own", "stripe").withColumn("band", every(bands))
    key = ["dimension", "band", "stripe"]
    found = (asked.groupBy(*key).cogroup(corpus.groupBy(*key))
             .applyInArrow(_search(k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
