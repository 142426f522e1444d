"""Find passages of test items in a corpus with a distributed positional inverted index.

``build_index`` stores, for every segment of documents, the sorted positions of each word.
``find_passages`` looks up every window of consecutive item words: the positions of its rarest
word give the possible starts, and the offset-adjusted lists of its other words are intersected
with them from the rarest on. A segment holds about 4 MB of text (or one longer document), so
memory does not depend on the size of the corpus. The windows of the test items lie in blocks in the
shared folder, where each task reads them one after the other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.config import fresh_dir
from seriesworks.llm.storage import file_store, stored
from seriesworks.llm.words import NON_WORD, slices, word_hashes

INDEX_SCHEMA = ("segment long, ids array<long>, word_counts array<int>, terms binary, term_starts binary, "
                "positions binary")
MATCH_SCHEMA = "doc_id long, n_words long, hit_words array<int>, items array<string>, near_items array<string>"


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Store the positional index of every word of every text; one row per segment of documents."""
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"),
                            F.col(text_column).cast("string").alias("text"),
                            F.spark_partition_id().cast("long").alias("part"))
    return stored(rows.mapInArrow(_index_segments, INDEX_SCHEMA), "word-positions")


def _index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = 0
    for batch in batches:
        for part in slices(batch, "text"):
            words = word_hashes(part.column("text"), NON_WORD)
            order = np.argsort(words.hashes, kind="stable")
            in_order = words.hashes[order]
            starts = np.flatnonzero(np.append(True, in_order[1:] != in_order[:-1])) if len(order) else order
            segment = (part.column("part")[0].as_py() << 32) + number
            number += 1
            yield pa.RecordBatch.from_arrays([
                pa.array([segment]), pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([words.counts().astype(np.int32)], pa.list_(pa.int32())),
                pa.array([in_order[starts].tobytes()], pa.binary()),
                pa.array([np.append(starts, len(order)).astype(np.uint32).tobytes()], pa.binary()),
                pa.array([order.astype(np.uint32).tobytes()], pa.binary()),
            ], names=["segment", "ids", "word_counts", "terms", "term_starts", "positions"])


def _item_windows(length: int, block_bytes: int):
    """Distinct windows of consecutive words of a block of items, by length, and the items of each."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch, "text", block_bytes):
                words = word_hashes(block.column("text"), NON_WORD)
                owners: dict[bytes, set[str]] = defaultdict(set)
                for i, name in enumerate(block.column("item").to_pylist()):
                    own = words.hashes[words.first[i]:words.first[i + 1]]
                    size = min(length, len(own))
                    for at in range(len(own) - size + 1 if size else 0):
                        owners[own[at:at + size].tobytes()].add(name)
                for size in sorted({len(k) // 8 for k in owners}):
                    keys = [k for k in owners if len(k) == 8 * size]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([size], pa.int32()), pa.array([b"".join(keys)], pa.binary()),
                         pa.array([[sorted(owners[k]) for k in keys]], pa.list_(pa.list_(pa.string())))],
                        names=["size", "windows", "owners"])
    return build


@lru_cache(maxsize=1)
def _window_files(folder: str) -> list[str]:
    store, path = file_store(folder)
    return sorted(f.path for f in store.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet") and f.size)


@lru_cache(maxsize=8)
def _window_block(folder: str, file: str, group: int) -> list[tuple[np.ndarray, list[list[str]]]]:
    with pq.ParquetFile(file, filesystem=file_store(folder)[0]) as source:
        rows = source.read_row_group(group).to_pylist()
    return [(np.frombuffer(r["windows"], np.uint64).reshape(-1, r["size"]), r["owners"]) for r in rows]


def _stored_windows(folder: str) -> Iterator[tuple[np.ndarray, list[list[str]]]]:
    """All windows in the shared folder, one block in memory after the other; the last few are kept."""
    for file in _window_files(folder):
        with pq.ParquetFile(file, filesystem=file_store(folder)[0]) as source:
            groups = source.num_row_groups
        for group in range(groups):
            yield from _window_block(folder, file, group)


def _search_segment(row: dict, folder: str, slop: int) -> dict:
    """Matches in one segment: hit words and items of each document."""
    terms = np.frombuffer(row["terms"], np.uint64)
    starts = np.frombuffer(row["term_starts"], np.uint32).astype(np.int64)
    positions = np.frombuffer(row["positions"], np.uint32).astype(np.int64)
    counts = np.asarray(row["word_counts"], np.int64)
    first = np.concatenate([[0], np.cumsum(counts)])
    # One ascending key per posting: the word's number, then the position.
    keys = (np.repeat(np.arange(len(terms)), np.diff(starts)) << 32) + positions
    hit = np.zeros(len(positions) + 1, np.int64)
    exact_items, near_items = defaultdict(set), defaultdict(set)
    for wanted, owners in _stored_windows(folder) if len(terms) else ():
        size = wanted.shape[1]
        number = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
        known = np.flatnonzero((terms[number] == wanted).all(axis=1))
        number = number[known]
        frequency = starts[number + 1] - starts[number]
        rarest_first = np.argsort(frequency, axis=1, kind="stable")
        lead = rarest_first[:, :1]
        lead_term = np.take_along_axis(number, lead, 1)[:, 0]
        n = np.take_along_axis(frequency, lead, 1)[:, 0]
        window = np.repeat(np.arange(len(known)), n)
        within = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n)
        begin = positions[starts[lead_term][window] + within] - lead[window, 0]
        document = np.searchsorted(first, begin, side="right") - 1
        inside = (begin >= 0) & (begin + size <= len(positions))
        inside[inside] = begin[inside] + size <= first[document[inside] + 1]
        window, begin, document = window[inside], begin[inside], document[inside]
        exact = np.ones(len(window), bool)
        for rank in range(1, size):
            offset = rarest_first[window, rank]
            base = number[window, offset] << 32
            target = begin + offset
            low = np.maximum(target - slop, first[document])
            high = np.minimum(target + slop, first[document + 1] - 1)
            found = np.searchsorted(keys, base + low)
            near = (found < len(keys)) & (keys[np.minimum(found, len(keys) - 1)] <= base + high)
            if slop:
                at = np.minimum(np.searchsorted(keys, base + target), len(keys) - 1)
                exact &= keys[at] == base + target
            window, begin, document, exact = window[near], begin[near], document[near], exact[near]
        np.add.at(hit, begin[exact], 1)
        np.add.at(hit, begin[exact] + size, -1)
        for d, w, e in set(zip(document.tolist(), known[window].tolist(), exact.tolist())):
            near_items[d].update(owners[w])
            if e:
                exact_items[d].update(owners[w])
    covered = np.flatnonzero(np.cumsum(hit[:-1]) > 0)
    bounds = np.searchsorted(covered, first)
    rows = range(len(counts))
    return {"doc_id": row["ids"], "n_words": counts.tolist(),
            "hit_words": [(covered[bounds[d]:bounds[d + 1]] - first[d]).tolist() for d in rows],
            "items": [sorted(exact_items.get(d, ())) for d in rows],
            "near_items": [sorted(near_items.get(d, ())) for d in rows]}


def find_passages(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, item_column: str = "item_id",
                  text_column: str = "text", block_bytes: int = 1 << 20) -> DataFrame:
    """One row per indexed document with the words and items that windows of item words hit.

    ``hit_words`` are the positions of document words inside an exact occurrence of a window;
    ``items`` own such windows. ``near_items`` own windows all of whose words occur in the document
    with each at most ``slop`` words from its place (exact occurrences included). An item with fewer
    words than ``window`` is one window; one without words (or null) matches nothing. Items without
    an id are reported as the empty string. Tasks write the windows in blocks of about ``block_bytes`` of
    item text to the shared folder, and every search reads them from there.
    """
    wanted = items.select(F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"),
                          F.col(text_column).cast("string").alias("text"))
    folder = fresh_dir(index.sparkSession, "item-windows")
    # A row group of about 64 MB holds a few blocks.
    (wanted.mapInArrow(_item_windows(window, block_bytes), "size int, windows binary, owners array<array<string>>")
     .write.option("parquet.block.size", 64 << 20).parquet(folder))
    return index.mapInArrow(_searcher(folder, slop), MATCH_SCHEMA)


def _searcher(folder: str, slop: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("hit_words", pa.list_(pa.int32())),
                           ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string()))])
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pydict(_search_segment(batch.slice(i, 1).to_pylist()[0], folder, slop),
                                                 schema=types)
    return search


def contamination(documents: DataFrame, items: DataFrame, window: int = 10, slop: int = 1) -> DataFrame:
    """Per document: its words, the words inside passages of test items, and the items they come from.

    Null and empty texts have no words and are clean. Rows that repeat are judged one by one, and
    other columns of either table are ignored.
    """
    found = find_passages(build_index(documents), items, window, slop)
    names = F.array_join(F.array_sort("items"), ",")
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"),
                        F.size("near_items").cast("long").alias("n_near_items"))


def clean_of_test_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without those that hold a passage of a test item."""
    hits = contamination(documents, items, slop=0).where("contaminated").select(F.col("doc_id").alias("_hit")).distinct()
    # Stored ids have a known size: while they are few, Spark sends them to the texts instead of shuffling all texts.
    dirty = stored(hits, "documents-with-test-items")
    return documents.join(dirty, F.col("doc_id") == F.col("_hit"), "left_anti")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of ``documents`` with passages of ten words of ``benchmark`` items."""
    return contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
