"""Score texts with an interpolated modified Kneser-Ney model of word pairs.

Counting takes two passes over the training texts. The first counts words, and a word's place in the
sorted table of their hashes becomes its number. The second counts pairs of neighbouring words; every
text begins with a mark and ends with one. A pair belongs to a shard by its hash, so that no shard
depends on how frequent a word is. The task of a shard adds up its pairs, writes them as a sorted hash
array, and lists for each word with how many followers and predecessors it stands there.

Scoring maps these arrays into memory, one shard at a time. The probability of a word after another is
its discounted share of that word's followers, plus what the discounts left over times the share of
different words that it follows, which in turn is interpolated with an even one over all known words
and one unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.config import fresh_dir
from seriesworks.llm.hash_arrays import (HashArrays, arrays_of, count_pairs, shard_bits, shard_of, write_arrays,
                                         write_shard)
from seriesworks.llm.storage import stored
from seriesworks.llm.words import WHITE_SPACE, mix, slices, word_hashes

#: The hash that stands for the end of a text among those of words.
END = np.uint64(0x5851F42D4C957F2D)
#: Words or pairs that a task holds before it hands on their counts.
KEPT = 4_000_000
SCORED_AT_ONCE = 16 << 20
#: Per word: how many different words follow it so often, all that follow, and the different words before it.
GAINS = ["once", "twice", "thrice", "four_times", "more", "followed", "preceded"]


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of every text, each text closed by the end, and where the texts begin."""
    words = word_hashes(texts, WHITE_SPACE)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0

    def rows() -> pa.RecordBatch:
        keys, back = np.unique(np.concatenate([np.zeros(0, np.uint64), *[k for k, _ in held]]), return_inverse=True)
        counts = np.bincount(back, np.concatenate([np.zeros(0), *[n for _, n in held]]), len(keys))
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts.astype(np.int64))],
                                          names=["key", "n"])
    for batch in batches:
        for part in slices(batch, "text"):
            held.append(np.unique(_tokens(part.column("text"))[0], return_counts=True))
            size += len(held[-1][0])
            if size > KEPT:
                yield rows()
                held, size = [], 0
    yield rows()


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash of a pair of word numbers."""
    return mix(mix(first.astype(np.uint64) + np.uint64(1)) + second.astype(np.uint64))


def _pack(first: np.ndarray, second: np.ndarray, n: np.ndarray) -> bytes:
    """Sorted pairs as steps from one first word to the next, second words and counts."""
    small = np.uint32 if max(first.max(), second.max(), n.max()) < 1 << 32 else np.uint64
    columns = np.stack([np.diff(first, prepend=0), second, n]).astype(small)
    # Equal bytes of neighbouring numbers stand together.
    planes = columns.view(np.uint8).reshape(3, len(first), -1).transpose(0, 2, 1)
    return bytes([columns.itemsize]) + zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    size, planes = packed[0], np.frombuffer(zstandard.decompress(packed[1:]), np.uint8)
    columns = np.ascontiguousarray(planes.reshape(3, size, -1).transpose(0, 2, 1)).view(f"<u{size}")[:, :, 0].astype(np.int64)
    columns[0] = np.cumsum(columns[0])
    return columns


def _pair_counter(words: HashArrays, begin: int, bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows() -> pa.RecordBatch:
            pairs = np.stack(count_pairs(*np.concatenate(held, axis=1)))
            shards = shard_of(pair_keys(pairs[0], pairs[1]), bits)
            order = np.argsort(shards, kind="stable")
            cuts = np.append(np.flatnonzero(np.diff(shards[order], prepend=-1)), len(order))
            parts = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
            return pa.RecordBatch.from_arrays([pa.array([shards[p[0]] for p in parts], pa.int64()),
                                               pa.array([_pack(*pairs[:, p]) for p in parts], pa.binary())],
                                              names=["shard", "pairs"])
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, starts = _tokens(part.column("text"))
                second = words.find(tokens)[0]
                first = np.append(begin, second[:-1])
                first[starts[:-1]] = begin
                held.append(np.stack(count_pairs(first, second)))
                size += held[-1].shape[1]
                if size > KEPT:
                    yield rows()
                    held, size = [], 0
        if held:
            yield rows()
    return count


def _pair_writer(folder: str, kind: str):
    """Write the pairs of each shard and list what each word gains there.

    A further row per shard, under a negative number, says how many pairs it has.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None

        def close() -> Iterator[pa.RecordBatch]:
            if not held:
                return
            first, second, n = count_pairs(*np.concatenate(held, axis=1))
            keys = pair_keys(first, second)
            order = np.argsort(keys)
            write_shard(folder, current, {"key": keys[order], "n": n[order].astype(kind)})
            ids = np.union1d(first, second)
            after, before = np.searchsorted(ids, first), np.searchsorted(ids, second)
            kinds = np.bincount(after * 5 + np.minimum(n, 5) - 1, minlength=5 * len(ids)).reshape(-1, 5)
            gains = [*kinds.T, np.bincount(after, n, len(ids)), np.bincount(before, minlength=len(ids))]
            yield pa.RecordBatch.from_arrays([pa.array(np.append(ids, -1 - current)), *[
                pa.array(np.append(g, len(n)).astype(np.int64)) for g in gains]], names=["id", *GAINS])
        for batch in batches:
            for shard, pairs in zip(batch.column("shard").to_pylist(), batch.column("pairs")):
                if shard != current:
                    yield from close()
                    held, current = [], shard
                held.append(_unpack(pairs.as_py()))
        yield from close()
    return write


def discounts(once: int, twice: int, thrice: int, four_times: int) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    usual = np.array([0, 0.5, 1, 1.5])
    if not (once and twice and thrice and four_times):
        return usual
    share = once / (once + 2 * twice)
    found = np.array([0, 1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four_times / thrice])
    return np.where((found > 0) | (usual == 0), found, usual)


@dataclass
class LanguageModel:
    """Tables of words, pairs and what words gain from pairs, with the sums that the scores need."""
    words: HashArrays
    pairs: HashArrays
    contexts: HashArrays
    known: int
    tokens: int
    pair_types: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_left: float

    def scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per text: tokens, those known, and the log10 probability from word counts alone and from the model."""
        tokens, starts = _tokens(texts)
        word, keys = pd.factorize(tokens)
        ids, n = self.words.find(keys, "n")
        alone = np.log10((n + 1) / (self.tokens + self.known + 1))
        # The mark at the beginning of texts comes last; its number follows those of words.
        place, followed, left, preceded = self.contexts.find(_spread(np.append(ids, self.known)), "followed", "left", "preceded")
        share = np.maximum(preceded - self.word_discounts[np.minimum(preceded, 3)], 0) / max(self.pair_types, 1)
        share += self.word_left / (self.known + 1)
        left = np.where(place >= 0, left, 1)
        before = np.append(len(keys), word[:-1])
        before[starts[:-1]] = len(keys)
        first, second = np.append(ids, self.known)[before], ids[word]
        both, n = np.flatnonzero((first >= 0) & (second >= 0)), np.zeros(len(word))
        counts = self.pairs.find(pair_keys(first[both], second[both]), "n")[1]
        n[both] = np.maximum(counts - self.pair_discounts[np.minimum(counts, 3)], 0)
        found = np.log10(n / np.maximum(followed[before], 1) + left[before] * share[word])
        return (np.diff(starts), *[np.add.reduceat(v, starts[:-1]) for v in ((ids >= 0).astype(np.int64)[word], alone[word], found)])


def _spread(ids: np.ndarray) -> np.ndarray:
    """Word numbers as evenly spread keys; a missing word's -1 is in no table."""
    return mix(ids.astype(np.int64).view(np.uint64) + np.uint64(1))


def _context_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.set_column(0, "key", pa.array(_spread(batch.column("id").to_numpy()).view(np.int64)))


def train(documents: DataFrame, text_column: str = "text") -> LanguageModel:
    """Count all words and pairs of all texts. Null texts count as empty ones, repeated rows each."""
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    counted = stored(texts.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")),
                     "word-counts")
    known, tokens = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    words = write_arrays(counted, {"n": "<i8"}, "word-table", known)

    folder, bits, kind = fresh_dir(spark, "pair-table"), shard_bits(tokens), "<u4" if tokens < 1 << 32 else "<u8"
    parts = stored(texts.mapInArrow(_pair_counter(words, known, bits), "shard long, pairs binary")
                   .repartition(1 << bits, "shard").sortWithinPartitions("shard")
                   .mapInArrow(_pair_writer(folder, kind), ", ".join(f"{c} long" for c in ["id", *GAINS])), "word-gains")
    # One row per shard.
    sizes = {-1 - r["id"]: r["preceded"] for r in parts.where("id < 0").select("id", "preceded").collect()}
    types = sum(sizes.values())
    gains = stored(parts.where("id >= 0").groupBy("id").agg(*[F.sum(c).alias(c) for c in GAINS]), "word-contexts")
    sums = gains.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in GAINS[:4]],
                     *[F.count_if(F.col("preceded") == k) for k in range(1, 5)], F.count_if(F.col("preceded") > 2)).first()
    of_pairs, of_words = discounts(*sums[:4]), discounts(*sums[4:8])
    lost = sum(F.col(c) * float(d) for c, d in zip(GAINS[:5], of_pairs[[1, 2, 3, 3, 3]]))
    contexts = gains.select("id", "followed", "preceded", F.when(F.col("followed") > 0, lost / F.col("followed"))
                            .otherwise(1.0).alias("left"))
    table = write_arrays(contexts.mapInArrow(_context_keys, "key long, followed long, preceded long, left double"),
                         {"followed": "<i8", "preceded": "<i8", "left": "<f8"}, "context-table", known + 1)
    left = float(of_words[1:] @ np.array([sums[4], sums[5], sums[8]])) / types if types else 1.0
    return LanguageModel(words, arrays_of(folder, bits, {"n": kind}, sizes), table, known, tokens, types, of_pairs,
                         of_words, left)


def score(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every whole text.

    ``n_tokens`` counts its words and its end, ``n_known`` those that the model has met, and
    ``base_score`` is what the frequencies of single words alone give. ``perplexity`` is that of the
    model per token. A null text scores like an empty one; rows without an id are scored too.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SCORED_AT_ONCE):
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(pa.array, model.scores(rows.column("text")))],
                                                 names=["doc_id", "n_tokens", "n_known", "base_score", "score"])
    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"),
                            F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    scored = rows.mapInArrow(run, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed seventh of the documents, from which the model does not learn."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 7 == 2


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all ``documents`` by a model of those that are not held out."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = train(documents.where(~held_out()))
    return score(documents, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")
