"""Mine phrases of words that stand together more often than their parts suggest.

A phrase can be frequent only if its shorter parts are. Words are therefore ranked by frequency, and
texts become rows of ranks with gaps where a rare word or the end of a piece stands. Then, per length:

1. Neighbouring ranks are counted as cells of a square matrix, cut into tiles. Frequent ranks are
   small, so a few tiles near the origin take most pairs; they are counted by direct addressing in a
   dense array. Pairs of all other tiles are sorted and counted as coordinates.
2. Spark adds up the counts of all tasks. Frequent pairs are ranked in turn and stand for phrases of
   one more word, so that neighbouring phrases are again pairs of ranks.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesworks.llm.hash_arrays import HashArrays, count_pairs, write_arrays
from seriesworks.llm.storage import stored
from seriesworks.llm.words import delimiter_table, mix, slices, text_buffers, word_hashes
from seriesworks.operators.merge import dense_ids

#: Bytes that end a piece of text; no phrase crosses them.
BREAKS = delimiter_table(*[(ord(c), ord(c)) for c in ".,;:!?"], (0x0A, 0x0D))
DELIMITERS = BREAKS | delimiter_table((0x20, 0x20), (0x09, 0x09))
_TO_SPACE = bytes(0x20 if delimiter else byte for byte, delimiter in enumerate(DELIMITERS))
#: Side of a tile, and how many tiles along each axis are counted in dense arrays.
TILE, DENSE = 1024, 2
#: Words, or pairs outside the dense tiles, that a task holds before it hands on their counts.
KEPT_WORDS, KEPT_PAIRS = 500_000, 4_000_000
GAP = -1


def _word_counter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word per language, and of all words under no word."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, own in counts.items():
            words = [*own, None]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words)), pa.array(words, pa.string()),
                                              pa.array([*own.values(), own.total()], pa.int64())],
                                             names=["lang", "word", "n"])
        counts.clear()
    for batch in batches:
        for part in slices(batch, "text"):
            texts = defaultdict(list)
            for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
                texts[lang].append(text)
            for lang, own in texts.items():
                counts[lang].update("\n".join(own).encode().lower().translate(_TO_SPACE).split())
            if sum(map(len, counts.values())) > KEPT_WORDS:
                yield from rows()
    yield from rows()


def _salted(hashes: np.ndarray, langs: list[str], sizes: np.ndarray) -> np.ndarray:
    """Word hashes that differ between languages; each of ``langs`` owns ``sizes`` words in turn."""
    salts = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
    return mix(hashes + np.repeat(np.array([salts[lang] for lang in langs], np.uint64), sizes))


def _word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = _salted(word_hashes(batch.column("word"), DELIMITERS).hashes, batch.column("lang").to_pylist(),
                       np.ones(batch.num_rows, np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("id")], names=["key", "id"])


def _ranked(phrases: DataFrame, *tie: str) -> DataFrame:
    """Number phrases from 0 on, the most frequent first."""
    numbered = dense_ids(phrases.withColumn("order", -F.col("n")), ["order", *tie], F.lit(-1).cast("long"))
    return stored(numbered.drop("order"), "ranked-phrases")


def _encoder(vocabulary: HashArrays, kind: str):
    """Texts as ranks of their words, with gaps for rare words and between pieces."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                column = part.column("text")
                words = word_hashes(column, DELIMITERS)
                places, ranks = vocabulary.find(
                    _salted(words.hashes, part.column("lang").to_pylist(), words.counts()), "id")
                pieces = np.cumsum(BREAKS[text_buffers(column)[0]])[words.starts]
                ends = np.union1d(np.flatnonzero(np.diff(pieces)) + 1, words.first[1:-1])
                ranks = np.insert(np.where(places < 0, GAP, ranks), ends, GAP)
                yield pa.RecordBatch.from_arrays([pa.array([ranks.astype(kind).tobytes()], pa.binary())], names=["ranks"])
    return encode


@dataclass
class Pairs:
    """The ranks of frequent pairs of ``symbols`` different ranks."""
    table: HashArrays
    symbols: int

    def ranks(self, row: np.ndarray) -> np.ndarray:
        """Per place the rank of the pair that begins there; a gap if it is rare or has one."""
        whole = np.flatnonzero((row[:-1] >= 0) & (row[1:] >= 0))
        places, found = self.table.find(pair_keys(row[whole], row[whole + 1], self.symbols), "id")
        out = np.full(max(0, len(row) - 1), GAP)
        out[whole] = np.where(places < 0, GAP, found)
        return out


def pair_keys(left: np.ndarray, right: np.ndarray, symbols: int) -> np.ndarray:
    """One key per cell of the matrix of pairs; distinct for up to 2^32 symbols."""
    return mix(left.astype(np.uint64) * np.uint64(symbols) + right.astype(np.uint64))


def _pair_counter(shorter: list[Pairs], kind: str):
    """Count neighbouring ranks, of phrases as long as ``shorter`` leads to."""
    side = TILE * DENSE

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense = np.zeros((DENSE * DENSE, TILE * TILE), np.int64)
        sparse, held = [], 0

        def coordinates() -> pa.RecordBatch:
            return _pair_rows(*count_pairs(*np.concatenate([np.zeros((2, 0), np.int64), *sparse], axis=1)))
        for batch in batches:
            for ranks in batch.column("ranks"):
                row = np.frombuffer(ranks.as_buffer(), kind).astype(np.int64)
                for pairs in shorter:
                    row = pairs.ranks(row)
                whole = np.flatnonzero((row[:-1] >= 0) & (row[1:] >= 0))
                left, right = row[whole], row[whole + 1]
                near = (left < side) & (right < side)
                a, b = left[near], right[near]
                tiles = a // TILE * DENSE + b // TILE
                for tile in range(len(dense)):
                    own = tiles == tile
                    if own.any():
                        dense[tile] += np.bincount(a[own] % TILE * TILE + b[own] % TILE, minlength=TILE * TILE)
                sparse.append(np.stack([left[~near], right[~near]]))
                held += len(left) - len(a)
                if held > KEPT_PAIRS:
                    yield coordinates()
                    sparse, held = [], 0
        yield coordinates()
        for tile, cells in enumerate(dense):
            at = np.flatnonzero(cells)
            yield _pair_rows(tile // DENSE * TILE + at // TILE, tile % DENSE * TILE + at % TILE, cells[at])
    return count


def _pair_rows(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (left, right, n)], names=["left", "right", "n"])


def _pair_table(pairs: DataFrame, symbols: int) -> Pairs:
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pair_keys(batch.column("left").to_numpy(), batch.column("right").to_numpy(), symbols)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("id")], names=["key", "id"])
    rows = pairs.select("left", "right", "id").mapInArrow(keyed, "key long, id long")
    return Pairs(write_arrays(rows, {"id": "<i8"}, "phrase-ranks", pairs.count()), symbols)


def _weakest_cut(words: int) -> Column:
    """The lowest score of a phrase cut in two, at the smallest ``k`` that gives it."""
    cuts = []
    for k in range(1, words):
        left, right = F.element_at("heads", k), F.element_at("tails", words - k)
        # Decimals, because the product can pass 64 bits.
        parts = left.cast("decimal(19,0)") + right.cast("decimal(19,0)")
        score = F.call_function("div", F.col("n").cast("decimal(19,0)") * F.lit(2_000_000).cast("decimal(7,0)"), parts)
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(documents: DataFrame, least_count: int = 30, longest: int = 4, covered_percent: int = 80,
                 top: int = 2000, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words per language whose words belong together most.

    Words are what stands between blanks, tabs and the marks ``.,;:!?`` or line breaks, with A-Z in lower
    case; phrases lie between marks and line breaks. A phrase counts with at least ``least_count``
    occurrences ``a``. Cut in two parts with ``l`` and ``r`` occurrences it scores 2,000,000 a / (l + r),
    rounded down; its lowest score is its own. A phrase of which a longer one has at least
    ``covered_percent`` of the occurrences is left out. ``n`` counts all words of the language.

    Rows without a language belong to ``und``; null texts are empty. Repeated rows count each. Without
    frequent phrases there are no rows.
    """
    texts = documents.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"),
                             F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    counted = stored(texts.mapInArrow(_word_counter, "lang string, word string, n long").groupBy("lang", "word")
                     .agg(F.sum("n").alias("n")).where((F.col("n") >= least_count) | F.col("word").isNull()), "word-counts")
    totals = counted.where("word is null").select("lang", F.col("n").alias("total"))
    words = _ranked(counted.where("word is not null"), "lang", "word")
    symbols = words.count()
    kind = "<i4" if symbols < 1 << 31 else "<i8"
    vocabulary = write_arrays(words.mapInArrow(_word_keys, "key long, id long"), {"id": "<i8"}, "word-ranks", symbols)
    rows = stored(texts.mapInArrow(_encoder(vocabulary, kind), "ranks binary"), "ranked-texts")

    phrases = words.select("id", "lang", "n", F.col("word").alias("phrase"), F.col("word").alias("last"),
                           F.array("n").alias("heads"), F.array("n").alias("tails"))
    shorter, found = [], []
    for length in range(2, longest + 1):
        pairs = _ranked(rows.mapInArrow(_pair_counter(shorter, kind), "left long, right long, n long")
                        .groupBy("left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count),
                        "left", "right")
        inside = (pairs.select(F.col("left").alias("id"), "n").unionByName(pairs.select(F.col("right").alias("id"), "n"))
                  .groupBy("id").agg(F.max("n").alias("longer")))
        if found:
            found[-1] = found[-1].join(inside, "id", "left")
        a = phrases.select(F.col("id").alias("left"), "lang", "phrase", F.col("heads").alias("before"))
        b = phrases.select(F.col("id").alias("right"), "last", F.col("tails").alias("after"))
        phrases = stored(pairs.join(a, "left").join(b, "right").select(
            "id", "lang", "n", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last",
            F.array_append("before", F.col("n")).alias("heads"), F.array_append("after", F.col("n")).alias("tails")), "phrases")
        found.append(phrases.withColumn("cut", _weakest_cut(length)))
        if length < longest:
            shorter.append(_pair_table(pairs, symbols))
            symbols = pairs.count()
    found[-1] = found[-1].withColumn("longer", F.lit(0).cast("long"))

    covered = F.col("longer").cast("decimal(19,0)") * 100 >= F.col("n").cast("decimal(19,0)") * covered_percent
    own = [f.where(~F.coalesce(covered, F.lit(False))).select("lang", "phrase", "n", "cut") for f in found]
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    return (reduce(DataFrame.unionByName, own).withColumn("rank", F.row_number().over(best).cast("long"))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))


def frequent_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Collocations of ``documents`` per language."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
