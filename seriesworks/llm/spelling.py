"""Group spelling variants: words that are one inserted, deleted or replaced character apart.

All words form a trie of their beginnings and one of their ends, and every node of the two has a
number. A word cut at a place is a pair of numbers (beginning, end). A word with one character left
out is such a pair too: the beginning before the character and the end after it. Therefore

* two words with an equal pair and one character left out of each differ in that character alone;
* a word whose own pair equals another's with one left out is that word without the character.

So exact neighbours come from an equality join of integer pairs, however long the words are. The words
that share a pair differ in one character at one place, so such a group is no larger than the alphabet.

Node numbers come from sorted words: a word shares the nodes of its common beginning with the word
before it. Every task numbers its own range of words; nodes on the way to the last word of a range,
which several tasks can meet, are numbered beforehand.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesworks.config import shared_dir
from seriesworks.llm.storage import stored
from seriesworks.llm.words import slices

#: A word is a run of Latin letters.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Distinct words that a task counts before it hands them on.
KEPT_WORDS = 500_000
_TASK_BITS = 40
END_GAP, GAP, WHOLE = 0, 1, 2


def _counter(least_length: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            words = [w for w in counts if len(w) >= least_length]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()),
                                               pa.array([counts[w] for w in words], pa.int64())], names=["word", "n"])
        for batch in batches:
            for part in slices(batch, "text"):
                # Bytes lower-case A-Z only.
                text = "\n".join(filter(None, part.column("text").to_pylist())).encode().lower().decode()
                counts.update(LETTERS.findall(text))
                if len(counts) > KEPT_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()
    return count


def letter_words(documents: DataFrame, text_column: str = "text", least_length: int = 1) -> DataFrame:
    """``word`` and number of occurrences ``n`` of all runs of Latin letters, A-Z in lower case."""
    texts = documents.select(F.col(text_column).cast("string").alias("text"))
    return (texts.mapInArrow(_counter(least_length), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _common(a: str, b: str) -> int:
    """Length of the common beginning."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    return next(i for i in range(size) if a[i] != b[i])


def _paths(words: Iterator[str], first: int, before: tuple[str, list[int]], after: tuple[str, list[int]]):
    """Trie nodes on the way to each of the sorted ``words``, from the root on.

    ``before`` and ``after`` are a word before and one not before all of them, with their nodes.
    """
    last, path = before
    ahead, known = after
    for word in words:
        shared, coming = _common(last, word), _common(word, ahead)
        path = path[:shared + 1] + known[shared + 1:coming + 1]
        new = len(word) + 1 - len(path)
        path = path + list(range(first, first + new))
        first, last = first + new, word
        yield word, path


def _sorted_with_ends(words: DataFrame, key: str) -> tuple[DataFrame, list[str], list[list[int]]]:
    """The rows in ranges of ``key``, and the last key of each range with its nodes: one per partition."""
    shared_dir(words.sparkSession)
    ordered = words.repartitionByRange(key).sortWithinPartitions(key).checkpoint()
    rows = ordered.groupBy(F.spark_partition_id()).agg(F.max(key)).collect()
    ends = sorted(r[1] for r in rows)
    return ordered, ends, [path for _, path in _paths(iter(ends), 1, ("", [0]), ("", [0]))]


def _task_paths(keys: list[str], state: dict, ends: list[str], end_paths: list[list[int]]) -> list[list[int]]:
    """Nodes of the next sorted keys of a task, which keeps its place in ``state``."""
    if not state:
        at = bisect_left(ends, keys[0])
        state.update(next=(TaskContext.get().partitionId() + 1) << _TASK_BITS, after=(ends[at], end_paths[at]),
                     before=(ends[at - 1], end_paths[at - 1]) if at else ("", [0]))
    paths = [path for _, path in _paths(iter(keys), state["next"], state["before"], state["after"])]
    state["next"] += sum(map(len, keys))
    state["before"] = (keys[-1], paths[-1])
    return paths


def _beginnings(ends: list[str], end_paths: list[list[int]]):
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, row = {}, TaskContext.get().partitionId() << _TASK_BITS
        for batch in batches:
            if batch.num_rows:
                paths = _task_paths(batch.column("word").to_pylist(), state, ends, end_paths)
                ids = np.arange(row, row + batch.num_rows)
                row += batch.num_rows
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids), pa.array(paths, pa.list_(pa.int64()))],
                                                 names=["word", "n", "id", "nodes"])
    return number


PAIR = "head long, tail long, kind int, id long, n long"


def _pairs(ends: list[str], end_paths: list[list[int]]):
    """Every word cut at every place, whole and with one character left out."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            backward = batch.column("backward").to_pylist()
            out = []
            for word, tails, heads, row, n in zip(
                    backward, _task_paths(backward, state, ends, end_paths), batch.column("nodes"),
                    batch.column("id").to_pylist(), batch.column("n").to_pylist()):
                heads, tails, size = heads.values.to_numpy(), np.array(tails[::-1]), len(word)
                # Leaving out any of several equal neighbours gives the same word; the last one counts.
                codes = np.frombuffer(word[::-1].encode("utf-32-le"), np.uint32)
                kind = np.full(2 * size + 1, WHOLE)
                kind[:size] = np.where(np.append(codes[1:] != codes[:-1], True), END_GAP, GAP)
                out.append((np.concatenate([heads[:-1], heads]), np.concatenate([tails[1:], tails]), kind,
                            np.full(len(kind), row), np.full(len(kind), n)))
            columns = [np.concatenate(c) for c in zip(*out)]
            columns[2] = columns[2].astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["head", "tail", "kind", "id", "n"])
    return cut


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many neighbours each pair gives a word, and the most frequent of them.

    Rows come sorted by pair, words with a character left out first, frequent ones before rare ones.
    """
    rest = [np.zeros(0, np.int64)] * 5
    for batch in batches:
        rows = [np.concatenate(pair) for pair in zip(rest, (c.to_numpy() for c in batch.columns))]
        if len(rows[0]):
            # The last pair may go on in the next batch.
            cut = int(np.argmax((rows[0] == rows[0][-1]) & (rows[1] == rows[1][-1])))
            rest = [c[cut:] for c in rows]
            if cut:
                yield _within_pairs(*[c[:cut] for c in rows])
    if len(rest[0]):
        yield _within_pairs(*rest)


def _within_pairs(head: np.ndarray, tail: np.ndarray, kind: np.ndarray, ids: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    row = np.arange(len(ids))
    begins = np.append(True, (head[1:] != head[:-1]) | (tail[1:] != tail[:-1]))
    first, pair = np.flatnonzero(begins), np.cumsum(begins) - 1
    last = np.append(first[1:], len(ids)) - 1
    gaps, shorter = np.add.reduceat(kind != WHOLE, first, dtype=np.int64), kind[last] == WHOLE
    dropped = np.add.reduceat(kind == END_GAP, first, dtype=np.int64)
    # Replaced characters: the first word of the pair, or for that word the second.
    swapped = row[(kind != WHOLE) & (gaps[pair] > 1)]
    best = first[pair[swapped]]
    # The word without the character, and from that word all with one more.
    longer = row[(kind == END_GAP) & shorter[pair]]
    whole = np.flatnonzero(shorter & (dropped > 0))
    most = np.minimum.reduceat(np.where(kind == END_GAP, row, len(ids)), first)[whole]
    who = np.concatenate([swapped, longer, last[whole]])
    near = np.concatenate([gaps[pair[swapped]] - 1, np.ones(len(longer), np.int64), dropped[whole]])
    best = np.concatenate([best + (best == swapped), last[pair[longer]], most])
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[who], near, ids[best], n[best])],
                                      names=["id", "n_near", "near_id", "near_n"])


def _roots(links: DataFrame) -> DataFrame:
    """``id`` and ``root_id``, the last of the forms that lead on from ``form_id``.

    Each step doubles how far a word looks ahead. A form is several times as frequent as its word, so
    chains are short and never close.
    """
    current = stored(links.select("id", F.col("form_id").alias("root_id")), "spelling-roots")
    while True:
        ahead = current.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        moved = stored(current.join(ahead, "root_id", "left"), "spelling-steps")
        if moved.where("next_id is not null").isEmpty():
            return current
        current = moved.select("id", F.coalesce("next_id", "root_id").alias("root_id"))


def spelling_forms(documents: DataFrame, text_column: str = "text", least_length: int = 5, least_count: int = 3,
                   ratio: int = 2) -> DataFrame:
    """Per word of a corpus: the more frequent word that it seems to be a variant of.

    Words are runs of Latin letters with A-Z in lower case, of at least ``least_length`` characters and
    ``least_count`` occurrences ``n``. ``n_near`` counts the words one inserted, deleted or replaced
    character away. The most frequent of them (of equal ones the first in code-point order) is the
    word's ``form``, if it has at least ``ratio`` (2 or more) times its occurrences, ``form_n``; else
    both are null. ``root`` is where the forms lead in the end, the word itself if it has none.

    Null and empty texts have no words, repeated rows count each, and no documents give no rows.
    """
    words = letter_words(documents, text_column, least_length).where(F.col("n") >= least_count)
    ordered, ends, paths = _sorted_with_ends(words, "word")
    numbered = stored(ordered.mapInArrow(_beginnings(ends, paths), "word string, n long, id long, nodes array<long>"),
                      "numbered-words")
    ordered, ends, paths = _sorted_with_ends(numbered.withColumn("backward", F.reverse("word")).drop("word"), "backward")
    pairs = (ordered.mapInArrow(_pairs(ends, paths), PAIR).repartition("head", "tail")
             .sortWithinPartitions("head", "tail", F.col("kind") == WHOLE, F.desc("n"), "id"))
    # The smaller of two ids is the word that sorts first.
    best = F.max(F.struct("near_n", (-F.col("near_id")).alias("order")))
    near = (pairs.mapInArrow(_neighbours, "id long, n_near long, near_id long, near_n long")
            .groupBy("id").agg(F.sum("n_near").alias("n_near"), best.alias("best")))
    words = numbered.select("id", "word", "n")
    found = stored(words.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *[F.when(F.col("best.near_n") >= ratio * F.col("n"), value).alias(name)
          for value, name in ((F.col("best.near_n"), "form_n"), (-F.col("best.order"), "form_id"))]), "near-words")
    roots = _roots(found.where("form_id is not null"))
    named = lambda name: words.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name))
    forms = (found.where("form_id is not null").join(roots, "id").join(named("form"), "form_id")
             .join(named("root"), "root_id"))
    columns = ["word", "form", "root", "n", "n_near", "form_n"]
    return forms.select(columns).unionByName(found.where("form_id is null").select(
        "word", F.lit(None).cast("string").alias("form"), F.col("word").alias("root"), "n", "n_near", "form_n"))
