"""Join documents whose sets of word n-grams are similar, with a grouped prefix join.

Any two sets with a Jaccard similarity of at least ``t`` share n-grams among the first of each in one
global order. Rare n-grams come first in that order; how common they are is counted over the whole
corpus in a table of fixed size. The steps:

1. Documents with the same prefix and set size form a group, and the prefixes of groups are indexed.
2. Groups that share too few n-grams with any other cannot hold a similar document and drop out.
3. The rest is expanded to distinct sets. Candidate pairs of sets are verified on all their n-grams.

What counts is which documents hang together, so sets already linked are not compared again. Sets
are first compared with a pivot of each list of the index, which links large families of copies
without listing their pairs. The pairs of still unlinked sets are then listed and verified in full.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesworks.llm.components import components
from seriesworks.llm.storage import stored
from seriesworks.llm.words import WHITE_SPACE, run_hashes, slices, word_hashes

SKETCH_BITS = 20
_SLICE = 1 << 16
#: Lists of up to so many sets need no pivot: their pairs are few.
SHORT_LIST = 8
#: Lists of the index longer than this are never sorted in one task.
LONG_LIST = 1 << 16


def gram_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; fewer words count as one n-gram, none give an empty set."""
    found = word_hashes(texts, WHITE_SPACE)
    for start, end in zip(found.first[:-1], found.first[1:]):
        own = found.hashes[start:end]
        yield np.unique(run_hashes(own, min(words, len(own)))) if len(own) else own


def _needed(size, percent: int):
    """The least overlap of a set of this size with a similar one."""
    return -(-size * percent // 100)


def _early(size: int) -> int:
    """How many of the n-grams that similar sets share lie in their prefixes; the smaller set counts.

    An eighth of the set: in a large corpus most texts share a few n-grams with others by chance, so a
    small fixed number would tell nothing.
    """
    return max(3, size // 8)


def _early_of(size: Column) -> Column:
    return F.greatest(F.lit(3), F.floor(size / 8))


def _counter(words: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in batches:
            for rows in slices(batch, "text"):
                grams = np.concatenate([np.zeros(0, np.uint64), *gram_sets(rows.column("text"), words)])
                counts += np.bincount((grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(counts))
        yield from _slices_of(counts)
    return count


def _slices_of(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts = [zlib.compress(counts[at:at + _SLICE].tobytes(), 1) for at in range(0, len(counts), _SLICE)]
    yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                     names=["slice", "counts"])


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, packed in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
            counts = np.frombuffer(zlib.decompress(packed), np.int64)
            total[number] = total[number] + counts if number in total else counts
    yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([c.tobytes() for c in total.values()],
                                                                            pa.binary())], names=["slice", "counts"])


def gram_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many documents have an n-gram of each hash range: an upper bound for every n-gram in it."""
    kind = "slice int, counts binary"
    parts = texts.mapInArrow(_counter(words), kind).repartition("slice").mapInArrow(_add_counts, kind).collect()
    counts = np.zeros(1 << SKETCH_BITS, np.int64)
    for part in parts:
        counts[part["slice"] * _SLICE:(part["slice"] + 1) * _SLICE] = np.frombuffer(part["counts"], np.int64)
    return counts


PROFILE = ("row long, key long, doc_id long, size long, set_id binary, group long, prefix array<long>, rare int")


def _profiler(counts: np.ndarray, words: int, percent: int, long_list: int):
    """Size, identity and prefix of each document's set; a task gives each group's prefix once."""
    levels = np.minimum(4 * np.log2(counts + 1), 255).astype(np.uint64) << np.uint64(56)
    # The order puts common n-grams last, so the rare ones of a prefix are its beginning.
    common = levels > np.uint64(min(4 * np.log2(max(long_list, 8 * counts.mean()) + 1), 255)) << np.uint64(56)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, number = set(), 0
        for batch in batches:
            for rows in slices(batch, "text"):
                out: dict[str, list] = {f.split()[0]: [] for f in PROFILE.split(", ")}
                base = rows.column("part")[0].as_py() << 40
                for key, doc, grams in zip(rows.column("key").to_pylist(), rows.column("doc_id").to_pylist(),
                                           gram_sets(rows.column("text"), words)):
                    size = len(grams)
                    place = min(size, size - _needed(size, percent) + _early(size))
                    area = (grams >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
                    order = np.argsort(levels[area] | (grams >> np.uint64(8)))[:place]
                    first = grams[order]
                    group = hashlib.blake2b(first.tobytes(), digest_size=16, salt=str(size).encode()[:16]).digest()
                    new = size and group not in seen
                    seen.add(group)
                    for column, value in zip(out.values(), (
                            base + number, key, doc, size, hashlib.blake2b(grams.tobytes(), digest_size=16).digest(),
                            int.from_bytes(group[:8], "little", signed=True),
                            first.view(np.int64) if new else None, int((~common[area[order]]).sum()))):
                        column.append(value)
                    number += 1
                kinds = [pa.int64()] * 4 + [pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out.values(), kinds)], names=list(out))
    return profile


def _fits(left: Column, sizes: Column, early: Column, percent: int) -> Column:
    """Whether ``left`` n-grams leave room for all others at one of the ``early`` first common n-grams of similar sets."""
    return (left + early - 1) * (100 + percent) >= sizes * percent


def _index(profiles: DataFrame, percent: int) -> DataFrame:
    """N-grams (``token``) that several groups have in their prefix, with those groups.

    ``left`` is how many n-grams the group's sets have from this one on.
    """
    listed = (profiles.select("group", "size", "rare", F.posexplode("prefix").alias("place", "token"))
              .select("group", "token", "size", (F.col("size") - F.col("place")).alias("left"),
                      (F.col("place") < F.col("rare")).alias("rare")))
    # A list of rare n-grams is bounded by their count over the corpus; longer lists are taken as shared.
    same = Window.partitionBy("token")
    rare = (listed.where("rare").withColumns({"low": F.min("group").over(same), "high": F.max("group").over(same),
                                              "least": F.min("size").over(same)}).where("low < high"))
    # An entry counts if it leaves room for the overlap with the smallest set that it can meet in its list.
    partner = F.greatest(F.col("least"), F.ceil(F.col("size") * percent / 100))
    rare = rare.where(_fits(F.col("left"), F.col("size") + partner, _early_of(F.col("size")), percent)).select("group", "token", "left")
    return rare.unionByName(listed.where("not rare").select("group", "token", "left")).distinct()


def _sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """The n-grams of each wanted set (``node``, ``set_id``, ``key`` of a text that has it)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                grams = [g.tobytes() for g in gram_sets(rows.column("text"), words)]
                names = [hashlib.blake2b(g, digest_size=16).digest() for g in grams]
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(grams, pa.binary())],
                                                 names=["set_id", "grams"])
    texts = documents.join(wanted.select("key"), "key", "left_semi")
    found = texts.select("text").mapInArrow(run, "set_id binary, grams binary")
    # Not stored: each comparison moves only the sets that it needs, and these are quickly found again.
    return found.join(wanted.select("set_id", "node"), "set_id").select("node", "grams")


def _verifier(percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                if len(x) > len(y):
                    x, y = y, x
                both = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return verify


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar."""
    # Stored, so that few pairs are sent to the sets. Only sets that a pair names are moved: each first one
    # with its pairs, and the second ones, which in pivot rounds are the pivots alone.
    pairs = stored(pairs, "set-pairs")
    second = sets.join(pairs.select(F.col("b").alias("node")).distinct(), "node", "left_semi")
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("x")), "a")
            .join(second.select(F.col("node").alias("b"), F.col("grams").alias("y")), "b"))
    return both.select("a", "b", "x", "y").mapInArrow(_verifier(percent), "a long, b long")


def _candidates(rows: DataFrame, percent: int, listed_in_full: bool = True) -> DataFrame:
    """Pairs (a, b) of fitting sizes with enough shared n-grams, from one row per shared n-gram.

    Unless all their common n-grams are listed, one suffices.
    """
    small, large = F.least("size", "other_size"), F.greatest("size", "other_size")
    fits = (small * 100 >= large * percent) & _fits(F.least("left", "other_left"), small + large, _early_of(small), percent)
    need = F.least(_early_of(small) if listed_in_full else F.lit(1), F.ceil(large * percent / 100))
    return (rows.where(fits)
            .groupBy(F.col("node").alias("a"), F.col("other").alias("b"))
            .agg(F.sum("weight").alias("shared"), F.max(need).alias("need")).where("shared >= need").select("a", "b"))


def _link_all(entries: DataFrame, sets: DataFrame, percent: int, rounds: int = 2) -> DataFrame:
    """``node`` and ``component`` of the sets that are linked with a smaller one.

    ``entries`` lists the sets (node, size, left) that share a token, with the weight of the token.
    """
    labels = None
    for turn in range(rounds + 1):
        if labels is None:
            named = entries.withColumn("component", F.col("node"))
        else:
            named = stored(entries.join(labels, "node", "left")
                           .withColumn("component", F.coalesce("component", "node")), "labelled-lists")
        # Only lists with several components can still link anything.
        by_part = named.groupBy("token", "component").agg(F.count("*").alias("n"))
        several = (by_part.groupBy("token").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("own"),
                                                F.max_by("component", F.struct("n", "component")).alias("main"))
                   .where(F.col("all") * F.col("all") > F.col("own")))
        named = stored(named.join(several.select("token", "main", "all"), "token"), "open-lists")
        entries = named.drop("component", "main", "all")
        pairs, rows = several.agg(F.sum((F.col("all") * F.col("all") - F.col("own")) / 2), F.sum("all")).first()
        if not pairs:
            break
        last = turn == rounds or pairs <= 4 * rows
        if last:
            other = named.select("token", *[F.col(c).alias(n) for c, n in (
                ("node", "other"), ("size", "other_size"), ("left", "other_left"), ("component", "other_component"))])
            met = named.join(other, "token").where("component < other_component")
        else:
            # First one pivot for all n-grams of a family; then each n-gram has a pivot of its own. One shared
            # n-gram suffices then, so short lists, which are mostly due to chance, wait until all pairs are listed.
            if turn:
                named = named.where(F.col("all") > SHORT_LIST)
            order = F.struct(F.xxhash64("node", *(["token"] if turn else [])), F.col("node"))
            pivots = named.where("component = main").groupBy("token").agg(
                F.min_by(F.struct("node", "size", "left"), order).alias("pivot"))
            met = (named.where("component <> main").join(pivots, "token")
                   .withColumns({"other": F.col("pivot.node"), "other_size": F.col("pivot.size"),
                                 "other_left": F.col("pivot.left")}))
        found = stored(_links(_candidates(met, percent, last or not turn), sets, percent), "similar-sets")
        # Components merge along the links between them.
        part = named.select("node", "component").distinct()
        between = (found.join(part.toDF("a", "pa"), "a").join(part.toDF("b", "pb"), "b")
                   .select(F.col("pa").alias("a"), F.col("pb").alias("b")))
        merged = components(between)
        if labels is None:
            labels = merged
        else:
            moved = labels.join(merged.toDF("component", "into"), "component", "left").select(
                "node", F.coalesce("into", "component").alias("component"))
            fresh = merged.join(labels.select("node"), "node", "left_anti")
            labels = stored(moved.unionByName(fresh), "set-components")
        if last:
            break
    return labels


def _rows(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Ids and texts with a ``key`` that only repeated rows share."""
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return texts.withColumn("key", F.xxhash64("doc_id", "text"))


def _components(texts: DataFrame, words: int, percent: int, long_list: int) -> tuple[DataFrame, DataFrame]:
    """The profile of every row, and ``set_id``, ``component``, ``component_id`` and ``first_key`` of every set.

    ``first_key`` is that of the row with the smallest id in the component, of those without any if
    no row has one.
    """
    counts = gram_counts(texts.select("text"), words)
    profiles = stored(texts.withColumn("part", F.spark_partition_id().cast("long"))
                      .mapInArrow(_profiler(counts, words, percent, long_list), PROFILE), "set-profiles")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    sets = profiles.where("size > 0").groupBy("set_id").agg(
        F.min("row").alias("node"), first.alias("first"), F.first("size").alias("size"), F.min("group").alias("group"))
    sets = stored(sets.withColumn("key", F.col("first.key")), "distinct-sets")

    index = stored(_index(profiles, percent), "shared-grams")
    sizes = sets.groupBy("group").agg(F.max("size").alias("size"), F.count("*").alias("members"))
    smallest = F.ceil(F.col("size") * percent / 100)
    sharing = (index.groupBy("group").agg(F.count("*").alias("shared")).join(sizes, "group")
               .where(F.col("shared") >= F.least(_early_of(smallest), smallest)))
    # The members of a group share its whole prefix, which stands for enough n-grams.
    within = sizes.where("members > 1").select("group", F.xxhash64("group", F.lit("group")).alias("token"),
                                               F.col("size").alias("left"),
                                               _early_of(F.col("size")).alias("weight"))
    lists = index.join(sharing.select("group"), "group").withColumn("weight", F.lit(1)).unionByName(within)
    entries = stored(lists.join(sets, "group").select("token", "node", "size", "left", "weight"), "set-lists")
    # Stored, so that its size is known: while it is small, the texts are not shuffled to find these sets.
    wanted = stored(sets.join(entries.select("node").distinct(), "node", "left_semi").select("set_id", "node", "key"),
                    "wanted-sets")
    labels = _link_all(entries, _sets(texts, wanted, words), percent)

    if labels is not None:
        sets = sets.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    else:
        sets = sets.withColumn("component", F.col("node"))
    names = sets.groupBy("component").agg(F.min("first").alias("name"))
    return profiles, sets.join(names, "component").select(
        "set_id", "component", F.col("name.doc_id").alias("component_id"), F.col("name.key").alias("first_key"))


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 75, id_column: str = "doc_id",
                      text_column: str = "text", long_list: int = LONG_LIST) -> DataFrame:
    """Per document: the size of its n-gram set and the component of similar documents it belongs to.

    Words are runs of anything but ASCII white space after A-Z are lower-cased. Two documents are linked
    if 100 times the common n-grams are at least ``percent`` times all n-grams of the two.
    ``component_id`` is the smallest id that links lead to. Documents without words (null, empty or
    blank texts) are linked with nothing. Rows that share an id are compared like any others; rows
    without an id lend their links but name no component.
    """
    profiles, sets = _components(_rows(documents, id_column, text_column), words, percent, long_list)
    return (profiles.select("doc_id", "size", "set_id").join(sets.select("set_id", "component_id"), "set_id", "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_of_each(documents: DataFrame, words: int = 5, percent: int = 75, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """``documents`` with one row of every component of similar ones, that with the smallest id.

    Repeated rows count as copies, and so do rows without an id; one of these stays only if no row of its
    component has an id. Documents without words all stay.
    """
    profiles, sets = _components(_rows(documents, id_column, text_column), words, percent, LONG_LIST)
    found = profiles.where("size > 0").join(sets, "set_id")
    copies = stored(found.where("key <> first_key").select(F.col("key").alias("_key")).distinct(), "copies")
    repeated = stored(found.where("key = first_key").groupBy(F.col("key").alias("_key")).count().where("count > 1")
                      .select("_key"), "repeated-rows")
    key = F.xxhash64(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
    kept = documents.withColumn("_key", key).join(copies, "_key", "left_anti")
    if not repeated.isEmpty():
        once = kept.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
        kept = kept.join(repeated, "_key", "left_anti").unionByName(once)
    return kept.select(documents.columns)


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of ``documents`` that share three quarters of their runs of five words."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
