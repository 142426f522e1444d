"""The corpus pipeline stage by stage on small made-up tables with odd rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Good texts of varied words, bad ones of one repeated word, copies, a leaked test item and odd rows."""
    rng, folder = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    word = lambda: "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 8)))
    text = lambda n=80: " ".join(word() for _ in range(n))
    item, good = text(12), [text() for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(good)] + [(100 + i, "#### $$$$ " * 40 + str(i)) for i in range(40)]
    rows += [(200, good[3] + " end"), (3, good[3]), (None, good[4]), (None, good[4]), (201, good[7] + " " + item), (202, None), (203, "")]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i, _ in rows[:100:2]], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_what_they_should(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "stage")
        assert docs.schema == spark.read.parquet(f"{root}/documents.parquet").schema
        kept[name] = sorted(-1 if r.doc_id is None else r.doc_id for r in docs.collect())
    assert not {i for i in kept["quality classifier"] if 100 <= i < 140} and {*range(60)} <= {*kept["quality classifier"]}
    assert {*range(60)} <= {*kept["line dedup"]}
    alone = [i for i in kept["n-gram join"] if i < 200]
    assert alone == [*range(60)] and 200 not in kept["n-gram join"]
    assert 201 not in kept["decontamination"] and [i for i in kept["decontamination"] if i < 200] == [i for i in range(60)]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root).collect()
    assert {r.doc_id for r in packed} == {*kept["decontamination"]}


@pytest.mark.parametrize("empty", ["documents", "labels", "benchmark"])
def test_empty_tables(spark, root, tmp_path, empty):
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        (table.where("false") if name == empty else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert (corpus_pipeline.run(spark, str(tmp_path)).count() == 0) == (empty == "documents")
