"""Turn raw documents into packed training sequences.

Each stage takes the documents that the stage before kept and returns those it keeps itself; the
last one returns the packed pieces. Between stages the documents are written to the cluster's shared
folder and read again, so a stopped run or a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.llm import decontamination, line_dedup, ngram_join, packing, quality
from seriesworks.llm.encoding import tokenizer_file
from seriesworks.llm.storage import stored

#: Documents less likely than this to be of good quality are rejected.
REJECT_BELOW = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not reject; it learns from the labelled ones."""
    network = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.keep_above(docs, network, REJECT_BELOW)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without recurring lines; those of nothing else go."""
    # A near copy that lost the passages it shares with one other document would no longer resemble it,
    # and its rest would stay; the next stage drops it whole.
    cleaned = line_dedup.drop_recurring_lines(docs, long_words=None)
    left = (F.col("lines_dropped") == 0) | (F.btrim("text") != "")
    return cleaned.where(left).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of similar ones."""
    return ngram_join.keep_one_of_each(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.clean_of_test_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_boilerplate),
    ("n-gram join", drop_near_duplicates),
    ("decontamination", drop_test_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
