"""Drop lines that recur across documents as one template, found with a log-template tree.

A line goes down the tree by its number of words and then by its leading words. Words with digits are
variable fields from the start. In a leaf, a word is constant at its place if at least half of the
leaf's lines have it there, however many lines that is, and variable otherwise. Lines of mostly
constant words are instances of the leaf's template. The others may follow rarer templates, so they
go one level deeper, by the most common of their variable words, and are judged again among fewer
lines. A template that recurs in enough documents is boilerplate: the first document keeps its
lines, all others lose them. Lines of mostly variable fields, such as rows of numbers, recur only if
their text does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks.llm.storage import stored

VARIABLE = "<*>"
#: A key that more than one in this many rows have is looked up without moving its rows.
COMMON_SHARE = 1000


def _masked_lines(text: Column) -> Column:
    """The lines of a text with every word that holds a digit replaced by the variable field."""
    return F.split(F.regexp_replace(text, r"(?<!\S)[^\s0-9]*+[0-9]\S*+", VARIABLE), "\n", -1)


def _words(line: Column) -> Column:
    return F.split(F.btrim(line), r"[ \t\r]+")


def _repeated(rows: DataFrame, key: str, min_documents: int) -> DataFrame:
    """Keys that at least ``min_documents`` documents have, each with its ``first`` document and number of rows."""
    once = rows.groupBy(key, "doc").agg(F.count("*").alias("rows"))
    return (once.groupBy(key).agg(F.count("*").alias("documents"), F.min("doc").alias("first"),
                                  F.sum("rows").alias("rows"))
            .where(F.col("documents") >= min_documents).select(key, "first", "rows"))


def _looked_up(rows: DataFrame, keys: DataFrame, key: str, value: str, total: int) -> DataFrame:
    """``rows`` with the ``value`` that ``keys`` (with the number of ``rows`` of each) has for their key, or null.

    ``total`` is at least the number of rows, so fewer than ``COMMON_SHARE`` keys are common. Those
    are broadcast, and their rows are dealt by their content instead of meeting in one task.
    """
    keys = stored(keys, "recurring-keys")
    common = keys.where(F.col("rows") * COMMON_SHARE > total).select(key, F.col(value).alias("common_value"))
    dealt_by = F.when(F.col("common_value").isNotNull(), F.xxhash64(*rows.columns)).otherwise(F.col(key))
    return (rows.join(F.broadcast(common), key, "left").withColumn("dealt_by", dealt_by)
            .join(keys.select(F.col(key).alias("dealt_by"), F.col(value).alias("rare_value")), "dealt_by", "left")
            .select(*rows.columns, F.coalesce("common_value", "rare_value").alias(value)))


def _judged(places: DataFrame, total: int, level: int, min_documents: int, constant: float) -> DataFrame:
    """Lines that may follow a template, with the ``template`` of their leaf if they fit it, and their next ``branch``.

    The words that led a line to its leaf below the first level do not count as constant.
    """
    support = places.groupBy("word").agg(F.count("*").alias("rows")).where(F.col("rows") * 2 >= min_documents)
    words = (_looked_up(places, support, "word", "rows", total).where(F.col("rows").isNotNull())
             .groupBy("doc", "line", "leaf", "size").agg(F.collect_list(F.struct("rows", "at")).alias("words")))
    # Every line of a leaf has the leaf's own entry, so the largest count is the number of its lines.
    words = words.withColumn("lines", F.array_max("words")["rows"]).where(F.col("lines") >= min_documents)
    words = words.withColumn("fields", F.filter("words", lambda w: w["rows"] * 2 < F.col("lines")))
    known, needed = F.size("words") - 1 - level, F.col("size") * constant
    fits, branch = known - F.size("fields") >= needed, F.array_max("fields")
    return words.select(
        "doc", "line", "leaf",
        F.when(fits, F.col("leaf")).otherwise(F.xxhash64("doc", "line")).alias("template"),
        F.when((known - 1 >= needed) & (branch["rows"] >= min_documents), branch["at"]).alias("branch"))


def _general_templates(documents: DataFrame, rest: DataFrame, total: int, min_documents: int,
                       constant: float) -> DataFrame:
    """The lines among ``rest`` (doc, line, leaf) whose template recurs, with its ``first`` document."""
    wanted = rest.groupBy("doc").agg(F.collect_list(F.struct("line", "leaf")).alias("lines"))
    held = (documents.join(wanted, "doc").select("doc", _masked_lines(F.col("text")).alias("text"), "lines")
            .select("doc", "text", F.explode("lines").alias("at"))
            .select("doc", "at.line", "at.leaf", _words(F.element_at("text", F.col("at.line") + 1)).alias("words")))
    # Place 0 is the leaf's own entry.
    places = (held.select("doc", "line", "leaf", F.size("words").alias("size"),
                          F.posexplode(F.concat(F.array(F.lit("")), "words")).alias("place", "text"))
              .where(F.col("text") != VARIABLE)
              .select("doc", "line", "leaf", "size", F.xxhash64("place", "text").alias("at")))
    places = stored(places.withColumn("word", F.xxhash64("leaf", "at")), "line-words")
    found, level, entries = None, 0, places.count()
    while True:
        lines = stored(_judged(places, entries, level, min_documents, constant), "judged-lines")
        lines = stored(_looked_up(lines, _repeated(lines, "template", min_documents), "template", "first", total),
                       "general-templates")
        alike = lines.where(F.col("first").isNotNull()).select("doc", "line", "first")
        found = alike if found is None else found.unionByName(alike)
        # A branch has less than half of its leaf's lines, so the levels end soon.
        deeper = lines.where(F.col("first").isNull() & F.col("branch").isNotNull()).select("doc", "line", "branch")
        if deeper.isEmpty():
            return found
        places = (places.join(deeper, ["doc", "line"])
                  .select("doc", "line", F.xxhash64("leaf", "branch").alias("leaf"), "size", "at"))
        places = stored(places.withColumn("word", F.xxhash64("leaf", "at")), "line-words")
        level += 1


def recurring_lines(documents: DataFrame, min_documents: int, min_words: int, depth: int, constant: float,
                    long_words: int | None) -> DataFrame:
    """The lines (``doc``, ``line``) of recurring templates, without those of each template's first document."""
    words = F.col("words")
    both = F.arrays_zip(F.split("text", "\n", -1).alias("own"), _masked_lines(F.col("text")).alias("masked"))
    own = F.xxhash64(F.btrim("own"))
    constants = (~F.array_contains(words, VARIABLE)
                 | (F.size(F.array_remove(words, VARIABLE)) >= constant * F.size(words)))
    lines = (documents.select("doc", F.posexplode(both).alias("line", "both"))
             .select("doc", "line", "both.own", _words(F.col("both.masked")).alias("words"))
             .where(F.size(words) >= min_words).withColumn("constants", constants)
             .select("doc", "line", F.when(F.size(words) > F.lit(long_words).cast("int"), own).alias("passage"),
                     F.when(F.col("constants"), F.xxhash64(words)).otherwise(own).alias("whole"),
                     F.when(F.col("constants"), F.xxhash64(F.size(words), F.slice(words, 1, depth))).alias("leaf")))
    lines = stored(lines, "line-keys")
    total = lines.count()
    passages = lines.where(F.col("passage").isNotNull()).select("doc", "line", "passage")
    copied = (_looked_up(passages, _repeated(passages, "passage", 2), "passage", "first", total)
              .where(F.col("first").isNotNull()).select("doc", "line", "first"))
    lines = lines.drop("passage")
    marked = stored(_looked_up(lines, _repeated(lines, "whole", min_documents), "whole", "first", total).drop("whole"),
                    "marked-lines")
    same = marked.where(F.col("first").isNotNull()).select("doc", "line", "first")
    # Lines that recur as they are may follow a wider template; their first document stands for them.
    rest = (marked.where(F.col("leaf").isNotNull() & (F.col("first").isNull() | (F.col("first") == F.col("doc"))))
            .select("doc", "line", "leaf"))
    rest = (_looked_up(rest, _repeated(rest, "leaf", min_documents), "leaf", "first", total)
            .where(F.col("first").isNotNull()).drop("first"))
    alike = _general_templates(documents, rest, total, min_documents, constant)
    return same.unionByName(alike).unionByName(copied).where(F.col("doc") != F.col("first")).select("doc", "line")


def drop_recurring_lines(documents: DataFrame, min_documents: int = 3, min_words: int = 3, depth: int = 3,
                         constant: float = 0.6, long_words: int | None = 50, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``documents`` with ``text`` freed of recurring lines, and ``lines_dropped``.

    A template recurs if at least ``min_documents`` documents have it; lines of fewer than
    ``min_words`` words are never dropped. An equal line of more than ``long_words`` words is no chance
    and recurs from two documents on (``None``: it needs ``min_documents`` too). Documents are told
    apart by their id: rows that share one count as one document, and rows without an id are kept as
    they are. Null texts stay null. A text that loses no line stays the same to the last character.
    """
    text = F.col(text_column).cast("string")
    named = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("doc"), text.alias("text"))
    dropped = (recurring_lines(named, min_documents, min_words, depth, constant, long_words).groupBy("doc")
               .agg(F.collect_set("line").alias("_dropped")).withColumnRenamed("doc", "_doc"))
    found = documents.join(dropped, F.col(id_column) == F.col("_doc"), "left").drop("_doc")
    kept = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains("_dropped", i))
    return found.withColumns({
        text_column: F.when(F.col("_dropped").isNull(), text).otherwise(F.array_join(kept, "\n")),
        "lines_dropped": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long")}).drop("_dropped")


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text after recurring lines are dropped, and how many lines went."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return drop_recurring_lines(documents)
