"""Constraint audit of the stored tables: keys, not-null, foreign keys and text lengths.

Each fact table is counted once, by key, by series and overall; every rule reads its offending groups
from those counts. Clean tables give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesworks.schemas import METADATA_LENGTHS


def _violations(groups: DataFrame, table: str, rules: dict[str, Column]) -> DataFrame:
    """One row per group and broken rule; a rule gives the offending rows of a group, or null or 0."""
    found = F.array(*[F.struct(F.lit(rule).alias("rule"), n.cast("bigint").alias("n_rows")) for rule, n in rules.items()])
    return (groups.select("series_id", "observation_date", F.explode(found).alias("found")).where("found.n_rows > 0")
            .select(F.lit(table).alias("table_name"), "found.rule", F.col("series_id").cast("string"),
                    F.col("observation_date").cast("date"), "found.n_rows"))


def _metadata_violations(meta: DataFrame) -> DataFrame:
    no_date = F.lit(None).cast("date")
    series, n = F.col("series_id"), F.col("n")
    by_series = (meta.groupBy("series_id").agg(F.count("*").alias("n"), F.count_if(F.col("title").isNull()).alias("untitled"))
                 .withColumn("observation_date", no_date))
    keys = _violations(by_series, "series_metadata", {
        "duplicate_key": F.when(series.isNotNull() & (n > 1), n), "null_key": F.when(series.isNull(), n),
        "null_title": F.col("untitled")})
    texts = _violations(meta.withColumn("observation_date", no_date), "series_metadata", {
        f"too_long_{c}": (F.char_length(c) > limit).cast("int") for c, limit in METADATA_LENGTHS.items()})
    return keys.unionByName(texts)


def _fact_violations(facts: DataFrame, table: str, meta: DataFrame) -> DataFrame:
    """All rules of a fact table from one pass that counts its rows by key, by series and overall."""
    series, date = F.col("series_id"), F.col("observation_date")
    counted = (facts.select(series, date, date.isNull().cast("int").alias("undated"))
               .groupingSets([[series, date], [series], []], series, date)
               .agg(F.grouping_id().alias("level"), F.count("*").alias("n"), F.sum("undated").alias("undated")))
    level, n = F.col("level"), F.col("n")
    open_ = counted.where((level > 0) | (n > 1))
    known = meta.select("series_id", F.lit(True).alias("known")).where(series.isNotNull()).distinct()
    named = (level == 1) & series.isNotNull()
    return _violations(open_.join(known, "series_id", "left"), table, {
        "duplicate_key": F.when((level == 0) & date.isNotNull(), n),
        "null_key": F.when(level == 3, F.col("undated")),
        "orphan_series": F.when(named & F.col("known").isNull(), n),
        "too_long_series_id": F.when(named & (F.char_length(series) > METADATA_LENGTHS["series_id"]), n)})


def audit_constraints(metadata: DataFrame, observations: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every rule violation of the three stored tables, one row per offending group."""
    return (_metadata_violations(metadata).unionByName(_fact_violations(observations, "observations", metadata))
            .unionByName(_fact_violations(metrics, "calculated_metrics", metadata)))


# Expected-result SQL (DuckDB).

def _fact_sql(t: str) -> str:
    return f"""SELECT '{t}' AS table_name, 'duplicate_key' AS rule, series_id, observation_date, count(*) AS n_rows
FROM {t} WHERE observation_date IS NOT NULL GROUP BY series_id, observation_date HAVING count(*) > 1
UNION ALL
SELECT '{t}', 'null_key', NULL, NULL, count(*) FROM {t} WHERE observation_date IS NULL HAVING count(*) > 0
UNION ALL
SELECT '{t}', 'orphan_series', f.series_id, NULL, count(*) FROM {t} f
WHERE f.series_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM series_metadata m WHERE m.series_id = f.series_id)
GROUP BY f.series_id
UNION ALL
SELECT '{t}', 'too_long_series_id', series_id, NULL, count(*) FROM {t}
WHERE length(series_id) > 50 GROUP BY series_id"""


AUDIT_CONSTRAINTS_SQL = """SELECT 'series_metadata' AS table_name, 'duplicate_key' AS rule, series_id,
       CAST(NULL AS DATE) AS observation_date, count(*) AS n_rows
FROM series_metadata WHERE series_id IS NOT NULL GROUP BY series_id HAVING count(*) > 1
UNION ALL
SELECT 'series_metadata', 'null_key', NULL, NULL, count(*) FROM series_metadata WHERE series_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'series_metadata', 'null_title', series_id, NULL, count(*) FROM series_metadata WHERE title IS NULL GROUP BY series_id
UNION ALL
""" + "\nUNION ALL\n".join(
    f"SELECT 'series_metadata', 'too_long_{c}', series_id, NULL, 1 FROM series_metadata WHERE length({c}) > {n}"
    for c, n in METADATA_LENGTHS.items()) + "\nUNION ALL\n" + _fact_sql("observations") + "\nUNION ALL\n" + \
    _fact_sql("calculated_metrics")
