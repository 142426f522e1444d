"""Latest reading of every series with its metadata and a z-score status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesworks.functions.labels import zscore_status
from seriesworks.functions.numeric import round_to
from seriesworks.operators.latest import latest_per_series

SNAPSHOT_COLUMNS = ["series_id", "title", "units", "category", "current_value", "mom_change",
                    "yoy_change", "z_score", "as_of_date", "status"]


def current_snapshot(metrics: DataFrame, metadata: DataFrame, as_of: str | None = None) -> DataFrame:
    """One row per series present in both tables: its newest metrics row, metadata and status.

    With ``as_of`` the snapshot is taken over rows dated on or before it.
    The latest row per series is an aggregate (one row per series leaves each
    task), and the result joins the metadata on ``series_id``.
    """
    rows = metrics.select("id", "series_id", "observation_date", "value", "mom_change",
                          "yoy_change", "z_score")
    if as_of:
        rows = rows.where(F.col("observation_date") <= F.lit(as_of).cast("date"))
    latest = latest_per_series(rows, tie_breaker="id")
    meta = metadata.select("series_id", "title", "units", "category")
    return (latest.join(meta, "series_id", "inner")
            .select("series_id", "title", "units", "category",
                    F.col("value").alias("current_value"), "mom_change", "yoy_change", "z_score",
                    F.col("observation_date").alias("as_of_date"),
                    zscore_status(F.col("z_score")).alias("status")))


def display_order() -> list:
    """Category then title, ascending, missing values last."""
    return [F.col("category").asc_nulls_last(), F.col("title").asc_nulls_last()]


def snapshot_report(snapshot: DataFrame) -> DataFrame:
    """The snapshot rounded to two places and ordered by category and title for display."""
    return (snapshot.orderBy(*display_order(), F.col("series_id"))
            .select(F.col("title").alias("indicator"),
                    round_to(F.col("current_value"), 2, 15).alias("current_value"), "units",
                    round_to(F.col("mom_change"), 2, 10).alias("mom_change_pct"),
                    round_to(F.col("yoy_change"), 2, 10).alias("yoy_change_pct"), "status",
                    F.col("as_of_date").alias("as_of")))


def category_status_counts(snapshot: DataFrame) -> DataFrame:
    """How many series of each category sit in each status band."""
    return snapshot.groupBy("category", "status").agg(F.count(F.lit(1)).alias("n_series"))


def top_movers(snapshot: DataFrame, k: int = 5) -> DataFrame:
    """Per category, the ``k`` series whose latest reading moved most, ties by series id."""
    from pyspark.sql import Window
    rows = snapshot.where(F.col("category").isNotNull() & F.col("mom_change").isNotNull())
    w = Window.partitionBy("category").orderBy(F.abs("mom_change").desc(), F.col("series_id").asc())
    return (rows.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
            .select("category", "position", "series_id", "mom_change", "as_of_date"))


def snapshot_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Series of the snapshot ``after`` that are new or whose status differs from the one in ``before``."""
    def readings(snapshot: DataFrame, suffix: str, *more: str) -> DataFrame:
        return snapshot.select("series_id", *more, *[F.col(c).alias(f"{name}_{suffix}") for c, name in (
            ("status", "status"), ("current_value", "value"), ("as_of_date", "as_of"))]).distinct()
    joined = readings(after, "after", "title").join(readings(before, "before"), "series_id", "left")
    return (joined.where(~F.col("status_after").eqNullSafe(F.col("status_before")))
            .select("series_id", "title", "status_before", "status_after", "value_before", "value_after",
                    "as_of_before", "as_of_after"))


ZSCORE_STATUS_CASE = """CASE WHEN {z} > 1.5 THEN 'Significantly Above Normal'
         WHEN {z} > 0.5 THEN 'Above Normal'
         WHEN {z} < -1.5 THEN 'Significantly Below Normal'
         WHEN {z} < -0.5 THEN 'Below Normal'
         ELSE 'Normal Range' END"""

_LATEST_SQL = """WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY observation_date DESC, id DESC) AS rn
  FROM calculated_metrics WHERE series_id IS NOT NULL {cut})
SELECT m.series_id, m.title, m.units, m.category, l.value AS current_value, l.mom_change,
       l.yoy_change, l.z_score, l.observation_date AS as_of_date,
       """ + ZSCORE_STATUS_CASE.format(z="l.z_score") + """ AS status
FROM latest l JOIN series_metadata m ON l.series_id = m.series_id WHERE l.rn = 1"""

CURRENT_SNAPSHOT_SQL = _LATEST_SQL.format(cut="")
SNAPSHOT_AS_OF_2024_SQL = _LATEST_SQL.format(cut="AND observation_date <= DATE '2024-12-31'")

SNAPSHOT_REPORT_SQL = f"""SELECT title AS indicator, CAST(round(current_value, 2) AS DECIMAL(15,2)) AS current_value,
  units, CAST(round(mom_change, 2) AS DECIMAL(10,2)) AS mom_change_pct,
  CAST(round(yoy_change, 2) AS DECIMAL(10,2)) AS yoy_change_pct, status, as_of_date AS as_of
FROM ({CURRENT_SNAPSHOT_SQL}) s ORDER BY category ASC NULLS LAST, title ASC NULLS LAST, series_id"""

CATEGORY_STATUS_COUNTS_SQL = f"""SELECT category, status, count(*) AS n_series
FROM ({CURRENT_SNAPSHOT_SQL}) s GROUP BY category, status"""

TOP_MOVERS_SQL = f"""SELECT category, position, series_id, mom_change, as_of_date FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY abs(mom_change) DESC, series_id) AS INTEGER) AS position
  FROM ({CURRENT_SNAPSHOT_SQL}) s WHERE category IS NOT NULL AND mom_change IS NOT NULL) t
WHERE position <= 5"""

EXPORT_SNAPSHOT_CSV_SQL = (f"SELECT * FROM ({CURRENT_SNAPSHOT_SQL}) s "
                           "ORDER BY category ASC NULLS LAST, title ASC NULLS LAST, series_id")
