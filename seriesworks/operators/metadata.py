"""Series metadata from the catalog and the newest fetched info record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesworks.operators.history import BUILT_METADATA_SQL, LATEST_INFO_SQL
from seriesworks.operators.latest import latest_per_series

METADATA_COLUMNS = ["series_id", "title", "frequency", "units", "seasonal_adjustment", "category",
                    "last_updated"]
COMPARED = ["title", "frequency", "units", "seasonal_adjustment", "category"]


def latest_series_info(info: DataFrame) -> DataFrame:
    """The newest info record of every series (rows equal in series and fetch time are copies)."""
    return latest_per_series(info, date="fetched_at").select(info.columns)


def build_metadata(catalog: DataFrame, info: DataFrame, run_ts: Column | str | None = None) -> DataFrame:
    """One metadata row per catalog row.

    Title and category come from the catalog. Frequency, units and seasonal
    adjustment come from the series' newest info record as given, defaulting
    to ``'M'``, ``''`` and ``''`` when absent. ``last_updated`` is the run
    time, the session's local time when none is given.
    """
    if run_ts is None:
        stamp = F.localtimestamp()
    else:
        stamp = run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp_ntz")
    latest = latest_series_info(info).select(
        "series_id", "frequency_short", F.col("units").alias("_units"), "seasonal_adjustment_short")
    return (catalog.join(latest, "series_id", "left")
            .select("series_id", "title",
                    F.coalesce("frequency_short", F.lit("M")).alias("frequency"),
                    F.coalesce("_units", F.lit("")).alias("units"),
                    F.coalesce("seasonal_adjustment_short", F.lit("")).alias("seasonal_adjustment"),
                    "category", stamp.alias("last_updated")))


def metadata_drift(stored: DataFrame, built: DataFrame) -> DataFrame:
    """Per series in both tables, each compared column whose value changes (NULL equals only NULL)."""
    s = stored.select("series_id", *[F.col(c).alias(f"s_{c}") for c in COMPARED])
    b = built.select("series_id", *[F.col(c).alias(f"b_{c}") for c in COMPARED])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"s_{c}").cast("string").alias("stored_value"),
                               F.col(f"b_{c}").cast("string").alias("new_value"),
                               F.col(f"s_{c}").eqNullSafe(F.col(f"b_{c}")).alias("_same"))
                      for c in COMPARED])
    return (s.join(b, "series_id", "inner").select("series_id", F.inline(pairs))
            .where(~F.col("_same")).drop("_same"))


# Expected-result SQL (DuckDB), run time 2026-12-31 00:00:00.

LATEST_SERIES_INFO_SQL = "WITH " + LATEST_INFO_SQL + "\nSELECT * FROM latest_info"

BUILD_SERIES_METADATA_SQL = "WITH " + BUILT_METADATA_SQL + "\nSELECT * FROM built"

METADATA_DRIFT_SQL = "WITH " + BUILT_METADATA_SQL + ",\npairs AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT s.series_id, '{c}' AS column_name, CAST(s.{c} AS VARCHAR) AS stored_value, "
    f"CAST(b.{c} AS VARCHAR) AS new_value\n  FROM series_metadata s JOIN built b ON s.series_id = b.series_id\n"
    f"  WHERE s.{c} IS DISTINCT FROM b.{c}" for c in COMPARED) + ")\nSELECT * FROM pairs"
