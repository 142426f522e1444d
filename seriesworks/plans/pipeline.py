"""The load run: ingest every landed fetch, upsert the three stored tables, export, summarise.

All series are processed together. The run writes, in order: the quarantine
of unusable rows and the clean observations (both staging tables of the
run), then metadata, observations and metrics, then the dashboard and
snapshot CSV files. Every table write is a new version in a
:class:`~seriesworks.sources.store.VersionedStore`, tagged by the run time,
and always merges into the newest version *older* than the run. A run that
was stopped is restarted with the same inputs and run time: finished writes
are skipped and the rest recomputed, so the end state equals an
uninterrupted run and no reader sees a half-written table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, TimestampNTZType

from seriesworks import presets, schemas
from seriesworks.functions.numeric import quantize
from seriesworks.operators import ingest, merge, metadata, metrics
from seriesworks.operators.history import BUILT_METADATA_SQL
from seriesworks.operators.ingest import clean_sql
from seriesworks.operators.metrics import METRICS_SQL_TEMPLATE
from seriesworks.plans import dashboard, snapshot
from seriesworks.sources.store import VersionedStore

STEPS = ("landed_outcomes", "quarantine", "clean_observations", "series_metadata", "observations", "calculated_metrics",
         "dashboard_csv", "snapshot_csv")
METRIC_COLUMNS = ["value", "mom_change", "yoy_change", "rolling_avg_3m", "rolling_avg_12m", "z_score",
                  "percentile_rank"]
CLEAN_SCHEMA = schemas.struct_of(("series_id", StringType()), ("observation_date", DateType()),
                               ("value", schemas.VALUE))
QUARANTINE_SCHEMA = schemas.struct_of(("series_id", StringType()),
                                    ("observation_date", StringType()),
                                    ("value", StringType()), ("seq", LongType()),
                                    ("reason", StringType()))

OUTCOMES_SCHEMA = schemas.struct_of(
    ("series_id", StringType()), ("observation_date", DateType()), ("reason", StringType()),
    ("landed_observation_date", StringType()), ("landed_value", StringType()), ("landed_seq", LongType()),
    ("value", schemas.VALUE), ("n_rows", LongType()))

WITHDRAWN_SCHEMA = schemas.struct_of(("since", TimestampNTZType()), ("until", TimestampNTZType()))


@dataclass
class Landing:
    """Landed inputs of a run."""
    raw_observations: DataFrame
    series_info: DataFrame
    catalog: DataFrame


@dataclass
class StoredTables:
    """Stored tables to start from when the store holds no earlier version."""
    series_metadata: DataFrame
    observations: DataFrame
    calculated_metrics: DataFrame


def withdrawn_periods(store: VersionedStore) -> list[tuple]:
    """Periods whose fetches were withdrawn from the store: one row per withdrawal."""
    periods = store.read("withdrawn_periods", WITHDRAWN_SCHEMA)
    return [] if periods is None else [tuple(row) for row in periods.collect()]


def without_withdrawn(landing: Landing, periods: list[tuple]) -> Landing:
    """The landing without fetches of the given periods (``since`` inclusive, ``until`` exclusive)."""
    def rest(rows: DataFrame) -> DataFrame:
        at = F.col("fetched_at")
        for since, until in periods:
            rows = rows.where(at.isNull() | (at < F.lit(since).cast("timestamp_ntz")) | (at >= F.lit(until).cast("timestamp_ntz")))
        return rows
    return Landing(rest(landing.raw_observations), rest(landing.series_info), landing.catalog)


def run_tag(run_ts: str) -> str:
    """Store tag of a run: its time stamp as sortable text."""
    return "r" + "".join(ch for ch in run_ts if ch.isdigit()).ljust(20, "0")


def stored_metric_types(batch: DataFrame) -> DataFrame:
    """Round fresh metrics half away from zero to the stored types; changes widened to 18 digits."""
    return batch.select(
        "series_id", "observation_date", "value",
        quantize(F.col("mom_change"), 18, 4).alias("mom_change"),
        quantize(F.col("yoy_change"), 18, 4).alias("yoy_change"),
        quantize(F.col("rolling_avg_3m"), 15, 4).alias("rolling_avg_3m"),
        quantize(F.col("rolling_avg_12m"), 15, 4).alias("rolling_avg_12m"),
        quantize(F.col("z_score"), 10, 4).alias("z_score"),
        quantize(F.col("percentile_rank"), 5, 2).alias("percentile_rank"))


def widen_metrics(table: DataFrame) -> DataFrame:
    """A stored metrics table in the widened layout this library writes."""
    return table.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                          for f in schemas.CALCULATED_METRICS_WIDE.fields])


def metadata_batch(catalog: DataFrame, info: DataFrame, clean: DataFrame, run_ts: str) -> DataFrame:
    """Metadata rows of catalog series with at least one clean observation in this run."""
    loaded = clean.select("series_id").distinct()
    return metadata.build_metadata(catalog, info, run_ts).join(loaded, "series_id", "left_semi")


def upsert_observations(target: DataFrame, clean: DataFrame, run_ts: str) -> DataFrame:
    """Clean values merged into the stored observations: values replaced, new keys inserted."""
    return merge.upsert_facts(target, clean, ["value"], run_ts)


def upsert_metrics(target: DataFrame, clean: DataFrame, run_ts: str) -> DataFrame:
    """Fresh metrics of the clean observations merged into the stored metrics table."""
    batch = stored_metric_types(metrics.calculate_metrics(clean))
    return merge.upsert_facts(widen_metrics(target), batch, METRIC_COLUMNS, run_ts)


def run_summary(catalog: DataFrame, clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows loaded and rejected per catalog series, with ``loaded`` or ``no data``."""
    loaded = clean.groupBy("series_id").agg(F.count(F.lit(1)).alias("_loaded"))
    bad = (rejected.where(F.col("reason") != "untracked_series").groupBy("series_id")
           .agg(F.count(F.lit(1)).alias("_rejected")))
    return _outcomes(catalog.select("series_id", "title").join(loaded, "series_id", "left")
                     .join(bad, "series_id", "left"))


def landing_summary(catalog: DataFrame, classified: DataFrame) -> DataFrame:
    """The run summary of a landing that is not stored yet, from one pass over its classified rows."""
    usable_date = F.when(F.col("reason").isNull(), F.col("obs_date")).alias("_date")
    per_date = classified.groupBy("series_id", usable_date).agg(F.count(F.lit(1)).alias("_rows"))
    counts = per_date.groupBy("series_id").agg(F.count("_date").alias("_loaded"),
                                               F.sum(F.when(F.col("_date").isNull(), F.col("_rows"))).alias("_rejected"))
    return _outcomes(catalog.select("series_id", "title").join(counts, "series_id", "left"))


def _outcomes(rows: DataFrame) -> DataFrame:
    n_loaded = F.coalesce("_loaded", F.lit(0).cast("bigint"))
    return rows.select("series_id", "title", n_loaded.alias("loaded_rows"),
                       F.coalesce("_rejected", F.lit(0).cast("bigint")).alias("rejected_rows"),
                       F.when(n_loaded > 0, F.lit("loaded")).otherwise(F.lit("no data")).alias("outcome"))


def run_totals(summary: DataFrame) -> DataFrame:
    """One row: series loaded, series without data, rows loaded and rows rejected in a run."""
    return summary.agg(F.count_if(F.col("outcome") == "loaded").alias("series_loaded"),
                       F.count_if(F.col("outcome") != "loaded").alias("series_without_data"),
                       F.coalesce(F.sum("loaded_rows"), F.lit(0)).cast("bigint").alias("rows_loaded"),
                       F.coalesce(F.sum("rejected_rows"), F.lit(0)).cast("bigint").alias("rows_rejected"))


def run_pipeline(spark: SparkSession, landing: Landing, initial: StoredTables, out_root: str, run_ts: str,
                 start_date: str = presets.INGEST_START, until: str | None = None) -> DataFrame:
    """Run (or resume) the load into the store at ``out_root`` and return the run summary.

    ``until`` names the last step to perform, for running a load part-way. Fetches withdrawn from the
    store (:mod:`seriesworks.plans.withdrawal`) are skipped.
    """
    store = VersionedStore(spark, out_root)
    landing = without_withdrawn(landing, withdrawn_periods(store))
    tag = run_tag(run_ts)
    steps = STEPS if until is None else STEPS[:STEPS.index(until) + 1]

    def previous(table: str, schema, default: DataFrame) -> DataFrame:
        return store.read(table, schema, before=tag, default=default)

    def stage(table: str, build, sort_by: list[str] | None = None) -> None:
        if table in steps and not store.is_complete(table, tag):
            store.write(table, tag, build(), sort_by)

    key = ["series_id", "observation_date"]
    stage("landed_outcomes", lambda: ingest.landed_outcomes(landing.raw_observations, landing.catalog, start_date))
    outcomes = store.read("landed_outcomes", OUTCOMES_SCHEMA, tag=tag)
    stage("quarantine", lambda: ingest.rejected_part(outcomes))
    stage("clean_observations", lambda: ingest.clean_part(outcomes), key)
    if "clean_observations" not in steps:
        return run_summary_from_store(store, landing.catalog, tag)
    clean = store.read("clean_observations", CLEAN_SCHEMA, tag=tag)

    stage("series_metadata", lambda: merge.upsert_dimension(
        previous("series_metadata", schemas.SERIES_METADATA, initial.series_metadata),
        metadata_batch(landing.catalog, landing.series_info, clean, run_ts)), ["series_id"])
    stage("observations", lambda: upsert_observations(
        previous("observations", schemas.OBSERVATIONS, initial.observations), clean, run_ts), key)
    stage("calculated_metrics", lambda: upsert_metrics(
        previous("calculated_metrics", schemas.CALCULATED_METRICS_WIDE, initial.calculated_metrics),
        clean, run_ts), key)

    export_files(store, tag, steps)
    return run_summary_from_store(store, landing.catalog, tag)


def export_files(store: VersionedStore, tag: str, steps: tuple[str, ...] = STEPS) -> None:
    """Write the dashboard and snapshot CSV files from the tables of a run."""
    exports = f"{store.root}/exports"
    if "dashboard_csv" in steps and store.is_complete("calculated_metrics", tag):
        new_metrics = store.read("calculated_metrics", schemas.CALCULATED_METRICS_WIDE, tag=tag)
        dashboard.export_dashboard(new_metrics, f"{exports}/dashboard", presets.DASHBOARD_SINCE)
    if "snapshot_csv" in steps and store.is_complete("calculated_metrics", tag):
        new_metrics = store.read("calculated_metrics", schemas.CALCULATED_METRICS_WIDE, tag=tag)
        new_meta = store.read("series_metadata", schemas.SERIES_METADATA, tag=tag)
        dashboard.export_snapshot(snapshot.current_snapshot(new_metrics, new_meta), f"{exports}/snapshot")


def run_summary_from_store(store: VersionedStore, catalog: DataFrame, tag: str) -> DataFrame:
    """The run summary from the staging tables the run wrote."""
    clean = store.read("clean_observations", CLEAN_SCHEMA, tag=tag)
    rejected = store.read("quarantine", QUARANTINE_SCHEMA, tag=tag)
    spark = store.spark
    clean = clean if clean is not None else spark.createDataFrame([], CLEAN_SCHEMA)
    rejected = rejected if rejected is not None else spark.createDataFrame([], QUARANTINE_SCHEMA)
    return run_summary(catalog, clean, rejected)


def refresh_changed_series(clean: DataFrame, observations: DataFrame) -> DataFrame:
    """Fresh metrics, over all their clean rows, of series whose clean values differ from the stored ones."""
    changed = merge.changed_series(observations, clean)
    return metrics.calculate_metrics(clean.join(changed, "series_id", "left_semi"))


def refresh_metrics_table(clean: DataFrame, observations: DataFrame, stored_metrics: DataFrame,
                          run_ts: str) -> DataFrame:
    """The stored metrics with the rows of changed series replaced; other series untouched."""
    fresh = stored_metric_types(refresh_changed_series(clean, observations))
    return merge.upsert_facts(widen_metrics(stored_metrics), fresh, METRIC_COLUMNS, run_ts)



# Expected-result SQL (DuckDB) for run time 2026-12-31 00:00:00 and start 2000-01-01.

_RUN_TS = "TIMESTAMP '2026-12-31 00:00:00'"
_NOT_UNTRACKED = r"""rejected AS (
  SELECT series_id FROM parsed
  WHERE tracked AND NOT (obs_date IS NOT NULL AND obs_date >= DATE '2000-01-01' AND num_value IS NOT NULL))"""

RUN_SUMMARY_SQL = "WITH " + clean_sql() + ",\n" + _NOT_UNTRACKED + """
SELECT c.series_id, c.title, coalesce(l.n, 0) AS loaded_rows, coalesce(q.n, 0) AS rejected_rows,
       CASE WHEN coalesce(l.n, 0) > 0 THEN 'loaded' ELSE 'no data' END AS outcome
FROM indicator_catalog c
LEFT JOIN (SELECT series_id, count(*) AS n FROM clean GROUP BY 1) l ON c.series_id = l.series_id
LEFT JOIN (SELECT series_id, count(*) AS n FROM rejected GROUP BY 1) q ON c.series_id = q.series_id"""

UPSERT_SERIES_METADATA_SQL = "WITH " + clean_sql() + ",\n" + BUILT_METADATA_SQL + """,
batch AS (SELECT * FROM built WHERE series_id IN (SELECT series_id FROM clean))
SELECT * FROM series_metadata s WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.series_id = s.series_id)
UNION ALL
SELECT * FROM batch"""


def merged_facts_sql(target: str, batch: str, value_columns: list[str]) -> str:
    """Full outer merge on (series_id, observation_date); new ids follow the largest in key order."""
    take = ",\n       ".join(f"CASE WHEN b.series_id IS NOT NULL THEN b.{c} ELSE t.{c} END AS {c}" for c in value_columns)
    return f"""merged AS (
  SELECT t.id, coalesce(t.series_id, b.series_id) AS series_id,
         coalesce(t.observation_date, b.observation_date) AS observation_date,
       {take},
         CASE WHEN t.observation_date IS NOT NULL THEN t.created_at ELSE {_RUN_TS} END AS created_at,
         t.observation_date IS NOT NULL AS existing
  FROM {target} t FULL OUTER JOIN {batch} b
    ON t.series_id = b.series_id AND t.observation_date = b.observation_date),
top AS (SELECT coalesce(max(id), 0) AS top FROM {target})
SELECT id, series_id, observation_date, {", ".join(value_columns)}, created_at FROM merged WHERE existing
UNION ALL
SELECT (SELECT top FROM top) + row_number() OVER (ORDER BY series_id, observation_date) AS id,
       series_id, observation_date, {", ".join(value_columns)}, created_at FROM merged WHERE NOT existing"""


UPSERT_OBSERVATIONS_SQL = "WITH " + clean_sql() + ",\n" + merged_facts_sql("observations", "clean", ["value"])
RESTART_AFTER_STOP_SQL = UPSERT_OBSERVATIONS_SQL


def _round_sql(expr: str, places: int, precision: int) -> str:
    return (f"TRY_CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {places}) "
            f"AS DECIMAL({precision},{places}))")


_FRESH_METRICS = METRICS_SQL_TEMPLATE.format(src="SELECT series_id, observation_date, value, 0 AS id FROM clean")
UPSERT_CALCULATED_METRICS_SQL = "WITH " + clean_sql() + f""",
fresh AS ({_FRESH_METRICS}),
batch AS (
  SELECT series_id, observation_date, value, {_round_sql('mom_change', 4, 18)} AS mom_change,
         {_round_sql('yoy_change', 4, 18)} AS yoy_change, {_round_sql('rolling_avg_3m', 4, 15)} AS rolling_avg_3m,
         {_round_sql('rolling_avg_12m', 4, 15)} AS rolling_avg_12m, {_round_sql('z_score', 4, 10)} AS z_score,
         {_round_sql('percentile_rank', 2, 5)} AS percentile_rank
  FROM fresh),
target AS (
  SELECT id, series_id, observation_date, value, CAST(mom_change AS DECIMAL(18,4)) AS mom_change,
         CAST(yoy_change AS DECIMAL(18,4)) AS yoy_change, rolling_avg_3m, rolling_avg_12m, z_score,
         percentile_rank, created_at FROM calculated_metrics),
""" + merged_facts_sql("target", "batch", METRIC_COLUMNS)

REFRESH_CHANGED_SERIES_SQL = "WITH " + clean_sql() + """,
changed AS (
  SELECT DISTINCT c.series_id FROM clean c
  WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.series_id = c.series_id
                    AND o.observation_date = c.observation_date AND o.value = c.value))
""" + METRICS_SQL_TEMPLATE.format(
    src="SELECT series_id, observation_date, value, 0 AS id FROM clean WHERE series_id IN (SELECT series_id FROM changed)"
).replace("WITH src AS", ", src AS", 1)

ETL_FULL_RUN_SQL = RUN_SUMMARY_SQL
