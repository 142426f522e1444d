"""Take fetches of faulty source data back out of the stored tables, as if they had never landed.

The withdrawn period is recorded in the store first, so later loads of the same landing skip it.
Then the clean observations, metadata, observations and metrics are written as new versions. Only
series with a withdrawn fetch are worked out again; the rows of all others are taken over. Like a
load, a withdrawal that was stopped is started again with the same arguments and goes on from its
last complete table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesworks import presets, schemas
from seriesworks.operators import ingest, merge, metrics
from seriesworks.operators.ingest import clean_sql
from seriesworks.plans import pipeline
from seriesworks.sources.store import VersionedStore

KEY = ["series_id", "observation_date"]


def restored_facts(loaded: DataFrame, before: DataFrame, batch: DataFrame, value_columns: list[str]) -> DataFrame:
    """The rows of ``loaded`` as if only ``batch`` had been merged into ``before``.

    Rows stay if ``before`` has their id or ``batch`` their key, with the id and creation time they have;
    values come from the batch, else from before the load.
    """
    old = before.select("id", *[F.col(c).alias(f"_old_{c}") for c in value_columns], F.lit(True).alias("_stored"))
    new = batch.select(*KEY, *[F.col(c).alias(f"_new_{c}") for c in value_columns], F.lit(True).alias("_landed"))
    rows = loaded.join(old, "id", "left").join(new, KEY, "left").where(F.col("_stored") | F.col("_landed"))
    values = {c: F.when(F.col("_landed"), F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")) for c in value_columns}
    return rows.select(*[values.get(c, F.col(c)).alias(c) for c in loaded.columns])


def withdraw_fetches(spark: SparkSession, landing: pipeline.Landing, initial: pipeline.StoredTables, out_root: str,
                     load_ts: str, run_ts: str, since: str, until: str,
                     start_date: str = presets.INGEST_START) -> DataFrame:
    """Withdraw all fetches with ``since <= fetched_at < until``; returns the stored observations afterwards.

    ``initial`` holds the tables from before the landing's first load, ``load_ts`` is the run time of its
    newest load and ``run_ts`` that of the withdrawal, which must be later. A value goes back to the last
    one not withdrawn, landed or stored before; keys that only withdrawn fetches brought disappear. Keys
    that landed after the newest load are left to the next one. Withdrawing a period again, or one
    without fetches, changes nothing.
    """
    store, tag = VersionedStore(spark, out_root), pipeline.run_tag(run_ts)
    if tag <= pipeline.run_tag(load_ts):
        raise ValueError("a withdrawal must have a later run time than the load")

    def stage(table: str, build, sort_by: list[str] | None = None) -> None:
        if not store.is_complete(table, tag):
            store.write(table, tag, build(), sort_by)

    def loaded(table: str, schema) -> DataFrame:
        rows = store.read(table, schema, before=tag)
        if rows is None:
            raise ValueError(f"{out_root} holds no loaded {table}")
        return rows

    def periods() -> DataFrame:
        bounds = [F.lit(at).cast("timestamp_ntz").alias(name) for name, at in (("since", since), ("until", until))]
        known = store.read("withdrawn_periods", pipeline.WITHDRAWN_SCHEMA, before=tag)
        own = spark.range(1).select(*bounds)
        return own if known is None else known.unionByName(own).distinct()

    stage("withdrawn_periods", periods)
    rest = pipeline.without_withdrawn(landing, pipeline.withdrawn_periods(store))
    at = F.col("fetched_at")
    touched = (landing.raw_observations
               .where((at >= F.lit(since).cast("timestamp_ntz")) & (at < F.lit(until).cast("timestamp_ntz")))
               .select("series_id").distinct())
    stage("withdrawn_series", lambda: touched)
    touched = store.read("withdrawn_series", touched.schema, tag=tag)
    of_touched = lambda rows: rows.join(touched, "series_id", "left_semi")
    of_others = lambda rows: rows.join(touched, "series_id", "left_anti")

    stage("clean_observations", lambda: of_others(loaded("clean_observations", pipeline.CLEAN_SCHEMA)).unionByName(
        ingest.ingest_observations(of_touched(rest.raw_observations), rest.catalog, start_date)), KEY)
    clean = store.read("clean_observations", pipeline.CLEAN_SCHEMA, tag=tag)
    stage("series_metadata", lambda: merge.upsert_dimension(
        initial.series_metadata, pipeline.metadata_batch(rest.catalog, rest.series_info, clean, load_ts)), ["series_id"])

    def restored(table: str, schema, before: DataFrame, batch: DataFrame, columns: list[str]) -> DataFrame:
        rows = loaded(table, schema)
        return of_others(rows).unionByName(restored_facts(of_touched(rows), of_touched(before), batch, columns))

    stage("observations", lambda: restored("observations", schemas.OBSERVATIONS, initial.observations,
                                           of_touched(clean), ["value"]), KEY)
    stage("calculated_metrics", lambda: restored(
        "calculated_metrics", schemas.CALCULATED_METRICS_WIDE, pipeline.widen_metrics(initial.calculated_metrics),
        pipeline.stored_metric_types(metrics.calculate_metrics(of_touched(clean))), pipeline.METRIC_COLUMNS), KEY)
    pipeline.export_files(store, tag)
    return store.read("observations", schemas.OBSERVATIONS, tag=tag)


# Expected-result SQL (DuckDB) for a load at 2026-12-31 00:00:00 and the fetches of July 2026 withdrawn.

REMAINING_FETCHES = """(SELECT * FROM raw_observations
  WHERE NOT (fetched_at >= TIMESTAMP '2026-07-01' AND fetched_at < TIMESTAMP '2026-08-01'))"""
_REMAINING = clean_sql().replace("FROM raw_observations r", f"FROM {REMAINING_FETCHES} r")
UNDO_BAD_FETCHES_SQL = f"""WITH loaded AS ({pipeline.UPSERT_OBSERVATIONS_SQL}),
{_REMAINING}
SELECT o.id, o.series_id, o.observation_date, CASE WHEN c.series_id IS NULL THEN o.value ELSE c.value END AS value, o.created_at
FROM observations o LEFT JOIN clean c ON c.series_id = o.series_id AND c.observation_date = o.observation_date
UNION ALL
SELECT l.id, c.series_id, c.observation_date, c.value, l.created_at
FROM clean c JOIN loaded l ON c.series_id = l.series_id AND c.observation_date = l.observation_date
WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.series_id = c.series_id AND o.observation_date = c.observation_date)"""
