"""Ready-made jobs over a folder of tables, one function of ``(spark, root)`` per job.

``root`` holds the landed tables (``raw_observations``, ``series_info``,
``indicator_catalog``) and the stored tables of earlier runs
(``series_metadata``, ``observations``, ``calculated_metrics``) as
``<root>/<name>.parquet``. Jobs that write results put them in a fresh folder
below the session's shared folder and return what they read back.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesworks import presets, schemas
from seriesworks.config import fresh_dir
from seriesworks.functions import labels
from seriesworks.operators import audit, co_movement, estimates, forecast, history, ingest, merge, metadata, metrics, quantiles, seasonal, segments
from seriesworks.operators.correlation import all_pair_correlations
from seriesworks.operators.ingest import clean_sql
from seriesworks.operators.latest import at_latest_date_of, latest_per_series, most_recent
from seriesworks.operators.metrics import METRICS_SQL_TEMPLATE
from seriesworks.operators.panel import pivot_series, since
from seriesworks.plans import comparisons, dashboard, pipeline, recession, reports, snapshot
from seriesworks.plans.recession_backtest import recession_backtest
from seriesworks.plans.withdrawal import withdraw_fetches
from seriesworks.sources.store import VersionedStore, written
from seriesworks.sources.tables import load

START = presets.INGEST_START
RUN_TS = "2026-12-31 00:00:00"
WITHDRAWAL_TS = "2027-01-01 00:00:00"
POINT_IN_TIME = "2026-07-01 00:00:00"
SNAPSHOT_AS_OF = "2024-12-31"


def _landing(spark: SparkSession, root: str):
    return load(spark, root, "raw_observations"), load(spark, root, "indicator_catalog")


def _ingested(spark: SparkSession, root: str, start: str | None = START) -> DataFrame:
    raw, catalog = _landing(spark, root)
    return ingest.ingest_observations(raw, catalog, start)


def _usable(spark: SparkSession, root: str, start: str | None = START) -> DataFrame:
    raw, catalog = _landing(spark, root)
    return ingest.usable_rows(raw, catalog, start)


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "calculated_metrics")


def _observed(spark: SparkSession, root: str) -> DataFrame:
    return metrics.series_values(load(spark, root, "observations"))


def _snapshot(spark: SparkSession, root: str, as_of: str | None = None) -> DataFrame:
    return snapshot.current_snapshot(_metrics(spark, root), load(spark, root, "series_metadata"), as_of)


# Landing and ingest

def ingest_landed_observations(spark: SparkSession, root: str) -> DataFrame:
    """The clean observations; the rows that cannot be loaded go to the quarantine table."""
    outcomes = written(ingest.landed_outcomes(*_landing(spark, root), START), "landed-outcomes")
    written(ingest.rejected_part(outcomes), "quarantine")
    return ingest.clean_part(outcomes)


def quarantine_bad_observations(spark: SparkSession, root: str) -> DataFrame:
    raw, catalog = _landing(spark, root)
    return written(ingest.quarantine(raw, catalog, START), "quarantine")


def latest_series_info(spark: SparkSession, root: str) -> DataFrame:
    return metadata.latest_series_info(load(spark, root, "series_info"))


def build_series_metadata(spark: SparkSession, root: str) -> DataFrame:
    return metadata.build_metadata(load(spark, root, "indicator_catalog"), load(spark, root, "series_info"), RUN_TS)


def metadata_drift(spark: SparkSession, root: str) -> DataFrame:
    return metadata.metadata_drift(load(spark, root, "series_metadata"), build_series_metadata(spark, root))


def fetch_summary(spark: SparkSession, root: str) -> DataFrame:
    raw, catalog = _landing(spark, root)
    return history.fetch_summary(ingest.classify_landed(raw, catalog, START))


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return history.conflicting_duplicates(_usable(spark, root, None))


def revision_summary(spark: SparkSession, root: str) -> DataFrame:
    return history.revision_summary(_usable(spark, root, None))


def point_in_time_values(spark: SparkSession, root: str) -> DataFrame:
    return history.point_in_time_values(_usable(spark, root, None), POINT_IN_TIME)


def info_change_history(spark: SparkSession, root: str) -> DataFrame:
    return history.info_change_history(load(spark, root, "series_info"))


def missing_periods(spark: SparkSession, root: str) -> DataFrame:
    return history.missing_periods(_ingested(spark, root), build_series_metadata(spark, root))


def series_freshness(spark: SparkSession, root: str) -> DataFrame:
    raw, catalog = _landing(spark, root)
    usable_date = F.when(F.col("reason").isNull(), F.col("obs_date"))
    landed = (ingest.classify_landed(raw, catalog, START).groupBy("series_id")
              .agg(F.max("fetched_at").alias("last_fetched_at"), F.max(usable_date).alias("last_loaded_date")))
    stored = (load(spark, root, "observations").groupBy("series_id")
              .agg(F.max("observation_date").alias("last_stored_date")))
    return catalog.select("series_id").join(landed, "series_id", "left").join(stored, "series_id", "left")


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    raw, catalog = _landing(spark, root)
    return pipeline.landing_summary(catalog, ingest.classify_landed(raw, catalog, START))


def revision_vintages(spark: SparkSession, root: str) -> DataFrame:
    return history.revision_vintages(_usable(spark, root), load(spark, root, "observations"))


def build_value_history(spark: SparkSession, root: str) -> DataFrame:
    """The history table of every value with its validity period, written and read back."""
    return written(history.value_history(_usable(spark, root, None)), "value_history")


# Metrics

def calculate_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.calculate_metrics(_ingested(spark, root))


def pct_change(spark: SparkSession, root: str) -> DataFrame:
    obs = _observed(spark, root)
    return metrics.pct_change(obs.select("series_id", "observation_date", "value", "id"), tie="id").drop("id")


def yoy_change_rows(spark: SparkSession, root: str) -> DataFrame:
    obs = _observed(spark, root)
    return obs.select("series_id", "observation_date", "value",
                      metrics.yoy_change_expr(tie="id").alias("yoy_change"))


def rolling_means(spark: SparkSession, root: str) -> DataFrame:
    obs = _observed(spark, root)
    return obs.select("series_id", "observation_date", metrics.rolling_mean_expr(3, tie="id").alias("rolling_avg_3m"),
                      metrics.rolling_mean_expr(12, tie="id").alias("rolling_avg_12m"))


def z_scores(spark: SparkSession, root: str) -> DataFrame:
    obs = _observed(spark, root)
    return obs.select("series_id", "observation_date", metrics.z_score_expr().alias("z_score"))


def rolling_z_scores(spark: SparkSession, root: str) -> DataFrame:
    obs = _observed(spark, root)
    frame = Window.partitionBy("series_id").orderBy("observation_date", "id").rowsBetween(-35, 0)
    return obs.select("series_id", "observation_date", "value", F.count(F.lit(1)).over(frame).alias("window_rows"),
                      metrics.rolling_z_score_expr(36, tie="id").alias("rolling_z_score"))


def percentile_ranks(spark: SparkSession, root: str) -> DataFrame:
    return quantiles.exact_percentile_ranks(load(spark, root, "observations"))


def approx_percentile_ranks(spark: SparkSession, root: str) -> DataFrame:
    return quantiles.approx_percentile_ranks(load(spark, root, "observations"))


def series_stats(spark: SparkSession, root: str) -> DataFrame:
    return metrics.series_stats(load(spark, root, "observations"))


def series_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return quantiles.series_quantiles(load(spark, root, "observations"))


def approx_series_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return quantiles.approx_series_quantiles(load(spark, root, "observations"))


def approx_series_per_date(spark: SparkSession, root: str) -> DataFrame:
    rows = _usable(spark, root)
    sketch = F.hll_sketch_agg("series_id", 14)
    return rows.groupBy("observation_date").agg(F.hll_sketch_estimate(sketch).cast("double").alias("n_series_est"))


def value_lags(spark: SparkSession, root: str) -> DataFrame:
    rows = _metrics(spark, root).where(F.col("series_id").isNotNull())
    return metrics.with_lags(rows.select("series_id", "observation_date", "value", "id"), tie="id").drop("id")


def latest_per_series_rows(spark: SparkSession, root: str) -> DataFrame:
    cols = ["series_id", "observation_date", "value", "mom_change", "yoy_change", "rolling_avg_3m",
            "rolling_avg_12m", "z_score", "percentile_rank"]
    return latest_per_series(_metrics(spark, root).select(*cols, "id"), tie_breaker="id").select(*cols)


def most_recent_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = _metrics(spark, root).select("series_id", "observation_date", "value", "id")
    return most_recent(rows, 24, tie="id").drop("id")


def zscore_status(spark: SparkSession, root: str) -> DataFrame:
    rows = _metrics(spark, root)
    return rows.select("id", "series_id", "observation_date", "z_score", labels.zscore_status(F.col("z_score")).alias("status"))


def rows_at_anchor_date(spark: SparkSession, root: str) -> DataFrame:
    rows = _metrics(spark, root).select("id", "series_id", "observation_date", "value", "yoy_change", "z_score")
    return at_latest_date_of(rows, presets.CYCLE_ANCHOR)


# Snapshot and reports

def current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _snapshot(spark, root)


def snapshot_as_of(spark: SparkSession, root: str) -> DataFrame:
    return _snapshot(spark, root, SNAPSHOT_AS_OF)


def snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.snapshot_report(_snapshot(spark, root))


def category_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.category_status_counts(_snapshot(spark, root))


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.top_movers(_snapshot(spark, root), 5)


def yield_curve_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.yield_curve_report(_metrics(spark, root))


def inflation_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.inflation_report(_metrics(spark, root))


def labor_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.labor_report(_metrics(spark, root))


def consumer_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.consumer_report(_metrics(spark, root))


def monthly_aligned_labor_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_aligned_labor_report(_metrics(spark, root))


def cycle_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.cycle_report(_metrics(spark, root))


def asof_cycle_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.asof_cycle_report(_metrics(spark, root))


def cycle_phase_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.cycle_phase_by_month(_metrics(spark, root))


def coverage_dates(spark: SparkSession, root: str) -> DataFrame:
    return reports.coverage_dates(_metrics(spark, root))


def correlation_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.correlation_report(_metrics(spark, root))


def pair_correlation(spark: SparkSession, root: str) -> DataFrame:
    rows = since(_metrics(spark, root), presets.CORRELATION_SINCE).where(F.col("series_id").isin(*presets.FIXED_SERIES))
    panel = pivot_series(rows, {s: (s, "value") for s in presets.FIXED_SERIES}, by=["observation_date"])
    panel = panel.select("observation_date", *[F.col(s).cast("double").alias(s) for s in presets.FIXED_SERIES])
    return all_pair_correlations(panel, list(presets.FIXED_SERIES))


def correlation_with_fixed_series(spark: SparkSession, root: str) -> DataFrame:
    return comparisons.correlation_with_fixed_series(_metrics(spark, root))


def rolling_correlation(spark: SparkSession, root: str) -> DataFrame:
    return reports.rolling_correlation(_metrics(spark, root))


def recession_probability(spark: SparkSession, root: str) -> DataFrame:
    return recession.recession_probability(_metrics(spark, root))


def recession_probability_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Recession probabilities of every dated area, each from a model of earlier years only."""
    return recession_backtest(_metrics(spark, root), load(spark, root, "recessions"))


def known_values_by_day(spark: SparkSession, root: str) -> DataFrame:
    """What the dashboard could show of each series on every day of the fetch history."""
    return history.known_values_by_day(_usable(spark, root, None), load(spark, root, "raw_observations"))


def values_dropped_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Loaded values that the source has since marked as missing."""
    raw, catalog = _landing(spark, root)
    landed = ingest.parse_landed(raw.join(ingest.tracked_ids(catalog), "series_id", "left_semi"))
    return history.values_dropped_by_source(landed.where(F.col("obs_date") >= F.lit(START).cast("date")))


def turning_points(spark: SparkSession, root: str) -> DataFrame:
    """Peaks and troughs of every stored series."""
    return segments.turning_points(load(spark, root, "observations"))


def structural_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of every stored series around a level of their own."""
    return segments.structural_breaks(load(spark, root, "observations"))


def monthly_growth_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Monthly levels and growth of the stored quarterly series."""
    return estimates.monthly_growth_estimates(load(spark, root, "observations"), load(spark, root, "series_metadata"))


def activity_index(spark: SparkSession, root: str) -> DataFrame:
    """One monthly index of economic activity from all stored series."""
    return estimates.activity_index(load(spark, root, "observations"))


def co_moving_series(spark: SparkSession, root: str) -> DataFrame:
    """The ten series that move most like each stored series."""
    return co_movement.co_moving_series(load(spark, root, "observations"))


def series_forecast(spark: SparkSession, root: str) -> DataFrame:
    """A year's outlook of every stored series, from each past quarter and the newest."""
    return forecast.series_forecast(load(spark, root, "observations"))


def sahm_rule_signal(spark: SparkSession, root: str) -> DataFrame:
    return recession.sahm_rule_signal(_metrics(spark, root))


def inversion_periods(spark: SparkSession, root: str) -> DataFrame:
    return reports.inversion_periods(_metrics(spark, root))


def calendar_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    return reports.calendar_yoy_change(_metrics(spark, root))


def seasonally_adjust(spark: SparkSession, root: str) -> DataFrame:
    return seasonal.seasonally_adjust(load(spark, root, "observations"), load(spark, root, "series_metadata"))


# Panels and exports

def dashboard_panel(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.dashboard_panel(_metrics(spark, root)).orderBy("observation_date")


def monthly_dashboard(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.monthly_dashboard(_metrics(spark, root)).orderBy("observation_date")


def monthly_means(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.series_monthly_means(_metrics(spark, root))


def panel_forward_fill(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.panel_forward_fill(_metrics(spark, root))


def export_dashboard_csv(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.export_dashboard(_metrics(spark, root), f"{fresh_dir(spark, 'export')}/dashboard")


def export_snapshot_csv(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.export_snapshot(_snapshot(spark, root), f"{fresh_dir(spark, 'export')}/snapshot")


def publish_dashboard_outputs(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.publish_dashboard_outputs(_metrics(spark, root), _snapshot(spark, root),
                                               fresh_dir(spark, "published"))


# Stored tables

def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    return audit.audit_constraints(load(spark, root, "series_metadata"), load(spark, root, "observations"),
                                   _metrics(spark, root))


def upsert_preview(spark: SparkSession, root: str) -> DataFrame:
    return merge.upsert_preview(load(spark, root, "observations"), _ingested(spark, root))


# Load runs into a versioned store

def _store_root(spark: SparkSession, purpose: str) -> str:
    return fresh_dir(spark, purpose)


def _pipeline_inputs(spark: SparkSession, root: str):
    landing = pipeline.Landing(load(spark, root, "raw_observations"), load(spark, root, "series_info"),
                      load(spark, root, "indicator_catalog"))
    initial = pipeline.StoredTables(load(spark, root, "series_metadata"), load(spark, root, "observations"),
                           load(spark, root, "calculated_metrics"))
    return landing, initial


def _write_and_read(spark: SparkSession, table: str, df: DataFrame, schema) -> DataFrame:
    store = VersionedStore(spark, _store_root(spark, "store"))
    tag = pipeline.run_tag(RUN_TS)
    store.write(table, tag, df, ["series_id"])
    return store.read(table, schema, tag=tag)


def _with_loaded_metadata(spark: SparkSession, root: str, clean: DataFrame) -> DataFrame:
    batch = pipeline.metadata_batch(load(spark, root, "indicator_catalog"), load(spark, root, "series_info"), clean, RUN_TS)
    merged = merge.upsert_dimension(load(spark, root, "series_metadata"), batch)
    return _write_and_read(spark, "series_metadata", merged, schemas.SERIES_METADATA)


def _with_loaded_metrics(spark: SparkSession, root: str, clean: DataFrame) -> DataFrame:
    merged = pipeline.upsert_metrics(_metrics(spark, root), clean, RUN_TS)
    return _write_and_read(spark, "calculated_metrics", merged, schemas.CALCULATED_METRICS_WIDE)


def upsert_series_metadata(spark: SparkSession, root: str) -> DataFrame:
    return _with_loaded_metadata(spark, root, _ingested(spark, root))


def upsert_observations(spark: SparkSession, root: str) -> DataFrame:
    merged = pipeline.upsert_observations(load(spark, root, "observations"), _ingested(spark, root), RUN_TS)
    return _write_and_read(spark, "observations", merged, schemas.OBSERVATIONS)


def upsert_calculated_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _with_loaded_metrics(spark, root, _ingested(spark, root))


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Status changes that a load brings to the current snapshot.

    The clean observations are written once, because metrics and metadata both need them.
    """
    clean = written(_ingested(spark, root), "clean-observations")
    loaded = snapshot.current_snapshot(_with_loaded_metrics(spark, root, clean), _with_loaded_metadata(spark, root, clean))
    return snapshot.snapshot_changes(_snapshot(spark, root), loaded)


def etl_full_run(spark: SparkSession, root: str) -> DataFrame:
    landing, initial = _pipeline_inputs(spark, root)
    return pipeline.run_pipeline(spark, landing, initial, _store_root(spark, "store"), RUN_TS)


def restart_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """A load stopped after its observations write, then started again; the final observations."""
    landing, initial = _pipeline_inputs(spark, root)
    out = _store_root(spark, "store")
    pipeline.run_pipeline(spark, landing, initial, out, RUN_TS, until="observations")
    pipeline.run_pipeline(spark, landing, initial, out, RUN_TS)
    return VersionedStore(spark, out).read("observations", schemas.OBSERVATIONS)


def undo_bad_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Load everything, then withdraw the fetches of July 2026; the stored observations afterwards."""
    landing, initial = _pipeline_inputs(spark, root)
    out = _store_root(spark, "store")
    pipeline.run_pipeline(spark, landing, initial, out, RUN_TS)
    return withdraw_fetches(spark, landing, initial, out, RUN_TS, WITHDRAWAL_TS, "2026-07-01 00:00:00", "2026-08-01 00:00:00")


def refresh_changed_series(spark: SparkSession, root: str) -> DataFrame:
    """Replace the stored metrics of series whose landed values changed; returns their fresh metrics."""
    clean, observations = _ingested(spark, root), load(spark, root, "observations")
    table = pipeline.refresh_metrics_table(clean, observations, _metrics(spark, root), RUN_TS)
    VersionedStore(spark, _store_root(spark, "store")).write("calculated_metrics", pipeline.run_tag(RUN_TS), table)
    return pipeline.refresh_changed_series(clean, observations)


# Expected-result SQL (DuckDB) of the jobs above that are not stated beside their operators.

CALCULATE_METRICS_SQL = "WITH " + clean_sql() + ",\nfresh AS (" + METRICS_SQL_TEMPLATE.format(
    src="SELECT series_id, observation_date, value, 0 AS id FROM clean") + ")\nSELECT * FROM fresh"

SERIES_FRESHNESS_SQL = "WITH " + clean_sql() + """
SELECT c.series_id, f.last_fetched_at, l.last_loaded_date, s.last_stored_date
FROM indicator_catalog c
LEFT JOIN (SELECT series_id, max(fetched_at) AS last_fetched_at FROM raw_observations GROUP BY 1) f
  ON c.series_id = f.series_id
LEFT JOIN (SELECT series_id, max(observation_date) AS last_loaded_date FROM clean GROUP BY 1) l
  ON c.series_id = l.series_id
LEFT JOIN (SELECT series_id, max(observation_date) AS last_stored_date FROM observations GROUP BY 1) s
  ON c.series_id = s.series_id"""

_LOADED_SNAPSHOT = (snapshot.CURRENT_SNAPSHOT_SQL.replace("calculated_metrics", "loaded_metrics")
                    .replace("series_metadata", "loaded_metadata"))
SNAPSHOT_CHANGES_SQL = f"""WITH loaded_metrics AS ({pipeline.UPSERT_CALCULATED_METRICS_SQL}),
loaded_metadata AS ({pipeline.UPSERT_SERIES_METADATA_SQL}),
a AS (SELECT DISTINCT series_id, title, status, current_value, as_of_date FROM ({_LOADED_SNAPSHOT}) s),
b AS (SELECT DISTINCT series_id, status, current_value, as_of_date FROM ({snapshot.CURRENT_SNAPSHOT_SQL}) s)
SELECT a.series_id, a.title, b.status AS status_before, a.status AS status_after, b.current_value AS value_before,
       a.current_value AS value_after, b.as_of_date AS as_of_before, a.as_of_date AS as_of_after
FROM a LEFT JOIN b ON a.series_id = b.series_id WHERE a.status IS DISTINCT FROM b.status"""

ZSCORE_STATUS_SQL = ("SELECT id, series_id, observation_date, z_score, "
                     + snapshot.ZSCORE_STATUS_CASE.format(z="z_score") + " AS status FROM calculated_metrics")


def _pair_sql(a: str, b: str) -> str:
    return (f"SELECT '{a}' AS series_a, '{b}' AS series_b, regr_count(\"{b}\", \"{a}\") AS n_common, "
            f"{reports.pearson_sql(chr(34) + a + chr(34), chr(34) + b + chr(34))} AS correlation FROM p")


PAIR_CORRELATION_SQL = "WITH p AS (\n  SELECT observation_date, " + ", ".join(
    f"CAST(max(CASE WHEN series_id = '{s}' THEN value END) AS DOUBLE) AS \"{s}\"" for s in presets.FIXED_SERIES
) + "\n  FROM calculated_metrics WHERE observation_date >= DATE '2010-01-01' GROUP BY observation_date)\n" + (
    "\nUNION ALL\n".join(_pair_sql(a, b) for a, b in combinations(sorted(presets.FIXED_SERIES), 2)))

UPSERT_PREVIEW_SQL = "WITH " + clean_sql() + """,
per_key AS (
  SELECT c.series_id, c.observation_date, bool_or(o.observation_date IS NOT NULL) AS found,
         coalesce(bool_or(o.value = c.value), false) AS same
  FROM clean c LEFT JOIN observations o ON o.series_id = c.series_id AND o.observation_date = c.observation_date
  GROUP BY c.series_id, c.observation_date)
SELECT series_id, count(*) FILTER (WHERE NOT found) AS inserts, count(*) FILTER (WHERE found AND NOT same) AS updates,
       count(*) FILTER (WHERE found AND same) AS unchanged
FROM per_key GROUP BY series_id"""
