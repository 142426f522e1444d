"""Physical plans: filters reach the scan, no Python in the hot path, one exchange where one suffices."""

import os

from seriesworks.operators import history
from seriesworks.operators.metrics import calculate_metrics
from seriesworks.plans import jobs, pipeline


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_metrics_use_one_exchange_and_no_python(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    obs = jobs._observed(spark, root).select("series_id", "observation_date", "value")
    text = plan(calculate_metrics(obs))
    assert text.count("Exchange hashpartitioning") == 1
    assert "Python" not in text and "ArrowEval" not in text


def test_report_filters_are_pushed_to_the_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    text = plan(jobs.inflation_report(spark, root))
    assert "PushedFilters: [IsNotNull(observation_date), GreaterThanOrEqual(observation_date" in text
    assert "In(series_id" in text or "series_id IN" in text


def test_dashboard_pivot_is_one_aggregation(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    df = jobs.dashboard_panel(spark, root)
    text = plan(df)
    assert text.count("HashAggregate") == 2
    assert "ReadSchema: struct<series_id:string,observation_date:date,value:decimal(15,4),yoy_change:decimal(10,4)>" in text


def test_snapshot_latest_row_is_partial_aggregate(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    text = plan(jobs.current_snapshot(spark, root))
    assert "partial_max_by" in text
    assert "Window" not in text and "SortAggregate" not in text


def test_ingest_combines_repeated_landings_before_the_shuffle(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    text = plan(jobs._ingested(spark, root))
    assert "SortAggregate" not in text
    partial = text.index("partial_max_by")
    exchange = text.index("Exchange hashpartitioning(series_id")
    assert partial > exchange, "the partial aggregate must sit below the exchange (printed after it)"
    assert "ReadSchema: struct<series_id:string,observation_date:string,value:string,seq:bigint>" in text


def test_sketch_ranks_aggregate_map_side(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    text = plan(jobs.approx_percentile_ranks(spark, root))
    assert "percentile_approx" in text and "partial_percentile_approx" in text


def test_a_full_load_reads_the_landing_once(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    landing, stored = jobs._pipeline_inputs(spark, root)
    n_rows, read = landing.raw_observations.count(), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch
    landing.raw_observations = landing.raw_observations.mapInArrow(count, landing.raw_observations.schema)
    pipeline.run_pipeline(spark, landing, stored, scratch, "2026-12-31 00:00:00").collect()
    assert read.value == n_rows


def test_snapshot_changes_clean_the_landing_once(spark, data_dir, monkeypatch):
    calls, clean = [], jobs.ingest.ingest_observations
    monkeypatch.setattr(jobs.ingest, "ingest_observations", lambda *given: calls.append(1) or clean(*given))
    jobs.snapshot_changes(spark, os.path.join(data_dir, "sf0.001"))
    assert len(calls) == 1


def test_known_values_are_combined_without_sorting_the_landing(spark, data_dir):
    text = plan(jobs.known_values_by_day(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_max_by" in text and "SortAggregate" not in text


def test_value_history_deals_the_landing_once(spark, data_dir):
    text = plan(history.value_history(jobs._usable(spark, os.path.join(data_dir, "sf0.001"), None)))
    dealt = [line for line in text.splitlines() if "Exchange hashpartitioning(series_id" in line and "_date#" in line]
    assert len(dealt) == 1
