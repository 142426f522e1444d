"""Keyed merges, the versioned store and the restartable load run."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from seriesworks import schemas
from seriesworks.operators.merge import upsert_dimension, upsert_facts, upsert_preview
from seriesworks.plans.pipeline import Landing, StoredTables, run_pipeline
from seriesworks.sources.store import VersionedStore
from seriesworks.sources.tables import load

OLD = dt.datetime(2025, 1, 1)
RUN = "2026-12-31 00:00:00"


def obs(spark, rows):
    return spark.createDataFrame(rows, schemas.OBSERVATIONS)


def clean(spark, rows):
    schema = schemas.struct_of(("series_id", schemas.StringType()), ("observation_date", schemas.DateType()),
                               ("value", schemas.VALUE))
    return spark.createDataFrame(rows, schema)


def test_upsert_replaces_inserts_and_keeps(spark):
    d = dt.date
    target = obs(spark, [(1, "A", d(2020, 1, 1), Decimal("1"), OLD), (7, "A", d(2020, 2, 1), None, OLD),
                         (3, "B", d(2020, 1, 1), Decimal("5"), OLD)])
    batch = clean(spark, [("A", d(2020, 1, 1), Decimal("2")), ("A", d(2020, 3, 1), Decimal("3")),
                          ("C", d(2020, 1, 1), None)])
    out = {(r.series_id, r.observation_date): r for r in upsert_facts(target, batch, ["value"], RUN).collect()}
    assert out[("A", d(2020, 1, 1))].value == Decimal("2") and out[("A", d(2020, 1, 1))].id == 1
    assert out[("A", d(2020, 1, 1))].created_at == OLD
    assert out[("A", d(2020, 2, 1))].value is None and out[("A", d(2020, 2, 1))].id == 7
    assert out[("B", d(2020, 1, 1))].id == 3
    assert out[("A", d(2020, 3, 1))].id == 8 and out[("C", d(2020, 1, 1))].id == 9
    assert out[("C", d(2020, 1, 1))].created_at == dt.datetime(2026, 12, 31)
    ids = [r.id for r in out.values()]
    assert len(ids) == len(set(ids)) == 5


def test_upsert_is_idempotent(spark):
    d = dt.date
    target = obs(spark, [(1, "A", d(2020, 1, 1), Decimal("1"), OLD)])
    batch = clean(spark, [("A", d(2020, 1, 1), Decimal("2")), ("A", d(2020, 2, 1), Decimal("3"))])
    once = upsert_facts(target, batch, ["value"], RUN)
    twice = upsert_facts(once, batch, ["value"], "2027-01-01 00:00:00")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_merged_rows_are_joined_once(spark):
    """New rows carry their values through the numbering, so nothing is joined again for their ids."""
    d = dt.date
    target = obs(spark, [(4, "A", d(2020, 1, 1), Decimal("1"), OLD)])
    batch = clean(spark, [("B", d(2020, 1, 1), Decimal("2")), ("A", d(2020, 2, 1), Decimal("3"))])
    merged = upsert_facts(target, batch, ["value"], RUN)
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and "Join LeftOuter" not in plan and "Join FullOuter" not in plan
    assert sorted((r.id, r.series_id, r.value) for r in merged.collect()) == [(4, "A", 1), (5, "A", 3), (6, "B", 2)]


def test_preview_counts(spark):
    d = dt.date
    target = obs(spark, [(1, "A", d(2020, 1, 1), Decimal("1.5"), OLD), (2, "A", d(2020, 2, 1), None, OLD),
                         (3, "A", d(2020, 3, 1), Decimal("2"), OLD)])
    batch = clean(spark, [("A", d(2020, 1, 1), Decimal("1.50")), ("A", d(2020, 2, 1), Decimal("1")),
                          ("A", d(2020, 3, 1), Decimal("3")), ("A", d(2020, 4, 1), Decimal("3"))])
    row = upsert_preview(target, batch).collect()[0]
    assert (row.inserts, row.updates, row.unchanged) == (1, 2, 1)


def test_dimension_upsert(spark):
    schema = schemas.SERIES_METADATA
    target = spark.createDataFrame([("A", "old", "M", "", "", "x", OLD), ("B", "b", "M", "", "", "y", OLD)], schema)
    batch = spark.createDataFrame([("A", "new", "Q", "u", "SA", "x", dt.datetime(2026, 1, 1))], schema)
    out = {r.series_id: r for r in upsert_dimension(target, batch).collect()}
    assert out["A"].title == "new" and out["A"].frequency == "Q" and out["B"].title == "b"


def test_store_ignores_unfinished_versions(spark, scratch):
    store = VersionedStore(spark, scratch)
    df = spark.createDataFrame([(1,)], "x int")
    store.write("t", "r1", df)
    os.makedirs(os.path.join(scratch, "t", "v=r2"))
    assert store.latest_tag("t") == "r1"
    assert store.tags("t") == ["r1"]
    assert store.latest_tag("t", before="r1") is None
    assert store.read("t", "x int", tag="r2") is None


def _inputs(spark, root):
    landing = Landing(load(spark, root, "raw_observations"), load(spark, root, "series_info"),
                      load(spark, root, "indicator_catalog"))
    initial = StoredTables(load(spark, root, "series_metadata"), load(spark, root, "observations"),
                           load(spark, root, "calculated_metrics"))
    return landing, initial


def _table(spark, root, name, schema):
    return sorted(VersionedStore(spark, root).read(name, schema).collect())


def test_restart_after_stop_equals_uninterrupted_run(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    landing, initial = _inputs(spark, root)
    whole, parted = os.path.join(scratch, "whole"), os.path.join(scratch, "parted")
    run_pipeline(spark, landing, initial, whole, RUN)
    quarantined = run_pipeline(spark, landing, initial, parted, RUN, until="quarantine")
    assert {r.outcome for r in quarantined.collect()} == {"no data"}
    run_pipeline(spark, landing, initial, parted, RUN, until="series_metadata")
    summary = run_pipeline(spark, landing, initial, parted, RUN)
    for name, schema in (("series_metadata", schemas.SERIES_METADATA), ("observations", schemas.OBSERVATIONS),
                         ("calculated_metrics", schemas.CALCULATED_METRICS_WIDE)):
        assert _table(spark, whole, name, schema) == _table(spark, parted, name, schema)
    again = run_pipeline(spark, landing, initial, parted, RUN)
    assert sorted(summary.collect()) == sorted(again.collect())
    assert os.path.isdir(os.path.join(parted, "exports", "dashboard"))
    assert os.path.isdir(os.path.join(parted, "exports", "snapshot"))


def test_series_without_usable_rows_changes_nothing(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    landing, initial = _inputs(spark, root)
    catalog = landing.catalog.unionByName(
        spark.createDataFrame([("NOPE0000XX", "Made-up series with no landed rows", None)], schemas.INDICATOR_CATALOG))
    landing = Landing(landing.raw_observations, landing.series_info, catalog)
    summary = {r.series_id: r for r in run_pipeline(spark, landing, initial, scratch, RUN).collect()}
    assert summary["NOPE0000XX"].outcome == "no data" and summary["NOPE0000XX"].loaded_rows == 0
    meta = VersionedStore(spark, scratch).read("series_metadata", schemas.SERIES_METADATA)
    assert meta.where(F.col("series_id") == "NOPE0000XX").count() == 0


def test_run_time_defaults_to_local_time(spark):
    d = dt.date
    target = obs(spark, [(1, "A", d(2020, 1, 1), Decimal("1"), OLD)])
    batch = clean(spark, [("A", d(2020, 2, 1), Decimal("3"))])
    new = [r for r in upsert_facts(target, batch, ["value"]).collect() if r.id == 2][0]
    assert new.created_at.year >= 2024


def test_run_totals(spark):
    from seriesworks.plans.pipeline import run_totals
    summary = spark.createDataFrame([("A", "a", 5, 1, "loaded"), ("B", "b", 0, 2, "no data")],
                                    "series_id string, title string, loaded_rows bigint, rejected_rows bigint, outcome string")
    row = run_totals(summary).first()
    assert (row.series_loaded, row.series_without_data, row.rows_loaded, row.rows_rejected) == (1, 1, 5, 3)
