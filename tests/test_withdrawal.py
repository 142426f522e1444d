"""Withdrawing fetches leaves the tables that a load without them would have written."""

import os

import pytest
from pyspark.sql import functions as F

from seriesworks import schemas
from seriesworks.plans.pipeline import Landing, StoredTables, run_pipeline
from seriesworks.plans.withdrawal import withdraw_fetches
from seriesworks.sources.store import VersionedStore
from seriesworks.sources.tables import load

LOAD, PERIOD = "2026-12-31 00:00:00", ("2026-07-01 00:00:00", "2026-08-01 00:00:00")
TABLES = {"series_metadata": schemas.SERIES_METADATA, "observations": schemas.OBSERVATIONS,
          "calculated_metrics": schemas.CALCULATED_METRICS_WIDE}


def _tables(spark, root, ids=True):
    read = lambda name: VersionedStore(spark, root).read(name, TABLES[name])
    return {name: sorted((read(name) if ids else read(name).drop("id")).collect(), key=str) for name in TABLES}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_withdrawn_fetches_leave_no_trace(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    landing = Landing(*[load(spark, root, t) for t in ("raw_observations", "series_info", "indicator_catalog")])
    initial = StoredTables(*[load(spark, root, t) for t in TABLES])
    out, without = os.path.join(scratch, "store"), os.path.join(scratch, "without")
    run_pipeline(spark, landing, initial, out, LOAD)
    loaded = _tables(spark, out)

    nothing = ("2020-01-01 00:00:00", "2020-02-01 00:00:00")
    withdraw_fetches(spark, landing, initial, out, LOAD, "2027-01-01 00:00:00", *nothing)
    assert _tables(spark, out) == loaded

    withdraw_fetches(spark, landing, initial, out, LOAD, "2027-01-02 00:00:00", *PERIOD)
    once = _tables(spark, out)
    assert once != loaded
    known = {r.id: r for r in loaded["observations"]}
    assert all(r.created_at == known[r.id].created_at for r in once["observations"])
    good = lambda rows: rows.where(~F.col("fetched_at").between(PERIOD[0], "2026-07-31 23:59:59.999999"))
    run_pipeline(spark, Landing(good(landing.raw_observations), good(landing.series_info), landing.catalog), initial, without, LOAD)
    assert _tables(spark, out, ids=False) == _tables(spark, without, ids=False)

    withdraw_fetches(spark, landing, initial, out, LOAD, "2027-01-03 00:00:00", *PERIOD)
    assert _tables(spark, out) == once
    run_pipeline(spark, landing, initial, out, "2027-01-04 00:00:00")
    again = _tables(spark, out)
    assert again["observations"] == once["observations"] and again["calculated_metrics"] == once["calculated_metrics"]


def test_a_withdrawal_needs_a_load_before_it(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    landing = Landing(*[load(spark, root, t) for t in ("raw_observations", "series_info", "indicator_catalog")])
    initial = StoredTables(*[load(spark, root, t) for t in TABLES])
    with pytest.raises(ValueError):
        withdraw_fetches(spark, landing, initial, scratch, LOAD, LOAD, *PERIOD)
    with pytest.raises(ValueError):
        withdraw_fetches(spark, landing, initial, scratch, LOAD, "2027-01-01 00:00:00", *PERIOD)
