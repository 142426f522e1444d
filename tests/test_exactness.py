"""Values at the edges: large ids, equal and cancelling means, odd text in CSV, replayed stream batches."""

import csv
import datetime as dt
import glob
import json
import os
from decimal import Decimal

import pytest

from seriesworks import schemas
from seriesworks.config import shared_dir
from seriesworks.operators.correlation import all_pair_correlations
from seriesworks.operators.latest import latest_per_series
from seriesworks.plans import comparisons, jobs, reports
from seriesworks.sources import sinks, tables
from seriesworks.sources.store import VersionedStore

POINT = "id long, series_id string, observation_date date, value decimal(15,4)"


def test_latest_row_with_ids_of_any_size(spark):
    rows = [(1, "A", dt.date(2024, 1, 2), None), (3 << 40, "A", dt.date(2024, 1, 1), None),
            (-(1 << 63), "B", dt.date(1950, 1, 1), None), ((1 << 63) - 1, "B", dt.date(1950, 1, 1), None),
            (None, "B", dt.date(1950, 1, 1), None)]
    found = latest_per_series(spark.createDataFrame(rows, POINT), tie_breaker="id").collect()
    assert {r.series_id: r.id for r in found} == {"A": 1, "B": (1 << 63) - 1}


def test_fetches_in_one_millisecond_keep_their_order(spark, scratch):
    fetch = lambda at, *values: {"series_id": "A", "fetched_at": at,
                                 "observations": [{"date": "2024-01-01", "value": v} for v in values]}
    with open(os.path.join(scratch, "a.json"), "w") as out:
        for doc in (fetch("2026-01-01T00:00:00.000200", "3"), fetch("2026-01-01T00:00:00.000100", "1", "2"),
                    fetch("2026-01-01T00:00:00.000100", "1", "2")):
            out.write(json.dumps(doc) + "\n")
    rows = tables.read_landed_documents(spark, scratch).distinct().orderBy("seq").collect()
    assert [r.value for r in rows] == ["1", "2", "3"] and len({r.seq for r in rows}) == 3


def _daily(series, start, values):
    return [(i, series, start + dt.timedelta(days=i), Decimal(v)) for i, v in enumerate(values)]


def test_constant_series_has_no_correlation(spark):
    start = dt.date(2020, 1, 1)
    rows = _daily("A", start, ["0.1"] * 800) + _daily("UNRATE", start, [str(i % 37) for i in range(800)])
    found = comparisons.correlation_with_fixed_series(spark.createDataFrame(rows, POINT)).where("series_id = 'A'")
    assert {r.correlation for r in found.collect()} == {None}


def test_month_that_sums_to_zero_is_no_base(spark):
    rows = _daily("A", dt.date(2020, 1, 1), ["0.1", "0.2", "-0.3"]) + _daily("A", dt.date(2021, 1, 1), ["1"])
    found = {r.month: r for r in reports.calendar_yoy_change(spark.createDataFrame(rows, POINT)).collect()}
    assert found[dt.date(2020, 1, 1)].mean_value == 0 and found[dt.date(2021, 1, 1)].calendar_yoy is None


def test_every_pair_has_a_row_without_data(spark):
    panel = spark.createDataFrame([], "a double, b double, c double")
    rows = all_pair_correlations(panel, ["c", "a", "b"]).collect()
    assert {(r.series_a, r.series_b, r.n_common, r.correlation) for r in rows} == {
        ("a", "b", 0, None), ("a", "c", 0, None), ("b", "c", 0, None)}


def _csv_rows(path):
    rows = []
    for part in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(part, newline="") as source:
            header, *own = csv.reader(source)
            rows += own
    return header, rows


def test_csv_is_read_alike_by_other_tools(spark, scratch):
    texts = ['  padded ', 'says "so", twice', 'two\nlines', 'back\\slash', 'plain', 'a\\"b']
    df = spark.createDataFrame(list(enumerate(texts)), "n int, title string")
    path = os.path.join(scratch, "out")
    for _ in range(2):  # the second export replaces the first
        sinks.write_csv(df, path, order_by=["n"])
        assert _csv_rows(path) == (["n", "title"], [[str(i), t] for i, t in enumerate(texts)])
    assert [r.title for r in sinks.read_csv(spark, path, df.schema).orderBy("n").collect()] == texts
    published = sinks.publish_outputs({"Named": df}, scratch, {"Named": ["n"]})["Named"]
    assert [t for _, t in _csv_rows(published)[1]] == texts


def test_older_version_is_refused(spark, scratch):
    store, df = VersionedStore(spark, scratch), spark.range(3)
    store.write("t", "2026-02", df)
    store.write("t", "2026-02", df)
    with pytest.raises(ValueError):
        store.write("t", "2026-01", df)


def test_refresh_writes_the_metrics_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    fresh = jobs.refresh_changed_series(spark, root)
    folder = max(glob.glob(f"{shared_dir(spark).removeprefix('file://')}/store*"), key=os.path.getmtime)
    table = VersionedStore(spark, folder).read("calculated_metrics", schemas.CALCULATED_METRICS)
    keys = ["series_id", "observation_date"]
    assert fresh.count() > 0 and fresh.join(table, keys, "left_anti").count() == 0
