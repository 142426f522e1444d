"""Landed JSON and CSV readers, the empty store and the SQL views."""

import datetime as dt
import json
import os

from seriesworks import schemas
from seriesworks.operators.ingest import ingest_observations
from seriesworks.sources.catalog import create_store, register_views
from seriesworks.sources.store import VersionedStore
from seriesworks.sources.tables import read_landed_csv, read_landed_documents


def test_json_documents_explode_to_rows(spark, scratch):
    # Made-up fetch documents of one series, the later one revising a value.
    docs = [{"series_id": "AAA", "fetched_at": "2026-03-01T10:00:00",
             "observations": [{"date": "2021-01-01", "value": "1.5"}, {"date": "2021-02-01", "value": "."}]},
            {"series_id": "AAA", "fetched_at": "2026-04-01T10:00:00",
             "observations": [{"date": "2021-01-01", "value": "1.7"}]}]
    path = os.path.join(scratch, "docs.json")
    with open(path, "w") as f:
        f.write("\n".join(json.dumps(d) for d in docs))
    rows = read_landed_documents(spark, path)
    assert rows.count() == 3
    seqs = [r.seq for r in rows.orderBy("fetched_at", "seq").collect()]
    assert seqs == sorted(seqs) and len(set(seqs)) == 3
    catalog = spark.createDataFrame([("AAA", "A", None)], schemas.INDICATOR_CATALOG)
    clean = ingest_observations(rows, catalog).collect()
    assert [(r.observation_date, str(r.value)) for r in clean] == [(dt.date(2021, 1, 1), "1.7000")]


def test_csv_landing(spark, scratch):
    path = os.path.join(scratch, "landed.csv")
    with open(path, "w") as f:
        f.write("series_id,observation_date,value,fetched_at,seq\n")
        f.write("AAA,2021-01-01, 12.5 ,2026-03-01 10:00:00,7\n")
    row = read_landed_csv(spark, path).collect()[0]
    assert row.value == " 12.5 " and row.seq == 7 and row.fetched_at == dt.datetime(2026, 3, 1, 10)


def test_create_store_and_views(spark, scratch):
    paths = create_store(spark, scratch, "r0")
    store = VersionedStore(spark, scratch)
    assert set(paths) == {"series_metadata", "observations", "calculated_metrics"}
    metrics = store.read("calculated_metrics", schemas.CALCULATED_METRICS_WIDE)
    meta = store.read("series_metadata", schemas.SERIES_METADATA)
    assert metrics.count() == 0 and metrics.schema == schemas.CALCULATED_METRICS_WIDE
    names = register_views(spark, metrics, meta)
    assert "current_snapshot_view" in names
    assert spark.sql("SELECT count(*) AS n FROM economic_dashboard_view").first().n == 0
    assert spark.sql("SELECT * FROM current_snapshot_view").columns[-1] == "status"
