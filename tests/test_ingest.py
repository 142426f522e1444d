"""Landed rows: which are usable, why the others are rejected, which value wins."""

import datetime as dt
from decimal import Decimal

from seriesworks.operators.ingest import ingest_observations, quarantine
from seriesworks.schemas import INDICATOR_CATALOG, RAW_OBSERVATIONS

T1 = dt.datetime(2026, 3, 1, 10, 0)
T2 = dt.datetime(2026, 4, 1, 10, 0)

# Made-up landed rows covering every rejection reason and the tie rules.
LANDED = [
    ("AAA", "2021-01-01", "10", T1, 1),
    ("AAA", "2021-02-01", ".", T1, 2),
    ("AAA", "2021-03-01", "15", T1, 3),
    ("AAA", " 2021-04-01  ", "  -1.00005 ", T1, 4),
    ("AAA", "2023-02-29", "1", T1, 5),
    ("AAA", "31/12/2021", "1", T1, 6),
    ("AAA", None, "1", T1, 7),
    ("AAA", "1999-12-01", "1", T1, 8),
    ("AAA", "2021-05-01", "NaN", T1, 9),
    ("AAA", "2021-06-01", "#N/A", T1, 10),
    ("AAA", "2021-07-01", "-", T1, 11),
    ("AAA", "2021-08-01", "inf", T1, 12),
    ("AAA", "2021-09-01", "1e3", T1, 13),
    ("AAA", "2021-10-01", "", T1, 14),
    ("AAA", "2021-11-01", None, T1, 15),
    ("AAA", "2021-12-01", "123456789012.5", T1, 16),
    ("AAA", "2021-03-01", "16", T2, 20),
    ("AAA", "2021-03-01", "16", T2, 20),
    ("AAA", "2021-01-01", "9", T2, 0),
    ("ZZZ", "2021-01-01", "5", T1, 30),
    ("aaa", "2021-01-01", "5", T1, 31),
]


def _frames(spark):
    raw = spark.createDataFrame(LANDED, RAW_OBSERVATIONS)
    catalog = spark.createDataFrame([("AAA", "A series", None)], INDICATOR_CATALOG)
    return raw, catalog


def test_clean_values(spark):
    raw, catalog = _frames(spark)
    got = {(r.series_id, r.observation_date): r.value for r in ingest_observations(raw, catalog).collect()}
    assert got == {
        ("AAA", dt.date(2021, 1, 1)): Decimal("10.0000"),
        ("AAA", dt.date(2021, 3, 1)): Decimal("16.0000"),
        ("AAA", dt.date(2021, 4, 1)): Decimal("-1.0001"),
    }


def test_quarantine_reasons(spark):
    raw, catalog = _frames(spark)
    got = sorted((r.seq, r.reason) for r in quarantine(raw, catalog).collect())
    assert got == [(2, "missing_value"), (5, "bad_date"), (6, "bad_date"), (7, "bad_date"), (8, "before_start"),
                   (9, "bad_value"), (10, "bad_value"), (11, "bad_value"), (12, "bad_value"), (13, "bad_value"),
                   (14, "missing_value"), (15, "missing_value"), (16, "bad_value"),
                   (30, "untracked_series"), (31, "untracked_series")]


def test_quarantine_copies_landed_text(spark):
    raw, catalog = _frames(spark)
    row = [r for r in quarantine(raw, catalog).collect() if r.seq == 6][0]
    assert (row.observation_date, row.value) == ("31/12/2021", "1")


def test_no_start_date_keeps_old_rows(spark):
    raw, catalog = _frames(spark)
    dates = {r.observation_date for r in ingest_observations(raw, catalog, None).collect()}
    assert dt.date(1999, 12, 1) in dates
