"""Revisions, value periods, seasonal effects and status changes over small made-up tables."""

import datetime as dt
from decimal import Decimal

from seriesworks.operators.history import revision_vintages, value_history
from seriesworks.operators.seasonal import seasonally_adjust
from seriesworks.plans.snapshot import snapshot_changes

DAY = dt.date(2024, 1, 1)
LANDED = "series_id string, observation_date date, value decimal(15,4), fetched_at timestamp_ntz, seq long"
STORED = "id long, series_id string, observation_date date, value decimal(15,4)"


def fetch(day):
    return dt.datetime(2026, 1, day)


def test_a_value_that_returns_starts_a_new_period(spark):
    values = [(1, "1.5"), (2, "1.50"), (3, "2"), (4, "1.5")]
    rows = spark.createDataFrame([("AAA", DAY, Decimal(v), fetch(d), d) for d, v in values * 2], LANDED)
    found = [(r.valid_from.day, r.valid_to and r.valid_to.day, float(r.value))
             for r in value_history(rows).orderBy("valid_from").collect()]
    assert found == [(1, 3, 1.5), (3, 4, 2.0), (4, None, 1.5)]


def test_late_rows_change_nothing_and_stored_values_count_as_known(spark):
    later = DAY + dt.timedelta(days=1)
    rows = spark.createDataFrame([("AAA", DAY, Decimal(3), fetch(1), 9), ("AAA", later, Decimal(7), fetch(1), 10),
                                  ("AAA", DAY, Decimal(8), fetch(2), 2)], LANDED)  # lands later with a lower seq
    stored = spark.createDataFrame([(1, "AAA", DAY, Decimal(9)), (2, "AAA", DAY, Decimal(1)),
                                    (3, "AAA", later, None)], STORED)
    found = {r.fetched_at.day: (r.n_changed, r.mean_abs_change) for r in revision_vintages(rows, stored).collect()}
    assert found == {1: (1, 2.0), 2: (0, None)}


def test_seasonal_pattern_is_removed(spark):
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(36)]
    rows = [(i, "FLAT", m, Decimal(5)) for i, m in enumerate(months)]
    rows += [(i, "WAVE", m, Decimal(100 + (12 if m.month == 7 else 0))) for i, m in enumerate(months)]
    rows += [(i, "SHORT", m, Decimal(i)) for i, m in enumerate(months[:14])]
    rows += [(0, "ADJUSTED", months[0], Decimal(1))]
    meta = spark.createDataFrame([("FLAT", "NSA"), ("WAVE", "NSA"), ("SHORT", "NSA"), ("ADJUSTED", "SA")],
                                 "series_id string, seasonal_adjustment string")
    found = {}
    for r in seasonally_adjust(spark.createDataFrame(rows, STORED), meta).collect():
        found.setdefault(r.series_id, set()).add(None if r.adjusted is None else round(r.adjusted, 9))
    assert found == {"FLAT": {5.0}, "WAVE": {101.0}, "SHORT": {None}}


def test_only_new_or_changed_statuses_are_listed(spark):
    kind = "series_id string, title string, status string, current_value decimal(15,4), as_of_date date"
    before = spark.createDataFrame([("AAA", "a", "Normal Range", Decimal(1), DAY),
                                    ("BBB", "b", "Normal Range", Decimal(1), DAY)], kind)
    after = spark.createDataFrame([("AAA", "a", "Normal Range", Decimal(2), DAY), ("BBB", "b", "Above Normal", Decimal(3), DAY),
                                   ("CCC", "c", "Normal Range", Decimal(4), DAY)], kind)
    found = {r.series_id: (r.status_before, r.status_after) for r in snapshot_changes(before, after).collect()}
    assert found == {"BBB": ("Normal Range", "Above Normal"), "CCC": (None, "Normal Range")}
    assert snapshot_changes(after, after).count() == 0
