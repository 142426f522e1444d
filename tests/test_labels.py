"""Label boundaries: the first rule that holds wins and a NULL comparison never holds."""

import pytest
from pyspark.sql import functions as F

from seriesworks.functions import labels


def apply(spark, fn, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r.label for r in df.select(fn(*[F.col(c) for c in df.columns]).alias("label")).collect()]


def test_zscore_bands(spark):
    got = apply(spark, labels.zscore_status, [(1.5,), (0.5,), (-0.5,), (-1.5,), (None,), (1.6,), (-1.6,)], "z double")
    assert got == ["Above Normal", "Normal Range", "Normal Range", "Below Normal", "Normal Range",
                   "Significantly Above Normal", "Significantly Below Normal"]


def test_yield_signal(spark):
    got = apply(spark, labels.yield_signal, [(0.0,), (0.25,), (0.75,), (-0.01,), (None,)], "v double")
    assert got == ["🟡 WARNING - Flat Curve", "🟢 NORMAL", "🟢 STEEP - Growth Signal",
                   "🔴 INVERTED - Recession Signal", "🟢 STEEP - Growth Signal"]


def test_inflation_status(spark):
    got = apply(spark, labels.inflation_status, [(4.0,), (2.5,), (1.5,), (1.49,), (4.01,)], "v double")
    assert got == ["🟡 Above Target", "🟢 Near Target", "🟢 Near Target", "🔵 Low Inflation", "🔴 High Inflation"]


def test_labor_status_null_claims_is_weak(spark):
    got = apply(spark, labels.labor_status, [(3.5, None), (3.5, 240000.0), (4.5, 260000.0)], "u double, c double")
    assert got == ["🔴 Weak", "🟢 Strong", "🟡 Moderate"]


def test_consumer_status_null_retail_is_pessimistic(spark):
    got = apply(spark, labels.consumer_status, [(90.0, None), (90.0, 4.0), (70.0, 1.0)], "s double, r double")
    assert got == ["🔴 Pessimistic", "🟢 Confident", "🟡 Cautious"]


@pytest.mark.parametrize("row,phase", [
    ((3.5, 5.5, 2.0, 1.0), "EARLY RECOVERY"), ((3.5, 6.5, 2.0, 1.0), "RECESSION"),
    ((2.5, 4.0, 2.0, 1.0), "EXPANSION"), ((1.0, 5.0, 2.0, 0.2), "LATE CYCLE"),
    ((None, 5.0, None, None), "MID CYCLE"), ((None, 6.5, None, None), "RECESSION"),
])
def test_cycle_phase(spark, row, phase):
    got = apply(spark, labels.cycle_phase, [row], "g double, u double, i double, y double")
    assert got == [phase]


def test_correlation_strength(spark):
    neg = apply(spark, labels.negative_strength, [(-0.6,), (-0.3,), (0.1,), (0.5,), (None,)], "r double")
    assert neg == ["Strong Negative", "Moderate Negative", "Weak", "Positive", "Positive"]
    pos = apply(spark, labels.positive_strength, [(0.6,), (-0.9,), (None,)], "r double")
    assert pos == ["Strong Positive", "Moderate", "Moderate"]


def test_report_headings(spark, data_dir):
    import os
    from seriesworks.plans import jobs
    from seriesworks.plans.reports import with_headings
    root = os.path.join(data_dir, "sf0.001")
    assert with_headings(jobs.snapshot_report(spark, root), "snapshot_report").columns == [
        "Indicator", "Current Value", "Units", "MoM Change %", "YoY Change %", "Status", "As Of"]
    assert with_headings(jobs.cycle_report(spark, root), "cycle_report").columns[0] == "Economic Cycle Phase"
