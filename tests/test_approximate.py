"""Sketch-based results stay within their stated error of the exact answers."""

import os

from pyspark.sql import functions as F

from seriesworks.operators.ingest import usable_rows
from seriesworks.operators.quantiles import (
    approx_percentile_ranks, approx_series_quantiles, exact_percentile_ranks, series_quantiles,
)
from seriesworks.sources.tables import load


def test_approx_percentile_ranks_within_one_point(spark, data_dir):
    obs = load(spark, os.path.join(data_dir, "sf0.01"), "observations")
    key = ["series_id", "observation_date"]
    exact = exact_percentile_ranks(obs).withColumnRenamed("percentile_rank", "exact")
    approx = approx_percentile_ranks(obs)
    joined = exact.join(approx, key, "full_outer")
    assert joined.where(F.col("exact").isNull() | F.col("percentile_rank").isNull()).count() == 0
    worst = joined.agg(F.max(F.abs(F.col("exact") - F.col("percentile_rank")))).first()[0]
    assert worst <= 1.0


def test_approx_quantiles_rank_bounds(spark, data_dir):
    obs = load(spark, os.path.join(data_dir, "sf0.01"), "observations")
    approx = {r.series_id: r for r in approx_series_quantiles(obs).collect()}
    exact = {r.series_id: r for r in series_quantiles(obs).collect()}
    assert approx.keys() == exact.keys()
    values = {}
    for r in obs.where(F.col("series_id").isNotNull() & F.col("value").isNotNull()).collect():
        values.setdefault(r.series_id, []).append(r.value)
    for sid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[sid].n_values == n
        for name, q in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            v = getattr(approx[sid], name)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n, (sid, name)


def test_approx_series_per_date(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = usable_rows(load(spark, root, "raw_observations"), load(spark, root, "indicator_catalog"), "2000-01-01")
    got = rows.groupBy("observation_date").agg(F.approx_count_distinct("series_id", 0.01).alias("est"),
                                              F.count_distinct("series_id").alias("exact"))
    bad = got.where((F.abs(F.col("est") - F.col("exact")) > 0.05 * F.col("exact"))
                    | ((F.col("exact") == 1) & (F.col("est") != 1)))
    assert bad.count() == 0
