"""Correlations between series, computed as aggregates without pairing rows."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesworks.functions.numeric import pearson


def named_correlations(panel: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """One aggregate over a wide panel, unpivoted to one row per named pair.

    The panel is scanned once for all pairs; each coefficient uses only rows
    where both columns are present.
    """
    stats = panel.agg(*[pearson(F.col(x), F.col(y)).alias(f"r{i}")
                        for i, (x, y) in enumerate(pairs.values())])
    rows = F.array(*[F.struct(F.lit(name).alias("relationship"), F.col(f"r{i}").alias("correlation"))
                     for i, name in enumerate(pairs)])
    return stats.select(F.inline(rows))


def all_pair_correlations(panel: DataFrame, columns: list[str], by: list[str] | None = None,
                          a_name: str = "series_a", b_name: str = "series_b") -> DataFrame:
    """Coefficient and pair count for every unordered pair of panel columns.

    ``columns`` are sorted by code point so that ``a < b`` in every row. The
    pairs of each panel row become rows of one grouped aggregate, which
    combines map-side. Without ``by`` every pair has a row, even if the panel is empty.
    """
    def paired(value) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(a).alias(a_name), F.lit(b).alias(b_name), value(a).alias("_a"),
                                           value(b).alias("_b")) for a, b in combinations(sorted(columns), 2)]))
    present = lambda c: F.col(c).cast("double")
    rows = panel.select(*(by or []), paired(present))
    if not by:
        rows = rows.unionByName(panel.sparkSession.range(1).select(paired(lambda c: F.lit(None).cast("double"))))
    a, b = F.col("_a"), F.col("_b")
    return (rows.groupBy(*(by or []), a_name, b_name)
            .agg(F.regr_count(b, a).alias("n_common"), pearson(a, b).alias("correlation")))
