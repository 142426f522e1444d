"""The analysis reports: yield curve, inflation, labor, consumers, business cycle, correlations.

Reports read stored metrics (value plus six metrics per series and date),
align series on exact dates or calendar months with one conditional
aggregation, classify on unrounded values and round half away from zero for
display.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesworks import presets
from seriesworks.functions import labels
from seriesworks.functions.numeric import exact_mean, round_to
from seriesworks.operators.correlation import named_correlations
from seriesworks.operators.latest import latest_date
from seriesworks.operators.panel import (
    fill_from_preceding_months, month_start, monthly_panel, pick, pivot_series, since,
)

DATE = "observation_date"


def with_headings(report: DataFrame, name: str) -> DataFrame:
    """Rename a report's columns to its display headings (``presets.REPORT_HEADINGS``)."""
    return report.withColumnsRenamed(presets.REPORT_HEADINGS[name])


def _series(metrics: DataFrame, ids) -> DataFrame:
    return metrics.where(F.col("series_id").isin(list(ids)))


def _recent_dates(metrics: DataFrame, columns: dict[str, tuple[str, str]], anchor: str,
                  start: str, n: int) -> DataFrame:
    """Exact-date panel of a few series from ``start``, dates with ``anchor``, newest ``n`` first."""
    rows = _series(since(metrics, start), {s for s, _ in columns.values()})
    panel = pivot_series(rows, columns, by=[DATE]).where(F.col(anchor).isNotNull())
    return panel.orderBy(F.col(DATE).desc()).limit(n)


def yield_curve_report(metrics: DataFrame, n: int = 12, series_id: str = presets.YIELD_SPREAD) -> DataFrame:
    """Signal label for the ``n`` newest readings of the yield spread, newest first."""
    rows = metrics.where(F.col("series_id") == series_id)
    newest = rows.orderBy(F.col(DATE).desc()).limit(n)
    return newest.select(DATE, round_to(F.col("value"), 2, 15).alias("yield_spread"),
                         labels.yield_signal(F.col("value")).alias("signal"),
                         round_to(F.col("rolling_avg_3m"), 2, 15).alias("avg_3m"))


def inflation_report(metrics: DataFrame, start: str = presets.RECENT_SINCE, n: int = 24) -> DataFrame:
    """Consumer and household price inflation against the policy rate, with the real rate."""
    cols = {"cpi": ("CPIAUCSL", "yoy_change"), "pce": ("PCEPI", "yoy_change"), "fed": ("FEDFUNDS", "value")}
    panel = _recent_dates(metrics, cols, "cpi", start, n)
    return panel.select(DATE, round_to(F.col("cpi"), 2, 10).alias("cpi_yoy"),
                        round_to(F.col("pce"), 2, 10).alias("pce_yoy"),
                        round_to(F.col("fed"), 2, 15).alias("fed_funds"),
                        round_to(F.col("fed") - F.col("cpi"), 2, 16).alias("real_rate"),
                        labels.inflation_status(F.col("cpi")).alias("status"))


def labor_report(metrics: DataFrame, start: str = presets.RECENT_SINCE, n: int = 24) -> DataFrame:
    """Unemployment, weekly claims and payroll change on shared dates, with a labor label."""
    cols = {"u": ("UNRATE", "value"), "c": ("ICSA", "value"), "p": ("PAYEMS", "mom_change")}
    panel = _recent_dates(metrics, cols, "u", start, n)
    return panel.select(DATE, round_to(F.col("u"), 1, 15).alias("unemployment"),
                        round_to(F.col("c"), 0, 15).alias("weekly_claims"),
                        round_to(F.col("p"), 2, 10).alias("payroll_mom"),
                        labels.labor_status(F.col("u"), F.col("c")).alias("status"))


def consumer_report(metrics: DataFrame, start: str = presets.RECENT_SINCE, n: int = 24) -> DataFrame:
    """Sentiment, retail sales growth and housing starts on shared dates, with a consumer label."""
    cols = {"s": ("UMCSENT", "value"), "r": ("RSXFS", "yoy_change"), "h": ("HOUST", "value")}
    panel = _recent_dates(metrics, cols, "s", start, n)
    return panel.select(DATE, round_to(F.col("s"), 1, 15).alias("sentiment"),
                        round_to(F.col("r"), 2, 10).alias("retail_yoy"),
                        round_to(F.col("h"), 0, 15).alias("housing_starts"),
                        labels.consumer_status(F.col("s"), F.col("r")).alias("status"))


def monthly_aligned_labor_report(metrics: DataFrame, start: str = presets.RECENT_SINCE, n: int = 24) -> DataFrame:
    """The labor report on calendar-month means, so weekly claims meet monthly unemployment."""
    cols = {"u": ("UNRATE", "value"), "c": ("ICSA", "value"), "p": ("PAYEMS", "mom_change")}
    panel = monthly_panel(_series(metrics, ["UNRATE", "ICSA", "PAYEMS"]), cols, start)
    newest = panel.where(F.col("u").isNotNull()).orderBy(F.col("month").desc()).limit(n)
    return newest.select("month", F.round("u", 1).alias("unemployment"),
                         F.round("c", 0).alias("weekly_claims"), F.round("p", 2).alias("payroll_mom"),
                         labels.labor_status(F.col("u"), F.col("c")).alias("status"))


CYCLE_INPUTS = {"g": ("GDP", "yoy_change"), "u": ("UNRATE", "value"), "i": ("CPIAUCSL", "yoy_change"),
                "y": ("T10Y2Y", "value"), "s": ("UMCSENT", "value")}


def _cycle_row(panel: DataFrame) -> DataFrame:
    return panel.select(
        labels.cycle_phase(F.col("g"), F.col("u"), F.col("i"), F.col("y")).alias("phase"),
        round_to(F.col("g"), 2, 10).alias("gdp_growth"), round_to(F.col("u"), 1, 15).alias("unemployment"),
        round_to(F.col("i"), 2, 10).alias("inflation"), round_to(F.col("y"), 2, 15).alias("yield_spread"),
        round_to(F.col("s"), 1, 15).alias("sentiment"))


def cycle_report(metrics: DataFrame, anchor: str = presets.CYCLE_ANCHOR) -> DataFrame:
    """One row: the business-cycle phase from the readings dated exactly on the anchor's latest date."""
    rows = _series(metrics, {s for s, _ in CYCLE_INPUTS.values()})
    on_anchor = rows.where(F.col(DATE) == latest_date(metrics, anchor))
    return _cycle_row(pivot_series(on_anchor, CYCLE_INPUTS, by=[]))


def asof_cycle_report(metrics: DataFrame, anchor: str = presets.CYCLE_ANCHOR) -> DataFrame:
    """One row: each input at its latest non-null reading on or before the anchor's latest date."""
    d = latest_date(metrics, anchor)
    rows = _series(metrics, {s for s, _ in CYCLE_INPUTS.values()}).where(F.col(DATE) <= d)
    aggs = []
    for name, (sid, measure) in CYCLE_INPUTS.items():
        present = (F.col("series_id") == sid) & F.col(measure).isNotNull()
        aggs.append(F.max(F.when(present, F.struct(F.col(DATE), F.col(measure).alias("m"))))["m"].alias(name))
    return _cycle_row(rows.agg(*aggs))


def cycle_phase_by_month(metrics: DataFrame, start: str = presets.CYCLE_MONTHS_SINCE,
                         fill_months: int = 3) -> DataFrame:
    """Phase for every month with unemployment, from monthly means; GDP growth carried up to 3 months.

    The monthly panel has one row per calendar month, a size fixed by the
    calendar, so its fill window runs in a single task.
    """
    panel = monthly_panel(_series(metrics, {s for s, _ in CYCLE_INPUTS.values()}), CYCLE_INPUTS, start)
    filled = panel.withColumn("g", fill_from_preceding_months("g", fill_months))
    return (filled.where(F.col("u").isNotNull())
            .select("month", labels.cycle_phase(F.col("g"), F.col("u"), F.col("i"), F.col("y")).alias("phase"),
                    F.col("g").alias("gdp_growth"), F.col("u").alias("unemployment"),
                    F.col("i").alias("inflation"), F.col("y").alias("yield_spread"),
                    F.col("s").alias("sentiment")))


def coverage_dates(metrics: DataFrame, start: str = presets.CORRELATION_SINCE, min_series: int = 4) -> DataFrame:
    """Dates on or after ``start`` on which at least ``min_series`` distinct series have a row."""
    rows = since(metrics, start).where(F.col("series_id").isNotNull())
    counts = rows.groupBy(DATE).agg(F.count_distinct("series_id").alias("n_series"))
    return counts.where(F.col("n_series") >= min_series)


def correlation_report(metrics: DataFrame, start: str = presets.CORRELATION_SINCE, min_series: int = 4) -> DataFrame:
    """Three named correlations over well-covered dates, each with a strength label."""
    measures = {f"c{i}{j}": pair for i, pairs in enumerate(presets.REPORT_CORRELATIONS.values())
                for j, pair in enumerate(pairs)}
    distinct_measures = {}
    for name, pair in measures.items():
        distinct_measures.setdefault(pair, name)
    rows = since(metrics, start).where(F.col("series_id").isNotNull())
    panel = (rows.groupBy(DATE)
             .agg(F.count_distinct("series_id").alias("_n"),
                  *[F.max(pick(s, m)).cast("double").alias(name) for (s, m), name in distinct_measures.items()])
             .where(F.col("_n") >= min_series))
    pairs = {rel: (distinct_measures[a], distinct_measures[b])
             for rel, (a, b) in presets.REPORT_CORRELATIONS.items()}
    corr = named_correlations(panel, pairs)
    first = list(presets.REPORT_CORRELATIONS)[0]
    strength = (F.when(F.col("relationship") == first, labels.negative_strength(F.col("correlation")))
                .otherwise(labels.positive_strength(F.col("correlation"))))
    return corr.select("relationship", F.round("correlation", 3).alias("correlation"),
                       strength.alias("strength"))


def inversion_periods(metrics: DataFrame, series_id: str = presets.YIELD_SPREAD) -> DataFrame:
    """Maximal runs of consecutive readings with a negative spread (a zero ends a run).

    Gaps and islands: the difference of two row numbers is constant within a
    run. The window holds one series, at most one row per calendar day.
    """
    rows = metrics.where((F.col("series_id") == series_id) & F.col("value").isNotNull())
    w_all = Window.partitionBy("series_id").orderBy(DATE, "id")
    w_neg = Window.partitionBy("series_id", "_neg").orderBy(DATE, "id")
    marked = (rows.select("series_id", DATE, "id", "value", (F.col("value") < 0).alias("_neg"))
              .withColumn("_run", F.row_number().over(w_all) - F.row_number().over(w_neg))
              .where(F.col("_neg")))
    return (marked.groupBy("series_id", "_run")
            .agg(F.min(DATE).alias("start_date"), F.max(DATE).alias("end_date"),
                 F.count(F.lit(1)).alias("n_rows"), F.min("value").alias("min_spread"))
            .select("start_date", "end_date", "n_rows", "min_spread"))


def rolling_correlation(metrics: DataFrame, start: str = presets.CORRELATION_SINCE, months: int = 24,
                        min_months: int = 12) -> DataFrame:
    """The three report correlations over trailing windows of ``months`` calendar months of means.

    One pass over a panel of one row per month computes every pair's
    co-moments over the same range frame; the pairs are then unpivoted to
    one row per pair and month in which both means exist.
    """
    pairs = presets.REPORT_CORRELATIONS
    cols = {}
    for rel, (a, b) in pairs.items():
        for pair in (a, b):
            cols.setdefault(f"{pair[0]}__{pair[1]}", pair)
    panel = monthly_panel(_series(metrics, {s for s, _ in cols.values()}), cols, start)
    idx = F.year("month") * 12 + F.month("month")
    w = Window.orderBy(idx).rangeBetween(-(months - 1), 0)
    stats, entries = [], []
    for i, (rel, (a, b)) in enumerate(pairs.items()):
        x, y = F.col(f"{a[0]}__{a[1]}"), F.col(f"{b[0]}__{b[1]}")
        r = F.try_divide(F.regr_sxy(y, x).over(w), F.sqrt(F.regr_sxx(y, x).over(w) * F.regr_syy(y, x).over(w)))
        stats += [(x.isNotNull() & y.isNotNull()).alias(f"_b{i}"), F.regr_count(y, x).over(w).alias(f"_n{i}"),
                  r.alias(f"_r{i}")]
        entries.append(F.struct(F.lit(rel).alias("relationship"), F.col(f"_b{i}").alias("_both"),
                                F.col(f"_n{i}").alias("n_months"), F.col(f"_r{i}").alias("_r")))
    rows = panel.select("month", *stats).select("month", F.inline(F.array(*entries))).where(F.col("_both"))
    return rows.select("relationship", "month", "n_months",
                       F.when(F.col("n_months") >= min_months, F.col("_r")).alias("correlation"))


def calendar_yoy_change(metrics: DataFrame) -> DataFrame:
    """Monthly mean of each series against the same calendar month one year earlier."""
    means = (metrics.where(F.col("series_id").isNotNull() & F.col("value").isNotNull())
             .groupBy("series_id", month_start(F.col(DATE)).alias("month"))
             .agg(exact_mean(F.col("value")).alias("mean_value")))
    prior = means.select("series_id", F.add_months("month", 12).alias("month"),
                         F.col("mean_value").alias("_base"))
    return (means.join(prior, ["series_id", "month"], "left")
            .select("series_id", "month", "mean_value",
                    F.when(F.col("_base") != 0, (F.col("mean_value") / F.col("_base") - 1.0) * 100.0)
                    .alias("calendar_yoy")))


# Expected-result SQL (DuckDB).

def _pick_sql(series_id: str, measure: str, agg: str = "max") -> str:
    return f"{agg}(CASE WHEN series_id = '{series_id}' THEN {measure} END)"


def round_double_sql(expr: str, places: int) -> str:
    """Round a double half away from zero on its shortest decimal text, as Spark does."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE)"


YIELD_SIGNAL_CASE = """CASE WHEN {v} < 0 THEN '🔴 INVERTED - Recession Signal'
       WHEN {v} < 0.25 THEN '🟡 WARNING - Flat Curve'
       WHEN {v} < 0.75 THEN '🟢 NORMAL'
       ELSE '🟢 STEEP - Growth Signal' END"""
INFLATION_STATUS_CASE = """CASE WHEN {v} > 4 THEN '🔴 High Inflation' WHEN {v} > 2.5 THEN '🟡 Above Target'
       WHEN {v} >= 1.5 THEN '🟢 Near Target' ELSE '🔵 Low Inflation' END"""
LABOR_STATUS_CASE = """CASE WHEN {u} < 4 AND {c} < 250000 THEN '🟢 Strong'
       WHEN {u} < 5 AND {c} < 300000 THEN '🟡 Moderate' ELSE '🔴 Weak' END"""
CONSUMER_STATUS_CASE = """CASE WHEN {s} > 80 AND {r} > 3 THEN '🟢 Confident'
       WHEN {s} > 60 AND {r} > 0 THEN '🟡 Cautious' ELSE '🔴 Pessimistic' END"""
CYCLE_PHASE_CASE = """CASE WHEN {g} > 2 AND {u} < 4.5 AND {i} < 3 THEN 'EXPANSION'
       WHEN {g} > 0 AND {g} < 1.5 AND {y} < 0.5 THEN 'LATE CYCLE'
       WHEN {g} < 0 OR {u} > 6 THEN 'RECESSION'
       WHEN {g} > 3 AND {u} > 5 THEN 'EARLY RECOVERY' ELSE 'MID CYCLE' END"""

YIELD_CURVE_REPORT_SQL = f"""SELECT observation_date, CAST(round(value, 2) AS DECIMAL(15,2)) AS yield_spread,
       {YIELD_SIGNAL_CASE.format(v="value")} AS signal,
       CAST(round(rolling_avg_3m, 2) AS DECIMAL(15,2)) AS avg_3m
FROM calculated_metrics WHERE series_id = 'T10Y2Y' ORDER BY observation_date DESC LIMIT 12"""

INFLATION_REPORT_SQL = f"""WITH p AS (
  SELECT observation_date, {_pick_sql('CPIAUCSL', 'yoy_change')} AS cpi, {_pick_sql('PCEPI', 'yoy_change')} AS pce,
         {_pick_sql('FEDFUNDS', 'value')} AS fed
  FROM calculated_metrics WHERE observation_date >= DATE '2020-01-01' GROUP BY observation_date)
SELECT observation_date, CAST(round(cpi, 2) AS DECIMAL(10,2)) AS cpi_yoy, CAST(round(pce, 2) AS DECIMAL(10,2)) AS pce_yoy,
       CAST(round(fed, 2) AS DECIMAL(15,2)) AS fed_funds, CAST(round(fed - cpi, 2) AS DECIMAL(16,2)) AS real_rate,
       {INFLATION_STATUS_CASE.format(v="cpi")} AS status
FROM p WHERE cpi IS NOT NULL ORDER BY observation_date DESC LIMIT 24"""

LABOR_REPORT_SQL = f"""WITH p AS (
  SELECT observation_date, {_pick_sql('UNRATE', 'value')} AS u, {_pick_sql('ICSA', 'value')} AS c,
         {_pick_sql('PAYEMS', 'mom_change')} AS p
  FROM calculated_metrics WHERE observation_date >= DATE '2020-01-01' GROUP BY observation_date)
SELECT observation_date, CAST(round(u, 1) AS DECIMAL(15,1)) AS unemployment,
       CAST(round(c, 0) AS DECIMAL(15,0)) AS weekly_claims, CAST(round(p, 2) AS DECIMAL(10,2)) AS payroll_mom,
       {LABOR_STATUS_CASE.format(u="u", c="c")} AS status
FROM p WHERE u IS NOT NULL ORDER BY observation_date DESC LIMIT 24"""

CONSUMER_REPORT_SQL = f"""WITH p AS (
  SELECT observation_date, {_pick_sql('UMCSENT', 'value')} AS s, {_pick_sql('RSXFS', 'yoy_change')} AS r,
         {_pick_sql('HOUST', 'value')} AS h
  FROM calculated_metrics WHERE observation_date >= DATE '2020-01-01' GROUP BY observation_date)
SELECT observation_date, CAST(round(s, 1) AS DECIMAL(15,1)) AS sentiment,
       CAST(round(r, 2) AS DECIMAL(10,2)) AS retail_yoy, CAST(round(h, 0) AS DECIMAL(15,0)) AS housing_starts,
       {CONSUMER_STATUS_CASE.format(s="s", r="r")} AS status
FROM p WHERE s IS NOT NULL ORDER BY observation_date DESC LIMIT 24"""

MONTHLY_ALIGNED_LABOR_REPORT_SQL = f"""WITH p AS (
  SELECT CAST(date_trunc('month', observation_date) AS DATE) AS month,
         CAST({_pick_sql('UNRATE', 'CAST(value AS DOUBLE)', 'avg')} AS DOUBLE) AS u,
         CAST({_pick_sql('ICSA', 'CAST(value AS DOUBLE)', 'avg')} AS DOUBLE) AS c,
         CAST({_pick_sql('PAYEMS', 'CAST(mom_change AS DOUBLE)', 'avg')} AS DOUBLE) AS p
  FROM calculated_metrics WHERE observation_date >= DATE '2020-01-01' GROUP BY 1)
SELECT month, {round_double_sql('u', 1)} AS unemployment, {round_double_sql('c', 0)} AS weekly_claims,
       {round_double_sql('p', 2)} AS payroll_mom, {LABOR_STATUS_CASE.format(u="u", c="c")} AS status
FROM p WHERE u IS NOT NULL ORDER BY month DESC LIMIT 24"""

_CYCLE_SELECT = f"""SELECT {CYCLE_PHASE_CASE.format(g="g", u="u", i="i", y="y")} AS phase,
       CAST(round(g, 2) AS DECIMAL(10,2)) AS gdp_growth, CAST(round(u, 1) AS DECIMAL(15,1)) AS unemployment,
       CAST(round(i, 2) AS DECIMAL(10,2)) AS inflation, CAST(round(y, 2) AS DECIMAL(15,2)) AS yield_spread,
       CAST(round(s, 1) AS DECIMAL(15,1)) AS sentiment FROM p"""
_ANCHOR = "(SELECT max(observation_date) FROM calculated_metrics WHERE series_id = 'UNRATE')"

CYCLE_REPORT_SQL = f"""WITH p AS (
  SELECT {_pick_sql('GDP', 'yoy_change')} AS g, {_pick_sql('UNRATE', 'value')} AS u,
         {_pick_sql('CPIAUCSL', 'yoy_change')} AS i, {_pick_sql('T10Y2Y', 'value')} AS y,
         {_pick_sql('UMCSENT', 'value')} AS s
  FROM calculated_metrics WHERE observation_date = {_ANCHOR})
""" + _CYCLE_SELECT


def _asof_sql(series_id: str, measure: str) -> str:
    return (f"arg_max({measure}, observation_date) FILTER (WHERE series_id = '{series_id}' "
            f"AND {measure} IS NOT NULL)")


ASOF_CYCLE_REPORT_SQL = f"""WITH p AS (
  SELECT {_asof_sql('GDP', 'yoy_change')} AS g, {_asof_sql('UNRATE', 'value')} AS u,
         {_asof_sql('CPIAUCSL', 'yoy_change')} AS i, {_asof_sql('T10Y2Y', 'value')} AS y,
         {_asof_sql('UMCSENT', 'value')} AS s
  FROM calculated_metrics WHERE observation_date <= {_ANCHOR})
""" + _CYCLE_SELECT

CYCLE_PHASE_BY_MONTH_SQL = f"""WITH p AS (
  SELECT CAST(date_trunc('month', observation_date) AS DATE) AS month,
         {_pick_sql('GDP', 'CAST(yoy_change AS DOUBLE)', 'avg')} AS g, {_pick_sql('UNRATE', 'CAST(value AS DOUBLE)', 'avg')} AS u,
         {_pick_sql('CPIAUCSL', 'CAST(yoy_change AS DOUBLE)', 'avg')} AS i, {_pick_sql('T10Y2Y', 'CAST(value AS DOUBLE)', 'avg')} AS y,
         {_pick_sql('UMCSENT', 'CAST(value AS DOUBLE)', 'avg')} AS s
  FROM calculated_metrics WHERE observation_date >= DATE '2000-01-01' GROUP BY 1),
f AS (
  SELECT p.*, coalesce(p.g, (SELECT q.g FROM p q WHERE q.g IS NOT NULL AND q.month < p.month
                                 AND q.month >= CAST(p.month - INTERVAL 3 MONTH AS DATE)
                             ORDER BY q.month DESC LIMIT 1)) AS gf
  FROM p)
SELECT month, {CYCLE_PHASE_CASE.format(g="gf", u="u", i="i", y="y")} AS phase, gf AS gdp_growth,
       u AS unemployment, i AS inflation, y AS yield_spread, s AS sentiment
FROM f WHERE u IS NOT NULL"""

COVERAGE_DATES_SQL = """SELECT observation_date, count(DISTINCT series_id) AS n_series FROM calculated_metrics
WHERE observation_date >= DATE '2010-01-01' AND series_id IS NOT NULL
GROUP BY observation_date HAVING count(DISTINCT series_id) >= 4"""


def pearson_sql(x: str, y: str) -> str:
    return f"regr_sxy({y}, {x}) / nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0)"


CORRELATION_REPORT_SQL = f"""WITH p AS (
  SELECT observation_date, count(DISTINCT series_id) AS n,
         CAST({_pick_sql('UNRATE', 'value')} AS DOUBLE) AS u, CAST({_pick_sql('UMCSENT', 'value')} AS DOUBLE) AS s,
         CAST({_pick_sql('FEDFUNDS', 'value')} AS DOUBLE) AS f, CAST({_pick_sql('CPIAUCSL', 'yoy_change')} AS DOUBLE) AS i,
         CAST({_pick_sql('RSXFS', 'yoy_change')} AS DOUBLE) AS r
  FROM calculated_metrics WHERE observation_date >= DATE '2010-01-01' AND series_id IS NOT NULL
  GROUP BY observation_date HAVING count(DISTINCT series_id) >= 4),
c AS (SELECT {pearson_sql('u', 's')} AS r1, {pearson_sql('f', 'i')} AS r2, {pearson_sql('s', 'r')} AS r3 FROM p)
SELECT 'Unemployment vs Sentiment' AS relationship, {round_double_sql('r1', 3)} AS correlation,
       CASE WHEN r1 < -0.5 THEN 'Strong Negative' WHEN r1 < -0.2 THEN 'Moderate Negative'
            WHEN r1 < 0.2 THEN 'Weak' ELSE 'Positive' END AS strength FROM c
UNION ALL
SELECT 'Fed Rate vs Inflation', {round_double_sql('r2', 3)},
       CASE WHEN r2 > 0.5 THEN 'Strong Positive' ELSE 'Moderate' END FROM c
UNION ALL
SELECT 'Sentiment vs Retail Sales', {round_double_sql('r3', 3)},
       CASE WHEN r3 > 0.5 THEN 'Strong Positive' ELSE 'Moderate' END FROM c"""

INVERSION_PERIODS_SQL = """WITH t AS (
  SELECT observation_date, value,
         row_number() OVER (ORDER BY observation_date, id)
           - row_number() OVER (PARTITION BY value < 0 ORDER BY observation_date, id) AS grp
  FROM calculated_metrics WHERE series_id = 'T10Y2Y' AND value IS NOT NULL)
SELECT min(observation_date) AS start_date, max(observation_date) AS end_date, count(*) AS n_rows,
       min(value) AS min_spread
FROM t WHERE value < 0 GROUP BY grp"""

_ROLLING_PAIRS = [("Unemployment vs Sentiment", "u", "s"), ("Fed Rate vs Inflation", "f", "i"),
                  ("Sentiment vs Retail Sales", "s", "r")]
ROLLING_CORRELATION_SQL = f"""WITH p AS (
  SELECT CAST(date_trunc('month', observation_date) AS DATE) AS month,
         {_pick_sql('UNRATE', 'CAST(value AS DOUBLE)', 'avg')} AS u, {_pick_sql('UMCSENT', 'CAST(value AS DOUBLE)', 'avg')} AS s,
         {_pick_sql('FEDFUNDS', 'CAST(value AS DOUBLE)', 'avg')} AS f,
         {_pick_sql('CPIAUCSL', 'CAST(yoy_change AS DOUBLE)', 'avg')} AS i,
         {_pick_sql('RSXFS', 'CAST(yoy_change AS DOUBLE)', 'avg')} AS r
  FROM calculated_metrics WHERE observation_date >= DATE '2010-01-01' GROUP BY 1),
pairs AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{rel}' AS relationship, month, {x} AS x, {y} AS y FROM p WHERE {x} IS NOT NULL AND {y} IS NOT NULL"
    for rel, x, y in _ROLLING_PAIRS) + f"""),
w AS (
  SELECT a.relationship, a.month, count(*) AS n, {pearson_sql('b.x', 'b.y')} AS r
  FROM pairs a JOIN pairs b ON a.relationship = b.relationship AND b.month <= a.month
    AND b.month > CAST(a.month - INTERVAL 24 MONTH AS DATE)
  GROUP BY a.relationship, a.month)
SELECT relationship, month, n AS n_months, CASE WHEN n >= 12 THEN r END AS correlation FROM w"""

CALENDAR_YOY_CHANGE_SQL = """WITH m AS (
  SELECT series_id, CAST(date_trunc('month', observation_date) AS DATE) AS month, avg(CAST(value AS DOUBLE)) AS mean_value
  FROM calculated_metrics WHERE series_id IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2)
SELECT a.series_id, a.month, a.mean_value,
       CASE WHEN b.mean_value <> 0 THEN (a.mean_value / b.mean_value - 1) * 100 END AS calendar_yoy
FROM m a LEFT JOIN m b ON a.series_id = b.series_id AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)"""
