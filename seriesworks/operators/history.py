"""What the fetch history in the landing tables tells: revisions, conflicts, changes over time.

Every operator here first reduces repeated landings of one key with an
aggregate that combines map-side, so a key re-delivered by many fetches is
collapsed before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesworks.functions.numeric import exact_mean
from seriesworks.operators.ingest import clean_sql, latest_landing, usable_sql

INFO_STATE = ["frequency_short", "units", "seasonal_adjustment_short"]


def info_change_history(info: DataFrame, bucket: str = "day") -> DataFrame:
    """Validity periods of each series' (frequency, units, adjustment) state.

    One row per fetch whose state differs from the previous fetch's (NULL
    equal to NULL), the first fetch included; ``valid_to`` is the next
    change's start. Copies of a fetch count once.

    A series fetched very often is not ordered in one task: fetches are
    compared within (series, fetch ``bucket``) partitions, and each bucket's
    first fetch is compared with the last state of the series' previous
    bucket, taken from a summary of one row per series and bucket. The next
    change across bucket boundaries comes from a like summary of changes.
    """
    state = F.struct(*[F.col(c) for c in INFO_STATE])
    fetches = (info.select("series_id", "fetched_at", *INFO_STATE).distinct()
               .withColumn("_bucket", F.date_trunc(bucket, "fetched_at")))
    keys = ["series_id", "_bucket"]
    per_bucket = Window.partitionBy("series_id").orderBy("_bucket")
    last_states = (fetches.groupBy(*keys).agg(F.max_by(state, "fetched_at").alias("_last"))
                   .select(*keys, F.lag("_last").over(per_bucket).alias("_before")))
    in_bucket = Window.partitionBy(*keys).orderBy("fetched_at")
    prev = F.lag(state).over(in_bucket)
    first_in_bucket = F.row_number().over(in_bucket) == 1
    marked = (fetches.join(last_states, keys, "inner")
              .withColumn("_prev", F.when(first_in_bucket, F.col("_before")).otherwise(prev))
              .withColumn("_change", F.col("_prev").isNull() | ~state.eqNullSafe(F.col("_prev"))))
    changes = marked.where(F.col("_change")).select(*keys, "fetched_at", *INFO_STATE)
    next_bucket = (changes.groupBy(*keys).agg(F.min("fetched_at").alias("_first"))
                   .select(*keys, F.lead("_first").over(per_bucket).alias("_next_first")))
    valid_to = F.coalesce(F.lead("fetched_at").over(in_bucket), F.col("_next_first"))
    return (changes.join(next_bucket, keys, "inner")
            .select("series_id", F.col("fetched_at").alias("valid_from"), valid_to.alias("valid_to"), *INFO_STATE))


def revision_summary(usable: DataFrame) -> DataFrame:
    """Per series: dates landed, dates revised (two or more distinct values) and the largest revision.

    The revision of a date is (max - min) / |final value| * 100, the final
    value being that of the highest sequence; dates whose final value is 0
    are skipped.
    """
    per_date = (usable.groupBy("series_id", "observation_date")
                .agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"),
                     F.max_by("value", "seq").alias("_final")))
    revised = F.col("_lo") != F.col("_hi")
    pct = F.when(revised & (F.col("_final") != 0),
                 (F.col("_hi") - F.col("_lo")).cast("double") / F.abs(F.col("_final")).cast("double") * 100.0)
    return (per_date.groupBy("series_id")
            .agg(F.count(F.lit(1)).alias("dates_landed"), F.count_if(revised).alias("dates_revised"),
                 F.max(pct).alias("max_revision_pct")))


def conflicting_duplicates(usable: DataFrame) -> DataFrame:
    """Dates one fetch delivered with two or more distinct values, and the value the load keeps."""
    landings = usable.select("series_id", "observation_date", "fetched_at", "seq", "value").distinct()
    keys = ["series_id", "observation_date", "fetched_at"]
    return (landings.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("value").alias("n_values"),
                 F.max_by("value", "seq").alias("kept_value"))
            .where(F.col("n_values") >= 2))


def point_in_time_values(usable: DataFrame, as_of: str) -> DataFrame:
    """Per key, the highest-sequence usable value among rows fetched on or before ``as_of``."""
    known = usable.where(F.col("fetched_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return latest_landing(known, ["series_id", "observation_date"], extra=["fetched_at"])


def _values_by_fetch(usable: DataFrame) -> DataFrame:
    """Per series, date and fetch that landed it: the ``value`` known after the fetch and ``before`` it.

    Each fetch is reduced to one row per key first, so a key's window holds its fetches only. Rows are dealt
    by series and date before: hardly any of them combine earlier, and the windows need the same partitions.
    """
    landed = (usable.repartition("series_id", "observation_date").groupBy("series_id", "observation_date", "fetched_at")
              .agg(F.max_by("value", "seq").alias("_landed"), F.max("seq").alias("_seq")))
    in_time = Window.partitionBy("series_id", "observation_date").orderBy("fetched_at")
    known = landed.withColumn("value", F.max_by("_landed", "_seq").over(in_time))
    return known.withColumn("before", F.lag("value").over(in_time)).drop("_landed", "_seq")


def revision_vintages(usable: DataFrame, observations: DataFrame) -> DataFrame:
    """Per series and fetch: how many known values it changed, and their mean absolute change.

    A date's value before its first fetch is the stored one; dates without any are new, not changed.
    """
    keys = ["series_id", "observation_date"]
    stored = observations.groupBy(*keys).agg(F.max_by("value", "id").alias("_stored"))
    rows = _values_by_fetch(usable).join(stored, keys, "left")
    change = F.abs(F.col("value") - F.coalesce("before", "_stored"))
    return (rows.withColumn("_change", F.when(change > 0, change)).groupBy("series_id", "fetched_at")
            .agg(F.count("_change").alias("n_changed"), exact_mean(F.col("_change")).alias("mean_abs_change")))


def value_history(usable: DataFrame) -> DataFrame:
    """Every value of every key with the time it was valid; ``valid_to`` is null for the current one.

    A value that a later fetch repeats starts no new period.
    """
    starts = _values_by_fetch(usable).where(~F.col("value").eqNullSafe(F.col("before")))
    in_time = Window.partitionBy("series_id", "observation_date").orderBy("fetched_at")
    return starts.select("series_id", "observation_date", F.col("fetched_at").alias("valid_from"),
                         F.lead("fetched_at").over(in_time).alias("valid_to"), "value")


def fetch_summary(classified: DataFrame) -> DataFrame:
    """One row per landed fetch (series, fetch time): rows, usable rows, date span, landed twice.

    ``classified`` carries the ``reason`` column of
    :func:`seriesworks.operators.ingest.classify_landed`. Rows sharing a
    sequence are copies, so each sequence is reduced first.
    """
    per_seq = (classified.groupBy("series_id", "fetched_at", "seq")
               .agg(F.count(F.lit(1)).alias("_copies"), F.max(F.col("reason").isNull()).alias("_usable"),
                    F.min("obs_date").alias("_d")))
    return (per_seq.groupBy("series_id", "fetched_at")
            .agg(F.count(F.lit(1)).alias("landed_rows"), F.count_if("_usable").alias("usable_rows"),
                 F.min("_d").alias("first_date"), F.max("_d").alias("last_date"),
                 (F.max("_copies") > 1).alias("landed_twice")))


# Expected dates of each frequency code.
def _expected(freq, day):
    dow = F.dayofweek(day)
    return (F.when(freq == "D", (dow >= 2) & (dow <= 6))
            .when(freq == "W", dow == 7)
            .when(freq == "M", F.dayofmonth(day) == 1)
            .when(freq == "Q", (F.dayofmonth(day) == 1) & F.month(day).isin(1, 4, 7, 10))
            .otherwise(F.lit(False)))


def missing_periods(obs: DataFrame, frequency: DataFrame) -> DataFrame:
    """Expected dates strictly inside each series' loaded span that have no loaded row.

    ``frequency`` maps series_id to D, W, M or Q; other codes are skipped.
    Candidate dates come from one sequence per series stepping by the
    frequency (days, weeks from the first Saturday, months or quarters), its
    length bounded by the series' own date span; loaded dates are removed by
    an anti join.
    """
    spans = (obs.groupBy("series_id").agg(F.min("observation_date").alias("_first"),
                                          F.max("observation_date").alias("_last"))
             .join(frequency.select("series_id", "frequency"), "series_id", "inner")
             .where(F.col("frequency").isin("D", "W", "M", "Q")))
    freq = F.col("frequency")
    days = F.sequence(F.col("_first"), F.col("_last"), F.expr("interval 1 day"))
    saturdays = F.sequence(F.next_day("_first", "Sat"), F.greatest("_last", F.next_day("_first", "Sat")),
                           F.expr("interval 7 day"))
    months = F.sequence(F.trunc("_first", "month"), F.col("_last"), F.expr("interval 1 month"))
    quarters = F.sequence(F.trunc("_first", "quarter"), F.col("_last"), F.expr("interval 3 month"))
    candidates = (F.when(freq == "D", days).when(freq == "W", saturdays).when(freq == "M", months)
                  .otherwise(quarters))
    dated = spans.select("series_id", "frequency", "_first", "_last",
                         F.explode(candidates).alias("missing_date"))
    expected = dated.where((F.col("missing_date") > F.col("_first")) & (F.col("missing_date") < F.col("_last"))
                          & _expected(F.col("frequency"), F.col("missing_date")))
    loaded = obs.select("series_id", F.col("observation_date").alias("missing_date"))
    return expected.select("series_id", "missing_date").join(loaded, ["series_id", "missing_date"], "left_anti")


def known_values_by_day(usable: DataFrame, landed: DataFrame) -> DataFrame:
    """Per day of the fetch history, the newest value of every series as known at the end of that day.

    A series appears from the day of its first usable row on. Its newest date, and among landings of that
    date the highest sequence, only change on days that fetched it, so these few states are found first
    and then repeated up to the day before the next one.
    """
    day = F.to_date("fetched_at")
    span = landed.agg(F.max(day).alias("_last_day"))
    by_day = Window.partitionBy("series_id").orderBy("day")
    # Date and sequence as one number: fixed-width aggregates combine landings in a hash map, where a struct
    # would have every task sort all its rows. A missing sequence comes before all others.
    order = (F.unix_date("observation_date").cast("decimal(10,0)") * F.lit("2" + "0" * 19).cast("decimal(20,0)")
             + F.coalesce(F.col("seq").cast("decimal(20,0)"), F.lit("-1" + "0" * 19).cast("decimal(20,0)")))
    fetched = (usable.select("series_id", day.alias("day"), "observation_date", "value", order.alias("_order"))
               .groupBy("series_id", "day")
               .agg(F.max("_order").alias("_order"), F.max_by("observation_date", "_order").alias("observation_date"),
                    F.max_by("value", "_order").alias("value")))
    states = (fetched.select("series_id", "day",
                             F.max(F.struct("_order", "observation_date", "value")).over(by_day).alias("_known"),
                             F.date_sub(F.lead("day").over(by_day), 1).alias("_until"))
              .select("series_id", "day", "_until", "_known.observation_date", "_known.value"))
    # One row.
    days = F.sequence("day", F.coalesce("_until", "_last_day"))
    return (states.join(F.broadcast(span)).select(F.explode(days).alias("day"), "series_id", "observation_date", "value"))


def values_dropped_by_source(landed: DataFrame) -> DataFrame:
    """Values that a load keeps although the source marks them as missing by now.

    ``landed`` are rows of tracked series as :func:`~seriesworks.operators.ingest.parse_landed` gives
    them. Per series and date the usable row with the highest sequence counts as the last good one. It
    is dropped if a later fetch delivered an empty value or ``.``; unreadable values drop nothing.
    """
    key = ["series_id", F.col("obs_date").alias("observation_date")]
    dated = landed.where(F.col("obs_date").isNotNull())
    good = (dated.where(F.col("num_value").isNotNull()).groupBy(*key)
            .agg(F.max_by("num_value", "seq").alias("kept_value"), F.max_by("fetched_at", "seq").alias("last_seen_at")))
    # Fetches that repeat a gap count once.
    gaps = dated.where("missing_value").select(*key, "fetched_at").distinct()
    return (good.join(gaps, ["series_id", "observation_date"]).where(F.col("fetched_at") > F.col("last_seen_at"))
            .groupBy("series_id", "observation_date", "kept_value", "last_seen_at").agg(F.min("fetched_at").alias("dropped_at")))


# Expected-result SQL (DuckDB).

FETCH_SUMMARY_SQL = "WITH " + usable_sql("2000-01-01") + """,
flagged AS (
  SELECT series_id, fetched_at, seq, obs_date,
         tracked AND obs_date IS NOT NULL AND obs_date >= DATE '2000-01-01' AND num_value IS NOT NULL AS ok
  FROM parsed),
per_seq AS (
  SELECT series_id, fetched_at, seq, count(*) AS copies, bool_or(ok) AS ok, min(obs_date) AS d
  FROM flagged GROUP BY series_id, fetched_at, seq)
SELECT series_id, fetched_at, count(*) AS landed_rows, count(*) FILTER (WHERE ok) AS usable_rows,
       min(d) AS first_date, max(d) AS last_date, max(copies) > 1 AS landed_twice
FROM per_seq GROUP BY series_id, fetched_at"""

CONFLICTING_DUPLICATES_SQL = "WITH " + usable_sql(None) + """
SELECT series_id, observation_date, fetched_at, count(DISTINCT seq) AS n_rows,
       count(DISTINCT value) AS n_values, arg_max(value, seq) AS kept_value
FROM usable GROUP BY series_id, observation_date, fetched_at HAVING count(DISTINCT value) >= 2"""

REVISION_SUMMARY_SQL = "WITH " + usable_sql(None) + """,
per_date AS (
  SELECT series_id, observation_date, min(value) AS lo, max(value) AS hi, arg_max(value, seq) AS final
  FROM usable GROUP BY series_id, observation_date)
SELECT series_id, count(*) AS dates_landed, count(*) FILTER (WHERE lo <> hi) AS dates_revised,
       max(CASE WHEN lo <> hi AND final <> 0
                THEN CAST(hi - lo AS DOUBLE) / abs(CAST(final AS DOUBLE)) * 100 END) AS max_revision_pct
FROM per_date GROUP BY series_id"""

POINT_IN_TIME_VALUES_SQL = "WITH " + usable_sql(None) + """
SELECT series_id, observation_date, arg_max(value, seq) AS value, arg_max(fetched_at, seq) AS fetched_at
FROM usable WHERE fetched_at <= TIMESTAMP '2026-07-01 00:00:00'
GROUP BY series_id, observation_date"""

# Each fetch looks up the best landing so far, without a window.
_KNOWN_SQL = """,
fetched AS (SELECT DISTINCT series_id, observation_date, fetched_at FROM usable),
known AS (
  SELECT f.series_id, f.observation_date, f.fetched_at, arg_max(u.value, u.seq) AS value,
         arg_max(u.value, u.seq) FILTER (WHERE u.fetched_at < f.fetched_at) AS before
  FROM fetched f JOIN usable u ON u.series_id = f.series_id AND u.observation_date = f.observation_date
                              AND u.fetched_at <= f.fetched_at
  GROUP BY f.series_id, f.observation_date, f.fetched_at)"""

REVISION_VINTAGES_SQL = "WITH " + usable_sql("2000-01-01") + _KNOWN_SQL + """,
stored AS (
  SELECT series_id, observation_date, value AS stored FROM observations
  QUALIFY row_number() OVER (PARTITION BY series_id, observation_date ORDER BY id DESC) = 1),
changes AS (
  SELECT k.series_id, k.fetched_at, abs(k.value - coalesce(k.before, s.stored)) AS change
  FROM known k LEFT JOIN stored s ON k.series_id = s.series_id AND k.observation_date = s.observation_date)
SELECT series_id, fetched_at, count(*) FILTER (WHERE change <> 0) AS n_changed,
       avg(CAST(change AS DOUBLE)) FILTER (WHERE change <> 0) AS mean_abs_change
FROM changes GROUP BY series_id, fetched_at"""

VALUE_HISTORY_SQL = "WITH " + usable_sql(None) + _KNOWN_SQL + """
SELECT series_id, observation_date, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY series_id, observation_date ORDER BY fetched_at) AS valid_to, value
FROM known WHERE before IS NULL OR before <> value"""

INFO_CHANGE_HISTORY_SQL = """WITH f AS (
  SELECT DISTINCT series_id, fetched_at, frequency_short, units, seasonal_adjustment_short FROM series_info),
m AS (
  SELECT *, lag(frequency_short) OVER w AS pf, lag(units) OVER w AS pu,
         lag(seasonal_adjustment_short) OVER w AS ps, row_number() OVER w AS rn
  FROM f WINDOW w AS (PARTITION BY series_id ORDER BY fetched_at)),
c AS (
  SELECT * FROM m WHERE rn = 1 OR frequency_short IS DISTINCT FROM pf OR units IS DISTINCT FROM pu
                     OR seasonal_adjustment_short IS DISTINCT FROM ps)
SELECT series_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY series_id ORDER BY fetched_at) AS valid_to,
       frequency_short, units, seasonal_adjustment_short
FROM c"""

LATEST_INFO_SQL = """latest_info AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY fetched_at DESC) AS rn FROM series_info)
  WHERE rn = 1)"""

BUILT_METADATA_SQL = LATEST_INFO_SQL + """,
built AS (
  SELECT c.series_id, c.title, coalesce(li.frequency_short, 'M') AS frequency, coalesce(li.units, '') AS units,
         coalesce(li.seasonal_adjustment_short, '') AS seasonal_adjustment, c.category,
         TIMESTAMP '2026-12-31 00:00:00' AS last_updated
  FROM indicator_catalog c LEFT JOIN latest_info li ON c.series_id = li.series_id)"""

MISSING_PERIODS_SQL = "WITH " + clean_sql() + ",\n" + BUILT_METADATA_SQL + """,
spans AS (
  SELECT s.series_id, b.frequency, min(s.observation_date) AS f, max(s.observation_date) AS l
  FROM clean s JOIN built b ON s.series_id = b.series_id
  WHERE b.frequency IN ('D', 'W', 'M', 'Q') GROUP BY s.series_id, b.frequency),
cand AS (
  SELECT series_id, frequency, f, l, CAST(t.d AS DATE) AS d
  FROM spans, LATERAL unnest(generate_series(CAST(f AS TIMESTAMP), CAST(l AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d))
SELECT series_id, d AS missing_date FROM cand
WHERE d > f AND d < l
  AND CASE frequency WHEN 'D' THEN isodow(d) BETWEEN 1 AND 5 WHEN 'W' THEN isodow(d) = 6
                     WHEN 'M' THEN day(d) = 1 ELSE day(d) = 1 AND month(d) IN (1, 4, 7, 10) END
  AND NOT EXISTS (SELECT 1 FROM clean c WHERE c.series_id = cand.series_id AND c.observation_date = cand.d)"""


KNOWN_VALUES_BY_DAY_SQL = "WITH " + usable_sql(None) + """,
days AS (
  SELECT CAST(unnest(generate_series(CAST(min(fetched_at) AS DATE), CAST(max(fetched_at) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM raw_observations)
SELECT day, series_id, max(observation_date) AS observation_date, arg_max(value, (observation_date, seq)) AS value
FROM days JOIN usable ON CAST(fetched_at AS DATE) <= day GROUP BY day, series_id"""

VALUES_DROPPED_BY_SOURCE_SQL = "WITH " + usable_sql("2000-01-01") + """,
good AS (
  SELECT series_id, observation_date, arg_max(value, seq) AS kept_value, arg_max(fetched_at, seq) AS last_seen_at
  FROM usable GROUP BY series_id, observation_date)
SELECT g.series_id, g.observation_date, kept_value, last_seen_at, min(p.fetched_at) AS dropped_at
FROM good g JOIN parsed p ON p.series_id = g.series_id AND p.obs_date = g.observation_date AND p.fetched_at > last_seen_at
WHERE value_text IS NULL OR trim(value_text, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', '.')
GROUP BY ALL"""
