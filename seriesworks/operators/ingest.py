"""Turn landed observation rows into one clean value per tracked series and date.

A landed row is usable when its series is tracked, its date text is a real
``yyyy-mm-dd`` day on or after the start date, and its value text is a plain
decimal that fits decimal(15,4) after rounding. Unusable rows are kept with
the first reason that applies instead of failing the series. Among usable
rows of one key the highest landing sequence wins; copies of a row share
its sequence, so they count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesworks.functions.text import is_missing_marker, parse_iso_date, parse_value

# Quarantine reasons, in the order they are tested.
REASONS = ("untracked_series", "bad_date", "before_start", "missing_value", "bad_value")


def tracked_ids(catalog: DataFrame) -> DataFrame:
    """Distinct tracked ids with a marker column for outer joins."""
    return (catalog.select("series_id").where(F.col("series_id").isNotNull()).distinct()
            .withColumn("_tracked", F.lit(True)))


def parse_landed(raw: DataFrame) -> DataFrame:
    """Landed rows with the parsed ``obs_date`` and ``num_value`` and a ``missing_value`` flag.

    The text is parsed once per row: the parsed columns come out of a
    one-element ``inline``, which later filters cannot be pushed below, so
    filtering on them does not parse the text again.
    """
    parsed = F.struct(parse_iso_date(F.col("observation_date")).alias("obs_date"),
                      parse_value(F.col("value")).alias("num_value"),
                      is_missing_marker(F.col("value")).alias("missing_value"))
    return raw.select("*", F.inline(F.array(parsed)))


def classify_landed(raw: DataFrame, catalog: DataFrame, start_date: str | None) -> DataFrame:
    """Landed rows with parsed ``obs_date``, ``num_value`` and ``reason`` (NULL when usable).

    The catalog join is planned by size: Spark broadcasts the catalog while it
    is below the broadcast threshold and otherwise sort-merge joins, with AQE
    splitting a series that holds a large share of the landed rows.
    """
    joined = parse_landed(raw).join(tracked_ids(catalog), "series_id", "left")
    before = F.col("obs_date") < F.lit(start_date).cast("date") if start_date else F.lit(False)
    reason = (F.when(F.col("_tracked").isNull(), F.lit(REASONS[0]))
              .when(F.col("obs_date").isNull(), F.lit(REASONS[1]))
              .when(before, F.lit(REASONS[2]))
              .when(F.col("missing_value"), F.lit(REASONS[3]))
              .when(F.col("num_value").isNull(), F.lit(REASONS[4])))
    return joined.withColumn("reason", reason).drop("_tracked", "missing_value")


def usable_rows(raw: DataFrame, catalog: DataFrame, start_date: str | None) -> DataFrame:
    """Usable landed rows, every landing kept: series_id, observation_date, value, fetched_at, seq."""
    tracked = catalog.select("series_id").where(F.col("series_id").isNotNull()).distinct()
    rows = (parse_landed(raw.join(tracked, "series_id", "left_semi"))
            .where(F.col("obs_date").isNotNull() & F.col("num_value").isNotNull()))
    if start_date:
        rows = rows.where(F.col("obs_date") >= F.lit(start_date).cast("date"))
    return rows.select("series_id", F.col("obs_date").alias("observation_date"), F.col("num_value").alias("value"),
                       "fetched_at", "seq")


def quarantine(raw: DataFrame, catalog: DataFrame, start_date: str | None = "2000-01-01") -> DataFrame:
    """Every landed row that cannot be loaded, copied unchanged, with its reason."""
    return (classify_landed(raw, catalog, start_date).where(F.col("reason").isNotNull())
            .select("series_id", "observation_date", "value", "seq", "reason"))


def latest_landing(rows: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    """Per key, the row with the highest ``seq``: ``value`` and any ``extra`` columns.

    ``max_by`` keeps a fixed-width buffer per key, so the reduction is a hash
    aggregate that combines map-side: a key landed by many fetches is reduced
    before the shuffle. Rows sharing the highest ``seq`` are copies.
    """
    carried = ["value"] + list(extra or [])
    return rows.groupBy(*keys).agg(*[F.max_by(c, "seq").alias(c) for c in carried])


def ingest_observations(raw: DataFrame, catalog: DataFrame, start_date: str | None = "2000-01-01") -> DataFrame:
    """One clean, typed value per tracked series and date: series_id, observation_date, value."""
    return latest_landing(usable_rows(raw, catalog, start_date), ["series_id", "observation_date"])


def landed_outcomes(raw: DataFrame, catalog: DataFrame, start_date: str | None = "2000-01-01") -> DataFrame:
    """Both results of a landing from one pass over it: clean values and rejected rows.

    Usable rows collapse to one per series and date as in :func:`ingest_observations`. A rejected row keeps
    its texts, sequence and reason; copies of it are counted. :func:`clean_part` and
    :func:`rejected_part` take the two apart again.
    """
    bad = F.col("reason").isNotNull()
    rows = classify_landed(raw, catalog, start_date)
    keys = ["series_id", F.when(~bad, F.col("obs_date")).alias("observation_date"), "reason",
            *[F.when(bad, F.col(c)).alias(f"landed_{c}") for c in ("observation_date", "value", "seq")]]
    return rows.groupBy(*keys).agg(F.max_by("num_value", "seq").alias("value"), F.count(F.lit(1)).alias("n_rows"))


def clean_part(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("reason").isNull()).select("series_id", "observation_date", "value")


def rejected_part(outcomes: DataFrame) -> DataFrame:
    """The rejected rows as they landed, every copy of them."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col("n_rows").cast("int"))).alias("_copy")
    return (outcomes.where(F.col("reason").isNotNull())
            .select("series_id", *[F.col(f"landed_{c}").alias(c) for c in ("observation_date", "value", "seq")], "reason", copies)
            .drop("_copy"))


# Expected-result SQL (DuckDB) over tables registered under their own names.

LANDED_PARSE_SQL = r"""parsed AS (
  SELECT r.series_id, r.observation_date AS date_text, r.value AS value_text, r.fetched_at, r.seq,
         c.series_id IS NOT NULL AS tracked,
         CASE WHEN regexp_full_match(trim(r.observation_date, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)),
                                     '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(r.observation_date, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '%Y-%m-%d') AS DATE)
         END AS obs_date,
         CASE WHEN regexp_full_match(trim(r.value, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN try_cast(trim(r.value, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DECIMAL(15,4))
         END AS num_value
  FROM raw_observations r
  LEFT JOIN (SELECT DISTINCT series_id FROM indicator_catalog WHERE series_id IS NOT NULL) c
    ON r.series_id = c.series_id)"""


def usable_sql(start: str | None) -> str:
    """CTEs ``parsed`` and ``usable`` (every usable landing) for a start date or none."""
    cut = f"AND obs_date >= DATE '{start}'" if start else ""
    return LANDED_PARSE_SQL + f""",
usable AS (
  SELECT series_id, obs_date AS observation_date, num_value AS value, fetched_at, seq FROM parsed
  WHERE tracked AND obs_date IS NOT NULL AND num_value IS NOT NULL {cut})"""


def clean_sql(start: str | None = "2000-01-01") -> str:
    """CTEs ending in ``clean``: one highest-seq usable value per series and date."""
    return usable_sql(start) + """,
clean AS (
  SELECT series_id, observation_date, arg_max(value, seq) AS value FROM usable GROUP BY series_id, observation_date)"""


def quarantine_sql(start: str = "2000-01-01") -> str:
    """CTEs ending in ``quarantine``: every unusable landed row with its first reason."""
    return LANDED_PARSE_SQL + rf""",
classified AS (
  SELECT series_id, date_text AS observation_date, value_text AS value, seq,
         CASE WHEN NOT tracked THEN 'untracked_series'
              WHEN obs_date IS NULL THEN 'bad_date'
              WHEN obs_date < DATE '{start}' THEN 'before_start'
              WHEN value_text IS NULL OR trim(value_text, chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('', '.')
                THEN 'missing_value'
              WHEN num_value IS NULL THEN 'bad_value' END AS reason
  FROM parsed),
quarantine AS (SELECT * FROM classified WHERE reason IS NOT NULL)"""


INGEST_LANDED_OBSERVATIONS_SQL = "WITH " + clean_sql() + "\nSELECT * FROM clean"
QUARANTINE_BAD_OBSERVATIONS_SQL = "WITH " + quarantine_sql() + "\nSELECT * FROM quarantine"
