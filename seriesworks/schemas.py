"""Declared schemas of the landed and stored tables; nothing is inferred."""

from pyspark.sql.types import (
    DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

VALUE = DecimalType(15, 4)
CHANGE = DecimalType(10, 4)
WIDE_CHANGE = DecimalType(18, 4)
ZSCORE = DecimalType(10, 4)
PERCENTILE = DecimalType(5, 2)


def struct_of(*fields: tuple) -> StructType:
    """A StructType of nullable fields from (name, type) pairs."""
    return StructType([StructField(name, kind, True) for name, kind in fields])


# Tracked series: one row per series.
INDICATOR_CATALOG = struct_of(("series_id", StringType()), ("title", StringType()),
                            ("category", StringType()))

# One row per fetch of a series' info record, as landed.
SERIES_INFO = struct_of(
    ("series_id", StringType()), ("fetched_at", TimestampNTZType()), ("title", StringType()),
    ("frequency_short", StringType()), ("units", StringType()),
    ("seasonal_adjustment_short", StringType()), ("last_updated", StringType()),
    ("notes", StringType()))

# One row per value per fetch, as landed; dates and values are text.
RAW_OBSERVATIONS = struct_of(
    ("series_id", StringType()), ("observation_date", StringType()), ("value", StringType()),
    ("fetched_at", TimestampNTZType()), ("seq", LongType()))

# Stored dimension, key series_id.
SERIES_METADATA = struct_of(
    ("series_id", StringType()), ("title", StringType()), ("frequency", StringType()),
    ("units", StringType()), ("seasonal_adjustment", StringType()), ("category", StringType()),
    ("last_updated", TimestampNTZType()))

# Stored raw facts, key (series_id, observation_date).
OBSERVATIONS = struct_of(
    ("id", LongType()), ("series_id", StringType()), ("observation_date", DateType()),
    ("value", VALUE), ("created_at", TimestampNTZType()))

# Stored derived facts as found on disk, key (series_id, observation_date).
CALCULATED_METRICS = struct_of(
    ("id", LongType()), ("series_id", StringType()), ("observation_date", DateType()),
    ("value", VALUE), ("mom_change", CHANGE), ("yoy_change", CHANGE),
    ("rolling_avg_3m", VALUE), ("rolling_avg_12m", VALUE), ("z_score", ZSCORE),
    ("percentile_rank", PERCENTILE), ("created_at", TimestampNTZType()))

# Derived facts as this library writes them: changes widened so that very
# large percent changes are kept instead of overflowing.
CALCULATED_METRICS_WIDE = struct_of(
    ("id", LongType()), ("series_id", StringType()), ("observation_date", DateType()),
    ("value", VALUE), ("mom_change", WIDE_CHANGE), ("yoy_change", WIDE_CHANGE),
    ("rolling_avg_3m", VALUE), ("rolling_avg_12m", VALUE), ("z_score", ZSCORE),
    ("percentile_rank", PERCENTILE), ("created_at", TimestampNTZType()))

# Dated recessions of an area, named by its jobless-rate series; an open one has no last month yet.
RECESSIONS = struct_of(("recession_id", LongType()), ("series_id", StringType()), ("peak_month", DateType()),
                       ("trough_month", DateType()))

TABLES = {
    "recessions": RECESSIONS,
    "indicator_catalog": INDICATOR_CATALOG,
    "series_info": SERIES_INFO,
    "raw_observations": RAW_OBSERVATIONS,
    "series_metadata": SERIES_METADATA,
    "observations": OBSERVATIONS,
    "calculated_metrics": CALCULATED_METRICS,
}

# Declared text lengths of the stored metadata columns.
METADATA_LENGTHS = {
    "series_id": 50, "title": 255, "frequency": 20, "units": 100,
    "seasonal_adjustment": 50, "category": 100,
}
