"""Read the landed and stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampNTZType

from seriesworks import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
               **options: str) -> DataFrame:
    """Scan ``path`` with a declared schema; no inference, filters and columns pushed down."""
    reader = spark.read.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(path)


def spread(df: DataFrame, *by: str) -> DataFrame:
    """Spread input that arrives in fewer partitions than the cluster has cores.

    A large file written as one row group is scanned by a single task, and
    all the parsing up to the first shuffle would run on one core. Input
    already split into at least as many partitions is returned unchanged, so
    large landings pay no extra shuffle. Hashing on ``by`` columns keeps the
    split repeatable on a retry without the sort a round-robin split needs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *by) if by else df.repartition(cores)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the known tables below ``root`` (``<root>/<name>.parquet``)."""
    if name == "raw_observations":
        return read_raw_observations(spark, table_path(root, name))
    return read_table(spark, table_path(root, name), schemas.TABLES[name])


def read_raw_observations(spark: SparkSession, path: str, fmt: str = "parquet",
                          **options: str) -> DataFrame:
    """Landed observation rows: text dates and values, fetch time and landing sequence.

    The landing is the largest input and is parsed before any shuffle, so it
    is spread over the cluster's cores when it arrives in fewer partitions.
    """
    return spread(read_table(spark, path, schemas.RAW_OBSERVATIONS, fmt, **options), "seq")


def read_series_info(spark: SparkSession, path: str, fmt: str = "parquet",
                     **options: str) -> DataFrame:
    """Landed series info records, one per fetch."""
    return read_table(spark, path, schemas.SERIES_INFO, fmt, **options)


def read_catalog(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The tracked series with title and category."""
    return read_table(spark, path, schemas.INDICATOR_CATALOG, fmt, **options)


# One landed JSON document per fetch of a series, as the statistics service delivers it.
LANDED_DOCUMENT = StructType([
    StructField("series_id", StringType()),
    StructField("fetched_at", TimestampNTZType()),
    StructField("observations", ArrayType(StructType([StructField("date", StringType()),
                                                      StructField("value", StringType())]))),
])

# Room for the rows of a series fetched within one millisecond when deriving landing sequences.
ROWS_PER_MILLISECOND = 1_000_000


def read_landed_documents(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Landed JSON documents (one per fetch) exploded to landed observation rows.

    ``seq`` is derived so that a later fetch has a higher sequence and rows
    rise within a fetch: the fetch time in milliseconds times
    ``ROWS_PER_MILLISECOND``, plus the rows of the series' earlier fetches in
    that millisecond, plus the row's position in the document. Copies of a
    document share their sequences. More rows than there is room for are an error.
    """
    docs = read_table(spark, path, LANDED_DOCUMENT, "json", **options)
    at = F.col("fetched_at").cast("timestamp")
    earlier = (Window.partitionBy("series_id", F.unix_millis(at)).orderBy(F.unix_micros(at))
               .rangeBetween(Window.unboundedPreceding, -1))
    docs = docs.withColumn("before", F.coalesce(F.sum(F.size("observations")).over(earlier), F.lit(0)))
    rows = docs.select("series_id", "fetched_at", "before", F.posexplode("observations").alias("pos", "obs"))
    place = F.col("before") + F.col("pos")
    place = F.when(place < ROWS_PER_MILLISECOND, place).otherwise(
        F.raise_error(F.lit("too many rows of a series fetched within one millisecond")).cast("bigint"))
    seq = F.unix_millis(at) * ROWS_PER_MILLISECOND + place
    return rows.select("series_id", F.col("obs.date").alias("observation_date"), F.col("obs.value").alias("value"),
                       "fetched_at", seq.cast("bigint").alias("seq"))


def read_landed_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Landed observation rows from CSV files with a header, declared schema, text kept as text."""
    opts = {"header": "true", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]", **options}
    return read_table(spark, path, schemas.RAW_OBSERVATIONS, "csv", **opts)
