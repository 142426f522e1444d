"""Keyed merges of a batch into a stored table: replace existing keys, insert new ones, never delete.

A full outer join on the key decides, per key, which side supplies each
column. Existing rows keep their id and creation time; new keys get ids
above every id in use, numbered in key order by a range-partitioned sort so
that no task holds more than its share of the new rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesworks.sources.store import written

OBS_KEY = ["series_id", "observation_date"]


def _stamp(run_ts: Column | str | None) -> Column:
    """The run time as a column; the session's local time when none is given."""
    if run_ts is None:
        return F.localtimestamp()
    return run_ts if isinstance(run_ts, Column) else F.lit(run_ts).cast("timestamp_ntz")


def dense_ids(new_rows: DataFrame, key: list[str], start: Column) -> DataFrame:
    """Number ``new_rows`` ``start + 1, start + 2, ...`` in key order, without a single-task window.

    The rows are range-partitioned and sorted on the key, then written with
    their partition and place so that both are fixed. Each row's number is the
    row count of all earlier partitions (a table of one row per partition,
    broadcast) plus its position within its own partition.
    """
    shift = F.lit(1 << 33).cast("bigint")
    ordered = new_rows.repartitionByRange(*key).sortWithinPartitions(*key)
    numbered = written(ordered.select("*", F.spark_partition_id().alias("_pid"),
                                      F.monotonically_increasing_id().alias("_mid")), "ordered")
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mid") - F.col("_pid").cast("bigint") * shift
    return (numbered.join(F.broadcast(offsets), "_pid", "inner")
            .withColumn("id", start + F.col("_offset") + position + 1)
            .drop("_pid", "_mid", "_offset"))


def number_new_rows(rows: DataFrame, key: list[str], start: Column) -> DataFrame:
    """Give the rows marked ``_new`` ids after ``start`` in key order; all others keep theirs.

    The rows are written once, because both parts read them.
    """
    rows = written(rows, "merged")
    old = rows.where(~F.col("_new")).drop("_new")
    return old.unionByName(dense_ids(rows.where("_new").drop("_new", "id"), key, start))


def upsert_facts(target: DataFrame, batch: DataFrame, value_columns: list[str], run_ts: Column | str | None = None,
                 key: list[str] | None = None) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``key`` (default series and date).

    For a key in the batch every value column comes from the batch, a NULL
    replacing an old value; id and created_at are kept when the key existed,
    otherwise a new id and ``run_ts``. Keys only stored are unchanged. New
    ids follow the largest id in use, in key order.

    Batch and table are joined once; only the new rows are sorted for their ids.
    """
    key = key or OBS_KEY
    top = target.agg(F.coalesce(F.max("id"), F.lit(0).cast("bigint"))).scalar()
    t = target.select("id", *key, *[F.col(c).alias(f"_t_{c}") for c in value_columns], "created_at",
                      F.lit(True).alias("_in_target"))
    b = batch.select(*key, *[F.col(c).alias(f"_b_{c}") for c in value_columns], F.lit(True).alias("_in_batch"))
    new = F.col("_in_target").isNull()
    merged = t.join(b, key, "full_outer").select(
        "id", *key,
        *[F.when(F.col("_in_batch").isNotNull(), F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c) for c in value_columns],
        F.when(new, _stamp(run_ts)).otherwise(F.col("created_at")).alias("created_at"), new.alias("_new"))
    return number_new_rows(merged, key, top)


def upsert_dimension(target: DataFrame, batch: DataFrame, key: str = "series_id") -> DataFrame:
    """Replace whole rows of keys in ``batch``; keep every other stored row unchanged."""
    return target.join(batch.select(key), key, "left_anti").unionByName(batch.select(target.columns))


def upsert_preview(target: DataFrame, batch: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Per batch series: keys that would be inserted, updated (value differs) or left unchanged.

    A key counts as unchanged when a stored row of it holds an equal value; a
    stored NULL differs from any number.
    """
    key = key or OBS_KEY
    stored = target.select(*key, F.col("value").alias("_stored"), F.lit(True).alias("_found"))
    joined = batch.select(*key, "value").join(stored, key, "left")
    per_key = (joined.groupBy(*key)
               .agg(F.max("_found").alias("_found"),
                    F.max(F.coalesce(F.col("_stored") == F.col("value"), F.lit(False))).alias("_same")))
    found = F.col("_found").isNotNull()
    return (per_key.groupBy("series_id")
            .agg(F.count_if(~found).alias("inserts"), F.count_if(found & ~F.col("_same")).alias("updates"),
                 F.count_if(found & F.col("_same")).alias("unchanged")))


def changed_series(target: DataFrame, batch: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Series with a batch key absent from ``target`` or holding a different value."""
    preview = upsert_preview(target, batch, key)
    return preview.where((F.col("inserts") > 0) | (F.col("updates") > 0)).select("series_id")
