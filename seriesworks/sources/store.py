"""A folder of versioned tables: write a complete new version, then read the newest.

Each version is written by Spark's commit protocol into its own folder
``<root>/<table>/v=<tag>``; the ``_SUCCESS`` marker Spark writes last is what
publishes it. Readers take the newest version that has the marker, so they
never see a half-written table, and a job stopped mid-write leaves the
previous version in place. Tags sort as text: run timestamps or zero-padded
batch numbers. Only one writer per table is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seriesworks.config import fresh_dir

MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds the complete output of a write."""
    return _exists(spark, f"{path}/{MARKER}")


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it does not exist."""
    fs, hpath, _ = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()] if fs.exists(hpath) else []


def written(df: DataFrame, table: str) -> DataFrame:
    """Write a table of its own and read it back, so that what follows does not compute it again."""
    path = f"{fresh_dir(df.sparkSession, 'tables')}/{table}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def batch_tag(batch_id: int) -> str:
    """Tag of a streaming micro-batch; zero-padded so tags sort as numbers."""
    return f"b{batch_id:015d}"


class VersionedStore:
    """Versioned tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, tag: str) -> str:
        return f"{self.root}/{table}/v={tag}"

    def is_complete(self, table: str, tag: str) -> bool:
        return is_written(self.spark, self.path(table, tag))

    def tags(self, table: str) -> list[str]:
        """Complete versions of ``table``, oldest first."""
        fs, hpath, _ = _fs(self.spark, f"{self.root}/{table}")
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                tag = name[2:]
                if self.is_complete(table, tag):
                    found.append(tag)
        return sorted(found)

    def latest_tag(self, table: str, before: str | None = None) -> str | None:
        tags = [t for t in self.tags(table) if before is None or t < before]
        return tags[-1] if tags else None

    def read(self, table: str, schema: StructType, tag: str | None = None,
             before: str | None = None, default: DataFrame | None = None) -> DataFrame | None:
        """The given or newest complete version (older than ``before``), else ``default``.

        A given ``tag`` that is not complete (never written, or stopped while
        being written) also gives ``default``.
        """
        if tag is not None and not self.is_complete(table, tag):
            return default
        tag = tag or self.latest_tag(table, before)
        if tag is None:
            return default
        return self.spark.read.schema(schema).parquet(self.path(table, tag))

    def write(self, table: str, tag: str, df: DataFrame, sort_by: list[str] | None = None) -> str:
        """Write ``df`` as version ``tag``; a partial attempt of the same tag is replaced.

        Rows are clustered by ``sort_by`` within files so that readers filtering
        on a series or a date range skip row groups by their statistics. A tag older
        than the newest version is refused: no reader would pick it.
        """
        newest = self.latest_tag(table)
        if newest is not None and newest > tag:
            raise ValueError(f"{table} already has version {newest}, newer than {tag}")
        out = df.sortWithinPartitions(*sort_by) if sort_by else df
        out.write.mode("overwrite").parquet(self.path(table, tag))
        return self.path(table, tag)
