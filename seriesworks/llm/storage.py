"""Intermediate tables and binary files in the cluster's shared folder."""

from __future__ import annotations

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame

from seriesworks.config import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder below the shared folder and read it back.

    Later steps then start from files that every executor sees, so a lost executor costs a
    re-read and never a recomputation of everything before.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def file_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, and the folder's path in it."""
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") \
        else (fs.LocalFileSystem(), folder)


def mapped(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file as an array: memory-mapped on a mounted file system, read whole from another store."""
    if store.get_file_info(path).size == 0:
        return np.zeros(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype=kind, mode="r")
    with store.open_input_file(path) as source:
        return np.frombuffer(source.read_buffer(), kind)
