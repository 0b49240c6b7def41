"""Intermediate tables that outlive the executors that made them."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame

from tillstar.session import scratch_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back.

    Unlike a checkpoint it is compressed and stored by column, which suits large
    tables that later steps read in part.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or a plain path."""
    return fs.FileSystem.from_uri(folder) if ":" in folder.split("/")[0] else (fs.LocalFileSystem(), folder)
