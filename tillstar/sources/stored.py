"""Stored tables that stay readable while they are replaced.

A table kept by ``replace_table`` has two folders, ``a`` and ``b``, and a small file that
names the current one. A new version is written to the other folder, and only when it is
complete does the file change, in one step. A write that stops half-way leaves the old
version in place. Readers keep the version they started with until the table has been
replaced twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_POINTER = "current"


def _located(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    found, files = _located(spark, path)
    return files.exists(found)


def changed_at(spark: SparkSession, path: str) -> int:
    """When a file, or the list of files in a folder, last changed, in milliseconds."""
    found, files = _located(spark, path)
    return files.getFileStatus(found).getModificationTime()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the last write of a folder ran to its end."""
    return exists(spark, f"{path}/_SUCCESS")


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The folder of a table's current version; None if no version was ever completed."""
    pointer, files = _located(spark, f"{path}/{_POINTER}")
    if not files.exists(pointer):
        return None
    stream = files.open(pointer)
    try:
        return f"{path}/{chr(stream.read())}"
    finally:
        stream.close()


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table kept by ``replace_table``."""
    folder = current_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.parquet(folder)


def replace_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Store ``df`` as the current version of the table at ``path``; it may read that table."""
    spark = df.sparkSession
    new = "b" if (current_folder(spark, path) or "").endswith("/a") else "a"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(f"{path}/{new}")
    _point_to(spark, path, new)


def _point_to(spark: SparkSession, path: str, folder: str) -> None:
    jvm = spark._jvm
    written, files = _located(spark, f"{path}/_{_POINTER}")
    stream = files.create(written, True)
    stream.write(ord(folder))
    stream.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(written), files.makeQualified(_located(spark, f"{path}/{_POINTER}")[0]), how)
