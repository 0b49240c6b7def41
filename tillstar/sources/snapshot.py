"""Dated Parquet snapshots: export source tables, discover a snapshot, load it.

A snapshot is a folder ``<root>/<yyyy-MM-dd>/`` with one Parquet table (file or
folder) per source table, named by the table. An export also stores its manifest, under
``<root>/manifests/<yyyy-MM-dd>``; a load follows it where there is one. Row counts are read back from
what was written (for Parquet, from the files' footers), so they describe the
stored result rather than the input.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillstar.sources.stored import is_complete

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("path", T.StringType()),
])


def dated_folder(root: str, run_date) -> str:
    return f"{root.rstrip('/')}/{run_date}"


def snapshot_export(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, run_date) -> DataFrame:
    """Write each table unchanged as Snappy Parquet under ``<root>/<run_date>/<name>``.

    ``tables`` is written in its given order (dimensions before the fact). An
    existing table folder of the same date is replaced. Stores and returns the manifest
    (table_name, row_count, path); any unreadable table fails the run first. Tables that
    only an earlier export of the date had stay in the folder, but not in the manifest.
    """
    folder = dated_folder(root, run_date)
    manifest = []
    for name, df in tables.items():
        path = f"{folder}/{name}"
        df.write.mode("overwrite").option("compression", "snappy").parquet(path)
        manifest.append((name.lower(), spark.read.parquet(path).count(), path))
    exported = spark.createDataFrame(manifest, MANIFEST_SCHEMA)
    exported.coalesce(1).write.mode("overwrite").json(_manifest_folder(root, run_date))
    return exported


def _manifest_folder(root: str, run_date) -> str:
    return f"{root.rstrip('/')}/manifests/{run_date}"


def snapshot_discover(spark: SparkSession, root: str, run_date) -> list[tuple[str, str]]:
    """(table name, path) of every Parquet file or folder directly in the dated folder.

    If the export left a manifest, only the tables it lists count.
    Lists one directory through the Hadoop file system of its URI, so local
    paths and object stores work alike. No table files is an error.
    """
    folder = dated_folder(root, run_date)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    if fs.exists(hpath):
        for st in fs.listStatus(hpath):
            name = st.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            stem = name[: -len(".parquet")] if name.endswith(".parquet") else name
            if st.isDirectory() or name.endswith(".parquet"):
                found.append((stem, st.getPath().toString()))
    manifest = _manifest_folder(root, run_date)
    if is_complete(spark, manifest):
        listed = {r.table_name for r in spark.read.schema(MANIFEST_SCHEMA).json(manifest).collect()}
        found = [f for f in found if f[0].lower() in listed]
    if not found:
        raise FileNotFoundError(f"no table files in snapshot folder {folder}")
    return sorted(found)


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create a catalog namespace if it does not exist (optionally at a location)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{loc}")


def snapshot_load(spark: SparkSession, root: str, run_date, namespace: str = "raw", location: str | None = None,
                  mode: str = "overwrite") -> DataFrame:
    """Replace each ``<namespace>.<table>`` with the snapshot's file, schema from the file.

    ``mode`` may also be ``append`` or ``errorifexists``. Tables of the
    namespace absent from the snapshot are left alone. Returns
    (table_name, rows_loaded), the table's rows after the load.
    """
    ensure_namespace(spark, namespace, location)
    out = []
    for stem, path in snapshot_discover(spark, root, run_date):
        table = f"`{namespace}`.`{stem}`"
        spark.read.parquet(path).write.mode(mode).saveAsTable(table)
        out.append((stem, spark.table(table).count()))
    return spark.createDataFrame(out, "table_name string, rows_loaded long")


def external_table(spark: SparkSession, path: str, name: str) -> None:
    """Register Parquet files as a table that reads them where they lie."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")


def external_table_copy(spark: SparkSession, path: str, external_name: str, managed_name: str) -> DataFrame:
    """Register Parquet files as an external table, then copy it into a managed table.

    The external table reads the files where they lie; the managed copy is a
    CTAS. Returns the managed table.
    """
    external_table(spark, path, external_name)
    spark.sql(f"CREATE TABLE {managed_name} USING parquet AS SELECT * FROM {external_name}")
    return spark.table(managed_name)


# Reference SQL: a loaded snapshot of the five star tables holds each table's rows.
SNAPSHOT_LOAD_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_loaded FROM {t}"
    for t in ("dim_customer", "dim_date", "dim_product", "dim_store", "fact_sales")
)

# Reference SQL: the managed copy equals the files row for row.
EXTERNAL_TABLE_COPY_SQL = "SELECT * FROM fact_sales"
