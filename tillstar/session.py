"""Session settings the library is tuned for, and shared scratch storage."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings every tillstar job expects: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion from measured sizes), UTC session
# time and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tillstar", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
        return spark.sparkContext.getCheckpointDir()
    return None


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for intermediate tables under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; a shared folder is needed for intermediate tables")
    return f"{root.rstrip('/')}/tillstar-{name}-{uuid.uuid4().hex[:12]}"


def stabilize(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once so later reads see identical rows.

    Uses a reliable checkpoint in the shared checkpoint folder, which also cuts
    the lineage, so a lost executor neither replays the upstream plan nor loses
    rows. Raises ``RuntimeError`` if the session names no such folder.
    """
    if not checkpoint_root(df.sparkSession):
        raise RuntimeError("spark.checkpoint.dir is not set; a shared folder is needed for intermediate tables")
    return df.checkpoint(eager=True)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give this package to the session's executors, for operators that run Python there.

    Needed once a session, and harmless where the package is installed already.
    """
    sc = spark.sparkContext
    if sc.applicationId not in _shipped:
        package = Path(__file__).parent
        sc.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name))
        _shipped.add(sc.applicationId)
