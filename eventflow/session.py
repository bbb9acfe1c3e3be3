"""Session helpers: checkpoint folder, lineage cuts and shipping the package.

Lineage is cut by writing a Parquet table under the folder named by
``spark.checkpoint.dir``.  On a cluster that folder must be a
shared file system (HDFS, S3, ...); it is read from the session and never
invented there.  Only a local-mode session without a setting gets a fresh
scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS/S3/...) that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventflow-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder for job outputs."""
    base = checkpoint_dir(spark)
    stamp = f"{os.getpid()}-{next(_COUNTER)}"
    return f"{base.rstrip('/')}/eventflow-{name}-{stamp}"


def _counter():
    i = 0
    while True:
        i += 1
        yield i


_COUNTER = _counter()


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    This cuts the lineage: lost executors re-read the table instead of
    recomputing its inputs, and any partition-dependent column (such as a
    range bucket) keeps the value it was written with.  Parquet keeps the
    table columnar and compressed, so later reads touch only the columns
    they use.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make ``eventflow`` importable in Python workers (for pandas UDFs).

    Functions defined in this package are pickled by reference, so executors
    must be able to import it.  The package is zipped once per session and
    distributed with ``addPyFile``.
    """
    key = spark.sparkContext.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="eventflow-pkg-")
    zip_path = os.path.join(out_dir, "eventflow.zip")
    with zipfile.ZipFile(zip_path, "w") as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for fname in files:
                if fname.endswith(".py"):
                    full = os.path.join(root, fname)
                    arc = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, arc)
    spark.sparkContext.addPyFile(zip_path)
    _SHIPPED.add(key)


def builder(app_name: str = "eventflow", master: str | None = None, shuffle_partitions: int = 8):
    """A session builder with the settings the library expects.

    UTC session time zone (event times are UTC instants), adaptive execution
    with skew-join splitting, Arrow for pandas UDFs, and no web UI.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
