"""Test helper: land a table as several Parquet files, in arrival order."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land_in_chunks(df: DataFrame, order_col: str, landing_dir: str, chunks: int, prefix: str = "part") -> list[str]:
    """Write ``df`` as ``chunks`` files cut by ``order_col`` quantiles, earliest first.

    Returns the file paths in landing order.  Each file is written to a
    scratch folder first and then moved into ``landing_dir`` whole.
    """
    os.makedirs(landing_dir, exist_ok=True)
    key = F.col(order_col)
    if dict(df.dtypes)[order_col] == "timestamp":
        key = F.unix_micros(key)
    keyed = df.withColumn("_land_key", key.cast("double"))
    bounds = keyed.approxQuantile("_land_key", [i / chunks for i in range(1, chunks)], 0.0) if chunks > 1 else []
    edges = [None, *bounds, None]
    paths = []
    for i in range(chunks):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("_land_key") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.col("_land_key") <= F.lit(edges[i + 1]))
        tmp = tempfile.mkdtemp(prefix="eventflow-land-")
        keyed.where(cond).drop("_land_key").coalesce(1).write.mode("overwrite").parquet(os.path.join(tmp, "out"))
        part = glob.glob(os.path.join(tmp, "out", "*.parquet"))[0]
        dest = os.path.join(landing_dir, f"{prefix}-{i:04d}.parquet")
        shutil.move(part, dest)
        paths.append(dest)
    return paths


def land_by_edges(df: DataFrame, order_col: str, edges: list, landing_dir: str, prefix: str = "part") -> list[str]:
    """Write ``df`` as one file per interval of ``order_col`` between ``edges``.

    ``edges`` are increasing cut points; file ``i`` holds rows in
    ``(edges[i-1], edges[i]]`` with open ends first and last.
    """
    os.makedirs(landing_dir, exist_ok=True)
    cuts = [None, *edges, None]
    paths = []
    for i in range(len(cuts) - 1):
        cond = F.lit(True)
        if cuts[i] is not None:
            cond = cond & (F.col(order_col) > F.lit(cuts[i]))
        if cuts[i + 1] is not None:
            cond = cond & (F.col(order_col) <= F.lit(cuts[i + 1]))
        tmp = tempfile.mkdtemp(prefix="eventflow-land-")
        df.where(cond).coalesce(1).write.mode("overwrite").parquet(os.path.join(tmp, "out"))
        part = glob.glob(os.path.join(tmp, "out", "*.parquet"))[0]
        dest = os.path.join(landing_dir, f"{prefix}-{i:04d}.parquet")
        shutil.move(part, dest)
        paths.append(dest)
    return paths
