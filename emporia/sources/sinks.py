"""Versioned table writes that readers never see half done.

Each write goes to a new version folder ``<table>/v-<millis>-<id>``; Spark's
job commit leaves ``_SUCCESS`` in it only when every task has committed.
Readers take the newest version that has ``_SUCCESS``, so a write stopped
midway is ignored and a rerun simply adds a complete version. Old versions
are kept; pruning them is left to the operator's retention policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    """The folders of all complete versions of a table, oldest first."""
    fs, p = _fs(spark, table_path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v-"):
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(st.getPath().toString())
    return sorted(out, key=lambda s: s.rsplit("/", 1)[-1])


def new_version_path(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, table_path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new committed version of the table; return its folder."""
    path = new_version_path(table_path)
    w = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def latest_version(spark: SparkSession, table_path: str) -> str | None:
    versions = committed_versions(spark, table_path)
    return versions[-1] if versions else None


def read_table(spark: SparkSession, table_path: str, columns: list[str] | None = None) -> DataFrame:
    """Read the newest committed version of a table, columns in the given order."""
    v = latest_version(spark, table_path)
    if v is None:
        raise FileNotFoundError(f"no committed version under {table_path}")
    df = spark.read.parquet(v)
    return df.select(*columns) if columns else df


def clustered(lines: DataFrame, category: str = "category") -> DataFrame:
    """Sales lines laid out by order date and category.

    The order number is the last range key, so a busy day is split over
    tasks. Range partitioning with sorted partitions keeps
    each file's date and category ranges tight, so Parquet min/max statistics
    prune row groups for date and category filters.
    """
    laid = lines.repartitionByRange("order_date", category, "order_number")
    return laid.sortWithinPartitions(F.year("order_date"), "order_date", category)


def write_fact(laid: DataFrame, table_path: str) -> str:
    """Store a fact that is laid out already, in one folder per order year that readers can skip."""
    return write_table(laid, table_path, partition_by=["order_year"])


def write_fact_clustered(fact: DataFrame, table_path: str) -> str:
    """Lay the fact out by order date and category and store it."""
    return write_fact(clustered(fact), table_path)


def warehouse_location(spark: SparkSession) -> str:
    """Where marts are written: ``spark.emporia.warehouse`` or a folder under the checkpoint dir."""
    from emporia.session import checkpoint_dir
    loc = spark.conf.get("spark.emporia.warehouse", None)
    return loc or f"{checkpoint_dir(spark).rstrip('/')}/emporia-warehouse"
