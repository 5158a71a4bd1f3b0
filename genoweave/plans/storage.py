"""Versioned table storage for build outputs.

Every write goes to a folder no earlier run has used, and only after the
write has committed is a row appended to the folder's manifest naming it
as the current version of that table.  Readers resolve a table through the
manifest, so

* a failed or half-finished write is never seen (all-or-nothing per table),
* a rewrite replaces the earlier version for every later reader, and
* nothing is ever deleted: older versions stay readable by path.

The manifest itself is an append-only Parquet dataset; each append is one
small committed file.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genoweave.session import output_root

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
    T.StructField("version", T.StringType(), False),
    T.StructField("written_at", T.TimestampNTZType(), False),
])


def _root(spark: SparkSession, root: str | None) -> str:
    return (root or output_root(spark)).rstrip("/")


def new_version() -> str:
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(spark: SparkSession, df: DataFrame, name: str, root: str | None = None,
                version: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and return the written copy."""
    return write_tables(spark, {name: df}, root, version, partition_by)[name]


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str | None = None,
                 version: str | None = None, partition_by: list[str] | None = None) -> dict[str, DataFrame]:
    """Write new versions of several tables, then make all of them current in one append.

    If any write fails, readers go on seeing the earlier version of every table.
    """
    base = _root(spark, root)
    version = version or new_version()
    written, records = {}, []
    for name, df in tables.items():
        path = f"{base}/{name}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if partition_by and spark.read.schema(df.schema).parquet(path).isEmpty():
            df.limit(0).write.mode("append").parquet(path)  # without partitions no file would hold the columns
        written[name] = spark.read.parquet(path)
        records.append((name, path, written[name].count(), version))
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(*record, now) for record in records], MANIFEST_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(f"{base}/_manifest")
    return written


def manifest(spark: SparkSession, root: str | None = None) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{_root(spark, root)}/_manifest")


def current_versions(spark: SparkSession, root: str | None = None) -> DataFrame:
    """``(table, path, rows, version)`` of the newest committed version of every table."""
    m = manifest(spark, root)
    return (m.groupBy("table")
            .agg(F.max_by(F.struct("path", "rows", "version"), "written_at").alias("v"))
            .select("table", "v.path", "v.rows", "v.version"))


def read_current(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The current version of table ``name``."""
    row = current_versions(spark, root).filter(F.col("table") == name).first()
    if row is None:
        raise FileNotFoundError(f"no committed version of table {name!r}")
    return spark.read.parquet(row["path"])
