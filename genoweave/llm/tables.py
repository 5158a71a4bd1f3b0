"""Reading the stored tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoweave.session import checkpoint_dir


PACKAGE_ROOT = str(Path(__file__).resolve().parents[2])


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table.  Python workers also look for this package where this process found it."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", PACKAGE_ROOT)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    The copy cuts the lineage, survives the loss of any executor, and gives
    later joins the table's true size, so that Spark broadcasts it only when
    it is small.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column, parts: int = 5) -> Column:
    """True for the part of the documents, a fifth by default, that no model may learn from (by a checksum of the id)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 0, F.lit(False))
