"""Incremental annotation loading with Structured Streaming.

Annotation lines arrive as new Parquet files of ``(file, line_no, text)``
rows in a landing folder.  One stream classifies each line against the
static gene, term and publication tables (stream-static joins) and appends
it to a Parquet table partitioned by status, so accepted and rejected rows
lie apart but each line is read, remembered and judged once.  The sink's
commit log and the checkpoint make each micro-batch land exactly once, so a
stop and restart at any point neither loses nor repeats a line.
``dropDuplicates`` on ``(file, line_no)`` keeps a line that arrives twice to
one row; the keys seen so far are kept in RocksDB on the executors' disks,
not in their memory, and checkpointed with the stream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from genoweave.operators import loading
from genoweave.operators.annotation_lines import DEFAULT_TAXON
from genoweave.session import checkpoint_dir, output_root
from genoweave.sources.tables import TABLE_COLUMNS, read_table

LINE_SCHEMA = ", ".join(f"{c} {t}" for c, t in TABLE_COLUMNS["gaf_line"])


def line_stream(spark: SparkSession, source: str, glob: str | None = None,
                files_per_batch: int = 100) -> DataFrame:
    """Stream of annotation lines from Parquet files landing under ``source``."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(source)


STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_annotation_stream(spark: SparkSession, lines: DataFrame, feature: DataFrame, term: DataFrame,
                            pub: DataFrame, out_dir: str, checkpoint: str,
                            taxon: str = DEFAULT_TAXON, available_now: bool = True) -> StreamingQuery:
    """Start the annotation stream.

    Rerunning with the same folders resumes where the last run committed.
    """
    unique = lines.dropDuplicates(["file", "line_no"])
    classified = loading.classify_lines(unique, feature, term, pub, taxon).select(*loading.LOAD_COLUMNS)
    writer = (classified.writeStream.format("parquet").outputMode("append").partitionBy("status")
              .option("checkpointLocation", checkpoint).option("path", out_dir)
              .queryName(f"annotation_load_{uuid.uuid4().hex[:6]}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A stream keeps the settings with which it starts; the session's own choice stays for other streams.
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE_CONF, before)


def loaded_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the stream has committed so far: accepted and rejected rows."""
    schema = "file string, line_no bigint, rule string, feature_id bigint, cvterm_id bigint, pub_id bigint, status string"
    return spark.read.schema(schema).parquet(out_dir).select(*loading.LOAD_COLUMNS)


def run_until_caught_up(spark: SparkSession, source: str, feature: DataFrame, term: DataFrame, pub: DataFrame,
                        out_dir: str, checkpoint: str, glob: str | None = None,
                        files_per_batch: int = 100) -> DataFrame:
    """Process every line landed so far (resuming from the checkpoint) and return all loaded rows."""
    lines = line_stream(spark, source, glob, files_per_batch)
    stream = start_annotation_stream(spark, lines, feature, term, pub, out_dir, checkpoint)
    stream.awaitTermination()
    if stream.exception() is not None:
        raise stream.exception()
    return loaded_rows(spark, out_dir)


def load_directory_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored annotation lines of ``data_dir`` into fresh sinks and return the result."""
    run = uuid.uuid4().hex[:12]
    out_dir = f"{output_root(spark)}/incremental_annotation_load/{run}"
    checkpoint = f"{checkpoint_dir(spark).rstrip('/')}/streams/annotation_load/{run}"
    return run_until_caught_up(spark, data_dir.rstrip("/"), read_table(spark, data_dir, "feature"),
                               read_table(spark, data_dir, "term"), read_table(spark, data_dir, "pub"),
                               out_dir, checkpoint, glob="gaf_line.parquet")
