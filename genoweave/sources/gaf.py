"""Annotation files (GAF) and the identifier map.

Annotation files arrive as numbered lines ``(file, line_no, text)``.  A
data line is a non-empty line that does not start with ``!``; its fields are
tab-separated and numbered from 1.  Raw files can be read into that shape
with :func:`read_gaf_files`, which numbers lines per file in Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoweave.functions.columns import field, split_keep

GAF_COLUMNS = ["db", "db_object_id", "symbol", "qualifier", "term_id", "reference",
               "evidence_code", "with_from", "aspect", "object_name", "synonyms",
               "object_type", "taxon", "date", "assigned_by", "extension", "product_form_id"]


def read_gaf_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read plain or gzipped annotation files into numbered lines.

    Each file is read whole (a gzip stream cannot be split anyway) and its
    lines are numbered with ``posexplode``, so numbering does not depend on
    how Spark splits the input.  Files are spread over tasks.
    """
    raw = spark.read.text(paths, wholetext=True).select(F.input_file_name().alias("file"), "value")
    return raw.select("file", F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)).alias("pos", "text")) \
        .select("file", (F.col("pos") + 1).cast("bigint").alias("line_no"),
                F.regexp_replace("text", "\r$", "").alias("text"))


def data_lines(gaf_line: DataFrame) -> DataFrame:
    """Non-empty lines not starting with ``!``, with their tab-split ``fields``."""
    return (gaf_line.filter((F.col("text") != "") & ~F.col("text").startswith("!"))
            .withColumn("fields", split_keep(F.col("text"), "\t")))


def read_gaf(gaf_line: DataFrame) -> DataFrame:
    """One row per data line with the seventeen positional columns.

    Absent trailing fields are empty strings; values are not trimmed.
    """
    lines = data_lines(gaf_line)
    return lines.select("file", "line_no",
                        *[field(F.col("fields"), i + 1).alias(name) for i, name in enumerate(GAF_COLUMNS)])


def read_id_map(id_alias: DataFrame) -> DataFrame:
    """One gene id per alias: the value on the alias's last line wins."""
    return (id_alias.groupBy("alias")
            .agg(F.max_by("gene_id", "line_no").alias("gene_id")))


def read_id_map_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a two-column tab-separated map file into ``(line_no, alias, gene_id)``."""
    raw = spark.read.text(path, wholetext=True)
    lines = raw.select(F.posexplode(F.split("value", "\n", -1)).alias("pos", "text")) \
        .filter(F.col("text") != "")
    parts = split_keep(F.col("text"), "\t")
    return lines.select((F.col("pos") + 1).cast("bigint").alias("line_no"),
                        F.get(parts, 0).alias("alias"), F.coalesce(F.get(parts, 1), F.lit("")).alias("gene_id"))
