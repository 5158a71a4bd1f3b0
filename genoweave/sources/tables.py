"""Readers for the stored warehouse tables.

Each table is one Parquet dataset under a data folder.  The readers select
the documented columns with their documented types, so that a wider file
or a narrower reader never changes a job's plan, and Catalyst prunes every
column a job does not use down to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names and Spark SQL types of every stored table.
TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "term": [("cvterm_id", "bigint"), ("cv_name", "string"), ("accession", "string"),
             ("name", "string"), ("definition", "string"), ("is_obsolete", "boolean"),
             ("synonyms", "array<string>")],
    "term_edge": [("subject_id", "bigint"), ("object_id", "bigint"), ("type_id", "bigint")],
    "feature": [("feature_id", "bigint"), ("organism_id", "bigint"), ("type_id", "bigint"),
                ("uniquename", "string"), ("name", "string"), ("is_obsolete", "boolean"),
                ("time_last_modified", "timestamp_ntz")],
    "feature_edge": [("feature_relationship_id", "bigint"), ("subject_id", "bigint"),
                     ("object_id", "bigint"), ("type_id", "bigint"), ("pub_ids", "array<bigint>")],
    "annotation": [("feature_cvterm_id", "bigint"), ("feature_id", "bigint"),
                   ("cvterm_id", "bigint"), ("pub_id", "bigint"), ("is_not", "boolean")],
    "prop": [("prop_id", "bigint"), ("owner", "string"), ("owner_id", "bigint"),
             ("type_id", "bigint"), ("value", "string"), ("rank", "int")],
    "pub": [("pub_id", "bigint"), ("uniquename", "string"), ("title", "string")],
    "gaf_line": [("file", "string"), ("line_no", "bigint"), ("text", "string")],
    "id_alias": [("line_no", "bigint"), ("alias", "string"), ("gene_id", "string")],
    "genome_line": [("file", "string"), ("record_no", "bigint"), ("line_no", "bigint"),
                    ("text", "string")],
    "curation_list": [("list", "string"), ("line_no", "bigint"), ("text", "string")],
}

WAREHOUSE_TABLES = ("term", "term_edge", "feature", "feature_edge", "annotation", "prop", "pub")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its documented columns and types."""
    df = spark.read.parquet(table_path(data_dir, name))
    columns = TABLE_COLUMNS.get(name)
    if columns is None:
        return df
    present = set(df.columns)
    return df.select([
        (F.col(c).cast(t) if c in present else F.lit(None).cast(t)).alias(c)
        for c, t in columns
    ])


@dataclass(frozen=True)
class Warehouse:
    """The normalised warehouse tables that the views read."""

    term: DataFrame
    term_edge: DataFrame
    feature: DataFrame
    feature_edge: DataFrame
    annotation: DataFrame
    prop: DataFrame
    pub: DataFrame

    def replace(self, **tables: DataFrame) -> "Warehouse":
        values = {name: getattr(self, name) for name in WAREHOUSE_TABLES}
        values.update(tables)
        return Warehouse(**values)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}


def read_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Load the seven warehouse tables from a data folder."""
    return Warehouse(**{name: read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES})
