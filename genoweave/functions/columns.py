"""Column expressions shared across operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text values PostgreSQL accepts for booleans (compared after trim and lower case).
PG_TRUE = ["t", "true", "on", "yes", "1"]
PG_FALSE = ["f", "false", "off", "no", "0"]


def pg_bool(value: Column, strict: bool = True, what: str = "boolean") -> Column:
    """Cast text to boolean the way PostgreSQL does.

    With ``strict`` an unrecognised text raises an error, as the cast in a
    database view would; otherwise it gives null.
    """
    norm = F.lower(F.trim(value))
    out = F.when(norm.isin(PG_TRUE), F.lit(True)).when(norm.isin(PG_FALSE), F.lit(False))
    if strict:
        out = out.when(value.isNotNull(),
                       F.raise_error(F.concat(F.lit(f"invalid {what}: "), value)).cast("boolean"))
    return out.otherwise(F.lit(None).cast("boolean"))


def leading_year(value: Column) -> Column:
    """Four digits at the start of the text as an int, else null."""
    return F.when(value.rlike(r"^[0-9]{4}"), F.substring(value, 1, 4).cast("int"))


def first_year_anywhere(value: Column) -> Column:
    """The first run of four digits anywhere in the text as an int, else null."""
    return F.when(value.rlike(r"[0-9]{4}"),
                  F.regexp_extract(value, r"([0-9]{4})", 1).cast("int"))


def prefixed_id(prefix: str, value: Column) -> Column:
    return F.concat(F.lit(prefix), value.cast("string"))


def split_keep(value: Column, sep_regex: str) -> Column:
    """Split text on a regex keeping empty fields (Java split would drop trailing ones)."""
    return F.split(value, sep_regex, -1)


def field(fields: Column, n: int) -> Column:
    """1-based field of a split line; absent fields are empty strings."""
    return F.coalesce(F.get(fields, n - 1), F.lit(""))


def type_terms(term: DataFrame, names: list[str] | tuple[str, ...]) -> DataFrame:
    """(type_id, type_name) for every term with one of the given names.

    Names are matched in every vocabulary, so one name may give several ids.
    The result is bounded by the length of ``names`` times the number of
    vocabularies, which makes it safe to broadcast.
    """
    return F.broadcast(term.filter(F.col("name").isin(list(names)))
                       .select(F.col("cvterm_id").alias("type_id"),
                               F.col("name").alias("type_name")))


def with_type_name(df: DataFrame, term: DataFrame, names: list[str] | tuple[str, ...],
                   type_col: str = "type_id", name_col: str = "type_name") -> DataFrame:
    """Inner-join the rows whose type has one of ``names``, adding the name."""
    types = type_terms(term, names).withColumnRenamed("type_id", "_tid") \
        .withColumnRenamed("type_name", name_col)
    return df.join(types, df[type_col] == types["_tid"]).drop("_tid")
