"""Entity-attribute-value property pivots.

Properties live in one long table ``prop(owner, owner_id, type_id, value)``.
Views need them as columns, in three modes:

* unique: the one distinct value per owner and name; two distinct values
  (null counting as a value) are a conflict,
* any: one value per owner and name, the smallest,
* joined: the distinct values, sorted and comma-joined, ``''`` when none.

A single ``groupBy(owner_id)`` computes every requested column, so each
property table is shuffled once however many columns a view needs, and
partial aggregation runs before the shuffle.  Unique mode records a
conflict flag instead of failing, because a conflict is an error only for
owners that reach a view's output (see :func:`resolve_unique`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoweave.functions.columns import type_terms


def owner_props(prop: DataFrame, term: DataFrame, owner: str, names: list[str]) -> DataFrame:
    """Rows ``(owner_id, type_name, value)`` of one owner kind and the given type names."""
    types = type_terms(term, names)
    return (prop.filter(F.col("owner") == owner)
            .join(types, "type_id")
            .select("owner_id", "type_name", "value"))


def _is(name: str) -> Column:
    return F.col("type_name") == name


def unique_aggs(name: str, alias: str) -> list[Column]:
    """Aggregates for unique mode: value, and whether two distinct values exist."""
    v = F.when(_is(name), F.col("value"))
    return [
        F.min(v).alias(f"{alias}"),
        F.max(v).alias(f"_{alias}_max"),
        F.count(F.when(_is(name), F.lit(1))).alias(f"_{alias}_rows"),
        F.count(v).alias(f"_{alias}_nonnull"),
    ]


def unique_conflict(alias: str) -> Column:
    rows, nonnull = F.col(f"_{alias}_rows"), F.col(f"_{alias}_nonnull")
    return ((F.col(alias) != F.col(f"_{alias}_max"))
            | ((nonnull > 0) & (nonnull < rows)))


def any_agg(name: str, alias: str, value: Column | None = None) -> Column:
    """Any mode, made deterministic: the smallest value."""
    v = F.col("value") if value is None else value
    return F.min(F.when(_is(name), v)).alias(alias)


def joined_agg(name: str, alias: str) -> Column:
    return F.array_join(F.array_sort(F.collect_set(F.when(_is(name), F.col("value")))),
                        ",").alias(alias)


def pivot_properties(rows: DataFrame, unique: dict[str, str] | None = None,
                     any_mode: dict[str, str] | None = None,
                     joined: dict[str, str] | None = None,
                     any_values: dict[str, Column] | None = None) -> DataFrame:
    """Pivot ``(owner_id, type_name, value)`` rows into one row per owner.

    Each mapping goes from property name to output column.  Unique columns
    come with a boolean ``<column>_conflict``.
    """
    unique, any_mode, joined = unique or {}, any_mode or {}, joined or {}
    any_values = any_values or {}
    aggs: list[Column] = []
    for name, alias in unique.items():
        aggs += unique_aggs(name, alias)
    for name, alias in any_mode.items():
        aggs.append(any_agg(name, alias, any_values.get(name)))
    for name, alias in joined.items():
        aggs.append(joined_agg(name, alias))
    out = rows.groupBy("owner_id").agg(*aggs)
    for alias in unique.values():
        out = out.withColumn(f"{alias}_conflict", unique_conflict(alias)) \
                 .drop(f"_{alias}_max", f"_{alias}_rows", f"_{alias}_nonnull")
    return out


def resolve_unique(df: DataFrame, columns: list[str], what: str) -> DataFrame:
    """Turn conflict flags into errors for the rows that remain in ``df``.

    Call this after the joins that decide which owners reach the output, so
    that conflicts on owners that give no row raise nothing.
    """
    for c in columns:
        flag = F.col(f"{c}_conflict")
        df = df.withColumn(
            c,
            F.when(flag.isNotNull() & flag,
                   F.raise_error(F.concat(F.lit(f"{what}: two distinct values of {c} for "),
                                          F.col("_owner_key").cast("string"))).cast("string"))
            .otherwise(F.col(c)),
        ).drop(f"{c}_conflict")
    return df
