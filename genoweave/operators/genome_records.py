"""Cleaning genome records line by line.

The cleaner keeps the line kinds the loader reads, the first accession,
and, inside features of the kept types, the key and location lines, the
kept qualifiers (renamed) and their wrapped continuation lines.  Locus tags
with the species prefix are replaced by gene ids from the identifier map;
an unmapped one fails the job.

State along a record is carried from slice to slice of its feature-table
lines (see :mod:`genoweave.operators.running`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoweave.operators.running import with_running_state
from genoweave.sources.gaf import read_id_map
from genoweave.sources.genome import KEPT_FEATURE_TYPES, KEPT_QUALIFIER_LINE, RECORD, feature_table

LINE_COLUMNS = ["file", "record_no", "line_no", "text"]

# Line codes the loader reads; sequence lines start with spaces.
KEPT_LINE_PREFIXES = ["ID", "AC", "FT", "FH", "SQ", "//", "  "]

# Qualifier renames applied by the cleaner.
QUALIFIER_RENAMES = [("gene", "primary_name"), ("gene_synonym", "synonym"), ("locus_tag", "systematic_id")]

SPECIES_TAG_PREFIX = "Falb_"


def _starts_with_any(col, prefixes):
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | col.startswith(p)
    return cond


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Lines whose code is one the loader reads."""
    return lines.filter(_starts_with_any(F.col("text"), KEPT_LINE_PREFIXES)).select(*LINE_COLUMNS)


def first_accession(lines: DataFrame) -> DataFrame:
    """Keep each record's first ``AC`` line, cut after its first ``;``; drop later ones."""
    ac = lines.filter(F.col("text").startswith("AC"))
    first = ac.groupBy(*RECORD).agg(F.min("line_no").alias("line_no"))
    kept_ac = ac.join(first, [*RECORD, "line_no"], "left_semi") \
        .withColumn("text", F.regexp_replace("text", "^([^;]*;).*$", "$1"))
    return lines.filter(~F.col("text").startswith("AC")).unionByName(kept_ac.select(*LINE_COLUMNS))


def filter_feature_types(lines: DataFrame, types: list[str] = KEPT_FEATURE_TYPES) -> DataFrame:
    """Non-``FT`` lines, and ``FT`` lines of features whose key is one of ``types``."""
    ft = feature_table(lines).filter(F.col("feature_key").isin(types))
    return (lines.filter(~F.col("text").startswith("FT")).select(*LINE_COLUMNS)
            .unionByName(ft.select(*LINE_COLUMNS)))


def kept_feature_lines(lines: DataFrame, types: list[str] = KEPT_FEATURE_TYPES) -> DataFrame:
    """Feature-table lines of kept features with continuation state.

    Adds ``is_kept_qualifier`` and ``is_open``: whether a value opened by the
    latest kept qualifier line before it (in the same feature) is still open.
    """
    ft = feature_table(lines).filter((F.col("feature_no") > 0) & F.col("feature_key").isin(types))
    ft = ft.withColumn("is_kept_qualifier", F.col("text").rlike(KEPT_QUALIFIER_LINE))
    quoted = F.col("text").endswith('"')
    ft = with_running_state(ft, RECORD, "line_no", latest_before={
        "_kept": F.when(F.col("is_kept_qualifier"), F.struct("line_no", "feature_no", quoted.alias("closed"))),
        "_quote": F.when(quoted, F.col("line_no"))})
    is_open = (F.coalesce(F.col("_kept.feature_no") == F.col("feature_no"), F.lit(False)) & ~F.col("_kept.closed")
               & (F.col("_quote").isNull() | (F.col("_quote") < F.col("_kept.line_no"))))
    return ft.withColumn("is_open", is_open).drop("_kept", "_quote")


def attach_continuations(lines: DataFrame, types: list[str] = KEPT_FEATURE_TYPES) -> DataFrame:
    """Wrapped lines of kept qualifiers, up to and including the closing quote."""
    ft = kept_feature_lines(lines, types)
    return ft.filter(F.col("in_qualifiers") & ~F.col("is_kept_qualifier") & F.col("is_open")) \
        .select(*LINE_COLUMNS)


def rename_qualifier(text):
    out = text
    for old, new in QUALIFIER_RENAMES:
        out = F.regexp_replace(out, f"^(FT\\s+/){old}=", f"$1{new}=")
    return out


def normalize_qualifiers(lines: DataFrame, types: list[str] = KEPT_FEATURE_TYPES) -> DataFrame:
    """Kept qualifier lines of kept features, with names renamed."""
    ft = kept_feature_lines(lines, types).filter(F.col("in_qualifiers") & F.col("is_kept_qualifier"))
    return ft.select(*RECORD, "line_no", rename_qualifier(F.col("text")).alias("text"))


def map_tag_text(lines: DataFrame, id_alias: DataFrame, prefix: str = SPECIES_TAG_PREFIX) -> DataFrame:
    """Replace prefixed locus-tag values on ``/locus_tag=`` lines by mapped gene ids.

    The tag after the prefix runs to the last ``"``.  A missing tag, or one
    that maps to ``''`` or ``0``, raises an error in the output column.
    """
    tag_re = f"{prefix}(.*)\""
    has_tag = F.col("text").contains("/locus_tag=") & F.col("text").rlike(f'/locus_tag=.*{prefix}.*"')
    tagged = lines.filter(has_tag).withColumn(
        "_x", F.regexp_extract(F.regexp_extract("text", "/locus_tag=(.*)$", 1), tag_re, 1))
    idmap = read_id_map(id_alias).select(F.col("alias").alias("_x"), F.col("gene_id").alias("_gid"))
    bad = F.col("_gid").isNull() | F.col("_gid").isin("", "0")
    mapped = F.when(bad, F.raise_error(F.concat(F.lit("unmapped locus tag: "), F.col("_x"))).cast("string")).otherwise(
        F.concat(F.regexp_extract("text", "^(.*/locus_tag=)", 1), F.lit('"'), F.col("_gid"), F.lit('"')))
    # Lines without a prefixed tag need no lookup and stay out of the join.
    return lines.filter(~F.coalesce(has_tag, F.lit(False))).unionByName(
        tagged.join(idmap, "_x", "left").withColumn("text", mapped).select(*lines.columns))


def map_locus_tags(lines: DataFrame, id_alias: DataFrame, prefix: str = SPECIES_TAG_PREFIX) -> DataFrame:
    """``FT`` lines holding ``/locus_tag=``, with prefixed tags mapped to gene ids."""
    tag_lines = lines.filter(F.col("text").startswith("FT") & F.col("text").contains("/locus_tag="))
    return map_tag_text(tag_lines.select(*LINE_COLUMNS), id_alias, prefix).select(*LINE_COLUMNS)


def clean_genome_records(lines: DataFrame, id_alias: DataFrame,
                         types: list[str] = KEPT_FEATURE_TYPES,
                         prefix: str = SPECIES_TAG_PREFIX) -> DataFrame:
    """The cleaned record lines (see module docstring), with source line numbers."""
    plain = lines.filter(_starts_with_any(F.col("text"), ["ID", "FH", "SQ", "//", "  "])).select(*LINE_COLUMNS)
    accession = first_accession(lines.filter(F.col("text").startswith("AC"))).select(*LINE_COLUMNS)
    ft = kept_feature_lines(lines, types)
    location = ft.filter(~F.col("in_qualifiers")).select(*LINE_COLUMNS)
    qualifiers = ft.filter(F.col("in_qualifiers") & F.col("is_kept_qualifier")).select(*LINE_COLUMNS)
    qualifiers = map_tag_text(qualifiers, id_alias, prefix) \
        .select(*RECORD, "line_no", rename_qualifier(F.col("text")).alias("text"))
    continuation = ft.filter(F.col("in_qualifiers") & ~F.col("is_kept_qualifier") & F.col("is_open")) \
        .select(*LINE_COLUMNS)
    return (plain.unionByName(accession).unionByName(location)
            .unionByName(qualifiers).unionByName(continuation))
