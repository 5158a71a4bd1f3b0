"""Warehouse annotations as the seventeen columns of an annotation file for other databases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoweave.operators import graph
from genoweave.operators.evidence import annotation_evidence
from genoweave.operators.properties import owner_props
from genoweave.operators.terms import resolved_annotations

# Vocabulary, its aspect letter and the relation of a gene to its terms.
ASPECTS = [("biological_process", "P", "involved_in"), ("molecular_function", "F", "enables"),
           ("cellular_component", "C", "located_in")]
DATE_PATTERNS = [(r"^\d{8}$", "yyyyMMdd"), (r"^\d{4}-\d\d-\d\d$", "yyyy-MM-dd"), (r"^\d{1,2} [A-Za-z]{3} \d{4}$", "d MMM yyyy")]
EXPORT_COLUMNS = ["db_object_id", "symbol", "qualifier", "term_id", "reference", "evidence_code", "with_from", "aspect",
                  "taxon", "date", "assigned_by"]


def compact_date(text: Column) -> Column:
    """A date in one of the stored notations as ``YYYYMMDD``; null if it can't be read."""
    text = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.coalesce(*[F.date_format(F.when(text.rlike(pattern), F.try_to_timestamp(text, F.lit(notation))), "yyyyMMdd")
                        for pattern, notation in DATE_PATTERNS])


def _of_vocabulary(column: int) -> Column:
    value = F.lit(None).cast("string")
    for aspect in ASPECTS:
        value = F.when(F.col("base_cv_name") == aspect[0], aspect[column]).otherwise(value)
    return value


def exportable_annotations(wh, source: str = "FX") -> DataFrame:
    """One distinct row per annotation, gene and evidence code, with a ``reason`` where it can't be exported.

    Annotations of RNAs are credited to the gene that the RNA is part of.
    ``source`` stands in for a missing ``assigned_by``.
    """
    genes = graph.features_of_type(wh.feature, wh.term, "gene").select(
        F.col("feature_id").alias("gene_feature_id"), F.col("uniquename").alias("db_object_id"),
        F.coalesce("name", "uniquename").alias("symbol"))
    credited = graph.credited_genes(wh.feature, wh.feature_edge, wh.term, (graph.BRIDGE_TRANSCRIPT,))
    taxa = owner_props(wh.prop, wh.term, "organism", ["taxon_id"]).groupBy(F.col("owner_id").alias("organism_id")) \
        .agg(F.concat(F.lit("taxon:"), F.min("value")).alias("taxon"))
    value, name = F.col("value"), F.col("type_name")
    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    properties = owner_props(wh.prop, wh.term, "annotation", ["with", "date", "assigned_by"]) \
        .groupBy(F.col("owner_id").alias("feature_cvterm_id")).agg(
            F.array_join(F.array_sort(F.collect_set(F.when(name == "with", value))), "|").alias("with_from"),
            F.min(F.when(name == "date", compact_date(value))).alias("date"),
            F.min(F.when((name == "assigned_by") & (trimmed != ""), trimmed)).alias("assigned_by"))
    resolved = resolved_annotations(wh.annotation, wh.term, wh.term_edge) \
        .filter(F.col("base_cv_name").isin([a[0] for a in ASPECTS]))
    rows = (resolved.join(credited, "feature_id").join(genes, "gene_feature_id")
            .join(wh.annotation.select("feature_cvterm_id", "is_not"), "feature_cvterm_id")
            .join(wh.term.select(F.col("cvterm_id").alias("base_cvterm_id"), F.col("accession").alias("term_id")),
                  "base_cvterm_id")
            .join(wh.pub.select("pub_id", F.col("uniquename").alias("reference")), "pub_id", "left")
            .join(taxa, "organism_id", "left").join(properties, "feature_cvterm_id", "left")
            .join(annotation_evidence(wh.prop, wh.term), "feature_cvterm_id", "left"))
    reason = F.coalesce(*[F.when(F.col(column).isNull(), f"no {what}") for column, what in [
        ("evidence_code", "evidence"), ("term_id", "accession"), ("taxon", "taxon"), ("date", "readable date")]])
    return rows.withColumns({
        "qualifier": F.concat(F.when(F.col("is_not"), "NOT|").otherwise(""), _of_vocabulary(2)),
        "with_from": F.coalesce("with_from", F.lit("")), "aspect": _of_vocabulary(1),
        "assigned_by": F.coalesce("assigned_by", F.lit(source)), "reason": reason,
    }).select(*EXPORT_COLUMNS, "reason").distinct()


def annotation_file_text(rows: DataFrame, source: str = "FX") -> Column:
    """The tab-separated line of each exported row; synonyms, names and product forms stay empty."""
    empty = F.lit("")
    columns = [F.lit(source), "db_object_id", "symbol", "qualifier", "term_id", "reference", "evidence_code", "with_from",
               "aspect", empty, empty, F.lit("gene"), "taxon", "date", "assigned_by", empty, empty]
    return F.concat_ws("\t", *[F.coalesce(rows[c], empty) if isinstance(c, str) else c for c in columns])
