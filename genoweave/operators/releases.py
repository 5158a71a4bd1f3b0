"""Annotation releases compared with what the warehouse already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoweave.functions.columns import field
from genoweave.operators.evidence import annotation_evidence
from genoweave.operators.graph import features_of_type
from genoweave.operators.loading import annotation_rows, classify_lines
from genoweave.operators.properties import owner_props
from genoweave.operators.terms import resolved_annotations

FACT = ["feature_id", "cvterm_id", "pub_id", "is_not"]
VOCABULARIES = ["biological_process", "molecular_function", "cellular_component"]


def _codes(evidence) -> F.Column:
    """The distinct codes, without null and empty ones, in order."""
    return F.array_sort(F.collect_set(F.when(evidence != "", evidence)))


def incoming_facts(gaf_line: DataFrame, feature: DataFrame, term: DataFrame, pub: DataFrame) -> DataFrame:
    """The facts that accepted annotation lines state, each with ``incoming_evidence``."""
    lines = classify_lines(gaf_line, feature, term, pub)
    codes = lines.select("file", "line_no", field(F.col("fields"), 7).alias("_code")).distinct()
    return (annotation_rows(lines).join(codes, ["file", "line_no"])
            .groupBy(*FACT).agg(_codes(F.col("_code")).alias("incoming_evidence")))


def warehouse_facts(wh, taxon_id: str = "70001") -> DataFrame:
    """The facts annotated to genes of one organism, each with ``warehouse_evidence``."""
    organisms = owner_props(wh.prop, wh.term, "organism", ["taxon_id"]).filter(F.col("value") == taxon_id) \
        .select(F.col("owner_id").alias("organism_id")).distinct()
    genes = features_of_type(wh.feature, wh.term, "gene").join(organisms, "organism_id", "left_semi").select("feature_id")
    flags = wh.annotation.select("feature_cvterm_id", "is_not")
    rows = (resolved_annotations(wh.annotation, wh.term, wh.term_edge).filter(F.col("base_cv_name").isin(VOCABULARIES))
            .select("feature_cvterm_id", "feature_id", F.col("base_cvterm_id").alias("cvterm_id"), "pub_id").distinct()
            .join(genes, "feature_id", "left_semi").join(flags, "feature_cvterm_id"))
    return (rows.join(annotation_evidence(wh.prop, wh.term), "feature_cvterm_id", "left")
            .groupBy(*FACT).agg(_codes(F.col("evidence_code")).alias("warehouse_evidence")))


def compare_annotation_release(wh, gaf_line: DataFrame) -> DataFrame:
    """Every fact of a release or of the warehouse, and whether it is new, missing, changed or unchanged.

    A fact is a gene, term, publication and negation; a change is one of its
    evidence codes.  Both sides are reduced to facts before they are joined.
    """
    both = incoming_facts(gaf_line, wh.feature, wh.term, wh.pub).join(warehouse_facts(wh), FACT, "full")
    incoming, held = F.col("incoming_evidence"), F.col("warehouse_evidence")
    status = (F.when(held.isNull(), "new").when(incoming.isNull(), "missing").when(incoming == held, "unchanged")
              .otherwise("changed"))
    none = F.array().cast("array<string>")
    return both.select(*FACT, status.alias("status"), F.coalesce(incoming, none).alias("incoming_evidence"),
                       F.coalesce(held, none).alias("warehouse_evidence"))
