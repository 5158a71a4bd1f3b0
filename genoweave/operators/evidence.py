"""Evidence codes: names, throughput classes, evidence-ontology ids and checks.

Evidence codes are terms of the ``evidence_code`` vocabulary; a code on an
annotation matches the term of that exact name.  Term properties on the
code terms carry its long name (``evidence_name``), its throughput class
(``throughput_type``) and flags such as ``with_gene_required``.  The code
dimension is a few dozen rows and is broadcast; the annotation side is
never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoweave.functions.columns import type_terms
from genoweave.operators.properties import owner_props, pivot_properties
from genoweave.sources.curation_lists import list_ids

EVIDENCE_VOCABULARY = "evidence_code"

# Term properties of evidence-code terms that the jobs read.
CODE_PROPERTIES = ["evidence_name", "throughput_type", "with_gene_required", "symmetrical"]


def evidence_codes(term: DataFrame, prop: DataFrame) -> DataFrame:
    """``(evidence_code, eco_id, evidence_name, throughput_type, with_gene_required, symmetrical)``.

    One row per code name; when a name repeats in the vocabulary the
    smallest term id wins.  The table is as small as the vocabulary.
    """
    codes = (term.filter(F.col("cv_name") == EVIDENCE_VOCABULARY)
             .groupBy(F.col("name").alias("evidence_code"))
             .agg(F.min_by(F.struct("cvterm_id", "accession"), "cvterm_id").alias("_t"))
             .select("evidence_code", F.col("_t.cvterm_id").alias("code_term_id"),
                     F.col("_t.accession").alias("eco_id")))
    props = pivot_properties(owner_props(prop, term, "term", CODE_PROPERTIES),
                             any_mode={n: n for n in CODE_PROPERTIES}) \
        .withColumnRenamed("owner_id", "code_term_id")
    return F.broadcast(codes.join(props, "code_term_id", "left"))


def annotation_evidence(prop: DataFrame, term: DataFrame) -> DataFrame:
    """Distinct ``(feature_cvterm_id, evidence_code)`` of annotation evidence rows."""
    return (prop.filter((F.col("owner") == "annotation") & F.col("value").isNotNull())
            .join(type_terms(term, ["evidence"]).select("type_id"), "type_id", "left_semi")
            .select(F.col("owner_id").alias("feature_cvterm_id"), F.col("value").alias("evidence_code"))
            .distinct())


def classify_evidence(prop: DataFrame, term: DataFrame) -> DataFrame:
    """Each annotation's evidence code with its long name and throughput class."""
    codes = evidence_codes(term, prop).select("evidence_code", "evidence_name", "throughput_type")
    return annotation_evidence(prop, term).join(codes, "evidence_code", "left") \
        .select("feature_cvterm_id", "evidence_code", "evidence_name", "throughput_type")


def map_evidence_to_eco(prop: DataFrame, term: DataFrame) -> DataFrame:
    """Each annotation's evidence code with the evidence-ontology id of its term."""
    codes = evidence_codes(term, prop).select("evidence_code", "eco_id")
    return annotation_evidence(prop, term).join(codes, "evidence_code", "left") \
        .select("feature_cvterm_id", "evidence_code", "eco_id")


def check_with_gene(annotation: DataFrame, prop: DataFrame, term: DataFrame, feature: DataFrame,
                    db_prefix: str = "FX:") -> DataFrame:
    """Annotations whose evidence needs a partner gene but name none in ``with``.

    A partner is a ``with`` property equal to ``db_prefix`` plus the
    uniquename of a gene feature.
    """
    from genoweave.operators.graph import features_of_type

    needs = evidence_codes(term, prop).filter(F.lower(F.trim("with_gene_required")) == "true") \
        .select("evidence_code")
    flagged = annotation_evidence(prop, term).join(F.broadcast(needs), "evidence_code", "left_semi") \
        .join(annotation.select("feature_cvterm_id"), "feature_cvterm_id", "left_semi")
    genes = features_of_type(feature, term, "gene") \
        .select(F.concat(F.lit(db_prefix), F.col("uniquename")).alias("value")).distinct()
    partnered = (owner_props(prop, term, "annotation", ["with"])
                 .join(genes, "value", "left_semi")
                 .select(F.col("owner_id").alias("feature_cvterm_id")).distinct())
    missing = flagged.join(partnered, "feature_cvterm_id", "left_anti")
    return missing.select(F.col("feature_cvterm_id").cast("string").alias("row_key"),
                          F.lit("with_gene").alias("rule"), F.col("evidence_code").alias("detail"))


def check_expression_qualifiers(expression: DataFrame, curation_list: DataFrame,
                                list_name: str = "expression_qualifiers") -> DataFrame:
    """Expression annotations whose qualifier, without surrounding white space, is not on the allowed list.

    Case matters.  Null and blank qualifiers are not reported.
    """
    allowed = list_ids(curation_list, list_name).select(F.col("id").alias("_q"))
    rows = expression.withColumn("_q", F.regexp_replace("qualifier", r"^\s+|\s+$", "")).filter(F.col("_q") != "")
    return rows.join(allowed, "_q", "left_anti").select(
        F.col("expression_id").cast("string").alias("row_key"), F.lit("expression_qualifier").alias("rule"),
        F.col("qualifier").alias("detail"))
