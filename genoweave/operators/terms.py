"""Term resolution: extension terms, their base terms and their relations.

An annotation extension is stored as a composed term in a dedicated
vocabulary; the composed term is an ``is_a`` child of the term it extends.
Views report each annotation against its base term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoweave.functions.columns import type_terms

EXTENSION_VOCABULARY = "annotation extension terms"

RESOLVED_COLUMNS = ["feature_cvterm_id", "feature_id", "pub_id", "base_cvterm_name",
                    "base_cvterm_id", "base_cv_name", "cvterm_name", "cvterm_id"]


def extension_parents(term: DataFrame, term_edge: DataFrame,
                      vocabulary: str = EXTENSION_VOCABULARY) -> DataFrame:
    """Child-to-base dimension: one row per ``is_a`` edge out of an extension term.

    Repeated edges stay repeated, so the dimension has the multiplicity the
    view needs.  It grows with the extension vocabulary, not with annotations.
    """
    ext = term.filter(F.col("cv_name") == vocabulary) \
        .select(F.col("cvterm_id").alias("subject_id"), F.col("name").alias("cvterm_name"))
    is_a = term_edge.join(type_terms(term, ["is_a"]), "type_id").select("subject_id", "object_id")
    parent = term.select(F.col("cvterm_id").alias("object_id"),
                         F.col("name").alias("base_cvterm_name"),
                         F.col("cv_name").alias("base_cv_name"))
    return (ext.join(is_a, "subject_id").join(parent, "object_id")
            .select(F.col("subject_id").alias("cvterm_id"), "cvterm_name",
                    F.col("object_id").alias("base_cvterm_id"), "base_cvterm_name",
                    "base_cv_name"))


def extended_annotations(annotation: DataFrame, term: DataFrame, term_edge: DataFrame,
                         vocabulary: str = EXTENSION_VOCABULARY) -> DataFrame:
    """Annotations to extension terms, one row per direct ``is_a`` parent (one hop)."""
    dim = extension_parents(term, term_edge, vocabulary)
    return (annotation.select("feature_cvterm_id", "feature_id", "pub_id", "cvterm_id")
            .join(dim, "cvterm_id")
            .select(*RESOLVED_COLUMNS))


def plain_annotations(annotation: DataFrame, term: DataFrame,
                      vocabulary: str = EXTENSION_VOCABULARY) -> DataFrame:
    """Annotations to ordinary terms; the annotated term is its own base."""
    t = term.filter(F.col("cv_name") != vocabulary) \
        .select("cvterm_id", F.col("name").alias("cvterm_name"), F.col("cv_name").alias("base_cv_name"))
    return (annotation.select("feature_cvterm_id", "feature_id", "pub_id", "cvterm_id")
            .join(t, "cvterm_id")
            .select("feature_cvterm_id", "feature_id", "pub_id",
                    F.col("cvterm_name").alias("base_cvterm_name"),
                    F.col("cvterm_id").alias("base_cvterm_id"), "base_cv_name",
                    "cvterm_name", "cvterm_id"))


def resolved_annotations(annotation: DataFrame, term: DataFrame, term_edge: DataFrame,
                         vocabulary: str = EXTENSION_VOCABULARY) -> DataFrame:
    """Distinct union of extended and plain annotations."""
    return (plain_annotations(annotation, term, vocabulary)
            .unionByName(extended_annotations(annotation, term, term_edge, vocabulary))
            .distinct())


def extension_relations(term: DataFrame, term_edge: DataFrame, prop: DataFrame,
                        vocabulary: str = "phenotype",
                        prefix: str = "annotation_extension_relation-") -> DataFrame:
    """Text-valued and term-valued extensions of terms that extend ``vocabulary``.

    Subjects are terms with an ``is_a`` edge into the vocabulary.  Text
    values come from term properties named ``prefix + relation``; term
    values from edges of any type out of a subject into the vocabulary.
    Repeated rows are kept.
    """
    in_vocab = term.filter(F.col("cv_name") == vocabulary).select(F.col("cvterm_id").alias("object_id"))
    is_a = term_edge.join(type_terms(term, ["is_a"]), "type_id")
    subjects = is_a.join(in_vocab, "object_id", "left_semi").select("subject_id").distinct()

    prop_types = F.broadcast(term.filter(F.col("name").startswith(prefix))
                             .select(F.col("cvterm_id").alias("type_id"),
                                     F.col("name").alias("type_name")))
    text_values = (prop.filter(F.col("owner") == "term")
                   .join(prop_types, "type_id")
                   .join(subjects, F.col("owner_id") == F.col("subject_id"), "left_semi")
                   .select(F.col("owner_id").alias("cvterm_id"),
                           F.expr(f"substring(type_name, {len(prefix) + 1})").alias("rel_name"),
                           "value"))

    rel_names = term.select(F.col("cvterm_id").alias("type_id"), F.col("name").alias("rel_name"))
    obj = term.filter(F.col("cv_name") == vocabulary) \
        .select(F.col("cvterm_id").alias("object_id"), F.col("name").alias("value"))
    term_values = (term_edge.join(subjects, "subject_id", "left_semi")
                   .join(obj, "object_id")
                   .join(rel_names, "type_id")
                   .select(F.col("subject_id").alias("cvterm_id"), "rel_name", "value"))
    return text_values.unionByName(term_values)


def normalize_vocabulary_names(term: DataFrame) -> DataFrame:
    """Every ``mondo/...`` vocabulary becomes ``mondo``."""
    return term.select("cvterm_id",
                       F.when(F.col("cv_name").startswith("mondo/"), F.lit("mondo"))
                       .otherwise(F.col("cv_name")).alias("cv_name"))
