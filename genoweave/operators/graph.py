"""Typed feature vertices and edges, and the feature-to-gene bridge.

Features and their relationships carry a ``type_id``; views select them by
type *name*, which may map to several ids.  These helpers join each type
name once against a broadcast lookup of the few type terms involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoweave.functions.columns import type_terms

BRIDGE_DIRECT = "direct"
BRIDGE_TRANSCRIPT = "transcript"
BRIDGE_GENOTYPE = "genotype"
BRIDGE_GENOTYPE_INTERACTION = "genotype_interaction"


def features_of_type(feature: DataFrame, term: DataFrame, name: str) -> DataFrame:
    return feature.join(type_terms(term, [name]).select("type_id"), "type_id", "left_semi")


def rna_features(feature: DataFrame, term: DataFrame) -> DataFrame:
    """Features whose type name ends with ``RNA`` (case-sensitive)."""
    rna_types = F.broadcast(term.filter(F.col("name").endswith("RNA")).select(F.col("cvterm_id").alias("type_id")))
    return feature.join(rna_types, "type_id", "left_semi")


def edges_of_type(feature_edge: DataFrame, term: DataFrame, names: list[str]) -> DataFrame:
    """Edges whose type has one of ``names``, with the name as ``type_name``."""
    return feature_edge.join(type_terms(term, names), "type_id")


def gene_bridge(feature: DataFrame, feature_edge: DataFrame, term: DataFrame,
                paths: tuple[str, ...] = (BRIDGE_DIRECT, BRIDGE_TRANSCRIPT, BRIDGE_GENOTYPE,
                                          BRIDGE_GENOTYPE_INTERACTION)) -> DataFrame:
    """Distinct ``(feature_id, gene_feature_id, path)``: which gene an annotated feature credits.

    * direct: a gene that is the object of at least one ``part_of`` edge,
    * transcript: a feature whose type name ends in ``RNA`` that is ``part_of`` a gene,
    * genotype: a feature G where an allele A is ``part_of`` G and ``instance_of`` a gene,
    * genotype_interaction: a ``genotype_interaction`` feature linked (either
      direction) by ``interaction_genotype_a``/``_b`` to a genotype as above.

    The bridge is built from the feature graph only, so it is small next to
    the annotations it is joined with.
    """
    genes = features_of_type(feature, term, "gene").select(F.col("feature_id").alias("gene_feature_id"))
    part_of = edges_of_type(feature_edge, term, ["part_of"]).select("subject_id", "object_id")
    instance_of = edges_of_type(feature_edge, term, ["instance_of"]).select("subject_id", "object_id")

    parts = []
    if BRIDGE_DIRECT in paths:
        with_child = genes.join(part_of.select(F.col("object_id").alias("gene_feature_id")),
                                "gene_feature_id", "left_semi")
        parts.append(with_child.select(F.col("gene_feature_id").alias("feature_id"), "gene_feature_id",
                                       F.lit(BRIDGE_DIRECT).alias("path")))
    if BRIDGE_TRANSCRIPT in paths:
        rna = rna_features(feature, term).select(F.col("feature_id").alias("subject_id"))
        tx = (part_of.join(rna, "subject_id", "left_semi")
              .join(genes, F.col("object_id") == F.col("gene_feature_id"))
              .select(F.col("subject_id").alias("feature_id"), "gene_feature_id",
                      F.lit(BRIDGE_TRANSCRIPT).alias("path")))
        parts.append(tx)
    genotype_gene = None
    if BRIDGE_GENOTYPE in paths or BRIDGE_GENOTYPE_INTERACTION in paths:
        allele_gene = (instance_of.join(genes, F.col("object_id") == F.col("gene_feature_id"))
                       .select(F.col("subject_id").alias("allele_id"), "gene_feature_id"))
        allele_genotype = part_of.select(F.col("subject_id").alias("allele_id"),
                                         F.col("object_id").alias("genotype_id"))
        genotype_gene = (allele_genotype.join(allele_gene, "allele_id")
                         .select("genotype_id", "gene_feature_id").distinct())
    if BRIDGE_GENOTYPE in paths:
        parts.append(genotype_gene.select(F.col("genotype_id").alias("feature_id"), "gene_feature_id",
                                          F.lit(BRIDGE_GENOTYPE).alias("path")))
    if BRIDGE_GENOTYPE_INTERACTION in paths:
        interactions = features_of_type(feature, term, "genotype_interaction").select(
            F.col("feature_id").alias("interaction_id"))
        links = edges_of_type(feature_edge, term, ["interaction_genotype_a", "interaction_genotype_b"])
        either = (links.select(F.col("subject_id").alias("genotype_id"), F.col("object_id").alias("interaction_id"))
                  .unionByName(links.select(F.col("object_id").alias("genotype_id"),
                                            F.col("subject_id").alias("interaction_id"))))
        gi = (either.join(interactions, "interaction_id", "left_semi")
              .join(genotype_gene, "genotype_id")
              .select(F.col("interaction_id").alias("feature_id"), "gene_feature_id",
                      F.lit(BRIDGE_GENOTYPE_INTERACTION).alias("path")))
        parts.append(gi)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def credited_genes(feature: DataFrame, feature_edge: DataFrame, term: DataFrame,
                   paths: tuple[str, ...] = (BRIDGE_TRANSCRIPT, BRIDGE_GENOTYPE,
                                             BRIDGE_GENOTYPE_INTERACTION)) -> DataFrame:
    """``(feature_id, gene_feature_id, organism_id)``: every gene for itself, and the genes of features on ``paths``."""
    genes = features_of_type(feature, term, "gene").select(F.col("feature_id").alias("gene_feature_id"), "organism_id")
    others = gene_bridge(feature, feature_edge, term, paths)
    return (others.select("feature_id", "gene_feature_id").distinct()
            .unionByName(genes.select(F.col("gene_feature_id").alias("feature_id"), "gene_feature_id"))
            .join(genes, "gene_feature_id").select("feature_id", "gene_feature_id", "organism_id"))


def orthologs(feature: DataFrame, feature_edge: DataFrame, term: DataFrame) -> DataFrame:
    """Distinct ``(gene_id, ortholog_id)`` of genes of different organisms, each pair in both directions."""
    genes = features_of_type(feature, term, "gene").select("feature_id", "organism_id")
    ends = edges_of_type(feature_edge, term, ["orthologous_to"]).select("subject_id", "object_id")
    pairs = (ends.join(genes.toDF("subject_id", "_subject_organism"), "subject_id")
             .join(genes.toDF("object_id", "_object_organism"), "object_id")
             .filter("_subject_organism != _object_organism"))
    return (pairs.select(F.col("subject_id").alias("gene_id"), F.col("object_id").alias("ortholog_id"))
            .unionByName(pairs.select(F.col("object_id").alias("gene_id"), F.col("subject_id").alias("ortholog_id")))
            .distinct())
