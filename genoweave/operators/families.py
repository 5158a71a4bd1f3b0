"""Protein families, told by the domains that proteins are made of."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoweave.operators.genome_records import SPECIES_TAG_PREFIX
from genoweave.sources.gaf import read_id_map


def protein_genes(features: DataFrame, id_alias: DataFrame, prefix: str = SPECIES_TAG_PREFIX) -> DataFrame:
    """``(protein_id, gene_id)`` of the coding features that name a protein and a locus tag; the first of each counts.

    Tags with the species prefix are replaced by gene ids from the identifier
    map; one that is not mapped is an error.
    """
    def first(name: str) -> F.Column:
        return F.get(F.col("qualifiers")[name], 0)

    coding = features.filter(F.col("feature_type") == "CDS").select(
        first("protein_id").alias("protein_id"), first("locus_tag").alias("tag")).dropna().distinct()
    prefixed = F.col("tag").contains(prefix)
    tagged = coding.filter(prefixed).withColumn("alias", F.regexp_extract("tag", f"{prefix}(.*)$", 1))
    unmapped = F.coalesce("gene_id", F.lit("")).isin("", "0")
    mapped = tagged.join(read_id_map(id_alias), "alias", "left").select("protein_id", F.when(
        unmapped, F.raise_error(F.concat(F.lit("unmapped locus tag: "), "alias")).cast("string")).otherwise(F.col("gene_id"))
        .alias("gene_id"))
    return coding.filter(~prefixed).select("protein_id", F.col("tag").alias("gene_id")).unionByName(mapped).distinct()


def domain_families(proteins: DataFrame, domains: DataFrame) -> DataFrame:
    """Genes by the domain make-up of their proteins: ``domain_ids``, ``gene_ids`` and ``n_genes``.

    ``proteins`` has ``(protein_id, gene_id)``, ``domains`` one row per hit.  A
    make-up lists the domains in the order of their places in the protein, a
    repeated domain once for each place.
    """
    hits = domains.select("protein_id", F.struct("start", "end", "domain_id").alias("hit")).distinct()
    makeup = hits.join(proteins.select("protein_id").distinct(), "protein_id", "left_semi").groupBy("protein_id").agg(
        F.transform(F.array_sort(F.collect_list("hit")), lambda h: h["domain_id"]).alias("domain_ids"))
    return (proteins.join(makeup, "protein_id").select("domain_ids", "gene_id").distinct()
            .groupBy("domain_ids").agg(F.array_sort(F.collect_list("gene_id")).alias("gene_ids"))
            .select("domain_ids", "gene_ids", F.size("gene_ids").cast("bigint").alias("n_genes")))
