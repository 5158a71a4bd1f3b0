"""The derived views: every annotation fact credited to a gene, and its relatives.

``gene_annotations`` is the database's central table.  Annotations reach a
gene directly, through a transcript, through an allele in a genotype, through
a genotype interaction, or as a published gene-to-gene relationship.  The
plan here:

1. build a small feature-to-gene bridge from the feature graph
   (:func:`genoweave.operators.graph.gene_bridge`),
2. join the resolved annotations to it once for all four annotation paths,
3. pivot each property table once (one ``groupBy`` per owner kind) instead
   of one correlated lookup per column,
4. join the pivots, publications, genes and organisms to the narrow rows,
5. raise unique-mode conflicts only now, on rows that reach the output,
6. remove duplicates once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoweave.functions.columns import (first_year_anywhere, leading_year, pg_bool,
                                         prefixed_id)
from genoweave.operators import graph
from genoweave.operators.properties import owner_props, pivot_properties, resolve_unique
from genoweave.operators.terms import resolved_annotations
from genoweave.sources.tables import Warehouse

GENE_ANNOTATION_COLUMNS = [
    "gene_uniquename", "id", "pmid", "taxonid", "publication_community_curated",
    "annotation_date", "annotation_year", "session", "curator_name", "community_curated",
    "annotation_throughput_type", "evidence_code", "annotation_source", "source_file",
    "annotation_type",
]

# Property names read by the annotation branches, by pivot mode.
ANNOTATION_UNIQUE = {"date": "annotation_date", "canto_session": "session",
                     "community_curated": "community_curated", "evidence": "evidence_code",
                     "assigned_by": "annotation_source", "source_file": "source_file"}
ANNOTATION_ANY = {"annotation_throughput_type": "annotation_throughput_type"}
ANNOTATION_JOINED = {"curator_name": "curator_name"}

# Property names read by the relationship branch.
RELATIONSHIP_UNIQUE = {"date": "annotation_date", "canto_session": "session",
                       "source_database": "annotation_source", "source_file": "source_file"}
RELATIONSHIP_ANY = {"community_curated": "community_curated",
                    "annotation_throughput_type": "annotation_throughput_type"}
RELATIONSHIP_JOINED = {"curator_name": "curator_name"}

GENE_RELATIONSHIPS = ["interacts_genetically", "interacts_physically", "orthologous_to"]

ALL_BRANCHES = ("direct", "transcript", "genotype", "relationship", "genotype_interaction")


# ---------------------------------------------------------------------------
# Shared dimensions


def organism_taxon(prop: DataFrame) -> DataFrame:
    """``(organism_id, taxonid)``; a second property row on an organism is an error.

    Organisms are a fixed, small set, so the result is broadcast.
    """
    per_org = (prop.filter(F.col("owner") == "organism")
               .groupBy(F.col("owner_id").alias("organism_id"))
               .agg(F.min("value").alias("_taxon"), F.count(F.lit(1)).alias("_n")))
    return F.broadcast(per_org)


def resolve_taxon(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "taxonid",
        F.when(F.col("_n") > 1,
               F.raise_error(F.concat(F.lit("two taxon rows for organism "),
                                      F.col("organism_id").cast("string"))).cast("string"))
        .otherwise(F.col("_taxon"))).drop("_n", "_taxon")


def community_curated_flags(pub: DataFrame, prop: DataFrame, term: DataFrame) -> DataFrame:
    """Distinct ``(pub_id, flag)``: whether a curator-role value is exactly ``community``."""
    roles = owner_props(prop, term, "publication", ["canto_curator_role"])
    return (roles.join(pub.select(F.col("pub_id").alias("owner_id")), "owner_id", "left_semi")
            .select(F.col("owner_id").alias("pub_id"),
                    (F.col("value") == F.lit("community")).alias("flag"))
            .distinct())


def publication_flag(pub: DataFrame, prop: DataFrame, term: DataFrame) -> DataFrame:
    """One row per publication with curator roles: its single flag, or a conflict."""
    roles = owner_props(prop, term, "publication", ["canto_curator_role"])
    flag = F.col("value") == F.lit("community")
    per_pub = (roles.groupBy(F.col("owner_id").alias("pub_id"))
               .agg(F.max(F.when(flag.isNull(), 1).otherwise(0)).alias("_null"),
                    F.max(F.when(flag, 1).otherwise(0)).alias("_true"),
                    F.max(F.when(~flag, 1).otherwise(0)).alias("_false")))
    return per_pub.select(
        "pub_id",
        F.when(F.col("_true") == 1, F.lit(True)).when(F.col("_false") == 1, F.lit(False))
        .alias("publication_community_curated"),
        ((F.col("_null") + F.col("_true") + F.col("_false")) > 1).alias("publication_community_curated_conflict"))


def resolve_publication_flag(df: DataFrame) -> DataFrame:
    c = F.col("publication_community_curated_conflict")
    return df.withColumn(
        "publication_community_curated",
        F.when(c.isNotNull() & c,
               F.raise_error(F.concat(F.lit("mixed curator roles on publication "),
                                      F.col("pub_id").cast("string"))).cast("boolean"))
        .otherwise(F.col("publication_community_curated"))).drop("publication_community_curated_conflict")


def annotation_pivot(prop: DataFrame, term: DataFrame) -> DataFrame:
    names = list(ANNOTATION_UNIQUE) + list(ANNOTATION_ANY) + list(ANNOTATION_JOINED)
    rows = owner_props(prop, term, "annotation", names)
    return pivot_properties(rows, unique=ANNOTATION_UNIQUE, any_mode=ANNOTATION_ANY,
                            joined=ANNOTATION_JOINED)


def relationship_pivot(prop: DataFrame, term: DataFrame) -> DataFrame:
    names = list(RELATIONSHIP_UNIQUE) + list(RELATIONSHIP_ANY) + list(RELATIONSHIP_JOINED)
    rows = owner_props(prop, term, "relationship", names)
    return pivot_properties(rows, unique=RELATIONSHIP_UNIQUE, any_mode=RELATIONSHIP_ANY,
                            joined=RELATIONSHIP_JOINED,
                            any_values={"community_curated": pg_bool(F.col("value"), strict=False)})


UNIQUE_COLUMNS = ["annotation_date", "session", "community_curated", "evidence_code", "annotation_source",
                  "source_file"]


def owner_properties(prop: DataFrame, term: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """One property row per ``(owner_kind, owner_id)`` for annotations and relationships.

    Both pivots give the same columns, so the branches join one table.
    Relationship community flags are already reduced to the smallest
    boolean (as text, so the shared strict cast never fails on them) and
    have no evidence.
    """
    parts = []
    if "annotation" in kinds:
        parts.append(annotation_pivot(prop, term).withColumn("owner_kind", F.lit("annotation")))
    if "relationship" in kinds:
        rel = relationship_pivot(prop, term)
        cc = F.col("community_curated")
        parts.append(rel.select(
            "owner_id", "annotation_date", "annotation_date_conflict", "session", "session_conflict",
            F.when(cc, F.lit("true")).when(~cc, F.lit("false")).alias("community_curated"),
            F.lit(False).alias("community_curated_conflict"),
            F.lit(None).cast("string").alias("evidence_code"), F.lit(False).alias("evidence_code_conflict"),
            "annotation_source", "annotation_source_conflict", "source_file", "source_file_conflict",
            "annotation_throughput_type", "curator_name", F.lit("relationship").alias("owner_kind")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _finish(rows: DataFrame, wh: Warehouse, kinds: tuple[str, ...]) -> DataFrame:
    """Join properties, publication, gene and organism to the narrow rows of all branches.

    ``rows`` holds ``gene_feature_id, owner_kind, owner_id, pub_id, id, annotation_type``.
    Every dimension is joined once for all branches together.
    """
    genes = wh.feature.select(F.col("feature_id").alias("gene_feature_id"),
                              F.col("uniquename").alias("gene_uniquename"), "organism_id")
    pubs = wh.pub.select("pub_id", F.col("uniquename").alias("pmid")).join(
        publication_flag(wh.pub, wh.prop, wh.term), "pub_id", "left")
    out = (rows.join(pubs, "pub_id")
           .join(genes, "gene_feature_id")
           .join(owner_properties(wh.prop, wh.term, kinds), ["owner_kind", "owner_id"], "left")
           .join(organism_taxon(wh.prop), "organism_id", "left"))
    out = out.withColumn("_owner_key", F.concat_ws(" ", "owner_kind", F.col("owner_id").cast("string")))
    out = resolve_unique(out, UNIQUE_COLUMNS, "gene_annotations")
    out = resolve_publication_flag(resolve_taxon(out))
    return out.select(
        "gene_uniquename", "id", "pmid", "taxonid", "publication_community_curated",
        "annotation_date", leading_year(F.col("annotation_date")).alias("annotation_year"),
        "session", F.coalesce(F.col("curator_name"), F.lit("")).alias("curator_name"),
        pg_bool(F.col("community_curated"), strict=True, what="community_curated").alias("community_curated"),
        "annotation_throughput_type", "evidence_code", "annotation_source", "source_file", "annotation_type")


def _annotation_branch_rows(wh: Warehouse, paths: tuple[str, ...],
                            resolved: DataFrame | None = None) -> DataFrame:
    resolved = resolved if resolved is not None else resolved_annotations(wh.annotation, wh.term, wh.term_edge)
    bridge = graph.gene_bridge(wh.feature, wh.feature_edge, wh.term, paths)
    narrow = resolved.select("feature_cvterm_id", "feature_id", "pub_id", "base_cv_name")
    gi = F.col("path") == F.lit(graph.BRIDGE_GENOTYPE_INTERACTION)
    return (narrow.join(bridge, "feature_id")
            .select("gene_feature_id", F.lit("annotation").alias("owner_kind"),
                    F.col("feature_cvterm_id").alias("owner_id"), "pub_id",
                    F.when(gi, prefixed_id("FT:", F.col("feature_id")))
                    .otherwise(prefixed_id("FC:", F.col("feature_cvterm_id"))).alias("id"),
                    F.when(gi, F.lit("interacts_genetically"))
                    .otherwise(F.col("base_cv_name")).alias("annotation_type")))


def _relationship_rows(wh: Warehouse) -> DataFrame:
    """Published interactions and orthologies, credited to each end that is a gene."""
    edges = graph.edges_of_type(wh.feature_edge, wh.term, GENE_RELATIONSHIPS)
    genes = graph.features_of_type(wh.feature, wh.term, "gene").select(
        F.col("feature_id").alias("gene_feature_id"))
    ends = (edges.select("feature_relationship_id", "type_name", "pub_ids",
                         F.explode(F.array("subject_id", "object_id")).alias("gene_feature_id"))
            .join(genes, "gene_feature_id", "left_semi"))
    return (ends.select("gene_feature_id", "feature_relationship_id", "type_name",
                        F.explode("pub_ids").alias("pub_id"))
            .distinct()
            .select("gene_feature_id", F.lit("relationship").alias("owner_kind"),
                    F.col("feature_relationship_id").alias("owner_id"), "pub_id",
                    prefixed_id("FR:", F.col("feature_relationship_id")).alias("id"),
                    F.col("type_name").alias("annotation_type")))


def _gene_annotation_rows(wh: Warehouse, branches: tuple[str, ...], resolved: DataFrame | None = None) -> DataFrame:
    """The rows of the chosen branches, as often as something gives them.

    The branches are unioned as narrow key rows first; properties,
    publications, genes and organisms are then joined once.
    """
    paths = tuple(b for b in branches if b != "relationship")
    parts, kinds = [], []
    if paths:
        parts.append(_annotation_branch_rows(wh, paths, resolved))
        kinds.append("annotation")
    if "relationship" in branches:
        parts.append(_relationship_rows(wh))
        kinds.append("relationship")
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return _finish(rows, wh, tuple(kinds))


def gene_annotations(wh: Warehouse, branches: tuple[str, ...] = ALL_BRANCHES,
                     resolved: DataFrame | None = None) -> DataFrame:
    """Distinct union of the chosen gene-annotation branches.

    ``resolved`` may be a stored copy of ``resolved_annotations`` so a refresh
    reads its written input instead of recomputing it.
    """
    return _gene_annotation_rows(wh, branches, resolved).distinct()


def gene_annotation_support(wh: Warehouse, branches: tuple[str, ...] = ALL_BRANCHES) -> DataFrame:
    """``gene_annotations`` with ``support``: how many resolved annotations and relationships give each row.

    Every annotation's support is its own, so that of changed annotations can
    be taken off and added without looking at the others.
    """
    return (_gene_annotation_rows(wh, branches).groupBy(*GENE_ANNOTATION_COLUMNS)
            .agg(F.count(F.lit(1)).alias("support")))


def gene_annotation_keys(wh: Warehouse) -> DataFrame:
    """Distinct ``(gene_feature_id, annotation_type, id, pub_id)`` of all gene annotations, by gene id."""
    keys = ["gene_feature_id", "annotation_type", "id", "pub_id"]
    paths = tuple(b for b in ALL_BRANCHES if b != "relationship")
    return _annotation_branch_rows(wh, paths).select(*keys).unionByName(
        _relationship_rows(wh).select(*keys)).distinct()


def annotation_summary(gene_ann: DataFrame) -> DataFrame:
    """``gene_annotations`` without the gene, so shared annotations count once."""
    return gene_ann.drop("gene_uniquename").distinct()


# ---------------------------------------------------------------------------
# Genes per publication


def genes_per_publication(wh: Warehouse) -> DataFrame:
    """Genes each publication curated, with the curation session.

    Reads unresolved annotations over the transcript and genotype paths, and
    interactions (not orthologies) crediting either end that is a gene.
    """
    bridge = graph.gene_bridge(wh.feature, wh.feature_edge, wh.term,
                               (graph.BRIDGE_TRANSCRIPT, graph.BRIDGE_GENOTYPE))
    genes = wh.feature.select(F.col("feature_id").alias("gene_feature_id"),
                              F.col("uniquename").alias("gene_uniquename"))
    pubs = wh.pub.select("pub_id", F.col("uniquename").alias("pmid"))

    ann_session = pivot_properties(owner_props(wh.prop, wh.term, "annotation", ["canto_session"]),
                                   unique={"canto_session": "session"}) \
        .withColumnRenamed("owner_id", "feature_cvterm_id")
    ann_rows = (wh.annotation.select("feature_cvterm_id", "feature_id", "pub_id")
                .join(bridge.select("feature_id", "gene_feature_id").distinct(), "feature_id")
                .join(pubs, "pub_id").join(genes, "gene_feature_id")
                .join(ann_session, "feature_cvterm_id", "left")
                .withColumn("_owner_key", F.col("feature_cvterm_id")))
    ann_rows = resolve_unique(ann_rows, ["session"], "genes_per_publication") \
        .select("gene_uniquename", "pmid", "session")

    rel_session = pivot_properties(owner_props(wh.prop, wh.term, "relationship", ["canto_session"]),
                                   unique={"canto_session": "session"}) \
        .withColumnRenamed("owner_id", "feature_relationship_id")
    edges = graph.edges_of_type(wh.feature_edge, wh.term, ["interacts_genetically", "interacts_physically"])
    gene_ids = graph.features_of_type(wh.feature, wh.term, "gene").select(
        F.col("feature_id").alias("gene_feature_id"))
    rel_rows = (edges.select("feature_relationship_id", "pub_ids",
                             F.explode(F.array("subject_id", "object_id")).alias("gene_feature_id"))
                .join(gene_ids, "gene_feature_id", "left_semi")
                .select("feature_relationship_id", "gene_feature_id", F.explode("pub_ids").alias("pub_id"))
                .join(pubs, "pub_id").join(genes, "gene_feature_id")
                .join(rel_session, "feature_relationship_id", "left")
                .withColumn("_owner_key", F.col("feature_relationship_id")))
    rel_rows = resolve_unique(rel_rows, ["session"], "genes_per_publication") \
        .select("gene_uniquename", "pmid", "session")
    return ann_rows.unionByName(rel_rows).distinct()


# ---------------------------------------------------------------------------
# Genotype, allele, gene and transcript paths


def genotype_gene_transcripts(wh: Warehouse) -> DataFrame:
    """Every genotype-allele-gene-transcript chain; repeated edges repeat rows."""
    f = wh.feature.select("feature_id", "type_id", "uniquename", "name")
    genotype = graph.features_of_type(f, wh.term, "genotype").select(
        F.col("feature_id").alias("genotype_feature_id"), F.col("uniquename").alias("genotype_uniquename"))
    allele = graph.features_of_type(f, wh.term, "allele").select(
        F.col("feature_id").alias("allele_feature_id"), F.col("uniquename").alias("allele_uniquename"),
        F.col("name").alias("allele_name"))
    gene = graph.features_of_type(f, wh.term, "gene").select(
        F.col("feature_id").alias("gene_feature_id"), F.col("uniquename").alias("gene_uniquename"),
        F.col("name").alias("gene_name"))
    mrna = f.select(F.col("feature_id").alias("mrna_feature_id"), F.col("uniquename").alias("mrna_uniquename"))
    part_of = graph.edges_of_type(wh.feature_edge, wh.term, ["part_of"]).select("subject_id", "object_id")
    instance_of = graph.edges_of_type(wh.feature_edge, wh.term, ["instance_of"]).select("subject_id", "object_id")
    return (genotype
            .join(part_of.select(F.col("object_id").alias("genotype_feature_id"),
                                 F.col("subject_id").alias("allele_feature_id")), "genotype_feature_id")
            .join(allele, "allele_feature_id")
            .join(instance_of.select(F.col("subject_id").alias("allele_feature_id"),
                                     F.col("object_id").alias("gene_feature_id")), "allele_feature_id")
            .join(gene, "gene_feature_id")
            .join(part_of.select(F.col("object_id").alias("gene_feature_id"),
                                 F.col("subject_id").alias("mrna_feature_id")), "gene_feature_id")
            .join(mrna, "mrna_feature_id")
            .select("genotype_uniquename", "genotype_feature_id", "allele_uniquename", "allele_name",
                    "allele_feature_id", "gene_feature_id", "gene_uniquename", "gene_name",
                    "mrna_feature_id", "mrna_uniquename"))


# ---------------------------------------------------------------------------
# Publication curation summary

MILESTONES = ["added", "first_sent_to_curator", "first_approved", "session_accepted",
              "session_submitted", "approved"]
PUBLICATION_TEXT = ["canto_session", "canto_curator_name", "canto_triage_status",
                    "canto_annotation_status", "canto_curator_role", "canto_approver_name",
                    "pubmed_publication_date"]
PUBLICATION_DATES = ["pubmed_electronic_publication_date", "pubmed_entrez_date"]


def publication_curation_summary(wh: Warehouse) -> DataFrame:
    """One row per ``PMID:`` publication with milestones, statuses, dates and years.

    All properties come from one pivot of the publication properties; each
    column takes the smallest value of its name.
    """
    milestone_cols = [f"canto_{m}_date" for m in MILESTONES]
    names = PUBLICATION_TEXT + milestone_cols + PUBLICATION_DATES
    rows = owner_props(wh.prop, wh.term, "publication", names)
    pivot = pivot_properties(rows, any_mode={n: n for n in names}).withColumnRenamed("owner_id", "pub_id")
    pubs = wh.pub.filter(F.col("uniquename").startswith("PMID:")).select("pub_id", F.col("uniquename").alias("pmid"))
    p = pubs.join(pivot, "pub_id", "left")
    electronic = F.col("pubmed_electronic_publication_date").cast("date")
    entrez = F.col("pubmed_entrez_date").cast("date")
    earliest = (F.when(entrez.isNull(), F.lit(None).cast("date"))
                .when(electronic.isNotNull() & (electronic < entrez), electronic)
                .otherwise(entrez))
    cols: list[Column] = [F.col("pmid"), F.col("canto_session")]
    cols += [F.col(c).cast("timestamp_ntz").alias(c) for c in milestone_cols]
    cols += [F.col(c) for c in ["canto_curator_name", "canto_triage_status", "canto_annotation_status",
                                "canto_curator_role", "canto_approver_name", "pubmed_publication_date"]]
    cols += [electronic.alias("pubmed_electronic_publication_date"), entrez.alias("pubmed_entrez_date"),
             first_year_anywhere(F.col("pubmed_publication_date")).alias("pubmed_publication_year"),
             earliest.alias("pubmed_earliest_date")]
    cols += [F.year(F.col(f"canto_{m}_date").cast("timestamp_ntz")).alias(f"canto_{m}_year") for m in MILESTONES]
    return p.select(*cols)
