"""Named jobs: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding one Parquet dataset per stored table (see
:mod:`genoweave.sources.tables`).  Each function reads the tables it needs,
runs the job with its default parameters and returns the result DataFrame.
Jobs whose output is a stored table write it first (under the session's
output folder, see :mod:`genoweave.session`) and return the written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoweave.operators import (annotation_lines, curation, evidence, genome_records,
                                 terms, views)
from genoweave.operators import families, graph, properties, reference_data, releases
from genoweave.plans import builds
from genoweave.sources import fetched_records, gaf, genome, ontologies
from genoweave.sources.tables import read_table, read_warehouse


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# ---------------------------------------------------------------------------
# Curation lists and annotation lines


def drop_blocked_terms(spark, data_dir):
    return annotation_lines.drop_blocked_terms(_t(spark, data_dir, "gaf_line"),
                                               _t(spark, data_dir, "curation_list"))


def drop_blocked_mappings(spark, data_dir):
    return annotation_lines.drop_blocked_mappings(_t(spark, data_dir, "gaf_line"),
                                                  _t(spark, data_dir, "curation_list"))


def split_extensions(spark, data_dir):
    return annotation_lines.split_extensions(_t(spark, data_dir, "gaf_line")) \
        .select(*annotation_lines.EXTENSION_COLUMNS)


def rewrite_extension_relations(spark, data_dir):
    ext = annotation_lines.split_extensions(_t(spark, data_dir, "gaf_line"))
    return annotation_lines.rewrite_extension_relations(ext).select(*annotation_lines.EXTENSION_COLUMNS)


def check_duplicate_extensions(spark, data_dir):
    ext = annotation_lines.split_extensions(_t(spark, data_dir, "gaf_line"))
    return annotation_lines.check_duplicate_extensions(annotation_lines.rewrite_extension_relations(ext))


def classify_evidence(spark, data_dir):
    return evidence.classify_evidence(_t(spark, data_dir, "prop"), _t(spark, data_dir, "term"))


def check_with_gene(spark, data_dir):
    return evidence.check_with_gene(_t(spark, data_dir, "annotation"), _t(spark, data_dir, "prop"),
                                    _t(spark, data_dir, "term"), _t(spark, data_dir, "feature"))


def map_evidence_to_eco(spark, data_dir):
    return evidence.map_evidence_to_eco(_t(spark, data_dir, "prop"), _t(spark, data_dir, "term"))


def read_gaf(spark, data_dir):
    return gaf.read_gaf(_t(spark, data_dir, "gaf_line"))


def read_id_map(spark, data_dir):
    return gaf.read_id_map(_t(spark, data_dir, "id_alias"))


def filter_taxon(spark, data_dir):
    return annotation_lines.filter_taxon(_t(spark, data_dir, "gaf_line"))


def resolve_gene_ids(spark, data_dir):
    return annotation_lines.resolve_gene_ids(_t(spark, data_dir, "gaf_line"), _t(spark, data_dir, "id_alias"))


def apply_gaf_options(spark, data_dir):
    return annotation_lines.apply_gaf_options(_t(spark, data_dir, "gaf_line"))


def qualifier_flags(spark, data_dir):
    return annotation_lines.qualifier_flags(_t(spark, data_dir, "gaf_line"))


def stamp_provenance(spark, data_dir):
    return annotation_lines.stamp_provenance(_t(spark, data_dir, "gaf_line"))


def load_annotations(spark, data_dir):
    return builds.load_annotation_lines(spark, _t(spark, data_dir, "gaf_line"), _t(spark, data_dir, "feature"),
                                        _t(spark, data_dir, "term"), _t(spark, data_dir, "pub"))["properties"]


def annotation_load(spark, data_dir):
    return builds.load_annotation_lines(spark, _t(spark, data_dir, "gaf_line"), _t(spark, data_dir, "feature"),
                                        _t(spark, data_dir, "term"), _t(spark, data_dir, "pub"))["lines"]


def gaf_preparation(spark, data_dir):
    return builds.prepare_gaf_files(spark, _t(spark, data_dir, "gaf_line"), _t(spark, data_dir, "id_alias"))


def compare_annotation_release(spark, data_dir):
    return releases.compare_annotation_release(read_warehouse(spark, data_dir), _t(spark, data_dir, "gaf_line"))


def curation_rejects(spark, data_dir):
    return builds.curation_rejects(spark, data_dir)


def incremental_annotation_load(spark, data_dir):
    from genoweave.streaming import annotation_stream
    return annotation_stream.load_directory_once(spark, data_dir)


# ---------------------------------------------------------------------------
# Genome records


def filter_record_lines(spark, data_dir):
    return genome_records.filter_record_lines(_t(spark, data_dir, "genome_line"))


def first_accession(spark, data_dir):
    return genome_records.first_accession(_t(spark, data_dir, "genome_line"))


def assign_feature_blocks(spark, data_dir):
    return genome.assign_feature_blocks(_t(spark, data_dir, "genome_line"))


def filter_feature_types(spark, data_dir):
    return genome_records.filter_feature_types(_t(spark, data_dir, "genome_line"))


def attach_continuations(spark, data_dir):
    return genome_records.attach_continuations(_t(spark, data_dir, "genome_line"))


def normalize_qualifiers(spark, data_dir):
    return genome_records.normalize_qualifiers(_t(spark, data_dir, "genome_line"))


def map_locus_tags(spark, data_dir):
    return genome_records.map_locus_tags(_t(spark, data_dir, "genome_line"), _t(spark, data_dir, "id_alias"))


def genome_record_cleaning(spark, data_dir):
    return builds.clean_genome_files(spark, _t(spark, data_dir, "genome_line"), _t(spark, data_dir, "id_alias"))


def read_genome_features(spark, data_dir):
    return genome.read_genome_features(_t(spark, data_dir, "genome_line"))


def read_sequences(spark, data_dir):
    return genome.read_sequences(_t(spark, data_dir, "genome_line"))


def _features_and_chunks(spark, data_dir):
    lines = _t(spark, data_dir, "genome_line")
    return genome.read_genome_features(lines), genome.read_sequences(lines)


# ---------------------------------------------------------------------------
# Views and reports


def extended_annotations(spark, data_dir):
    wh = read_warehouse(spark, data_dir)
    return terms.extended_annotations(wh.annotation, wh.term, wh.term_edge)


def plain_annotations(spark, data_dir):
    wh = read_warehouse(spark, data_dir)
    return terms.plain_annotations(wh.annotation, wh.term)


def resolved_annotations(spark, data_dir):
    wh = read_warehouse(spark, data_dir)
    return terms.resolved_annotations(wh.annotation, wh.term, wh.term_edge)


def gene_annotations_direct(spark, data_dir):
    return views.gene_annotations(read_warehouse(spark, data_dir), ("direct",))


def gene_annotations_via_transcript(spark, data_dir):
    return views.gene_annotations(read_warehouse(spark, data_dir), ("transcript",))


def gene_annotations_via_genotype(spark, data_dir):
    return views.gene_annotations(read_warehouse(spark, data_dir), ("genotype",))


def gene_annotations_via_relationship(spark, data_dir):
    return views.gene_annotations(read_warehouse(spark, data_dir), ("relationship",))


def gene_annotations_via_genotype_interaction(spark, data_dir):
    return views.gene_annotations(read_warehouse(spark, data_dir), ("genotype_interaction",))


def gene_annotations(spark, data_dir):
    return builds.write_view(spark, "gene_annotations", views.gene_annotations(read_warehouse(spark, data_dir)))


def annotation_summary(spark, data_dir):
    return views.annotation_summary(views.gene_annotations(read_warehouse(spark, data_dir)))


def genes_per_publication(spark, data_dir):
    return builds.write_view(spark, "genes_per_publication",
                             views.genes_per_publication(read_warehouse(spark, data_dir)))


def extension_relations(spark, data_dir):
    wh = read_warehouse(spark, data_dir)
    return terms.extension_relations(wh.term, wh.term_edge, wh.prop)


def genotype_gene_transcripts(spark, data_dir):
    return views.genotype_gene_transcripts(read_warehouse(spark, data_dir))


def publication_curation_summary(spark, data_dir):
    return builds.write_view(spark, "publication_curation_summary",
                             views.publication_curation_summary(read_warehouse(spark, data_dir)))


def community_curated_flags(spark, data_dir):
    wh = read_warehouse(spark, data_dir)
    return views.community_curated_flags(wh.pub, wh.prop, wh.term)


def normalize_vocabulary_names(spark, data_dir):
    return terms.normalize_vocabulary_names(_t(spark, data_dir, "term"))


def refresh_views(spark, data_dir):
    return builds.refresh_views(spark, read_warehouse(spark, data_dir))


def stage_snapshot(spark, data_dir):
    return builds.stage_snapshot(spark, read_warehouse(spark, data_dir).tables(),
                                 build_id="manual", stage="warehouse")


def filter_changes(spark, data_dir):
    return builds.filter_changes(spark, read_warehouse(spark, data_dir))


def nightly_build(spark, data_dir):
    return builds.nightly_build(spark, data_dir)


# ---------------------------------------------------------------------------
# Roles of genes


# ---------------------------------------------------------------------------
# Ontology and curation filters


def ontology_closure(spark, data_dir):
    closure = curation.ontology_closure(_t(spark, data_dir, "term"), _t(spark, data_dir, "term_edge"))
    return builds.write_view(spark, "ontology_closure", closure)


def propagated_annotations(spark, data_dir):
    wh = read_warehouse(spark, data_dir)
    closure = curation.ontology_closure(wh.term, wh.term_edge)
    return curation.propagated_annotations(wh.annotation, closure)


def term_gene_counts(spark, data_dir):
    wh = read_warehouse(spark, data_dir)
    closure = curation.ontology_closure(wh.term, wh.term_edge)
    return curation.term_gene_counts(wh.annotation, closure)


def approx_term_gene_counts(spark, data_dir):
    wh = read_warehouse(spark, data_dir)
    closure = curation.ontology_closure(wh.term, wh.term_edge)
    return curation.approx_term_gene_counts(wh.annotation, closure)


def approx_propagated_counts_by_taxon(spark, data_dir):
    wh = read_warehouse(spark, data_dir)
    taxa = properties.owner_props(wh.prop, wh.term, "organism", ["taxon_id"])
    return curation.approx_gene_counts_by_organism(
        wh.annotation, curation.ontology_closure(wh.term, wh.term_edge),
        graph.credited_genes(wh.feature, wh.feature_edge, wh.term),
        taxa.select(F.col("owner_id").alias("organism_id"), "value"))


def add_reciprocal_annotations(spark, data_dir):
    wh = read_warehouse(spark, data_dir)
    return curation.reciprocal_annotations(wh.annotation, wh.prop, wh.term, wh.feature)


def drop_redundant_annotations(spark, data_dir):
    wh = read_warehouse(spark, data_dir)
    closure = curation.ontology_closure(wh.term, wh.term_edge)
    return curation.drop_redundant_annotations(wh.annotation, curation.annotation_ranks(wh.prop, wh.term),
                                               closure, wh.term)


def drop_negated_annotations(spark, data_dir):
    wh = read_warehouse(spark, data_dir)
    closure = curation.ontology_closure(wh.term, wh.term_edge)
    return curation.drop_negated_annotations(wh.annotation, curation.annotation_ranks(wh.prop, wh.term), closure)


def symmetrize_interactions(spark, data_dir):
    wh = read_warehouse(spark, data_dir)
    return curation.symmetrize_interactions(wh.feature_edge, wh.prop, wh.term)


def curation_filters(spark, data_dir):
    return builds.run_curation_filters(spark, read_warehouse(spark, data_dir), write_reports=True)["annotation"]


def check_expression_qualifiers(spark, data_dir):
    return evidence.check_expression_qualifiers(_t(spark, data_dir, "expression_annotation"),
                                                _t(spark, data_dir, "curation_list"))


# ---------------------------------------------------------------------------
# Ontology files and fetched records


def load_ontologies(spark, data_dir):
    return ontologies.ontology_rows(_t(spark, data_dir, "ontology_line"))


def enrich_publications(spark, data_dir):
    return fetched_records.enrich_publications(_t(spark, data_dir, "pub"), _t(spark, data_dir, "prop"),
                                               _t(spark, data_dir, "term"), _t(spark, data_dir, "pub_record"))


def read_protein_domains(spark, data_dir):
    return fetched_records.read_protein_domains(_t(spark, data_dir, "protein_domain"))


def domain_families(spark, data_dir):
    features = genome.read_genome_features(_t(spark, data_dir, "genome_line"))
    return families.domain_families(families.protein_genes(features, _t(spark, data_dir, "id_alias")),
                                    read_protein_domains(spark, data_dir))


# ---------------------------------------------------------------------------
# Pathway models


def _models(spark, data_dir):
    return read_table(spark, data_dir, "pathway_model")


# ---------------------------------------------------------------------------
# Configured lookups, organisms, publications and feature updates


def load_organisms(spark, data_dir):
    return reference_data.organism_taxa(_t(spark, data_dir, "prop"))


def remap_taxa(spark, data_dir):
    return reference_data.remap_taxa(_t(spark, data_dir, "gaf_line"))


def route_xrefs(spark, data_dir):
    return reference_data.route_xrefs(_t(spark, data_dir, "gaf_line"), reference_data.xref_routes(spark))


def check_extension_relations(spark, data_dir):
    return reference_data.check_line_extension_relations(
        _t(spark, data_dir, "gaf_line"), _t(spark, data_dir, "term"),
        reference_data.allowed_extension_relations(spark))


def check_term_names(spark, data_dir):
    term = _t(spark, data_dir, "term")
    return reference_data.check_term_names(term, reference_data.extension_targets(term))


def seed_vocabularies(spark, data_dir):
    return reference_data.seed_vocabularies(spark, _t(spark, data_dir, "term"))


def default_evidence(spark, data_dir):
    return reference_data.default_evidence(_t(spark, data_dir, "annotation"), _t(spark, data_dir, "prop"),
                                           _t(spark, data_dir, "term"))


def load_references(spark, data_dir):
    return reference_data.merge_references(_t(spark, data_dir, "pub"),
                                           reference_data.cited_references(_t(spark, data_dir, "gaf_line")),
                                           _t(spark, data_dir, "prop"), _t(spark, data_dir, "term"),
                                           _t(spark, data_dir, "pub_record"))


def apply_names_and_products(spark, data_dir):
    updates = reference_data.name_updates_from_lines(_t(spark, data_dir, "gaf_line"))
    return reference_data.apply_names_and_products(_t(spark, data_dir, "feature"), _t(spark, data_dir, "term"),
                                                   _t(spark, data_dir, "prop"), updates)


def attach_property(spark, data_dir):
    lines = gaf.read_gaf(_t(spark, data_dir, "gaf_line"))
    return reference_data.attach_property(_t(spark, data_dir, "feature"), lines, "gaf_object_type",
                                          key_col="db_object_id", value_col="object_type")


def facet_counts(spark, data_dir):
    features = _t(spark, data_dir, "feature")
    types = _t(spark, data_dir, "term").select(F.col("cvterm_id").alias("type_id"), F.col("name").alias("type"))
    rows = features.join(types, "type_id", "left")
    return reference_data.facet_counts(rows, ["organism_id", "type", "is_obsolete"])


def common_facet_values(spark, data_dir):
    """The commonest values of columns that have too many to list."""
    lines = gaf.read_gaf(_t(spark, data_dir, "gaf_line"))
    return reference_data.common_facet_values(lines, ["symbol", "term_id", "reference", "assigned_by", "date"])
