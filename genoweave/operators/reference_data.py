"""Configured lookups and the loaders and checks that use them.

Organism taxa, taxon remapping, cross-reference routing, allowed extension
relations, vocabulary seeds, default evidence, reference merging and
feature updates.  Configuration tables are a few dozen rows and are
broadcast; everything they are joined with stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoweave.functions.columns import field, type_terms
from genoweave.operators import annotation_lines
from genoweave.operators.components import connected_components
from genoweave.operators.graph import features_of_type
from genoweave.operators.properties import owner_props
from genoweave.sources.gaf import data_lines

# Where identifiers of each cross-reference database are stored: as a
# database cross-reference or as a publication.
XREF_DESTINATIONS = {
    "UniProtKB": "dbxref", "UniProtKB/TrEMBL": "dbxref", "EnsemblGenomes-Gn": "dbxref",
    "EnsemblGenomes-Tr": "dbxref", "UniProtKB/Swiss-Prot": "dbxref", "GeneID": "dbxref", "PDB": "dbxref",
    "GOA": "dbxref", "Rfam": "dbxref", "InterPro": "dbxref", "PMID": "pub", "SPD": "dbxref",
    "KEGG": "dbxref", "EMBL": "pub",
}
# Routes of this warehouse's own prefixes.
LOCAL_XREF_DESTINATIONS = {"FX": "dbxref", "FX_REF": "pub", "GO_REF": "pub", "doi": "pub"}

# Extension relations allowed per annotated vocabulary; an empty list allows none and a
# vocabulary without an entry is unrestricted.
EXTENSION_RESTRICTIONS = {
    "biological_process": ["happens_during", "has_input", "occurs_at", "occurs_in", "has_regulation_target",
                           "part_of", "not_happens_during", "regulates_activity_of",
                           "directly_positively_regulates", "directly_negatively_regulates"],
    "molecular_function": ["happens_during", "has_input", "has_direct_input", "has_substrate", "occurs_at",
                           "occurs_in", "has_regulation_target", "in_presence_of", "activated_by",
                           "inhibited_by", "part_of", "not_happens_during", "directly_positively_regulates",
                           "directly_negatively_regulates", "regulates_activity_of"],
    "cellular_component": ["exists_during", "part_of", "coincident_with", "not_exists_during"],
    "name_description": [],
    "subunit_composition": ["located_in"],
}

# Vocabularies that the jobs of this warehouse write terms of: id prefix, and terms with their definitions.
OWN_VOCABULARIES = {
    "gene_status": ("GST", {
        "published": "Low-throughput evidence tells in which process the gene takes part",
        "biological role inferred": "Evidence of another kind tells in which process the gene takes part",
        "conserved unknown": "The gene has an ortholog in another organism, but no known process",
        "uncharacterized": "Nothing is known of the gene's role",
    }),
    "feature_cvtermprop_type": ("FPT", {
        "evidence": "Evidence code of an annotation",
        "date": "Date on which an annotation was made",
        "assigned_by": "Database that made an annotation",
        "with": "First identifier that supports an annotation's evidence",
        "extension": "Relations that narrow an annotation down",
    }),
}
# An organism of the warehouse that has two ids, and the one to keep.
RETIRED_TAXA = {"taxon:70235": "taxon:70234"}


# ---------------------------------------------------------------------------
# Organisms and taxa


def organism_taxa(prop: DataFrame, term: DataFrame | None = None) -> DataFrame:
    """One row per organism with its taxon ids; ``taxonid`` only when there is exactly one."""
    rows = prop.filter((F.col("owner") == "organism") & F.col("value").isNotNull())
    per = rows.groupBy(F.col("owner_id").alias("organism_id")).agg(
        F.array_sort(F.collect_set(F.trim("value"))).alias("taxon_ids"))
    return per.select("organism_id", "taxon_ids", F.size("taxon_ids").alias("n_taxa"),
                      F.when(F.size("taxon_ids") == 1, F.col("taxon_ids")[0]).alias("taxonid"))


def remap_taxa(gaf_line: DataFrame, retired: dict[str, str] | None = None) -> DataFrame:
    """Annotation lines with retired taxa mapped onto the ids that replace them."""
    retired = RETIRED_TAXA if retired is None else retired
    taxon_map = gaf_line.sparkSession.createDataFrame(sorted(retired.items()), "old_taxon string, new_taxon string")
    return annotation_lines.remap_taxa(gaf_line, taxon_map)


# ---------------------------------------------------------------------------
# Cross-references


def xref_routes(spark: SparkSession, routes: dict[str, str] | None = None) -> DataFrame:
    routes = routes or {**XREF_DESTINATIONS, **LOCAL_XREF_DESTINATIONS}
    return spark.createDataFrame(sorted(routes.items()), "db string, destination string")


def route_xrefs(gaf_line: DataFrame, routes: DataFrame) -> DataFrame:
    """Every reference (column 6) and with/from item (column 8) routed by its prefix.

    Items whose prefix has no route go to ``reject``.
    """
    lines = data_lines(gaf_line)
    refs = lines.select("file", "line_no", F.lit("reference").alias("source"),
                        F.explode(F.split(field(F.col("fields"), 6), r"\|")).alias("xref"))
    withs = lines.select("file", "line_no", F.lit("with_from").alias("source"),
                         F.explode(F.split(field(F.col("fields"), 8), r"[|,]")).alias("xref"))
    items = refs.unionByName(withs).withColumn("xref", F.trim("xref")).filter(F.col("xref") != "")
    items = items.withColumn("db", F.when(F.col("xref").contains(":"), F.substring_index("xref", ":", 1)))
    out = items.join(routes, "db", "left")
    return out.select("file", "line_no", "source", "xref", "db",
                      F.coalesce("destination", F.lit("reject")).alias("destination"))


# ---------------------------------------------------------------------------
# Extension relations and term names


def allowed_extension_relations(spark: SparkSession,
                                restrictions: dict[str, list[str]] | None = None) -> DataFrame:
    """``(cv_name, relation)``; a vocabulary that allows nothing has one row with a null relation."""
    restrictions = EXTENSION_RESTRICTIONS if restrictions is None else restrictions
    rows = [(cv, rel) for cv, rels in restrictions.items() for rel in (rels or [None])]
    return spark.createDataFrame(rows, "cv_name string, relation string")


def check_line_extension_relations(gaf_line: DataFrame, term: DataFrame, allowed: DataFrame) -> DataFrame:
    """Extension relations of annotation lines not allowed for the annotated term's vocabulary.

    The vocabulary is that of the term whose accession is in column 5;
    relations are first rewritten for cellular components.
    """
    ext = annotation_lines.rewrite_extension_relations(annotation_lines.split_extensions(gaf_line))
    vocab = term.filter(F.col("accession").isNotNull()).groupBy(F.col("accession").alias("term_id")) \
        .agg(F.min("cv_name").alias("cv_name"))
    return annotation_lines.check_extension_relations(ext.join(vocab, "term_id"), allowed)


def extension_targets(term: DataFrame) -> DataFrame:
    """``(row_key, accession, name)`` that extension terms refer to: each is named after the term that it extends."""
    return term.filter((F.col("cv_name") == "annotation extension terms") & F.col("name").rlike(r"^\S+:\S+ ")) \
        .select(F.col("cvterm_id").cast("string").alias("row_key"),
                F.regexp_extract("name", r"^(\S+)", 1).alias("accession"), F.lit(None).cast("string").alias("name"))


def check_term_names(term: DataFrame, used: DataFrame, allowed: DataFrame | None = None) -> DataFrame:
    """Uses of a term whose accession or name is unknown, or whose name is not the accession's.

    ``used`` holds ``(row_key, accession, name)``, either of the last two null
    if not given.  ``allowed`` lists accessions whose mismatch is accepted.
    Returns ``(row_key, rule, detail)``.
    """
    by_accession = term.filter(F.col("accession").isNotNull()).groupBy("accession").agg(
        F.collect_set("name").alias("_names"))
    names = term.select("name").distinct().withColumn("_known", F.lit(True))
    rows = used.join(by_accession, "accession", "left").join(names, "name", "left")
    rule = (F.when(F.col("accession").isNotNull() & F.col("_names").isNull(), "unknown_accession")
            .when(F.col("name").isNotNull() & F.col("_known").isNull(), "unknown_name")
            .when(~F.array_contains("_names", F.col("name")), "name_mismatch"))
    out = rows.withColumn("rule", rule).filter(F.col("rule").isNotNull())
    if allowed is not None:
        accepted = allowed.select("accession").distinct().withColumn("_accepted", F.lit(True))
        out = out.join(accepted, "accession", "left").filter(
            F.col("_accepted").isNull() | (F.col("rule") != "name_mismatch"))
    return out.select("row_key", "rule", F.concat_ws(" ", "accession", "name").alias("detail"))


# ---------------------------------------------------------------------------
# Vocabularies and evidence


def seed_vocabularies(spark: SparkSession, term: DataFrame,
                      vocabularies: dict[str, tuple[str, dict[str, str]]] | None = None) -> DataFrame:
    """Term rows for the configured terms that the warehouse does not have yet.

    ``vocabularies`` maps a vocabulary to its id prefix and its terms with their
    definitions.  A term is present if its vocabulary has one of that name.  Ids
    are hashed from vocabulary and name, so that a rerun gives the same rows.
    """
    vocabularies = OWN_VOCABULARIES if vocabularies is None else vocabularies
    rows = [(cv, prefix, name, text) for cv, (prefix, terms) in sorted(vocabularies.items()) for name, text in terms.items()]
    seeds = spark.createDataFrame(rows, "cv_name string, prefix string, name string, definition string")
    missing = seeds.join(term.select("cv_name", "name").distinct(), ["cv_name", "name"], "left_anti")
    hashed = F.xxhash64(F.lit("vocabulary"), "cv_name", "name")
    return missing.select(
        (F.lit(1 << 62) + F.pmod(hashed, F.lit(1 << 61))).alias("cvterm_id"), "cv_name",
        F.concat_ws(":", "prefix", F.lpad(F.pmod(hashed, F.lit(10_000_000)).cast("string"), 7, "0")).alias("accession"),
        "name", "definition", F.lit(False).alias("is_obsolete"), F.array().cast("array<string>").alias("synonyms"))


def evidence_default_rules(annotation: DataFrame, prop: DataFrame, term: DataFrame,
                           vocabulary: str = "phenotype") -> DataFrame:
    """``(term_name, evidence_code)`` rules: the commonest code of each term's annotations.

    Ties go to the smaller code.  Curators may replace these with a fixed list.
    """
    ev = owner_props(prop, term, "annotation", ["evidence"]).filter(F.col("value").isNotNull()) \
        .select(F.col("owner_id").alias("feature_cvterm_id"), F.col("value").alias("evidence_code"))
    names = term.filter(F.col("cv_name") == vocabulary).select("cvterm_id", F.col("name").alias("term_name"))
    counts = (annotation.join(names, "cvterm_id").join(ev, "feature_cvterm_id")
              .groupBy("term_name", "evidence_code").count())
    return counts.groupBy("term_name").agg(
        F.min_by("evidence_code", F.struct(-F.col("count"), F.col("evidence_code"))).alias("evidence_code"))


def default_evidence(annotation: DataFrame, prop: DataFrame, term: DataFrame,
                     rules: DataFrame | None = None) -> DataFrame:
    """Annotations without evidence whose term name has a rule, with the rule's code."""
    rules = rules if rules is not None else evidence_default_rules(annotation, prop, term)
    has_ev = owner_props(prop, term, "annotation", ["evidence"]).filter(F.col("value").isNotNull()) \
        .select(F.col("owner_id").alias("feature_cvterm_id")).distinct()
    names = term.select("cvterm_id", F.col("name").alias("term_name"))
    return (annotation.join(has_ev, "feature_cvterm_id", "left_anti")
            .join(names, "cvterm_id")
            .join(rules, "term_name")
            .select("feature_cvterm_id", "cvterm_id", "term_name", "evidence_code"))


# ---------------------------------------------------------------------------
# Publications and features


def publication_identities(records: DataFrame) -> DataFrame:
    """``(uniquename, paper)``: names that bibliographic records say are of one paper, with one name for all of them.

    A record ties a ``PMID:`` name to a ``doi:`` name.  Records may form chains,
    as when a paper was registered twice.  ``paper`` is the smallest ``PMID:`` name.
    """
    doi = F.lower(F.regexp_replace(F.trim("doi"), r"^(?i)(https?://(dx\.)?doi\.org/|doi:)", ""))
    ties = records.filter((F.trim("pmid") != "") & (doi != "")).select(
        F.concat(F.lit("PMID:"), F.trim("pmid")).alias("a"), F.concat(F.lit("doi:"), doi).alias("b"))
    # "PMID:" sorts before "doi:", so the smallest name of a paper is a PMID.
    return connected_components(ties).select(F.col("node").alias("uniquename"), F.col("component").alias("paper"))


def merge_references(pub: DataFrame, refs: DataFrame, prop: DataFrame, term: DataFrame,
                     records: DataFrame | None = None) -> DataFrame:
    """Publications plus referenced ones not yet present, one row per paper.

    ``records`` (``pmid``, ``doi``) tell which names are of one paper; without
    them every name is a paper.  A paper keeps the smallest id that it has
    among stored publications, else it is ``added`` with an id hashed from its
    name.  Returns ``(pub_id, uniquename, aliases, title, added, properties)``;
    ``aliases`` are its other names among ``pub`` and ``refs``, and
    ``properties`` maps each property name to the distinct values under any.
    """
    # DOIs do not depend on case.
    key = F.when(F.lower("uniquename").startswith("doi:"), F.lower("uniquename")).otherwise(F.col("uniquename"))
    names = pub.select("pub_id", "uniquename", "title").unionByName(
        refs.select("uniquename").distinct().join(pub.select("uniquename"), "uniquename", "left_anti")
        .select(F.lit(None).cast("bigint").alias("pub_id"), "uniquename", F.lit(None).cast("string").alias("title")))
    names = names.withColumn("_key", key)
    if records is None:
        names = names.withColumn("paper", F.col("_key"))
    else:
        names = names.join(publication_identities(records).withColumnRenamed("uniquename", "_key"), "_key", "left") \
            .withColumn("paper", F.coalesce("paper", "_key"))
    new_id = F.expr("4611686018427387904 + pmod(xxhash64('pub', uniquename), 2305843009213693952)")
    papers = names.groupBy("paper").agg(
        F.min("pub_id").alias("pub_id"), F.min("uniquename").alias("uniquename"),
        F.array_sort(F.collect_set("uniquename")).alias("_names"),
        F.min_by("title", F.when(F.col("title").isNotNull(), F.struct("uniquename", "title"))).alias("title"))
    papers = papers.select("paper", F.coalesce("pub_id", new_id).alias("pub_id"), "uniquename",
                           F.array_remove("_names", F.col("uniquename")).alias("aliases"), "title",
                           F.col("pub_id").isNull().alias("added"))
    types = term.select(F.col("cvterm_id").alias("type_id"), F.col("name").alias("property"))
    properties = (prop.filter((F.col("owner") == "publication") & F.col("value").isNotNull()).join(types, "type_id")
                  .join(names.select(F.col("pub_id").alias("owner_id"), "paper"), "owner_id")
                  .groupBy("paper", "property")
                  .agg(F.array_sort(F.collect_set("value")).alias("values"))
                  .groupBy("paper")
                  .agg(F.map_from_entries(F.collect_list(F.struct("property", "values"))).alias("properties")))
    return papers.join(properties, "paper", "left").select(
        "pub_id", "uniquename", "aliases", "title", "added",
        F.coalesce("properties", F.create_map().cast("map<string,array<string>>")).alias("properties"))


def cited_references(gaf_line: DataFrame) -> DataFrame:
    """Distinct publication uniquenames cited in column 6 of annotation lines."""
    lines = data_lines(gaf_line)
    return (lines.select(F.explode(F.split(field(F.col("fields"), 6), r"\|")).alias("uniquename"))
            .filter(F.col("uniquename") != "").distinct())


def name_updates_from_lines(gaf_line: DataFrame, taxon: str = annotation_lines.DEFAULT_TAXON) -> DataFrame:
    """``(uniquename, name, product)`` from one taxon's annotation lines; the smallest value wins."""
    lines = data_lines(gaf_line).filter(field(F.col("fields"), 13) == taxon)
    return (lines.select(field(F.col("fields"), 2).alias("uniquename"), field(F.col("fields"), 3).alias("name"),
                         field(F.col("fields"), 10).alias("product"))
            .groupBy("uniquename")
            .agg(F.min(F.when(F.col("name") != "", F.col("name"))).alias("name"),
                 F.min(F.when(F.col("product") != "", F.col("product"))).alias("product")))


def apply_names_and_products(feature: DataFrame, term: DataFrame, prop: DataFrame, updates: DataFrame,
                             taxon: str = annotation_lines.DEFAULT_TAXON) -> DataFrame:
    """Genes of one organism with their name set from ``updates`` where one is given, and their product."""
    organisms = organism_taxa(prop).filter(F.array_contains("taxon_ids", taxon.removeprefix("taxon:")))
    genes = features_of_type(feature, term, "gene").join(organisms.select("organism_id"), "organism_id", "left_semi")
    return (genes.join(updates, "uniquename", "left")
            .select("feature_id", "uniquename", F.coalesce(updates["name"], genes["name"]).alias("name"),
                    F.col("product"), updates["name"].isNotNull().alias("renamed")))


def attach_property(feature: DataFrame, rows: DataFrame, name: str, key_col: str = "uniquename",
                    value_col: str = "value") -> DataFrame:
    """Feature property rows ``(feature_id, name, value)`` from one column of a side table."""
    side = rows.select(F.col(key_col).alias("uniquename"), F.col(value_col).alias("value")).distinct()
    return (feature.select("feature_id", "uniquename").join(side, "uniquename")
            .select("feature_id", F.lit(name).alias("name"), "value"))


def facet_counts(rows: DataFrame, facets: list[str]) -> DataFrame:
    """``(facet, value, n)``: row counts per value of each metadata column."""
    long = rows.select(*[F.col(c).cast("string").alias(c) for c in facets]) \
        .unpivot([], facets, "facet", "value")
    return long.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("n"))


def common_facet_values(rows: DataFrame, facets: list[str], top: int = 20, tracked: int = 4096) -> DataFrame:
    """``(facet, value, n, max_error)``: the ``top`` commonest values of columns that may have any number of them.

    Every task keeps a frequent-items sketch of at most ``tracked`` values for
    each facet, and only sketches are merged.  A count is off by ``max_error`` at
    most, and a value left out is at most that much commoner than the last one
    listed.  Null values are not counted.
    """
    long = rows.select(*[F.col(c).cast("string").alias(c) for c in facets]).unpivot([], facets, "facet", "value")
    found = long.filter(F.col("value").isNotNull()).groupBy("facet").agg(
        F.expr(f"approx_top_k(value, {int(top)}, {int(tracked)})").alias("_top"), F.count(F.lit(1)).alias("_rows"))
    # The sketch's table has room for a third more than it tracks, and errs by 3.5 rows for each row per place.
    error = F.when(F.size("_top") == 0, 0).otherwise(F.ceil(F.col("_rows") * 3.5 * 0.75 / tracked))
    return found.select("facet", F.inline("_top"), error.cast("bigint").alias("max_error")).select(
        "facet", F.col("item").alias("value"), F.col("count").alias("n"), "max_error")
