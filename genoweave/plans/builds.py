"""Build stages: loading, cleaning, curation filters, view refresh and snapshots.

Each stage takes DataFrames, writes what it produces through
:mod:`genoweave.plans.storage` and hands the *written* tables to the next
stage, so a later stage never recomputes an earlier one and every stage's
output can be reread.  Failed build checks raise, which
stops the build before anything later is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoweave.functions.columns import type_terms
from genoweave.operators import annotation_lines, curation, evidence, genome_records, loading, reports, terms, views
from genoweave.plans import exports, incremental, snapshots
from genoweave.plans.storage import new_version, read_current, write_table
from genoweave.session import output_root
from genoweave.sources import gaf, genome
from genoweave.sources.tables import WAREHOUSE_TABLES, Warehouse, read_table, read_warehouse

VIEW_ORDER = ["extended_annotations", "plain_annotations", "resolved_annotations", "gene_annotations",
              "annotation_summary", "genes_per_publication", "extension_relations",
              "genotype_gene_transcripts", "publication_curation_summary"]


def write_view(spark: SparkSession, name: str, df: DataFrame, root: str | None = None) -> DataFrame:
    """Write one derived table and return the written copy."""
    return write_table(spark, df, name, root)


def _counts(spark: SparkSession, counts: list[tuple[str, int]], key: str = "table") -> DataFrame:
    return spark.createDataFrame(counts, f"{key} string, rows bigint")


# ---------------------------------------------------------------------------
# Views


def refresh_views(spark: SparkSession, wh: Warehouse, root: str | None = None) -> DataFrame:
    """Recompute and write the nine derived tables, inputs before dependants.

    ``resolved_annotations`` is written once and read back by the gene
    views, and ``annotation_summary`` reads the written ``gene_annotations``.
    Returns ``(table, rows)`` in refresh order.
    """
    written: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        written[name] = write_view(spark, name, df, root)
        return written[name]

    put("extended_annotations", terms.extended_annotations(wh.annotation, wh.term, wh.term_edge))
    put("plain_annotations", terms.plain_annotations(wh.annotation, wh.term))
    resolved = put("resolved_annotations",
                   written["plain_annotations"].unionByName(written["extended_annotations"]).distinct())
    gene_ann = put("gene_annotations", views.gene_annotations(wh, resolved=resolved))
    put("annotation_summary", views.annotation_summary(gene_ann))
    put("genes_per_publication", views.genes_per_publication(wh))
    put("extension_relations", terms.extension_relations(wh.term, wh.term_edge, wh.prop))
    put("genotype_gene_transcripts", views.genotype_gene_transcripts(wh))
    put("publication_curation_summary", views.publication_curation_summary(wh))
    return _counts(spark, [(name, written[name].count()) for name in VIEW_ORDER])


# ---------------------------------------------------------------------------
# Snapshots


def stage_snapshot(spark: SparkSession, tables: dict[str, DataFrame], build_id: str, stage: str,
                   root: str | None = None) -> DataFrame:
    """Save every table under ``snapshots/<build_id>/<stage>``; return ``(table, rows)``."""
    written = snapshots.write_snapshot(spark, tables, build_id, stage, root)
    return _counts(spark, [(name, df.count()) for name, df in written.items()])


def filter_changes(spark: SparkSession, wh: Warehouse, root: str | None = None) -> DataFrame:
    """Every warehouse row that the curation filters add, remove or change, found by comparing snapshots around them."""
    build_id = new_version()
    snapshots.write_snapshot(spark, wh.tables(), build_id, "loaded", root)
    closure = incremental.maintained_closure(incremental.closure_table(spark, root), wh.term, wh.term_edge)
    snapshots.write_snapshot(spark, curation.filtered_warehouse(wh, closure=closure).tables(), build_id, "filtered", root)
    return snapshots.snapshot_changes(spark, build_id, "loaded", "filtered", root)


# ---------------------------------------------------------------------------
# Annotation lines


def load_annotation_lines(spark: SparkSession, gaf_line: DataFrame, feature: DataFrame, term: DataFrame,
                          pub: DataFrame, taxon: str = annotation_lines.DEFAULT_TAXON,
                          root: str | None = None, verbose: bool = True) -> dict[str, DataFrame]:
    """Classify every data line, write accepted rows, properties and rejects.

    Returns the written ``lines`` (one accepted or rejected row per data
    line), ``annotations`` (warehouse rows of accepted lines),
    ``properties`` (their EAV rows) and ``rejects``.
    """
    classified = loading.classify_lines(gaf_line, feature, term, pub, taxon)
    lines = write_table(spark, classified.select(*loading.LOAD_COLUMNS, "fields"), "annotation_lines", root)
    out = {
        "annotations": write_table(spark, loading.annotation_rows(lines), "loaded_annotations", root),
        "properties": write_table(spark, loading.line_properties(lines), "loaded_annotation_properties", root),
        "rejects": write_table(spark, loading.load_rejects(lines), "load_rejects", root),
        "lines": lines.select(*loading.LOAD_COLUMNS),
    }
    if verbose:
        n_lines = lines.count()
        n_acc = out["annotations"].count()
        print(f"annotation load: {n_lines} data lines, {n_acc} accepted, {n_lines - n_acc} rejected")
    return out


def _folder_name(file: Column) -> Column:
    """A name for one input file's output folder; the checksum keeps apart names that differ in other characters only."""
    return F.concat_ws("-", F.regexp_replace(file, "[^A-Za-z0-9._-]", "_"), F.substring(F.sha2(file.cast("binary"), 256), 1, 8))


def prepare_gaf_files(spark: SparkSession, gaf_line: DataFrame, id_alias: DataFrame,
                      taxon: str = annotation_lines.DEFAULT_TAXON, out_dir: str | None = None) -> DataFrame:
    """Keep one taxon's lines with resolved gene ids and write one gzipped file per input file.

    Each input file's lines go to one task (``repartition(file)``) and are
    written in line order, so each output folder holds one ordered file.
    """
    prepared = annotation_lines.prepare_gaf_lines(gaf_line, id_alias, taxon)
    base = f"{(out_dir or output_root(spark)).rstrip('/')}/prepared_gaf/{new_version()}"
    (prepared.withColumn("source", _folder_name(F.col("file")))
     .repartition("source").sortWithinPartitions("source", "line_no")
     .select("source", "text")
     .write.partitionBy("source").text(base, compression="gzip"))
    return prepared


def clean_genome_files(spark: SparkSession, lines: DataFrame, id_alias: DataFrame,
                       out_dir: str | None = None) -> DataFrame:
    """Clean genome records and write them as text in line order, one folder per file.

    Writing evaluates every mapped locus tag, so an unmapped prefixed tag
    fails the job before any later stage runs.
    """
    cleaned = genome_records.clean_genome_records(lines, id_alias)
    written = write_table(spark, cleaned, "cleaned_genome_lines", out_dir)
    base = f"{(out_dir or output_root(spark)).rstrip('/')}/cleaned_genome_text/{new_version()}"
    (written.withColumn("source", _folder_name(F.col("file")))
     .repartition("source").sortWithinPartitions("source", "record_no", "line_no")
     .select("source", "text").write.partitionBy("source").text(base))
    return written.select(*genome_records.LINE_COLUMNS)


# ---------------------------------------------------------------------------
# Rejects


def curation_rejects(spark: SparkSession, data_dir: str, root: str | None = None,
                     verbose: bool = True) -> DataFrame:
    """One rejects table: rejected annotation lines plus every validation rule's findings."""
    t = {name: read_table(spark, data_dir, name)
         for name in ["gaf_line", "feature", "term", "pub", "annotation", "prop"]}
    classified = loading.classify_lines(t["gaf_line"], t["feature"], t["term"], t["pub"])
    ext = annotation_lines.rewrite_extension_relations(annotation_lines.split_extensions(t["gaf_line"]))
    dup_names = reports.check_unique_features(t["feature"]).select(
        F.col("uniquename").alias("row_key"), F.lit("unique_feature").alias("rule"),
        F.col("n").cast("string").alias("detail"))
    parts = [loading.load_rejects(classified),
             reports.check_systematic_ids(t["feature"], t["term"]),
             evidence.check_with_gene(t["annotation"], t["prop"], t["term"], t["feature"]),
             annotation_lines.check_duplicate_extensions(ext),
             dup_names]
    rejects = parts[0]
    for p in parts[1:]:
        rejects = rejects.unionByName(p)
    written = write_table(spark, rejects, "curation_rejects", root)
    if verbose:
        for row in written.groupBy("rule").count().orderBy("rule").collect():
            print(f"rejects {row['rule']}: {row['count']}")
    return written


# ---------------------------------------------------------------------------
# Curation filters


def write_build_reports(spark: SparkSession, prop: DataFrame, term: DataFrame, when: str,
                  root: str | None = None) -> None:
    """Write the evidence and assigned_by reports of one point in the build."""
    write_table(spark, reports.evidence_summary(prop, term), f"evidence_summary_{when}", root)
    write_table(spark, reports.assigned_by_summary(prop, term), f"assigned_by_summary_{when}", root)


def run_curation_filters(spark: SparkSession, wh: Warehouse, write_reports: bool = True,
                         root: str | None = None) -> dict[str, DataFrame]:
    """Reciprocals, redundancy and negation filters with reports before and after.

    They read the stored ontology closure, which is first brought up to date.
    """
    if write_reports:
        write_build_reports(spark, wh.prop, wh.term, "before_filters", root)
    closure = incremental.maintained_closure(incremental.closure_table(spark, root), wh.term, wh.term_edge)
    kept = write_table(spark, curation.filtered_warehouse(wh, closure=closure).annotation, "filtered_annotation", root)
    if write_reports:
        write_build_reports(spark, reports.props_of_annotations(wh.prop, kept), wh.term,
                                   "after_filters", root)
    return {"annotation": kept}


# ---------------------------------------------------------------------------
# Whole build


def loaded_property_rows(props: DataFrame, annotations: DataFrame, term: DataFrame) -> DataFrame:
    """Warehouse ``prop`` rows for loaded annotation properties.

    Property names resolve to the type terms of that name; names without a
    type term are not stored.
    """
    ids = annotations.select("file", "line_no", F.col("feature_cvterm_id").alias("owner_id"))
    types = type_terms(term, [n for n, _ in loading.LOADED_PROPERTIES]) \
        .groupBy("type_name").agg(F.min("type_id").alias("type_id"))
    rows = props.join(ids, ["file", "line_no"]).join(types, props["name"] == types["type_name"])
    return rows.select(F.expr("4611686018427387904 + pmod(xxhash64('prop', file, line_no, name), "
                              "2305843009213693952)").alias("prop_id"),
                       F.lit("annotation").alias("owner"), "owner_id", "type_id", "value",
                       F.lit(0).alias("rank"))


def nightly_build(spark: SparkSession, data_dir: str, build_id: str | None = None,
                  root: str | None = None) -> DataFrame:
    """The whole build, from raw annotation lines and warehouse tables to views and exports.

    Order: unique-name check, annotation load (with rejects), blocked-term
    removal, curation filters (reciprocals, redundancy, negation) with
    reports before and after, view refresh, exports and a final snapshot.
    Feature names used more than once go to the table ``repeated_feature_names``
    and do not stop the build.  Any failed step does, and no final snapshot is
    then written.  Returns ``(table, rows)`` of the nine derived tables.
    """
    build_id = build_id or new_version()
    wh = read_warehouse(spark, data_dir)
    stage_snapshot(spark, wh.tables(), build_id, "base", root)
    write_table(spark, reports.check_unique_features(wh.feature), "repeated_feature_names", root)
    write_build_reports(spark, wh.prop, wh.term, "before_load", root)

    gaf_line = read_table(spark, data_dir, "gaf_line")
    loaded = load_annotation_lines(spark, gaf_line, wh.feature, wh.term, wh.pub, root=root)
    kept_lines = annotation_lines.drop_blocked_terms(gaf_line, read_table(spark, data_dir, "curation_list"))
    new_ann = loaded["annotations"].join(kept_lines, ["file", "line_no"], "left_semi")
    new_props = loaded_property_rows(loaded["properties"], new_ann, wh.term)
    wh = wh.replace(annotation=wh.annotation.unionByName(new_ann.select(*curation.ANNOTATION_COLUMNS)),
                    prop=wh.prop.unionByName(new_props))
    wh = wh.replace(annotation=write_table(spark, wh.annotation, "annotation", root),
                    prop=write_table(spark, wh.prop, "prop", root))
    write_build_reports(spark, wh.prop, wh.term, "after_load", root)
    stage_snapshot(spark, wh.tables(), build_id, "annotations", root)

    filtered = run_curation_filters(spark, wh, write_reports=True, root=root)["annotation"]
    wh = wh.replace(annotation=filtered)
    stage_snapshot(spark, wh.tables(), build_id, "filtered", root)

    views_written = refresh_views(spark, wh, root)
    exports.write_gene_documents(spark, wh, root, gene_annotations=read_current(spark, "gene_annotations", root))
    lines = read_table(spark, data_dir, "genome_line")
    features, chunks = genome.read_genome_features(lines), genome.read_sequences(lines)
    exports.export_fasta(spark, features, chunks, root)
    exports.export_gff(spark, features, root)
    stage_snapshot(spark, {name: wh.tables()[name] for name in WAREHOUSE_TABLES}, build_id, "final", root)
    return views_written
