"""Ontology closure and the curation filters that use it.

* :func:`ontology_closure` is the transitive closure of the ``is_a`` and
  ``part_of`` graph, computed breadth first as a loop of distributed joins.
  Each round extends the newest paths by one edge, keeps only states not
  seen before and checkpoints the result, so the lineage stays short and
  cycles end the loop.
* :func:`propagated_annotations` and the term counts lift annotations to
  every ancestor term.
* :func:`reciprocal_annotations`, :func:`drop_redundant_annotations` and
  :func:`drop_negated_annotations` are the three filters a build runs, in
  that order, on loaded annotations.

The redundancy and negation rules never pair the annotations of one gene
with each other: annotations are lifted to their ancestors (a fan-out
bounded by the ontology depth), aggregated per ``(feature, term)`` and
joined back, so a gene with thousands of annotations costs the same per
row as any other.  Hot terms are handled by the aggregation's map-side
combine and by adaptive skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoweave.functions.columns import type_terms
from genoweave.operators.evidence import annotation_evidence, evidence_codes
from genoweave.operators.graph import features_of_type
from genoweave.operators.properties import owner_props
from genoweave.operators.terms import EXTENSION_VOCABULARY
from genoweave.session import checkpoint_dir

CLOSURE_RELATIONS = ["is_a", "part_of"]
CLOSURE_COLUMNS = ["subject_id", "object_id", "relation", "distance"]
ANNOTATION_COLUMNS = ["feature_cvterm_id", "feature_id", "cvterm_id", "pub_id", "is_not"]

# Throughput classes of evidence-code terms and the rank they give.
EXPERIMENTAL_CLASSES = ["low throughput", "high throughput"]
NON_EXPERIMENTAL_CLASS = "non-experimental"
ELECTRONIC_CODE = "IEA"


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def closure_edges(term: DataFrame, term_edge: DataFrame,
                  relations: list[str] = CLOSURE_RELATIONS) -> DataFrame:
    """Distinct ``(subject_id, object_id, relation)`` edges of the closure relations."""
    return (term_edge.join(type_terms(term, relations), "type_id")
            .select("subject_id", "object_id", F.col("type_name").alias("relation"))
            .distinct())


def ontology_closure(term: DataFrame, term_edge: DataFrame,
                     relations: list[str] = CLOSURE_RELATIONS) -> DataFrame:
    """Every ``(subject, object, relation)`` joined by a path, with its fewest edges.

    A path is ``is_a`` when all its edges are ``is_a`` and ``part_of``
    otherwise.
    """
    edges = _checkpoint(closure_edges(term, term_edge, relations))
    return _paths(edges, edges).filter("subject_id != object_id")


def _paths(edges: DataFrame, first: DataFrame) -> DataFrame:
    """Closure rows of all paths that begin with one of the edges ``first``.

    The search runs over states ``(subject, object, relation)`` in rounds of
    one edge; a state is new only the first time it is reached, which is at its
    smallest distance.  States whose object is the subject itself are searched
    through (a cycle can lead on to a ``part_of`` path) but not reported, unless
    an edge gives them.  So rows of distance 1 are just the edges.  The state
    space is finite, so the frontier runs empty on cycles too.
    """
    step = edges.select(F.col("subject_id").alias("_via"),
                                        F.col("object_id").alias("_next"),
                                        F.col("relation").alias("_rel"))
    known = _checkpoint(first.withColumn("distance", F.lit(1)))
    frontier = known
    while True:
        nxt = (frontier.join(step, frontier["object_id"] == step["_via"])
               .select("subject_id", F.col("_next").alias("object_id"),
                       F.when((F.col("relation") == "is_a") & (F.col("_rel") == "is_a"), F.lit("is_a"))
                       .otherwise(F.lit("part_of")).alias("relation"),
                       (F.col("distance") + 1).alias("distance"))
               .distinct()
               .join(known.select("subject_id", "object_id", "relation"),
                     ["subject_id", "object_id", "relation"], "left_anti"))
        frontier = _checkpoint(nxt)
        if frontier.isEmpty():
            break
        # Every part is a checkpointed round, so the union stays a flat list of scans.
        known = known.unionByName(frontier)
    return (known.filter("subject_id != object_id OR distance = 1")
            .select("subject_id", "object_id", "relation", F.col("distance").cast("int")))


def closure_changes(paths: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What stored paths need after edges were added or removed: the terms concerned, and all their new rows.

    ``paths`` holds its old edges as rows of distance 1; ``edges`` are the new
    ones, as :func:`closure_edges` gives them.  Only a term from which an old
    path leads to a changed edge can gain, lose or shorten a path: on any new
    path to an added edge, all edges before the first added one are old.
    """
    old = paths.filter("distance = 1").select(*edges.columns)
    changed = old.exceptAll(edges).unionByName(edges.exceptAll(old)).select("subject_id").distinct()
    upstream = paths.join(changed.select(F.col("subject_id").alias("object_id")), "object_id", "left_semi")
    concerned = _checkpoint(changed.unionByName(upstream.select("subject_id")).distinct())
    edges = _checkpoint(edges)
    return concerned, _paths(edges, edges.join(concerned, "subject_id", "left_semi").select(*edges.columns))


def ancestors(closure: DataFrame) -> DataFrame:
    """``(cvterm_id, ancestor_id)``: distinct strict ancestors over any relation."""
    return closure.select(F.col("subject_id").alias("cvterm_id"),
                          F.col("object_id").alias("ancestor_id")).distinct()


def self_and_ancestors(closure: DataFrame, term_ids: DataFrame) -> DataFrame:
    """``(cvterm_id, ancestor_id)`` including each term of ``term_ids`` itself."""
    selves = term_ids.select("cvterm_id", F.col("cvterm_id").alias("ancestor_id"))
    return ancestors(closure).unionByName(selves).distinct()


# ---------------------------------------------------------------------------
# Propagation and counts

# Annotations that a task lifts to their ancestors at once.
LIFTED_AT_ONCE = 1 << 15


def lifting_parts(annotation: DataFrame) -> int:
    return 1 + annotation.count() // LIFTED_AT_ONCE


def _lifted(rows: DataFrame, closure: DataFrame, parts: int, *keys: str) -> DataFrame:
    """``rows`` with ``ancestor_id``: once for their own term and, unless negated, once for each of its ancestors.

    Terms bring their ancestors as one array, which is opened only after the
    rows were dealt into ``parts``; the result is dealt by ``keys`` into as many.
    So what a task holds doesn't grow with the table.
    """
    up = closure.groupBy(F.col("subject_id").alias("cvterm_id")).agg(F.collect_set("object_id").alias("_ancestors"))
    above = F.when(~F.col("is_not"), F.col("_ancestors"))
    return (rows.join(up, "cvterm_id", "left").repartition(parts, "feature_id", "cvterm_id")
            .select(*rows.columns, F.explode(F.concat(F.array("cvterm_id"), F.coalesce(above, F.array().cast("array<bigint>"))))
                    .alias("ancestor_id"))
            .repartition(parts, *keys))


def propagated_annotations(annotation: DataFrame, closure: DataFrame, parts: int | None = None) -> DataFrame:
    """Every term each feature is annotated to, directly or through a descendant.

    Positive annotations reach every ancestor of their term; ``NOT``
    annotations only their own term.  ``direct`` tells whether some
    annotation names the term itself.  The rows are dealt by feature, term and
    ``is_not`` into ``parts``, by default as many as the annotations need.
    """
    direct = annotation.select("feature_id", "cvterm_id", "is_not").distinct()
    parts = parts or lifting_parts(annotation)
    return (_lifted(direct, closure, parts, "feature_id", "ancestor_id", "is_not")
            .select("feature_id", F.col("ancestor_id").alias("cvterm_id"), "is_not",
                    F.col("ancestor_id").eqNullSafe(F.col("cvterm_id")).alias("direct"))
            .groupBy("feature_id", "cvterm_id", "is_not")
            .agg(F.max("direct").alias("direct")))


def term_gene_counts(annotation: DataFrame, closure: DataFrame) -> DataFrame:
    """Distinct features annotated to each term or a descendant, and directly."""
    pos = propagated_annotations(annotation, closure).filter(~F.col("is_not"))
    return (pos.groupBy("cvterm_id")
            .agg(F.count(F.lit(1)).alias("n_features"),
                 F.count(F.when(F.col("direct"), F.lit(1))).alias("n_direct")))


# Relative standard deviation of the distinct-count sketch: 95% of
# estimates fall within two deviations, 4% here.
APPROX_RSD = 0.02
# Terms whose estimate is at most this are counted exactly; the sketch's
# error cannot lift a true count of 100 this far.
EXACT_BELOW = 250


def approx_term_gene_counts(annotation: DataFrame, closure: DataFrame) -> DataFrame:
    """Estimated distinct features per term, for builds where exact counts are too costly.

    Lifted ``(feature, ancestor)`` pairs go into a distinct-count sketch per
    term without first being made distinct, so only one small sketch per
    term and partition crosses the network.  Terms whose estimate is small
    are recounted exactly from their own pairs, which are few.
    """
    pos = annotation.filter(~F.col("is_not")).select("feature_id", "cvterm_id")
    up = ancestors(closure)
    lifted = pos.unionByName(pos.join(up, "cvterm_id")
                             .select("feature_id", F.col("ancestor_id").alias("cvterm_id")))
    est = lifted.groupBy("cvterm_id").agg(
        F.approx_count_distinct("feature_id", APPROX_RSD).cast("bigint").alias("_est"))
    est = _checkpoint(est)
    small = est.filter(F.col("_est") <= EXACT_BELOW).select("cvterm_id")
    exact = (lifted.join(small, "cvterm_id", "left_semi").distinct()
             .groupBy("cvterm_id").agg(F.count(F.lit(1)).alias("_exact")))
    return (est.join(exact, "cvterm_id", "left")
            .select("cvterm_id", F.coalesce("_exact", "_est").alias("n_features")))


def approx_gene_counts_by_organism(annotation: DataFrame, closure: DataFrame, credited: DataFrame,
                                   taxa: DataFrame) -> DataFrame:
    """Estimated distinct genes per term and organism, annotated directly or through a descendant term.

    ``credited`` tells which genes an annotated feature counts for
    (``feature_id``, ``gene_feature_id``, ``organism_id``) and ``taxa`` the
    taxon ids of each organism (``organism_id``, ``value``).  Only sketches of
    the genes cross the network, one per term, organism and partition.
    """
    genes = (annotation.filter(~F.col("is_not")).select("feature_id", "cvterm_id").join(credited, "feature_id")
             .select("cvterm_id", "gene_feature_id", "organism_id"))
    lifted = genes.unionByName(genes.join(ancestors(closure), "cvterm_id")
                               .select(F.col("ancestor_id").alias("cvterm_id"), "gene_feature_id", "organism_id"))
    counts = lifted.groupBy("cvterm_id", "organism_id").agg(
        F.approx_count_distinct("gene_feature_id", APPROX_RSD).cast("bigint").alias("n_genes"))
    taxon_ids = taxa.groupBy("organism_id").agg(F.array_sort(F.collect_set("value")).alias("taxon_ids"))
    return counts.join(taxon_ids, "organism_id", "left").select(
        "cvterm_id", "organism_id", F.coalesce("taxon_ids", F.array().cast("array<string>")).alias("taxon_ids"), "n_genes")


# ---------------------------------------------------------------------------
# Evidence ranks


def annotation_ranks(prop: DataFrame, term: DataFrame) -> DataFrame:
    """``(feature_cvterm_id, rank)``: 0 experimental, 1 other non-experimental, 2 electronic.

    The smallest rank over an annotation's evidence codes counts; codes that
    match no term or have no class give no rank.
    """
    codes = evidence_codes(term, prop).select("evidence_code", "throughput_type")
    tt = F.col("throughput_type")
    rank = (F.when(tt.isin(EXPERIMENTAL_CLASSES), F.lit(0))
            .when(F.col("evidence_code") == ELECTRONIC_CODE, F.lit(2))
            .when(tt == NON_EXPERIMENTAL_CLASS, F.lit(1)))
    return (annotation_evidence(prop, term).join(codes, "evidence_code")
            .select("feature_cvterm_id", rank.alias("rank"))
            .filter(F.col("rank").isNotNull())
            .groupBy("feature_cvterm_id").agg(F.min("rank").alias("rank")))


def _ranked(annotation: DataFrame, ranks: DataFrame) -> DataFrame:
    return annotation.select(*ANNOTATION_COLUMNS).join(ranks, "feature_cvterm_id", "left")


def drop_redundant_annotations(annotation: DataFrame, ranks: DataFrame, closure: DataFrame,
                               term: DataFrame) -> DataFrame:
    """Remove non-experimental annotations implied by a better one on the same feature.

    A candidate (positive, rank 1 or 2, not an extension term) is dropped
    when the feature has a positive ranked annotation of equal or better
    rank on a strict descendant term, or on the same term with a smaller
    ``(rank, feature_cvterm_id)``.  Descendant evidence is found by lifting
    every ranked annotation to its ancestors and keeping the best rank per
    ``(feature, term)``; same-term evidence by the smallest ``(rank, id)``
    per ``(feature, term)``.
    """
    ann = _ranked(annotation, ranks)
    ranked_pos = ann.filter(~F.col("is_not") & F.col("rank").isNotNull())
    best_same = (ranked_pos.groupBy("feature_id", "cvterm_id")
                 .agg(F.min(F.struct("rank", "feature_cvterm_id")).alias("_first")))
    best = best_same.select("feature_id", "cvterm_id", F.lit(False).alias("is_not"), F.col("_first.rank").alias("rank"))
    best_below = (_lifted(best, closure, lifting_parts(annotation), "feature_id", "ancestor_id")
                  .filter("ancestor_id != cvterm_id")
                  .groupBy("feature_id", F.col("ancestor_id").alias("cvterm_id"))
                  .agg(F.min("rank").alias("_below")))
    extension_terms = term.filter(F.col("cv_name") == EXTENSION_VOCABULARY).select("cvterm_id")
    candidates = (ranked_pos.filter(F.col("rank").isin(1, 2))
                  .join(extension_terms, "cvterm_id", "left_anti"))
    checked = (candidates.join(best_below, ["feature_id", "cvterm_id"], "left")
               .join(best_same, ["feature_id", "cvterm_id"], "left"))
    dropped = checked.filter(
        (F.col("_below").isNotNull() & (F.col("_below") <= F.col("rank")))
        | (F.col("_first.feature_cvterm_id") != F.col("feature_cvterm_id"))
    ).select("feature_cvterm_id")
    return annotation.select(*ANNOTATION_COLUMNS).join(dropped, "feature_cvterm_id", "left_anti")


def drop_negated_annotations(annotation: DataFrame, ranks: DataFrame, closure: DataFrame) -> DataFrame:
    """Remove positive non-experimental annotations contradicted by a ``NOT`` annotation.

    A positive annotation of rank 1 or 2 is dropped when its term, or an
    ancestor of it, carries a ``NOT`` annotation of the same feature.  The
    positive side is lifted upwards (bounded by ontology depth) rather than
    the ``NOT`` side downwards (unbounded for high-level terms).
    """
    ann = _ranked(annotation, ranks)
    negated = ann.filter(F.col("is_not")).select("feature_id", F.col("cvterm_id").alias("ancestor_id")).distinct()
    candidates = (ann.filter(~F.col("is_not") & F.col("rank").isin(1, 2))
                  .join(negated.select("feature_id").distinct(), "feature_id", "left_semi"))
    lineage = self_and_ancestors(closure, candidates.select("cvterm_id").distinct())
    dropped = (candidates.join(lineage, "cvterm_id")
               .join(negated, ["feature_id", "ancestor_id"], "left_semi")
               .select("feature_cvterm_id").distinct())
    return annotation.select(*ANNOTATION_COLUMNS).join(dropped, "feature_cvterm_id", "left_anti")


# ---------------------------------------------------------------------------
# Reciprocal annotations and symmetric interactions


def binding_terms(term: DataFrame) -> DataFrame:
    """Default symmetric terms: molecular functions whose name mentions binding."""
    return term.filter((F.col("cv_name") == "molecular_function") & F.col("name").contains("binding")) \
        .select("cvterm_id")


def reciprocal_annotations(annotation: DataFrame, prop: DataFrame, term: DataFrame, feature: DataFrame,
                           symmetric_terms: DataFrame | None = None, evidence_code: str = "IPI",
                           db_prefix: str = "FX:") -> DataFrame:
    """The missing reverse of physical-interaction annotations between two genes.

    A source is a positive annotation with ``IPI`` evidence on a symmetric
    term, on gene A, whose ``with`` property names another gene B of the
    same organism.  B gets ``(term, pub)`` unless it already has a positive
    annotation with both; the partner is the smallest such A.
    """
    sym = (symmetric_terms if symmetric_terms is not None else binding_terms(term)).select("cvterm_id").distinct()
    genes = features_of_type(feature, term, "gene").select("feature_id", "uniquename", "organism_id")
    ipi = (annotation_evidence(prop, term).filter(F.col("evidence_code") == evidence_code)
           .select("feature_cvterm_id").distinct())
    with_ids = owner_props(prop, term, "annotation", ["with"]) \
        .filter(F.col("value").startswith(db_prefix)) \
        .select(F.col("owner_id").alias("feature_cvterm_id"),
                F.expr(f"substring(value, {len(db_prefix) + 1})").alias("partner_name")).distinct()
    sources = (annotation.filter(~F.col("is_not"))
               .join(sym, "cvterm_id", "left_semi")
               .join(ipi, "feature_cvterm_id", "left_semi")
               .join(genes.select("feature_id", F.col("organism_id").alias("_org")), "feature_id")
               .join(with_ids, "feature_cvterm_id"))
    partners = genes.select(F.col("feature_id").alias("partner_id"), F.col("uniquename").alias("partner_name"),
                            F.col("organism_id").alias("_org"))
    pairs = (sources.join(partners, ["partner_name", "_org"])
             .filter(F.col("partner_id") != F.col("feature_id"))
             .groupBy(F.col("partner_id").alias("feature_id"), "cvterm_id", "pub_id")
             .agg(F.min("feature_id").alias("partner_feature_id")))
    existing = annotation.filter(~F.col("is_not")).select("feature_id", "cvterm_id", "pub_id")
    return pairs.join(existing, ["feature_id", "cvterm_id", "pub_id"], "left_anti")


def new_annotation_ids(rows: DataFrame) -> Column:
    """Ids for added annotations: negative, from a hash of the row, so reruns agree.

    Stored annotation ids are non-negative, so added ids never collide
    with them.
    """
    return F.expr("-1 - pmod(xxhash64('reciprocal', feature_id, cvterm_id, pub_id), 4611686018427387904)")


def add_reciprocal_annotations(annotation: DataFrame, prop: DataFrame, term: DataFrame,
                               feature: DataFrame, symmetric_terms: DataFrame | None = None) -> DataFrame:
    """``annotation`` plus its missing reciprocal rows (positive, with new ids)."""
    added = reciprocal_annotations(annotation, prop, term, feature, symmetric_terms)
    rows = added.select(new_annotation_ids(added).alias("feature_cvterm_id"), "feature_id", "cvterm_id",
                        "pub_id", F.lit(False).alias("is_not"))
    return annotation.select(*ANNOTATION_COLUMNS).unionByName(rows)


def symmetrize_interactions(feature_edge: DataFrame, prop: DataFrame, term: DataFrame,
                            relations: list[str] | None = None) -> DataFrame:
    """Mirrored interaction edges that are missing, for symmetrical evidence types.

    An interaction edge qualifies when one of its ``evidence`` relationship
    properties names an evidence code marked ``symmetrical``.  Each missing
    reverse ``(object, subject, type)`` is returned once, inferred, with the
    smallest qualifying original as its source.
    """
    relations = relations or ["interacts_physically", "interacts_genetically"]
    symmetric_codes = evidence_codes(term, prop).filter(F.lower(F.trim("symmetrical")) == "true") \
        .select(F.col("evidence_code").alias("value"))
    evidence_rows = owner_props(prop, term, "relationship", ["evidence"]) \
        .join(F.broadcast(symmetric_codes), "value", "left_semi") \
        .select(F.col("owner_id").alias("feature_relationship_id")).distinct()
    edges = feature_edge.join(type_terms(term, relations).select("type_id"), "type_id", "left_semi")
    qualifying = edges.join(evidence_rows, "feature_relationship_id", "left_semi")
    mirrored = (qualifying.groupBy(F.col("object_id").alias("subject_id"),
                                   F.col("subject_id").alias("object_id"), "type_id")
                .agg(F.min("feature_relationship_id").alias("source_relationship_id")))
    present = feature_edge.select("subject_id", "object_id", "type_id").distinct()
    return (mirrored.join(present, ["subject_id", "object_id", "type_id"], "left_anti")
            .withColumn("inferred", F.lit(True)))


def added_evidence(annotation: DataFrame, term: DataFrame, evidence_code: str = "IPI") -> DataFrame:
    """The one property of every added annotation, its evidence, as ``prop`` rows."""
    evidence = type_terms(term, ["evidence"]).groupBy("type_name").agg(F.min("type_id").alias("type_id"))
    return (annotation.filter("feature_cvterm_id < 0").withColumn("type_name", F.lit("evidence")).join(evidence, "type_name")
            .select(F.col("feature_cvterm_id").alias("prop_id"), F.lit("annotation").alias("owner"),
                    F.col("feature_cvterm_id").alias("owner_id"), "type_id", F.lit(evidence_code).alias("value"),
                    F.lit(0).alias("rank")))


def filtered_warehouse(wh, symmetric_terms: DataFrame | None = None, closure: DataFrame | None = None):
    """The warehouse after reciprocal addition, redundancy removal and negation removal, in that order.

    ``closure`` may be a stored ontology closure; else it is computed.  Added
    reciprocals bring their evidence, which counts for the removals.
    """
    closure = closure if closure is not None else _checkpoint(ontology_closure(wh.term, wh.term_edge))
    annotation = _checkpoint(add_reciprocal_annotations(wh.annotation, wh.prop, wh.term, wh.feature, symmetric_terms))
    prop = wh.prop.unionByName(added_evidence(annotation, wh.term))
    ranks = annotation_ranks(prop, wh.term)
    kept = drop_redundant_annotations(annotation, ranks, closure, wh.term)
    return wh.replace(annotation=drop_negated_annotations(kept, ranks, closure), prop=prop)


def curation_filters(wh, symmetric_terms: DataFrame | None = None) -> DataFrame:
    """The annotations that :func:`filtered_warehouse` leaves."""
    return filtered_warehouse(wh, symmetric_terms).annotation
