"""Estimated gene counts per term and organism on a small hand-worked graph."""

from genoweave.operators import curation
from genoweave.operators.curation import approx_gene_counts_by_organism


def test_genes_count_once_for_a_term_and_its_ancestors(spark):
    annotation = spark.createDataFrame(
        [(1, 10, False), (1, 10, False), (2, 10, False), (3, 11, False), (4, 10, True), (5, 11, False)],
        "feature_id long, cvterm_id long, is_not boolean")
    closure = spark.createDataFrame([(10, 11)], "subject_id long, object_id long")
    credited = spark.createDataFrame([(1, 1, 7), (2, 1, 7), (3, 3, 7), (4, 4, 7), (5, 5, 8)],
                                     "feature_id long, gene_feature_id long, organism_id long")
    taxa = spark.createDataFrame([(7, "70002"), (7, "70001"), (7, None)], "organism_id long, value string")
    out = approx_gene_counts_by_organism(annotation, closure, credited, taxa).collect()
    assert sorted(map(tuple, out)) == [(10, 7, ["70001", "70002"], 1), (11, 7, ["70001", "70002"], 2), (11, 8, [], 1)]


def test_more_annotations_are_lifted_in_more_parts(spark, monkeypatch):
    monkeypatch.setattr(curation, "LIFTED_AT_ONCE", 4)
    closure = spark.createDataFrame([(2, 1, "is_a", 1), (3, 2, "is_a", 1), (3, 1, "is_a", 2), (3, 1, "part_of", 2)],
                                    "subject_id long, object_id long, relation string, distance int")
    annotation = spark.createDataFrame([(f, 3, f % 2 == 1) for f in range(20)] + [(0, 1, False), (0, 3, False)],
                                       "feature_id long, cvterm_id long, is_not boolean")
    lifted = curation.propagated_annotations(annotation, closure)
    assert lifted.rdd.getNumPartitions() == 6
    assert sorted(map(tuple, lifted.collect())) == sorted(
        [(f, 3, f % 2 == 1, True) for f in range(20)]
        + [(f, t, False, (f, t) == (0, 1)) for f in range(0, 20, 2) for t in (1, 2)])


def test_annotations_dealt_alike_are_compared_part_by_part(spark):
    closure = spark.createDataFrame([(2, 1), (3, 2), (3, 1)], "subject_id long, object_id long")
    annotation = spark.createDataFrame([(f, f % 3 + 1, False) for f in range(12)],
                                       "feature_id long, cvterm_id long, is_not boolean")
    before, after = (curation.propagated_annotations(a, closure, 5) for a in (annotation, annotation.filter("cvterm_id < 3")))
    lost = before.join(after.hint("merge"), ["feature_id", "cvterm_id", "is_not"], "left_anti")
    assert lost.rdd.getNumPartitions() == 5
    assert sorted(map(tuple, lost.collect())) == [(f, t, False, t == 3) for f in (2, 5, 8, 11) for t in (1, 2, 3)]


def test_counts_do_not_depend_on_the_parts_that_are_lifted(spark, monkeypatch):
    monkeypatch.setattr(curation, "LIFTED_AT_ONCE", 1)
    closure = spark.createDataFrame([(2, 1), (3, 2), (3, 1)], "subject_id long, object_id long")
    annotation = spark.createDataFrame([(7, 3, False), (7, 3, False), (7, 1, False), (8, 2, False), (9, 3, True)],
                                       "feature_id long, cvterm_id long, is_not boolean")
    assert sorted(map(tuple, curation.term_gene_counts(annotation, closure).collect())) == [(1, 2, 1), (2, 2, 1), (3, 1, 1)]


def test_redundant_annotations_are_found_over_several_parts(spark, monkeypatch):
    counted = []
    monkeypatch.setattr(curation, "lifting_parts", lambda rows: counted.append(rows.count()) or 3)
    closure = spark.createDataFrame([(2, 1), (3, 2), (3, 1)], "subject_id long, object_id long")
    annotation = spark.createDataFrame([(1, 7, 3, 1, False), (2, 7, 1, 1, False), (3, 8, 1, 1, False), (4, 8, 1, 1, False)],
                                       "feature_cvterm_id long, feature_id long, cvterm_id long, pub_id long, is_not boolean")
    ranks = spark.createDataFrame([(i, 1) for i in range(1, 5)], "feature_cvterm_id long, rank int")
    term = spark.createDataFrame([(i, "process") for i in (1, 2, 3)], "cvterm_id long, cv_name string")
    kept = curation.drop_redundant_annotations(annotation, ranks, closure, term)
    assert sorted(r.feature_cvterm_id for r in kept.collect()) == [1, 3]
    assert counted == [4]
