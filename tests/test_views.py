"""Hand-worked cases for the derived views on invented warehouses."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from genoweave.operators import terms, views
from tests.helpers import rows, warehouse

GO = [(100, "biological_process", "GO:1", "growth", None, False, None),
      (101, "molecular_function", "GO:2", "binding", None, False, None),
      (200, "annotation extension terms", None, "growth during X", None, False, None),
      (201, "annotation extension terms", None, "orphan extension", None, False, None)]


def test_extension_resolution_is_one_hop_and_keeps_repeats(spark):
    wh = warehouse(spark, term=GO,
                   term_edge=[(200, 100, 12), (200, 101, 12), (200, 101, 12)],
                   annotation=[(1, 50, 200, 7, False), (2, 50, 201, 7, False), (3, 50, 100, 7, False)])
    ext = terms.extended_annotations(wh.annotation, wh.term, wh.term_edge)
    assert rows(ext, "feature_cvterm_id", "base_cvterm_id") == [(1, 100), (1, 101), (1, 101)]
    resolved = terms.resolved_annotations(wh.annotation, wh.term, wh.term_edge)
    assert rows(resolved, "feature_cvterm_id", "base_cvterm_id") == [(1, 100), (1, 101), (3, 100)]


def _gene_wh(spark, extra_props=(), gene_children=True):
    feature = [(10, 1, 1, "FXgn000000001", "abc1"), (11, 1, 2, "FXgn000000001-RA", None),
               (12, 1, 3, "FXgn000000001-pseudo", None), (13, 1, 1, "FXgn000000002", "abc2")]
    edges = [(1, 11, 10, 10, None), (2, 12, 10, 10, None)] if gene_children else []
    ann = [(1, 10, 100, 7, False), (2, 11, 100, 7, False), (3, 12, 100, 7, False), (4, 13, 100, 7, False)]
    prop = [(1, "organism", 1, 29, "70001", 0), (2, "annotation", 1, 22, "IDA", 0),
            (3, "annotation", 1, 24, "b curator", 0), (4, "annotation", 1, 24, "a curator", 0),
            (5, "annotation", 1, 25, "on", 0)] + list(extra_props)
    return warehouse(spark, term=GO, feature=feature, feature_edge=edges, annotation=ann, prop=prop,
                     pub=[(7, "PMID:7", None)])


def test_direct_branch_needs_a_part_of_child_and_rna_suffix_is_case_sensitive(spark):
    out = views.gene_annotations(_gene_wh(spark))
    # Gene 13 has no child: its direct annotation is absent.  The pseudogenic
    # transcript does not end in RNA, so annotation 3 is absent.
    assert rows(out, "gene_uniquename", "id") == [("FXgn000000001", "FC:1"), ("FXgn000000001", "FC:2")]
    first = out.filter("id = 'FC:1'").first()
    assert first.curator_name == "a curator,b curator"
    assert first.community_curated is True
    assert first.taxonid == "70001"
    assert first.evidence_code == "IDA"
    second = out.filter("id = 'FC:2'").first()
    assert second.curator_name == ""
    assert second.evidence_code is None


def test_unique_conflict_raises_only_when_the_annotation_reaches_the_output(spark):
    # Annotation 4 is on the childless gene: its conflicting evidence is never read.
    ok = _gene_wh(spark, extra_props=[(9, "annotation", 4, 22, "IMP", 0), (10, "annotation", 4, 22, "IDA", 0)])
    assert views.gene_annotations(ok).count() == 2
    bad = _gene_wh(spark, extra_props=[(9, "annotation", 1, 22, None, 0)])
    with pytest.raises((PySparkException, Py4JJavaError)):
        views.gene_annotations(bad).collect()


def test_publication_flag_is_three_valued(spark):
    base = dict(term=GO, pub=[(7, "PMID:7", None), (8, "PMID:8", None), (9, "PMID:9", None)])
    wh = warehouse(spark, prop=[(1, "publication", 7, 28, "community", 0),
                                (2, "publication", 8, 28, "admin", 0), (3, "publication", 8, 28, "staff", 0)],
                   **base)
    flags = views.publication_flag(wh.pub, wh.prop, wh.term)
    assert rows(flags, "pub_id", "publication_community_curated", "publication_community_curated_conflict") == [
        (7, True, False), (8, False, False)]
    mixed = warehouse(spark, prop=[(1, "publication", 9, 28, "community", 0),
                                   (2, "publication", 9, 28, "admin", 0)], **base)
    flags = views.publication_flag(mixed.pub, mixed.prop, mixed.term)
    assert flags.first().publication_community_curated_conflict is True


def test_genotype_paths_credit_each_gene_once(spark):
    feature = [(10, 1, 1, "FXgn000000001", "g1"), (20, 1, 4, "FXgn000000001:al1", "a1"),
               (21, 1, 4, "FXgn000000001:al2", "a2"), (30, 1, 5, "gt1", None)]
    edges = [(1, 20, 30, 10, None), (2, 21, 30, 10, None), (3, 20, 10, 11, None), (4, 21, 10, 11, None)]
    wh = warehouse(spark, term=GO, feature=feature, feature_edge=edges,
                   annotation=[(1, 30, 100, 7, False)], pub=[(7, "PMID:7", None)],
                   prop=[(1, "organism", 1, 29, "70001", 0)])
    out = views.gene_annotations(wh, ("genotype",))
    assert rows(out, "gene_uniquename", "id") == [("FXgn000000001", "FC:1")]
