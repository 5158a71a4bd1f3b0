"""Closure, propagation and curation filters on invented ontologies."""

import random
from collections import deque

from genoweave.operators import curation
from tests.helpers import rows, table, term_rows, warehouse

IS_A, PART_OF, REGULATES = 12, 10, 40


def bfs_closure(edges):
    """Reference closure: breadth-first search over (node, relation-so-far) states."""
    out = {}
    nodes = {s for s, _, _ in edges} | {o for _, o, _ in edges}
    adj = {}
    for s, o, r in set(edges):
        adj.setdefault(s, []).append((o, r))
    for start in nodes:
        seen = {}
        queue = deque()
        for o, r in adj.get(start, []):
            state = (o, r)
            if state not in seen:
                seen[state] = 1
                queue.append(state)
        while queue:
            node, rel = queue.popleft()
            for o, r in adj.get(node, []):
                state = (o, "is_a" if rel == "is_a" and r == "is_a" else "part_of")
                if state not in seen:
                    seen[state] = seen[(node, rel)] + 1
                    queue.append(state)
        for (o, rel), d in seen.items():
            if o != start:
                out[(start, o, rel)] = d
    return out


def _closure(spark, edges):
    names = {IS_A: "is_a", PART_OF: "part_of"}
    term = table(spark, "term", term_rows([(REGULATES, "relationship", None, "regulates", None, False, None)]))
    te = table(spark, "term_edge", [(s, o, t) for s, o, t in edges])
    got = {(r.subject_id, r.object_id, r.relation): r.distance
           for r in curation.ontology_closure(term, te).collect()}
    expected = bfs_closure([(s, o, names[t]) for s, o, t in edges if t in names])
    return got, expected


def test_closure_handles_diamonds_cycles_and_mixed_paths(spark):
    edges = [(1, 2, IS_A), (1, 3, IS_A), (2, 4, IS_A), (3, 4, PART_OF), (4, 5, PART_OF),
             (5, 4, PART_OF), (6, 1, REGULATES), (1, 2, IS_A)]
    got, expected = _closure(spark, edges)
    assert got == expected
    assert got[(1, 4, "is_a")] == 2 and got[(1, 4, "part_of")] == 2
    assert (4, 4, "part_of") not in got and (6, 1, "is_a") not in got


def test_closure_equals_breadth_first_search_on_random_graphs(spark):
    rnd = random.Random(7)
    for _ in range(3):
        edges = [(rnd.randrange(12), rnd.randrange(12), rnd.choice([IS_A, PART_OF])) for _ in range(25)]
        got, expected = _closure(spark, edges)
        assert got == expected


ONTO = [(100, "biological_process", "GO:100", "process", None, False, None),
        (101, "biological_process", "GO:101", "specific process", None, False, None),
        (102, "biological_process", "GO:102", "very specific process", None, False, None),
        (300, "evidence_code", "ECO:1", "IDA", None, False, None),
        (301, "evidence_code", "ECO:2", "ISS", None, False, None),
        (302, "evidence_code", "ECO:3", "IEA", None, False, None),
        (50, "cvterm_property_type", None, "throughput_type", None, False, None)]
CODE_CLASSES = [(900, "term", 300, 50, "low throughput", 0), (901, "term", 301, 50, "non-experimental", 0),
                (902, "term", 302, 50, "non-experimental", 0)]


def _ann_wh(spark, annotation, evidence):
    prop = CODE_CLASSES + [(1000 + i, "annotation", a, 22, code, 0) for i, (a, code) in enumerate(evidence)]
    return warehouse(spark, term=ONTO, term_edge=[(101, 100, IS_A), (102, 101, IS_A)],
                     annotation=annotation, prop=prop)


def test_redundant_annotations_give_way_to_more_specific_or_better_ones(spark):
    annotation = [(1, 9, 100, 7, False), (2, 9, 101, 7, False), (3, 9, 101, 8, False),
                  (4, 9, 102, 7, False), (5, 8, 100, 7, False)]
    evidence = [(1, "ISS"), (2, "IEA"), (3, "IEA"), (4, "IDA"), (5, "IEA")]
    wh = _ann_wh(spark, annotation, evidence)
    closure = curation.ontology_closure(wh.term, wh.term_edge)
    ranks = curation.annotation_ranks(wh.prop, wh.term)
    kept = curation.drop_redundant_annotations(wh.annotation, ranks, closure, wh.term)
    # 1 (ISS, rank 1) is implied by 4 (IDA, rank 0) on a descendant; 2 and 3 (IEA) likewise;
    # 5 is alone on its feature.
    assert sorted(r.feature_cvterm_id for r in kept.collect()) == [4, 5]
    again = curation.drop_redundant_annotations(kept, ranks, closure, wh.term)
    assert again.count() == kept.count()


def test_same_term_keeps_the_best_ranked_smallest_id(spark):
    annotation = [(1, 9, 101, 7, False), (2, 9, 101, 8, False), (3, 9, 101, 9, False)]
    evidence = [(1, "IEA"), (2, "ISS"), (3, "ISS")]
    wh = _ann_wh(spark, annotation, evidence)
    closure = curation.ontology_closure(wh.term, wh.term_edge)
    kept = curation.drop_redundant_annotations(wh.annotation, curation.annotation_ranks(wh.prop, wh.term),
                                               closure, wh.term)
    assert sorted(r.feature_cvterm_id for r in kept.collect()) == [2]


def test_negated_annotations_remove_contradicted_non_experimental_rows(spark):
    annotation = [(1, 9, 101, 7, True), (2, 9, 102, 7, False), (3, 9, 102, 8, False),
                  (4, 9, 100, 7, False), (5, 8, 102, 7, False)]
    evidence = [(1, "IDA"), (2, "ISS"), (3, "IDA"), (4, "IEA"), (5, "ISS")]
    wh = _ann_wh(spark, annotation, evidence)
    closure = curation.ontology_closure(wh.term, wh.term_edge)
    ranks = curation.annotation_ranks(wh.prop, wh.term)
    kept = curation.drop_negated_annotations(wh.annotation, ranks, closure)
    # 2 descends from the NOT term; 3 is experimental; 4 is an ancestor; 5 is another feature.
    assert sorted(r.feature_cvterm_id for r in kept.collect()) == [1, 3, 4, 5]
    assert curation.drop_negated_annotations(kept, ranks, closure).count() == kept.count()


def test_reciprocal_annotations_are_added_once(spark):
    onto = [(101, "molecular_function", "GO:101", "protein binding", None, False, None),
            (300, "evidence_code", "ECO:1", "IPI", None, False, None),
            (31, "feature_cvtermprop_type", None, "with", None, False, None)]
    feature = [(10, 1, 1, "FXgn000000001", "a"), (11, 1, 1, "FXgn000000002", "b"),
               (12, 2, 1, "FXgn000000003", "c")]
    prop = [(1, "annotation", 1, 22, "IPI", 0), (2, "annotation", 1, 31, "FX:FXgn000000002", 0),
            (3, "annotation", 2, 22, "IPI", 0), (4, "annotation", 2, 31, "FX:FXgn000000003", 0)]
    wh = warehouse(spark, term=onto, feature=feature, annotation=[(1, 10, 101, 7, False), (2, 10, 101, 8, False)],
                   prop=prop)
    added = curation.reciprocal_annotations(wh.annotation, wh.prop, wh.term, wh.feature)
    # Gene 3 belongs to another organism, so only gene 2 gains a reciprocal.
    assert rows(added, "feature_id", "cvterm_id", "pub_id", "partner_feature_id") == [(11, 101, 7, 10)]
    with_added = curation.add_reciprocal_annotations(wh.annotation, wh.prop, wh.term, wh.feature)
    assert curation.reciprocal_annotations(with_added, wh.prop, wh.term, wh.feature).count() == 0
