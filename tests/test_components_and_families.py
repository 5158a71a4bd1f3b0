"""Connected parts of graphs, and the jobs that need them, on invented rows."""

import random

import pytest

from genoweave.operators import components, families, reference_data
from genoweave.sources.fetched_records import read_protein_domains
from tests.helpers import table, warehouse


def reachable(edges, start):
    seen, ahead = set(), [start]
    while ahead:
        node = ahead.pop()
        for a, b in edges:
            if a == node and b not in seen:
                seen.add(b)
                ahead.append(b)
    return seen


def plain_loops(edges):
    """Nodes that reach themselves, with the smallest node that they reach and are reached from."""
    to = {a: reachable(edges, a) for a, _ in edges}
    return {a: min(b for b in to[a] if a in to.get(b, ())) for a in to if a in to[a]}


def graph(spark, edges):
    return spark.createDataFrame(edges, "a string, b string")


@pytest.mark.parametrize("seed", range(3))
def test_loops_equal_mutual_reachability(spark, seed):
    rng = random.Random(seed)
    edges = [(f"n{rng.randrange(18)}", f"n{rng.randrange(18)}") for _ in range(24)]
    found = {r.node: r.loop for r in components.loops(graph(spark, edges + edges[:3])).collect()}
    assert found == plain_loops(edges)
    reverse = {r.node: r.loop for r in components.loops(graph(spark, [(b, a) for a, b in edges])).collect()}
    assert reverse == found


def test_a_graph_without_circles_has_no_loops(spark):
    assert components.loops(graph(spark, [(f"n{i}", f"n{i + 1}") for i in range(12)])).isEmpty()
    assert components.loops(graph(spark, [])).isEmpty()


def test_components_follow_edges_both_ways(spark):
    chain = [(f"c{i:02}", f"c{i + 1:02}") for i in range(20)]
    random.Random(1).shuffle(chain)
    found = {r.node: r.component for r in components.connected_components(graph(spark, [*chain, ("x", "y"), ("z", "y"), ("q", "q")])).collect()}
    assert found == {f"c{i:02}": "c00" for i in range(21)} | {"x": "x", "y": "x", "z": "x", "q": "q"}


def test_names_of_one_paper_become_one_publication(spark):
    wh = warehouse(spark, pub=[(7, "PMID:2", "title"), (5, "doi:10.1/X", None), (8, "PMID:9", "other"), (9, "FX_REF:1", None)],
                   prop=[(1, "publication", 5, 28, "community", 0), (2, "publication", 7, 28, "curator", 0)])
    records = spark.createDataFrame([("1", "10.1/x"), ("2", "https://doi.org/10.1/X"), ("9", " "), ("9", None)], "pmid string, doi string")
    refs = spark.createDataFrame([("PMID:1",), ("PMID:3",), ("PMID:9",)], "uniquename string")
    out = {r.uniquename: r for r in reference_data.merge_references(wh.pub, refs, wh.prop, wh.term, records).collect()}
    assert sorted(out) == ["FX_REF:1", "PMID:1", "PMID:3", "PMID:9"]
    paper = out["PMID:1"]
    assert (paper.pub_id, paper.aliases, paper.title, paper.added) == (5, ["PMID:2", "doi:10.1/X"], "title", False)
    assert paper.properties == {"canto_curator_role": ["community", "curator"]}
    assert out["PMID:3"].added and not out["PMID:9"].added


def test_families_are_genes_with_the_same_domains_in_order(spark):
    def cds(protein, tag):
        return ("CDS", {k: [v] for k, v in (("protein_id", protein), ("locus_tag", tag)) if v})

    features = spark.createDataFrame([cds("P1", "Falb_CG1"), cds("P2", "g2"), cds("P3", "g3"), cds("P1", "g0"), cds("P4", "g4"),
                                      cds(None, "g5"), ("gene", {"protein_id": ["P2"], "locus_tag": ["g6"]})],
                                     "feature_type string, qualifiers map<string,array<string>>")
    alias = table(spark, "id_alias", [(1, "CG1", "old"), (2, "CG1", "g1")])

    def hit(name, start, end, db="x"):
        return f'{{"dbname": "{db}", "id": "{name}", "name": null, "start": {start}, "end": {end}}}'

    scans = [(1, "P1", [hit("B", 50, 60), hit("A", 1, 9), hit("A", 1, 9, "y")]), (2, "P2", [hit("A", 3, 9), hit("B", 10, 20)]),
             (3, "P3", [hit("B", 1, 9), hit("A", 10, 20)]), (4, "P4", []), (5, "P9", [hit("A", 1, 2)])]
    domains = spark.createDataFrame([(n, f'{{"domains_by_id": {{"{p}": [{", ".join(hits)}]}}}}') for n, p, hits in scans],
                                    "result_no bigint, text string")
    out = families.domain_families(families.protein_genes(features, alias), read_protein_domains(domains))
    assert sorted(map(tuple, out.collect())) == [(["A", "B"], ["g0", "g1", "g2"], 3), (["B", "A"], ["g3"], 1)]


def test_unmapped_species_tags_are_errors(spark):
    features = spark.createDataFrame([("CDS", {"protein_id": ["P1"], "locus_tag": ["Falb_CG9"]})],
                                     "feature_type string, qualifiers map<string,array<string>>")
    with pytest.raises(Exception, match="unmapped locus tag: CG9"):
        families.protein_genes(features, table(spark, "id_alias", [])).collect()
