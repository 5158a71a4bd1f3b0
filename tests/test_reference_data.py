"""Configured lookups on invented rows."""

from genoweave.operators import reference_data
from tests.helpers import rows, table, warehouse


def test_retired_taxa_take_the_id_that_replaces_them(spark):
    line = ["FX", "FXgn1", "s", "", "GO:1", "PMID:1", "IDA", "", "P", "", "", "gene"]
    gaf = table(spark, "gaf_line", [("f", 1, "\t".join([*line, "taxon:70235"])), ("f", 2, "\t".join([*line, "taxon:1"]))])
    out = reference_data.remap_taxa(gaf, {"taxon:70235": "taxon:70234"})
    assert rows(out, "line_no", "taxon", "remapped") == [(1, "taxon:70234", True), (2, "taxon:1", False)]


def test_taxa_of_living_organisms_stay_by_default(spark):
    line = "\t".join(["x"] * 12)
    gaf = table(spark, "gaf_line", [("f", i, f"{line}\ttaxon:{t}") for i, t in enumerate((70001, 70002, 70234, 70235))])
    assert rows(reference_data.remap_taxa(gaf), "line_no", "taxon") == [
        (0, "taxon:70001"), (1, "taxon:70002"), (2, "taxon:70234"), (3, "taxon:70234")]


def test_only_missing_terms_are_seeded(spark):
    term = table(spark, "term", [(1, "v", None, "held", None, False, None), (2, "w", None, "new", None, False, None)])
    config = {"v": ("V", {"held": "is there", "new": "is not"}), "empty": ("E", {})}
    seeded = reference_data.seed_vocabularies(spark, term, config)
    assert rows(seeded, "cv_name", "name", "definition", "is_obsolete") == [("v", "new", "is not", False)]
    row, again = seeded.first(), reference_data.seed_vocabularies(spark, term, config).first()
    assert row == again and row.cvterm_id >= 1 << 62 and row.accession.startswith("V:") and len(row.accession) == 9


def test_an_organism_has_a_taxon_only_if_it_has_one(spark):
    prop = table(spark, "prop", [(1, "organism", 16, 29, "70235", 0), (2, "organism", 16, 29, "70234", 0),
                                 (3, "organism", 11, 29, "70001", 0)])
    assert rows(reference_data.organism_taxa(prop), "organism_id", "taxonid") == [(11, "70001"), (16, None)]


def test_new_names_reach_only_genes_of_the_organism_they_are_for(spark):
    wh = warehouse(spark, feature=[(1, 11, 1, "g1", "old"), (2, 12, 1, "g1", "other")],
                   prop=[(1, "organism", 11, 29, "70001", 0), (2, "organism", 12, 29, "70002", 0)])
    updates = spark.createDataFrame([("g1", "new", "enzyme")], "uniquename string, name string, product string")
    out = reference_data.apply_names_and_products(wh.feature, wh.term, wh.prop, updates, "taxon:70001")
    assert rows(out, "feature_id", "name", "product") == [(1, "new", "enzyme")]


def test_term_uses_are_checked_by_accession_and_name(spark):
    term = table(spark, "term", [(1, "v", "GO:1", "binding", None, False, None)])
    used = spark.createDataFrame([("a", "GO:1", "binding"), ("b", "GO:2", None), ("c", None, "nothing"),
                                  ("d", "GO:1", None)], "row_key string, accession string, name string")
    assert rows(reference_data.check_term_names(term, used), "row_key", "rule") == [
        ("b", "unknown_accession"), ("c", "unknown_name")]


def test_references_keep_their_properties(spark):
    wh = warehouse(spark, prop=[(1, "publication", 5, 28, "community", 0)], pub=[(5, "PMID:1", "t")])
    refs = spark.createDataFrame([("PMID:1",), ("PMID:2",)], "uniquename string")
    out = {r.uniquename: r for r in reference_data.merge_references(wh.pub, refs, wh.prop, wh.term).collect()}
    assert out["PMID:1"].properties == {"canto_curator_role": ["community"]} and not out["PMID:1"].added
    assert out["PMID:2"].properties == {} and out["PMID:2"].added


def test_xrefs_route_by_prefix_and_unknown_prefixes_are_rejected(spark):
    fields = ["FX", "FXgn1", "s", "", "GO:1", "PMID:1|GO_REF:2", "IDA", "UniProtKB:Q1,NOPE:3", "P"]
    gaf = table(spark, "gaf_line", [("f", 1, "\t".join(fields))])
    out = reference_data.route_xrefs(gaf, reference_data.xref_routes(spark))
    assert rows(out, "xref", "destination") == [("GO_REF:2", "pub"), ("NOPE:3", "reject"), ("PMID:1", "pub"),
                                                ("UniProtKB:Q1", "dbxref")]


def test_vocabularies_without_entries_are_unrestricted(spark):
    allowed = reference_data.allowed_extension_relations(spark, {"cellular_component": ["exists_during"],
                                                                 "name_description": []})
    term = table(spark, "term", [(1, "cellular_component", "GO:1", "a", None, False, None),
                                 (2, "biological_process", "GO:2", "b", None, False, None),
                                 (3, "name_description", "ND:3", "c", None, False, None)])
    lines = []
    for i, (tid, aspect) in enumerate([("GO:1", "C"), ("GO:2", "P"), ("ND:3", "P")]):
        f = ["FX", "g", "s", "", tid, "PMID:1", "IDA", "", aspect, "", "", "", "", "", "",
             "during(GO:9),has_input(X:1)"]
        lines.append(("f", i + 1, "\t".join(f)))
    out = reference_data.check_line_extension_relations(table(spark, "gaf_line", lines), term, allowed)
    # Line 1: during becomes exists_during (allowed), has_input is not; line 2 unrestricted;
    # line 3 allows nothing.
    assert sorted(r.row_key + " " + r.detail for r in out.collect()) == [
        "f:1 cellular_component has_input", "f:3 name_description during",
        "f:3 name_description has_input"]
