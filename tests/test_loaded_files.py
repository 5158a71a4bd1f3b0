"""Ontology files, fetched records, domain scans and raw files, on rows made up for these tests."""

import gzip

from genoweave.operators import evidence
from genoweave.sources import fetched_records, gaf, genome, ontologies
from tests.helpers import rows, table, warehouse

OBO = {"a.obo": ["default-namespace: anatomy", "", "[Term]", "id: AX:1", "name: root", 'def: "a \\"whole\\" body" [X:1]',
                 'synonym: "body" EXACT []', 'synonym: "body" EXACT []', "", "[Term]", "id: AX:2", "name: arm",
                 "is_a: AX:1 {source=x} ! root", "relationship: part_of AX:1 ! root", "is_obsolete: true",
                 "[Typedef]", "id: part_of", "name: part of"],
       "b.obo": ["default-namespace: other", "[Term]", "id: AX:2", "is_a: AX:3"]}


def test_ontology_stanzas_become_terms_edges_and_synonyms(spark):
    lines = spark.createDataFrame([(f, i, t) for f, ls in OBO.items() for i, t in enumerate(ls)],
                                  "file string, line_no long, text string")
    tables = ontologies.load_ontologies(lines)
    assert rows(tables["term"], "accession", "cv_name", "name", "is_obsolete") == [
        ("AX:1", "anatomy", "root", False), ("AX:2", "anatomy", "arm", True)]
    assert tables["term"].filter("accession = 'AX:1'").first().definition == 'a "whole" body'
    assert rows(tables["edge"], "subject", "object", "relation") == [
        ("AX:2", "AX:1", "is_a"), ("AX:2", "AX:1", "part_of"), ("AX:2", "AX:3", "is_a")]
    assert rows(tables["synonym"], "accession", "synonym", "scope") == [("AX:1", "body", "EXACT")]


def test_records_fill_only_what_is_missing(spark):
    wh = warehouse(spark, pub=[(1, "PMID:7", None), (2, "PMID:8", "kept"), (3, "doi:1", None)])
    fields = ", ".join(f"{name} string" for name in fetched_records.RECORD_FIELDS)
    records = spark.createDataFrame([(1, "7", "first", "A", *[None] * 6), (2, "7", "second", "", *[None] * 6),
                                     (3, "8", "new", *[None] * 7)], f"record_id long, pmid string, {fields}")
    out = fetched_records.enrich_publications(wh.pub, wh.prop, wh.term, records)
    assert rows(out, "pub_id", "title", "authors", "filled") == [
        (1, "second", "A", ["title", "authors"]), (2, "kept", None, [])]


def test_the_latest_scan_of_a_protein_counts(spark):
    hit = '{"dbname": "D", "id": "%s", "name": null, "start": 1, "end": 9}'
    scan = '{"interproscan_version": "v", "domains_by_id": {%s}}'
    scans = [(1, scan % f'"P1": [{hit % "old"}], "P2": [{hit % "x"}, {hit % "x"}]'), (2, scan % f'"P1": [{hit % "new"}]')]
    out = fetched_records.read_protein_domains(spark.createDataFrame(scans, "result_no long, text string"))
    assert rows(out, "protein_id", "domain_id", "start") == [("P1", "new", 1), ("P2", "x", 1)]


def test_expression_qualifiers_are_compared_without_outer_space(spark):
    allowed = table(spark, "curation_list", [("expression_qualifiers", 1, "increased")])
    given = spark.createDataFrame([(1, "increased"), (2, " increased"), (3, "Increased"), (4, None), (5, " ")],
                                  "expression_id long, qualifier string")
    assert rows(evidence.check_expression_qualifiers(given, allowed), "row_key", "detail") == [("3", "Increased")]


def test_raw_files_are_read_as_numbered_lines(spark, tmp_path):
    with gzip.open(tmp_path / "x.gaf.gz", "wt") as out:
        out.write("!gaf-version: 2.2\nFX\tg1\n")
    lines = gaf.read_gaf_files(spark, str(tmp_path / "x.gaf.gz"))
    assert rows(lines, "text") == [("!gaf-version: 2.2",), ("FX\tg1",)]
    (tmp_path / "r.embl").write_text("ID   A\n//\nID   B\n//\n")
    assert genome.read_genome_files(spark, str(tmp_path / "r.embl")).select("record_no").distinct().count() == 2
