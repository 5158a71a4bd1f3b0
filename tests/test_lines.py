"""Annotation lines, genome records and sequences on invented inputs."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from genoweave.operators import annotation_lines, genome_records
from genoweave.sources import genome
from tests.helpers import rows, table


def gaf(spark, lines):
    return table(spark, "gaf_line", [("f1", i + 1, t) for i, t in enumerate(lines)])


# Annotation lines below are made up for these tests.
def line(symbol="abc1", synonyms="", taxon="taxon:70001", term="GO:1", with_from=""):
    fields = ["FX", "FXgn000000001", symbol, "involved_in", term, "PMID:1", "IDA", with_from, "P", "name",
              synonyms, "protein", taxon, "20200101", "FX"]
    return "\t".join(fields)


def test_resolve_gene_ids_stops_at_the_first_level_with_a_hit(spark):
    lines = gaf(spark, ["!gaf-version: 2.2", line(symbol="abc1"), line(symbol="abc1-RB"),
                        line(symbol="zzz", synonyms="Falb_CG1|x|Falb\\CG2-RA|Falb_CG1"),
                        line(symbol="zzz", synonyms=""), line(symbol="empty")])
    id_alias = table(spark, "id_alias", [(1, "abc1", "G1"), (2, "CG1", "G7"), (3, "CG2", "G8"),
                                         (4, "empty", ""), (5, "CG1", "G9")])
    out = annotation_lines.resolve_gene_ids(lines, id_alias)
    assert rows(out, "line_no", "synonyms") == [
        (2, "|G1"), (3, "|G1"), (4, "Falb_CG1|x|Falb\\CG2-RA|Falb_CG1|G9|G8|G9"), (5, ""), (6, "|")]


def test_filter_taxon_is_exact(spark):
    lines = gaf(spark, [line(), line(taxon="taxon:70001|taxon:70100"), line(taxon="taxon:70001 "),
                        line(taxon="taxon:700010"), ""])
    assert [r.line_no for r in annotation_lines.filter_taxon(lines).collect()] == [1]


def test_blocked_mappings_match_prefixed_and_bare_ids_ignoring_case(spark):
    lines = gaf(spark, [line(with_from="UniProtKB:Q1|SGD:X"), line(with_from="uniprotkb:q2"),
                        line(with_from="SGD:Q3, SGD:Q9"), line(with_from="SGD:Q4")])
    lists = table(spark, "curation_list", [("blocked_mappings", 1, "UniProtKB:Q1 note"),
                                           ("blocked_mappings", 2, "UNIPROTKB:Q2"),
                                           ("blocked_mappings", 3, "q3"), ("blocked_mappings", 4, "!q4"),
                                           ("blocked_mappings", 5, "   ")])
    out = annotation_lines.drop_blocked_mappings(lines, lists)
    assert [r.line_no for r in out.collect()] == [4]


def test_extensions_split_and_rewrite_for_components(spark):
    fields = line().split("\t") + ["happens_during(GO:2),has_input(X:1)|during(GO:3),bare", ""]
    fields[8] = "C"
    lines = gaf(spark, ["\t".join(fields)])
    ext = annotation_lines.rewrite_extension_relations(annotation_lines.split_extensions(lines))
    assert rows(ext, "grp", "pos", "relation", "value") == [
        (0, 0, "exists_during", "GO:2"), (0, 1, "has_input", "X:1"), (1, 0, "exists_during", "GO:3"),
        (1, 1, None, "bare")]


# An EMBL-style genome record made up for these tests.
RECORD = [
    "ID   REC1; SV 1; circular; genomic DNA; STD; INV; 20 BP.",
    "AC   REC1; extra;",
    "AC   SECOND;",
    "XX",
    "FH   Key             Location/Qualifiers",
    "FT   source          1..20",
    "FT   CDS             complement(join(2..4,",
    "FT                   8..10))",
    "FT                   /locus_tag=\"Falb_CG1\"",
    "FT                   /product=\"a long",
    "FT                   product\"",
    "FT                   /note=\"dropped\"",
    "FT   tRNA            <12..>14",
    "FT                   /gene=\"trnA\"",
    "FT   misc_feature    15..16",
    "SQ   Sequence 20 BP;",
    "     acgtacgtac gtacgtacgt        20",
    "//",
]


def genome_lines(spark):
    return table(spark, "genome_line", [("g1", 1, i + 1, t) for i, t in enumerate(RECORD)])


def test_other_lines_within_a_feature_table_keep_its_state(spark):
    record = ["ID   R", "FT   gene            1..9", "XX", "FT                   /gene=\"a\"", "XX", "FT   CDS             1..9", "//"]
    lines = table(spark, "genome_line", [("g1", 1, i + 1, t) for i, t in enumerate(record)])
    state = {r.line_no: (r.feature_key, r.feature_no, r.in_qualifiers) for r in genome.assign_feature_blocks(lines).collect()}
    assert state[3] == ("gene", 1, False) and state[5] == ("gene", 1, True) and state[7][:2] == ("CDS", 2)


def test_read_genome_features_parses_locations_and_qualifiers(spark):
    feats = {r.feature_no: r for r in genome.read_genome_features(genome_lines(spark)).collect()}
    cds = feats[2]
    assert cds.feature_type == "CDS" and cds.strand == -1 and cds.seq_id == "REC1"
    assert [(s.start, s.end) for s in cds.segments] == [(2, 4), (8, 10)]
    assert cds.qualifiers["product"] == ["a long product"]
    trna = feats[3]
    assert trna.partial_start and trna.partial_end and trna.strand == 1
    assert 1 not in feats


def test_genome_cleaning_keeps_first_accession_and_maps_tags(spark):
    lines = genome_lines(spark)
    id_alias = table(spark, "id_alias", [(1, "CG1", "FXgn000000001")])
    cleaned = {r.line_no: r.text for r in genome_records.clean_genome_records(lines, id_alias).collect()}
    assert cleaned[2] == "AC   REC1;" and 3 not in cleaned and 4 not in cleaned
    assert cleaned[9].endswith('/systematic_id="FXgn000000001"')
    assert cleaned[11].endswith('product"') and 12 not in cleaned
    assert 15 not in cleaned


def test_unmapped_prefixed_locus_tag_fails(spark):
    lines = genome_lines(spark)
    id_alias = table(spark, "id_alias", [(1, "CG1", "0")])
    with pytest.raises((PySparkException, Py4JJavaError)):
        genome_records.map_locus_tags(lines, id_alias).collect()
