"""Operators on annotation-file lines: filtering, identifier resolution, options.

Lines are ``(file, line_no, text)`` rows; see :mod:`genoweave.sources.gaf`.
Lookups against the identifier map and the block lists are equi-joins on
*distinct* keys (symbols, synonym fields, with/from items), which are far
fewer than lines, and the results are joined back on the line key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoweave.functions.columns import field, split_keep
from genoweave.sources.gaf import data_lines, read_id_map

DEFAULT_TAXON = "taxon:70001"
SPECIES_PREFIXES = ["Falb_", "Falb\\"]


def filter_taxon(gaf_line: DataFrame, taxon: str = DEFAULT_TAXON) -> DataFrame:
    """Data lines whose 13th field is exactly ``taxon``."""
    lines = data_lines(gaf_line)
    return lines.filter(field(F.col("fields"), 13) == F.lit(taxon)).select("file", "line_no", "text")


def strip_isoform(value: Column) -> Column:
    """Remove a final ``-R`` plus one capital letter."""
    return F.regexp_replace(value, "-R[A-Z]$", "")


def strip_species(value: Column, prefixes: list[str] = SPECIES_PREFIXES) -> Column:
    out = value
    pattern = "^(" + "|".join(p.replace("\\", "\\\\") for p in prefixes) + ")"
    return F.regexp_replace(out, pattern, "")


def gene_id_suffixes(lines: DataFrame, id_map: DataFrame) -> DataFrame:
    """For lines ``(file, line_no, symbol, synonyms)``, the text to append to synonyms.

    Level 1 is the symbol, level 2 the symbol without its isoform suffix,
    level 3 every synonym item without species prefix and isoform suffix,
    all hits in item order.  The first level with a hit wins.  A hit is an
    alias that exists in the map, whatever its value.
    """
    m = id_map.select(F.col("alias"), F.col("gene_id"))
    symbols = lines.select("symbol").distinct()
    level1 = m.select(F.col("alias").alias("_a1"), F.col("gene_id").alias("_g1"))
    level2 = m.select(F.col("alias").alias("_a2"), F.col("gene_id").alias("_g2"))
    sym = (symbols
           .join(level1, F.col("symbol") == F.col("_a1"), "left")
           .join(level2, strip_isoform(F.col("symbol")) == F.col("_a2"), "left")
           .select("symbol",
                   (F.col("_a1").isNotNull() | F.col("_a2").isNotNull()).alias("_sym_hit"),
                   F.when(F.col("_a1").isNotNull(), F.col("_g1")).otherwise(F.col("_g2")).alias("_sym_gene")))

    syn_fields = lines.select("synonyms").distinct()
    items = syn_fields.select("synonyms", F.posexplode(F.split(F.col("synonyms"), r"\|", -1)).alias("pos", "item")) \
        .withColumn("key", strip_isoform(strip_species(F.col("item"))))
    hits = items.join(m, F.col("key") == F.col("alias")).select("synonyms", "pos", "gene_id")
    syn = (hits.groupBy("synonyms")
           .agg(F.array_sort(F.collect_list(F.struct("pos", "gene_id"))).alias("_hits"))
           .select("synonyms",
                   F.concat_ws("", F.transform("_hits", lambda h: F.concat(F.lit("|"), h["gene_id"]))).alias("_syn_suffix")))

    out = lines.join(sym, "symbol", "left").join(syn, "synonyms", "left")
    suffix = (F.when(F.col("_sym_hit"), F.concat(F.lit("|"), F.col("_sym_gene")))
              .when(F.col("_syn_suffix").isNotNull(), F.col("_syn_suffix"))
              .otherwise(F.lit("")))
    return out.withColumn("suffix", suffix).drop("_sym_hit", "_sym_gene", "_syn_suffix")


def resolve_gene_ids(gaf_line: DataFrame, id_alias: DataFrame) -> DataFrame:
    """Append gene ids found by symbol, stripped symbol or synonyms to field 11."""
    lines = data_lines(gaf_line).select("file", "line_no",
                                        field(F.col("fields"), 3).alias("symbol"),
                                        field(F.col("fields"), 11).alias("synonyms"))
    out = gene_id_suffixes(lines, read_id_map(id_alias))
    return out.select("file", "line_no", F.concat(F.col("synonyms"), F.col("suffix")).alias("synonyms"))


def prepare_gaf_lines(gaf_line: DataFrame, id_alias: DataFrame, taxon: str = DEFAULT_TAXON) -> DataFrame:
    """Keep one taxon's lines, append resolved gene ids to synonyms, re-join the fields.

    Fields are split on tab with trailing empty fields dropped, so the text
    never ends with a tab; every other field is unchanged byte for byte.
    """
    parts = F.split(F.regexp_replace(F.col("text"), "\t+$", ""), "\t", -1)
    lines = (gaf_line.withColumn("fields", parts)
             .filter(F.get(F.col("fields"), 12) == F.lit(taxon))
             .select("file", "line_no", "fields",
                     field(F.col("fields"), 3).alias("symbol"),
                     field(F.col("fields"), 11).alias("synonyms")))
    out = gene_id_suffixes(lines, read_id_map(id_alias))
    new_syn = F.concat(F.col("synonyms"), F.col("suffix"))
    rebuilt = F.transform(F.col("fields"), lambda v, i: F.when(i == 10, new_syn).otherwise(v))
    return out.select("file", "line_no", F.array_join(rebuilt, "\t").alias("text"))


def apply_gaf_options(gaf_line: DataFrame) -> DataFrame:
    """Keep the first with/from id; synonyms are left out of the load."""
    lines = data_lines(gaf_line)
    wf = field(F.col("fields"), 8)
    return lines.select("file", "line_no",
                        F.when(wf == "", F.lit(None).cast("string"))
                        .otherwise(F.substring_index(wf, "|", 1)).alias("with_from"))


def qualifier_flags(gaf_line: DataFrame) -> DataFrame:
    """Negation, contributes-to and colocalizes-with flags from field 4."""
    lines = data_lines(gaf_line)
    q = F.split(field(F.col("fields"), 4), r"\|", -1)
    return lines.select("file", "line_no",
                        F.array_contains(q, "NOT").alias("is_not"),
                        F.array_contains(q, "contributes_to").alias("contributes_to"),
                        F.array_contains(q, "colocalizes_with").alias("colocalizes_with"))


def stamp_provenance(gaf_line: DataFrame, database: str = "FX",
                     source_version: str = "2026-06-30") -> DataFrame:
    """Default assigning and source database; record the upstream release."""
    lines = data_lines(gaf_line)
    f15, f1 = field(F.col("fields"), 15), field(F.col("fields"), 1)
    return lines.select("file", "line_no",
                        F.when(f15 == "", F.lit(database)).otherwise(f15).alias("assigned_by"),
                        F.when(f1 == "", F.lit(database)).otherwise(f1).alias("source_database"),
                        F.lit(source_version).alias("source_version"))


def remap_taxa(gaf_line: DataFrame, taxon_map: DataFrame) -> DataFrame:
    """Replace retired taxon ids in field 13 by canonical ones.

    ``taxon_map`` holds ``(old_taxon, new_taxon)`` such as ``taxon:70235`` to
    ``taxon:70234``; it is a short configured list and is broadcast.
    Output: ``file, line_no, taxon, remapped``.
    """
    lines = data_lines(gaf_line).select("file", "line_no", field(F.col("fields"), 13).alias("old_taxon"))
    out = lines.join(F.broadcast(taxon_map), "old_taxon", "left")
    return out.select("file", "line_no", F.coalesce("new_taxon", "old_taxon").alias("taxon"),
                      F.col("new_taxon").isNotNull().alias("remapped"))


# ---------------------------------------------------------------------------
# Block lists and extensions


def block_ids(blocklist_lines: DataFrame, list_name: str) -> DataFrame:
    """Ids of one curation list: first token of each non-blank, non-comment line."""
    rows = blocklist_lines.filter((F.col("list") == list_name)
                                  & (F.trim(F.col("text")) != "")
                                  & ~F.col("text").startswith("!"))
    return rows.select(F.regexp_extract("text", r"^([^\t ]*)", 1).alias("id")).distinct()


def drop_blocked_terms(gaf_line: DataFrame, curation_list: DataFrame,
                       list_name: str = "blocked_terms") -> DataFrame:
    """Data lines whose term (field 5) is not on the block list.

    Curation lists are short, fixed-size files, so the ids are broadcast.
    """
    lines = data_lines(gaf_line).select("file", "line_no", field(F.col("fields"), 5).alias("term_id"))
    blocked = F.broadcast(block_ids(curation_list, list_name).withColumnRenamed("id", "term_id"))
    return lines.join(blocked, "term_id", "left_anti").select("file", "line_no")


def blocked_mapping_lines(lines: DataFrame, curation_list: DataFrame,
                          list_name: str = "blocked_mappings") -> DataFrame:
    """``(file, line_no)`` of lines whose with/from (field 8) holds a blocked id.

    An id with a prefix blocks equal items, ignoring case; an id without one
    blocks items whose text after the first ``:`` equals it, ignoring case.
    """
    ids = block_ids(curation_list, list_name).select(F.lower("id").alias("id"))
    full = F.broadcast(ids.filter(F.col("id").contains(":")))
    bare = F.broadcast(ids.filter(~F.col("id").contains(":")))
    items = lines.select("file", "line_no",
                         F.explode(F.split(field(F.col("fields"), 8), "[|,]", -1)).alias("item")) \
        .select("file", "line_no", F.lower(F.trim("item")).alias("item"))
    items = items.withColumn("after", F.when(F.col("item").contains(":"),
                                             F.expr("substring(item, instr(item, ':') + 1)")))
    hit_full = items.join(full, items["item"] == full["id"], "left_semi").select("file", "line_no")
    hit_bare = items.join(bare, items["after"] == bare["id"], "left_semi").select("file", "line_no")
    return hit_full.unionByName(hit_bare).distinct()


def drop_blocked_mappings(gaf_line: DataFrame, curation_list: DataFrame,
                          list_name: str = "blocked_mappings") -> DataFrame:
    """Data lines with no blocked with/from item.  Run before with/from is cut to one id."""
    lines = data_lines(gaf_line)
    blocked = blocked_mapping_lines(lines, curation_list, list_name)
    return lines.select("file", "line_no").join(blocked, ["file", "line_no"], "left_anti")


def split_extensions(gaf_line: DataFrame) -> DataFrame:
    """One row per extension item ``relation(value)`` of field 16, with group and position."""
    lines = data_lines(gaf_line).select("file", "line_no", field(F.col("fields"), 16).alias("ext"),
                                        field(F.col("fields"), 9).alias("aspect"),
                                        field(F.col("fields"), 5).alias("term_id"))
    return split_extension_column(lines.filter(F.col("ext") != ""), "ext")


def split_extension_column(lines: DataFrame, column: str) -> DataFrame:
    groups = lines.select("*", F.posexplode(F.split(F.col(column), r"\|", -1)).alias("grp", "_g"))
    items = groups.select("*", F.posexplode(F.split(F.col("_g"), ",", -1)).alias("pos", "item")).drop("_g")
    has_paren = F.col("item").contains("(") & F.col("item").contains(")")
    open_at = F.instr(F.col("item"), "(")
    close_at = F.length("item") - F.instr(F.reverse(F.col("item")), ")") + 1
    return items.select(
        *[c for c in lines.columns if c != column],
        F.col("grp").cast("int").alias("grp"), F.col("pos").cast("int").alias("pos"),
        F.when(has_paren & (close_at > open_at), F.trim(F.expr("substring(item, 1, instr(item, '(') - 1)")))
        .alias("relation"),
        F.when(has_paren & (close_at > open_at), F.expr("substring(item, instr(item, '(') + 1, "
                                                       "length(item) - instr(reverse(item), ')') - instr(item, '('))"))
        .otherwise(F.col("item")).alias("value"))


EXTENSION_COLUMNS = ["file", "line_no", "grp", "pos", "relation", "value"]

# Relations that mean "exists during" on a cellular component.
TIME_RELATIONS = ["happens_during", "occurs_during", "during"]


def rewrite_extension_relations(extensions: DataFrame) -> DataFrame:
    """On cellular-component lines (aspect C), time relations become ``exists_during``."""
    return extensions.withColumn(
        "relation",
        F.when((F.col("aspect") == "C") & F.col("relation").isin(TIME_RELATIONS), F.lit("exists_during"))
        .otherwise(F.col("relation")))


def check_duplicate_extensions(extensions: DataFrame, exempt: list[str] | None = None) -> DataFrame:
    """Extension items repeated within one group of a line, as rejects."""
    ext = extensions
    if exempt:
        ext = ext.filter(~F.col("term_id").isin(exempt))
    dup = (ext.groupBy("file", "line_no", "grp", "relation", "value")
           .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))
    return dup.select(F.concat_ws(":", F.col("file"), F.col("line_no").cast("string")).alias("row_key"),
                      F.lit("duplicate_extension").alias("rule"),
                      F.concat(F.coalesce(F.col("relation"), F.lit("")), F.lit("("), F.col("value"), F.lit(")"))
                      .alias("detail"))


def check_extension_relations(extensions: DataFrame, allowed: DataFrame) -> DataFrame:
    """Extension relations not allowed for the annotated term's vocabulary.

    ``extensions`` carries ``cv_name`` of the annotated term; ``allowed`` is
    the configured ``(cv_name, relation)`` list.  Vocabularies without any
    entry are unrestricted; an entry with a null relation allows none.
    """
    restricted = F.broadcast(allowed.select("cv_name").distinct())
    pairs = F.broadcast(allowed.filter(F.col("relation").isNotNull()))
    ext = extensions.filter(F.col("relation").isNotNull())
    bad = (ext.join(restricted, "cv_name", "left_semi")
           .join(pairs, ["cv_name", "relation"], "left_anti"))
    return bad.select(F.concat_ws(":", F.col("file"), F.col("line_no").cast("string")).alias("row_key"),
                      F.lit("extension_relation").alias("rule"),
                      F.concat_ws(" ", F.col("cv_name"), F.col("relation")).alias("detail"))


# Aspect letters of an annotation file and the vocabulary each names.
ASPECT_VOCABULARY = [("P", "biological_process"), ("F", "molecular_function"), ("C", "cellular_component")]
