"""Ontology files in OBO form, as lines, to vocabulary tables.

A file is a header and then stanzas of ``tag: value`` lines.  One term may have
stanzas in several files; the fullest one names it, and the parents of all of
them count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ID_EXPRESSION = "4611686018427387904 + pmod(xxhash64('term', accession), 2305843009213693952)"


def _quoted(value: Column) -> Column:
    """The text between the first double quotes, with escaped quotes restored."""
    return F.regexp_replace(F.regexp_extract(value, r'^\s*"((?:[^"\\]|\\.)*)"', 1), r'\\(.)', "$1")


def stanza_lines(ontology_line: DataFrame) -> DataFrame:
    """``(file, stanza, kind, tag, value)`` of every tagged line; stanza 0 is the file's header."""
    lines = ontology_line.dropDuplicates(["file", "line_no"]).withColumn("text", F.trim("text"))
    by_file = Window.partitionBy("file").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    opens = F.col("text").rlike(r"^\[\w+\]$")
    numbered = lines.withColumn("stanza", F.sum(opens.cast("int")).over(by_file)).withColumn(
        "kind", F.last(F.when(opens, F.regexp_extract("text", r"\w+", 0)), ignorenulls=True).over(by_file))
    return numbered.filter(F.col("text").rlike(r"^[\w-]+:")).select(
        "file", "stanza", "kind", F.regexp_extract("text", r"^([\w-]+):", 1).alias("tag"),
        F.trim(F.regexp_extract("text", r"^[\w-]+:(.*)$", 1)).alias("value"))


def load_ontologies(ontology_line: DataFrame) -> dict[str, DataFrame]:
    """The tables ``term``, ``edge`` and ``synonym`` of all terms in the files.

    ``term`` has the columns of the stored term table, ``edge`` is
    ``(subject, object, relation)`` by accession and ``synonym`` is
    ``(accession, synonym, scope)``; all rows are distinct.
    """
    lines = stanza_lines(ontology_line)
    spaces = lines.filter((F.col("stanza") == 0) & (F.col("tag") == "default-namespace")).groupBy("file").agg(
        F.min("value").alias("default_name"))
    tagged = lines.filter(F.col("kind") == "Term")
    ids = tagged.filter(F.col("tag") == "id").select("file", "stanza", F.col("value").alias("accession"))
    tagged = tagged.join(ids, ["file", "stanza"])

    def first(tag: str, value: Column = F.col("value")) -> Column:
        return F.min(F.when(F.col("tag") == tag, value))

    stanzas = tagged.groupBy("file", "stanza", "accession").agg(
        first("namespace").alias("namespace"), first("name").alias("name"),
        first("def", _quoted(F.col("value"))).alias("definition"),
        F.coalesce(F.max(F.when(F.col("tag") == "is_obsolete", F.lower("value") == "true")), F.lit(False)).alias("obsolete"),
        F.count(F.lit(1)).alias("size")).join(spaces, "file", "left")
    synonyms = tagged.filter(F.col("tag") == "synonym").select(
        "accession", _quoted(F.col("value")).alias("synonym"),
        F.nullif(F.regexp_extract("value", r'"\s+([A-Z]+)', 1), F.lit("")).alias("scope")).distinct()
    # A named stanza tells more of a term than one that only adds parents.
    fullest = F.struct(F.col("name").isNotNull(), "size", "file", "stanza")
    terms = stanzas.groupBy("accession").agg(
        F.max_by(F.struct(F.coalesce("namespace", "default_name").alias("cv_name"), "name", "definition"), fullest).alias("t"),
        F.max("obsolete").alias("is_obsolete"))
    listed = synonyms.groupBy("accession").agg(F.array_sort(F.collect_set("synonym")).alias("synonyms"))
    terms = terms.join(listed, "accession", "left").select(
        F.expr(ID_EXPRESSION).alias("cvterm_id"), "t.cv_name", "accession", "t.name", "t.definition", "is_obsolete",
        "synonyms")
    # Notes in braces and names after "!" follow the parent's id.
    words = F.split(F.regexp_replace("value", r"\s*[!{].*$", ""), r"\s+")
    edges = tagged.filter(F.col("tag").isin("is_a", "relationship")).select(
        F.col("accession").alias("subject"), F.element_at(words, -1).alias("object"),
        F.when(F.col("tag") == "is_a", "is_a").otherwise(words[0]).alias("relation")).distinct()
    return {"term": terms, "edge": edges, "synonym": synonyms}


def ontology_rows(ontology_line: DataFrame) -> DataFrame:
    """All loaded terms, each with its synonyms and the parents that any file gives it."""
    tables = load_ontologies(ontology_line)
    parents = tables["edge"].groupBy(F.col("subject").alias("accession")).agg(
        F.array_sort(F.collect_set(F.struct("relation", "object"))).alias("parents"))
    return tables["term"].join(parents, "accession", "left").select(
        *tables["term"].columns, F.coalesce("parents", F.array().cast("array<struct<relation:string,object:string>>"))
        .alias("parents"))
