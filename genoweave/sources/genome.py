"""Genome records (EMBL flat files) as numbered lines, features and sequence chunks.

Records arrive as ``(file, record_no, line_no, text)``.  Two rules keep the
work distributed when one record (a chromosome) holds most lines:

* Sequence lines carry their end position, so each becomes a positioned
  chunk on its own, with no window over the record.
* Feature-table state (which feature a line belongs to, whether its
  qualifiers have begun, which qualifier a wrapped line continues) needs
  line order.  It is found slice by slice and carried over between slices
  (see :mod:`genoweave.operators.running`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoweave.operators.running import with_running_state

RECORD = ["file", "record_no"]
FEATURE = ["file", "record_no", "feature_no"]

KEY_LINE = r"^FT   \S"
QUALIFIER_LINE = r"FT {19}/"
KEPT_QUALIFIERS = ["gene", "gene_synonym", "locus_tag", "product", "protein_id"]
KEPT_QUALIFIER_LINE = r"FT\s+/(" + "|".join(KEPT_QUALIFIERS) + r")="
KEPT_FEATURE_TYPES = ["CDS", "ncRNA", "rRNA", "tRNA"]


def read_genome_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read EMBL files into ``(file, record_no, line_no, text)``.

    Each file is read whole and split into records at ``//`` lines; lines
    are numbered within their record.  Files spread over tasks.
    """
    raw = spark.read.text(paths, wholetext=True).select(F.input_file_name().alias("file"), "value")
    records = raw.select("file", F.posexplode(F.split("value", r"(?m)^//[^\n]*\n?", -1)).alias("record_no", "body")) \
        .filter(F.trim("body") != "")
    lines = records.select("file", F.col("record_no").cast("bigint").alias("record_no"),
                           F.posexplode(F.split(F.concat(F.col("body"), F.lit("//")), "\n", -1)).alias("pos", "text"))
    return lines.select("file", "record_no", (F.col("pos") + 1).cast("bigint").alias("line_no"),
                        F.regexp_replace("text", "\r$", "").alias("text"))


def record_ids(lines: DataFrame) -> DataFrame:
    """``(file, record_no, seq_id)`` from each record's ID line."""
    return (lines.filter(F.col("text").startswith("ID"))
            .groupBy(*RECORD)
            .agg(F.min(F.regexp_extract("text", r"^ID\s+([^;\s]+)", 1)).alias("seq_id")))


def _with_feature_state(lines: DataFrame) -> DataFrame:
    """Lines with the feature of the latest feature-table line up to each, and its latest qualifier line.

    Adds ``is_key``, ``is_qualifier``, ``feature_no`` (key lines so far),
    ``feature_key``, ``in_qualifiers`` and ``qualifier_line``.
    """
    in_table = F.col("text").startswith("FT")
    lines = lines.withColumn("is_key", in_table & F.col("text").rlike(KEY_LINE)) \
        .withColumn("is_qualifier", in_table & F.col("text").rlike(QUALIFIER_LINE))
    key = F.struct("line_no", F.regexp_extract("text", r"^FT   (\S+)", 1).alias("key"))
    out = with_running_state(lines, RECORD, "line_no", counts={"feature_no": F.col("is_key")},
                             latest={"_key": F.when(F.col("is_key"), key),
                                     "_qualifier": F.when(F.col("is_qualifier") & ~F.col("is_key"), F.col("line_no"))})
    own = F.when(F.col("_qualifier") > F.col("_key.line_no"), F.col("_qualifier"))
    return out.select(*lines.columns, "feature_no", F.col("_key.key").alias("feature_key"),
                      own.isNotNull().alias("in_qualifiers"), own.alias("qualifier_line"))


def feature_table(lines: DataFrame) -> DataFrame:
    """Feature-table lines with their feature block state."""
    return _with_feature_state(lines.filter(F.col("text").startswith("FT")))


def assign_feature_blocks(lines: DataFrame) -> DataFrame:
    """Every line with the feature it belongs to and whether qualifiers have begun.

    Other lines take the state of the latest feature-table line before them.
    """
    return _with_feature_state(lines).select(*RECORD, "line_no", "text", "feature_key", "feature_no", "in_qualifiers")


def read_sequences(lines: DataFrame) -> DataFrame:
    """Sequence lines between ``SQ`` and ``//`` as ``(seq_id, start, bases)`` chunks.

    A line's start is its trailing position minus its base count plus one.
    """
    marks = (lines.filter(F.col("text").startswith("SQ") | F.col("text").startswith("//"))
             .groupBy(*RECORD)
             .agg(F.min(F.when(F.col("text").startswith("SQ"), F.col("line_no"))).alias("_sq"),
                  F.max(F.when(F.col("text").startswith("//"), F.col("line_no"))).alias("_end")))
    seq = (lines.filter(F.col("text").rlike(r"^\s+[A-Za-z][A-Za-z ]*\s+[0-9]+\s*$"))
           .join(marks, RECORD)
           .filter((F.col("line_no") > F.col("_sq"))
                   & (F.col("_end").isNull() | (F.col("line_no") < F.col("_end")))))
    bases = F.regexp_replace(F.regexp_extract("text", r"^\s*([A-Za-z][A-Za-z ]*?)\s+[0-9]+\s*$", 1), " ", "")
    end = F.regexp_extract("text", r"([0-9]+)\s*$", 1).cast("bigint")
    chunks = seq.select(*RECORD, bases.alias("bases"), end.alias("_end_pos"))
    return (chunks.join(record_ids(lines), RECORD)
            .select("seq_id", (F.col("_end_pos") - F.length("bases") + 1).cast("bigint").alias("start"), "bases"))


def _location_text(ft: DataFrame) -> DataFrame:
    """Per feature, the location: key-line remainder plus wrapped location lines."""
    loc_lines = ft.filter((F.col("feature_no") > 0) & ~F.col("in_qualifiers"))
    piece = F.when(F.col("is_key"), F.regexp_extract("text", r"^FT   \S+\s+(.*)$", 1)) \
        .otherwise(F.regexp_extract("text", r"^FT\s+(.*)$", 1))
    return (loc_lines.groupBy(*FEATURE)
            .agg(F.min(F.when(F.col("is_key"), F.col("feature_key"))).alias("feature_type"),
                 F.array_sort(F.collect_list(F.struct("line_no", F.trim(piece).alias("p")))).alias("_parts"))
            .select(*FEATURE, "feature_type",
                    F.concat_ws("", F.transform("_parts", lambda x: x["p"])).alias("location")))


def parse_location(location):
    """Strand, ordered 1-based segments and partial flags of a location text."""
    starts = F.regexp_extract_all(location, F.lit(r"[<>]?([0-9]+)(?:\.\.[<>]?([0-9]+))?"), 1)
    ends = F.regexp_extract_all(location, F.lit(r"[<>]?([0-9]+)(?:\.\.[<>]?([0-9]+))?"), 2)
    segs = F.arrays_zip(starts.alias("s"), ends.alias("e"))
    segments = F.transform(segs, lambda x: F.struct(
        x["s"].cast("bigint").alias("start"),
        F.when(x["e"] == "", x["s"]).otherwise(x["e"]).cast("bigint").alias("end")))
    return {
        "strand": F.when(location.contains("complement"), F.lit(-1)).otherwise(F.lit(1)),
        "segments": segments,
        "partial_start": location.contains("<"),
        "partial_end": location.contains(">"),
    }


def _qualifier_values(ft: DataFrame) -> DataFrame:
    """Per feature, ``map<name, array<value>>`` of all qualifiers in order."""
    q = ft.filter((F.col("feature_no") > 0) & F.col("in_qualifiers"))
    head = F.regexp_extract("text", r"/([^=\s]+)", 1)
    first_val = F.when(F.col("text").contains("="), F.regexp_extract("text", r"/[^=\s]+=(.*)$", 1)).otherwise(F.lit(""))
    cont_val = F.trim(F.regexp_extract("text", r"^FT\s+(.*)$", 1))
    q = q.select(*FEATURE, F.col("qualifier_line").alias("_qline"), "line_no", "is_qualifier",
                 F.when(F.col("is_qualifier"), head).alias("_name"),
                 F.when(F.col("is_qualifier"), F.trim(first_val)).otherwise(cont_val).alias("_v"))
    per_q = (q.groupBy(*FEATURE, "_qline")
             .agg(F.max("_name").alias("name"),
                  F.array_sort(F.collect_list(F.struct("line_no", "_v"))).alias("_parts")))
    per_q = per_q.withColumn("_text", F.expr(
        "array_join(transform(_parts, x -> x._v), CASE WHEN name = 'translation' THEN '' ELSE ' ' END)"))
    per_q = per_q.withColumn("value", F.regexp_replace(F.regexp_replace("_text", '^"', ""), '"$', ""))
    per_name = (per_q.groupBy(*FEATURE, "name")
                .agg(F.array_sort(F.collect_list(F.struct("_qline", "value"))).alias("_vals"))
                .select(*FEATURE, "name", F.transform("_vals", lambda x: x["value"]).alias("values")))
    return (per_name.groupBy(*FEATURE)
            .agg(F.map_from_entries(F.collect_list(F.struct("name", "values"))).alias("qualifiers")))


def read_genome_features(lines: DataFrame) -> DataFrame:
    """One row per feature (not ``source``) with location, strand, segments and qualifiers."""
    ft = feature_table(lines)
    loc = _location_text(ft).filter(F.col("feature_type") != "source")
    parsed = parse_location(F.col("location"))
    quals = _qualifier_values(ft)
    out = (loc.join(record_ids(lines), RECORD, "left")
           .join(quals, FEATURE, "left"))
    return out.select(*FEATURE, "feature_type", "seq_id",
                      parsed["strand"].cast("int").alias("strand"), parsed["segments"].alias("segments"),
                      parsed["partial_start"].alias("partial_start"), parsed["partial_end"].alias("partial_end"),
                      F.coalesce("qualifiers", F.create_map().cast("map<string,array<string>>")).alias("qualifiers"))
