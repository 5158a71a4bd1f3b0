"""Turns raw documents into packed training sequences, in five stages.

Each stage takes all documents that the one before kept, and returns them with
the columns they came with; the last one returns token sequences.  Every
stage's result is written to shared storage and read back, so a lost executor
costs no more than the tasks it ran.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genoweave.llm import contamination, language, near_duplicates, packing, pii
from genoweave.llm.tables import read, stored


def _with_text_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key for each id and text, in a column that they don't have yet."""
    name = "text_key"
    while name in map(str.lower, docs.columns):
        name += "_"
    return docs.withColumn(name, contamination.text_key(F.col("doc_id"), F.col("text"))), name


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages which the labelled documents teach, and texts without letters.

    If no document teaches a language, only texts without letters go.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(~language.identify_language(F.col("text"), model)["rejected"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the text with the smallest document id of each group of near copies, and one of equal rows.

    Texts that share an id are told apart.  Documents without words, and rows without an id, stay.
    """
    keyed, key = _with_text_key(docs)
    known = keyed.where("doc_id is not null")
    groups = near_duplicates.near_duplicate_groups(known, id_col=key) \
        .select(F.col("doc_id").alias(key), "component_id").distinct()
    rows = known.groupBy(key).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_rows"))
    members = stored(groups.join(rows, key), "grouped-documents")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", key)).alias("first")) \
        .select(f"first.{key}", F.lit(True).alias("first"))
    changed = stored(members.join(first, key, "left").where("first is null or n_rows > 1")
                     .select(key, "first"), "duplicate-documents")
    return keyed.join(changed, key, "left_anti").select(docs.columns).unionByName(
        keyed.join(changed.where("first"), key, "left_semi").dropDuplicates([key]).select(docs.columns))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    found = contamination.contaminated_documents(docs, read(spark, data_dir, "benchmark"))
    keyed, key = _with_text_key(docs)
    hit = stored(found.where("n_hit > 0").select(F.col("text_key").alias(key)).distinct(), "contaminated-documents")
    return keyed.join(hit, key, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of each piece of personal data in its place."""
    masked = docs.withColumn("text", pii.mask_text(F.col("text")))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) \
        .select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences of power-of-two length."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
