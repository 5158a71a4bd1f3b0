"""The operators with their production settings over the stored tables, one function ``(spark, data_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoweave.llm import (contamination, hard_negatives, html_text, katz, language, nearest, packing, periodic_runs, pii,
                           quality, repeats, url_rules)
from genoweave.llm.near_duplicates import near_duplicate_groups
from genoweave.llm.tables import held_out, read, stored

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document, counted by kind and listed as ``kind:start:end``.

    The counts and the checksum cover plain spans; ``spans`` also has the
    ``n_disguised`` ones that were found behind a disguise.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", pii.personal_spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return docs.select(
        "doc_id",
        *[_count(plain, kind).alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(joined(plain).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
        F.size(F.filter("found", lambda s: s["disguised"])).cast("long").alias("n_disguised"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in sequences of power-of-two length, with a checksum of each sequence."""
    packed = packing.pack_documents(read(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out fifth."""
    docs = read(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       language.identify_language(F.col("text"), model).alias("found")) \
        .select("doc_id", "held_out", "found.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, by rules fitted on all labels outside the held-out fifth."""
    measured = stored(read(spark, data_dir, "documents")
                      .select("doc_id", quality.statistics(F.col("text")).alias("s")).select("doc_id", "s.*"),
                      "text-statistics")
    labels = (read(spark, data_dir, "labels").where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").cast("double").alias("label")))
    rules = quality.fit_rules(measured.join(labels, "doc_id").drop("doc_id"))
    score = rules.score()
    return measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"),
                           F.when(score >= 0.3, 1).otherwise(0).alias("predicted"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return (read(spark, data_dir, "pages").select("page_id", "url", html_text.main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, among all vectors."""
    return nearest.nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once passages of 50 bytes that earlier documents have are removed."""
    kept = repeats.remove_repeats(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicate_groups(read(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document are benchmark text, and a checksum of the items found."""
    found = contamination.contaminated_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), "n_hit",
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document: their number, the one that repeats most often, and checksums."""
    found = periodic_runs.collapse_runs(docs)
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("times"), -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                                F.lit("\n"))), "")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), lines.alias("lines"),
                        "collapsed").select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def label_confusions(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every fiftieth vector."""
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's text is, by a model that has not seen the held-out tenth."""
    docs = read(spark, data_dir, "documents")
    held = held_out(F.col("doc_id"), 10)
    model = katz.fit_katz(docs.where(~held))
    return katz.score_texts(docs, model).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", F.lit(model.contexts.value.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
