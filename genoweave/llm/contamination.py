"""Benchmark passages in documents, by a positional inverted index.

The index stores one posting for every document word that also occurs in a
benchmark: its term, document and position.  A phrase is looked up from its
rarest term: each posting of that term, moved back by the term's offset in the
phrase, is a place where the phrase could start.  The lists of the other terms,
moved by their own offsets, are intersected with these places.  All steps are
DataFrame operations, and only postings of documents that hold a rarest term
are ever brought together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genoweave.llm.tables import stored

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DOCUMENT = ["doc_key", "text_key"]  # two rows are one document here if both id and text are equal


def lower_ascii(word: Column) -> Column:
    """A-Z in lower case and every other character as it is."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)) \
        .otherwise(F.translate(word, UPPER, LOWER))


def text_key(doc_id: Column, text: Column) -> Column:
    """A hash that tells the row of a document from others with the same id."""
    return F.xxhash64(doc_id, text)


def padded_words(text: Column) -> Column:
    """The words of a text between two empty strings, so that the first word is at position 1."""
    return F.split(F.concat(F.lit("\n"), F.coalesce(text, F.lit("")), F.lit("\n")), SEPARATORS, -1)


def benchmark_windows(benchmark: DataFrame, *, id_col: str = "item_id", text_col: str = "text",
                      words: int = 10) -> DataFrame:
    """Every run of ``words`` words of each item (``item_id``, ``terms``); a shorter item is one run."""
    items = benchmark.select(F.col(id_col).alias("item_id"),
                             F.filter(padded_words(F.col(text_col)), lambda w: w != "").alias("terms"))
    items = items.where(F.size("terms") > 0).withColumn("terms", F.transform("terms", lower_ascii))
    last = F.greatest(F.size("terms") - words + 1, F.lit(1))
    return items.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(1), last), lambda i: F.slice("terms", i, words))).alias("terms")).distinct()


@dataclass(frozen=True)
class PositionalIndex:
    """``phrases`` (phrase, terms), ``vocabulary`` (term_id, term) and ``postings`` (term_id, document, position).

    Term 0 is the end of a document; its position tells the number of words.
    """

    phrases: DataFrame
    vocabulary: DataFrame
    postings: DataFrame

    def documents(self) -> DataFrame:
        """One row per document row with ``n_words``."""
        return self.postings.where("term_id = 0").select(*DOCUMENT, "doc_id", (F.col("position") - 1).alias("n_words"))


def build_index(docs: DataFrame, phrases: DataFrame, *, id_col: str = "doc_id",
                text_col: str = "text") -> PositionalIndex:
    """Index the whole text of every document for the terms of ``phrases`` (column ``terms``)."""
    phrases = stored(phrases.select("terms").distinct().withColumn("phrase", F.monotonically_increasing_id()),
                     "phrases")
    terms = phrases.select(F.explode("terms").alias("term")).distinct()
    vocabulary = stored(terms.select((F.monotonically_increasing_id() + 1).alias("term_id"), "term")
                        .unionByName(docs.sparkSession.createDataFrame([(0, "")], "term_id long, term string")),
                        "vocabulary")
    words = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(id_col), F.lit(-1)).alias("doc_key"),
        text_key(F.col(id_col), F.col(text_col)).alias("text_key"),
        F.posexplode(padded_words(F.col(text_col))).alias("position", "word"))
    postings = (words.where("word != '' or position > 0").withColumn("term", lower_ascii(F.col("word")))
                .join(vocabulary, "term").select("term_id", *DOCUMENT, "doc_id", "position"))
    return PositionalIndex(phrases, vocabulary, stored(postings, "postings"))


def find_phrases(index: PositionalIndex, *, slop: int = 0) -> DataFrame:
    """Where the phrases occur: ``phrase``, the document's keys, ``start`` and ``length``.

    With ``slop`` 0 these are exact matches.  Otherwise they are proximity
    matches: each term lies at most ``slop`` words from its place, measured from
    the phrase's rarest term.
    """
    frequency = index.postings.groupBy("term_id").count()
    terms = (index.phrases.select("phrase", F.size("terms").alias("length"), F.posexplode("terms").alias("shift", "term"))
             .join(index.vocabulary, "term").join(frequency, "term_id"))
    by_phrase = Window.partitionBy("phrase")
    terms = (terms.withColumn("present", F.count("*").over(by_phrase)).where("present = length")
             .withColumn("rank", F.row_number().over(by_phrase.orderBy("count", "shift"))))
    terms = stored(terms.select("phrase", "length", "shift", "term_id", "rank"), "phrase-terms")

    places = stored(
        index.postings.join(terms.where("rank = 1"), "term_id")
        .select("phrase", "length", *DOCUMENT, (F.col("position") - F.col("shift")).alias("start")).distinct(),
        "phrase-anchors")
    # The second rarest terms leave few places; only their documents matter to the lists of common terms.
    second = terms.where("rank = 2")
    places = stored(_intersect(places, second, index.postings.join(second.select("term_id").distinct(), "term_id",
                                                                   "left_semi"), slop)
                    .unionByName(places.where("length = 1")), "phrase-places")
    near = stored(places.select("doc_key").distinct(), "phrase-documents")
    lists = index.postings.where("term_id > 0").join(near, "doc_key", "left_semi")
    return _intersect(places.where("length > 2"), terms.where("rank > 2"), lists, slop) \
        .unionByName(places.where("length <= 2"))


def _intersect(places: DataFrame, terms: DataFrame, lists: DataFrame, slop: int) -> DataFrame:
    """The places where each of the phrase's ``terms`` has a posting at its own shift."""
    wanted = places.join(terms.select("phrase", "shift", "term_id"), "phrase").withColumn(
        "position", F.col("start") + F.col("shift"))
    if slop:
        wanted = wanted.withColumn("position", F.explode(F.sequence(F.col("position") - slop, F.col("position") + slop)))
    keys = ["phrase", "length", *DOCUMENT, "start"]
    sizes = terms.groupBy("phrase").agg(F.count("*").alias("n_terms"))
    return (wanted.join(lists.select("term_id", *DOCUMENT, "position"), ["term_id", *DOCUMENT, "position"])
            .groupBy(*keys).agg(F.countDistinct("shift").alias("met"))
            .join(sizes, "phrase").where("met = n_terms").select(*keys))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, *, words: int = 10, id_col: str = "doc_id",
                           text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """How much of each document is benchmark text.

    Returns for every row of ``docs`` its ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    benchmark window), ``items`` (the items it holds, sorted as strings) and
    ``text_key`` (see :func:`text_key`).
    Null and empty texts have no words; repeated rows each get the same result;
    an empty benchmark hits nothing; other columns are not read.
    """
    windows = stored(benchmark_windows(benchmark, id_col=item_col, words=words), "benchmark-windows")
    index = build_index(docs, windows, id_col=id_col, text_col=text_col)
    matches = stored(find_phrases(index), "phrase-matches")
    hit = (matches.select(*DOCUMENT, F.explode(F.expr("sequence(start, start + length - 1)")).alias("position"))
           .distinct().groupBy(*DOCUMENT).agg(F.count("*").alias("n_hit")))
    items = (matches.select("phrase", *DOCUMENT).distinct().join(index.phrases, "phrase")
             .join(windows, "terms").groupBy(*DOCUMENT)
             .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    return (index.documents().join(hit.join(items, DOCUMENT), DOCUMENT, "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"), "text_key"))
