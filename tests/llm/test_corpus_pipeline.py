"""Stages of the corpus pipeline on small rows made up for these tests."""

import tempfile

import pytest

import corpus_pipeline


def test_without_labels_only_texts_without_letters_go(spark):
    texts = ["some clean text", "\u0436\u0449", "12 !", "", None]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [0, 1]
    docs = spark.createDataFrame([(1, "clean text", None), (2, "12", "en")], docs.schema)
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_texts_that_share_an_id_are_judged_one_by_one(spark):
    first, second, third = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(1, first), (2, second), (5, first + " end"), (5, third), (5, third), (5, third + " end"), (5, "a text of its own"),
            (7, second), (8, ""), (8, ""), (None, first), (9, "9 " + third)]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()]
    thirds = [row for row in kept if row in ((5, third), (5, third + " end"))]
    assert len(thirds) == 1
    assert sorted(set(kept) - set(thirds), key=str) == sorted(
        [(1, first), (2, second), (5, "a text of its own"), (8, ""), (None, first)], key=str) and len(kept) == 6


def words(letter, n=80):
    return " ".join(f"{letter}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(n))


@pytest.fixture
def stages(spark, tmp_path):
    """Runs all stages over made-up documents and returns what each kept."""
    def run(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, text_key string"
        docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), "own") for i, t in rows], schema)
        folder = tempfile.mkdtemp(dir=tmp_path)
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([("b1", words("q", 15))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
        out = [docs]
        for _, stage in corpus_pipeline.STAGES:
            out.append(stage(spark, out[-1], folder))
        assert all(df.columns == docs.columns for df in out[:-1])
        packed = corpus_pipeline.run(spark, folder)
        assert packed.columns == out[-1].columns and packed.count() == out[-1].count()
        return out

    return run


def test_every_stage_takes_effect_and_keeps_other_columns(stages):
    rows = [(1, words("a")), (2, words("a") + " end"), (3, words("b") + " " + words("q", 15)), (4, words("c") + " to a@b.cd"), (5, "12 34")]
    _, known, single, clean, masked, packed = stages(rows)
    assert [sorted(r.doc_id for r in df.collect()) for df in (known, single, clean)] == [[1, 2, 3, 4], [1, 3, 4], [1, 4]]
    kept = {r.doc_id: r for r in masked.collect()}
    assert kept[4].text == words("c") + " to <email>" and kept[4].n_chars == len(kept[4].text) and kept[1].text_key == "own"
    assert {r.doc_id for r in packed.collect()} == {1, 4}


def test_no_documents_pass_through_all_stages(stages):
    assert [df.count() for df in stages([])] == [0] * 6
