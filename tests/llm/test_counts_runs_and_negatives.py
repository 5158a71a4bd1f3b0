"""The language model, periodic runs and hard negatives against plain Python, on rows made up for these tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from genoweave.llm import hard_negatives, katz, periodic_runs, queries
from tests.llm import plain

DOCS = "doc_id long, text string, source string, n long"


def texts(seed, n):
    rng = random.Random(seed)
    return [" ".join(rng.choice("abcdefgh")[:1] + str(min(9, int(rng.expovariate(0.5)))) for _ in range(rng.randrange(40)))
            for _ in range(n)]


def frame(spark, values):
    return spark.createDataFrame([(i, t, "extra", 1) for i, t in enumerate(values)], DOCS)


@pytest.mark.parametrize("training, vocabulary", [
    (texts(1, 60) + [None, "", " \n", "A0 a0\ta0"], 5), (texts(2, 60), 1000), (["x x x x x x x", "x"], 5), ([], 5)])
def test_katz_scores_match_plain_python(spark, monkeypatch, training, vocabulary):
    monkeypatch.setattr(katz, "PARTITION", 100)
    monkeypatch.setattr(katz, "AT_ONCE", 300)
    asked = texts(3, 40) + [None, "", "new words only", "A1 a1 NEW É é"]
    model = katz.fit_katz(frame(spark, training), vocabulary=vocabulary)
    got = {r.doc_id: tuple(r)[1:] for r in katz.score_texts(frame(spark, asked), model).collect()}
    if training:
        for i, expected in enumerate(plain.katz_scores(training, asked)):
            assert got[i] == pytest.approx(expected, rel=1e-9)
    else:
        assert got[40] == pytest.approx((1, 0, 0, np.log10(0.5))) and got[42] == pytest.approx((4, 0, 0, 4 * np.log10(0.5)))


def test_katz_scores_of_no_texts_are_none(spark):
    model = katz.fit_katz(frame(spark, ["a b"]))
    assert katz.score_texts(frame(spark, []), model).count() == 0


def test_longest_lyndon_words_are_the_ones_before_smaller_suffixes():
    rng = random.Random(4)
    for _ in range(2000):
        s = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(1, 30))]
        expected = [next((j for j in range(i + 1, len(s)) if s[j:] < s[i:]), len(s)) - i for i in range(len(s))]
        assert periodic_runs.lyndon_lengths(s) == expected


@pytest.mark.parametrize("repeats", [2, 3, 4])
def test_runs_match_their_definition(spark, repeats):
    rng = random.Random(5)
    rows = [" ".join(rng.choice(["a", "A", "b"][:rng.randrange(1, 4)]) for _ in range(rng.randrange(60))) for _ in range(150)]
    rows += [None, "", " \n", "a b c " * 50 + "d", "x " * 3000, " ".join(f"w{i % 700}" for i in range(3000))]
    found = periodic_runs.collapse_runs(frame(spark, rows), repeats=repeats).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (rows[row.doc_id] or "").encode().split()
        runs = [(0, 3000, 700)] * (repeats < 5) if len(words) == 3000 and words[0] == b"w0" else \
            [(0, 3000, 1)] if len(words) == 3000 else plain.periodic_runs(words, repeats, 6)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)


def test_summary_names_the_run_that_repeats_most(spark):
    rows = ["a " * 8 + "b c " * 9 + "d", "a b " * 6 + "x " + "c " * 6, "plain", None]
    got = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli)
           for r in queries.repeated_stretches(frame(spark, rows)).collect()}
    assert got == {0: (2, 8, 18, 2, 9000), 1: (2, 0, 12, 2, 6000), 2: (0, None, None, None, None), 3: (0, None, None, None, None)}


@pytest.mark.parametrize("width, size", [(1, 5), (3, 1 << 26), (64, 200), (300, 90_000)])
def test_scores_by_residues_are_exact(width, size):
    rng = np.random.default_rng(6)
    a, b = rng.integers(-size, size + 1, (7, width)), rng.integers(-size, size + 1, (9, width))
    assert (hard_negatives.exact_scores(a, b, width * size * size) == a.astype(object) @ b.T.astype(object)).all()


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", 50)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    monkeypatch.setattr(hard_negatives, "AT_ONCE", 3)
    rng = np.random.default_rng(7)
    rows = [(i, rng.integers(-3, 4, 4).tolist(), int(rng.integers(3))) for i in range(150)]
    odd = [(200, None, 1), (203, [], 1), (206, [1.0, None, 0.0, 0.0], 1), (209, [float("nan")] * 4, 1), (212, [1.0], 1),
           (215, [1e300] * 4, 1), (218, [1.0] * 4, None), (None, [1.0] * 4, 1), (0, [0.5 * x for x in rows[0][1]], 9)]
    table = [(i, [x / 2 for x in v], label, "extra") for i, v, label in rows[1:]] + [(i, v, label, "extra") for i, v, label in odd]
    rows[0] = (0, rows[0][1], 9)
    found = hard_negatives.mine_hard_negatives(
        spark.createDataFrame(table, "vec_id long, embedding array<double>, label long, id string"), F.col("vec_id") % 3 == 0, scale=2)
    assert sorted(tuple(r) for r in found.collect()) == plain.hard_negatives(rows, lambda i: i % 3 == 0)


def test_no_vectors_have_no_negatives(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).count() == 0
