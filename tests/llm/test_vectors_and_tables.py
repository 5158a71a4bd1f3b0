"""Vector search against brute force, and every text query over empty and odd tables."""

import inspect
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from genoweave.llm import near_duplicates, nearest, packing, queries, repeats

QUERIES = [f for n, f in inspect.getmembers(queries, inspect.isfunction) if f.__module__ == queries.__name__ and n[0] != "_"]


def test_neighbours_are_nearly_those_of_brute_force(spark):
    x = np.random.default_rng(0).normal(size=(1500, 16))
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (None, [1.0] * 16), (9005, [1.0])]
    found = nearest.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        assert abs(r.score - np.linalg.norm(x[r.query_id] - x[r.vec_id])) < 1e-12
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = sum(len(set(got[q]) & set(np.argsort(np.linalg.norm(x - x[q], axis=1))[1:11].tolist())) for q in range(0, 1500, 50))
    assert hits >= 0.9 * 300


@pytest.mark.parametrize("query", QUERIES, ids=lambda f: f.__name__)
def test_query_runs_on_odd_tables(spark, data_root, query):
    folder, parameters = f"{data_root}/odd", list(inspect.signature(query).parameters)
    if parameters == ["spark", "data_dir"]:
        assert query(spark, folder).collect()
    else:  # these take their table
        table = {"docs": "documents", "vectors": "embeddings"}[parameters[0]]
        assert query(spark.read.parquet(f"{folder}/{table}.parquet")).collect()


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert not near_duplicates.near_duplicate_groups(docs).collect()
    assert not repeats.remove_repeats(docs).collect()
    assert not packing.pack_documents(docs, os.environ["TOKENIZER_DIR"]).collect()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert not nearest.nearest_neighbours(vectors, F.lit(True)).collect()
