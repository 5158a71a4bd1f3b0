"""Snapshots compared by bucket, and the commonest values of a column."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from genoweave import queries
from genoweave.operators.reference_data import common_facet_values
from genoweave.plans.storage import read_current
from genoweave.sources.tables import read_warehouse


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="genoweave-test-")


def test_filters_change_only_annotations_and_their_evidence(spark, sf0001):
    wh, kept = read_warehouse(spark, sf0001), queries.curation_filters(spark, sf0001)
    found = queries.filter_changes(spark, sf0001).cache()
    gone = wh.annotation.join(kept, "feature_cvterm_id", "left_anti").select(F.col("feature_cvterm_id").cast("string"))
    removed = found.filter("table = 'annotation' AND change = 'removed'").select("key")
    assert removed.exceptAll(gone).isEmpty() and gone.exceptAll(removed).isEmpty() and not gone.isEmpty()
    added = {table: found.filter(F.col("table") == table).filter("change = 'added'").count() for table in ("annotation", "prop")}
    assert found.count() == gone.count() + sum(added.values())


def test_commonest_values_stay_within_their_error(spark):
    rng = random.Random(2)
    values = [None if rng.random() < 0.1 else f"v{int(rng.paretovariate(0.6)) % 5000}" for _ in range(20_000)]
    exact = {v: values.count(v) for v in set(values) if v}
    rows = spark.createDataFrame([(v, None) for v in values], "many string, none int").repartition(6)
    found = common_facet_values(rows, ["many", "none"], top=10, tracked=512).collect()
    assert {r.facet for r in found} == {"many"} and len(found) == 10
    assert all(abs(r.n - exact[r.value]) <= r.max_error for r in found)
    least = min(r.n for r in found)
    assert all(n <= least + r.max_error for v, n in exact.items() if v not in {r.value for r in found} for r in found[:1])
