"""Stream restarts, view refresh, snapshots and the build on stored tables."""

import tempfile

import pytest
from pyspark.sql import functions as F

from genoweave import queries
from genoweave.plans import builds, storage
from genoweave.sources.tables import read_table, read_warehouse


def test_refresh_views_rerun_writes_identical_tables(spark, sf0001):
    wh = read_warehouse(spark, sf0001)
    first = {r.table: r.rows for r in builds.refresh_views(spark, wh).collect()}
    second = {r.table: r.rows for r in builds.refresh_views(spark, wh).collect()}
    assert first == second and len(first) == 9
    current = storage.read_current(spark, "gene_annotations")
    assert current.count() == first["gene_annotations"]


def test_snapshot_reread_gives_the_same_rows(spark, sf0001):
    wh = read_warehouse(spark, sf0001)
    counts = {r.table: r.rows for r in builds.stage_snapshot(spark, wh.tables(), "b1", "base").collect()}
    assert counts == {name: df.count() for name, df in wh.tables().items()}


def test_a_failed_snapshot_leaves_the_earlier_one_in_place(spark):
    root = tempfile.mkdtemp(prefix="genoweave-test-")
    old = {name: spark.range(2) for name in ("a", "b", "c")}
    builds.stage_snapshot(spark, old, "b1", "base", root)
    failing = spark.range(3).select(F.raise_error(F.lit("broken")).alias("id"))
    with pytest.raises(Exception, match="broken"):
        builds.stage_snapshot(spark, {"a": spark.range(3), "b": spark.range(3), "c": failing}, "b1", "base", root)
    assert [storage.read_current(spark, name, f"{root}/snapshots/b1/base").count() for name in old] == [2, 2, 2]


def test_nightly_build_counts_the_rows_of_its_nine_tables(spark, sf0001):
    root = tempfile.mkdtemp(prefix="genoweave-test-")
    out = {r.table: r.rows for r in builds.nightly_build(spark, sf0001, root=root).collect()}
    assert sorted(out) == sorted(builds.VIEW_ORDER)
    assert out == {name: storage.read_current(spark, name, root).count() for name in out}
    repeated = storage.read_current(spark, "repeated_feature_names", root).count()
    assert repeated == read_table(spark, sf0001, "feature").groupBy("uniquename").count().filter("count > 1").count()


def test_accepted_and_rejected_lines_add_up(spark, sf0001):
    lines = queries.annotation_load(spark, sf0001)
    data = read_table(spark, sf0001, "gaf_line").filter((F.col("text") != "") & ~F.col("text").startswith("!"))
    assert lines.count() == data.count()
    assert lines.filter("status = 'rejected' AND rule IS NULL").count() == 0
