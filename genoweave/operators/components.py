"""Connected parts of graphs that are too large for one machine.

Both searches run in rounds of distributed joins and write each round to the
shared checkpoint folder.  Nodes are strings; edges have the columns ``a`` and
``b``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genoweave.session import checkpoint_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)``: every node of ``edges`` with the smallest node that edges in either direction lead to.

    Every node points to the smallest node it knows.  In each round a node, and
    the one it points to, learn what the node's neighbours point to, and then
    every node skips to what its pointer points to.  So long chains shorten by
    half or more in a round.
    """
    both = _checkpoint(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = _checkpoint(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")))
    while True:
        seen = both.join(labels.select(F.col("node").alias("b"), F.col("component").alias("_other")), "b") \
            .groupBy(F.col("a").alias("node")).agg(F.min("_other").alias("_other")).join(labels, "node")
        offers = seen.select(F.explode(F.array("node", "component")).alias("node"), F.col("_other").alias("component"))
        hooked = labels.unionByName(offers).groupBy("node").agg(F.min("component").alias("component"))
        hooked = _checkpoint(hooked)
        ahead = hooked.select(F.col("node").alias("component"), F.col("component").alias("_next"))
        new = _checkpoint(hooked.join(ahead, "component").select("node", F.col("_next").alias("component")))
        if new.join(labels, ["node", "component"], "left_anti").isEmpty():
            return new
        labels = new


def _key(node: Column) -> Column:
    """The node behind a hash of it, so that the order of keys says nothing about the graph."""
    return F.concat(F.lpad(F.hex(F.xxhash64(node)), 16, "0"), node)


def _smallest_source(edges: DataFrame) -> DataFrame:
    """``(node, source)``: the smallest node from which each node can be reached, itself included."""
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    known = changed = _checkpoint(nodes.withColumn("source", F.col("node")))
    while not changed.isEmpty():
        offers = edges.join(changed, edges["a"] == changed["node"]).groupBy(F.col("b").alias("node")).agg(
            F.min("source").alias("_offer"))
        new = _checkpoint(known.join(offers, "node", "left").select(
            "node", F.least("source", "_offer").alias("source"), (F.col("_offer") < F.col("source")).alias("_changed")))
        known, changed = new.drop("_changed"), new.filter("_changed").drop("_changed")
    return known


def _leading_to_source(edges: DataFrame) -> DataFrame:
    """``(node, source)`` of the nodes from which ``source`` can be reached along edges of its own nodes."""
    found = frontier = _checkpoint(edges.filter("b = source").select(F.col("a").alias("node"), "source").distinct())
    while not frontier.isEmpty():
        before = edges.join(frontier.select(F.col("node").alias("b")), "b", "left_semi").select(
            F.col("a").alias("node"), "source").distinct()
        frontier = _checkpoint(before.join(found, "node", "left_anti"))
        found = found.unionByName(frontier)
    return found


def loops(edges: DataFrame) -> DataFrame:
    """``(node, loop)`` of every node on a circle; nodes that can reach each other share the smallest of them as ``loop``.

    Every node learns the smallest node that leads to it.  Nodes of one loop
    learn the same one, so edges between others can go.  Those that lead back
    to the smallest node form its loop; the rest is searched again.  Keys are in
    random order, so that a long chain without circles falls apart quickly.
    """
    left = _checkpoint(edges.select(_key(F.col("a")).alias("a"), _key(F.col("b")).alias("b")).distinct())
    parts = []
    while not left.isEmpty():
        # What has no way in or no way out is on no circle.
        left = left.join(left.select(F.col("b").alias("a")).distinct(), "a", "left_semi") \
            .join(left.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        left = _checkpoint(left)
        source = _smallest_source(left)
        within = _checkpoint(left.join(source.toDF("a", "source"), "a").join(source.toDF("b", "source"), ["b", "source"]))
        found = _leading_to_source(within)
        parts.append(found)
        done = found.select("node").unionByName(within.select(F.col("source").alias("node"))).distinct()
        left = _checkpoint(within.join(done.toDF("a"), "a", "left_anti").join(done.toDF("b"), "b", "left_anti").select("a", "b"))
    if not parts:
        return left.select(F.col("a").alias("node"), F.col("b").alias("loop"))
    members = parts[0]
    for part in parts[1:]:
        members = members.unionByName(part)
    members = members.select(F.expr("substring(node, 17)").alias("node"), "source")
    names = members.groupBy("source").agg(F.min("node").alias("loop"))
    return members.join(names, "source").select("node", "loop")
