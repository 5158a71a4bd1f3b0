"""Approximate nearest neighbours with an inverted multi-index.

Both halves of the vectors are quantised on their own, so k centroids for each
give k * k cells.  A query visits the cells in order of the summed distances of
their two centroids, which a heap yields one by one, until they hold a set
share of all rows.  The rows of the visited cells are ranked by their exact
distance.  The share is measured, not guessed: it is the least that reaches the
target recall for held-out vectors of the sample on which the index was fitted.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genoweave.llm.tables import stored

SLICE_ROWS = 20_000  # rows of the index, and queries, that meet in one task
QUERY_ROWS = 1_000


def cell_order(to_first: np.ndarray, to_second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by rising summed distance."""
    first, second = np.argsort(to_first, kind="stable"), np.argsort(to_second, kind="stable")
    heap, seen = [(to_first[first[0]] + to_second[second[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(first[i]), int(second[j])
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(first) and b < len(second) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (to_first[first[a]] + to_second[second[b]], a, b))


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum((vectors ** 2).sum(1)[:, None] + (centroids ** 2).sum(1) - 2 * vectors @ centroids.T, 0)


def _kmeans(vectors: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    centroids = vectors[np.random.default_rng(3).permutation(len(vectors))[:k]]
    for _ in range(steps):
        of = _squared(vectors, centroids).argmin(1)
        centroids = np.stack([vectors[of == c].mean(0) if (of == c).any() else centroids[c]
                              for c in range(len(centroids))])
    return centroids


@dataclass
class MultiIndex:
    """The centroids of both halves, the rows in each cell, and the share of all rows that a query visits."""

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray
    share: float = 1.0

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return _squared(vectors[:, :half], self.first), _squared(vectors[:, half:], self.second)

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = self.distances(vectors)
        return first.argmin(1), second.argmin(1)

    def visited(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector, which cells it visits."""
        found = np.zeros((len(vectors), *self.counts.shape), dtype=bool)
        wanted = self.share * self.counts.sum()
        for row, (a, b) in enumerate(zip(*self.distances(vectors))):
            held = 0
            for cell in cell_order(a, b):
                found[row][cell] = True
                held += self.counts[cell]
                if held >= wanted:
                    break
        return found


def _matrix(vectors) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in vectors])


def _fit(sample: np.ndarray, centroids: int, neighbours: int, recall: float) -> MultiIndex:
    half = sample.shape[1] // 2
    index = MultiIndex(_kmeans(sample[:, :half], centroids), _kmeans(sample[:, half:], centroids), np.zeros((0, 0)))
    index.counts = np.zeros((len(index.first), len(index.second)))
    cells = index.cells(sample)
    np.add.at(index.counts, cells, 1)
    queries = sample[:: max(1, len(sample) // 200)]
    # The share of rows in cells no later than that of each true neighbour.
    needed = []
    for query, a, b in zip(queries, *index.distances(queries)):
        nearest = np.argsort(_squared(query[None], sample)[0])[1:neighbours + 1]
        before, held = np.zeros_like(index.counts), 0.0
        for cell in cell_order(a, b):
            held += index.counts[cell]
            before[cell] = held
        needed.extend(before[cells[0][nearest], cells[1][nearest]] / len(sample))
    index.share = min(1.0, float(np.quantile(needed, recall))) if needed else 1.0
    return index


def nearest_neighbours(vectors: DataFrame, is_query: Column, *, id_col: str = "vec_id", vector_col: str = "embedding",
                       neighbours: int = 10, centroids: int = 24, sample_rows: int = 20_000,
                       recall: float = 0.96) -> DataFrame:
    """The ``neighbours`` nearest rows found for each query row, by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the exact
    distance in double precision); ties go to the smaller id, and a row is not
    its own neighbour.  The index is fitted on at most about ``sample_rows``
    vectors and then holds every row.

    Rows without an id take no part, nor do vectors that are null, empty, zero,
    or hold a null or non-finite number, or whose length is not the commonest.
    Of rows that repeat an id, the smallest vector counts.  An empty table gives
    an empty result.
    """
    spark = vectors.sparkSession
    result = "query_id long, rank int, vec_id long, score double"
    v = F.col("v")
    usable = vectors.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("is_query")).where(
        F.exists(v, lambda x: x != 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    sizes = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if not sizes:
        return spark.createDataFrame([], result)
    usable = usable.where(F.size("v") == sizes["size"]).groupBy("id").agg(
        F.min("v").alias("v"), F.max("is_query").alias("is_query"))
    usable = stored(usable, "vectors")
    total = usable.count()
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample_rows / total)) \
        .limit(2 * sample_rows).orderBy("id").select("v").toPandas()
    if len(sample) < 2:
        sample = usable.limit(2).select("v").toPandas()
    index = _fit(_matrix(sample["v"]), centroids, neighbours, recall)

    @F.pandas_udf("first int, second int")
    def cell(v: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("first", "second"), index.cells(_matrix(v)))))

    rows = stored(usable.withColumn("cell", cell("v")).select("id", "v", "is_query", "cell.*"), "index-rows")
    index.counts = np.zeros_like(index.counts)
    for row in rows.groupBy("first", "second").count().collect():
        index.counts[row["first"], row["second"]] = row["count"]
    # Rows of one first centroid are dealt into slices of bounded size, and so are the queries.
    slices = [int(max(1, -(-n // SLICE_ROWS))) for n in index.counts.sum(1)]
    groups = max(1, -(-rows.where("is_query").count() // QUERY_ROWS))
    slices_of = F.element_at(F.array(*[F.lit(n) for n in slices]), F.col("first") + 1)
    dealt = rows.select("id", "v", "first", "second", F.pmod(F.xxhash64("id"), slices_of).alias("slice"),
                        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))

    @F.pandas_udf("array<struct<first:int,seconds:array<int>>>")
    def visits(v: pd.Series) -> pd.Series:
        return pd.Series([[{"first": i, "seconds": np.flatnonzero(of).tolist()} for i, of in enumerate(cells) if of.any()]
                          for at in range(0, len(v), 256) for cells in index.visited(_matrix(v.iloc[at:at + 256]))])

    queries = (rows.where("is_query").select("id", "v", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"),
                                             F.inline(visits("v")))
               .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), (slices_of - 1).cast("long")))))

    def rank(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            held = held.sort_values("id")
            ids, base, second = held["id"].to_numpy(), _matrix(held["v"]), held["second"].to_numpy()
            queries = _matrix(asked["v"])
            for at in range(0, len(asked), 64):
                rough = _squared(queries[at:at + 64], base)
                for distances, query, query_id, seconds in zip(rough, queries[at:at + 64], asked["id"].iloc[at:at + 64],
                                                               asked["seconds"].iloc[at:at + 64]):
                    open_ = np.flatnonzero(np.isin(second, seconds) & (ids != query_id))
                    if len(open_) > neighbours:
                        limit = np.partition(distances[open_], neighbours - 1)[neighbours - 1]
                        open_ = open_[distances[open_] <= limit * (1 + 1e-9) + 1e-9]
                    exact = np.sqrt(((base[open_] - query) ** 2).sum(1))
                    best = np.argsort(exact, kind="stable")[:neighbours]
                    out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[open_[best]], "score": exact[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["first", "slice", "group"]
    found = queries.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInPandas(
        rank, "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
