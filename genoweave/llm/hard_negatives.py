"""Hard negatives for contrastive training, by exact integer scores.

Vectors are rounded down to integers, and every anchor is scored against every
row.  Products of integer matrices are slow, and those in float32 are fast but
inexact, so the scores are computed in a residue number system: one float32
product modulo each of several small primes, small enough that every sum stays
exact.  Chinese remaindering then gives the exact signed score.

Anchors and rows meet in blocks.  A first pass finds each anchor's best rows of
its own label; each of them sets a window of scores, from which a second pass
takes the best rows of other labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from genoweave.llm.tables import stored

EXACT = 1 << 24  # float32 holds every integer up to this one
DEPTH = 256  # components summed in one product
LONGEST = float(1 << 55)  # squared lengths below this keep a hundredfold score within a long
ROWS, ANCHORS = 1 << 15, 1 << 12  # rows and anchors of a block
AT_ONCE = 256  # anchors whose scores are held at once


def residue_primes(bound: int, depth: int) -> list[int]:
    """Primes, largest first, whose product is over four times ``bound``.

    ``depth`` products of two centred residues of any of them add up exactly in float32.
    """
    limit = int(2 * (EXACT / depth) ** 0.5)
    primes, product = [], 1
    for n in range(limit, 2, -1):
        if product > 4 * bound:
            break
        if all(n % d for d in range(2, int(n ** 0.5) + 1)):
            primes.append(n)
            product *= n
    return primes


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    residues = values % prime
    return np.where(residues > prime // 2, residues - prime, residues)


def _wrapped(value: int) -> np.int64:
    return np.uint64(value % (1 << 64)).astype(np.int64)


def exact_scores(left: np.ndarray, right: np.ndarray, bound: int) -> np.ndarray:
    """All inner products of the rows of two integer matrices, none larger than ``bound`` (below 2^62) in size."""
    depth = min(DEPTH, max(left.shape[1], 1))
    scores = np.zeros((len(left), len(right)), np.int64)  # sums wrap at 2^64, but the true scores fit
    share = np.zeros(scores.shape)  # of the range that the primes span
    digits, product = [], 1
    for prime in residue_primes(bound, depth):
        a, b = (_centred(m, prime).astype(np.float32) for m in (left, right))
        residue = sum((a[:, at:at + depth] @ b[:, at:at + depth].T).astype(np.int64)
                      for at in range(0, left.shape[1], depth))
        # Mixed radix: the next digit counts multiples of the product of all primes so far.
        known, unit = 0, 1
        for digit, p in digits:
            known, unit = (known + digit * unit) % prime, unit * p % prime
        digit = (residue - known) * pow(unit, -1, prime) % prime
        scores += digit * _wrapped(product)
        share = (share + digit) / prime
        digits.append((digit, prime))
        product *= prime
    return scores - np.where(share > 0.5, _wrapped(product), 0)  # the upper half stands for negative scores


def _best(scores: np.ndarray, open_: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` places among ``open_`` with the highest scores, earlier ones first among equals."""
    held = scores[open_]
    if len(open_) > n:
        least = np.partition(held, len(held) - n)[len(held) - n]
        open_, held = open_[held >= least], held[held >= least]
    return open_[np.argsort(-held, kind="stable")[:n]]


def _matrix(table: pa.Table) -> np.ndarray:
    return table["v"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _in_blocks(asked: DataFrame, rows: DataFrame, bound: int, find: Callable, schema: str) -> DataFrame:
    """``find(anchor, scores, ids, labels)`` for every anchor and block of rows; it yields tuples of longs."""
    n_rows, n_anchors = rows.count(), asked.select("id").distinct().count()
    parallel = rows.sparkSession.sparkContext.defaultParallelism
    row_blocks = max(1, -(-n_rows // ROWS), min(parallel, n_rows // 1024))
    anchor_blocks = max(1, -(-n_anchors // ANCHORS))
    names = schema.replace(" long", "").split(", ")

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.withColumns({own: F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int"),
                               other: F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))})

    def meet(anchors: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and held.num_rows:
            held = held.sort_by("id")
            ids, labels, base = held["id"].to_numpy(), held["label"].to_numpy(), _matrix(held)
            for at in range(0, anchors.num_rows, AT_ONCE):
                part = anchors.slice(at, AT_ONCE)
                for anchor, scores in zip(part.drop(["v"]).to_pylist(), exact_scores(_matrix(part), base, bound)):
                    found.extend(find(anchor, scores, ids, labels))
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * len(names))], names=names)

    return (dealt(asked, "a", anchor_blocks, "r", row_blocks).groupBy("a", "r")
            .cogroup(dealt(rows, "r", row_blocks, "a", anchor_blocks).groupBy("a", "r")).applyInArrow(meet, schema))


def _first(df: DataFrame, by: list[str], of: str, n: int) -> DataFrame:
    """The first ``n`` rows for each ``by``: highest ``<of>_score`` first, then smallest ``<of>_id``."""
    order = Window.partitionBy(*by).orderBy(F.desc(f"{of}_score"), f"{of}_id")
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, *, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", scale: int = 256, positives: int = 5, negatives: int = 3,
                        lowest: int = 50, highest: int = 95) -> DataFrame:
    """Hard negatives for each anchor and each of its best rows of the same label.

    A component ``x`` counts as ``floor(scale * x)``, and a row's score is its
    inner product with the anchor; among equal scores the smaller id comes
    first.  For an anchor and a positive, the first ``negatives`` rows of other
    labels are returned whose score is ``lowest`` to ``highest`` percent of the
    positive's: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id or label take no part, nor do vectors that are null or
    empty, hold a null or non-finite number, are not of the commonest length,
    or are so long that scores would not fit in a long.  Of rows that repeat an
    id, the smallest vector counts.  An anchor may have no rows; an empty table
    gives an empty result.
    """
    x, v = F.col("x"), F.col("v")
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("x"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).where(
        (F.size(x) > 0) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) * scale < LONGEST)))
    usable = usable.withColumn("v", F.transform(x, lambda c: F.floor(c * scale))).where(
        F.aggregate(v, F.lit(0.0), lambda total, c: total + c.cast("double") * c.cast("double")) < LONGEST)
    usable = usable.groupBy("id").agg(F.min(F.struct("v", "label")).alias("row"), F.max("is_anchor").alias("is_anchor"))
    usable = stored(usable.select("id", "row.*", "is_anchor"), "integer-vectors")
    sizes = usable.groupBy(F.size("v").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0).cast("long"), lambda total, c: total + c * c)).alias("longest")
    ).orderBy(F.desc("n"), "size").first()
    size, bound = (sizes["size"], sizes["longest"]) if sizes else (0, 0)
    usable = usable.where(F.size("v") == size)
    rows, anchors = usable.drop("is_anchor"), usable.where("is_anchor").drop("is_anchor")

    def same_label(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        open_ = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        for place in _best(scores, open_, positives):
            yield anchor["id"], ids[place], scores[place]

    def other_label(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        other = labels != anchor["label"]
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            open_ = np.flatnonzero(other & (100 * scores >= lowest * score) & (100 * scores <= highest * score))
            for place in _best(scores, open_, negatives):
                yield anchor["id"], positive["positive_id"], score, ids[place], scores[place]

    found = _in_blocks(anchors, rows, bound, same_label, "anchor_id long, positive_id long, positive_score long")
    best = _first(found, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = stored(anchors.join(best, "id"), "anchors-with-positives")
    found = _in_blocks(asked, rows, bound, other_label,
                       "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
