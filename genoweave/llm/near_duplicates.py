"""Groups of documents whose word shingles overlap by a Jaccard similarity of at least a threshold.

The overlap of all documents is the product of the document-by-shingle matrix
with its transpose.  Only blocks that can hold an entry above the threshold are
multiplied:

* Equal shingle sets are one row of the matrix, however many documents have them.
* A similar set has all but a bounded number of a set's shingles.  So a row with
  more shingles than that which no other row has is left out.  Half of all
  possible shingles, the same for all documents, tell this of most rows.
* Among the rest, two similar sets meet in one of their rarest shingles: with
  all shingles in one order, rarest first, already the first
  ``n - ceil(t * n) + 1`` of each must meet.  Sets that meet there form a cluster.
* A cluster is cut into blocks of rows.  Every pair of blocks is multiplied in
  one task, which adds up the overlap counts and discards pairs whose sizes or
  counts are below the bound.

The links found are then followed to connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoweave.llm.byte_planes import packed, unpacked
from genoweave.llm.components import connected_components
from genoweave.llm.shingles import mix, shingle_sets, text_slices
from genoweave.llm.tables import stored

SAMPLED = np.uint64(1 << 63)  # hashes below this are half of all
RANGE = 1 << 19  # shingles, sampled or not, for each range of hashes
BLOCK = 512  # rows of a block
COLUMNS = 4096  # shingles multiplied at a time
AT_ONCE = 4 << 20  # bytes of text whose shingles are held at once
SETS_AT_ONCE = 1 << 20  # shingles of stored sets that are held at once


def _signature(shingles: np.ndarray) -> int:
    return int(mix(np.array([mix(shingles ^ np.uint64(len(shingles))).sum()], dtype=np.uint64)).view(np.int64)[0])


def _describe(texts: DataFrame, size: int, with_shingles: bool) -> DataFrame:
    """Per document the number of its shingles, the signature of their set, and the shingles themselves if wanted."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1, AT_ONCE):
            sizes, signatures, held = [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                sizes.append(len(shingles))
                signatures.append(_signature(shingles) if len(shingles) else None)
                held.append(shingles[:len(shingles) if with_shingles else 0].view(np.int64))
            ends = np.cumsum([0, *map(len, held)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*held, np.zeros(0, np.int64)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(signatures, pa.int64()), lists],
                names=["doc_id", "n_shingles", "signature", "shingles"])

    return texts.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, signature long, shingles array<long>")


def _own_shingles(texts: DataFrame, size: int, n_shingles: int) -> DataFrame:
    """For each set (``signature``) how many of the sampled shingles no other document was seen to have.

    Every slice of the texts sends its shingles in order, packed, to the range
    that they lie in, and gets back which of them nothing else sent.  A set
    that exact copies in other slices have counts no shingles as its own.
    """
    ranges = n_shingles // RANGE + 1
    width = (int(SAMPLED) >> 24) // ranges + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0, AT_ONCE):
            for at in range(0, batch.num_rows, 1 << 16):  # so many sets have numbers of two bytes
                sets = {}
                for shingles in shingle_sets(batch.column(0).slice(at, 1 << 16), size):
                    if len(shingles):
                        # Two shingles that fall together in forty bits only make a set look less distinct.
                        sets[_signature(shingles)] = shingles[:np.searchsorted(shingles, SAMPLED)] >> np.uint64(24)
                keys = np.concatenate([np.zeros(0, np.uint64), *sets.values()])
                if not len(keys):
                    continue
                numbers = np.repeat(np.arange(len(sets)), [len(s) for s in sets.values()])
                order = np.argsort(keys)
                keys, numbers = keys[order], numbers[order]
                found, first = np.unique(keys // np.uint64(width), return_index=True)
                parts = list(zip(first, np.append(first[1:], len(keys))))
                signatures = np.fromiter(sets, np.int64, len(sets))
                source = _signature(signatures.view(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), source)), pa.array(found.astype(np.int64)),
                     pa.array([packed(keys[a:b], 5) for a, b in parts], pa.binary()),
                     pa.array([packed(numbers[a:b], 2) for a, b in parts], pa.binary()),
                     pa.array([signatures.tobytes()] + [b""] * (len(found) - 1), pa.binary())],
                    names=["source", "range", "keys", "numbers", "signatures"])

    def single(parts: pd.DataFrame) -> pd.DataFrame:
        held = [unpacked(k, 5) for k in parts["keys"]]
        keys = np.concatenate(held)
        order = np.argsort(keys)
        new = np.append(True, keys[order][1:] != keys[order][:-1])
        own = np.zeros(len(keys), dtype=bool)
        own[order] = new & np.append(new[1:], True)
        numbers = [packed(unpacked(n, 2)[mine], 2)
                   for n, mine in zip(parts["numbers"], np.split(own, np.cumsum([len(h) for h in held])[:-1]))]
        return pd.DataFrame({"source": parts["source"], "numbers": numbers, "signatures": parts["signatures"]})

    def count(parts: pd.DataFrame) -> pd.DataFrame:
        signatures = np.frombuffer(max(parts["signatures"], key=len), dtype=np.int64)
        own = np.zeros(len(signatures), dtype=np.int64)
        for numbers in parts["numbers"]:
            own += np.bincount(unpacked(numbers, 2).astype(np.int64), minlength=len(signatures))
        return pd.DataFrame({"signature": signatures, "n_own": own})

    return (texts.select("text")
            .mapInArrow(deal, "source long, range long, keys binary, numbers binary, signatures binary")
            .groupBy("range").applyInPandas(single, "source long, numbers binary, signatures binary")
            .groupBy("source").applyInPandas(count, "signature long, n_own long")
            .groupBy("signature").agg(F.max("n_own").alias("n_own")))


def _texts_near(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose id is in ``ids``, and a few others.

    The ids mark cells of a table of at most 4096 x 8192 two-byte cells, which
    every task gets, so that no text is moved to be joined.
    """
    place = F.xxhash64("doc_id")
    row, cell = F.pmod(place, F.lit(4096)), F.pmod(F.shiftright(place, 12), F.lit(8192)).cast("short")
    marks = ids.groupBy(row.alias("row")).agg(F.collect_set(cell).alias("cells"))
    return texts.withColumn("row", row).join(F.broadcast(marks), "row").where(F.array_contains("cells", cell)).select(*texts.columns)


def _spare(n, percent: int):
    """How many of its ``n`` shingles a set can have that a similar set lacks."""
    return n - F.ceil(n * percent / 100)


def _comparable_sets(texts: DataFrame, described: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """One document of each set that may have a similar one, and the shingles of these documents and a few others."""
    n_shingles = described.agg(F.sum("n_shingles")).first()[0] or 0
    own = _own_shingles(texts, size, n_shingles)
    chosen = (described.where("signature is not null and doc_id is not null").groupBy("signature")
              .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")).join(own, "signature", "left")
              .where(F.coalesce("n_own", F.lit(0)) <= _spare(F.col("n"), percent)))
    chosen = stored(chosen.select("signature", "doc_id"), "comparable-documents")
    sets = _describe(_texts_near(texts, chosen), size, True).where("signature is not null")
    return chosen, stored(sets, "shingle-sets")


def _rarest_shared(sets: DataFrame, percent: int) -> DataFrame:
    """``(signature, shingle)``: of each set the rarest shingles in which a similar set must meet it.

    Only shingles that several sets have are listed: those that no other set
    has come first in the order, and meet nothing.  As in
    :func:`_own_shingles`, slices of the sets send their shingles in order,
    packed, to ranges of hashes, which count them and send the shared ones back.
    """
    ranges = (sets.agg(F.sum("n_shingles")).first()[0] or 0) // (2 * RANGE) + 1
    width = np.uint64((1 << 32) // ranges + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy().astype(np.int64)
            slices = (np.cumsum(sizes) - sizes) // SETS_AT_ONCE
            for piece in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(slices)) + 1):
                for part in (piece[at:at + (1 << 16)] for at in range(0, len(piece), 1 << 16)):
                    signatures = batch.column(0).slice(part[0], len(part)).to_numpy()
                    keys = batch.column(1).slice(part[0], len(part)).flatten().to_numpy().view(np.uint64)
                    numbers = np.repeat(np.arange(len(part)), sizes[part])
                    order = np.argsort(keys)
                    keys, numbers = keys[order], numbers[order]
                    found, first = np.unique((keys >> np.uint64(32)) // width, return_index=True)
                    bounds = list(zip(first, np.append(first[1:], len(keys))))
                    own = np.stack([signatures, sizes[part]]).tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), _signature(signatures.view(np.uint64)))), pa.array(found.astype(np.int64)),
                         pa.array([packed(keys[a:b], 8) for a, b in bounds], pa.binary()),
                         pa.array([packed(numbers[a:b], 2) for a, b in bounds], pa.binary()),
                         pa.array([own] + [b""] * (len(found) - 1), pa.binary())],
                        names=["source", "range", "keys", "numbers", "sets"])

    def count(parts: pa.Table) -> pa.Table:
        held = [unpacked(k, 8) for k in parts["keys"].to_pylist()]
        _, number, counts = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
        columns = []
        for keys, numbers, n in zip(held, parts["numbers"].to_pylist(),
                                    np.split(counts[number], np.cumsum([len(h) for h in held])[:-1])):
            shared = n > 1
            columns.append((packed(keys[shared], 8), packed(unpacked(numbers, 2)[shared], 2), packed(n[shared], 5)))
        keys, numbers, counts = zip(*columns)
        return pa.table({"source": parts["source"], "keys": pa.array(keys, pa.binary()), "numbers": pa.array(numbers, pa.binary()),
                         "counts": pa.array(counts, pa.binary()), "sets": parts["sets"]})

    def choose(parts: pa.Table) -> pa.Table:
        signatures, sizes = np.frombuffer(max(parts["sets"].to_pylist(), key=len), dtype=np.int64).reshape(2, -1)
        keys, numbers, counts = (np.concatenate([unpacked(v, width) for v in parts[name].to_pylist()])
                                 for name, width in (("keys", 8), ("numbers", 2), ("counts", 5)))
        numbers = numbers.astype(np.int64)
        order = np.lexsort((keys, counts, numbers))
        keys, numbers = keys[order], numbers[order]
        shared = np.bincount(numbers, minlength=len(sizes))
        # One more than a similar set can lack, less those that no other set has.
        left = sizes + (-sizes * percent) // 100 + 1 - (sizes - shared)
        place = np.arange(len(numbers)) - (np.cumsum(shared) - shared)[numbers]
        chosen = place < left[numbers]
        return pa.table({"signature": signatures[numbers[chosen]], "shingle": keys[chosen].view(np.int64)})

    return (sets.select("signature", "shingles")
            .mapInArrow(deal, "source long, range long, keys binary, numbers binary, sets binary")
            .groupBy("range").applyInArrow(count, "source long, keys binary, numbers binary, counts binary, sets binary")
            .groupBy("source").applyInArrow(choose, "signature long, shingle long"))


def _meeting(sets: DataFrame, percent: int) -> DataFrame:
    """Edges that tie all sets which share one of their rarest shingles to the smallest of them."""
    rarest = stored(_rarest_shared(sets, percent), "rarest-shingles")
    hubs = rarest.groupBy("shingle").agg(F.min("signature").alias("hub"), F.count("*").alias("n")).where("n > 1")
    return rarest.join(hubs, "shingle").where("signature != hub").select(
        F.col("signature").alias("a"), F.col("hub").alias("b")).distinct()


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections between two blocks of sets, by products of their incidence matrices."""
    def entries(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])

    (a, row_a), (b, row_b) = entries(left), entries(right)
    shared = np.intersect1d(a, b)
    counts = np.zeros((len(left), len(right)), dtype=np.float32)
    for at in range(0, len(shared), COLUMNS):
        columns = shared[at:at + COLUMNS]
        product = []
        for values, rows, n in ((a, row_a, len(left)), (b, row_b, len(right))):
            place = np.minimum(np.searchsorted(columns, values), len(columns) - 1)
            held = columns[place] == values
            incidence = np.zeros((n, len(columns)), dtype=np.float32)
            incidence[rows[held], place[held]] = 1
            product.append(incidence)
        counts += product[0] @ product[1].T
    return counts.astype(np.int64)


def local_roots(linked: np.ndarray, ids: np.ndarray, others: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """For every row and column of a block the smallest id that links within the block lead to."""
    rows, columns = ids.copy(), others.copy()
    none = np.iinfo(np.int64).max
    while True:
        new_columns = np.minimum(columns, np.where(linked, rows[:, None], none).min(axis=0))
        new_rows = np.minimum(rows, np.where(linked, new_columns[None, :], none).min(axis=1))
        if same:
            new_rows = new_columns = np.minimum(new_rows, new_columns)
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def near_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                          percent: int = 75) -> DataFrame:
    """The group of every document: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Two documents are linked if ``100 * shared >= percent * all`` over their
    distinct shingles of ``size`` words; ``component_id`` is the smallest id
    that links lead to, and ``n_links`` the number of different shingle sets
    linked with the document's own.  A text of fewer words is one shingle.
    Null, empty and blank texts have none and are linked with nothing.  The
    ``component_id`` of rows without an id is null.  Repeated rows are in one
    group.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    described = stored(_describe(texts, size, False).drop("shingles"), "described-documents")
    chosen, sets = _comparable_sets(texts, described, size, percent)
    clusters = stored(connected_components(_meeting(sets, percent)), "clusters")
    blocks = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = clusters.join(blocks, "component").withColumnRenamed("node", "signature").join(chosen, "signature")
    members = sets.join(placed, ["signature", "doc_id"]).withColumn(
        "block", F.pmod("signature", F.col("blocks")).cast("int"))
    cells = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block",
        "signature", "shingles")

    def multiply(cell: pd.DataFrame) -> pd.DataFrame:
        i, j = cell["i"].iloc[0], cell["j"].iloc[0]
        cell = cell.drop_duplicates("signature")
        (ids, left), (others, right) = (
            (part["signature"].to_numpy(), [np.asarray(s, dtype=np.int64).view(np.uint64) for s in part["shingles"]])
            for part in (cell[cell["block"] == i], cell[cell["block"] == j]))
        if not left or not right:
            return pd.DataFrame({"node": [], "root": [], "n_links": []}, dtype=np.int64)
        n, m = np.array([len(s) for s in left])[:, None], np.array([len(s) for s in right])[None, :]
        shared = overlaps(left, right)
        linked = (100 * np.minimum(n, m) >= percent * np.maximum(n, m)) & (100 * shared >= percent * (n + m - shared))
        if i == j:
            np.fill_diagonal(linked, False)
        roots, other_roots = local_roots(linked, ids, others, i == j)
        nodes = pd.DataFrame({"node": ids, "root": roots, "n_links": linked.sum(axis=1)})
        if i != j:
            nodes = pd.concat([nodes, pd.DataFrame({"node": others, "root": other_roots, "n_links": linked.sum(axis=0)})])
        return nodes[nodes["n_links"] > 0]

    links = stored(cells.groupBy("component", "i", "j").applyInPandas(multiply, "node long, root long, n_links long"),
                   "links")
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    first = described.where("signature is not null").groupBy("signature").agg(F.min("doc_id").alias("first_id"))
    linked = linked.join(degrees, "node").join(first, F.col("signature") == F.col("node"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest"))
    linked = linked.join(smallest, "component").select("signature", "smallest", "n_links")
    groups = first.join(linked, "signature", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "first_id", "doc_id"))
    return described.join(groups, "signature", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
