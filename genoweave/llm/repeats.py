"""Removal of long passages that occurred in an earlier document.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id, so the first copy of every passage stays whole.

All strings of that length are split by their anchor, the place of the smallest
hash among the short strings within.  Equal strings have equal anchors, so
copies meet under one anchor, and neighbouring strings with one anchor form
a single stretch of text.  Anchors that occur in one document only need no
more work.  Most others have the same stretch in every document, because copies
are long; these are settled by hashes and never moved.  Text is moved only for
anchors with different stretches, as where a copied passage begins or ends.

An anchor with more of these than one task should hold is settled string by
string, by the smallest document of each.  For all others, equal stretches are
told by their hash, and the strings of the rest are sorted, so that equal ones
lie side by side.  A string goes if its document is not the smallest that has it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoweave.llm.byte_planes import packed, unpacked
from genoweave.llm.shingles import mix, text_bytes, text_slices
from genoweave.llm.tables import stored

GRAM = 20  # bytes of the short strings among which the anchor is chosen
CELL_BITS = 29  # a bitmap of anchors has at most 2**29 cells (64 MB); a full one only saves less work
PART = 16 << 20  # bytes of text for each part of the anchors
KEY_BITS = 32  # by which the anchors of one part are told apart
CHUNK = 1 << 17
AT_ONCE = 8 << 20  # bytes of text in which equal stretches are looked for at once
STRETCHES = 20_000  # in a bucket
_BYTE = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.multiply.accumulate(np.full(2 * CHUNK, _BASE, dtype=np.uint64))
_INVERSES = np.multiply.accumulate(np.full(2 * CHUNK, pow(_BASE, -1, 1 << 64), dtype=np.uint64))


def _stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of ``length``-byte strings with one anchor: text number, first string, number of strings, anchor hash, hash of the run.

    Works through chunks that overlap by less than one string, so memory is bounded for texts of any size.
    """
    width = length - GRAM + 1
    for at in range(0, len(data), CHUNK):
        part = data[at:at + CHUNK + length - 1]
        if len(part) < length:
            return
        grams, size, known = _BYTE[part], 1, {1: _BYTE[part]}
        while size * 2 <= GRAM:
            grams = grams[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + grams[size:]
            size *= 2
            known[size] = grams
        while size < GRAM:
            more = max(s for s in known if s <= GRAM - size)
            n = len(part) - size - more + 1
            grams = grams[:n] * np.uint64(pow(_BASE, more, 1 << 64)) + known[more][size:size + n]
            size += more
        grams = mix(grams)
        # The upper bits choose the smallest; the lower ones tell its place, the first of equals.
        least, span = (grams & ~np.uint64(0xFFFFFF)) | np.arange(len(grams), dtype=np.uint64), 1
        while span * 2 <= width:
            least, span = np.minimum(least[:-span], least[span:]), span * 2
        if span < width:
            least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
        places = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        whole = np.ones(len(places), dtype=bool)
        for end in (bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, at + len(part))] - at).tolist():
            whole[max(end - length + 1, 0):end] = False  # these strings would reach into the next text
        begins = whole.copy()
        begins[1:] &= (places[1:] != places[:-1]) | ~whole[:-1]
        first = np.flatnonzero(begins)
        if not len(first):
            continue
        starts = first + at
        total = np.concatenate(([0], np.cumsum(whole)))
        counts = total[np.append(first[1:], len(whole))] - total[first]
        sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE[part] * _POWERS[:len(part)], dtype=np.uint64)))
        runs = mix((sums[first + counts + length - 1] - sums[first]) * _INVERSES[first] + counts.astype(np.uint64))
        # The smallest hashes lie close together; mixed again, they spread over all cells.
        yield np.searchsorted(bounds, starts, side="right") - 1, starts, counts, mix(grams[places[first]] + np.uint64(1)), runs


def _extremes(keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every row the smallest and the largest value among the rows with its key, in each column."""
    order = np.argsort(keys)
    new = np.append(True, keys[order][1:] != keys[order][:-1])[:len(order)]
    first, group = np.flatnonzero(new), np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(new) - 1
    for values in columns:
        yield tuple(f.reduceat(values[order], first)[group] if len(order) else values for f in (np.minimum, np.maximum))


def _marked(bitmap: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    cells = anchors >> np.uint64(62 - len(bitmap).bit_length())  # there are eight cells a byte
    return bitmap[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8) & 1 == 1


def _dealt(numbers: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The stretch of rows that has each of the sorted numbers."""
    of, first = np.unique(numbers, return_index=True)
    return zip(of.tolist(), map(slice, first.tolist(), [*first[1:].tolist(), len(numbers)]))


def _bitmap(parts: DataFrame, cell_bits: int) -> np.ndarray:
    """A bitmap from equal parts of it, given as ``part`` and ``bits``."""
    bitmap = np.zeros(1 << cell_bits - 3, dtype=np.uint8)
    for part, bits in parts.toLocalIterator():
        bitmap[part * len(bits):(part + 1) * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return bitmap


def _shared_anchors(texts: DataFrame, length: int, cell_bits: int, part_bits: int) -> np.ndarray:
    """The bitmap of anchors that occur in at least two texts."""
    spare, inner = np.uint64(64 - part_bits - KEY_BITS), cell_bits - part_bits

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0, AT_ONCE):
            found = list(_stretches(*text_bytes(batch.column(0)), length))
            if not found:
                continue
            anchors, text = (np.concatenate([part[i] for part in found]) for i in (3, 0))
            order = np.argsort(anchors)
            anchors, text = anchors[order], text[order]
            first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
            several = np.minimum.reduceat(text, first) != np.maximum.reduceat(text, first)
            keys = anchors[first] >> spare
            parts = list(_dealt(keys >> np.uint64(KEY_BITS)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in parts], pa.int32()), pa.array([packed(keys[of], KEY_BITS // 8) for _, of in parts], pa.binary()),
                 pa.array([np.packbits(several[of]).tobytes() for _, of in parts], pa.binary())], names=["part", "keys", "several"])

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        keys = [unpacked(k, KEY_BITS // 8) for k in parts["keys"]]
        several = [np.unpackbits(np.frombuffer(s, dtype=np.uint8), count=len(k)) == 1 for s, k in zip(parts["several"], keys)]
        keys, several = np.concatenate(keys), np.concatenate(several)
        order = np.sort(keys)
        shared = np.concatenate([keys[several], order[1:][order[1:] == order[:-1]]])
        marks = np.zeros(1 << inner, dtype=bool)
        marks[shared >> np.uint64(KEY_BITS - inner)] = True
        return pd.DataFrame({"part": parts["part"].iloc[:1], "bits": [np.packbits(marks).tobytes()]})

    return _bitmap(texts.select("text").mapInArrow(scan, "part int, keys binary, several binary")
                   .groupBy("part").applyInPandas(join, "part int, bits binary"), cell_bits)


def _marked_stretches(batch: pa.RecordBatch, marks: np.ndarray, length: int) -> list[np.ndarray] | None:
    """What :func:`_stretches` finds under marked anchors, and the smallest document of the batch that has the same stretch."""
    parts = []
    for found in _stretches(*text_bytes(batch.column(2)), length):
        hit = _marked(marks, found[3])
        parts.append([x[hit] for x in found])
    if not parts:
        return None
    columns = [np.concatenate(x) for x in zip(*parts)]
    (least, _), = _extremes(columns[4], batch.column(0).to_numpy()[columns[0]])
    return [*columns, least]


def _same_everywhere(texts: DataFrame, shared: np.ndarray, length: int, cell_bits: int, part_bits: int) -> tuple[DataFrame, np.ndarray]:
    """Settles the anchors that have the same stretch in all documents; the bitmap tells which others are left.

    Returns the stretches that an earlier document of another batch has.  Only
    hashes are compared.  A batch sends a stretch for its smallest document only,
    and one stretch of an anchor that is known to have different ones.
    """
    message = "part int, anchors binary, runs binary, mixed binary, texts binary, starts binary, sizes binary, ids binary, text_keys binary"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2, AT_ONCE):
            found = _marked_stretches(batch, shared, length)
            if not found or not len(found[0]):
                continue
            ids, text_keys = (batch.column(i).to_numpy() for i in (0, 1))
            bounds = text_bytes(batch.column(2))[1]
            text, starts, _, anchors, runs, least = found
            (first, last), (one, other) = _extremes(anchors, ids[text], runs)
            mixed = (first != last) & (one != other)
            order = np.argsort(anchors)
            new = np.append(True, anchors[order][1:] != anchors[order][:-1])
            sent = order[np.where(mixed[order], new, (ids[text] == least)[order])]
            text, starts, sizes, anchors, runs = (x[sent] for x in found[:5])
            rows = []
            for part, of in _dealt(anchors >> np.uint64(64 - part_bits)):
                held, number = np.unique(text[of], return_inverse=True)
                rows.append((part, packed(anchors[of] >> np.uint64(24), 5), packed(runs[of], 5), packed(mixed[sent][of], 1), packed(number, 4),
                             packed((starts - bounds[text])[of], 4), packed(sizes[of], 4), packed(ids[held], 8), packed(text_keys[held], 8)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 8)],
                                             names=[f.split()[0] for f in message.split(", ")])

    def compare(parts: pa.Table) -> pa.Table:
        part = parts["part"][0].as_py()
        anchors, runs, mixed, starts, sizes = (
            np.concatenate([unpacked(x, width) for x in parts[name].to_pylist()])
            for name, width in (("anchors", 5), ("runs", 5), ("mixed", 1), ("starts", 4), ("sizes", 4)))
        numbers = [unpacked(x, 4).astype(np.int64) for x in parts["texts"].to_pylist()]
        ids, text_keys = (np.concatenate([unpacked(x, 8)[n] for x, n in zip(parts[name].to_pylist(), numbers)]).view(np.int64)
                          for name in ("ids", "text_keys"))
        (first, last), (one, other), (_, known) = _extremes(anchors, ids, runs, mixed)
        left = (known == 1) | (first != last) & (one != other)
        marks = np.zeros(1 << cell_bits - part_bits, dtype=bool)
        marks[anchors[left] >> np.uint64(40 - cell_bits) & np.uint64(len(marks) - 1)] = True
        later = ~left & (ids > first)
        n = int(later.sum())
        return pa.table({"doc_id": pa.array([*ids[later], None], pa.int64()), "text_key": pa.array([*text_keys[later], None], pa.int64()),
                         "start": pa.array([*starts[later].astype(np.int64), None], pa.int64()),
                         "n": pa.array([*sizes[later].astype(np.int64), None], pa.int32()),
                         "part": pa.array([None] * n + [part], pa.int32()), "bits": pa.array([None] * n + [np.packbits(marks).tobytes()], pa.binary())})

    found = stored(texts.mapInArrow(scan, message).groupBy("part").applyInArrow(
        compare, "doc_id long, text_key long, start long, n int, part int, bits binary"), "same-stretches")
    return found.where("part is null").drop("part", "bits"), _bitmap(found.where("part is not null").select("part", "bits"), cell_bits)


def _candidates(texts: DataFrame, shared: np.ndarray, different: np.ndarray, length: int) -> DataFrame:
    """Stretches to compare as text, and those settled at once.

    Of equal stretches in one batch only those of the smallest document are
    sent on, if their anchor has ``different`` ones (``stretch`` is set); the
    later ones repeat it and are removed as they are.  So a passage in a third
    of all documents costs one row a batch.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2, AT_ONCE):
            found = _marked_stretches(batch, shared, length)
            if not found:
                continue
            data, bounds = text_bytes(batch.column(2))
            ids, raw = batch.column(0).to_numpy(), data.tobytes()
            sent = ids[found[0]] == found[5]
            kept = ~sent | _marked(different, found[3])
            text, starts, counts, anchors, runs = (x[kept] for x in found[:5])
            sent, ends = sent[kept], starts + counts + length - 1
            for at in range(0, len(text), 50_000):
                of = slice(at, at + 50_000)
                stretches = [raw[a:b] if s else None
                             for a, b, s in zip(starts[of].tolist(), ends[of].tolist(), sent[of].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[text[of]]), batch.column(1).take(pa.array(text[of])),
                     pa.array(starts[of] - bounds[text[of]]), pa.array(counts[of].astype(np.int32)),
                     pa.array(anchors[of].view(np.int64)), pa.array(runs[of].view(np.int64)),
                     pa.array(stretches, pa.binary())],
                    names=["doc_id", "text_key", "start", "n", "anchor", "run", "stretch"])

    return texts.mapInArrow(
        scan, "doc_id long, text_key long, start long, n int, anchor long, run long, stretch binary")


def later_copies(stretches: list[bytes], documents: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``length`` bytes that also start in a smaller document: the stretch of each, and its place there."""
    sizes = np.array([len(s) for s in stretches])
    data = np.frombuffer(b"".join(stretches) + bytes(8), dtype=np.uint8)
    counts = sizes - length + 1
    of = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(sizes) - sizes)[of] + place
    eight = np.zeros(len(data) - 7, dtype=np.uint64)
    for j in range(8):
        eight = eight << np.uint64(8) | data[j:j + len(eight)]
    keys = [eight[starts + k] for k in (*range(0, length - 8, 8), length - 8)]
    order = np.lexsort(keys[::-1])  # suffix order, as far as ``length`` bytes
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    first = np.flatnonzero(new)
    docs = documents[of[order]]
    smallest = np.minimum.reduceat(docs, first) if len(first) else docs
    later = np.sort(order[docs > np.repeat(smallest, np.diff(np.append(first, len(order))))])
    return of[later], place[later]


def _find_later(group: pa.Table, length: int) -> pa.Table:
    """Runs of strings under the anchors of one bucket that an earlier document has."""
    columns = ["doc_id", "text_key", "start", "n"]
    docs, anchors, runs = (group.column(name).to_numpy() for name in ("doc_id", "anchor", "run"))
    (smallest, _), = _extremes(runs, docs)
    whole = docs > smallest
    # The rest are first copies.  They can only repeat parts of other stretches under their anchor.
    (least, most), (one, other) = _extremes(anchors, docs, runs)
    found = [group.filter(pa.array(whole)).select(columns)]
    rest = group.filter(pa.array(~whole & (least != most) & (one != other)))
    if rest.num_rows:
        of, place = later_copies(rest.column("stretch").to_pylist(), rest.column("doc_id").to_numpy(), length)
        begins = np.ones(len(of), dtype=bool)
        begins[1:] = (of[1:] != of[:-1]) | (place[1:] != place[:-1] + 1)
        first = np.flatnonzero(begins)
        parts = rest.select(columns).take(pa.array(of[first]))
        starts = parts.column("start").to_numpy() + place[first]
        sizes = np.diff(np.append(first, len(of))).astype(np.int32)
        found.append(parts.set_column(2, "start", pa.array(starts)).set_column(3, "n", pa.array(sizes)))
    return pa.concat_tables([table.cast(found[0].schema) for table in found])


def _large_anchors(sent: DataFrame, buckets: int) -> DataFrame:
    """The anchors with more stretches than a bucket may hold.

    Counts by small cells first, so that only anchors of full cells are counted one by one.
    """
    cell = F.pmod(F.xxhash64("anchor"), F.lit(16 * buckets))
    full = stored(sent.groupBy(cell.alias("cell")).count().where(F.col("count") > STRETCHES).select("cell"), "full-cells")
    return stored(sent.select("anchor", cell.alias("cell")).join(F.broadcast(full), "cell", "left_semi")
                  .groupBy("anchor").count().where(F.col("count") > STRETCHES).select("anchor"), "large-anchors")


def _later_by_string(sent: DataFrame, length: int) -> DataFrame:
    """What :func:`_find_later` finds, string by string, for anchors with any number of stretches.

    The smallest document of each string is worked out before rows are moved.
    Strings that very many documents have are few, and are broadcast, so no
    task gets all rows of one string.
    """
    strings = sent.select("doc_id", "text_key", "start", "anchor", "stretch",
                          F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("place"))
    strings = strings.select("doc_id", "text_key", (F.col("start") + F.col("place")).alias("start"), "anchor",
                             F.xxhash64(F.substring("stretch", F.col("place") + 1, F.lit(length))).alias("string"))
    key = ["anchor", "string"]
    shared = stored(strings.groupBy(*key).agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"),
                                              F.count("*").alias("n_rows")).where("least < most"), "shared-strings")
    common = F.broadcast(shared.where(F.col("n_rows") > STRETCHES))
    rare = shared.where(F.col("n_rows") <= STRETCHES)
    return strings.join(common, key).unionByName(strings.join(common, key, "left_anti").join(rare, key)) \
        .where("doc_id > least").select("doc_id", "text_key", "start", F.lit(1).alias("n"))


def _with_marks(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The texts with ``marked``: true if the document is in ``runs``, and for a few others.

    The marks are cells of a table of at most 4096 x 8192 two-byte cells, which every task gets.
    """
    place = F.xxhash64("doc_id")
    row, cell = F.pmod(place, F.lit(4096)), F.pmod(F.shiftright(place, 12), F.lit(8192)).cast("short")
    marks = runs.groupBy(row.alias("row")).agg(F.collect_set(cell).alias("cells"))
    return texts.withColumn("row", row).join(F.broadcast(marks), "row", "left") \
        .withColumn("marked", F.coalesce(F.array_contains("cells", cell), F.lit(False))).drop("row", "cells")


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", length: int = 50) -> DataFrame:
    """Remove what earlier documents already have, by the byte.

    Returns for every row its ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs) and ``kept`` (the bytes that stay; a cut may split a
    character).  Null texts are empty.  Texts shorter than ``length`` stay whole,
    as do rows without an id, which also count as nobody's earlier document.
    Rows with one id are not earlier than each other.  Other columns are not read.
    """
    if length < GRAM + 1:
        raise ValueError(f"length must be over {GRAM}")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    known = texts.where("doc_id is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(size.bit_length() - 2, 20), CELL_BITS), min(max((size // PART).bit_length(), 4), 12)
    shared = _shared_anchors(known, length, *bits)
    same, different = _same_everywhere(known, shared, length, *bits)
    found = stored(_candidates(known, shared, different, length), "repeat-candidates", "zstd")
    sent = found.where("stretch is not null")
    buckets = sent.agg(F.ceil(F.count("*") / STRETCHES)).first()[0] or 1
    large = _large_anchors(sent, buckets)
    later = (sent.join(F.broadcast(large), "anchor", "left_anti")
             .withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets)))
             .groupBy("bucket").applyInArrow(lambda group: _find_later(group, length),
                                             "doc_id long, text_key long, start long, n int"))
    if not large.isEmpty():
        later = later.unionByName(_later_by_string(sent.join(F.broadcast(large), "anchor", "left_semi"), length))
    runs = (found.where("stretch is null").select("doc_id", "text_key", "start", "n").unionByName(later).unionByName(same)
            .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "n")).alias("runs")))
    runs = stored(runs, "repeat-runs")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(t.encode(), r, length) for t, r in zip(text, runs)],
                            columns=["n_bytes", "n_removed", "n_spans", "kept"])

    # Texts that stay whole are not moved to be joined.
    texts = _with_marks(texts, runs)
    joined = texts.where("marked").join(runs, ["doc_id", "text_key"], "left").select("doc_id", "text", "runs")
    whole = texts.where("not marked").select("doc_id", "text", F.lit(None).cast(runs.schema["runs"].dataType).alias("runs"))
    return joined.unionByName(whole).select("doc_id", cut("text", "runs").alias("c")).select("doc_id", "c.*")


def _cut(text: bytes, runs, length: int) -> tuple[int, int, int, bytes]:
    kept, at, removed, spans = [], 0, 0, 0
    for start, n in sorted((r["start"], r["n"]) for r in runs) if runs is not None else ():
        end = start + n + length - 1
        if not spans or start > at:
            kept.append(text[at:start])
            spans += 1
            at = start
        removed += max(end - at, 0)
        at = max(at, end)
    kept.append(text[at:])
    return len(text), removed, spans, b"".join(kept)
