"""Periodic runs of words: stretches that repeat one sequence of words over and over.

Every run holds a Lyndon word of its period's length, under the order of words
or under the reverse one, that starts at each repetition and is the longest
Lyndon word there.  So the longest Lyndon words of both orders name all
candidates.  They come from the first phase of Baier's suffix sorter, which
groups suffixes by just these words.  A candidate is then extended to both
sides for as long as words one period apart are equal.

Each word of a run that repeats ``k`` times occurs ``k`` times in it.  So words
that are too rare cut a text into pieces, and again within the pieces, until
few are left besides the runs; only those are sorted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoweave.llm.shingles import text_slices

AT_ONCE = 8 << 20  # bytes of text whose words are held at once


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place of a sequence of ranks.

    Suffixes are grouped by their first rank, and groups are taken from the
    highest down.  When a group's turn comes, its suffixes share their longest
    Lyndon word.  Each of them extends the nearest suffix to its left that has
    not had its turn; that one moves to a new group right above its old one,
    the higher the more of them extend it.
    """
    n = len(ranks)
    left, right = list(range(-1, n)), list(range(1, n + 2))  # neighbours that have not had their turn
    places = defaultdict(list)
    for i, rank in enumerate(ranks):
        places[rank].append(i)
    members = [places[rank] for rank in sorted(places)]
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    group_of, lengths = [0] * n, [1] * n
    for g, held in enumerate(members):
        for i in held:
            group_of[i] = g
    group = len(members) - 1
    while group >= 0:
        length, extended = 0, defaultdict(int)
        for i in members[group]:  # from left to right, so what stands before is in a lower group
            if group_of[i] == group:
                length, before, after = lengths[i], left[i], right[i]
                left[after], right[before] = before, after  # place -1 is a spare one
                if before >= 0:
                    extended[before] += 1
        moves = defaultdict(list)
        for i, times in extended.items():
            lengths[i] += times * length
            moves[-times, group_of[i]].append(i)
        for times, old in sorted(moves):
            new, moved = len(members), moves[times, old]
            members.append(moved)
            for i in moved:
                group_of[i] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        group = below[group]
    return lengths


def _equal_steps(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sequences share from their start."""
    at, step, n = 0, 64, min(len(a), len(b))
    while at < n:
        other = a[at:at + step][:n - at] != b[at:at + step][:n - at]
        if other.any():
            return at + int(other.argmax())
        at, step = at + step, step * 2
    return n


def find_runs(words: np.ndarray, repeats: int, shortest: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers."""
    found, places = set(), np.arange(len(words))
    for ranks in (words, -words):
        lengths = np.array(lyndon_lengths(ranks.tolist()))
        # The same Lyndon word starts at each full repetition after the first one that fits.
        root = np.ones(len(words), dtype=bool)
        for step in range(1, repeats - 1):
            later = places + step * lengths
            root &= (later < len(words)) & (lengths[np.minimum(later, len(words) - 1)] == lengths)
        ends: dict[int, int] = {}
        for i, period in zip(np.flatnonzero(root).tolist(), lengths[root].tolist()):
            if i + period > ends.get(period, 0):
                start = i - _equal_steps(words[:i][::-1], words[:i + period][::-1])
                end = i + period + _equal_steps(words[i:], words[i + period:])
                ends[period] = end
                if end - start >= max(shortest, repeats * period):
                    found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _pieces(words: np.ndarray, text_of: np.ndarray, repeats: int, shortest: int) -> Iterator[np.ndarray]:
    """Places of neighbouring words of one text, between words too rare to be in a run."""
    places, piece = np.arange(len(words)), text_of.astype(np.int64)
    size = int(words.max(initial=0)) + 1
    while len(places):
        _, number, counts = np.unique(piece * size + words[places], return_inverse=True, return_counts=True)
        kept = counts[number] >= repeats
        places = places[kept]
        piece = np.cumsum(np.append(True, (np.diff(places) > 1) | (np.diff(text_of[places]) > 0))[:len(places)])
        long = np.bincount(piece)[piece] >= shortest
        if long.all() and kept.mean() > 0.9:
            break
        places, piece = places[long], piece[long]
    return (part for part in np.split(places, np.flatnonzero(np.diff(piece)) + 1) if len(part))


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", repeats: int = 4,
                  shortest: int = 6) -> DataFrame:
    """The runs of every text, and the text with one repetition left of each: ``doc_id``, ``runs``, ``collapsed``.

    Words end at ASCII white space and are numbered from 0.  A run is a stretch
    of words with smallest period ``period`` that no neighbouring word extends,
    of at least ``repeats`` (two or more) periods and ``shortest`` words.
    ``runs`` holds ``start``, ``length`` and ``period`` by start, then period.
    ``collapsed`` joins the words that no run contains after its first period.

    Null and blank texts have no runs and collapse to an empty text.  Repeated
    rows and null ids are kept; other columns are not read.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 1, AT_ONCE):
            texts = [text.split() for text in batch.column(1).cast(pa.large_binary()).to_pylist()]
            bounds = np.cumsum([0, *map(len, texts)])
            words = pd.factorize(np.array([word for text in texts for word in text] or [b""], dtype=object))[0][:bounds[-1]]
            runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
            for places in _pieces(words, text_of, repeats, shortest):
                text = text_of[places[0]]
                runs[text] += [(int(places[0] - bounds[text]) + start, length, period)
                               for start, length, period in find_runs(words[places], repeats, shortest)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs],
                         pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                pa.array([_collapsed(text, found) for text, found in zip(texts, runs)], pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(
        collapse, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
