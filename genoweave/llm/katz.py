"""Log probabilities of texts under a Katz backoff model of word pairs.

A token's probability depends on the token before it.  Pairs seen in training
have their count, discounted by Good and Turing's estimate; what the discounts
free goes to the other tokens, in proportion to their probability without
context, so that every context's probabilities add up to one exactly.

Every word of the training texts has pairs of its own; words that training lacks
are one unseen word.  What belongs to the commonest words as contexts is bounded,
and every task holds it.  What belongs to rarer words and to pairs is not: it is
stored in a table of partitions by hash.

Writing ``a`` for a context's backoff weight, ``P(x | h)`` is ``a(h) P(x)``, times
a correction if the pair was seen.  A text's score is therefore a sum that every
task can begin, plus corrections for its pairs and what its rarer words add.
These are sent to the partitions that hold their counts, and only sums come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genoweave.llm.byte_planes import packed, unpacked
from genoweave.llm.shingles import mix, text_slices, word_hashes
from genoweave.llm.tables import stored

AT_ONCE = 4 << 20  # bytes of text whose tokens are held at once
PARTITION = 12 << 20  # bytes of text for each partition of the counts
WORDS, PAIRS, RARE_PAIRS = 1, 2, 3  # what a count is of
RARE, BOUNDARY = 0, 1  # numbers of all words that tasks don't hold, and of the ends of texts
END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text among the hashes of words
SPREAD, GATHER = 0x9E3779B1, pow(0x9E3779B1, -1, 1 << 32)  # deal pairs evenly, and back
DISCOUNTED = 5  # larger counts are trusted
NUMBERS = 1 << 16  # codes below are numbers, others are hashes of rare words


def discounts(seen: list[int]) -> np.ndarray:
    """What share of a count to keep, by the count (at most 6), if ``seen[r]`` things were counted ``r`` times.

    Where the estimate gives no proper share, half a count is taken off.
    """
    keep = np.ones(DISCOUNTED + 2)
    trusted = (DISCOUNTED + 1) * seen[DISCOUNTED + 1] / seen[1] if seen[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        estimate = (r + 1) * seen[r + 1] / (r * seen[r]) if seen[r] else 1.0
        share = (estimate - trusted) / (1 - trusted) if trusted != 1 else 1.0
        keep[r] = share if 0 < share < 1 else 1 - 0.5 / r
    return keep


@dataclass
class Contexts:
    """What every task holds of a model: the end of a text and a bounded number of words, the commonest."""

    words: np.ndarray  # hashes, in order
    numbers: np.ndarray  # of these words
    counts: np.ndarray  # by number, as all that follow
    alone: np.ndarray  # probability without context; one for ``RARE``, whose words are looked up
    tokens: int = 0
    distinct: int = 0
    word_keep: np.ndarray | None = None
    word_total: float = 1.0
    unseen: float = 1.0  # probability of all words that training lacks
    pair_keep: np.ndarray | None = None
    pair_totals: np.ndarray | None = None
    backoff: np.ndarray | None = None

    def number(self, words: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, self.numbers[place], RARE).astype(np.uint16)

    def code(self, words: np.ndarray) -> np.ndarray:
        """The number of each word, or its hash if it is rare."""
        number = self.number(words)
        return np.where(number == RARE, words, number)

    def base(self, counts: np.ndarray) -> np.ndarray:
        """Log probabilities with a tenth added to every count, and to one for all unseen words."""
        return np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))

    def by_count(self, counts: np.ndarray) -> np.ndarray:
        """Probability without context of words by their counts; all unseen words share one."""
        own = self.word_keep[np.minimum(counts, DISCOUNTED + 1)] * counts / self.word_total
        return np.where(counts > 0, own, self.unseen)

    def after(self, codes: np.ndarray, n: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What discounts leave of the counts ``n`` of pairs, and their later words' probability without context."""
        common = self.alone[np.where(codes < NUMBERS, codes, RARE).astype(np.int64)]
        n, counts = n.astype(np.int64), counts.astype(np.int64)
        return self.pair_keep[np.minimum(n, DISCOUNTED + 1)] * n, np.where(codes < NUMBERS, common, self.by_count(counts))

    def correction(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What a seen pair's log probability has over the one by backoff."""
        before, after = _unpaired(pairs)
        own = self.pair_keep[np.minimum(counts, DISCOUNTED + 1)] * counts / self.pair_totals[before]
        return np.log10(own / (self.backoff[before] * self.alone[after]))


@dataclass(frozen=True)
class KatzModel:
    """``counts`` has what is looked up, in rows of each kind for each partition; ``contexts`` is held by all tasks."""

    counts: DataFrame
    partitions: int
    contexts: Broadcast


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and end of every text, and which text each is in."""
    words, bounds = word_hashes(texts)
    return np.insert(words, bounds[1:], END), np.repeat(np.arange(len(texts)), np.diff(bounds) + 1)


def _before(codes: np.ndarray) -> np.ndarray:
    """The token before each; a text's first one has the boundary before it."""
    return np.append(codes.dtype.type(BOUNDARY), codes[:-1])


def _paired(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Keys of pairs of codes.

    Keys of two numbers tell both and have only zeros in their lower half.  Others
    lie in the partition of the earlier word, or of the later one if only that is rare.
    """
    keys = ((before << np.uint64(16) | after) * np.uint64(SPREAD)) << np.uint64(32)
    rare = np.flatnonzero((before >= NUMBERS) | (after >= NUMBERS))
    before, after = before[rare], after[rare]
    home = np.where(before >= NUMBERS, before, after) >> np.uint64(48) << np.uint64(48)
    keys[rare] = home | mix(mix(before) + after) >> np.uint64(16) | np.uint64(1)
    return keys


def _unpaired(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = (keys >> np.uint64(32)) * np.uint64(GATHER) & np.uint64(0xFFFFFFFF)
    return (pairs >> np.uint64(16)).astype(np.int64), (pairs & np.uint64(0xFFFF)).astype(np.int64)


def _partition(keys: np.ndarray, partitions: int) -> np.ndarray:
    return (keys >> np.uint64(48)) * np.uint64(partitions) >> np.uint64(16)


def _dealt(keys: np.ndarray, partitions: int) -> Iterator[tuple[int, int, int]]:
    """Which stretch of the sorted keys lies in which partition."""
    of, first = np.unique(_partition(keys, partitions), return_index=True)
    return zip(of.tolist(), first.tolist(), [*first[1:].tolist(), len(keys)])


def _size_class(counts: np.ndarray) -> np.ndarray:
    return (16 * np.log2(counts)).astype(np.int64)


def _count(texts: DataFrame, keys_of: Callable[[pa.Array], np.ndarray], kind: int, partitions: int) -> DataFrame:
    """How often each key occurs: one row for each partition, with the number of keys by count (at most 7) and size class."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0, AT_ONCE):
            keys, counts = np.unique(keys_of(batch.column(0)), return_counts=True)
            parts = list(_dealt(keys, partitions))
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _, _ in parts], pa.int32()), pa.array([packed(keys[a:b], 8) for _, a, b in parts], pa.binary()),
                 pa.array([packed(counts[a:b], 4) for _, a, b in parts], pa.binary())], names=["partition", "keys", "counts"])

    def merge(parts: pa.Table) -> pa.Table:
        keys, number = np.unique(np.concatenate([unpacked(k, 8) for k in parts["keys"].to_pylist()]), return_inverse=True)
        counts = np.bincount(number, np.concatenate([unpacked(c, 4) for c in parts["counts"].to_pylist()])).astype(np.int64)
        by_count = np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
        return pa.table({"kind": pa.array([kind], pa.int32()), "partition": parts["partition"][:1],
                         "keys": pa.array([packed(keys, 8)], pa.binary()), "counts": pa.array([packed(counts, 8)], pa.binary()),
                         "total": pa.array([counts.sum()]), "by_count": pa.array([by_count.tolist()], pa.list_(pa.int64())),
                         "by_size": pa.array([np.bincount(_size_class(counts)).tolist()], pa.list_(pa.int64()))})

    return stored(texts.select("text").mapInArrow(count, "partition int, keys binary, counts binary").groupBy("partition")
                  .applyInArrow(merge, "kind int, partition int, keys binary, counts binary, total long, by_count array<long>, "
                                "by_size array<long>"),
                  "token-counts", "zstd")


def _pair_rows(before: np.ndarray, after: np.ndarray, home: np.ndarray, partitions: int, **counts: np.ndarray) -> pa.Table:
    """Pairs with a rare word, one row for each partition of ``home``; like pairs stand together, so that they compress well."""
    partition = _partition(home, partitions)
    order = np.lexsort((home, after < NUMBERS, before < NUMBERS, partition))
    of, first = np.unique(partition[order], return_index=True)
    parts = np.split(order, first[1:]) if len(of) else []
    return pa.table({"partition": pa.array(of.astype(np.int32)), **{
        name: pa.array([packed(values[part], width) for part in parts], pa.binary())
        for name, values, width in (("before", before, 8), ("after", after, 8), *((k, v, 5) for k, v in counts.items()))}})


def _joined(rows: pa.Table | pa.RecordBatch, name: str, width: int) -> np.ndarray:
    """The numbers that all rows of a column hold."""
    return np.concatenate([np.zeros(0, np.uint64), *[unpacked(v, width) for v in rows.column(name).to_pylist() if v is not None]])


def _rare_pairs(texts: DataFrame, words: DataFrame, held: Broadcast, partitions: int) -> DataFrame:
    """How often each pair with a rare word occurs, and how often its later word does if that is rare (``follower``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0, AT_ONCE):
            after = held.value.code(_tokens(batch.column(0))[0])
            before = _before(after)
            rare = (before >= NUMBERS) | (after >= NUMBERS)
            before, after = before[rare], after[rare]
            _, first, n = np.unique(_paired(before, after), return_index=True, return_counts=True)
            before, after = before[first], after[first]
            yield from _pair_rows(before, after, np.where(after >= NUMBERS, after, before), partitions, n=n).to_batches()

    def merge(pairs: pa.Table, counted: pa.Table) -> pa.Table:
        before, after = _joined(pairs, "before", 8), _joined(pairs, "after", 8)
        _, first, number = np.unique(_paired(before, after), return_index=True, return_inverse=True)
        n = np.bincount(number, _joined(pairs, "n", 5), len(first)).astype(np.int64)
        before, after = before[first], after[first]
        follower = _looked_up(after, _joined(counted, "keys", 8), _joined(counted, "counts", 8).astype(np.int64))
        rows = _pair_rows(before, after, np.where(before >= NUMBERS, before, after), partitions, n=n, follower=follower)
        by_count = np.bincount(np.minimum(n, DISCOUNTED + 2), minlength=DISCOUNTED + 3).tolist()
        none = [0] * len(by_count)
        return rows.append_column("total", pa.array([int(n.sum())] * (rows.num_rows > 0) + [0] * (rows.num_rows - 1), pa.int64())) \
            .append_column("by_count", pa.array([by_count] * (rows.num_rows > 0) + [none] * (rows.num_rows - 1), pa.list_(pa.int64())))

    return stored(texts.mapInArrow(count, "partition int, before binary, after binary, n binary").groupBy("partition")
                  .cogroup(words.select("partition", "keys", "counts").groupBy("partition"))
                  .applyInArrow(merge, "partition int, before binary, after binary, n binary, follower binary, total long, "
                                "by_count array<long>"), "rare-pairs", "zstd")


def _backoff(followers: np.ndarray, kept: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By what to divide the counts after each context, and its backoff weight.

    ``kept`` is what discounts leave of the counts, and ``lower`` the probability of all followers without context.
    """
    total = np.where(kept < followers * (1 - 1e-12), followers, followers + 1)
    return total, (1 - kept / total) / (1 - lower)


def _rare_weights(rows: pa.Table, c: Contexts) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """From all pairs of one partition: log backoff weights of its rare words, and corrections of the pairs, by key."""
    before, after, n, follower = (_joined(rows, name, width) for name, width in (("before", 8), ("after", 8), ("n", 5), ("follower", 5)))
    kept, alone = c.after(after, n, follower)
    rare = before >= NUMBERS
    contexts, number = np.unique(before[rare], return_inverse=True)
    totals, backoff = _backoff(*(np.bincount(number, v[rare], len(contexts)) for v in (n, kept, alone)))
    scale = np.empty(len(before))
    scale[rare] = (totals * backoff)[number]
    scale[~rare] = (c.pair_totals * c.backoff)[before[~rare].astype(np.int64)]
    keys = _paired(before, after)
    order = np.argsort(keys)
    return (contexts, np.log10(backoff)), (keys[order], np.log10(kept / (scale * alone))[order])


def _sums(counts: DataFrame) -> tuple[int, list[int]]:
    row = counts.agg(F.sum("total").alias("total"), *[F.sum(F.col("by_count")[r]) for r in range(DISCOUNTED + 3)]).first()
    return row[0] or 0, [n or 0 for n in row[1:]]


def _commonest(words: DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` words with the highest counts, as hashes in order, and their counts.

    How many words there are of each size tells from which size on to look, so
    hardly more than ``n`` words are sent to be ranked.
    """
    enough, least = n + 1, 0  # the end of a text is not a word
    for row in words.select(F.posexplode("by_size").alias("size", "n")).groupBy("size").agg(F.sum("n").alias("n")) \
            .orderBy(F.desc("size")).collect():
        least, enough = row["size"], enough - row["n"]
        if enough <= 0:
            break

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys, counts = unpacked(keys, 8), unpacked(counts, 8).astype(np.int64)
                best = np.flatnonzero((keys != END) & (_size_class(counts) >= least))
                yield pa.RecordBatch.from_arrays([pa.array(keys[best].view(np.int64)), pa.array(counts[best])], names=["word", "n"])

    rows = words.select("keys", "counts").mapInArrow(first, "word long, n long").orderBy(F.desc("n"), "word").limit(n).collect()
    keys = np.array([r["word"] for r in rows], dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], np.array([r["n"] for r in rows], dtype=np.int64)[order]


def fit_katz(docs: DataFrame, *, text_col: str = "text", vocabulary: int = 65_534) -> KatzModel:
    """Learn from every text of ``docs``; every task will hold the ``vocabulary`` (at most 65,534) commonest words.

    What is learnt does not depend on ``vocabulary``: all words have pairs of their own.
    A-Z are lower-cased, words end at ASCII white space, and the end of a text
    is a token too.  Null texts count as empty.  Without rows, all words are one
    unseen word, as likely as the end of the text.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text"))
    ends, size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    partitions = 1 + (size or 0) // PARTITION

    words = _count(texts, lambda column: _tokens(column)[0], WORDS, partitions)
    tokens, by_count = _sums(words)
    common, counts = _commonest(words, vocabulary)
    counts = np.concatenate([[0, ends], counts])
    place = np.searchsorted(common, END)
    c = Contexts(np.insert(common, place, END), np.insert(np.arange(2, len(counts)), place, BOUNDARY), counts,
                 np.ones(len(counts)), tokens, sum(by_count[1:]))
    c.word_keep = discounts(by_count)
    freed = sum(by_count[r] * r * (1 - c.word_keep[r]) for r in range(1, DISCOUNTED + 1))
    c.word_total = tokens if freed else tokens + 1
    c.unseen = (freed or 1) / c.word_total
    if not ends:
        c.unseen = 0.5
    c.alone = c.by_count(counts)
    c.alone[RARE] = 1
    held = spark.sparkContext.broadcast(c)

    def pairs_of(column: pa.Array) -> np.ndarray:
        after = held.value.code(_tokens(column)[0])
        before = _before(after)
        common = (before < NUMBERS) & (after < NUMBERS)
        return _paired(before[common], after[common])

    pairs, rare_pairs = _count(texts, pairs_of, PAIRS, partitions), _rare_pairs(texts, words, held, partitions)
    c.pair_keep = discounts([a + b for a, b in zip(_sums(pairs)[1], _sums(rare_pairs)[1])])
    ready = spark.sparkContext.broadcast(c)

    def by_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1) for i in range(batch.num_rows)):
                n, follower = _joined(row, "n", 5), _joined(row, "follower", 5)
                before, after = _joined(row, "before", 8), _joined(row, "after", 8)
                if row.column("keys")[0].is_valid:
                    before, after = _unpaired(_joined(row, "keys", 8))
                    n = follower = _joined(row, "counts", 8)
                common = before < NUMBERS
                at, number = np.unique(before[common].astype(np.int64), return_inverse=True)
                sums = [np.bincount(number, v[common], len(at)) for v in (n, *ready.value.after(after, n, follower))]
                yield pa.RecordBatch.from_arrays([pa.array(at), *[pa.array(s.astype(float)) for s in sums]],
                                                 names=["context", "followers", "kept", "lower"])

    counted = pairs.unionByName(rare_pairs.withColumn("kind", F.lit(RARE_PAIRS)), allowMissingColumns=True) \
        .select("kind", "partition", "keys", "counts", "before", "after", "n", "follower")
    sums = counted.mapInArrow(by_context, "context long, followers double, kept double, lower double") \
        .groupBy("context").agg(F.sum("followers"), F.sum("kept"), F.sum("lower")).collect()
    c.pair_totals, c.backoff = np.ones(len(counts)), np.ones(len(counts))
    if sums:
        contexts, *sums = map(np.array, zip(*sums))
        c.pair_totals[contexts], c.backoff[contexts] = _backoff(*sums)
    words = words.select("kind", "partition", "keys", "counts")
    return KatzModel(counted.unionByName(words, allowMissingColumns=True), partitions, spark.sparkContext.broadcast(c))


def _asked(keys: np.ndarray, texts: np.ndarray, kind: int, partitions: int) -> Iterator[tuple]:
    """Every key once, with the texts that have it and how often, by partition."""
    distinct, number = np.unique(keys, return_inverse=True)
    held, times = np.unique(number.astype(np.uint64) << np.uint64(16) | texts.astype(np.uint64), return_counts=True)
    sizes = np.bincount((held >> np.uint64(16)).astype(np.int64), minlength=len(distinct))
    ends = np.append(0, np.cumsum(sizes))
    for partition, a, b in _dealt(distinct, partitions):
        part = slice(ends[a], ends[b])
        yield (kind, partition, packed(distinct[a:b], 8), packed(sizes[a:b], 3), packed(held[part] & np.uint64(0xFFFF), 2),
               packed(times[part], 4))


def _looked_up(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each wanted key, or zero."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[place] == wanted, values[place], 0)


def score_texts(docs: DataFrame, model: KatzModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score``, the log10 probability of every text with its end, and what simpler counts say of it.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those
    that training had), ``base_score`` (by single words with a tenth added to
    each count) and ``score``.  Null, empty and blank texts are just an end.
    Repeated rows are scored each, and null ids are kept.
    """
    held, partitions = model.contexts, model.partitions
    message = "source long, kind int, partition int, keys binary, sizes binary, texts binary, times binary, own binary, ids array<long>"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c, source = held.value, TaskContext.get().partitionId() << 32
        logs = np.log10(c.alone), np.log10(c.backoff), c.base(c.counts)
        for batch in text_slices(batches, 1, AT_ONCE):
            for at in range(0, batch.num_rows, 1 << 16):  # so many texts have numbers of two bytes
                ids, column = (batch.column(i).slice(at, 1 << 16) for i in (0, 1))
                tokens, text_of = _tokens(column)
                codes = c.code(tokens)
                pairs, rare = _paired(_before(codes), codes), codes >= NUMBERS
                after = np.where(rare, RARE, codes).astype(np.int64)
                own = [np.bincount(text_of, w, len(column)) for w in (
                    None, ~rare & (c.counts[after] > 0), np.where(rare, 0, logs[2][after]), logs[0][after] + logs[1][_before(after)])]
                rows = [*_asked(pairs, text_of, PAIRS, partitions),
                        *_asked(tokens[rare], text_of[rare], WORDS, partitions)]
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([
                    pa.array([source] * len(rows), pa.int64()),
                    *[pa.array(v, t) for v, t in zip(columns, [pa.int32()] * 2 + [pa.binary()] * 4)],
                    pa.array([np.stack(own).astype(float).tobytes()] + [b""] * (len(rows) - 1), pa.binary()),
                    pa.array([ids.to_pylist()] + [[]] * (len(rows) - 1), pa.list_(pa.int64()))],
                    names=[f.split()[0] for f in message.split(", ")])
                source += 1

    def answer(asked: pa.Table, counted: pa.Table) -> pa.Table:
        c, out = held.value, []
        tables = {kind: (_joined(rows, "keys", 8), _joined(rows, "counts", 8).astype(np.int64))
                  for kind in (WORDS, PAIRS) for rows in [counted.filter(pc.field("kind") == kind)]}
        backoff, corrections = _rare_weights(counted.filter(pc.field("kind") == RARE_PAIRS), c)
        for row in asked.drop(["partition"]).to_pylist():
            wanted = unpacked(row["keys"], 8)
            n = _looked_up(wanted, *tables[row["kind"]])
            if row["kind"] == WORDS:  # a word is as often a context as it follows one
                values = [n > 0, c.base(n), np.log10(c.by_count(n)) + _looked_up(wanted, *backoff)]
            else:
                values = [_looked_up(wanted, *corrections)]
                values[0][n > 0] = c.correction(wanted[n > 0], n[n > 0])
            texts, number = np.unique(unpacked(row["texts"], 2).astype(np.int64), return_inverse=True)
            each, times = np.repeat(np.arange(len(n)), unpacked(row["sizes"], 3).astype(np.int64)), unpacked(row["times"], 4)
            sums = [np.bincount(number, v[each] * times) for v in values]
            changed = np.any([s != 0 for s in sums], axis=0)
            out.append((row["source"], packed(texts[changed], 2), np.stack(sums)[:, changed].astype(np.float64).tobytes(),
                        row["own"], row["ids"]))
        columns = list(zip(*out)) or [[]] * 5
        return pa.table({"source": pa.array(columns[0], pa.int64()), "texts": pa.array(columns[1], pa.binary()),
                         "sums": pa.array(columns[2], pa.binary()), "own": pa.array(columns[3], pa.binary()),
                         "ids": pa.array(columns[4], pa.list_(pa.int64()))})

    def total(parts: pa.Table) -> pa.Table:
        rows = parts.to_pylist()
        first = next(row for row in rows if row["own"])
        sums = np.frombuffer(first["own"]).reshape(4, -1).copy()
        for row in rows:
            texts = unpacked(row["texts"], 2).astype(np.int64)
            if len(texts):
                added = np.frombuffer(row["sums"]).reshape(-1, len(texts))
                sums[-len(added):, texts] += added
        return pa.table({"doc_id": pa.array(first["ids"], pa.int64()), "n_tokens": pa.array(sums[0].astype(np.int64)),
                         "n_known": pa.array(np.rint(sums[1]).astype(np.int64)), "base_score": sums[2], "score": sums[3]})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return (texts.mapInArrow(ask, message).groupBy("partition").cogroup(model.counts.groupBy("partition"))
            .applyInArrow(answer, "source long, texts binary, sums binary, own binary, ids array<long>")
            .groupBy("source").applyInArrow(total, "doc_id long, n_tokens long, n_known long, base_score double, score double"))
