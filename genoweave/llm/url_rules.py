"""Allow and block rules for URLs, held in a cascade of Bloom filters.

A rule names a host and the start of a path; it covers the host, all its
subdomains and every path with that start.  A URL has only a few keys that a
rule could equal (its host's endings by its path's starts), so judging it is a
matter of asking which of its keys are listed.

The first filter of a cascade holds the listed keys.  The second holds those
keys of the corpus that pass the first without being listed, the third the
listed keys that pass the second, and so on until a level lets nothing wrong
through.  Built over every key of the corpus, the cascade answers exactly for
all of them, and no URL takes part in a join.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genoweave.llm.shingles import mix
from genoweave.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEGMENT_BITS = 19  # the bits of a filter are set and sent in segments of 64 KB


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or end; empty if there is none."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass(frozen=True)
class BloomFilter:
    """Bits, by 64-bit words, how many of them each key sets, and the level of the cascade, which picks the hashes."""

    words: np.ndarray
    n_hashes: int
    level: int

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        found = np.ones(len(first), dtype=bool)
        for bit in _bits(first, second, self.n_hashes, len(self.words) * 64, self.level):
            found &= (self.words[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found


def _bits(first: np.ndarray, second: np.ndarray, n_hashes: int, size: int, level: int):
    # Two keys that collide at one level must not collide at the next, or the cascade would never end.
    first = mix(first + np.uint64(level))
    second = mix(second ^ first)
    for i in range(n_hashes):
        yield (first + np.uint64(i) * (second | np.uint64(1))) % np.uint64(size)


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key), F.xxhash64(key, F.lit("second"))]


def build_filter(keys: DataFrame, n_keys: int, level: int = 0, n_hashes: int = 7) -> BloomFilter:
    """A filter of about 10 bits a key over column ``key``, joined from segments that the tasks fill."""
    n_words = max(1, -(-n_keys * 10 // 64))

    @F.pandas_udf("array<long>")
    def bits_of(first: pd.Series, second: pd.Series) -> pd.Series:
        a, b = first.to_numpy(np.int64).view(np.uint64), second.to_numpy(np.int64).view(np.uint64)
        return pd.Series(list(np.stack(list(_bits(a, b, n_hashes, n_words * 64, level)), axis=1).astype(np.int64)))

    def fill(segment: pa.Table) -> pa.Table:
        held = np.zeros(1 << SEGMENT_BITS, dtype=np.uint8)
        held[segment["bit"].to_numpy() & ((1 << SEGMENT_BITS) - 1)] = 1
        return pa.table({"segment": segment["segment"][:1], "bits": pa.array([np.packbits(held, bitorder="little").tobytes()])})

    data = np.zeros(-(-n_words * 64 >> SEGMENT_BITS) << (SEGMENT_BITS - 3), dtype=np.uint8)
    for segment, bits in (keys.select(F.explode(bits_of(*_hashes(F.col("key")))).alias("bit")).distinct()
                          .withColumn("segment", F.shiftright("bit", SEGMENT_BITS)).groupBy("segment")
                          .applyInArrow(fill, "segment long, bits binary").toLocalIterator()):
        at = segment << (SEGMENT_BITS - 3)
        data[at:at + len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return BloomFilter(data.view("<u8")[:n_words], n_hashes, level)


@dataclass(frozen=True)
class FilterCascade:
    """Exact membership for every key of the universe that the cascade was built over."""

    levels: tuple[BloomFilter, ...]

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The first level that a key fails decides: an odd level says unlisted, an even one listed."""
        listed = np.full(len(first), len(self.levels) % 2 == 1)
        open_ = np.ones(len(first), dtype=bool)
        for n, level in enumerate(self.levels):
            inside = level.contains(first, second)
            listed[open_ & ~inside] = n % 2 == 1
            open_ &= inside
        return listed


def _passing(keys: DataFrame, level: BloomFilter) -> DataFrame:
    @F.pandas_udf("boolean")
    def passes(first: pd.Series, second: pd.Series) -> pd.Series:
        return pd.Series(level.contains(first.to_numpy(np.int64).view(np.uint64),
                                        second.to_numpy(np.int64).view(np.uint64)))

    return keys.where(passes(*_hashes(F.col("key"))))


def build_cascade(listed: DataFrame, universe: DataFrame) -> FilterCascade:
    """Alternate levels of listed keys and false positives until none is left; both have a column ``key``.

    The universe is read once, for the first level's false positives.
    """
    inside = stored(listed.select("key").distinct(), "listed-keys")
    n_inside, levels = inside.count(), []
    if not n_inside:
        return FilterCascade(())
    outside = None
    while True:
        levels.append(build_filter(inside, n_inside, len(levels)))
        if outside is None:
            outside = _passing(universe.select("key").distinct(), levels[0]).join(inside, "key", "left_anti")
        else:
            outside = _passing(outside, levels[-1])
        outside = stored(outside, "false-positives")
        n_outside = outside.count()
        if not n_outside:
            return FilterCascade(tuple(levels))
        inside, outside, n_inside = outside, inside, n_outside


def rule_keys(host: Column, path: Column, labels: list[int], starts: list[int]) -> Column:
    """The keys of a URL that a rule could equal, longest host first, then longest path.

    ``labels`` and ``starts`` are the numbers of host labels and the lengths of
    paths that occur in the rules.  A host with fewer labels, or a path that is
    shorter, has no such key.
    """
    parts = F.split(host, r"\.", -1)
    keys = [F.when((host != "") & (F.size(parts) >= n) & (F.char_length(path) >= k),
                   F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, k)))
            for n in sorted(labels, reverse=True) for k in sorted(starts, reverse=True)]
    return F.array_compact(F.array(*keys))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], *, id_col: str = "page_id",
               url_col: str = "url", default: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` are (host, path start, ``allow`` or ``block``).  Returns the id,
    ``host``, ``path``, ``rule`` (host and path start, null if none fits) and
    ``verdict`` (``default`` where no rule fits).  Null URLs and URLs without
    ``://`` have an empty host and path and fit no rule.  Repeated rows are
    judged row by row; an empty table gives an empty result.
    """
    spark: SparkSession = pages.sparkSession
    urls = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    if not rules:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    keys = rule_keys(F.col("host"), F.col("path"), sorted({h.count(".") + 1 for h, _, _ in rules}),
                     sorted({len(p) for _, p, _ in rules}))
    universe = urls.select(F.explode(keys).alias("key"))
    listed = spark.createDataFrame([(h + p, v) for h, p, v in rules], "key string, verdict string")
    known = build_cascade(listed, universe)
    allowed = build_cascade(listed.where(F.col("verdict") == "allow"),
                            universe.unionByName(listed.where(F.col("verdict") != "allow").select("key")))

    @F.pandas_udf("struct<rule:string,verdict:string>")
    def judge(candidates: pd.Series) -> pd.DataFrame:
        sizes = candidates.map(len).to_numpy(np.int64)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        flat = [key for row in candidates for key in row]
        rule, verdict = np.full(len(sizes), None, dtype=object), np.full(len(sizes), default, dtype=object)
        if flat:
            first = np.array([k["a"] for k in flat], dtype=np.int64).view(np.uint64)
            second = np.array([k["b"] for k in flat], dtype=np.int64).view(np.uint64)
            is_listed, is_allowed = known.contains(first, second), allowed.contains(first, second)
            for at in np.flatnonzero(is_listed)[::-1]:  # the first listed key of a row is written last
                rule[rows[at]] = flat[at]["key"]
                verdict[rows[at]] = "allow" if is_allowed[at] else "block"
        return pd.DataFrame({"rule": rule, "verdict": verdict})

    hashed = F.transform(keys, lambda k: F.struct(k.alias("key"), F.xxhash64(k).alias("a"),
                                                  F.xxhash64(k, F.lit("second")).alias("b")))
    return urls.select("*", judge(hashed).alias("judged")).select(id_col, "host", "path", "judged.*")
