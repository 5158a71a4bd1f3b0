"""Hashes of word shingles for whole columns of texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK = 1 << 18  # bytes of text whose words are hashed at once: each takes about fifty bytes then
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.multiply.accumulate(np.full(1 << 16, _BASE, dtype=np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and the bounds of each."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def text_slices(batches: Iterator[pa.RecordBatch], column: int, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in slices of about ``size`` bytes of text, one row at least."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1, at + 1)
            yield batch.slice(at, end - at)
            at = end


def _hash_words(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word; words end at white space and at ``cuts``."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts
    lengths = np.flatnonzero(last) + 1 - starts
    before = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(before, lengths)
    values = _BYTE[_LOWER[data[inside]]] * _POWERS[place & 0xFFFF]
    if lengths.max() > 1 << 16:
        values = mix(values + (place >> 16).astype(np.uint64))
    return mix(np.add.reduceat(values, before) + lengths.astype(np.uint64)), starts


def _chunks(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of about ``CHUNK`` bytes that end where a text or a word ends."""
    at = 0
    while at < len(data):
        end = min(at + CHUNK, len(data))
        if end < len(data):
            whole = int(bounds[np.searchsorted(bounds, end, side="right") - 1])
            if whole > at:
                end = whole
            else:
                while end < len(data) and not _SPACE[data[end]]:
                    end += 1
        yield at, end
        at = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z lower-cased, split at white space) and where each text's words begin and end."""
    data, bounds = text_bytes(texts)
    parts = [(h, s + a) for a, b in _chunks(data, bounds) for h, s in [_hash_words(data[a:b], bounds - a)]]
    if not parts:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.concatenate([h for h, _ in parts]), np.searchsorted(np.concatenate([s for _, s in parts]), bounds)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words; a shorter text is one run."""
    words, bounds = word_hashes(texts)
    runs = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for j in range(size):
        runs *= _BASE
        runs += words[j:j + len(runs)]
    runs = mix(runs)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        elif b > a:
            whole = np.uint64(b - a)
            for word in words[a:b]:
                whole = mix(np.array([whole]) * _BASE + word)[0]
            yield np.array([whole])
        else:
            yield np.zeros(0, dtype=np.uint64)
