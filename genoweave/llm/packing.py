"""Packing token sequences by power-of-two decomposition.

Every document becomes its tokens plus one end token.  The total is cut into
pieces whose lengths are powers of two: as many pieces of the longest length
as fit, then one for each set bit of the rest.  Pieces of one length form a
bucket: they are brought together and numbered in a row, so that a batch takes
neighbours of one bucket.  A large bucket is split over several partitions.
Each training sequence is
one piece: it never holds two documents, attention needs no masks between
documents, and there is no padding at all.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOCUMENTS_AT_ONCE = 256


def _byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones as they are, others from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def load_encoder(tokenizer_path: str):
    """The byte-level BPE encoder of a tokenizer file.

    Tokens are numbered in the order of their merges, so a token's id is its
    rank.  ``tiktoken`` gives the same ids as ``tokenizers`` in a quarter of the time.
    """
    import tiktoken

    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    byte = _byte_alphabet()
    special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): rank for token, rank in tokenizer["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def piece_lengths(n_tokens: int, longest: int) -> list[int]:
    """Powers of two, longest first, that add up to ``n_tokens``."""
    rest = n_tokens % longest
    return [longest] * (n_tokens // longest) + [1 << b for b in range(longest.bit_length() - 2, -1, -1)
                                                if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_dir: str, *, id_col: str = "doc_id", text_col: str = "text",
                   longest: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut every document's tokens into sequences of power-of-two length.

    Returns one row per sequence: the document's id, ``start`` (tokens of the
    document before it), ``length`` (the bucket), ``doc_tokens`` (with the end
    token), ``ids`` (little-endian unsigned 32-bit token ids), ``sequence_id``
    and ``offset`` (always 0: a sequence is one piece).  Within a partition,
    sequences of one length stand together and have consecutive ids.

    A null or empty text is one sequence holding the end token.  Repeated rows
    and repeated or null ids are packed row by row.  Other columns are not read.
    An empty table gives an empty result.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    tokenizer_path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(at, DOCUMENTS_AT_ONCE)
                rows, starts, lengths, totals, ids = [], [], [], [], []
                for row, text in enumerate(part.column(1)):
                    tokens = encoder.encode(text.as_py() or "", allowed_special="all")
                    tokens.append(end_id)
                    packed = np.array(tokens, dtype="<u4").tobytes()
                    start = 0
                    for length in piece_lengths(len(tokens), longest):
                        rows.append(row)
                        starts.append(start)
                        lengths.append(length)
                        totals.append(len(tokens))
                        ids.append(packed[4 * start:4 * (start + length)])
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()), pa.array(ids, pa.binary())],
                    names=[id_col, "start", "length", "doc_tokens", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, start long, length long, doc_tokens long, ids binary"
    return (docs.select(id_col, text_col).mapInArrow(cut, schema)
            .hint("rebalance", F.col("length")).sortWithinPartitions("length", id_col, "start")
            .withColumn("sequence_id", F.monotonically_increasing_id())
            .withColumn("offset", F.lit(0).cast("long")))
