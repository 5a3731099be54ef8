"""Pack tokenised documents into as few fixed-length sequences as possible.

A sequence that still has room is an open bin, and its room is its gap.  A piece
goes to the open bin that makes the sum, over all gaps, of the squared number of
open bins with that gap smallest; a new sequence is opened only when no bin has
room.  Keeping the gaps spread out leaves a fitting bin for whatever comes next.
Longer pieces are placed first.

Pieces are dealt by a hash into groups of about ``GROUP_PIECES``, and each group
is packed in a task of its own.  A group leaves one or two sequences unfilled.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_OF_TEXT = 0
#: The vocabulary's special token, numbered after the ranks; it counts as one token where a text holds it.
SPECIAL = "<|endoftext|>"
GROUP_PIECES = 50_000
PIECES = "doc_id long, piece int, start long, length long, ids binary"
#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _encoding(ranks: bytes):
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens={SPECIAL: len(table)})


def read_ranks(folder: str, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The vocabulary file, read on the driver; about 1 MB."""
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()


def tokenize(docs: DataFrame, ranks: bytes, capacity: int = 2048) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length, ids.

    A document is its token ids and then ``END_OF_TEXT``; NULL counts as the empty
    text.  Only documents longer than ``capacity`` are cut, into pieces of that
    length of which the first may be shorter.  ``ids`` are little-endian unsigned
    32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoding(ranks).encode_to_numpy
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encode(text.as_py() or "", allowed_special="all"), END_OF_TEXT).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                starts = [0, *range(first, len(ids), capacity)]
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                size += len(ids)
                if size > 2_000_000:
                    yield _pieces(rows)
                    rows, size = [], 0
            yield _pieces(rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    columns = zip(*rows, strict=True) if rows else ([] for _ in kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], list(kinds))


def sum_of_squares_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, 1 to ``capacity``, by the rule above.

    Moving a bin from gap g to gap g - s changes the sum of squares by
    2 * (n[g - s] - n[g] + 1); closing it leaves out the first term.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    counts = np.zeros(capacity + 1, np.int64)
    open_bins: dict[int, list[int]] = defaultdict(list)
    opened = 0
    for row in np.argsort(-lengths, kind="stable"):
        size = int(lengths[row])
        rooms = counts[size:capacity]
        usable = np.flatnonzero(rooms)
        if len(usable):
            left = int(usable[np.argmin(counts[usable] - rooms[usable])])
            counts[left + size] -= 1
            target = open_bins[left + size].pop()
        else:
            left, target = capacity - size, opened
            opened += 1
        if left:
            counts[left] += 1
            open_bins[left].append(target)
        bins[row], offsets[row] = target, capacity - left - size
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with sequence_id and offset.

    Needs doc_id, piece and length, from 1 to ``capacity``; other columns go along,
    so leave out wide ones.  ``pieces`` is read twice: pass a stored table.  Pieces
    of a sequence lie without gaps from offset 0.  An empty table gives an empty
    result.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes) + ", sequence_id long, offset long"

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="_group").sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        bins, offsets = sum_of_squares_fit(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(place, schema)


def sequences(pieces: DataFrame, packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and ids (binary, as in :func:`tokenize`)."""
    placed = pieces.select("doc_id", "piece", "ids").join(packed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda acc, part: F.concat(acc, part["ids"]))
    return placed.groupBy("sequence_id").agg(joined.alias("ids"))
