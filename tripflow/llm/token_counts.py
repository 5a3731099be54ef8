"""Count the tokens of documents without writing them out.

Follows a sentencepiece byte-pair vocabulary.  A text is cut into pre-tokens (spaces
and the word behind them), across which no merge can reach.  All pre-tokens that a
batch brings up for the first time lie side by side in flat arrays of symbols.  In
each round every pre-token merges its best-ranked pair, wherever that pair occurs in
it, until none has a pair left; the surviving symbols are its tokens.  Later
occurrences of a pre-token are looked up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how the vocabulary writes a space
NO_MERGE = np.iinfo(np.int32).max
CACHED_PRE_TOKENS, CACHED_LENGTH = 500_000, 48
COUNTS = "doc_id long, n_bytes long, n_tokens long"


class Vocabulary(NamedTuple):
    """Symbols are numbered: the pieces first, then characters that are no piece, by their UTF-8 length."""

    code_points: np.ndarray  # symbol of each Unicode character
    tokens: np.ndarray  # tokens that each symbol leaves if nothing merges it
    pairs: np.ndarray  # sorted keys of the pairs that can merge
    merged: np.ndarray  # what each pair becomes
    ranks: np.ndarray  # rank of each symbol as the result of a merge, 0 first
    everywhere: np.ndarray  # whether all occurrences of a result may be merged in one round
    neighbours: np.ndarray  # sorted keys of the characters that stand side by side in a piece
    longest: int  # characters of the longest piece
    space_run: int = 0  # long rows of spaces merge in runs of this length, if not 0


def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right.astype(np.int64)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and whether each is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def read_vocabulary(folder: str, name: str = "piece_bpe_32k.model") -> Vocabulary:
    """The merge tables of a sentencepiece BPE model with byte fallback, about 10 MB."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder, name))
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i)
    return build_vocabulary({model.id_to_piece(i): model.get_score(i) for i in range(model.vocab_size()) if not special(i)})


def build_vocabulary(scores: dict[str, float]) -> Vocabulary:
    """Merge tables for pieces with these scores; two neighbours merge if their text is a piece, best score first.

    Every character of a piece must be a piece itself.
    """
    ids = {piece: i for i, piece in enumerate(scores)}
    order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
    ranks = np.array([order[score] for score in scores.values()] + [NO_MERGE] * 4, np.int32)
    everywhere = np.ones(len(ranks), bool)
    pairs, neighbours = {}, set()
    for piece, i in ids.items():
        for cut in range(1, len(piece)):
            left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = i
            neighbours.add(ids[piece[cut - 1]] << 32 | ids[piece[cut]])
            # A part ranked behind the whole may be swallowed before its next occurrence is reached.
            for end in range(cut + 1, len(piece) + 1):
                for part in (piece[:cut], piece[cut:end]):
                    if part in ids and ranks[ids[part]] >= ranks[i]:
                        everywhere[ids[part]] = False
    keys = np.array(sorted(pairs), np.int64)
    sizes = np.repeat([1, 2, 3, 4], [0x80, 0x800 - 0x80, 0x10000 - 0x800, 0x110000 - 0x10000])
    code_points = (len(ids) - 1 + sizes).astype(np.int32)
    for piece, i in ids.items():
        if len(piece) == 1:
            code_points[ord(piece)] = i
    vocabulary = Vocabulary(
        code_points, np.array([1] * len(ids) + [1, 2, 3, 4]), keys, np.array([pairs[k] for k in keys.tolist()], np.int32),
        ranks, everywhere, np.array(sorted(neighbours), np.int64), max(map(len, ids)),
    )
    return vocabulary._replace(space_run=_space_run(scores, vocabulary))


def _space_run(scores: dict[str, float], vocabulary: Vocabulary) -> int:
    """Length of the runs in which a long row of spaces merges, from the left; 0 if there is no such length.

    Spaces must merge after everything else: a word behind the row can't shift the runs then.
    """
    runs = [piece for piece in scores if SPACE * 2 in piece]
    if any(run.strip(SPACE) or scores[run] > min(scores.values()) for run in runs):
        return 0
    length = max(map(len, runs), default=1)
    rows = np.arange(3 * length)
    counts = merge_counts([SPACE * n for n in rows], vocabulary)
    return length if (counts == rows // length + counts[rows % length]).all() else 0


def merge_counts(words: list[str], vocabulary: Vocabulary) -> np.ndarray:
    """Tokens of each pre-token, all merged at once."""
    v = vocabulary
    symbols = v.code_points[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
    owners = np.repeat(np.arange(len(words)), [len(word) for word in words])
    counts = np.zeros(len(words), np.int64)
    if not len(symbols):
        return counts
    # A sequence ends with its pre-token, and between characters that no piece joins.
    _, joined = _find(v.neighbours, _keys(symbols[:-1], symbols[1:]))
    sequence = np.concatenate([[0], np.cumsum(~joined | (owners[:-1] != owners[1:]))])

    def rank_pairs(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the symbols at ``left`` become with their right neighbours, and its rank."""
        right = np.minimum(left + 1, len(symbols) - 1)
        at, known = _find(v.pairs, _keys(symbols[left], symbols[right]))
        known &= (sequence[left] == sequence[right]) & (left != right)
        return v.merged[at], np.where(known, v.ranks[v.merged[at]], NO_MERGE)

    results, ranks = rank_pairs(np.arange(len(symbols)))
    while len(symbols):
        starts = np.flatnonzero(np.concatenate([[True], sequence[1:] != sequence[:-1]]))
        sizes = np.diff(np.append(starts, len(symbols)))
        best = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
        done = best == NO_MERGE
        counts += np.bincount(owners[done], v.tokens[symbols[done]], len(words)).astype(np.int64)
        here = np.flatnonzero((ranks == best) & ~done)
        if len(here):
            # Of overlapping pairs take every other one; of results that may grow first, the leftmost in reach.
            place = np.arange(len(here))
            run = np.maximum.accumulate(np.where(np.diff(here, prepend=-2) != 1, place, 0))
            leftmost = (np.diff(sequence[here], prepend=-1) != 0) | (np.diff(here, prepend=0) > 2 * v.longest)
            here = here[np.where(v.everywhere[results[here]], (place - run) % 2 == 0, leftmost)]
            symbols[here] = results[here]
        keep = ~done
        keep[here + 1] = False
        moved = np.cumsum(keep) - 1
        symbols, sequence, owners, results, ranks = (a[keep] for a in (symbols, sequence, owners, results, ranks))
        if len(here):
            touched = np.zeros(len(symbols), bool)
            touched[moved[here]] = touched[np.maximum(moved[here] - 1, 0)] = True
            changed = np.flatnonzero(touched)
            results[changed], ranks[changed] = rank_pairs(changed)
    return counts


class TokenCounter:
    """Counts tokens of texts, remembering a bounded number of pre-tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        run = f"{SPACE}{{{vocabulary.space_run}}}(?={SPACE})|" if vocabulary.space_run else ""
        self.split = re.compile(f"{run}{SPACE}+[^{SPACE}]*").findall
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        words = [self.split(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new = list({word for found in words for word in found if word not in self.known})
        self.known.update(zip(new, merge_counts(new, self.vocabulary).tolist(), strict=True))
        counts = [sum(map(self.known.__getitem__, found)) for found in words]
        if len(self.known) > CACHED_PRE_TOKENS:
            self.known.clear()
        for word in new:
            if len(word) > CACHED_LENGTH:
                self.known.pop(word, None)
        return counts


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, batch_characters: int = 4_000_000) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for each row of ``docs`` (doc_id, text).

    Counts equal those of the vocabulary's own library without begin and end tokens.
    NULL and the empty text have none; rows that repeat are counted one by one, and
    other columns are ignored.  An empty table gives an empty result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            tokens, waiting, size = [], [], 0
            for text in texts:
                waiting.append(text.as_py())
                size += len(waiting[-1])
                if size > batch_characters:
                    tokens += counter.count(waiting)
                    waiting, size = [], 0
            tokens += counter.count(waiting)
            n_bytes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), n_bytes, pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(count, COUNTS)
