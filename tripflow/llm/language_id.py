"""Identify languages by prediction by partial matching over bytes.

Each language has a tree of byte contexts of up to ``ORDER`` bytes with the counts
of what followed them.  A byte is coded in its longest known context; if it never
followed there, an escape is coded and the next shorter context is tried, down to
an even spread over all bytes.  After training the counts stay fixed, so a text's
code length in a language is a plain sum over its bytes, and the language with
the shortest code wins.

The fixed counts also allow every known (context, byte) pair's code length to be
worked out once.  Scoring looks the pairs of a text up in sorted tables, longest
contexts first, and adds an escape for those not found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORDER = 3
#: Documents to learn from: about this many, spread evenly by a hash of their ids.
TRAINING_DOCUMENTS = 10_000
MOST_LANGUAGES = 500
PIECE = 1 << 20
UNKNOWN = "und"


def _grams(text: bytes) -> np.ndarray:
    """Each byte with the ORDER bytes before it, as one number; zero bytes stand before the start."""
    data = np.frombuffer(bytes(ORDER) + text, np.uint8).astype(np.uint32)
    grams = np.zeros(len(text), np.uint32)
    for back in range(ORDER, -1, -1):
        grams = (grams << np.uint32(8)) | data[ORDER - back : len(data) - back]
    return grams


def _pieces(text: str) -> Iterator[np.ndarray]:
    data = text.encode("utf-8", "surrogatepass")
    for at in range(0, len(data), PIECE):
        before = min(at, ORDER)
        yield _grams(data[at - before : at + PIECE])[before:]


def _bits(share: np.ndarray) -> np.ndarray:
    """Code length of probabilities; 0 where there is none."""
    return -np.log2(share, out=np.zeros(share.shape), where=share > 0)


@dataclass(frozen=True)
class ContextTable:
    """Contexts of one length.  ``pairs`` are sorted (context, byte) numbers with the
    code length in each language, ``contexts`` sorted contexts with their escapes."""

    mask: np.uint32
    pairs: np.ndarray
    costs: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    @classmethod
    def build(cls, order: int, grams: np.ndarray, counts: np.ndarray, shorter: ContextTable | None) -> ContextTable:
        """``grams`` and their ``counts`` per language, in full length."""
        mask = np.uint32((1 << (8 * order + 8)) - 1)
        pairs, at = np.unique(grams & mask, return_inverse=True)
        seen = np.zeros((len(pairs), counts.shape[1]))
        np.add.at(seen, at, counts)
        contexts, above = np.unique(pairs >> np.uint32(8), return_inverse=True)
        total, kinds = np.zeros((2, len(contexts), counts.shape[1]))
        np.add.at(total, above, seen)
        np.add.at(kinds, above, seen > 0)
        spread = np.maximum(total + kinds, 1)
        escapes = _bits(kinds / spread)
        lower = 8.0 if shorter is None else shorter.costs[np.searchsorted(shorter.pairs, pairs & shorter.mask)]
        costs = np.where(seen > 0, _bits(seen / spread[above]), escapes[above] + lower)
        return cls(mask, pairs, costs, contexts, escapes)


@dataclass(frozen=True)
class LanguageModel:
    """``tables`` go from the longest contexts to none."""

    languages: tuple[str, ...]
    tables: tuple[ContextTable, ...]

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language takes for ``text``."""
        bits = np.zeros(len(self.languages))
        for grams in _pieces(text):
            grams.sort()  # the sum has no order, and sorted numbers are found faster
            for table in self.tables:
                grams = grams & table.mask
                at = np.minimum(np.searchsorted(table.pairs, grams), len(table.pairs) - 1)
                known = table.pairs[at] == grams
                bits += table.costs[at[known]].sum(axis=0)
                grams = grams[~known]
                if not len(grams):
                    break
                above = grams >> np.uint32(8)
                at = np.minimum(np.searchsorted(table.contexts, above), len(table.contexts) - 1)
                bits += table.escapes[at[table.contexts[at] == above]].sum(axis=0)
            bits += 8.0 * len(grams)
        return bits


def train(docs: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Context trees of every language in ``docs`` (doc_id, text, lang).

    Learns from about ``documents`` rows with a text and a lang, whole texts each.  They
    are shared out evenly over the languages, so rare ones are learned too.
    """
    labelled = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().orderBy(F.desc("count")).limit(MOST_LANGUAGES).collect()}
    if not counts:
        return LanguageModel((), ())
    shares = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, documents / len(counts) / n))))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist(), strict=True):
                seen.setdefault(lang, []).extend(_pieces(text.as_py()))
            for lang, grams in seen.items():
                gram, times = np.unique(np.concatenate([*grams, np.empty(0, np.uint32)]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram)), pa.array(gram.astype(np.int64)), pa.array(times)], ["lang", "gram", "times"])

    counted = drawn.mapInArrow(count, "lang string, gram long, times long").groupBy("gram", "lang").agg(F.sum("times").alias("times")).toPandas()
    languages = tuple(sorted(counted["lang"].unique()))
    grams, at = np.unique(counted["gram"].to_numpy(np.uint32), return_inverse=True)
    counts = np.zeros((len(grams), len(languages)))
    counts[at, np.searchsorted(languages, counted["lang"].tolist())] = counted["times"]
    tables: list[ContextTable] = []
    for order in range(ORDER + 1) if languages else ():
        tables.insert(0, ContextTable.build(order, grams, counts, tables[0] if tables else None))
    return LanguageModel(languages, tuple(tables))


def label_rows(docs: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the language of each whole text and its share of probability, 0 to 1, in two new columns.

    Texts that are NULL or hold no letter, and all texts if the model knows no
    language, are ``UNKNOWN`` with score 0.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, sure = [], []
            for text, lettered in zip(batch.column("text"), batch.column(batch.num_columns - 1).to_pylist(), strict=True):
                if not lettered or not model.languages:
                    found.append(UNKNOWN)
                    sure.append(0.0)
                    continue
                bits = model.code_lengths(text.as_py())
                best = int(bits.argmin())
                found.append(model.languages[best])
                sure.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
            columns = [*batch.columns[:-1], pa.array(found, pa.string()), pa.array(sure, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], language, score])

    added = T.StructType().add(language, "string").add(score, "double")
    return docs.select("*", has_letter(F.col("text")).alias(f"{language}_lettered")).mapInArrow(label, T.StructType(docs.schema.fields + added.fields))


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: doc_id, lang_pred and score, as in :func:`label_rows`."""
    return label_rows(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model).drop("text")
