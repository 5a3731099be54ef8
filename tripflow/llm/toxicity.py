"""Score documents for toxicity with a counterfactually regularised classifier.

A logistic regression on word beginnings and whole words learns from labelled
documents.  Such a classifier tends to blame the groups that toxic texts talk
about.  So for each labelled document that mentions a group, copies are made in
which another group of the same kind stands in its place, and training penalises
the squared change of score between a document and its copies.  A neutral mention
then scores like any other neutral sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.plans.workspace import scratch_table

#: Labelled documents to learn from: about this many, spread evenly by a hash of their ids.
TRAINING_DOCUMENTS = 20_000
FEATURES = 4_000
PREFIXES = (3, 4, 5, 6)
LEAST_DOCUMENTS = 5
WORD = re.compile(r"\w+")
CACHED_WORDS = 300_000

#: Terms for groups of people, by kind; a term may stand in for any other of its kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "straight", "queer", "heterosexual", "homosexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic", "protestant", "sikh"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics", "protestants", "sikhs"),
    ("black", "white", "asian", "latino", "african", "european", "arab", "hispanic"),
    ("immigrants", "refugees", "natives", "foreigners", "locals"),
    ("deaf", "blind", "disabled", "autistic"),
    ("elderly", "old", "young", "teenage"),
)
KIND_OF = {term: kind for kind in IDENTITY_TERMS for term in kind}


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, marked with a star."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)]


def _words(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def _features(words: set[str]) -> set[str]:
    return {feature for word in words for feature in word_features(word)}


@dataclass
class ToxicityModel:
    """Logistic regression on which of ``weights``' features a text holds."""

    weights: dict[str, float]
    bias: float
    _hits: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def score(self, text: str | None) -> float:
        """Probability from 0 to 1 that ``text`` is toxic; NULL counts as empty."""
        words = _words(text)
        if len(self._hits) > CACHED_WORDS:
            self._hits.clear()
        for word in [word for word in words if word not in self._hits]:
            self._hits[word] = tuple(f for f in word_features(word) if f in self.weights)
        found = {feature for word in words for feature in self._hits[word]}
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[f] for f in sorted(found)), -30, 30))))


def swapped(words: set[str]) -> list[set[str]]:
    """Copies of a document's words, each with one group replaced by another of its kind."""
    return [words - {term} | {other} for term in sorted(words & KIND_OF.keys()) for other in KIND_OF[term] if other not in words]


def _informative(docs: DataFrame, features: int) -> list[str]:
    """Features whose presence tells most about the label, by the G statistic of their documents."""
    per_class = docs.groupBy("toxic").count().toPandas().set_index("toxic")["count"]
    toxic, clean = (float(per_class.get(label, 0)) for label in (1, 0))
    share = toxic / max(1.0, toxic + clean)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist(), strict=True):
                for feature in _features(_words(text.as_py())):
                    counts.setdefault(feature, [0, 0])[label] += 1
            clean, toxic = zip(*counts.values(), strict=True) if counts else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(clean, pa.int64()), pa.array(toxic, pa.int64())], ["feature", "clean", "toxic"])

    total = F.col("clean") + F.col("toxic")
    part = lambda seen, rate: F.when(seen > 0, seen * F.log(seen / (total * rate))).otherwise(0.0)
    if not 0 < share < 1:
        return []
    best = (
        docs.mapInArrow(present, "feature string, clean long, toxic long")
        .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(total >= LEAST_DOCUMENTS)
        .orderBy(F.desc(part(F.col("toxic"), share) + part(F.col("clean"), 1 - share)), "feature").limit(features)
    )
    return [row.feature for row in best.select("feature").collect()]


def _fit(present: list[np.ndarray], labels: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]], features: int,
         fairness: float, decay: float = 2e-3, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias by gradient descent with momentum and per-weight step sizes.

    ``present`` lists each document's features.  Each of ``pairs`` has the features
    that only a document holds and those that only its swapped copy holds.
    """
    rows = np.repeat(np.arange(len(present)), [len(p) for p in present])
    columns = np.concatenate([*present, np.empty(0, np.int64)]).astype(np.int64)
    signs = [(n, f, s) for n, (own, other) in enumerate(pairs) for part, s in ((own, 1.0), (other, -1.0)) for f in part]
    pair, moved, sign = (np.array(c) for c in zip(*signs, strict=True)) if signs else (np.empty(0, np.int64),) * 3
    balance = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    weights, speed, size = np.zeros((3, features + 1))
    for step in range(1, rounds + 1):
        margin = np.bincount(rows, weights[columns], len(labels)) + weights[-1]
        error = balance * (1 / (1 + np.exp(-margin)) - labels)
        slope = np.append(np.bincount(columns, error[rows], features), error.sum())
        slope[:-1] += decay * weights[:-1]
        if len(pair):
            change = np.bincount(pair, sign * weights[moved], len(pairs))
            slope[:-1] += 2 * fairness / len(pairs) * np.bincount(moved, sign * change[pair], features)
        speed = 0.9 * speed + 0.1 * slope
        size = 0.99 * size + 0.01 * slope**2
        weights -= 0.1 * speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def draw_labelled(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """About ``documents`` of the labelled documents, or all if there are fewer: doc_id, text, toxic.

    ``labels`` (doc_id, toxic) is thinned out by a hash of the ids before the texts are
    looked up, so it is small enough to be sent to every task and no text is shuffled.
    Labels other than 0 and 1 don't count; of several for one document the larger does.
    """
    sure = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = documents / max(1, sure.count())
    drawn = sure.where(F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1 << 30)) < share * (1 << 30))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def train(labelled: DataFrame, features: int = FEATURES, fairness: float = 10.0) -> ToxicityModel:
    """Learn from labelled documents (doc_id, text, toxic 0 or 1), whole texts each.

    Their features' numbers come to the driver: pass a bounded number of documents, as
    :func:`draw_labelled` gives.  Rows without a label are left out.  ``fairness``
    weighs the penalty on score changes.  With one class or none to learn from, every
    text scores by that class alone.
    """
    rows = labelled.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("toxic").cast("int").alias("toxic"))
    with scratch_table(labelled.sparkSession, rows.where("toxic in (0, 1)"), "labelled") as stored:
        return _train(stored, features, fairness)


def _train(drawn: DataFrame, features: int, fairness: float) -> ToxicityModel:
    groups = sorted(f for term in KIND_OF for f in word_features(term))
    names = sorted({*_informative(drawn, features), *groups})
    number = {name: n for n, name in enumerate(names)}

    def known(words: set[str]) -> set[int]:
        return {number[f] for f in _features(words) if f in number}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, swaps = [], []
            for text in batch.column("text"):
                words = _words(text.as_py())
                mine, copies = known(words), [known(copy) for copy in swapped(words)]
                own.append(sorted(mine))
                swaps.append([sorted(part) for copy in copies for part in (mine - copy, copy - mine)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array(own, pa.list_(pa.int32())), pa.array(swaps, pa.list_(pa.list_(pa.int32())))],
                ["doc_id", "toxic", "own", "swaps"])

    # ``swaps`` holds, by turns, the features that a swapped copy loses and those that it gains.
    rows = drawn.mapInArrow(encode, "doc_id long, toxic int, own array<int>, swaps array<array<int>>").toPandas().sort_values("doc_id")
    labels = rows["toxic"].to_numpy(np.float64)
    own = [np.asarray(r, np.int64) for r in rows["own"]]
    pairs = [(np.asarray(lost, np.int64), np.asarray(won, np.int64)) for swaps in rows["swaps"] for lost, won in zip(swaps[::2], swaps[1::2], strict=True)]
    weights, bias = _fit(own, labels, pairs, len(names), fairness)
    return ToxicityModel({name: float(w) for name, w in zip(names, weights, strict=True) if abs(w) > 1e-6}, bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every whole text; NULL counts as empty."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rate, "doc_id long, score double")
