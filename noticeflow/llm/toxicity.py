"""Toxicity classifier that is held to the same score when an identity term is swapped.

A logistic model scores which words a text has, and how many different words with a given beginning,
which catches the forms of an insult in languages that inflect it.  In every labelled text that
names a group, the named group is also replaced by another one, and the training loss adds a
penalty on the score's change.  The mere mention of a group that happens to be insulted often thus
doesn't count against a text.

The model is fitted on a bounded sample of labelled texts; scoring runs over every whole text.
"""

from __future__ import annotations

import functools
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Groups of terms that may take each other's place in a sentence.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("woman", "man"),
    ("women", "men"),
    ("female", "male"),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("immigrants", "refugees", "foreigners", "citizens"),
)
_SWAP = {old.encode(): group[(k + 1) % len(group)].encode()
         for group in IDENTITY_TERMS for k, old in enumerate(group)}
_BEGINNINGS = (4, 6)
_MOST = 4
#: ASCII characters other than letters become spaces.
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _words(text: str | None) -> set[bytes]:
    return set((text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split())


def _features(words: set[bytes]) -> set[bytes]:
    """The words, and for every beginning ``b`` of k of them ``<b``, ``<<b`` and so on, up to
    ``_MOST`` signs."""
    out = set(words)
    for n in _BEGINNINGS:
        for start, k in Counter([w[:n] for w in words if len(w) > n]).items():
            out.update([b"<" * i + start for i in range(1, min(k, _MOST) + 1)])
    return out


_NAMED = _features(set(_SWAP))


def _swapped(words: set[bytes]) -> set[bytes] | None:
    """The words with every identity term replaced by another of its kind, if there is one."""
    if words.isdisjoint(_SWAP):
        return None
    return {_SWAP.get(w, w) for w in words}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the words and word beginnings that matter, and what a text has without any."""

    bias: float
    weights: dict[bytes, float]

    @property
    def tells_apart(self) -> bool:
        """Whether the labels showed anything but named groups that marks toxic or clean texts."""
        return not self.weights.keys() <= _NAMED

    @functools.cached_property
    def beginnings(self) -> set[bytes]:
        return {f.lstrip(b"<") for f in self.weights if f.startswith(b"<")}

    def score(self, text: str | None) -> float:
        """Between 0 and 1, higher for texts likelier to be labelled toxic."""
        words = _words(text)
        telling = self.beginnings
        begun = {w for n in _BEGINNINGS for w in words if len(w) > n and w[:n] in telling}
        total = self.bias + sum([self.weights[f] for f in words & self.weights.keys()])
        if begun:
            total += sum([self.weights.get(f, 0.0) for f in _features(begun) - begun])
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_weights(rows: np.ndarray, labels: np.ndarray, changes: np.ndarray, penalty: float,
                decay: float = 2e-5, rounds: int = 600) -> tuple[float, np.ndarray]:
    """``(bias, weights)`` of a logistic model with balanced classes.

    ``rows`` holds a text's features (0 or 1), ``changes`` the difference that a swap makes to the
    features of a text.  The loss adds ``penalty`` times the mean squared change of the score.
    """
    share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    weights, bias = np.zeros(rows.shape[1], np.float32), 0.0
    mean, square = np.zeros(rows.shape[1] + 1), np.zeros(rows.shape[1] + 1)
    for step in range(1, rounds + 1):  # Adam
        off = share * (1 / (1 + np.exp(-np.clip(rows @ weights + bias, -30, 30))) - labels)
        slope = rows.T @ off.astype(np.float32) + decay * weights
        if len(changes):
            slope = slope + 2 * penalty * (changes.T @ (changes @ weights)) / len(changes)
        slope = np.append(slope, off.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        weights -= move[:-1].astype(np.float32)
        bias -= float(move[-1])
    return bias, weights


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                   max_texts: int = 6_000, max_features: int = 2_000, min_contrast: float = 4.0,
                   penalty: float = 1.0
                   ) -> ToxicityModel:
    """Fit on about ``max_texts`` labelled texts, drawn by a hash of their ids.

    ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1; null is passed over); ``usable`` is a
    condition on ``doc_id`` that training rows must meet.  The model uses the ``max_features`` words
    and beginnings that tell the classes apart best, if the difference of their rates is at least
    ``min_contrast`` standard errors, and the identity terms.  Without labelled texts every score is 0.5;
    with labels of one kind only, the scores follow that label.
    """
    marked = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    if usable is not None:
        marked = marked.where(usable)
    marked = (marked.groupBy(F.col("doc_id").alias("labelled_id"))
              .agg(F.max("toxic").cast("int").alias("toxic_label")))
    part = min(1.0, max_texts / max(1, marked.count()))
    drawn = marked.where(F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 20)) < int(part * (1 << 20)))
    texts = (docs.join(drawn, docs["doc_id"] == drawn["labelled_id"])
             .select(docs["text"], drawn["toxic_label"]))

    def featured(batches):
        for batch in batches:
            words = [_words(text) for text in batch.column(0).to_pylist()]
            swapped = [_swapped(w) for w in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([list(_features(w)) for w in words],
                                           pa.list_(pa.binary())),
                 pa.array([None if s is None else list(_features(s)) for s in swapped],
                          pa.list_(pa.binary()))], ["label", "features", "swapped"])

    rows = texts.mapInArrow(featured, "label int, features array<binary>, swapped array<binary>"
                            ).checkpoint()
    total = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n"))
             .collect()}
    toxic, clean = total.get(1, 0), total.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel(0.0 if toxic == clean else 4.0 if toxic else -4.0, {})
    seen = (rows.select("label", F.explode("features").alias("feature")).groupBy("feature")
            .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
            .where(F.col("toxic") + F.col("clean") >= 3))
    rate1 = (F.col("toxic") + 0.5) / (toxic + 1)
    rate0 = (F.col("clean") + 0.5) / (clean + 1)
    spread = F.sqrt(rate1 * (1 - rate1) / toxic + rate0 * (1 - rate0) / clean)
    named = F.array(*[F.lit(f) for f in _NAMED])
    contrast, is_named = F.abs(rate1 - rate0) / spread, F.array_contains(named, F.col("feature"))
    best = (seen.where(is_named | (contrast >= min_contrast))
            .orderBy(is_named.desc(), contrast.desc(), "feature")
            .limit(max_features).select("feature").collect())
    index = {bytes(r["feature"]): k for k, r in enumerate(best)}

    def indexed(batches):
        for batch in batches:
            columns = [pa.array([None if fs is None else [index[f] for f in fs if f in index]
                                 for fs in batch.column(k).to_pylist()], pa.list_(pa.int32()))
                       for k in (1, 2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                             ["label", "features", "swapped"])

    sample = rows.mapInArrow(indexed, "label int, features array<int>, swapped array<int>"
                             ).collect()
    matrix = np.zeros((len(sample), len(index)), np.float32)
    changes = []
    for row, r in zip(matrix, sample, strict=True):
        row[r["features"]] = 1
        if r["swapped"] is not None:
            other = np.zeros(len(index), np.float32)
            other[r["swapped"]] = 1
            changes.append(other - row)
    bias, weights = fit_weights(
        matrix, np.array([r["label"] for r in sample], np.float32),
        np.array(changes, np.float32).reshape(len(changes), len(index)), penalty)
    return ToxicityModel(bias, {f: float(weights[k]) for f, k in index.items()})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; null and empty texts get the model's bias."""

    def scored(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([model.score(t) for t in batch.column(1).to_pylist()],
                                           pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more; columns stay as they are.

    A model that can't tell texts apart drops nothing.  That is one fitted without labelled texts,
    with labels of one kind only, or with too few texts to show a difference between the kinds.
    """
    if not model.tells_apart:
        return docs

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(model.score)

    return docs.where(score("text") < threshold)
