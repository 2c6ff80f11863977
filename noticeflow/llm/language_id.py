"""Language identification with error-correcting output codes.

Every language has a codeword.  For each bit of the codewords a binary classifier over byte n-grams
(a naive Bayes log-likelihood ratio) tells the languages with that bit set from the others.  A text
gets the language whose codeword has the least loss against the classifiers' margins, with each bit
weighted by how well it did on the sample; a wrong bit can be outvoted by the rest.  Texts for which
two codewords come out nearly alike are flagged as ambiguous.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
_SLOTS = 1 << 16
_CHUNK = 1 << 18
#: ASCII characters other than letters become spaces.
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _grams(text: str):
    """Slots of the text's byte pairs and, behind them, its byte triples, in chunks."""
    words = b" ".join(text.lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split())
    data = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.int32)
    for at in range(0, len(data) - 1, _CHUNK):
        part = data[at:at + _CHUNK + 2]
        pairs = part[:-1] << 8 | part[1:]
        yield pairs[:_CHUNK]
        yield _SLOTS + ((pairs[:-1] * 31 + part[2:] * 2_654_435) & (_SLOTS - 1))


def codewords(n: int) -> np.ndarray:
    """One row of -1 and 1 for each of ``n`` languages.

    Up to six languages get every way to divide them in two; more get the best of many random codes,
    by the least distance between two codewords.
    """
    if n < 2:
        return np.ones((n, 1))
    if n <= 6:
        halves = [(1, *rest) for rest in itertools.product((1, -1), repeat=n - 1) if -1 in rest]
        return np.array(halves, float).T
    draw = np.random.default_rng(0)
    bits = int(np.ceil(8 * np.log2(n)))
    tries = [draw.choice((-1.0, 1.0), (n, bits)) for _ in range(200)]
    return max(tries, key=lambda code: -np.max(code @ code.T - 2 * bits * np.eye(n)))


@dataclass(frozen=True)
class LanguageModel:
    """``weights[gram, bit]`` and, for each bit, how far its margins are to be trusted."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        total, n = np.zeros(self.code.shape[1]), 0
        for slots in _grams(text):
            total += self.weights[slots].sum(axis=0, dtype=float)
            n += len(slots)
        return total / max(1.0, n ** 0.5)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """``(language, score, ambiguous)``; a text without letters is undetermined."""
        if not self.languages or not text or not _has_letter(text):
            return UNDETERMINED, 0.0, False
        loss = np.log1p(np.exp(-np.clip(self.code * self.margins(text), -30, 30))) @ self.trust
        odds = np.exp(loss.min() - loss)
        best = int(np.argmin(loss))
        score = float(odds[best] / odds.sum())
        return self.languages[best], score, score < 0.6 and len(self.languages) > 1


def train_language_id(docs: DataFrame, usable: Column | None = None, max_texts: int = 20_000
                      ) -> LanguageModel:
    """Fit on about ``max_texts`` documents with ``lang``, drawn by a hash of their ids.

    ``usable`` is a condition that training rows must meet.  Every language gets an equal share of
    the sample, or all its documents if it has fewer.  Without any, all texts are undetermined.
    """
    marked = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    if usable is not None:
        marked = marked.where(usable)
    have = {r["lang"]: r["n"] for r in marked.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not have:
        return LanguageModel([], codewords(0), np.zeros((2 * _SLOTS, 1)), np.zeros(1))
    part = F.create_map(*[F.lit(x) for lang, n in have.items()
                          for x in (lang, min(1.0, max_texts / len(have) / n))])
    drawn = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
                         < part[F.col("lang")])

    def counted(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = counts.setdefault(lang, np.zeros(2 * _SLOTS, np.int64))
                for slots in _grams(text):
                    own += np.bincount(slots, minlength=2 * _SLOTS)
        for lang, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()),
                 pa.array(own[at], pa.int64())], ["lang", "slot", "n"])

    rows = (drawn.select("lang", "text").mapInArrow(counted, "lang string, slot int, n long")
            .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), 2 * _SLOTS), 0.5)
    index = {lang: k for k, lang in enumerate(languages)}
    counts[rows["lang"].map(index).to_numpy(int), rows["slot"].to_numpy(int)] += rows["n"]
    rates = counts.reshape(len(languages), 2, _SLOTS)
    rates = (rates / rates.sum(axis=2, keepdims=True)).reshape(len(languages), 2 * _SLOTS)
    code = codewords(len(languages))
    weights = np.zeros((2 * _SLOTS, code.shape[1]), np.float32)
    trust = np.zeros(code.shape[1])
    for bit in range(code.shape[1] if len(languages) > 1 else 0):
        ones, zeros = code[:, bit] > 0, code[:, bit] < 0
        ratio = np.log(rates[ones].mean(axis=0)) - np.log(rates[zeros].mean(axis=0))
        weights[:, bit] = ratio
        # How clearly the mean text of each language falls on its side of this bit.
        trust[bit] = np.tanh(np.min(code[:, bit] * (rates @ ratio)) * 2).clip(0.05)
    return LanguageModel(languages, code, weights, trust)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every row of ``docs``.

    The prediction is ``und`` with score 0 if the text is null or has no letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches):
        for batch in batches:
            found = [shared.value.predict(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()),
                 pa.array([f[2] for f in found], pa.bool_())],
                ["doc_id", "lang_pred", "score", "ambiguous"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        predicted, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")
