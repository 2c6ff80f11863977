"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Scores are exact integers.  Vectors are scaled to integers and multiplied in a residue number system:
one float32 matrix product for each of a few small primes, exact because no sum leaves the range of
whole numbers that float32 can hold.  The signed score is then put together from its residues (Chinese
remainder theorem).

Anchors are compared with all rows, in tiles.  A first pass finds each anchor's best positives, a second
one the rows whose score lies in the window that each positive sets.  A tile reports only its best few
rows for each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticeflow.session import work_root

#: Numbers in the vectors of one side of a tile.
TILE_NUMBERS = 1 << 21
#: Dimensions summed in one float32 product.
_SPAN = 64
#: Rows of the score matrix that are looked at together, times columns.
_SCORES = 1 << 21
_NONE = np.iinfo(np.int64).min
#: Squared lengths from which a vector is left out; a hundred times any score still fits 64 bits.
MOST = 1 << 55


def residue_primes(most: int) -> list[int]:
    """Primes whose product exceeds ``2 * most``, each small enough for exact float32 sums."""
    found: list[int] = []
    candidate = 2 * math.isqrt((1 << 24) // _SPAN) - 1
    while math.prod(found) <= 2 * most:
        if all(candidate % k for k in range(3, math.isqrt(candidate) + 1, 2)):
            found.append(candidate)
        candidate -= 2
    return found


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues from ``-(prime // 2)`` to ``prime // 2``."""
    return (values + prime // 2) % prime - prime // 2


def exact_scores(left: np.ndarray, right: np.ndarray, most: int) -> np.ndarray:
    """``left @ right.T`` of integer matrices, if no result exceeds ``most`` (``MOST`` at the highest) in size."""
    scores = np.zeros((len(left), len(right)), np.int64)
    weight = 1
    for prime in residue_primes(most):
        a, b = (_centred(m, prime).astype(np.float32) for m in (left, right))
        residue = np.zeros_like(scores)
        for k in range(0, a.shape[1], _SPAN):
            residue += (a[:, k:k + _SPAN] @ b[:, k:k + _SPAN].T).astype(np.int64)
        # The next digit in a mixed base; digits on both sides of zero give signed results.
        digit = _centred((residue - scores) % prime * pow(weight, -1, prime), prime)
        scores += digit * weight
        weight *= prime
    return scores


def _best(scores: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For ranks 1 to ``n``, the rows that have one and its column: the highest score, leftmost first.
    Overwrites ``scores``."""
    rows = np.arange(len(scores))
    for _ in range(min(n, scores.shape[1])):
        at = scores.argmax(axis=1)
        there = scores[rows, at] > _NONE
        yield rows[there], at[there]
        scores[rows, at] = _NONE


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``row, vec_id, label, ints, size``: the usable vectors, with ``floor(scale * x)`` for each x."""
    ints = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    length = F.aggregate("ints", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                          & ~F.exists("embedding", lambda x: F.isnan(x)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), "label", ints.alias("ints"))
            .where(length < float(MOST))
            .select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", "ints",
                    F.size("ints").alias("size")))


def _tiled(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, size: int) -> DataFrame:
    """Anchors and rows with each tile ``(i, j)`` in which they meet."""
    most = max(1, TILE_NUMBERS // max(1, size))
    cores = rows.sparkSession.sparkContext.defaultParallelism
    down = -(-n_anchors // most)
    across = max(-(-n_rows // most), min(4 * cores, -(-n_rows // 1000)))

    def dealt(side: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        return side.select("*", F.lit(own == "i").alias("is_anchor"),
                           F.pmod(F.xxhash64("row"), F.lit(n)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    return dealt(anchors, "i", down, "j", across).unionByName(
        dealt(rows, "j", across, "i", down), allowMissingColumns=True)


def _matrix(side: pa.Table) -> np.ndarray:
    flat = side["ints"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(side), -1)


def _scored(tile: pa.Table, most: int) -> Iterator[tuple[pa.Table, pa.Table, np.ndarray, np.ndarray]]:
    """``anchors, rows, scores, same``: a few anchors at a time, their scores with all rows of the tile,
    and whether the labels are equal.  Rows are in order of their ids."""
    labels = pc.dictionary_encode(tile["label"].combine_chunks()).indices
    tile = tile.append_column("code", labels)
    anchors = tile.filter(tile["is_anchor"])
    rows = tile.filter(pc.invert(tile["is_anchor"])).sort_by([("vec_id", "ascending"), ("row", "ascending")])
    if not len(anchors) or not len(rows):
        return
    right, codes = _matrix(rows), rows["code"].to_numpy()
    step = max(1, _SCORES // len(rows))
    for at in range(0, len(anchors), step):
        some = anchors.slice(at, step)
        yield (some, rows, exact_scores(_matrix(some), right, most),
               some["code"].to_numpy()[:, None] == codes)


_FOUND = pa.schema([("anchor", pa.int64()), ("anchor_id", pa.int64()), ("positive", pa.int32()),
                    ("row", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _found(parts: list[tuple[pa.Table, pa.Table, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
           ) -> pa.Table:
    """``anchor, anchor_id, positive, row, vec_id, score`` of the chosen places."""
    return pa.concat_tables([_FOUND.empty_table(), *[
        pa.table([anchors["row"].take(down), anchors["vec_id"].take(down), pa.array(positive, pa.int32()),
                  rows["row"].take(across), rows["vec_id"].take(across), pa.array(score)], schema=_FOUND)
        for anchors, rows, down, across, positive, score in parts]])


def _first(found: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows for each anchor and positive, with their ``rank``."""
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition on ``vec_id``.
    A score is the inner product of two vectors whose components became ``floor(scale * x)``.  An
    anchor's positives are its best ``positives`` other rows of the same label.  The hard negatives of a
    positive are the best ``negatives`` rows of other labels whose score is between ``window`` percent of
    the positive's.  Higher scores come first, then smaller ids.

    Rows with a null id, label or vector or with a null or non-finite component take no part, nor do
    vectors too long for exact scores (a squared length of ``MOST`` or more once scaled).  Vectors with
    different numbers of components aren't compared.  Rows that repeat an id are rows of their own.
    """
    work_root(vectors.sparkSession)
    rows = integer_vectors(vectors, scale).checkpoint()
    anchors = rows.where(is_anchor)
    length = F.aggregate("ints", F.lit(0).cast("long"), lambda total, x: total + x * x)
    n_rows, most, size = rows.agg(F.count("row"), F.max(length), F.max("size")).first()
    n_anchors = anchors.count()
    result = "anchor long, anchor_id long, positive int, row long, vec_id long, score long"

    def best_positives(tile: pa.Table) -> pa.Table:
        parts = []
        for some, others, scores, same in _scored(tile, most):
            own = some["row"].to_numpy()[:, None] == others["row"].to_numpy()
            left = np.where(same & ~own, scores, _NONE)
            parts += [(some, others, down, across, np.zeros(len(down)), scores[down, across])
                      for down, across in _best(left, positives)]
        return _found(parts)

    def best_negatives(tile: pa.Table) -> pa.Table:
        parts = []
        for some, others, scores, same in _scored(tile, most):
            wanted = some["positive_scores"].to_pylist()
            for k in range(positives):
                given = np.array([len(w) > k for w in wanted])
                limit = np.array([w[k] if len(w) > k else 0 for w in wanted])[:, None]
                inside = (window[0] * limit <= 100 * scores) & (100 * scores <= window[1] * limit)
                left = np.where(inside & ~same & given[:, None], scores, _NONE)
                parts += [(some, others, down, across, np.full(len(down), k), scores[down, across])
                          for down, across in _best(left, negatives)]
        return _found(parts)

    def search(queries: DataFrame, choose: Callable[[pa.Table], pa.Table]) -> DataFrame:
        return _tiled(queries, rows, n_anchors, n_rows, size or 0).groupBy("i", "j", "size").applyInArrow(
            choose, result)

    chosen = _first(search(anchors, best_positives), positives).checkpoint()
    scores = F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"])
    queries = anchors.join(chosen.groupBy("anchor").agg(scores.alias("positive_scores")),
                           F.col("row") == F.col("anchor")).drop("anchor")
    found = _first(search(queries, best_negatives), negatives)
    return found.join(chosen.select("anchor", (F.col("rank") - 1).alias("positive"),
                                    F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                      ["anchor", "positive"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
