"""Near-duplicate embeddings: vectors of one label whose cosine reaches a threshold.

Equal vectors are one node with a count.  The nodes of a label are laid out along their first
principal axis and cut into tiles.  Two unit vectors that are close enough differ little on that
axis, so tiles that lie too far apart are never compared.  Within a pair of tiles the leading
dimensions are multiplied first; what the rest can still add is at most the product of the two
remaining norms, and pairs that cannot reach the threshold any more are given up there.

A tile pair reports, for each node, how many vectors it links to and the smallest node it is
connected to, not the pairs, so the result does not grow with the pairs of a large group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.llm.ranks import with_places
from noticeflow.operators.households import connected_components
from noticeflow.session import work_root

TILE = 2_000
#: Vectors from which the principal axes are worked out.  The axes steer the work, not the result.
AXES_SAMPLE = 10_000
_LEAD = 16


def principal_axes(vectors: np.ndarray, size: int) -> np.ndarray:
    """Orthonormal axes as columns, those with most variance first."""
    if not len(vectors):
        return np.eye(size)
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1].copy()


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of two sets of unit vectors have a cosine of at least ``threshold``.

    Columns are in order of importance.  The answer is that of the full product, but most pairs are
    decided by the leading columns.
    """
    slack = 1e-12
    lead = left[:, :_LEAD] @ right[:, :_LEAD].T
    rest = np.outer(np.linalg.norm(left[:, _LEAD:], axis=1), np.linalg.norm(right[:, _LEAD:], axis=1))
    rest += lead
    open_pairs = rest >= threshold - slack
    if open_pairs.mean() > 0.05:
        return left @ right.T >= threshold
    rows, cols = np.nonzero(open_pairs)
    for at in range(0, len(rows), 100_000):
        i, j = rows[at:at + 100_000], cols[at:at + 100_000]
        cosine = np.einsum("ij,ij->i", left[i], right[j])
        open_pairs[i, j] = cosine >= threshold
    return open_pairs


def _smallest_connected(near: np.ndarray, left: np.ndarray, right: np.ndarray
                        ) -> tuple[np.ndarray, np.ndarray]:
    """For the nodes of both sides, the smallest node that links lead to."""
    far = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(near, right, far).min(axis=1, initial=far))
        new_right = np.minimum(right, np.where(near, new_left[:, None], far).min(axis=0, initial=far))
        if np.array_equal(new_left, left) and np.array_equal(new_right, right):
            return left, right
        left, right = new_left, new_right


def _tiled(nodes: DataFrame, tile: int, reach: float) -> DataFrame:
    """Nodes with the pair of tiles ``(i, j)`` of their label that they are to be compared in.

    A tile holds ``tile`` neighbours along the axis, so many equal values on it don't make one larger.
    """
    placed = (with_places(nodes, "label", "axis", "node").withColumn("tile", F.floor(F.col("pos") / tile))
              .drop("pos", "size").checkpoint())
    spans = placed.groupBy("label", "tile").agg(F.min("axis").alias("low"), F.max("axis").alias("high"))
    other = spans.select("label", F.col("tile").alias("other"), F.col("low").alias("other_low"),
                         F.col("high").alias("other_high"))
    partners = spans.join(other, "label").where(
        (F.col("other_low") - F.col("high") <= reach) & (F.col("low") - F.col("other_high") <= reach)
    ).select("label", "tile", "other")
    return placed.join(partners, ["label", "tile"]).select(
        "label", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"),
        "tile", "node", "copies", "unit")


def embedding_duplicates(vectors: DataFrame, threshold: float = 0.93, tile: int = TILE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``.  Only vectors of equal, non-null
    labels are compared.  A vector that is null, empty, zero or holds a null or non-finite component
    links with nothing, nor does a row without ``vec_id``; such rows are their own component.
    ``component_id`` is the smallest id reachable over links.  Vectors of different lengths don't
    link.  A repeated row counts as another vector, and so does a different vector with the same id.
    """
    work_root(vectors.sparkSession)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"),
                          "label")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull()
              & F.coalesce(F.forall("embedding", lambda x: F.coalesce(
                  F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)), F.lit(False))
              & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
    nodes = (rows.where(usable).groupBy("label", "embedding")
             .agg(F.min("vec_id").cast("long").alias("first_id"), F.count(F.lit(1)).alias("copies"))
             .withColumn("node", F.monotonically_increasing_id())
             .withColumn("size", F.size("embedding"))
             .withColumn("label", F.struct("label", "size"))).checkpoint()
    sample = {}
    for r in (nodes.orderBy(F.xxhash64("node")).limit(AXES_SAMPLE)
              .select("size", "embedding").collect()):
        sample.setdefault(r["size"], []).append(r["embedding"])
    axes = {size: principal_axes(_unit(np.array(found)), size) for size, found in sample.items()}

    @F.pandas_udf("array<double>")
    def rotate(embedding: pd.Series) -> pd.Series:
        return embedding.map(lambda x: _unit(x[None])[0] @ axes[len(x)] if len(x) in axes
                             else _unit(x[None])[0])

    turned = (nodes.withColumn("unit", rotate("embedding"))
              .select("label", "node", "copies", "unit", F.element_at("unit", 1).alias("axis")))
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        first = group["tile"] == group["tile"].min()
        sides = [group[first]] if first.all() else [group[first], group[~first]]
        same = len(sides) == 1
        if same and group["i"].iat[0] != group["j"].iat[0]:
            return pd.DataFrame({"node": [], "links": [], "other": []})
        left, right = sides[0], sides[-1]
        near = close_pairs(np.stack(left["unit"]), np.stack(right["unit"]), threshold)
        if same:
            np.fill_diagonal(near, False)
        down, up = _smallest_connected(near, left["node"].to_numpy(), right["node"].to_numpy())
        out = [pd.DataFrame({"node": left["node"], "links": near @ right["copies"].to_numpy(),
                             "other": down})]
        if not same:
            out.append(pd.DataFrame({"node": right["node"],
                                     "links": left["copies"].to_numpy() @ near, "other": up}))
        found = pd.concat(out)
        return found[found["links"] > 0]

    found = (_tiled(turned, tile, reach).groupBy("label", "i", "j")
             .applyInPandas(compare, "node long, links long, other long").checkpoint())
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("node != other").select(
        F.col("node").cast("string").alias("a"), F.col("other").cast("string").alias("b")))
    named = groups.select(F.col("node").cast("long").alias("node"), "component").join(
        nodes.select("node", "first_id"), "node")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = (nodes.join(links, "node", "left")
               .join(named.join(smallest, "component").select("node", "component_id"), "node", "left")
               .select(F.col("label.label").alias("label"), "embedding",
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component_id", "first_id").alias("component_id")))
    linked = rows.where(usable).join(classes, ["label", "embedding"])
    alone = rows.where(~usable).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"),
        F.col("vec_id").cast("long").alias("component_id"))
    return (linked.select("vec_id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
