import numpy as np
import pytest

from noticeflow.llm.embedding_dedup import (
    _tiled, close_pairs, embedding_duplicates, principal_axes,
)

SCHEMA = "vec_id long, embedding array<float>, label int, node string, tile string, unit string"


def brute_force(rows, threshold):
    """``{id: (links, smallest id)}`` from the cosine of all pairs."""
    links = {i: [] for i, *_ in rows}
    for i, v, label in rows:
        for j, w, other in rows:
            if i < j and label is not None and label == other and v and w and len(v) == len(w):
                if None in v or None in w:
                    continue
                a, b = np.array(v, np.float32).astype(float), np.array(w, np.float32).astype(float)
                if not (np.isfinite(a).all() and np.isfinite(b).all() and a.any() and b.any()):
                    continue
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= threshold:
                    links[i].append(j)
                    links[j].append(i)
    lowest = {i: i for i in links}
    for _ in links:
        for i, near in links.items():
            lowest[i] = min([lowest[i], *(lowest[j] for j in near)])
    return {i: (len(near), lowest[i]) for i, near in links.items()}


@pytest.mark.parametrize("tile", [2000, 25])
def test_agrees_with_all_pairs(spark, tile):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(12, 24))
    rows = []
    for k in range(160):
        vector = base[k % 12] + draw.normal(size=24) * draw.choice([0.05, 0.3, 0.45])
        rows.append((k, vector.astype(np.float32).tolist(), [0, 0, 0, 1, None][k % 5]))
    rows += [(200 + k, rows[0][1], 0) for k in range(40)]  # equal vectors
    rows += [(300, None, 0), (301, [], 0), (302, [0.0] * 24, 0), (303, [float("nan")] * 24, 0),
             (304, [None, *[1.0] * 23], 0), (305, [float("inf"), *[1.0] * 23], 0), (306, [1.0], 0),
             (307, [2.0], 0)]
    frame = spark.createDataFrame([(*r, "", "", "") for r in rows], SCHEMA)
    got = {r["vec_id"]: (r["n_links"], r["component_id"])
           for r in embedding_duplicates(frame, tile=tile).collect()}
    assert got == brute_force(rows, 0.93)


def test_different_vectors_with_one_id(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 0.01], 0), (3, [1.0, 0.02], 0),
            (4, [0.01, 1.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = embedding_duplicates(frame).select("vec_id", "n_links", "component_id").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 1, 1)]


def test_tiles_keep_their_size(spark):
    rows = [(k, 0.5, "even") for k in range(130)] + [(200 + k, k / 9, "own") for k in range(9)]
    nodes = spark.createDataFrame(rows, "node long, axis double, label string").selectExpr(
        "node", "axis", "label", "1 AS copies", "array(axis) AS unit")
    tiles = _tiled(nodes, 25, 0.2).where("i = j").groupBy("label", "i").count().collect()
    assert max(r["count"] for r in tiles) == 25
    assert {r["label"]: r["i"] for r in sorted(tiles, key=lambda r: r["i"])} == {"even": 5, "own": 0}


def test_rows_without_id_and_empty_tables(spark):
    frame = spark.createDataFrame([(None, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (5, [1.0, 0.0], 1)],
                                  "vec_id long, embedding array<float>, label int")
    rows = embedding_duplicates(frame).collect()
    assert sorted((r["vec_id"] or 0, r["n_links"], r["kept"]) for r in rows) == [
        (0, 0, True), (5, 1, True), (5, 1, True)]
    assert embedding_duplicates(frame.limit(0)).count() == 0


def test_early_stop_changes_nothing():
    draw = np.random.default_rng(0)
    vectors = np.repeat(draw.normal(size=(40, 64)), 5, axis=0) + 0.2 * draw.normal(size=(200, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    turned = vectors @ principal_axes(vectors, 64)
    near = close_pairs(turned, turned, 0.93)
    assert (near == (vectors @ vectors.T >= 0.93)).all() and near.sum() > 200
