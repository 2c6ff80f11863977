import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from noticeflow.llm import hard_negatives
from tests.llm.frames import with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>, label string"


@pytest.mark.parametrize("bits", [3, 10, 20, 24])
def test_products_are_exact(bits):
    draw = np.random.default_rng(bits)
    left, right = (draw.integers(-(1 << bits), (1 << bits) + 1, (n, 100)) for n in (7, 30))
    want = left.astype(object) @ right.astype(object).T
    most = int(abs(want).max())
    assert (hard_negatives.exact_scores(left, right, most) == want).all()
    assert math.prod(hard_negatives.residue_primes(most)) > 2 * most


def plain(rows, is_anchor):
    """Every anchor against every row, in whole numbers."""
    usable = []
    for k, (i, v, label) in enumerate(rows):
        if i is None or label is None or v is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        ints = [math.floor(256 * float(np.float32(x))) for x in v]
        if sum(x * x for x in ints) < hard_negatives.MOST:
            usable.append((k, i, ints, label))
    out = []
    for k, anchor, v, label in usable:
        if is_anchor(anchor):
            scored = sorted((-sum(map(int.__mul__, v, w)), i, own == label)
                            for j, i, w, own in usable if j != k and len(w) == len(v))
            for p, positive, _ in [s for s in scored if s[2]][:5]:
                inside = [s for s in scored if not s[2] and 50 * -p <= 100 * -s[0] <= 95 * -p]
                out += [(anchor, positive, r, i, -p, -n) for r, (n, i, _) in enumerate(inside[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("numbers", [1 << 21, 300])
def test_agrees_with_all_scores(spark, monkeypatch, numbers):
    monkeypatch.setattr(hard_negatives, "TILE_NUMBERS", numbers)
    draw = np.random.default_rng(6)
    base = draw.normal(size=(6, 10))
    rows = [(k, (base[k % 6] + 0.6 * draw.normal(size=10)).tolist(), "abc"[k % 3 if k % 4 else 0])
            for k in range(150)]
    rows += [(200 + k, rows[10][1], "abc"[k % 2]) for k in range(30)]  # equal vectors: ties
    rows += [(20, rows[10][1], "a"), (20, rows[10][1], "a"), (None, rows[1][1], "a"), (300, None, "a"),
             (310, [None] * 10, "a"), (320, [float("nan")] * 10, "b"), (330, [float("inf")] * 10, "b"),
             (340, rows[1][1], None), (350, [1e30] * 10, "a"), (360, [1.0], "a"), (361, [1.0], "a"),
             (362, [0.9], "b"), (370, [0.0] * 10, "b"), (380, [], "a")]
    frame = with_clashing_columns(spark.createDataFrame(rows, SCHEMA), "row", "score", "ints", "anchor")
    got = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0)
    want = plain(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100


def test_no_anchors_and_no_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], "a"), (2, [1.0, 2.0], "a")], SCHEMA)
    assert hard_negatives.mine_hard_negatives(frame, F.col("vec_id") > 5).count() == 0
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.col("vec_id") > 0).count() == 0
    assert hard_negatives.mine_hard_negatives(frame, F.col("vec_id") == 1).count() == 0
