import random

import numpy as np
import pytest
import xxhash

from noticeflow.llm import simhash
from tests.llm.frames import documents, with_clashing_columns


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    words = [w for w in words if w]
    shingles = [" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    """Smallest id reachable over links, by comparing all pairs."""
    ids = sorted(prints)
    lowest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and lowest[b] < lowest[a]:
                    lowest[a], changed = lowest[b], True
    return lowest


@pytest.mark.parametrize("text", ["", None, "One", "a b c", "A b C d", "a  b\tc\nd e f a b c d",
                                  "é É x y z w " * 9])
def test_fingerprint(text):
    assert simhash.text_fingerprint(text, 4) == plain_fingerprint(text)


@pytest.mark.parametrize("count", [10, 10**5, 10**7, 10**10])
def test_close_fingerprints_agree_under_a_mask(count):
    draw = random.Random(count)
    masks = simhash.block_masks(4, count)
    for _ in range(300):
        changed = sum(1 << b for b in draw.sample(range(64), 4))
        assert any(not changed & m for m in masks)


def test_groups_equal_those_of_all_pairs(spark):
    draw = random.Random(5)
    base = [" ".join(draw.choice("abcdefghij") * 3 + str(draw.randrange(50)) for _ in range(400))
            for _ in range(6)]
    texts = list(base)
    for k in range(150):  # near copies with one or two changed words
        words = texts[draw.randrange(len(texts))].split()
        for _ in range(1 + k % 2):
            words[draw.randrange(len(words))] = f"new{k}"
        texts.append(" ".join(words))
    texts += [None, "", " \n", base[0], base[0], "two words"]
    docs = with_clashing_columns(documents(spark, texts), "fp", "component_id", "later_id")
    rows = simhash.near_duplicates(docs).collect()
    prints = {k: plain_fingerprint(t) for k, t in enumerate(texts, 1)}
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {
        k: f"{p:016x}" for k, p in prints.items()}
    want = components(prints, 4)
    assert {r["doc_id"]: r["component_id"] for r in rows} == want
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {k for k, v in want.items() if k == v}


def test_group_over_several_tiles(spark):
    draw = random.Random(1)
    prints = {0}
    while len(prints) < 300:
        prints.add(draw.choice(sorted(prints)) ^ 1 << draw.randrange(24, 64))
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(
        spark.createDataFrame([(p,) for p in signed], "fp long"), 4, 300, tile=20).collect()
    lowest = components({p: p for p in signed}, 4)
    reach = {p: p for p in signed}
    for _ in range(20):
        for a, b in links:
            assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 4
            reach[a] = reach[b] = min(reach[a], reach[b])
    assert reach == lowest


def test_ids_that_repeat_or_miss(spark):
    docs = documents(spark, [(3, "a b c d e"), (3, "a b c d e"), (None, "a b c d e"), (4, "q r s t")])
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in
                  simhash.near_duplicates(docs).collect()) == [(0, 3), (3, 3), (3, 3), (4, 4)]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_unique_texts_that_share_an_id_stay(spark):
    docs = documents(spark, [(1, "a b c d e"), (2, "a b c d e"), (2, "unlike all of the others"), (3, None),
                             (4, ""), (4, "one more text of its own")])
    assert sorted((r["doc_id"], r["text"]) for r in simhash.drop_near_duplicates(docs).collect()
                  if r["text"]) == [(1, "a b c d e"), (2, "unlike all of the others"),
                                    (4, "one more text of its own")]
