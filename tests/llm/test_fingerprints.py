import random

from pyspark.sql import functions as F

from noticeflow.llm import fingerprints
from tests.llm.frames import documents

WORDS = [f"w{k}" for k in range(30)]


def found_in(spark, texts, gram=5, window=8):
    column = fingerprints.fingerprint(F.col("text"), gram, window)
    return {r["doc_id"]: [(f["hash"], f["position"]) for f in r["found"]]
            for r in documents(spark, texts).select("doc_id", column.alias("found")).collect()}


def test_the_rightmost_smallest_hash_of_each_window(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choice(WORDS[:n]) for _ in range(length))
             for n in (1, 2, 30) for length in (1, 4, 5, 11, 12, 13, 200)]
    every, chosen = found_in(spark, texts, window=1), found_in(spark, texts)
    for doc, grams in every.items():
        assert [position for _, position in grams] == list(range(len(grams)))
        ranks = [h & (1 << 63) - (1 << 28) for h, _ in grams]
        want = {min(range(k, min(k + 8, len(ranks))), key=lambda at: (ranks[at], -at))
                for k in range(max(1, len(ranks) - 7))}
        assert chosen[doc] == [grams[at] for at in sorted(want)]


def test_a_gram_has_one_hash_wherever_it_stands(spark):
    draw = random.Random(2)
    texts = [[draw.choice(WORDS[:4]) for _ in range(60)] for _ in range(5)]
    hashes = {}
    for doc, grams in found_in(spark, [" ".join(t) for t in texts], gram=3, window=1).items():
        for h, at in grams:
            hashes.setdefault(h, set()).add(tuple(texts[doc - 1][at:at + 3]))
    assert all(len(words) == 1 for words in hashes.values())
    assert len(hashes) == len({words for found in hashes.values() for words in found})


def test_shared_passages_are_found(spark):
    draw = random.Random(3)
    texts = []
    for k in range(40):  # pairs that share 12 words in a row
        shared = [f"shared{k}_{draw.randrange(10**6)}" for _ in range(12)]
        for side in "ab":
            texts.append(" ".join([f"{side}{j}x{k}" for j in range(draw.randrange(30))] + shared
                                  + [f"{side}{j}y{k}" for j in range(draw.randrange(30))]))
    found = found_in(spark, texts)
    for k in range(1, 80, 2):
        assert {h for h, _ in found[k]} & {h for h, _ in found[k + 1]}
        assert not {h for h, _ in found[k]} & {h for h, _ in found[(k + 2) % 80]}


def test_short_and_odd_texts(spark):
    texts = [None, "", "...", "!!!", "One, two", "one TWO", "中文文字中文文字", "中文 文字中文文字", "x" * 300_000]
    found = found_in(spark, texts)
    assert found[1] == found[2] != found[3] != found[4]
    assert found[5] == found[6] and found[7] == found[8] and len(found[9]) == 1
    rows = documents(spark, texts).select(fingerprints.fingerprint(F.col("text")).alias("f")).select(
        fingerprints.likeness(F.col("f"), F.col("f")).alias("same"),
        fingerprints.fingerprint_text(F.col("f")).alias("text")).collect()
    assert {r["same"] for r in rows} == {1.0} and all(":" in r["text"] for r in rows)
    assert found_in(spark, []) == {}
