import os
import re

import pytest

from noticeflow.llm import decontamination
from noticeflow.llm.decontamination import (
    contamination_digest,
    drop_contaminated,
    find_contamination,
)
from tests.llm.frames import documents, with_clashing_columns

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(texts, items, window=13):
    """``{doc: (words, hit words, items)}`` by comparing every window with every position."""
    out = {}
    for doc, text in texts:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            test = words(passage)
            size = min(window, len(test))
            for k in range(len(test) - size + 1 if size else 0):
                for at in range(len(own) - size + 1):
                    if own[at:at + size] == test[k:k + size]:
                        hit.update(range(at, at + size))
                        found.add(str(item))
        out[doc] = (len(own), len(hit), sorted(found))
    return out


PASSAGE = " ".join(f"w{k}" for k in range(30))
ITEMS = [(1, PASSAGE), (2, "Short one!"), (3, ""), (4, None), (None, "w1 w2"), (10, "é a-b é"),
         (11, "same same same same same same same same same same same same same same"), (1, PASSAGE)]
TEXTS = [(1, None), (2, ""), (3, "x " * 50 + PASSAGE.upper().replace(" ", ", ") + " y" * 900),
         (4, "nothing short"), (5, "a short.ONE here short one"), (6, "same " * 40),
         (7, " ".join(PASSAGE.split()[:12])), (8, " ".join(PASSAGE.split()[5:18])),
         (9, "É a b é a b é"), (10, "short " * 2000 + "one")]


@pytest.mark.parametrize("table_bytes", [1 << 20, 10])
def test_agrees_with_comparing_everything(spark, table_bytes):
    docs = with_clashing_columns(documents(spark, TEXTS), "item_id", "n_hit")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = find_contamination(docs, items, table_bytes=table_bytes).collect()
    want = brute_force(TEXTS, [i for i in ITEMS if i[0] is not None])
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in found} == want
    for r in found:
        assert r["contaminated"] == (r["n_hit"] > 0 and 20 * r["n_hit"] >= r["n_words"])


def test_agrees_on_the_corpus(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    items = spark.read.parquet(os.path.join(root, "benchmark.parquet"))
    passages = [tuple(r) for r in items.select("item_id", "text").collect()]
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"])
             for r in find_contamination(docs, items).collect()}
    hit = [r for r in docs.select("doc_id", "text").collect() if found[r["doc_id"]][1]]
    assert hit
    assert brute_force(hit[:5], passages) == {r["doc_id"]: found[r["doc_id"]] for r in hit[:5]}


@pytest.mark.parametrize("table_bytes", [1 << 20, 10])
def test_drops_only_contaminated_documents(spark, table_bytes):
    docs = documents(spark, [*TEXTS, (None, PASSAGE), (None, "clean"), (12, "clean"), (12, PASSAGE)])
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    left = drop_contaminated(docs, items, table_bytes=table_bytes)
    assert left.schema == docs.schema
    assert (sorted((r["doc_id"] or 0, r["text"] == PASSAGE) for r in left.collect())
            == [(k, False) for k in (0, 1, 2, 3, 4, 7, 10, 12)])


def test_empty_tables(spark):
    docs, none = documents(spark, TEXTS), spark.createDataFrame([], "item_id long, text string")
    clean = contamination_digest(find_contamination(docs, none)).collect()
    assert len(clean) == len(TEXTS) and not any(r["n_items"] or r["contaminated"] for r in clean)
    assert find_contamination(documents(spark, []), none).count() == 0


@pytest.mark.parametrize("min_part, wanted", [(0.7, {7, 8, 9, 10}), (0.4, {4, 5, 6, 7, 8, 9, 10})])
def test_least_part_is_exact(spark, min_part, wanted):
    passage = [f"w{k}" for k in range(20)]
    docs = documents(spark, [(k, " ".join(passage[:2 * k] + ["x"] * (20 - 2 * k)))
                             for k in range(1, 11)])
    items = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    found = find_contamination(docs, items, window=2, min_part=min_part)
    assert {r["doc_id"] for r in found.where("contaminated").collect()} == wanted


def test_reads_a_portion_after_searching_for_earlier_ones(spark, monkeypatch):
    sent, before = [], []
    send, portions = spark.sparkContext.broadcast, decontamination._portions

    def watched(*args):
        for portion in portions(*args):
            before.append(len(sent))
            yield portion

    monkeypatch.setattr(decontamination, "_portions", watched)
    monkeypatch.setattr(spark.sparkContext, "broadcast", lambda p: sent.append(p) or send(p))
    items = spark.createDataFrame([(k, f"a{k} b{k}") for k in range(4)], "item_id long, text string")
    found = find_contamination(documents(spark, ["a1 b1 a3 b3"]), items, table_bytes=5).collect()
    assert [(r["n_hit"], r["item_ids"]) for r in found] == [(4, ["1", "3"])]
    assert before == [0, 0, 2, 3]
