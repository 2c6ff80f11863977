import collections
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from noticeflow.llm import tokens
from noticeflow.llm.packing import pack_documents, plan_packing
from tests.llm.frames import documents, with_clashing_columns

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(text):
    tokenizer = Tokenizer.from_file(PATH)
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("seed", range(4))
def test_plan_places_every_rank_once_and_stays_near_the_bound(seed):
    draw = random.Random(seed)
    counts = collections.Counter(min(256, 1 + int(draw.expovariate(1 / 60))) for _ in range(5000))
    counts[256] += 2000
    runs = plan_packing(counts, 256)
    placed = collections.defaultdict(list)
    for run in runs:
        assert sum(length for length, _ in run.slots) == run.used <= 256
        for length, rank in run.slots:
            placed[length].append((rank, rank + run.n))
    for length, n in counts.items():
        stretches = sorted(placed[length])
        assert stretches[0][0] == 0 and stretches[-1][1] == n
        assert all(a[1] == b[0] for a, b in zip(stretches, stretches[1:], strict=False))
    sequences = sorted((r.first, r.first + r.n) for r in runs)
    assert all(a[1] == b[0] for a, b in zip(sequences, sequences[1:], strict=False))
    assert sequences[-1][1] <= 1.02 * sum(k * n for k, n in counts.items()) / 256 + 1


def test_rare_words_are_forgotten_after_a_task(monkeypatch):
    monkeypatch.setattr(tokens, "COMMON_WORDS", 50)
    encoder = tokens.WordEncoder(PATH)
    text = " ".join(f"common{k % 20} rare{k}" for k in range(400))
    before = encoder.encode([text])
    encoder.keep_common()
    assert len(encoder.known) == 50 and "common7" in encoder.known
    assert encoder.encode([text]) == before == [np.array(ids_of(text)[:-1], "<u4").tobytes()]


def test_plan_of_lengths_that_cannot_share():
    assert sum(r.n for r in plan_packing({6: 5}, 10)) == 5
    assert plan_packing({}, 10) == []


def check_packing(rows, texts, capacity):
    """Pieces hold the tokenizer's ids, and each sequence is filled from 0 without gaps."""
    want = collections.Counter()
    for doc, text in texts:
        ids = ids_of(text)
        for k, start in enumerate(range(0, len(ids), capacity)):
            part = np.array(ids[start:start + capacity], "<u4")
            want[doc, k, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert collections.Counter(tuple(r)[:5] for r in rows) == want
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        reach = 0
        for offset, length in sorted(places):
            assert offset == reach
            reach += length
        assert reach <= capacity
    return len(sequences)


def test_packs_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, " \n\t "), (4, "Don't STOP, it's  over...\x1c\x85 end"),
             (5, "word " * 300), (6, "é<|endoftext|>x İ ΣΑΣ"), (7, "a, b. C. 12345 ###"),
             (7, "a, b. C. 12345 ###"), (8, "x" * 3000), (None, "no id")]
    docs = with_clashing_columns(documents(spark, texts), "length", "part", "rank", "place")
    check_packing(pack_documents(docs, PATH, capacity=64).collect(), texts, 64)


def test_no_documents(spark):
    assert pack_documents(documents(spark, []), PATH).count() == 0


def test_packs_the_corpus_tightly(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    texts = [(r["doc_id"], r["text"]) for r in docs.collect()]
    rows = pack_documents(docs, PATH).collect()
    assert check_packing(rows, texts, 4096) <= 1.03 * sum(r["length"] for r in rows) / 4096 + 1
