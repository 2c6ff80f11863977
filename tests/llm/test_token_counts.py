import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from noticeflow.llm.token_counts import OffsetEncoder, allocate, section_tokens
from tests.llm.frames import documents, with_clashing_columns

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [None, "", " ", "\n\n  \n x \n\n\ny", "Don't  stop   here. \t And there\x1c x", "héé 😀😀 ñ\n",
         "a\n b\n  c   \n", "<|endoftext|> after  it", "line one.\n\nline two, longer\n" * 40, "x" * 5000]


@pytest.mark.parametrize("text", TEXTS[1:])
def test_spans_equal_those_of_the_whole_text(text):
    starts, ends = OffsetEncoder(PATH).encode(text)
    want = Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).offsets
    assert list(zip(starts.tolist(), ends.tolist(), strict=True)) == want


def test_rules_for_tokens_on_an_edge():
    starts, ends = np.array([0, 3, 6]), np.array([3, 6, 10])
    sections = np.array([[0, 4], [4, 8], [8, 10], [2, 2]])
    assert allocate(starts, ends, sections, "first").tolist() == [2, 1, 0, 0]
    assert allocate(starts, ends, sections, "most").tolist() == [1, 2, 0, 0]
    assert allocate(starts, ends, sections, "share") == pytest.approx([4 / 3, 7 / 6, 1 / 2, 0])


@pytest.mark.parametrize("rule", ["first", "most", "share"])
def test_sections_add_up_to_the_document(spark, rule):
    docs = with_clashing_columns(documents(spark, TEXTS), "section", "start", "n_tokens")
    got = {r["doc_id"]: r["n"] for r in section_tokens(docs, PATH, rule).groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n")).collect()}
    tokenizer = Tokenizer.from_file(PATH)
    ascii_only = {k: len(tokenizer.encode(t, add_special_tokens=False).ids)
                  for k, t in enumerate(TEXTS, 1) if t is not None and (t.isascii() or rule == "first")}
    assert got.keys() == {k for k, t in enumerate(TEXTS, 1) if t is not None}
    assert {k: got[k] for k in ascii_only} == pytest.approx(ascii_only)


def test_given_sections(spark):
    docs = documents(spark, [(1, "one two three"), (1, "one two three"), (2, "x"), (None, "ab")]).withColumn(
        "parts", F.when(F.length("text") > 1, F.expr(
            "array(named_struct('start', 0, 'end', 7), named_struct('start', 7, 'end', 13))")))
    rows = section_tokens(docs, PATH, sections="parts").collect()
    assert sorted((r["doc_id"] or 0, r["section"], r["n_tokens"]) for r in rows) == [
        (0, 0, 1), (0, 1, 0), (1, 0, 2), (1, 0, 2), (1, 1, 1), (1, 1, 1)]
    assert section_tokens(documents(spark, []), PATH).count() == 0
    with pytest.raises(ValueError):
        section_tokens(docs, PATH, "other")
