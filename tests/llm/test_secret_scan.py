"""The credentials in these texts are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from noticeflow.llm.secret_scan import scan_secrets, secret_digest
from tests.llm.frames import documents, with_clashing_columns

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)


def plain_spans(text):
    text = text or ""
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text)
              if len(m[0]) >= 16]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text)
              if len(m[0]) >= 32]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def scan(docs):
    return secret_digest(scan_secrets(docs, F.col("doc_id"), F.col("source")))


def test_agrees_with_plain_matching(spark):
    draw = random.Random(4)
    bits = ["password=", "Token : '", "secret", "api_key", "APIKEY=\"", "AKIA", "é😀", " ", "\n", ":",
            "=", "ABCDEFGH1234", "deadbeef" * 4, "0123456789abcdef", "hunter22hunter", "x", "passwd"]
    texts = ["".join(draw.choices(bits, k=draw.randrange(1, 30))) for _ in range(300)]
    texts += [None, "", "token=short", "deadbeef" * 5000, ("secret=abcdefgh " * 3000)]
    docs = with_clashing_columns(documents(spark, texts), "hash", "found", "row", "kind", "end")
    rows = {r["doc_id"]: r for r in scan(docs).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts, 1):
        spans = plain_spans(text)
        joined = ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)
        assert rows[k]["spans"] == joined, text
        assert rows[k]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        for kind in ("assign", "access", "hex"):
            assert rows[k][f"n_{kind}"] == sum(s[0] == kind for s in spans)


def test_ownership_tells_examples_from_live_values(spark):
    texts = ["password=copied-example"] * 12 + ["token=mine-alone-99", "token=mine-alone-99"]
    rows = scan(documents(spark, texts).withColumn("source", F.when(
        F.col("doc_id") > 12, "me").otherwise(F.col("source")))).collect()
    assert {(r["n_live"], r["n_example"]) for r in rows if r["doc_id"] <= 12} == {(0, 1)}
    assert {(r["n_live"], r["n_example"]) for r in rows if r["doc_id"] > 12} == {(1, 0)}


def test_repeated_rows_and_missing_ids(spark):
    text = "secret: abcdefgh12"
    docs = documents(spark, [(1, text), (1, text), (None, text), (2, "clean")])
    assert sorted((r["doc_id"] or 0, r["n_assign"]) for r in scan(docs).collect()) == [
        (0, 1), (1, 1), (1, 1), (2, 0)]
    assert scan(documents(spark, [])).count() == 0


def test_runs_no_python_on_the_executors(spark):
    plan = scan(documents(spark, ["x"]).select("*"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
