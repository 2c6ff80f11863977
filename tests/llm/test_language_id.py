import math
import os

import numpy as np
from pyspark.sql import functions as F

from noticeflow.llm import queries
from noticeflow.llm.language_id import codewords, identify_language, train_language_id
from tests.llm.frames import documents, with_clashing_columns


def test_codewords_are_far_apart():
    for n in (2, 4, 6, 9, 40):
        code = codewords(n)
        distance = (code.shape[1] - code @ code.T) / 2 + 10**6 * np.eye(n)
        assert distance.min() >= max(1, code.shape[1] // 4)


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    found = queries.document_languages(spark, root).where("held_out").join(docs, "doc_id")
    right = found.where(F.col("lang").isNotNull()).agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_odd_texts(spark):
    known = documents(spark, ["the cat and the dog"] * 3, lang="en").union(
        documents(spark, ["der Hund und die Katze"] * 3, lang="de"))
    model = train_language_id(known)
    texts = [None, "", "123 !?", "the dog", "der Katze", "die Hund " * 200_000, "Ω"]
    got = {r["doc_id"]: r for r in identify_language(documents(spark, texts), model).collect()}
    assert [got[k]["lang_pred"] for k in range(1, 7)] == ["und", "und", "und", "en", "de", "de"]
    assert got[7]["lang_pred"] in ("en", "de") and all(0 <= r["score"] <= 1 for r in got.values())
    assert identify_language(documents(spark, []), model).count() == 0


def test_one_language_or_none(spark):
    texts = documents(spark, ["abc"])
    assert identify_language(texts, train_language_id(texts)).first()["lang_pred"] == "und"
    one = train_language_id(documents(spark, ["some words"], lang="en"))
    assert identify_language(texts, one).first()["lang_pred"] == "en"


def test_null_and_repeated_ids_and_the_nearest_codeword(spark):
    """Each row gets the language whose codeword has the least weighted loss, summed bit by bit."""
    model = train_language_id(documents(spark, ["the cat and the dog"] * 3, lang="en").union(
        documents(spark, ["der Hund und die Katze"] * 3, lang="de")).union(
        documents(spark, ["le chat et le chien"] * 3, lang="fr")))
    texts = [(None, "the dog"), (4, "der Hund"), (4, "le chien"), (4, "le chien"), (5, "chat and Katze")]
    want = []
    for doc, text in texts:
        margins = model.margins(text)
        loss = {lang: sum(trust * math.log(1 + math.exp(-bit * margin)) for bit, margin, trust
                          in zip(word, margins, model.trust, strict=True))
                for lang, word in zip(model.languages, model.code, strict=True)}
        want.append((doc or 0, min(loss, key=loss.get)))
    docs = with_clashing_columns(documents(spark, texts), "lang_pred", "score", "ambiguous")
    got = [(r[0] or 0, r[1]) for r in identify_language(docs, model).select("doc_id", "lang_pred").collect()]
    assert sorted(got) == sorted(want)
    assert sorted(want)[:4] == [(0, "en"), (4, "de"), (4, "fr"), (4, "fr")]
