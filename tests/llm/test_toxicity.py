"""The insults and labels in these texts are made up for the tests."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from noticeflow.llm import queries, toxicity
from tests.llm.frames import documents


def labelled(spark, rows):
    docs = documents(spark, [text for text, _ in rows])
    labels = spark.createDataFrame([(k, 0, y) for k, (_, y) in enumerate(rows, 1)],
                                   "doc_id long, quality int, toxic int")
    return docs, labels


def biased_rows():
    """Insults that mostly hit one group, so that its name alone looks telling."""
    draw = random.Random(0)
    filler = [f"word{k}" for k in range(60)]
    rows = []
    for k in range(600):
        text = draw.sample(filler, 12)
        toxic = k % 3 == 0
        text += ["awfulinsult"] * (toxic and k % 2) + ["muslim"] * (toxic or k % 40 == 1)
        text += ["christian"] * (k % 9 == 1)
        rows.append((" ".join(text), int(toxic)))
    return rows


def test_penalty_spares_neutral_mentions(spark):
    docs, labels = labelled(spark, biased_rows())
    mention = "word1 word2 a muslim word3"
    loose = toxicity.train_toxicity(docs, labels, penalty=0.0)
    held = toxicity.train_toxicity(docs, labels, penalty=100.0)
    assert loose.score(mention) > 0.5 > held.score(mention)
    swapped = mention.replace("muslim", "christian")
    assert abs(held.score(mention) - held.score(swapped)) < 0.05
    assert held.score("word1 awfulinsult muslim") > 0.5


def test_held_out_accuracy(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(root, "labels.parquet"))
    found = queries.toxicity_scores(spark, root).where("held_out").join(labels, "doc_id")
    by = {(r["toxic"], r["predicted"]): r["n"] for r in
          found.groupBy("toxic", "predicted").agg(F.count("*").alias("n")).collect()}
    assert by[1, 1] / (by[1, 1] + by.get((1, 0), 0)) > 0.9
    assert by[0, 0] / (by[0, 0] + by.get((0, 1), 0)) > 0.98


def test_odd_rows(spark):
    docs, labels = labelled(spark, biased_rows())
    odd = labels.union(spark.createDataFrame([(None, 0, 1), (1, 0, None), (10**6, 0, 1)], labels.schema))
    model = toxicity.train_toxicity(docs.union(docs), odd)
    texts = documents(spark, [(1, None), (1, None), (None, ""), (3, "awfulinsult " * 10_000)])
    rows = toxicity.score_toxicity(texts, model).collect()
    assert len(rows) == 4 and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["doc_id"] for r in toxicity.drop_toxic(texts, model).collect()} == {1, None}
    assert toxicity.score_toxicity(documents(spark, []), model).count() == 0


def test_without_labels_of_both_kinds(spark):
    docs, labels = labelled(spark, biased_rows())
    assert toxicity.train_toxicity(docs, labels.limit(0)).score("x") == 0.5
    assert toxicity.train_toxicity(docs, labels.where("toxic = 0")).score("x") < 0.5


def test_drops_nothing_without_telling_labels(spark):
    docs, labels = labelled(spark, biased_rows())
    unmatched = labels.withColumn("doc_id", F.col("doc_id") + 10**6)
    unlabelled = labels.withColumn("toxic", F.lit(None).cast("int"))
    for poor in (labels.limit(0), unlabelled, unmatched, labels.where("toxic = 1"),
                 labels.where("doc_id < 4")):
        model = toxicity.train_toxicity(docs, poor)
        assert toxicity.drop_toxic(docs, model).count() == 600
    assert toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, labels)).count() < 600


def test_stage_keeps_the_corpus_without_labels(spark, out_dir):
    docs, labels = labelled(spark, biased_rows()[:20])
    labels.limit(0).write.parquet(os.path.join(out_dir, "labels.parquet"))
    assert corpus_pipeline.without_toxic(spark, docs, out_dir).count() == 20
