import pytest

from tests.llm.frames import documents

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_every_stage_on_a_small_folder(spark, out_dir):
    passage = " ".join(f"passage{k}" for k in range(60))
    question = " ".join(f"question{k}" for k in range(20))
    texts = [(1, f"first\n{passage}"), (2, f"second one\n{passage}"), (3, "a b c d e f"), (4, "a b c d e f"),
             (4, "shares its id with a duplicate"), (5, question), (None, "has no id at all"), (6, None)]
    documents(spark, texts).write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(
        f"{out_dir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{out_dir}/labels.parquet")
    kept = spark.read.parquet(f"{out_dir}/documents.parquet")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, kept, out_dir).write.parquet(f"{out_dir}/stage{k}")
        kept = spark.read.parquet(f"{out_dir}/stage{k}")
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect()) == [
        (0, "has no id at all"), (1, f"first\n{passage}"), (2, "second one"), (3, "a b c d e f"),
        (4, "shares its id with a duplicate"), (6, "")]
    packed = corpus_pipeline.run(spark, out_dir).collect()
    assert len(packed) == 6 and len({r["sequence_id"] for r in packed}) == 1
