"""Small document tables for the tests."""

from pyspark.sql import types as T

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def documents(spark, texts, **columns):
    """Documents numbered from 1, or by the keys of a dict; rows may repeat ids as pairs."""
    pairs = list(texts.items()) if isinstance(texts, dict) else (
        texts if texts and isinstance(texts[0], tuple) else list(enumerate(texts, 1)))
    rows = [(i, t, columns.get("lang"), columns.get("source", f"owner{k % 5}"),
             len(t) if t is not None else None) for k, (i, t) in enumerate(pairs)]
    return spark.createDataFrame(rows, DOCS)


def with_clashing_columns(df, *names):
    """The same rows with further columns named like those that an operator makes itself."""
    from pyspark.sql import functions as F
    return df.select("*", *[F.lit("own").alias(n) for n in names])


def schema_of(text):
    return T._parse_datatype_string(text)
