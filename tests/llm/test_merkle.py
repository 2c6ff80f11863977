import hashlib
import random

from pyspark.sql import functions as F

from noticeflow.llm import merkle
from tests.llm.frames import documents, with_clashing_columns


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(hashes):
    while len(hashes) > 1:
        hashes = [sha("".join(hashes[k:k + 3])) for k in range(0, len(hashes), 3)]
    return hashes[0]


def test_fewest_missing_nodes():
    draw = random.Random(4)
    for size in (1, 2, 3, 4, 10, 28, 100):
        levels = merkle.level_sizes(size)
        assert levels[-1] == 1
        for _ in range(20):
            first = draw.randrange(size)
            last = draw.randrange(first, size)
            known = set(range(first, last + 1))
            want = set()
            for level, n in enumerate(levels[:-1]):
                runs = {k // 3 for k in known}
                want |= {(level, k) for k in range(n) if k // 3 in runs and k not in known}
                known = runs
            found = list(merkle.missing_nodes(first, last, size))
            assert set(found) == want and len(found) == len(want)


def proved(docs):
    leaf = merkle.row_hash(*[F.col(c) for c in ("doc_id", "text", "lang")])
    rows = merkle.prove_rows(docs, F.col("source"), F.col("doc_id"), leaf, size=F.length("text"))
    return rows.withColumn("folded", merkle.folded(F.col("leaf"), F.col("proof"))).withColumn(
        "forged", merkle.folded(F.sha2("leaf", 256), F.col("proof"))).collect()


def test_sources_of_several_partitions(spark):
    rows = [(k, f"text {k}", None, "big" if k % 5 else f"s{k % 35}", 1) for k in range(4000)]
    docs = with_clashing_columns(spark.createDataFrame(rows, "doc_id long, text string, lang string, "
                                                       "source string, n_chars int"), "tree", "pos", "hash")
    got = proved(docs)
    leaves = {k: sha(f"{len(str(k))}:{k}{len(text)}:{text}-") for k, text, *_ in rows}
    assert {r["key"]: r["leaf"] for r in got} == leaves and len(got) == 4000
    subroots = {s: plain_root([leaves[k] for k, _, _, own, _ in rows if own == s])
                for s in sorted({r[3] for r in rows})}
    assert {r["subroot"] for r in got} == set(subroots.values())
    root = plain_root(list(subroots.values()))
    assert all(r["root"] == r["folded"] == root != r["forged"] for r in got)
    assert all(r["size"] == len(f"text {r['key']}") for r in got)


def test_nulls_repeated_rows_and_single_leaves(spark):
    docs = documents(spark, [(2, "b"), (2, "b"), (2, "a"), (None, "c"), (1, None)], source=None)
    got = proved(docs)
    ordered = [sha("-1:c-"), sha("1:1--"), *sorted([sha("1:21:b-"), sha("1:21:b-"), sha("1:21:a-")])]
    assert sorted(r["leaf"] for r in got) == sorted(ordered)
    assert {r["root"] for r in got} == {r["folded"] for r in got} == {plain_root(ordered)}
    single = proved(documents(spark, ["only"]))[0]
    assert single["leaf"] == single["subroot"] == single["root"] == single["folded"] and not single["proof"]
    assert proved(documents(spark, [])) == []
