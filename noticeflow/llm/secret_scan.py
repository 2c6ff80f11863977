"""Secret scan with corpus-wide ownership: who else has this credential?

Patterns find candidate credentials.  Each candidate's hash is then counted over the distinct
repositories and owners of the whole corpus.  A value that many owners have is a copied example; one
that a single owner has looks live.  Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from noticeflow.session import work_root

#: Kind, pattern, the group that holds the value, and the value's least length.
PATTERNS = (
    ("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
               r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Cheap signs that a pattern may match at all.
_SIGNS = {"assign": r"(?i)(?:word|passwd|secret|token|key)[\"']?\x20*[:=]", "access": "AKIA",
          "hex": r"[0-9a-f]{32}"}


def _matches(text: Column, kind: str, pattern: str, group: int) -> Column:
    """``(kind, gap, match, value)`` of each match: ``gap`` is the text since the match before."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    # The last gap has no match behind it and goes with the null that zipping adds.
    found = F.transform(F.arrays_zip(gaps.alias("gap"), whole.alias("match"), value.alias("value")),
                        lambda m: F.struct(F.lit(kind).alias("kind"), m["gap"].alias("gap"),
                                           F.length(m["match"]).alias("size"),
                                           m["value"].alias("value")))
    return F.when(text.rlike(_SIGNS[kind]), found)


def find_candidates(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """One row per credential-like span: ``doc_id, text_hash, repository, owner, kind, kind_no,
    start, end, hash``.

    Positions count code points, the end is exclusive.  The value itself isn't kept, only its hash.
    """
    text = F.col("text")
    signs = [text.rlike(_SIGNS[kind]) for kind, *_ in PATTERNS]
    found = [F.coalesce(_matches(text, *pattern[:3]), F.array()) for pattern in PATTERNS]
    rows = (docs.select("doc_id", repository.alias("repository"), owner.alias("owner"), "text")
            .where(signs[0] | signs[1] | signs[2])
            .withColumn("row", F.monotonically_increasing_id())
            .select("row", "doc_id", "repository", "owner", F.xxhash64("text").alias("text_hash"),
                    F.posexplode(F.array(*found)).alias("kind_no", "found"))
            .select("*", F.posexplode("found").alias("at", "m")).drop("found")
            .where("m.size IS NOT NULL"))
    before = Window.partitionBy("row", "kind_no").orderBy("at")
    least = F.element_at(F.array(*[F.lit(n) for *_, n in PATTERNS]), F.col("kind_no") + 1)
    return (rows.withColumn("end", F.sum(F.col("m.gap") + F.col("m.size")).over(before))
            .where(F.length("m.value") >= least)
            .select("doc_id", "text_hash", "repository", "owner", "m.kind", "kind_no",
                    (F.col("end") - F.col("m.size")).alias("start"), "end",
                    F.sha2("m.value", 256).alias("hash")).distinct())


def ownership(candidates: DataFrame, example_owners: int = 3) -> DataFrame:
    """``hash, repositories, owners, verdict``: how widely each candidate value is spread.

    ``verdict`` is ``example`` for a value that at least ``example_owners`` owners have, ``live`` for
    one that a single owner has, and ``shared`` between.  A null owner isn't counted.  Repeats are
    removed before the counting, so a value in very many documents costs no more.
    """
    counts = (candidates.select("hash", "owner", "repository").distinct()
              .groupBy("hash", "owner").agg(F.count("repository").alias("n"))
              .groupBy("hash").agg(F.sum("n").alias("repositories"),
                                   F.count("owner").alias("owners")))
    return counts.withColumn("verdict", F.when(F.col("owners") >= example_owners, "example")
                             .when(F.col("owners") <= 1, "live").otherwise("shared"))


def scan_secrets(docs: DataFrame, repository: Column, owner: Column, example_owners: int = 3
                 ) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, secrets``, the candidate spans by position.

    A span has ``kind, start, end, hash, repositories, owners, verdict``.  ``docs`` needs ``doc_id``
    and ``text``; ``repository`` and ``owner`` are expressions over its columns.  A null, empty or
    clean text has no spans.  Repeated rows each get theirs and count once.
    """
    work_root(docs.sparkSession)
    candidates = find_candidates(docs, repository, owner).checkpoint()
    span = F.struct("start", "kind_no", "end", "kind", "hash", "repositories", "owners", "verdict")
    secrets = (candidates.join(ownership(candidates, example_owners), "hash")
               .groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"))
               .agg(F.sort_array(F.collect_set(span)).alias("secrets")))
    rows = docs.select("doc_id", F.xxhash64("text").alias("own_hash"))
    return rows.join(secrets, rows["doc_id"].eqNullSafe(secrets["found_id"])
                     & (rows["own_hash"] == secrets["found_hash"]), "left").select(
        "doc_id", F.coalesce("secrets", F.array().cast(secrets.schema["secrets"].dataType))
        .alias("secrets"))


def secret_digest(scanned: DataFrame) -> DataFrame:
    """Counts per kind, a SHA-256 digest and a readable list of each document's spans, and how many
    of them look live or are copied examples."""
    def count(of: str, value: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s[of] == value)).cast("long")

    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return scanned.select(
        "doc_id", *[count("kind", kind).alias(f"n_{kind}") for kind, *_ in PATTERNS],
        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"),
        count("verdict", "live").alias("n_live"), count("verdict", "example").alias("n_example"))
