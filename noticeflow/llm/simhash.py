"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Equal fingerprints are one node however many documents have them.  The fingerprint is split into
blocks.  Two fingerprints with at most ``max_bits`` differing bits agree on all but ``max_bits``
blocks, so some choice of blocks joins them; the Hamming distance of what the join brings together
is then verified.  The number of blocks follows the number of fingerprints, so that a join key has
few chance partners at any size.

Fingerprints under one key are compared in square tiles, and each tile reports only the links that
connect its members.  So neither a task nor the result grows with the pairs of a large group.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.operators.households import connected_components
from noticeflow.session import work_root

#: Fingerprints of one side of a tile.
TILE = 2_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BYTE_BITS = np.array([[b >> k & 1 for k in range(8)] for b in range(256)], np.int64)


def text_fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's word shingles, repeats included; 0 if it has no word."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:len(words) - size]]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b - 1], 42)
                          for a, b in zip(starts, ends[size - 1:], strict=True)),
                         np.uint64, len(starts))
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(by_byte[:, k], minlength=256) @ _BYTE_BITS
                           for k in range(8)])
    return sum(1 << k for k in np.flatnonzero(2 * ones > len(hashes)).tolist())


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, text_hash, fp``: the fingerprint of every text, as a signed 64-bit integer."""

    def compute(batches):
        for batch in batches:
            found = [text_fingerprint(text, shingle) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.array(found, np.uint64).view(np.int64))],
                ["doc_id", "text_hash", "fp"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        compute, f"doc_id {kind}, text_hash long, fp long")


def block_masks(max_bits: int, n_fingerprints: int) -> list[int]:
    """Bit masks of the join keys: the fewest blocks whose keys are wide enough for so many
    fingerprints.  Every pair within ``max_bits`` agrees under at least one mask."""
    wanted = math.log2(max(2, n_fingerprints)) + 3
    blocks = max_bits + 1
    while blocks < 2 * max_bits + 4 and 64 * (blocks - max_bits) / blocks < wanted:
        blocks += 1
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in itertools.pairwise(edges)]
    return [sum(chosen) for chosen in itertools.combinations(parts, blocks - max_bits)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _links_within(members: np.ndarray, max_bits: int) -> list[dict[str, int]]:
    """Links within ``max_bits`` that connect whatever such links can connect: a walk that takes
    every fingerprint out of the comparison once it is reached."""
    links = []
    while len(members) > 1:
        found, members = [members[0]], members[1:]
        while found and len(members):
            at = found.pop()
            near = np.bitwise_count((members ^ at).view(np.uint64)) <= max_bits
            if near.any():
                links.extend({"a": int(at), "b": b} for b in members[near].tolist())
                found.extend(members[near])
                members = members[~near]
    return links


def fingerprint_links(distinct: DataFrame, max_bits: int, count: int, tile: int = TILE) -> DataFrame:
    """``(a, b)``: links between different fingerprints that connect all those within ``max_bits``
    of each other, directly or over further links."""
    masks = [_signed(m) for m in block_masks(max_bits, count)]
    keyed = distinct.select("fp", F.posexplode(F.array(
        *[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "bits"))
    sizes = (keyed.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n"))
             .where("n > 1").withColumn("tiles", F.ceil(F.col("n") / tile).cast("int")))
    # A group of several tiles sends each member to the tile pairs that its own tile is part of.
    own = F.pmod(F.xxhash64("fp"), F.col("tiles")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.struct(
        F.least(other, F.col("own")).alias("i"), F.greatest(other, F.col("own")).alias("j")))
    dealt = (keyed.join(sizes, ["mask", "bits"]).withColumn("own", own)
             .select("mask", "bits", "fp", F.explode(pairs).alias("pair")))

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def links(groups: pd.Series) -> pd.Series:
        return pd.Series([_links_within(np.asarray(members, np.int64), max_bits)
                          for members in groups])

    return (dealt.groupBy("mask", "bits", "pair").agg(F.collect_list("fp").alias("members"))
            .where(F.size("members") > 1)
            .select(F.explode(links("members")).alias("link")).select("link.a", "link.b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the group of each document, named by its smallest id.

    Documents are in one group if links of at most ``max_bits`` differing bits lead from one to the
    other.  ``fingerprint`` has 16 hexadecimal digits.  Texts without words, null ones included,
    have fingerprint zero and are linked like any other.  Repeated rows keep a row each; a null id
    never names a group that has another id.
    """
    return _grouped(docs, shingle, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``doc_id, text_hash, fp, component_id`` of every row."""
    work_root(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = fingerprint_links(distinct.select("fp"), max_bits, distinct.count())
    groups = connected_components(links.select(F.col("a").cast("string").alias("a"),
                                               F.col("b").cast("string").alias("b")))
    grouped = (distinct.join(groups.select(F.col("node").cast("long").alias("fp"), "component"),
                             "fp", "left")
               .withColumn("component", F.coalesce("component", F.col("fp").cast("string"))))
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(named, "component").select("fp", "component_id")
    return prints.join(classes, "fp")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id; columns stay.

    Every row is judged by its own text, so one that shares its id with a duplicate isn't lost.  Rows
    that repeat the kept id within a group stay as they are, and so does a document without id.
    """
    later = (_grouped(docs, shingle, max_bits).where(F.col("doc_id") != F.col("component_id"))
             .select(F.col("doc_id").alias("later_id"), F.col("text_hash").alias("later_hash")))
    return docs.join(later, (docs["doc_id"] == later["later_id"])
                     & (F.xxhash64(docs["text"]) == later["later_hash"]), "left_anti")
