"""Line deduplication by pairwise alignment of overlapping documents.

A short line says little, so every line is hashed together with as many of its neighbours as it takes
to reach ``min_words`` words.  These hashes are rare.  Each one that several documents share pairs a
later document with the first that has it.  A pair is then aligned as a patience diff does:

1. Shared passages that are unique in both documents are put in their longest common order.
2. The lines between two such passages are aligned in turn, whatever their length: equal lines at the
   edges first, then lines that are unique in both gaps, and so on between those.
3. Passages of ``min_words`` words or more that were moved or repeated join in a second pass.

The aligned blocks are deleted from the later document.  A short line therefore goes only where it
stands between two longer passages of the same earlier document, in the same order as there.

A document is paired with first holders only, so a passage in many documents makes one pair for each
of them, and the first document that has a line keeps it.
"""

from __future__ import annotations

import bisect
import itertools
import sys
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.session import work_root

_SPACES = "".join(c for c in map(chr, range(sys.maxunicode)) if c.isspace())
_STRETCH = [("key", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("times", pa.int32())]


def stretches(text: str, min_words: int) -> list[dict[str, int]]:
    """``key, start, end, times`` of the shortest runs of lines with ``min_words`` words that start
    or end at each line; ``times`` is how often the text has the run.

    Blank lines and the white space around a line don't count.
    """
    lines = [(at, words, line.strip()) for at, line in enumerate(text.split("\n"))
             if (words := len(line.split()))]
    reach = np.cumsum([0, *[words for _, words, _ in lines]])
    if reach[-1] < min_words:
        return []
    hashes = b"".join(xxhash.xxh64_digest(line.encode("utf-8", "surrogatepass"))
                      for _, _, line in lines)
    n = len(lines)
    ends = np.searchsorted(reach, reach[:-1] + min_words)
    starts = np.searchsorted(reach, reach[1:] - min_words, "right") - 1
    runs = {(a, b) for a, b in enumerate(ends.tolist()) if b <= n}
    runs |= {(a, b + 1) for b, a in enumerate(starts.tolist()) if a >= 0}
    found = [(xxhash.xxh64_intdigest(hashes[8 * a:8 * b]) - (1 << 63), a, b)
             for a, b in sorted(runs)]
    times: dict[int, int] = {}
    for key, _, _ in found:
        times[key] = times.get(key, 0) + 1
    return [{"key": key, "start": lines[a][0], "end": lines[b - 1][0] + 1, "times": times[key]}
            for key, a, b in found]


def longest_chain(values: list[int]) -> list[int]:
    """Indices of the longest strictly increasing subsequence (patience sorting)."""
    tops: list[int] = []
    piles: list[int] = []
    before = [-1] * len(values)
    for k, value in enumerate(values):
        pile = bisect.bisect_left(tops, value)
        if pile == len(tops):
            tops.append(value)
            piles.append(k)
        else:
            tops[pile], piles[pile] = value, k
        before[k] = piles[pile - 1] if pile else -1
    chain, k = [], piles[-1] if piles else -1
    while k >= 0:
        chain.append(k)
        k = before[k]
    return chain[::-1]


def aligned_blocks(shared: list[dict]) -> tuple[list[dict[str, int]], list[dict[str, int]]]:
    """Blocks that a pair has in the same order, and those that were moved or repeated.

    ``shared`` holds the stretches that the pair shares, with their places in both documents.  A
    block is ``start, end, first_start``: lines of the later document and where the first has them.
    """
    shared = sorted(shared, key=lambda s: (s["start"], s["end"]))
    once = [s for s in shared if s["times"] == 1 and s["first_times"] == 1]
    chain = [once[k] for k in longest_chain([s["first_start"] for s in once])]
    taken = set(map(id, chain))
    return _joined(chain), _joined([s for s in shared if id(s) not in taken])


def _joined(parts: list[dict]) -> list[dict[str, int]]:
    """Blocks made of the parts that touch or overlap at the same distance in both documents."""
    blocks: list[dict[str, int]] = []
    for part in parts:
        last = blocks[-1] if blocks else None
        if (last and part["start"] <= last["end"] and part["start"] - part["first_start"]
                == last["start"] - last["first_start"]):
            last["end"] = max(last["end"], part["end"])
        else:
            blocks.append({k: part[k] for k in ("start", "end", "first_start")})
    return blocks


def gaps_between(blocks: list[dict[str, int]]) -> list[dict[str, int]]:
    """``start, end, first_start, first_end``: what lies between neighbouring blocks in both documents."""
    gaps = [{"start": a["end"], "end": b["start"], "first_start": a["first_start"] + a["end"] - a["start"],
             "first_end": b["first_start"]} for a, b in itertools.pairwise(blocks)]
    return [g for g in gaps if g["start"] < g["end"] and g["first_start"] < g["first_end"]]


def aligned_lines(later: list[int], first: list[int]) -> list[tuple[int, int]]:
    """Places of lines that a patience diff aligns, given the hashes of both sides; 0 is a blank line."""
    later_at, first_at = ([k for k, line in enumerate(side) if line] for side in (later, first))
    found, todo = [], [(0, len(later_at), 0, len(first_at))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and later[later_at[a]] == first[first_at[c]]:
            found.append((later_at[a], first_at[c]))
            a, c = a + 1, c + 1
        while a < b and c < d and later[later_at[b - 1]] == first[first_at[d - 1]]:
            b, d = b - 1, d - 1
            found.append((later_at[b], first_at[d]))
        ours, theirs = (_unique_places(side, places, start, end) for side, places, start, end in (
            (later, later_at, a, b), (first, first_at, c, d)))
        both = [(k, theirs[line]) for line, k in ours.items() if line in theirs]
        anchors = [both[k] for k in longest_chain([k for _, k in both])]
        if anchors:
            found += [(later_at[i], first_at[j]) for i, j in anchors]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in itertools.pairwise(
                [(a - 1, c - 1), *anchors, (b, d)])]
    return sorted(found)


def _unique_places(side: list[int], places: list[int], start: int, end: int) -> dict[int, int]:
    """Index into ``places`` of each line that occurs once from ``start`` to ``end``, in order."""
    times = Counter(side[k] for k in places[start:end])
    return {side[places[k]]: k for k in range(start, end) if times[side[places[k]]] == 1}


def _line_hashes(docs: DataFrame) -> DataFrame:
    """``line_doc, line_text, lines``: a hash of each line, 0 for blank ones, once for repeated rows."""
    def hashed(line):
        bare = F.btrim(line, F.lit(_SPACES))
        return F.when(bare == "", F.lit(0).cast("long")).otherwise(F.xxhash64(bare))
    return (docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
            .select(F.col("doc_id").alias("line_doc"), F.xxhash64("text").alias("line_text"),
                    F.transform(F.split("text", "\n", -1), hashed).alias("lines"))
            .groupBy("line_doc", "line_text").agg(F.first("lines").alias("lines")))


def _aligned_gaps(docs: DataFrame, gaps: DataFrame) -> DataFrame:
    """``doc_id, text_hash, start, end, first_id, first_start``: blocks found within the gaps of pairs.

    Only the lines of a gap leave the join, and a document that many others share passages with is
    joined as a plain key, so that Spark can split it.
    """
    lines = _line_hashes(docs).checkpoint()

    def cut(start, end):
        return F.slice("lines", F.col(start) + 1, F.col(end) - F.col(start))

    @F.pandas_udf("array<struct<start: int, end: int, first_start: int>>")
    def align(later: pd.Series, first: pd.Series) -> pd.Series:
        return pd.Series([_joined([{"start": i, "end": i + 1, "first_start": j} for i, j in
                                   aligned_lines(ours.tolist(), theirs.tolist())])
                          for ours, theirs in zip(later, first)])

    both = (gaps.join(lines, (F.col("first_id") == F.col("line_doc"))
                      & (F.col("first_text") == F.col("line_text")))
            .select(*gaps.columns, cut("first_start", "first_end").alias("theirs"))
            .join(lines, (F.col("doc_id") == F.col("line_doc")) & (F.col("text_hash") == F.col("line_text")))
            .select("doc_id", "text_hash", "first_id", F.col("start").alias("at"),
                    F.col("first_start").alias("first_at"),
                    F.explode(align(cut("start", "end"), "theirs")).alias("b")))
    return both.select("doc_id", "text_hash", (F.col("at") + F.col("b.start")).alias("start"),
                       (F.col("at") + F.col("b.end")).alias("end"), "first_id",
                       (F.col("first_at") + F.col("b.first_start")).alias("first_start"))


def repeated_blocks(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id, text_hash, blocks``: what each document has in common with earlier ones.

    A block is ``start, end`` (line numbers from 0, end exclusive), ``first_id`` and ``first_start``.
    Only documents that share something have a row.  ``text_hash`` tells apart rows that share an id.
    """
    work_root(docs.sparkSession)

    def cut(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2),
                 pa.array([stretches(text, min_words) for text in batch.column(1).to_pylist()],
                          pa.list_(pa.struct(_STRETCH)))], ["doc_id", "text_hash", "stretches"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = (docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
             .select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
             .mapInArrow(cut, f"doc_id {kind}, text_hash long, stretches "
                              "array<struct<key: long, start: int, end: int, times: int>>")
             .select("doc_id", "text_hash", F.inline("stretches")))
    first = (found.groupBy("key").agg(
                F.min(F.struct("doc_id", "text_hash", "start", "times")).alias("first"),
                F.max("doc_id").alias("last_id"))
             .where(F.col("last_id") > F.col("first.doc_id"))
             .select("key", F.col("first.doc_id").alias("first_id"),
                     F.col("first.text_hash").alias("first_text"),
                     F.col("first.start").alias("first_start"),
                     F.col("first.times").alias("first_times")))
    shared = found.join(first, "key").where(F.col("doc_id") > F.col("first_id"))
    place = F.struct("first_id", "first_text", "start", "end", "times", "first_start", "first_times")

    @F.pandas_udf(f"array<struct<start: int, end: int, first_id: {kind}, first_text: long, "
                  "first_start: int, first_end: int>>")
    def align(documents: pd.Series) -> pd.Series:
        def pair_of(place):
            return place["first_id"], place["first_text"]
        out = []
        for places in documents:
            parts = []
            for (first_id, first_text), pair in itertools.groupby(sorted(places, key=pair_of), pair_of):
                in_order, moved = aligned_blocks(list(pair))
                parts += [{"first_end": None, **part, "first_id": first_id, "first_text": first_text}
                          for part in (*in_order, *moved, *gaps_between(in_order))]
            out.append(parts)
        return pd.Series(out)

    # A part with a first_end is a gap that is still to be aligned.
    parts = (shared.groupBy("doc_id", "text_hash").agg(F.collect_set(place).alias("places"))
             .select("doc_id", "text_hash", align("places").alias("parts")).checkpoint()
             .select("doc_id", "text_hash", F.inline("parts")))
    blocks = parts.where(F.col("first_end").isNull()).drop("first_text", "first_end")
    gaps = parts.where(F.col("first_end").isNotNull())
    return (blocks.unionByName(_aligned_gaps(docs, gaps)).groupBy("doc_id", "text_hash")
            .agg(F.collect_list(F.struct("start", "end", "first_id", "first_start")).alias("blocks")))


def dedup_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with the blocks deleted that an earlier document also has.

    "Earlier" means a smaller ``doc_id``.  Repeats of fewer than ``min_words`` words stay, unless they
    lie between two longer passages of the same earlier document in the same order.  A document may end
    up with an empty text.  Other columns stay as they are.  Rows with a null id or text stay as they
    are, and rows that repeat an id aren't compared with each other.
    """
    blocks = repeated_blocks(docs, min_words).select(
        F.col("doc_id").alias("block_doc"), F.col("text_hash").alias("block_text"), "blocks")
    lines = F.split(docs["text"], "\n", -1)
    kept = F.filter(lines, lambda line, at: ~F.exists(
        blocks["blocks"], lambda b: (at >= b["start"]) & (at < b["end"])))
    text = F.when(blocks["blocks"].isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    return docs.join(blocks, (docs["doc_id"] == blocks["block_doc"])
                     & (F.xxhash64(docs["text"]) == blocks["block_text"]), "left").select(
        *[text.alias("text") if c == "text" else docs[c] for c in docs.columns])
