"""Best-fit packing: put tokenized documents into as few fixed-size training sequences as possible.

Documents longer than a sequence are cut into full pieces and a rest; no other document is cut.
The packing is planned on the histogram of piece lengths, which has at most ``capacity`` rows
however large the corpus is, by the linear grouping scheme:

1. large lengths are put into groups of equal cardinality and rounded up to their group's longest,
   so only a few sizes remain;
2. sequences are filled with the best combinations of those few sizes;
3. the actual pieces take the places of the rounded ones, which frees some room;
4. small pieces go, longest first, where they fit best.

The plan says which ranks of each length go where.  Spark ranks the pieces of each length in
parallel and looks their places up.
"""

from __future__ import annotations

import bisect
import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noticeflow.llm.tokens import word_encoder
from noticeflow.session import work_root

#: Pieces of one length that a single task ranks.
RANKED_TOGETHER = 20_000
_TEXTS_AT_ONCE = 128


@dataclass
class Run:
    """``n`` sequences alike: slot ``(length, rank)`` of the j-th holds the piece ``rank + j``."""

    first: int
    n: int
    slots: list[tuple[int, int]] = field(default_factory=list)
    used: int = 0

    def add(self, length: int, rank: int) -> None:
        self.slots.append((length, rank))
        self.used += length

    def split(self, n: int) -> Run:
        """Cut the run after ``n`` sequences and return the rest."""
        rest = Run(self.first + n, self.n - n, [(s, r + n) for s, r in self.slots], self.used)
        self.n = n
        return rest


def _best_combination(sizes: list[int], left: list[int], room: int) -> list[int]:
    """How many of each size fill ``room`` best, with at most ``left`` of each (bounded knapsack,
    larger sizes first)."""
    reach = 1  # bit t is set if the sizes so far can add up to t
    full = (1 << (room + 1)) - 1
    steps = []
    for size, n in zip(sizes, left, strict=True):
        steps.append(reach)
        for _ in range(min(n, room // size)):
            reach |= (reach << size) & full
    total = reach.bit_length() - 1
    take = [0] * len(sizes)
    for i in range(len(sizes) - 1, -1, -1):
        while not steps[i] >> total & 1:
            take[i] += 1
            total -= sizes[i]
    return take


def _pack_large(counts: dict[int, int], capacity: int, groups: int) -> list[Run]:
    """Runs holding every length of ``counts``, by linear grouping."""
    lengths = sorted(counts, reverse=True)
    per_group = -(-sum(counts.values()) // groups)
    members: list[list[list[int]]] = []  # by group: [length, next rank, pieces left]
    room = 0
    for length in lengths:
        rank, n = 0, counts[length]
        while n:
            if not room:
                members.append([])
                room = per_group
            k = min(n, room)
            members[-1].append([length, rank, k])
            rank, n, room = rank + k, n - k, room - k
    sizes = [group[0][0] for group in members]
    left = [sum(part[2] for part in group) for group in members]
    runs, sequences = [], 0
    for i in range(len(members)):
        while left[i]:
            left[i] -= 1
            take = _best_combination(sizes[i:], left[i:], capacity - sizes[i])
            left[i] += 1
            take[0] += 1
            n = min(left[i + k] // t for k, t in enumerate(take) if t)
            slots = [i + k for k, t in enumerate(take) for _ in range(t)]
            for k, t in enumerate(take):
                left[i + k] -= n * t
            while n:  # the actual pieces, in stretches of equal lengths
                need = {g: slots.count(g) for g in slots}
                m = n
                for g, t in need.items():
                    part = members[g][0]
                    m = min(m, part[2] // t if part[2] >= t else 1)
                run = Run(sequences, m)
                for g in slots:
                    part = members[g][0]
                    run.add(part[0], part[1])
                    part[1] += m
                    part[2] -= m
                    if not part[2]:
                        members[g].pop(0)
                runs.append(run)
                sequences += m
                n -= m
    return runs


def plan_packing(counts: dict[int, int], capacity: int, groups: int = 40,
                 large_part: float = 0.125) -> list[Run]:
    """A packing of ``counts[length]`` pieces of each length into sequences of ``capacity``.

    Lengths over ``large_part`` of a sequence are grouped and combined, shorter ones fill the gaps.
    """
    counts = {int(s): int(n) for s, n in counts.items() if n}
    if any(s < 1 or s > capacity for s in counts):
        raise ValueError("a piece must have between 1 and capacity tokens")
    cut = capacity * large_part
    runs = _pack_large({s: n for s, n in counts.items() if s > cut}, capacity, groups)
    sequences = sum(r.n for r in runs)
    gaps: dict[int, list[Run]] = {}
    for run in runs:
        gaps.setdefault(capacity - run.used, []).append(run)
    order = sorted(gaps)
    for size in sorted((s for s in counts if s <= cut), reverse=True):
        rank, n = 0, counts[size]
        while n:
            at = bisect.bisect_left(order, size)
            if at == len(order):
                per = capacity // size
                new = Run(sequences, max(1, n // per))
                sequences += new.n
                runs.append(new)
                gap = capacity
            else:
                gap = order[at]
                new = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], order[at]
                if new.n > n:
                    rest = new.split(n)
                    runs.append(rest)
                    if gap not in gaps:
                        bisect.insort(order, gap)
                    gaps.setdefault(gap, []).append(rest)
            new.add(size, rank)
            rank, n = rank + new.n, n - new.n
            if gap - size not in gaps:
                bisect.insort(order, gap - size)
            gaps.setdefault(gap - size, []).append(new)
    return runs


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids, closed by ``end_id`` and
    cut into pieces of ``capacity``.  A null text counts as empty."""
    step, end = 4 * capacity, int(end_id).to_bytes(4, "little")

    def pieces(batches):
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                rows, piece, start, length, crc = [], [], [], [], []
                texts = [text or "" for text in part.column(1).to_pylist()]
                for row, ids in enumerate(encoder.encode(texts)):
                    ids += end
                    for k, begin in enumerate(range(0, len(ids), step)):
                        own = ids[begin:begin + step]
                        rows.append(row)
                        piece.append(k)
                        start.append(begin // 4)
                        length.append(len(own) // 4)
                        crc.append(zlib.crc32(own))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int32())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                     pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])
        encoder.keep_common()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1
                   ) -> DataFrame:
    """One row per piece of a document with its place: ``sequence_id`` and ``offset``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  An empty or null text is
    one piece holding only ``end_id``.  Rows with equal or null ids are packed like any other.  No
    documents give no rows.
    """
    work_root(docs.sparkSession)
    pieces = tokenized_pieces(docs, tokenizer, capacity, end_id).checkpoint()
    counts = {r["length"]: r["n"] for r in
              pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = plan_packing(counts, capacity)
    slots = sorted((length, rank, run.first, offset, run.n) for run in runs
                   for (length, rank), offset in zip(run.slots, _offsets(run), strict=True))
    table = np.array(slots, np.int64).reshape(-1, 5)
    # Ranks are unique within a length, so length and rank make one sortable key.
    span = max(counts.values(), default=0) + 1
    keys, first, offsets = table[:, 0] * span + table[:, 1], table[:, 2], table[:, 3]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        wanted = length.to_numpy() * span + rank.to_numpy()
        at = np.searchsorted(keys, wanted, "right") - 1
        return pd.DataFrame({"sequence_id": first[at] + wanted - keys[at], "offset": offsets[at]})

    return (_ranked(pieces, max(counts.values(), default=0))
            .withColumn("place", place("length", "rank"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id",
                    "place.offset"))


def _offsets(run: Run) -> list[int]:
    return [0, *np.cumsum([s for s, _ in run.slots])[:-1].tolist()]


def _ranked(pieces: DataFrame, most: int) -> DataFrame:
    """Pieces with a ``rank`` from 0 within their length.  Each length is dealt over as many
    ``part`` values as its size asks for, so a length that many documents share is ranked by many
    tasks."""
    parts = 1 + most // RANKED_TOGETHER
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"),
                                             F.lit(parts)))
    before = (dealt.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part"))
                          - F.col("n")).drop("n"))
    within = F.row_number().over(Window.partitionBy("length", "part")
                                 .orderBy("doc_id", "piece", "ids_crc32"))
    return (dealt.withColumn("within", within).join(before, ["length", "part"])
            .withColumn("rank", F.col("before") + F.col("within") - 1))
