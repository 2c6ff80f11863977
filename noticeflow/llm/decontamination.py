"""Benchmark decontamination: find benchmark passages in documents by Wu-Manber multi-pattern search.

The patterns are the benchmark's windows of ``window`` consecutive words.  A block is a pair of
neighbouring words.  The shift table says how far the search may jump when it meets a block: a pair
that no pattern holds lets it skip nearly a whole window.  Where no jump is possible, the bucket of
the patterns that end in that block is compared with the document word by word, first word first.
Most of a clean document is thus never looked at.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noticeflow.session import scratch_path

#: Benchmark text, in bytes, whose tables a worker holds at once; more is searched for in turns.
TABLE_BYTES = 4 << 20

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class PatternTable:
    """Wu-Manber tables of word patterns that all have ``size`` words."""

    def __init__(self, size: int, patterns: dict[tuple[bytes, ...], set[str]]):
        self.size = size
        self.block = min(2, size)
        self.skip = size - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list[tuple[list[bytes], set[str]]]]] = (
            defaultdict(lambda: defaultdict(list)))
        for pattern, items in patterns.items():
            for end in range(self.block, size + 1):
                block = pattern[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.skip), size - end)
            self.buckets[pattern[size - self.block:]][pattern[0]].append((list(pattern), items))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """``(start, items)`` of every occurrence, by start."""
        size, block, skip, shift, last = self.size, self.block, self.skip, self.shift, len(words)
        end = size
        while end <= last:
            tail = tuple(words[end - block:end])
            jump = shift.get(tail, skip)
            if jump:
                end += jump
                continue
            for pattern, items in self.buckets[tail].get(words[end - size], ()):
                if words[end - size:end] == pattern:
                    yield end - size, items
            end += 1


def pattern_tables(items: list[tuple[str, str]], window: int) -> list[PatternTable]:
    """Tables of the windows of ``(item_id, text)``, one for each window length."""
    patterns: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            patterns[size][tuple(words[start:start + size])].add(item)
    return [PatternTable(size, found) for size, found in sorted(patterns.items())]


def _portions(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in portions of at most ``limit`` characters of text (or one item).

    A portion is read when it is asked for.
    """
    portion: list[tuple[str, str]] = []
    size = 0
    rows = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("item_id").cast("string"), "text")
    for item, text in rows.toLocalIterator():
        if portion and size + len(text) > limit:
            yield portion
            portion, size = [], 0
        portion.append((item, text))
        size += len(text)
    yield portion


def _search(texts: list[str | None], tables: list[PatternTable]
            ) -> Iterator[tuple[int, list[tuple[int, int]], set[str]]]:
    """``(words, spans, items)`` of each text: its length, what is hit, and by which items."""
    for text in texts:
        words = words_of(text)
        spans: set[tuple[int, int]] = set()
        items: set[str] = set()
        for table in tables:
            for start, found in table.find(words):
                spans.add((start, start + table.size))
                items |= found
        yield len(words), _merged(spans), items


def _merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words in spans that don't touch, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def _is_contaminated(size: int, spans: list[tuple[int, int]], part: Fraction) -> bool:
    hit = _length(spans)
    return hit > 0 and hit >= part * size


def _length(spans: list[tuple[int, int]]) -> int:
    return sum([end - start for start, end in spans])


def _report(keys: dict[str, pa.Array], found: list[tuple[int, list[tuple[int, int]], set[str]]],
            part: Fraction) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*keys.values(), pa.array([size for size, _, _ in found], pa.int64()),
         pa.array([_length(spans) for _, spans, _ in found], pa.int64()),
         pa.array([sorted(items) for _, _, items in found], pa.list_(pa.string())),
         pa.array([_is_contaminated(size, spans, part) for size, spans, _ in found], pa.bool_())],
        [*keys, "n_words", "n_hit", "item_ids", "contaminated"])


_REPORT = "n_words long, n_hit long, item_ids array<string>, contaminated boolean"


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                       min_part: float = 0.05, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, item_ids, contaminated``.

    A benchmark item of fewer than ``window`` words is one window as a whole.  A document word is
    hit if it lies in any occurrence of a window; ``item_ids`` are the items with occurring windows,
    sorted as strings.  A document is contaminated if at least ``min_part`` of its words, and at
    least one, are hit.  Null and empty texts have no words.  Items without id or words are passed
    over, repeated ones change nothing.  Repeated documents get a row each.

    A benchmark of more than ``table_bytes`` is searched for in portions, right away.
    """
    part = Fraction(str(min_part))
    portions = _portions(benchmark, table_bytes)
    first, second = next(portions), next(portions, None)
    if second is not None:
        return _search_in_turns(_numbered(docs.select("doc_id", "text")),
                                itertools.chain([first, second], portions), window, part).drop("row")
    sent = docs.sparkSession.sparkContext.broadcast(first)

    def search(batches):
        tables = pattern_tables(sent.value, window)
        for batch in batches:
            yield _report({"doc_id": batch.column(0)}, list(_search(batch.column(1).to_pylist(), tables)), part)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, {_REPORT}")


def _numbered(docs: DataFrame) -> DataFrame:
    """``row, doc``: the documents with a number each, written so that the numbers stay."""
    spark = docs.sparkSession
    written = scratch_path(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")
                ).write.parquet(written)
    return spark.read.parquet(written)


def _search_in_turns(numbered: DataFrame, portions: Iterable[list[tuple[str, str]]], window: int,
                     part: Fraction) -> DataFrame:
    """``row`` and the columns of ``find_contamination``, with the hits of all portions.

    Each portion is sent out, searched for in all documents and dropped before the next but one is
    read.  What it hits is written; from the second portion on that is only rows with hits.
    """
    spark = numbered.sparkSession
    texts = numbered.select("row", "doc.doc_id", "doc.text")
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = (f"row long, doc_id {kind}, n_words long, spans array<struct<start: int, end: int>>, "
              "items array<string>")
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    written = []
    for turn, portion in enumerate(portions):
        sent = spark.sparkContext.broadcast(portion)

        def search(batches, sent=sent, every=turn == 0):
            tables = pattern_tables(sent.value, window)
            for batch in batches:
                found = list(_search(batch.column(2).to_pylist(), tables))
                out = pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array([f[0] for f in found], pa.int64()),
                     pa.array([[{"start": a, "end": b} for a, b in f[1]] for f in found], span),
                     pa.array([sorted(f[2]) for f in found], pa.list_(pa.string()))],
                    ["row", "doc_id", "n_words", "spans", "items"])
                yield out if every else out.filter(pa.array([bool(f[1]) for f in found], pa.bool_()))

        written.append(scratch_path(spark, "hits"))
        texts.mapInArrow(search, schema).write.parquet(written[-1])
        sent.destroy()
    hits = (spark.read.schema(schema).parquet(*written).groupBy("row", "doc_id", "n_words")
            .agg(F.flatten(F.collect_list("spans")).alias("spans"),
                 F.flatten(F.collect_list("items")).alias("items")))

    def merge(batches):
        for batch in batches:
            rows, ids, *found = batch.columns
            yield _report({"row": rows, "doc_id": ids}, [
                (size, _merged((s["start"], s["end"]) for s in spans), set(items))
                for size, spans, items in zip(*[c.to_pylist() for c in found], strict=True)], part)

    return hits.mapInArrow(merge, f"row long, doc_id {kind}, {_REPORT}")


def contamination_digest(found: DataFrame) -> DataFrame:
    """The result of ``find_contamination`` with the items as a count and a SHA-256 digest."""
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
        "item_ids")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                      min_part: float = 0.05, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``docs`` without its contaminated documents; columns stay as they are.

    Every row is judged by its own text, so null and repeated ids make no difference.  The options
    are those of ``find_contamination``.
    """
    part = Fraction(str(min_part))
    portions = _portions(benchmark, table_bytes)
    first, second = next(portions), next(portions, None)
    if second is not None:
        numbered = _numbered(docs)
        found = _search_in_turns(numbered, itertools.chain([first, second], portions), window, part)
        return numbered.join(found.where("contaminated"), "row", "left_anti").select("doc.*")
    sent = docs.sparkSession.sparkContext.broadcast(first)

    @F.arrow_udf("boolean")
    def is_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = pattern_tables(sent.value, window)
        for texts in batches:
            yield pa.array([not _is_contaminated(size, spans, part)
                            for size, spans, _ in _search(texts.to_pylist(), tables)], pa.bool_())

    return docs.where(is_clean("text"))
