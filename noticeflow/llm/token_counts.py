"""Token counts of a document's sections, from one encoding of the whole document.

Encoding sections one by one gives other tokens at their edges than the model will see.  So the whole
text is encoded, and the tokens' character spans are joined to the sections' spans.  A token that
crosses a section's edge is allocated by an explicit rule:

- ``first``: to the section that holds its first character;
- ``most``: to the section that holds over half of it, or half and its first character;
- ``share``: to each section by the share of its characters there.
"""

from __future__ import annotations

import functools
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from noticeflow.llm.tokens import BYTE_CHARACTERS

RULES = ("first", "most", "share")
#: Words whose tokens a worker keeps at once, about 170 MB.
MAX_WORDS = 800_000
_NEXT_WORD = re.compile(r" (?=\S)")


class OffsetEncoder:
    """Character spans of a text's tokens, for byte-pair tokenizers whose words start with a space.

    A word and the space before it have the same tokens wherever they stand, so repeated words are
    looked up.  The spans equal those that ``Tokenizer.encode`` gives for the whole text.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _spans(self, text: str) -> bytes:
        offsets = self.tokenizer.encode(text, add_special_tokens=False).offsets
        return np.array(offsets, "<u4").tobytes()

    def _after_space(self, word: str) -> bytes:
        """Spans of a space and the word behind it.  Letters with at most a stop or comma behind them
        go to the model directly, which is several times faster."""
        end = word[-1:] if word[-1:] in (".", ",") else ""
        stem = word[:-1] if end else word
        if not stem.isalpha():
            return self._spans(" " + word)
        text = " " + stem
        data = text.encode()
        sizes = [len(t.value) for t in self.model.tokenize(
            data.decode("latin-1").translate(BYTE_CHARACTERS))]
        spans, at = array("I"), 0
        if len(data) == len(text):
            for size in sizes:
                spans.extend((at, at + size))
                at += size
        else:  # tokens may end within a character
            owner = [k for k, c in enumerate(text) for _ in c.encode()]
            for size in sizes:
                spans.extend((owner[at], owner[at + size - 1] + 1))
                at += size
        if end:
            spans.extend((len(text), len(text) + 1))
        return spans.tobytes()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """``(starts, ends)`` of the tokens in characters."""
        if any(s in text for s in self.special):
            spans = np.frombuffer(self._spans(text), "<u4").reshape(-1, 2).astype(np.int64)
            return spans[:, 0], spans[:, 1]
        first, *words = _NEXT_WORD.split(text)
        found = list(map(self.known.get, words))
        if None in found:
            new = list({w for w, f in zip(words, found, strict=True) if f is None})
            if len(self.known) + len(new) > MAX_WORDS:
                self.known.clear()
                new = list(set(words))
            self.known.update((w, self._after_space(w)) for w in new)
            found = list(map(self.known.__getitem__, words))
        found.insert(0, self._spans(first))
        begins = np.cumsum([0, len(first), *[len(w) + 1 for w in words[:-1]]])[:len(found)]
        spans = np.frombuffer(b"".join(found), "<u4").reshape(-1, 2).astype(np.int64)
        spans += np.repeat(begins, [len(f) // 8 for f in found])[:, None]
        return spans[:, 0], spans[:, 1]


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> OffsetEncoder:
    return OffsetEncoder(path)


def allocate(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section ``(start, end)``; sections may overlap, touch or leave gaps."""
    low, high = sections[:, 0], np.maximum(sections[:, 0], sections[:, 1])
    if rule == "first":
        return np.searchsorted(starts, high).astype(float) - np.searchsorted(starts, low)
    total = np.zeros(len(sections))
    inside = np.maximum(0, np.searchsorted(ends, high, "right") - np.searchsorted(starts, low))
    total += inside
    for k, (a, b) in enumerate(sections.tolist()):
        edges = set(range(np.searchsorted(ends, a, "right"), np.searchsorted(starts, a)))
        edges |= set(range(np.searchsorted(ends, b, "right"), np.searchsorted(starts, b)))
        for t in edges if b > a else ():
            size = int(ends[t] - starts[t])
            part = (min(b, int(ends[t])) - max(a, int(starts[t]))) / size
            if rule == "share":
                total[k] += part
            elif part > 0.5 or part == 0.5 and starts[t] >= a:
                total[k] += 1
    return total


def section_tokens(docs: DataFrame, tokenizer: str, rule: str = "first",
                   sections: str | None = None) -> DataFrame:
    """``doc_id, section, start, end, n_tokens``: one row per section of every document.

    ``sections`` names a column ``array<struct<start, end>>`` of character spans; without it, each
    line is a section that includes its line break.  A null text or array of sections has no rows;
    an empty text is one empty line.  Repeated rows each get theirs.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")

    def counted(batches):
        encoder = _encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                given = part.column(2).to_pylist() if sections else [None] * part.num_rows
                rows, spans, tokens = [], [], []
                for row, (text, own) in enumerate(zip(part.column(1).to_pylist(), given, strict=True)):
                    if text is None or sections and not own:
                        continue
                    if sections:
                        own = np.array([(s["start"], s["end"]) for s in own], np.int64)
                    else:
                        ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
                        own = np.column_stack([np.append(0, ends[:-1]), ends])
                        own[-1, 1] -= 1
                    rows.append(np.full(len(own), row))
                    spans.append(np.column_stack([np.arange(len(own)), own]))
                    tokens.append(allocate(*encoder.encode(text), own, rule))
                if rows:
                    table = np.concatenate(spans)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(np.concatenate(rows))),
                         pa.array(table[:, 0].astype(np.int32)), pa.array(table[:, 1]),
                         pa.array(table[:, 2]), pa.array(np.concatenate(tokens))],
                        ["doc_id", "section", "start", "end", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *[sections] * bool(sections)).mapInArrow(
        counted, f"doc_id {kind}, section int, start long, end long, n_tokens double")
