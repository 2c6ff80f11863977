import random

from noticeflow.llm.line_dedup import (
    aligned_blocks,
    aligned_lines,
    dedup_lines,
    longest_chain,
    repeated_blocks,
)
from tests.llm.frames import documents, with_clashing_columns


def line(name, words=20):
    return " ".join(f"{name}{k}" for k in range(words))


A, B, C, D, E = (line(x) for x in "abcde")
BOILER = "all rights reserved"


def texts_after(spark, texts, **options):
    docs = with_clashing_columns(documents(spark, texts), "blocks", "line", "text_hash", "block_doc")
    out = dedup_lines(docs, **options)
    assert out.columns == docs.columns
    return {r["doc_id"]: r["text"] for r in out.collect()}


def test_common_block_leaves_the_later_document(spark):
    got = texts_after(spark, {
        4: "\n".join([A, B, BOILER, C]), 7: "\n".join(["new", " " + A, B, BOILER, C, "", "end"]),
        8: "\n".join([A, "x", B]), 9: BOILER})
    assert got == {4: "\n".join([A, B, BOILER, C]), 7: "new\n\nend", 8: "\n".join([A, "x", B]),
                   9: BOILER}


def test_moved_and_repeated_passages_go_too(spark):
    one, two = "\n".join([A, B, C]), "\n".join([D, E, line("f")])
    got = texts_after(spark, {1: f"{one}\nmid\n{two}", 2: f"{two}\nx\n{one}\ny\n{one}"})
    assert got[2] == "x\ny"


def test_block_from_several_earlier_documents(spark):
    got = texts_after(spark, {1: line("p", 60), 2: line("q", 60),
                              3: "\n".join([line("p", 60), "own", line("q", 60)])})
    assert got[3] == "own"


def test_many_copies_keep_the_first_only(spark):
    text = "\n".join([A, B, C, D])
    got = texts_after(spark, {k: text for k in range(1, 60)})
    assert got == {1: text} | {k: "" for k in range(2, 60)}


def test_nulls_blanks_and_repeated_rows(spark):
    text = line("z", 80)
    docs = documents(spark, [(1, None), (2, ""), (3, "\n\n"), (None, text), (5, text), (5, text),
                             (6, text), (6, "other")])
    got = sorted((r["doc_id"] or 0, r["text"] or "-") for r in dedup_lines(docs).collect())
    assert got == [(0, text), (1, "-"), (2, "-"), (3, "\n\n"), (5, text), (5, text), (6, "-"),
                   (6, "other")]
    assert dedup_lines(documents(spark, [])).count() == 0


def test_deleted_lines_remain_in_their_first_document(spark):
    draw = random.Random(2)
    pool = [line(f"l{k}_", 15) for k in range(40)]
    passages = [pool[k:k + 6] for k in range(0, 30, 6)]
    texts = {k: "\n".join(draw.sample(pool[30:], 2) + draw.choice(passages))
             for k in range(1, 60)}
    got = texts_after(spark, texts)
    assert sum(map(len, got.values())) < 0.5 * sum(map(len, texts.values()))
    for one in pool:
        holders = [k for k, t in texts.items() if one in t.split("\n")]
        if holders:
            assert one in got[min(holders)].split("\n")


def test_agrees_with_comparing_every_run_of_lines(spark):
    """Every long shared run goes; other lines go only between two such runs of one earlier document."""
    draw = random.Random(7)
    pool = [line(f"s{k}_", draw.choice([3, 12, 30, 55])) for k in range(25)]
    texts = {k: [draw.choice(pool) for _ in range(draw.randrange(1, 12))] for k in range(1, 40)}
    blocks = {r["doc_id"]: r["blocks"] for r in repeated_blocks(
        documents(spark, {k: "\n".join(lines) for k, lines in texts.items()})).collect()}
    kept = texts_after(spark, {k: "\n".join(lines) for k, lines in texts.items()})
    between = 0
    for doc, lines in texts.items():
        shared = [(a, b, k, c) for k in range(1, doc) for a in range(len(lines))
                  for b in range(a + 1, len(lines) + 1) if len(" ".join(lines[a:b]).split()) >= 50
                  for c in range(len(texts[k])) if texts[k][c:c + b - a] == lines[a:b]]
        in_runs = {at for a, b, _, _ in shared for at in range(a, b)}
        gone = {at for block in blocks.get(doc, []) for at in range(block["start"], block["end"])}
        assert kept[doc] == "\n".join(own for at, own in enumerate(lines) if at not in gone)
        assert in_runs <= gone
        for at in gone - in_runs:
            between += 1
            assert any(b <= at < e and c + b - a <= there < g and texts[k][there] == lines[at]
                       for a, b, k, c in shared for e, _, m, g in shared if k == m
                       for there in range(len(texts[k])))
    assert between


def test_patience_alignment():
    assert [v for k, v in enumerate([3, 9, 4, 1, 5, 6]) if k in longest_chain([3, 9, 4, 1, 5, 6])] == [
        3, 4, 5, 6]

    def place(start, first_start, times=1):
        return {"start": start, "end": start + 1, "first_start": first_start, "times": times,
                "first_times": 1}
    in_order, moved = aligned_blocks([place(0, 4), place(1, 5), place(2, 0), place(4, 5, 2)])
    assert in_order == [{"start": 0, "end": 2, "first_start": 4}]
    assert moved == [{"start": 2, "end": 3, "first_start": 0}, {"start": 4, "end": 5, "first_start": 5}]


def test_lines_between_aligned_passages_are_aligned_in_turn(spark):
    one, two = "\n".join([A, B, C]), "\n".join([D, E, line("f")])
    got = texts_after(spark, {
        1: f"{one}\nold\nshort\n\nsigned\n{two}\ntail",
        2: f"{one}\nnew\n short\nown\n\nsigned\n{two}\nmore\ntail",  # short and signed in order
        3: f"{two}\nnew\nshort\nsigned\n{one}",  # passages the other way round: no gap to align
        4: f"short\n{one}\nsigned"})  # only one passage
    assert got[2] == "new\nown\n\nmore\ntail"
    assert got[3] == "new\nshort\nsigned"
    assert got[4] == "short\nsigned"


def test_only_lines_in_the_same_order_are_aligned():
    assert aligned_lines([1, 2, 3], [1, 9, 3]) == [(0, 0), (2, 2)]
    assert aligned_lines([5, 1, 2, 3, 6], [7, 3, 1, 2, 8]) == [(1, 2), (2, 3)]
    assert aligned_lines([0, 4, 0], [4, 0, 0]) == [(1, 0)]
    assert aligned_lines([5, 4, 4, 6], [7, 4, 4, 8]) == []  # nothing is unique
    assert aligned_lines([5, 4, 1, 4, 6], [7, 4, 1, 4, 8]) == [(1, 1), (2, 2), (3, 3)]
    assert aligned_lines([], [1]) == []
