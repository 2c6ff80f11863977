"""Titles on loan together, against counting all pairs of all patrons."""

import itertools
import random
from collections import Counter

import pytest

from noticeflow.operators.borrowing import co_borrowed_titles
from tests.tables import make_tables


@pytest.mark.parametrize("cards", [1, 4])
def test_pairs_equal_those_counted_one_by_one(spark, cards):
    """``cards`` patrons have most titles; with four, some pairs are listed by large cards alone."""
    draw = random.Random(cards)
    baskets = {p: {draw.randrange(1, 30) for _ in range(25 if p <= cards else draw.randrange(1, 4))}
               for p in range(1, 60)}
    loans = [(p, b) for p, bibs in baskets.items() for b in bibs for _ in range(draw.randrange(1, 3))]
    t = make_tables(
        spark, checkout=[{"id": k, "patron_record_id": p, "item_record_id": 1000 + k}
                         for k, (p, _) in enumerate(loans)] + [{"id": 9999, "patron_record_id": 99, "item_record_id": 1}],
        bib_record_item_record_link=[(b, 1000 + k, 0) for k, (_, b) in enumerate(loans)]
        + [(77, 1000 + k, 1) for k in range(len(loans))])  # second bibs of the items don't count
    holders = Counter(b for bibs in baskets.values() for b in bibs)
    pairs = Counter(pair for bibs in baskets.values() for pair in itertools.combinations(sorted(bibs), 2))
    want = {(a, b, n): n * len(baskets) / (holders[a] * holders[b]) for (a, b), n in pairs.items()
            if n >= 3 and n * len(baskets) > holders[a] * holders[b]}
    got = {tuple(r)[:3]: r["lift"] for r in co_borrowed_titles(t).collect()}
    assert got == pytest.approx(want) and want


def test_no_loans(spark):
    assert co_borrowed_titles(make_tables(spark)).count() == 0
