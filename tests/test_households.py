"""Phone households against a brute-force union-find over the same small tables."""

import random

from noticeflow.operators import households
from tests.tables import make_tables


def brute_force(phones, mobiles, cards):
    """Groups of patrons sharing numbers (by digits), by repeated linking."""
    def digits(text):
        d = "".join(ch for ch in (text or "") if "0" <= ch <= "9")
        return d or None

    held = [(pid, digits(n)) for pid, n in phones]
    by_num = {}
    for pid, num, _ in cards:
        by_num.setdefault(num, []).append(pid)
    for num, text in mobiles:
        held += [(pid, digits(text)) for pid in by_num.get(num, [])]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for pid, d in held:
        if pid is not None and d is not None:
            parent[find(("p", pid))] = find(("n", d))
    groups = {}
    for node in list(parent):
        if node[0] == "p":
            groups.setdefault(find(node), set()).add(node[1])
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def run(spark, phones, mobiles, cards):
    t = make_tables(
        spark,
        patron_record_phone=[(pid, 1, n) for pid, n in phones],
        varfield_view=[(num, "p", "o", None, 0, text) for num, text in mobiles],
        patron_view=cards)
    got = households.phone_household_groups(t).collect()
    return {r.patron_record_id: (r.group_id, r.group_size) for r in got}


def test_layouts_chain_and_star(spark):
    # Made-up numbers in several layouts; a chain 1-2-3-4 and a star around one shared number.
    phones = [(1, "041-555-0100"), (2, "(041) 555-0100"), (2, "0415550200"), (3, "041.555.0200"),
              (3, " 041 555 0300 "), (4, "0415550300"), (5, None), (6, "no digits"),
              (7, "999"), (8, "999"), (9, "999"), (10, "123"), (10, "123")]
    mobiles = [(500, "0415550300"), (501, "777")]
    cards = [(11, 500, "B11"), (12, 501, "B12"), (13, 501, "B13")]
    got = run(spark, phones, mobiles, cards)
    assert got == brute_force(phones, mobiles, cards)
    assert got[4] == (1, 5)
    assert got[12] == (12, 2)
    assert 10 not in got and 5 not in got


def test_random_graphs(spark):
    rng = random.Random(7)
    for _ in range(3):
        phones = [(rng.randrange(1, 40), f"555-{rng.randrange(0, 25):04d}") for _ in range(45)]
        mobiles = [(rng.randrange(100, 110), f"(555) {rng.randrange(0, 25):04d}")
                   for _ in range(8)]
        cards = [(rng.randrange(1, 60), num, None) for num in range(100, 110)]
        assert run(spark, phones, mobiles, cards) == brute_force(phones, mobiles, cards)
