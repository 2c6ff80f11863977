"""Hold queues, renewals, failing contacts, odd days and duplicate records, by hand or by brute force."""

import datetime as dt
import random

import pytest

from noticeflow import schema as S
from noticeflow.operators import deliveries, duplicates, queues
from tests.tables import AS_OF, make_tables, ts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def hold(k, record, **more):
    return {"id": k, "patron_record_id": 100 + k, "record_id": record, "status": "0",
            "placed_gmt": ts("2024-01-10") + dt.timedelta(hours=k)} | more


def test_places_in_the_queue(spark):
    t = make_tables(spark, holds=[
        hold(1, 21), hold(40, 21, placed_gmt=ts("2024-01-02")), hold(3, 21, is_frozen=True), hold(4, 21, status="i"),
        hold(5, 21, expires_gmt=AS_OF), hold(6, 21), hold(7, 11), hold(8, 21, placed_gmt=ts("2024-01-02"))])
    assert rows(queues.hold_queue_positions(t, AS_OF)) == [
        (1, 101, 21, 3, 4), (40, 140, 21, 2, 4), (6, 106, 21, 4, 4), (7, 107, 11, 1, 1), (8, 108, 21, 1, 4)]


def test_loans_that_must_come_back(spark):
    def loan(item, due):
        return {"id": item, "patron_record_id": 1, "item_record_id": item, "due_gmt": ts(due)}

    t = make_tables(
        spark,
        checkout=[loan(11, "2024-02-02 10:00:00"), loan(12, "2024-02-02 09:00:00"), loan(13, "2024-02-03"),
                  loan(14, "2024-01-20"), loan(15, "2024-02-01 08:00:00"), loan(17, "2024-02-20"),
                  loan(18, "2024-02-03 23:00:00")],
        item_record=[(k, "-") for k in range(11, 19)],
        bib_record_item_record_link=[(21, k, 0) for k in (11, 12, 13, 14, 17)] + [(22, 15, 0), (22, 16, 0)],
        # The hold on bib 22 gets item 16 from the shelf.  One hold on bib 21 counts, and one on item 13.
        holds=[hold(1, 21), hold(2, 21, is_frozen=True), hold(3, 22), hold(4, 13)])
    assert rows(queues.renewal_decisions(t, AS_OF)) == [
        (11, 1, 11, True), (12, 1, 12, False), (13, 1, 13, False), (15, 1, 15, True), (18, 1, 18, True)]


def sent(spark, *notices):
    """Made-up log rows: (sent_gmt, channel, patron, outcome)."""
    return spark.createDataFrame([(k, ts(at), "holds", channel, patron, 11, None, outcome)
                                  for k, (at, channel, patron, outcome) in enumerate(notices)], S.SENT_NOTICES)


def test_contacts_to_repair(spark):
    t = make_tables(spark, patron_view=[(1, 101, "PB1")], patron_record_phone=[
        (1, 1, "555-0102"), (1, 2, "(555) 0101"), (1, 3, "none"), (2, 2, "555 0103"), (2, 2, "5550103")],
        varfield_view=[(101, "p", "o", None, 0, "555 0101"), (101, "b", "o", None, 0, "555 0199")])
    log = sent(spark, ("2024-01-10 10:00:00", "sms", 1, "failed"), ("2024-01-11 10:00:00", "sms", 1, "delivered"),
               ("2024-01-11 11:00:00", "sms", 1, "failed"), ("2024-01-11 12:00:00", "sms", 1, "failed"),
               ("2024-01-12 10:00:00", "sms", 1, "failed"), ("2024-01-12 10:00:00", "voice", 1, "failed"),
               ("2024-01-12 10:00:00", "voice", 2, "failed"), ("2024-01-13 10:00:00", "voice", 2, "failed"),
               ("2024-01-14 10:00:00", "voice", 2, None), ("2024-01-12 10:00:00", None, 3, "failed"),
               ("2024-01-13 10:00:00", None, 3, "failed"))
    assert rows(deliveries.contact_repair_list(t, log)) == [
        (1, "sms", 2, ts("2024-01-11 10:00:00"), ["5550101"], ["5550102"]),
        (2, "voice", 2, None, [], ["5550103"])]


def test_unusual_days(spark):
    per_day = {1: 10, 2: 11, 3: 9, 4: 10, 5: 0, 6: 12, 7: 40, 8: 10, 9: 16}
    log = sent(spark, *[(f"2024-01-{day:02} 08:00:00", "sms", 1, None) for day, n in per_day.items()
                        for _ in range(n)])
    # Usually 10, mostly 1 off: the day without notices and those with 16 and 40 stand out.
    assert [(r[1].day, *r[2:]) for r in rows(deliveries.unusual_notice_days(log))] == [
        (5, 0, 10.0, 1.0), (7, 40, 10.0, 1.0), (9, 16, 10.0, 1.0)]
    assert deliveries.unusual_notice_days(log.limit(0)).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_duplicate_records_equal_those_of_all_pairs(spark, seed):
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(14)]
    sets = {k: set(draw.sample(words, draw.randrange(1, 12))) for k in range(1, 150)}
    group = {k: k for k in sets}
    for _ in range(8):
        for a, x in sets.items():
            for b, y in sets.items():
                if 5 * len(x & y) >= 4 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    members = {k: [m for m in group if group[m] == group[k]] for k in group}
    t = make_tables(spark, holds=[hold(1, 1), hold(2, 1), hold(3, 1, status="t")], subfield=[
        {"record_id": k, "marc_tag": "245", "tag": "a", "content": " ".join(draw.sample(sorted(s), len(s)))}
        for k, s in sets.items()])
    want = [(k, group[k], 2 if k == 1 else 0) for k in group if len(members[k]) > 1]
    assert rows(duplicates.duplicate_bibs(t)) == sorted(want, key=repr) and want


@pytest.mark.parametrize("percent", [80, 60, 35])
def test_short_and_long_word_sets_are_linked_like_all_pairs(spark, percent):
    draw = random.Random(percent)
    words = [f"w{k}" for k in range(60)]
    sets = {frozenset(draw.sample(words, draw.randrange(1, 26))) for _ in range(25)}
    while len(sets) < 160:  # near copies
        sets.add(draw.choice(sorted(sets, key=sorted)) ^ set(draw.sample(words, draw.randrange(1, 4))))
    sets = dict(enumerate(sorted((s for s in sets if s), key=sorted)))

    def groups(links):
        group = {k: k for k in sets}
        for _ in sets:
            before = dict(group)
            for a, b in links:
                group[a] = group[b] = min(group[a], group[b])
            if group == before:
                return group

    match = {(a, b) for a, x in sets.items() for b, y in sets.items()
             if a != b and 100 * len(x & y) >= percent * len(x | y)}
    links = duplicates.matching_sets(spark.createDataFrame(
        [(k, sorted(s)) for k, s in sets.items()], "node long, words array<string>"), percent).collect()
    assert {tuple(link) for link in links} <= match and groups(links) == groups(match)
    assert any(len(sets[a]) > 14 for a, _ in match)


def test_links_of_a_long_series_grow_with_its_volumes_not_with_their_pairs(spark):
    title = [f"w{k}" for k in range(9)]
    volumes = spark.createDataFrame([(k, [*title, f"volume{k}"]) for k in range(300)],
                                    "node long, words array<string>")
    assert duplicates.matching_sets(volumes, 80).count() == 299


def test_what_a_record_is_compared_by(spark):
    def title(record, content, tag="a", marc="245"):
        return {"record_id": record, "marc_tag": marc, "tag": tag, "content": content}

    t = make_tables(
        spark, subfield=[title(1, "The TIDE /"), title(1, "Moss, A.", marc="100"), title(2, "Moss: the"), title(2, "ａ", "b"),
                         title(2, "tide", "b"), title(3, "Café"), title(4, "Cafe"), title(5, None),
                         title(6, "..."), title(7, "***"), title(8, "a summary", marc="520")],
        varfield=[{"record_id": 5, "varfield_type_code": "t", "field_content": "CAFÉ"},
                  {"record_id": 4, "varfield_type_code": "t", "field_content": "Café"}])
    assert rows(duplicates.duplicate_bibs(t)) == [(1, 1, 0), (2, 1, 0), (3, 3, 0), (5, 3, 0)]
