"""Every query with a plain-SQL statement gives the same rows as DuckDB running it."""

import os

import pytest

from noticeflow import jobs
from noticeflow.oracle import oracle_statements
from tests.compare import assert_same, duck

STATEMENTS = oracle_statements()
CORE = ["sms_patrons", "sms_patrons_strict", "voice_patrons", "hold_counts_exact",
        "referential_integrity", "barcode_disagreement", "hold_expiry_notices", "co_borrowed_titles",
        "notice_bursts_stream"]


@pytest.fixture(scope="module")
def small(data_dir):
    root = os.path.join(data_dir, "sf0.001")
    return root, duck(root)


@pytest.fixture(scope="module")
def odd(data_dir):
    """The small copy with nulls, repeated rows and repeated keys, beside the snapshots."""
    root = os.path.join(data_dir, "odd")
    if not os.path.isdir(root):
        pytest.skip("no dirty copy of the tables beside the snapshots")
    return root, duck(root)


def test_every_statement_names_a_job():
    assert STATEMENTS
    for name in STATEMENTS:
        assert hasattr(jobs, name), name


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_on_smallest_snapshot(spark, small, name):
    root, con = small
    assert_same(getattr(jobs, name)(spark, root).collect(), con.execute(STATEMENTS[name]).fetchall())
