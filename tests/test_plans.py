"""Plan shape: filters reach the scan, no Python in the hot path, no Cartesian products."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from noticeflow import jobs
from noticeflow.operators import loans
from noticeflow.sources.tables import Tables, read_declared
from tests.tables import AS_OF, frames

PLAIN = ["overdue_window", "overdue_weekly", "renewal_window", "holds_ready", "holds_on_shelf",
         "sms_patrons", "voice_patrons", "hold_status_summary", "top_held_titles",
         "barcode_disagreement", "notice_reach", "due_calendar"]


@pytest.fixture(autouse=True)
def full_metadata(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN)
def test_no_python_and_no_cartesian(spark, data_dir, name):
    plan = physical(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"):
        assert bad not in plan


@pytest.mark.parametrize("name", ["overdue_window", "renewal_exact", "overdue_weekly",
                                  "due_calendar"])
def test_due_date_range_reaches_the_scan(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    scans = [line for line in physical(df).splitlines() if "checkout.parquet" in line]
    assert scans and all("due_gmt" in s and "PushedFilters" in s for s in scans)
    assert all("LessThan(due_gmt" in s or "LessThanOrEqual(due_gmt" in s for s in scans)


def test_settled_filter_reaches_the_scan(spark, data_dir):
    df = jobs.holds_ready(spark, os.path.join(data_dir, "sf0.001"))
    scans = [line for line in physical(df).splitlines() if "record_metadata.parquet" in line
             and "record_last_updated_gmt" in line]
    assert scans and all("LessThan(record_last_updated_gmt" in s for s in scans)


def test_holds_are_counted_before_any_join(spark, data_dir):
    from noticeflow.operators.holdcounts import record_hold_counts
    t = read_declared(spark, os.path.join(data_dir, "sf0.001"))
    for exact in (False, True):
        plan = record_hold_counts(t, exact)._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and plan.count("FileScan") == 1


@pytest.fixture()
def no_broadcasts(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.maxPlanStringLength": "10000000",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def shuffles_above(plan, table):
    """Keys of the shuffles that the rows of a table go through, from the scan up."""
    lines = plan.splitlines()
    at = next(k for k, line in enumerate(lines) if f"/{table}.parquet" in line and "patron_record_id" in line)
    depth, keys = len(lines[at]), []
    for line in reversed(lines[:at + 1]):
        own = len(line) - len(line.lstrip(" :+-"))
        if own < depth:
            depth = own
            if "Exchange hashpartitioning(" in line:
                keys.append(line.split("hashpartitioning(")[1].split("#")[0])
    return keys


@pytest.mark.parametrize("name, table", [
    ("overdue_window", "checkout"), ("renewal_exact", "checkout"), ("overdue_weekly", "checkout"),
    ("holds_ready", "holds"), ("holds_on_shelf", "holds")])
def test_notices_are_shuffled_once_for_each_key(spark, data_dir, no_broadcasts, name, table):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        keys = shuffles_above(physical(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))), table)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    joined = [k for k in keys if k.endswith("record_id")]
    assert sorted(joined) == ["bib_record_id", "item_record_id", "patron_record_id"]


def test_a_card_with_most_loans_is_split(spark, no_broadcasts):
    n = 30_000
    due = F.lit(dt.datetime(2024, 1, 25)).cast("timestamp_ntz")
    ids = spark.range(n)
    people = ids.where("id < 2000")
    own = {
        "checkout": ids.select("id", F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id") % 2000).alias(
            "patron_record_id"), (F.col("id") + 10**6).alias("item_record_id"), due.alias("checkout_gmt"),
            due.alias("due_gmt"), F.lit(1).alias("loanrule_code_num"), F.lit(0).alias("renewal_count")),
        "patron_record": people.select("id", F.lit(1).alias("ptype_code"), F.lit(0).alias("owed_amt")),
        "record_metadata": people.selectExpr("id", "'p' AS record_type_code", "int(id) AS record_num").unionByName(
            ids.selectExpr("id + 1000000 AS id", "'i' AS record_type_code", "int(id) AS record_num")),
        "item_record": ids.selectExpr("id + 1000000 AS id", "'-' AS item_status_code"),
        "varfield": ids.selectExpr("id + 1000000 AS record_id", "'b' AS varfield_type_code",
                                   "string(id) AS field_content", "string(null) AS marc_tag"),
        "bib_record_item_record_link": ids.selectExpr(
            "id + 1000000 AS item_record_id", "id % 500 + 5000000 AS bib_record_id", "0 AS bibs_display_order")}
    tables = Tables.from_frames({name: empty.unionByName(own[name], allowMissingColumns=True)
                                 if name in own else empty for name, empty in frames(spark).items()},
                                check=False)
    found = loans.overdue_window(tables, AS_OF, ordered=False)
    assert len(found.collect()) == n
    assert "SortMergeJoin(skew=true)" in physical(found)
