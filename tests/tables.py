"""Small circulation tables built by the tests from Python rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from noticeflow.schema import SCHEMAS, TABLE_NAMES
from noticeflow.sources.tables import Tables, read_tables

AS_OF = dt.datetime(2024, 2, 1, 12, 0, 0)

# Values for columns the tables promise are never null, used when a test leaves them out.
FILLED = {
    "holds": {"placed_gmt": dt.datetime(2024, 1, 10), "is_frozen": False},
    "checkout": {"checkout_gmt": dt.datetime(2024, 1, 1), "renewal_count": 0},
    "patron_record": {"ptype_code": 1},
    "patron_view": {"ptype_code": 1},
    "patron_record_phone": {"display_order": 0},
    "record_metadata": {"creation_date_gmt": dt.datetime(2020, 1, 1)},
    "bib_record_item_record_link": {"items_display_order": 0},
    "subfield": {"field_type_code": "t"},
    "varfield": {"occ_num": 0},
    "varfield_view": {"occ_num": 0},
}


def rows_of(name: str, rows: list) -> list[tuple]:
    """Accept tuples in the declared column order (a prefix of it) or dicts."""
    fields = [f.name for f in SCHEMAS[name].fields]
    out = []
    for row in rows:
        values = dict(FILLED.get(name, {}))
        if isinstance(row, dict):
            values.update(row)
        else:
            values.update(zip(fields, row))
        out.append(tuple(values.get(f) for f in fields))
    return out


def frames(spark: SparkSession, **tables) -> dict:
    return {name: spark.createDataFrame(rows_of(name, tables.get(name, [])), SCHEMAS[name])
            for name in TABLE_NAMES}


def make_tables(spark: SparkSession, **tables) -> Tables:
    return Tables.from_frames(frames(spark, **tables))


def write_tables(spark: SparkSession, root: str, **tables) -> Tables:
    """Write the rows as ``<root>/<table>.parquet`` and read them back as a snapshot folder."""
    for name, df in frames(spark, **tables).items():
        df.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return read_tables(spark, root)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
