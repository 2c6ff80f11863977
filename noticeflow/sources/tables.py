"""The bundle of circulation tables every feed reads.

``read_tables`` points at a folder holding one Parquet dataset per table (``<name>.parquet``, a
file or a directory).  Tables load lazily, on first use, and each load checks the stored schema
against the declared one: a missing column or a column of another type fails that table rather
than producing rows.  Only the footer is read for the check; the rows stay on the executors.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from noticeflow.schema import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


class Tables:
    """Lazy, schema-checked access to the twelve circulation tables.

    ``loader(name)`` returns the stored DataFrame of a table.  Attribute access
    (``tables.checkout``) or ``tables["checkout"]`` returns it projected to the declared columns.
    """

    def __init__(self, loader: Callable[[str], DataFrame], check: bool = True):
        self._loader = loader
        self._check = check
        self._cache: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name}")
        if name not in self._cache:
            stored = self._loader(name)
            declared = SCHEMAS[name]
            if self._check:
                check_schema(name, stored.schema, declared)
            self._cache[name] = stored.select(*[f.name for f in declared.fields])
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def derived(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A lookup computed from these tables, built once per bundle and shared by the queries
        that use it, so a report combining several feeds plans it once."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    def with_derived(self, **frames: DataFrame) -> Tables:
        """The same tables with some derived lookups already supplied (e.g. written once)."""
        out = Tables(self._loader, check=self._check)
        out._cache = dict(self._cache)
        out._derived = {**self._derived, **frames}
        return out

    def replace(self, **frames: DataFrame) -> Tables:
        """The same tables with some replaced, e.g. a stream standing in for a static table."""
        for name in frames:
            if name not in SCHEMAS:
                raise KeyError(f"unknown table {name}")

        def load(name: str) -> DataFrame:
            return frames[name] if name in frames else self[name]

        return Tables(load, check=self._check)

    def names(self) -> tuple[str, ...]:
        return TABLE_NAMES

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame], check: bool = True) -> Tables:
        """Wrap DataFrames already in hand, such as tables staged by another job."""
        return cls(lambda name: frames[name], check=check)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_tables(spark: SparkSession, root: str, check: bool = True) -> Tables:
    """Tables stored as ``<root>/<name>.parquet``."""

    def load(name: str) -> DataFrame:
        return spark.read.parquet(table_path(root, name))

    return Tables(load, check=check)


def read_declared(spark: SparkSession, root: str) -> Tables:
    """Tables read with the declared schema applied by the reader, skipping footer inference.

    No Spark job runs to infer schemas.  A column stored with another type fails when scanned;
    a column missing from the files reads as NULL, so use ``read_tables`` (or a snapshot written
    by ``snapshot_load``) where missing columns must be caught before any row is produced.
    """

    def load(name: str) -> DataFrame:
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))

    return Tables(load, check=False)
