"""Reading the circulation tables straight from the library system's database over JDBC.

Each table is read with Spark's partitioned JDBC scan: the rows are split on a numeric column
into ranges fetched by parallel tasks, so no single connection or task moves a whole table.  Record
ids sit in a few narrow bands of a wide space, so equal slices of that space would leave most tasks
empty.  The database therefore counts its rows per band first, and the ranges follow the counts.
Timestamps are read as stored, without zone (``preferTimestampNTZ``); the circulation system
keeps its ``*_gmt`` columns in UTC, which is the library's convention.  Columns are conformed to
the declared schema, so the feeds see the same types whatever the database's column types.
Tables are read independently; stage them with ``snapshot_load`` when a run needs one
consistent picture of a live database.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from noticeflow.schema import SCHEMAS
from noticeflow.sources.tables import SchemaMismatch, Tables

# Column each table is split on for parallel reads.
SPLIT_COLUMNS = {
    "checkout": "id", "holds": "id", "patron_record": "id", "patron_view": "id",
    "patron_record_phone": "patron_record_id", "record_metadata": "id", "item_record": "id",
    "item_record_property": "item_record_id", "bib_record_item_record_link": "item_record_id",
    "subfield": "record_id", "varfield": "record_id", "varfield_view": "record_num",
}


# Bands in which the rows of a table are counted before it is read.
BANDS = 4096


@dataclass(frozen=True)
class JdbcSource:
    url: str
    properties: dict
    schema: str = ""
    num_partitions: int = 64
    fetch_size: int = 10000

    def table(self, name: str) -> str:
        return f"{self.schema}.{name}" if self.schema else name


def conform(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Project to the declared columns and types; a missing column fails the table."""
    have = {c.lower(): c for c in df.columns}
    cols = []
    for field in declared.fields:
        source = have.get(field.name.lower())
        if source is None:
            raise SchemaMismatch(f"missing column {field.name}")
        col = F.col(source)
        if isinstance(field.dataType, T.TimestampNTZType) and isinstance(
                df.schema[source].dataType, T.TimestampType):
            col = F.to_timestamp_ntz(F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
        cols.append(col.cast(field.dataType).alias(field.name))
    return df.select(*cols)


Band = tuple[int, int, int]  # lowest id, highest id, rows


def even_ranges(bands: list[Band], parts: int) -> list[tuple[int, int]]:
    """About ``parts`` id ranges, ends inclusive, with about as many rows each.

    Small neighbouring bands share a range; a large band is cut into equal slices.
    """
    target = max(1, -(-sum(n for _, _, n in bands) // parts))
    ranges: list[tuple[int, int]] = []
    room = 0
    for lo, hi, n in sorted(bands):
        if n <= room:
            ranges[-1] = (ranges[-1][0], hi)
            room -= n
            continue
        slices = min(-(-n // target), hi - lo + 1)
        cuts = [lo + (hi - lo + 1) * k // slices for k in range(slices + 1)]
        ranges += [(a, b - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
        room = target - -(-n // slices)
    return ranges


def _bands(spark: SparkSession, source: JdbcSource, name: str, column: str) -> list[Band]:
    """Rows per band of the column, at most about ``BANDS`` of them."""
    def ask(query: str) -> list:
        return (spark.read.format("jdbc").option("url", source.url).option("query", query)
                .options(**source.properties).load().collect())

    table = source.table(name)
    lo, hi = ask(f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")[0]
    if lo is None:
        return []
    width = (int(hi) - int(lo)) // BANDS + 1
    band = f"FLOOR(({column} - {int(lo)}) / {width})"
    return [(int(a), int(b), int(n)) for a, b, n in ask(
        f"SELECT MIN({column}) AS lo, MAX({column}) AS hi, COUNT(*) AS n FROM {table} "
        f"WHERE {column} IS NOT NULL GROUP BY {band}")]


def read_jdbc_table(spark: SparkSession, source: JdbcSource, name: str,
                    bands: list[Band] | None = None) -> DataFrame:
    column = SPLIT_COLUMNS[name]
    ranges = even_ranges(bands if bands is not None else _bands(spark, source, name, column),
                         source.num_partitions)
    # Rows that arrive outside the counted ids meanwhile, or have none, are read as well.
    edges = [a for a, _ in ranges[1:]]
    tests = [" AND ".join([f"{column} >= {a}"] * (a is not None) + [f"{column} < {b}"] * (b is not None))
             for a, b in zip([None, *edges], [*edges, None], strict=True)]
    where = [f"{test} OR {column} IS NULL" if k == 0 and test else test or "1 = 1"
             for k, test in enumerate(tests)]
    rows = spark.read.jdbc(source.url, source.table(name), predicates=where, properties={
        "fetchsize": str(source.fetch_size), "preferTimestampNTZ": "true", **source.properties})
    return conform(rows, SCHEMAS[name])


def read_jdbc_tables(spark: SparkSession, source: JdbcSource,
                     bands: dict[str, list[Band]] | None = None) -> Tables:
    """The twelve tables from a database, each read lazily on first use."""
    bands = bands or {}
    return Tables(lambda name: read_jdbc_table(spark, source, name, bands.get(name)))
