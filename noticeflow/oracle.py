"""Reference SQL kept beside the query code, used to test the Spark plans.

Some queries have a plain-SQL statement of their result, written the obvious way (row-by-row
joins, date subtraction) in DuckDB's dialect over the tables registered as views under their
names, at the jobs' as-of instant.  Each lives in ``<name>.sql`` next to the module computing
``<name>``.  The Spark plans are written differently (pre-aggregated counts, pushed-down
timestamp ranges); agreeing with the plain statement checks those rewrites.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("noticeflow.operators", "noticeflow.plans", "noticeflow.sources",
            "noticeflow.streaming")


def oracle_statements() -> dict[str, str]:
    out: dict[str, str] = {}
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
