"""noticeflow: patron notification feeds from library circulation tables, on Spark.

The library turns a circulation snapshot (patrons, items, bibs, loans and holds) into the
notice feeds a patron-messaging service consumes: holds ready for pickup, overdue loans,
courtesy (renewal) reminders and text/voice contact lists, plus the monitoring and data
quality reports built on the same operators.  Every step is a DataFrame transformation, so the
work runs on the executors and Catalyst chooses the physical plan.
"""

from noticeflow.sources.tables import Tables, read_tables

__all__ = ["Tables", "read_tables"]
