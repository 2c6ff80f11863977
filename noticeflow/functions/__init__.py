"""Column expressions and predicates shared by the feeds; all built-in Spark functions."""

from noticeflow.functions.columns import (
    clean_barcode, clean_title, days_late, local_date, money, notice_date, ntz, phone_digits,
    record_no, zero_as_null,
)
from noticeflow.functions.predicates import (
    as_of_date, day_window, due_days_at_least, due_days_between, local_midnight_utc, prefers,
    settled,
)

__all__ = [
    "as_of_date", "clean_barcode", "clean_title", "day_window", "days_late", "due_days_at_least",
    "due_days_between", "local_date", "local_midnight_utc", "money",
    "notice_date", "ntz", "phone_digits", "prefers", "record_no", "settled", "zero_as_null",
]
