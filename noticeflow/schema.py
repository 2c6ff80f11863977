"""Declared schemas of the twelve circulation tables and the fixed vocabulary of the feeds.

Patrons, items and bibs share one BIGINT id space; ``record_metadata`` gives each id its type
letter and public record number.  Timestamps are UTC wall-clock values held as TIMESTAMP_NTZ,
so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
_TS = T.TimestampNTZType()
MONEY_IN = T.DecimalType(30, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "checkout": _struct(
        ("id", _L), ("patron_record_id", _L), ("item_record_id", _L), ("checkout_gmt", _TS),
        ("due_gmt", _TS), ("loanrule_code_num", _I), ("renewal_count", _I)),
    "holds": _struct(
        ("id", _L), ("patron_record_id", _L), ("record_id", _L), ("placed_gmt", _TS),
        ("status", _S), ("pickup_location_code", _S), ("is_frozen", _B), ("expires_gmt", _TS)),
    "patron_record": _struct(
        ("id", _L), ("ptype_code", _I), ("home_library_code", _S), ("owed_amt", MONEY_IN),
        ("expiration_date_gmt", _TS)),
    "patron_view": _struct(
        ("id", _L), ("record_num", _I), ("barcode", _S), ("ptype_code", _I),
        ("home_library_code", _S)),
    "patron_record_phone": _struct(
        ("patron_record_id", _L), ("patron_record_phone_type_id", _I), ("phone_number", _S),
        ("display_order", _I)),
    "record_metadata": _struct(
        ("id", _L), ("record_type_code", _S), ("record_num", _I), ("creation_date_gmt", _TS),
        ("record_last_updated_gmt", _TS), ("deletion_date_gmt", _TS)),
    "item_record": _struct(
        ("id", _L), ("item_status_code", _S), ("itype_code_num", _I), ("location_code", _S)),
    "item_record_property": _struct(
        ("item_record_id", _L), ("barcode", _S), ("call_number", _S)),
    "bib_record_item_record_link": _struct(
        ("bib_record_id", _L), ("item_record_id", _L), ("bibs_display_order", _I),
        ("items_display_order", _I)),
    "subfield": _struct(
        ("record_id", _L), ("marc_tag", _S), ("tag", _S), ("field_type_code", _S),
        ("content", _S)),
    "varfield": _struct(
        ("record_id", _L), ("varfield_type_code", _S), ("marc_tag", _S), ("occ_num", _I),
        ("field_content", _S)),
    "varfield_view": _struct(
        ("record_num", _I), ("record_type_code", _S), ("varfield_type_code", _S),
        ("marc_tag", _S), ("occ_num", _I), ("field_content", _S)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Log of the notices that went out, kept beside the circulation tables.
SENT_NOTICES = _struct(
    ("id", _L), ("sent_gmt", _TS), ("feed", _S), ("channel", _S), ("patron_record_id", _L),
    ("item_record_id", _L), ("due_gmt", _TS), ("outcome", _S))

# Columns that identify a row; a row with any of them null cannot be joined and is quarantined.
ID_COLUMNS: dict[str, tuple[str, ...]] = {
    "checkout": ("id",),
    "holds": ("id",),
    "patron_record": ("id",),
    "item_record": ("id",),
    "record_metadata": ("id",),
    "item_record_property": ("item_record_id",),
    "bib_record_item_record_link": ("item_record_id", "bib_record_id"),
    "subfield": ("record_id",),
    "varfield": ("record_id",),
    "patron_view": ("id",),
    "varfield_view": ("record_num",),
    "patron_record_phone": ("patron_record_id",),
}

# Record type letters of record_metadata.record_type_code.
PATRON, ITEM, BIB = "p", "i", "b"

# Item status codes meaning the copy waits for its requester: on the hold shelf, received for a hold.
ON_HOLD_SHELF = "!"
READY_ITEM_STATUSES = ("!", "#")
# Hold status codes that may be notified; only '0' counts as a waiting hold on an item.
NOTIFIABLE_HOLD_STATUSES = ("b", "i", "0")
WAITING = "0"

# varfield_type_code values: title, item barcode, mobile number, notice preference.
VF_TITLE, VF_BARCODE, VF_MOBILE, VF_PREFERENCE = "t", "b", "o", "e"
# MARC main title: tag 245, subfield a.
MARC_TITLE_TAG, MARC_TITLE_SUBFIELD = "245", "a"
# Preference values: text message, phone call (exactly one letter, either case).
SMS_CODES = ("t", "T")
VOICE_CODES = ("p", "P")
# Phone type used for voice calls.
PRIMARY_PHONE_TYPE = 1

# Header names written as the first line of each feed file.
HOLD_HEADER = ("title", "last_update", "item_no", "patron_no", "pickup_location")
LOAN_HEADER = ("patron_no", "item_barcode", "title", "due_date", "item_no", "money_owed",
               "loan_rule", "item_holds", "bib_holds", "renewals", "bib_no")
CONTACT_HEADER = ("phone", "barcode")

HOLD_COLUMNS = HOLD_HEADER
READY_HOLD_COLUMNS = HOLD_HEADER + ("item_barcode",)
LOAN_COLUMNS = LOAN_HEADER
CONTACT_COLUMNS = ("phone_number", "barcode")
