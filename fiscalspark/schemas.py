"""Declared schemas of the ledger tables and of the journal output.

Tables are always read with these schemas: no inference, so a file with a
drifting type fails loudly instead of changing results.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()
S = T.StringType()
L = T.LongType()
I = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AUDIT = (("created_by", L), ("created_on", TS), ("updated_by", L), ("updated_on", TS))

TABLES: dict[str, T.StructType] = {
    "reservation": _struct(
        ("id", L), ("budget_year", I), ("department_id", S), ("cost_center_id", S),
        ("source_id", S), ("transfer_no", S), ("transfer_date", TS), ("region", S),
        ("interface_round", I), ("reserved_type", S), *AUDIT),
    "reservation_category": _struct(
        ("id", L), ("reservation_id", L), ("budget_year", I), ("category_id", L),
        ("plan_id", I), ("product_id", I), ("activity_id", S), ("budget_code", S),
        ("reserved_amount", MONEY), *AUDIT),
    "reservation_item": _struct(
        ("id", L), ("reservation_id", L), ("bank_row_id", L), ("budget_year", I),
        ("transfer_no", S), ("book_number", S), ("description", S), ("account_code", S),
        ("category_code", S), ("activity_id", S), ("product_id", I), ("plan_id", I),
        ("po_amount", MONEY), ("pr_amount", MONEY), ("balance_amount", MONEY),
        ("status_id", S), ("reserved_type", S), *AUDIT),
    "reservation_bank": _struct(
        ("id", L), ("reservation_id", L), ("giver_account_id", L), ("receiver_account_id", L)),
    "batch_registry": _struct(
        ("round_no", S), ("interface_type", S), ("batch_name", S), ("lot_id", L)),
    "bank_account": _struct(("id", L), ("cash_account", S), ("account_name", S)),
    "category": _struct(("id", L), ("name", S)),
    "expense_rule": _struct(
        ("category_id", L), ("expense_type", S), ("account_no", S), ("sub_account_no", S)),
    "system_config": _struct(("config_key", S), ("config_value", S)),
    "fund_lot": _struct(
        ("id", L), ("period_id", L), ("reservation_category_id", L), ("lot_type", S),
        ("status", S), ("department_id", S), ("cost_center_id", S), ("budget_year", I),
        ("category_id", L), ("plan_id", I), ("product_id", I), ("activity_id", S),
        ("source_id", S), ("allocated", MONEY), ("received", MONEY), ("transferred", MONEY),
        ("reserved", MONEY), ("refunded", MONEY), ("balance", MONEY), *AUDIT),
    "fund_movement": _struct(
        ("movement_id", L), ("doc_id", L), ("doc_kind", S), ("status", S), ("budget_year", I),
        ("period_id", L), ("round_no", I), ("quarter", I), ("unit_code", S), ("region", S),
        ("department_id", S), ("cost_center_id", S), ("category_id", L), ("plan_id", I),
        ("product_id", I), ("activity_id", S), ("source_id", S), ("budget_code", S),
        ("lot_id", L), ("to_lot_id", L), ("ref_movement_id", L), ("giver_account_id", L),
        ("receiver_account_id", L), ("amount", MONEY), ("released_amount", MONEY),
        ("doc_date", TS), ("description", S), ("created_by", L), ("created_on", TS)),
    "budget_request": _struct(
        ("id", L), ("budget_year", I), ("form_type", I), ("request_code", S),
        ("request_type", I), ("status", S), ("category_id", L), ("plan_id", I),
        ("product_id", I), ("activity_id", S), ("source_id", S), ("budget_code", S),
        ("is_dummy", T.BooleanType()), ("description", S), ("amount", MONEY),
        ("request", MONEY), ("original_request", MONEY), ("withheld", MONEY),
        ("amendment_request", MONEY), ("total_request", MONEY), ("allocated", MONEY),
        ("amended", MONEY), *AUDIT),
}

#: The tables that a snapshot of the ledger copies; the others are kept beside it.
LEDGER_TABLES = tuple(TABLES)

TABLES |= {
    "budget_code": _struct(
        ("id", L), ("budget_year", I), ("product_id", I), ("activity_id", S), ("category_id", L), ("source_id", S), ("code", S)),
    "attachment": _struct(
        ("id", L), ("reference_table", S), ("reference_id", L), ("sequence", I), ("file_name", S), ("extension", S),
        ("file_size", L), ("created_by", L), ("created_on", TS)),
    "attachment_upload": _struct(
        ("id", L), ("reference_table", S), ("reference_id", L), ("file_name", S), ("content", T.BinaryType()),
        ("created_by", L), ("created_on", TS)),
}

# The pool a lot or a fund document belongs to.
POOL = ("department_id", "cost_center_id", "budget_year", "category_id")

# Journal output contract: the 43 columns of the central carry-forward view, in order.
JOURNAL = _struct(
    ("web_batch_no", S), ("user_je_source_name", S), ("reference4", S), ("reference5", S),
    ("ledger_id", S), ("user_je_category_name", S), ("transfer_date", S),
    ("default_effective_date", S), ("actual_flag", S), ("budget_encumbrance_name", S),
    ("currency_code", S), ("attribute3", S), ("attribute4", S), ("line_number", I),
    ("segment1", S), ("segment2", S), ("segment3", I), ("segment4", S), ("segment5", S),
    ("segment6", S), ("segment7", S), ("segment8", S), ("segment9", S), ("segment10", S),
    ("segment11", S), ("segment12", S), ("segment13", S),
    ("entered_dr", MONEY), ("accounted_dr", MONEY), ("entered_cr", MONEY), ("accounted_cr", MONEY),
    ("reference1", S), ("created_by", L), ("last_updated_by", L), ("creation_date", TS),
    ("last_update_date", TS), ("reference10", S), ("encumbrance_type", S), ("transferno", S),
    ("receipient_account", S), ("sender_account", S), ("type", S), ("transfertype", S))

JOURNAL_COLUMNS = [f.name for f in JOURNAL.fields]
# The regional view has no encumbrance_type; later columns move up one.
REGIONAL_JOURNAL_COLUMNS = [c for c in JOURNAL_COLUMNS if c != "encumbrance_type"]
