"""Column expressions shared by the jobs. All are native Spark expressions."""

from fiscalspark.functions.codes import (
    compose_account_code,
    pad_code,
    plan_segment,
    split_account_code,
    token_at,
)
from fiscalspark.functions.dates import batch_stamp, effective_date, format_date, short_year
from fiscalspark.functions.text import blank_to_null, concat_text, first_present, is_blank, row_hash

__all__ = [
    "batch_stamp", "blank_to_null", "compose_account_code", "concat_text", "effective_date",
    "first_present", "format_date", "is_blank", "pad_code", "plan_segment", "row_hash", "short_year",
    "split_account_code", "token_at",
]
