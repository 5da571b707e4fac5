"""Journals of fund documents: receipts, supplementary receipts, allocation
transfers, returns, plan allocations and budget-code changes, and the union of
every kind into one interface table.

Each journal is one projection of its document lines (once per movement id)
joined to the fixed-size expense-rule lookup, with a ``profile`` of segment
rules per kind. Line numbers are per document, by movement id and rule.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark import settings
from fiscalspark.functions import concat_text, format_date, pad_code, plan_segment, short_year
from fiscalspark.operators.joins import maybe_broadcast
from fiscalspark.operators.journal import (
    common_values,
    count_lines_before,
    join_bank_roles,
    join_config,
    join_expense_rules,
    journal_select,
    rule_line_number,
)
from fiscalspark.operators.movements import of_kind, once_per_movement
from fiscalspark.operators.numbering import id_chunk
from fiscalspark.plans.codes import with_budget_codes
from fiscalspark.schemas import JOURNAL_COLUMNS


def _stamp(as_of: dt.datetime, pattern: str = "yyyyMMddHHmmss") -> Column:
    return F.date_format(F.lit(as_of).cast("timestamp_ntz"), pattern)


def _document_lines(movements: DataFrame, statuses: Mapping[str, str | None], rules: DataFrame,
                    config: DataFrame) -> DataFrame:
    """Numbered lines of the kinds of document that ``statuses`` names, each in its status (``None``: in any)."""
    m = of_kind(movements, *statuses)
    if None not in statuses.values():
        m = m.where(F.col("status") == _by_kind({kind: {"status": F.lit(status)} for kind, status in statuses.items()})["status"])
    m = once_per_movement(m, "doc_kind")
    m = count_lines_before(m, rules, ["doc_kind", "doc_id"], ["movement_id"], id_chunk("movement_id"))
    m = join_expense_rules(m, rules, "category_id").withColumn("line_number", rule_line_number())
    m = join_config(m, config, settings.LEDGER_KEY, "ledger_id")
    return join_config(m, config, settings.FINAL_BUDGET_KEY, "final_budget_name")


def _by_kind(profiles: Mapping[str, Mapping[str, Column]]) -> dict[str, Column]:
    """Every column of the ``profiles``, with the value that the line's kind of document has there."""
    names = dict.fromkeys(name for values in profiles.values() for name in values)
    return {name: F.coalesce(*[F.when(F.col("doc_kind") == kind, values[name]) for kind, values in profiles.items() if name in values])
            for name in names}


def _movement_values(as_of: dt.datetime) -> dict[str, Column]:
    """Columns that every kind of document fills alike."""
    batch = concat_text("BUDGET_WD_", F.col("budget_year"), "_", _stamp(as_of))
    return {
        **common_values(),
        "web_batch_no": batch, "reference1": batch,
        "reference4": concat_text(F.col("doc_kind"), " ", F.col("doc_id")),
        "reference5": concat_text(F.col("doc_kind"), " ", F.col("doc_id")),
        "ledger_id": F.col("ledger_id"),
        "transfer_date": format_date("doc_date"),
        "default_effective_date": F.upper(F.date_format(F.col("doc_date"), "yyyy-MMM-dd")),
        "attribute4": F.col("doc_id").cast("string"),
        "line_number": F.col("line_number"),
        "segment3": short_year("budget_year"),
        "segment8": F.col("expense_type"),
        "segment10": F.col("account_no"),
        "segment11": F.col("sub_account_no"),
        "entered_dr": F.col("amount"),
        "accounted_dr": F.col("amount"),
        "created_by": F.col("created_by"),
        "creation_date": F.col("created_on"),
        "reference10": F.col("description"),
        "transferno": F.coalesce(F.col("round_no").cast("string"), F.col("doc_id").cast("string")),
    }


def _receipt_values(supplementary: bool = False) -> dict[str, Column]:
    return {
        "actual_flag": F.lit("B"),
        "budget_encumbrance_name": F.col("final_budget_name"),
        "segment1": F.lit(settings.CENTRAL_DEPARTMENT),
        "segment2": F.lit(settings.SUPPLEMENTARY_COST_CENTER if supplementary else settings.CENTRAL_COST_CENTER),
        "segment4": F.col("source_id"),
        "segment5": plan_segment("plan_id"),
        "segment6": pad_code("product_id", 5),
        "segment7": F.lpad(F.coalesce(F.col("activity_id"), F.lit("0")), 5, "0"),
        "segment9": F.coalesce(F.col("budget_code"), F.lit(settings.ZERO_BUDGET_CODE)),
        "type": F.lit("I"),
        "transfertype": F.lit(settings.TRANSFER_TYPE_RECEIPT_EXTRA if supplementary else settings.TRANSFER_TYPE_RECEIPT),
    }


def _transfer_values() -> dict[str, Column]:
    return {
        "user_je_category_name": F.lit(settings.TRANSFER_CATEGORY),
        "actual_flag": F.lit("E"),
        "segment1": F.lit(settings.CENTRAL_DEPARTMENT),
        "segment2": F.lit(settings.CENTRAL_COST_CENTER),
        "segment4": F.col("source_id"),
        "segment5": F.when(F.col("plan_id").isNotNull(), pad_code("plan_id", 5)),
        "segment6": F.col("product_id").cast("string"),
        "segment7": F.col("activity_id"),
        "segment9": F.col("budget_code"),
        "encumbrance_type": F.lit(settings.ENCUMBRANCE_LABEL),
        "receipient_account": F.col("receiver_cash"),
        "sender_account": F.col("giver_cash"),
        "type": F.lit("O"),
        "transfertype": F.lit(settings.TRANSFER_TYPE_TRANSFER),
    }


def _return_values() -> dict[str, Column]:
    return {
        "user_je_category_name": F.lit(settings.RETURN_CATEGORY),
        "actual_flag": F.lit("E"),
        "segment1": F.col("department_id"),
        "segment2": F.col("cost_center_id"),
        "segment4": F.coalesce(F.col("source_id"), F.lit(settings.DEFAULT_RETURN_SOURCE)),
        "segment5": plan_segment("plan_id"),
        "segment6": F.when(F.col("product_id").isNotNull(), pad_code("product_id", 5))
        .otherwise(F.lit(settings.ZERO_CODE5)),
        "segment7": F.coalesce(F.col("activity_id"), F.lit(settings.ZERO_CODE5)),
        "segment9": F.col("budget_code"),
        "encumbrance_type": F.lit(settings.ENCUMBRANCE_LABEL),
        "type": F.lit("O"),
        "transfertype": F.lit(settings.TRANSFER_TYPE_RETURN),
    }


def receipt_journal(movements: DataFrame, rules: DataFrame, config: DataFrame, codes: DataFrame,
                    as_of: dt.datetime = settings.DEFAULT_AS_OF, supplementary: bool = False) -> DataFrame:
    """One debit per pending receipt line and expense rule, under the final-budget name.

    Segment 9 is the budget code that the ledger keeps for the line's coding, or zeros.
    The supplementary profile has codes and a cost centre (segment 2) of its own.
    """
    kind = "RECEIPT_EXTRA" if supplementary else "RECEIPT"
    m = _document_lines(movements, {kind: settings.RECEIPT_PENDING}, rules, config)
    m = with_budget_codes(m, codes, supplementary)
    return journal_select(m, {**_movement_values(as_of), **_receipt_values(supplementary)})


def allocation_transfer_journal(movements: DataFrame, rules: DataFrame, accounts: DataFrame, config: DataFrame,
                                as_of: dt.datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Debits each transferred line on the encumbrance side when a transfer is confirmed.

    The line's own plan wins over the rule (segment 5).
    """
    m = _document_lines(movements, {"TRANSFER": settings.SAVED}, rules, config)
    m = join_bank_roles(m, accounts, "giver_account_id", "receiver_account_id")
    return journal_select(m, {**_movement_values(as_of), **_transfer_values()})


def return_journal(movements: DataFrame, rules: DataFrame, config: DataFrame,
                   as_of: dt.datetime = settings.DEFAULT_AS_OF, status: str | None = settings.SAVED) -> DataFrame:
    """Debits each returned line on the giver's account, transfer type RETURN.

    By default the saved lines are journalled; ``status=None`` takes every line given.
    """
    m = _document_lines(movements, {"RETURN": status}, rules, config)
    return journal_select(m, {**_movement_values(as_of), **_return_values()})


def document_journal(movements: DataFrame, rules: DataFrame, accounts: DataFrame, config: DataFrame, codes: DataFrame,
                     as_of: dt.datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """The journal lines of all pending receipts, supplementary receipts, transfers and returns.

    The lines are those of the four journals above. All kinds are numbered and joined
    together, so that the movements are not read again for each.
    """
    m = _document_lines(movements, {"RECEIPT": settings.RECEIPT_PENDING, "RECEIPT_EXTRA": settings.RECEIPT_PENDING,
                                    "TRANSFER": settings.SAVED, "RETURN": settings.SAVED}, rules, config)
    m = join_bank_roles(m, accounts, "giver_account_id", "receiver_account_id")
    # Transfers and returns keep the code that they carry.
    m = with_budget_codes(m.withColumn("own_code", F.col("budget_code")), codes, F.col("doc_kind") == "RECEIPT_EXTRA")
    m = m.withColumn("budget_code", F.when(F.col("doc_kind").isin("TRANSFER", "RETURN"), F.col("own_code")).otherwise(F.col("budget_code")))
    profiles = {"RECEIPT": _receipt_values(), "RECEIPT_EXTRA": _receipt_values(supplementary=True),
                "TRANSFER": _transfer_values(), "RETURN": _return_values()}
    return journal_select(m, {**_movement_values(as_of), **_by_kind(profiles)})


def plan_lines_to_post(requests: DataFrame, year: int, form_type: int) -> DataFrame:
    """Request lines of the plan being confirmed that carry an allocation to post."""
    amt = F.coalesce(F.col("allocated"), F.lit(0)) + F.coalesce(F.col("amended"), F.lit(0))
    return (requests.where((F.col("budget_year") == F.lit(year)) & (F.col("form_type") == F.lit(form_type))
                           & (F.col("status") == F.lit(settings.PLAN_DRAFT))
                           & (F.col("request_type").isNull() | (F.col("request_type") != F.lit(2)))
                           & ~F.coalesce(F.col("is_dummy"), F.lit(False)))
            .withColumn("post_amount", amt.cast("decimal(18,2)"))
            .where(F.col("post_amount") != 0))


def plan_allocation_journal(requests: DataFrame, rules: DataFrame, categories: DataFrame, config: DataFrame,
                            year: int, form_type: int, as_of: dt.datetime = settings.DEFAULT_AS_OF,
                            transfer_type: str = settings.TRANSFER_TYPE_PLAN) -> DataFrame:
    """Posts allocated + amended amounts of a year and form type; receipt segment profile."""
    r = plan_lines_to_post(requests, year, form_type)
    return _plan_journal(r, rules, categories, config, as_of, transfer_type)


def _plan_journal(r: DataFrame, rules: DataFrame, categories: DataFrame, config: DataFrame,
                  as_of: dt.datetime, transfer_type: str) -> DataFrame:
    r = count_lines_before(r, rules, ["budget_year", "form_type", "plan_id"], ["id"], id_chunk("id"))
    r = join_expense_rules(r, rules, "category_id").withColumn("line_number", rule_line_number())
    cat = maybe_broadcast(categories.select(F.col("id").alias("__cat_id"), F.col("name").alias("category_name")))
    r = r.join(cat, r["category_id"] == cat["__cat_id"], "left").drop("__cat_id")
    r = join_config(r, config, settings.LEDGER_KEY, "ledger_id")
    r = join_config(r, config, settings.FINAL_BUDGET_KEY, "final_budget_name")
    batch = concat_text("BUDGET_AL_", F.col("budget_year"), "_", _stamp(as_of))
    v = {
        **common_values(),
        "web_batch_no": batch, "reference1": batch,
        "reference4": concat_text("ALLOCATE ", F.col("budget_year"), " ", F.col("form_type")),
        "reference5": concat_text("ALLOCATE ", F.col("budget_year"), " ", F.col("form_type")),
        "ledger_id": F.col("ledger_id"),
        "user_je_category_name": F.lit("Budget"),
        "transfer_date": F.date_format(F.lit(as_of).cast("timestamp_ntz"), "yyyy-MM-dd"),
        "actual_flag": F.lit("B"),
        "budget_encumbrance_name": F.col("final_budget_name"),
        "attribute4": F.col("request_code"),
        "line_number": F.col("line_number"),
        "segment1": F.lit(settings.CENTRAL_DEPARTMENT),
        "segment2": F.lit(settings.CENTRAL_COST_CENTER),
        "segment3": short_year("budget_year"),
        "segment4": F.col("source_id"),
        "segment5": plan_segment("plan_id"),
        "segment6": pad_code("product_id", 5),
        "segment7": F.lpad(F.coalesce(F.col("activity_id"), F.lit("0")), 5, "0"),
        "segment8": F.col("expense_type"),
        "segment9": F.col("budget_code"),
        "segment10": F.col("account_no"),
        "segment11": F.col("sub_account_no"),
        "entered_dr": F.col("post_amount"),
        "accounted_dr": F.col("post_amount"),
        "created_by": F.col("created_by"),
        "last_updated_by": F.col("updated_by"),
        "creation_date": F.col("created_on"),
        "last_update_date": F.col("updated_on"),
        "reference10": F.col("category_name"),
        "transferno": F.col("request_code"),
        "type": F.lit("I"),
        "transfertype": F.lit(transfer_type),
    }
    return journal_select(r, v)


def code_change_journal(changed_lines: DataFrame, rules: DataFrame, categories: DataFrame, config: DataFrame,
                        as_of: dt.datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Reposts allocation lines whose budget code changed, with the new code in segment 9.

    ``changed_lines`` are request lines already carrying their new budget code;
    only lines with an allocation to post are journalled. No reversing line is made.
    """
    amt = F.coalesce(F.col("allocated"), F.lit(0)) + F.coalesce(F.col("amended"), F.lit(0))
    r = changed_lines.withColumn("post_amount", amt.cast("decimal(18,2)")).where(F.col("post_amount") != 0)
    return _plan_journal(r, rules, categories, config, as_of, settings.TRANSFER_TYPE_CODE_CHANGE)


def union_journals(*journals: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every journal kind in one interface table with the 43 central columns, and those to ``keep``.

    Regional rows lack encumbrance_type and get NULL there.
    """
    out = None
    for j in journals:
        j = j.select(*[F.col(c) if c in j.columns else F.lit(None).cast("string").alias(c)
                       for c in (*JOURNAL_COLUMNS, *keep)])
        out = j if out is None else out.unionByName(j)
    return out
