"""Entry points: each job reads a snapshot folder of Parquet tables and returns a DataFrame.

Every function takes ``(spark, root)`` plus keyword parameters with defaults,
where ``root`` is the folder holding ``<table>.parquet``. Jobs that write
(staging, audit, snapshots, quarantine) take an ``out`` folder; by default it
is a folder under the session's shared checkpoint directory.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalspark import settings
from fiscalspark.plans import balances as B
from fiscalspark.plans import carry_forward as CF
from fiscalspark.plans import checks as C
from fiscalspark.plans import codes as K
from fiscalspark.plans import journals as J
from fiscalspark.plans import maintenance as M
from fiscalspark.plans import posting as P
from fiscalspark.plans import rollups as R
from fiscalspark.plans import runs as RUN
from fiscalspark.plans import settlement as S
from fiscalspark.schemas import JOURNAL_COLUMNS, LEDGER_TABLES, REGIONAL_JOURNAL_COLUMNS
from fiscalspark.session import work_dir
from fiscalspark.sources.attachments import assign_sequence, ingest_attachments
from fiscalspark.sources.sinks import publish_view, read_run, sink_journal, write_run, write_snapshot
from fiscalspark.sources.tables import Ledger, read_table
from fiscalspark.streaming.movements import movement_stream_lot_balances as _stream_balances

AS_OF = settings.DEFAULT_AS_OF
PLAN_YEAR = 2568
PLAN_FORM_TYPE = 1
FUND_DOCUMENTS = ("RECEIPT", "RECEIPT_EXTRA", "TRANSFER", "RETURN")


def _out(spark: SparkSession, out: str | None, root: str, name: str = "") -> str:
    """The output folder: ``out`` when given, else one per input folder under the work root."""
    if out:
        return out
    key = hashlib.sha1(os.path.abspath(root).encode("utf-8")).hexdigest()[:12]
    return work_dir(spark, "jobs", key, name) if name else work_dir(spark, "jobs", key)


def _run_id(prefix: str, as_of: dt.datetime) -> str:
    return f"{prefix}-{as_of:%Y%m%d%H%M%S}"


# --- carry-forward journals ------------------------------------------------

def _central(t: Ledger, as_of: dt.datetime, **kw) -> DataFrame:
    return CF.carry_forward_central(t.reservation, t.reservation_category, t.expense_rule, t.category,
                                    t.reservation_bank, t.bank_account, t.system_config, t.batch_registry,
                                    as_of, **kw)


def _regional(t: Ledger, as_of: dt.datetime, **kw) -> DataFrame:
    return CF.carry_forward_regional(t.regional_headers(), t.reservation_item, t.reservation_bank, t.bank_account,
                                     t.system_config, as_of, **kw)


def _draft(t: Ledger, as_of: dt.datetime, **kw) -> DataFrame:
    return CF.carry_forward_from_code(t.regional_headers(), t.reservation_item, t.reservation_bank, t.bank_account,
                                      t.system_config, as_of, **kw)


def _published(journal: DataFrame, name: str, columns: list[str], out: str, run_id: str) -> DataFrame:
    staged = sink_journal(journal, out, run_id)
    if columns == JOURNAL_COLUMNS:
        write_run(C.journal_contract_check(staged), os.path.join(out, "journal_findings"), run_id)
    return publish_view(staged, name, columns)


def carry_forward_central_journal(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                                  run_id: str | None = None, out: str | None = None) -> DataFrame:
    """Central carry-forward journal (43 columns): staged with its audit copy and contract findings, published as a view."""
    return _published(_central(Ledger(spark, root), as_of), "carry_forward_central_journal", JOURNAL_COLUMNS,
                      _out(spark, out, root), run_id or _run_id("central", as_of))


def carry_forward_regional_journal(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                                   run_id: str | None = None, out: str | None = None) -> DataFrame:
    """Regional carry-forward journal (42 columns): staged with its audit copy, published as a view."""
    return _published(_regional(Ledger(spark, root), as_of), "carry_forward_regional_journal", REGIONAL_JOURNAL_COLUMNS,
                      _out(spark, out, root), run_id or _run_id("regional", as_of))


def carry_forward_draft_regional_journal(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return _draft(Ledger(spark, root), as_of)


def regional_journal_draft_diff(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per column, how many matched rows of the regional journal and its draft differ."""
    t = Ledger(spark, root)
    reg = _regional(t, as_of, keep_item_id=True)
    items = t.reservation_item.select(F.col("id").alias("__item_id"), F.col("bank_row_id").alias("__bank"))
    reg = reg.join(items, "__item_id", "left")
    draft = _draft(t, as_of, keep_keys=True)
    return C.journal_diff(reg, draft, ["__item_id", "__leg", "__bank"])


def year_end_carry_forward_run(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                               run_id: str | None = None, out: str | None = None) -> DataFrame:
    return RUN.year_end_carry_forward_run(Ledger(spark, root), _out(spark, out, root),
                                          run_id or _run_id("year-end", as_of), as_of)


def interface_journal_union(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                            run_id: str | None = None, out: str | None = None) -> DataFrame:
    return RUN.interface_journal_union(Ledger(spark, root), _out(spark, out, root),
                                       run_id or _run_id("interface", as_of), as_of)


def journal_contract_check(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return C.journal_contract_check(_central(Ledger(spark, root), as_of))


def journal_leg_balance_check(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return C.journal_leg_balance_check(_central(Ledger(spark, root), as_of))


def carry_forward_filter_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return C.carry_forward_filter_funnel(t.reservation_item, t.reservation)


def account_code_tokens(spark: SparkSession, root: str) -> DataFrame:
    return C.account_code_tokens(Ledger(spark, root).reservation_item)


def account_code_check(spark: SparkSession, root: str) -> DataFrame:
    return C.account_code_check(Ledger(spark, root).reservation_item)


def central_account_codes(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return CF.central_account_codes(t.reservation, t.reservation_category, t.expense_rule)


def distinct_account_codes(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return C.distinct_account_codes(t.reservation_item, t.reservation)


def regional_item_sample(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    t = Ledger(spark, root)
    return C.regional_item_sample(t.reservation_item, t.reservation, n)


def regional_code_sample_distinct(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    t = Ledger(spark, root)
    return C.regional_code_sample_distinct(t.reservation_item, t.reservation, n)


def orphan_line_quarantine(spark: SparkSession, root: str, out: str | None = None,
                           run_id: str = "orphans") -> DataFrame:
    """Lines the journals would drop, written to a quarantine folder and read back."""
    t = Ledger(spark, root)
    found = C.orphan_lines(t.reservation, t.reservation_category, t.reservation_item, t.reservation_bank)
    path = os.path.join(_out(spark, out, root), "quarantine_lines")
    write_run(found, path, run_id)
    return read_run(spark, path, run_id)


# --- lots and balances ------------------------------------------------------

def available_balance_by_pool(spark: SparkSession, root: str) -> DataFrame:
    return B.available_balance(Ledger(spark, root).fund_lot)


def first_lot_per_pool(spark: SparkSession, root: str) -> DataFrame:
    return B.first_lot_per_pool(Ledger(spark, root).fund_lot)


def balance_recompute_gap(spark: SparkSession, root: str) -> DataFrame:
    return B.balance_recompute_gap(Ledger(spark, root).fund_lot)


def funds_sufficiency_check(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return B.funds_sufficiency(t.fund_lot, t.movements("TRANSFER", "RETURN"))


def department_fund_position(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return B.department_fund_position(t.fund_lot, t.movements("TRANSFER", "RETURN"))


def transfer_drawdown(spark: SparkSession, root: str, out: str | None = None,
                      run_id: str = "transfer-drawdown") -> DataFrame:
    """Lots after drawing pending transfers; writes the snapshot and the unmet demands."""
    t = Ledger(spark, root)
    lots, unmet = B.transfer_drawdown(t.fund_lot, t.movements("TRANSFER"))
    o = _out(spark, out, root)
    write_run(unmet.select("movement_id", "doc_id", *B.POOL, "amount"), os.path.join(o, "transfer_unmet"), run_id)
    return write_snapshot(lots, o, "lot_transfer_updates", run_id)


def return_drawdown(spark: SparkSession, root: str, out: str | None = None,
                    run_id: str = "return-drawdown") -> DataFrame:
    """Lots after cutting saved returns; writes the snapshot and rejected returns."""
    t = Ledger(spark, root)
    res = B.return_drawdown(t.fund_lot, t.movements("RETURN"))
    o = _out(spark, out, root)
    write_run(res["rejected"], os.path.join(o, "return_rejected"), run_id)
    return write_snapshot(res["lots"], o, "lot_return_updates", run_id)


def return_lineage(spark: SparkSession, root: str, out: str | None = None,
                   run_id: str = "return-lineage") -> DataFrame:
    """Which lot gave how much to which admitted return; written to the cut lineage table."""
    t = Ledger(spark, root)
    cuts = B.return_drawdown(t.fund_lot, t.movements("RETURN"))["cuts"].select("movement_id", "doc_id", "lot_id", "amount")
    return write_snapshot(cuts, _out(spark, out, root), "cut_lineage", run_id)


def return_pools(spark: SparkSession, root: str, out: str | None = None,
                 run_id: str = "return-pools") -> DataFrame:
    """New return-pool lots, one per admitted return; the next lot table has them too."""
    t = Ledger(spark, root)
    return S.return_pools(t.fund_lot, t.movements("RETURN"), _out(spark, out, root), run_id)


def return_reapply(spark: SparkSession, root: str, out: str | None = None, run_id: str = "return-reapply",
                   as_of: dt.datetime = AS_OF) -> DataFrame:
    """Lots after edited returns were cut again; the returns' new lineage and pools replace those of earlier runs."""
    t = Ledger(spark, root)
    return S.return_reapply(t.fund_lot, t.movements("RETURN", "CUT"), _out(spark, out, root), run_id, as_of)


def _with_findings(applied: tuple[DataFrame, DataFrame], out: str, run_id: str) -> DataFrame:
    """The changed lots; what could not be applied is written to ``lot_findings``."""
    changed, findings = applied
    write_run(findings, os.path.join(out, "lot_findings"), run_id)
    return changed


def lot_adjustments(spark: SparkSession, root: str, out: str | None = None, run_id: str = "adjustments") -> DataFrame:
    t = Ledger(spark, root)
    return _with_findings(B.lot_adjustments(t.fund_lot, t.movements("ADJUST")), _out(spark, out, root), run_id)


def lot_reservations(spark: SparkSession, root: str, out: str | None = None, run_id: str = "reservations") -> DataFrame:
    t = Ledger(spark, root)
    return _with_findings(B.lot_reservations(t.fund_lot, t.movements("RESERVE")), _out(spark, out, root), run_id)


def lot_payments(spark: SparkSession, root: str, out: str | None = None, run_id: str = "payments",
                 movements: DataFrame | None = None) -> DataFrame:
    """Lots after posted payments, from the folder's extract or a merged table of ``movements``."""
    t = Ledger(spark, root, movements)
    return _with_findings(B.lot_payments(t.fund_lot, t.movements("PAYMENT")), _out(spark, out, root), run_id)


def cancelled_movement_reversal(spark: SparkSession, root: str, out: str | None = None, run_id: str = "cancellations") -> DataFrame:
    t = Ledger(spark, root)
    applied = B.cancelled_movement_reversal(t.fund_lot, t.movements("CANCEL", "RESERVE", "PAYMENT"))
    return _with_findings(applied, _out(spark, out, root), run_id)


def lot_balance_replay(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return B.lot_balance_replay(t.fund_lot, t.movements("RESERVE", "PAYMENT", "ADJUST", "CUT", "CANCEL"))


def movement_stream_lot_balances(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-lot net change from the movement extract read as a stream; with the same ``out`` it goes on where it stopped."""
    import uuid

    work = os.path.join(out, "stream") if out else os.path.join(_out(spark, out, root), f"stream-{uuid.uuid4().hex[:10]}")
    return _stream_balances(spark, root, work)


# --- fund-document journals ---------------------------------------------------

def receipt_journal(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    t = Ledger(spark, root)
    return J.receipt_journal(t.movements("RECEIPT"), t.expense_rule, t.system_config, t.budget_code, as_of)


def supplementary_receipt_journal(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    t = Ledger(spark, root)
    return J.receipt_journal(t.movements("RECEIPT_EXTRA"), t.expense_rule, t.system_config, t.budget_code, as_of,
                             supplementary=True)


def allocation_transfer_journal(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    t = Ledger(spark, root)
    return J.allocation_transfer_journal(t.movements("TRANSFER"), t.expense_rule, t.bank_account, t.system_config, as_of)


def return_journal(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    t = Ledger(spark, root)
    return J.return_journal(t.movements("RETURN"), t.expense_rule, t.system_config, as_of)


def plan_allocation_journal(spark: SparkSession, root: str, year: int = PLAN_YEAR, form_type: int = PLAN_FORM_TYPE,
                            as_of: dt.datetime = AS_OF, run_id: str | None = None, out: str | None = None) -> DataFrame:
    """Journal of a plan's allocations; posted (staged with its audit copy) only if the interface setting is on."""
    t = Ledger(spark, root)
    journal = J.plan_allocation_journal(t.budget_request, t.expense_rule, t.category, t.system_config,
                                        year, form_type, as_of)
    if not RUN.interface_is_on(t.system_config):
        return journal
    return sink_journal(journal, _out(spark, out, root), run_id or _run_id(f"allocation-{year}-{form_type}", as_of))


# --- requests and plans -------------------------------------------------------

def category_rollup(spark: SparkSession, root: str) -> DataFrame:
    return R.category_rollup(Ledger(spark, root).budget_request)


def category_rollup_mixed(spark: SparkSession, root: str) -> DataFrame:
    return R.category_rollup_mixed(Ledger(spark, root).budget_request)


def rollup_representative_row(spark: SparkSession, root: str) -> DataFrame:
    return R.representative_row(Ledger(spark, root).budget_request)


def amounts_by_request_type(spark: SparkSession, root: str) -> DataFrame:
    return R.amounts_by_type(Ledger(spark, root).budget_request)


def allocation_limit_check(spark: SparkSession, root: str) -> DataFrame:
    return R.allocation_limit_check(R.category_rollup(Ledger(spark, root).budget_request))


def request_recategorization(spark: SparkSession, root: str) -> DataFrame:
    """Roll-up after moving dummy lines to their plan's category."""
    req = Ledger(spark, root).budget_request
    moved = R.recategorize(req, R.dummy_moves_to_plan_category(req))
    return R.category_rollup(moved)


def monthly_plan_expansion(spark: SparkSession, root: str) -> DataFrame:
    return R.expand_monthly_plan(Ledger(spark, root).budget_request)


def monthly_plan_link(spark: SparkSession, root: str) -> DataFrame:
    req = Ledger(spark, root).budget_request
    return R.link_monthly_plan(R.expand_monthly_plan(req), req)


def plan_confirmation_run(spark: SparkSession, root: str, year: int = PLAN_YEAR, form_type: int = PLAN_FORM_TYPE,
                          as_of: dt.datetime = AS_OF, run_id: str | None = None, out: str | None = None) -> DataFrame:
    t = Ledger(spark, root)
    return RUN.plan_confirmation_run(t.budget_request, t.expense_rule, t.category, t.system_config, year, form_type,
                                     _out(spark, out, root), run_id or _run_id(f"plan-{year}-{form_type}", as_of), as_of)


def required_field_check(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    # Only kinds with required fields can give a finding.
    return C.required_field_check(t.movements(*C.REQUIRED_FIELDS), t.budget_request)


def budget_code_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Segment 9 of receipt, supplementary and transfer lines from the budget-code tables."""
    t = Ledger(spark, root)
    return K.lookup_budget_code(t.movements("RECEIPT", "RECEIPT_EXTRA", "TRANSFER"), t.budget_code)


# --- movements and documents --------------------------------------------------

def ledger_snapshot_ingest(spark: SparkSession, root: str, out: str | None = None,
                           run_id: str = "ingest") -> DataFrame:
    """Profile every ledger table and write normalised snapshots (by budget year where present)."""
    o = _out(spark, out, root, "snapshots")
    profiles = None
    for name in LEDGER_TABLES:
        raw = read_table(spark, root, name, raw=True)
        p = M.table_profile(name, raw)
        profiles = p if profiles is None else profiles.unionByName(p)
        write_snapshot(read_table(spark, root, name), o, name, run_id, partition_by="budget_year")
    return profiles


def movement_dedup_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the extract into the movement table keyed by movement id (idempotent)."""
    from fiscalspark.operators.sync import merge_by_key

    path = os.path.join(_out(spark, out, root), "movement_table")
    return merge_by_key(spark, Ledger(spark, root).fund_movement, path, "movement_id").select("movement_id", "doc_id", "doc_kind", "status", "amount", "created_on")


def late_movement_report(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    return M.late_movements(Ledger(spark, root).fund_movement, days)


def duplicate_movement_quarantine(spark: SparkSession, root: str, out: str | None = None,
                                  run_id: str = "duplicates") -> DataFrame:
    """Movement ids sent more than once; the surplus copies go to a quarantine folder."""
    fm = Ledger(spark, root).fund_movement
    write_run(M.surplus_copies(fm), os.path.join(_out(spark, out, root), "quarantine_movements"), run_id)
    return M.duplicate_movements(fm)


def pending_document_backlog(spark: SparkSession, root: str) -> DataFrame:
    return M.pending_backlog(Ledger(spark, root).fund_movement)


def receipt_totals(spark: SparkSession, root: str) -> DataFrame:
    return M.receipt_totals(Ledger(spark, root).movements("RECEIPT", "RECEIPT_EXTRA"))


def receipt_lot_sync(spark: SparkSession, root: str, out: str | None = None, run_id: str = "receipt-sync") -> DataFrame:
    t = Ledger(spark, root)
    return S.receipt_lot_sync(t.fund_lot, t.movements("RECEIPT"), _out(spark, out, root), run_id)


def document_confirmation_status(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                                 run_id: str | None = None, out: str | None = None) -> DataFrame:
    """New statuses of all documents without missing fields, set after their journal is written."""
    t = Ledger(spark, root)
    return P.confirm_and_post(t, t.movements(*FUND_DOCUMENTS), _out(spark, out, root), run_id or _run_id("confirm", as_of), as_of)


def pending_document_posting_run(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                                 run_id: str | None = None, out: str | None = None) -> DataFrame:
    t = Ledger(spark, root)
    return P.pending_document_posting_run(t, t.movements(*FUND_DOCUMENTS), _out(spark, out, root), run_id or _run_id("posting", as_of), as_of)


def transfer_round_numbers(spark: SparkSession, root: str) -> DataFrame:
    return M.assign_round_numbers(Ledger(spark, root).movements("TRANSFER"))


def transfer_confirmation_run(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                              run_id: str | None = None, out: str | None = None) -> DataFrame:
    t = Ledger(spark, root)
    return RUN.transfer_confirmation_run(t.fund_lot, t.movements("TRANSFER"), t.expense_rule, t.bank_account,
                                         t.system_config, _out(spark, out, root), run_id or _run_id("transfer", as_of),
                                         as_of)


def return_save_and_confirm_run(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                                run_id: str | None = None, out: str | None = None) -> DataFrame:
    t = Ledger(spark, root)
    return RUN.return_save_and_confirm_run(t.fund_lot, t.movements("RETURN", "CUT"), t.expense_rule, t.system_config,
                                           _out(spark, out, root), run_id or _run_id("return", as_of), as_of)


def receipt_confirmation_run(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                             run_id: str | None = None, out: str | None = None) -> DataFrame:
    t = Ledger(spark, root)
    return RUN.receipt_confirmation_run(t.lots("G"), t.movements("RECEIPT"), t.expense_rule, t.system_config, t.budget_code,
                                        _out(spark, out, root), run_id or _run_id("receipt", as_of), as_of)


def supplementary_receipt_confirmation_run(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                                           run_id: str | None = None, out: str | None = None) -> DataFrame:
    t = Ledger(spark, root)
    return RUN.supplementary_receipt_confirmation_run(
        t.movements("RECEIPT_EXTRA"), t.budget_request, t.budget_code, t.expense_rule, t.system_config,
        _out(spark, out, root), run_id or _run_id("supplementary", as_of), as_of)


def lot_settlement_run(spark: SparkSession, root: str, out: str | None = None, run_id: str = "settlement") -> DataFrame:
    t = Ledger(spark, root)
    return S.lot_settlement_run(t.fund_lot, t.movements("TRANSFER", "RETURN"), _out(spark, out, root), run_id)


def year_end_import_package(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                            run_id: str | None = None, out: str | None = None) -> DataFrame:
    return RUN.year_end_import_package(Ledger(spark, root), _out(spark, out, root), run_id or _run_id("import", as_of), as_of)


# --- reports and attachments ----------------------------------------------------

def budget_execution_report(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return R.budget_execution_report(t.budget_request, t.fund_lot, t.movements("PAYMENT"), t.category)


def monthly_disbursement_report(spark: SparkSession, root: str, out: str | None = None, run_id: str = "disbursement") -> DataFrame:
    """Payments of each month against the year's plan; posted payments without a date are written to ``undated_payments``."""
    t = Ledger(spark, root)
    payments = R.posted_payments(t.movements("PAYMENT"))
    write_run(payments.where(F.col("doc_date").isNull()), os.path.join(_out(spark, out, root), "undated_payments"), run_id)
    return R.monthly_disbursement_report(t.budget_request, payments)


def received_funds_by_budget_code(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return K.received_funds_by_budget_code(t.movements("RECEIPT", "RECEIPT_EXTRA"), t.budget_code)


def carry_forward_journal_by_lot(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The central journal with each line repeated for the batches of its lots, under their names."""
    t = Ledger(spark, root)
    return _central(t, as_of, lots=t.fund_lot)


def carry_forward_batch_trace(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return C.carry_forward_batch_trace(t.batch_registry, t.fund_lot, t.reservation_category, t.reservation)


def attachment_ingest(spark: SparkSession, root: str, out: str | None = None, run_id: str = "attachments") -> DataFrame:
    t = Ledger(spark, root)
    return ingest_attachments(t.attachment_upload, t.attachment, os.path.join(_out(spark, out, root), "attachment_store"), run_id)


def attachment_sequence(spark: SparkSession, root: str) -> DataFrame:
    t = Ledger(spark, root)
    return assign_sequence(t.attachment_upload, t.attachment)


__all__ = [n for n in dir() if not n.startswith("_") and n not in {
    "annotations", "dt", "os", "DataFrame", "SparkSession", "F", "settings", "B", "CF", "C", "K", "J", "M", "P", "R", "FUND_DOCUMENTS",
    "RUN", "JOURNAL_COLUMNS", "REGIONAL_JOURNAL_COLUMNS", "LEDGER_TABLES", "S", "sink_journal", "assign_sequence", "ingest_attachments", "work_dir", "publish_view", "read_run",
    "write_run", "write_snapshot", "Ledger", "read_table", "AS_OF", "PLAN_YEAR", "PLAN_FORM_TYPE"}]
