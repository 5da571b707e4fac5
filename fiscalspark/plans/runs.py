"""End-to-end confirmation runs over all pending documents at once.

Each run validates, posts its journal (staging plus audit copy under one run
id), then writes statuses, and only then moves money on the lots. Every write
replaces its own run partition, so a run stopped half-way is simply repeated
with the same run id and leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark import settings
from fiscalspark.functions import is_blank
from fiscalspark.operators.joins import join_null_safe
from fiscalspark.operators.journal import sort_journal
from fiscalspark.operators.movements import of_kind, once_per_movement, pool_cols
from fiscalspark.operators.sync import sync_children, upsert_by_id
from fiscalspark.plans import balances as B
from fiscalspark.plans import carry_forward as CF
from fiscalspark.plans import journals as J
from fiscalspark.plans.checks import journal_contract_check, missing_fields, movement_required_fields
from fiscalspark.plans.codes import with_budget_codes
from fiscalspark.plans.maintenance import number_documents, sync_receipt_lots
from fiscalspark.plans.rollups import expand_monthly_plan
from fiscalspark.session import checkpoint_root
from fiscalspark.sources.sinks import read_run, sink_journal, write_run, write_saves, write_snapshot, write_statuses

POOL = pool_cols()


def _docs_with_status(movements: DataFrame, kind: str, status: str) -> DataFrame:
    m = once_per_movement(of_kind(movements, kind))
    return m.where(F.col("status") == F.lit(status)).select("doc_id").distinct()


def _blocked_docs(movements: DataFrame) -> DataFrame:
    return (movement_required_fields(movements).where(F.col("severity") == "error")
            .select("doc_id").distinct())


def _journal_counts(journal: DataFrame) -> DataFrame:
    return journal.groupBy(F.col("attribute4").cast("long").alias("doc_id")).agg(
        F.count(F.lit(1)).alias("journal_lines"))


def interface_is_on(config: DataFrame) -> bool:
    """Whether journals may be posted to the ledger's interface."""
    return (config.where(F.col("config_key") == F.lit(settings.INTERFACE_KEY))
            .where(F.col("config_value") == F.lit("Y")).limit(1).count() > 0)


def transfer_confirmation_run(lots: DataFrame, movements: DataFrame, rules: DataFrame, accounts: DataFrame,
                              config: DataFrame, out: str, run_id: str,
                              as_of: dt.datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Confirm every pending allocation transfer: validate, check funds, post, set
    statuses, then draw down the lots of the posted transfers."""
    docs = _docs_with_status(movements, "TRANSFER", settings.SAVED)
    blocked = _blocked_docs(movements).join(docs, "doc_id", "left_semi")
    posted_docs = docs.join(blocked, "doc_id", "left_anti")
    to_post = movements.join(posted_docs, "doc_id", "left_semi")
    journal = J.allocation_transfer_journal(to_post, rules, accounts, config, as_of)
    staged = sink_journal(journal, out, run_id)
    warn = B.funds_sufficiency(lots, movements).where(F.col("doc_kind") == "TRANSFER").select(*POOL)
    lines = once_per_movement(of_kind(movements, "TRANSFER")).join(docs, "doc_id", "left_semi")
    doc_warn = join_null_safe(lines.select("doc_id", *POOL), warn.distinct(), POOL, "left_semi") \
        .select("doc_id").distinct().withColumn("funds_warning", F.lit(True))
    status = (docs.join(blocked.withColumn("__blocked", F.lit(True)), "doc_id", "left")
              .join(_journal_counts(staged), "doc_id", "left")
              .join(doc_warn, "doc_id", "left")
              .select("doc_id",
                      F.when(F.col("__blocked"), F.lit("blocked")).otherwise(F.lit("posted")).alias("outcome"),
                      F.when(F.col("__blocked"), F.lit(0)).otherwise(F.coalesce(F.col("journal_lines"), F.lit(0)))
                      .cast("long").alias("journal_lines"),
                      F.coalesce(F.col("funds_warning"), F.lit(False)).alias("funds_warning"),
                      F.when(F.col("__blocked"), F.lit(settings.SAVED)).otherwise(F.lit(settings.POSTED))
                      .alias("new_status")))
    status = write_statuses(status, out, "transfer_status", run_id)
    new_lots, _ = B.transfer_drawdown(lots, to_post)
    write_snapshot(new_lots, out, "lot_transfer_updates", run_id)
    return status


def return_save_and_confirm_run(lots: DataFrame, movements: DataFrame, rules: DataFrame, config: DataFrame,
                                out: str, run_id: str, as_of: dt.datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Save and confirm returns: restore earlier cuts, admit and cut, create pools and
    lineage, post the journal of admitted lines, then set statuses."""
    checkpoint_root(movements.sparkSession)
    returns = B.return_lines(movements).withColumn("blocked", F.size(missing_fields()) > 0).checkpoint()
    unblocked = returns.where(~F.col("blocked"))
    docs = returns.select("doc_id").distinct()
    cut_lines = once_per_movement(of_kind(movements, "CUT")).join(docs, "doc_id", "left_semi")
    restored, touched = B.restore_cuts(lots.select("id", *POOL, "lot_type", "balance", "refunded"), cut_lines)
    res = B.cut_returns(restored, unblocked)
    write_snapshot(B.recut_lots(restored, touched, B.cut_totals(res["cuts"])), out, "lot_return_updates", run_id)
    write_snapshot(B.return_pools(res["admitted"], res["cuts"], unblocked), out, "return_pool_lots", run_id)
    write_snapshot(res["cuts"].select("movement_id", "doc_id", "lot_id", "amount"), out, "cut_lineage", run_id)
    write_saves(docs, out, run_id, as_of)
    admitted = read_run(movements.sparkSession, os.path.join(out, "cut_lineage"), run_id).select("movement_id").distinct()
    journal = J.return_journal(returns.join(admitted, "movement_id", "left_semi"), rules, config, as_of, status=None)
    sink_journal(journal, out, run_id)
    cut = read_run(movements.sparkSession, os.path.join(out, "cut_lineage"), run_id).groupBy("movement_id").agg(
        F.sum("amount").cast("decimal(18,2)").alias("cut_total"))
    status = (returns.join(cut, "movement_id", "left")
              .select("movement_id", "doc_id", "blocked",
                      F.col("cut_total").isNotNull().alias("admitted"),
                      F.coalesce("cut_total", F.lit(0).cast("decimal(18,2)")).alias("cut_total"),
                      F.when(F.col("cut_total").isNotNull(), F.lit(settings.POSTED)).otherwise(F.col("status"))
                      .alias("new_status")))
    return write_statuses(status, out, "return_status", run_id)


def plan_confirmation_run(requests: DataFrame, rules: DataFrame, categories: DataFrame, config: DataFrame,
                          year: int, form_type: int, out: str, run_id: str,
                          as_of: dt.datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Confirm one year's plan of one form type as a whole: post allocations, create
    monthly plan rows, then move every draft line to confirmed. One line without a
    budget code keeps the whole plan in draft."""
    lines = requests.where((F.col("budget_year") == F.lit(year)) & (F.col("form_type") == F.lit(form_type))
                           & (F.col("status") == F.lit(settings.PLAN_DRAFT)))
    missing = lines.where(is_blank("budget_code")).limit(1).count() > 0
    interface = interface_is_on(config)
    journal = J.plan_allocation_journal(requests, rules, categories, config, year, form_type, as_of)
    sink_journal(journal, out, run_id, interface_on=interface and not missing)
    if not missing:
        write_snapshot(expand_monthly_plan(lines), out, "monthly_plan", run_id)
    amt = (F.coalesce(F.col("allocated"), F.lit(0)) + F.coalesce(F.col("amended"), F.lit(0))).cast("decimal(18,2)")
    status = lines.select("id", (F.lit(0).cast("decimal(18,2)") if missing else amt).alias("posted_amount"),
                          F.lit(settings.PLAN_DRAFT if missing else settings.PLAN_CONFIRMED).alias("new_status"))
    return write_statuses(status, out, "plan_status", run_id)


def receipt_confirmation_run(lots: DataFrame, movements: DataFrame, rules: DataFrame, config: DataFrame, codes: DataFrame,
                             out: str, run_id: str, as_of: dt.datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Confirm receipt documents: total the instalments, sync budget lots, post the
    receipt journal, then set the documents confirmed."""
    docs = _docs_with_status(movements, "RECEIPT", settings.RECEIPT_PENDING)
    blocked = _blocked_docs(movements).join(docs, "doc_id", "left_semi")
    good = docs.join(blocked, "doc_id", "left_anti")
    receipts = once_per_movement(of_kind(movements, "RECEIPT"))
    lines = receipts.join(docs, "doc_id", "left_semi")
    good_lines = lines.join(good, "doc_id", "left_semi")
    # A period's lots come from all its documents, so those confirmed earlier are submitted again.
    submitted = join_null_safe(receipts, good_lines.select("period_id").distinct(), ["period_id"], "left_semi")
    write_snapshot(sync_receipt_lots(lots, submitted), out, "receipt_lot_sync", run_id)
    sink_journal(J.receipt_journal(good_lines, rules, config, codes, as_of), out, run_id)
    totals = lines.groupBy("doc_id").agg(F.sum("amount").cast("decimal(28,2)").alias("total"))
    status = (docs.join(totals, "doc_id", "left").join(blocked.withColumn("__b", F.lit(True)), "doc_id", "left")
              .select("doc_id", "total",
                      F.when(F.col("__b"), F.lit("blocked")).otherwise(F.lit("posted")).alias("outcome"),
                      F.when(F.col("__b"), F.lit(settings.RECEIPT_PENDING))
                      .otherwise(F.lit(settings.RECEIPT_CONFIRMED)).alias("new_status")))
    return write_statuses(status, out, "receipt_status", run_id)


def supplementary_receipt_confirmation_run(movements: DataFrame, requests: DataFrame, codes: DataFrame, rules: DataFrame,
                                           config: DataFrame, out: str, run_id: str,
                                           as_of: dt.datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Confirm pending supplementary receipts that have a header and all required fields.

    Lines are posted under the budget code of their year, product, activity, category and
    source; a missing code does not hold a document up.
    """
    receipts = once_per_movement(of_kind(movements, "RECEIPT_EXTRA"))
    docs = receipts.where(F.col("status") == F.lit(settings.RECEIPT_PENDING)).select("doc_id").distinct()
    headers = requests.where(F.col("request_type") == F.lit(settings.RECEIPT_HEADER)).select(
        F.col("id").alias("doc_id"), F.lit(True).alias("header"))
    blocked = _blocked_docs(of_kind(movements, "RECEIPT_EXTRA")).withColumn("blocked", F.lit(True))
    outcome = (F.when(F.col("header").isNull(), F.lit("no_header")).when(F.col("blocked"), F.lit("blocked"))
               .otherwise(F.lit("posted")))
    docs = docs.join(headers, "doc_id", "left").join(blocked, "doc_id", "left").select("doc_id", outcome.alias("outcome"))
    lines = with_budget_codes(receipts, codes, supplementary=True).join(docs, "doc_id")
    posted = F.col("outcome") == F.lit("posted")
    sink_journal(J.receipt_journal(lines.where(posted), rules, config, codes, as_of, supplementary=True), out, run_id)
    status = lines.select("movement_id", "doc_id", "budget_code", "outcome",
                          F.when(posted, F.lit(settings.RECEIPT_CONFIRMED)).otherwise(F.col("status")).alias("new_status"))
    return write_statuses(status, out, "supplementary_receipt_status", run_id)


def transfer_save_run(stored_documents: DataFrame, stored_lines: DataFrame, documents: DataFrame, lines: DataFrame,
                      out: str, run_id: str) -> DataFrame:
    """Save submitted allocation transfers and write the next document and line tables.

    ``documents`` (``doc_id``, ``budget_year``, ``unit_code``) are submitted with all their
    ``lines``: stored lines that are missing there go, and those of other documents stay.
    Stored documents keep their round numbers and new ones continue, so saving the same
    submission again changes nothing. Returns every line with what was done to it.
    """
    new = documents.join(stored_documents.select("doc_id"), "doc_id", "left_anti")
    next_documents = write_snapshot(upsert_by_id(stored_documents, number_documents(new, stored_documents), "doc_id"),
                                    out, "transfer_document", run_id)
    saved = write_snapshot(sync_children(stored_lines, lines, documents, "doc_id", ["movement_id"]), out, "transfer_line_action", run_id)
    write_snapshot(saved.where("action != 'delete'").drop("action"), out, "transfer_line", run_id)
    return saved.join(next_documents.select("doc_id", "round_code"), "doc_id", "left").select(
        "movement_id", "doc_id", "action", "round_code", F.when(F.col("action") != "delete", F.col("amount")).alias("amount"))


def year_end_carry_forward_run(tables, out: str, run_id: str,
                               as_of: dt.datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Both carry-forward journals, the contract check, one staging write and its
    audit copy, all under one run id. ``tables`` is a ``Ledger``."""
    t = tables
    central = CF.carry_forward_central(t.reservation, t.reservation_category, t.expense_rule, t.category,
                                       t.reservation_bank, t.bank_account, t.system_config, t.batch_registry, as_of)
    regional = CF.carry_forward_regional(t.regional_headers(), t.reservation_item, t.reservation_bank, t.bank_account,
                                         t.system_config, as_of)
    both = J.union_journals(central, regional)
    staged = sink_journal(both, out, run_id)
    write_run(journal_contract_check(staged), os.path.join(out, "journal_findings"), run_id)
    return staged


def interface_journal_union(tables, out: str, run_id: str, as_of: dt.datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Every journal kind of a run in one interface table, staged once with its audit copy."""
    t = tables
    parts = [
        CF.carry_forward_central(t.reservation, t.reservation_category, t.expense_rule, t.category,
                                 t.reservation_bank, t.bank_account, t.system_config, t.batch_registry, as_of),
        CF.carry_forward_regional(t.regional_headers(), t.reservation_item, t.reservation_bank, t.bank_account,
                                  t.system_config, as_of),
        J.document_journal(t.movements("RECEIPT", "RECEIPT_EXTRA", "TRANSFER", "RETURN"), t.expense_rule, t.bank_account,
                           t.system_config, t.budget_code, as_of),
    ]
    return sink_journal(J.union_journals(*parts), out, run_id)


def year_end_import_package(tables, out: str, run_id: str, as_of: dt.datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Write the year-end journals in the order the ledger imports them, and return their manifest.

    The manifest has the control totals of each batch, transfer type and flag, taken from
    the written lines. ``tables`` is a ``Ledger``.
    """
    t = tables
    central = CF.carry_forward_central(t.reservation, t.reservation_category, t.expense_rule, t.category,
                                       t.reservation_bank, t.bank_account, t.system_config, t.batch_registry, as_of,
                                       keep_line_id=True).withColumnRenamed("__line_id", "line_id")
    regional = CF.carry_forward_regional(t.regional_headers(), t.reservation_item, t.reservation_bank, t.bank_account,
                                         t.system_config, as_of, keep_item_id=True).withColumnRenamed("__item_id", "line_id")
    both = sort_journal(J.union_journals(central, regional, keep=("line_id",)), "line_id", CF.REPEATS)
    write_run(both.drop("line_id"), os.path.join(out, "import_lines"), run_id)
    lines = read_run(t.spark, os.path.join(out, "import_lines"), run_id)
    manifest = lines.groupBy("web_batch_no", "transfertype", "actual_flag").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("transferno").alias("transfers"),
        F.sum("entered_dr").cast("decimal(28,2)").alias("total_dr"))
    write_run(manifest, os.path.join(out, "import_manifest"), run_id)
    return read_run(t.spark, os.path.join(out, "import_manifest"), run_id)
