"""Posting of pending fund documents: every kind in one run, or their statuses alone.

A run checks the documents, moves the money, writes the journal and its audit copy, and sets
statuses last. All of its tables stand under its run id. A run that stopped is started
again with the same id: it replaces what it left, and posts nothing twice.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark import settings
from fiscalspark.operators.joins import maybe_broadcast
from fiscalspark.operators.movements import once_per_movement
from fiscalspark.plans.checks import blocked_documents
from fiscalspark.plans.journals import document_journal
from fiscalspark.plans.maintenance import confirm_documents, confirmed_status
from fiscalspark.plans.settlement import settle
from fiscalspark.session import checkpoint_root
from fiscalspark.sources.sinks import sink_journal, write_run, write_statuses


def confirm_and_post(tables, movements: DataFrame, out: str, run_id: str, as_of: dt.datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Post the journal of all documents without missing fields, then set their statuses. ``tables`` is a ``Ledger``."""
    changes = confirm_documents(movements)
    lines = movements.join(changes.select("movement_id"), "movement_id", "left_semi")
    sink_journal(document_journal(lines, tables.expense_rule, tables.bank_account, tables.system_config, tables.budget_code, as_of), out, run_id)
    return write_statuses(changes, out, "document_status", run_id)


def pending_document_posting_run(tables, movements: DataFrame, out: str, run_id: str,
                                 as_of: dt.datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Post every pending receipt, supplementary receipt, transfer and return of ``movements``.

    A document with a missing field is blocked as a whole, and a supplementary receipt needs
    a header among the requests. The lots then settle the other transfers, and after
    these the returns, of which the pools may reject some. What is left is posted. Lines that
    are not posted keep their status and go to ``posting_findings``.
    """
    checkpoint_root(tables.spark)
    pending = once_per_movement(movements.withColumn("new_status", confirmed_status()).where(F.col("new_status").isNotNull()))
    headers = tables.budget_request.where(F.col("request_type") == settings.RECEIPT_HEADER).select(F.col("id").alias("doc_id"), F.lit(True).alias("header"))
    blocked = blocked_documents(movements).withColumn("blocked", F.lit(True))
    outcome = (F.when((F.col("doc_kind") == "RECEIPT_EXTRA") & F.col("header").isNull(), "no_header")
               .when(F.col("blocked"), "blocked").otherwise("posted"))
    checked = pending.join(headers, "doc_id", "left").join(blocked, "doc_id", "left") \
        .withColumn("outcome", outcome).drop("header", "blocked").checkpoint()

    ready = checked.where("outcome = 'posted'").drop("outcome", "new_status")
    _, admitted = settle(tables.fund_lot, ready.where(F.col("doc_kind").isin("TRANSFER", "RETURN")), out, run_id)
    admitted = admitted.select("movement_id", F.lit(True).alias("admitted"))
    posted = ready.join(admitted, "movement_id", "left").where("doc_kind != 'RETURN' OR admitted").drop("admitted")
    sink_journal(document_journal(posted, tables.expense_rule, tables.bank_account, tables.system_config, tables.budget_code, as_of), out, run_id)

    rules = maybe_broadcast(tables.expense_rule.groupBy("category_id").agg(F.count("*").alias("rules")))
    rejected = (F.col("outcome") == "posted") & (F.col("doc_kind") == "RETURN") & F.col("admitted").isNull()
    is_posted = F.col("outcome") == "posted"
    result = checked.join(admitted, "movement_id", "left").join(rules, "category_id", "left") \
        .withColumn("outcome", F.when(rejected, "rejected").otherwise(F.col("outcome"))) \
        .select("movement_id", "doc_id", "doc_kind", "outcome", F.when(is_posted, F.col("new_status")).otherwise(F.col("status")).alias("new_status"),
                F.when(is_posted, F.coalesce("rules", F.lit(1))).otherwise(0).cast("long").alias("journal_lines"))
    statuses = write_statuses(result, out, "document_status", run_id)
    write_run(statuses.where("outcome != 'posted'"), os.path.join(out, "posting_findings"), run_id)
    return statuses
