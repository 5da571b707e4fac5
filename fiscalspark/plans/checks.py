"""Validation jobs. Each returns findings, one row per record and broken rule;
an error blocks its document, a warning does not.

Checks are column expressions exploded into finding rows (``array_compact`` of
``when`` tests), so a whole table is checked in one pass with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark import settings
from fiscalspark.functions import is_blank, row_hash, split_account_code
from fiscalspark.operators.joins import null_safe_on
from fiscalspark.operators.movements import money_sum
from fiscalspark.session import checkpoint_root

# Fields each document kind needs before it can be confirmed.
REQUIRED_FIELDS = {
    "RECEIPT": ["doc_date", "plan_id", "quarter"],
    "RECEIPT_EXTRA": ["doc_date", "plan_id", "quarter"],
    "TRANSFER": ["region", "unit_code", "doc_date", "giver_account_id", "receiver_account_id"],
    "RETURN": ["doc_date", "department_id", "cost_center_id", "budget_year", "source_id", "unit_code",
               "description"],
}
PLAN_REQUIRED = ["budget_code"]


def _explode_rules(df: DataFrame, keep: list, rules: list[Column]) -> DataFrame:
    return df.select(*keep, F.explode(F.array_compact(F.array(*rules))).alias("rule"))


def missing_fields() -> Column:
    """The rules that a fund-document line breaks, one for each required field it lacks. All are errors."""
    return F.array_compact(F.array(*[
        F.when((F.col("doc_kind") == F.lit(kind)) & is_blank(f), F.lit(f"missing_{f}"))
        for kind, fields in REQUIRED_FIELDS.items() for f in fields]))


def movement_required_fields(movements: DataFrame) -> DataFrame:
    """Missing required fields of fund-document lines (once per movement id).

    Copies of a line have the same findings, so only the findings are compared.
    """
    out = movements.select(F.col("movement_id").alias("record_id"), "doc_id", F.explode(missing_fields()).alias("rule")) \
        .dropDuplicates(["record_id", "rule"])
    return out.select(F.lit("fund_movement").alias("record_table"), "record_id", "doc_id", "rule",
                      F.lit("error").alias("severity"))


def plan_required_fields(requests: DataFrame) -> DataFrame:
    """Draft plan lines (status B) without a budget code."""
    r = requests.where(F.col("status") == F.lit(settings.PLAN_DRAFT))
    rules = [F.when(is_blank(f), F.lit(f"missing_{f}")) for f in PLAN_REQUIRED]
    out = _explode_rules(r, [F.col("id").alias("record_id")], rules)
    return out.select(F.lit("budget_request").alias("record_table"), "record_id",
                      F.lit(None).cast("long").alias("doc_id"), "rule", F.lit("error").alias("severity"))


def required_field_check(movements: DataFrame, requests: DataFrame) -> DataFrame:
    return movement_required_fields(movements).unionByName(plan_required_fields(requests))


def blocked_documents(movements: DataFrame) -> DataFrame:
    """Document ids with at least one error finding."""
    return movements.where(F.size(missing_fields()) > 0).select("doc_id").distinct()


def journal_contract_check(journal: DataFrame) -> DataFrame:
    """Every journal row against the field contract: widths, fixed values, required segments."""
    rules: list[Column] = []
    for n, width in enumerate(settings.SEGMENT_WIDTHS, start=1):
        c = F.col(f"segment{n}")
        rules.append(F.when(c.isNull(), F.lit(f"null_segment{n}")))
        if width is not None:
            rules.append(F.when(c.isNotNull() & (F.length(c) != width), F.lit(f"width_segment{n}")))
    rules.append(F.when(F.col("ledger_id").isNull(), F.lit("ledger_missing")))
    rules.append(F.when(~F.col("currency_code").eqNullSafe(F.lit(settings.CURRENCY)), F.lit("currency")))
    rules.append(F.when(~F.coalesce(F.col("actual_flag").isin("E", "B"), F.lit(False)), F.lit("flag")))
    out = _explode_rules(journal, ["transferno", "actual_flag", "line_number"], rules)
    sev = F.when(F.col("rule").startswith("null_") | F.col("rule").startswith("width_"), F.lit("error")) \
        .otherwise(F.lit("warning"))
    return out.withColumn("severity", sev)


def journal_leg_balance_check(journal: DataFrame) -> DataFrame:
    """Headers (transfer numbers) whose encumbrance and budget legs differ in total or rows."""
    e = F.col("actual_flag") == F.lit("E")
    b = F.col("actual_flag") == F.lit("B")
    zero = F.lit(0).cast("decimal(28,2)")
    g = journal.groupBy("transferno").agg(
        F.coalesce(money_sum(F.when(e, F.col("entered_dr"))), zero).alias("enc_total"),
        F.coalesce(money_sum(F.when(b, F.col("entered_dr"))), zero).alias("bg_total"),
        F.count(F.when(e, F.lit(1))).alias("enc_rows"),
        F.count(F.when(b, F.lit(1))).alias("bg_rows"))
    return g.where((F.col("enc_total") != F.col("bg_total")) | (F.col("enc_rows") != F.col("bg_rows")))


# --- account codes -----------------------------------------------------------

def account_code_tokens(items: DataFrame) -> DataFrame:
    """Tokens of each item's dotted account code, as the regional journal reads them."""
    tok = split_account_code("account_code")
    return items.select("id", tok.alias("tokens"), F.size(tok).cast("int").alias("token_count"))


def account_code_check(items: DataFrame) -> DataFrame:
    """Items whose code does not consist of exactly 13 non-empty dot-separated tokens."""
    code = F.col("account_code")
    count = F.size(split_account_code(code)).cast("int")
    empty = code.contains("..") | code.startswith(".") | code.endswith(".")
    rule = (F.when(code.isNull() | (F.trim(code) == F.lit("")), F.lit("missing"))
            .when(empty, F.lit("empty_token"))
            .when(count != 13, F.lit("count")))
    return items.select("id", count.alias("token_count"), rule.alias("rule")).where(F.col("rule").isNotNull())


def distinct_account_codes(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct stored codes of items that have a header."""
    h = headers.select(F.col("id").alias("reservation_id"))
    return (items.where(F.col("account_code").isNotNull())
            .join(h, "reservation_id", "left_semi").select("account_code").distinct())


def regional_item_sample(items: DataFrame, headers: DataFrame, n: int = 5) -> DataFrame:
    """The first n items (by id) of region-P headers that carry an account code."""
    h = headers.where(F.col("region") == F.lit("P")).select(F.col("id").alias("reservation_id"))
    return (items.where(F.col("account_code").isNotNull()).join(h, "reservation_id", "left_semi")
            .select("id", "reservation_id", "account_code", "description").orderBy("id").limit(n))


def regional_code_sample_distinct(items: DataFrame, headers: DataFrame, n: int = 5) -> DataFrame:
    """Distinct codes among the first n items with a header; the limit applies first."""
    h = headers.select(F.col("id").alias("reservation_id"))
    first = (items.where(F.col("account_code").isNotNull()).join(h, "reservation_id", "left_semi")
             .select("id", "account_code").orderBy("id").limit(n))
    return first.select("account_code").distinct()


# --- carry-forward diagnostics -------------------------------------------------

def carry_forward_filter_funnel(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Regional items surviving each header filter, by header region."""
    h = headers.select(F.col("id").alias("reservation_id"), "region",
                       F.col("interface_round").isNotNull().alias("__round"), F.lit(True).alias("has_header"))
    j = items.select("reservation_id").join(h, "reservation_id", "left")
    g = j.groupBy("region", F.coalesce(F.col("has_header"), F.lit(False)).alias("has_header")).agg(
        F.count(F.lit(1)).alias("items"),
        F.count(F.when(F.col("__round"), F.lit(1))).alias("with_round"))
    is_p = F.col("region").eqNullSafe(F.lit("P"))
    return g.select("region", "has_header", "items", "with_round",
                    F.when(is_p, 2 * F.col("items")).otherwise(F.lit(0)).cast("long").alias("journal_rows"),
                    F.when(is_p, 2 * F.col("with_round")).otherwise(F.lit(0)).cast("long")
                    .alias("journal_rows_with_round"))


def orphan_lines(headers: DataFrame, lines: DataFrame, items: DataFrame, banks: DataFrame) -> DataFrame:
    """Lines the journals would drop: no header, or a bank row that does not exist."""
    h = headers.select(F.col("id").alias("reservation_id"))
    no_hdr_lines = lines.select("id", "reservation_id").join(h, "reservation_id", "left_anti")
    no_hdr_items = items.select("id", "reservation_id").join(h, "reservation_id", "left_anti")
    b = banks.select(F.col("id").alias("bank_row_id"))
    no_bank = items.where(F.col("bank_row_id").isNotNull()).select("id", "bank_row_id").join(b, "bank_row_id",
                                                                                             "left_anti")
    return (no_hdr_lines.select(F.lit("reservation_category").alias("source_table"), F.col("id").alias("line_id"),
                                F.lit("no_header").alias("reason"))
            .unionByName(no_hdr_items.select(F.lit("reservation_item").alias("source_table"),
                                             F.col("id").alias("line_id"), F.lit("no_header").alias("reason")))
            .unionByName(no_bank.select(F.lit("reservation_item").alias("source_table"),
                                        F.col("id").alias("line_id"), F.lit("no_bank_row").alias("reason"))))


#: Buckets of keys whose checksums are compared before any rows are.
DIFF_BUCKETS = 4096


def differing_buckets(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Each ``bucket`` with its number of ``rows`` on the left and whether the sides ``differ`` there.

    A bucket's checksum does not depend on the order of its rows, so neither side is sorted or joined.
    """
    def sums(df: DataFrame, side: int) -> DataFrame:
        row = row_hash(columns)
        return df.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(row).alias("x"), F.sum(row.cast("decimal(38,0)")).alias("s")) \
            .withColumn("side", F.lit(side))

    both = F.struct("n", "x", "s")
    pairs = sums(left, 0).unionByName(sums(right, 1)).groupBy("bucket").agg(
        F.max(F.when(F.col("side") == 0, both)).alias("l"), F.max(F.when(F.col("side") == 1, both)).alias("r"))
    return pairs.select("bucket", F.coalesce("l.n", F.lit(0)).alias("rows"), (~F.col("l").eqNullSafe(F.col("r"))).alias("differ"))


def journal_diff(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Row-by-row comparison of two journals on ``keys``, which are unique on each side: per column, how many matched
    rows differ, plus rows present on one side only. Only buckets of keys with different checksums are joined."""
    cols = [c for c in left.columns if c in right.columns and c not in keys]
    checkpoint_root(left.sparkSession)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(DIFF_BUCKETS)).alias("bucket")
    left = left.select(bucket, *keys, *cols).checkpoint()
    right = right.select(*[F.col(c).cast(left.schema[c].dataType).alias(c) for c in (*keys, *cols)]).select(bucket, *keys, *cols).checkpoint()
    buckets = differing_buckets(left, right, [*keys, *cols]).checkpoint()
    differing = F.broadcast(buckets.where("differ").select("bucket"))  # DIFF_BUCKETS rows at most

    l = left.join(differing, "bucket", "left_semi").select(*keys, *[F.col(c).alias(f"l_{c}") for c in cols]).withColumn("__l", F.lit(True))
    r = right.join(differing, "bucket", "left_semi").select(*keys, *[F.col(c).alias(f"r_{c}") for c in cols]).withColumn("__r", F.lit(True))
    both = F.col("__l").isNotNull() & F.col("__r").isNotNull()
    compared = l.join(r, null_safe_on(l, r, [(k, k) for k in keys]), "full").agg(
        *[F.count_if(both & ~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}"))).alias(c) for c in cols],
        F.count_if(F.col("__r").isNull()).alias("__left_only"), F.count_if(F.col("__l").isNull()).alias("__right_only"),
        F.count_if(both).alias("__matched"))
    rows = compared.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("differing")) for c in compared.columns])))
    equal = buckets.where("NOT differ").agg(F.lit("__matched").alias("column"), F.coalesce(F.sum("rows"), F.lit(0)).alias("differing"))
    return rows.unionByName(equal).groupBy("column").agg(F.sum("differing").alias("differing"))


def carry_forward_batch_trace(registry: DataFrame, lots: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Each outgoing carry-forward batch, followed through its lot to the reservation line it carried.

    ``outcome`` names the first break: no_lot, no_line, no_header, other_transfer; else matched.
    """
    batches = registry.where((F.col("interface_type") == F.lit("O")) & F.col("batch_name").rlike("^(ENC|BG)")) \
        .select("round_no", "batch_name", "lot_id").distinct()
    lot = lots.select(F.col("id").alias("lot_id"), F.lit(True).alias("has_lot"), F.col("reservation_category_id").alias("line_id"))
    line = lines.select(F.col("id").alias("line_id"), F.lit(True).alias("has_line"), "reservation_id")
    header = headers.select(F.col("id").alias("reservation_id"), F.lit(True).alias("has_header"), "transfer_no")
    chain = batches.join(lot, "lot_id", "left").join(line, "line_id", "left").join(header, "reservation_id", "left")
    outcome = (F.when(F.col("has_lot").isNull(), F.lit("no_lot")).when(F.col("has_line").isNull(), F.lit("no_line"))
               .when(F.col("has_header").isNull(), F.lit("no_header"))
               .when(~F.col("transfer_no").eqNullSafe(F.col("round_no")), F.lit("other_transfer")).otherwise(F.lit("matched")))
    return chain.select("round_no", "batch_name", "lot_id", F.when(F.col("has_line"), F.col("line_id")).alias("line_id"),
                        "transfer_no", outcome.alias("outcome"))
