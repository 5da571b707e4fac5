"""Code lookups: expense-rule pivot and budget-code (segment 9) lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark.operators.joins import maybe_broadcast
from fiscalspark.operators.movements import once_per_movement

# Segment numbers an expense rule supplies, with the column each becomes.
RULE_SEGMENTS = {5: "plan_segment", 8: "expense_type", 10: "account_no", 11: "sub_account_no"}


def pivot_expense_rules(long_rules: DataFrame) -> DataFrame:
    """Long (category_id, rule_id, segment_num, segment_value) lookups to one wide row per category.

    The pivot values are fixed, so Spark does not scan for them. A category with
    several rules keeps the first one as a whole, never segments of different rules.
    """
    wide = (long_rules.groupBy("category_id", "rule_id").pivot("segment_num", list(RULE_SEGMENTS))
            .agg(F.min("segment_value")))
    segments = F.struct(*[F.col(str(n)).alias(name) for n, name in RULE_SEGMENTS.items()])
    return wide.groupBy("category_id").agg(F.min_by(segments, "rule_id").alias("rule")).select("category_id", "rule.*")


CODE_KEY = ["budget_year", "product_id", "activity_id", "category_id"]


def find_budget_codes(lines: DataFrame, codes: DataFrame, by_source: bool | Column = False) -> DataFrame:
    """``lines`` with ``found_code``: the budget code of their year, product, activity and category.

    Supplementary money has codes of its own, which also name the source. A missing
    value matches nothing; of several codes the one with the smallest id counts.
    Where lines of both are mixed, the column ``by_source`` is true for the supplementary ones.
    """
    columns, key = lines.columns, [*CODE_KEY, "source_id"]
    if isinstance(by_source, Column):
        key = [*CODE_KEY, "code_has_source", "code_source"]
        lines = lines.withColumns({"code_has_source": by_source, "code_source": F.when(by_source, F.col("source_id")).otherwise("")})
        codes = codes.withColumns({"code_has_source": F.col("source_id").isNotNull(), "code_source": F.coalesce("source_id", F.lit(""))})
    elif not by_source:
        key, codes = CODE_KEY, codes.where(F.col("source_id").isNull())
    first = codes.dropna(subset=key).groupBy(*key).agg(F.min_by("code", "id").alias("found_code"))
    return lines.join(maybe_broadcast(first), key, "left").select(*columns, "found_code")


def with_budget_codes(receipts: DataFrame, codes: DataFrame, supplementary: bool | Column = False) -> DataFrame:
    """Receipt lines with the ledger's code of their coding as ``budget_code``, null where it has none."""
    return find_budget_codes(receipts, codes, by_source=supplementary).withColumn("budget_code", F.col("found_code")).drop("found_code")


def lookup_budget_code(movements: DataFrame, codes: DataFrame) -> DataFrame:
    """Segment 9 of receipt, supplementary and transfer lines, beside the code they carry."""
    m = once_per_movement(movements.where(F.col("doc_kind").isin("RECEIPT", "RECEIPT_EXTRA", "TRANSFER")))
    m = m.select("movement_id", "doc_id", "doc_kind", *CODE_KEY, "source_id",
                 F.col("budget_code").alias("stored_budget_code"))
    extra = F.col("doc_kind") == F.lit("RECEIPT_EXTRA")
    found = find_budget_codes(m.where(~extra), codes).unionByName(find_budget_codes(m.where(extra), codes, by_source=True))
    return found.withColumnRenamed("found_code", "segment9").withColumn("found", F.col("segment9").isNotNull())


def received_funds_by_budget_code(receipts: DataFrame, codes: DataFrame) -> DataFrame:
    """Money received per budget year and ledger budget code, regular and supplementary; a null code holds what has none yet."""
    lines = once_per_movement(receipts)
    regular, extra = (with_budget_codes(lines.where(F.col("doc_kind") == kind), codes, supplementary=more)
                      for kind, more in (("RECEIPT", False), ("RECEIPT_EXTRA", True)))

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("doc_kind") == kind, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")

    return regular.unionByName(extra).groupBy("budget_year", "budget_code").agg(
        F.count("*").alias("lines"), total("RECEIPT").alias("regular"), total("RECEIPT_EXTRA").alias("supplementary"))


def budget_code_table(requests: DataFrame) -> DataFrame:
    """Budget codes in use by (year, product, activity, category), from the request lines that carry
    one; where lines disagree, the most recently updated line's code wins."""
    when = F.struct(F.coalesce(F.col("updated_on"), F.col("created_on")), F.col("id"))
    return (requests.where(F.col("budget_code").isNotNull()).groupBy(*CODE_KEY)
            .agg(F.max_by("budget_code", when).alias("budget_code")))
