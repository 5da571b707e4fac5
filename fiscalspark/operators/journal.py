"""Shared pieces of every journal: leg expansion, lookups and the output contract."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalspark import settings
from fiscalspark.operators.joins import maybe_broadcast
from fiscalspark.operators.numbering import running_within_groups
from fiscalspark.schemas import JOURNAL, REGIONAL_JOURNAL_COLUMNS

# The two legs of a carry-forward line: (leg, actual flag).
LEGS = (("ENC", "E"), ("BG", "B"))


def expand_legs(df: DataFrame, legs=LEGS) -> DataFrame:
    """Two rows per input row, one per leg, as a generator rather than a join."""
    arr = F.array(*[F.struct(F.lit(leg).alias("leg"), F.lit(flag).alias("actual_flag")) for leg, flag in legs])
    return df.withColumn("__leg", F.explode(arr)).select("*", "__leg.leg", "__leg.actual_flag").drop("__leg")


def config_value(config: DataFrame, key: str, alias: str) -> DataFrame:
    """Rows of the configuration table for one case-sensitive key, as one column."""
    return config.where(F.col("config_key") == F.lit(key)).select(F.col("config_value").alias(alias))


def join_config(df: DataFrame, config: DataFrame, key: str, alias: str) -> DataFrame:
    """Left join on a constant test: no match gives NULL, k matches give k copies.

    Configuration keys are unique, so the broadcast side holds at most one row
    and the broadcast nested loop over it adds one column to every row.
    """
    return df.join(F.broadcast(config_value(config, key, alias)), F.lit(True), "left")


def cash_accounts(accounts: DataFrame) -> DataFrame:
    """Bank account id -> cash account; a lookup, broadcast while its size estimate is small."""
    return maybe_broadcast(accounts.select(F.col("id").alias("__acct_id"), "cash_account"))


def join_bank_roles(df: DataFrame, accounts: DataFrame, giver_col: str, receiver_col: str,
                    giver_out: str = "giver_cash", receiver_out: str = "receiver_cash") -> DataFrame:
    """One account lookup joined twice, as giver and as receiver."""
    acct = cash_accounts(accounts)
    g = acct.select(F.col("__acct_id").alias("__g_id"), F.col("cash_account").alias(giver_out))
    r = acct.select(F.col("__acct_id").alias("__r_id"), F.col("cash_account").alias(receiver_out))
    out = df.join(g, df[giver_col] == g["__g_id"], "left").drop("__g_id")
    return out.join(r, out[receiver_col] == r["__r_id"], "left").drop("__r_id")


def join_expense_rules(df: DataFrame, rules: DataFrame, category_col: str = "category_id") -> DataFrame:
    """Adds segments 8, 10 and 11 by category; a category with two rules gives two rows, with ``rule_no`` 1 and 2."""
    segments = ["expense_type", "account_no", "sub_account_no"]
    order = Window.partitionBy("category_id").orderBy(*[F.asc_nulls_last(c) for c in segments])
    r = maybe_broadcast(rules.select(F.col("category_id").alias("__rule_cat"), *segments, F.row_number().over(order).alias("rule_no")))
    return df.join(r, df[category_col] == r["__rule_cat"], "left").drop("__rule_cat")


def count_lines_before(lines: DataFrame, rules: DataFrame, group_cols: Sequence[str], order_cols: Sequence, chunk: Column,
                       copies: Mapping[str, Column] | None = None) -> DataFrame:
    """Adds ``rules``, how many journal lines the expense rules make of a line, and ``lines_before``, their sum
    over the earlier lines of its group.

    Journal lines can so be numbered without sorting the joined rows: only the lines
    themselves are read twice. ``rule_line_number`` gives the number after the joins.
    ``copies`` adds more such sums by name, in which a line counts several times.
    """
    counts = maybe_broadcast(rules.groupBy(F.col("category_id").alias("__rule_cat")).agg(F.count("*").alias("__rules")))
    counted = lines.join(counts, lines["category_id"] == counts["__rule_cat"], "left") \
        .withColumn("rules", F.coalesce("__rules", F.lit(1))).drop("__rule_cat", "__rules")
    sizes = {"lines_before": F.col("rules"), **{k: F.col("rules") * n for k, n in (copies or {}).items()}}
    summed = running_within_groups(counted, group_cols, order_cols, chunk=chunk, sums=sizes)
    return summed.withColumns({k: F.col(k) - size for k, size in sizes.items()})


def rule_line_number() -> Column:
    """Number of a journal line in its group, after ``count_lines_before`` and ``join_expense_rules``."""
    return (F.col("lines_before") + F.coalesce("rule_no", F.lit(1))).cast("int")


def journal_select(df: DataFrame, values: Mapping[str, Column], regional: bool = False,
                   extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Project to the journal contract: every column in order, typed, NULL when not given.

    ``extra`` columns (for example a line id used to compare two journals) are
    appended after the contract columns.
    """
    out = []
    for f in JOURNAL.fields:
        if regional and f.name not in REGIONAL_JOURNAL_COLUMNS:
            continue
        v = values.get(f.name)
        out.append((v if v is not None else F.lit(None)).cast(f.dataType.simpleString()).alias(f.name))
    out.extend(v.alias(k) for k, v in (extra or {}).items())
    return df.select(*out)


def common_values() -> dict[str, Column]:
    """Columns shared by every journal kind."""
    return {
        "user_je_source_name": F.lit(settings.SOURCE_NAME),
        "currency_code": F.lit(settings.CURRENCY),
        "attribute3": F.lit(None).cast("string"),
        "segment12": F.lit(settings.SPARE1),
        "segment13": F.lit(settings.SPARE2),
        "entered_cr": F.lit(None),
        "accounted_cr": F.lit(None),
    }


def sort_journal(df: DataFrame, line_id: str | None = None, repeats: Mapping[str, str] | None = None) -> DataFrame:
    """Transfer number, line id, then flag descending (E before B). A full range shuffle:
    use it only when a sorted file is required.

    ``repeats`` gives columns that always equal another, with the name of that one. They
    are filled after the shuffle.
    """
    keys = [F.col("transferno").asc_nulls_last()]
    if line_id:
        keys.append(F.col(line_id).asc())
    keys.append(F.col("actual_flag").desc())
    repeats = repeats or {}
    return df.drop(*repeats).orderBy(*keys).withColumns({k: F.col(same) for k, same in repeats.items()}).select(*df.columns)
