"""Fund-movement helpers shared by the balance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark import settings
from fiscalspark.schemas import POOL


def once_per_movement(movements: DataFrame, *within: str) -> DataFrame:
    """One row per movement id (and value of the columns ``within``). Re-sent copies of a movement are
    identical, so any copy will do; the shuffle is on the movement id, which has no hot value."""
    return movements.dropDuplicates(["movement_id", *within])


def of_kind(movements: DataFrame, *kinds: str) -> DataFrame:
    return movements.where(F.col("doc_kind").isin(*kinds))


def posted(movements: DataFrame) -> DataFrame:
    """Posted lines with an amount."""
    return movements.where((F.col("status") == F.lit(settings.POSTED)) & F.col("amount").isNotNull())


def eligible_lots(lots: DataFrame) -> DataFrame:
    """Lots a drawdown may use: every type but the return pool T and R (NULL type is eligible)."""
    return lots.where(F.col("lot_type").isNull() | ~F.col("lot_type").isin(*settings.INELIGIBLE_LOT_TYPES))


def pool_cols() -> list[str]:
    return list(POOL)


def z(c) -> F.Column:
    """NULL money counts as zero."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(0).cast("decimal(18,2)"))


def money(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("decimal(18,2)")


def money_sum(c) -> F.Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("decimal(28,2)")
