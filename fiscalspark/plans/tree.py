"""The budget tree (plan > product > activity > category) and its category-level rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def leaf_category_rows(tree: DataFrame) -> DataFrame:
    """Category-level rows: those whose category equals the node id."""
    return tree.where(F.col("category_id") == F.col("node_id"))
