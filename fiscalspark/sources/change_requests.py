"""Budget-code change requests submitted as JSON documents.

A request names a budget year and form type and lists items, each moving one
(product, activity, category) from an old budget code to a new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHANGE_REQUEST = T.StructType([
    T.StructField("budgetYear", T.IntegerType()),
    T.StructField("budgetFormTypeId", T.IntegerType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("productId", T.IntegerType()),
        T.StructField("activitycodeId", T.StringType()),
        T.StructField("categoryId", T.LongType()),
        T.StructField("oldBudgetcodeid", T.StringType()),
        T.StructField("newBudgetcodeid", T.StringType()),
    ]))),
])


def _blank(c: str) -> Column:
    """A text field with blank values as NULL."""
    return F.when(F.trim(F.col(c)) == "", None).otherwise(F.col(c))


def flatten_change_requests(docs: DataFrame, json_col: str = "json") -> DataFrame:
    """One row per item with the request's year and form type. Unparseable
    documents give no rows; blank codes become NULL."""
    parsed = docs.select(F.from_json(F.col(json_col), CHANGE_REQUEST).alias("r")).where(F.col("r").isNotNull())
    items = parsed.select(F.col("r.budgetYear").alias("budget_year"), F.col("r.budgetFormTypeId").alias("form_type"),
                          F.inline(F.coalesce(F.col("r.items"), F.array().cast(CHANGE_REQUEST["items"].dataType))))
    return items.select("budget_year", "form_type", F.col("productId").alias("product_id"),
                        _blank("activitycodeId").alias("activity_id"), F.col("categoryId").alias("category_id"),
                        _blank("oldBudgetcodeid").alias("old_budget_code"),
                        _blank("newBudgetcodeid").alias("new_budget_code"))


def read_change_requests(spark, path: str) -> DataFrame:
    """JSON documents, one per line, from a folder of text files."""
    return flatten_change_requests(spark.read.text(path).withColumnRenamed("value", "json"))
