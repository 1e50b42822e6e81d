"""Sales as the reports count them.

The sales extract repeats some rows; copies are identical in every column,
so a sale is one ``sale_id``.  A sale's ``part_id`` matches the catalog
ignoring case and surrounding spaces.

Filters belong *before* ``distinct_sales``: a date filter cannot be pushed
through the de-duplicating aggregate, and filtering first keeps both the
Parquet pushdown and a smaller shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparestock.functions.columns import key


def distinct_sales(sales: DataFrame) -> DataFrame:
    """One row per ``sale_id``.

    Rows sharing a ``sale_id`` are identical copies, so ``distinct()`` over
    the projected columns (which must include ``sale_id``) keeps exactly one
    per sale.  Unlike ``dropDuplicates(["sale_id"])`` it stays a hash
    aggregate with no ``first()`` buffers, and filters on any kept column
    still push through it.  The shuffle is keyed by the whole row, which a
    hot part cannot skew because ``sale_id`` varies.
    """
    if "sale_id" not in sales.columns:
        raise ValueError("distinct_sales needs the sale_id column")
    return sales.distinct()



def with_part_key(sales: DataFrame) -> DataFrame:
    return sales.withColumn("part_key", key("part_id"))


def sales_in_catalog(sales: DataFrame, parts: DataFrame, *part_cols: str) -> DataFrame:
    """Distinct sales that match a catalog part, with the requested catalog columns.

    ``part_id`` becomes the catalog's spelling.  The join is left to the
    optimizer: the catalog is broadcast when its measured size is under the
    broadcast threshold, otherwise both sides shuffle on the key and adaptive
    execution splits the partition of a hot part.
    """
    catalog = parts.select(
        key("part_id").alias("part_key"),
        F.col("part_id").alias("_catalog_part_id"),
        *part_cols,
    )
    return (
        with_part_key(distinct_sales(sales))
        .join(catalog, "part_key")
        .withColumn("part_id", F.col("_catalog_part_id"))
        .drop("_catalog_part_id")
    )


def sales_per_part(sales: DataFrame) -> DataFrame:
    """Per normalised part: units, revenue, transactions, first and last sale date.

    ``revenue`` is included when ``total_price`` is among the columns; pass
    only the columns needed, since every column takes part in the
    de-duplication.  Partial aggregation runs before the shuffle, so a part holding a large
    share of all sales costs one row per map task, not its whole history.
    """
    revenue = [F.sum("total_price").alias("revenue")] if "total_price" in sales.columns else []
    return (
        with_part_key(distinct_sales(sales))
        .groupBy("part_key")
        .agg(
            F.sum("quantity").alias("units"),
            *revenue,
            F.count(F.lit(1)).alias("transactions"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
        )
    )
