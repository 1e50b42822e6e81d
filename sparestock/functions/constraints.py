"""Table constraints applied to whole batches of rows.

``validate_rows`` checks a batch against a table's declaration (types that
must parse, required columns, lengths, money range, the order status
domain).  ``check_keys`` finds rows whose key is already taken, by the
stored table or by an earlier valid row of the batch.  ``check_references``
finds non-null foreign keys with no parent.  All compare keys trimmed and
upper-cased, and all are joins or aggregates, never row loops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparestock.functions.columns import key, money_from_double, too_long, within_money
from sparestock.sources import schemas

# Per table: columns that must be present, and length limits.
REQUIRED = {
    "shop_vendors": ["vendor_id", "vendor_name"],
    "shop_parts": ["part_id", "part_name", "vehicle_type", "manufacturer"],
    "shop_sales": ["part_id", "quantity", "unit_price", "sale_date"],
    "purchase_orders": ["part_id", "quantity_ordered", "order_date"],
}
LIMITS = {
    "shop_vendors": schemas.VENDOR_LIMITS,
    "shop_parts": schemas.PART_LIMITS,
    "shop_sales": {"part_id": 20},
    "purchase_orders": {"part_id": 20, "vendor_id": 10},
}


def _parses(col: str, dtype: T.DataType) -> Column:
    """True when a non-null value can be stored as ``dtype``."""
    if isinstance(dtype, T.DecimalType):
        return F.coalesce(within_money(money_from_double(F.col(col).cast("double"))), F.lit(False))
    return F.col(col).try_cast(dtype).isNotNull()


def validate_rows(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` with ``reason``: ``invalid`` when a row breaks the declaration of ``table``, else null.

    Columns of ``rows`` that the table declares are checked for type (a value
    that cannot be stored is invalid), the required ones for presence, string
    ones for length, money ones for the decimal(10,2) range, and ``status``
    for the order domain, ignoring case and surrounding spaces.  Signs and
    e-mail formats are not checked.
    """
    declared = {f.name: f.dataType for f in schemas.TABLES[table].fields}
    bad = F.lit(False)
    for col in rows.columns:
        if col not in declared or col == "seq":
            continue
        dtype = declared[col]
        if not isinstance(dtype, T.StringType):
            bad = bad | (F.col(col).isNotNull() & ~_parses(col, dtype))
    for col in REQUIRED[table]:
        if col in rows.columns:
            bad = bad | F.col(col).isNull()
    for col, limit in LIMITS[table].items():
        if col in rows.columns:
            bad = bad | too_long(col, limit)
    if table == "purchase_orders" and "status" in rows.columns:
        status = F.lower(F.trim(F.col("status")))
        bad = bad | (F.col("status").isNotNull() & ~status.isin(*schemas.ORDER_STATUSES))
    return rows.withColumn("reason", F.when(bad, F.lit("invalid")))


def check_keys(rows: DataFrame, existing: DataFrame, key_col: str, order_col: str = "seq") -> DataFrame:
    """``rows`` with ``duplicate``: true when the key is stored already or taken by an earlier row.

    Rows already carrying a ``reason`` do not take a key.  The earliest
    remaining row per key (by ``order_col``) wins; one aggregate finds it.
    """
    taken = existing.select(key(key_col).alias("_stored")).distinct()
    eligible = F.col("reason").isNull() if "reason" in rows.columns else F.lit(True)
    first = (
        rows.where(eligible)
        .groupBy(key(key_col).alias("_first_key"))
        .agg(F.min(order_col).alias("_first"))
    )
    checked = (
        rows.join(taken, key(key_col) == F.col("_stored"), "left")
        .join(first, key(key_col) == F.col("_first_key"), "left")
    )
    duplicate = eligible & (F.col("_stored").isNotNull() | (F.col(order_col) != F.col("_first")))
    return checked.withColumn("duplicate", F.coalesce(duplicate, F.lit(False))).drop("_stored", "_first_key", "_first")


def check_references(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str | None = None) -> DataFrame:
    """Rows of ``child`` whose non-null ``child_col`` names no row of ``parent``."""
    parents = parent.select(key(parent_col or child_col).alias("_parent")).distinct()
    named = child.where(F.col(child_col).isNotNull())
    return named.join(parents, key(child_col) == F.col("_parent"), "left_anti")
