"""Catalog and vendor queries: lookups, listings and catalog checks.

Key lookups take a DataFrame of keys (or a small list) and become semi
joins, so a lookup of millions of ids is a join rather than a huge ``IN``
list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparestock.functions.columns import blank_to_null, key
from sparestock.operators.replenish import STOCK_FLOOR, velocity_by_key
from sparestock.operators.sales import distinct_sales
from sparestock.sources.schemas import OPEN_STATUSES


def _key_frame(spark: SparkSession, ids: DataFrame | Iterable[str | None], col: str) -> DataFrame:
    """Normalised lookup keys as a one-column DataFrame ``_k``; nulls never match."""
    if isinstance(ids, DataFrame):
        frame = ids.select(F.col(ids.columns[0]).alias(col))
    else:
        schema = T.StructType([T.StructField(col, T.StringType(), True)])
        frame = spark.createDataFrame([(v,) for v in ids], schema)
    return frame.select(key(col).alias("_k")).where(F.col("_k").isNotNull())


def vendors_list(vendors: DataFrame) -> DataFrame:
    """All vendors, by name ignoring case, then id; values as stored."""
    return vendors.orderBy(F.lower("vendor_name"), "vendor_id")


def vendor_get(vendors: DataFrame, vendor_ids: DataFrame | Iterable[str | None]) -> DataFrame:
    """Vendors whose id equals a listed id ignoring case and surrounding spaces, each once."""
    keys = _key_frame(vendors.sparkSession, vendor_ids, "vendor_id")
    return vendors.join(keys, key("vendor_id") == keys["_k"], "left_semi")


def _vendor_contact(vendors: DataFrame) -> DataFrame:
    return vendors.select(
        "vendor_id",
        "vendor_name",
        F.col("address").alias("vendor_address"),
        F.col("phone").alias("vendor_phone"),
    )


def part_get(parts: DataFrame, vendors: DataFrame, part_ids: DataFrame | Iterable[str | None]) -> DataFrame:
    """Parts whose id equals a listed id ignoring case and spaces, with their vendor's contact."""
    keys = _key_frame(parts.sparkSession, part_ids, "part_id")
    found = parts.join(keys, key("part_id") == keys["_k"], "left_semi")
    return found.join(_vendor_contact(vendors), "vendor_id", "left").select(
        *parts.columns, "vendor_name", "vendor_address", "vendor_phone"
    )


def parts_listing(
    parts: DataFrame,
    vendors: DataFrame,
    sales: DataFrame,
    as_of,
    search: str | None = None,
    vehicle_type: str | None = None,
    vendor_id: str | None = None,
) -> DataFrame:
    """The catalog with vendor, one-decimal velocity and low-stock flag, optionally filtered.

    ``search`` matches ``part_name``, ``part_id`` or ``manufacturer`` ignoring
    case, with ``%`` and ``_`` in the term acting as wildcards; a backslash is an ordinary character.
    """
    kept = parts
    search = blank_to_null(search)
    if search is not None:
        pattern = "%" + search.replace("\\", "\\\\") + "%"
        kept = kept.where(
            F.col("part_name").ilike(pattern) | F.col("part_id").ilike(pattern) | F.col("manufacturer").ilike(pattern)
        )
    vehicle_type = blank_to_null(vehicle_type)
    if vehicle_type is not None:
        kept = kept.where(F.lower("vehicle_type") == F.lit(vehicle_type.lower()))
    vendor_id = blank_to_null(vendor_id)
    if vendor_id is not None:
        kept = kept.where(F.lower("vendor_id") == F.lit(vendor_id.lower()))

    velocity = velocity_by_key(sales, as_of, 1).select("part_key", "rate")
    rate = F.coalesce(F.col("rate"), F.lit(0).cast("decimal(2,0)"))
    low = F.when(rate > 0, F.col("current_stock") < rate).otherwise(F.col("current_stock") <= STOCK_FLOOR)
    vendor_cols = vendors.select("vendor_id", "vendor_name", F.col("address").alias("vendor_address"))
    return (
        kept.withColumn("part_key", key("part_id"))
        .join(velocity, "part_key", "left")
        .join(vendor_cols, "vendor_id", "left")
        .select(
            *parts.columns,
            "vendor_name",
            "vendor_address",
            rate.cast("double").alias("weekly_avg_sales"),
            rate.cast("double").alias("threshold"),
            low.alias("low_stock"),
        )
        .orderBy(F.lower("part_name"), "part_id")
    )


def _normalise_text(col: str):
    """Trim, collapse every run of Unicode white space to one space, lower-case."""
    collapsed = F.regexp_replace(F.col(col), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def catalog_duplicate_names(parts: DataFrame) -> DataFrame:
    """Groups of two or more parts whose normalised name, manufacturer and vehicle type agree."""
    keyed = parts.select(
        _normalise_text("part_name").alias("name_key"),
        _normalise_text("manufacturer").alias("manufacturer_key"),
        _normalise_text("vehicle_type").alias("vehicle_key"),
        "part_id",
    )
    return (
        keyed.groupBy("name_key", "manufacturer_key", "vehicle_key")
        .agg(F.count(F.lit(1)).alias("parts"), F.sort_array(F.collect_list("part_id")).alias("part_ids"))
        .where(F.col("parts") >= 2)
    )


def stock_valuation_by_vendor(parts: DataFrame, vendors: DataFrame) -> DataFrame:
    """Units and value on hand per part vendor; parts without a vendor form the null group."""
    per_vendor = parts.groupBy(key("vendor_id").alias("vendor_id")).agg(
        F.count(F.lit(1)).alias("parts"),
        F.sum("current_stock").cast("bigint").alias("units"),
        F.sum(F.col("current_stock") * F.col("price")).cast("decimal(38,2)").alias("value"),
    )
    names = vendors.select(key("vendor_id").alias("vendor_id"), "vendor_name")
    return per_vendor.join(names, "vendor_id", "left").select("vendor_id", "vendor_name", "parts", "units", "value")


def vendor_delete_impact(vendors: DataFrame, parts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per vendor: parts and purchase orders that would lose their vendor link on delete."""
    part_counts = parts.groupBy(key("vendor_id").alias("_k")).agg(F.count(F.lit(1)).alias("parts"))
    order_counts = orders.groupBy(key("vendor_id").alias("_k")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("status").isin(*OPEN_STATUSES), 1)).alias("open_orders"),
    )
    return (
        vendors.select("vendor_id", "vendor_name", key("vendor_id").alias("_k"))
        .join(part_counts, "_k", "left")
        .join(order_counts, "_k", "left")
        .select(
            "vendor_id",
            "vendor_name",
            F.coalesce("parts", F.lit(0)).cast("bigint").alias("parts"),
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce("open_orders", F.lit(0)).cast("bigint").alias("open_orders"),
        )
    )


def part_delete_blockers(parts: DataFrame, sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Per part: the distinct sales and the orders of any status that block its deletion."""
    sale_counts = (
        distinct_sales(sales.select("sale_id", "part_id"))
        .groupBy(key("part_id").alias("_k"))
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    order_counts = orders.groupBy(key("part_id").alias("_k")).agg(F.count(F.lit(1)).alias("orders"))
    sales_n = F.coalesce("sales", F.lit(0)).cast("bigint")
    orders_n = F.coalesce("orders", F.lit(0)).cast("bigint")
    return (
        parts.select("part_id", key("part_id").alias("_k"))
        .join(sale_counts, "_k", "left")
        .join(order_counts, "_k", "left")
        .select("part_id", sales_n.alias("sales"), orders_n.alias("orders"), ((sales_n == 0) & (orders_n == 0)).alias("deletable"))
    )


def integrity_audit(vendors: DataFrame, parts: DataFrame, sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Every key and reference violation across the stored tables, one row per offending value.

    Each check is an aggregate or an anti join; the results are unioned.
    """
    def repeated(df: DataFrame, col: str, check: str) -> DataFrame:
        return (
            df.groupBy(key(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .where((F.col("rows") > 1) & F.col("value").isNotNull())
            .select(F.lit(check).alias("check"), "value", "rows")
        )

    # One shuffle by sale_id serves both steps: copies go, and ids that still have several rows conflict.
    sale_versions = (
        sales.where("sale_id is not null")
        .repartition("sale_id")
        .distinct()
        .groupBy("sale_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where("rows > 1")
        .select(F.lit("sale_key_conflict").alias("check"), F.col("sale_id").cast("string").alias("value"), "rows")
    )
    vendor_keys = vendors.select(key("vendor_id").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    part_keys = parts.select(key("part_id").alias("_k")).where(F.col("_k").isNotNull()).distinct()

    def orphans(df: DataFrame, col: str, parents: DataFrame, check: str, count_col: str | None = None) -> DataFrame:
        child = df.select(key(col).alias("value"), *([count_col] if count_col else [])).where(F.col("value").isNotNull())
        missing = child.join(parents, child["value"] == parents["_k"], "left_anti")
        rows = F.countDistinct(count_col) if count_col else F.count(F.lit(1))
        return missing.groupBy("value").agg(rows.alias("rows")).select(F.lit(check).alias("check"), "value", "rows")

    checks = [
        repeated(vendors, "vendor_id", "vendor_key_repeated"),
        repeated(parts, "part_id", "part_key_repeated"),
        repeated(orders, "order_id", "order_key_repeated"),
        sale_versions,
        orphans(parts, "vendor_id", vendor_keys, "part_vendor_orphan"),
        orphans(orders, "vendor_id", vendor_keys, "order_vendor_orphan"),
        orphans(sales, "part_id", part_keys, "sale_part_orphan", "sale_id"),
        orphans(orders, "part_id", part_keys, "order_part_orphan"),
    ]
    out = checks[0]
    for more in checks[1:]:
        out = out.unionByName(more)
    return out.select("check", "value", F.col("rows").cast("bigint").alias("rows"))
