"""Sales and purchase-order ledgers: filtered listings and ledger checks.

Filters are applied to the fact table before de-duplication and joins, so
date and key bounds reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparestock.functions.columns import as_date, blank_to_null, key
from sparestock.operators.sales import sales_in_catalog
from sparestock.sources.schemas import OPEN_STATUSES


def sales_listing(
    sales: DataFrame,
    parts: DataFrame,
    start_date=None,
    end_date=None,
    part_id: str | None = None,
) -> DataFrame:
    """Distinct sales of catalog parts with part details, newest first.

    Dates are inclusive at both ends; each filter is skipped when absent.
    """
    kept = sales
    start_date = blank_to_null(start_date)
    end_date = blank_to_null(end_date)
    part_id = blank_to_null(part_id)
    if start_date is not None:
        kept = kept.where(F.col("sale_date") >= F.lit(as_date(start_date)))
    if end_date is not None:
        kept = kept.where(F.col("sale_date") <= F.lit(as_date(end_date)))
    if part_id is not None:
        kept = kept.where(key("part_id") == F.lit(part_id.strip().upper()))
    joined = sales_in_catalog(kept, parts, "part_name", "vehicle_type", "manufacturer")
    return joined.select(
        "sale_id",
        "part_id",
        "quantity",
        "unit_price",
        "total_price",
        "sale_date",
        "created_at",
        "part_name",
        "vehicle_type",
        "manufacturer",
    ).orderBy(F.col("sale_date").desc(), F.col("created_at").desc_nulls_last(), F.col("sale_id").asc())


def _orders_with_part(orders: DataFrame, parts: DataFrame) -> DataFrame:
    catalog = parts.select(key("part_id").alias("_k"), "part_name", "vehicle_type")
    return orders.withColumn("_k", key("part_id")).join(catalog, "_k").drop("_k")


def orders_listing(orders: DataFrame, parts: DataFrame, vendors: DataFrame, status: str | None = None, order_date=None) -> DataFrame:
    """Purchase orders of catalog parts with part and the order's own vendor, newest first."""
    kept = orders
    status = blank_to_null(status)
    order_date = blank_to_null(order_date)
    if status is not None:
        kept = kept.where(F.lower("status") == F.lit(status.lower()))
    if order_date is not None:
        kept = kept.where(F.col("order_date") == F.lit(as_date(order_date)))
    vendor_cols = vendors.select(
        "vendor_id",
        "vendor_name",
        F.col("address").alias("vendor_address"),
        F.col("phone").alias("vendor_phone"),
    )
    return (
        _orders_with_part(kept, parts)
        .join(vendor_cols, "vendor_id", "left")
        .select(*orders.columns, "part_name", "vehicle_type", "vendor_name", "vendor_address", "vendor_phone")
        .orderBy(F.col("created_at").desc_nulls_last(), F.col("order_id").asc())
    )


def daily_transactions(sales: DataFrame, parts: DataFrame, day) -> DataFrame:
    """One day's distinct sales of catalog parts, in entry order."""
    kept = sales.where(F.col("sale_date") == F.lit(as_date(day)))
    return (
        sales_in_catalog(kept, parts, "part_name", "vehicle_type")
        .orderBy(F.col("created_at").asc_nulls_first(), F.col("sale_id").asc())
        .select("sale_id", "part_id", "part_name", "vehicle_type", "quantity", "unit_price", "total_price", "sale_date")
    )


def daily_orders(orders: DataFrame, parts: DataFrame, vendors: DataFrame, day) -> DataFrame:
    """One day's purchase orders of any status with part and vendor contact, by vendor name."""
    kept = orders.where(F.col("order_date") == F.lit(as_date(day)))
    vendor_cols = vendors.select("vendor_id", "vendor_name", "address", "phone", "email")
    return (
        _orders_with_part(kept, parts)
        .join(vendor_cols, "vendor_id", "left")
        .select(*orders.columns, "part_name", "vehicle_type", "vendor_name", "address", "phone", "email")
        .orderBy(F.col("vendor_name").asc_nulls_first(), F.col("order_id").asc())
    )


def backdated_sales(sales: DataFrame, min_lag: int = 1) -> DataFrame:
    """Distinct sales entered at least ``min_lag`` days after their sale date."""
    lag = F.datediff(F.to_date("created_at"), F.col("sale_date"))
    return (
        sales.where(F.col("created_at").isNotNull() & (lag >= min_lag))
        .select("sale_id", key("part_id").alias("part_id"), "sale_date", "created_at", "total_price", lag.cast("int").alias("lag_days"))
        .distinct()
    )


def order_cost_mismatch(orders: DataFrame) -> DataFrame:
    """Orders whose stored total cost is not unit cost times quantity."""
    expected = (F.col("unit_cost") * F.col("quantity_ordered")).cast("decimal(22,2)")
    return orders.where(
        F.col("unit_cost").isNotNull() & F.col("total_cost").isNotNull() & (F.col("total_cost") != expected)
    ).select(
        "order_id",
        "part_id",
        "quantity_ordered",
        "unit_cost",
        "total_cost",
        expected.alias("expected_total"),
        (F.col("total_cost") - expected).cast("decimal(23,2)").alias("difference"),
    )


def stale_orders(orders: DataFrame, vendors: DataFrame, as_of, days: int = 14) -> DataFrame:
    """Open orders at least ``days`` old on ``as_of``; later-dated orders never qualify."""
    as_of = as_date(as_of)
    latest = as_of - dt.timedelta(days=days)
    age = F.datediff(F.lit(as_of), F.col("order_date"))
    kept = orders.where(F.col("status").isin(*OPEN_STATUSES) & (F.col("order_date") <= F.lit(latest)))
    return kept.join(vendors.select("vendor_id", "vendor_name"), "vendor_id", "left").select(
        "order_id", "part_id", "vendor_id", "vendor_name", "status", "order_date", "quantity_ordered", age.cast("int").alias("age_days")
    )


def duplicate_open_orders(orders: DataFrame) -> DataFrame:
    """Parts with two or more open purchase orders."""
    return (
        orders.where(F.col("status").isin(*OPEN_STATUSES))
        .groupBy(key("part_id").alias("part_id"))
        .agg(
            F.count(F.lit(1)).alias("open_orders"),
            F.sum("quantity_ordered").cast("bigint").alias("open_units"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sort_array(F.collect_list("order_id")).alias("order_ids"),
        )
        .where(F.col("open_orders") >= 2)
    )
