"""One-row reports: the dashboard and the daily and monthly sales reports.

Each report is a single row whose list columns are arrays of structs.  Every
field is a scalar subquery over an aggregate, evaluated on the cluster; the
row is assembled from those scalars, never from rows pulled to the driver.
A list is built as ``sort_array(collect_list(struct(sort keys, value)))`` so
its order is explicit.  Lists that grow with the data (a day's
transactions, the low-stock list) must fit in that one row; for large days
use the flat ``daily_transactions`` and ``low_stock_parts`` queries.

Sales are aggregated per (day, part) once; totals, the per-day breakdown
and the top parts are all derived from that aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparestock.functions.columns import as_date, key, month_bounds, weekly_rate
from sparestock.operators.replenish import LOOKBACK_DAYS, low_stock_from
from sparestock.operators.sales import distinct_sales
from sparestock.sources.tables import materialize

def _zero() -> Column:
    return F.lit(0).cast("decimal(38,2)")


def _one_row(df: DataFrame, *fields: Column) -> DataFrame:
    """A one-row frame whose columns are the given scalar subqueries."""
    return df.sparkSession.range(1).select(*fields)


def _scalar(df: DataFrame, expr: Column) -> Column:
    return df.select(expr).scalar()


def _ordered_list(rows: DataFrame, sort_keys: list[Column], value: Column) -> Column:
    """Scalar subquery: the rows' ``value`` as an array in ``sort_keys`` order; [] when empty."""
    entry = F.struct(F.struct(*sort_keys).alias("k"), value.alias("v"))
    return _scalar(rows, F.transform(F.sort_array(F.collect_list(entry)), lambda x: x["v"]))


def _day_part_totals(sales: DataFrame, start, end_exclusive=None) -> DataFrame:
    """Per (sale_date, part_key): units, revenue, transactions of distinct sales from ``start``
    up to ``end_exclusive`` (no upper bound when None)."""
    bound = F.col("sale_date") >= F.lit(start)
    if end_exclusive is not None:
        bound = bound & (F.col("sale_date") < F.lit(end_exclusive))
    kept = sales.select("sale_id", "part_id", "quantity", "total_price", "sale_date").where(bound)
    return (
        distinct_sales(kept)
        .groupBy("sale_date", key("part_id").alias("part_key"))
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("total_price").alias("revenue"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )


def _materialized(df: DataFrame) -> DataFrame:
    """Every field of a report reads the stored aggregate instead of scanning the sales again."""
    return materialize(df)


def _part_totals_in_catalog(day_part: DataFrame, parts: DataFrame, *part_cols: str) -> DataFrame:
    per_part = day_part.groupBy("part_key").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    catalog = parts.select(key("part_id").alias("part_key"), "part_id", *part_cols)
    return per_part.join(catalog, "part_key")


def _top(rows: DataFrame, by: str, k: int) -> DataFrame:
    return rows.orderBy(F.col(by).desc(), F.col("part_id").asc()).limit(k)


def dashboard(parts: DataFrame, sales: DataFrame, orders: DataFrame, as_of) -> DataFrame:
    """Catalog size, stock value, day and month revenue, low-stock list, pending orders, top sellers."""
    as_of = as_date(as_of)
    first, nxt = month_bounds(as_of.year, as_of.month)
    since = as_of - dt.timedelta(days=LOOKBACK_DAYS)
    # One pass over the sales feeds every field: the month, the day and the velocity lookback
    # (which has no upper bound, so later-dated sales are kept).
    day_part = _materialized(_day_part_totals(sales, min(first, since)))
    month = day_part.where((F.col("sale_date") >= F.lit(first)) & (F.col("sale_date") < F.lit(nxt)))
    today = day_part.where(F.col("sale_date") == F.lit(as_of))
    velocity = (
        day_part.where(F.col("sale_date") >= F.lit(since))
        .groupBy("part_key")
        .agg(F.sum("units").alias("units"), F.min("sale_date").alias("f"), F.max("sale_date").alias("l"))
        .select("part_key", weekly_rate(F.col("units"), F.col("f"), F.col("l"), 4).alias("rate"))
    )
    low = low_stock_from(parts, velocity)
    sellers = _top(
        _part_totals_in_catalog(today, parts, "part_name").select(
            "part_id", "part_name", F.col("units").cast("bigint").alias("qty"), F.col("revenue").cast("decimal(38,2)").alias("rev")
        ),
        "qty",
        5,
    )
    low_list = _ordered_list(
        low,
        [F.col("part_id")],
        F.struct("part_id", "part_name", "current_stock", "vehicle_type", "weekly_avg"),
    )
    return _one_row(
        parts,
        _scalar(parts, F.count(F.lit(1))).alias("total_parts"),
        _scalar(parts, F.coalesce(F.sum(F.col("current_stock") * F.col("price")).cast("decimal(38,2)"), _zero())).alias(
            "inventory_value"
        ),
        _scalar(today, F.coalesce(F.sum("revenue").cast("decimal(38,2)"), _zero())).alias("today_revenue"),
        _scalar(month, F.coalesce(F.sum("revenue").cast("decimal(38,2)"), _zero())).alias("month_revenue"),
        F.size(low_list).cast("bigint").alias("low_stock_count"),
        low_list.alias("low_stock_parts"),
        _scalar(orders, F.count(F.when(F.col("status") == "pending", 1))).alias("pending_orders"),
        _ordered_list(sellers, [-F.col("qty"), F.col("part_id")], F.struct("part_id", "part_name", "qty", "rev")).alias(
            "top_sellers_today"
        ),
    )


def daily_report(sales: DataFrame, parts: DataFrame, day) -> DataFrame:
    """One day's totals, its transactions with part details, and its five top parts by revenue."""
    day = as_date(day)
    kept = sales.where(F.col("sale_date") == F.lit(day))
    day_part = _materialized(_day_part_totals(kept, day, day + dt.timedelta(days=1)))
    catalog = parts.select(key("part_id").alias("part_key"), F.col("part_id").alias("catalog_part_id"), "part_name", "vehicle_type")
    txns = (
        distinct_sales(kept)
        .withColumn("part_key", key("part_id"))
        .join(catalog, "part_key")
        .select(
            "created_at",
            "sale_id",
            F.struct(
                "sale_id",
                F.col("catalog_part_id").alias("part_id"),
                "part_name",
                "vehicle_type",
                "quantity",
                "unit_price",
                "total_price",
                "sale_date",
            ).alias("t"),
        )
    )
    top = _top(
        _part_totals_in_catalog(day_part, parts, "part_name").select(
            "part_id", "part_name", F.col("units").cast("bigint").alias("units"), F.col("revenue").cast("decimal(38,2)").alias("revenue")
        ),
        "revenue",
        5,
    )
    return _one_row(
        parts,
        F.lit(day.isoformat()).alias("date"),
        _scalar(day_part, F.coalesce(F.sum("revenue").cast("decimal(38,2)"), _zero())).alias("total_revenue"),
        _scalar(day_part, F.coalesce(F.sum("units").cast("bigint"), F.lit(0).cast("bigint"))).alias("total_units_sold"),
        _scalar(day_part, F.coalesce(F.sum("transactions").cast("bigint"), F.lit(0).cast("bigint"))).alias("total_transactions"),
        _ordered_list(txns, [F.col("created_at").isNotNull(), F.col("created_at"), F.col("sale_id")], F.col("t")).alias("transactions"),
        _ordered_list(top, [-F.col("revenue"), F.col("part_id")], F.struct("part_id", "part_name", "units", "revenue")).alias("top_parts"),
    )


def monthly_report(sales: DataFrame, parts: DataFrame, as_of, year: int | None = None, month: int | None = None) -> DataFrame:
    """A month's totals, per-day breakdown and ten top parts by revenue.

    ``year`` and ``month`` default independently to those of ``as_of`` when
    absent or 0.  A month outside 1..12 gives zeros and empty lists.
    """
    as_of = as_date(as_of)
    year = year or as_of.year
    month = month or as_of.month
    if 1 <= month <= 12:
        first, nxt = month_bounds(year, month)
        day_part = _materialized(_day_part_totals(sales, first, nxt))
    else:
        day_part = _day_part_totals(sales, as_of, as_of)
    days = day_part.groupBy("sale_date").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("transactions").cast("bigint").alias("transactions"),
    )
    top = _top(
        _part_totals_in_catalog(day_part, parts, "part_name", "vehicle_type").select(
            "part_id",
            "part_name",
            "vehicle_type",
            F.col("units").cast("bigint").alias("units_sold"),
            F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        ),
        "revenue",
        10,
    )
    return _one_row(
        parts,
        F.lit(year).cast("int").alias("year"),
        F.lit(month).cast("int").alias("month"),
        _scalar(days, F.coalesce(F.sum("revenue").cast("decimal(38,2)"), _zero())).alias("total_revenue"),
        _scalar(days, F.coalesce(F.sum("units").cast("bigint"), F.lit(0).cast("bigint"))).alias("total_units_sold"),
        _scalar(days, F.coalesce(F.sum("transactions").cast("bigint"), F.lit(0).cast("bigint"))).alias("total_transactions"),
        _ordered_list(
            days,
            [F.col("sale_date")],
            F.struct(F.date_format("sale_date", "yyyy-MM-dd").alias("sale_date"), "revenue", "units", "transactions"),
        ).alias("daily_breakdown"),
        _ordered_list(
            top, [-F.col("revenue"), F.col("part_id")], F.struct("part_id", "part_name", "vehicle_type", "units_sold", "revenue")
        ).alias("top_parts"),
    )


def top_sellers(sales: DataFrame, parts: DataFrame, day, k: int = 5) -> DataFrame:
    """The day's ``k`` catalog parts with most units sold (ties by smaller ``part_id``)."""
    day = as_date(day)
    rows = _part_totals_in_catalog(_day_part_totals(sales, day, day + dt.timedelta(days=1)), parts, "part_name")
    return _top(
        rows.select("part_id", "part_name", F.col("units").cast("bigint").alias("qty"), F.col("revenue").cast("decimal(38,2)").alias("rev")),
        "qty",
        k,
    )


def top_parts(sales: DataFrame, parts: DataFrame, first, end_exclusive, k: int) -> DataFrame:
    """The ``k`` catalog parts with most revenue over [first, end_exclusive) (ties by smaller ``part_id``)."""
    rows = _part_totals_in_catalog(_day_part_totals(sales, first, end_exclusive), parts, "part_name", "vehicle_type")
    return _top(
        rows.select(
            "part_id",
            "part_name",
            "vehicle_type",
            F.col("units").cast("bigint").alias("units"),
            F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        ),
        "revenue",
        k,
    )


def monthly_breakdown(sales: DataFrame, year: int, month: int) -> DataFrame:
    """Revenue, units and transactions per sale date of one month, days without sales absent."""
    first, nxt = month_bounds(year, month)
    return (
        _day_part_totals(sales, first, nxt)
        .groupBy("sale_date")
        .agg(
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("transactions").cast("bigint").alias("transactions"),
        )
        .orderBy("sale_date")
    )


def daily_order_report(orders: DataFrame, parts: DataFrame, vendors: DataFrame, day) -> DataFrame:
    """One day's purchase orders: total cost, count and the orders with part and vendor contact.

    Cancelled orders count; an order without a cost is counted but adds nothing.
    The total covers all of the day's orders; the count and the list, those of catalog parts.
    """
    day = as_date(day)
    todays = orders.where(F.col("order_date") == F.lit(day))
    catalog = parts.select(key("part_id").alias("_k"), "part_name", "vehicle_type")
    listed = (
        todays.withColumn("_k", key("part_id"))
        .join(catalog, "_k")
        .join(vendors.select("vendor_id", "vendor_name", "address", "phone", "email"), "vendor_id", "left")
    )
    entry = F.struct(*orders.columns, "part_name", "vehicle_type", "vendor_name", "address", "phone", "email")
    return _one_row(
        orders,
        F.lit(day.isoformat()).alias("date"),
        _scalar(todays, F.coalesce(F.sum("total_cost").cast("decimal(38,2)"), _zero())).alias("total_order_cost"),
        _scalar(listed, F.count(F.lit(1))).alias("order_count"),
        _ordered_list(listed, [F.col("vendor_name").isNotNull(), F.col("vendor_name"), F.col("order_id")], entry).alias("orders"),
    )
