"""Buying: reorder levels from real delivery times, sending orders, and matching receipts with orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparestock.functions.columns import as_date, key
from sparestock.sources.schemas import OPEN_STATUSES

# Days of sales that a reorder level looks at, and the delivery time where no order was ever received.
YEAR = 365
USUAL_LEAD_DAYS = 7


def _total(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)


def receipt_reconciliation(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Orders and parts whose received units differ from those that should have arrived.

    An order marked received should have brought its quantity of its own part.
    Receipts without an order expect nothing.  Both tables are summed together,
    so an order without receipts and a receipt without an order need no join.
    """
    nothing, part = F.lit(0), key("part_id").alias("part_id")
    due = F.when(F.col("status") == "received", F.col("quantity_ordered")).otherwise(nothing)
    known = orders.where("order_id is not null")
    expected = known.select("order_id", part, due.alias("expected_units"), nothing.alias("received_units"), nothing.alias("receipts"))
    received = receipts.select(
        "order_id", part, nothing.alias("expected_units"), F.col("quantity").alias("received_units"), F.lit(1).alias("receipts")
    )
    sums = expected.unionByName(received).groupBy("order_id", "part_id").agg(*map(_total, ("expected_units", "received_units", "receipts")))
    status = known.groupBy("order_id").agg(F.min("status").alias("status"))
    return sums.where("expected_units <> received_units").join(status, "order_id", "left").select(
        "order_id",
        "part_id",
        "status",
        "expected_units",
        "received_units",
        "receipts",
        (F.col("received_units") - F.col("expected_units")).alias("difference"),
    )


def _can_be_sent(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """``orders`` with ``sendable``: pending, and from a known vendor."""
    known = vendors.where("vendor_id is not null").select(F.col("vendor_id").alias("_vendor")).distinct()
    sendable = F.coalesce((F.col("status") == "pending") & F.col("_vendor").isNotNull(), F.lit(False))
    return orders.join(known, F.col("vendor_id") == F.col("_vendor"), "left").withColumn("sendable", sendable).drop("_vendor")


def order_sheets(orders: DataFrame, vendors: DataFrame, parts: DataFrame) -> DataFrame:
    """One line per vendor and part over all pending orders of known vendors.

    Where a vendor or part id occurs twice, the first names in order count.
    """
    lines = (
        _can_be_sent(orders, vendors)
        .where("sendable")
        .groupBy("vendor_id", key("part_id").alias("part_id"))
        .agg(F.count("*").alias("orders"), F.sum("quantity_ordered").alias("units"), F.sum("total_cost").alias("cost"))
    )
    contacts = vendors.groupBy("vendor_id").agg(F.min(F.struct("vendor_name", "phone", "email")).alias("vendor"))
    names = parts.groupBy(key("part_id").alias("part_id")).agg(F.min("part_name").alias("part_name"))
    cost = F.coalesce("cost", F.lit(0)).cast("decimal(38,2)").alias("cost")
    return lines.join(contacts, "vendor_id").join(names, "part_id", "left").select(
        "vendor_id", "part_id", "vendor.*", "part_name", "orders", "units", cost
    )


def orders_after_sending(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """The orders table once all sheets are out: what was on them has status ``sent``."""
    status = F.when(F.col("sendable"), F.lit("sent")).otherwise(F.col("status"))
    return _can_be_sent(orders, vendors).withColumn("status", status).select(*orders.columns)


def orders_without_vendor(orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Pending orders that cannot be sent, as their vendor is missing or unknown."""
    return _can_be_sent(orders, vendors).where("status = 'pending' and not sendable").select(*orders.columns)


def _with_lead_days(parts: DataFrame, orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """``parts`` with ``lead_days``: within how many days half of the vendor's received orders arrived, or of all vendors'."""
    arrived = receipts.where("order_id is not null").groupBy("order_id").agg(F.min("received_at").cast("date").alias("arrived"))
    taken = orders.join(arrived, "order_id").select("vendor_id", F.datediff("arrived", "order_date").alias("days"))
    half = F.expr("percentile_disc(0.5) within group (order by days)").cast("int")
    by_vendor = taken.where("vendor_id is not null").groupBy("vendor_id").agg(half.alias("own"))
    # One row.
    overall = F.broadcast(taken.agg(half.alias("overall")))
    lead = F.coalesce("own", "overall", F.lit(USUAL_LEAD_DAYS))
    joined = parts.join(by_vendor, "vendor_id", "left").join(overall, how="left")
    return joined.withColumn("lead_days", F.least(F.greatest(lead, F.lit(1)), F.lit(YEAR))).select(*parts.columns, "lead_days")


def _levels(wanted: DataFrame, sales: DataFrame, as_of, percent: int) -> DataFrame:
    """``_key, lead_days, level`` for parts with sales: the units that cover ``percent`` of all spans of ``lead_days`` days.

    The units of a span change only where a day with sales enters or leaves it.
    So each such day gives two changes, whose running sum has the units of all
    spans up to the next change, and at most two rows per day and part are sorted.
    """
    day = F.datediff("sale_date", F.lit(as_of)) + (YEAR - 1)
    daily = (
        sales.select("sale_id", key("part_id").alias("_key"), day.alias("day"), "quantity")
        .where(F.col("day").between(0, YEAR - 1))
        .dropDuplicates(["sale_id"])
        .groupBy("_key", "day")
        .agg(F.sum("quantity").alias("units"))
    )
    change = lambda at, units: F.struct(at.cast("int").alias("start"), units.cast("long").alias("change"))
    enters, leaves = F.greatest(F.col("day") - F.col("lead_days") + 1, F.lit(0)), F.col("day") + 1
    changes = F.array(change(F.lit(0), F.lit(0)), change(enters, F.col("units")), change(leaves, -F.col("units")))
    spans = F.lit(YEAR + 1) - F.col("lead_days")
    part = Window.partitionBy("_key", "lead_days")
    by_start, by_units = part.orderBy("start"), part.orderBy("level")
    return (
        wanted.join(daily, "_key")
        .select("_key", "lead_days", F.inline(changes))
        .where(F.col("start") < spans)
        .groupBy("_key", "lead_days", "start")
        .agg(F.sum("change").alias("change"))
        .select(
            "_key",
            "lead_days",
            F.sum("change").over(by_start).alias("level"),
            (F.coalesce(F.lead("start").over(by_start), spans) - F.col("start")).alias("length"),
        )
        .withColumn("covered", F.sum("length").over(by_units))
        .where(F.col("covered") * 100 >= spans * percent)
        .groupBy("_key", "lead_days")
        .agg(F.greatest(F.min("level"), F.lit(0)).alias("level"))
    )


def reorder_levels(parts: DataFrame, sales: DataFrame, orders: DataFrame, receipts: DataFrame, as_of, percent: int = 95) -> DataFrame:
    """Per catalog part: the stock at which to order again, and what to order now beyond stock and open orders.

    The level covers the units sold within the vendor's usual delivery time, in
    ``percent`` of all such spans of the year that ends on ``as_of``.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie above 0 and be at most 100")
    planned = _with_lead_days(parts.select("part_id", "vendor_id", "current_stock"), orders, receipts).withColumn("_key", key("part_id"))
    levels = _levels(planned.select("_key", "lead_days").distinct(), sales, as_date(as_of), percent)
    coming = orders.where(F.col("status").isin(*OPEN_STATUSES)).groupBy(key("part_id").alias("_key")).agg(F.sum("quantity_ordered").alias("coming"))
    level = F.coalesce("level", F.lit(0)).cast("long")
    on_order = F.coalesce("coming", F.lit(0)).cast("long")
    return planned.join(levels, ["_key", "lead_days"], "left").join(coming, "_key", "left").select(
        "part_id",
        "lead_days",
        level.alias("reorder_level"),
        "current_stock",
        on_order.alias("on_order"),
        F.greatest(level - F.col("current_stock") - on_order, F.lit(0)).cast("long").alias("order_qty"),
    )
