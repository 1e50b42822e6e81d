"""Runnable jobs: read the stored tables at a location, run one operator.

Every function here takes ``(spark, location, ...)`` with keyword defaults
for its parameters and returns a DataFrame.  Where a job's result is meant
to be kept, ``output`` names a new Parquet location to write it to; the
stored copy is then returned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparestock.functions.columns import as_date, key, month_bounds
from sparestock.operators import (
    admission,
    analytics,
    backtest,
    catalog,
    demand,
    ledgers,
    order_log,
    part_history,
    part_log,
    purchasing,
    replenish,
    reports,
    vendor_log,
)
from sparestock.sources import ledger as ledgers_by_date
from sparestock.sources.ledger import add_sales
from sparestock.sources.tables import Shop, load_shop, materialize, new_scratch_path, read_table, stored, write_table
from sparestock.streaming.common import complete, write_once

# Default business day and clock of the jobs.
AS_OF = dt.date(2026, 6, 15)
NOW = dt.datetime(2026, 8, 1, 0, 0, 0)
ORDER_RUN_AT = dt.datetime(2026, 6, 15, 18, 0, 0)


def _kept(decided: DataFrame) -> DataFrame:
    """Request decisions feed several outputs; stored once, the log is decided a single time."""
    return materialize(decided)


def _finish(spark: SparkSession, df: DataFrame, output: str | None, order: tuple = ()) -> DataFrame:
    """``df``, or its stored copy; a table of several files has no order, so that is given again."""
    if output is None:
        return df
    kept = stored(spark, df, output)
    return kept.orderBy(*order) if order else kept


def threshold_report(spark: SparkSession, location: str, as_of=AS_OF, output: str | None = None) -> DataFrame:
    """Every catalog part as low, critical or ok against its one-decimal weekly velocity, with a suggested order quantity; lowest stock minus velocity first."""
    shop = load_shop(spark, location)
    return _finish(spark, replenish.threshold_report(shop.parts, shop.vendors, shop.sales, as_of), output, replenish.report_order())


def weekly_velocity(spark: SparkSession, location: str, as_of=AS_OF, places: int = 1) -> DataFrame:
    """Per catalog part: units, first and last sale over the 30-day lookback, and weekly velocity at ``places`` decimals."""
    shop = load_shop(spark, location)
    return replenish.weekly_velocity(shop.parts, shop.sales, as_of, places)


def low_stock_parts(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    """Parts under their four-decimal velocity, or unsold with at most two units."""
    shop = load_shop(spark, location)
    return replenish.low_stock_parts(shop.parts, shop.sales, as_of)


def generate_orders(
    spark: SparkSession, location: str, as_of=AS_OF, now=ORDER_RUN_AT, output: str | None = None
) -> DataFrame:
    """New purchase orders.

    With ``output``, writes them as ``new_orders``, their number as ``created``,
    and all orders as ``purchase_orders``, whose ``total_cost`` is wide enough
    for every exact cost.
    """
    shop = load_shop(spark, location)
    new_orders = replenish.generate_orders(shop.parts, shop.sales, shop.orders, as_of, now)
    if output is None:
        return new_orders
    kept = stored(spark, new_orders, output + "/new_orders")
    write_table(kept.agg(F.count(F.lit(1)).alias("orders_created")), output + "/created")
    write_table(shop.orders.unionByName(kept), output + "/purchase_orders")
    return kept


def units_on_order(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    """Per catalog part: open purchase orders and their units beside stock, status and suggested quantity."""
    shop = load_shop(spark, location)
    return replenish.units_on_order(shop.parts, shop.vendors, shop.sales, shop.orders, as_of)


def table_scan(spark: SparkSession, location: str, table: str = "shop_sales") -> DataFrame:
    """A stored table under its declared schema; a mismatching file is an error."""
    return read_table(spark, location, table)


def vendors_list(spark: SparkSession, location: str) -> DataFrame:
    """All vendors, by name ignoring case, then id."""
    return catalog.vendors_list(read_table(spark, location, "shop_vendors"))


def vendor_get(spark: SparkSession, location: str, vendor_ids=None) -> DataFrame:
    """Vendors by id; by default every vendor id named in the catalog plus one that matches nothing."""
    vendors = read_table(spark, location, "shop_vendors")
    if vendor_ids is None:
        parts = read_table(spark, location, "shop_parts")
        vendor_ids = parts.select("vendor_id").unionByName(spark.createDataFrame([("V00000000",)], "vendor_id string"))
    return catalog.vendor_get(vendors, vendor_ids)


def part_get(spark: SparkSession, location: str, part_ids=None) -> DataFrame:
    """Parts by id; by default every part id named in the sale request log."""
    shop = load_shop(spark, location)
    if part_ids is None:
        part_ids = read_table(spark, location, "sale_requests").select("part_id").distinct()
    return catalog.part_get(shop.parts, shop.vendors, part_ids)


def parts_listing(
    spark: SparkSession, location: str, as_of=AS_OF, search=None, vehicle_type=None, vendor_id=None
) -> DataFrame:
    """The catalog with vendor, velocity and low-stock flag, optionally narrowed by search term, vehicle type and vendor."""
    shop = load_shop(spark, location)
    return catalog.parts_listing(shop.parts, shop.vendors, shop.sales, as_of, search, vehicle_type, vendor_id)


def catalog_duplicate_names(spark: SparkSession, location: str) -> DataFrame:
    """Groups of parts that look like one article after normalising case and spacing."""
    return catalog.catalog_duplicate_names(read_table(spark, location, "shop_parts"))


def stock_valuation_by_vendor(spark: SparkSession, location: str) -> DataFrame:
    """Units and value on hand per part vendor."""
    shop = load_shop(spark, location)
    return catalog.stock_valuation_by_vendor(shop.parts, shop.vendors)


def vendor_delete_impact(spark: SparkSession, location: str) -> DataFrame:
    """Per vendor: parts and purchase orders that would lose their vendor link if it were deleted."""
    shop = load_shop(spark, location)
    return catalog.vendor_delete_impact(shop.vendors, shop.parts, shop.orders)


def part_delete_blockers(spark: SparkSession, location: str) -> DataFrame:
    """Per catalog part: the sales and orders that forbid deleting it."""
    shop = load_shop(spark, location)
    return catalog.part_delete_blockers(shop.parts, shop.sales, shop.orders)


def integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Every key and reference violation across the stored tables, one row per offending value."""
    shop = load_shop(spark, location)
    return catalog.integrity_audit(shop.vendors, shop.parts, shop.sales, shop.orders)


def sales_listing(spark: SparkSession, location: str, start_date=None, end_date=None, part_id=None) -> DataFrame:
    """The sales ledger with part details, optionally narrowed by dates and part, newest first."""
    shop = load_shop(spark, location)
    return ledgers.sales_listing(shop.sales, shop.parts, start_date, end_date, part_id)


def orders_listing(spark: SparkSession, location: str, status=None, order_date=None) -> DataFrame:
    """Purchase orders with part and the order's own vendor, optionally narrowed by status and date, newest first."""
    shop = load_shop(spark, location)
    return ledgers.orders_listing(shop.orders, shop.parts, shop.vendors, status, order_date)


def daily_transactions(spark: SparkSession, location: str, day=AS_OF) -> DataFrame:
    """One day's sales of catalog parts with part details, in entry order."""
    shop = load_shop(spark, location)
    return ledgers.daily_transactions(shop.sales, shop.parts, day)


def daily_orders(spark: SparkSession, location: str, day=AS_OF) -> DataFrame:
    """One day's purchase orders with part and vendor contact, by vendor name."""
    shop = load_shop(spark, location)
    return ledgers.daily_orders(shop.orders, shop.parts, shop.vendors, day)


def backdated_sales(spark: SparkSession, location: str, min_lag: int = 1) -> DataFrame:
    """Sales entered at least ``min_lag`` days after their sale date."""
    return ledgers.backdated_sales(read_table(spark, location, "shop_sales"), min_lag)


def order_cost_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Purchase orders whose stored total cost is not unit cost times quantity."""
    return ledgers.order_cost_mismatch(read_table(spark, location, "purchase_orders"))


def stale_orders(spark: SparkSession, location: str, as_of=AS_OF, days: int = 14) -> DataFrame:
    """Open orders at least ``days`` old on ``as_of``."""
    shop = load_shop(spark, location)
    return ledgers.stale_orders(shop.orders, shop.vendors, as_of, days)


def duplicate_open_orders(spark: SparkSession, location: str) -> DataFrame:
    """Parts with two or more open purchase orders."""
    return ledgers.duplicate_open_orders(read_table(spark, location, "purchase_orders"))


def dashboard(spark: SparkSession, location: str, as_of=AS_OF, output: str | None = None) -> DataFrame:
    """The one-row shop dashboard of ``as_of``."""
    shop = load_shop(spark, location)
    return _finish(spark, reports.dashboard(shop.parts, shop.sales, shop.orders, as_of), output)


def daily_report(spark: SparkSession, location: str, day=AS_OF, output: str | None = None) -> DataFrame:
    """The one-row sales report of ``day``."""
    shop = load_shop(spark, location)
    return _finish(spark, reports.daily_report(shop.sales, shop.parts, day), output)


def monthly_report(
    spark: SparkSession, location: str, year: int | None = None, month: int | None = None, as_of=AS_OF, output: str | None = None
) -> DataFrame:
    """The one-row sales report of a month (year and month default to those of ``as_of``)."""
    shop = load_shop(spark, location)
    return _finish(spark, reports.monthly_report(shop.sales, shop.parts, as_of, year, month), output)


def _sale_decisions(spark: SparkSession, location: str) -> tuple[DataFrame, Shop]:
    """Decided sale requests without sale ids, for jobs that show none."""
    shop = load_shop(spark, location)
    return admission.decide(read_table(spark, location, "sale_requests"), shop.parts), shop


def record_sales(spark: SparkSession, location: str, output: str | None = None, ledger: str | None = None) -> DataFrame:
    """Admit the sale request log.

    With ``output``, writes ``decided``, ``quarantine`` (rejected requests),
    ``new_sales`` (the accepted sales, which ``ledger.with_added`` reads
    together with the stored ledger) and ``shop_parts`` (stock after the
    sales) under it.  A repeated run goes on where the last one stopped, and
    adds no sale twice.

    ``ledger`` names a ledger stored by sale date, which also gets the new
    sales.  Its ids count as taken, so one log after another can be added.
    """
    shop = load_shop(spark, location)
    requests = read_table(spark, location, "sale_requests")
    known = shop.sales if ledger is None else shop.sales.unionByName(ledgers_by_date.read_ledger(spark, ledger))
    if output is None:
        if ledger is not None:
            raise ValueError("a ledger needs an output, which remembers the decisions that were added")
        return admission.decisions(admission.record_sales(requests, shop.parts, known))
    if not complete(spark, f"{output}/decided"):
        write_once(admission.record_sales(requests, shop.parts, known), f"{output}/decided")
    kept = spark.read.parquet(f"{output}/decided")
    write_once(kept.where(~F.col("accepted")), f"{output}/quarantine")
    add_sales(admission.new_sales(kept), f"{output}/new_sales", "requests")
    if ledger is not None:
        ledgers_by_date.add_missing(admission.new_sales(kept), ledger)
    stock = admission.stock_after_sales(shop.parts, kept, NOW)
    write_once(_replace_stock(shop.parts, stock), f"{output}/shop_parts")
    return admission.decisions(kept)


def load_sales_extract(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Load the raw sales extract into the ledger ``output/ledger``, stored by sale date: each sale once, known parts only.

    Loading an extract again adds nothing.  Sales of unknown parts go to ``output/quarantine``.
    """
    shop, output = load_shop(spark, location), output or new_scratch_path(spark, "sales-ledger")
    return ledgers_by_date.load_extract(shop.sales, shop.parts, f"{output}/ledger", f"{output}/quarantine")


def refresh_day_totals(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Stored sales totals per day, first over the sales extract, then with the accepted sale requests in it.

    ``output`` keeps the ledger and the totals; only days that gained sales are summed again.
    """
    shop, output = load_shop(spark, location), output or new_scratch_path(spark, "day-totals")
    ledger, totals = f"{output}/ledger", f"{output}/totals"
    if not complete(spark, f"{output}/recorded"):
        ledgers_by_date.add_missing(shop.sales, ledger)
        ledgers_by_date.refresh_day_totals(spark, ledger, totals)
        record = admission.record_sales(read_table(spark, location, "sale_requests"), shop.parts, shop.sales)
        write_once(admission.new_sales(record), f"{output}/recorded")
    ledgers_by_date.add_missing(spark.read.parquet(f"{output}/recorded"), ledger)
    return ledgers_by_date.refresh_day_totals(spark, ledger, totals)


def _replace_stock(parts: DataFrame, stock: DataFrame) -> DataFrame:
    fresh = stock.withColumnRenamed("current_stock", "_stock").withColumnRenamed("updated_at", "_updated")
    joined = parts.join(fresh, "part_id", "left")
    return joined.select(
        *[
            F.coalesce("_stock", "current_stock").alias(c) if c == "current_stock"
            else F.coalesce("_updated", "updated_at").alias(c) if c == "updated_at"
            else F.col(c)
            for c in parts.columns
        ]
    )


def stock_after_sales(spark: SparkSession, location: str, now=NOW) -> DataFrame:
    """Catalog stock after the accepted requests of the sale request log."""
    decided, shop = _sale_decisions(spark, location)
    return admission.stock_after_sales(shop.parts, decided, now)


def _order_decisions(spark: SparkSession, location: str) -> tuple[DataFrame, Shop]:
    shop = load_shop(spark, location)
    requests = read_table(spark, location, "order_requests")
    return _kept(order_log.decide(requests, shop.orders)), shop


def apply_order_requests(spark: SparkSession, location: str, now=NOW, output: str | None = None) -> DataFrame:
    """Apply the order request log; with ``output``, also writes the new orders and parts tables."""
    decided, shop = _order_decisions(spark, location)
    if output is None:
        return order_log.outcomes(decided)
    kept = stored(spark, decided, f"{output}/decided")
    write_table(kept.where(F.col("effect") == "rejected"), f"{output}/quarantine")
    write_table(order_log.orders_after(shop.orders, kept), f"{output}/purchase_orders")
    write_table(_replace_stock(shop.parts, order_log.stock_after_receipts(shop.parts, kept, now)), f"{output}/shop_parts")
    return order_log.outcomes(kept)


def orders_after_requests(spark: SparkSession, location: str) -> DataFrame:
    """Purchase orders after the order request log."""
    decided, shop = _order_decisions(spark, location)
    return order_log.orders_after(shop.orders, decided)


def stock_after_receipts(spark: SparkSession, location: str, now=NOW) -> DataFrame:
    """Catalog stock after every receipt in the order request log."""
    decided, shop = _order_decisions(spark, location)
    return order_log.stock_after_receipts(shop.parts, decided, now)


def vendor_lead_times(spark: SparkSession, location: str) -> DataFrame:
    """Per order vendor: days from order date to first receipt."""
    decided, _ = _order_decisions(spark, location)
    return order_log.vendor_lead_times(decided)


def _vendor_decisions(spark: SparkSession, location: str) -> tuple[DataFrame, Shop]:
    shop = load_shop(spark, location)
    requests = read_table(spark, location, "vendor_requests")
    return _kept(vendor_log.decide(requests, shop.vendors)), shop


def apply_vendor_requests(spark: SparkSession, location: str, now=NOW, output: str | None = None) -> DataFrame:
    """Apply the vendor request log; with ``output``, writes the new vendor, parts and orders tables.

    Parts and purchase orders of deleted vendors keep their rows with a null
    ``vendor_id``.
    """
    decided, shop = _vendor_decisions(spark, location)
    if output is None:
        return vendor_log.outcomes(decided)
    kept = stored(spark, decided, f"{output}/decided")
    write_table(kept.where(F.col("effect") == "rejected"), f"{output}/quarantine")
    write_table(vendor_log.vendors_after(shop.vendors, kept, now), f"{output}/shop_vendors")
    gone = kept.where(F.col("effect") == "deleted").select(F.col("vendor_id").alias("_gone")).distinct()
    for name, table in (("shop_parts", shop.parts), ("purchase_orders", shop.orders)):
        unlinked = table.join(gone, key("vendor_id") == F.col("_gone"), "left").select(
            *[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c == "vendor_id" else F.col(c) for c in table.columns]
        )
        write_table(unlinked, f"{output}/{name}")
    return vendor_log.outcomes(kept)


def vendors_after_requests(spark: SparkSession, location: str, now=NOW) -> DataFrame:
    """The vendor table after the vendor request log."""
    decided, shop = _vendor_decisions(spark, location)
    return vendor_log.vendors_after(shop.vendors, decided, now)


def _part_decisions(spark: SparkSession, location: str) -> tuple[DataFrame, Shop]:
    shop = load_shop(spark, location)
    requests = read_table(spark, location, "part_requests")
    return _kept(part_log.decide(requests, shop.parts, shop.vendors, shop.sales, shop.orders)), shop


def apply_part_requests(spark: SparkSession, location: str, now=NOW, output: str | None = None) -> DataFrame:
    """Apply the part request log; with ``output``, writes the new catalog and the quarantine."""
    decided, shop = _part_decisions(spark, location)
    if output is None:
        return part_log.outcomes(decided)
    kept = stored(spark, decided, f"{output}/decided")
    write_table(kept.where(F.col("effect") == "rejected"), f"{output}/quarantine")
    write_table(part_log.parts_after(shop.parts, kept, now), f"{output}/shop_parts")
    return part_log.outcomes(kept)


def parts_after_requests(spark: SparkSession, location: str, now=NOW) -> DataFrame:
    """The catalog after the part request log."""
    decided, shop = _part_decisions(spark, location)
    return part_log.parts_after(shop.parts, decided, now)


def catalog_history(spark: SparkSession, location: str) -> DataFrame:
    """Every version of every catalog part, with the requests and times that began and ended it."""
    decided, shop = _part_decisions(spark, location)
    return part_history.catalog_history(shop.parts, decided)


def replenishment_backtest(
    spark: SparkSession, location: str, start=dt.date(2026, 1, 1), end=dt.date(2026, 6, 30), lead_days: int = 7
) -> DataFrame:
    """The shop's reorder rule tested on past sales, with and without counting open orders."""
    shop = load_shop(spark, location)
    return backtest.replenishment_backtest(shop.sales, shop.parts, start, end, lead_days)


def reorder_levels(spark: SparkSession, location: str, as_of=dt.date(2026, 6, 30), percent: int = 95) -> DataFrame:
    """Each part's reorder level over its vendor's real delivery time, and what to order now, net of open orders."""
    shop = load_shop(spark, location)
    receipts = read_table(spark, location, "order_receipts")
    return purchasing.reorder_levels(shop.parts, shop.sales, shop.orders, receipts, as_of, percent)


def receipt_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Goods receipts that do not match their purchase orders."""
    orders, receipts = (read_table(spark, location, name) for name in ("purchase_orders", "order_receipts"))
    return purchasing.receipt_reconciliation(orders, receipts)


def send_orders(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Send all pending purchase orders and return the lines of the order sheets.

    With ``output``, a new location, writes ``sheets`` (one file per vendor),
    ``unsent`` (pending orders without a known vendor) and ``purchase_orders``
    (the orders on the sheets as sent) under it.
    """
    shop = load_shop(spark, location)
    lines = purchasing.order_sheets(shop.orders, shop.vendors, shop.parts)
    if output is None:
        return lines
    write_table(lines.repartition("vendor_id"), f"{output}/sheets", ["vendor_id"])
    write_table(purchasing.orders_without_vendor(shop.orders, shop.vendors), f"{output}/unsent")
    write_table(purchasing.orders_after_sending(shop.orders, shop.vendors), f"{output}/purchase_orders")
    return spark.read.schema(lines.schema).parquet(f"{output}/sheets").select(*lines.columns)


def bulk_load(spark: SparkSession, location: str, now=NOW, output: str | None = None) -> DataFrame:
    """Bulk-append the part inserts of the request log; with ``output``, writes the catalog and quarantine."""
    shop = load_shop(spark, location)
    requests = read_table(spark, location, "part_requests")
    loaded, refused = part_log.bulk_load(requests, shop.parts, shop.vendors, now)
    if output is None:
        return loaded
    kept = stored(spark, loaded, f"{output}/loaded")
    write_table(refused, f"{output}/quarantine")
    write_table(shop.parts.unionByName(kept), f"{output}/shop_parts")
    return kept


def daily_revenue_as_entered(spark: SparkSession, location: str) -> DataFrame:
    """Per sale date: final revenue against revenue known when the day closed."""
    return analytics.daily_revenue_as_entered(read_table(spark, location, "shop_sales"))


def daily_part_sales(spark: SparkSession, location: str) -> DataFrame:
    """Per part and day: units, revenue and transactions over the whole history."""
    shop = load_shop(spark, location)
    return analytics.daily_part_sales(shop.sales, shop.parts)


def price_deviation_report(spark: SparkSession, location: str) -> DataFrame:
    """Per catalog part: how sale prices compared with the catalog price."""
    shop = load_shop(spark, location)
    return analytics.price_deviation_report(shop.sales, shop.parts)


def sales_by_category_month(spark: SparkSession, location: str) -> DataFrame:
    """Monthly units and revenue by vehicle type and manufacturer, with subtotals."""
    shop = load_shop(spark, location)
    return analytics.sales_by_category_month(shop.sales, shop.parts)


def vendor_purchase_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per order vendor and month: order counts by status, units and cost."""
    shop = load_shop(spark, location)
    return analytics.vendor_purchase_summary(shop.orders, shop.vendors)


def velocity_replay(
    spark: SparkSession, location: str, start=dt.date(2026, 6, 1), end=dt.date(2026, 6, 30)
) -> DataFrame:
    """One-decimal velocity per part as of every day in a range, counting sales up to that day."""
    shop = load_shop(spark, location)
    return analytics.velocity_replay(shop.sales, shop.parts, start, end)


def dead_stock(spark: SparkSession, location: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    """Parts holding stock with no sale in the lookback window, with the value tied up."""
    shop = load_shop(spark, location)
    return analytics.dead_stock(shop.parts, shop.sales, as_of, days)


def top_parts_by_vehicle(spark: SparkSession, location: str, k: int = 3) -> DataFrame:
    """Per month and vehicle type, the ``k`` parts with most revenue."""
    shop = load_shop(spark, location)
    return analytics.top_parts_by_vehicle(shop.sales, shop.parts, k)


def monthly_vendor_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Sales per month attributed to each part's current vendor."""
    shop = load_shop(spark, location)
    return analytics.monthly_vendor_revenue(shop.sales, shop.parts, shop.vendors)


def approx_top_parts(spark: SparkSession, location: str) -> DataFrame:
    """Parts holding at least one percent of all units sold."""
    return analytics.approx_top_parts(read_table(spark, location, "shop_sales"))


def approx_daily_distinct_parts(spark: SparkSession, location: str) -> DataFrame:
    """Per sale date: estimated distinct parts sold and the exact number of sales."""
    return analytics.approx_daily_distinct_parts(read_table(spark, location, "shop_sales"))


def approx_sale_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Per vehicle type: approximate median, 90th and 99th percentile of sale value."""
    shop = load_shop(spark, location)
    return analytics.approx_sale_value_quantiles(shop.sales, shop.parts)


def demand_forecast(spark: SparkSession, location: str, cutoff=dt.date(2026, 5, 31)) -> DataFrame:
    """Units each part will sell in the four weeks after ``cutoff``, from a backtested moving average."""
    shop = load_shop(spark, location)
    return demand.demand_forecast(shop.sales, shop.parts, cutoff)


def part_demand_segments(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    """Per part: weekly demand pattern and its stocking segment."""
    shop = load_shop(spark, location)
    return demand.part_demand_segments(shop.sales, shop.parts, as_of)


def stock_history(spark: SparkSession, location: str) -> DataFrame:
    """Each part's closing stock on every day of the shop's history, rebuilt backwards from today's counter."""
    shop = load_shop(spark, location)
    return demand.stock_history(shop.parts, shop.sales, shop.orders)


def request_rejection_summary(spark: SparkSession, location: str) -> DataFrame:
    """Outcome counts of each request log applied alone to the stored tables."""
    sale, _ = _sale_decisions(spark, location)
    order, _ = _order_decisions(spark, location)
    vendor, _ = _vendor_decisions(spark, location)
    part, _ = _part_decisions(spark, location)
    logs = [
        sale.select(
            F.lit("sale").alias("log"),
            F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("effect"),
            "reason",
        ),
        order.select(F.lit("order").alias("log"), "effect", "reason"),
        vendor.select(F.lit("vendor").alias("log"), "effect", "reason"),
        part.select(F.lit("part").alias("log"), "effect", "reason"),
    ]
    union = logs[0]
    for more in logs[1:]:
        union = union.unionByName(more)
    return union.groupBy("log", "effect", "reason").agg(F.count(F.lit(1)).alias("requests"))


def reorder_candidates(spark: SparkSession, location: str, as_of=AS_OF) -> DataFrame:
    """Parts order generation would buy, with their one-decimal velocity."""
    shop = load_shop(spark, location)
    rows = replenish.reorder_candidates(shop.parts, shop.sales, as_of)
    return rows.select("part_id", "current_stock", "vendor_id", "price", F.col("rate").cast("double").alias("weekly_avg"))


def top_sellers_today(spark: SparkSession, location: str, as_of=AS_OF, k: int = 5) -> DataFrame:
    """The day's five catalog parts with most units sold."""
    shop = load_shop(spark, location)
    return reports.top_sellers(shop.sales, shop.parts, as_of, k)


def daily_top_parts(spark: SparkSession, location: str, day=AS_OF, k: int = 5) -> DataFrame:
    """The day's five catalog parts with most revenue."""
    shop = load_shop(spark, location)
    day = as_date(day)
    return reports.top_parts(shop.sales, shop.parts, day, day + dt.timedelta(days=1), k).drop("vehicle_type")


def monthly_top_parts(spark: SparkSession, location: str, year: int = AS_OF.year, month: int = AS_OF.month, k: int = 10) -> DataFrame:
    """The month's ten catalog parts with most revenue."""
    shop = load_shop(spark, location)
    first, nxt = month_bounds(year, month)
    return reports.top_parts(shop.sales, shop.parts, first, nxt, k).withColumnRenamed("units", "units_sold")


def monthly_breakdown(spark: SparkSession, location: str, year: int = AS_OF.year, month: int = AS_OF.month) -> DataFrame:
    """Revenue, units and transactions per sale date of one month."""
    return reports.monthly_breakdown(read_table(spark, location, "shop_sales"), year, month)


def daily_order_report(spark: SparkSession, location: str, day=AS_OF, output: str | None = None) -> DataFrame:
    """The one-row purchase order report of ``day``."""
    shop = load_shop(spark, location)
    return _finish(spark, reports.daily_order_report(shop.orders, shop.parts, shop.vendors, day), output)
