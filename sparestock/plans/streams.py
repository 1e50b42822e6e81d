"""Runnable streaming jobs over the request logs at a location.

Each function starts its streams over the stored logs with an ``availableNow``
trigger (every file present is processed, then the stream stops) and returns
the current result.  ``output`` names the folder that keeps decisions and
progress; a later run with the same folder goes on where the last one stopped.
Without it the run has a folder of its own under the session's shared scratch
folder.  For a live deployment use the ``start_*`` functions in
``sparestock.streaming`` with ``available_now=False``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparestock.operators import admission, order_log, part_log
from sparestock.plans.jobs import NOW
from sparestock.sources.tables import Shop, load_shop, materialize, new_scratch_path, table_path
from sparestock.streaming import logs, stock


def _decide_sales(spark: SparkSession, location: str, output: str | None) -> tuple[str, Shop]:
    shop = load_shop(spark, location)
    folder = output or new_scratch_path(spark, "stock-stream")
    stock.start_stock_stream(spark, table_path(spark, location, "sale_requests"), shop.parts, folder).awaitTermination()
    return folder, shop


def stream_stock(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Admit the sale request stream against live stock; the decisions of every request so far.

    ``output/decisions`` has a folder for accepted sales, which is the running ledger, and one for refused requests.
    """
    folder, shop = _decide_sales(spark, location, output)
    return admission.decisions(admission.assign_sale_ids(materialize(stock.decisions(spark, folder)), shop.sales))


def stream_live_stock(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """One live stock per part from sale requests and order receipts, so that a delivery can be sold as soon as it arrives."""
    shop = load_shop(spark, location)
    folder = output or new_scratch_path(spark, "live-stock")
    orders = logs.start_order_stream(spark, table_path(spark, location, "order_requests"), shop.orders, f"{folder}/orders")
    orders.awaitTermination()
    requests = table_path(spark, location, "sale_requests")
    stock.start_stock_stream(spark, requests, shop.parts, folder, receipts=f"{folder}/orders/decisions").awaitTermination()
    return stock.live_stock(spark, folder, shop.parts)


def stream_critical_crossings(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Accepted sales that took a part from above two units to two or fewer, from the stock stream."""
    folder, _ = _decide_sales(spark, location, output)
    return stock.critical_crossings(stock.decisions(spark, folder)).orderBy("seq")


def stream_daily_revenue(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Running revenue, units and transactions per sale date from the stock stream's accepted sales."""
    folder, _ = _decide_sales(spark, location, output)
    stock.start_revenue_stream(spark, folder, f"{folder}/revenue", f"{folder}/revenue-checkpoint").awaitTermination()
    return stock.current_totals(spark, f"{folder}/revenue", stock.DAILY_REVENUE).where("transactions > 0").orderBy("sale_date")


def stream_request_monitor(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Hourly counts of sale requests by outcome from the stock stream."""
    folder, _ = _decide_sales(spark, location, output)
    stock.start_monitor_stream(spark, folder, f"{folder}/monitor", f"{folder}/monitor-checkpoint").awaitTermination()
    return stock.current_totals(spark, f"{folder}/monitor", stock.MONITOR).orderBy("window_start")


def stream_order_requests(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Apply the order request stream; the outcome of every request so far."""
    shop = load_shop(spark, location)
    folder = output or new_scratch_path(spark, "order-stream")
    logs.start_order_stream(spark, table_path(spark, location, "order_requests"), shop.orders, folder).awaitTermination()
    return order_log.outcomes(logs.decisions(spark, folder))


def stream_catalog_changes(spark: SparkSession, location: str, now=NOW, output: str | None = None) -> DataFrame:
    """Apply the part request stream; the current catalog.

    ``output/decisions`` has a folder for each effect; that of ``rejected`` is the quarantine.
    """
    shop = load_shop(spark, location)
    folder = output or new_scratch_path(spark, "catalog-stream")
    requests = table_path(spark, location, "part_requests")
    logs.start_part_stream(spark, requests, shop.parts, shop.vendors, shop.sales, shop.orders, folder).awaitTermination()
    return part_log.parts_after(shop.parts, materialize(logs.decisions(spark, folder)), now)
