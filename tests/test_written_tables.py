"""Tables that jobs write, and small rules of reading, rounding and searching."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparestock.functions.columns import money_from_double
from sparestock.operators import catalog, demand, reports
from sparestock.plans import jobs
from sparestock.sources import schemas
from sparestock.sources.tables import SchemaMismatch, read_path, read_table

DAY = dt.date(2026, 6, 15)
MOMENT = dt.datetime(2026, 6, 15, 9)


@pytest.fixture
def shop(spark):
    """A made-up shop: a costly part that needs ordering, one without movements, and an order for an unknown part."""
    part = lambda i, price, stock: (i, f"name a\\b {i}", "Car", "Maker", None, Decimal(price), stock, "R1", MOMENT, MOMENT)
    parts = [part("P1", "99999999.99", 0), part("P2", "2.00", 7)]
    old = dt.date(2024, 1, 1)
    sale = lambda i, part_id, n, day, entered: (i, part_id, n, Decimal("1.00"), Decimal("1.00"), day, entered)
    sales = [sale(1, "P1", 500, old, MOMENT - dt.timedelta(days=3)), sale(2, "p1 ", 40, DAY - dt.timedelta(days=2), MOMENT - dt.timedelta(days=1))]
    orders = [(1, "GONE", None, 3, Decimal("5.00"), Decimal("15.00"), DAY, "pending", None, MOMENT)]
    make = spark.createDataFrame
    return {
        "shop_vendors": make([], schemas.VENDORS),
        "shop_parts": make(parts, schemas.PARTS),
        "shop_sales": make(sales, schemas.SALES),
        "purchase_orders": make(orders, schemas.PURCHASE_ORDERS),
    }


def test_generated_orders_keep_exact_costs(spark, shop, tmp_path):
    for name, table in shop.items():
        table.write.parquet(f"{tmp_path}/in/{name}.parquet")
    new = jobs.generate_orders(spark, f"{tmp_path}/in", DAY, MOMENT, f"{tmp_path}/out").collect()
    stored = {r.order_id: r.total_cost for r in spark.read.parquet(f"{tmp_path}/out/purchase_orders").collect()}
    assert [r.part_id for r in new] == ["P1"] and new[0].quantity_ordered > 1
    assert stored == {1: Decimal("15.00"), new[0].order_id: Decimal("99999999.99") * new[0].quantity_ordered}
    assert spark.read.parquet(f"{tmp_path}/out/created").first().orders_created == 1


def test_stored_threshold_report_keeps_its_order(spark, sf0001, tmp_path):
    plain = jobs.threshold_report(spark, sf0001).collect()
    assert jobs.threshold_report(spark, sf0001, output=f"{tmp_path}/report").collect() == plain


@pytest.mark.parametrize("change", [lambda d: d.withColumnRenamed("city", "town"), lambda d: d.withColumn("more", F.lit(1)), lambda d: d.withColumn("city", F.lit(1)), lambda d: d.drop("city")])
def test_one_file_with_other_columns_is_an_error(spark, sf0001, tmp_path, change):
    vendors = spark.read.parquet(f"{sf0001}/shop_vendors.parquet")
    vendors.write.parquet(f"{tmp_path}/v")
    assert read_path(spark, f"{tmp_path}/v", schemas.VENDORS, "v").count() == vendors.count()
    change(vendors).write.mode("append").parquet(f"{tmp_path}/v")
    with pytest.raises(SchemaMismatch):
        read_path(spark, f"{tmp_path}/v", schemas.VENDORS, "v")


def test_prices_are_rounded_once(spark):
    prices = spark.createDataFrame([(1.0049999996,), (2.675,), (1.005,), (-1.005,), (float("nan"),)], "p double")
    got = [r[0] for r in prices.select(money_from_double(F.col("p"))).collect()]
    assert got == [Decimal("1.00"), Decimal("2.68"), Decimal("1.01"), Decimal("-1.01"), None]


def test_search_terms_are_plain_text_with_two_wildcards(shop):
    find = lambda term: {r.part_id for r in catalog.parts_listing(shop["shop_parts"], shop["shop_vendors"], shop["shop_sales"], DAY, search=term).collect()}
    assert find("A\\B P1") == {"P1"} and find("a\\%2") == {"P2"}
    assert find("") == find(None) == find(" ") == {"P1", "P2"} and find("  ") == set()


def test_day_total_includes_orders_for_unknown_parts(shop):
    row = reports.daily_order_report(shop["purchase_orders"], shop["shop_parts"], shop["shop_vendors"], DAY).first()
    assert row.total_order_cost == Decimal("15.00") and row.order_count == 0 and row.orders == []


def test_stock_history_covers_all_parts_and_days(shop):
    rows = demand.stock_history(shop["shop_parts"], shop["shop_sales"], shop["purchase_orders"]).collect()
    history = {(r.part_id, r.day.day): r.closing_stock for r in rows}
    assert history == {("P1", 12): 40, ("P1", 13): 40, ("P1", 14): 0, ("P2", 12): 7, ("P2", 13): 7, ("P2", 14): 7}


def test_old_sales_count_in_forecast_and_segments(shop):
    old = shop["shop_sales"].where("sale_id = 1")
    assert {r.part_id: r.forecast_units > 0 for r in demand.demand_forecast(old, shop["shop_parts"], DAY).collect()} in (
        {"P1": True, "P2": False},
        {"P1": False, "P2": False},
    )
    segments = {r.part_id: r for r in demand.part_demand_segments(old, shop["shop_parts"], DAY).collect()}
    assert segments["P1"].weeks_with_demand == 1 and segments["P1"].segment == "intermittent"


def _files(folder):
    return {str(f): f.stat().st_mtime_ns for f in folder.rglob("*") if f.is_file()}
