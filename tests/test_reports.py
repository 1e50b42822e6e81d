"""One-row reports on a small made-up shop."""

import datetime as dt
from decimal import Decimal

import pytest

from sparestock.operators import reports
from sparestock.sources import schemas

DAY = dt.date(2024, 3, 19)
STAMP = dt.datetime(2024, 1, 1)


def part(pid, name, stock, price):
    return (pid, name, "Sedan", "Maker", None, Decimal(price), stock, None, STAMP, STAMP)


def sale(sale_id, pid, day, qty, price, created=None):
    return (sale_id, pid, qty, Decimal(price), Decimal(price) * qty, day, created)


@pytest.fixture(scope="module")
def shop(spark):
    parts = [part(f"P{i}", "Brake Pad" if i in (1, 2) else f"Part {i}", i, "10.00") for i in range(1, 8)]
    later = DAY + dt.timedelta(days=5)
    sales = [sale(100 + i, f"p{i} ", DAY, 2, "5.00", dt.datetime(2024, 3, 19, 8, i)) for i in range(1, 8)]
    sales += [
        sale(200, "P7", DAY, 1, "50.00", None),
        sale(200, "P7", DAY, 1, "50.00", None),  # repeated extract row
        sale(201, "GONE", DAY, 4, "1.00", dt.datetime(2024, 3, 19, 7)),
        sale(202, "P3", later, 1, "30.00", dt.datetime(2024, 3, 24, 9)),
        sale(203, "P3", dt.date(2024, 2, 28), 1, "30.00", None),
    ]
    orders = [
        (1, "P1", None, 5, Decimal("2.00"), Decimal("10.00"), DAY, "pending", None, STAMP),
        (2, "P2", None, 5, None, None, DAY, "cancelled", None, STAMP),
        (3, "P2", None, 5, None, None, DAY, "sent", None, STAMP),
    ]
    return (
        spark.createDataFrame(parts, schemas.PARTS),
        spark.createDataFrame(sales, schemas.SALES),
        spark.createDataFrame(orders, schemas.PURCHASE_ORDERS),
        spark.createDataFrame([], schemas.VENDORS),
    )


def test_dashboard(shop):
    parts, sales, orders, _ = shop
    row = reports.dashboard(parts, sales, orders, DAY).first()
    assert row.total_parts == 7
    assert row.inventory_value == Decimal("280.00")
    assert row.today_revenue == Decimal("124.00")
    assert row.month_revenue == Decimal("154.00")
    assert row.pending_orders == 1
    top = [(t.part_id, t.qty) for t in row.top_sellers_today]
    assert top == [("P7", 3), ("P1", 2), ("P2", 2), ("P3", 2), ("P4", 2)]
    assert [p.part_id for p in row.low_stock_parts] == sorted(p.part_id for p in row.low_stock_parts)
    assert row.low_stock_count == len(row.low_stock_parts)


def test_daily_report(shop):
    parts, sales, _, _ = shop
    row = reports.daily_report(sales, parts, DAY).first()
    assert row.date == "2024-03-19"
    assert (row.total_revenue, row.total_units_sold, row.total_transactions) == (Decimal("124.00"), 19, 9)
    assert [t.sale_id for t in row.transactions] == [200, 101, 102, 103, 104, 105, 106, 107]
    assert row.transactions[1].part_id == "P1"
    assert [t.part_id for t in row.top_parts] == ["P7", "P1", "P2", "P3", "P4"]


def test_empty_day_and_month(shop, spark):
    parts, sales, _, _ = shop
    row = reports.daily_report(sales, parts, dt.date(2020, 1, 1)).first()
    assert (row.total_revenue, row.total_units_sold, row.total_transactions) == (Decimal("0.00"), 0, 0)
    assert row.transactions == [] and row.top_parts == []
    row = reports.monthly_report(sales, parts, DAY, year=2024, month=13).first()
    assert (row.year, row.month, row.total_transactions) == (2024, 13, 0)
    assert row.daily_breakdown == [] and row.top_parts == []


def test_monthly_report_adds_up(shop):
    parts, sales, _, _ = shop
    row = reports.monthly_report(sales, parts, DAY, year=0, month=0).first()
    assert (row.year, row.month) == (2024, 3)
    assert sum(d.revenue for d in row.daily_breakdown) == row.total_revenue == Decimal("154.00")
    assert sum(d.transactions for d in row.daily_breakdown) == row.total_transactions == 10
    assert [d.sale_date for d in row.daily_breakdown] == ["2024-03-19", "2024-03-24"]
    assert row.top_parts[0].part_id == "P7"


def test_daily_order_report(shop):
    parts, _, orders, vendors = shop
    row = reports.daily_order_report(orders, parts, vendors, DAY).first()
    assert row.order_count == 3 and row.total_order_cost == Decimal("10.00")
    assert [o.order_id for o in row.orders] == [1, 2, 3]
