"""Velocity, stock status and order quantities on small made-up catalogs, including the edge cases."""

import datetime as dt
from decimal import Decimal

import pytest

from sparestock.operators import catalog
from sparestock.sources import schemas

AS_OF = dt.date(2024, 3, 20)
STAMP = dt.datetime(2024, 1, 1)


def part(pid, stock, price="100.00", vendor=None, name="Oil Filter"):
    return (pid, name, "Sedan", "Maker", vendor, Decimal(price), stock, "R1", STAMP, STAMP)


def sale(sale_id, pid, days_ago, qty, price="100.00"):
    day = AS_OF - dt.timedelta(days=days_ago)
    return (sale_id, pid, qty, Decimal(price), Decimal(price) * qty, day, dt.datetime(day.year, day.month, day.day, 10))


# (name, stock, [(days ago, quantity)], weekly_avg, in low list, J2 low flag, status, order_qty, ordered quantity)
CASES = [
    ("E1", 0, [], 0.0, True, True, "critical", 0, 2),
    ("E2", 2, [], 0.0, True, True, "critical", 0, 1),
    ("E3", 3, [(31, 9)], 0.0, False, False, "ok", 0, 0),
    ("E4", 3, [(30, 1)], 7.0, True, True, "low", 11, 11),
    ("E5", 10, [(-5, 2)], 14.0, True, True, "low", 18, 18),
    ("E6", 0, [(0, 1)], 7.0, True, True, "low", 14, 14),
    ("E7", 2, [(0, 1), (9, 1)], 1.4, False, False, "critical", 1, 0),
    ("E8", 2, [(0, 3), (23, 4)], 2.0, True, False, "critical", 2, 0),
    ("E9", 5, [(0, 1), (27, 2)], 0.8, False, False, "ok", 0, 0),
    ("E10", 1, [(0, -1)], -7.0, False, True, "critical", 0, 0),
]


@pytest.fixture(scope="module")
def shop(spark):
    parts, sales = [], []
    sale_id = 1
    for name, stock, history, *_ in CASES:
        parts.append(part(name, stock))
        for days_ago, qty in history:
            sales.append(sale(sale_id, name.lower() + " ", days_ago, qty))
            sales.append(sale(sale_id, name.lower() + " ", days_ago, qty))  # a repeated extract row
            sale_id += 1
    vendors = spark.createDataFrame([], schemas.VENDORS)
    orders = spark.createDataFrame([(7, "X", None, 1, None, None, AS_OF, "sent", None, STAMP)], schemas.PURCHASE_ORDERS)
    return (
        spark.createDataFrame(parts, schemas.PARTS),
        spark.createDataFrame(sales, schemas.SALES),
        vendors,
        orders,
    )


def test_search_keeps_wildcards(spark):
    parts = spark.createDataFrame([part("P1", 1, name="Oil Filter"), part("P2", 1, name="Air Hose")], schemas.PARTS)
    vendors = spark.createDataFrame([], schemas.VENDORS)
    sales = spark.createDataFrame([], schemas.SALES)
    found = [r.part_id for r in catalog.parts_listing(parts, vendors, sales, AS_OF, search="l_f").collect()]
    assert found == ["P1"]
    assert catalog.parts_listing(parts, vendors, sales, AS_OF, search="").count() == 2
    assert catalog.parts_listing(parts, vendors, sales, AS_OF, vehicle_type="SEDAN").count() == 2
