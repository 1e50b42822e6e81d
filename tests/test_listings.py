"""Optional filters of the listings on small made-up ledgers."""

import datetime as dt
from decimal import Decimal

from sparestock.operators import catalog, ledgers
from sparestock.sources import schemas

STAMP = dt.datetime(2025, 1, 1)


def test_sales_listing_filters(spark):
    parts = spark.createDataFrame([("P-1", "Belt", "Van", "Maker", None, Decimal("1.00"), 1, None, STAMP, STAMP)], schemas.PARTS)
    days = [dt.date(2026, 6, d) for d in (1, 2, 3)]
    sales = spark.createDataFrame(
        [
            (1, "p-1 ", 1, Decimal("1.00"), Decimal("1.00"), days[0], dt.datetime(2026, 6, 1, 9)),
            (2, "P-1", 1, Decimal("1.00"), Decimal("1.00"), days[1], None),
            (3, "P-1", 1, Decimal("1.00"), Decimal("1.00"), days[1], dt.datetime(2026, 6, 2, 9)),
            (4, "X-9", 1, Decimal("1.00"), Decimal("1.00"), days[2], None),
        ],
        schemas.SALES,
    )
    everything = [r.sale_id for r in ledgers.sales_listing(sales, parts).collect()]
    assert everything == [3, 2, 1]
    assert [r.sale_id for r in ledgers.sales_listing(sales, parts, start_date="2026-06-02").collect()] == [3, 2]
    assert [r.sale_id for r in ledgers.sales_listing(sales, parts, end_date=days[0], part_id=" p-1").collect()] == [1]
    assert ledgers.sales_listing(sales, parts, part_id="").count() == 3
    assert ledgers.sales_listing(sales, parts).first().part_id == "P-1"


def test_orders_listing_filters(spark):
    parts = spark.createDataFrame([("P-1", "Belt", "Van", "Maker", None, Decimal("1.00"), 1, None, STAMP, STAMP)], schemas.PARTS)
    vendors = spark.createDataFrame([("V1", "Vendor", None, "555", None, "Street 1", None, STAMP)], schemas.VENDORS)
    day = dt.date(2026, 6, 1)
    orders = spark.createDataFrame(
        [
            (1, "P-1", "V1", 1, None, None, day, "pending", None, dt.datetime(2026, 6, 1, 8)),
            (2, "p-1", None, 1, None, None, day, "Sent", None, None),
            (3, "P-1", "V2", 1, None, None, dt.date(2026, 6, 2), "sent", None, dt.datetime(2026, 6, 2, 8)),
        ],
        schemas.PURCHASE_ORDERS,
    )
    assert [r.order_id for r in ledgers.orders_listing(orders, parts, vendors).collect()] == [3, 1, 2]
    assert [r.order_id for r in ledgers.orders_listing(orders, parts, vendors, status="SENT").collect()] == [3, 2]
    assert [r.order_id for r in ledgers.orders_listing(orders, parts, vendors, order_date=day).collect()] == [1, 2]
    first = ledgers.orders_listing(orders, parts, vendors, status="pending").first()
    assert (first.vendor_name, first.vendor_phone, first.vendor_address) == ("Vendor", "555", "Street 1")


def test_lookups_ignore_case_and_spaces(spark):
    vendors = spark.createDataFrame([("V1", "Vendor", None, None, None, None, None, STAMP)], schemas.VENDORS)
    assert catalog.vendor_get(vendors, [" v1", "V1", None, "V9"]).count() == 1
    parts = spark.createDataFrame([("P-1", "Belt", "Van", "Maker", "V1", Decimal("1.00"), 1, None, STAMP, STAMP)], schemas.PARTS)
    found = catalog.part_get(parts, vendors, ["p-1 ", "nope"]).collect()
    assert [(r.part_id, r.vendor_name) for r in found] == [("P-1", "Vendor")]
