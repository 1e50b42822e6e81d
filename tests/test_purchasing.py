"""Buying: levels against a plain loop, and orders that are sent once."""

import collections
import datetime as dt

import pytest
from brute import k

from sparestock.operators import purchasing
from sparestock.plans import jobs
from sparestock.sources.tables import load_shop, read_table


@pytest.mark.parametrize("percent", [50, 100])
def test_levels_equal_a_plain_loop(spark, sf0001, percent):
    shop, as_of = load_shop(spark, sf0001), dt.date(2026, 4, 30)
    sold = collections.Counter()
    for r in shop.sales.distinct().collect():
        sold[k(r.part_id), (as_of - r.sale_date).days] += r.quantity
    found = jobs.reorder_levels(spark, sf0001, as_of, percent).collect()
    assert len(found) == shop.parts.count()
    for r in found:
        spans = [sum(sold[k(r.part_id), day] for day in range(first, first + r.lead_days)) for first in range(366 - r.lead_days)]
        level = 0
        while 100 * sum(units <= level for units in spans) < percent * len(spans):
            level += 1
        assert r.reorder_level == level
        assert r.order_qty == max(0, level - r.current_stock - r.on_order)
    assert any(r.reorder_level for r in found)


def test_levels_without_receipts_or_sales(spark, sf0001):
    shop, receipts = load_shop(spark, sf0001), read_table(spark, sf0001, "order_receipts")
    found = purchasing.reorder_levels(shop.parts, shop.sales.limit(0), shop.orders, receipts.limit(0), "2026-06-30").collect()
    assert len(found) == shop.parts.count() and {(r.lead_days, r.reorder_level, r.order_qty > 0) for r in found} <= {(7, 0, False), (7, 0, True)}


def test_orders_are_sent_once(spark, sf0001, tmp_path):
    shop = load_shop(spark, sf0001)
    lines = jobs.send_orders(spark, sf0001, f"{tmp_path}/out")
    want = sorted(jobs.send_orders(spark, sf0001).collect(), key=str)
    assert want and sorted(lines.collect(), key=str) == want
    for sheet in (tmp_path / "out" / "sheets").glob("vendor_id=*"):
        assert len(list(sheet.glob("*.parquet"))) == 1

    before = {r.order_id: r for r in shop.orders.collect()}
    after = spark.read.parquet(f"{tmp_path}/out/purchase_orders")
    vendors = {r.vendor_id for r in shop.vendors.collect()}
    is_sent = lambda r: r.status == "pending" and r.vendor_id in vendors
    assert after.count() == len(before)
    for r in after.collect():
        old = before[r.order_id]
        assert r.asDict() == old.asDict() | ({"status": "sent"} if is_sent(old) else {})
    unsent = {r.order_id for r in spark.read.parquet(f"{tmp_path}/out/unsent").collect()}
    assert unsent == {i for i, r in before.items() if r.status == "pending" and r.vendor_id not in vendors}
    assert purchasing.order_sheets(after, shop.vendors, shop.parts).count() == 0
