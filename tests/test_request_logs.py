"""The request-log operators agree with literal one-at-a-time application."""

import datetime as dt
from decimal import Decimal

import brute
import pytest

from sparestock.operators import  part_log, vendor_log
from sparestock.plans import jobs
from sparestock.sources import schemas
from sparestock.sources.tables import load_shop, read_table

NOW = dt.datetime(2026, 8, 1)


def dicts(df):
    return [r.asDict() for r in df.collect()]


def by_seq(rows):
    return {r["seq"]: r for r in rows}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_record_sales_is_sequential_admission(spark, request, data):
    location = request.getfixturevalue(data)
    shop = load_shop(spark, location)
    requests = read_table(spark, location, "sale_requests")
    max_id = shop.sales.agg({"sale_id": "max"}).first()[0]
    want, stock = brute.admit_sales(dicts(requests), dicts(shop.parts), max_id)
    got = dicts(jobs.record_sales(spark, location))
    assert [r["seq"] for r in got] == sorted(r["seq"] for r in want)
    w = by_seq(want)
    for row in got:
        assert row == w[row["seq"]], row["seq"]
    after = {r["part_id"]: r["current_stock"] for r in dicts(jobs.stock_after_sales(spark, location))}
    for p in dicts(shop.parts):
        assert after[p["part_id"]] == stock[brute.k(p["part_id"])]


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_order_requests_are_sequential(spark, request, data):
    location = request.getfixturevalue(data)
    shop = load_shop(spark, location)
    requests = read_table(spark, location, "order_requests")
    want, state = brute.apply_orders(dicts(requests), dicts(shop.orders))
    got = dicts(jobs.apply_order_requests(spark, location))
    assert got == sorted(want, key=lambda r: r["seq"])
    after = {r["order_id"]: r for r in dicts(jobs.orders_after_requests(spark, location))}
    assert set(after) == set(state)
    for oid, row in state.items():
        assert after[oid] == row
    restock = {}
    for r in want:
        if r["restocked"]:
            part = next(o["part_id"] for o in dicts(shop.orders.where(f"order_id = {r['order_id']}")))
            restock[brute.k(part)] = restock.get(brute.k(part), 0) + r["restocked"]
    for p in dicts(jobs.stock_after_receipts(spark, location)):
        base = next(x for x in dicts(shop.parts.where(shop.parts.part_id == p["part_id"])))
        assert p["current_stock"] == base["current_stock"] + restock.get(brute.k(p["part_id"]), 0)


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_vendor_requests_are_sequential(spark, request, data):
    location = request.getfixturevalue(data)
    shop = load_shop(spark, location)
    requests = read_table(spark, location, "vendor_requests")
    want, state = brute.apply_vendors(dicts(requests), dicts(shop.vendors), NOW)
    assert dicts(jobs.apply_vendor_requests(spark, location)) == sorted(want, key=lambda r: r["seq"])
    after = {brute.k(r["vendor_id"]): r for r in dicts(jobs.vendors_after_requests(spark, location))}
    assert set(after) == set(state)
    for vid, row in state.items():
        assert after[vid] == {**row, "vendor_id": after[vid]["vendor_id"]}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_part_requests_are_sequential(spark, request, data):
    location = request.getfixturevalue(data)
    shop = load_shop(spark, location)
    requests = read_table(spark, location, "part_requests")
    referenced = {brute.k(r["part_id"]) for r in dicts(shop.sales.select("part_id").union(shop.orders.select("part_id")))}
    vendor_ids = [r["vendor_id"] for r in dicts(shop.vendors)]
    want, state = brute.apply_parts(dicts(requests), dicts(shop.parts), vendor_ids, referenced, NOW)
    assert dicts(jobs.apply_part_requests(spark, location)) == sorted(want, key=lambda r: r["seq"])
    after = {brute.k(r["part_id"]): r for r in dicts(jobs.parts_after_requests(spark, location))}
    assert set(after) == set(state)
    for pid, row in state.items():
        assert after[pid] == {**row, "part_id": after[pid]["part_id"]}


def _frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def _part(pid, stock, vendor=None, price="10.00"):
    stamp = dt.datetime(2025, 1, 1)
    return (pid, "Oil Filter", "Sedan", "Maker", vendor, Decimal(price), stock, "R1", stamp, stamp)


def _sale_request(seq, pid, qty, price=10.0, day=None):
    return (seq, dt.datetime(2026, 7, 1, 9, 0, seq), pid, qty, price, day)


def test_vendor_deleted_and_inserted_again_is_new(spark):
    stamp = dt.datetime(2024, 1, 1)
    vendors = _frame(spark, [("V1", "Old", "A", "1", "a@x", "addr", "City", stamp)], schemas.VENDORS)
    t = dt.datetime(2026, 7, 1)
    requests = _frame(
        spark,
        [
            (1, t, "update", "v1", None, None, "2", None, None, None),
            (2, t, "delete", "V1", None, None, None, None, None, None),
            (3, t, "update", "V1", "Gone", None, None, None, None, None),
            (4, t, "insert", " v1 ", "New", None, None, None, None, None),
            (5, t, "insert", "V1", "Again", None, None, None, None, None),
            (6, t, "update", "V1", None, None, None, None, None, None),
            (7, t, "insert", "V2", "x" * 101, None, None, None, None, None),
        ],
        schemas.VENDOR_REQUESTS,
    )
    decided = vendor_log.decide(requests, vendors)
    effects = [(r["effect"], r["reason"]) for r in dicts(vendor_log.outcomes(decided))]
    assert effects == [
        ("updated", None),
        ("deleted", None),
        ("ignored", None),
        ("inserted", None),
        ("rejected", "duplicate_key"),
        ("rejected", "no_fields"),
        ("rejected", "invalid"),
    ]
    final = dicts(vendor_log.vendors_after(vendors, decided, NOW))
    assert final == [
        {
            "vendor_id": "V1",
            "vendor_name": "New",
            "contact_person": None,
            "phone": None,
            "email": None,
            "address": None,
            "city": None,
            "created_at": NOW,
        }
    ]


def test_part_patch_changes_and_references(spark):
    parts = _frame(spark, [_part("P-1", 0, "V1"), _part("P-2", 3), _part("P-3", 1)], schemas.PARTS)
    vendors = _frame(spark, [("V1", "Vendor", None, None, None, None, None, None)], schemas.VENDORS)
    sales = _frame(spark, [], schemas.SALES)
    stamp = dt.datetime(2025, 1, 1)
    orders = _frame(
        spark,
        [(1, "p-3", None, 1, None, None, dt.date(2026, 1, 1), "cancelled", None, stamp)],
        schemas.PURCHASE_ORDERS,
    )
    t = dt.datetime(2026, 7, 1)
    requests = _frame(
        spark,
        [
            (1, t, "update", "P-1", None, None, None, None, None, 0, None),
            (2, t, "update", "P-2", None, None, None, None, None, None, None),
            (3, t, "update", "P-9", "Name", None, None, None, None, None, None),
            (4, t, "insert", "P-4", "Belt", "Van", "Maker", "V9", 5.0, 1, None),
            (5, t, "insert", "P-5", "Belt", "Van", "Maker", None, 1e8, 1, None),
            (6, t, "delete", "P-3", None, None, None, None, None, None, None),
            (7, t, "update", "P-2", "", None, None, None, None, None, None),
        ],
        schemas.PART_REQUESTS,
    )
    decided = part_log.decide(requests, parts, vendors, sales, orders)
    effects = [(r["effect"], r["reason"]) for r in dicts(part_log.outcomes(decided))]
    assert effects == [
        ("updated", None),
        ("rejected", "no_fields"),
        ("ignored", None),
        ("rejected", "unknown_vendor"),
        ("rejected", "invalid"),
        ("rejected", "referenced"),
        ("updated", None),
    ]
    final = {r["part_id"]: r for r in dicts(part_log.parts_after(parts, decided, NOW))}
    assert final["P-1"]["updated_at"] == stamp
    assert final["P-2"]["part_name"] == "" and final["P-2"]["updated_at"] == NOW
    assert set(final) == {"P-1", "P-2", "P-3"}
