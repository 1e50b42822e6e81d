"""Analytics without reference SQL: accuracy bounds, forecast quality, and literal re-computations."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from sparestock.operators import catalog, demand, part_log
from sparestock.sources import schemas
from sparestock.sources.tables import load_shop, read_table


def distinct_rows(df):
    return {r.sale_id: r for r in df.collect()}


@pytest.fixture(scope="module")
def shop(spark, sf001):
    return load_shop(spark, sf001)


def test_forecast_beats_the_velocity_rule(spark, shop):
    cutoff = dt.date(2026, 5, 31)
    forecast = {r.part_id: r.forecast_units for r in demand.demand_forecast(shop.sales, shop.parts, cutoff).collect()}
    base = {r.part_id: r.forecast_units for r in demand.velocity_baseline(shop.sales, shop.parts, cutoff).collect()}
    actual = {r.part_id: r.actual for r in demand.actual_units(shop.sales, shop.parts, cutoff).collect()}
    assert set(forecast) == set(actual) and all(v >= 0 for v in forecast.values())
    ours = sum(abs(forecast[p] - actual[p]) for p in actual)
    rule = sum(abs(base[p] - actual[p]) for p in actual)
    assert ours <= rule
    again = {r.part_id: r.forecast_units for r in demand.demand_forecast(shop.sales, shop.parts, cutoff).collect()}
    assert again == forecast


def test_demand_segments_cover_the_catalog(shop):
    rows = demand.part_demand_segments(shop.sales, shop.parts, dt.date(2026, 6, 15)).collect()
    assert len(rows) == shop.parts.count()
    for r in rows:
        if r.weeks_with_demand == 0:
            assert r.segment == "no_demand"
        else:
            regular = r.adi < 1.32
            if r.cv2 < 0.49:
                assert r.segment == ("smooth" if regular else "intermittent")
            else:
                assert r.segment == ("erratic" if regular else "lumpy")


def test_stock_history_steps_back_from_today(spark, shop):
    rows = demand.stock_history(shop.parts, shop.sales, shop.orders).collect()
    current = {r.part_id: r.current_stock for r in shop.parts.collect()}
    by_part = defaultdict(list)
    for r in rows:
        by_part[r.part_id].append(r)
    for part, days in by_part.items():
        days.sort(key=lambda r: r.day)
        assert days[-1].closing_stock == current[part]
        for earlier, later in zip(days, days[1:]):
            assert later.closing_stock == earlier.closing_stock + later.units_received - later.units_sold


def _norm(text):
    return re.sub(r"\s+", " ", text).strip(" ").lower()


def test_duplicate_names_match_a_loop(shop):
    groups = defaultdict(list)
    for r in shop.parts.collect():
        groups[(_norm(r.part_name), _norm(r.manufacturer), _norm(r.vehicle_type))].append(r.part_id)
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {(r.name_key, r.manufacturer_key, r.vehicle_key): r.part_ids for r in catalog.catalog_duplicate_names(shop.parts).collect()}
    assert got == want


def test_integrity_audit_finds_planted_problems(spark):
    stamp = dt.datetime(2025, 1, 1)
    vendors = spark.createDataFrame([("V1", "A", None, None, None, None, None, stamp), ("v1 ", "B", None, None, None, None, None, stamp)], schemas.VENDORS)
    parts = spark.createDataFrame(
        [("P1", "x", "y", "z", "V9", Decimal("1.00"), 1, None, stamp, stamp), ("P2", "x", "y", "z", None, Decimal("1.00"), 1, None, stamp, stamp)],
        schemas.PARTS,
    )
    day = dt.date(2026, 1, 1)
    sales = spark.createDataFrame(
        [
            (1, "P1", 1, Decimal("1.00"), Decimal("1.00"), day, None),
            (1, "P1", 1, Decimal("1.00"), Decimal("1.00"), day, None),
            (2, "P1", 2, Decimal("1.00"), Decimal("2.00"), day, None),
            (2, "P1", 3, Decimal("1.00"), Decimal("3.00"), day, None),
            (3, "ghost", 1, Decimal("1.00"), Decimal("1.00"), day, None),
            (3, "ghost", 1, Decimal("1.00"), Decimal("1.00"), day, None),
        ],
        schemas.SALES,
    )
    orders = spark.createDataFrame([(9, "P3", "V7", 1, None, None, day, "sent", None, stamp)], schemas.PURCHASE_ORDERS)
    got = {(r.check, r.value): r.rows for r in catalog.integrity_audit(vendors, parts, sales, orders).collect()}
    assert got == {
        ("vendor_key_repeated", "V1"): 2,
        ("sale_key_conflict", "2"): 2,
        ("part_vendor_orphan", "V9"): 1,
        ("order_vendor_orphan", "V7"): 1,
        ("sale_part_orphan", "GHOST"): 1,
        ("order_part_orphan", "P3"): 1,
    }


def test_bulk_load_first_valid_insert_wins(spark, sf001):
    shop = load_shop(spark, sf001)
    requests = read_table(spark, sf001, "part_requests")
    loaded, refused = part_log.bulk_load(requests, shop.parts, shop.vendors, dt.datetime(2026, 8, 1))
    stored = {r.part_id.strip().upper() for r in shop.parts.collect()}
    vendors = {r.vendor_id.strip().upper() for r in shop.vendors.collect()}
    want, taken = {}, set()
    for r in sorted(requests.collect(), key=lambda r: r.seq):
        if (r.action or "").strip().lower() != "insert":
            continue
        pid = None if r.part_id is None else r.part_id.strip().upper()
        vid = None if r.vendor_id is None else r.vendor_id.strip().upper()
        limits = {"part_id": (pid, 20), "part_name": (r.part_name, 150), "vehicle_type": (r.vehicle_type, 50), "manufacturer": (r.manufacturer, 100)}
        if any(v is None or len(v) > n for v, n in limits.values()):
            continue
        if r.price is not None and (not math.isfinite(r.price) or abs(r.price) >= 99999999.995):
            continue
        if vid is not None and vid not in vendors:
            continue
        if pid in stored or pid in taken:
            continue
        taken.add(pid)
        want[pid] = r
    got = {r.part_id: r for r in loaded.collect()}
    assert set(got) == set(want)
    for pid, r in got.items():
        assert r.current_stock == (want[pid].current_stock or 0)
    assert refused.count() + loaded.count() == requests.where("lower(trim(action)) = 'insert'").count()
