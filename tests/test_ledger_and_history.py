"""The dated ledger and its totals, part versions and the reorder backtest, each against a plain version."""

import collections
import datetime as dt
import decimal

import pytest
from brute import apply_parts, k

from sparestock.operators import backtest, part_history
from sparestock.plans import jobs
from sparestock.sources.tables import load_shop, read_table


def files(folder):
    return {str(f): f.stat().st_mtime_ns for f in folder.rglob("*.parquet")}


def test_open_versions_are_the_catalog_and_versions_follow_the_log(spark, sf001):
    shop = load_shop(spark, sf001)
    history = jobs.catalog_history(spark, sf001).collect()
    columns = ["part_id", *part_history.FIELDS]
    values = lambda row: tuple(row[c] for c in columns)
    assert sorted(map(values, (r for r in history if r.to_seq is None)), key=str) == sorted(
        map(values, jobs.parts_after_requests(spark, sf001).collect()), key=str
    )

    # The log applied one request at a time, with every change noted.
    requests = [r.asDict() for r in read_table(spark, sf001, "part_requests").collect()]
    stored = [r.asDict() for r in shop.parts.collect()]
    vendors = [r.vendor_id for r in shop.vendors.collect()]
    referenced = {k(r.part_id) for r in shop.sales.select("part_id").union(shop.orders.select("part_id")).distinct().collect()}
    state = {k(p["part_id"]): p for p in stored}
    open_since = {key: (1, None, p["updated_at"]) for key, p in state.items()}
    count, want = collections.Counter(dict.fromkeys(state, 1)), []
    for request in sorted(requests, key=lambda r: r["seq"]):
        key = k(request["part_id"])
        before = dict(state[key]) if key in state else None
        _, after = apply_parts([request], [before] if before else [], vendors, referenced, None)
        now = after.get(key)
        if [now and now[c] for c in columns] == [before and before[c] for c in columns]:
            continue
        if before:
            want.append((before["part_id"], *open_since.pop(key)[:2], request["seq"], *values(before)[1:]))
            del state[key]
        if now:
            count[key] += 1
            state[key], open_since[key] = now, (count[key], request["seq"], request["received_at"])
    want += [(p["part_id"], *open_since[key][:2], None, *values(p)[1:]) for key, p in state.items()]
    found = [(r.part_id, r.version, r.from_seq, r.to_seq, *values(r)[1:]) for r in history]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert any(r.version > 2 for r in history)


def test_catalog_can_be_looked_up_at_a_moment(spark, sf0001):
    history = jobs.catalog_history(spark, sf0001)
    late = part_history.catalog_as_of(history, "2030-01-01")
    assert late.count() == jobs.parts_after_requests(spark, sf0001).count()
    assert part_history.catalog_as_of(history, "1990-01-01").count() == 0


@pytest.mark.parametrize("lead_days", [1, 7])
def test_backtest_equals_a_plain_loop(spark, sf0001, lead_days):
    shop, start, end = load_shop(spark, sf0001), dt.date(2026, 3, 1), dt.date(2026, 5, 15)
    rates = {(r.part_id, r.as_of): decimal.Decimal(str(r.weekly_avg)) for r in jobs.velocity_replay(spark, sf0001, start, end).collect()}
    asked = collections.defaultdict(list)
    for r in sorted(shop.sales.distinct().collect(), key=lambda r: r.sale_id):
        asked[k(r.part_id), r.sale_date].append(r.quantity)
    want = []
    for part in shop.parts.collect():
        for policy in ("shop", "net"):
            stock, placed, served, lost, out, day = max(part.current_stock, 0), {}, 0, 0, 0, start
            while day <= end:
                stock += placed.get(day - dt.timedelta(days=lead_days), 0)
                for quantity in asked[k(part.part_id), day]:
                    if stock >= quantity:
                        stock, served = stock - quantity, served + quantity
                    else:
                        lost += quantity
                w = rates.get((part.part_id, day), 0)
                coming = sum(units for placed_on, units in placed.items() if placed_on + dt.timedelta(days=lead_days) > day)
                at_hand = stock + (coming if policy == "net" else 0)
                if at_hand < w or (w == 0 and at_hand <= 2):
                    exact = 2 * decimal.Decimal(w or 1) - at_hand
                    placed[day] = max(1, int(exact.quantize(decimal.Decimal(1), decimal.ROUND_HALF_UP)))
                out += stock == 0
                day += dt.timedelta(days=1)
            want.append((part.part_id, policy, served, lost, len(placed), sum(placed.values()), out, stock))
    found = backtest.replenishment_backtest(shop.sales, shop.parts, start, end, lead_days)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert any(lost for _, _, _, lost, *_ in want)
