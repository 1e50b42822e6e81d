"""Property tests: sale admission on random small logs equals one-at-a-time admission."""

import datetime as dt
from decimal import Decimal

import brute
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from sparestock.sources import schemas

STAMP = dt.datetime(2025, 1, 1)
PART_IDS = ["A-1", "B-2", "C-3"]
# Request ids as clients send them: exact, lower case, padded, unknown, missing.
REQUEST_IDS = ["A-1", "a-1", " B-2 ", "C-3", "ZZZ", None]
PRICES = [1.0, 2.675, 1.005, 99999999.99, 1e12, float("nan"), float("inf"), None]

requests_strategy = st.lists(
    st.tuples(
        st.sampled_from(REQUEST_IDS),
        st.one_of(st.none(), st.integers(min_value=-3, max_value=7)),
        st.sampled_from(PRICES),
        st.sampled_from([None, dt.date(2026, 7, 2)]),
    ),
    min_size=1,
    max_size=25,
)
stocks_strategy = st.lists(st.integers(min_value=-2, max_value=8), min_size=3, max_size=3)


VENDOR_IDS = ["V1", "v1 ", "V2", "V3", None, "V12345678901"]
vendor_requests_strategy = st.lists(
    st.tuples(
        st.sampled_from(["insert", "update", "delete", "INSERT ", "merge"]),
        st.sampled_from(VENDOR_IDS),
        st.sampled_from([None, "Name", "", "x" * 101]),
        st.sampled_from([None, "555", "1" * 21]),
    ),
    min_size=1,
    max_size=20,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(requests=vendor_requests_strategy, order=st.randoms(use_true_random=False))
def test_vendor_log_equals_sequential(spark, requests, order):
    from sparestock.operators import vendor_log

    now = dt.datetime(2026, 8, 1)
    vendors = [("V1", "Old", None, None, None, None, None, STAMP)]
    seqs = list(range(1, len(requests) + 1))
    order.shuffle(seqs)
    rows = [
        (seq, dt.datetime(2026, 7, 1), action, vid, name, None, phone, None, None, None)
        for seq, (action, vid, name, phone) in zip(seqs, requests)
    ]
    vendors_df = spark.createDataFrame(vendors, schemas.VENDORS)
    decided = vendor_log.decide(spark.createDataFrame(rows, schemas.VENDOR_REQUESTS), vendors_df)
    dicts = [dict(zip(schemas.VENDOR_REQUESTS.fieldNames(), r)) for r in rows]
    want, state = brute.apply_vendors(dicts, [dict(zip(schemas.VENDORS.fieldNames(), v)) for v in vendors], now)
    assert [r.asDict() for r in vendor_log.outcomes(decided).collect()] == sorted(want, key=lambda r: r["seq"])
    after = {brute.k(r.vendor_id): r.asDict() for r in vendor_log.vendors_after(vendors_df, decided, now).collect()}
    assert set(after) == set(state)
    for vid, row in state.items():
        assert after[vid] == {**row, "vendor_id": after[vid]["vendor_id"]}


part_requests_strategy = st.lists(
    st.tuples(
        st.sampled_from(["insert", "update", "delete", "Update"]),
        st.sampled_from(["A-1", "a-1", "B-2", "N-7", None]),
        st.sampled_from([None, "Belt", ""]),
        st.sampled_from([None, "V1", "v9"]),
        st.sampled_from([None, 5.0, 2.675, 1e9, float("nan")]),
        st.sampled_from([None, 0, 3]),
    ),
    min_size=1,
    max_size=20,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(requests=part_requests_strategy, order=st.randoms(use_true_random=False))
def test_part_log_equals_sequential(spark, requests, order):
    from sparestock.operators import part_log

    now = dt.datetime(2026, 8, 1)
    parts = [
        ("A-1", "Belt", "Van", "Maker", "V1", Decimal("5.00"), 3, None, STAMP, STAMP),
        ("B-2", "Hose", "Van", "Maker", None, Decimal("1.00"), 0, "R1", STAMP, STAMP),
    ]
    vendors = [("V1", "Vendor", None, None, None, None, None, STAMP)]
    sales = [(1, "b-2", 1, Decimal("1.00"), Decimal("1.00"), dt.date(2026, 1, 1), None)]
    seqs = list(range(1, len(requests) + 1))
    order.shuffle(seqs)
    rows = [
        (seq, dt.datetime(2026, 7, 1), action, pid, name, "Van" if name else None, "Maker" if name else None, vid, price, stock, None)
        for seq, (action, pid, name, vid, price, stock) in zip(seqs, requests)
    ]
    frames = {
        "parts": spark.createDataFrame(parts, schemas.PARTS),
        "vendors": spark.createDataFrame(vendors, schemas.VENDORS),
        "sales": spark.createDataFrame(sales, schemas.SALES),
        "orders": spark.createDataFrame([], schemas.PURCHASE_ORDERS),
    }
    decided = part_log.decide(
        spark.createDataFrame(rows, schemas.PART_REQUESTS), frames["parts"], frames["vendors"], frames["sales"], frames["orders"]
    )
    dicts = [dict(zip(schemas.PART_REQUESTS.fieldNames(), r)) for r in rows]
    want, state = brute.apply_parts(
        dicts, [dict(zip(schemas.PARTS.fieldNames(), p)) for p in parts], ["V1"], {"B-2"}, now
    )
    assert [r.asDict() for r in part_log.outcomes(decided).collect()] == sorted(want, key=lambda r: r["seq"])
    after = {brute.k(r.part_id): r.asDict() for r in part_log.parts_after(frames["parts"], decided, now).collect()}
    assert set(after) == set(state)
    for pid, row in state.items():
        assert after[pid] == {**row, "part_id": after[pid]["part_id"]}


order_requests_strategy = st.lists(
    st.tuples(
        st.sampled_from(["update", "delete", "Delete "]),
        st.sampled_from([10, 11, 99, None]),
        st.sampled_from(["received", "RECEIVED", " sent", "lost", None, "cancelled"]),
        st.sampled_from([None, "", "note"]),
    ),
    min_size=1,
    max_size=20,
)
