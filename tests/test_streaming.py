"""Streams end equal to the one-shot jobs, whatever the batching and across restarts."""

import os
import tracemalloc

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from compare import rows_of_spark, same_multiset

from sparestock.operators import  part_log
from sparestock.plans import jobs
from sparestock.sources.tables import load_shop, read_table
from sparestock.streaming import common, logs, stock

FILES = 5


def split_log(spark, location, table, folder, files=None):
    """Write the log as Parquet files with requests scattered by a hash of seq, so later
    requests of a key often arrive before earlier ones."""
    files = files or FILES
    stored = pq.read_table(os.path.join(location, f"{table}.parquet"))
    group = stored["seq"].to_numpy() * 2654435761 % 97 % files
    paths = []
    for i in range(files):
        chunk = stored.filter(pa.array(group == i))
        paths.append((os.path.join(folder, f"chunk-{i}.parquet"), chunk))
    return paths


def _arrive(paths, which):
    for i in which:
        path, table = paths[i]
        pq.write_table(table, path)


def _run(query):
    query.awaitTermination()


@pytest.fixture()
def source(tmp_path):
    """A folder for arriving files, by name."""

    def make(name):
        os.makedirs(tmp_path / name)
        return str(tmp_path / name)

    return make


def live_stock_one_by_one(parts, requests, receipts):
    """Sales and receipts of each part, one at a time; ``receipts`` are ``(seq, received_at, part, units)``."""
    k = lambda v: None if v is None else v.strip(" ").upper()
    events = {k(p["part_id"]): [] for p in parts}
    for kind, log in ((0, receipts), (1, requests)):
        latest = {}
        for event in sorted(log, key=lambda e: e[0]):
            if (part := k(event[2])) in events:
                latest[part] = max(latest.get(part, event[1]), event[1])
                events[part].append((latest[part], kind, event[0], event[3]))
    found = []
    for p in parts:
        left, sold, received, refused = p["current_stock"], 0, 0, 0
        for _, kind, _, units in sorted(events[k(p["part_id"])], key=lambda e: e[:3]):
            if kind == 0:
                left, received = left + units, received + units
            elif units is not None and units <= left:
                left, sold = left - units, sold + units
            elif units is not None:
                refused += 1
        found.append((p["part_id"], left, sold, received, refused))
    return sorted(found)


def test_catalog_stream_equals_batch(spark, sf001, source, tmp_path):
    shop, folder, requests = load_shop(spark, sf001), str(tmp_path / "parts"), source("requests")
    _arrive(split_log(spark, sf001, "part_requests", requests), [1, 4, 0, 3, 2])
    _run(logs.start_part_stream(spark, requests, shop.parts, shop.vendors, shop.sales, shop.orders, folder, max_files_per_trigger=2))
    streamed = part_log.parts_after(shop.parts, logs.decisions(spark, folder), jobs.NOW)
    assert same_multiset(rows_of_spark(streamed), rows_of_spark(jobs.parts_after_requests(spark, sf001)))


def test_late_event_changes_later_decisions():
    event = lambda kind, seq, received, quantity: stock.Event(kind, seq, received, quantity, True, 0, "")
    sales = [event(stock.SALE, 1, 10, 4), event(stock.SALE, 2, 30, 3), event(stock.SALE, 3, 20, 1)]
    placed, _ = stock.in_turn(sales, (0, 0))
    assert [e.accepted for e in stock.admit(placed, 5)[0]] == [True, False, True]
    # The clock of request 3 runs late; it still follows request 2, and so follows the receipt at 30.
    placed, _ = stock.in_turn([*sales, event(stock.RECEIPT, 9, 30, 5)], (0, 0))
    assert [(e.kind, e.seq) for _, e in placed] == [(1, 1), (0, 9), (1, 2), (1, 3)]
    assert stock.admit(placed, 5)[1] == 2


class _Store:
    """A state store in memory, for one bucket."""

    def __init__(self):
        self.value, self.map = None, {}

    def getValueState(self, name, schema):
        return self

    def getMapState(self, name, user_key, value):
        return self

    def get(self):
        return self.value

    def update(self, value):
        self.value = value

    def getValue(self, key):
        return self.map[key]

    def updateValue(self, key, value):
        self.map[key] = value


def test_one_call_decides_all_parts_of_a_bucket():
    keeper = stock.StockKeeper()
    keeper.init(_Store())

    def arrive(*sales):
        columns = {"key": [part for part, _, _ in sales], "seq": [seq for _, seq, _ in sales], "quantity": [units for _, _, units in sales]}
        rows = pd.DataFrame(columns | {"bucket": "0", "kept": True, "kind": stock.SALE, "edition": 0, "valid": True, "opening": 5})
        rows = rows.assign(received=rows["seq"], row=[f"{part}{seq}" for part, seq, _ in sales])
        found = pd.concat(keeper.handleInputRows(("0",), iter([rows]), None))
        return {row: (accepted, fresh, sold) for row, accepted, fresh, sold in zip(found["row"], found["accepted"], found["fresh"], found["sold"])}

    many = [(f"P{part}-", seq, 3) for part in range(2000) for seq in (2, 4)]
    first = arrive(*many)
    assert len(first) == 4000 and all(accepted == row.endswith("-2") for row, (accepted, _, _) in first.items())
    # Part 7 continues from its own stock; a late request takes the place of an accepted one of part 8 alone.
    assert arrive(("P7-", 5, 2), ("P8-", 1, 4)) == {"P7-5": (True, 1, 1), "P8-1": (True, 1, 1), "P8-2": (False, 0, -1), "P8-4": (False, 0, 0)}


def test_texts_of_a_busy_part_are_not_held_in_memory(monkeypatch):
    monkeypatch.setattr(common, "CHUNK", 1000)
    keeper = stock.StockKeeper()
    keeper.init(_Store())

    def arriving(first, count):
        for start in range(first, first + count, 500):
            seq = range(start, start + 500)
            rows = pd.DataFrame({"key": "P1", "seq": seq, "received": seq, "row": [f"{one}".ljust(2000) for one in seq]})
            yield rows.assign(bucket="0", kept=True, kind=stock.SALE, edition=0, valid=True, quantity=1, opening=15_000)

    def accepted(first, count):
        found = {}
        for rows in keeper.handleInputRows(("0",), arriving(first, count), None):
            found |= {int(row): bool(yes) for row, yes in zip(rows["row"], rows["accepted"])}
        return found

    tracemalloc.start()
    try:
        assert accepted(1000, 20_000) == {seq: seq < 16_000 for seq in range(1000, 21_000)}
        # Late requests take the place of the last accepted ones, whose texts come from the store.
        late = accepted(0, 500)
        assert {seq for seq, yes in late.items() if not yes} >= set(range(15_500, 16_000)) and all(late[seq] for seq in range(500))
        # The texts alone have 40 MB.
        assert tracemalloc.get_traced_memory()[1] < 20_000_000
    finally:
        tracemalloc.stop()
