"""Keeping stock current from the streams of sale requests and goods receipts.

A part's stock and its requests lie in the engine's state store.  Requests that
arrive in order are decided from the last stock alone.  If an earlier one
arrives late, all decisions of that part are made again.

Every decision is a row of one table, in the folder of its ``outcome``:
``accepted`` (the ledger), ``refused`` (the quarantine) or ``received``.  A
decision that changes later gets a new row with a higher ``version``.  The
columns ``fresh`` and ``sold`` say what a row adds to the number of requests and
of accepted sales, so sums over all rows need no look at versions.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparestock.functions.columns import key
from sparestock.operators import admission
from sparestock.sources.schemas import SALE_REQUESTS
from sparestock.sources.tables import path_exists
from sparestock.streaming.common import CHUNK, Keeper, newest, snapshot, source_stream, start_table, with_state

RECEIPT, SALE = 0, 1


class Event(NamedTuple):
    """A sale request or a receipt of one part, and what became of it; ``row`` is the place of its text, if it has one."""

    kind: int
    seq: int
    received: int
    quantity: int
    valid: bool
    edition: int
    row: int | str
    accepted: bool = False
    before: int = 0
    opening: int = 0


# Many events lie in an array, as a part can have millions.
_EVENT = np.dtype((np.record, list(zip(Event._fields, ["i1", "i8", "i8", "i8", "?", "i8", "i8", "?", "i8", "i8"]))))
_PLACED = np.dtype((np.record, [("time", "i8"), ("event", _EVENT)]))
_NEVER = -(1 << 62)


class Stock(NamedTuple):
    """A part's stock, the place of the last event that moved it, and how far each log has come."""

    opening: int
    stock: int
    last: tuple[int, int, int] = (_NEVER, 0, 0)
    times: tuple[int, int] = (_NEVER, _NEVER)
    seqs: tuple[int, int] = (_NEVER, _NEVER)


def in_turn(events: np.ndarray | list[Event], times: tuple[int, int]) -> tuple[np.ndarray, tuple[int, int]]:
    """Events in the order in which they count, each with its time in that order.

    Each log keeps its own order.  Between them the latest time so far decides, and receipts go first.
    """
    if not isinstance(events, np.ndarray):
        events = np.array([event._replace(row=event.row or 0) for event in events], _EVENT)
    order = np.lexsort((events["seq"], events["kind"]))
    seq, kind, time = (events[name][order] for name in ("seq", "kind", "received"))
    # A receipt that was taken back has no quantity, and its time no meaning.
    time[(kind == RECEIPT) & (events["quantity"][order] == 0)] = _NEVER
    sales = int(np.searchsorted(kind, SALE))
    latest = list(times)
    for which, log in ((RECEIPT, time[:sales]), (SALE, time[sales:])):
        if len(log):
            log[:] = np.maximum(np.maximum.accumulate(log), times[which])
            latest[which] = int(log[-1])
    turn = np.lexsort((seq, kind, time))
    placed = np.empty(len(events), _PLACED)
    placed["time"], order = time[turn], order[turn]
    for name in Event._fields:
        placed["event"][name] = events[name][order]
    return placed, tuple(latest)


def admit(placed: np.ndarray, stock: int) -> tuple[np.ndarray, int]:
    """Decide events one after another: a sale needs enough stock, and a refused one uses none."""
    decided = placed["event"]
    # Lists of Python numbers take several times the room of the events.
    for start in range(0, len(decided), CHUNK):
        some, accepted, before = decided[start : start + CHUNK], [], []
        for kind, valid, quantity in zip(*(some[name].tolist() for name in ("kind", "valid", "quantity"))):
            before.append(stock)
            accepted.append(kind == RECEIPT or (valid and quantity <= stock))
            if accepted[-1]:
                stock += quantity if kind == RECEIPT else -quantity
        some["accepted"], some["before"] = accepted, before
    return decided, stock


class StockKeeper(Keeper):
    """Decides the sale requests of each part against its live stock."""

    fields = _EVENT
    same = ["key", "kind", "seq"]
    unkept = {"fresh": 1, "sold": 0, "accepted": False, "stock_before": 0}

    def on_time(self, new: np.ndarray, note: list) -> bool:
        was = Stock(*note)
        first = in_turn(new, was.times)[0][0]
        after = all((new["seq"][new["kind"] == kind] > was.seqs[kind]).all() for kind in (RECEIPT, SALE))
        return after and _place(first) > tuple(was.last)

    def decide(self, new: np.ndarray, note: list | None) -> tuple[np.ndarray, list]:
        opening = int(new["opening"][0])
        was = Stock(*note) if note else Stock(opening, opening)
        placed, times = in_turn(new, was.times)
        last = _place(placed[-1])
        seqs = [int(new["seq"].max(initial=was.seqs[kind], where=new["kind"] == kind)) for kind in (RECEIPT, SALE)]
        decided, stock = admit(placed, was.stock)
        return decided, list(Stock(was.opening, stock, last, times, seqs))

    def results(self, decided: np.ndarray, before: np.ndarray) -> dict[str, np.ndarray]:
        if len(before):
            by_log = lambda events: events[np.lexsort((events["seq"], events["kind"]))]
            decided, before = by_log(decided), by_log(before)
        fresh, changed = np.ones(len(decided), "i4"), np.ones(len(decided), bool)
        sold = (decided["accepted"] & (decided["kind"] == SALE)).astype("i4")
        if len(before):
            # Every earlier event is among those decided now.
            number = lambda events: events["seq"] * 2 + events["kind"]
            known = np.isin(number(decided), number(before))
            now = decided[known]
            fresh[known] = 0
            sold[known] -= before["accepted"] & (before["kind"] == SALE)
            changed[known] = np.any([now[name] != before[name] for name in ("accepted", "before", "edition")], axis=0)
        found = {"row": decided["row"], "fresh": fresh, "sold": sold, "accepted": decided["accepted"], "stock_before": decided["before"]}
        return {name: values[changed] for name, values in found.items()}


def _place(placed: np.record) -> tuple[int, int, int]:
    return int(placed["time"]), int(placed["event"]["kind"]), int(placed["event"]["seq"])


def _sale_events(requests: DataFrame) -> DataFrame:
    return admission.prepare_requests(requests).select("*", F.lit(SALE).alias("kind"), F.lit(0).cast("long").alias("edition"))


def _receipt_events(decisions: DataFrame) -> DataFrame:
    """Receipts from the decisions of the order stream; one that was taken back has no quantity."""
    nothing = {"unit_price": "decimal(10,2)", "total_price": "decimal(10,2)", "sale_date": "date"}
    taken_back = (F.col("effect") == "ignored") & F.col("order_part_id").isNotNull()
    return decisions.where((F.col("restocked") > 0) | taken_back).select(
        "seq",
        "received_at",
        key("order_part_id").alias("part_id"),
        F.col("restocked").alias("quantity"),
        *(F.lit(None).cast(kind).alias(name) for name, kind in nothing.items()),
        F.lit(False).alias("invalid"),
        F.lit(RECEIPT).alias("kind"),
        F.col("version").alias("edition"),
    )


def _micros(time: str) -> Column:
    """A zone-less timestamp as a number, with no time zone involved."""
    minutes = F.unix_date(F.to_date(time)).cast("long") * 1440 + F.hour(time) * 60 + F.minute(time)
    return minutes * 60_000_000 + (F.expr(f"extract(SECOND FROM {time})") * 1_000_000).cast("long")


def decide_stream(events: DataFrame, opening: DataFrame) -> DataFrame:
    """The decisions on a stream of events, given ``part_key, opening``."""
    placed = events.join(opening, F.col("part_id") == F.col("part_key"), "left").drop("part_key")
    columns = [
        F.col("kind"),
        F.col("seq"),
        _micros("received_at").alias("received"),
        F.coalesce(F.col("quantity").cast("long"), F.lit(0)).alias("quantity"),
        (~F.col("invalid")).alias("valid"),
        F.col("edition"),
        F.coalesce("opening", F.lit(0)).cast("long").alias("opening"),
    ]
    added = "fresh int, sold int, version long, accepted boolean, stock_before long"
    # Without a part there is no stock, and nothing to remember.
    found = with_state(placed, "part_id", F.col("opening").isNotNull(), columns, StockKeeper(), added)
    before = F.when(~F.col("invalid") & F.col("opening").isNotNull(), F.col("stock_before")).cast("int")
    accepted = F.coalesce("accepted", F.lit(False))
    reason = (
        F.when(F.col("invalid"), F.lit("invalid"))
        .when(F.col("opening").isNull(), F.lit("part_not_found"))
        .when(~accepted, F.lit("insufficient_stock"))
    )
    moved = F.when(~accepted, F.lit(0)).when(F.col("kind") == SALE, -F.col("quantity")).otherwise(F.col("quantity"))
    outcome = F.when(F.col("kind") == RECEIPT, F.lit("received")).when(accepted, F.lit("accepted")).otherwise(F.lit("refused"))
    return found.select(
        "kind",
        "seq",
        "received_at",
        "part_id",
        "quantity",
        "unit_price",
        "total_price",
        "sale_date",
        accepted.alias("accepted"),
        reason.alias("reason"),
        F.when(reason == "insufficient_stock", before).alias("available"),
        before.alias("stock_before"),
        (before + moved).cast("int").alias("stock_after"),
        "fresh",
        "sold",
        "version",
        outcome.alias("outcome"),
    )


def start_stock_stream(
    spark: SparkSession,
    source: str,
    parts: DataFrame,
    folder: str,
    receipts: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Decide the sale request files at ``source`` and add the decisions to the table ``folder/decisions``.

    ``receipts`` is the decision table of an order stream; what it receives can
    be sold at once.  Stock opens as ``parts`` says when the stream first starts.
    """
    stock = admission.opening_stock(parts).select("part_key", F.col("opening").cast("int").alias("opening"))
    events = _sale_events(source_stream(spark, source, SALE_REQUESTS, max_files_per_trigger))
    if receipts:
        schema = spark.read.parquet(receipts).schema
        events = events.unionByName(_receipt_events(source_stream(spark, receipts, schema, max_files_per_trigger)))
    decided = decide_stream(events, snapshot(stock, f"{folder}/opening"))
    return start_table(decided, f"{folder}/decisions", f"{folder}/checkpoint", "outcome", available_now)


def decisions(spark: SparkSession, folder: str) -> DataFrame:
    """What holds now for each sale request that the stream has seen."""
    return newest(spark.read.parquet(f"{folder}/decisions").where(F.col("kind") == SALE), "seq")


def live_stock(spark: SparkSession, folder: str, parts: DataFrame) -> DataFrame:
    """``part_id, current_stock, units_sold, units_received, refused`` for each part of the catalog."""
    seen = newest(spark.read.parquet(f"{folder}/decisions").where("reason is null or reason = 'insufficient_stock'"), "kind", "seq")
    total = lambda value, when: F.coalesce(F.sum(F.when(when, value)), F.lit(0)).cast("long")
    moved = seen.groupBy(F.col("part_id").alias("_key")).agg(
        total(F.col("quantity"), F.col("outcome") == "accepted").alias("units_sold"),
        total(F.col("quantity"), F.col("outcome") == "received").alias("units_received"),
        total(F.lit(1), F.col("outcome") == "refused").alias("refused"),
    )
    counts = ["units_sold", "units_received", "refused"]
    joined = parts.select("part_id", "current_stock").join(moved, key("part_id") == F.col("_key"), "left").fillna(0, counts)
    stock = (F.col("current_stock") - F.col("units_sold") + F.col("units_received")).cast("long")
    return joined.select("part_id", stock.alias("current_stock"), *counts)


def critical_crossings(decided: DataFrame) -> DataFrame:
    """Accepted requests that take a part from above two units to two or fewer."""
    return decided.where(
        F.col("accepted") & (F.col("stock_before") > 2) & (F.col("stock_after") <= 2)
    ).select("seq", "part_id", "received_at", "stock_before", "stock_after")


def _decision_stream(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/decisions"
    return source_stream(spark, path, spark.read.parquet(path).schema)


def _start_totals(totals: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Store the totals that a batch changed.  A batch that runs again writes the same folder again."""
    write = lambda changed, batch: changed.write.mode("overwrite").parquet(f"{path}/version={batch}")
    writer = totals.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_revenue_stream(spark: SparkSession, folder: str, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running revenue, units and transactions per sale date, from the decisions of the stock stream at ``folder``."""
    sold = F.col("sold")
    totals = _decision_stream(spark, folder).where("sold <> 0").groupBy("sale_date").agg(
        F.sum(sold * F.col("total_price")).cast("decimal(38,2)").alias("revenue"),
        F.sum(sold * F.col("quantity")).cast("bigint").alias("units"),
        F.sum(sold).cast("bigint").alias("transactions"),
    )
    return _start_totals(totals, path, checkpoint, available_now)


def start_monitor_stream(spark: SparkSession, folder: str, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Hourly counts of sale requests by outcome and ``received_at``, from the decisions of the stock stream at ``folder``."""
    count = lambda value, when=F.lit(True): F.sum(F.when(when, value).otherwise(0)).cast("bigint")
    in_hand = F.coalesce(F.col("reason") == "insufficient_stock", F.col("reason").isNull())
    requests = _decision_stream(spark, folder).where(F.col("kind") == SALE)
    counts = requests.groupBy(F.window("received_at", "1 hour").alias("hour")).agg(
        count(F.col("fresh")).alias("requests"),
        count(F.col("sold")).alias("accepted"),
        count(F.col("fresh"), F.coalesce(F.col("reason") == "invalid", F.lit(False))).alias("invalid"),
        count(F.col("fresh"), F.coalesce(F.col("reason") == "part_not_found", F.lit(False))).alias("part_not_found"),
        count(F.col("fresh") - F.col("sold"), in_hand).alias("insufficient_stock"),
    )
    start = F.col("hour.start").cast("timestamp_ntz").alias("window_start")
    return _start_totals(counts.select(start, *counts.columns[1:]), path, checkpoint, available_now)


DAILY_REVENUE = "sale_date date, revenue decimal(38,2), units long, transactions long"
MONITOR = "window_start timestamp_ntz, requests long, accepted long, invalid long, part_not_found long, insufficient_stock long"


def current_totals(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The totals that hold now; the first of ``columns`` is their key.  There are none before the first batch."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], columns)
    return newest(spark.read.schema(f"{columns}, version long").parquet(path), columns.split()[0]).drop("version")
