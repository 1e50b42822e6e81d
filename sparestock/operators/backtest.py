"""Testing the reorder rule on past sales, day by day.

Each part's sales and velocities are sorted by day and streamed through a small
simulation, so a part with very many sales needs no more memory than others.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparestock.functions.columns import as_date
from sparestock.operators.analytics import velocity_replay
from sparestock.operators.replenish import STOCK_FLOOR, WEEKS_OF_COVER
from sparestock.operators.sales import sales_in_catalog

_OPENING, _SALE, _VELOCITY = 0, 1, 2
_RESULT = (
    "part_id string, policy string, served_units long, lost_units long, orders long, ordered_units long, days_out long, closing_stock long"
)


class Shelf:
    """The simulated stock of one part.  ``net`` counts units on order as stock when it orders."""

    def __init__(self, stock: int, lead_days: int, net: bool):
        self.stock, self.net, self.on_order = max(stock, 0), net, 0
        self.due = deque([0] * lead_days)
        self.served = self.lost = self.orders = self.ordered = self.days_out = 0

    def open_day(self) -> None:
        arrived = self.due.popleft()
        self.stock += arrived
        self.on_order -= arrived

    def sell(self, quantity: int) -> None:
        if self.stock >= quantity:
            self.stock -= quantity
            self.served += quantity
        else:
            self.lost += quantity

    def close_day(self, tenths: int) -> None:
        """Order by the shop's rule, given ten times the weekly velocity."""
        at_hand, units = self.stock + self.net * self.on_order, 0
        if 10 * at_hand < tenths or (tenths == 0 and at_hand <= STOCK_FLOOR):
            units = max(1, (WEEKS_OF_COVER * (tenths or 10) - 10 * at_hand + 5) // 10)
            self.orders += 1
        self.ordered += units
        self.on_order += units
        self.due.append(units)
        self.days_out += self.stock == 0


class Run:
    """One part under both policies, fed with its events in order."""

    def __init__(self, part_id: str, stock: int, days: int, lead_days: int):
        self.part_id, self.days, self.day = part_id, days, 0
        self.shelves = {"shop": Shelf(stock, lead_days, False), "net": Shelf(stock, lead_days, True)}
        self._each("open_day")

    def _each(self, step: str, *values: int) -> None:
        for shelf in self.shelves.values():
            getattr(shelf, step)(*values)

    def _end_day(self, tenths: int) -> None:
        self._each("close_day", tenths)
        self.day += 1
        if self.day < self.days:
            self._each("open_day")

    def event(self, kind: int, day: int, amount: int) -> None:
        while self.day < day:
            self._end_day(0)
        if kind == _SALE:
            self._each("sell", amount)
        else:
            self._end_day(amount)

    def results(self) -> list[tuple]:
        while self.day < self.days:
            self._end_day(0)
        return [
            (self.part_id, policy, s.served, s.lost, s.orders, s.ordered, s.days_out, s.stock) for policy, s in self.shelves.items()
        ]


def replenishment_backtest(sales: DataFrame, parts: DataFrame, start, end, lead_days: int = 7) -> DataFrame:
    """Units served and lost, orders, and days without stock of each part from ``start`` to ``end``.

    Orders follow the rule of ``replenish.generate_orders`` at the end of each
    day and arrive ``lead_days`` later.  The policy ``shop`` ignores open
    orders, ``net`` counts them as stock.
    """
    start, end = as_date(start), as_date(end)
    if lead_days < 1:
        raise ValueError("lead_days must be at least 1")
    days = (end - start).days + 1
    names = [name.split()[0] for name in _RESULT.split(", ")]

    def simulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = None
        for batch in batches:
            done = []
            for part_id, day, kind, amount in zip(*(batch[name].tolist() for name in ("part_id", "day", "kind", "amount"))):
                if kind == _OPENING:
                    done += run.results() if run else []
                    run = Run(part_id, amount, days, lead_days)
                else:
                    run.event(kind, day, amount)
            yield pd.DataFrame(done, columns=names)
        if run:
            yield pd.DataFrame(run.results(), columns=names)

    def events(rows: DataFrame, kind: int, day, number, amount) -> DataFrame:
        return rows.select("part_id", day.cast("int").alias("day"), F.lit(kind).alias("kind"), number.cast("long").alias("number"), amount.cast("long").alias("amount"))

    nothing, since = F.lit(0), lambda name: F.datediff(F.col(name), F.lit(start))
    asked = sales.select("sale_id", "part_id", "sale_date", "quantity").where(F.col("sale_date").between(start, end))
    replay = velocity_replay(sales, parts, start, end)
    log = (
        events(parts, _OPENING, F.lit(-1), nothing, F.col("current_stock"))
        .unionByName(events(sales_in_catalog(asked, parts), _SALE, since("sale_date"), F.col("sale_id"), F.col("quantity")))
        .unionByName(events(replay, _VELOCITY, since("as_of"), nothing, F.round(F.col("weekly_avg") * 10)))
    )
    return log.repartition("part_id").sortWithinPartitions("part_id", "day", "kind", "number").mapInPandas(simulate, _RESULT)
