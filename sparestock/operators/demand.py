"""Demand modelling: forecasts, demand segments and stock history.

All three work on per (part, day) or per (part, week) totals, which partial
aggregation builds from the sales table without moving a hot part's history
into one task; the per-part work that follows has one row per day or week.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparestock.functions.columns import as_date, key
from sparestock.operators.analytics import velocity_as_of
from sparestock.operators.sales import distinct_sales, with_part_key
from sparestock.sources.tables import materialize

HORIZON_DAYS = 28
# Candidate history windows (days) and damping factors the forecast chooses from.
WINDOWS = (14, 28, 56, 91, 182, 364)
DAMPING = (0.25, 0.5, 0.75, 1.0)


def _daily_units(sales: DataFrame, first: dt.date | None, last: dt.date) -> DataFrame:
    """Units per part and day from ``first`` (null: from the first sale) to ``last``."""
    kept = sales.select("sale_id", "part_id", "sale_date", "quantity").where(F.col("sale_date") <= F.lit(last))
    if first is not None:
        kept = kept.where(F.col("sale_date") >= F.lit(first))
    return (
        with_part_key(distinct_sales(kept))
        .groupBy("part_key", "sale_date")
        .agg(F.sum("quantity").alias("units"))
    )


def _between(lo: dt.date, hi: dt.date) -> Column:
    """Sale dates in (lo, hi]."""
    return (F.col("sale_date") > F.lit(lo)) & (F.col("sale_date") <= F.lit(hi))


def demand_forecast(sales: DataFrame, parts: DataFrame, cutoff, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Units each catalog part will sell in the ``horizon`` days after ``cutoff``.

    The model is a damped moving average: ``damping * units in the last
    window / window * horizon``, where a window may also be all days since the
    part's first sale.  Window and damping are learned by a
    backtest: each candidate forecasts the ``horizon`` days before ``cutoff``
    from the data before them, and the candidate with the smallest total
    absolute error over all parts is used from ``cutoff``.  Everything is one
    pass of conditional sums over per (part, day) totals, plus a scalar pick.
    """
    cutoff = as_date(cutoff)
    origin = cutoff - dt.timedelta(days=horizon)
    daily = _daily_units(sales, None, cutoff)
    sums = [F.sum(F.when(_between(origin, cutoff), F.col("units"))).alias("actual_bt")]
    for w in WINDOWS:
        sums.append(F.sum(F.when(_between(origin - dt.timedelta(days=w), origin), F.col("units"))).alias(f"bt_{w}"))
        sums.append(F.sum(F.when(_between(cutoff - dt.timedelta(days=w), cutoff), F.col("units"))).alias(f"now_{w}"))
    # The whole history as units per day, scaled to one more window length.
    for prefix, end in (("bt", origin), ("now", cutoff)):
        until = F.when(F.col("sale_date") <= F.lit(end), F.col("units"))
        days = F.datediff(F.lit(end), F.min("sale_date")) + 1
        sums.append(F.when(days > 0, F.sum(until) * horizon / days).alias(f"{prefix}_{horizon}_ever"))
    per_part = daily.groupBy("part_key").agg(*sums)
    catalog = parts.select(key("part_id").alias("part_key"), "part_id")
    # One row per part, read by the backtest and by the forecast: stored once.
    rows = materialize(catalog.join(per_part, "part_key", "left").na.fill(0))

    windows = [(str(w), w) for w in WINDOWS] + [(f"{horizon}_ever", horizon)]
    candidates = [(w, a) for w in windows for a in DAMPING]

    def forecast(prefix: str, window: tuple[str, int], a: float) -> Column:
        name, days = window
        return F.greatest(F.lit(0.0), F.col(f"{prefix}_{name}").cast("double") * F.lit(a * horizon / days))

    errors = rows.agg(
        *[F.sum(F.abs(forecast("bt", w, a) - F.col("actual_bt"))).alias(f"e{i}") for i, (w, a) in enumerate(candidates)]
    )
    best = errors.select(
        F.array_min(F.array(*[F.struct(F.col(f"e{i}").alias("err"), F.lit(i).alias("i")) for i in range(len(candidates))]))["i"]
    ).scalar()
    choice = F.array(*[forecast("now", w, a) for w, a in candidates])
    return rows.select("part_id", F.element_at(choice, best + F.lit(1)).alias("forecast_units"))


def velocity_baseline(sales: DataFrame, parts: DataFrame, cutoff, horizon: int = HORIZON_DAYS) -> DataFrame:
    """The shop's rule as a forecast: ``horizon / 7`` weeks at the one-decimal velocity, floored at 0."""
    rate = velocity_as_of(sales, cutoff, 1)
    return (
        parts.select(key("part_id").alias("part_key"), "part_id")
        .join(rate, "part_key", "left")
        .select(
            "part_id",
            F.greatest(F.lit(0.0), F.coalesce(F.col("rate").cast("double"), F.lit(0.0)) * F.lit(horizon / 7)).alias("forecast_units"),
        )
    )


def actual_units(sales: DataFrame, parts: DataFrame, cutoff, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Units each catalog part sold in the ``horizon`` days after ``cutoff``."""
    cutoff = as_date(cutoff)
    daily = _daily_units(sales, cutoff + dt.timedelta(days=1), cutoff + dt.timedelta(days=horizon))
    per_part = daily.groupBy("part_key").agg(F.sum("units").alias("actual"))
    return (
        parts.select(key("part_id").alias("part_key"), "part_id")
        .join(per_part, "part_key", "left")
        .select("part_id", F.coalesce(F.col("actual"), F.lit(0)).cast("double").alias("actual"))
    )


# Demand classes of the average-demand-interval / squared-coefficient-of-variation scheme.
ADI_CUT = 1.32
CV2_CUT = 0.49


def part_demand_segments(sales: DataFrame, parts: DataFrame, as_of, weeks: int | None = None) -> DataFrame:
    """Per catalog part, its weekly demand pattern up to ``as_of`` and a segment.

    The pattern covers ``weeks`` weeks, by default all since the part's own first sale.

    ``adi`` is weeks per demand week, ``cv2`` the squared coefficient of
    variation of the non-zero weekly demands.  Segments: ``smooth`` (regular,
    stable), ``erratic`` (regular, variable size), ``intermittent`` (sparse,
    stable), ``lumpy`` (sparse, variable), ``no_demand``.
    """
    as_of = as_date(as_of)
    first = None if weeks is None else as_of - dt.timedelta(days=7 * weeks - 1)
    daily = _daily_units(sales, first, as_of)
    weekly = daily.groupBy(
        "part_key", F.floor(F.datediff(F.lit(as_of), F.col("sale_date")) / 7).alias("week")
    ).agg(F.sum("units").alias("units"))
    units = F.when(F.col("units") > 0, F.col("units"))
    covered = F.max("week") + 1 if weeks is None else F.lit(weeks)
    stats = weekly.groupBy("part_key").agg(
        F.count(units).alias("weeks_with_demand"),
        F.avg(units).alias("mean_size"),
        F.var_pop(units).alias("var_size"),
        F.sum(units).alias("total"),
        covered.cast("double").alias("weeks"),
    )
    rows = parts.select(key("part_id").alias("part_key"), "part_id").join(stats, "part_key", "left")
    n = F.coalesce(F.col("weeks_with_demand"), F.lit(0))
    adi = F.when(n > 0, F.col("weeks") / n)
    cv2 = F.when(n > 0, F.col("var_size") / (F.col("mean_size") * F.col("mean_size")))
    segment = (
        F.when(n == 0, "no_demand")
        .when((adi < ADI_CUT) & (cv2 < CV2_CUT), "smooth")
        .when(adi < ADI_CUT, "erratic")
        .when(cv2 < CV2_CUT, "intermittent")
        .otherwise("lumpy")
    )
    return rows.select(
        "part_id",
        n.cast("bigint").alias("weeks_with_demand"),
        F.coalesce(F.col("total") / F.col("weeks"), F.lit(0)).cast("double").alias("mean_weekly_units"),
        adi.cast("double").alias("adi"),
        cv2.cast("double").alias("cv2"),
        segment.alias("segment"),
    )


def stock_history(parts: DataFrame, sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Each catalog part's closing stock on every day from the first movement of any part to the last.

    It is rebuilt backwards from today's counter.  A day's movement is units
    received (received purchase orders, dated by order date) minus units sold
    (distinct sales).  Stock falls on the day a sale is entered, which is
    ``created_at``, or ``sale_date`` where that is null.  Closing stock of a day
    is the current stock minus the movements of all later days.  The window
    runs over a part's movement days only; the days between are filled in after it.
    """
    entered = F.coalesce(F.to_date("created_at"), F.col("sale_date"))
    sold = (
        with_part_key(distinct_sales(sales.select("sale_id", "part_id", "quantity", entered.alias("day"))))
        .groupBy("part_key", "day")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    received = (
        orders.where(F.col("status") == "received")
        .groupBy(key("part_id").alias("part_key"), F.col("order_date").alias("day"))
        .agg(F.sum("quantity_ordered").alias("units_received"))
    )
    moves = materialize(sold.join(received, ["part_key", "day"], "full").where(F.col("day").isNotNull()))
    span = moves.agg(F.min("day").alias("opening"), F.max("day").alias("last"))
    catalog = parts.select(key("part_id").alias("part_key"), "part_id", "current_stock").join(F.broadcast(span))
    # Every part has a row on the opening day, so that its days are covered from there.
    opened = catalog.select("part_id", "current_stock", "last", F.col("opening").alias("day"), F.lit(0).alias("units_sold"), F.lit(0).alias("units_received"))
    moved = moves.join(catalog, "part_key").select(*opened.columns)
    days = opened.unionByName(moved).groupBy("part_id", "current_stock", "last", "day").agg(
        F.coalesce(F.sum("units_sold"), F.lit(0)).alias("sold"), F.coalesce(F.sum("units_received"), F.lit(0)).alias("received")
    )
    by_day = Window.partitionBy("part_id").orderBy(F.col("day").desc())
    after = F.coalesce(F.sum(F.col("received") - F.col("sold")).over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    until = F.coalesce(F.date_sub(F.lag("day").over(by_day), 1), F.col("last"))
    covered = days.withColumn("closing", F.col("current_stock") - after).withColumn("until", until)
    on_day = lambda units: F.when(F.col("day") == F.col("moved_on"), F.col(units)).otherwise(F.lit(0)).cast("bigint")
    return (
        covered.where(F.col("day").isNotNull())
        .withColumnRenamed("day", "moved_on")
        .withColumn("day", F.explode(F.sequence("moved_on", "until")))
        .select(
            "part_id",
            "day",
            on_day("sold").alias("units_sold"),
            on_day("received").alias("units_received"),
            F.col("closing").cast("bigint").alias("closing_stock"),
        )
    )
