"""Applying keyed request logs (order requests, part requests) continuously.

What a request does depends on whether its order or part exists when it
arrives, which earlier requests of the same key decide.  All other checks are
the ones of the batch jobs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparestock.functions.columns import key
from sparestock.operators import order_log, part_log
from sparestock.sources.schemas import ORDER_REQUESTS, PART_REQUESTS
from sparestock.streaming.common import Keeper, newest, snapshot, source_stream, start_table, with_state


class Existence(Keeper):
    """Remembers whether each key exists, and its requests, in case an earlier one still arrives."""

    # An event is 1 if the key exists after it, 0 if not, and -1 if it changes nothing.
    fields = np.dtype([("seq", "i8"), ("event", "i1"), ("stored", "?"), ("row", "i8"), ("existed", "?")])
    same = ["key", "seq"]
    unkept = {"exists": False}

    def on_time(self, new: np.ndarray, note: list) -> bool:
        return bool(new["seq"].min() > note[1])

    def decide(self, new: np.ndarray, note: list | None) -> tuple[np.ndarray, list]:
        exists, last = note or (bool(new["stored"][0]), -1)
        decided = new[np.argsort(new["seq"])]
        existed = []
        for event in decided["event"].tolist():
            existed.append(exists)
            exists = exists if event < 0 else bool(event)
        decided["existed"] = existed
        return decided, [exists, max(last, int(decided["seq"][-1]))]

    def results(self, decided: np.ndarray, before: np.ndarray) -> dict[str, np.ndarray]:
        changed = np.ones(len(decided), bool)
        if len(before):
            # Every earlier request is among those decided now, and both are in order.
            known = np.isin(decided["seq"], before["seq"])
            changed[known] = decided["existed"][known] != before["existed"]
        return {"row": decided["row"][changed], "exists": decided["existed"][changed]}


def _applied(requests: DataFrame, key_name: str) -> DataFrame:
    event = F.coalesce(F.col("event").cast("int"), F.lit(-1)).alias("event")
    columns = [F.col("seq"), event, F.col("stored"), F.lit(0).alias("edition")]
    return with_state(requests, key_name, F.col(key_name).isNotNull(), columns, Existence(), "exists boolean, version long")


def order_decisions_stream(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Decisions of ``order_log.decide`` for a stream of requests, with a ``version``."""
    prepared = order_log.prepare(requests, orders)
    # Only a deletion changes whether an order exists.
    event = F.when(F.col("act") == "delete", F.lit(False))
    applied = _applied(prepared.withColumn("event", event), "order_id")
    return order_log.settle(applied, "version")


def part_decisions_stream(requests: DataFrame, parts: DataFrame, vendors: DataFrame, referenced: DataFrame) -> DataFrame:
    """Decisions of ``part_log.decide`` for a stream of requests, with a ``version``."""
    stored = parts.select(key("part_id").alias("_stored")).distinct()
    judged = part_log.judge(requests, vendors, referenced).join(stored, F.col("part_id") == F.col("_stored"), "left")
    judged = judged.withColumn("stored", F.col("_stored").isNotNull()).drop("_stored")
    return part_log.settle(_applied(judged, "part_id"), "version")


def start_order_stream(
    spark: SparkSession, source: str, orders: DataFrame, folder: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Apply the order request files at ``source`` to the purchase orders as they are at the first start.

    Decisions are added to the table ``folder/decisions``.
    """
    kept = snapshot(orders.select("order_id", "part_id", "vendor_id", "quantity_ordered", "order_date"), f"{folder}/orders")
    decided = order_decisions_stream(source_stream(spark, source, ORDER_REQUESTS, max_files_per_trigger), kept)
    return start_table(decided, f"{folder}/decisions", f"{folder}/checkpoint", available_now=available_now)


def start_part_stream(
    spark: SparkSession,
    source: str,
    parts: DataFrame,
    vendors: DataFrame,
    sales: DataFrame,
    orders: DataFrame,
    folder: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply the part request files at ``source`` to the catalog as it is at the first start.

    Decisions are added to the table ``folder/decisions``, by effect, so that refused requests have a folder of their own.
    """
    decided = part_decisions_stream(
        source_stream(spark, source, PART_REQUESTS, max_files_per_trigger),
        snapshot(parts, f"{folder}/parts"),
        snapshot(vendors.select("vendor_id"), f"{folder}/vendors"),
        snapshot(part_log.referenced_parts(sales, orders), f"{folder}/referenced"),
    )
    return start_table(decided, f"{folder}/decisions", f"{folder}/checkpoint", "effect", available_now)


def decisions(spark: SparkSession, folder: str) -> DataFrame:
    """What holds now for each request that a stream has seen."""
    return newest(spark.read.parquet(f"{folder}/decisions"), "seq").drop("version")
