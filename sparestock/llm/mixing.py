"""Mixing sources to target weights, in words.

Every document gets a hash-random key.  Ranges of the keys split each source
into buckets of bounded size, so that a running total of words needs one sum
per bucket and a short window within each.  A source gives whole passes over
its documents, and then documents in key order up to its exact budget.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparestock.llm.tables import keep

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_DOCUMENTS = 20_000


def source_targets(sources: DataFrame, weights: tuple[int, ...], most_repeats: int) -> DataFrame:
    """Add each source's ``target`` in words to ``no_source, source, source_size``.

    Sources take the weights in turn, by name, the unnamed one last.  Together
    the targets make up the size of all sources.  None is above
    ``most_repeats`` times its source; what is cut there goes to the others by weight.
    The table has one row per source, so its windows may run in one task.
    """
    turn = F.row_number().over(Window.orderBy("no_source", "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    limit = F.col("source_size") * most_repeats
    # In order of limit per weight, the sources that reach their limit come first.
    upward = Window.orderBy("fill", "no_source", "source")
    limits_before = F.coalesce(F.sum("limit").over(upward.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weights_left = F.sum("weight").over(upward.rowsBetween(0, Window.unboundedFollowing))
    left = lambda col, when: F.coalesce(F.sum(F.when(when, F.col(col))).over(everything), F.lit(0))
    level = (F.col("total") - left("limit", F.col("full"))) / F.nullif(left("weight", ~F.col("full")), F.lit(0))
    return (
        sources.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("fill", limit / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("full", F.col("fill") <= (F.col("total") - limits_before) / weights_left)
        .withColumn("target", F.when(F.col("full"), F.col("limit").cast("double")).otherwise(level * F.col("weight")))
        .select("no_source", "source", "source_size", "target")
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each row of ``docs`` (``doc_id, text, source``).

    ``size`` counts the words of the text (null: none) and ``taken`` those that
    the mix takes, repeats counted: their sum over a source is its target to
    the nearest word.  The document at the cut gives only a part of its words.
    The choice depends on ``seed`` and ``doc_id`` alone, so reruns agree.
    Repeated rows follow each other in that order and count one by one.  A null
    source is one of its own.  Texts without words take nothing, and an empty
    table gives no rows.
    """
    source = [F.col("source").isNull().alias("no_source"), F.coalesce("source", F.lit("")).alias("source")]
    key = F.xxhash64(F.lit(seed), "doc_id").alias("key")
    sized = keep(
        docs.select("doc_id", *source, key, F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        "sizes",
    )
    bits = max(1, math.ceil(math.log2(sized.count() / BUCKET_DOCUMENTS + 1)))
    sized = sized.withColumn("bucket", F.shiftrightunsigned("key", 64 - bits))

    buckets = sized.groupBy("no_source", "source", "bucket").agg(F.sum("size").alias("words"))
    sources = buckets.groupBy("no_source", "source").agg(F.sum("words").alias("source_size"))
    earlier = Window.partitionBy("no_source", "source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select("no_source", "source", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    plan = offsets.join(source_targets(sources, weights, most_repeats), ["no_source", "source"])

    within = Window.partitionBy("no_source", "source", "bucket").orderBy("key", "doc_id", "size")
    running = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    budget = F.round("target").cast("long")
    passes = F.coalesce(F.floor(budget / F.nullif("source_size", F.lit(0))), F.lit(0))
    rest = budget - passes * F.col("source_size") - F.col("offset") - F.col("before")
    return (
        sized.withColumn("before", running)
        .join(plan, ["no_source", "source", "bucket"])
        .select("doc_id", "size", "source_size", "target", _taken(passes, rest).alias("taken"))
    )


def _taken(passes: Column, rest: Column) -> Column:
    """Words of whole passes and of the last, partial one."""
    return (passes * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("long")
