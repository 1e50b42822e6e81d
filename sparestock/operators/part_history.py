"""Every version of every catalog part, from the part request log.

Each step looks back from a request to the last event before it, by the scan
that splits the requests of a busy part over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparestock.functions.columns import as_timestamp, key
from sparestock.functions.sequence import last_before, sum_before
from sparestock.operators.part_log import FIELDS

_KEPT = ["part_id", *FIELDS]
# The place of the stored catalog in the log: before every request.
_STORED = -1


def catalog_history(parts: DataFrame, decided: DataFrame) -> DataFrame:
    """One row per version of a part, given the decisions of ``part_log.decide``.

    Columns: ``part_id, version, from_seq, to_seq, valid_from, valid_to`` and the
    part's values.  A version ends with the request that changed or deleted the
    part; it stands while ``to_seq`` is null.
    """
    stored = parts.select(
        key("part_id").alias("_key"), F.lit(_STORED).cast("long").alias("seq"), F.col("updated_at").alias("at"), F.lit("stored").alias("effect"), *_KEPT
    )
    requests = decided.where(F.col("effect").isin("inserted", "updated", "deleted")).select(
        F.col("part_id").alias("_key"), "seq", F.col("received_at").alias("at"), "effect", *_KEPT
    )
    rows = stored.unionByName(requests)
    # A stored or inserted part sets every value, nulls too; an update only those that it names, and never the id.
    whole = F.col("effect").isin("stored", "inserted")
    patch = F.col("effect") == "updated"
    for name in _KEPT:
        sets = whole if name == "part_id" else whole | (patch & F.col(name).isNotNull())
        rows = rows.withColumn(f"_new_{name}", F.when(sets, F.struct(F.col(name).alias("v"))))
    rows = last_before(rows, "_key", "seq", {f"_new_{name}": f"_old_{name}" for name in _KEPT})
    differs = F.lit(False)
    for name in FIELDS:
        differs = differs | (F.col(f"_new_{name}").isNotNull() & ~F.col(f"_new_{name}").eqNullSafe(F.col(f"_old_{name}")))
    begins = whole | (patch & differs)
    values = [F.coalesce(f"_new_{name}", f"_old_{name}")["v"].alias(name) for name in _KEPT]
    moves = rows.withColumn("begins", begins.cast("int")).where("begins = 1 or effect = 'deleted'").select("_key", "seq", "at", "begins", *values)

    numbered = sum_before(moves, "_key", "seq", "begins", "earlier")
    # Looking back in the reversed log finds the next move.
    reverse = numbered.withColumn("_back", -F.col("seq")).withColumn("_move", F.struct("seq", "at"))
    ended = last_before(reverse, "_key", "_back", {"_move": "next"}).where("begins = 1")
    return ended.select(
        "part_id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        F.when(F.col("seq") != _STORED, F.col("seq")).alias("from_seq"),
        F.col("next.seq").alias("to_seq"),
        F.col("at").alias("valid_from"),
        F.col("next.at").alias("valid_to"),
        *FIELDS,
    )


def catalog_as_of(history: DataFrame, moment) -> DataFrame:
    """The catalog as it was at ``moment``, from ``catalog_history``.

    Where clocks disagree several versions can claim the moment; the latest one counts.
    """
    at = F.lit(as_timestamp(moment)).cast("timestamp_ntz")
    then = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    others = [c for c in history.columns if c != "part_id"]
    return then.groupBy("part_id").agg(F.max_by(F.struct(*others), "version").alias("v")).select("part_id", *(f"v.{c}" for c in FIELDS))
