"""Applying the vendor request log: inserts, patches and deletes.

Whether a vendor exists when a request arrives depends on earlier requests
for the same id.  Every valid insert leaves the vendor existing (inserted or
a duplicate) and every delete leaves it absent (deleted or ignored), so
existence before a request is the last such event before it, found with the
skew-safe prefix scan of ``last_before``.  Final values are per-column
``max_by`` aggregates over the accepted requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparestock.functions.columns import key, too_long, ts_lit
from sparestock.functions.sequence import last_before
from sparestock.sources.schemas import VENDOR_LIMITS


def outcome(effect: str, reason: str | None = None):
    """An (effect, reason) pair as a struct column."""
    return F.struct(F.lit(effect).alias("effect"), F.lit(reason).cast("string").alias("reason"))


FIELDS = ["vendor_name", "contact_person", "phone", "email", "address", "city"]
OUTCOME_COLUMNS = ["seq", "vendor_id", "action", "effect", "reason"]


def decide(requests: DataFrame, vendors: DataFrame) -> DataFrame:
    """Each request with ``effect`` and ``reason``; ``vendor_id`` trimmed and upper-cased."""
    act = F.lower(F.trim(F.col("action")))
    reqs = requests.withColumn("vendor_id", key("vendor_id")).withColumn("act", act)
    too_big = F.lit(False)
    for col, limit in VENDOR_LIMITS.items():
        too_big = too_big | too_long(col, limit)
    invalid_insert = F.col("vendor_id").isNull() | F.col("vendor_name").isNull() | too_big
    reqs = reqs.withColumn("too_big", too_big).withColumn("invalid_insert", invalid_insert)
    event = F.when((F.col("act") == "insert") & ~F.col("invalid_insert"), F.lit(True)).when(
        F.col("act") == "delete", F.lit(False)
    )
    stored = vendors.select(key("vendor_id").alias("vendor_id")).distinct().withColumn("stored", F.lit(True))
    scanned = last_before(reqs.withColumn("event", event), "vendor_id", "seq", {"event": "prior"})
    exists = F.coalesce(F.col("prior"), F.col("stored"), F.lit(False))
    all_null = F.lit(True)
    for c in FIELDS:
        all_null = all_null & F.col(c).isNull()
    effect_reason = (
        F.when(
            F.col("act") == "insert",
            F.when(F.col("invalid_insert"), outcome("rejected", "invalid"))
            .when(exists, outcome("rejected", "duplicate_key"))
            .otherwise(outcome("inserted")),
        )
        .when(
            F.col("act") == "update",
            F.when(all_null, outcome("rejected", "no_fields"))
            .when(~exists, outcome("ignored"))
            .when(F.col("too_big"), outcome("rejected", "invalid"))
            .otherwise(outcome("updated")),
        )
        .when(F.col("act") == "delete", F.when(exists, outcome("deleted")).otherwise(outcome("ignored")))
        .otherwise(outcome("rejected", "invalid"))
    )
    return (
        scanned.join(stored, "vendor_id", "left")
        .withColumn("er", effect_reason)
        .select("seq", "received_at", "vendor_id", "action", "er.effect", "er.reason", *FIELDS)
    )


def outcomes(decided: DataFrame) -> DataFrame:
    return decided.select(*OUTCOME_COLUMNS).orderBy("seq")


def vendors_after(vendors: DataFrame, decided: DataFrame, now) -> DataFrame:
    """The vendor table after the log.

    A vendor exists at the end if its last insert-or-delete effect was an
    insert, or if it was stored and no request deleted it.  Column values
    are the last value set by an insert (all columns) or an accepted patch
    (its non-null columns), else the stored value.
    """
    inserted = F.col("effect") == "inserted"
    updated = F.col("effect") == "updated"
    moves = decided.where(F.col("effect").isin("inserted", "deleted"))
    presence = moves.groupBy("vendor_id").agg(
        F.max_by(F.col("effect") == "inserted", "seq").alias("present"),
        F.max_by(F.col("seq"), F.when(inserted, F.col("seq"))).alias("insert_seq"),
    )
    values = decided.where(inserted | updated).groupBy(F.col("vendor_id").alias("_vk")).agg(
        *[
            F.max_by(F.struct(F.col(c).alias("v")), F.when(inserted | F.col(c).isNotNull(), F.col("seq"))).alias(f"_v_{c}")
            for c in FIELDS
        ]
    )
    stored_rows = (
        vendors.withColumn("_k", key("vendor_id"))
        .join(presence.withColumnRenamed("vendor_id", "_pk"), F.col("_k") == F.col("_pk"), "left")
        .where(F.col("present").isNull())
        .select("_k", *vendors.columns)
    )
    # Vendors inserted by the log, including stored ones deleted and inserted again.
    new_rows = presence.where(F.col("present") & F.col("insert_seq").isNotNull()).select(
        F.col("vendor_id").alias("_k"),
        "vendor_id",
        *[F.lit(None).cast("string").alias(c) for c in FIELDS],
        ts_lit(now).alias("created_at"),
    )
    out = stored_rows.unionByName(new_rows).join(values, F.col("_k") == F.col("_vk"), "left")
    return out.select(
        "vendor_id",
        *[F.when(F.col(f"_v_{c}").isNotNull(), F.col(f"_v_{c}.v")).otherwise(F.col(c)).alias(c) for c in FIELDS],
        "created_at",
    )
