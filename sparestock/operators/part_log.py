"""Applying the part request log: inserts, patches and deletes of catalog parts.

Validation is column logic.  Vendor existence and "still referenced by a
sale or an order" are semi joins against the stored tables.  Existence of
the part when a request arrives comes from the skew-safe prefix scan
``last_before``: a valid insert leaves the part existing, a delete that is
not blocked by references leaves it absent.

``updated_at`` moves to ``now`` when some patch really changed a value.
For a part that was never deleted, a column's value changed at some point
exactly when some patch set it to a value other than the stored one, so this
is an aggregate, not a replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparestock.functions.columns import key, money_from_double, too_long, ts_lit, within_money
from sparestock.functions.constraints import check_keys, check_references
from sparestock.functions.sequence import last_before
from sparestock.operators.vendor_log import outcome
from sparestock.sources.schemas import PART_LIMITS

FIELDS = ["part_name", "vehicle_type", "manufacturer", "vendor_id", "price", "current_stock", "rack_number"]
REQUIRED_ON_INSERT = ["part_id", "part_name", "vehicle_type", "manufacturer", "price", "current_stock"]
OUTCOME_COLUMNS = ["seq", "part_id", "action", "effect", "reason"]


def prepare(requests: DataFrame) -> DataFrame:
    """Normalise keys, price to cents, and flag length, price and required-field problems."""
    price_cents = money_from_double(F.col("price"))
    bad_price = F.col("price").isNotNull() & (price_cents.isNull() | ~F.coalesce(within_money(price_cents), F.lit(False)))
    reqs = requests.select(
        "seq",
        "received_at",
        F.lower(F.trim(F.col("action"))).alias("act"),
        "action",
        key("part_id").alias("part_id"),
        "part_name",
        "vehicle_type",
        "manufacturer",
        key("vendor_id").alias("vendor_id"),
        F.col("price").alias("raw_price"),
        price_cents.try_cast("decimal(10,2)").alias("price"),
        "current_stock",
        "rack_number",
        bad_price.alias("bad_price"),
    )
    too_big = F.lit(False)
    for col, limit in PART_LIMITS.items():
        too_big = too_big | too_long(col, limit)
    missing = F.lit(False)
    for col in REQUIRED_ON_INSERT:
        missing = missing | F.col("raw_price" if col == "price" else col).isNull()
    return reqs.withColumn("bad_fields", too_big | F.col("bad_price")).withColumn("missing", missing)


def referenced_parts(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """The normalised id of every part that a sale or an order names."""
    named = sales.select(key("part_id").alias("_rk")).unionByName(orders.select(key("part_id").alias("_rk")))
    return named.distinct()


def judge(requests: DataFrame, vendors: DataFrame, referenced: DataFrame) -> DataFrame:
    """Prepared requests with all checks that do not depend on earlier requests.

    ``event`` says whether the part exists after the request, or is null if the request leaves that as it was.
    """
    vendor_keys = vendors.select(key("vendor_id").alias("_vk")).distinct()
    reqs = prepare(requests).join(vendor_keys, F.col("vendor_id") == F.col("_vk"), "left").withColumn(
        "unknown_vendor", F.col("vendor_id").isNotNull() & F.col("_vk").isNull()
    ).drop("_vk")
    reqs = reqs.join(referenced, F.col("part_id") == F.col("_rk"), "left").withColumn(
        "referenced", F.col("_rk").isNotNull()
    ).drop("_rk")
    insert_ok = (F.col("act") == "insert") & ~F.col("missing") & ~F.col("bad_fields") & ~F.col("unknown_vendor")
    event = F.when(insert_ok, F.lit(True)).when((F.col("act") == "delete") & ~F.col("referenced"), F.lit(False))
    return reqs.withColumn("event", event)


def settle(judged: DataFrame, *also: str) -> DataFrame:
    """Each judged request with ``effect`` and ``reason``, given whether its part ``exists`` when it arrives, and the columns ``also``."""
    exists = F.col("exists")
    all_null = F.lit(True)
    for c in FIELDS:
        all_null = all_null & F.col("raw_price" if c == "price" else c).isNull()
    effect_reason = (
        F.when(
            F.col("act") == "insert",
            F.when(F.col("missing") | F.col("bad_fields"), outcome("rejected", "invalid"))
            .when(F.col("unknown_vendor"), outcome("rejected", "unknown_vendor"))
            .when(exists, outcome("rejected", "duplicate_key"))
            .otherwise(outcome("inserted")),
        )
        .when(
            F.col("act") == "update",
            F.when(all_null, outcome("rejected", "no_fields"))
            .when(~exists, outcome("ignored"))
            .when(F.col("bad_fields"), outcome("rejected", "invalid"))
            .when(F.col("unknown_vendor"), outcome("rejected", "unknown_vendor"))
            .otherwise(outcome("updated")),
        )
        .when(
            F.col("act") == "delete",
            F.when(~exists, outcome("ignored"))
            .when(F.col("referenced"), outcome("rejected", "referenced"))
            .otherwise(outcome("deleted")),
        )
        .otherwise(outcome("rejected", "invalid"))
    )
    judged = judged.withColumn("er", effect_reason)
    return judged.select("seq", "received_at", "part_id", "action", "er.effect", "er.reason", *FIELDS, *also)


def decide(requests: DataFrame, parts: DataFrame, vendors: DataFrame, sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Each request with ``effect`` and ``reason``, plus its normalised field values."""
    scanned = last_before(judge(requests, vendors, referenced_parts(sales, orders)), "part_id", "seq", {"event": "prior"})
    stored = parts.select(key("part_id").alias("part_id")).distinct().withColumn("stored", F.lit(True))
    exists = F.coalesce(F.col("prior"), F.col("stored"), F.lit(False))
    return settle(scanned.join(stored, "part_id", "left").withColumn("exists", exists))


def outcomes(decided: DataFrame) -> DataFrame:
    return decided.select(*OUTCOME_COLUMNS).orderBy("seq")


def parts_after(parts: DataFrame, decided: DataFrame, now) -> DataFrame:
    """The catalog after the log; see the module notes for ``updated_at``."""
    inserted = F.col("effect") == "inserted"
    updated = F.col("effect") == "updated"
    moves = decided.where(F.col("effect").isin("inserted", "deleted"))
    presence = moves.groupBy(F.col("part_id").alias("_pk")).agg(
        F.max_by(F.col("effect") == "inserted", "seq").alias("present"),
        F.max_by(F.col("part_id"), F.when(inserted, F.col("seq"))).alias("new_part_id"),
    )
    values = decided.where(inserted | updated).groupBy(F.col("part_id").alias("_vk")).agg(
        *[
            F.max_by(F.struct(F.col(c).alias("v")), F.when(inserted | F.col(c).isNotNull(), F.col("seq"))).alias(f"_v_{c}")
            for c in FIELDS
        ]
    )
    base = parts.withColumn("_k", key("part_id"))
    stored_rows = (
        base.join(presence, F.col("_k") == F.col("_pk"), "left")
        .where(F.col("present").isNull())
        .select("_k", *parts.columns, F.lit(False).alias("fresh"))
    )
    new_rows = presence.where(F.col("present")).select(
        F.col("_pk").alias("_k"),
        F.col("new_part_id").alias("part_id"),
        *[F.lit(None).cast(parts.schema[c].dataType).alias(c) for c in FIELDS],
        ts_lit(now).alias("created_at"),
        ts_lit(now).alias("updated_at"),
        F.lit(True).alias("fresh"),
    )
    # A patch changes a stored part when it sets some column to another value.
    patches = decided.where(updated).alias("p")
    changed = (
        patches.join(base.alias("b"), F.col("p.part_id") == F.col("b._k"))
        .where(_any_differs(FIELDS))
        .select(F.col("b._k").alias("_ck"))
        .distinct()
        .withColumn("changed", F.lit(True))
    )
    out = (
        stored_rows.unionByName(new_rows)
        .join(values, F.col("_k") == F.col("_vk"), "left")
        .join(changed, F.col("_k") == F.col("_ck"), "left")
    )
    touched = F.col("fresh") | F.coalesce(F.col("changed"), F.lit(False))
    return out.select(
        "part_id",
        *[F.when(F.col(f"_v_{c}").isNotNull(), F.col(f"_v_{c}.v")).otherwise(F.col(c)).alias(c) for c in FIELDS],
        "created_at",
        F.when(touched, ts_lit(now)).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def _any_differs(fields: list[str]):
    cond = F.lit(False)
    for c in fields:
        new = F.col(f"p.{c}")
        cond = cond | (new.isNotNull() & ~new.eqNullSafe(F.col(f"b.{c}")))
    return cond


def bulk_load(requests: DataFrame, parts: DataFrame, vendors: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """Insert requests loaded into the catalog in one append, and the refused ones with a reason.

    A candidate loads when its required fields are present and short
    enough, its vendor (if any) exists, its price (if any) is a finite cent
    amount in range, and its id is neither stored nor taken by an earlier
    loaded candidate.  Omitted price and stock default to 0.
    """
    price_cents = money_from_double(F.col("price"))
    cands = requests.where(F.lower(F.trim(F.col("action"))) == "insert").select(
        "seq",
        key("part_id").alias("part_id"),
        "part_name",
        "vehicle_type",
        "manufacturer",
        key("vendor_id").alias("vendor_id"),
        F.col("price").alias("raw_price"),
        price_cents.try_cast("decimal(10,2)").alias("price"),
        "current_stock",
        "rack_number",
    )
    bad = F.lit(False)
    for col in ["part_id", "part_name", "vehicle_type", "manufacturer"]:
        bad = bad | F.col(col).isNull() | too_long(col, PART_LIMITS[col])
    bad = bad | (F.col("raw_price").isNotNull() & (F.col("price").isNull() | ~F.coalesce(within_money(price_cents), F.lit(False))))
    orphans = check_references(cands, vendors, "vendor_id").select(F.col("seq").alias("_orphan"))
    reasoned = cands.join(orphans, F.col("seq") == F.col("_orphan"), "left").withColumn(
        "reason",
        F.when(bad, F.lit("invalid")).when(F.col("_orphan").isNotNull(), F.lit("unknown_vendor")),
    ).drop("_orphan")
    decided = check_keys(reasoned, parts, "part_id").withColumn(
        "reason", F.when(F.col("duplicate"), F.lit("duplicate_key")).otherwise(F.col("reason"))
    )
    loaded = decided.where(F.col("reason").isNull()).select(
        "part_id",
        "part_name",
        "vehicle_type",
        "manufacturer",
        "vendor_id",
        F.coalesce(F.col("price"), F.lit(0).cast("decimal(10,2)")).alias("price"),
        F.coalesce(F.col("current_stock"), F.lit(0)).alias("current_stock"),
        "rack_number",
        ts_lit(now).alias("created_at"),
        ts_lit(now).alias("updated_at"),
    )
    refused = decided.where(F.col("reason").isNotNull()).select("seq", "part_id", "reason")
    return loaded, refused
