"""Declared schemas of the shop tables and of the request logs.

Every reader in the package goes through these declarations; nothing is
inferred.  Column order here is the order every scan returns.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(38, 2)
TS = T.TimestampNTZType()


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


VENDORS = _fields(
    ("vendor_id", T.StringType()),
    ("vendor_name", T.StringType()),
    ("contact_person", T.StringType()),
    ("phone", T.StringType()),
    ("email", T.StringType()),
    ("address", T.StringType()),
    ("city", T.StringType()),
    ("created_at", TS),
)

PARTS = _fields(
    ("part_id", T.StringType()),
    ("part_name", T.StringType()),
    ("vehicle_type", T.StringType()),
    ("manufacturer", T.StringType()),
    ("vendor_id", T.StringType()),
    ("price", MONEY),
    ("current_stock", T.IntegerType()),
    ("rack_number", T.StringType()),
    ("created_at", TS),
    ("updated_at", TS),
)

SALES = _fields(
    ("sale_id", T.LongType()),
    ("part_id", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("total_price", MONEY),
    ("sale_date", T.DateType()),
    ("created_at", TS),
)

PURCHASE_ORDERS = _fields(
    ("order_id", T.LongType()),
    ("part_id", T.StringType()),
    ("vendor_id", T.StringType()),
    ("quantity_ordered", T.IntegerType()),
    ("unit_cost", MONEY),
    ("total_cost", MONEY),
    ("order_date", T.DateType()),
    ("status", T.StringType()),
    ("notes", T.StringType()),
    ("created_at", TS),
)

# Purchase orders as the jobs write them: generated orders can cost more than the source column holds.
KEPT_ORDERS = T.StructType(
    [T.StructField(f.name, T.DecimalType(20, 2) if f.name == "total_cost" else f.dataType) for f in PURCHASE_ORDERS.fields]
)

ORDER_RECEIPTS = _fields(
    ("receipt_id", T.LongType()),
    ("order_id", T.LongType()),
    ("part_id", T.StringType()),
    ("quantity", T.IntegerType()),
    ("received_at", TS),
)

SALE_REQUESTS = _fields(
    ("seq", T.LongType()),
    ("received_at", TS),
    ("part_id", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", T.DoubleType()),
    ("sale_date", T.DateType()),
)

ORDER_REQUESTS = _fields(
    ("seq", T.LongType()),
    ("received_at", TS),
    ("action", T.StringType()),
    ("order_id", T.LongType()),
    ("status", T.StringType()),
    ("notes", T.StringType()),
)

VENDOR_REQUESTS = _fields(
    ("seq", T.LongType()),
    ("received_at", TS),
    ("action", T.StringType()),
    ("vendor_id", T.StringType()),
    ("vendor_name", T.StringType()),
    ("contact_person", T.StringType()),
    ("phone", T.StringType()),
    ("email", T.StringType()),
    ("address", T.StringType()),
    ("city", T.StringType()),
)

PART_REQUESTS = _fields(
    ("seq", T.LongType()),
    ("received_at", TS),
    ("action", T.StringType()),
    ("part_id", T.StringType()),
    ("part_name", T.StringType()),
    ("vehicle_type", T.StringType()),
    ("manufacturer", T.StringType()),
    ("vendor_id", T.StringType()),
    ("price", T.DoubleType()),
    ("current_stock", T.IntegerType()),
    ("rack_number", T.StringType()),
)

# Stored name of every table and its declaration.
TABLES: dict[str, T.StructType] = {
    "shop_vendors": VENDORS,
    "shop_parts": PARTS,
    "shop_sales": SALES,
    "purchase_orders": PURCHASE_ORDERS,
    "order_receipts": ORDER_RECEIPTS,
    "sale_requests": SALE_REQUESTS,
    "order_requests": ORDER_REQUESTS,
    "vendor_requests": VENDOR_REQUESTS,
    "part_requests": PART_REQUESTS,
}

# Column length limits of the catalog tables, in characters.
VENDOR_LIMITS = {
    "vendor_id": 10,
    "vendor_name": 100,
    "contact_person": 100,
    "phone": 20,
    "email": 100,
    "city": 50,
}
PART_LIMITS = {
    "part_id": 20,
    "part_name": 150,
    "vehicle_type": 50,
    "manufacturer": 100,
    "vendor_id": 10,
    "rack_number": 20,
}

# Purchase order statuses the orders table accepts.
ORDER_STATUSES = ("pending", "sent", "received", "cancelled")
# Statuses of orders that are still open (placed but not received or cancelled).
OPEN_STATUSES = ("pending", "sent")
