"""Id numbering, the prefix scan, strict table scans and plan shape."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F
from sparestock.sources.tables import SchemaMismatch, read_table


def test_scan_rejects_a_schema_mismatch(spark, sf0001, tmp_path):
    sales = read_table(spark, sf0001, "shop_sales")
    assert sales.schema.simpleString().startswith("struct<sale_id:bigint,part_id:string")
    bad = str(tmp_path)
    sales.withColumn("quantity", F.col("quantity").cast("bigint")).write.parquet(os.path.join(bad, "shop_sales"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, bad, "shop_sales")


def test_constraints_on_made_up_rows(spark):
    from sparestock.functions.constraints import check_keys, check_references, validate_rows
    from sparestock.sources import schemas

    rows = spark.createDataFrame(
        [
            (1, "V1", "Alpha", None, None, None, None, None),
            (2, "v1 ", "Again", None, None, None, None, None),
            (3, "V2", None, None, None, None, None, None),
            (4, "V3", "x" * 101, None, None, None, None, None),
            (5, "V4", "Delta", None, "1" * 21, None, None, None),
            (6, "V0", "Zero", None, None, None, None, None),
        ],
        "seq bigint, vendor_id string, vendor_name string, contact_person string, phone string, email string, address string, city string",
    )
    stored = spark.createDataFrame([("V0", "Old", None, None, None, None, None, None)], schemas.VENDORS)
    checked = check_keys(validate_rows(rows, "shop_vendors"), stored, "vendor_id")
    got = {r.seq: (r.reason, r.duplicate) for r in checked.collect()}
    assert got == {
        1: (None, False),
        2: (None, True),
        3: ("invalid", False),
        4: ("invalid", False),
        5: ("invalid", False),
        6: (None, True),
    }
    orders = spark.createDataFrame([(1, "p-1", "V1"), (2, "P-9", None), (3, "P-2", "V7")], "order_id bigint, part_id string, vendor_id string")
    parts = spark.createDataFrame([("P-1",), ("P-2",)], "part_id string")
    assert [r.order_id for r in check_references(orders, parts, "part_id").collect()] == [2]
    assert [r.order_id for r in check_references(orders, stored, "vendor_id").collect()] == [1, 3]
    statuses = spark.createDataFrame([(1, " Sent ", 5), (2, "lost", 5), (3, None, None)], "seq bigint, status string, quantity_ordered int")
    assert [r.reason for r in validate_rows(statuses, "purchase_orders").orderBy("seq").collect()] == [None, "invalid", "invalid"]


@pytest.mark.parametrize("table", ["shop_sales", "shop_parts", "part_requests"])
def test_scan_keeps_every_stored_row(spark, odd, table):
    import pyarrow.parquet as pq
    from collections import Counter

    stored = pq.read_table(os.path.join(odd, f"{table}.parquet")).to_pylist()
    scanned = [r.asDict() for r in read_table(spark, odd, table).collect()]

    def frozen(rows):
        return Counter(tuple(sorted((k, repr(v)) for k, v in r.items())) for r in rows)

    assert frozen(scanned) == frozen(stored)
