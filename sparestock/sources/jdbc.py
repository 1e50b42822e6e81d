"""Reading shop tables from, and appending rows to, an operational relational database.

Reads are split into parallel range scans on a numeric key: the key's
bounds are fetched with one aggregate query pushed to the database, then
Spark issues ``partitions`` range queries.  Appends go through Spark's JDBC
writer in batches, one connection per task.  Rows come back under the same
declared schemas as the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparestock.sources import schemas


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    partition_column: str | None = None,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read database table ``table`` as shop table ``name`` (declared schema and column order).

    With ``partition_column`` (an integral column), the read is split into
    ``partitions`` parallel range scans between the column's bounds.
    """
    props = dict(properties or {})
    declared = schemas.TABLES[name]
    if partition_column is None:
        raw = spark.read.jdbc(url, table, properties=props)
    else:
        bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds"
        lo, hi = spark.read.jdbc(url, bounds_query, properties=props).first()
        if lo is None:
            raw = spark.read.jdbc(url, table, properties=props)
        else:
            raw = spark.read.jdbc(
                url,
                table,
                column=partition_column,
                lowerBound=int(lo),
                upperBound=int(hi) + 1,
                numPartitions=partitions,
                properties=props,
            )
    lowered = {c.lower(): c for c in raw.columns}
    return raw.select(*[F.col(lowered[f.name.lower()]).cast(f.dataType).alias(f.name) for f in declared.fields])


def append(df: DataFrame, url: str, table: str, batch_size: int = 10000, properties: dict[str, str] | None = None) -> None:
    """Append ``df`` to database table ``table`` in batched inserts, one connection per partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)


def roundtrip(spark: SparkSession, rows: DataFrame, url: str, table: str, name: str, key: str) -> DataFrame:
    """Append ``rows`` to ``table`` and read the table back as shop table ``name``, partitioned on ``key``."""
    append(rows, url, table)
    return read_table(spark, url, table, name, partition_column=key)
