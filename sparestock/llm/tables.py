"""Reading source tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparestock.sources.tables import new_scratch_path, stored


def read(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``location``, on any store that Spark reads."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the stored copy.

    Later steps then neither repeat its plan nor depend on an executor that may be lost.
    """
    return stored(df.sparkSession, df, new_scratch_path(df.sparkSession, label))


# Rows of the filter table, each with 64 bits: at most about 1 MB to broadcast, whatever the data.
FILTER_ROWS = 1 << 16


def rows_that_may_match(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` that can have a partner in ``keys``, so that a join need not shuffle the others.

    A table of FILTER_ROWS bit masks records which hashes occur.  Every row
    with a partner passes; so do some without one, more of them the more keys
    there are.
    """
    slot = F.xxhash64(key)
    row = F.pmod(slot, F.lit(FILTER_ROWS)).alias("filter_row")
    bit = F.expr(f"shiftleft(1L, cast(pmod(shiftright(xxhash64({key}), 20), 64) as int))")
    masks = keys.groupBy(row).agg(F.bit_or(bit).alias("filter_bits"))
    return df.join(
        F.broadcast(masks), (row == F.col("filter_row")) & (F.col("filter_bits").bitwiseAND(bit) != 0), "left_semi"
    )


def add_columns(
    docs: DataFrame, new: str, make: Callable[[pa.RecordBatch], list[pa.Array]], rows: int = 256
) -> DataFrame:
    """``docs`` with columns that ``make`` computes from each small batch of whole rows.

    ``new`` declares them as in ``"size long, words array<string>"``.  They come
    last, and take the place of columns of the same name.
    """
    added = T.StructType.fromDDL(new)
    others = [f for f in docs.schema.fields if f.name.lower() not in {name.lower() for name in added.names}]
    names = [f.name for f in others] + added.names

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, rows):
                batch = whole.slice(start, rows)
                yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in others), *make(batch)], names)

    return docs.mapInArrow(add, T.StructType(others + added.fields))
