"""Reading and writing the shop's stored tables.

Tables are Parquet folders or files named after the table under one
location.  Reads check the stored columns against the declaration and fail
on any difference; they never cast silently.  Writes always go to a new
location, because Parquet tables cannot be updated in place.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparestock.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def table_path(spark: SparkSession, location: str, name: str) -> str:
    """Path of table ``name`` under ``location``: a file or folder ``name.parquet``, else a folder ``name``."""
    single = f"{location.rstrip('/')}/{name}.parquet"
    return single if path_exists(spark, single) else f"{location.rstrip('/')}/{name}"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise SchemaMismatch unless ``stored`` has exactly the declared names and types."""
    have = dict(_shape(stored))
    want = _shape(declared)
    problems = []
    for col, dtype in want:
        if col not in have:
            problems.append(f"missing {col} {dtype}")
        elif have[col] != dtype:
            problems.append(f"{col} is {have[col]}, declared {dtype}")
    extra = sorted(set(have) - {c for c, _ in want})
    if extra:
        problems.append("undeclared " + ", ".join(extra))
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one stored table under its declared schema, columns in declared order.

    Only the Parquet footers are read to check the schema; the scan itself is
    lazy, so filters and column pruning still reach the files.
    """
    return read_path(spark, table_path(spark, location, name), schemas.TABLES[name], name)


def _column_names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for uri in batch["file"]:
            try:
                files, path = pyarrow.fs.FileSystem.from_uri(uri)
            except (pa.ArrowInvalid, OSError):  # a store that only Spark can read
                continue
            with files.open_input_file(path) as file:
                rows.append("\n".join(sorted(pq.read_schema(file).names)))
        yield pd.DataFrame({"names": rows})


# So many files are looked at without a Spark job, which would take longer.
FEW_FILES = 64
# The columns of tables whose files were all looked at, by a digest of the files' names.
_stored: dict[str, T.StructType] = {}


def stored_schema(spark: SparkSession, path: str, name: str) -> T.StructType:
    """The columns that all Parquet files at ``path`` have; files that differ are an error.

    One pass, distributed if there are many, looks at every file.  It is not repeated until there are other files.
    """
    table = spark.read.parquet(path)
    files = table.inputFiles()
    if len(files) < 2:
        return table.schema
    digest = hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()
    if digest not in _stored:
        try:
            merged = spark.read.option("mergeSchema", "true").parquet(path).schema
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
                raise
            raise SchemaMismatch(f"table {name}: columns of its files differ in type") from error
        # A merged schema cannot show that a file lacks a column.
        if len(files) <= FEW_FILES:
            names = next(_column_names(iter([pd.DataFrame({"file": files})])))["names"]
        else:
            listed = spark.createDataFrame([(file,) for file in files], "file string").repartition(min(len(files), 200))
            names = listed.mapInPandas(_column_names, "names string").distinct().toPandas()["names"]
        found = [set(one.split("\n")) for one in set(names)]
        if lacking := sorted(set().union(*found) - set.intersection(*found)) if found else []:
            raise SchemaMismatch(f"table {name}: not all of its files have " + ", ".join(lacking))
        _stored[digest] = merged
    return _stored[digest]


def read_path(spark: SparkSession, path: str, declared: T.StructType, name: str) -> DataFrame:
    """Scan Parquet at ``path`` under ``declared``, failing on a mismatch in any of its files.

    When the stored columns equal the declaration the scan is returned with the declared column order.
    """
    stored = stored_schema(spark, path, name)
    check_schema(stored, declared, name)
    return spark.read.schema(stored).parquet(path).select(*declared.fieldNames())


class Shop:
    """The four shop tables; when loaded from a location, each is read on first use."""

    _NAMES = {"vendors": "shop_vendors", "parts": "shop_parts", "sales": "shop_sales", "orders": "purchase_orders"}

    def __init__(self, vendors=None, parts=None, sales=None, orders=None, spark=None, location=None):
        self._frames = {"vendors": vendors, "parts": parts, "sales": sales, "orders": orders}
        self._spark = spark
        self._location = location

    def _table(self, role: str) -> DataFrame:
        if self._frames[role] is None:
            self._frames[role] = read_table(self._spark, self._location, self._NAMES[role])
        return self._frames[role]

    @property
    def vendors(self) -> DataFrame:
        return self._table("vendors")

    @property
    def parts(self) -> DataFrame:
        return self._table("parts")

    @property
    def sales(self) -> DataFrame:
        return self._table("sales")

    @property
    def orders(self) -> DataFrame:
        return self._table("orders")


def load_shop(spark: SparkSession, location: str) -> Shop:
    return Shop(spark=spark, location=location)


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a private temporary folder, since there every
    task runs on this machine.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured
    if sc.master.startswith("local"):
        return tempfile.mkdtemp(prefix="sparestock-")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, honouring the session's setting."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_root(spark))


def materialize(df: DataFrame) -> DataFrame:
    """Store a DataFrame that several later steps read (a reliable checkpoint in the shared folder),
    so its plan runs once and the lineage is cut."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, never used path under the shared scratch folder."""
    return os.path.join(scratch_root(spark), f"{label}-{uuid.uuid4().hex}")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new Parquet table; an existing table at ``path`` is an error."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the stored copy, cutting the lineage."""
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)
