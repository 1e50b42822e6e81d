"""Plumbing shared by the streaming jobs.

Each stream reads a folder of Parquet files (new files are new requests).  What
it has to remember of a key lies in the engine's own state store, and its
results go to a table through the engine's file sink, which adds each batch
exactly once.  The checkpoint folder ties both together, so a stream that
starts again goes on where it stopped.

A request may arrive after later ones of its key.  The key's decisions are then
made again, and those that changed are added with a higher ``version``.

A call for every key would take far longer than its decisions.  So keys share
the state of a bucket, and a batch is one call for each bucket.
"""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from sparestock.sources.tables import path_exists

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def source_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or one stored Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, path)


def complete(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{folder}/_SUCCESS")


def write_once(df: DataFrame, folder: str) -> None:
    """Write ``df`` to ``folder`` unless an earlier attempt already committed it."""
    if not complete(df.sparkSession, folder):
        df.write.mode("overwrite").parquet(folder)


def snapshot(df: DataFrame, folder: str) -> DataFrame:
    """The rows that ``df`` had when the stream first started; later starts read the same."""
    write_once(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Keys are dealt over so many buckets.
BUCKETS = 1024
# So many rows are stored at once.
CHUNK = 50_000


def _packed(rows: pd.DataFrame) -> bytes:
    table, sink = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _places(chunk: int, count: int) -> np.ndarray:
    """Where the rows of a stored chunk lie, as one number for each."""
    return np.arange(count) + (chunk << 32)


def _by_key(rows: pd.DataFrame, fields: np.dtype) -> dict[str, np.ndarray]:
    """The rows of each key as an array of records; fields that ``rows`` lacks are zero."""
    codes, keys = pd.factorize(rows["key"])
    order = np.argsort(codes, kind="stable")
    records = np.zeros(len(rows), fields)
    for name in set(fields.names) & set(rows.columns):
        records[name] = rows[name].to_numpy()[order]
    ends = np.cumsum(np.bincount(codes, minlength=len(keys))).tolist()
    return {key: records[start:end] for key, start, end in zip(keys, [0, *ends], ends)}


class Keeper(StatefulProcessor):
    """Decides the rows of each key, from what it noted of the key or, if a row is late, from all its rows.

    Of rows that are equal in ``same`` the one with the highest ``edition`` counts.

    A key can have millions of rows, so their texts stay in the store.  While rows are decided, ``row`` is only the
    place of the text, which is fetched when the decision is handed on.
    """

    fields: np.dtype
    same: list[str]
    # What is handed on with rows that are not kept.
    unkept: dict[str, int | bool]

    def on_time(self, new: np.ndarray, note: list) -> bool:
        """Whether all rows come after those that ``note`` stands for."""
        raise NotImplementedError

    def decide(self, new: np.ndarray, note: list | None) -> tuple[np.ndarray, list]:
        """The decided rows of a key, and the note on it after them; a key without a note has no earlier rows."""
        raise NotImplementedError

    def results(self, decided: np.ndarray, before: np.ndarray) -> dict[str, np.ndarray]:
        """Columns to hand on of the rows that are new or changed; ``before`` has the earlier decisions."""
        raise NotImplementedError

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.notes = handle.getValueState("notes", "version long, chunks long, notes string")
        self.past = handle.getMapState("past", "chunk long", "rows binary")

    def _latest(self, rows: pd.DataFrame) -> pd.DataFrame:
        if not rows.duplicated(self.same).any():
            return rows
        return rows.sort_values("edition", kind="stable").drop_duplicates(self.same, keep="last")

    def _stored(self, chunk: int) -> pa.Table:
        return pa.ipc.open_stream(self.past.getValue((chunk,))[0]).read_all()

    def _earlier(self, keys: set[str], chunks: int) -> pd.DataFrame:
        """All stored rows of ``keys``, the newest first."""
        found = []
        for chunk in reversed(range(chunks)):
            stored = self._stored(chunk)
            rows = stored.drop_columns("row").to_pandas().assign(row=_places(chunk, len(stored)))
            found.append(rows[rows["key"].isin(keys)])
        return pd.concat(found, ignore_index=True)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        version, chunks, notes = self.notes.get() or (0, 0, "{}")
        notes, before_now = json.loads(notes), chunks
        arrived, waiting, names, texts = [], [], {}, None
        for part in itertools.chain(rows, [None]):
            if part is not None:
                kept = part["kept"]
                if not kept.all():
                    yield pd.DataFrame({"row": part["row"][~kept], "version": 0} | self.unkept)
                if kept.any():
                    waiting.append(part[kept].drop(columns=["bucket", "kept"]))
            if waiting and (part is None or sum(map(len, waiting)) >= CHUNK):
                some, waiting = pd.concat(waiting, ignore_index=True), []
                self.past.updateValue((chunks,), (_packed(some),))
                texts = some["row"].to_numpy()
                # One text for each key, not for each row.  A copy, as columns of one frame can share their memory.
                keys = [names.setdefault(name, name) for name in some["key"]]
                arrived.append(some.drop(columns=["key", "row"]).copy().assign(key=keys, row=_places(chunks, len(some))))
                chunks += 1
        if not arrived:
            return
        new = self._latest(pd.concat(arrived, ignore_index=True))
        del arrived
        by_key = _by_key(new, self.fields)
        late = {name for name, some in by_key.items() if name in notes and not self.on_time(some, notes[name])}
        earlier = {}
        if late:
            old = self._earlier(late, before_now)
            again = self._latest(pd.concat([new[new["key"].isin(late)], old], ignore_index=True))
            by_key |= _by_key(again, self.fields)
            earlier = _by_key(self._latest(old), self.fields)
            del old, again
        del new
        found = []
        while by_key:
            name, some = by_key.popitem()
            before = self.decide(earlier.pop(name), None)[0] if name in late else some[:0]
            decided, notes[name] = self.decide(some, None if name in late else notes.get(name))
            found.append(self.results(decided, before))
            del some, before, decided
        yield from self._with_texts(found, version, {chunks - 1: texts})
        self.notes.update((version + 1, chunks, json.dumps(notes)))

    def _with_texts(self, found: list[dict[str, np.ndarray]], version: int, texts: dict[int, np.ndarray]) -> Iterator[pd.DataFrame]:
        """What was found, a stored chunk at a time; ``texts`` has those of chunks that need not be read again."""
        together = {name: np.concatenate([one[name] for one in found]) for name in found[0]}
        found.clear()
        order = np.argsort(together["row"])
        chunk_of = together["row"][order] >> 32
        chunks, starts = np.unique(chunk_of, return_index=True)
        for chunk, start, end in zip(chunks.tolist(), starts, [*starts[1:], len(order)]):
            some = {name: values[order[start:end]] for name, values in together.items()}
            rows = texts[chunk] if chunk in texts else self._stored(chunk)["row"].to_numpy()
            yield pd.DataFrame(some | {"row": rows[some["row"] & 0xFFFFFFFF], "version": version})

    def close(self) -> None:
        pass


def with_state(stream: DataFrame, key: str, kept: Column, columns: list[Column], processor: Keeper, added: str) -> DataFrame:
    """Run ``processor`` over ``columns`` of each row by ``key``, and give it the whole row as text to hand on.

    Only rows that are ``kept`` have a state; the others are dealt out by ``seq``.

    Returns the rows that it yields, with the columns of ``stream`` restored and those in ``added``.
    """
    spark = stream.sparkSession
    # Keyed state needs this store; the default one only serves built-in operators.
    spark.conf.set(STATE_STORE, ROCKSDB)
    # An unchanged column costs nothing more than its text, whatever its type.  Short names keep the text short.
    short = [F.col(name).alias(str(i)) for i, name in enumerate(stream.columns)]
    schema = T.StructType([T.StructField(str(i), field.dataType) for i, field in enumerate(stream.schema)])
    name = F.col(key).cast("string")
    dealt = F.xxhash64(F.when(kept, name).otherwise(F.col("seq").cast("string")))
    # Buckets are named by text, as the store can mix up the state of large numbers.
    bucket = F.pmod(dealt, F.lit(BUCKETS)).cast("string").alias("bucket")
    keyed = stream.select(bucket, name.alias("key"), kept.alias("kept"), *columns, F.to_json(F.struct(*short), _JSON).alias("row"))
    found = keyed.groupBy("bucket").transformWithStateInPandas(
        processor, outputStructType=f"row string, {added}", outputMode="Append", timeMode="None"
    )
    names = T.StructType.fromDDL(added).names
    restored = [F.col("whole")[str(i)].alias(name) for i, name in enumerate(stream.columns)]
    return found.select(F.from_json("row", schema, _JSON).alias("whole"), *names).select(*restored, *names)


def start_table(
    rows: DataFrame, path: str, checkpoint: str, partition_by: str | None = None, available_now: bool = True
) -> StreamingQuery:
    """Add the rows of a stream to the table at ``path``, each batch exactly once."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.partitionBy(partition_by) if partition_by else writer
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def newest(rows: DataFrame, *key: str) -> DataFrame:
    """The row with the highest ``version`` of each key."""
    others = [c for c in rows.columns if c not in key]
    return rows.groupBy(*key).agg(F.max_by(F.struct(*others), "version").alias("_row")).select(*key, "_row.*")
