"""Fingerprints of documents: the smallest hashes of their word shingles.

A fingerprint holds the SIZE smallest hashes of a set of five-word shingles.
Fingerprints of parts merge into that of the whole, and two of them estimate
resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparestock.llm.tables import add_columns, keep
from sparestock.llm.words import shingle_set, word_hashes

SIZE = 64
# Stands for a missing id; no document has it.
NO_ID = -(2**63)


def fingerprint(text: str | None) -> np.ndarray:
    """The sorted smallest shingle hashes of a text; empty for a text without words."""
    return shingle_set(next(word_hashes([text])))[:SIZE]


def merge(*parts: np.ndarray) -> np.ndarray:
    """The fingerprint of the union of the parts' sets."""
    return np.unique(np.concatenate(parts))[:SIZE]


def distinct_shingles(a: np.ndarray) -> float:
    """Estimated size of the set; exact below SIZE."""
    return float(len(a)) if len(a) < SIZE else (SIZE - 1) / ((float(a[-1]) + 1) / 2.0**64)


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles among all of both; two empty sets are alike."""
    both = merge(a, b)
    if len(both) == 0:
        return 1.0
    return float(np.isin(both, np.intersect1d(a, b, assume_unique=True), assume_unique=True).mean())


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first set's shingles that the second has too."""
    if len(a) == 0:
        return 1.0
    return min(1.0, resemblance(a, b) * distinct_shingles(merge(a, b)) / distinct_shingles(a))


def as_text(a: np.ndarray) -> str:
    return base64.b64encode(a.astype(">u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), ">u8").astype(np.uint64)


def next_documents(sizes: DataFrame) -> DataFrame:
    """``next_id, n_chars`` for each distinct ``doc_id``: the next one downwards, after the last the largest.

    Ids are dealt out by ranges.  Only the largest id of each range is compared across ranges.
    """
    order = F.col("doc_id").desc()
    ids = sizes.where("doc_id is not null").groupBy("doc_id").agg(F.max("n_chars").alias("n_chars"))
    ranged = keep(ids.repartitionByRange(F.col("doc_id")).withColumn("part", F.spark_partition_id()), "ids")
    tops = ranged.groupBy("part").agg(F.max("doc_id").alias("top"))
    below = F.coalesce(F.lead("top").over(Window.orderBy(F.col("part").desc())), F.max("top").over(Window.partitionBy()))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy(order))
    return (
        ranged.withColumn("inside", inside)
        .join(F.broadcast(tops.withColumn("below", below)), "part")
        .select("doc_id", "n_chars", F.coalesce("inside", "below").alias("next_id"))
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited version of it, and the next document, and compare them.

    The edited text has its last third replaced by the beginning of the next
    document in descending order of ``doc_id``.  Null texts are empty.  Rows
    that share an id share its next document; of several rows with that
    document's id, the smallest text counts.  A row without an id has an empty
    next document.
    """
    packed = add_columns(docs.select("doc_id", "text"), "n_chars long, packed binary", _pack).drop("text")
    # Without nulls in the key, both joins below read the same shuffled texts.
    packed = packed.withColumn("key", F.coalesce("doc_id", F.lit(NO_ID)))
    after = next_documents(docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars")))
    # Each document as the next one of another, which takes ``needed`` characters of it.
    giving = after.select(F.col("next_id").alias("key"), F.col("doc_id").alias("owner"), F.floor(F.col("n_chars") / 3).alias("needed"))
    given = add_columns(packed.join(giving, "key"), "given struct<start:binary,print:binary>", _give)
    given = given.groupBy(F.col("owner").alias("key")).agg(F.min("given").alias("given"))
    return add_columns(
        packed.join(given, "key", "left"),
        "edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
        _compare,
    ).drop("key", "packed", "given")


def _pack(batch: pa.RecordBatch) -> list[pa.Array]:
    """Texts are compressed before they are shuffled."""
    texts = [text or "" for text in batch.column("text").to_pylist()]
    packer = zstandard.ZstdCompressor(level=6)
    return [pa.array([len(t) for t in texts], pa.int64()), pa.array([packer.compress(t.encode("utf-8", "surrogatepass")) for t in texts], pa.binary())]


def _unpack(packed: pa.Array) -> list[str]:
    unpacker = zstandard.ZstdDecompressor()
    return ["" if x is None else unpacker.decompress(x).decode("utf-8", "surrogatepass") for x in packed.to_pylist()]


def _give(batch: pa.RecordBatch) -> list[pa.Array]:
    texts = _unpack(batch.column("packed"))
    packer = zstandard.ZstdCompressor(level=6)
    starts = [packer.compress(t[:n].encode("utf-8", "surrogatepass")) for t, n in zip(texts, batch.column("needed").to_pylist())]
    prints = [fingerprint(t).tobytes() for t in texts]
    return [pa.StructArray.from_arrays([pa.array(starts, pa.binary()), pa.array(prints, pa.binary())], ["start", "print"])]


def _compare(batch: pa.RecordBatch) -> list[pa.Array]:
    texts = _unpack(batch.column("packed"))
    starts = _unpack(batch.column("given").field("start"))
    following = [np.frombuffer(x or b"", np.uint64) for x in batch.column("given").field("print").to_pylist()]
    edited = [text[: len(text) - len(text) // 3] + start for text, start in zip(texts, starts)]
    own, new = [fingerprint(t) for t in texts], [fingerprint(t) for t in edited]
    return [
        pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited]),
        pa.array([as_text(a) for a in own]),
        pa.array([as_text(a) for a in new]),
        pa.array([resemblance(a, b) for a, b in zip(own, new)]),
        pa.array([resemblance(a, b) for a, b in zip(own, following)]),
    ]
