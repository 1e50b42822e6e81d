"""Removing lines that many documents share.

The documents that hold each line are counted by the line's 64-bit hash.
Hashes found in enough documents go into an index of shards.  Each shard
is a minimal perfect hash: it gives every one of its n keys its own place from
0 to n-1 in an array of fingerprints and an array of counts.  Documents are
then read once more and look their lines up in these arrays, so neither lines
nor texts are joined or shuffled.
"""

from __future__ import annotations

import itertools
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.dataset
import pyarrow.fs
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparestock.llm.tables import add_columns, keep
from sparestock.llm.words import mix
from sparestock.sources.tables import new_scratch_path

SHARD_KEYS = 1 << 17
# Shards that a worker holds at a time, at about 1.7 MB each.
HELD_SHARDS = 64
# Counts stop here.
MOST = np.iinfo(np.uint32).max
_BLANKS = b" \t\n\x0b\x0c\r"


def line_hashes(text: str | None) -> np.ndarray:
    """A hash for each line of ``text``; 0 for a blank one.

    Lines are compared without blanks at both ends and with A-Z in lower case.
    """
    keys = (line.strip(_BLANKS) for line in (text or "").encode("utf-8", "surrogatepass").lower().split(b"\n"))
    return np.array([(xxhash.xxh3_64_intdigest(k) or 1) if k else 0 for k in keys], dtype=np.uint64)


class PerfectHash:
    """Places 0 to n-1 for n distinct keys, in about four bits a key.

    Each level hashes the keys left over to twice as many bits and settles
    those that meet no other.  A key's place is the number of settled bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = []
        settled = 0
        for words in levels:
            ones = np.bitwise_count(words).astype(np.int64)
            self.before.append(settled + np.cumsum(ones) - ones)
            settled += int(ones.sum())

    @staticmethod
    def _bits(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
        return mix(keys + np.uint64((level + 1) * 0xD6E8FEB86659FD93 % 2**64)) % np.uint64(64 * n_words)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            n_words = len(keys) // 32 + 1
            bits = cls._bits(keys, len(levels), n_words)
            alone = np.bincount(bits.astype(np.int64), minlength=64 * n_words) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[bits]]
        return cls(levels)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; a key that is not in the set gets some place or -1."""
        found = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, words in enumerate(self.levels):
            bits = self._bits(keys[left], level, len(words))
            at, bit = (bits >> np.uint64(6)).astype(np.int64), bits & np.uint64(63)
            word = words[at]
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self.before[level][at] + below)[hit]
            left = left[~hit]
        return found


class Shard:
    """Document counts of a set of line hashes, read through a perfect hash."""

    def __init__(self, order: PerfectHash, fingerprints: np.ndarray, counts: np.ndarray):
        self.order, self.fingerprints, self.counts = order, fingerprints, counts

    @classmethod
    def build(cls, keys: np.ndarray, documents: np.ndarray) -> Shard:
        order = PerfectHash.build(keys)
        places = order.places(keys)
        fingerprints, counts = np.empty(len(keys), np.uint64), np.empty(len(keys), np.uint32)
        fingerprints[places] = mix(keys)
        counts[places] = np.minimum(documents, MOST)
        return cls(order, fingerprints, counts)

    def documents(self, keys: np.ndarray) -> np.ndarray:
        """In how many documents each key occurs; 0 for keys that are not in the shard."""
        places = self.order.places(keys)
        known = (places >= 0) & (self.fingerprints[places] == mix(keys))
        return np.where(known, self.counts[places], 0)


def _shard_row(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    shard = Shard.build(group["line"].to_numpy().view(np.uint64), group["documents"].to_numpy())
    return pd.DataFrame(
        {
            "shard": [key[0]],
            "levels": [[x.tobytes() for x in shard.order.levels]],
            "fingerprints": [shard.fingerprints.tobytes()],
            "counts": [shard.counts.tobytes()],
        }
    )


class LineIndex:
    """The stored shards of an index of lines in ``least`` documents or more, read by the workers when a line needs them."""

    def __init__(self, path: str, shards: int, least: int):
        self.path, self.shards, self.least = path, shards, least
        self.held: OrderedDict[int, Shard | None] = OrderedDict()

    def __reduce__(self):
        return LineIndex, (self.path, self.shards, self.least)

    def _shard(self, number: int) -> Shard | None:
        if number in self.held:
            self.held.move_to_end(number)
            return self.held[number]
        files, root = pyarrow.fs.FileSystem.from_uri(self.path)
        folder = f"{root}/number={number}"
        shard = None
        if files.get_file_info(folder).type != pyarrow.fs.FileType.NotFound:
            row = pyarrow.dataset.dataset(folder, filesystem=files, format="parquet").to_table().to_pylist()[0]
            shard = Shard(
                PerfectHash([np.frombuffer(x, np.uint64) for x in row["levels"]]),
                np.frombuffer(row["fingerprints"], np.uint64),
                np.frombuffer(row["counts"], np.uint32),
            )
        self.held[number] = shard
        if len(self.held) > HELD_SHARDS:
            self.held.popitem(last=False)
        return shard

    def documents(self, lines: np.ndarray) -> np.ndarray:
        """In how many documents each line hash occurs; 0 for lines that the index leaves out.

        Shards in memory come first, so that only those beyond its room are read again.
        """
        found = np.zeros(len(lines), dtype=np.int64)
        shard_of = (lines >> np.uint64(1)) % np.uint64(self.shards)
        order = np.argsort(shard_of, kind="stable")
        numbers, first = np.unique(shard_of[order], return_index=True)
        parts = zip(numbers.tolist(), np.split(order, first[1:]))
        for number, rows in sorted(parts, key=lambda part: part[0] not in self.held):
            if (shard := self._shard(number)) is not None:
                found[rows] = shard.documents(lines[rows])
        return found


def _distinct_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            texts = batch.column("text").slice(start, 500).to_pylist()
            lines = np.concatenate([np.unique(line_hashes(text)) for text in texts])
            yield pa.RecordBatch.from_arrays([pa.array(lines[lines != 0].view(np.int64))], ["line"])


def _lines_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [np.unique(line_hashes(text)) for text in batch.column("text").to_pylist()]
        lines = pa.array([own[own != 0].view(np.int64) for own in lines], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lines], ["doc_id", "lines"])


def _lines_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``line`` once for each group of documents that holds it; a document without a group is one of its own."""
    lines = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_lines_by_document, "doc_id long, lines array<long>")
    holder = F.coalesce("component_id", "doc_id").alias("holder")
    return lines.join(groups, "doc_id", "left").select(holder, F.explode("lines").alias("line")).distinct().select("line")


def line_index(docs: DataFrame, groups: DataFrame | None = None, least: int = 2) -> LineIndex:
    """Count the documents of every line and store the counts of ``least`` or more as an index in the shared folder.

    With ``groups`` (``doc_id, component_id``, each document once at most), the
    documents of a group count as one.
    """
    lines = docs.select("text").mapInArrow(_distinct_lines, "line long") if groups is None else _lines_by_group(docs, groups)
    counts = lines.groupBy("line").agg(F.count("*").alias("documents"))
    counts = keep(counts.where(F.col("documents") >= least), "line-counts")
    shards = counts.count() // SHARD_KEYS + 1
    path = new_scratch_path(docs.sparkSession, "line-index")
    (
        counts.withColumn("shard", F.pmod(F.shiftrightunsigned("line", 1), F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(_shard_row, "shard long, levels array<binary>, fingerprints binary, counts binary")
        .withColumnRenamed("shard", "number")
        .write.partitionBy("number")
        .parquet(path)
    )
    return LineIndex(path if "://" in path or path.startswith("file:") else f"file://{path}", shards, least)


def drop_common_lines(docs: DataFrame, min_documents: int = 10, index: LineIndex | None = None) -> DataFrame:
    """``docs`` without the lines that ``min_documents`` rows or more hold.

    A line counts once per row.  Blank lines always stay.  The result has the
    columns of ``docs`` with the remaining lines in ``text``, and ``n_lines``
    (before) and ``n_dropped``, which replace columns of those names.  A null
    text becomes one empty line.  Repeated rows count as documents of their own.

    An ``index`` with other counts, such as one that counts copies as one
    document, takes the place of the rows' own.
    """
    if not 2 <= min_documents <= MOST:
        raise ValueError(f"min_documents must lie between 2 and {MOST}")
    index = index or line_index(docs, least=min_documents)
    if index.least > min_documents:
        raise ValueError(f"the index leaves out lines of fewer than {index.least} documents")

    def drop(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [text or "" for text in batch.column("text").to_pylist()]
        hashes = [line_hashes(text) for text in texts]
        sizes = [len(h) for h in hashes]
        common = index.documents(np.concatenate(hashes)) >= min_documents
        dropped = []
        for i, gone in enumerate(np.split(common, np.cumsum(sizes)[:-1])):
            dropped.append(int(gone.sum()))
            if gone.any():
                texts[i] = "\n".join(itertools.compress(texts[i].split("\n"), ~gone))
        return [pa.array(texts, pa.string()), pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())]

    order = [c for c in docs.columns if c not in ("n_lines", "n_dropped")] + ["n_lines", "n_dropped"]
    # Each look at an index that exceeds a worker's memory reads some of it again, so it then serves as many rows as there are.
    rows = 256 if index.shards <= HELD_SHARDS else 1 << 20
    return add_columns(docs, "text string, n_lines long, n_dropped long", drop, rows).select(*order)
