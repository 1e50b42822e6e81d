"""Near-duplicate documents by MinHash, banding and exact confirmation.

1. Each text becomes the set of its distinct five-word shingles.  Texts with
   equal sets form one class, and only its smallest document goes on.
2. Many universal hash functions give a signature of minima.  Bands of them
   put similar documents into common buckets.
3. Each bucket links its members to two of them, its hubs, so links grow with
   the rows and not with the square of a bucket.  Links whose signatures differ
   clearly are dropped; the rest join documents into neighbourhoods.
4. Where a bucket still holds several neighbourhoods, as when many long texts
   quote a short one, the signatures of all its members are compared.
5. Within a neighbourhood the full sets are compared, in blocks of bounded
   size.  Only links that join two groups leave the task.
6. Connected components of these confirmed links are the groups.

A band agrees for documents at the threshold with probability 0.75^5, so a
pair at the threshold misses all 40 bands once in 50,000 times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparestock.llm.graph import connected_components
from sparestock.llm.tables import keep, rows_that_may_match
from sparestock.llm.words import mix, shingle_set, word_hashes

SIMILARITY_PERCENT = 75
BANDS = 40
BAND_ROWS = 5
# Share of equal minima from which a link makes two documents neighbours: well under the threshold.
NEIGHBOUR_SHARE = 0.5
# Documents of one block; members of a bucket or neighbourhood are compared by pairs of blocks, each in one task.
BLOCK_DOCUMENTS = 2048

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(1, 2**63, BANDS * BAND_ROWS, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, BANDS * BAND_ROWS, dtype=np.uint64)
_BAND_PLACES = _rng.integers(1, 2**63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function ``factor * x + shift`` (mod 2^64) over a non-empty set."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 512):
        part = shingles[start : start + 512]
        np.minimum(low, (part * _FACTORS[:, None] + _SHIFTS[:, None]).min(axis=1), out=low)
    return low


_SIGNATURES = "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands, signatures = [], [], [], []
        for words in word_hashes(batch.column("text").to_pylist()):
            shingles = shingle_set(words)
            sizes.append(len(shingles))
            if len(shingles) == 0:
                keys.append(None), bands.append(None), signatures.append(None)
                continue
            low = minima(shingles)
            sums = [len(shingles), int(shingles.sum()), int(mix(shingles ^ _FACTORS[0]).sum())]
            keys.append(np.array(sums, dtype=np.uint64).tobytes())
            bands.append(mix((low.reshape(BANDS, BAND_ROWS) * _BAND_PLACES).sum(axis=1) + _SHIFTS[:BANDS]).view(np.int64))
            signatures.append((low >> np.uint64(13)).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(keys, pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
                pa.array(signatures, pa.binary()),
            ],
            ["doc_id", "n_shingles", "set_key", "bands", "signature"],
        )


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep links whose signatures agree in at least NEIGHBOUR_SHARE of the minima."""
    width = BANDS * BAND_ROWS
    for batch in batches:
        if batch.num_rows:
            a, b = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, width) for c in ("sa", "sb")
            )
            batch = batch.filter(pa.array((a == b).mean(axis=1) >= NEIGHBOUR_SHARE))
        yield batch.select(["a", "b"])


def _neighbour_links(classes: DataFrame) -> DataFrame:
    """Links of each bucket's members to two of them, kept if the signatures are close."""
    rows = classes.select("rep", F.explode("bands").alias("bucket"))
    # Half of the buckets order their members by flipped ids, so that hubs are not always the same
    # documents.  Few orders keep them few, and a document's links to them fewer than its buckets.
    flip = F.when(F.col("bucket") % 2 == 0, F.lit(0)).otherwise(F.lit(0x5555555555555555))
    flipped = F.col("rep").bitwiseXOR(flip)
    hubs = (
        rows.groupBy("bucket")
        .agg(F.min(flipped).alias("low"), F.max(flipped).alias("high"))
        .where("low <> high")
        .select("bucket", F.array(*(F.col(c).bitwiseXOR(flip) for c in ("low", "high"))).alias("hubs"))
    )
    links = (
        rows.join(hubs, "bucket")
        .select("rep", F.explode("hubs").alias("hub"))
        .where("rep <> hub")
        .select(F.least("rep", "hub").alias("a"), F.greatest("rep", "hub").alias("b"))
        .distinct()
    )
    of = lambda node, name: classes.select(F.col("rep").alias(node), F.col("signature").alias(name))
    return links.join(of("a", "sa"), "a").join(of("b", "sb"), "b").mapInArrow(_close, "a long, b long")


def _pairs_of_blocks(members: DataFrame, node: str) -> DataFrame:
    """Deal the members of each group over its ``blocks``, and repeat them for each pair ``one, two`` of these."""
    own, columns = F.pmod(F.xxhash64(node), F.col("blocks")), [c for c in members.columns if c != "blocks"]
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return members.select(*columns, own.alias("own"), other).select(
        *columns, F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")
    )


def joining_links(group: pd.DataFrame) -> pd.DataFrame:
    """Links of close signatures between neighbourhoods, without those that join nothing new."""
    signatures = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(len(group), -1)
    ids, near = group["rep"].to_numpy(), group["near"].to_numpy().copy()
    least = NEIGHBOUR_SHARE * signatures.shape[1]
    found = []
    for i in range(1, len(ids)):
        apart = np.flatnonzero(near[:i] != near[i])
        for j in apart[np.count_nonzero(signatures[apart] == signatures[i], axis=1) >= least]:
            if near[j] != near[i]:
                near[near == near[j]] = near[i]
                found.append((ids[i], ids[j]))
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def neighbourhoods(classes: DataFrame) -> DataFrame:
    """``node, component``: documents joined by close signatures, so that all close pairs of a bucket are together."""
    near = connected_components(_neighbour_links(classes))
    own = F.coalesce("component", "rep").alias("near")
    placed = keep(classes.join(near.withColumnRenamed("node", "rep"), "rep", "left").select("rep", own, "bands"), "placed")
    rows = placed.select("rep", "near", F.explode("bands").alias("bucket"))
    # The hubs have met every member, so only a bucket with two others can hide a pair.
    mixed = (
        rows.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.min("near").alias("low"), F.max("near").alias("high"))
        .where("members > 3 and low <> high")
        .select("bucket", F.ceil(F.col("members") / BLOCK_DOCUMENTS).alias("blocks"))
    )
    links = (
        _pairs_of_blocks(rows.join(mixed, "bucket"), "rep")
        .join(classes.select("rep", "signature"), "rep")
        .groupBy("bucket", "one", "two")
        .applyInPandas(joining_links, "a long, b long")
    )
    return connected_components(near.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(links))


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(words).tobytes() for words in word_hashes(batch.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("near", "one", "two", "doc_id")), pa.array(sets, pa.binary())],
            ["near", "one", "two", "doc_id", "shingles"],
        )


def _find(parent: np.ndarray, node: int) -> int:
    while parent[node] != node:
        parent[node] = parent[parent[node]]
        node = parent[node]
    return int(node)


def confirmed_links(group: pd.DataFrame) -> pd.DataFrame:
    """Links of documents whose full sets reach the threshold, without those that join nothing new."""
    group = group.sort_values("doc_id", ignore_index=True)
    sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, code, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = spread[code] > 1
    owner, code = owner[shared], code[shared]
    holders = owner[np.argsort(code, kind="stable")]
    counts = np.bincount(code, minlength=len(values))
    first = np.cumsum(counts) - counts
    bounds = np.searchsorted(owner, np.arange(len(sets) + 1))
    parent = np.arange(len(sets))
    found = []
    for i in range(1, len(sets)):
        own = code[bounds[i] : bounds[i + 1]]
        if len(own) == 0:
            continue
        n = counts[own]
        at = np.repeat(first[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        common = np.bincount(holders[at], minlength=len(sets))[:i]
        linked = np.flatnonzero(100 * common >= SIMILARITY_PERCENT * (sizes[:i] + sizes[i] - common))
        for j in linked:
            x, y = _find(parent, i), _find(parent, j)
            if x != y:
                parent[max(x, y)] = min(x, y)
                found.append((i, j))
    ids = group["doc_id"].to_numpy()
    pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest document reachable over links of at least
    75 percent common shingles, and ``kept`` marks that document.  A null,
    empty or blank text has no shingles and stands alone.  Repeated rows give
    repeated rows, all with the same verdict.  A row without ``doc_id`` counts
    as a copy if another document has the same shingles; otherwise it is kept,
    with a null component.  Other columns are ignored, and an empty table
    gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = keep(docs.mapInArrow(_signatures, _SIGNATURES), "signatures")
    named = signed.where("set_key is not null and doc_id is not null")
    reps = named.groupBy("set_key").agg(F.min("doc_id").alias("rep"))
    classes = keep(
        named.join(reps, "set_key").where("doc_id = rep").select("rep", "bands", "signature").dropDuplicates(["rep"]),
        "classes",
    )
    near = neighbourhoods(classes).select(F.col("node").alias("doc_id"), F.col("component").alias("near"))

    blocks = near.groupBy("near").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).alias("blocks"))
    placed = _pairs_of_blocks(near.join(blocks, "near"), "doc_id")
    sets = rows_that_may_match(docs, placed, "doc_id").join(placed, "doc_id").select("near", "one", "two", "doc_id", "text")
    links = (
        sets.mapInArrow(_full_sets, "near long, one long, two long, doc_id long, shingles binary")
        .groupBy("near", "one", "two")
        .applyInPandas(confirmed_links, "a long, b long")
    )
    groups = connected_components(links).select(F.col("node").alias("rep"), "component")

    members = reps.join(groups, "rep", "left").select("set_key", F.coalesce("component", "rep").alias("found"))
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("found"))
    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(members, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))
    )
