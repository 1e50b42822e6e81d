"""How far the sources of a corpus differ in their vocabulary.

One pass over the texts counts the terms of each source, and the documents that
hold them.  All other steps work on these counts.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparestock.llm.tables import keep, rows_that_may_match

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
# What becomes of each byte of a text in UTF-8: letters A-Z turn into a-z, and all that is not part of a term into a space.
_TERMS_ONLY = bytes(byte if byte > 127 else ord(chr(byte).lower()) if re.match(TERM, chr(byte)) else 32 for byte in range(256))
# Shares are parts of this number, and every term is counted so many times more than it occurs.
WHOLE = 1_000_000_000
EXTRA = 5
# Terms that a task counts before it hands them on.
HELD_TERMS = 1 << 19
# Terms and sources whose shares are compared in one task.
BUCKET_TERMS = 4096
BLOCK_SOURCES = 256


def _tallied(times: dict[tuple[str, str], Counter], documents: dict[tuple[str, str], Counter]) -> pa.RecordBatch:
    groups, sizes = list(times), [len(own) for own in times.values()]
    of = pa.array(np.repeat(np.arange(len(groups)), sizes))
    names = [pa.array([group[i] for group in groups], pa.string()).take(of) for i in (0, 1)]
    terms = pa.array(chain.from_iterable(times.values()), pa.binary(), size=len(of))
    occurrences = pa.array(chain.from_iterable(own.values() for own in times.values()), pa.int64(), size=len(of))
    holders = chain.from_iterable(map(documents[group].__getitem__, own) for group, own in times.items())
    columns = [*names, terms, occurrences, pa.array(holders, pa.int64(), size=len(of))]
    return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "times", "documents"])


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    times, documents, size = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "source", "text"))):
            own, terms = times[lang, source], text.translate(_TERMS_ONLY).split()
            size -= len(own)
            own.update(terms)
            size += len(own)
            documents[lang, source].update(set(terms))
            if size > HELD_TERMS:
                yield _tallied(times, documents)
                times, documents, size = defaultdict(Counter), defaultdict(Counter), 0
    if times:
        yield _tallied(times, documents)


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, times, documents``: how often each source has each term, and in how many documents."""
    texts = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    counted = texts.mapInArrow(_tally, "lang string, source string, term binary, times long, documents long")
    # Tasks hand on few rows for each term, so adding them up before the shuffle would hardly make them fewer.
    dealt = counted.withColumn("term", F.col("term").cast("string")).repartition("lang", "term")
    return dealt.groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("documents").alias("documents"))


def share(count: str, total: str, terms: str) -> Column:
    """A count's share of a total in parts of ``WHOLE``, with ``EXTRA`` occurrences more of each term; exact."""
    number = lambda name: F.col(name).cast("decimal(18,0)")
    parts = (number(count) + EXTRA) * F.lit(WHOLE)
    return F.call_function("div", parts, F.nullif(number(total) + EXTRA * number(terms), F.lit(0).cast("decimal(18,0)"))) + 1


def differences(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    """How much more each pair of sources differs over the terms of ``group`` than by their shares of absent terms."""
    names, place = np.unique(group["source"].to_numpy(dtype=str), return_inverse=True)
    absent = group["term"].isna().to_numpy()
    base, block = np.zeros(len(names), np.int64), np.zeros(len(names), np.int64)
    base[place[absent]], block[place[absent]] = group["share"][absent], group["block"][absent]
    terms, column = np.unique(group["term"][~absent].to_numpy(dtype=str), return_inverse=True)
    shares = np.repeat(base[:, None], len(terms), axis=1)
    shares[place[~absent], column] = group["share"][~absent]
    found = []
    for i in np.flatnonzero(block == key[2]):
        others = np.flatnonzero(block == key[3])
        others = others[others > i] if key[2] == key[3] else others
        apart = np.abs(base[others] - base[i])
        more = np.abs(shares[others] - shares[i]).sum(axis=1) - len(terms) * apart
        found.append(pd.DataFrame({"lang": key[0], "a": names[i], "b": names[others], "more": more, "apart": apart}))
    return pd.concat(found) if found else pd.DataFrame({"lang": [], "a": [], "b": [], "more": [], "apart": []})


def source_distances(groups: DataFrame, shares: DataFrame, terms: int) -> DataFrame:
    """``lang, source, item, value`` for each two sources of a language: the sum of ``abs(share - other share)`` over all its terms.

    ``groups`` has ``lang, source, terms, absent`` (the number of terms, and the
    share of a term that the source lacks), ``shares`` ``lang, source, term,
    share``.  Sources are compared in blocks and terms in buckets, of bounded size.
    """
    buckets = terms // BUCKET_TERMS + 1
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") / BLOCK_SOURCES).alias("blocks"))
    placed = groups.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("source"), F.col("blocks")))
    everywhere = placed.select(
        "lang", "source", "block", "blocks", F.lit(None).cast("string").alias("term"), F.col("absent").alias("share"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).alias("bucket"),
    )
    present = shares.join(placed.select("lang", "source", "block", "blocks"), ["lang", "source"]).select(
        "lang", "source", "block", "blocks", "term", "share", F.pmod(F.xxhash64("term"), F.lit(buckets)).alias("bucket")
    )
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    sums = (
        everywhere.unionByName(present)
        .select("*", other)
        .select("lang", "bucket", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "source", "block", "term", "share")
        .groupBy("lang", "bucket", "one", "two")
        .applyInPandas(differences, "lang string, a string, b string, more long, apart long")
        .groupBy("lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.sum("more").alias("more"), F.max("apart").alias("apart"))
    )
    value = F.col("more") + F.col("terms") * F.col("apart")
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    terms_of = groups.groupBy("lang").agg(F.max("terms").alias("terms"))
    return sums.join(terms_of, "lang").select("lang", both.alias("pair"), value.alias("value")).select("lang", "pair.*", "value")


def audit_sources(docs: DataFrame, min_documents: int = 30, most_terms: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each language and source of ``docs`` (``text, lang, source``).

    Terms are runs of letters, where A-Z count as a-z.  Those in at least
    ``min_documents`` documents of a language make up its vocabulary.  The part
    ``pair`` compares a source with each other one of its language, the most
    different first: ``value`` sums the differences of their shares over the
    vocabulary.  The part ``term`` lists up to ``most_terms`` terms that the
    source uses more than its language as a whole.  Shares are billionths, with
    a few occurrences added to each term.

    A null text, language or source counts as an empty one.  Repeated rows are
    documents of their own.  Other columns are ignored, and no rows give none.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")))
    counted = keep(term_counts(docs), "all-terms")
    common = counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents)
    common = keep(common.select("lang", "term"), "common-terms")
    counts = rows_that_may_match(counted, common, "term").join(common, ["lang", "term"])
    counts = counts.select("lang", "source", "term", F.col("times").alias("count"))
    counts = keep(counts, "term-counts")
    terms = keep(counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count")), "terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = (
        docs.select("lang", "source")
        .distinct()
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("none", F.lit(0))
        .withColumn("absent", F.coalesce(share("none", "total", "terms"), F.lit(0)))
    )
    groups = keep(groups, "groups")
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", share("count", "total", "terms"))
    shares = keep(shares.select("lang", "source", "term", "share", "terms", "lang_total"), "shares")

    pairs = source_distances(groups, shares.select("lang", "source", "term", "share"), terms.count())
    more = F.col("share") - share("lang_count", "lang_total", "terms")
    typical = shares.join(terms, ["lang", "term"]).select("lang", "source", F.col("term").alias("item"), more.alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    result = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
    return result(pairs, "pair").unionByName(result(typical, "term").where(F.col("rank") <= most_terms))
