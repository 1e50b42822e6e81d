"""Phrases whose words occur together more often than apart, counted in quotient filters.

1. Every word of a language gets a 64-bit id, a hash.  If two words of the
   corpus share one, all ids are drawn anew, so counts by id are exact.
2. The ids of a phrase are mixed by an invertible permutation.  Its first bits,
   the quotient, say where the phrase stands in a filter; all others, the
   remainder, are stored there with a counter.  Nothing is lost: the permutation
   is undone to get the ids back.
3. Each task sorts its phrases into filters, one for each shard of the
   permuted ids.  The sorted filters of a shard are merged.

A phrase of n words can only be frequent if its first and last n-1 words are.
A bit table of fixed size rules out most others before they are counted.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparestock.llm.tables import keep
from sparestock.llm.words import mix

# Bytes of text whose words are hashed at a time; a longer text is cut between words.
BLOCK_BYTES = 1 << 20
# Phrases that a task holds before it writes them as filters, and words of the corpus to a shard.
HELD_PHRASES = 1 << 21
SHARD_WORDS = 1 << 21
# Rows of the bit table of frequent phrases, with 64 bits each.
TABLE_ROWS = 1 << 18
REMAINDER_BITS = 48
RANK_BUCKETS = 256

_SEPARATOR = re.compile(rb"[ \t.,;:!?\n\x0b\x0c\r]")
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = 2


def letter_codes(seed: int) -> np.ndarray:
    """Two rows of random odd numbers, one for each byte; a word is hashed with either."""
    return np.random.default_rng([11, seed]).integers(1, 2**63, (2, 256), dtype=np.uint64) | np.uint64(1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, bytes]]]:
    """Texts in lower case (A-Z only) with their languages, together about BLOCK_BYTES long."""
    held, size = [], 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            text, start = text.lower() + b"\n", 0
            while start < len(text):
                cut = _SEPARATOR.search(text, start + BLOCK_BYTES)
                end = cut.end() if cut else len(text)
                held.append((lang, text[start:end]))
                size, start = size + end - start, end
                if size >= BLOCK_BYTES:
                    yield held
                    held, size = [], 0
    if held:
        yield held


class Words:
    """The words of a block: where they lie in ``data``, the text of the block that holds each, and its piece of that text."""

    def __init__(self, block: list[tuple[str, bytes]]):
        self.data = np.frombuffer(b"".join(text for _, text in block), dtype=np.uint8)
        kind = _KIND[self.data]
        self.inside = kind == 0
        edges = np.flatnonzero(np.diff(self.inside.astype(np.int8), prepend=0))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.pieces = np.cumsum(kind == 2)[self.starts]
        self.n_pieces = int(np.count_nonzero(kind == 2))
        self.texts = np.searchsorted(np.cumsum([len(text) for _, text in block]), self.starts, side="right")
        self.langs = np.array([xxhash.xxh3_64_intdigest(lang) for lang, _ in block], dtype=np.uint64)

    def ids(self, codes: np.ndarray) -> np.ndarray:
        """A hash of each word and its language."""
        if len(self.starts) == 0:
            return np.empty(0, np.uint64)
        lengths = self.ends - self.starts
        first = np.cumsum(lengths) - lengths
        powers = np.full(int(lengths.max()), codes[0])
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        values = codes[self.data[self.inside]] * powers[np.arange(int(lengths.sum())) - np.repeat(first, lengths)]
        return mix(mix(np.add.reduceat(values, first)) ^ self.langs[self.texts])


def count_words(texts: DataFrame, codes: np.ndarray) -> DataFrame:
    """``id, lang, word, times`` for each distinct word of ``texts`` (``lang, text``).

    Words that share an id have a row each, though their ``times`` may then be wrong.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            words = Words(block)
            ids, at, which, times = np.unique(words.ids(codes[0]), return_index=True, return_inverse=True, return_counts=True)
            check = words.ids(codes[1])
            others = np.flatnonzero(check != check[at][which])
            ids, at = np.concatenate([ids, ids[which[others]]]), np.concatenate([at, others])
            times = np.concatenate([times, np.zeros(len(others), np.int64)])
            data = words.data.tobytes()
            found = [data[i:j] for i, j in zip(words.starts[at].tolist(), words.ends[at].tolist())]
            langs = pa.array([lang for lang, _ in block], pa.string()).take(pa.array(words.texts[at]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids.view(np.int64)), langs, pa.array(found, pa.binary()), pa.array(times)], ["id", "lang", "word", "times"]
            )

    counted = texts.mapInArrow(count, "id long, lang string, word binary, times long")
    return counted.groupBy("id", "lang", F.col("word").cast("string").alias("word")).agg(F.sum("times").alias("times"))


def permute(phrases: list[np.ndarray]) -> list[np.ndarray]:
    """Mix the word ids of phrases, given as one array for each place, so that the first comes out evenly spread.

    Each step changes one place by a function of its neighbour, so it can be undone.
    """
    words = list(phrases)
    for step in range(2 * len(words)):
        at = step % len(words)
        words[at] = words[at] ^ mix(words[at - 1] + np.uint64(step))
    return words


def restore(permuted: list[np.ndarray]) -> list[np.ndarray]:
    """The word ids that ``permute`` mixed."""
    words = list(permuted)
    for step in reversed(range(2 * len(words))):
        at = step % len(words)
        words[at] = words[at] ^ mix(words[at - 1] + np.uint64(step))
    return words


def add_up(keys: list[np.ndarray], times: np.ndarray, kind: str = "quicksort") -> tuple[list[np.ndarray], np.ndarray]:
    """Sorted distinct keys, given as one array for each place, with the sums of their ``times``."""
    repeats = lambda order: [key[order][1:] == key[order][:-1] for key in keys]
    order = np.argsort(keys[0], kind=kind)
    alike = repeats(order)
    if any((alike[0] & ~other).any() for other in alike[1:]):  # rare: different keys that start alike
        order = np.lexsort(keys[::-1])
        alike = repeats(order)
    first = np.flatnonzero(np.concatenate(([True], ~np.logical_and.reduce(alike))))
    return [key[order][first] for key in keys], np.add.reduceat(times[order], first)


FILTER = "shard long, quotient long, runs binary, remainders binary, counters binary, large binary"


def to_filters(keys: list[np.ndarray], times: np.ndarray, shards: int) -> pd.DataFrame:
    """Quotient filters of sorted distinct permuted phrases, one for each shard that has any.

    ``runs`` counts the phrases of each quotient from the first one on.
    ``remainders`` has the other bits of every phrase in full, and ``counters``
    one byte for each, where 255 stands for a number in ``large``.
    """
    shard = ((keys[0] >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    quotient = (keys[0] >> np.uint64(REMAINDER_BITS)).astype(np.int64)
    numbers, starts = np.unique(shard, return_index=True)
    rows = []
    for number, start, end in zip(numbers.tolist(), starts, [*starts[1:], len(shard)]):
        own = slice(start, end)
        head = keys[0][own].view(np.uint8).reshape(-1, 8)[:, : REMAINDER_BITS // 8]
        tail = [key[own].view(np.uint8).reshape(-1, 8) for key in keys[1:]]
        rows.append(
            {
                "shard": number,
                "quotient": int(quotient[start]),
                "runs": np.bincount(quotient[own] - quotient[start]).astype(np.uint32).tobytes(),
                "remainders": b"".join(np.ascontiguousarray(part).tobytes() for part in (head, *tail)),
                "counters": np.minimum(times[own], 255).astype(np.uint8).tobytes(),
                "large": times[own][times[own] >= 255].astype(np.int64).tobytes(),
            }
        )
    return pd.DataFrame(rows)


def from_filter(row: dict, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The permuted phrases of ``size`` words in a filter, and how often each was counted."""
    times = np.frombuffer(row["counters"], np.uint8).astype(np.int64)
    times[times == 255] = np.frombuffer(row["large"], np.int64)
    runs = np.frombuffer(row["runs"], np.uint32)
    quotient = np.repeat(np.arange(row["quotient"], row["quotient"] + len(runs), dtype=np.uint64), runs)
    split = len(times) * REMAINDER_BITS // 8
    head = np.zeros((len(times), 8), np.uint8)
    head[:, : REMAINDER_BITS // 8] = np.frombuffer(row["remainders"][:split], np.uint8).reshape(len(times), -1)
    tail = np.frombuffer(row["remainders"][split:], np.uint64).reshape(size - 1, -1)
    return [head.view(np.uint64).ravel() | (quotient << np.uint64(REMAINDER_BITS)), *tail], times


def frequent_table(frequent: DataFrame) -> np.ndarray:
    """A bit for the ``slot`` of each row; the table has the same size for any number of rows."""
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(slot, 32) % 64 as int))")
    rows = frequent.groupBy(F.pmod("slot", F.lit(TABLE_ROWS)).alias("row")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(TABLE_ROWS, np.uint64)
    table[rows["row"]] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def may_be_frequent(slots: np.ndarray, table: np.ndarray) -> np.ndarray:
    row = (slots % np.uint64(TABLE_ROWS)).astype(np.int64)
    return (table[row] >> ((slots >> np.uint64(32)) % np.uint64(64))) & np.uint64(1) == 1


def count_phrases(texts: DataFrame, codes: np.ndarray, size: int, table: np.ndarray, shards: int, least: int) -> DataFrame:
    """``words, slot, a`` for each phrase of ``size`` words that occurs ``least`` times or more.

    ``table`` has the slots of all frequent phrases that are one word shorter.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [[] for _ in range(size)], 0
        ids, pieces, before = np.empty(0, np.uint64), np.empty(0, np.int64), 0

        def written() -> pa.RecordBatch:
            keys = [np.concatenate(place) for place in held]
            filters = to_filters(*add_up(permute(keys), np.ones(len(keys[0]), np.int64)), shards)
            return pa.RecordBatch.from_pandas(filters, preserve_index=False)

        for block in _blocks(batches):
            words = Words(block)
            # The last words of the block before may begin a phrase if a long text was cut there.
            ids = np.concatenate([ids[1 - size :], words.ids(codes[0])])
            pieces = np.concatenate([pieces[1 - size :], words.pieces + before])
            before += words.n_pieces
            phrases = len(ids) - size + 1
            if phrases <= 0:
                continue
            shorter = [ids[place : phrases + 1 + place] for place in range(size - 1)]
            likely = may_be_frequent(shorter[0] if size == 2 else permute(shorter)[0], table)
            at = np.flatnonzero((pieces[:phrases] == pieces[size - 1 :]) & likely[:-1] & likely[1:])
            for place in range(size):
                held[place].append(ids[at + place])
            count += len(at)
            if count >= HELD_PHRASES:
                yield written()
                held, count = [[] for _ in range(size)], 0
        if count:
            yield written()

    def merge(key: tuple, filters: pd.DataFrame) -> pd.DataFrame:
        parts = [from_filter(row, size) for row in filters.to_dict("records")]
        keys = [np.concatenate(place) for place in zip(*(part[0] for part in parts))]
        # A stable sort merges the runs that are sorted already.
        keys, times = add_up(keys, np.concatenate([part[1] for part in parts]), "stable")
        keys, times = [key[times >= least] for key in keys], times[times >= least]
        words = np.stack(restore(keys), axis=1).view(np.int64)
        return pd.DataFrame({"words": list(words), "slot": keys[0].view(np.int64), "a": times})

    return texts.mapInArrow(gather, FILTER).groupBy("shard").applyInPandas(merge, "words array<long>, slot long, a long")


def frequent_phrases(docs: DataFrame, most_words: int, least: int) -> tuple[DataFrame, DataFrame]:
    """``lang, words, phrase, a`` for phrases of 1 to ``most_words`` words that occur ``least`` times or more, and ``lang, n``."""
    lang, text = F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    texts = docs.select(lang, text)
    for seed in itertools.count():
        codes = letter_codes(seed)
        counted = keep(count_words(texts, codes), "words")
        if counted.groupBy("id").count().where("count > 1").isEmpty():
            break
    totals = keep(counted.groupBy("lang").agg(F.sum("times").alias("n")), "word-totals")
    shards = (totals.agg(F.sum("n")).first()[0] or 0) // SHARD_WORDS + 1
    words = keep(counted.where(F.col("times") >= least), "frequent-words")
    table = frequent_table(words.select(F.col("id").alias("slot")))
    phrases = [words.select("lang", F.array("id").alias("words"), F.col("word").alias("phrase"), F.col("times").alias("a"))]
    last = words.select(F.col("id").alias("last"), "word")
    for size in range(2, most_words + 1):
        found = keep(count_phrases(texts, codes, size, table, shards, least), "phrases")
        table = frequent_table(found) if size < most_words else table
        beginning = phrases[-1].select("lang", F.col("words").alias("beginning"), F.col("phrase").alias("text"))
        named = (
            found.join(beginning, F.slice("words", 1, size - 1) == F.col("beginning"))
            .join(last, F.element_at("words", -1) == F.col("last"))
            .select("lang", "words", F.concat_ws(" ", "text", "word").alias("phrase"), "a")
        )
        phrases.append(keep(named, "named-phrases"))
    everything = phrases[0]
    for more in phrases[1:]:
        everything = everything.unionByName(more)
    return everything, totals


def _score() -> Column:
    """``1000000 a^2 / (l r)``, rounded down; exact for counts up to 10^15."""
    a, l, r = (F.col(name).cast("decimal(15,0)") for name in "alr")
    return F.call_function("div", a * a * F.lit(1_000_000), l * r)


def collocations(
    docs: DataFrame, most_words: int = 3, least: int = 10, inside_percent: int = 50, most_rows: int = 2000
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the phrases of each language in ``docs`` (``text, lang``) whose words belong together.

    Words are separated by spaces and tabs, and phrases end at punctuation and
    line ends.  ``a`` counts a phrase.  Cut in two, its parts occur ``l`` and
    ``r`` times; ``score`` is that of the cut with the lowest one.  A phrase is
    left out if a longer one that occurs at least ``inside_percent`` as often
    holds it.  ``n`` counts all words of the language.

    A null text is empty, and a null language is ``und``.  Repeated rows count
    one by one.  Other columns are ignored, and no rows give none.
    """
    phrases, totals = frequent_phrases(docs, most_words, least)
    several = phrases.where(F.size("words") > 1)
    size = F.size("words")
    part = lambda name, count: phrases.select(F.col("words").alias(name), F.col("a").alias(count))
    cuts = several.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    scored = (
        cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
        .join(part("left", "l"), "left")
        .join(part("right", "r"), "right")
        .groupBy("lang", "words", "phrase", "a")
        .agg(F.min(F.struct(_score().alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("words", i, F.lit(n)))
    inside = [several.where(size > n).select(F.explode(inner(n)).alias("words"), "a") for n in range(2, most_words)]
    kept = scored
    for shorter in inside:
        longest = shorter.groupBy("words").agg(F.max("a").alias("longer"))
        kept = kept.join(longest, "words", "left").where(f"longer is null or 100 * longer < {inside_percent} * a").drop("longer")

    # The best of each bucket first, so that no task sorts all phrases of a language.
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    bucket = F.pmod(F.xxhash64("words"), F.lit(RANK_BUCKETS))
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", bucket).orderBy(*order))).where(F.col("rank") <= most_rows)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most_rows)
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
