"""Quality rules on texts, measured and applied with built-in expressions only.

A cascade tests cheap and often decisive rules first.  What each rule costs and
how much it rejects is estimated on a sample; a document then passes the rules
in that order until the first one that rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparestock.llm.mixing import WORD
from sparestock.llm.tables import keep

WINDOW_WORDS = 8
LEAST_WORDS = 20
SYMBOL = "[#*$%&|<>]"
BLANKS = " \t\n\x0b\x0c\r"
# Rows on which rules are timed; they decide the order of the rules, never a verdict.
SAMPLE_ROWS = 500


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is then computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _covered(positions: Column) -> Column:
    """How many words lie in windows that start at the given ascending positions."""

    def own(position: Column, i: Column) -> Column:
        following = F.try_element_at(positions, (i + 2).cast("int"))
        return F.coalesce(F.least(following - position, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))

    return F.aggregate(F.transform(positions, own), F.lit(0), lambda total, n: total + n)


def repeated_words(words: Column) -> Column:
    """Words in runs of WINDOW_WORDS that the text holds twice or more, the first run included."""
    last = F.size(words) - (WINDOW_WORDS - 1)

    def among(hashes: Column) -> Column:
        def repeats(sorted_windows: Column) -> Column:
            same = lambda window, i: F.coalesce(F.try_element_at(sorted_windows, i.cast("int"))["hash"] == window["hash"], F.lit(False))
            again = F.filter(sorted_windows, lambda w, i: same(w, i + 2) | F.when(i > 0, same(w, F.greatest(i, F.lit(1)))).otherwise(False))
            return _let(F.sort_array(F.transform(again, lambda w: w["at"])), _covered)

        windows = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(F.sort_array(windows), repeats))

    hashed = lambda all_words: F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(all_words, i, WINDOW_WORDS)))
    return F.when(last < 2, 0).otherwise(_let(_let(words, hashed), among))


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with what the rules compare; a null text counts as empty.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``.  Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    with_word = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": _let(with_word, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        "n_repeat_words": repeated_words(F.col("_words")),
    }
    words = docs.withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    return words.withColumns({name: value.cast("long") for name, value in measures.items()}).drop("_words")


def base_failed() -> Column:
    """Too few words, or too many of them in repeated runs."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def default_rules() -> dict[str, Column]:
    """Further reasons to reject a text, on the measures and the text itself."""
    marks = F.length("text") - F.length(F.replace("text", F.lit("!"), F.lit("")))
    capitals = F.length(F.regexp_replace("text", r"\P{Lu}+", ""))
    return {
        "symbols": 10 * F.col("n_symbols") > 3 * F.col("n_words"),
        "repeated lines": (F.col("n_dup_lines") > 3) & (F.col("n_dup_lines") * 10 > 3 * F.size(F.split("text", "\n"))),
        "exclamation marks": 10 * marks > 3 * F.col("n_words"),
        "capitals": 2 * capitals > F.col("word_chars"),
        "long words": F.col("word_chars") > 40 * F.col("n_words"),
        "one word five times in a row": F.col("text").rlike(r"(?<!\S)(\S++)(\s+\1){4}(?!\S)"),
    }


def sample_rows(docs: DataFrame) -> DataFrame:
    """The first SAMPLE_ROWS rows; only as many files are read as it takes to find them."""
    return docs.sparkSession.createDataFrame(docs.take(SAMPLE_ROWS), docs.schema)


def order_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Names of the rules by rejected rows per second on a small sample, best first."""
    sample = keep(sample, "rule-sample")
    sample.count()
    worth = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.coalesce(rule, F.lit(False)))).first()[0]
        worth[name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda name: -worth[name])


def apply_cascade(docs: DataFrame, rules: dict[str, Column], sample: DataFrame) -> DataFrame:
    """``docs`` with ``rejected_by``: the first rule, in the order estimated on ``sample``, that rejects the row, or null.

    Rules after that one are not evaluated.  Whether a row is rejected does not
    depend on the order.  A rule that gives null does not reject.
    """
    chain = F.lit(None).cast("string")
    for name in reversed(order_rules(sample, rules)):
        chain = F.when(rules[name], F.lit(name)).otherwise(chain)
    return docs.withColumn("rejected_by", chain)
