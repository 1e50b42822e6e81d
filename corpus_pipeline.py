"""Preparing a training corpus from the documents table, stage by stage.

Each stage takes the documents that the one before it kept, and returns those
it keeps with their columns unchanged in name and order.  Every stage is stored
before the next one reads it.  The last one returns token ids.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparestock.llm.common_lines import drop_common_lines, line_index
from sparestock.llm.mixing import mix_sources
from sparestock.llm.near_duplicates import near_duplicates
from sparestock.llm.sentencepiece_codec import encode_texts, read_model
from sparestock.llm.tables import keep, read
from sparestock.llm.toxicity import learn_severity, rate_toxicity


def document_key() -> Column:
    """``doc_id``, or for a row without one a number from its text, above all usual ids: equal texts are one document."""
    from_text = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    return F.coalesce(F.col("doc_id").cast("long"), from_text)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
COLUMNS = {"doc_id", "text", "lang", "source", "n_chars"}


def with_other_columns(stage: Stage) -> Stage:
    """Let a stage carry all further columns along under names that no operator uses."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        own = {name: f"own {name}" for name in docs.columns if name not in COLUMNS}
        result = stage(spark, docs.withColumnsRenamed(own), sf_dir)
        return result.withColumnsRenamed({hidden: name for name, hidden in own.items()})

    return run_stage


@with_other_columns
def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    model = learn_severity(docs, read(spark, sf_dir, "labels"))
    return rate_toxicity(docs, model).where("not toxic").select(*docs.columns)


@with_other_columns
def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten documents or more share, and set ``n_chars`` anew where some went.

    Near copies count as one document, so that a text does not lose its own lines for having been copied.
    """
    keyed = docs.select(document_key().alias("doc_id"), "text")
    copies = near_duplicates(keyed).where("doc_id <> component_id").groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    left = drop_common_lines(docs, index=line_index(keyed, copies, least=10))
    n_chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return left.withColumn("n_chars", n_chars).select(*docs.columns)


@with_other_columns
def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each document."""
    keyed = docs.withColumn("key", document_key())
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"))
    dropped = groups.where("not kept").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(dropped, "key", "left_anti").dropDuplicates(["key"]).select(*docs.columns)


@with_other_columns
def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the target weight of its source asks for, to the nearest whole copy."""
    keyed = docs.withColumn("key", document_key())
    copies = F.round(F.col("taken") / F.col("size")).cast("int").alias("copies")
    mixed = mix_sources(keyed.select(F.col("key").alias("doc_id"), "text", "source")).where("taken > 0")
    once = mixed.select(F.col("doc_id").alias("key"), copies).where("copies > 0").groupBy("key").agg(F.max("copies").alias("copies"))
    repeated = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return keyed.join(once, "key").withColumn("copies", repeated).select(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as token ids."""
    return encode_texts(docs.select("doc_id", "source", "text"), read_model()).drop("text")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_common_lines),
    ("near duplicates", without_near_duplicates),
    ("source mixture", mixed_sources),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
