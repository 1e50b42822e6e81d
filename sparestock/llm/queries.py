"""Jobs over the stored text tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparestock.llm.collocations import collocations
from sparestock.llm.common_lines import drop_common_lines
from sparestock.llm.fingerprints import compare_with_edits
from sparestock.llm.mixing import mix_sources
from sparestock.llm.near_duplicates import near_duplicates
from sparestock.llm.packing import pack, token_pieces
from sparestock.llm.passage_model import learn_quality, score_quality
from sparestock.llm.quality_rules import apply_cascade, base_failed, default_rules, measure_texts, sample_rows
from sparestock.llm.secret_scans import find_secrets, new_ledger
from sparestock.llm.sentencepiece_codec import read_model, round_trip
from sparestock.llm.source_audit import audit_sources
from sparestock.llm.tables import read
from sparestock.llm.toxicity import learn_severity, rate_toxicity
from sparestock.llm.warc import mark_revisits, read_archives, write_archives
from sparestock.sources.tables import new_scratch_path


def near_duplicate_documents(spark: SparkSession, location: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document stands for its group."""
    return near_duplicates(read(spark, location, "documents"))


def documents_without_common_lines(spark: SparkSession, location: str) -> DataFrame:
    """How many lines each document loses because ten documents or more share them, and what is left."""
    left = drop_common_lines(read(spark, location, "documents"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document go into a mixture with target weights for the sources."""
    return mix_sources(read(spark, location, "documents"))


def encoded_documents(spark: SparkSession, location: str) -> DataFrame:
    """The token ids of every document, and whether decoding them gives the text back."""
    coded = round_trip(read(spark, location, "documents").select("doc_id", "text"), read_model())
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), same.alias("restored"), "token_ids")


def toxic_documents(spark: SparkSession, location: str) -> DataFrame:
    """The expected severity of toxic language in every document, and whether that makes it toxic."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    return rate_toxicity(docs, learn_severity(docs, read(spark, location, "labels"))).drop("text")


def secrets_in_documents(spark: SparkSession, location: str) -> DataFrame:
    """The places of credentials in every document, and how many there are of each kind."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    found = find_secrets(docs, new_ledger(docs))
    places = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    kinds = [count(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *kinds, F.sha2(places, 256).alias("base_sha256"), places.alias("spans"))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write all web pages to compressed archives and list what their records hold."""
    folder = new_scratch_path(spark, "warc")
    archives = write_archives(mark_revisits(read(spark, location, "pages")), folder)
    return read_archives(archives, folder).drop("url", "html", "record_id", "refers_to_record")


def documents_by_quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """What the quality rules measure in every document, and whether they keep it."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    judged = apply_cascade(measure_texts(docs), default_rules(), measure_texts(sample_rows(docs)))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = ~base_failed() & F.col("rejected_by").isNull()
    return judged.select("doc_id", *measures, base_failed().alias("base_failed"), kept.alias("kept"))


def documents_by_quality_model(spark: SparkSession, location: str) -> DataFrame:
    """The quality score of every document, from a model that never saw a quarter of the labels."""
    docs = read(spark, location, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = learn_quality(docs, read(spark, location, "labels").where(~held_out))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, location: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, compared with each other and the next document."""
    return compare_with_edits(read(spark, location, "documents"))


def phrases_by_language(spark: SparkSession, location: str) -> DataFrame:
    """The phrases of two or three words that belong together most, for each language."""
    return collocations(read(spark, location, "documents"))


def source_differences(spark: SparkSession, location: str) -> DataFrame:
    """How far each source's vocabulary is from every other one's, and which terms it uses most for its language."""
    return audit_sources(read(spark, location, "documents"))


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Where each document, or piece of a long one, lies in training sequences of 2048 tokens."""
    pieces = token_pieces(read(spark, location, "documents"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
