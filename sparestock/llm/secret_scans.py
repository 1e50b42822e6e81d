"""Finding credentials in every version of a text, scanning each content once.

Versions are addressed by the SHA-256 of their content (a blob).  A ledger in
Parquet holds, for each blob, the rule versions it was scanned with and what
they found.  A scan visits only pairs of blob and rule version that the ledger
lacks, and its findings are joined back to every path with that content.
Everything on the way is a built-in expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparestock.sources.tables import new_scratch_path, path_exists

_PARTS = "array<struct<gap:int,match:int,value:int,rule:string,turn:int>>"
_FOUND = "array<struct<rule:string,kind:string,spans:array<struct<first:int,end:int>>>>"


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret.

    Matches are taken from left to right without overlap.  Those whose
    ``group`` has fewer than ``least`` characters are then dropped.  A new
    ``version`` makes the ledger scan all content again.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


_NAME = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
# In the order in which findings at the same place are listed.  The last two need a
# run of characters that is long enough, so the pattern itself can ask for the length.
RULES = (
    Rule("assign", 1, _NAME, group=2, least=6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)


def match_lengths(text: Column, rule: Rule) -> Column:
    """The matches of a rule in order: the characters before each, its own, and those of the rule's group.

    The text after the last match comes as a part without a match.
    """
    sizes = lambda pieces: F.transform(pieces, F.length)
    found = lambda group: sizes(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group)))
    zipped = F.arrays_zip(
        sizes(F.split(text, rule.pattern, -1)).alias("gap"), found(0).alias("match"), found(rule.group).alias("value")
    )
    parts = F.transform(
        zipped, lambda part, turn: F.struct(part["gap"], part["match"], part["value"], F.lit(rule.key).alias("rule"), turn.alias("turn"))
    )
    return F.when(text.rlike(rule.pattern), parts.cast(_PARTS)).otherwise(F.array().cast(_PARTS))


def blob_id(text: Column) -> Column:
    """The address of a content; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _known(ledger: DataFrame) -> DataFrame:
    """One row per blob, whatever number of scans visited it."""
    return ledger.groupBy("blob").agg(
        F.array_distinct(F.flatten(F.collect_list("rules"))).alias("rules"),
        F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"),
    )


def scan_new_blobs(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the contents of ``versions`` (``text``) that the ledger at ``ledger_path`` lacks, and add them to it.

    Copies are reduced to one before and after the shuffle, so a content with
    very many paths is scanned once, in one row.  The places of matches are
    running sums of lengths over rows that stay where their content is, so the
    work grows with the matches of a text and not with their square.
    """
    spark = versions.sparkSession
    blobs = versions.select(blob_id(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    blobs = blobs.dropDuplicates(["blob"])
    due = F.array(*(F.lit(rule.key) for rule in rules))
    if path_exists(spark, ledger_path):
        seen = _known(spark.read.parquet(ledger_path)).select("blob", F.col("rules").alias("seen"))
        due = F.array_except(due, F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.join(seen, "blob", "left")
    blobs = blobs.withColumn("rules", due).where(F.size("rules") > 0)
    none = F.array().cast(_PARTS)
    parts = [F.when(F.array_contains("rules", rule.key), match_lengths(F.col("text"), rule)).otherwise(none) for rule in rules]
    matches = blobs.select("blob", "rules", F.concat(*parts).alias("parts")).select("blob", "rules", F.explode_outer("parts").alias("part"))
    so_far = Window.partitionBy("blob", "part.rule").orderBy("part.turn").rowsBetween(Window.unboundedPreceding, 0)
    length = F.coalesce("part.match", F.lit(0))
    end = F.sum(F.col("part.gap") + length).over(so_far).cast("int")
    placed = matches.select("blob", "rules", "part", F.struct((end - length).alias("first"), end.alias("end")).alias("span"))
    spans = lambda rule: F.when((F.col("part.rule") == rule.key) & (F.col("part.value") >= rule.least), F.col("span"))
    found = F.array(
        *(F.struct(F.lit(r.key).alias("rule"), F.lit(r.kind).alias("kind"), F.sort_array(F.collect_list(spans(r))).alias("spans")) for r in rules)
    )
    scanned = placed.groupBy("blob").agg(F.first("rules").alias("rules"), found.alias("found"))
    with_spans = F.filter("found", lambda one: F.size(one["spans"]) > 0).cast(_FOUND)
    scanned.select("blob", "rules", with_spans.alias("found")).write.mode("append").parquet(ledger_path)


def find_secrets(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions`` with ``secrets``: the findings of the given rule versions, by place and then by rule order.

    Scans what the ledger lacks first.  A null or empty text has an empty list.
    All columns stay, except one named ``secrets``, which is replaced.
    """
    scan_new_blobs(versions, ledger_path, rules)
    order = F.create_map(*(F.lit(x) for i, rule in enumerate(rules) for x in (rule.key, i)))
    current = F.filter("found", lambda one: one["rule"].isin([rule.key for rule in rules]))
    listed = lambda one: F.transform(
        one["spans"], lambda s: F.struct(s["first"].alias("first"), order[one["rule"]].alias("turn"), s["end"].alias("end"), one["kind"].alias("kind"))
    )
    ledger = versions.sparkSession.read.parquet(ledger_path).where(F.size("found") > 0)
    address = "blob of the text"
    findings = _known(ledger).select(F.col("blob").alias(address), F.sort_array(F.flatten(F.transform(current, listed))).alias("secrets"))
    none = F.array().cast("array<struct<first:int,turn:int,end:int,kind:string>>")
    joined = versions.drop("secrets").withColumn(address, blob_id(F.col("text"))).join(findings, address, "left")
    return joined.drop(address).withColumn("secrets", F.coalesce("secrets", none))


def new_ledger(versions: DataFrame) -> str:
    """A path in the shared folder for a ledger that starts empty."""
    return new_scratch_path(versions.sparkSession, "secret-ledger")
