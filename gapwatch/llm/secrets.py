"""Find credentials in versioned texts, scanning each distinct text once per rule version.

Every version of a file is content-addressed: its blob is the SHA-256 of its
text.  A ledger of Parquet files remembers which rule versions have been run
on which blobs and what each found.  A run adds only the pairs of blob and
rule version that the ledger lacks, then joins the findings of its own rule
versions back to every path that holds the blob; those of withdrawn or changed
rules stay in the ledger only.  Everything is DataFrame expressions.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm.texts import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a Java pattern, and how long the given group of a match must be.

    Raise ``version`` when a rule changes: all blobs are then scanned again for it.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule(
        "assign",
        1,
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("jwt", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)

SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"
FOUND = "array<struct<start:bigint,end:bigint,rule:string>>"  # as the ledger keeps them, by rule version
LEDGER = f"blob string, scanned array<string>, found {FOUND}"


def rule_key(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def spans(text: Column, rule: Rule) -> Column:
    """Where a rule matches: code points, end exclusive, leftmost matches that do not overlap.

    The text between matches comes from splitting at them, so both lists
    together give every position without searching again.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )
    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rule_key(rule)).alias("rule"))
        more = F.when(part["value"] >= rule.least, F.concat(so_far["found"], F.array(span))).otherwise(so_far["found"])
        return F.struct(end.alias("at"), more.alias("found"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(FOUND).alias("found"))
    found = F.aggregate(parts, start, step, lambda done: done["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(FOUND))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """A row for each scan of a blob: the rule versions run on it and what they found; empty for a new ledger."""
    try:
        return spark.read.schema(LEDGER).parquet(os.path.join(ledger, "blobs"))
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scanned_blobs(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(blob, scanned): which of these rule versions have been run on each blob."""
    own = F.array_intersect("scanned", F.array(*(F.lit(rule_key(rule)) for rule in rules)))
    runs = ledger.select("blob", own.alias("own")).filter(F.size("own") > 0)
    return runs.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("own"))).alias("scanned"))


def findings(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(blob, spans): what these rule versions found, by start, then by the rules' order; only blobs that hold something."""
    order = F.array(*(F.lit(rule_key(rule)) for rule in rules))
    own = ledger.select("blob", F.filter("found", lambda s: F.array_contains(order, s["rule"])).alias("own")).filter(F.size("own") > 0)
    joined = own.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("own"))).alias("own"))

    def span(s: Column) -> Column:
        rank = (F.array_position(order, s["rule"]) - 1).cast("int")
        return F.struct(s["start"].alias("start"), rank.alias("rank"), s["end"].alias("end"), F.substring_index(s["rule"], "@", 1).alias("kind"))

    return joined.select("blob", F.array_sort(F.transform("own", span)).cast(SPANS).alias("spans"))


def scan(
    versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, path_column: str = "path", text_column: str = "text"
) -> DataFrame:
    """Bring the ledger up to date with these texts and return each path's findings: path, blob, spans.

    One row for each input row; a null text is an empty one.  Only the given
    rules' own versions count, whatever others have found before.  ``spans`` are
    sorted by start, then by the rules' order.  ``ledger`` is a folder that all
    executors share; it is made if missing and only ever added to.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    paths = versions.select(F.col(path_column).alias("path"), F.sha2(text, 256).alias("blob"))
    wanted = F.array(*(F.lit(rule_key(rule)) for rule in rules))
    seen = scanned_blobs(read_ledger(spark, ledger), rules).select(F.col("blob").alias("seen"), "scanned")
    unseen = (
        paths.groupBy("blob")
        .agg(F.min("path").alias("at"))
        .join(seen, F.col("blob") == F.col("seen"), "left")
        .select("blob", "at", F.array_except(wanted, F.coalesce("scanned", F.array().cast("array<string>"))).alias("todo"))
        .filter(F.size("todo") > 0)
    )
    # One path stands for each blob, so that a text held by many paths is read at one of them.
    texts = versions.select(F.col(path_column).alias("path"), text.alias("text")).join(
        unseen, F.col("path").eqNullSafe(F.col("at")) & (F.sha2("text", 256) == F.col("blob"))
    )
    found = [
        F.when(F.array_contains("todo", rule_key(rule)), spans(F.col("text"), rule)).otherwise(F.array().cast(FOUND)) for rule in rules
    ]
    texts.select("blob", F.col("todo").alias("scanned"), F.concat(*found).cast(FOUND).alias("found")).write.mode(
        "append"
    ).parquet(os.path.join(ledger, "blobs"))
    # Most blobs hold nothing; written down, the others meet a much-copied blob's paths in a join that can be split.
    known = stored(spark, findings(read_ledger(spark, ledger), rules), "secret_findings")
    known = known.select(F.col("blob").alias("seen"), "spans")
    return paths.join(known, F.col("blob") == F.col("seen"), "left").select(
        "path", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    )


def secret_report(
    documents: DataFrame, ledger: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Count and locate each document's secrets.

    Returns one row for each input row: id, n_assign, n_access, n_hex,
    base_sha256 (of these three kinds' ``kind:start:end``, joined by commas)
    and spans (all kinds, joined likewise).  Null and empty texts have none.
    """
    base = ("assign", "access", "hex")
    found = scan(documents, ledger, path_column=id_column, text_column=text_column)

    def joined(some: Column) -> Column:
        written = F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(written, ",")

    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        F.col("path").alias(id_column),
        *(count(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
