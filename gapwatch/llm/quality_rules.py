"""Quality rules whose verdict also weighs the host a document comes from.

Each text is measured once: words, symbols, repeated lines, repeated word
runs.  A document that breaks a base rule goes.  Beyond that, the failures of
all rules are summed by host; a host's failure rate is shrunk towards the
others' with a beta prior that is itself estimated from all hosts, so that a
host with two bad pages out of three is not judged as one with two thousand
out of three thousand.  Documents of hosts that fail too often go with them,
and so do documents that break one of the finer rules.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.texts import BLANKS, measured, stored

SYMBOLS = b"#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED = 50  # words of a repeated run, per 100 words
MOST_SYMBOLS = 20  # symbols per 100 words
MOST_REPEATED_LINES = 30  # per 100 lines with a word
#: Share of a host's documents that may fail, after shrinking.
HOST_LIMIT = 0.5

MEASURES = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "rule_failed": "boolean",
}


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice, the first time included."""
    if len(words) < 4:
        return 0
    one = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = (one[:-2] * np.uint64(0x9E3779B97F4A7C15) + one[1:-1]) * np.uint64(0xD6E8FEB86659FD93) + one[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    # Equal hashes only point to the windows that are then compared word by word.
    maybe = np.unique(np.concatenate([order[1:][same], order[:-1][same]])).tolist()
    found = Counter(tuple(words[i : i + 3]) for i in maybe)
    inside = np.zeros(len(words), bool)
    for i in maybe:
        if found[tuple(words[i : i + 3])] > 1:
            inside[i : i + 3] = True
    return int(inside.sum())


def measures(text: str) -> tuple:
    """What the rules look at, and whether the text breaks a base rule or any rule (see MEASURES)."""
    raw = text.encode()
    words = raw.split()  # of bytes: at a blank and the control characters 9 to 13
    n_words = len(words)
    word_chars = len(text) - (len(raw) - len(raw.translate(None, BLANKS.encode())))
    n_symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n_dup_lines = len(lines) - len(set(lines))
    n_repeat_words = repeated_words(words)
    base = n_words < FEWEST_WORDS or 100 * n_repeat_words > MOST_REPEATED * n_words
    rule = 100 * n_symbols > MOST_SYMBOLS * n_words or 100 * n_dup_lines > MOST_REPEATED_LINES * len(lines)
    return n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base, base or rule


def host_rates(failures: DataFrame) -> DataFrame:
    """Each host's shrunken failure rate: host, documents, failed, rate.

    ``failures`` has columns host and failed (boolean).  The beta prior's mean
    is the mean rate of all hosts and its strength follows from how much their
    rates differ beyond chance (method of moments).  With one host, or hosts
    that differ no more than by chance, rates shrink almost fully to the mean.
    """
    hosts = failures.groupBy("host").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.col("failed").cast("long")).alias("failed")
    )
    raw = F.col("failed") / F.col("documents")
    moments = hosts.agg(
        F.avg(raw).alias("mean"), F.var_pop(raw).alias("spread"), F.avg(1 / F.col("documents")).alias("per_document")
    )
    chance = F.col("mean") * (1 - F.col("mean"))
    beyond = F.greatest(F.col("spread") - chance * F.col("per_document"), chance * 1e-4)
    strength = F.when(chance > 0, F.greatest(chance / beyond - 1, F.lit(1.0))).otherwise(1.0)
    prior = moments.select("mean", strength.alias("strength"))  # one row
    rate = (F.col("failed") + F.col("mean") * F.col("strength")) / (F.col("documents") + F.col("strength"))
    return hosts.join(F.broadcast(prior)).select("host", "documents", "failed", rate.alias("rate"))


def judged(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """The rules' measures and verdict for every document.

    Returns one row for each input row: id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, rule_failed, host_rate, kept.
    A null text has no words and fails; documents without a host (null) are
    judged together as one host.  Other columns are ignored.
    """
    rows = documents.select(
        F.col(id_column), F.col(host_column).alias("host"), measured(measures, MEASURES, text_column).alias("made")
    ).select(id_column, "host", "made.*")
    rows = stored(documents.sparkSession, rows, "quality_rules")
    hosts = host_rates(rows.select("host", F.col("rule_failed").alias("failed"))).select("host", "rate")
    hosts = hosts.withColumnRenamed("host", "its_host")
    kept = ~F.col("rule_failed") & (F.col("rate") <= HOST_LIMIT)
    return rows.join(hosts, F.col("host").eqNullSafe(F.col("its_host")), "left").select(
        id_column, *MEASURES, F.col("rate").alias("host_rate"), kept.alias("kept")
    )


def accepted(documents: DataFrame, text_column: str = "text", host_column: str = "source") -> DataFrame:
    """The rows that the rules keep, unchanged.

    Hosts are judged from all rows first; then each text is measured where it
    lies, so that no text is moved for a verdict.
    """
    made = measured(measures, MEASURES, text_column)
    seen = documents.select(F.col(host_column).alias("host"), made.alias("made"))
    failures = seen.select("host", F.col("made.rule_failed").alias("failed"))
    bad = host_rates(failures).filter(F.col("rate") > HOST_LIMIT).select("host")
    bad = stored(documents.sparkSession, bad, "quality_hosts")
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    mine = F.col(f"row.`{host_column}`").eqNullSafe(F.col("host"))
    kept = rows.join(bad, mine, "left_anti").filter(~measured(measures, MEASURES, f"row.`{text_column}`")["rule_failed"])
    return kept.select("row.*")
