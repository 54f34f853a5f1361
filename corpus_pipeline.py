"""From raw documents to encoded training text, in stages that each write what they keep.

The quality rules drop junk, line dedup takes repeated lines out, SimHash
leaves one document of each group of near copies, the mixture reduces toxic
text to its target weight, and the last stage encodes what is left.  Between
stages the documents are Parquet files in the shared folder, so a stage starts
from data that no lost executor can take away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwatch.llm import jobs, line_dedup, mixing, pieces, quality_rules, simhash
from gapwatch.llm.texts import read_table, stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, their source taken as the host."""
    return quality_rules.accepted(docs, host_column="source")


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents without the lines that an earlier one has; n_chars follows the text."""
    return jobs.with_lengths(line_dedup.deduplicated(docs, least=10))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: shingles of three words, three bits."""
    return simhash.one_of_each_group(docs, shingle=3, distance=3)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mixture wants it; domains are learned from the corpus as it was at first."""
    model = mixing.train(read_table(spark, folder, "documents"), jobs.labelled_domains(spark, folder), tuple(jobs.MIXTURE))
    return mixing.mixed(docs, model, jobs.MIXTURE)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document: doc_id, ids (joined by commas), n_tokens, decoded."""
    return pieces.encoded(docs, jobs.vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_copies),
    ("mixture", mixture),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), f"pipeline/{name.replace(' ', '_')}")
    return docs
