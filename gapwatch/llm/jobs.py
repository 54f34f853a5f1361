"""Runnable jobs over a corpus folder: each takes (spark, folder) and returns its whole result.

The folder holds ``documents.parquet`` (doc_id, text, lang, source, n_chars).
Vocabulary files come from the folder named by the environment variable
TOKENIZER_DIR, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapwatch.llm import (
    exact_dedup,
    fingerprints,
    line_dedup,
    main_text,
    mixing,
    pieces,
    quality_rules,
    secrets,
    simhash,
    source_divergence,
    token_counts,
    toxicity,
)
from gapwatch.llm.texts import read_table
from gapwatch.workspace import run_folder


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document; pass a ledger folder to scan only what earlier runs have not."""
    return secrets.secret_report(read_table(spark, folder, "documents"), ledger or run_folder(spark, "secrets"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Additive fingerprints of every document and of an edited copy, compared with each other and the next document."""
    return fingerprints.compared_with_edits(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHashes over three-word shingles are linked at three bits or fewer."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, distance=3)


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to earlier ones, and a digest of what stays."""
    return line_dedup.line_report(read_table(spark, folder, "documents"), least=10)


def document_token_counts(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Tokens of every document under a byte-level BPE vocabulary."""
    file = vocabulary_file or vocabulary("byte_bpe_50k.json")
    return token_counts.token_counts(read_table(spark, folder, "documents"), file, limit=1024)


def document_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as digests."""
    return pieces.piece_digests(read_table(spark, folder, "documents"), model_file or vocabulary("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules' measures and verdict for every document, its source taken as the host."""
    return quality_rules.judged(read_table(spark, folder, "documents"), host_column="source")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is held out to judge it by."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(documents, read_table(spark, folder, "labels").filter(~held_out))
    scores = toxicity.toxicity_scores(documents, model, threshold=0.3)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted", "n_passages")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page of ``pages.parquet`` (page_id, url, html)."""
    return main_text.main_texts(read_table(spark, folder, "pages"))


#: Shares of tokens in the training mixture.
MIXTURE = {"clean": 0.88, "poor": 0.10, "toxic": 0.02}


def labelled_domains(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled table (doc_id, quality, toxic) as domains: toxic, else poor or clean by quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    return read_table(spark, folder, "labels").select("doc_id", domain.alias("domain"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document goes into a mixture of mostly clean text."""
    return mixing.mixture_rates(read_table(spark, folder, "documents"), labelled_domains(spark, folder), MIXTURE)


def with_lengths(documents: DataFrame) -> DataFrame:
    """The same rows with n_chars, if there is such a column, counted anew."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def document_duplicates(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """Which document each text stays with; pass an index folder to hold the documents against earlier deliveries."""
    return exact_dedup.duplicate_report(read_table(spark, folder, "documents"), index or run_folder(spark, "digest_index"))


def document_source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ from each other, and the words typical of each."""
    return source_divergence.source_divergences(read_table(spark, folder, "documents"))
