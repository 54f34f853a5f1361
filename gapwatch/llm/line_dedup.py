"""Drop lines that an earlier document already has, across a whole corpus.

Lines are compared by a hash of their key: the line without white space at its
ends, A-Z in lower case.  The hashes, with document and positions, are dealt
out by range and sorted by hash, then document, so that one pass over each
part sees a line's first document first.  A very common line spreads over many
parts, since document ids take part in the ranges; only the line with which a
part begins may have started in an earlier part, and those few lines are
settled by their smallest document afterwards.

What comes back is not text but, for each document that loses lines, a
compressed bitmap of the lines it keeps.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.texts import BLANKS, measured, stored

DROPPED, UNSETTLED, FIRST = 0, 1, 2
ENDS = BLANKS.encode()


def keep_bitmap(dropped: list[int]) -> bytes:
    """A bit for each line, 1 for kept, up to the last dropped one; all later lines stay."""
    bits = np.ones(max(dropped) // 8 * 8 + 8, np.uint8)
    bits[dropped] = 0
    return zlib.compress(np.packbits(bits).tobytes())


def kept_lines(lines: list[str], bitmap: bytes | None) -> list[str]:
    """The lines that stay; no bitmap means all."""
    if not bitmap:
        return lines
    dropped = set(np.flatnonzero(np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)) == 0).tolist())
    return [line for i, line in enumerate(lines) if i not in dropped]


def line_keys(text: str, least: int) -> dict[bytes, list[int]]:
    """The positions of each line key of at least so many characters, by the key's hash."""
    found: dict[bytes, list[int]] = {}
    for i, line in enumerate(text.encode().split(b"\n")):
        key = line.strip(ENDS).lower()  # of bytes, lower() changes only A-Z
        if len(key) >= least and (len(key) >= 4 * least or len(key.decode()) >= least):
            found.setdefault(hashlib.blake2b(key, digest_size=16).digest(), []).append(i)
    return found


def first_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the rows of one sorted part that repeat a line of an earlier document.

    Rows of the part's opening line are passed on unsettled, and so is the
    first row of its last line, which the next part may continue.
    """
    opening = key = first = held = None
    schema = None
    for batch in batches:
        schema = batch.schema.append(pa.field("state", pa.int32()))
        states = []
        keys, documents = batch.column("key").to_pylist(), batch.column("document").to_pylist()
        for i, (now, document) in enumerate(zip(keys, documents, strict=True)):
            if opening is None:
                opening = now
            if now != key:
                key, first, held = now, document, batch.slice(i, 1)
            states.append(UNSETTLED if now == opening else DROPPED if document != first else None)
        marked = pa.RecordBatch.from_arrays([*batch.columns, pa.array(states, pa.int32())], schema=schema)
        yield marked.filter(marked.column("state").is_valid())
    if held is not None and key != opening:
        yield pa.RecordBatch.from_arrays([*held.columns, pa.array([FIRST], pa.int32())], schema=schema)


def repeated_lines(documents: DataFrame, least: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """A compressed keep bitmap for every document that loses lines: document, version, keep.

    A line whose key has at least ``least`` characters stays only in the
    document with the smallest id that holds it, there as often as it occurs.
    ``version`` is a hash of the text: rows that repeat an id are one document,
    whose texts may differ.  Rows with a null id lose nothing and take nothing.
    """
    spark = documents.sparkSession
    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("document"), F.xxhash64(text_column).alias("version"), F.col(text_column).alias("text")
    )

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, positions = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                by_key = line_keys(text or "", least)
                rows.extend([row] * len(by_key))
                found.extend(by_key)
                positions.extend(by_key.values())
            own = batch.select(["document", "version"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), *own.columns, pa.array(positions, pa.list_(pa.int32()))],
                ["key", "document", "version", "positions"],
            )

    columns = f"key binary, document {kind}, version long, positions array<int>"
    ranged = texts.mapInArrow(keys, columns).repartitionByRange("key", "document")
    ordered = ranged.sortWithinPartitions("key", "document", "version")
    marked = stored(spark, ordered.mapInArrow(first_occurrences, f"{columns}, state int"), "line_dedup")
    # At most two lines for each part are unsettled, so their first documents fit every task.
    firsts = marked.filter(F.col("state") != DROPPED).groupBy("key").agg(F.min("document").alias("first"))
    settled = marked.filter(F.col("state") == DROPPED)
    late = (
        marked.filter(F.col("state") == UNSETTLED)
        .join(F.broadcast(firsts), "key")
        .filter(F.col("document") > F.col("first"))
    )
    columns = ["document", "version", "positions"]
    lost = settled.select(*columns).union(late.select(*columns)).groupBy("document", "version")
    return lost.agg(F.flatten(F.collect_list("positions")).alias("dropped")).select(
        "document", "version", F.udf(keep_bitmap, "binary", useArrow=True)("dropped").alias("keep")
    )


def with_bitmaps(documents: DataFrame, bitmaps: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Each input row as struct ``row``, with the bitmap of the lines that its text keeps, null for all."""
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    same = (F.col(f"row.`{id_column}`") == F.col("document")) & (F.xxhash64(f"row.`{text_column}`") == F.col("version"))
    return rows.join(bitmaps, same, "left").select("row", "keep")


def deduplicated(documents: DataFrame, least: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The same rows and columns with the repeated lines taken out of the texts; a null text stays null."""
    bitmaps = repeated_lines(documents, least, id_column, text_column)
    short = F.arrow_udf(_kept_texts, "string")(F.col(f"row.`{text_column}`"), F.col("keep"))
    rows = with_bitmaps(documents, bitmaps, id_column, text_column)
    text = F.when(F.col("keep").isNull(), F.col(f"row.`{text_column}`")).otherwise(short)
    return rows.select(*(text.alias(c) if c == text_column else F.col(f"row.`{c}`").alias(c) for c in documents.columns))


def _kept_texts(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    pairs = zip(texts.to_pylist(), bitmaps.to_pylist(), strict=True)
    return pa.array([text and "\n".join(kept_lines(text.split("\n"), bitmap)) for text, bitmap in pairs], pa.string())


def line_report(documents: DataFrame, least: int = 10, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What the line dedup does to every document: id, n_lines (before), n_dropped, kept_sha256 (of the kept text).

    One row for each input row.  A null or empty text is one empty line.
    Other columns are ignored; an empty table gives no rows.
    """
    documents = documents.select(id_column, text_column)

    def report(text: str, bitmap: bytes | str) -> tuple:
        lines = text.split("\n")
        kept = kept_lines(lines, bitmap or None)
        return len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()

    fields = {"n_lines": "long", "n_dropped": "long", "kept_sha256": "string"}
    made = measured(report, fields, f"row.`{text_column}`", "keep")
    rows = with_bitmaps(documents, repeated_lines(documents, least, id_column, text_column), id_column, text_column)
    return rows.select(F.col(f"row.`{id_column}`").alias(id_column), made.alias("made")).select(id_column, "made.*")
