"""Document fingerprints that add up: a multiset hash over a text's paragraphs.

Each paragraph (line) is hashed to a wide vector, and a text's fingerprint is
the sum of its paragraphs' vectors, lane by lane, modulo a power of two.  The
order of paragraphs does not matter, and a paragraph is added to or taken out
of a fingerprint without reading the rest of the text.

A vector has two parts.  The identity lanes (64 bits each) are random bits of
the whole paragraph: they are equal for equal multisets of paragraphs and, but
for hash collisions, for no others.  The likeness lanes (32 bits each) count
the paragraph's overlapping runs of characters, each in one lane and with one
sign; the angle between two fingerprints' likeness lanes tells how much text
two documents share.  Their sums wrap only beyond two billion equal runs.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IDENTITY_LANES = 16
LIKENESS_LANES = 128
RUN = 12  # characters
# Multipliers of the rolling hash over 2, 4, 8 and all characters, and of its last mixing: any odd 64-bit numbers do.
STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
MIX = np.uint64(0xD6E8FEB86659FD93)


class Fingerprint:
    """A sum of paragraph vectors; ``+`` joins two texts' paragraphs, ``-`` takes one's out of the other."""

    def __init__(self, identity: np.ndarray, likeness: np.ndarray):
        self.identity, self.likeness = identity, likeness

    @classmethod
    def of(cls, paragraphs: Iterable[str]) -> Fingerprint:
        paragraphs = list(paragraphs)
        random = b"".join(hashlib.shake_128(p.encode()).digest(8 * IDENTITY_LANES) for p in paragraphs)
        identity = np.frombuffer(random, "<u8").reshape(-1, IDENTITY_LANES).sum(axis=0, dtype=np.uint64)
        return cls(identity, run_counts([p for p in paragraphs if p]))

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.identity + other.identity, self.likeness + other.likeness)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.identity - other.identity, self.likeness - other.likeness)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Fingerprint) and bytes(self) == bytes(other)

    def __hash__(self) -> int:
        return hash(bytes(self))

    def __bytes__(self) -> bytes:
        return self.identity.astype("<u8").tobytes() + self.likeness.astype("<u4").tobytes()

    def __str__(self) -> str:
        return base64.b64encode(bytes(self)).decode()

    def likeness_to(self, other: Fingerprint) -> float:
        """1 for equal fingerprints, else the cosine of the likeness lanes, from 0 to just under 1."""
        if self == other:
            return 1.0
        a, b = (x.likeness.astype(np.int32).astype(np.float64) for x in (self, other))
        size = np.sqrt((a @ a) * (b @ b))
        return float(min(max(a @ b / size, 0.0), 0.9999)) if size else 0.0


def run_counts(paragraphs: list[str]) -> np.ndarray:
    """Signed counts of the runs of RUN characters in each paragraph, its padded ends included."""
    if not paragraphs:
        return np.zeros(LIKENESS_LANES, np.uint32)
    gap = "\0" * (RUN - 1)  # so no run reaches from one paragraph into the next
    letters = np.frombuffer(gap.join(["", *paragraphs, ""]).encode("utf-32-le"), "<u4").astype(np.uint64)
    two = letters[:-1] * STEPS[0] + letters[1:]
    four = two[:-2] * STEPS[1] + two[2:]
    eight = four[:-4] * STEPS[2] + four[4:]
    runs = eight[:-4] * STEPS[3] + four[8:]
    runs = (runs ^ (runs >> np.uint64(29))) * MIX
    lanes = (runs >> np.uint64(56)).astype(np.int64)  # 7 bits for the lane, 1 for the sign
    counts = np.bincount(lanes, minlength=2 * LIKENESS_LANES)
    return (counts[0::2] - counts[1::2]).astype(np.uint32)


def fingerprint(text: str | None) -> Fingerprint:
    """The fingerprint of a text's lines; null reads as empty, which is one empty line."""
    return Fingerprint.of((text or "").split("\n"))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the following text's beginning, or all of it."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def beside_next(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Deal rows out so that each part holds a range of ids and, as a copy, the row that follows the range.

    Returns (id, text, place, copy): sorted within each part by descending id,
    the copy last.  The ranges come from quantiles of the ids; the driver sees
    one id for each range, never more.  Null ids count as the smallest.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), place.alias("place"))
    shares = [i / parts for i in range(1, parts)]
    ends = rows.agg(F.percentile_approx("place", shares, 100 * parts)).first()[0] or []
    ends = np.unique(np.array(ends, np.int64))

    def part_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(ends, ids.to_numpy()), pa.int32())

    part = F.arrow_udf(part_of, "int")(F.col("place"))
    firsts = sorted(
        (tuple(row) for row in rows.select("place").groupBy(part.alias("part")).agg(F.max("place")).collect()),
        reverse=True,
    )
    # The first row of each range is also needed at the end of the range before; that of the first, in the last.
    wanted = {first: before for (_, first), (before, _) in zip(firsts, firsts[-1:] + firsts[:-1], strict=True)}

    def parts_of(ids: pa.Array) -> pa.Array:
        own = np.searchsorted(ends, ids.to_numpy()).tolist()
        both = [
            [{"part": p, "copy": False}, *([{"part": wanted[i], "copy": True}] if i in wanted else [])]
            for i, p in zip(ids.to_pylist(), own, strict=True)
        ]
        return pa.array(both, pa.list_(pa.struct([("part", pa.int32()), ("copy", pa.bool_())])))

    to = F.arrow_udf(parts_of, "array<struct<part int, copy boolean>>")(F.col("place"))
    return (
        rows.withColumn("to", F.explode(to))
        .select("id", "text", "place", "to.copy", "to.part")
        .repartitionById(parts, F.col("part"))
        .sortWithinPartitions("part", "copy", F.desc("place"), "text")
    )


def compared_with_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and its edited text, and compare it with that and with the next document.

    Documents follow each other by descending id, the first after the last;
    rows that repeat an id follow each other by text.  Returns one row for each
    input row: id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next.  A null text reads as empty; a single document is
    its own next one; no rows give no rows.  Other columns are ignored.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    fields = [
        ("n_chars", pa.int64(), "long"),
        ("edited_sha256", pa.string(), "string"),
        ("fingerprint", pa.string(), "string"),
        ("edited_fingerprint", pa.string(), "string"),
        ("near_edited", pa.float64(), "double"),
        ("near_next", pa.float64(), "double"),
    ]

    def compare(text: str, own: Fingerprint, following: str, its: Fingerprint) -> tuple:
        changed = edited(text, following)
        new = fingerprint(changed)
        digest = hashlib.sha256(changed.encode()).hexdigest()
        return len(text), digest, str(own), str(new), own.likeness_to(new), own.likeness_to(its)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = None, None  # the last document, which waits for its next one
        for batch in batches:
            ids, rows = [], []
            columns = (batch.column(name).to_pylist() for name in ("id", "text", "copy", "part"))
            for i, text, copy, here in zip(*columns, strict=True):
                text = text or ""
                if here != part:
                    part, held = here, None
                if copy and held is None:
                    continue
                own = fingerprint(text)
                if held is not None:
                    ids.append(held[0])
                    rows.append(compare(*held[1:], text, own))
                held = None if copy else (i, text, own)
            if rows:
                arrays = [pa.array(ids, batch.schema.field("id").type)]
                arrays += [pa.array(values, type_) for values, (_, type_, _) in zip(zip(*rows), fields)]
                yield pa.RecordBatch.from_arrays(arrays, [id_column, *(name for name, _, _ in fields)])

    schema = f"`{id_column}` {kind}, " + ", ".join(f"{name} {ddl}" for name, _, ddl in fields)
    return beside_next(documents, id_column, text_column).mapInArrow(stream, schema)
