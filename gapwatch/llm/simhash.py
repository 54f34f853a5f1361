"""Near-duplicate documents by SimHash: 64-bit fingerprints linked at a few differing bits.

Candidates come from the pigeonring principle.  Cut two fingerprints into m
segments on a ring.  If they differ in at most t bits, then from some segment
on every chain of l segments differs in at most l*t/m bits.  The first
segments of such a chain are therefore equal, and of the next ones at most one
differs: these make a long join key.  What shares a key must then pass the
chain's budgets and the full bit distance.

Equal fingerprints are one node from the start, so copies cost one row each.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwatch.llm.texts import measured, stored

BITS = 64
SEED = 42
HASHES_AT_ONCE = 1 << 16


def simhash(text: str, shingle: int = 3) -> int:
    """A signed 64-bit number: a bit is 1 if it is set in over half of the shingles' hashes.

    Shingles are runs of ``shingle`` words, repeats included, A-Z in lower
    case, joined by blanks; a text with fewer words is one shingle, and one
    without words has fingerprint 0.
    """
    words = text.encode().lower().split()  # of bytes: A-Z only, at a blank and the control characters 9 to 13
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, SEED) for run in runs), ">u8")
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[i : i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle: int, id_column: str, text_column: str) -> DataFrame:
    """Every row's fingerprint, as (id, bits), written once and read back: it costs a pass over all texts."""
    bits = measured(lambda text: (simhash(text, shingle),), {"bits": "long"}, text_column)
    rows = documents.select(F.col(id_column).alias("id"), bits.alias("made")).select("id", "made.bits")
    return stored(documents.sparkSession, rows, "simhash")


def budgets(distance: int, segments: int) -> list[int]:
    """The most bits in which the first 1, 2, ... segments of a chain may differ."""
    return [length * distance // segments for length in range(1, segments + 1)]


def chain_keys(bits: Column, distance: int, segments: int) -> Column:
    """Join keys, an array of (start, left_out, ring, key): two fingerprints within the distance share one at least.

    ``ring`` is the fingerprint turned so that the chain's first segment leads.
    The key holds the segments that must be equal and all but one of those
    that may differ by one bit in total.
    """
    width, most = BITS // segments, budgets(distance, segments)
    equal, loose = most.count(0), most.count(1)

    def mask(some: list[int]) -> int:
        bits = sum(((1 << width) - 1) << (BITS - width * (i + 1)) for i in some)
        return bits - (1 << BITS) if bits >> (BITS - 1) else bits

    keys = []
    for start in range(segments):
        turn = start * width
        ring = F.shiftleft(bits, turn).bitwiseOR(F.shiftrightunsigned(bits, BITS - turn)) if turn else bits
        for left_out in range(equal, equal + max(loose, 1)):
            used = [i for i in range(equal + loose) if i != left_out]
            parts = (F.lit(start), F.lit(left_out), ring, ring.bitwiseAND(F.lit(mask(used)).cast("long")))
            keys.append(F.struct(*(p.alias(n) for p, n in zip(parts, ("start", "left_out", "ring", "key"), strict=True))))
    return F.array(*keys)


def links(nodes: DataFrame, distance: int, segments: int = 8) -> DataFrame:
    """Pairs (node, other), other < node, of distinct fingerprints that differ in at most ``distance`` bits.

    ``nodes`` has columns node and bits.  A pair may come more than once.
    """
    if BITS % segments or not 0 <= distance < segments:
        raise ValueError("segments must divide 64 and be more than the distance")
    width = BITS // segments
    rows = nodes.select("node", F.explode(chain_keys(F.col("bits"), distance, segments)).alias("k")).select("node", "k.*")
    left, right = rows.alias("a"), rows.alias("b")
    apart = F.col("a.ring").bitwiseXOR(F.col("b.ring"))
    near = F.col("a.node") > F.col("b.node")
    for name in ("start", "left_out", "key"):
        near &= F.col(f"a.{name}") == F.col(f"b.{name}")
    for length, most in enumerate(budgets(distance, segments), 1):
        near &= F.bit_count(F.shiftrightunsigned(apart, BITS - width * length) if length < segments else apart) <= most
    # Each fingerprint has many keys: were they broadcast for their small files, all would pass through the driver.
    return left.join(right.hint("merge"), near).select(F.col("a.node").alias("node"), F.col("b.node").alias("other"))


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: (node, root), for nodes other than the roots.

    Alternating stars: each round ties a node's neighbours to its smallest
    one, first those above it, then those below, until nothing changes.  The
    rounds grow with the logarithm of the longest chain.  Minima are taken
    before rows meet, so a hub's edges are never gathered in one place.
    """
    spark = edges.sparkSession

    def joined_to_least(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("node").agg(F.min("other").alias("least")).withColumnRenamed("node", "its")
        return pairs.join(least.hint("merge"), F.col("node") == F.col("its"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())

    edges = stored(spark, edges.distinct(), "components")
    before, now = None, state(edges)
    while now != before:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        least = F.least("node", "least")
        above = joined_to_least(both).filter(F.col("other") > F.col("node"))
        edges = above.select(F.col("other").alias("node"), least.alias("other")).distinct()
        below = joined_to_least(edges)
        moved = below.filter(F.col("other") != F.col("least")).select(F.col("other").alias("node"), F.col("least").alias("other"))
        edges = stored(spark, below.select("node", F.col("least").alias("other")).union(moved).distinct(), "components")
        before, now = now, state(edges)
    return edges.select("node", F.col("other").alias("root"))


def near_duplicates(
    documents: DataFrame, shingle: int = 3, distance: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row for each input row: id, fingerprint (16 hex digits),
    component_id: the smallest id in its group, its own if it is alone.
    Null and wordless texts have fingerprint 0 and are linked like any other.
    Rows with a null id belong to groups but never name one; a group of only
    such rows has a null component_id.
    """
    prints = fingerprints(documents, shingle, id_column, text_column)
    nodes = prints.groupBy("bits").agg(F.min("id").alias("node"))
    roots = components(links(nodes.filter(F.col("node").isNotNull()), distance)).withColumnRenamed("node", "linked")
    # Written down, a group meets the rows of a much-copied fingerprint in a join that can be split.
    groups = nodes.join(roots.hint("merge"), F.col("node") == F.col("linked"), "left").select(
        F.col("bits").alias("its_bits"), F.coalesce("root", "node").alias("component_id")
    )
    groups = stored(documents.sparkSession, groups, "simhash_groups")
    return prints.join(groups.hint("merge"), F.col("bits") == F.col("its_bits"), "left").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(
    documents: DataFrame, shingle: int = 3, distance: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The rows without near duplicates of a document with a smaller id, unchanged.

    Rows that repeat an id are one document and stay or go together; rows with
    a null id stay.
    """
    groups = near_duplicates(documents, shingle, distance, id_column, text_column)
    extra = groups.filter(F.col(id_column) > F.col("component_id")).select(F.col(id_column).alias("id")).distinct()
    rows = documents.select(F.struct(*documents.columns).alias("row"))
    return rows.join(extra, F.col(f"row.`{id_column}`") == F.col("id"), "left_anti").select("row.*")
