"""How far the sources of a corpus differ in their words, language by language.

A language's sources are compared by the share that each word has among their
words, smoothed, with the triangular discrimination (p - q)^2 / (p + q), all in
whole numbers.

Each partition folds whole documents into stripes: for a language and a word, in
how many documents it occurs and how often in each source.  Stripes are let go
whenever they hold enough text, and are merged by key after one sort.  A
merged stripe has all there is to know about a word, so a batch of them emits its
part of every divergence without meeting other words.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.llm.texts import stored

#: What each byte of a text counts as: A to Z in lower case, characters beyond ASCII as they are, others as a space.
LETTERS = bytes(byte if byte > 127 else ord(chr(byte).lower()) if chr(byte).isalpha() else ord(" ") for byte in range(256))
#: Text that a task folds into stripes at once.
HELD_BYTES = 16 << 20
#: Counts that a task compares at once.
CELLS = 400_000
ROWS = 5_000
#: Shares of a group's words are whole numbers out of so many.
SCALE = 1_000_000_000

STRIPE = pa.schema(
    [("lang", pa.string()), ("term", pa.string()), ("documents", pa.int64()), ("sources", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))]
)
STRIPE_DDL = "lang string, term string, documents long, sources array<string>, counts array<long>"
PART_DDL = "lang string, source string, part string, item string, value long"


def batch_of(lang, term, documents, starts, sources, counts) -> pa.RecordBatch:
    """Stripes as a batch: one row for each term, whose cells begin in ``sources`` and ``counts`` at its start."""
    starts = pa.array(starts, pa.int32())
    listed = [pa.ListArray.from_arrays(starts, cells) for cells in (sources, counts)]
    return pa.RecordBatch.from_arrays([lang, term, documents, *listed], schema=STRIPE)


def folded(documents: list[tuple[str, str, bytes]]) -> Iterator[pa.RecordBatch]:
    """The stripes of whole documents (lang, source, text), all counted at once.

    Words are hashed to numbers; the last number is the empty term, which every document has no times.
    """
    langs, sources = (pa.array(column, pa.string()).dictionary_encode() for column in list(zip(*documents, strict=True))[:2])
    texts = [text for *_, text in documents]
    marks = np.frombuffer(b" ".join([b"", *texts, b""]).translate(LETTERS), np.uint8)
    letter = marks != ord(" ")
    starts, ends = (np.flatnonzero(letter[1:] != letter[:-1]) + 1).reshape(-1, 2).T
    begins = np.cumsum([0, *(len(text) + 1 for text in texts)])
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    found = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(marks[letter])])
    found = found.dictionary_encode()
    size, everyone = len(found.dictionary) + 1, np.arange(len(documents))

    # How often each document has each word; then the documents and sources of each (lang, word).
    holder = np.repeat(everyone, np.diff(np.searchsorted(starts, begins)))
    pairs, times = np.unique(holder * size + found.indices.to_numpy(), return_counts=True)
    holder, word = np.concatenate([pairs // size, everyone]), np.concatenate([pairs % size, np.full(len(documents), size - 1)])
    stripe = langs.indices.to_numpy()[holder].astype(np.int64) * size + word
    cells, place = np.unique(stripe * len(sources.dictionary) + sources.indices.to_numpy()[holder], return_inverse=True)
    counts = np.bincount(place, np.concatenate([times, np.zeros(len(documents))])).astype(np.int64)
    stripes, firsts = np.unique(cells // len(sources.dictionary), return_index=True)
    held_by = np.add.reduceat(np.bincount(place), firsts)
    firsts = np.append(firsts, len(cells))

    terms = pa.concat_arrays([found.dictionary, pa.array([b""], pa.large_binary())]).cast(pa.large_string()).cast(pa.string())
    for at in range(0, len(stripes), ROWS):
        own, bounds = stripes[at : at + ROWS], firsts[at : at + ROWS + 1]
        within = slice(bounds[0], bounds[-1])
        names = sources.dictionary.take(pa.array(cells[within] % len(sources.dictionary)))
        lang, term = langs.dictionary.take(pa.array(own // size)), terms.take(pa.array(own % size))
        yield batch_of(lang, term, pa.array(held_by[at : at + ROWS]), bounds - bounds[0], names, pa.array(counts[within]))


def fold(held_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stripes of whole documents (lang, source, text); the empty term says which sources a language has."""

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, in_hand = [], 0
        for batch in batches:
            for at in range(batch.num_rows):
                documents.append(tuple(column[at].as_py() for column in batch.columns))
                in_hand += len(documents[-1][-1]) + 1
                if in_hand > held_bytes:
                    yield from folded(documents)
                    documents, in_hand = [], 0
        if documents:
            yield from folded(documents)

    return stripes


def merged_runs(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Rows of the same language and term, which lie together, as one row each."""
    lang, term, documents, sources, counts = rows.columns
    changes = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1]))
    firsts = np.concatenate([[0], np.flatnonzero(changes.to_numpy(zero_copy_only=False)) + 1])
    run = np.zeros(len(lang), np.int64)
    run[firsts[1:]] = 1
    names = sources.flatten().dictionary_encode()
    cells = np.repeat(np.cumsum(run), pc.list_value_length(sources).to_numpy()) * len(names.dictionary) + names.indices.to_numpy()
    distinct, place = np.unique(cells, return_inverse=True)
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, place, counts.flatten().to_numpy())
    starts = np.searchsorted(distinct, np.arange(len(firsts) + 1) * len(names.dictionary))
    held_by = names.dictionary.take(pa.array(distinct % len(names.dictionary)))
    return batch_of(lang.take(firsts), term.take(firsts), pa.array(np.add.reduceat(documents.to_numpy(), firsts)), starts, held_by, pa.array(sums))


def merge(least_documents: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One stripe for each term that enough documents have, from stripes sorted by language and term."""

    def kept(rows: pa.RecordBatch) -> pa.RecordBatch:
        return rows.filter(pc.or_(pc.greater_equal(rows["documents"], least_documents), pc.equal(rows["term"], "")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # it may go on in the next batch
        for batch in batches:
            if batch.num_rows:
                batch = pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(batch.columns, STRIPE, strict=True)], schema=STRIPE)
                merged = merged_runs(pa.concat_batches([last, batch]) if last is not None else batch)
                last = merged.slice(merged.num_rows - 1)
                yield kept(merged.slice(0, merged.num_rows - 1))
        if last is not None:
            yield kept(last)

    return run


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 2) / (total + 2 * terms)), three digits at a time so that nothing overflows."""
    rest, whole = counts + 2, total + 2 * terms
    share = np.zeros_like(rest)
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // whole, rest % whole
    return share + 1


def discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def diverge(top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each batch's part of the divergences, from stripes with their language's sources, totals and number of terms."""

    def parts(lang: str, rows: list[tuple]) -> Iterator[tuple[str, str, str, str, int]]:
        sources, totals, terms = rows[0][3], np.array(rows[0][4], np.int64), rows[0][5]
        place = {source: i for i, source in enumerate(sources)}
        counts = np.zeros((len(rows), len(sources)), np.int64)
        for row, (_, own, own_counts, *_) in enumerate(rows):
            counts[row, [place[source] for source in own]] = own_counts
        p = shares(counts, totals, terms)
        q = shares(counts.sum(1), totals.sum(), terms)
        for i, source in enumerate(sources):
            apart = discrimination(p[:, i + 1 :], p[:, i : i + 1]).sum(0).tolist()
            for other, value in zip(sources[i + 1 :], apart, strict=True):
                yield lang, source, "pair", other, value
                yield lang, other, "pair", source, value
            typical = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q))
            values = discrimination(p[typical, i], q[typical]).tolist()
            best = heapq.nsmallest(top, ((-value, rows[row][0]) for row, value in zip(typical.tolist(), values, strict=True)))
            for value, term in best:
                yield lang, source, "term", term, -value

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[tuple]] = {}
            for lang, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                by_lang.setdefault(lang, []).append(tuple(row))
            found = []
            for lang, rows in by_lang.items():
                step = max(1, CELLS // len(rows[0][3]))
                for start in range(0, len(rows), step):
                    found.extend(parts(lang, rows[start : start + step]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], ["lang", "source", "part", "item", "value"])

    return run


def source_divergences(
    documents: DataFrame,
    least_documents: int = 10,
    top: int = 10,
    lang_column: str = "lang",
    source_column: str = "source",
    text_column: str = "text",
    held_bytes: int = HELD_BYTES,
) -> DataFrame:
    """Compare the sources of each language with each other and with the whole language.

    Words count if ``least_documents`` documents of their language have them.
    Returns lang, source, part, item, value and rank (from 1, by value, then
    item).  Part ``pair`` has a row for each other source of the language; part
    ``term`` has the ``top`` words that a source uses more than its language does.
    Null languages, sources and texts are empty strings; a source without
    words still is compared; an empty table gives no rows.  ``held_bytes``
    bounds the text that a task folds at once, whole documents at least, and
    changes no result.
    """
    spark = documents.sparkSession
    name = lambda column: F.coalesce(F.col(column), F.lit(""))
    rows = documents.select(name(lang_column).alias("lang"), name(source_column).alias("source"), name(text_column).cast("binary").alias("text"))
    stripes = rows.mapInArrow(fold(held_bytes), STRIPE_DDL)
    merged = stripes.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(merge(least_documents), STRIPE_DDL)
    merged = stored(spark, merged, "source_divergence")
    words = merged.filter("term <> ''")

    # One row for each language, as long as it has sources: their names and numbers of words.
    counts = merged.select("lang", (F.col("term") != "").cast("long").alias("terms"), F.explode(F.arrays_zip("sources", "counts")).alias("cell"))
    per_source = counts.groupBy("lang", F.col("cell.sources").alias("source")).agg(F.sum("cell.counts").alias("total"))
    per_lang = per_source.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("all"))
    terms = merged.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms"))
    langs = stored(
        spark,
        per_lang.join(terms, "lang").select("lang", F.col("all.source").alias("all_sources"), F.col("all.total").alias("totals"), "terms"),
        "source_divergence",
    )
    emitted = words.join(langs, "lang").select("lang", "term", "sources", "counts", "all_sources", "totals", "terms")
    emitted = emitted.mapInArrow(diverge(top), PART_DDL)

    # Every pair of sources has a row, whatever words there are.
    pairs = langs.select("lang", F.explode("all_sources").alias("source"), "all_sources")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), F.explode("all_sources").alias("item"), F.lit(0).cast("long").alias("value"))
    parts = emitted.union(pairs.filter("source <> item")).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranks = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = parts.withColumn("rank", F.row_number().over(ranks))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top))
