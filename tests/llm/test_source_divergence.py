"""Divergences of sources against a plain count with Python's own whole numbers."""

import random
import re
from collections import Counter

import pytest

from gapwatch.llm import source_divergence as sd

SCHEMA = "doc_id long, text string, lang string, source string, term string, value int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least=10, top=10):
    documents, counts = {}, {}
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = Counter(w.translate(LOWER) for w in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or ""))
        documents.setdefault(lang, Counter()).update(set(words))
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(words)
    out = []
    for lang, sources in counts.items():
        kept = [w for w, n in documents[lang].items() if n >= least]

        def share(group):
            total = sum(group[w] for w in kept)
            return {w: 1 + 10**9 * (group[w] + 2) // (total + 2 * len(kept)) for w in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        shares = {source: share(group) for source, group in sources.items()}
        whole = share(sum(sources.values(), Counter()))
        for source, p in shares.items():
            pairs = [(-sum(f(p[w], q[w]) for w in kept), other) for other, q in shares.items() if other != source]
            terms = [(-f(p[w], whole[w]), w) for w in kept if sources[source][w] and p[w] > whole[w]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(out)


def measured(spark, rows, **settings):
    table = spark.createDataFrame([(i, *row, "x", 1) for i, row in enumerate(rows)], SCHEMA).repartition(5)
    return sorted(map(tuple, sd.source_divergences(table, **settings).collect()))


@pytest.mark.parametrize("held_bytes", [20, 16 << 20])
def test_equals_the_plain_count(spark, held_bytes):
    """Also when stripes are let go after nearly every document."""
    draw = random.Random(2)
    words = ["The", "the", "Élan", "élan", "straße", "a1b", "x_y", "日本", "I", "İ", *(f"{a}{b}" for a in "abcde" for b in "uvwxyz")]
    rows = [
        (" ".join(draw.choice(words) for _ in range(draw.randrange(40))), draw.choice(["en", "en", "de", None]), draw.choice(["s", "t", "u", "", None]))
        for _ in range(250)
    ]
    rows += [(None, "en", "s"), ("", "fr", "only"), ("word " * 50_000, "en", "t"), ("", "it", "a"), ("", "it", "b")]
    assert measured(spark, rows, held_bytes=held_bytes) == plain(rows)
    assert measured(spark, rows, least_documents=1, top=3) == plain(rows, 1, 3)


def test_empty_table(spark):
    assert measured(spark, []) == []


def test_shares_do_not_overflow():
    import numpy as np

    count, total, terms = 10**14, 3 * 10**14, 10**6
    assert sd.shares(np.array([count]), np.array([total]), terms)[0] == 1 + 10**9 * (count + 2) // (total + 2 * terms)
