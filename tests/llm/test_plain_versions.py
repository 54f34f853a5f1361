"""Whole results against plain versions of their rules; credentials and texts are made up for the tests."""

import hashlib
import itertools
import os
import random
import re

import pytest

from gapwatch.llm import fingerprints, main_text, quality_rules, secrets, simhash, token_counts

SCHEMA = "doc_id long, text string, source string"

# --- secrets ------------------------------------------------------------------

BASE = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def secretive_texts():
    draw = random.Random(6)
    bits = ["password=", "Token: ", "api_key = '", "SECRET:", "AKIA", "ABCDEFGHIJ0123456789", "deadbeef" * 3, "0a" * 12, "é", "日本", " ", "\n", '"', "hunter2", "x.y-z", "a"]
    return ["".join(draw.choices(bits, k=draw.randrange(30))) for _ in range(200)] + [None, "", "ab" * 40_000]


def test_base_spans_equal_plain_search(spark, scratch):
    rows = [(i, text, None) for i, text in enumerate(secretive_texts())]
    got = {row.doc_id: row for row in secrets.secret_report(spark.createDataFrame(rows, SCHEMA), os.path.join(scratch, "ledger")).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        found = []
        for rank, (kind, (pattern, group, least)) in enumerate(BASE.items()):
            found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "") if len(m.group(group)) >= least]
        written = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        counts = tuple(sum(f[3] == kind for f in found) for kind in BASE)
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex, got[i].base_sha256) == (*counts, hashlib.sha256(written.encode()).hexdigest()), text


def test_findings_belong_to_a_rule_version(spark, scratch):
    text = "token: abcdefgh " + "0123456789abcdef" * 2
    versions, ledger = spark.createDataFrame([(1, text)], "path long, text string"), os.path.join(scratch, "ledger")
    kinds = lambda *rules: [s.kind for s in secrets.scan(versions, ledger, rules).first().spans]
    assign, _, hexadecimal, jwt, _ = secrets.RULES
    assert kinds(assign, hexadecimal) == ["assign", "hex"]
    stricter = secrets.Rule("hex", 2, r"[0-9a-f]{64,}")
    assert kinds(assign, stricter) == ["assign"]  # the changed rule withdraws what it found before
    assert kinds(jwt) == [] and kinds(hexadecimal) == ["hex"]


# --- fingerprints, SimHash, quality -------------------------------------------


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    words = ["alpha", "Beta", "gamma", "delté", "ÉTÉ", "the", "of", "#x", "日本"]
    some = ["\n".join(" ".join(draw.choices(words, k=draw.randrange(12))) for _ in range(draw.randrange(1, 9))) for _ in range(60)]
    return [*some, some[0], some[1] + " end", None, "", " \t", "word " * 3000, "a b", *(" ".join(draw.choices(words, k=80)) for _ in range(20))]


def test_edited_texts_follow_the_next_document(spark, texts):
    rows = [(7 * i + 2, text, None) for i, text in enumerate(texts)]
    got = {row.doc_id: row for row in fingerprints.compared_with_edits(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    down = sorted(rows, reverse=True, key=lambda row: row[0])
    for (i, text, _), (_, after, _) in zip(down, down[1:] + down[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[i].fingerprint == got[i].edited_fingerprint) == (text == edited)


def test_simhash_of_whole_texts(spark, texts):
    import xxhash

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def plain(text):
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(lower))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [plain(text) for text in texts]
    group = list(range(len(texts)))  # joined by brute force over all pairs
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], SCHEMA).repartition(4)
    got = {row.doc_id: (row.fingerprint, row.component_id) for row in simhash.near_duplicates(rows, shingle=3, distance=3).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in range(len(texts))}


def test_quality_counts(spark, texts):
    rows = spark.createDataFrame([(i, text, "host") for i, text in enumerate(texts)], SCHEMA)
    for row in quality_rules.judged(rows, host_column="source").collect():
        text = texts[row.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = len({j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}) if len(words) < 1000 else len(words)
        lines = text.split("\n")
        again = sum(bool(re.search("[^\x20\x09-\x0d]", line)) and line in lines[:i] for i, line in enumerate(lines))
        symbols = sum(c in "#*$%&|<>" for c in text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (len(words), sum(map(len, words)), symbols, again, repeated)
        assert row.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words)) and not (row.base_failed and row.kept)


# --- main text ----------------------------------------------------------------


def test_marginals_equal_all_states_of_small_trees():
    model, draw = main_text.default_model(), random.Random(3)
    pages = ["<p>Tea.</p>", "<nav><a href=x>Home</a></nav><p>More tea was had.", "<article><h2>Tea</h2><div class=ad>Buy</div>Some words.</article>"]
    for html in pages + ["".join(draw.choices(["<div class=more>", "</div>", "<p>Some words.", "<ul><li>One", "</ul>"], k=6)) for _ in range(20)]:
        nodes = main_text.PageTree(html).nodes
        own = [2.718281828459045 ** max(-30, min(30, sum(model.weights.get(f, 0) for f in main_text.features(n)))) for n in nodes]
        total, main = 0.0, [0.0] * len(nodes)
        for states in itertools.product((False, True), repeat=len(nodes)):
            chance = 1.0
            for i, (node, state) in enumerate(zip(nodes, states)):
                chance *= own[i] if state else 1
                if i:
                    step = model.steps[bool(node.text)][0 if states[node.parent] else 1]
                    chance *= step if state else 1 - step
            total += chance
            main = [m + chance * s for m, s in zip(main, states)]
        assert model.marginals(nodes) == pytest.approx([m / total for m in main], abs=1e-6)


def test_a_name_alone_does_not_take_a_paragraph_out():
    sentence = "The council met on Tuesday evening and agreed to repair the old bridge before winter."
    page = "<body><div class=menu><a href=x>Home</a></div><article><h1>Bridge</h1><p>{0}</p><{1}>{2}</{3}><p>{0}</p></article><footer>Imprint</footer>"
    for name in ("top", "more", "author", "message", "meta", "print", "warning"):
        kept = main_text.default_model().extract(page.format(sentence, f'p class="{name}"', "Work starts in May, said the mayor.", "p"))
        assert kept == f"Bridge\n{sentence}\nWork starts in May, said the mayor.\n{sentence}"
    for part in ("div class=advert", "section class=comments"):
        kept = main_text.default_model().extract(page.format(sentence, part, "Buy this now.", part.split()[0]))
        assert kept == f"Bridge\n{sentence}\n{sentence}"


# --- tokens -------------------------------------------------------------------


def test_every_character_is_cut_as_the_library_cuts_it():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(file, encoding="utf-8") as vocabulary:
        text = vocabulary.read()
    counter, library = token_counts.TokenCounter(text, token_counts.rare_characters(text)), Tokenizer.from_file(file).pre_tokenizer
    every = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for start in range(0, len(every), 500):
        line = "".join(f"a{c}b 1{c}2 .{c}!" for c in every[start : start + 500])
        assert list(counter.pieces(line)) == [line[a:b] for _, (a, b) in library.pre_tokenize_str(line)]
