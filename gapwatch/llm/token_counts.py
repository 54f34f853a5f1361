"""Count a text's tokens under a byte-level BPE vocabulary, without making the tokens.

Every piece of the pre-tokenizer starts as its bytes.  A heap holds the
adjacent pairs that the vocabulary can merge, lowest rank first; the symbols
form a linked list, so a merge costs one heap step and no copying.  The count
is the number of initial symbols minus the number of merges: no token ids are
looked up or returned.  Pieces repeat, so each worker keeps a bounded table of
the counts of short ones.  A text with one of the few characters that the
library takes for something else than the pattern here is cut by the library.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path
from unicodedata import category

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gapwatch.llm.texts import measured

#: The pre-tokenizer's pattern of byte-level BPE vocabularies.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

KEPT_COUNTS = 400_000
LONGEST_KEPT = 40
LONG_TEXT = 1_000_000


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Printable bytes stand for themselves; the others take the letters from 256 on, in order.
    """
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + i) for i, byte in enumerate(others)}


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when the lowest-ranked adjacent pair is merged until none can be."""
    size = len(symbols)
    following, preceding = list(range(1, size + 1)), list(range(-1, size - 1))
    pairs = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapify(pairs)
    merges = 0
    while pairs:
        rank, i = heappop(pairs)
        j = following[i]
        if not symbols[i] or j >= size or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one side has merged since this pair was pushed
        symbols[i], symbols[j] = symbols[i] + symbols[j], ""
        merges += 1
        following[i] = after = following[j]
        if after < size:
            preceding[after] = i
            if (new := ranks.get((symbols[i], symbols[after]))) is not None:
                heappush(pairs, (new, i))
        before = preceding[i]
        if before >= 0 and (new := ranks.get((symbols[before], symbols[i]))) is not None:
            heappush(pairs, (new, before))
    return size - merges


class TokenCounter(dict):
    """Counts by piece; a missing piece is counted and, if short, kept."""

    def __init__(self, text: str, rare: str):
        super().__init__()
        vocabulary = json.loads(text)
        merges = (pair.split(" ") if isinstance(pair, str) else pair for pair in vocabulary["model"]["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.letters = byte_letters()
        special = sorted((t["content"] for t in vocabulary.get("added_tokens", [])), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.library = Tokenizer.from_str(text).pre_tokenizer
        self.rare = re.compile(f"[{rare}]") if rare else None

    def __missing__(self, piece: str) -> int:
        count = merged_length([self.letters[byte] for byte in piece.encode()], self.ranks)
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= KEPT_COUNTS:
                self.clear()
            self[piece] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's string in it is one token, as the library reads it."""
        specials = self.special.findall(text) if self.special else []
        parts = self.special.split(text) if specials else [text]
        return len(specials) + sum(sum(map(self.__getitem__, self.pieces(part))) for part in parts)

    def pieces(self, text: str) -> Iterable[str]:
        """The pre-tokenizer's pieces; those of a very long text come one by one rather than as a list."""
        if self.rare and beyond_latin(text) and self.rare.search(text):
            return (text[start:end] for _, (start, end) in self.library.pre_tokenize_str(text))
        if len(text) < LONG_TEXT:
            return PIECES.findall(text)
        return (match.group() for match in PIECES.finditer(text))


def beyond_latin(text: str) -> bool:
    """Has the text characters from U+0100 on?  Encoding finds out faster than any search."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return True
    return False


@lru_cache(maxsize=2)
def rare_characters(vocabulary: str) -> str:
    """The characters that the library's pre-tokenizer and PIECES cut differently, as ranges of a regular expression.

    They know different versions of Unicode.  So do Python's own tables: where
    these disagree with the pattern, a character is put between letters and
    between numbers and cut by both.
    """
    library = Tokenizer.from_str(vocabulary).pre_tokenizer
    every = "".join(map(chr, [*range(128, 0xD800), *range(0xE000, 0x110000)]))
    doubtful = sorted(set(regex.findall(r"[\p{L}\p{N}]", every)) ^ {c for c in every if category(c)[0] in "LN"})
    ranges: list[list[int]] = []
    for character in doubtful:
        text = f"a{character}a1{character}1"
        if [match.span() for match in PIECES.finditer(text)] != [span for _, span in library.pre_tokenize_str(text)]:
            if ranges and ranges[-1][1] == ord(character) - 1:
                ranges[-1][1] += 1
            else:
                ranges.append([ord(character)] * 2)
    return "".join(f"\\U{low:08x}-\\U{high:08x}" for low, high in ranges)


@lru_cache(maxsize=2)
def counter(vocabulary: str, rare: str | None = None) -> TokenCounter:
    """One counter for each vocabulary and worker process; ``rare`` saves it working out the rare characters again."""
    return TokenCounter(vocabulary, rare_characters(vocabulary) if rare is None else rare)


def token_counts(
    documents: DataFrame, vocabulary_file: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The tokens of every text: id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > limit).

    One row for each input row, repeated ids and null ids included.  Null and
    empty texts have 0 bytes and 0 tokens.  Other columns are ignored.
    ``vocabulary_file`` is a byte-level BPE file of the tokenizers library; it
    is read once here and sent to the workers.
    """
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")
    rare = rare_characters(vocabulary)

    def measure(text: str) -> tuple:
        return len(text.encode()), counter(vocabulary, rare).count(text)

    counted = measured(measure, {"n_bytes": "long", "n_tokens": "long"}, text_column)
    return documents.select(id_column, counted.alias("counted")).select(
        id_column, "counted.n_bytes", "counted.n_tokens", (F.col("counted.n_tokens") > limit).alias("over_limit")
    )
