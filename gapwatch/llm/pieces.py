"""Encode and decode text with a merge-type SentencePiece vocabulary, exactly as its own library does.

The library merges the best-scored adjacent pair again and again.  The same
result comes from walking the text once: an Aho-Corasick automaton gives the
pieces that start at each position; the longest is tried first and accepted
if it is compatible with the piece before it, that is, if merging the two
pieces' joint text from its characters gives back these two.  When no piece
fits, the walk steps back and marks the position in a bitfield, so that it is
never tried again.  A sequence whose neighbours are all compatible is the one
that merging gives.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from gapwatch.llm.texts import measured, measured_rows

SPACE = "▁"
NORMAL, BYTE = 1, 6
KEPT_WORDS = 300_000
KEPT_PAIRS = 200_000
LONGEST_KEPT = 40
LONG_TEXT = 1_000_000


class PieceCoder(dict):
    """Holds a vocabulary and, as a dict, the (ids, decoded text) of short words seen before."""

    def __init__(self, model: bytes):
        super().__init__()
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        normal = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback:
            raise ValueError("only merge-type (BPE) vocabularies with byte pieces can be encoded")
        if normal.precompiled_charsmap or normal.remove_extra_whitespaces or not normal.add_dummy_prefix:
            raise ValueError("only vocabularies that leave the text as it is can be encoded")
        self.pieces = [p.piece for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.byte_of = {i: byte for byte, i in self.bytes.items()}
        self.pairs: dict[tuple[str, str], bool] = {}
        reached = {piece for piece in self.ids if len(piece) == 1 or self.merge(piece) == [piece]}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in reached:
            self.automaton.add_word(piece)
        self.automaton.make_automaton()
        #: The next shorter piece that starts in the same way.
        self.shorter = {
            piece: next(piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in reached)
            for piece in reached
            if len(piece) > 1
        }
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("a piece of this vocabulary reaches over a word's end")
        self.words = re.compile(self.word_pattern())

    def word_pattern(self) -> str:
        """Where merging can never join two characters, because no piece holds both side by side.

        Line breaks and tabs that no piece holds stand alone; a word ends
        before a blank, and before a mark that no piece has behind a letter.
        """
        alone = "".join(c for c in "\n\t\r" if not any(c in piece for piece in self.ids))
        neighbours = {(a, b) for piece in self.ids for a, b in zip(piece, piece[1:])}
        marks = {c for piece in self.ids for c in piece if not c.isalnum() and c != SPACE and c.isascii()}
        while late := {b for a, b in neighbours if b in marks and a not in marks and a != SPACE}:
            marks -= late
        some, other = re.escape("".join(sorted(marks))), re.escape(SPACE + alone + "".join(sorted(marks)))
        starts = f"{SPACE}+[{some}]*[^{other}]*|[{some}]+[^{other}]*" if marks else f"{SPACE}+[^{other}]*"
        return f"[{re.escape(alone)}]|{starts}|[^{other}]+" if alone else f"{starts}|[^{other}]+"

    def merge(self, text: str) -> list[str]:
        """The pieces that merging the best-scored adjacent pair, leftmost first, leaves of a text."""
        symbols, size = list(text), len(text)
        following, preceding = list(range(1, size + 1)), list(range(-1, size - 1))
        scores = self.scores
        heap = [(-scores[a + b], i, a + b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in scores]
        heapify(heap)
        while heap:
            _, i, joint = heappop(heap)
            j = following[i]
            if not symbols[i] or j >= size or symbols[i] + symbols[j] != joint:
                continue
            symbols[i], symbols[j] = joint, ""
            following[i] = after = following[j]
            if after < size:
                preceding[after] = i
                if (new := joint + symbols[after]) in scores:
                    heappush(heap, (-scores[new], i, new))
            before = preceding[i]
            if before >= 0 and (new := symbols[before] + joint) in scores:
                heappush(heap, (-scores[new], before, new))
        return [symbol for symbol in symbols if symbol]

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the joint text of two pieces gives back the two."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= KEPT_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merge(left + right) == [left, right]
        return known

    def split(self, word: str) -> list[str]:
        """The pieces of a word, by longest matches and backtracking."""
        # Matches come by their end, so the last one kept for a start is the longest.
        longest = {end - length: length for end, length in self.automaton.iter(word)}
        size, pairs = len(word), self.pairs
        failed = bytearray(size // 8 + 1)  # a bit for each position
        chosen: list[str] = []
        last, at = "", 0
        while at < size:
            # A character outside the vocabulary stands alone.
            piece = word[at : at + longest.get(at - 1, 1)]
            while piece:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and (
                    not last or (pairs[last, piece] if (last, piece) in pairs else self.compatible(last, piece))
                ):
                    break
                piece = self.shorter.get(piece, "")
            if piece:
                chosen.append(piece)
                last, at = piece, end
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(chosen.pop())
                last = chosen[-1] if chosen else ""
        return chosen

    def word_ids(self, word: str) -> list[int]:
        ids = []
        for piece in self.split(word):
            known = self.ids.get(piece)
            ids.extend([known] if known is not None else [self.bytes[byte] for byte in piece.encode()])
        return ids

    def __missing__(self, word: str) -> tuple[str, str]:
        ids = self.word_ids(word)
        coded = ",".join(map(str, ids)), self.plain(ids)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= KEPT_WORDS:
                self.clear()
            self[word] = coded
        return coded

    def plain(self, ids: list[int]) -> str:
        """The text of ids, with every leading space kept."""
        if self.byte_of.keys().isdisjoint(ids):
            return "".join([self.pieces[i] for i in ids]).replace(SPACE, " ")
        parts = [bytes([self.byte_of[i]]) if i in self.byte_of else self.pieces[i].encode() for i in ids]
        return b"".join(parts).decode(errors="replace").replace(SPACE, " ")

    def text_words(self, text: str):
        """The words of a text as merging sees it: blanks as marks, one more mark in front."""
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        if len(marked) < LONG_TEXT:
            return self.words.findall(marked)
        return (match.group() for match in self.words.finditer(marked))

    def encode(self, text: str) -> list[int]:
        return [i for word in self.text_words(text) for i in self.word_ids(word)]

    def decode(self, ids: list[int]) -> str:
        return self.plain(ids).removeprefix(" ")

    def round_trip(self, text: str) -> tuple[str, str]:
        """The ids joined by commas, and the text they decode to."""
        coded = [self[word] for word in self.text_words(text)]
        return ",".join([ids for ids, _ in coded]), "".join([plain for _, plain in coded]).removeprefix(" ")


@lru_cache(maxsize=2)
def coder(model: bytes) -> PieceCoder:
    """One coder for each vocabulary and worker process."""
    return PieceCoder(model)


def encoded(
    documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every text's ids and what they decode to: id, ids (joined by commas), n_tokens, decoded.

    One row for each input row, repeated ids and null ids included.  Null and
    empty texts give no ids and an empty text.  Other columns are ignored.
    """
    model = Path(model_file).read_bytes()

    def measure(text: str) -> tuple:
        ids, decoded = coder(model).round_trip(text)
        return ids, ids.count(",") + bool(ids), decoded

    fields = {"ids": "string", "n_tokens": "long", "decoded": "string"}
    return measured_rows(documents, id_column, text_column, measure, fields)


def piece_digests(
    documents: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """As ``encoded``, with digests in place of the ids and the text: id, n_tokens, ids_sha256, decoded_sha256.

    The digests are made where the text is encoded, so nothing long is sent back.
    """
    model = Path(model_file).read_bytes()

    def measure(text: str) -> tuple:
        ids, decoded = coder(model).round_trip(text)
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in (ids, decoded))
        return ids.count(",") + bool(ids), *digests

    made = measured(measure, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, text_column)
    return documents.select(id_column, made.alias("made")).select(id_column, "made.*")
