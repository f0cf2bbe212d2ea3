"""SentencePiece BPE by backtracking: the exact encoding without merging whole texts.

A merge tokenizer joins neighbours into pieces, best score first. A row of pieces
is its result exactly if every two neighbours, put together and merged anew,
come apart as the same two pieces. So the encoder walks a text from left to
right: it takes the longest piece that starts at each place (an Aho-Corasick
automaton finds them), checks it against the piece before, takes a shorter one
if they don't agree, and steps back if none does. Each prefix has only one
encoding, so a place that has failed is marked and never tried again.

Texts are first cut where no piece can reach across. A Python worker encodes
each distinct part once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.texts import string_texts, text_slices

SPACE = "▁"  # stands for a space in pieces
DIGITS = r"\d¹²³¼-¾⁰-₉"
# Ways to cut a text, finest first: between letters and other signs, before spaces, not at all.
CUTS = (
    rf"{SPACE}*[^\W_{DIGITS}]+|{SPACE}*(?:[^\w{SPACE}]|[_{DIGITS}])+|{SPACE}+",
    rf"{SPACE}*[^{SPACE}]+|{SPACE}+",
    r"(?s:.+)",
)
# Pairs of pieces that an encoder remembers, and parts of a text that it keeps twice over.
REMEMBERED = 300_000
REMEMBERED_CHARS = 64  # longer parts are encoded each time


class PieceEncoder:
    """Encodes and decodes as SentencePieceProcessor does with a BPE model file.

    The model must keep texts as they are but for a space put first, and have
    byte pieces for unknown characters; others are refused.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = SentencePieceProcessor(model_proto=file.read())
        numbers = range(model.get_piece_size())
        pieces = {i: model.id_to_piece(i) for i in numbers}
        self.byte_ids = {int(pieces[i][3:5], 16): i for i in numbers if model.is_byte(i)}
        if len(self.byte_ids) < 256 or model.normalize("  ａ  b ") != f"{SPACE * 3}ａ{SPACE * 2}b{SPACE}":
            raise ValueError(f"{path}: only models with byte pieces and unchanged texts are supported")
        normal = [i for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {pieces[i]: i for i in normal}
        self.scores = {pieces[i]: model.get_score(i) for i in normal}
        self.shown = {i: bytes([value]) for value, i in self.byte_ids.items()}
        self.shown |= {i: pieces[i].replace(SPACE, " ").encode() for i in normal}
        self.starts = ahocorasick.Automaton()
        for piece in self.ids:
            self.starts.add_word(piece, len(piece))
        self.starts.make_automaton()
        # No piece may reach across a cut, so each must come out of the cutting whole.
        cuts = map(re.compile, CUTS)
        self.parts = next(c for c in cuts if all(c.fullmatch(p) and c.match(p).end() == len(p) for p in self.ids))
        self.known: dict[str, tuple[str, str]] = {}
        self.older: dict[str, tuple[str, str]] = {}
        self.agreed: dict[tuple[str, str], bool] = {}

    def _merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging: best score first, then leftmost."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b, float("-inf")) for a, b in pairwise(parts)]
            best = max(scores, default=float("-inf"))
            if best == float("-inf"):
                return parts
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _agree(self, before: str, piece: str) -> bool:
        """Whether the two stay apart as they are when merged anew; `before` may be empty."""
        if len(self.agreed) > REMEMBERED:
            self.agreed.clear()
        agree = self._merged(before + piece) == ([before, piece] if before else [piece])
        self.agreed[before, piece] = agree
        return agree

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text in which spaces are already replaced."""
        lengths = [[1] for _ in text]  # a character alone is always possible
        for end, length in self.starts.iter(text):
            if length > 1:
                lengths[end - length + 1].append(length)
        agreed, failed = self.agreed, bytearray(len(text) + 1)
        found, tried = [], []
        at, choice = 0, len(lengths[0]) - 1
        while at < len(text):
            before = found[-1] if found else ""
            while choice >= 0:
                end = at + lengths[at][choice]
                pair = (before, text[at:end])
                if not failed[end] and (agreed[pair] if pair in agreed else self._agree(*pair)):
                    break
                choice -= 1
            if choice >= 0:
                found.append(text[at:end])
                tried.append(choice)
                at = end
                choice = len(lengths[at]) - 1 if at < len(text) else 0
            else:
                failed[at] = 1
                at -= len(found.pop())
                choice = tried.pop() - 1
        return found

    def _part(self, text: str) -> tuple[str, str]:
        """Ids of a part, joined by commas, and what they decode to."""
        ids: list[int] = []
        for piece in self.pieces(text):
            known = self.ids.get(piece)
            ids += [self.byte_ids[b] for b in piece.encode()] if known is None else [known]
        return ",".join(map(str, ids)), self.decode(ids)

    def decode(self, ids: list[int]) -> str:
        """The text of ids, with the space that encoding puts first."""
        return b"".join(self.shown[i] for i in ids).decode("utf-8", "replace")

    def encode(self, text: str) -> tuple[str, str]:
        """The ids of a text, joined by commas, and the text that they decode to."""
        if not text:
            return "", ""
        parts = self.parts.findall(SPACE + text.replace(" ", SPACE))
        found = list(map(self.known.get, parts))
        for at, part in enumerate(parts):
            if found[at] is None:
                found[at] = self.known.get(part) or self.older.get(part) or self._part(part)
                if len(part) <= REMEMBERED_CHARS:
                    self.known[part] = found[at]
        if len(self.known) > REMEMBERED:  # parts that come up again move to the new table
            self.known, self.older = {}, self.known
        ids, shown = zip(*found, strict=True)
        return ",".join(ids), "".join(shown)[1:]


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file, shared by the tasks of a Python worker."""
    return PieceEncoder(path)


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids (joined by commas), decoded.

    `docs` has doc_id and text; `model` is the path of a SentencePiece BPE model on
    every machine. Texts are encoded whole, without begin or end ids, and decoded
    from these ids. Long texts are worked on a few at a time. A null text counts as
    empty and has no ids; repeated rows each give a row. An empty table gives no
    rows; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(os.fspath(model))
        for part in text_slices(batches):
            rows = [encoder.encode(text) for text in string_texts(part)]
            counts = [ids.count(",") + 1 if ids else 0 for ids, _ in rows]
            ids, decoded = ([row[i] for row in rows] for i in (0, 1))
            columns = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids string, decoded string")


def encoding_digests(docs: DataFrame, model: str) -> DataFrame:
    """`encoded` with SHA-256 digests instead of the ids and the decoded text."""
    return encoded(docs, model).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
