"""BPE encoding and decoding of whole texts by walking a trie of distinct words.

In BPE every beginning of a word has one last token, and the tokens before it are
the encoding of what it leaves. So the state of a trie node is its last token:
among the tokens that end there, the one that the state before it may stand next
to. Words are visited in sorted order, which is the trie depth first: whatever a
word shares with the one before it keeps its states and is not encoded again.
The last sign of a word carries the vocabulary's word-end mark.

Two tokens may stand side by side if undoing their merges, latest first, never
shows a pair across the border that would have been merged earlier.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tillroll.llm.texts import string_texts, text_slices

# Words whose encoding a Python worker remembers.
REMEMBERED = 400_000
_WORD = regex.compile(r"\S+")
# A stop or comma after another sign forms one piece with it.
_MARK_RUN = regex.compile(r"(?:[^\w\s]|_)[.,]")
# Signs that str.split() takes for white space although they are not.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def _byte_signs() -> list[str]:
    """The printable sign that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class TrieEncoder:
    """Encodes and decodes with a lower-casing word BPE tokenizer file.

    The file names a split pattern, a merge list and a word-end mark; texts are
    put in composed form and lower case first. Added tokens are found before that.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        self.mark = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.names = {number: token for token, number in self.ids.items()}
        # rank: when a pair merges; made: rank and parts of each merged token.
        self.rank: dict[tuple[str, str], int] = {}
        self.made: dict[str, tuple[int, str, str]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.rank[left, right] = rank
            self.made.setdefault(left + right, (rank, left, right))
        # Lengths of the tokens of three signs and more, longest first, by their last three.
        self.lengths = {end: self._by_tail(end) for end in ("", self.mark)}
        self.added = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.names |= {number: token for token, number in self.added.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.pieces = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.signs = dict(enumerate(_byte_signs()))
        self.known: dict[str, tuple[str, str]] = {}
        self._beside: dict[tuple[str, str], bool] = {}

    def side_by_side(self, left: str, right: str) -> bool:
        """Whether BPE leaves these two adjacent tokens as they are."""
        found = self._beside.get((left, right))
        if found is None:
            found = self._beside[left, right] = self._stable(left, right)
        return found

    def _stable(self, left: str, right: str) -> bool:
        nothing = (-1, "", "")
        before = len(self.rank)  # a merge across the border must not come before this one
        while True:
            if self.rank.get((left, right), before) < before:
                return False
            a, b = self.made.get(left, nothing), self.made.get(right, nothing)
            if a[0] < 0 and b[0] < 0:
                return True
            if a[0] > b[0]:
                before, left = a[0], a[2]
            else:  # of equal merges the left one happens first, so undo the right one
                before, right = b[0] + 1, b[1]

    def _by_tail(self, end: str) -> dict[str, list[int]]:
        found: dict[str, set[int]] = {}
        for token in self.ids:
            if token.endswith(self.mark) == bool(end):
                token = token.removesuffix(end)
                if len(token) > 2:
                    found.setdefault(token[-3:], set()).add(len(token))
        return {tail: sorted(lengths, reverse=True) for tail, lengths in found.items()}

    def _last_token(self, word: str, stop: int, states: list[str], end: str) -> str:
        """The last token of word[:stop], from the last tokens of what is shorter."""
        beside, ids = self._beside, self.ids
        for length in (*self.lengths[end].get(word[max(stop - 3, 0) : stop], ()), 2):
            start = stop - length
            if start >= 0 and (token := word[start:stop] + end) in ids:
                if not start:
                    return token
                fits = beside.get((states[start], token))
                if fits or fits is None and self.side_by_side(states[start], token):
                    return token
        return word[stop - 1 : stop] + end

    def encode_words(self, words: Iterable[str]) -> dict[str, list[str]]:
        """The tokens of distinct words, given in byte signs."""
        out, states, before = {}, [""], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, before, strict=False):
                if a != b:
                    break
                shared += 1
            del states[shared + 1 :]
            for stop in range(len(states), len(word)):
                states.append(self._last_token(word, stop, states, ""))
            before = word[: len(states) - 1]
            tokens = [self._last_token(word, len(word), states, self.mark)]
            left = len(word) - len(tokens[0]) + len(self.mark)
            while left:
                tokens.append(states[left])
                left -= len(states[left])
            out[word] = tokens[::-1]
        return out

    def _learn(self, words: list[str]) -> None:
        """Remembers ids and decoded text of words as they stand in a text."""
        pieces = {}
        for word in words:
            if word.isascii() and word.isalpha():
                pieces[word] = [word.lower()]
                continue
            plain = unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
            found = self.pieces.findall(plain)
            pieces[word] = [p.encode().decode("latin-1").translate(self.signs) for p in found]
        tokens = self.encode_words({p for found in pieces.values() for p in found})
        for word, found in pieces.items():
            flat = [t for p in found for t in tokens[p]]
            self.known[word] = " ".join([str(self.ids[t]) for t in flat]), " ".join(flat)

    def encode(self, texts: list[str]) -> list[list[tuple[str, str]]]:
        """For each text, the ids (decimal, spaced) and tokens (spaced) of its words in order."""
        parts = [self.cut.split(t) if self.cut and "<" in t else [t] for t in texts]
        # Stops and commas are pieces of their own, so words are looked up without them.
        parts = [
            some if len(some) > 1 or _MARK_RUN.search(some[0]) else [some[0].replace(",", " ,").replace(".", " .")]
            for some in parts
        ]
        # Odd parts are added tokens; the rest is split at white space.
        words = [
            [[p] if i % 2 else _WORD.findall(p) if _SEPARATORS.search(p) else p.split() for i, p in enumerate(some)]
            for some in parts
        ]
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self._beside.clear()
        new = {w for some in words for found in some[::2] for w in found if w not in self.known}
        self._learn(list(new))
        added = {token: (str(number), token) for token, number in self.added.items()}
        return [
            [pair for i, found in enumerate(some) for pair in ([added[found[0]]] if i % 2 else map(self.known.__getitem__, found))]
            for some in words
        ]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of `ids`, spaced: the file names no decoder that joins them."""
        return " ".join(self.names[i] for i in ids)


@lru_cache(maxsize=2)
def trie_encoder(path: str) -> TrieEncoder:
    """The encoder of a tokenizer file, shared by the tasks of a Python worker."""
    return TrieEncoder(path)


def encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, decoded): ids as decimal text joined by spaces, and the text they decode to.

    Null, empty and blank texts have no ids. An empty table gives no rows; columns
    other than doc_id and text are ignored. Repeated rows each give a row, and texts
    of any length are encoded whole.
    """

    return _mapped(docs, tokenizer, "ids string, decoded string", lambda ids, text: (ids, text))


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of the same encoding."""

    def digest(ids: str, text: str) -> tuple[int, str, str]:
        n = ids.count(" ") + 1 if ids else 0
        return n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest()

    return _mapped(docs, tokenizer, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _mapped(docs: DataFrame, tokenizer: str, columns: str, make) -> DataFrame:
    names = [c.split()[0] for c in columns.split(", ")]

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_encoder(tokenizer)
        for part in text_slices(batches):
            rows = []
            for pairs in encoder.encode(string_texts(part)):
                ids, text = (" ".join(filter(None, side)) for side in zip(*pairs, strict=True)) if pairs else ("", "")
                rows.append(make(ids, text))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, zip(*rows, strict=True))], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, {columns}")
