"""Token ids of whole texts, with each distinct word encoded once per task."""

from __future__ import annotations

import os
import string
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# New words after which an encoder forgets those that have not come up since the last time.
REMEMBERED = 200_000
# Two white-space characters in a row, those of Unicode included.
_SPACE_RUN = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]{2}"


class WordEncoder:
    """Encodes with a byte-level BPE tokenizer file, as encode(add_special_tokens=False) does.

    Such a tokenizer starts a new piece at every single space or line end, so a
    text's ids are those of its words, each with the sign before it. New words
    are encoded in one call and cut apart by the bytes that their tokens stand
    for. Texts with runs of white space are encoded whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.sizes[number] = len(token)  # one sign of a token stands for one byte
        # Signs that may be split off the end of a word: none that a special token ends with.
        special = {str(t.content)[-1:] for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.signs = "".join(set(string.punctuation) - special)
        self.marks: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _learn(self, words: set[str]) -> None:
        """Adds the ids of words; one that starts with a line end has no space before it."""
        known, older = self.known, self.older
        known.update((word, older[word]) for word in words.intersection(older))
        words = words.difference(older)
        # Marks after a letter are a piece of their own, so the word before them is enough.
        marked = {w: w.rstrip(self.signs) for w in words if not w[-1:].isalpha()}
        marked = {w: bare for w, bare in marked.items() if bare[-1:].isalpha()}
        plain = list(words.difference(marked).union(marked.values()).difference(known))
        marks = {w: w[len(bare) :] for w, bare in marked.items()}
        new_marks = list(set(marks.values()).difference(self.marks))
        self.marks.update(zip(new_marks, self._whole(new_marks), strict=True))
        for at in range(0, len(plain), 2000):
            spaced = [w if w[:1] == "\n" else " " + w for w in plain[at : at + 2000]]
            data = self._whole(["".join(spaced)])[0]
            ends = np.cumsum(np.fromiter((len(w.encode()) for w in spaced), np.int64, len(spaced)))
            cuts = np.searchsorted(np.cumsum(self.sizes[np.frombuffer(data, "<u4")]), ends) + 1
            start = 0
            for word, stop in zip(plain[at:], (4 * cuts).tolist(), strict=False):
                known[word] = data[start:stop]
                start = stop
        known.update((w, known[bare] + self.marks[marks[w]]) for w, bare in marked.items())
        if len(self.marks) > REMEMBERED:
            self.marks = {}

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; a null text is empty."""
        texts = pc.fill_null(pa.array(texts, pa.string()) if isinstance(texts, list) else texts, "")
        if not len(texts):
            return []
        runs = pc.match_substring_regex(texts, _SPACE_RUN)
        split = pc.split_pattern(pc.replace_substring(pc.if_else(runs, "", texts), "\n", " \n"), " ")
        # Python only sees the distinct words; Arrow puts their ids in the places of the words.
        words, ends = split.flatten(), np.cumsum(pc.list_value_length(split).to_numpy())
        first = np.r_[0, ends[:-1]]
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        new = set(distinct).difference(self.known)
        for end in new.intersection(("", "\n")):  # white space at the end of a text
            self.known[end] = self._whole([end or " "])[0]
        self._learn(new.difference(("", "\n")))

        # No space precedes a text's first word, so it is encoded by itself, as are texts with runs.
        whole = pc.if_else(runs, texts, words.take(pa.array(first))).to_pylist()
        ids = pa.array([*map(self.known.__getitem__, distinct), *self._whole(whole)], pa.binary())
        place = coded.indices.to_numpy().copy()
        place[first] = len(distinct) + np.arange(len(texts))
        found = ids.take(pa.array(place))
        _, offsets, data = found.buffers()
        cuts = np.frombuffer(offsets, np.int32)[np.r_[0, ends]].tolist()
        data = memoryview(data) if data else b""
        return [bytes(data[a:b]) for a, b in pairwise(cuts)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, shared by the tasks of a Python worker."""
    return WordEncoder(path)
