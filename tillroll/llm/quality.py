"""Quality rules for documents, with repetition measured by suffix arrays.

Every text becomes a sequence of word numbers. The longest-common-prefix array of
its suffixes tells, for each place, the longest run of words that also starts
elsewhere in the text; these runs are the maximal repeats. A text fails when
the union of its long repeats covers too much of it, or when one repeat is very
long.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.suffixes import Suffixes, covered
from tillroll.llm.texts import text_slices, utf8_texts

SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\x0c"


@dataclass(frozen=True)
class QualityRules:
    """Limits that a kept document respects."""

    min_words: int = 10
    # Share of words in `window`-word sequences that occur more than once, in percent.
    window: int = 5
    max_window_percent: int = 20
    # Repeats of at least so many words count as long; the share of words in them, in percent.
    long_repeat: int = 10
    max_covered_percent: int = 20
    # Words of the longest repeat.
    max_repeat: int = 50


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat")


def _line_counts(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    return len(lines) - len(set(lines))


def _repeat_counts(texts: list[list[bytes]], rules: QualityRules) -> np.ndarray:
    """For each text: words in repeated windows, words in long repeats, longest repeat."""
    sizes = np.array([len(words) for words in texts])
    numbers: dict[bytes, int] = {}
    codes = [numbers.setdefault(w, len(numbers)) for words in texts for w in (*words, b"")]
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    # A word of one text never equals a word of another, nor anything a text's end.
    symbols = np.array(codes, np.int64) + owner * (len(numbers) + 1)
    longest = Suffixes(symbols).longest_repeats()
    out = np.zeros((len(texts), 3), np.int64)
    windows = np.flatnonzero(longest >= rules.window)
    out[:, 0] = np.bincount(owner[covered(len(symbols), windows, windows + rules.window)], minlength=len(texts))
    long_ = np.flatnonzero(longest >= rules.long_repeat)
    out[:, 1] = np.bincount(owner[covered(len(symbols), long_, long_ + longest[long_])], minlength=len(texts))
    np.maximum.at(out[:, 2], owner, longest)
    return out


def with_quality(docs: DataFrame, rules: QualityRules | None = None) -> DataFrame:
    """One row per document: doc_id, the COUNTS, base_failed and kept.

    Words are runs of anything but ASCII white space. Null, empty and blank
    texts have no words and fail. An empty table gives no rows; columns other than
    doc_id and text are ignored, and repeated rows are judged alike. Texts of any
    length are judged whole.
    """
    rules = rules or QualityRules()

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            raw = utf8_texts(part)
            words = [t.split() for t in raw]
            n_words = np.array([len(w) for w in words], np.int64)
            chars = [len(b"".join(w).decode()) for w in words]
            symbols = [len(t) - len(t.translate(None, SYMBOLS)) for t in raw]
            repeats = _repeat_counts(words, rules)
            failed = (n_words < rules.min_words) | (100 * repeats[:, 0] > rules.max_window_percent * n_words)
            bad = (100 * repeats[:, 1] > rules.max_covered_percent * n_words) | (repeats[:, 2] > rules.max_repeat)
            columns = [n_words, chars, symbols, [_line_counts(t) for t in raw], *repeats.T]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns), pa.array(failed), pa.array(~failed & ~bad)],
                ["doc_id", *COUNTS, "base_failed", "kept"],
            )

    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        judge, f"doc_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, base_failed boolean, kept boolean"
    )
