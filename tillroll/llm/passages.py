"""Repeated passages: byte strings of a set length that occur more than once.

Every occurrence of every repeated string is found, in whole texts and across
all documents, without sorting the whole corpus in one suffix array:

1. Each text picks anchors: short grams that hold the smallest hash of their
   surroundings. Any `length` bytes contain one, and equal strings pick the
   same one, so two copies always meet under an anchor's hash.
2. Around an anchor lies the window that holds every string containing it.
   Equal windows are repeats throughout; most copies end here.
3. Different windows under one anchor are gathered and put in a suffix array.
   Its longest-previous-factor array, from the previous and next smaller
   positions in suffix order, tells which strings have an earlier copy.
4. An anchor with too many different windows for one task (a passage in much of
   the corpus) is split: longer grams within its windows become new anchors,
   until the grams have the full length and equal windows decide everything.

Passages of a set number of words are found in the same way, in texts whose words
are replaced by hashes of equal width.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.filters import with_chance
from tillroll.llm.suffixes import Suffixes, covered
from tillroll.llm.texts import stored, text_slices, utf8_texts

GRAM_BYTES = 64
# Different windows that one suffix array takes from a single anchor, and their bytes.
ANCHOR_WINDOWS = 256
ANCHOR_BYTES = 1 << 18
# Window bytes that one suffix array holds, about.
ARRAY_BYTES = 1 << 19
# Copies of a passage that one task looks up, about.
HAND_ROWS = 5_000
# Texts are hashed in stretches of this many bytes.
STRETCH = 1 << 20
# Bytes that stand for a word.
WORD_BYTES = 4

Reader = Callable[[pa.RecordBatch], list[bytes]]

_RANDOM = np.random.default_rng(61)
_BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_ANCHOR_SCHEMA = "doc_id {id}, row long, pos long, gram long, window long, start long, stop long"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_REACH = STRETCH + (1 << 14)
_POWERS, _INVERSES = _powers(_BASE, _REACH), _powers(pow(_BASE, -1, 2**64), _REACH)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class _Hashes:
    """Hashes of any span of a text, from sums over its prefixes."""

    def __init__(self, text: np.ndarray):
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[text] * _POWERS[: len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * _INVERSES[start])


def _minimum_places(values: np.ndarray, width: int) -> np.ndarray:
    """Places that hold the smallest value of some `width` neighbours, ascending."""
    n = len(values)
    places = np.arange(n, dtype=np.uint64)
    keyed = (values & np.uint64(0xFFFFFFFF00000000)) | places
    rows = -(-n // width)
    padded = np.full(rows * width, 2**64 - 1, np.uint64)
    padded[:n] = keyed
    padded = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    lowest = np.minimum(behind[: n - width + 1], ahead[width - 1 : n])
    changed = np.r_[True, lowest[1:] != lowest[:-1]]
    return (lowest[changed] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _window_columns(
    hashes: _Hashes, n: int, offset: int, pos: np.ndarray, core: int, length: int
) -> tuple[np.ndarray, ...]:
    """Gram and window hashes, and window bounds, of cores at `pos` (text places)."""
    start, stop = np.maximum(pos + core - length, 0), np.minimum(pos + length, n)
    gram = hashes.of(pos - offset, pos - offset + core)
    reach = ((pos - start) * (2 * length) + stop - pos).astype(np.uint64)
    window = _mixed(hashes.of(start - offset, stop - offset) + reach * np.uint64(_BASE))
    return gram, window, start, stop


def _stretches(text: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """(first, low, high): string starts from `first` on need the bytes low to high."""
    for first in range(0, max(len(text) - length + 1, 0), STRETCH):
        yield first, max(first - length, 0), min(first + STRETCH + 2 * length, len(text))


def _anchors(text: bytes, length: int) -> list[np.ndarray]:
    """Columns pos, gram, window, start, stop of a text's anchors."""
    data, last, parts = np.frombuffer(text, np.uint8), -1, []
    for first, low, high in _stretches(data, length):
        hashes = _Hashes(data[low:high])
        grams = np.arange(first - low, min(first + STRETCH + length, len(data)) - GRAM_BYTES + 1 - low)
        places = _minimum_places(hashes.of(grams, grams + GRAM_BYTES), length - GRAM_BYTES + 1)
        pos = places + first
        pos = pos[pos > last]
        if len(pos):
            last = pos[-1]
            parts.append((pos, *_window_columns(hashes, len(data), low, pos, GRAM_BYTES, length)))
    return [np.concatenate(column) for column in zip(*parts, strict=True)]


def _longer_grams(
    text: bytes, pos: np.ndarray, gram: np.ndarray, core: int, finer: int, length: int
) -> list[np.ndarray]:
    """The same columns for grams of `finer` bytes that together serve the windows at `pos`."""
    data, slack, step = np.frombuffer(text, np.uint8), length - core, length - finer
    first = (pos - slack)[:, None] + np.arange(0, slack + 1, step + 1)
    salt = gram.view(np.uint64)[:, None] + np.arange(first.shape[1], dtype=np.uint64) * np.uint64(_BASE)
    fits = (first + step >= 0) & (first + length <= len(data))
    first, salt, parts = first[fits], salt[fits], []
    for begin, low, high in _stretches(data, length):
        here = (first + step >= begin) & (first + step < begin + STRETCH)
        if begin + STRETCH > len(data) - length:
            here |= first + step >= begin + STRETCH
        if here.any():
            at = first[here] + step
            gram_, window, start, stop = _window_columns(_Hashes(data[low:high]), len(data), low, at, finer, length)
            parts.append((at, _mixed(gram_ ^ _mixed(salt[here])), window, start, stop))
    return [np.concatenate(column) for column in zip(*parts, strict=True)] if parts else []


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _anchor_table(docs: DataFrame, length: int, read: Reader) -> DataFrame:
    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield from _anchor_rows(part, (_anchors(t, length) if len(t) >= length else [] for t in read(part)))

    return docs.mapInArrow(pick, _anchor_schema(docs))


def _anchor_schema(docs: DataFrame) -> str:
    return _ANCHOR_SCHEMA.format(id=docs.schema["doc_id"].dataType.simpleString())


def _anchor_rows(part: pa.RecordBatch, found: Iterable[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    rows, columns = [], []
    for i, one in enumerate(found):
        if one:
            rows.append(np.full(len(one[0]), i))
            columns.append(one)
    if rows:
        at = pa.array(np.concatenate(rows))
        pos, gram, window, start, stop = (np.concatenate(c) for c in zip(*columns, strict=True))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(at), part.column("row").take(at), *map(pa.array, (pos, gram.view(np.int64), window.view(np.int64), start, stop))],
            ["doc_id", "row", "pos", "gram", "window", "start", "stop"],
        )


def repeated_spans(docs: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """(row, spans): the byte spans to remove from each document row that has any.

    `row` is the hash of doc_id and text. With keep_first a string is removed
    wherever an earlier copy exists (by doc_id, then place), so one copy stays;
    without it every copy goes.
    """
    return _repeated(_keyed(docs).where(F.octet_length("text") >= length), length, keep_first, utf8_texts)


def repeated_word_spans(docs: DataFrame, words: int) -> DataFrame:
    """(row, spans): the passages of `words` words or more that have an earlier copy.

    Spans count words, and words are what ASCII white space separates.
    """
    # Bytes of a hash that a span holds only in part belong to no repeated word.
    span = F.expr(f"transform(spans, s -> struct((s.start + {WORD_BYTES - 1}) div {WORD_BYTES} as start, s.stop div {WORD_BYTES} as stop))")
    # Each word has a byte and, but for the last, one that ends it.
    some = _keyed(docs).where(F.octet_length("text") >= 2 * words - 1)
    return _repeated(some, words * WORD_BYTES, True, _word_bytes).select("row", span.alias("spans"))


def _word_bytes(part: pa.RecordBatch) -> list[bytes]:
    """The texts with each word as a hash of WORD_BYTES bytes."""
    hashes = _WordHashes()
    return [np.fromiter(map(hashes.__getitem__, t.split()), np.uint32).tobytes() for t in utf8_texts(part)]


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = out = xxhash.xxh32_intdigest(word)
        return out


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", _row_key().alias("row"), "text")


def _repeated(docs: DataFrame, length: int, keep_first: bool, read: Reader) -> DataFrame:
    """repeated_spans of texts (doc_id, row, text) that have their row keys.

    `read` gives the byte strings to compare; tasks call it wherever they need them, so
    that no second Python worker has to hold them.
    """
    anchors, core, found = _anchor_table(docs, length, read), GRAM_BYTES, []
    most = min(ANCHOR_WINDOWS, max(ANCHOR_BYTES // (2 * length), 2))
    place = F.struct("doc_id", "row", "pos", "start", "stop")
    while True:
        anchors = stored(anchors, "anchors")
        shared = (
            anchors.groupBy("gram")
            .agg(F.count("*").alias("crowd"), (F.min("window") != F.max("window")).alias("mixed"))
            .where("crowd > 1")
        )
        # Stored first, so that the join below can split a gram that much of the corpus has.
        shared = stored(shared, "grams")
        likely = with_chance(anchors, F.col("gram"), shared.select("gram"), "likely").where("likely").drop("likely")
        shared = stored(likely.join(shared, "gram"), "shared")
        windows = stored(
            shared.groupBy("gram", "window")
            .agg(F.count("*").alias("copies"), F.min(place).alias("first"), F.max("mixed").alias("mixed"), F.max("crowd").alias("crowd")),
            "windows",
        )
        # The copies of a passage that much of the corpus has are dealt over several tasks.
        hands = F.ceil(F.col("crowd") / HAND_ROWS)
        dealt = shared.withColumn("hand", F.pmod(F.xxhash64("row", "pos"), hands))
        twice = windows.where("copies > 1").select("gram", "window", "first", F.explode(F.sequence(F.lit(0), hands - 1)).alias("hand"))
        repeats = dealt.join(twice, ["gram", "window", "hand"])
        if keep_first:
            repeats = repeats.where(~place.eqNullSafe(F.col("first")))
        found.append(repeats.select("row", "start", "stop"))
        differing = windows.where("mixed").select("gram", "first.*")
        crowded = differing.groupBy("gram").count().where(F.col("count") > most).select("gram")
        crowded = stored(crowded, "crowded")
        few = differing.join(crowded, "gram", "left_anti")
        found.append(_compared(_with_bytes(docs, few, read), length, keep_first))
        if core == length or crowded.isEmpty():
            break
        slack = length - core
        finer = length - (isqrt(slack) if slack > 32 else 0)
        anchors = _finer_table(docs, differing.join(crowded, "gram", "left_semi"), core, finer, length, read)
        core = finer
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionByName(more)
    return stored(
        spans.groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("spans")), "spans"
    )


def _with_places(docs: DataFrame, windows: DataFrame, *columns: str) -> DataFrame:
    """The texts of the windows, each with `places`: these columns of its windows."""
    places = windows.groupBy("row").agg(F.collect_list(F.struct(*columns)).alias("places"))
    likely = with_chance(docs, F.col("row"), windows.select("row"), "likely").where("likely").drop("likely")
    return likely.join(places, "row")


def _with_bytes(docs: DataFrame, windows: DataFrame, read: Reader) -> DataFrame:
    """Windows (gram, doc_id, row, start) with their bytes."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=1 << 18):
            out = [
                (p["gram"], i, p["start"], text[p["start"] : p["stop"]])
                for i, (text, places) in enumerate(zip(read(part), part.column("places").to_pylist(), strict=True))
                for p in places
            ]
            gram, at, start, body = zip(*out, strict=True)
            at = pa.array(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(gram), part.column("doc_id").take(at), part.column("row").take(at), pa.array(start), pa.array(body, pa.binary())],
                ["gram", "doc_id", "row", "start", "body"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = _with_places(docs, windows, "gram", "start", "stop")
    return texts.mapInArrow(cut, f"gram long, doc_id {kind}, row long, start long, body binary")


def _finer_table(
    docs: DataFrame, windows: DataFrame, core: int, finer: int, length: int, read: Reader
) -> DataFrame:
    def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            grams = []
            for text, places in zip(read(part), part.column("places").to_pylist(), strict=True):
                pos, gram = (np.array([p[k] for p in places], np.int64) for k in ("pos", "gram"))
                grams.append(_longer_grams(text, pos, gram, core, finer, length))
            yield from _anchor_rows(part, grams)

    return _with_places(docs, windows, "pos", "gram").mapInArrow(pick, _anchor_schema(docs))


def _compared(windows: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Spans of repeated strings among the windows of each gram."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > ARRAY_BYTES and row["gram"] != held[-1]["gram"]:
                    yield _array_spans(held, length, keep_first)
                    held, size = [], 0
                held.append(row)
                size += len(row["body"])
        if held:
            yield _array_spans(held, length, keep_first)

    ordered = windows.repartition("gram").sortWithinPartitions("gram", "doc_id", "row", "start")
    return ordered.mapInArrow(compare, "row long, start long, stop long")


def _array_spans(windows: list[dict], length: int, keep_first: bool) -> pa.RecordBatch:
    """Spans of strings that another window of the same gram holds too.

    Windows come sorted by gram and place; those of one row that overlap are joined.
    """
    texts: list[dict] = []
    for w in windows:
        last = texts[-1] if texts else None
        if last and (last["gram"], last["row"]) == (w["gram"], w["row"]) and w["start"] <= last["start"] + len(last["body"]):
            last["body"] += w["body"][last["start"] + len(last["body"]) - w["start"] :]
        else:
            texts.append(dict(w))
    sizes = np.array([len(t["body"]) for t in texts])
    ends = np.cumsum(sizes + 8)
    begins = ends - sizes - 8
    data = np.frombuffer(b"".join(t["body"] + bytes(8) for t in texts), np.uint8)
    owner = np.repeat(np.arange(len(texts)), sizes + 8)
    place, stop = np.arange(len(data)), (ends - 8)[owner]
    # One entry names the next quarter of a string, and which gram it belongs to;
    # what runs over the end of its text equals nothing else.
    part = length // 4 if length % 4 == 0 else length
    grams = np.cumsum([0] + [a["gram"] != b["gram"] for a, b in zip(texts, texts[1:], strict=False)])
    names = _Hashes(data).of(place, np.minimum(place + part, len(data)))
    salt = np.where(place + part > stop, place + len(texts), grams[owner]).astype(np.uint64)
    names = _mixed(names ^ _mixed(salt * np.uint64(_BASE))) >> np.uint64(21)
    suffixes = Suffixes(names.view(np.int64), depth=length, width=part)
    starts = np.flatnonzero(place + length <= stop)
    starts = starts[suffixes.tied(starts)]
    found = suffixes.previous_factors(starts, starts) >= length
    if not keep_first:
        found |= suffixes.previous_factors(starts, -starts) >= length
    marked = covered(len(data), starts[found], starts[found] + length)
    edges = np.flatnonzero(np.diff(np.r_[False, marked, False]))
    first, last = edges[::2], edges[1::2]
    at = owner[first]
    base = np.array([t["start"] for t in texts], np.int64)[at] - begins[at]
    rows = np.array([t["row"] for t in texts], np.int64)[at]
    return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(first + base), pa.array(last + base)], ["row", "start", "stop"])


def _cut(text: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """The bytes outside the spans, and the number of separate runs removed."""
    kept, end, runs = [], 0, 0
    for span in sorted(spans or (), key=lambda s: s["start"]):
        if span["start"] > end or not runs:
            kept.append(text[end : span["start"]])
            runs += 1
        end = max(end, span["stop"])
    kept.append(text[end:])
    return b"".join(kept), runs


def without_repeats(docs: DataFrame, length: int = 400, keep_first: bool = True) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept binary) for every document row.

    A null text is empty; texts shorter than `length` bytes lose nothing, and an
    empty table gives no rows. Columns other than doc_id and text are ignored.
    With keep_first, rows that repeat both doc_id and text count as one document.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(map(_unfolded, batches)):
            out = []
            for text, spans in zip(utf8_texts(part), part.column(-1).to_pylist(), strict=True):
                kept, runs = _cut(text, spans)
                out.append((len(text), len(text) - len(kept), runs, kept))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _with_spans(docs.select("doc_id", "text"), repeated_spans(docs, length, keep_first)).mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def drop_repeats(docs: DataFrame, length: int = 400, unit: str = "bytes") -> DataFrame:
    """`docs`, all rows and columns, with the later copies cut out of their texts.

    Passages count from `length` bytes or, with unit="words", words on. A character
    that a cut would split goes as a whole. Texts without repeats, null ones
    included, stay as they are, and an empty table stays empty. Rows that repeat both
    doc_id and text count as one document.
    """
    if unit not in ("bytes", "words"):
        raise ValueError(f"unit is bytes or words, not {unit!r}")
    in_words = unit == "words"
    spans = repeated_word_spans(docs, length) if in_words else repeated_spans(docs, length)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(map(_unfolded, batches)):
            kept, spans = [], part.column(-1).to_pylist()
            part = pa.RecordBatch.from_arrays(part.columns[:-1], schema=pa.schema(list(part.schema)[:-1]))
            for text, found in zip(part.column("text").to_pylist(), spans, strict=True):
                if found:
                    body = text.encode()
                    text = _cut(body, _byte_spans(body, found) if in_words else found)[0].decode(errors="ignore")
                kept.append(text)
            place = part.schema.get_field_index("text")
            yield part.set_column(place, part.schema.field("text"), pa.array(kept, part.schema.field("text").type))

    return _with_spans(docs, spans).mapInArrow(cut, docs.schema)


def _byte_spans(text: bytes, spans: list[dict]) -> list[dict]:
    """Spans of words as spans of the text's bytes."""
    edges = [m.span() for m in re.finditer(rb"\S+", text)]
    return [{"start": edges[s["start"]][0], "stop": edges[s["stop"] - 1][1]} for s in spans]


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """All rows as (doc, spans), with the columns of `docs` in a struct so that no name clashes."""
    rows = docs.select(F.struct("*").alias("doc"), _row_key().alias("row"))
    marked = with_chance(rows, F.col("row"), spans.select("row"), "likely")
    found = marked.where("likely").join(spans, "row", "left").select("doc", "spans")
    none = F.lit(None).cast(spans.schema["spans"].dataType)
    return found.unionByName(marked.where("not likely").select("doc", none.alias("spans")))


def _unfolded(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The columns of the struct `doc`, and the spans last."""
    doc = pa.RecordBatch.from_struct_array(batch.column("doc"))
    return pa.RecordBatch.from_arrays([*doc.columns, batch.column("spans")], [*doc.schema.names, ""])
