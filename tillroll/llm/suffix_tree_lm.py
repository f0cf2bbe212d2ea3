"""A probabilistic suffix tree over words, and the probabilities it gives to texts.

A node stands for the last words before a place; its parent forgets the oldest
one. Every context that occurs MIN_CONTEXT times is a node, so the tree grows
with the corpus. A node's own next-word distribution is used only if it diverges
from the parent's by more than the extra parameters are worth. Distributions are
smoothed with the parent's, and a word is scored in the state of the longest
suffix whose distribution was kept.

The tree is a table of word sequences ("grams"), never a structure in memory. A
gram changes the log probability of a text by a fixed weight wherever it occurs:
as a context, by what its distribution leaves to the parent's; as a context with
its next word, by what the distribution says beyond that. So a text's score is a
sum over its grams, found by a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import stored, text_slices, utf8_texts

SLICE_BYTES = 4 << 20
# Least occurrences of a context, and of a next word in it.
MIN_CONTEXT, MIN_NEXT = 32, 2
# Grams whose keys or weights every task holds, the most frequent ones; those of others are joined.
COMMON_GRAMS = 500_000
# Bits of the filters that keep most grams without a weight out of shuffles.
FILTER_BITS = 1 << 27
PRIOR = 0.1
SMOOTHING = 50.0
_END = b" "  # no word is a space, so this names the end of a text

_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def _numbered(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, word numbers of all tokens, and tokens of each text."""
    numbers = {_END: 0}
    add, codes, sizes = numbers.setdefault, [], []
    for text in texts:
        before = len(codes)
        codes += [add(w, len(numbers)) for w in text.lower().split()]
        codes.append(0)
        sizes.append(len(codes) - before)
    keys = np.fromiter((xxhash.xxh64_intdigest(w) for w in numbers), np.uint64, len(numbers)).view(np.int64)
    return keys, np.array(codes, np.int64), np.array(sizes, np.int64)


def _turned(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))


def _hash_long(values: np.ndarray, seed: np.ndarray) -> np.ndarray:
    out = (seed + _P5 + np.uint64(8)) ^ (_turned(values * _P2, 31) * _P1)
    out = _turned(out, 27) * _P1 + _P4
    out = (out ^ (out >> np.uint64(33))) * _P2
    out = (out ^ (out >> np.uint64(29))) * _P3
    return out ^ (out >> np.uint64(32))


def gram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of contexts followed by a word, equal to Spark's xxhash64(context, word)."""
    seed = _hash_long(contexts.view(np.uint64), np.full(1, 42, np.uint64))
    return _hash_long(words.view(np.uint64), seed).view(np.int64)


def _grams(words: np.ndarray, sizes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ends, keys) of the grams of 1, 2, ... words that lie within a text."""
    followed, ends, keys = np.ones(len(words), bool), np.arange(len(words)), words
    followed[np.cumsum(sizes) - 1] = False
    yield ends, keys
    for _ in range(longest - 1):
        inside = np.flatnonzero(followed[ends])
        ends = ends[inside] + 1
        keys = gram_keys(keys[inside], words[ends])
        yield ends, keys


def _filter(keys: DataFrame) -> np.ndarray:
    """A bitmap of the column `key`. It has a fixed size: with many keys it lets more others pass."""
    slot = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    table = keys.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[table.column("at").to_numpy()] = table.column("bits").to_numpy()
    return out


def _passing(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (bitmap[(keys & (FILTER_BITS - 1)) >> 6] >> (keys & 63)) & 1 == 1


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): occurrences of each word hash in all texts, ends of texts included."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES):
            keys, codes, _ = _numbered(utf8_texts(part))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.bincount(codes, minlength=len(keys)))], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _least_held(rows: DataFrame) -> int:
    """The least count `n` at which all rows that frequent fit in every task."""
    held = 0
    for row in rows.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        held += row["count"]
        if held > COMMON_GRAMS:
            return row["n"] + 1
    return 1


def _held(rows: DataFrame, key: str, least: int) -> np.ndarray:
    """The sorted keys that every task holds, of those counted at least `least` times."""
    least = max(least, _least_held(rows))
    return np.sort(rows.where(F.col("n") >= least).select(key).toArrow().column(key).to_numpy())


def _places(held: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of `keys` among the sorted keys `held`, and which of them are there."""
    place = np.searchsorted(held, keys)
    return place, (np.r_[held, 0][place] == keys) & (place < len(held))


def _next_words(docs: DataFrame, grams: DataFrame, length: int, held_words: np.ndarray) -> DataFrame:
    """(context, word, n): the repeated next words of contexts of `length` words.

    `grams` has the counts of all repeated grams of that length. A next word can only
    repeat if the gram without the oldest word does, so the others are not counted.
    Most pairs come up once; to shuffle fewer bytes, a pair of keys that every task
    holds travels as their two places in one number, with 0 for the word.
    """
    held_contexts = _held(grams, "gram", MIN_CONTEXT)
    repeated = _filter(grams.where(F.col("n") >= MIN_NEXT).select(F.col("gram").alias("key")))
    contexts = _filter(grams.where(F.col("n") >= MIN_CONTEXT).select(F.col("gram").alias("key")))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, limit=SLICE_BYTES):
            keys, codes, sizes = _numbered(utf8_texts(part))
            words = keys[codes]
            for ends, found in _grams(words, sizes, length):
                pass
            # Texts end with a token of their own, which no context holds.
            open_ = np.flatnonzero(_passing(contexts, found) & (codes[ends] != 0))
            after = np.zeros(len(words), bool)
            after[ends[_passing(repeated, found)]] = True
            open_ = open_[after[ends[open_] + 1]]
            context, word = found[open_], words[ends[open_] + 1]
            _, first, n = np.unique(gram_keys(context, word), return_index=True, return_counts=True)
            context, word = context[first], word[first]
            (at, held), (to, held_too) = _places(held_contexts, context), _places(held_words, word)
            short = held & held_too
            context, word = np.where(short, at << 32 | to, context), np.where(short, 0, word)
            yield pa.RecordBatch.from_arrays([pa.array(context), pa.array(word), pa.array(n)], ["context", "word", "n"])

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, word = (batch.column(c).to_numpy().copy() for c in ("context", "word"))
            short = np.flatnonzero(word == 0)
            word[short] = held_words[context[short] & 0xFFFFFFFF]
            context[short] = held_contexts[context[short] >> 32]
            yield pa.RecordBatch.from_arrays([pa.array(context), pa.array(word), batch.column("n")], ["context", "word", "n"])

    columns = "context long, word long, n long"
    rows = docs.select("text").mapInArrow(count, columns).groupBy("context", "word").agg(F.sum("n").alias("n"))
    return rows.where(F.col("n") >= MIN_NEXT).mapInArrow(unpack, columns)


def grow_tree(docs: DataFrame, counts: DataFrame, total: int, distinct: int, max_depth: int = 4) -> DataFrame:
    """Fits the tree to `docs`, whose word_counts are `counts`.

    Returns (key, n, base, more): what each occurrence of a gram adds to the natural
    log probability by word frequencies alone, beyond an unknown word's, and to the
    tree's beyond that. A gram can have two rows, as a context and as a next word.
    """
    scale = total + PRIOR * (distinct + 1)
    zero = F.lit(0.0)
    weights = counts.select(F.col("word").alias("key"), "n", F.log((F.col("n") + PRIOR) / PRIOR).alias("base"), zero.alias("more"))
    # `shorter` is the gram without its oldest word, `chance` that of its last word after the others.
    grams = counts.select(F.col("word").alias("gram"), F.lit(None).cast("long").alias("shorter"), "n", ((F.col("n") + PRIOR) / scale).alias("chance"))
    counted = grams = grams.where(F.col("n") >= MIN_NEXT)
    held_words = _held(counts, "word", MIN_NEXT)
    for depth in range(1, max_depth + 1):
        contexts = counted.where(F.col("n") >= MIN_CONTEXT).select(F.col("gram").alias("context"), F.col("shorter").alias("parent"), F.col("n").alias("total"))
        found = _next_words(docs, counted, depth, held_words).join(contexts, "context")
        shorter = F.col("word") if depth == 1 else F.xxhash64("parent", "word")
        found = found.select("context", "total", F.xxhash64("context", "word").alias("gram"), shorter.alias("shorter"), "n")
        # Whatever repeats after a context also does after its parent, so no row is lost.
        above = grams.select(F.col("gram").alias("shorter"), F.col("chance").alias("above"))
        found = counted = stored(found.join(above, "shorter"), "grams")
        if found.isEmpty():
            break
        own = (F.col("n") + SMOOTHING * F.col("above")) / (F.col("total") + SMOOTHING)
        kept = stored(_diverging(found.withColumn("own", own)), "contexts")
        found = found.join(kept.select("context", "back"), "context", "left").withColumn("own", own)
        more = F.log(F.col("own") / F.col("above")) - F.col("back")
        weights = weights.unionByName(kept.select(F.col("context").alias("key"), F.col("total").alias("n"), zero.alias("base"), F.col("back").alias("more")))
        weights = weights.unionByName(found.where("back is not null").select(F.col("gram").alias("key"), "n", zero.alias("base"), more.alias("more")))
        grams = found.select("gram", "shorter", "n", F.when(F.col("back").isNull(), F.col("above")).otherwise(F.col("own")).alias("chance"))
    return weights


def _diverging(found: DataFrame) -> DataFrame:
    """(context, total, back) where a smoothed distribution is worth its parameters.

    `back` is the log weight of what it leaves to the parent's.
    """
    gain = F.col("n") * F.log(F.col("own") / F.col("above"))
    sums = found.groupBy("context", "total").agg(
        F.count("*").alias("words"), F.sum("n").alias("seen"), F.sum(gain).alias("gain"),
        F.greatest(1 - F.sum("own"), F.lit(1e-12)).alias("left"), F.greatest(1 - F.sum("above"), F.lit(1e-12)).alias("left_above"),
    ).withColumn("back", F.log(F.col("left") / F.col("left_above")))
    cost = (F.col("words") + 1) * F.log("total") / 2
    return sums.where(F.col("gain") + (F.col("total") - F.col("seen")) * F.col("back") > cost).select("context", "total", "back")


def _common(weights: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The least count at which all grams that frequent fit in every task, and their keys and weights."""
    least = _least_held(weights)
    table = weights.where(F.col("n") >= least).toArrow()
    keys, at = np.unique(table.column("key").to_numpy(), return_inverse=True)
    return least, keys, *(np.bincount(at, table.column(c).to_numpy(), len(keys)) for c in ("base", "more"))


def text_scores(docs: DataFrame, training: Column, max_depth: int = 4) -> DataFrame:
    """Scores every text with a tree and word counts from the rows where `training` is true.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score and score: log10 probabilities of the text by word
    frequencies alone, and by the tree. Texts are lower-cased (A-Z) and split at
    ASCII white space; the end of a text is a token, so null and empty texts have
    one. An empty table gives no rows; other columns are ignored, and rows that
    repeat a doc_id are scored each on their own.
    """
    training = F.coalesce(training, F.lit(False))
    corpus = docs.where(training)
    counts = stored(word_counts(corpus), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    weights = stored(grow_tree(corpus, counts, total, distinct, max_depth), "weights")
    least, common, common_base, common_more = _common(weights)
    others = weights.where(F.col("n") < least)
    weighted = _filter(weights.select("key"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for part in text_slices(batches, limit=SLICE_BYTES):
            keys, codes, sizes = _numbered(utf8_texts(part))
            owner, texts = np.repeat(np.arange(len(sizes)), sizes), len(sizes)
            base, more, known = np.zeros(texts), np.zeros(texts), np.zeros(texts, np.int64)
            rest = []
            for ends, found in _grams(keys[codes], sizes, max_depth + 1):
                open_ = np.flatnonzero(_passing(weighted, found))
                text, found = owner[ends[open_]], found[open_]
                place, held = _places(common, found)
                rest.append((text[~held], found[~held]))
                text, place = text[held], place[held]
                base += np.bincount(text, common_base[place], texts)
                more += np.bincount(text, common_more[place], texts)
                known += np.bincount(text[common_base[place] > 0], minlength=texts)
            text, found = (np.concatenate(c) for c in zip(*rest, strict=True))
            # A row for each text, then one for each gram whose weight is to be joined.
            own = pa.StructArray.from_arrays(
                [part.column("doc_id"), part.column("training"), *map(pa.array, (sizes, known, base, more))],
                ["doc_id", "training", "n_tokens", "known", "base", "more"],
            )
            numbers = row + np.arange(texts)
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(numbers), own], ["row", "gram", "own"])
            order = np.argsort(text, kind="stable")
            columns = [pa.array(row + text[order]), pa.array(found[order]), pa.nulls(len(found), own.type)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "gram", "own"])
            row += texts

    kind = docs.schema["doc_id"].dataType.simpleString()
    own = f"struct<doc_id: {kind}, training: boolean, n_tokens: long, known: long, base: double, more: double>"
    scored = docs.select("doc_id", training.alias("training"), "text").mapInArrow(score, f"row long, gram long, own {own}")
    # Rows of texts match nothing; their numbers only spread them over the tasks.
    scored = scored.join(others, (F.col("gram") == F.col("key")) & F.col("own").isNull(), "left")
    scored = scored.groupBy("row").agg(
        *(F.max(f"own.{c}").alias(c) for c in ("doc_id", "training", "n_tokens")),
        (F.sum(F.coalesce("own.known", F.lit(0))) + F.count_if(F.col("base") > 0)).alias("n_known"),
        *(F.sum(F.coalesce(f"own.{c}", c, F.lit(0.0))).alias(c) for c in ("base", "more")),
    )
    unknown = F.log(F.lit(PRIOR / (total + PRIOR * (distinct + 1))))
    base, more, ten = F.col("n_tokens") * unknown + F.col("base"), F.col("more"), F.log(F.lit(10.0))
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
        F.lit(total).cast("long").alias("train_tokens"), (base / ten).alias("base_score"), ((base + more) / ten).alias("score"),
    )
