"""Toxicity scores from confirmed toxic examples and unlabelled text.

Few corpora have checked clean examples, so the classifier is trained on two
sets only: documents confirmed as toxic, and a sample of all documents, whose
labels stay hidden. The non-negative positive-unlabelled risk corrects for the
toxic share of that sample:

    share * loss(toxic as 1) + max(0, loss(sample as 0) - share * loss(toxic as 0))

Features are words and word beginnings, which also catch inflected insults.
Only those that are clearly more frequent in the toxic set are kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.texts import stored, string_texts, text_slices

# Bounds of the training sample and of the model.
MAX_TOXIC = 4_000
MAX_UNLABELLED = 8_000
MAX_FEATURES = 4_096
# A feature is kept when its toxic share exceeds its general one by so many standard errors.
MIN_Z = 4.0
BEGINNINGS = (4, 5, 6, 8)
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalpha())
# Words whose features a scoring task remembers.
_REMEMBERED = 200_000


def word_features(word: str) -> list[str]:
    """A lower-case word without outer signs, and its longer-than beginnings (`begin+`)."""
    core = word.strip(_EDGES)
    return [core, *(core[:k] + "+" for k in BEGINNINGS if len(core) > k)] if core else []


@dataclass
class ToxicityModel:
    """Feature weights of a logistic classifier; the default calls nothing toxic."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -20.0


class _KnownFeatures(dict):
    """Weighted features of words, worked out on first sight."""

    def __init__(self, weights: Iterable[str]):
        super().__init__()
        self.names = {name: i for i, name in enumerate(weights)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= _REMEMBERED:
            self.clear()
        found = tuple(self.names[f] for f in word_features(word) if f in self.names)
        self[word] = found
        return found

    def of(self, text: str) -> list[int]:
        held: set[int] = set()
        for word in set(text.lower().split()):
            if found := self[word]:
                held.update(found)
        return sorted(held)


def fit_weights(toxic: list[list[int]], sample: list[list[int]], size: int, share: float) -> np.ndarray:
    """Minimises the non-negative risk with Adam; returns `size` weights and the bias.

    Documents are lists of feature numbers.
    """
    docs = [*toxic, *sample]
    row = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    column = np.array([f for d in docs for f in d], np.int64)
    is_toxic = np.arange(len(docs)) < len(toxic)
    per_doc = np.where(is_toxic, share / len(toxic), 1 / len(sample))
    theta = np.zeros(size + 1)
    theta[size] = np.log(share / (1 - share))
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, 401):
        z = theta[size] + np.bincount(row, theta[column], len(docs))
        as_clean = np.logaddexp(0, z) * per_doc
        p = 1 / (1 + np.exp(-z))
        clean_risk = as_clean[~is_toxic].sum() - as_clean[is_toxic].sum()
        # The corrected clean risk cannot be negative; where it is, step back from it.
        sign = 1 if clean_risk >= 0 else -1
        slope = np.where(is_toxic, (sign > 0) * (p - 1) * per_doc - sign * p * per_doc, sign * p * per_doc)
        grad = np.r_[np.bincount(column, slope[row], size), slope.sum()] + 1e-5 * np.r_[theta[:size], 0]
        mean, spread = 0.9 * mean + 0.1 * grad, 0.99 * spread + 0.01 * grad**2
        theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return theta


def train(docs: DataFrame, toxic_ids: DataFrame, share: float) -> ToxicityModel:
    """Fits the model on bounded samples of `docs`; `toxic_ids` holds doc_id of confirmed ones.

    `share` is the toxic share of all documents. Samples are drawn by the hash of
    doc_id. Without confirmed examples or documents the model calls nothing toxic.
    """
    toxic_ids = toxic_ids.select("doc_id").where("doc_id is not null").distinct()
    n_toxic, n_docs = toxic_ids.count(), docs.count()
    if not (n_toxic and n_docs and 0 < share < 1):
        return ToxicityModel()
    chosen = toxic_ids.where(_drawn("toxic", MAX_TOXIC / n_toxic)).withColumn("toxic", F.lit(True))
    sample = stored(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
        .select("text", F.coalesce("toxic", F.lit(False)).alias("toxic"), _drawn("sample", MAX_UNLABELLED / n_docs).alias("any"))
        .where("toxic or any"),
        "sample",
    )
    sizes = sample.agg(F.count_if("toxic").alias("toxic"), F.count_if("any").alias("any")).first()
    if not (sizes["toxic"] and sizes["any"]):
        return ToxicityModel()

    counts = _counts(sample.where("toxic")).where("n > 2").withColumnRenamed("n", "in_toxic")
    counts = stored(counts, "features")
    general = _counts(sample.where("any")).withColumnRenamed("n", "in_sample")
    a, b = F.col("in_toxic") / sizes["toxic"], F.coalesce("in_sample", F.lit(0)) / sizes["any"]
    pooled = (F.col("in_toxic") + F.coalesce("in_sample", F.lit(0))) / (sizes["toxic"] + sizes["any"])
    z = (a - b) / F.sqrt(pooled * (1 - pooled) * (1 / sizes["toxic"] + 1 / sizes["any"]) + 1e-12)
    best = counts.join(general, "feature", "left").select("feature", z.alias("z")).where(F.col("z") >= MIN_Z)
    names = [r["feature"] for r in best.orderBy(F.desc("z"), "feature").limit(MAX_FEATURES).collect()]
    if not names:
        return ToxicityModel()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _KnownFeatures(names)
        for part in text_slices(batches):
            held = pa.array([known.of(t) for t in string_texts(part)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("toxic"), part.column("any"), held], ["toxic", "any", "held"])

    rows = sample.mapInArrow(encode, "toxic boolean, any boolean, held array<int>").collect()
    theta = fit_weights([r["held"] for r in rows if r["toxic"]], [r["held"] for r in rows if r["any"]], len(names), share)
    return ToxicityModel(dict(zip(names, theta[:-1].tolist(), strict=True)), float(theta[-1]))


def _drawn(purpose: str, part: float) -> Column:
    """True for about `part` of all doc_ids."""
    return F.pmod(F.xxhash64("doc_id", F.lit(purpose)), F.lit(1 << 30)) < F.lit(int(min(part, 1.0) * (1 << 30)))


def _counts(texts: DataFrame) -> DataFrame:
    """(feature, n): documents that hold each feature."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            held: Counter[str] = Counter()
            for text in string_texts(part):
                held.update({f for w in set(text.lower().split()) for f in word_features(w)})
            yield pa.RecordBatch.from_arrays(
                [pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["feature", "n"]
            )

    return texts.select("text").mapInArrow(count, "feature string, n long").groupBy("feature").agg(F.sum("n").alias("n"))


def with_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every document: the chance, 0 to 1, that the text is toxic.

    Null, empty and unknown texts get the score of a text without any of the
    model's features. Texts of any length are read whole and repeated rows score alike.
    An empty table gives no rows; columns other than doc_id and text are ignored.
    """
    weights, bias = np.array(list(model.weights.values())), model.bias
    names = list(model.weights)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _KnownFeatures(names)
        for part in text_slices(batches):
            z = np.array([bias + weights[held].sum() if (held := known.of(t)) else bias for t in string_texts(part)])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(-z)))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of `docs`, all columns, whose text scores below `threshold`.

    Repeated rows stay or go together, and an empty table stays empty.
    """
    weights, names, bias = np.array(list(model.weights.values())), list(model.weights), model.bias
    most = np.log(threshold / (1 - threshold))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _KnownFeatures(names)
        for part in text_slices(batches):
            z = [bias + weights[known.of(t)].sum() for t in string_texts(part)] if names else [bias] * part.num_rows
            yield part.filter(pa.array(np.array(z) < most))

    return docs.mapInArrow(keep, docs.schema)


def held_out(folds: int = 5) -> Column:
    """True for the documents kept from training: crc32 of doc_id as text, modulo `folds`, is 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def train_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the labels of documents that are not held out.

    `labels` has doc_id and toxic (0 or 1); null labels and unknown ids don't count.
    """
    known = labels.where("toxic is not null").where(~held_out())
    share = known.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    return train(docs.where(~held_out()), known.where("toxic = 1"), share)
