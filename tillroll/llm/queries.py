"""Corpus jobs as functions of (spark, root): each runs one operator over a whole table.

`root` holds one Parquet table per name (`documents`, `embeddings`, `labels`).
The results are digests that are easy to compare and to store; the operators
themselves return texts, spans, vectors and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    centroids,
    lexical_search,
    packing,
    passages,
    personal_data,
    piece_bpe,
    quality,
    simhash,
    suffix_tree_lm,
    token_planes,
    toxicity,
    trie_bpe,
    vectors,
)
from tillroll.session import scratch_path

SEQUENCE_TOKENS = 1024


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document (4-word shingles, 4 bits)."""
    return simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=4, max_bits=4)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that belong to a 400-byte string found more than once."""
    cut = passages.without_repeats(_table(spark, root, "documents"), length=400, keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; a fifth of them is held out of training."""
    docs = _table(spark, root, "documents")
    model = toxicity.train_from_labels(docs, _table(spark, root, "labels"))
    return toxicity.with_scores(docs, model).select(
        "doc_id",
        toxicity.held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts, digest and places of personal data in every document."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.with_spans(docs, personal_data.train_classifier(docs))
    counts = [personal_data.count_of(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *counts,
        F.sha2(personal_data.span_text("base"), 256).alias("base_sha256"),
        personal_data.span_text("spans").alias("spans"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every document piece in training sequences of 1024 tokens."""
    docs = _table(spark, root, "documents")
    pieces = packing.tokenized_pieces(docs, _tokenizer("byte_bpe_50k.json"), capacity=SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Stores the token ids of all documents as byte planes and digests what is read back."""
    path = scratch_path(spark, "tokens")
    token_planes.write_tokens(_table(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"), path)
    return token_planes.token_digests(spark, path)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.with_quality(_table(spark, root, "documents"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding (cosine 0.93 within a label)."""
    return vectors.near_vectors(_table(spark, root, "embeddings"), min_cosine=0.93)


def word_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's lower-case word BPE encoding and of its decoded text."""
    return trie_bpe.encoding_digests(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a tenth of them is held out of training."""
    return suffix_tree_lm.text_scores(_table(spark, root, "documents"), training=~toxicity.held_out(10))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every 64-component embedding after three rounds of k-means with 16 centroids."""
    return centroids.clustered(_table(spark, root, "embeddings"), clusters=16, rounds=3, width=64)


def piece_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's SentencePiece encoding and of its decoded text."""
    return piece_bpe.encoding_digests(_table(spark, root, "documents"), _tokenizer("piece_bpe_32k.model"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that score highest for each benchmark item's terms."""
    return lexical_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"), limit=10)
