"""Reproducible randomness that does not depend on partitioning.

``rand(seed)`` changes with partition layout, so every draw here is a hash of
(seed, purpose, row key): the first 13 hex digits of an MD5 digest over 2**52,
a uniform value in [0, 1). The same rows come out on any cluster size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(2**52)


def uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) determined by seed, purpose and key columns."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("long") / F.lit(_SCALE)


DIGEST_SLICES = 9  # a SHA-512 digest has 128 hex digits: nine 13-digit slices


def digest(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A SHA-512 hex digest of (seed, purpose, keys): the source of several draws at once."""
    parts = [F.lit(str(seed)), F.lit(purpose)] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    return F.sha2(F.concat_ws(":", *parts), 512)


def uniform_slice(hex_digest: Column, i: int) -> Column:
    """The i-th independent uniform in [0, 1) of a digest (i < DIGEST_SLICES)."""
    if not 0 <= i < DIGEST_SLICES:
        raise ValueError(f"a digest holds {DIGEST_SLICES} draws, asked for draw {i}")
    chunk = F.substring(hex_digest, 1 + 13 * i, 13)
    return F.conv(chunk, 16, 10).cast("long") / F.lit(_SCALE)


def uniform_int(seed: int, purpose: str, lo: Column | int, hi: Column | int, *keys) -> Column:
    """A uniform integer in [lo, hi] inclusive."""
    lo_c = F.lit(lo) if isinstance(lo, int) else lo
    hi_c = F.lit(hi) if isinstance(hi, int) else hi
    span = (hi_c - lo_c + 1).cast("double")
    return (lo_c + F.floor(uniform(seed, purpose, *keys) * span)).cast("long")


def uniform_date(seed: int, purpose: str, start: Column, end: Column, *keys) -> Column:
    """A uniform date from start to end inclusive."""
    span = F.datediff(end, start)
    offset = F.floor(uniform(seed, purpose, *keys) * (span + 1).cast("double")).cast("int")
    return F.date_add(start, offset)


def categorical(u: Column, labels: Sequence, weights: Sequence[float]) -> Column:
    """Maps a uniform draw to a label with the given relative weights."""
    total = float(sum(weights))
    bound = 0.0
    expr = None
    for label, weight in zip(labels[:-1], weights[:-1]):
        bound += weight / total
        cond = u < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    last = F.lit(labels[-1])
    return last if expr is None else expr.otherwise(last)


def pick(u: Column, values: Sequence[str]) -> Column:
    """A uniformly chosen element of a fixed list of values."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))
