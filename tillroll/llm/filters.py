"""Keeping rows that can't match out of a join's shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of 64 bits in a filter: 16 MB. Beyond some ten million keys more rows pass that needn't.
FILTER_WORDS = 1 << 20


def _place(key: Column) -> tuple[Column, Column]:
    """The filter word and the bit that stand for a 64-bit hash."""
    word = F.shiftrightunsigned(key, 6).bitwiseAND(F.lit(FILTER_WORDS - 1))
    return word, F.expr("shiftleft(1L, cast(_key & 63 as int))")


def with_chance(rows: DataFrame, key: Column, keys: DataFrame, flag: str) -> DataFrame:
    """`rows` with a column `flag`, false only if `key` is not among `keys`.

    `keys` has one column of 64-bit hashes, as `key` is. Their bits are gathered in a
    table of bounded size, which is broadcast.
    """
    word, bit = _place(F.col("_key"))
    bits = keys.toDF("_key").groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = rows.select(F.struct("*").alias("_all"), key.alias("_key")).withColumn("_word", word).withColumn("_bit", bit)
    chance = F.coalesce(F.col("_bits").bitwiseAND(F.col("_bit")) != 0, F.lit(False))
    return marked.join(F.broadcast(bits), "_word", "left").select("_all.*", chance.alias(flag))
