"""A blocked Bloom filter in built-in functions: four bits of a key lie within one word of 64."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter grows with its keys up to this many words (2 MB); more keys only let more false hits through.
MAX_WORDS = 1 << 18


def _bits(key: Column) -> Column:
    """The four bits of a key within its word, by another hash than the one that picks the word."""
    place = lambda s: F.shiftrightunsigned(F.hash(key), s).bitwiseAND(F.lit(63))
    one = [F.call_function("shiftleft", F.lit(1).cast("long"), place(s)) for s in (0, 6, 12, 18)]
    return one[0].bitwiseOR(one[1]).bitwiseOR(one[2]).bitwiseOR(one[3])


def blocked_bloom(keys: DataFrame, bits_per_key: int = 16) -> Callable[[Column], Column]:
    """A condition that holds for every key of the table's only column, and for few others.

    The table should be written down: it is counted and read again.
    """
    key = F.col(keys.columns[0])
    words = min(MAX_WORDS, max(1, keys.count() * bits_per_key // 64))
    word = lambda k: F.pmod(F.xxhash64(k), F.lit(words)).cast("int")
    filled = keys.groupBy(word(key).cast("long").alias("id")).agg(F.bit_or(_bits(key)).alias("bits"))
    bloom = (keys.sparkSession.range(words).join(filled, "id", "left")
             .agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))).alias("w"))
             .select(F.col("w.bits")).scalar())
    return lambda k: F.get(bloom, word(k)).bitwiseAND(_bits(k)) == _bits(k)


def join_few(rows: DataFrame, few: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Join wide rows with the few of them that a table of findings names.

    Returns the rows that may be in ``few``, left-joined with it, and all others with the same
    columns. Only the first ones are shuffled. ``few`` has each key once and is written down.
    The join is the same at every size, so its cost grows with what was found.
    """
    passes = blocked_bloom(few.select(F.xxhash64(*keys).alias("key")))
    maybe = F.coalesce(passes(F.xxhash64(*keys)), F.lit(False))
    found = [F.lit(None).cast(f.dataType).alias(f.name) for f in few.schema.fields if f.name not in keys]
    joined = rows.where(maybe).join(few.hint("merge"), keys, "left")
    return joined, rows.where(~maybe).select("*", *found)
