"""Relational building blocks with exact text and NULL-equals-NULL semantics.

Everything composes built-in DataFrame operators. Null-safe equality is written with
``eqNullSafe`` so equi-joins stay hash or sort-merge joins (never nested loops); keys are
never concatenated or hashed into one value, which would confuse ('a', NULL) with (NULL, 'a').
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Conjunction of ``left.a <=> right.b`` over the given column pairs."""
    return reduce(lambda a, b: a & b, [left[a].eqNullSafe(right[b]) for a, b in pairs])


def null_safe_match(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows in which every column pair is equal or both NULL."""
    return df.where(reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(b)) for a, b in pairs]))


def project_rename(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select and alias: ``{target: source}`` in target order."""
    return df.select(*[(F.col(s) if isinstance(s, str) else s).alias(t) for t, s in mapping.items()])


def lookup_key(fact: DataFrame, dim: DataFrame, on: tuple[str, str], key: str, as_name: str | None = None) -> DataFrame:
    """Inner equi-join swapping a source id for the surrogate ``key``; exact text comparison.

    NULL and unknown ids drop out; a source id held by several dimension rows multiplies
    the fact row. Adaptive execution picks a broadcast when the dimension is small and
    splits skewed keys otherwise.
    """
    fact_col, dim_col = on
    d = dim.select(F.col(dim_col).alias("__sf_lookup"), F.col(key).alias(as_name or key))
    return fact.join(d, fact[fact_col] == d["__sf_lookup"], "inner").drop("__sf_lookup")


def frequent_values(df: DataFrame, column: str) -> list:
    """The values that more than one in 200 rows hold, so fewer than 200; NULL is left out."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("total"))
    return [r[0] for r in counts.join(F.broadcast(total), F.col("n") * 200 > F.col("total")).select(column).collect()]


def join_spread(fact: DataFrame, dim: DataFrame, on: tuple[str, str], spread_by: Sequence[str], frequent: Sequence,
                pieces: int = 64) -> DataFrame:
    """Inner equi-join in which the rows of a ``frequent`` key don't all meet in one task.

    Such a key is joined in ``pieces`` parts, dealt by the columns ``spread_by``, and its rows
    of ``dim`` are repeated for each part.
    """
    fact_col, dim_col = on
    if not frequent:
        return fact.join(dim, F.col(fact_col) == F.col(dim_col))
    part = F.when(F.col(fact_col).isin(*frequent), F.pmod(F.xxhash64(*spread_by), F.lit(pieces)).cast("int")).otherwise(0)
    parts = F.when(F.col(dim_col).isin(*frequent), F.sequence(F.lit(0), F.lit(pieces - 1))).otherwise(F.array(F.lit(0)))
    left, right = fact.withColumn("__sf_part", part), dim.withColumn("__sf_at", F.explode(parts))
    return left.join(right, (F.col(fact_col) == F.col(dim_col)) & (F.col("__sf_part") == F.col("__sf_at"))).drop("__sf_part", "__sf_at")


def lookup_key_null_safe(
    fact: DataFrame, dim: DataFrame, pairs: Sequence[tuple[str, str]], key: str, as_name: str | None = None
) -> DataFrame:
    """Inner join on several columns where NULL matches NULL and '' matches only ''."""
    renamed = dim.select(*[F.col(b).alias(f"__sf_k{i}") for i, (_, b) in enumerate(pairs)],
                         F.col(key).alias(as_name or key))
    cond = reduce(lambda x, y: x & y,
                  [fact[a].eqNullSafe(renamed[f"__sf_k{i}"]) for i, (a, _) in enumerate(pairs)])
    return fact.join(renamed, cond, "inner").drop(*[f"__sf_k{i}" for i in range(len(pairs))])


def find_orphans(fact: DataFrame, dim: DataFrame, on: tuple[str, str]) -> DataFrame:
    """Fact rows with no dimension match, NULL keys included: exactly what ``lookup_key`` drops."""
    fact_col, dim_col = on
    d = dim.select(F.col(dim_col).alias("__sf_lookup"))
    return fact.join(d, fact[fact_col] == d["__sf_lookup"], "left_anti")


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``SELECT DISTINCT``: NULLs equal each other and differ from ''."""
    return (df.select(*columns) if columns else df).distinct()


def distinct_on(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """One whole row per key: the smallest by ``order_by`` ascending, NULLs last.

    ``order_by`` holds column names or ascending sort-key expressions (negate a number or
    a timestamp's microseconds for descending order). Written as a grouped ``min`` of a
    struct, so each map task keeps one candidate per key before the shuffle; a key holding
    a large share of the rows costs no more than others. Each ordering value is preceded
    by its NULL flag so NULLs sort last, and columns of the order travel only once.
    """
    ordered = {c: f"v{i}" for i, c in enumerate(order_by) if isinstance(c, str) and c not in keys}
    others = [c for c in df.columns if c not in keys and c not in ordered]
    fields = []
    for i, c in enumerate(order_by):
        v = F.col(c) if isinstance(c, str) else c
        fields += [v.isNull().alias(f"n{i}"), v.alias(f"v{i}")]
    payload = F.struct(*fields, *[F.col(c).alias(f"c{i}") for i, c in enumerate(others)])
    best = df.groupBy(*keys).agg(F.min(payload).alias("__sf_best"))
    at = ordered | {c: f"c{i}" for i, c in enumerate(others)}
    return best.select(*[F.col(c) if c in keys else F.col(f"__sf_best.{at[c]}").alias(c) for c in df.columns])


def null_safe_equal_all(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Every pair equal or both NULL."""
    return reduce(lambda a, b: a & b, [x.eqNullSafe(y) for x, y in zip(left, right)])


def count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("count"))


def count_distinct_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Scalar number of distinct keys, keys holding NULLs included (unlike ``count(DISTINCT a, b)``)."""
    return df.select(*keys).distinct().agg(F.count(F.lit(1))).scalar()


def compare_scalars(spark, **scalars: Column) -> DataFrame:
    """One row holding uncorrelated scalar subqueries side by side."""
    return spark.range(1).select(*[c.alias(name) for name, c in scalars.items()])


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """``EXCEPT``: by position, duplicates removed, NULL equal to NULL."""
    return a.subtract(b)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """``UNION ALL``: by position, duplicates kept."""
    return a.union(b)


def _sides(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` and ``b`` (matched by position) with flags for where they occur.

    One grouped aggregate over all columns: rows are deduplicated map-side before the
    single shuffle, and grouping treats NULLs as equal, as set operations do.
    """
    cols = a.columns
    b = b.toDF(*cols)
    flagged = (a.select(*cols, F.lit(True).alias("__sf_a"), F.lit(False).alias("__sf_b"))
               .unionByName(b.select(*cols, F.lit(False).alias("__sf_a"), F.lit(True).alias("__sf_b"))))
    return flagged.groupBy(*cols).agg(F.max("__sf_a").alias("__sf_a"), F.max("__sf_b").alias("__sf_b"))


def except_union_chain(a: DataFrame, b: DataFrame) -> DataFrame:
    """``a EXCEPT b UNION ALL b EXCEPT a`` evaluated left to right, as SQL without parentheses.

    ((a - b) ∪ b) - a keeps no row of a, so it equals the distinct rows of b missing from
    a; that reduced form is what runs, as one grouped aggregate.
    """
    return _sides(a, b).where(~F.col("__sf_a") & F.col("__sf_b")).select(*a.columns)


def symmetric_difference(source: DataFrame, target: DataFrame, side: str = "side") -> DataFrame:
    """Two-way distinct difference tagged 'source_only' or 'target_only'; NULL equals NULL."""
    target = target.select(*source.columns)
    g = _sides(source, target)
    tag = F.when(F.col("__sf_a") & ~F.col("__sf_b"), F.lit("source_only")).when(
        ~F.col("__sf_a") & F.col("__sf_b"), F.lit("target_only"))
    return g.select(tag.alias(side), *source.columns).where(F.col(side).isNotNull())
