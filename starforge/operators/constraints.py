"""Set-based constraint checks. Each returns a DataFrame of violations, so checks compose
and can be tested; ``raise_if_any`` turns a violation table into a failure.

Parquet tables enforce neither keys nor NOT NULL nor text widths, so a load runs these
before it writes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """Raised when a checked load finds violations; carries the violation summary."""

    def __init__(self, message: str, rows: list | None = None):
        super().__init__(message)
        self.rows = rows or []


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or occur more than once, with their row counts."""
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col(key).isNull() | (F.col("occurrences") > 1))
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, on: tuple[str, str]) -> DataFrame:
    """Distinct non-NULL child keys absent from the parent, with the number of child rows."""
    c, p = on
    parent_keys = parent.select(F.col(p).alias("__sf_parent")).distinct()
    return (
        child.where(F.col(c).isNotNull())
        .join(parent_keys, F.col(c) == F.col("__sf_parent"), "left_anti")
        .groupBy(c).agg(F.count(F.lit(1)).alias("rows"))
    )


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: how many rows hold NULL there. A single pass over the data."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "missing")


def check_lengths(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """One row per declared column: values longer than the width after trailing spaces go.

    Lengths count Unicode code points. Trailing spaces alone never violate (the database
    cuts them), and NULL never violates.
    """
    counts = df.agg(*[
        F.count_if(F.length(F.rtrim(F.col(c))) > F.lit(w)).alias(c) for c, w in widths.items()
    ])
    stacked = counts.unpivot([], list(widths), "column_name", "violations")
    width_rows = df.sparkSession.createDataFrame(list(widths.items()), "column_name string, width int")
    return stacked.join(F.broadcast(width_rows), "column_name").select("column_name", "width", "violations")


def check_candidate_key(df: DataFrame, columns: Sequence[str], id_column: str | None = None) -> DataFrame:
    """Groups of equal values (NULL equal to NULL) held by more than one row or id."""
    aggs = [F.count(F.lit(1)).alias("row_count")]
    if id_column:
        # Distinct ids with NULL counted as one id: count distinct of a one-field struct.
        aggs.append(F.count_distinct(F.struct(F.col(id_column))).alias("ids"))
        return df.groupBy(*columns).agg(*aggs).where(F.col("ids") > 1)
    return df.groupBy(*columns).agg(*aggs).where(F.col("row_count") > 1)


def check_dependency(df: DataFrame, lhs: Sequence[str], rhs: Sequence[str]) -> DataFrame:
    """Values of ``lhs`` that map to more than one ``rhs`` tuple (NULL equal to NULL)."""
    return (
        df.groupBy(*lhs)
        .agg(F.count_distinct(F.struct(*rhs)).alias("tuples"), F.count(F.lit(1)).alias("row_count"))
        .where(F.col("tuples") > 1)
    )


def raise_if_any(violations: DataFrame, what: str, limit: int = 20) -> None:
    """Fail when the violation table is not empty; shows at most ``limit`` examples."""
    sample = violations.limit(limit).collect()
    if sample:
        raise ConstraintViolation(f"{what}: {len(sample)}+ violations, e.g. {sample[:5]}", sample)
