"""Which columns of a sheet determine which others.

For every ordered pair of columns (a, b) this asks how far each value of a goes with one
value of b, which takes the number of rows of every (a, b) value pair. Most value pairs are those
of columns with many values, such as ids. So the rows meet by each such column in turn. Then all
rows of an id are in one task, which sums its value pairs up at once instead of sending them on.
The value pairs of the other columns are few. They are counted where the rows are read, and
only these counts are added up over all tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.materialize import materialize
from starforge.operators.relational import frequent_values

#: Rows that a task counts together.
CHUNK = 500_000
#: ``a`` and ``b`` hold the numbers of two columns. A ``value`` of the first one (``of_a``) or the second goes with ``partners``
#: values of the other in ``rows`` rows, ``most`` of them with the same one. A row with ``other`` is a single value pair;
#: one with ``distinct_values`` sums up values of the first column that occur nowhere else.
COUNTS = ("a int, b int, of_a boolean, value string, other string, partners long, rows long, most long, "
          "distinct_values long, conflicting_values long, rows_to_remove long")
_FIELDS = {"a": pa.int32(), "b": pa.int32(), "of_a": pa.bool_(), "value": pa.string(), "other": pa.string()} | dict.fromkeys(
    ("partners", "rows", "most", "distinct_values", "conflicting_values", "rows_to_remove"), pa.int64())


def _value(column: str):
    """A value as text that tells NULL from every text, so that it can be a group of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))


def _counts(size: int, **known) -> pa.RecordBatch:
    """``size`` rows of ``COUNTS``; a single value holds for all of them, and columns not given are NULL."""
    def column(name, kind):
        v = known.get(name)
        if isinstance(v, pa.Array):
            return v.cast(kind)
        return pa.array(v, kind) if isinstance(v, np.ndarray) else pa.repeat(pa.scalar(v, kind), size)
    return pa.record_batch([column(n, k) for n, k in _FIELDS.items()], names=list(_FIELDS))


def _encode(column: pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """The column as numbers of its different values, and these values."""
    coded = column.combine_chunks().dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def _value_pairs(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different value pairs, ordered by a, and the rows of each."""
    codes = a * n_b + b
    if n_a * n_b <= len(codes):
        n = np.bincount(codes)
        codes = np.flatnonzero(n)
        n = n[codes]
    else:
        codes, n = np.unique(codes, return_counts=True)
    return codes // n_b, codes % n_b, n


def _per_value(values: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(value, partners, rows, most) from the rows of value pairs that are ordered by value."""
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    return values[starts], np.diff(np.r_[starts, len(values)]), np.add.reduceat(n, starts), np.maximum.reduceat(n, starts)


def _chunks(batches: Iterable[pa.RecordBatch], whole_values: bool) -> Iterator[pa.Table]:
    """Tables of about ``CHUNK`` rows; with ``whole_values`` none ends within a run of equal values of the first column."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size < CHUNK:
            continue
        table = pa.Table.from_batches(held)
        end = size
        if whole_values:
            codes, _ = _encode(table.column(0))
            end = int(np.argmax(codes == codes[-1]))
        if end:
            yield table.slice(0, end)
        held, size = table.slice(end).to_batches(), size - end
    if size:
        yield pa.Table.from_batches(held)


def _count_value_pairs(numbers: Sequence[int], pairs: Sequence[tuple[int, int]]):
    """Counts the value pairs of the column ``pairs`` chunk by chunk; ``numbers`` are those of the given columns."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _chunks(batches, whole_values=False):
            coded = {k: _encode(table.column(i)) for i, k in enumerate(numbers)}
            for a, b in pairs:
                (codes_a, values_a), (codes_b, values_b) = coded[a], coded[b]
                at_a, at_b, n = _value_pairs(codes_a, codes_b, len(values_a), len(values_b))
                yield _counts(len(n), a=a, b=b, value=values_a.take(pa.array(at_a)), other=values_b.take(pa.array(at_b)), rows=n)
    return count


def _sum_up_values(numbers: Sequence[int]):
    """Sums up the first column's values, whose rows come one after another, and counts those of the others against them."""
    def sum_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _chunks(batches, whole_values=True):
            (codes_a, values_a), *others = [_encode(c) for c in table.columns]
            for b, (codes_b, values_b) in zip(numbers[1:], others):
                at_a, at_b, n = _value_pairs(codes_a, codes_b, len(values_a), len(values_b))
                _, partners, rows, most = _per_value(at_a, n)
                yield _counts(1, a=numbers[0], b=b, of_a=True, distinct_values=len(partners),
                              conflicting_values=int((partners > 1).sum()), rows_to_remove=int((rows - most).sum()))
                order = np.argsort(at_b, kind="stable")
                found, partners, rows, most = _per_value(at_b[order], n[order])
                yield _counts(len(found), a=numbers[0], b=b, of_a=False, value=values_b.take(pa.array(found)), partners=partners,
                              rows=rows, most=most)
    return sum_up


# Ship this module's code with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def column_dependencies(sheet: DataFrame, table_name: str, columns: list[str], ids: Sequence[str] = ()) -> DataFrame:
    """table_name, determinant, dependent, distinct_values, conflicting_values, rows_to_remove and holds per ordered pair.

    A value of the determinant conflicts if it occurs with more than one value of the
    dependent; the fewest rows to remove leave each value with its most frequent partner.
    ``ids`` names the columns with almost as many values as rows, most first. It changes the
    time that this takes, not the result.
    """
    values = sheet.select(*[_value(c).alias(c) for c in columns])
    rest, parts = list(range(len(columns))), []
    for name in ids:
        key = columns.index(name)
        rest.remove(key)
        numbers = [key, *rest]
        rows = values.select(*[columns[k] for k in numbers])
        # Rows of a frequent value, such as a missing id, would all meet in one task: their value pairs are counted where they are.
        often = F.col(name).isin(*frequent_values(values, name))
        parts.append(rows.where(~often).repartition(name).sortWithinPartitions(name).mapInArrow(_sum_up_values(numbers), COUNTS))
        parts.append(rows.where(often).mapInArrow(_count_value_pairs(numbers, [(key, k) for k in rest]), COUNTS))
    parts.append(values.select(*[columns[k] for k in rest]).mapInArrow(_count_value_pairs(rest, list(combinations(rest, 2))), COUNTS))
    counted = materialize(reduce(DataFrame.unionByName, parts), "value-pairs")
    pairs = counted.where("of_a IS NULL").groupBy("a", "b", "value", "other").agg(F.sum("rows").alias("rows"))
    sides = F.array(F.struct(F.lit(True).alias("of_a"), F.col("value")), F.struct(F.lit(False).alias("of_a"), F.col("other").alias("value")))
    per_value = pairs.select("a", "b", F.inline(sides), F.lit(1).cast("long").alias("partners"), "rows", F.col("rows").alias("most")).unionByName(
        counted.where("partners IS NOT NULL").select("a", "b", "of_a", "value", "partners", "rows", "most")
    ).groupBy("a", "b", "of_a", "value").agg(F.sum("partners").alias("partners"), F.sum("rows").alias("rows"), F.max("most").alias("most"))
    sums = ["distinct_values", "conflicting_values", "rows_to_remove"]
    found = per_value.groupBy("a", "b", "of_a").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.count_if(F.col("partners") > 1).alias("conflicting_values"),
        F.sum(F.col("rows") - F.col("most")).alias("rows_to_remove")).unionByName(
        counted.where("distinct_values IS NOT NULL").select("a", "b", "of_a", *sums))
    both = found.groupBy(F.when(F.col("of_a"), F.col("a")).otherwise(F.col("b")).alias("x"),
                         F.when(F.col("of_a"), F.col("b")).otherwise(F.col("a")).alias("y")).agg(*[F.sum(c).alias(c) for c in sums])
    names = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.lit(columns[x]).alias("determinant"),
                               F.lit(columns[y]).alias("dependent"))
                      for x in range(len(columns)) for y in range(len(columns)) if x != y])
    all_pairs = sheet.sparkSession.range(1).select(F.inline(names))  # an empty sheet has all its pairs too
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return all_pairs.join(both, ["x", "y"], "left").select(
        F.lit(table_name).alias("table_name"), "determinant", "dependent", *map(count, sums),
        (F.coalesce("conflicting_values", F.lit(0)) == 0).alias("holds"))
