"""Hard negatives from exact integer scores, computed in a residue number system.

Vectors become integers, and a score is their inner product. Its matrix product runs in float32,
the fastest arithmetic there is, which holds integers only up to 2^24. So every component is
taken modulo several small primes; the products of these residue matrices are small enough to be
exact, and the Chinese remainder theorem puts the residues of each score together to
the score itself. As many primes are used as the longest vectors need.

Anchors and rows are cut into blocks, and each pair of blocks is one group of work. A block
hands on no more than the best few rows of each anchor, and these are merged by anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.materialize import materialize

SCALE = 256
#: float32 holds all integers up to this one.
EXACT = 1 << 24
#: Components that are multiplied at a time, so that primes of some size fit.
PART = 4096
#: Scores stay below this, so that a hundred times their value fits 64 bits.
MAX_SCORE = 1 << 56
ANCHOR_BLOCK, ROW_BLOCK = 4096, 8192
#: Scores that are worked on at a time.
TILE = 1 << 22


def primes_for(components: int, largest: int) -> list[int]:
    """Primes that tell all scores from -largest to largest apart, from the largest one whose
    residue products are exact downwards."""
    found, product = [], 1
    p = min(2048, int(2 * (EXACT / max(1, components)) ** 0.5))
    while product <= 2 * largest:
        p -= 1
        if all(p % q for q in range(2, int(p ** 0.5) + 1)):
            found.append(p)
            product *= p
    return found


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -prime/2 and prime/2 of integers in float64."""
    return x - prime * np.rint(x / prime)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices, exact up to MAX_SCORE."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    length = lambda x: float(np.sqrt((x * x).sum(axis=1).max(initial=0)))
    largest = int(length(a) * length(b) * 1.001) + 1
    score = np.zeros((len(a), len(b)), np.int64)
    for low in range(0, a.shape[1], PART):
        x, y = a[:, low:low + PART], b[:, low:low + PART]
        primes = primes_for(x.shape[1], largest)
        # Mixed radix: the score is d0 + d1 p0 + d2 p0 p1 + ..., each digit at most half its prime.
        weight, digits = 1, []
        for p in primes:
            digit = (_centred(x, p).astype(np.float32) @ _centred(y, p).astype(np.float32).T).astype(np.float64)
            for q, lower in zip(primes, digits):
                digit = _centred(digit - lower, p) * pow(q, -1, p)
            digits.append(_centred(digit, p))
            wrapped = (weight + 2 ** 63) % 2 ** 64 - 2 ** 63  # 64 bits wrap round to the right sum
            score += digits[-1].astype(np.int64) * np.int64(wrapped)
            weight *= p
    return score


def first_rows(score: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row of ``score`` the first ``count`` allowed columns, higher scores and then smaller columns first, in no order."""
    none = np.iinfo(np.int64).min
    masked = np.where(allowed, score, none)
    if score.shape[1] > count:
        least = np.partition(masked, -count, axis=1)[:, -count][:, None]
    else:
        least = np.full((len(score), 1), none)
    above = masked > least
    ties = (masked == least) & allowed
    crowded = ties.sum(axis=1) + above.sum(axis=1) > count
    if crowded.any():
        ties[crowded] &= np.cumsum(ties[crowded], axis=1) <= count - above[crowded].sum(axis=1)[:, None]
    return np.nonzero(above | ties)


def integer_rows(vectors: DataFrame) -> DataFrame:
    """row, vec_id, label, x and size of the rows that take part; x holds floor(256 * component)."""
    scaled = F.transform("embedding", lambda v: F.floor(SCALE * v.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    named = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
    rows = vectors.where(named & finite).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.alias("x")).distinct()
    rows = rows.where(F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v) < float(MAX_SCORE))
    return rows.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label",
                       F.transform("x", lambda v: v.cast("int")).alias("x"), F.size("x").alias("size"))


def _arrow(schema: str) -> pa.Schema:
    return pa.schema([(column.split()[0], pa.int64()) for column in schema.split(", ")])


def _paired(anchors: DataFrame, rows: DataFrame, keys: list[str], pick: Callable, schema: str) -> DataFrame:
    """What ``pick`` yields for each pair of an anchor block and a row block that agree in ``keys``.

    ``pick`` takes both blocks, rows in ascending order of vec_id, and the scores of all
    anchors with a slice of the rows at a time.
    """
    blocks = lambda df, size: max(1, -(-df.count() // size))
    n_anchor, n_row = blocks(anchors, ANCHOR_BLOCK), blocks(rows, ROW_BLOCK)
    own = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("a", own(n_anchor)).withColumn("b", every(n_row))
    right = rows.withColumn("b", own(n_row)).withColumn("a", every(n_anchor))

    def matrix(table: pa.Table) -> np.ndarray:
        return table.column("x").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

    def picked(anchor: pa.Table, row: pa.Table) -> Iterator[pa.RecordBatch]:
        if not anchor.num_rows or not row.num_rows:
            return
        row = row.sort_by("vec_id")
        a, b = matrix(anchor), matrix(row)
        step = max(1, TILE // len(a))
        for low in range(0, len(b), step):
            yield from pick(anchor, row, slice(low, low + step), exact_scores(a, b[low:low + step]))

    def tables(anchor: pa.Table, row: pa.Table) -> pa.Table:
        return pa.Table.from_batches(picked(anchor, row), schema=_arrow(schema))

    keys = [*keys, "a", "b"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(tables, schema)


def _best(df: DataFrame, by: list[str], score: str, vec_id: str, count: int, rank: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.col(score).desc(), vec_id)
    return df.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   low_percent: int = 80, high_percent: int = 100) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id and
    label. An anchor's positives are the other rows of its label with the highest scores. A
    positive's negatives are the rows of other labels with the highest scores between
    ``low_percent`` and ``high_percent`` (100 at most) of its own. Equal scores go by vec_id.
    A positive without such rows and an anchor without positives return nothing.

    Rows with a NULL id, label or vector, or with a NULL or non-finite component take no
    part, nor do vectors so long that scores could exceed 2^56. Only vectors with equally many
    components are compared. Rows that repeat id, label and vector count once; an id is no
    positive of itself.
    """
    rows = materialize(integer_rows(vectors), "integer-vectors")
    anchors = rows.where(is_anchor)
    near_schema = "anchor long, positive_id long, positive_score long"
    found_schema = "anchor long, place long, negative_id long, negative_score long"
    numbers = lambda table, name: table.column(name).to_numpy()

    def nearest(anchor: pa.Table, row: pa.Table, part: slice, score: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids = numbers(row, "vec_id")[part]
        a, b = first_rows(score, numbers(anchor, "vec_id")[:, None] != ids, positives)
        yield pa.record_batch([numbers(anchor, "row")[a], ids[b], score[a, b]], schema=_arrow(near_schema))

    def windowed(anchor: pa.Table, row: pa.Table, part: slice, score: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids = numbers(row, "vec_id")[part]
        tops = anchor.column("scores").combine_chunks()
        top, owner = tops.flatten().to_numpy(), tops.value_parent_indices().to_numpy()
        place = np.arange(len(top)) - np.searchsorted(owner, owner)
        other = numbers(anchor, "label")[:, None] != numbers(row, "label")[part]
        for k in range(positives):  # the k-th positive of all anchors at once
            mine = np.flatnonzero(place == k)
            low, high = low_percent * top[mine, None], high_percent * top[mine, None]
            percent = 100 * score[owner[mine]]
            inside = (low <= percent) & (percent <= high) & other[owner[mine]]
            some = np.flatnonzero(inside.any(axis=1))
            a, b = first_rows(percent[some], inside[some], negatives)
            yield pa.record_batch([numbers(anchor, "row")[owner[mine[some[a]]]], np.full(len(a), k + 1), ids[b], percent[some[a], b] // 100],
                                  schema=_arrow(found_schema))

    near = materialize(_best(_paired(anchors, rows, ["size", "label"], nearest, near_schema),
                             ["anchor"], "positive_score", "positive_id", positives, "place"), "positives")
    scores = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("near"))
    asked = anchors.join(scores, F.col("row") == F.col("anchor")).select(*anchors.columns, F.col("near.positive_score").alias("scores"))
    found = _best(_paired(materialize(asked, "anchors"), rows, ["size"], windowed, found_schema),
                  ["anchor", "place"], "negative_score", "negative_id", negatives, "rank")
    names = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return found.join(near, ["anchor", "place"]).join(names, "anchor").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
