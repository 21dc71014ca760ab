"""Groups of spelling variants: words of a corpus that are one edit apart.

The vocabulary is scanned as a sorted list. Neighbours in it share a prefix, so the rows of the
edit matrix that belong to this prefix are computed once for the whole range of words that
has it, and a range is skipped as soon as its shared prefix is more than one edit away. Only the
band of three cells beside the diagonal can hold a distance of one, so a row has three cells.

To deal the list out, words meet by halves: one edit leaves the first or the last half of a
word as it is, so near words share at least one of them. Each half's words form a sorted list
of their own, of what the half leaves over. A half that very many words share is split again
by the halves of what is left, until every list fits a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.materialize import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Letters that words consist of.
LETTERS = r"A-Za-zÀ-ÿ"
#: A longer list is split by the halves of what is left. Lists of one or two letters aren't split any
#: further; they hold fewer words than this.
LIST_WORDS = 10_000
_FAR = 2


def vocabulary(documents: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """word and n, its number of occurrences in the whole texts, with A-Z in lower case."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0)))
    words = documents.select(runs.alias("run")).groupBy("run").count()  # few spellings are left to fold
    return (words.groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("count").alias("n"))
            .where(F.col("n") >= min_count))


def _halves(key: Column, rest: Column, shorter: Column) -> Column:
    """The lists by both halves of ``rest``, for near words of which the shorter one has ``shorter`` letters left."""
    first = F.ceil(shorter / 2).cast("int")
    last = shorter - first
    return F.array(
        F.struct(F.concat(key, F.lit("<"), F.substring(rest, F.lit(1), first)).alias("key"),
                 F.substring(rest, first + 1, F.length(rest)).alias("rest"), last.alias("shorter")),
        F.struct(F.concat(key, F.lit(">"), F.substring(rest, F.length(rest) - last + 1, last)).alias("key"),
                 F.substring(rest, F.lit(1), F.length(rest) - last).alias("rest"), first.alias("shorter")))


def _lists(words: DataFrame, min_length: int) -> DataFrame:
    """key, rest, word and n: every word in the lists where its near words can be.

    A word is listed with words of its own length and longer ones, and with shorter ones.
    """
    size = F.length("word")
    by = lambda shorter: _halves(shorter.cast("string"), F.col("word"), shorter)
    rows = words.select("word", "n", F.explode(F.when(size > min_length, F.concat(by(size), by(size - 1))).otherwise(by(size))).alias("l"))
    rows = rows.select("l.*", "word", "n")
    while True:
        long = materialize(rows.groupBy("key").count().where(F.col("count") > LIST_WORDS).select("key"), "long-lists")
        if long.isEmpty():
            return rows
        split = (rows.join(long, "key", "left_semi")
                 .select("word", "n", F.explode(_halves(F.col("key"), F.col("rest"), F.col("shorter"))).alias("l")).select("l.*", "word", "n"))
        rows = materialize(rows.join(long, "key", "left_anti").select(split.columns).unionByName(split), "lists")


def one_edit_apart(words: list[str], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of all ordered pairs of one edit within each of several sorted lists.

    ``words`` holds the lists one after another, ``starts`` is true where a list begins. No
    list repeats a word. Every word is looked up in its whole list, all words at the same time.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    at = np.cumsum(size) - size
    letters = np.append(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), 0)
    shared = np.where(starts, -1, 0)  # letters in common with the word before, in the same list
    open_ = np.flatnonzero(~starts)
    depth = 0
    while len(open_):
        open_ = open_[(size[open_] > depth) & (size[open_ - 1] > depth)]
        open_ = open_[letters[at[open_] + depth] == letters[at[open_ - 1] + depth]]
        shared[open_] += 1
        depth += 1

    lists = np.append(np.flatnonzero(starts), len(words))
    members = np.diff(lists)
    query = np.arange(len(words))
    low, high = np.repeat(lists[:-1], members), np.repeat(lists[1:], members)  # the range that shares the prefix
    # Distances of the prefix to the query's first depth-1, depth and depth+1 letters.
    row = np.tile(np.array([_FAR, 0, 1], np.int8), (len(words), 1))
    left, right = [], []
    depth = 0
    while len(query):
        ends = size[low] == depth  # sorted first in its range
        cell = size[query] - depth + 1
        near = np.flatnonzero(ends & (cell >= 0) & (cell <= 2))
        near = near[row[near, cell[near]] == 1]
        left.append(query[near])
        right.append(low[near])
        # Each range falls apart into those that share one more letter.
        ranges = np.append(np.flatnonzero(shared <= depth), len(words))
        first, end = np.searchsorted(ranges, low + ends), np.searchsorted(ranges, high)
        n = end - first
        parent = np.repeat(np.arange(len(query)), n)
        child = np.arange(len(parent)) - np.repeat(np.cumsum(n) - n, n) + first[parent]
        query, low, high, above = query[parent], ranges[child], ranges[child + 1], row[parent]
        letter = letters[at[low] + depth]
        differs = lambda place: ((place < 0) | (place >= size[query]) | (letters[at[query] + np.clip(place, 0, size[query] - 1)] != letter)).astype(np.int8)
        row = np.empty_like(above)
        row[:, 0] = np.minimum(above[:, 0] + differs(depth - 1), above[:, 1] + 1)
        row[:, 1] = np.minimum(np.minimum(above[:, 1] + differs(depth), above[:, 2] + 1), row[:, 0] + 1)
        row[:, 2] = np.minimum(above[:, 2] + differs(depth + 1), row[:, 1] + 1)
        alive = row.min(axis=1) < _FAR
        query, low, high, row = query[alive], low[alive], high[alive], row[alive]
        depth += 1
    return np.concatenate([*left, query]), np.concatenate([*right, query])


def _near(batches):
    """Near words within each list of a partition that is sorted by key and rest."""
    schema = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])

    def found(table: pa.Table):
        key = table.column("key").combine_chunks()
        starts = np.ones(len(key), bool)
        starts[1:] = pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
        alone = starts & np.append(starts[1:], True)
        table, starts = table.filter(pa.array(~alone)), starts[~alone]
        if len(starts):
            a, b = one_edit_apart(table.column("rest").to_pylist(), starts)
            word = table.column("word").combine_chunks()
            yield pa.RecordBatch.from_arrays([word.take(pa.array(a)), word.take(pa.array(b)), table.column("n").combine_chunks().take(pa.array(b))], schema=schema)

    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows <= LIST_WORDS:
            continue
        table = pa.Table.from_batches(held)
        key = table.column("key")
        last = pc.index(key, key[-1]).as_py()  # the last list may go on
        yield from found(table.slice(0, last))
        held, rows = table.slice(last).to_batches(), table.num_rows - last
    if held:
        yield from found(pa.Table.from_batches(held))


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """word, near and near_n for every ordered pair of one inserted, deleted or replaced letter.

    ``words`` has distinct words of ``min_length`` letters or more, and n.
    """
    rows = _lists(words, min_length).select("key", "rest", "word", "n").repartition("key").sortWithinPartitions("key", "rest")
    pairs = rows.mapInArrow(_near, "word string, near string, near_n long")
    return pairs.distinct()  # some pairs share both halves


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: where following ``form`` from word to word ends."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        jumped = materialize(roots.join(ahead, "root", "left").select("word", "root", "further"), "roots")
        roots = jumped.select("word", F.coalesce("further", "root").alias("root"))
        if jumped.where(F.col("further").isNotNull()).isEmpty():
            return roots


def spelling_variants(documents: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of the corpus.

    Words are maximal runs of Latin letters with A-Z in lower case, of ``min_length`` letters
    (2 at least) and ``min_count`` occurrences or more. form is the most frequent word one edit away (of
    equally frequent ones the first in code-point order), if it is at least ``times`` as
    frequent as the word, else NULL. root is where the forms lead in the end: the word
    itself if it has none. n_near counts the words one edit away.

    Only the column text is used. Texts that are NULL or empty have no words; repeated rows count
    each time. A word may be as long as a text.
    """
    words = materialize(vocabulary(documents, min_length, min_count), "words")
    near = near_words(words, min_length)
    own = words.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))))
    found = (own.unionByName(near.withColumn("n", F.lit(None).cast("long"))).groupBy("word")
             .agg(F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best")))
    good = -F.col("best.less") >= times * F.col("n")
    found = materialize(found.select("word", "n", "n_near", F.when(good, F.col("best.form")).alias("form"),
                                     F.when(good, -F.col("best.less")).alias("form_n")), "forms")
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
