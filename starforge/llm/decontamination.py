"""Passages of benchmark items in documents, found by a prefix-filtered set join.

An item's windows are all its runs of ten words. A document that contains a window contains
all of the window's shingles, so any single one of them is enough to look it up. Shingles are
ordered by how rare they are over all documents, and only the rarest one of each window, its
prefix, is joined: phrases that everybody uses lead to no candidates. Where the shingle stands
in the document says where the window would start and end; if it fits in, the words there
are compared with the window's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.bloom import blocked_bloom
from starforge.operators.materialize import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What stands between words, which consist of digits, letters and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 5


def _words(text: Column) -> Column:
    """Words of a text with A-Z in lower case, but no other letter; none for NULL."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), lambda w: w != "")
    ascii_only = lambda w: F.octet_length(w) == F.length(w)  # then lower() does the same, and faster
    return F.transform(words, lambda w: F.when(ascii_only(w), F.lower(w)).otherwise(F.translate(w, _UPPER, _LOWER)))


def _shingle(word_hashes: list[Column]) -> Column:
    """Hash of neighbouring words by their own hashes; NULL behind the last word doesn't count."""
    return F.xxhash64(*word_hashes)


def _windows(items: DataFrame, window_words: int) -> DataFrame:
    """item_id, window (its words) and size of every window of every item; short items are one window."""
    words = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), _words(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (window_words - 1)))
    return (words.where(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, window_words))).alias("words"))
            .select("item_id", F.array_join("words", " ").alias("window"), F.size("words").alias("size")).distinct())


def _shingles(windows: DataFrame) -> DataFrame:
    """window, size, offset and shingle (a hash) for every shingle of distinct windows."""
    length = F.least(F.lit(SHINGLE_WORDS), F.col("size"))
    hashes = F.transform(F.split("window", " "), lambda w: F.xxhash64(w))
    shingle = lambda i: _shingle([F.get(hashes, i + k) for k in range(SHINGLE_WORDS)])
    shingles = F.transform(F.sequence(F.lit(0), F.col("size") - length),
                           lambda i: F.struct(i.alias("offset"), shingle(i).alias("shingle")))
    return windows.select("window", "size", F.explode(shingles).alias("s")).select("window", "size", "s.*")


def find_contamination(documents: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, items_sha256 and contaminated of every row of ``documents``.

    ``documents`` has doc_id and text, ``items`` item_id and text. A window is ``window_words``
    consecutive words of an item; an item of fewer words is one window. n_hit counts the words of the document that lie
    in an occurrence of any window, n_items the items with a window there; items_sha256 is the
    SHA-256 of their ids, sorted as text and joined by commas. contaminated: n_hit above 0.

    NULL and empty texts have no words. Repeated rows are each returned; items that share an
    id count as one, those without one as an item with an empty id.
    """
    windows = materialize(_windows(items, window_words), "item-windows")
    shingles = materialize(_shingles(windows.select("window", "size").distinct()), "item-shingles")
    lengths = [r.n for r in windows.select(F.least(F.lit(SHINGLE_WORDS), F.col("size")).alias("n")).distinct().collect()] or [SHINGLE_WORDS]
    listed = blocked_bloom(materialize(shingles.select("shingle").distinct(), "shingles"), bits_per_key=32)

    # Every row has a NULL before its words, which keeps it without a hit. Shingles are put together
    # after the words are dealt out, where Spark compiles what it does for each one.
    rows = (documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", _words(F.col("text")).alias("words"))
            .withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))))
    none = F.array(F.lit(None).cast("long"))
    places = rows.select("*", F.posexplode(F.concat(none, F.col("hashes"))).alias("pos", "hash"))
    at = F.col("pos") - 1
    from_here = [_shingle([F.get("hashes", at + k) for k in range(n)]) for n in lengths]
    places = places.select("*", F.explode(F.when(F.col("pos") == 0, none).otherwise(F.array(*from_here))).alias("shingle"))
    places = places.where(F.col("shingle").isNull() | listed(F.col("shingle")))
    reach = window_words - min(lengths)
    first = F.greatest(F.lit(0), at - reach)
    around = F.slice("words", first + 1, reach + window_words)  # all that a window with this shingle can cover
    hit = F.struct("shingle", at.alias("at"), first.alias("first"), around.alias("around"))
    places = materialize(places.select("row", "doc_id", F.size("words").cast("long").alias("n_words"),
                                       F.when(F.col("shingle").isNotNull(), hit).alias("hit")), "places")
    hits = places.where(F.col("hit").isNotNull()).select("row", "n_words", "hit.*")

    # A window with a shingle that no document has can't occur.
    count = hits.groupBy("shingle").count()
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")
    rarest = (shingles.join(count, "shingle", "left").groupBy("window", "size").agg(F.min(rarity).alias("rarest"))
              .where(F.col("rarest.count") > 0).select("window", "size", "rarest.shingle", "rarest.offset"))
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.col("size") <= F.col("n_words"))
    same = F.array_join(F.slice("around", start - F.col("first") + 1, F.col("size")), " ") == F.col("window")
    found = (hits.join(materialize(rarest, "rarest"), "shingle").where(fits).where(same)
             .select("row", "window", start.alias("start"), (start + F.col("size")).alias("end")))
    found = materialize(found, "occurrences")

    spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    covered = F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("last")), lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["last"]))).alias("n"), F.greatest(s["end"], a["last"]).alias("last")),
        lambda a: a["n"])
    hit_words = found.groupBy("row").agg(covered.alias("n_hit"))
    hit_items = (found.select("row", "window").distinct().join(windows, "window").groupBy("row")
                 .agg(F.sort_array(F.collect_set("item_id")).alias("items")))
    n_hit, found_items = F.coalesce("n_hit", F.lit(0).cast("long")), F.coalesce("items", F.array().cast("array<string>"))
    return (places.where(F.col("hit").isNull()).join(hit_words.join(hit_items, "row"), "row", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(found_items).cast("long").alias("n_items"),
        F.sha2(F.array_join(found_items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated")))
