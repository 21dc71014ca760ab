"""Approximate answers and samples, for questions where an estimate is enough.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles) are
mergeable, so each task summarises its rows and only the summaries shuffle. Exact
heavy hitters are cheap with map-side combining, so they are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import parse_price


def approx_distinct_customers_by_state(raw_customer: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customer ids per state text (NULL state a group of its own).

    ``rsd`` 0.01 keeps estimates well inside 5%; small counts are counted exactly by
    the sketch's sparse mode.
    """
    return raw_customer.groupBy("state").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("customers"))


def approx_price_quantiles_by_brand(raw_transaction: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile list price per brand text.

    With ``accuracy`` 10000 a returned value's rank is within n/10000 of the exact rank.
    """
    prices = raw_transaction.select("brand", parse_price("list_price").alias("p")).where(F.col("p").isNotNull())
    q = F.percentile_approx("p", [0.5, 0.9, 0.99], accuracy)
    return prices.groupBy("brand").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "brand", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_hitter_customers(raw_transaction: DataFrame, share: float = 0.01) -> DataFrame:
    """Customer ids (NULL a value too) holding at least ``share`` of all sale rows.

    Counts are exact: each task pre-aggregates its rows per id before the shuffle, so an
    id holding a third of the rows costs one row per task.
    """
    counts = raw_transaction.groupBy("customer_id").agg(F.count(F.lit(1)).alias("row_count"))
    total = raw_transaction.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("row_count") >= F.lit(share) * total)


def sample_by_status(raw_transaction: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction``, and one row of any stratum left empty.

    Strata are order_status texts, NULL its own. Kept rows are a plain filter on a seeded
    draw. A stratum whose smallest draw is not below ``fraction`` kept no
    row; its smallest-draw row is added from a grouped ``min_by`` (partial aggregation, so
    a stratum holding most rows costs one row per task). No row is kept twice. A row's draw
    is a hash of the seed and its values, so a seed gives the same sample whatever files and
    partitions hold the rows. Identical rows are counted first and each copy number has a draw
    of its own, so they are kept independently too.
    """
    cols = raw_transaction.columns
    copies = raw_transaction.groupBy(*cols).agg(F.count(F.lit(1)).alias("__sf_n"))
    each = copies.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("__sf_n"))).alias("__sf_copy"))
    drawn = each.withColumn("__sf_u", F.pmod(F.xxhash64(F.lit(seed), "__sf_copy", *cols), F.lit(1 << 52)) / float(1 << 52))
    kept = drawn.where(F.col("__sf_u") < fraction).select(*cols)
    floor = drawn.groupBy("order_status").agg(
        F.min("__sf_u").alias("__sf_min"),
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("__sf_u")).alias("__sf_row"))
    added = floor.where(F.col("__sf_min") >= fraction).select("__sf_row.*")
    return kept.unionByName(added)


def find_duplicate_exports(source_files: DataFrame) -> DataFrame:
    """Files whose content equals that of a file with a smaller file_id, and that file.

    Files are grouped by a SHA-256 digest, so only digests shuffle; candidate pairs are
    then confirmed byte for byte.
    """
    digests = source_files.select("file_id", "file_name", F.sha2("content", 256).alias("__sf_h"))
    first = digests.groupBy("__sf_h").agg(F.min("file_id").alias("same_as"))
    later = digests.join(first, "__sf_h").where(F.col("file_id") > F.col("same_as"))
    a = source_files.select(F.col("file_id").alias("__a"), F.col("content").alias("__ca"))
    b = source_files.select(F.col("file_id").alias("__b"), F.col("content").alias("__cb"))
    confirmed = later.join(a, later["file_id"] == a["__a"]).join(b, later["same_as"] == b["__b"]).where(
        F.col("__ca") == F.col("__cb"))
    return confirmed.select("file_id", "file_name", "same_as")
