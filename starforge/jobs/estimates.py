"""Jobs for estimates, samples, duplicate files and merge candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.jobs.context import JobContext
from starforge.plans import estimates as E
from starforge.plans import matching as M


def approx_distinct_customers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customer ids per state text of the customer sheet."""
    return E.approx_distinct_customers_by_state(JobContext(spark, source_dir).sheet("raw_customer"))


def approx_price_quantiles_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile list price per brand."""
    return E.approx_price_quantiles_by_brand(JobContext(spark, source_dir).sheet("raw_transaction"))


def heavy_hitter_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids carrying at least one percent of all sale rows."""
    return E.heavy_hitter_customers(JobContext(spark, source_dir).sheet("raw_transaction"))


def sample_transactions_by_status(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """About one percent of sale rows per order status, at least one per status."""
    return E.sample_by_status(JobContext(spark, source_dir).sheet("raw_transaction"), seed=seed)


def find_duplicate_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exported files delivered more than once with identical content."""
    return E.find_duplicate_exports(JobContext(spark, source_dir).sheet("source_files"))


def person_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source customer ids that probably name one person."""
    return M.person_clusters(JobContext(spark, source_dir).sheet("raw_customer"))


def product_merge_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source product ids that describe the same goods."""
    return M.product_merge_groups(JobContext(spark, source_dir).sheet("raw_transaction"))
