"""Report jobs over the loaded sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starforge.jobs.context import JobContext
from starforge.plans import analytics as A
from starforge.plans import normalise as N
from starforge.spec import DEFAULT_STUB_IDS


def monthly_brand_sales(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """Monthly sales, cancellations, revenue and margin per brand."""
    ctx = JobContext(spark, source_dir)
    customers = N.customer_members(ctx.sheet("raw_customer"), stub_ids)
    return A.monthly_brand_sales(N.weighted_sales(ctx.sheet("raw_transaction"), customers))


def customer_value_summary(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """Per loaded customer: sales, revenue, first and last purchase date."""
    ctx = JobContext(spark, source_dir)
    dim = N.build_customer_dim(ctx.sheet("raw_customer"), stub_ids)
    return A.customer_value_summary(N.typed_sales(ctx.sheet("raw_transaction")), dim)


def top_customers_by_revenue(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """The ten customers with the highest total list price."""
    ctx = JobContext(spark, source_dir)
    dim = N.build_customer_dim(ctx.sheet("raw_customer"), stub_ids)
    return A.top_customers_by_revenue(N.typed_sales(ctx.sheet("raw_transaction")), dim)


def online_share_by_segment(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """Share of online orders per customer wealth segment."""
    ctx = JobContext(spark, source_dir)
    customers = N.customer_members(ctx.sheet("raw_customer"), stub_ids)
    return A.online_share_by_segment(N.typed_sales(ctx.sheet("raw_transaction")), customers)


def product_margin_summary(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """Per product: sales, mean list price and mean margin."""
    ctx = JobContext(spark, source_dir)
    raw_transaction = ctx.sheet("raw_transaction")
    customers = N.customer_members(ctx.sheet("raw_customer"), stub_ids)
    return A.product_margin_summary(N.weighted_sales(raw_transaction, customers), N.build_product_dim(raw_transaction))


def monthly_customer_retention(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """How many customers buy again in the months after their first purchase, and for how much."""
    ctx = JobContext(spark, source_dir)
    customers = N.customer_members(ctx.sheet("raw_customer"), stub_ids)
    return A.monthly_customer_retention(N.typed_sales(ctx.sheet("raw_transaction")), customers)


def products_bought_together(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """Pairs of products that the same customers bought, and how far that exceeds chance."""
    ctx = JobContext(spark, source_dir)
    customers = N.customer_members(ctx.sheet("raw_customer"), stub_ids)
    return A.products_bought_together(N.typed_sales(ctx.sheet("raw_transaction")), customers)


def export_sales_by_month(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS,
                          output_dir: str | None = None) -> DataFrame:
    """Write the denormalised sales partitioned by month, replacing earlier output; rows per partition."""
    from pyspark.sql import functions as F
    ctx = JobContext(spark, source_dir, output_dir)
    customer, product, fact = N.normalize(ctx.sheet("raw_customer"), ctx.sheet("raw_transaction"), stub_ids)
    star = N.denormalize(fact, product, customer)
    target = ctx.folder("sales_by_month")
    (star.withColumn("month", F.date_format("transaction_date", "yyyy-MM"))
     .write.mode("overwrite").partitionBy("month").parquet(target))
    written = spark.read.schema(star.schema.add("month", "string")).parquet(target)
    return A.rows_per_month(written)


def product_price_history(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """When each product's list price changed, and how many sales had another price than their day's."""
    ctx = JobContext(spark, source_dir)
    raw = ctx.sheet("raw_transaction")
    sales = N.weighted_sales(raw, N.customer_members(ctx.sheet("raw_customer"), stub_ids))
    return A.product_price_history(sales, N.build_product_dim(raw))
