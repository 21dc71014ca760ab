"""Reconciliation jobs: compare the loaded star with the sheets it came from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starforge.jobs.context import JobContext
from starforge.plans import normalise as N
from starforge.plans import reconcile as R
from starforge.spec import DEFAULT_STUB_IDS


def reconcile_customer_counts(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """Distinct people in the customer sheet against rows of the customer dimension."""
    ctx = JobContext(spark, source_dir)
    raw = ctx.sheet("raw_customer")
    return R.reconcile_customer_counts(raw, N.customer_members(raw, stub_ids))


def reconcile_customer_rows(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """Loaded customers whose text form matches no raw row (one-directional, as commonly run)."""
    ctx = JobContext(spark, source_dir)
    raw = ctx.sheet("raw_customer")
    return R.reconcile_customer_rows(raw, N.customer_members(raw, stub_ids))


def reconcile_transaction_counts(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """Distinct source transaction ids against rows of the transaction fact."""
    ctx = JobContext(spark, source_dir)
    raw_transaction = ctx.sheet("raw_transaction")
    sales = N.weighted_sales(raw_transaction, N.customer_members(ctx.sheet("raw_customer"), stub_ids))
    from pyspark.sql import functions as F
    fact_rows = sales.agg(F.sum("weight").alias("n"))
    raw_count = raw_transaction.select("transaction_id").distinct().agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(raw_count.alias("raw_count"),
                                 F.coalesce(fact_rows.scalar(), F.lit(0)).cast("long").alias("t_transaction_count"))


def _loaded(ctx: JobContext, stub_ids: Sequence[str]):
    """The sheet's sales and those that load; both row checks compare distinct rows, so how often one loads doesn't matter."""
    raw_transaction = ctx.sheet("raw_transaction")
    customers = N.customer_members(ctx.sheet("raw_customer"), stub_ids)
    return raw_transaction, R.loaded_sales_as_source(N.sales_with_customer(raw_transaction, customers))


def reconcile_transaction_rows(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """Loaded sales whose text form matches no raw row, spelling false alarms included."""
    return R.reconcile_transaction_rows(*_loaded(JobContext(spark, source_dir), stub_ids))


def reconcile_transactions_two_way(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """Typed two-way difference between raw and loaded sales."""
    return R.reconcile_transactions_two_way(*_loaded(JobContext(spark, source_dir), stub_ids))


def reconcile_customers_two_way(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """Typed two-way difference between raw customer rows and the customer dimension."""
    ctx = JobContext(spark, source_dir)
    raw = ctx.sheet("raw_customer")
    return R.reconcile_customers_two_way(raw, N.customer_members(raw, stub_ids))


def reconcile_daily_totals(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """Per date, raw sale counts and list-price totals against the loaded ones."""
    ctx = JobContext(spark, source_dir)
    raw_transaction = ctx.sheet("raw_transaction")
    sales = N.weighted_sales(raw_transaction, N.customer_members(ctx.sheet("raw_customer"), stub_ids))
    return R.reconcile_daily_totals(raw_transaction, sales)


def except_union_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unparenthesised EXCEPT / UNION ALL chain over the first and the later transaction sheet."""
    ctx = JobContext(spark, source_dir)
    return R.sheet_except_union_chain(ctx.sheet("raw_transaction"), ctx.sheet("raw_transaction_next"))
