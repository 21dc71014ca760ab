"""Jobs that merge products and bring back lost sales, on published tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.jobs.context import JobContext
from starforge.jobs.normalise import check_star, publish_star
from starforge.operators.keys import assign_surrogate_keys
from starforge.operators.materialize import materialize
from starforge.plans import normalise as N
from starforge.plans import recovery as P
from starforge.plans.incremental import customer_dim_texts
from starforge.spec import DEFAULT_STUB_IDS

STAR = ("t_customer", "t_product", "t_transaction")


def merge_published_products(ctx: JobContext) -> None:
    """Merge the published products that are the same goods, and publish them with the sales.

    ``product_redirects`` leads from each merged product, by surrogate and source id, to the
    one kept; the sales keep the source id of their own product. Merging again changes
    nothing, and products that a later load brings back are merged into the same ones.
    """
    customer, product, fact = ctx.store.read_together(*STAR)
    merged = materialize(P.merged_products(product), "merged-products")
    if "product_id_old" not in fact.columns:
        fact = P.with_source_product(fact, product)
    redirects = merged
    if ctx.store.exists("product_redirects"):
        # An earlier redirect holds while its product is away; after a new load from the sheets it is back.
        earlier = ctx.store.read("product_redirects").join(product, "product_id", "left_anti")
        redirects = merged.unionByName(earlier)
    ctx.store.publish({
        "t_product": product.join(merged, "product_id", "left_anti"),
        "t_transaction": P.redirect_products(fact, merged),
        "product_redirects": redirects,
    }, keep=["t_customer"], validate=check_star)


def merge_products(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS,
                   output_dir: str | None = None) -> DataFrame:
    """Load the sheets, merge products that are the same goods, and return all sales after it."""
    ctx = JobContext(spark, source_dir, output_dir, own="merge_products")
    publish_star(ctx, stub_ids)
    merge_published_products(ctx)
    return ctx.store.read("t_transaction")


def _append_recovered(ctx: JobContext, record: str, candidates: DataFrame, order: Sequence[str],
                      others: dict[str, DataFrame]) -> DataFrame:
    """Append the candidates that an earlier run hasn't appended yet, and return the table ``record`` of all of them.

    Repeated candidates count singly: three equal sales of which one was appended leave two.
    """
    customer, product, fact = ctx.store.read_together(*STAR)
    candidates = materialize(candidates, "candidates")
    fresh, earlier = candidates, None
    if ctx.store.exists(record):
        earlier = materialize(P.still_in_fact(ctx.store.read(record), fact), "recovered")
        fresh = candidates.exceptAll(earlier.select(*candidates.columns))
    top = fact.agg(F.coalesce(F.max("transaction_id"), F.lit(0))).first()[0]
    numbered = materialize(assign_surrogate_keys(fresh, "transaction_id", order, start=top + 1), "numbered")
    rows = numbered.select(*N.FACT_COLUMNS)
    if "product_id_old" in fact.columns:  # products were merged: sales keep their source id
        rows = P.with_source_product(rows, product)
    columns = ["transaction_id", *candidates.columns]
    everything = numbered.select(*columns) if earlier is None else numbered.select(*columns).unionByName(earlier)
    if numbered.isEmpty():
        ctx.store.publish({record: everything} | others)
    else:
        ctx.store.publish({record: everything} | others, append={"t_transaction": rows}, keep=["t_customer", "t_product"],
                          validate=check_star)
    return ctx.store.read(record)


def append_removed_customers_sales(ctx: JobContext, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """Append the sales of customer ids that deduplication removed, under the person who was kept.

    The sheets must be those that the published tables were loaded from. Earlier rows stay as
    they are, and a second run appends nothing. ``removed_customers`` is published with them.
    """
    raw_customer = ctx.sheet("raw_customer")
    removed = materialize(P.removed_customers(raw_customer, customer_dim_texts(raw_customer, stub_ids)), "removed-customers")
    sales = P.sales_of_removed_customers(ctx.sheet("raw_transaction"), ctx.store.read("t_product"), removed)
    return _append_recovered(ctx, "removed_customers_sales", sales, N.FACT_COLUMNS[1:], {"removed_customers": removed})


def append_duplicate_customer_sales(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS,
                                    output_dir: str | None = None) -> DataFrame:
    """Load the sheets, then append and return the sales lost because their customer id was removed as a duplicate."""
    ctx = JobContext(spark, source_dir, output_dir, own="append_duplicate_customer_sales")
    publish_star(ctx, stub_ids)
    return append_removed_customers_sales(ctx, stub_ids).select(*N.FACT_COLUMNS)


def append_repaired_sales(ctx: JobContext) -> DataFrame:
    """Append the sales that were rejected only for a badly written customer id or price.

    ``repaired_sales`` holds each one with the sheet's texts and those used instead, and
    ``transaction_quarantine`` keeps the rest. Earlier rows stay, and a second run appends nothing.
    """
    customer, product = ctx.store.read_together("t_customer", "t_product")
    rejected = N.quarantine_transactions(ctx.sheet("raw_transaction"), customer)
    read = materialize(P.read_leniently(rejected, customer), "read-leniently")
    return _append_recovered(ctx, "repaired_sales", P.repaired_sales(read, product, customer),
                             [*N.FACT_COLUMNS[1:], *P.REPAIR_COLUMNS], {"transaction_quarantine": P.still_rejected(read)})


def repair_rejected_sales(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS,
                          output_dir: str | None = None) -> DataFrame:
    """Load the sheets, then append and return the rejected sales that load once ids and prices are repaired."""
    ctx = JobContext(spark, source_dir, output_dir, own="repair_rejected_sales")
    publish_star(ctx, stub_ids)
    return append_repaired_sales(ctx).select(*N.FACT_COLUMNS, "customer_repaired", "price_repaired")
