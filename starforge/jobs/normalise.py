"""Normalisation jobs: build and publish the customer, product and transaction tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.jobs.context import JobContext
from starforge.operators.constraints import ConstraintViolation
from starforge.operators.materialize import materialize
from starforge.plans import normalise as N
from starforge.plans import reconcile as R
from starforge.plans.integrity import star_violations
from starforge.spec import DEFAULT_STUB_IDS


def build_customer_dim(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS,
                       output_dir: str | None = None) -> DataFrame:
    """Build t_customer from the customer sheet and publish it with its conversion quarantine."""
    ctx = JobContext(spark, source_dir, output_dir)
    raw = ctx.sheet("raw_customer")
    ctx.store.publish({
        "t_customer": N.build_customer_dim(raw, stub_ids),
        "customer_quarantine": N.customer_conversion_failures(raw),
    })
    return ctx.store.read("t_customer")


def build_product_dim(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and publish t_product from every distinct product tuple of the transaction sheet."""
    ctx = JobContext(spark, source_dir, output_dir)
    ctx.store.publish({"t_product": N.build_product_dim(ctx.sheet("raw_transaction"))})
    return ctx.store.read("t_product")


def check_star(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Stop the publish on a broken key or foreign key; required columns left empty by the
    sheet are kept as findings in the constraint report instead."""
    findings = star_violations(tables["t_customer"], tables["t_product"], tables["t_transaction"]).collect()
    fatal = [r for r in findings if r["rule"] in ("primary_key", "foreign_key")]
    if fatal:
        raise ConstraintViolation(f"star fails its key constraints: {fatal}", fatal)
    spark = tables["t_customer"].sparkSession
    report = spark.createDataFrame([tuple(r) for r in findings], "rule string, column_name string, violations bigint")
    return {"star_constraint_report": report}


def publish_star(ctx: JobContext, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> None:
    """Build the three tables and publish them together with the quarantines and a
    constraint report, after checking keys and foreign keys on the written copies.
    Readers never see a fact without the dimensions it was built against."""
    raw_customer = ctx.sheet("raw_customer")
    raw_transaction = ctx.sheet("raw_transaction")
    customer, product, fact = N.normalize(raw_customer, raw_transaction, stub_ids)
    ctx.store.publish({
        "t_customer": customer,
        "t_product": product,
        "t_transaction": fact,
        "customer_quarantine": N.customer_conversion_failures(raw_customer),
        "transaction_quarantine": N.quarantine_transactions(raw_transaction, customer),
    }, validate=check_star)


def build_transaction_fact(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS,
                           output_dir: str | None = None) -> DataFrame:
    """Build dimensions and fact, publish them, and return the published fact."""
    ctx = JobContext(spark, source_dir, output_dir)
    publish_star(ctx, stub_ids)
    return ctx.store.read("t_transaction")


def normalize_star(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS,
                   output_dir: str | None = None) -> DataFrame:
    """Run the whole normalisation and return each loaded sale joined back to its source ids."""
    ctx = JobContext(spark, source_dir, output_dir)
    publish_star(ctx, stub_ids)
    s = ctx.store
    return N.denormalize(s.read("t_transaction"), s.read("t_product"), s.read("t_customer"))


def restart_normalize(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS,
                      output_dir: str | None = None) -> DataFrame:
    """Rerun the normalisation whatever an interrupted run left behind.

    Partial output of a stopped run was never committed, so it is ignored; the new run
    publishes all three tables at once. Returns each table's row count after the run.
    """
    ctx = JobContext(spark, source_dir, output_dir)
    publish_star(ctx, stub_ids)
    counts = [ctx.store.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(t).alias("table_name"), "row_count") for t in ("t_customer", "t_product", "t_transaction")]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def number_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense numbers 1..n for the distinct non-NULL source transaction ids, in text order."""
    from starforge.operators.keys import assign_surrogate_keys
    ctx = JobContext(spark, source_dir)
    ids = ctx.sheet("raw_transaction").where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
    return assign_surrogate_keys(ids, "seq", ["transaction_id"]).select("transaction_id", "seq")


def resolve_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sale's five product columns swapped for the product surrogate, NULL matching NULL."""
    ctx = JobContext(spark, source_dir)
    raw = ctx.sheet("raw_transaction")
    resolved = N.resolve_products(raw, N.build_product_dim(raw))
    return resolved.select("transaction_id", F.col("product_key").alias("product_id"))


def resolve_customer_keys(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """Each sale's source customer id swapped for the surrogate by exact text; unmatched drop out."""
    ctx = JobContext(spark, source_dir)
    customers = N.build_customer_dim(ctx.sheet("raw_customer"), stub_ids)
    raw = ctx.sheet("raw_transaction").select("transaction_id", "customer_id")
    resolved = N.resolve_customers(raw, customers)
    return resolved.select("transaction_id", F.col("customer_id").alias("customer_id_old"),
                           F.col("customer_key").alias("customer_id"))


def find_orphan_transactions(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """Sales whose customer id matches no loaded customer, NULL ids included."""
    from starforge.operators.relational import find_orphans
    ctx = JobContext(spark, source_dir)
    customers = N.customer_members(ctx.sheet("raw_customer"), stub_ids)
    raw = ctx.sheet("raw_transaction").select("transaction_id", "customer_id")
    return find_orphans(raw, customers, ("customer_id", "customer_id_old"))


def quarantine_transactions(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """Every sale the fact load does not load, unchanged, with the first reason."""
    ctx = JobContext(spark, source_dir)
    customers = N.customer_members(ctx.sheet("raw_customer"), stub_ids)
    return N.quarantine_transactions(ctx.sheet("raw_transaction"), customers)


def add_inferred_customers(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Extend t_customer (built without stubs) with a bare row per id seen only in sales."""
    from starforge.plans.integrity import add_inferred_members
    ctx = JobContext(spark, source_dir, output_dir)
    dim = N.build_customer_dim(ctx.sheet("raw_customer"), stub_ids=())
    extended = add_inferred_members(dim, ctx.sheet("raw_transaction"))
    ctx.store.publish({"t_customer": extended})
    return ctx.store.read("t_customer")


def convert_transaction_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transaction row typed, naming the first column that fails conversion."""
    return N.convert_transactions(JobContext(spark, source_dir).sheet("raw_transaction"))


def convert_customer_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer row typed, naming the first column that fails conversion."""
    return N.convert_customers(JobContext(spark, source_dir).sheet("raw_customer"))


def checked_insert_transactions(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS,
                                output_dir: str | None = None) -> DataFrame:
    """Load the fact all-or-nothing with strict conversions; returns the broken constraints.

    Every raw sale resolving both keys is a candidate. Any violation rejects the whole
    load and leaves the published tables as they were. Otherwise the candidates are
    appended with keys after the current largest, and the three tables are published
    together. Published dimensions are extended by the sheets' new customers and products
    first, and both the check and the load use them.
    """
    from starforge.operators.keys import assign_surrogate_keys
    from starforge.plans.incremental import extend_product_dim
    from starforge.plans.integrity import extend_customer_dim, insert_candidates, insert_violations
    from starforge.plans.recovery import with_source_product
    ctx = JobContext(spark, source_dir, output_dir)
    raw_transaction = ctx.sheet("raw_transaction")
    customers = N.build_customer_dim(ctx.sheet("raw_customer"), stub_ids)
    published = ctx.store.read_together("t_customer", "t_product", "t_transaction")
    if published:
        customers = extend_customer_dim(published[0], customers)
        products = extend_product_dim(published[1], raw_transaction)
    else:
        products = N.build_product_dim(raw_transaction)
    customers, products = materialize(customers, "customers"), materialize(products, "products")
    found = insert_violations(insert_candidates(raw_transaction, products, customers)).collect()
    if not found:
        rows = N.loaded_sales(raw_transaction, products, customers)
        top = published[2].agg(F.coalesce(F.max("transaction_id"), F.lit(0))).first()[0] if published else 0
        fact = assign_surrogate_keys(rows, "transaction_id", N.FACT_COLUMNS[1:], start=top + 1).select(*N.FACT_COLUMNS)
        if published and "product_id_old" in published[2].columns:  # products were merged: sales keep their source id
            fact = with_source_product(fact, products)
        dimensions, sales = {"t_customer": customers, "t_product": products}, {"t_transaction": fact}
        if published:
            ctx.store.publish(dimensions, append=sales, validate=check_star)
        else:
            ctx.store.publish(dimensions | sales, validate=check_star)
    return spark.createDataFrame([tuple(r) for r in found], "rule string, column_name string, violations bigint")


def nightly_load(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS,
                 output_dir: str | None = None) -> DataFrame:
    """Normalise, check and reconcile; publish a one-line-per-table load report.

    Fails when a key or foreign key breaks. The report compares rows loaded with rows
    read, distinct source keys and rows set aside. Published with it are the counts of both
    sides and every row that the sheets and the loaded tables don't share, as text and typed.
    """
    from pyspark.sql.functions import count, lit
    from starforge.spec import PERSON_KEY, PRODUCT_KEY
    ctx = JobContext(spark, source_dir, output_dir)
    publish_star(ctx, stub_ids)
    raw_customer, raw_transaction = ctx.sheet("raw_customer"), ctx.sheet("raw_transaction")
    s = ctx.store

    def n(df):
        return df.agg(count(lit(1))).scalar()

    def line(table, loaded, source, distinct, quarantined):
        return spark.range(1).select(
            lit(table).alias("table_name"), n(loaded).alias("rows_loaded"), n(source).alias("source_rows"),
            n(distinct).alias("source_distinct"),
            (n(quarantined) if quarantined is not None else lit(0).cast("long")).alias("rows_quarantined"))

    report = (
        line("t_customer", s.read("t_customer"), raw_customer, raw_customer.select(*PERSON_KEY).distinct(),
             s.read("customer_quarantine"))
        .unionByName(line("t_product", s.read("t_product"), raw_transaction,
                          raw_transaction.select(*PRODUCT_KEY).distinct(), None))
        .unionByName(line("t_transaction", s.read("t_transaction"), raw_transaction,
                          raw_transaction.select("transaction_id").distinct(), s.read("transaction_quarantine")))
    )
    customer, product, fact = s.read("t_customer"), s.read("t_product"), s.read("t_transaction")
    loaded = R.star_sales(fact, product, customer)
    s.publish({
        "load_report": report,
        "customer_count_check": R.reconcile_customer_counts(raw_customer, customer),
        "transaction_count_check": R.reconcile_transaction_counts(raw_transaction, fact),
        "customer_text_check": R.reconcile_customer_rows(raw_customer, customer),
        "transaction_text_check": R.reconcile_transaction_rows(raw_transaction, loaded),
        "customer_differences": R.reconcile_customers_two_way(raw_customer, customer),
        "transaction_differences": R.reconcile_transactions_two_way(raw_transaction, loaded),
    })
    return s.read("load_report")
