"""Ingest jobs: stage exported sheet files into the raw tables, with quarantine and report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.jobs.context import JobContext
from starforge.jobs.normalise import check_star
from starforge.operators.materialize import materialize
from starforge.plans import normalise as N
from starforge.plans import reconcile as R
from starforge.sources import exports as X
from starforge.spec import CUSTOMER_COLUMNS, DEFAULT_STUB_IDS, SHEET_COLUMNS, TRANSACTION_COLUMNS

STAGED_TABLES = {"customer": "staged_customer", "transaction": "staged_transaction"}


def _files(ctx: JobContext, fmt: str | None = None, sheet: str | None = None) -> DataFrame:
    files = ctx.sheet("source_files")
    if fmt:
        files = files.where(F.col("format") == fmt)
    if sheet:
        files = files.where(F.col("sheet") == sheet)
    return files


def _stage_one(spark, source_dir, fmt, sheet, columns, output_dir=None) -> DataFrame:
    """Decode each file once; CSV records that can't be staged are published as a quarantine."""
    ctx = JobContext(spark, source_dir, output_dir)
    decoded = materialize(X.decode_exports(_files(ctx, fmt, sheet if fmt == "csv" else None)), "records")
    X.raise_on_header_collisions(decoded)
    if fmt == "csv":
        ctx.store.publish({f"{sheet}_csv_rejects": X.rejected_records(decoded)})
    return X.stage_sheet(decoded, sheet, columns)


def stage_customer_csv(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The customer sheet from exported CSV files, all text, NULL and '' kept apart.
    Rejected records go to the table customer_csv_rejects."""
    return _stage_one(spark, source_dir, "csv", "customer", CUSTOMER_COLUMNS, output_dir)


def stage_transaction_csv(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The transaction sheet from exported CSV files, all text, NULL and '' kept apart.
    Rejected records go to the table transaction_csv_rejects."""
    return _stage_one(spark, source_dir, "csv", "transaction", TRANSACTION_COLUMNS, output_dir)


def stage_customer_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 'customer' sheet of every exported workbook, decoded on the executors."""
    return _stage_one(spark, source_dir, "xlsx", "customer", CUSTOMER_COLUMNS)


def stage_transaction_workbooks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 'transaction' sheet of every exported workbook, decoded on the executors."""
    return _stage_one(spark, source_dir, "xlsx", "transaction", TRANSACTION_COLUMNS)


def quarantine_malformed_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """CSV records that cannot be staged: wrong field count or a quote never closed."""
    ctx = JobContext(spark, source_dir)
    return X.rejected_records(materialize(X.decode_exports(_files(ctx, "csv")), "records"))


def normalize_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every header cell of every exported sheet with its normalised name and collisions."""
    ctx = JobContext(spark, source_dir)
    return X.header_cells(materialize(X.decode_exports(_files(ctx)), "records"))


def report(decoded: DataFrame) -> DataFrame:
    """Rows staged and rejected per file and sheet; one row per staged file and sheet."""
    kinds = decoded.groupBy("file_id", "sheet").agg(
        F.count_if(F.col("kind") == X.ROW).alias("rows_staged"),
        F.count_if(F.col("kind") == X.REJECTED).alias("rows_rejected"),
        F.count_if(F.col("kind") == X.HEADER).alias("__headers"))
    return kinds.where(F.col("__headers") > 0).drop("__headers")


def stage_all(decoded: DataFrame) -> dict[str, DataFrame]:
    """Both staged tables and the rejected records of the decoded files."""
    X.raise_on_header_collisions(decoded)
    tables = {STAGED_TABLES[s]: X.stage_sheet(decoded, s, cols) for s, cols in SHEET_COLUMNS.items()}
    tables["staged_rejects"] = X.rejected_records(decoded)
    tables["ingest_report"] = report(decoded)
    return tables


def ingest_exports(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stage every exported file, both formats and both sheets; replace the staged tables.

    Files with identical content are each staged under their own file_id.
    """
    ctx = JobContext(spark, source_dir, output_dir)
    files = _files(ctx)
    tables = stage_all(materialize(X.decode_exports(files), "records"))
    tables["ingested_files"] = files.select("file_id", "exported_at")
    ctx.store.publish(tables)
    return ctx.store.read("ingest_report")


LINEAGE = ["file_id", "row_number"]


def load_exported_files(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS,
                        output_dir: str | None = None) -> DataFrame:
    """From exported files to the star: stage, normalise, reconcile, and trace every loaded sale to its file and row.

    All files are staged, but an export that was delivered twice is loaded once. The star,
    its quarantines (with file and row number) and the table sales_lineage are published
    together, after the key checks; the reconciliations compare staged and loaded rows.
    """
    ingest_exports(spark, source_dir, output_dir)
    ctx = JobContext(spark, source_dir, output_dir)
    staged_customer, staged_transaction = ctx.store.read_together(*STAGED_TABLES.values())
    delivered = materialize(X.first_copies(_files(ctx)), "deliveries")
    raw_customer = staged_customer.join(delivered, "file_id", "left_semi")
    raw_transaction = staged_transaction.join(delivered, "file_id", "left_semi")
    customer = materialize(N.build_customer_dim(raw_customer, stub_ids), "customers")
    product = materialize(N.build_product_dim(raw_transaction), "products")
    sales = materialize(N.build_transaction_fact(raw_transaction, product, customer, LINEAGE), "sales")
    fact = sales.select(*N.FACT_COLUMNS)
    loaded = R.star_sales(fact, product, customer)
    ctx.store.publish({
        "t_customer": customer, "t_product": product, "t_transaction": fact,
        "sales_lineage": sales.select("transaction_id", *LINEAGE),
        "customer_quarantine": N.customer_conversion_failures(raw_customer, LINEAGE),
        "transaction_quarantine": N.quarantine_transactions(raw_transaction, customer, LINEAGE),
        "staged_customer_count_check": R.reconcile_customer_counts(raw_customer, customer),
        "staged_transaction_count_check": R.reconcile_transaction_counts(raw_transaction, fact),
        "staged_customer_differences": R.reconcile_customers_two_way(raw_customer, customer),
        "staged_transaction_differences": R.reconcile_transactions_two_way(raw_transaction, loaded),
    }, validate=check_star)
    fact, lineage = ctx.store.read_together("t_transaction", "sales_lineage")
    return fact.join(lineage, "transaction_id").select(*LINEAGE, *N.FACT_COLUMNS)


def ingest_new_exports(spark: SparkSession, source_dir: str, done_before: dt.datetime,
                       output_dir: str | None = None) -> DataFrame:
    """Resume an ingest: files exported before ``done_before`` are already staged.

    Rows of later files that a stopped run may have left are dropped, those files are
    staged again, and the tables are published together, so they equal one full ingest.
    Returns the report rows of the files staged now.
    """
    ctx = JobContext(spark, source_dir, output_dir)
    files = _files(ctx)
    cutoff = F.lit(done_before).cast("timestamp")
    done = files.where(F.col("exported_at") < cutoff).select("file_id")
    todo = files.where(F.col("exported_at") >= cutoff)
    fresh = stage_all(materialize(X.decode_exports(todo), "records"))
    merged = {}
    for name in ("staged_customer", "staged_transaction", "staged_rejects", "ingest_report"):
        if ctx.store.exists(name):
            kept = ctx.store.read(name).join(done, "file_id", "left_semi")
            merged[name] = kept.unionByName(fresh[name])
        else:
            merged[name] = fresh[name]
    merged["ingested_files"] = files.select("file_id", "exported_at")
    ctx.store.publish(merged)
    return fresh["ingest_report"]


def export_sheet_csv(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the transaction sheet as CSV files and stage them back by the CSV rules."""
    from starforge.sources.csv_files import export_csv, read_exported_csv
    ctx = JobContext(spark, source_dir, output_dir)
    folder = ctx.folder("transaction_csv")
    export_csv(ctx.sheet("raw_transaction").select(*TRANSACTION_COLUMNS), folder)
    staged = materialize(read_exported_csv(spark, folder, "transaction").drop("record"), "records")
    return X.stage_sheet(staged, "transaction", TRANSACTION_COLUMNS).select(*TRANSACTION_COLUMNS)
