"""Checks, profiles and conversion listings over the staged sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.jobs.context import JobContext
from starforge.plans import checks as C
from starforge.plans.dependencies import column_dependencies
from starforge.spec import CUSTOMER_COLUMNS, TRANSACTION_COLUMNS


def _sheets(spark, source_dir, *names):
    ctx = JobContext(spark, source_dir)
    return [ctx.sheet(n) for n in names]


def check_transaction_id_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source transaction ids that are NULL or repeated."""
    return C.check_transaction_id_key(*_sheets(spark, source_dir, "raw_transaction"))


def check_customer_id_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source customer ids that are NULL or repeated."""
    return C.check_customer_id_key(*_sheets(spark, source_dir, "raw_customer"))


def check_customer_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids used by sales that no customer row carries."""
    return C.check_customer_references(*_sheets(spark, source_dir, "raw_transaction", "raw_customer"))


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values in the fact's required columns."""
    return C.check_required_columns(*_sheets(spark, source_dir, "raw_transaction"))


def check_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source values too long for the declared target widths."""
    return C.check_lengths(*_sheets(spark, source_dir, "raw_customer", "raw_transaction"))


def check_person_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether names plus birth date identify a customer."""
    return C.check_person_key(*_sheets(spark, source_dir, "raw_customer"))


def check_address_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether a full address belongs to one customer only."""
    return C.check_address_key(*_sheets(spark, source_dir, "raw_customer"))


def check_product_dependency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source product ids with more than one attribute tuple."""
    return C.check_product_dependency(*_sheets(spark, source_dir, "raw_transaction"))


def profile_raw_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and longest value of every staged column."""
    return C.profile_raw_columns(*_sheets(spark, source_dir, "raw_customer", "raw_transaction"))


def check_date_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date texts of both sheets that name no real date."""
    return C.check_date_values(*_sheets(spark, source_dir, "raw_customer", "raw_transaction"))


def parse_date_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct date text parsed, with canonical text and validity."""
    return C.parse_date_values(*_sheets(spark, source_dir, "raw_customer", "raw_transaction"))


def cast_online_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct online-order flag text of both extracts as a boolean."""
    return C.cast_online_flag(*_sheets(spark, source_dir, "raw_transaction", "raw_transaction_next"))


def cast_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct price text of both extracts as a double."""
    return C.cast_prices(*_sheets(spark, source_dir, "raw_transaction", "raw_transaction_next"))


def canonical_numeric_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price texts printed as an arbitrary-precision decimal prints them."""
    return C.canonical_numeric_text(*_sheets(spark, source_dir, "raw_transaction"))


def double_as_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Converted price doubles printed with shortest round-trip digits."""
    return C.double_as_text(*_sheets(spark, source_dir, "raw_transaction"))


def find_column_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every ordered pair of columns of a sheet: does the first determine the second, and how many rows stand against it?"""
    ctx = JobContext(spark, source_dir)
    return column_dependencies(ctx.sheet("raw_customer"), "raw_customer", CUSTOMER_COLUMNS, ["customer_id", "address"]).unionByName(
        column_dependencies(ctx.sheet("raw_transaction"), "raw_transaction", TRANSACTION_COLUMNS, ["transaction_id", "customer_id"]))
