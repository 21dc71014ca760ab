"""Products that are the same goods, and sales that the first load lost.

Merging keeps one product of each set and leads from the others to it. Lost sales are
those of customer ids that deduplication removed, and those whose customer id or price is
badly written; both are brought back as further rows of the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import date_is_valid, int_is_valid
from starforge.operators.relational import null_safe_equal_all
from starforge.plans import normalise as N
from starforge.spec import PERSON_KEY, PRODUCT_ATTRIBUTES, TRANSACTION_COLUMNS


# ---------------------------------------------------------------------------- products

def merged_products(product_dim: DataFrame) -> DataFrame:
    """(product_id, product_id_old, kept_product_id) of every product that another one stands for.

    Products are the same goods if their four attributes are equal as exact text and all of
    them hold more than white space. The smallest surrogate stays.
    """
    complete = product_dim.where(reduce(lambda a, b: a & b, [F.col(c).rlike(r"\S") for c in PRODUCT_ATTRIBUTES]))
    kept = complete.groupBy(*PRODUCT_ATTRIBUTES).agg(F.min("product_id").alias("kept_product_id"))
    return complete.join(kept, PRODUCT_ATTRIBUTES).where("product_id <> kept_product_id").select(
        "product_id", "product_id_old", "kept_product_id")


def with_source_product(fact: DataFrame, product_dim: DataFrame) -> DataFrame:
    """The fact with the source id of each sale's product as a last column, ``product_id_old``."""
    return fact.join(product_dim.select("product_id", "product_id_old"), "product_id", "left").select(
        *fact.columns, "product_id_old")


def redirect_products(fact: DataFrame, merged: DataFrame) -> DataFrame:
    """The fact with merged products replaced by the ones that stand for them; all sales stay."""
    to = merged.select("product_id", "kept_product_id")
    return fact.join(to, "product_id", "left").select(
        *[F.coalesce("kept_product_id", "product_id").alias(c) if c == "product_id" else F.col(c) for c in fact.columns])


# ---------------------------------------------------------------------------- lost sales

def removed_customers(raw_customer: DataFrame, customer_texts: DataFrame) -> DataFrame:
    """(customer_id_old, customer_id): source ids that deduplication removed, and who was kept.

    ``customer_texts`` is the customer dimension with its source texts (``customer_key``,
    ``customer_id_old``, ...). A removed id belongs to the person of one of its rows that
    converts; if its rows name several people, to the one with the smallest surrogate.
    """
    rows = raw_customer.where(date_is_valid("dob") & int_is_valid("property_valuation"))
    ids = rows.where(F.col("customer_id").isNotNull()).select("customer_id", *PERSON_KEY).distinct()
    known = customer_texts.select(F.col("customer_id_old").alias("known_id"))
    gone = ids.join(known, F.col("customer_id") == F.col("known_id"), "left_anti")
    kept = customer_texts.groupBy(*[F.col(c).alias(f"kept_{c}") for c in PERSON_KEY]).agg(F.min("customer_key").alias("key"))
    same = null_safe_equal_all([F.col(c) for c in PERSON_KEY], [F.col(f"kept_{c}") for c in PERSON_KEY])
    return gone.join(kept, same).groupBy(F.col("customer_id").alias("customer_id_old")).agg(F.min("key").alias("customer_id"))


def sales_of_removed_customers(raw_transaction: DataFrame, product_dim: DataFrame, removed: DataFrame) -> DataFrame:
    """Fact rows without surrogate for the sales of removed ids, with that id as ``source_customer_id``."""
    rows = raw_transaction.withColumn("source_customer_id", F.col("customer_id"))
    return N.loaded_sales(rows, product_dim, removed, carried=["source_customer_id"])


def _bare_id(c: str) -> Column:
    """An id without outer spaces and leading zeros."""
    return F.ltrim(F.trim(F.col(c)), F.lit("0"))


def _with_point(c: str) -> Column:
    """A price text that ends in a comma and one or two digits, with a decimal point there; others unchanged."""
    return F.when(F.trim(c).rlike(r",[0-9]{1,2}$"), F.regexp_replace(F.trim(c), r",([0-9]{1,2})$", r".$1")).otherwise(F.col(c))


#: What tells how a rejected sale was read: flags, then the sheet's texts and the ones used instead.
REPAIR_COLUMNS = ["customer_repaired", "price_repaired", "source_customer_id", "source_list_price", "source_standard_cost",
                  "used_customer_id", "used_list_price", "used_standard_cost"]


def read_leniently(rejected: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Every rejected sale with its prices and customer id read leniently; ``loads`` tells whether that is enough.

    A customer id that no customer has exactly takes the one that equals it without outer
    spaces and leading zeros; of several the one with the smallest surrogate
    (``found_key``). A price's decimal comma is read as a point. ``REPAIR_COLUMNS`` tell
    what was repaired, from which text to which.
    """
    exact = customer_dim.select(F.col("customer_id_old").alias("exact_id")).distinct()
    bare = customer_dim.select(_bare_id("customer_id_old").alias("bare_id"), "customer_id", "customer_id_old").where(
        "bare_id <> ''").groupBy("bare_id").agg(F.min(F.struct("customer_id", "customer_id_old")).alias("found"))
    known = rejected.join(exact, F.col("customer_id") == F.col("exact_id"), "left")
    guessed = known.withColumn("wanted", F.when(F.col("exact_id").isNull(), _bare_id("customer_id"))).join(
        bare, F.col("wanted") == F.col("bare_id"), "left")
    prices = ("list_price", "standard_cost")
    read = guessed.select(
        *[_with_point(c).alias(c) if c in prices else F.col(c) for c in TRANSACTION_COLUMNS], "reason",
        F.col("exact_id").isNull().alias("customer_repaired"),
        reduce(lambda a, b: a | b, [~_with_point(c).eqNullSafe(F.col(c)) for c in prices]).alias("price_repaired"),
        *[F.col(c).alias(f"source_{c}") for c in ("customer_id", *prices)],
        F.coalesce("exact_id", "found.customer_id_old").alias("used_customer_id"),
        *[_with_point(c).alias(f"used_{c}") for c in prices],
        F.col("found.customer_id").alias("found_key"),
    )
    return read.withColumn("loads", F.col("used_customer_id").isNotNull() & N.loadable())


def repaired_sales(read: DataFrame, product_dim: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Fact rows without surrogate, and ``REPAIR_COLUMNS``, for the leniently read sales that load."""
    # An exact id loads once per customer row that has it; a repaired one names a single row.
    exactly = N.loaded_sales(read.where("loads AND NOT customer_repaired"), product_dim, customer_dim, REPAIR_COLUMNS)
    guessed = N.resolve_products(read.where("loads AND customer_repaired"), product_dim)
    return exactly.unionByName(N.typed_fact_rows(guessed.withColumn("customer_key", F.col("found_key")), REPAIR_COLUMNS))


def still_rejected(read: DataFrame) -> DataFrame:
    """The rejected sales that don't load however they are read, with the sheet's texts and the first reason."""
    return read.where("NOT loads").select(
        *[F.col(f"source_{c}").alias(c) if c in ("list_price", "standard_cost") else F.col(c) for c in TRANSACTION_COLUMNS], "reason")


def still_in_fact(recovered: DataFrame, fact: DataFrame) -> DataFrame:
    """Earlier recovered sales that the fact holds; none if it has been built anew since."""
    first = recovered.agg(F.min("transaction_id")).first()[0]  # they were appended, so only the fact's last rows are read
    there = fact.where(F.col("transaction_id") >= F.lit(first)).select(*[F.col(c).alias(f"fact_{c}") for c in N.FACT_COLUMNS])
    same = null_safe_equal_all([F.col(c) for c in N.FACT_COLUMNS], [F.col(f"fact_{c}") for c in N.FACT_COLUMNS])
    return recovered.join(there, same, "left_semi")
