"""Normalise the two staged sheets into a star: customer and product dimensions and a
transaction fact, each with repeatable surrogate keys.

* Customers: rows whose birth date or property valuation fail conversion are set aside;
  the rest are deduplicated on (first_name, last_name, dob) as unparsed text, keeping the
  row with the smallest source id; stub customers are appended last.
* Products: every distinct (product_id, brand, product_line, product_class, product_size);
  the source product id alone does not identify a product.
* Transactions: both surrogates are resolved (products NULL-safely, customers by exact
  text), the date, flag and prices converted, and rows that cannot load are quarantined
  with a reason instead of vanishing.

Surrogates follow a total order on the source values, so a rerun gives identical keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions import (
    date_is_valid,
    flag_is_valid,
    int_is_valid,
    is_blank,
    parse_date,
    parse_flag,
    parse_int,
    parse_price,
    price_is_valid,
)
from starforge.operators.keys import assign_surrogate_keys
from starforge.operators.materialize import materialize
from starforge.operators.relational import distinct_on, frequent_values, join_spread, lookup_key, lookup_key_null_safe
from starforge.spec import (
    CUSTOMER_COLUMNS,
    DEFAULT_STUB_IDS,
    PERSON_KEY,
    PRODUCT_ATTRIBUTES,
    PRODUCT_KEY,
    TRANSACTION_COLUMNS,
)

CUSTOMER_DIM_COLUMNS = ["customer_id", "customer_id_old"] + CUSTOMER_COLUMNS[1:]
PRODUCT_DIM_COLUMNS = ["product_id", "product_id_old"] + PRODUCT_ATTRIBUTES
FACT_COLUMNS = [
    "transaction_id", "transaction_id_old", "product_id", "customer_id", "transaction_date",
    "online_order", "order_status", "list_price", "standard_cost",
]

# Reasons a transaction row does not load, in the order they are tested.
QUARANTINE_REASONS = (
    "null_customer", "unknown_customer", "bad_date", "missing_date", "bad_flag",
    "bad_list_price", "missing_list_price", "bad_standard_cost",
)


# ---------------------------------------------------------------------------- customers

def convert_customers(raw_customer: DataFrame) -> DataFrame:
    """Every customer row typed: dob as a date, property_valuation as an int.

    ``error`` names the first column whose text fails (``dob``, then
    ``property_valuation``); a failing value becomes NULL.
    """
    error = (
        F.when(~date_is_valid("dob"), F.lit("dob"))
        .when(~int_is_valid("property_valuation"), F.lit("property_valuation"))
    )
    return raw_customer.select(
        *[parse_date(c).alias(c) if c == "dob" else
          parse_int(c).alias(c) if c == "property_valuation" else F.col(c)
          for c in CUSTOMER_COLUMNS],
        error.alias("error"),
    )


def customer_conversion_failures(raw_customer: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Customer rows that cannot load, all 15 texts and ``carried`` columns unchanged, with the failing column."""
    error = (
        F.when(~date_is_valid("dob"), F.lit("dob"))
        .when(~int_is_valid("property_valuation"), F.lit("property_valuation"))
    )
    return raw_customer.select(*carried, *CUSTOMER_COLUMNS, error.alias("reason")).where(F.col("reason").isNotNull())


def person_survivors(raw_customer: DataFrame) -> DataFrame:
    """One raw row per person: the smallest by source id, then the other columns, NULLs last.

    Only rows whose conversions succeed take part.
    """
    convertible = raw_customer.select(*CUSTOMER_COLUMNS).where(
        date_is_valid("dob") & int_is_valid("property_valuation")
    )
    order = ["customer_id"] + [c for c in CUSTOMER_COLUMNS if c not in PERSON_KEY and c != "customer_id"]
    return distinct_on(convertible, PERSON_KEY, order)


def typed_customer_rows(df: DataFrame, key: Column | str = "customer_id") -> DataFrame:
    return df.select(
        (F.col(key) if isinstance(key, str) else key).cast("long").alias("customer_id"),
        F.col("customer_id_old"),
        *[parse_date("dob").alias("dob") if c == "dob" else
          parse_int(c).alias(c) if c == "property_valuation" else F.col(c)
          for c in CUSTOMER_COLUMNS[1:]],
    )


def stub_rows(spark, stub_ids: Sequence[str]) -> DataFrame:
    """(pos, customer_id_old) for the given stub ids, built from literals on the JVM side."""
    structs = [F.struct(F.lit(i).alias("pos"), F.lit(str(s)).alias("customer_id_old"))
               for i, s in enumerate(stub_ids)]
    return spark.range(1).select(F.inline(F.array(*structs)))


def stub_customers(spark, stub_ids: Sequence[str], first_key: Column) -> DataFrame:
    """Attribute-less customers, one per given id, numbered from ``first_key`` in given order."""
    stubs = stub_rows(spark, stub_ids)
    return stubs.select(
        (first_key + F.col("pos")).cast("long").alias("customer_id"),
        "customer_id_old",
        *[F.lit(None).cast("date" if c == "dob" else "int" if c == "property_valuation" else "string").alias(c)
          for c in CUSTOMER_COLUMNS[1:]],
    )


def customer_members(raw_customer: DataFrame, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """The customer dimension's rows without surrogates: survivors plus stubs.

    Enough for queries that only need which source ids load and their attributes; the
    numbering (a sort of the whole dimension) is skipped.
    """
    persons = typed_customer_rows(
        person_survivors(raw_customer).withColumnRenamed("customer_id", "customer_id_old"), F.lit(None)
    )
    if not stub_ids:
        return persons.drop("customer_id")
    return persons.unionByName(stub_customers(raw_customer.sparkSession, stub_ids, F.lit(None))).drop("customer_id")


def build_customer_dim(raw_customer: DataFrame, stub_ids: Sequence[str] = DEFAULT_STUB_IDS) -> DataFrame:
    """The customer dimension: persons numbered 1..n in source order, then the stubs."""
    survivors = person_survivors(raw_customer)
    numbered = assign_surrogate_keys(survivors, "__sf_key", CUSTOMER_COLUMNS)
    persons = typed_customer_rows(numbered.withColumnRenamed("customer_id", "customer_id_old"), "__sf_key")
    if not stub_ids:
        return persons
    # One number to the driver, so every consumer of the dimension reuses it.
    top = persons.agg(F.coalesce(F.max("customer_id"), F.lit(0))).first()[0]
    return persons.unionByName(stub_customers(raw_customer.sparkSession, stub_ids, F.lit(top + 1)))


def customer_multiplicity(customers: DataFrame) -> DataFrame:
    """How many dimension rows hold each source id: a sale loads once per such row."""
    return customers.groupBy(F.col("customer_id_old").alias("__sf_cid")).agg(F.count(F.lit(1)).alias("weight"))


# ---------------------------------------------------------------------------- products

def build_product_dim(raw_transaction: DataFrame) -> DataFrame:
    """Every distinct five-column product tuple, numbered in text order, NULLs last."""
    tuples = raw_transaction.select(*PRODUCT_KEY).distinct()
    numbered = assign_surrogate_keys(tuples, "product_key", PRODUCT_KEY)
    return numbered.select(
        F.col("product_key").alias("product_id"),
        F.col("product_id").alias("product_id_old"),
        *PRODUCT_ATTRIBUTES,
    )


# ---------------------------------------------------------------------------- transactions

def transaction_error(prefix: str = "") -> Column:
    """First column whose text fails conversion, in the order date, flag, list and cost."""
    return (
        F.when(~date_is_valid(prefix + "transaction_date"), F.lit("transaction_date"))
        .when(~flag_is_valid(prefix + "online_order"), F.lit("online_order"))
        .when(~price_is_valid(prefix + "list_price"), F.lit("list_price"))
        .when(~price_is_valid(prefix + "standard_cost"), F.lit("standard_cost"))
    )


def convert_transactions(raw_transaction: DataFrame) -> DataFrame:
    """Every transaction row typed, with the first failing column in ``error``."""
    typed = {
        "transaction_date": parse_date("transaction_date"),
        "online_order": parse_flag("online_order"),
        "list_price": parse_price("list_price"),
        "standard_cost": parse_price("standard_cost"),
    }
    return raw_transaction.select(
        *[typed[c].alias(c) if c in typed else F.col(c) for c in TRANSACTION_COLUMNS],
        transaction_error().alias("error"),
    )


def loadable(prefix: str = "") -> Column:
    """A transaction row converts and has the required date and list price."""
    return (
        date_is_valid(prefix + "transaction_date") & flag_is_valid(prefix + "online_order")
        & price_is_valid(prefix + "list_price") & price_is_valid(prefix + "standard_cost")
        & ~is_blank(prefix + "transaction_date") & ~is_blank(prefix + "list_price")
    )


def resolve_products(raw_transaction: DataFrame, product_dim: DataFrame, as_name: str = "product_key") -> DataFrame:
    """Attach the product surrogate; NULL matches NULL and '' only ''."""
    pairs = [("product_id", "product_id_old")] + [(c, c) for c in PRODUCT_ATTRIBUTES]
    return lookup_key_null_safe(raw_transaction, product_dim, pairs, "product_id", as_name)


def resolve_customers(raw_transaction: DataFrame, customer_dim: DataFrame, as_name: str = "customer_key") -> DataFrame:
    """Attach the customer surrogate by exact, untrimmed text; unmatched rows drop out."""
    return lookup_key(raw_transaction, customer_dim, ("customer_id", "customer_id_old"), "customer_id", as_name)


def loaded_sales(raw_transaction: DataFrame, product_dim: DataFrame, customer_dim: DataFrame,
                 carried: Sequence[str] = ()) -> DataFrame:
    """The fact rows before numbering: one per loadable raw row and matching customer.

    Further columns of the raw rows, such as their file and row number, can be ``carried`` along.
    """
    # Converted before the lookups: typed values are smaller than their texts on the way to the customers.
    with_product = resolve_products(_with_types(raw_transaction.where(loadable())), product_dim)
    customers = customer_dim.select(F.col("customer_id_old").alias("__sf_c"), F.col("customer_id").alias("customer_key"))
    return _fact_rows(join_spread(with_product, customers, ("customer_id", "__sf_c"), ["transaction_id", "transaction_date", "list_price"],
                                  frequent_values(raw_transaction, "customer_id")), carried)


def _with_types(sales: DataFrame) -> DataFrame:
    return sales.withColumns({
        "transaction_date": parse_date("transaction_date"), "online_order": parse_flag("online_order"),
        "list_price": parse_price("list_price"), "standard_cost": parse_price("standard_cost")})


def _fact_rows(typed: DataFrame, carried: Sequence[str]) -> DataFrame:
    return typed.select(
        F.col("transaction_id").alias("transaction_id_old"), F.col("product_key").alias("product_id"),
        F.col("customer_key").alias("customer_id"), "transaction_date", "online_order", "order_status", "list_price",
        "standard_cost", *carried)


def typed_fact_rows(resolved: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Sales with both surrogates (``product_key``, ``customer_key``) as fact rows before numbering."""
    return _fact_rows(_with_types(resolved), carried)


def build_transaction_fact(raw_transaction: DataFrame, product_dim: DataFrame, customer_dim: DataFrame,
                           carried: Sequence[str] = ()) -> DataFrame:
    """The numbered transaction fact, keys 1..n by source id, then the other columns; ``carried`` ones come last."""
    sales = loaded_sales(raw_transaction, product_dim, customer_dim, carried)
    numbered = assign_surrogate_keys(sales, "transaction_id", [*FACT_COLUMNS[1:], *carried])
    return numbered.select(*FACT_COLUMNS, *carried)


def ids_without_customer(raw_transaction: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """(__sf_id, __sf_cause) of each customer id in the sales that no customer has, NULL included.

    Few ids have no customer, so sales that meet only those are shuffled as a whole only if they are
    many. They are written down: Spark splits a hot customer only if both sides of the join come
    straight from a shuffle.
    """
    known = customer_dim.select(F.col("customer_id_old").alias("__sf_known")).distinct()
    used = raw_transaction.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("__sf_id")).distinct()
    unknown = used.join(known, F.col("__sf_id") == F.col("__sf_known"), "left_anti").withColumn("__sf_cause", F.lit("unknown_customer"))
    no_id = raw_transaction.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("__sf_id"), F.lit("null_customer").alias("__sf_cause"))
    return materialize(no_id.unionByName(unknown), "ids-without-customer")


def quarantine_transactions(raw_transaction: DataFrame, customer_dim: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Raw rows the fact load does not load, unchanged, with the first reason and ``carried`` columns.

    Every product tuple is in the product dimension by construction, so only customers
    and conversions cause drops.
    """
    causes = ids_without_customer(raw_transaction, customer_dim)
    flagged = raw_transaction.join(causes, F.col("customer_id").eqNullSafe(F.col("__sf_id")), "left")
    reason = (
        F.when(F.col("__sf_cause").isNotNull(), F.col("__sf_cause"))
        .when(~date_is_valid("transaction_date"), F.lit("bad_date"))
        .when(is_blank("transaction_date"), F.lit("missing_date"))
        .when(~flag_is_valid("online_order"), F.lit("bad_flag"))
        .when(~price_is_valid("list_price"), F.lit("bad_list_price"))
        .when(is_blank("list_price"), F.lit("missing_list_price"))
        .when(~price_is_valid("standard_cost"), F.lit("bad_standard_cost"))
    )
    return flagged.select(*carried, *TRANSACTION_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------- the star

def denormalize(fact: DataFrame, product_dim: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Each fact row joined back to its product and customer by surrogate."""
    p = product_dim.select(F.col("product_id").alias("__sf_p"), "product_id_old", *PRODUCT_ATTRIBUTES)
    c = customer_dim.select(F.col("customer_id").alias("__sf_c"), "customer_id_old",
                            "first_name", "last_name", "wealth_segment")
    # Customers first: products are few, and their texts need not travel with the sales to their customer.
    with_customer = join_spread(fact, c, ("customer_id", "__sf_c"), ["transaction_id"], frequent_values(fact, "customer_id"))
    joined = with_customer.join(p, F.col("product_id") == F.col("__sf_p"))
    return joined.select(
        "transaction_id", "transaction_id_old", "product_id_old", "customer_id_old", *PRODUCT_ATTRIBUTES,
        "transaction_date", "online_order", "order_status", "list_price", "standard_cost",
        "first_name", "last_name", "wealth_segment",
    )


def normalize(raw_customer: DataFrame, raw_transaction: DataFrame, stub_ids: Sequence[str] = DEFAULT_STUB_IDS):
    """The whole decomposition, dimensions first: returns (t_customer, t_product, t_transaction)."""
    customer_dim = build_customer_dim(raw_customer, stub_ids)
    product_dim = build_product_dim(raw_transaction)
    fact = build_transaction_fact(raw_transaction, product_dim, customer_dim)
    return customer_dim, product_dim, fact


def typed_sales(raw_transaction: DataFrame) -> DataFrame:
    """Loadable raw rows with typed values, before any lookup (one row per raw row)."""
    return raw_transaction.where(loadable()).select(
        "transaction_id", "product_id", "customer_id", *PRODUCT_ATTRIBUTES,
        parse_date("transaction_date").alias("transaction_date"),
        parse_flag("online_order").alias("online_order"),
        "order_status",
        parse_price("list_price").alias("list_price"),
        parse_price("standard_cost").alias("standard_cost"),
    )


def weighted_sales(raw_transaction: DataFrame, customers: DataFrame) -> DataFrame:
    """Typed loadable sales with ``weight``: how many fact rows each becomes.

    A sale loads once per customer row holding its source id; rather than multiplying
    rows, the weight carries that count into later aggregates. Sales of unknown or NULL
    customers drop out here, as in the fact.
    """
    mult = materialize(customer_multiplicity(customers), "weights")  # so that a hot customer can be split
    sales = typed_sales(raw_transaction)
    return sales.join(mult, sales["customer_id"] == mult["__sf_cid"]).drop("__sf_cid")


def sales_with_customer(raw_transaction: DataFrame, customers: DataFrame) -> DataFrame:
    """Typed loadable sales that some customer row has, each once: which sales load, not how often."""
    unknown = ids_without_customer(raw_transaction, customers)
    return typed_sales(raw_transaction).join(unknown, F.col("customer_id").eqNullSafe(F.col("__sf_id")), "left_anti")
