"""Declarative description of the retail star: staging sheets and typed targets.

The staging sheets are all text. The targets carry real types, keys, required columns
and declared text widths; the constraint checks read their rules from here.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Columns of the customer sheet, in sheet order.
CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "gender", "dob", "job_title",
    "job_industry_category", "wealth_segment", "deceased_indicator", "owns_car",
    "address", "postcode", "state", "country", "property_valuation",
]

# Columns of the transaction sheet, in sheet order; product attributes are inline.
TRANSACTION_COLUMNS = [
    "transaction_id", "product_id", "customer_id", "transaction_date", "online_order",
    "order_status", "brand", "product_line", "product_class", "product_size",
    "list_price", "standard_cost",
]

# The five source columns that together identify a product.
PRODUCT_KEY = ["product_id", "brand", "product_line", "product_class", "product_size"]
PRODUCT_ATTRIBUTES = ["brand", "product_line", "product_class", "product_size"]

# Columns that identify a person in the customer sheet (compared as unparsed text).
PERSON_KEY = ["first_name", "last_name", "dob"]

# Customer text columns copied unchanged into the dimension.
CUSTOMER_TEXT_COLUMNS = [c for c in CUSTOMER_COLUMNS if c not in ("customer_id", "dob", "property_valuation")]

SHEET_COLUMNS = {"customer": CUSTOMER_COLUMNS, "transaction": TRANSACTION_COLUMNS}


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


CUSTOMER_DIM_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType(), False), T.StructField("customer_id_old", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in ["first_name", "last_name", "gender"]]
    + [T.StructField("dob", T.DateType())]
    + [T.StructField(c, T.StringType()) for c in CUSTOMER_COLUMNS[5:14]]
    + [T.StructField("property_valuation", T.IntegerType())]
)

PRODUCT_DIM_SCHEMA = T.StructType(
    [T.StructField("product_id", T.LongType(), False), T.StructField("product_id_old", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in PRODUCT_ATTRIBUTES]
)

TRANSACTION_FACT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType(), False),
    T.StructField("transaction_id_old", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("online_order", T.BooleanType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("list_price", T.DoubleType()),
    T.StructField("standard_cost", T.DoubleType()),
])


@dataclass(frozen=True)
class TableSpec:
    """Keys, required columns and text widths of one target table."""

    name: str
    schema: T.StructType
    primary_key: str
    required: tuple[str, ...] = ()
    widths: dict[str, int] = field(default_factory=dict)
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)


# Declared text widths of the target tables (varchar(n) / char(n)).
CUSTOMER_WIDTHS = {
    "customer_id_old": 10, "first_name": 50, "last_name": 50, "gender": 10, "job_title": 100,
    "job_industry_category": 50, "wealth_segment": 50, "deceased_indicator": 1, "owns_car": 3,
    "address": 100, "postcode": 4, "state": 50, "country": 20,
}
PRODUCT_WIDTHS = {"product_id_old": 10, "brand": 100, "product_line": 100, "product_class": 100, "product_size": 50}
TRANSACTION_WIDTHS = {"transaction_id_old": 10, "order_status": 50}

CUSTOMER_SPEC = TableSpec("t_customer", CUSTOMER_DIM_SCHEMA, "customer_id", widths=CUSTOMER_WIDTHS)
PRODUCT_SPEC = TableSpec("t_product", PRODUCT_DIM_SCHEMA, "product_id", widths=PRODUCT_WIDTHS)
TRANSACTION_SPEC = TableSpec(
    "t_transaction",
    TRANSACTION_FACT_SCHEMA,
    "transaction_id",
    required=("product_id", "transaction_date", "order_status", "list_price"),
    widths=TRANSACTION_WIDTHS,
    foreign_keys={"product_id": ("t_product", "product_id"), "customer_id": ("t_customer", "customer_id")},
)

# Where each target text column comes from in the sheets, for width checks on raw data.
WIDTH_SOURCES = (
    [("t_customer", "customer_id_old" if c == "customer_id_old" else c, "raw_customer",
      "customer_id" if c == "customer_id_old" else c, w) for c, w in CUSTOMER_WIDTHS.items()]
    + [("t_product", c, "raw_transaction", "product_id" if c == "product_id_old" else c, w)
       for c, w in PRODUCT_WIDTHS.items()]
    + [("t_transaction", c, "raw_transaction", "transaction_id" if c == "transaction_id_old" else c, w)
       for c, w in TRANSACTION_WIDTHS.items()]
)

DEFAULT_STUB_IDS = ("5034",)
