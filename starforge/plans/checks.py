"""Checks and profiles of the staged sheets, run before loading.

Each returns a small table of findings computed with grouped aggregates (partial
aggregation first, so a value held by a large share of the rows costs no more than
others). None of them moves rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import (
    canonical_numeric,
    date_is_valid,
    double_text,
    flag_is_valid,
    format_date,
    is_blank,
    parse_date,
    parse_flag,
    parse_price,
    price_is_valid,
)
from starforge.functions.conversions import PRICE_TEXT_PATTERN
from starforge.operators.constraints import check_candidate_key, check_dependency
from starforge.spec import CUSTOMER_COLUMNS, PERSON_KEY, PRODUCT_ATTRIBUTES, TRANSACTION_COLUMNS, WIDTH_SOURCES


def check_id_key(sheet: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    """Source ids that are NULL or repeated, with rows holding them and distinct full rows."""
    return (
        sheet.groupBy(id_column)
        .agg(F.count(F.lit(1)).alias("occurrences"),
             F.count_distinct(F.struct(*columns)).alias("distinct_rows"))
        .where(F.col(id_column).isNull() | (F.col("occurrences") > 1))
    )


def check_transaction_id_key(raw_transaction: DataFrame) -> DataFrame:
    return check_id_key(raw_transaction, "transaction_id", TRANSACTION_COLUMNS)


def check_customer_id_key(raw_customer: DataFrame) -> DataFrame:
    return check_id_key(raw_customer, "customer_id", CUSTOMER_COLUMNS)


def check_customer_references(raw_transaction: DataFrame, raw_customer: DataFrame) -> DataFrame:
    """Non-NULL customer ids used by sales that no customer row carries, with sale counts.

    Sales are counted per id before the anti join, so the join sees one row per id.
    """
    per_id = (raw_transaction.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("transactions")))
    known = raw_customer.select(F.col("customer_id").alias("__known")).distinct()
    return per_id.join(known, per_id["customer_id"] == known["__known"], "left_anti")


def check_required_columns(raw_transaction: DataFrame) -> DataFrame:
    """Missing values in the columns the fact declares not null, after conversion."""
    missing = {
        "product_id": F.col("product_id").isNull(),
        "transaction_date": is_blank("transaction_date"),
        "order_status": F.col("order_status").isNull(),
        "list_price": is_blank("list_price"),
    }
    counts = raw_transaction.agg(*[F.count_if(cond).alias(name) for name, cond in missing.items()])
    return counts.unpivot([], list(missing), "column_name", "missing")


def check_lengths(raw_customer: DataFrame, raw_transaction: DataFrame) -> DataFrame:
    """Values too long for the declared target widths, one row per declared column."""
    sheets = {"raw_customer": raw_customer, "raw_transaction": raw_transaction}
    parts = []
    for sheet_name, sheet in sheets.items():
        rules = [r for r in WIDTH_SOURCES if r[2] == sheet_name]
        aggs = [F.count_if(F.length(F.rtrim(F.col(src))) > F.lit(width)).alias(f"c{i}")
                for i, (_, _, _, src, width) in enumerate(rules)]
        counts = sheet.agg(*aggs)
        stack = F.explode(F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(w).cast("int").alias("width"), F.col(f"c{i}").alias("violations"))
            for i, (t, c, _, _, w) in enumerate(rules)
        ])).alias("r")
        parts.append(counts.select(stack).select("r.*"))
    return parts[0].unionByName(parts[1])


def check_person_key(raw_customer: DataFrame) -> DataFrame:
    """(first_name, last_name, dob) groups carried by more than one source id."""
    return (check_candidate_key(raw_customer, PERSON_KEY, "customer_id")
            .withColumnRenamed("ids", "customer_ids"))


def check_address_key(raw_customer: DataFrame) -> DataFrame:
    """Full addresses carried by more than one source id."""
    return (check_candidate_key(raw_customer, ["address", "postcode", "state", "country"], "customer_id")
            .withColumnRenamed("ids", "customer_ids"))


def check_product_dependency(raw_transaction: DataFrame) -> DataFrame:
    """Source product ids carrying more than one attribute tuple."""
    return check_dependency(raw_transaction, ["product_id"], PRODUCT_ATTRIBUTES)


def profile_columns(sheet: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs, blanks, distinct values and longest value of every column.

    The sheet is unpivoted to (column, value) pairs so one grouped aggregate serves every
    column; the distinct count groups on (column, value), which spreads evenly.
    """
    long = sheet.unpivot([], sheet.columns, "column_name", "value")
    found = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("value").rlike(r"^\s*$")).alias("blanks"),
        F.count_distinct("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    )
    names = sheet.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, sheet.columns))).alias("column_name"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "nulls", "blanks", "distinct_values")]
    return names.join(found, "column_name", "left").select(  # an empty sheet has its columns too
        F.lit(table_name).alias("table_name"), "column_name", *counts, "max_length")


def profile_raw_columns(raw_customer: DataFrame, raw_transaction: DataFrame) -> DataFrame:
    return profile_columns(raw_customer, "raw_customer").unionByName(
        profile_columns(raw_transaction, "raw_transaction"))


def _date_texts(raw_customer: DataFrame, raw_transaction: DataFrame) -> DataFrame:
    return (raw_customer.select(F.lit("dob").alias("column_name"), F.col("dob").alias("value"))
            .unionByName(raw_transaction.select(F.lit("transaction_date").alias("column_name"),
                                                F.col("transaction_date").alias("value"))))


def check_date_values(raw_customer: DataFrame, raw_transaction: DataFrame) -> DataFrame:
    """Date texts that name no real date, with how many rows hold each."""
    texts = _date_texts(raw_customer, raw_transaction)
    counted = texts.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    return counted.where(~date_is_valid("value"))


def parse_date_values(raw_customer: DataFrame, raw_transaction: DataFrame) -> DataFrame:
    """Every distinct date text parsed, with canonical text and validity."""
    distinct = _date_texts(raw_customer, raw_transaction).distinct()
    parsed = parse_date("value")
    return distinct.select(
        "column_name", F.col("value").alias("raw_value"), parsed.alias("parsed"),
        format_date(parsed).alias("canonical"), date_is_valid("value").alias("valid"),
    )


def cast_online_flag(*sheets: DataFrame) -> DataFrame:
    """Every distinct flag text as a boolean by the database's spellings."""
    texts = sheets[0].select(F.col("online_order").alias("raw_value"))
    for s in sheets[1:]:
        texts = texts.unionByName(s.select(F.col("online_order").alias("raw_value")))
    return texts.distinct().select(
        "raw_value", parse_flag("raw_value").alias("value"), flag_is_valid("raw_value").alias("valid"))


def _price_texts(*sheets: DataFrame) -> DataFrame:
    parts = [s.select(F.col(c).alias("raw_value")) for s in sheets for c in ("list_price", "standard_cost")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def cast_prices(*sheets: DataFrame) -> DataFrame:
    """Every distinct price text as a double; decimal commas and suffixes are invalid."""
    return _price_texts(*sheets).select(
        "raw_value", parse_price("raw_value").alias("value"), price_is_valid("raw_value").alias("valid"))


def canonical_numeric_text(raw_transaction: DataFrame) -> DataFrame:
    """Price texts rewritten as an arbitrary-precision decimal prints them."""
    texts = _price_texts(raw_transaction).where(F.trim("raw_value").rlike(PRICE_TEXT_PATTERN))
    return texts.select("raw_value", canonical_numeric("raw_value").alias("canonical"))


def double_as_text(raw_transaction: DataFrame) -> DataFrame:
    """Distinct converted price doubles printed with shortest round-trip digits."""
    values = _price_texts(raw_transaction).select(parse_price("raw_value").alias("value"))
    distinct = values.where(F.col("value").isNotNull()).distinct()
    return distinct.select("value", double_text("value").alias("text"))
