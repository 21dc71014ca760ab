"""A hand-sized customer and transaction sheet through the whole normalisation and
every reconciliation, with the results worked out by hand."""

from __future__ import annotations

import pytest

from starforge.plans import normalise as N
from starforge.spec import CUSTOMER_COLUMNS, TRANSACTION_COLUMNS

# (customer_id, first_name, last_name, dob, property_valuation); other columns NULL.
CUSTOMERS = [
    ("1", "Ann", "Lee", "1980-02-25", "7"),
    ("2", "Bo", None, None, "3"),
    ("3", "Bo", None, None, "4"),
    ("4", "Cy", "Ray", "1975-12-01", None),
]
# (transaction_id, product_id, customer_id, transaction_date, online_order, order_status, brand, list_price,
#  standard_cost); other columns NULL.
SALES = [
    ("1", "10", "1", "2017-02-25", "True", "Approved", "Acme", "71.49", "53.62"),
    ("2", "10", "2", "2017-05-21", "FALSE", "Approved", "Bolt", "12.50", ""),
    ("3", "0", "5034", "2017-10-16", "", "Cancelled", None, "100", None),
    ("4", "0", "4", "2017-08-31", "yes", "Approved", "", "5.5", "1.25"),
    ("5", "10", "3", "2017-10-01", "True", "Approved", "Acme", "71.49", "53.62"),
    ("6", "10", "99", "2017-03-08", "True", "Approved", "Acme", "71.49", "53.62"),
    ("7", "11", None, "2017-04-21", None, "Approved", "Acme", "9.99", "2.5"),
]


@pytest.fixture(scope="module")
def sheets(spark):
    cust = [(c[0], c[1], c[2], None, c[3]) + (None,) * 9 + (c[4],) for c in CUSTOMERS]
    sales = [s[:6] + (s[6], None, None, None, s[7], s[8]) for s in SALES]
    return (spark.createDataFrame(cust, _text_schema(CUSTOMER_COLUMNS)),
            spark.createDataFrame(sales, _text_schema(TRANSACTION_COLUMNS)))


def _text_schema(cols):
    return ", ".join(f"{c} string" for c in cols)


@pytest.fixture(scope="module")
def star(sheets):
    raw_customer, raw_transaction = sheets
    return N.normalize(raw_customer, raw_transaction, ["5034"])


def test_customer_dimension_drops_the_null_equal_duplicate_and_adds_the_stub(star):
    customer = star[0]
    rows = sorted((r.customer_id, r.customer_id_old) for r in customer.collect())
    assert rows == [(1, "1"), (2, "2"), (3, "4"), (4, "5034")]


def test_product_dimension_keeps_null_apart_from_blank(star):
    product = star[1]
    assert sorted((r.product_id, r.product_id_old, r.brand) for r in product.collect()) == [
        (1, "0", ""), (2, "0", None), (3, "10", "Acme"), (4, "10", "Bolt"), (5, "11", "Acme")]


def test_fact_loads_four_sales(star):
    fact = star[2]
    assert sorted(r.transaction_id_old for r in fact.collect()) == ["1", "2", "3", "4"]
    assert sorted(r.transaction_id for r in fact.collect()) == [1, 2, 3, 4]


def test_quarantine_explains_every_dropped_sale(sheets, star):
    rows = N.quarantine_transactions(sheets[1], star[0]).collect()
    assert sorted((r.transaction_id, r.reason) for r in rows) == [
        ("5", "unknown_customer"), ("6", "unknown_customer"), ("7", "null_customer")]


def test_existing_stub_doubles_its_sales(spark, sheets):
    raw_customer, raw_transaction = sheets
    customer, product, fact = N.normalize(raw_customer, raw_transaction, ["1"])
    assert sorted(r.transaction_id_old for r in fact.collect()) == ["1", "1", "2", "4"]
