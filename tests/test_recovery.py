"""Merged products and recovered sales: applied again they change nothing, and later loads go on from them."""

from __future__ import annotations

import os

import pytest

from starforge.jobs import normalise, recovery
from starforge.jobs.context import JobContext
from starforge.operators.keys import assign_surrogate_keys
from starforge.settings import OUTPUT_DIR_KEY
from starforge.sources.store import ChangedMeanwhile, TableStore
from starforge.spec import CUSTOMER_COLUMNS, TRANSACTION_COLUMNS


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_products_are_merged_once(spark, folder, tmp_path):
    sales = recovery.merge_products(spark, folder, output_dir=str(tmp_path))
    ctx = JobContext(spark, folder, str(tmp_path))
    products, redirects = ctx.store.read("t_product"), ctx.store.read("product_redirects")
    before = rows(sales), rows(products), rows(redirects)
    assert before[2]
    assert sales.join(products, "product_id", "left_anti").isEmpty()
    assert redirects.join(products, "product_id").isEmpty()
    assert redirects.join(products, redirects.kept_product_id == products.product_id, "left_anti").isEmpty()
    recovery.merge_published_products(ctx)
    assert (rows(ctx.store.read("t_transaction")), rows(ctx.store.read("t_product")), rows(ctx.store.read("product_redirects"))) == before


@pytest.mark.parametrize("append, record", [(recovery.append_removed_customers_sales, "removed_customers_sales"),
                                            (recovery.append_repaired_sales, "repaired_sales")])
def test_lost_sales_are_appended_once(spark, folder, tmp_path, append, record):
    ctx = JobContext(spark, folder, str(tmp_path))
    normalise.publish_star(ctx)
    before = rows(ctx.store.read("t_transaction"))
    found = append(ctx)
    after = rows(ctx.store.read("t_transaction"))
    assert found.count() and len(after) == len(before) + found.count()
    assert set(before) <= set(after)
    again = append(JobContext(spark, folder, str(tmp_path)))
    assert rows(again) == rows(found)
    assert rows(TableStore(spark, str(tmp_path)).read("t_transaction")) == after
    normalise.publish_star(ctx)  # a new load has lost them again
    assert rows(append(ctx)) == rows(found)
    assert rows(ctx.store.read("t_transaction")) == after


def test_lost_sales_are_appended_while_other_jobs_load_the_same_sheets(spark, small_dir, tmp_path, monkeypatch):
    def numbered_meanwhile(*args, **kwargs):
        normalise.build_transaction_fact(spark, small_dir)
        return assign_surrogate_keys(*args, **kwargs)

    monkeypatch.setattr(recovery, "assign_surrogate_keys", numbered_meanwhile)
    spark.conf.set(OUTPUT_DIR_KEY, str(tmp_path))
    try:
        assert recovery.append_duplicate_customer_sales(spark, small_dir).count()
    finally:
        spark.conf.unset(OUTPUT_DIR_KEY)


def test_appended_rows_leave_earlier_files_alone(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish({"a": spark.range(3), "b": spark.range(1)})
    first = set(store.read("a").inputFiles())
    store.publish({}, append={"a": spark.range(3, 5)}, keep=["b"])
    other = TableStore(spark, str(tmp_path))
    a, b = other.read_together("a", "b")
    assert sorted(r.id for r in a.collect()) == [0, 1, 2, 3, 4] and b.count() == 1
    assert first < set(a.inputFiles())
    with pytest.raises(ValueError):
        other.publish({}, append={"a": spark.range(1).selectExpr("cast(id as int) id")})
    other.publish({"a": spark.range(1)})
    with pytest.raises(ChangedMeanwhile):
        store.publish({}, append={"a": spark.range(7, 8)})
    assert TableStore(spark, str(tmp_path)).read("a").count() == 1


def test_loads_go_on_after_a_merge(spark, tmp_path):
    # Two made-up sales of the same goods under the source ids 5 and 6.
    sale = {"customer_id": "1", "transaction_date": "2017-03-01", "order_status": "Approved", "list_price": "10",
            "brand": "Acme", "product_line": "Road", "product_class": "high", "product_size": "small"}
    tables = {"raw_customer": (CUSTOMER_COLUMNS, [{"customer_id": "1", "first_name": "Ann", "dob": "1980-01-01"}]),
              "raw_transaction": (TRANSACTION_COLUMNS, [{**sale, "transaction_id": "10", "product_id": "5"},
                                                        {**sale, "transaction_id": "11", "product_id": "6"}])}
    for name, (columns, data) in tables.items():
        frame = spark.createDataFrame([[r.get(c) for c in columns] for r in data], ", ".join(f"{c} string" for c in columns))
        frame.write.parquet(str(tmp_path / "sheets" / f"{name}.parquet"))
    out = str(tmp_path / "star")
    for loads in (1, 2):
        assert normalise.checked_insert_transactions(spark, str(tmp_path / "sheets"), output_dir=out).isEmpty()
        ctx = JobContext(spark, str(tmp_path / "sheets"), out)
        recovery.merge_published_products(ctx)
        found = sorted((r.transaction_id_old, r.product_id, r.product_id_old) for r in ctx.store.read("t_transaction").collect())
        assert found == sorted([("10", 1, "5"), ("11", 1, "6")] * loads)
        assert [r.product_id for r in ctx.store.read("t_product").collect()] == [1]
