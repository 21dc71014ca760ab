"""Later extracts on published tables, sales as of a moment, and the load from exported files."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from starforge.jobs import analytics, checks, ingest, normalise
from starforge.jobs.context import JobContext
from starforge.operators.materialize import materialize
from starforge.plans import incremental as I
from starforge.spec import CUSTOMER_COLUMNS, TRANSACTION_COLUMNS


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_a_sale_of_two_customer_rows_keeps_both_surrogates(spark):
    customer = spark.createDataFrame([("5034", "Ann", "1980-01-01")], "customer_id string, first_name string, dob string")
    customer = customer.select(*[F.col(c) if c in customer.columns else F.lit(None).cast("string").alias(c) for c in CUSTOMER_COLUMNS])
    sale = {"transaction_id": "1", "product_id": "7", "customer_id": "5034", "transaction_date": "2017-03-01", "order_status": "Approved",
            "list_price": "10"}
    sales = spark.createDataFrame([[{**sale, "transaction_id": i}.get(c) for c in TRANSACTION_COLUMNS] for i in "12"],
                                  ", ".join(f"{c} string" for c in TRANSACTION_COLUMNS))
    later = sales.where("transaction_id = 1").withColumn("list_price", F.lit("12")).withColumn("extracted_at", F.current_timestamp())
    nobody = customer.limit(0).withColumn("extracted_at", F.current_timestamp())
    star = I.first_star(customer, sales)  # the stub 5034 is a second customer row with this id
    once, _ = I.update_star(star, nobody, later)
    twice, _ = I.update_star(once, nobody, later)
    found = {(r.transaction_id, r.transaction_id_old, r.list_price) for r in once.fact.collect()}
    assert found == {(1, "1", 12.0), (2, "1", 12.0), (3, "2", 10.0), (4, "2", 10.0)}
    assert rows(twice.fact) == rows(once.fact)


def test_exported_files_load_once_with_their_lineage(spark, folder, tmp_path):
    loaded = ingest.load_exported_files(spark, folder, output_dir=str(tmp_path))
    store = JobContext(spark, folder, str(tmp_path)).store
    fact, staged = store.read("t_transaction"), store.read("staged_transaction")
    assert loaded.count() == fact.count() > 0
    keys = loaded.select("file_id", "row_number", "customer_id")
    assert keys.distinct().count() == keys.count()
    # Every loaded row is the staged row that its lineage names.
    traced = loaded.join(staged.select("file_id", "row_number", "transaction_id", "order_status"), ["file_id", "row_number"])
    assert traced.where(F.col("transaction_id_old").eqNullSafe(staged["transaction_id"])
                        & loaded["order_status"].eqNullSafe(staged["order_status"])).count() == loaded.count()
    # An export delivered twice is loaded once, and every other staged sale is loaded or set aside.
    files = spark.read.parquet(os.path.join(folder, "source_files.parquet"))
    seen, first = set(), set()
    for r in files.orderBy("file_id").collect():
        if (r.format, r.sheet, bytes(r.content)) not in seen:
            seen.add((r.format, r.sheet, bytes(r.content)))
            first.add(r.file_id)
    assert len(first) < files.count()
    wanted = {(r.file_id, r.row_number) for r in staged.select("file_id", "row_number").collect() if r.file_id in first}
    aside = {(r.file_id, r.row_number) for r in store.read("transaction_quarantine").collect()}
    kept = {(r.file_id, r.row_number) for r in loaded.collect()}
    assert not kept & aside and kept | aside == wanted


def test_column_dependencies_match_brute_force(spark, folder):
    found = {(r.table_name, r.determinant, r.dependent): tuple(r)[3:] for r in checks.find_column_dependencies(spark, folder).collect()}
    assert len(found) == 15 * 14 + 12 * 11
    for table, columns in (("raw_customer", CUSTOMER_COLUMNS), ("raw_transaction", TRANSACTION_COLUMNS)):
        data = [tuple(r) for r in spark.read.parquet(os.path.join(folder, f"{table}.parquet")).select(*columns).collect()]
        for a, b in list(permutations(range(len(columns)), 2))[::7]:
            partners: dict = {}
            for r in data:
                of = partners.setdefault(r[a], {})
                of[r[b]] = of.get(r[b], 0) + 1
            conflicts = sum(len(p) > 1 for p in partners.values())
            remove = sum(sum(p.values()) - max(p.values()) for p in partners.values())
            assert found[table, columns[a], columns[b]] == (len(partners), conflicts, remove, conflicts == 0)


def test_column_dependencies_of_an_empty_sheet(spark):
    from starforge.plans.dependencies import column_dependencies

    empty = spark.createDataFrame([], "a string, b string")
    assert {tuple(r) for r in column_dependencies(empty, "t", ["a", "b"]).collect()} == {
        ("t", "a", "b", 0, 0, 0, True), ("t", "b", "a", 0, 0, 0, True)}


@pytest.mark.parametrize("chunk", [100, 500_000])
def test_value_pairs_of_ids_are_summed_up_where_an_id_has_all_its_rows(spark, monkeypatch, chunk):
    """Made-up rows: three of each id, whose runs cross batches, and a tenth without id."""
    from starforge.plans import dependencies as D

    data = [(None if i % 10 == 0 else str(i // 3), str(i % 7), None if i % 11 == 0 else str(i % 11)) for i in range(6_000)]
    written = []
    monkeypatch.setattr(D, "CHUNK", chunk)
    monkeypatch.setattr(D, "materialize", lambda df, label: written.append(materialize(df, label)) or written[-1])
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    try:
        spark.conf.set(batch, 50)
        sheet = spark.createDataFrame(data, "id string, b string, c string")
        found = {(r.determinant, r.dependent): tuple(r)[3:] for r in D.column_dependencies(sheet, "t", ["id", "b", "c"], ["id"]).collect()}
    finally:
        spark.conf.set(batch, before)
    wanted = {}
    for x, y in permutations(range(3), 2):
        partners = {v: Counter(r[y] for r in data if r[x] == v) for v in {r[x] for r in data}}
        conflicts = sum(len(p) > 1 for p in partners.values())
        wanted["id b c".split()[x], "id b c".split()[y]] = (
            len(partners), conflicts, sum(p.total() - max(p.values()) for p in partners.values()), conflicts == 0)
    assert found == wanted
    if chunk > len(data):
        assert written[0].count() < 1_000  # there are more than 10,000 value pairs with an id


def test_products_bought_together_match_brute_force(spark, folder, tmp_path):
    normalise.normalize_star(spark, folder, output_dir=str(tmp_path))
    store = JobContext(spark, folder, str(tmp_path)).store
    product = {r.product_id: r.product_id_old for r in store.read("t_product").collect()}
    baskets: dict = {}
    for r in store.read("t_transaction").collect():
        name = product[r.product_id]
        if (r.order_status or "").strip().lower() != "cancelled" and name and name.strip():
            baskets.setdefault(r.customer_id, set()).add(name)
    one, both = {}, {}
    for names in baskets.values():
        for a in names:
            one[a] = one.get(a, 0) + 1
            for b in names:
                if a < b:
                    both[a, b] = both.get((a, b), 0) + 1
    found = {(r.product_a, r.product_b): tuple(r)[2:] for r in analytics.products_bought_together(spark, folder).collect()}
    assert found.keys() == both.keys()
    for (a, b), n in both.items():
        assert found[a, b][:3] == (n, one[a], one[b])
        assert found[a, b][3] == pytest.approx(n * len(baskets) / (one[a] * one[b]))


def test_a_second_load_brings_its_new_customers(spark, tmp_path):
    def load(number: int, customers: dict[str, str], sales: dict[str, str]):
        folder = tmp_path / f"sheets{number}"
        people = [[{"customer_id": i, "first_name": name, "dob": "1980-01-01"}.get(c) for c in CUSTOMER_COLUMNS] for i, name in customers.items()]
        sold = [[{"transaction_id": i, "customer_id": who, "transaction_date": "2017-03-01", "order_status": "Approved", "list_price": "10",
                  "brand": f"brand {number}"}.get(c) for c in TRANSACTION_COLUMNS] for i, who in sales.items()]
        for name, data, columns in (("raw_customer", people, CUSTOMER_COLUMNS), ("raw_transaction", sold, TRANSACTION_COLUMNS)):
            spark.createDataFrame(data, ", ".join(f"{c} string" for c in columns)).write.parquet(str(folder / f"{name}.parquet"))
        found = normalise.checked_insert_transactions(spark, str(folder), output_dir=str(tmp_path / "star"))
        assert found.isEmpty()
        return JobContext(spark, str(folder), str(tmp_path / "star")).store.read("t_transaction")

    first = load(1, {"1": "Ann", "2": "Bo"}, {"10": "1", "11": "2"})
    second = load(2, {"2": "Bo", "3": "Cy", "4": "Di"}, {"20": "3", "21": "4", "22": "2"})
    assert {tuple(r) for r in first.collect()} < {tuple(r) for r in second.collect()}
    star = JobContext(spark, "", str(tmp_path / "star")).store
    names = second.join(star.read("t_customer"), "customer_id").select("transaction_id_old", "first_name")
    assert {tuple(r) for r in names.collect()} == {("10", "Ann"), ("11", "Bo"), ("20", "Cy"), ("21", "Di"), ("22", "Bo")}


def test_equal_rows_are_sampled_one_by_one(spark):
    from starforge.plans.estimates import sample_by_status

    rows = spark.range(20_000).select(F.lit("Approved").alias("order_status"), F.lit("x").alias("brand"))
    assert 140 < sample_by_status(rows).count() < 260
