"""Published tables appear all at once, and a stopped or rejected publish leaves no trace."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from starforge.sources.store import TableStore


def test_uncommitted_versions_are_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.publish({"a": spark.createDataFrame([(1,)], "x int"), "b": spark.createDataFrame([(2,)], "y int")})
    # A stopped publish: files of a new version written, no commit record.
    spark.createDataFrame([(9,)], "x int").write.parquet(store.path("a", "99999999999999999999-stopped"))
    assert [r.x for r in store.read("a").collect()] == [1]


def test_a_rejected_publish_keeps_the_previous_tables(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.publish({"a": spark.createDataFrame([(1,)], "x int")})

    def refuse(tables):
        raise ValueError("bad")

    with pytest.raises(ValueError):
        store.publish({"a": spark.createDataFrame([(5,)], "x int")}, validate=refuse)
    assert [r.x for r in store.read("a").collect()] == [1]


def test_tables_published_together_are_read_together(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    for i in range(3):
        store.publish({"a": spark.createDataFrame([(i,)], "x int"), "b": spark.createDataFrame([(i,)], "x int")})
    assert store.current_version("a") == store.current_version("b")
    assert [r.x for r in store.read("b").collect()] == [2]


def test_jobs_that_publish_at_the_same_time_lose_nothing(spark, tmp_path):
    root = str(tmp_path / "store")

    def publish(i: int) -> None:
        TableStore(spark, root).publish({f"t{i}": spark.range(i, i + 1)})

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(publish, range(24)))
    assert [TableStore(spark, root).read(f"t{i}").first()[0] for i in range(24)] == list(range(24))


def test_restarted_normalisation_gives_identical_tables(spark, small_dir, tmp_path):
    from starforge.jobs.normalise import restart_normalize
    out = str(tmp_path / "star")
    first = {r.table_name: r.row_count for r in restart_normalize(spark, small_dir, output_dir=out).collect()}
    store = TableStore(spark, out)
    before = {t: sorted(map(tuple, store.read(t).collect()), key=str) for t in ("t_customer", "t_transaction")}
    # Leave half-written output of a stopped run behind, then run again.
    store.read("t_transaction").limit(5).write.parquet(store.path("t_transaction", "99999999999999999999-stopped"))
    second = {r.table_name: r.row_count for r in restart_normalize(spark, small_dir, output_dir=out).collect()}
    after = {t: sorted(map(tuple, store.read(t).collect()), key=str) for t in ("t_customer", "t_transaction")}
    assert first == second and before == after


def _clean_sheets(folder):
    """Write a small, fully valid pair of sheets (made up for the test)."""
    import os

    import pandas as pd
    from starforge.spec import CUSTOMER_COLUMNS, TRANSACTION_COLUMNS
    os.makedirs(folder)
    cust = pd.DataFrame([["1", "Ann", "Lee", "F", "1980-02-25"] + ["x"] * 9 + ["7"],
                         ["2", "Bo", "Ray", "M", "1975-12-01"] + ["y"] * 9 + ["3"]], columns=CUSTOMER_COLUMNS)
    sales = pd.DataFrame([["10", "5", "1", "2017-02-25", "True", "Approved", "Acme", "Road", "high", "small",
                           "71.49", "53.62"],
                          ["11", "5", "2", "2017-03-01", "no", "Approved", "Acme", "Road", "high", "small",
                           "12.50", ""]], columns=TRANSACTION_COLUMNS)
    cust.to_parquet(os.path.join(folder, "raw_customer.parquet"), index=False)
    sales.to_parquet(os.path.join(folder, "raw_transaction.parquet"), index=False)
    return folder


def test_checked_insert_appends_when_nothing_breaks_and_keeps_the_table_otherwise(spark, small_dir, tmp_path):
    from starforge.jobs.normalise import checked_insert_transactions
    src = _clean_sheets(str(tmp_path / "clean"))
    out = str(tmp_path / "out")
    assert checked_insert_transactions(spark, src, stub_ids=(), output_dir=out).count() == 0
    store = TableStore(spark, out)
    first = sorted((r.transaction_id, r.transaction_id_old) for r in store.read("t_transaction").collect())
    assert first == [(1, "10"), (2, "11")]
    assert checked_insert_transactions(spark, src, stub_ids=(), output_dir=out).count() == 0
    second = sorted((r.transaction_id, r.transaction_id_old) for r in TableStore(spark, out).read("t_transaction").collect())
    assert second == [(1, "10"), (2, "11"), (3, "10"), (4, "11")]
    # A load with violations (the shared sheets hold bad dates) leaves the table as it was.
    bad = str(tmp_path / "bad")
    import os
    import shutil
    os.makedirs(bad)
    for name in ("raw_customer", "raw_transaction"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), os.path.join(bad, f"{name}.parquet"))
    assert checked_insert_transactions(spark, bad, output_dir=out).count() > 0
    third = sorted((r.transaction_id, r.transaction_id_old) for r in TableStore(spark, out).read("t_transaction").collect())
    assert third == second


def test_nightly_load_publishes_what_sheets_and_tables_do_not_share(spark, tmp_path):
    import os

    import pandas as pd
    from starforge.jobs.normalise import nightly_load
    src, out = _clean_sheets(str(tmp_path / "clean")), str(tmp_path / "out")
    path = os.path.join(src, "raw_transaction.parquet")
    sales = pd.read_parquet(path)
    sales.loc[1, "customer_id"] = "99"  # unknown: this sale can't load
    sales.to_parquet(path, index=False)
    nightly_load(spark, src, stub_ids=(), output_dir=out)
    store = TableStore(spark, out)
    assert [r.transaction_id for r in store.read("transaction_differences").collect()] == ["11"]
    assert tuple(store.read("transaction_count_check").first()) == (2, 1)
    assert store.read("customer_differences").isEmpty()
