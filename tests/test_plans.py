"""Physical plans: equi-joins for NULL-safe keys, pruning at the scan, Python only where needed."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starforge.plans import checks as C
from starforge.plans import normalise as N


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _sheets(spark, folder):
    return (spark.read.parquet(os.path.join(folder, "raw_customer.parquet")),
            spark.read.parquet(os.path.join(folder, "raw_transaction.parquet")))


def test_null_safe_product_lookup_is_a_hash_join(spark, small_dir, capsys):
    _, raw_transaction = _sheets(spark, small_dir)
    plan = _plan(N.resolve_products(raw_transaction, N.build_product_dim(raw_transaction)), capsys)
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_fact_and_quarantine_run_without_python(spark, small_dir, capsys):
    raw_customer, raw_transaction = _sheets(spark, small_dir)
    customers = N.customer_members(raw_customer)
    for df in (N.weighted_sales(raw_transaction, customers), N.quarantine_transactions(raw_transaction, customers),
               N.convert_transactions(raw_transaction)):
        plan = _plan(df, capsys)
        assert not any(op in plan for op in ("EvalPython", "MapInPandas", "InPandas", "PythonUDF"))


def test_scan_reads_only_the_columns_a_check_needs(spark, small_dir, capsys):
    raw_customer, raw_transaction = _sheets(spark, small_dir)
    plan = _plan(C.check_customer_references(raw_transaction, raw_customer), capsys)
    schemas = [line.strip() for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas and all(s == "ReadSchema: struct<customer_id:string>" for s in schemas)
    assert "IsNotNull(customer_id)" in plan


def test_person_dedup_combines_before_the_shuffle(spark, small_dir, capsys):
    raw_customer, _ = _sheets(spark, small_dir)
    plan = _plan(N.person_survivors(raw_customer), capsys)
    assert "partial_min" in plan and "Window" not in plan


def test_a_hot_customer_is_split_across_tasks(spark, tmp_path, capsys):
    """Made-up sales, nearly all of one customer, in several files."""
    from starforge.spec import CUSTOMER_COLUMNS, TRANSACTION_COLUMNS
    values = {"transaction_date": "2017-02-25", "online_order": "true", "list_price": "1.5", "standard_cost": "1"}
    sales = spark.range(60_000).select(*[
        F.sha2(F.col("id").cast("string"), 256).alias(c) if c in ("transaction_id", "brand") else
        F.when(F.col("id") % 20 > 0, "1").otherwise((F.col("id") % 40).cast("string")).alias(c) if c == "customer_id" else
        F.lit(values.get(c, "x")).alias(c) for c in TRANSACTION_COLUMNS])
    sales.repartition(8).write.parquet(str(tmp_path / "sales"))
    people = spark.range(40).select(*[F.col("id").cast("string").alias(c) if c != "dob" else F.lit("1980-01-01").alias(c)
                                      for c in CUSTOMER_COLUMNS])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        raw = spark.read.parquet(str(tmp_path / "sales"))
        for df in (N.weighted_sales(raw, N.customer_members(people)), N.quarantine_transactions(raw, N.customer_members(people))):
            df.collect()
            assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_quarantine_does_not_shuffle_the_sheet_for_a_few_unknown_customers(spark):
    """Made-up sales of many known customers and one unknown one."""
    from starforge.spec import CUSTOMER_COLUMNS, TRANSACTION_COLUMNS
    values = {"transaction_date": "2017-02-25", "online_order": "true", "list_price": "1.5", "standard_cost": "1"}
    sales = spark.range(5_001).select(*[F.lit(values[c]).alias(c) if c in values else F.col("id").cast("string").alias(c)
                                        for c in TRANSACTION_COLUMNS])
    people = spark.range(5_000).select(*[F.col("id").cast("string").alias(c) if c != "dob" else F.lit("1980-01-01").alias(c)
                                         for c in CUSTOMER_COLUMNS])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
        df = N.quarantine_transactions(sales, N.customer_members(people))
        assert [(r.customer_id, r.reason) for r in df.collect()] == [("5000", "unknown_customer")]
        assert "hashpartitioning" not in df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_job_reads_only_the_columns_it_needs(spark, small_dir, capsys):
    from starforge.jobs.checks import check_customer_references
    plan = _plan(check_customer_references(spark, small_dir), capsys)
    assert plan.count("ReadSchema: struct<customer_id:string>") == plan.count("ReadSchema") > 0


def test_two_way_check_does_not_shuffle_sales_to_find_their_customers(spark, tmp_path):
    """Made-up sales of many known customers and one unknown one."""
    from starforge.jobs.reconcile import reconcile_transactions_two_way
    from starforge.spec import CUSTOMER_COLUMNS, TRANSACTION_COLUMNS
    values = {"transaction_date": "2017-02-25", "online_order": "true", "list_price": "1.5", "standard_cost": "1"}
    spark.range(5_001).select(*[F.lit(values[c]).alias(c) if c in values else F.col("id").cast("string").alias(c)
                                for c in TRANSACTION_COLUMNS]).write.parquet(str(tmp_path / "raw_transaction.parquet"))
    spark.range(5_000).select(*[F.col("id").cast("string").alias(c) if c != "dob" else F.lit("1980-01-01").alias(c)
                                for c in CUSTOMER_COLUMNS]).write.parquet(str(tmp_path / "raw_customer.parquet"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
        df = reconcile_transactions_two_way(spark, str(tmp_path))
        assert [(r.side, r.customer_id) for r in df.collect()] == [("source_only", "5000")]
        plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_change_log_orders_only_sales_that_the_extract_has(spark):
    """Made-up sales, one of them sent again with another status."""
    from starforge.plans.incremental import transaction_change_log
    from starforge.spec import TRANSACTION_COLUMNS
    sheet = spark.range(1_000).select(*[F.col("id").cast("string").alias(c) for c in TRANSACTION_COLUMNS])
    extract = sheet.where("transaction_id = '7'").withColumn("order_status", F.lit("Cancelled")).withColumn(
        "extracted_at", F.timestamp_seconds(F.lit(0)))
    df = transaction_change_log(sheet, extract)
    assert [(r.transaction_id, r.column_name, r.old_value, r.new_value) for r in df.collect()] == [("7", "order_status", "7", "Cancelled")]
    assert "LeftSemi" in df._jdf.queryExecution().optimizedPlan().toString()


def test_a_task_reads_a_bounded_part_of_a_table_unless_the_session_says_otherwise(spark, small_dir):
    from starforge.jobs.context import JobContext
    from starforge.settings import SCAN_SIZE, SCAN_SIZE_KEY
    before = spark.conf.get(SCAN_SIZE_KEY, None)
    try:
        for named, used in ((None, SCAN_SIZE), ("64m", "64m")):
            spark.conf.unset(SCAN_SIZE_KEY) if named is None else spark.conf.set(SCAN_SIZE_KEY, named)
            JobContext(spark, small_dir)
            assert spark.conf.get(SCAN_SIZE_KEY) == used
    finally:
        spark.conf.unset(SCAN_SIZE_KEY) if before is None else spark.conf.set(SCAN_SIZE_KEY, before)
