"""Estimates stay within their stated error; samples keep every stratum."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from starforge.functions import parse_price
from starforge.plans import estimates as E


def _sheet(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_distinct_customers_within_five_percent(spark, odd_dir):
    raw = _sheet(spark, odd_dir, "raw_customer")
    exact = {r.state: r.n for r in raw.groupBy("state").agg(F.count_distinct("customer_id").alias("n")).collect()}
    for r in E.approx_distinct_customers_by_state(raw).collect():
        tolerance = 1 if exact[r.state] < 20 else 0.05 * exact[r.state]
        assert abs(r.customers - exact[r.state]) <= tolerance


def test_quantiles_within_one_percent_of_rank(spark, odd_dir):
    raw = _sheet(spark, odd_dir, "raw_transaction")
    prices = raw.select("brand", parse_price("list_price").alias("p")).where("p IS NOT NULL").toPandas()
    for r in E.approx_price_quantiles_by_brand(raw).collect():
        values = sorted(prices[prices.brand.isna()].p if r.brand is None else prices[prices.brand == r.brand].p)
        assert r.n == len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            slack = max(1, 0.01 * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_heavy_hitters_bounds(spark, odd_dir):
    raw = _sheet(spark, odd_dir, "raw_transaction")
    n = raw.count()
    exact = {r.customer_id: r["count"] for r in raw.groupBy("customer_id").count().collect()}
    got = {r.customer_id: r.row_count for r in E.heavy_hitter_customers(raw).collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def test_sample_keeps_about_one_percent_of_every_stratum(spark, odd_dir):
    raw = _sheet(spark, odd_dir, "raw_transaction")
    sizes = {r.order_status: r["count"] for r in raw.groupBy("order_status").count().collect()}
    sample = E.sample_by_status(raw, seed=7)
    kept = {r.order_status: r["count"] for r in sample.groupBy("order_status").count().collect()}
    assert set(kept) == set(sizes)
    for status, n in sizes.items():
        assert abs(kept[status] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
    assert sample.columns == raw.columns


def test_duplicate_exports_found_by_content(spark, small_dir):
    files = _sheet(spark, small_dir, "source_files")
    got = [tuple(r) for r in E.find_duplicate_exports(files).collect()]
    rows = files.select("file_id", "file_name", "content").collect()
    expected = []
    for r in rows:
        same = [o.file_id for o in rows if o.content == r.content and o.file_id < r.file_id]
        if same:
            expected.append((r.file_id, r.file_name, min(same)))
    assert sorted(got) == sorted(expected) and expected


def test_sample_is_repeatable_and_keeps_no_row_twice(spark, small_dir):
    from collections import Counter
    raw = _sheet(spark, small_dir, "raw_transaction")
    first = Counter(tuple(r) for r in E.sample_by_status(raw, seed=11).collect())
    again = Counter(tuple(r) for r in E.sample_by_status(raw, seed=11).collect())
    assert first == again
    available = Counter(tuple(r) for r in raw.collect())
    assert all(n <= available[row] for row, n in first.items())


def test_sample_does_not_depend_on_the_layout(spark, small_dir):
    raw = _sheet(spark, small_dir, "raw_transaction")
    samples = [sorted(map(str, E.sample_by_status(df, seed=11).collect())) for df in (raw, raw.repartition(7))]
    assert samples[0] == samples[1]
