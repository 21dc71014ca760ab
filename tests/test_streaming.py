"""Streams end where the batch jobs end, and a rerun neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from starforge.jobs import ingest


def _parse(text, pattern, conv):
    if text is None:
        return None
    t = text.strip(" ")
    m = re.fullmatch(pattern, t)
    if not m:
        return None
    try:
        return conv(t, m)
    except ValueError:
        return None


def _split_extract(spark, small_dir, target, order):
    """Copy the later extract into several files, one micro-batch each, in the given order."""
    import time
    next_rows = spark.read.parquet(os.path.join(small_dir, "raw_transaction_next.parquet"))
    ranked = next_rows.withColumn("__part", F.ntile(4).over(Window.orderBy("extracted_at", "transaction_id")))
    folder = os.path.join(target, "raw_transaction_next.parquet")
    os.makedirs(folder)
    for k in order:
        part = ranked.where(F.col("__part") == k).drop("__part").toPandas()
        part["extracted_at"] = part["extracted_at"].dt.tz_localize("UTC")
        part.to_parquet(os.path.join(folder, f"part-{k}.parquet"), index=False, coerce_timestamps="us")
        time.sleep(1.1)
    for name in ("raw_customer", "raw_customer_next", "raw_transaction"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))
    return target


def _batches(output, stream):
    return len([f for f in os.listdir(output / "_streams" / stream / "commits") if f.isdigit()])


def test_daily_sales_of_earlier_batches_are_not_written_again(spark, tmp_path):
    from starforge.sources.store import TableStore
    from starforge.streaming import daily_sales
    store = TableStore(spark, str(tmp_path))
    rows = "select timestamp'2018-01-02' extracted_at, '2018-01-01' transaction_date, '2.5' list_price"
    daily_sales.apply_batch(store, spark.sql(rows), 0)
    first = set(store.read(daily_sales.COUNTED).inputFiles())
    daily_sales.apply_batch(store, spark.sql(rows), 1)
    daily_sales.apply_batch(store, spark.sql(rows), 1)
    assert first < set(store.read(daily_sales.COUNTED).inputFiles())
    assert [tuple(r)[1:] for r in daily_sales.daily_totals(store.read(daily_sales.COUNTED)).collect()] == [(2, 5.0, 0)]


def test_rejected_csv_records_are_published(spark, small_dir, tmp_path):
    from starforge.sources.store import TableStore
    out = str(tmp_path / "i")
    ingest.stage_transaction_csv(spark, small_dir, output_dir=out)
    kept = TableStore(spark, out).read("transaction_csv_rejects")
    assert set(kept.columns) == {"file_id", "row_number", "field_count", "expected_count", "record"}
    assert kept.where("field_count = expected_count").isEmpty()
