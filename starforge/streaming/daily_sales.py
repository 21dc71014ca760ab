"""Daily sales totals from the later extract as a stream, with a seven-day lateness limit.

A row is late when its sale date lies more than ``lateness`` days before the greatest
sale date among rows with a strictly earlier ``extracted_at``. Late rows are counted
per date but not added to the totals.

Spark's own watermark is not used for the lateness rule: it advances once per
micro-batch, so whether a row counts as late would depend on how rows happen to be
batched. Here each batch appends its sales per date and stamp to the published state, and
lateness is judged from that state at the end: a row is late exactly when some date more than
``lateness`` days after its own was first extracted earlier. The totals are the same for
any batching and any order of the files. A replayed batch is recognised by its id and
skipped, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import parse_date, parse_price
from starforge.sources.store import TableStore
from starforge.streaming.common import BYTES_PER_BATCH, last_batch, run_to_end, stream_table

COUNTED, PROGRESS = "daily_sales_counted", "daily_sales_progress"


def count_sales(rows: DataFrame) -> DataFrame:
    """Valid sales and their amount per sale date and ``extracted_at``."""
    valid = rows.select("extracted_at", parse_date("transaction_date").alias("transaction_date"),
                        parse_price("list_price").alias("list_price")).where(
        F.col("transaction_date").isNotNull() & F.col("list_price").isNotNull())
    return valid.groupBy("transaction_date", "extracted_at").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("list_price").alias("amount"))


def daily_totals(counted: DataFrame, lateness: int = 7) -> DataFrame:
    """Sales, amount and late rows per date from sales counted per date and stamp, in one row or several."""
    first = counted.groupBy("transaction_date").agg(F.min("extracted_at").alias("first"))
    day = F.datediff("transaction_date", F.lit("1970-01-01"))
    after = Window.orderBy(day).rangeBetween(lateness + 1, Window.unboundedFollowing)  # one row per date
    limits = first.select("transaction_date", F.min("first").over(after).alias("limit"))
    late = F.coalesce(F.col("limit") < F.col("extracted_at"), F.lit(False))
    return counted.join(F.broadcast(limits), "transaction_date").withColumn("late", late).groupBy("transaction_date").agg(
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("sales"))), F.lit(0)).cast("long").alias("sales"),
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("amount"))), F.lit(0.0)).alias("amount"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("sales"))), F.lit(0)).cast("long").alias("late_rows"))


def apply_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    if batch_id <= last_batch(store, PROGRESS):
        return
    counted = {COUNTED: count_sales(batch)}
    state = {PROGRESS: batch.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"))}
    if store.exists(COUNTED):
        store.read(COUNTED)  # what the batch is appended to
        store.publish(state, append=counted)
    else:
        store.publish(state | counted)


def stream_daily_sales(spark: SparkSession, source_dir: str, store: TableStore, checkpoint: str,
                       lateness: int = 7, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Run the stream over the later extract to its end; return the totals per date."""
    stream = stream_table(spark, source_dir, "raw_transaction_next", bytes_per_batch)
    run_to_end(stream, lambda df, batch_id: apply_batch(store, df, batch_id), checkpoint)
    return daily_totals(store.read(COUNTED), lateness)
