"""The later transaction extract applied to the fact as a stream of upserts.

State kept between micro-batches: the latest row per source id seen so far and the
distinct product tuples seen so far. Both are merged with each batch (latest stamp
wins whatever batch brings it), and the fact is rebuilt from the base fact and that
state by the merge rules, so the result after the whole stream equals one batch merge.
Each batch publishes state and tables together with its id; a replayed batch is
skipped, so a restart neither loses nor repeats changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.materialize import materialize
from starforge.plans import incremental as I
from starforge.sources.store import TableStore
from starforge.spec import PRODUCT_KEY, TRANSACTION_COLUMNS
from starforge.streaming.common import last_batch

LATEST, TUPLES, PROGRESS = "stream_latest", "stream_product_tuples", "stream_upsert_progress"
#: The fact as the stream has left it. Its name is its own, so other loads don't replace it.
STREAMED = "streamed_transaction"
BASE = ("base_customer", "base_product", "base_transaction")


def publish_base(store: TableStore, customers: DataFrame, products: DataFrame, fact: DataFrame) -> None:
    """Publish the tables the stream merges into (merged customers, first-sheet products and fact)."""
    store.publish(dict(zip(BASE, (customers, products, fact))))


def apply_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
    if batch_id <= last_batch(store, PROGRESS):
        return
    spark = batch.sparkSession
    rows = batch.select(*TRANSACTION_COLUMNS, "extracted_at")
    if store.exists(LATEST):
        rows = rows.unionByName(store.read(LATEST))
        tuples = store.read(TUPLES).unionByName(batch.select(*PRODUCT_KEY)).distinct()
    else:
        tuples = batch.select(*PRODUCT_KEY).distinct()
    latest = materialize(I.latest_per_id(rows, "transaction_id", TRANSACTION_COLUMNS), "latest-sales")
    customers, products_before, fact = (store.read(t) for t in BASE)
    tuples = materialize(tuples, "product-tuples")
    products = materialize(I.extend_product_dim(products_before, tuples), "products")
    merged = I.merge_fact(fact, latest, products, customers)
    progress = spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"))
    store.publish({LATEST: latest, TUPLES: tuples, "streamed_customer": customers, "streamed_product": products,
                   STREAMED: merged, PROGRESS: progress})
