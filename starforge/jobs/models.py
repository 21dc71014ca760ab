"""Model jobs: cancellation risk of loaded sales and wealth segment of new customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.jobs.context import JobContext
from starforge.plans import incremental as I
from starforge.plans import models as M
from starforge.plans import normalise as N
from starforge.spec import CUSTOMER_COLUMNS, DEFAULT_STUB_IDS


def cancellation_model(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS,
                       output_dir: str | None = None) -> DataFrame:
    """Score every loaded sale with its chance of being cancelled; publish scores and metrics."""
    ctx = JobContext(spark, source_dir, output_dir)
    customer, product, fact = N.normalize(ctx.sheet("raw_customer"), ctx.sheet("raw_transaction"), stub_ids)
    scores, metrics = M.cancellation_model(fact, product, customer)
    ctx.store.publish({"cancellation_scores": scores, "cancellation_model_metrics": metrics})
    return ctx.store.read("cancellation_scores")


def customer_segment_model(spark: SparkSession, source_dir: str, stub_ids: Sequence[str] = DEFAULT_STUB_IDS,
                           output_dir: str | None = None) -> DataFrame:
    """Predict the wealth segment of customers first seen in the later extract (ids the
    customer sheet does not hold), learning from the customer dimension."""
    ctx = JobContext(spark, source_dir, output_dir)
    raw_customer = ctx.sheet("raw_customer")
    dim = N.build_customer_dim(raw_customer, stub_ids)
    later = ctx.sheet("raw_customer_next").select(*CUSTOMER_COLUMNS, "extracted_at")
    known = raw_customer.select(F.col("customer_id").alias("__known")).distinct()
    fresh = I.latest_per_id(later.join(known, later["customer_id"] == known["__known"], "left_anti"),
                            "customer_id", CUSTOMER_COLUMNS)
    predictions, metrics = M.segment_model(dim, fresh, N.typed_sales(ctx.sheet("raw_transaction")))
    ctx.store.publish({"segment_predictions": predictions, "segment_model_metrics": metrics})
    return ctx.store.read("segment_predictions")
