"""Models score every row, and learn a pattern that a small table holds."""

from __future__ import annotations

from starforge.jobs import models
from starforge.jobs.context import JobContext
from starforge.plans.models import _categorical, cancellation_model
from starforge.sources.store import TableStore
from starforge.spec import CUSTOMER_DIM_SCHEMA, PRODUCT_DIM_SCHEMA


def test_all_categories_are_encoded_in_one_pass():
    stages, encoded = _categorical(["a", "b", "c"])
    assert len(stages) == 2 and len(encoded) == 3


def test_cancellation_model_learns_a_known_pattern(spark):
    # Made up for the test: online sales are cancelled, others aren't, but for every tenth sale.
    online = "id % 3 = 0"
    fact = spark.range(600).selectExpr(
        "id AS transaction_id", "CAST(id AS string) AS transaction_id_old", "1L AS product_id", "1L AS customer_id",
        "date_add(DATE'2017-01-01', CAST(id % 300 AS int)) AS transaction_date", f"{online} AS online_order",
        f"IF(({online}) <> (id % 10 = 0), 'Cancelled', 'Approved') AS order_status",
        "CAST(id % 7 AS double) AS list_price", "1.0D AS standard_cost")
    product = spark.createDataFrame([{"product_id": 1}], PRODUCT_DIM_SCHEMA)
    customer = spark.createDataFrame([{"customer_id": 1}], CUSTOMER_DIM_SCHEMA)
    scores, metrics = cancellation_model(fact, product, customer)
    assert scores.count() == 600
    assert {r.metric: r.value for r in metrics.collect()}["held_out_auc"] > 0.75


def test_cancellation_model_scores_every_sale(spark, small_dir, tmp_path):
    out = str(tmp_path / "m")
    scores = models.cancellation_model(spark, small_dir, output_dir=out)
    rows = scores.collect()
    assert len({r.transaction_id for r in rows}) == len(rows) > 0
    assert all(0.0 <= r.cancel_probability <= 1.0 for r in rows)
    metrics = {r.metric: r.value for r in TableStore(spark, out).read("cancellation_model_metrics").collect()}
    assert 0.0 <= metrics["held_out_auc"] <= 1.0


def test_segment_model_predicts_for_new_customers(spark, small_dir, tmp_path):
    out = str(tmp_path / "m")
    preds = models.customer_segment_model(spark, small_dir, output_dir=out).collect()
    ctx = JobContext(spark, small_dir)
    known = {r.customer_id for r in ctx.sheet("raw_customer").select("customer_id").collect()}
    assert preds and all(r.customer_id not in known for r in preds)
    assert len({r.customer_id for r in preds}) == len(preds)
    assert all(r.predicted_segment in ("Mass Customer", "Affluent Customer", "High Net Worth") for r in preds)
