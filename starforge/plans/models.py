"""Learned models over the loaded star, trained and applied with Spark ML.

* Cancellation: the chance that a loaded sale is cancelled, from its product, order and
  customer attributes. Every sale is scored; a held-out share of sales measures the model.
* Wealth segment: a customer's segment from demographics and purchase behaviour, learned
  on the customer dimension and predicted for customers that arrive in the later extract.

Features are built with Spark expressions, categorical text goes through StringIndexer
and one-hot encoding (unseen values kept as their own level), and training is Spark's
distributed logistic regression. Held-out rows are chosen by a hash of the source id,
so the split does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import parse_date, parse_int
from starforge.operators.materialize import materialize
from starforge.plans.analytics import is_cancelled

HELD_OUT_PERCENT = 20
REFERENCE_DAY = "2018-01-01"


def held_out(id_col: str):
    """Deterministic split: about HELD_OUT_PERCENT% of ids, chosen by hash."""
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(100)) < HELD_OUT_PERCENT


def _categorical(columns: list[str]) -> tuple[list, list[str]]:
    """Stages that encode all columns together, in one pass over the rows, and the encoded columns."""
    indexed, encoded = [f"{c}__idx" for c in columns], [f"{c}__vec" for c in columns]
    return [StringIndexer(inputCols=columns, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep")], encoded


def _text(col: str):
    """Categorical text normalised for learning: trimmed, lower-cased, missing as 'none'."""
    return F.coalesce(F.nullif(F.lower(F.trim(F.col(col))), F.lit("")), F.lit("none"))


def customer_features(customers: DataFrame) -> DataFrame:
    """Demographic features of customer rows (typed dimension columns)."""
    age = F.floor(F.months_between(F.lit(REFERENCE_DAY).cast("date"), F.col("dob")) / 12)
    return customers.select(
        "*",
        F.substring(_text("gender"), 1, 1).alias("f_gender"),
        _text("job_industry_category").alias("f_industry"),
        _text("owns_car").alias("f_car"),
        _text("state").alias("f_state"),
        F.coalesce(age, F.lit(-1)).cast("double").alias("f_age"),
        F.coalesce(F.col("property_valuation"), F.lit(0)).cast("double").alias("f_valuation"),
    )


def cancellation_training_rows(fact: DataFrame, product_dim: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """One row per fact row with features and the label ``cancelled``."""
    p = product_dim.select(F.col("product_id").alias("__p"), "brand", "product_line", "product_class",
                           "product_size")
    c = customer_features(customer_dim.select(F.col("customer_id").alias("__c"), "gender", "job_industry_category",
                                              "owns_car", "state", "dob", "property_valuation", "wealth_segment"))
    rows = fact.join(p, fact["product_id"] == p["__p"]).join(c, fact["customer_id"] == c["__c"])
    return rows.select(
        "transaction_id", "transaction_id_old",
        is_cancelled().cast("double").alias("label"),
        *[_text(x).alias(f"f_{x}") for x in ("brand", "product_line", "product_class", "product_size",
                                              "wealth_segment")],
        "f_gender", "f_industry", "f_car", "f_state", "f_age", "f_valuation",
        F.coalesce(F.col("online_order").cast("double"), F.lit(0.5)).alias("f_online"),
        F.col("list_price").alias("f_list_price"),
        F.coalesce(F.col("list_price") - F.col("standard_cost"), F.lit(0.0)).alias("f_margin"),
        F.month("transaction_date").cast("string").alias("f_month"),
        F.dayofweek("transaction_date").cast("string").alias("f_weekday"),
    )


def cancellation_model(fact: DataFrame, product_dim: DataFrame, customer_dim: DataFrame):
    """Train on most sales, score every sale. Returns (scores, metrics)."""
    # Written once: learning, scoring and measuring each read all rows, some of them several times.
    rows = materialize(cancellation_training_rows(fact, product_dim, customer_dim).withColumn(
        "held_out", held_out("transaction_id_old")), "training-rows")
    cats = ["f_brand", "f_product_line", "f_product_class", "f_product_size", "f_wealth_segment", "f_gender",
            "f_industry", "f_car", "f_state", "f_month", "f_weekday"]
    stages, vecs = _categorical(cats)
    assembler = VectorAssembler(inputCols=vecs + ["f_age", "f_valuation", "f_online", "f_list_price", "f_margin"],
                                outputCol="features")
    # Cancellations are rare: weight them up so the model does not learn 'never'.
    train = rows.where(~F.col("held_out"))
    share = train.agg(F.avg("label")).collect()[0][0] or 0.0
    weight = F.when(F.col("label") == 1.0, F.lit((1 - share) / share if share > 0 else 1.0)).otherwise(F.lit(1.0))
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", maxIter=50, regParam=0.01,
                            standardization=True)
    model = Pipeline(stages=stages + [assembler, lr]).fit(train.withColumn("w", weight))
    scored = model.transform(rows).select(
        "transaction_id", "transaction_id_old", F.col("label").cast("boolean").alias("cancelled"),
        vector_to_array("probability")[1].alias("cancel_probability"), "held_out")
    test = model.transform(rows.where(F.col("held_out")))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(test)
    metrics = fact.sparkSession.createDataFrame([("held_out_auc", float(auc)), ("train_cancel_share", float(share))],
                                                "metric string, value double")
    return scored, metrics


def purchase_features(sales: DataFrame) -> DataFrame:
    """Per source customer id: number of sales, revenue, mean price and online share."""
    return sales.groupBy(F.col("customer_id").alias("__cid")).agg(
        F.count(F.lit(1)).cast("double").alias("f_sales"),
        F.sum("list_price").alias("f_revenue"),
        F.avg("list_price").alias("f_avg_price"),
        F.avg(F.col("online_order").cast("double")).alias("f_online_share"))


def _with_purchases(customers: DataFrame, id_col: str, purchases: DataFrame) -> DataFrame:
    joined = customers.join(purchases, customers[id_col] == purchases["__cid"], "left").drop("__cid")
    return joined.fillna(0.0, subset=["f_sales", "f_revenue", "f_avg_price", "f_online_share"])


def segment_model(customer_dim: DataFrame, new_customers: DataFrame, sales: DataFrame):
    """Learn wealth_segment on the dimension; predict it for ``new_customers``.

    ``new_customers`` has the sheet's text columns (customer_id as the source id, one
    row per id); its own wealth_segment, when given, is returned beside the prediction.
    Returns (predictions, metrics).
    """
    purchases = purchase_features(sales)
    known = customer_features(customer_dim.where(F.col("wealth_segment").isNotNull()))
    known = _with_purchases(known, "customer_id_old", purchases).withColumn("held_out", held_out("customer_id_old"))
    fresh = customer_features(new_customers.select(
        "customer_id", "gender", "job_industry_category", "owns_car", "state",
        F.col("wealth_segment").alias("given_segment"),
        parse_date("dob").alias("dob"), parse_int("property_valuation").alias("property_valuation")))
    fresh = _with_purchases(fresh, "customer_id", purchases)
    cats = ["f_gender", "f_industry", "f_car", "f_state"]
    stages, vecs = _categorical(cats)
    label = StringIndexer(inputCol="wealth_segment", outputCol="label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(
        inputCols=vecs + ["f_age", "f_valuation", "f_sales", "f_revenue", "f_avg_price", "f_online_share"],
        outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                            family="multinomial")
    model = Pipeline(stages=[label] + stages + [assembler, lr]).fit(known.where(~F.col("held_out")))
    labels = model.stages[0].labels
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_segment", labels=labels)
    test = model.transform(known.where(F.col("held_out")))
    accuracy = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                 metricName="accuracy").evaluate(test)
    predicted = to_text.transform(model.transform(fresh.withColumn("wealth_segment", F.lit(labels[0]))))
    out = predicted.select(
        "customer_id", "given_segment", "predicted_segment",
        F.array_max(vector_to_array("probability")).alias("confidence"))
    metrics = customer_dim.sparkSession.createDataFrame([("held_out_accuracy", float(accuracy))],
                                                        "metric string, value double")
    return out, metrics
