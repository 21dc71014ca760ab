"""Reports over the loaded sales.

The fact holds one row per loadable raw sale and matching customer row. These reports
need the loaded rows but rarely the fact's own surrogate numbers, so they work from
``weighted_sales`` (each loadable raw sale with the number of customer rows it joins) and
aggregate with weights. Where a report is per customer or per product, sales are
aggregated by source key first and only the small aggregate is joined to the numbered
dimension: a house account holding a tenth of all sales becomes one row before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions import is_blank
from starforge.operators.materialize import materialize
from starforge.plans.normalise import PRODUCT_ATTRIBUTES, PRODUCT_KEY, customer_multiplicity, resolve_products
from starforge.operators.relational import lookup_key_null_safe

CANCELLED = "cancelled"


def is_cancelled(col: str = "order_status"):
    """Order status, trimmed and case ignored, equals 'cancelled'."""
    return F.coalesce(F.lower(F.trim(F.col(col))) == F.lit(CANCELLED), F.lit(False))


def monthly_brand_sales(sales: DataFrame) -> DataFrame:
    """Per (month, brand): sales, cancellations, revenue and margin of the other sales."""
    w = F.col("weight")
    live = ~is_cancelled()
    return (
        sales.groupBy(F.trunc("transaction_date", "month").alias("month"), "brand")
        .agg(
            F.sum(w).cast("long").alias("sales"),
            F.sum(F.when(is_cancelled(), w).otherwise(0)).cast("long").alias("cancelled"),
            F.coalesce(F.sum(F.when(live, F.col("list_price") * w)), F.lit(0.0)).alias("revenue"),
            F.coalesce(
                F.sum(F.when(live & F.col("standard_cost").isNotNull(),
                             (F.col("list_price") - F.col("standard_cost")) * w)),
                F.lit(0.0),
            ).alias("margin"),
        )
    )


def _per_customer_id(sales: DataFrame) -> DataFrame:
    """Sales aggregated per source customer id (weight not applied: one dimension row each)."""
    return sales.groupBy(F.col("customer_id").alias("__sf_cid")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(F.when(~is_cancelled(), F.col("list_price"))).alias("live_revenue"),
        F.sum("list_price").alias("revenue_all"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )


def customer_value_summary(sales: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Per customer row with sales: count, revenue of non-cancelled sales, first and last date."""
    per_id = _per_customer_id(sales)
    dim = customer_dim.select("customer_id", "customer_id_old")
    return dim.join(per_id, dim["customer_id_old"] == per_id["__sf_cid"]).select(
        "customer_id", "customer_id_old", F.col("sales").cast("long").alias("sales"),
        F.coalesce("live_revenue", F.lit(0.0)).alias("revenue"), "first_date", "last_date",
    )


def top_customers_by_revenue(sales: DataFrame, customer_dim: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customer rows with the highest total list price, cancelled sales included.

    A per-partition top-k followed by one merge (``orderBy().limit()``); only ``k`` rows
    reach the final ranking window.
    """
    per_id = _per_customer_id(sales)
    dim = customer_dim.select("customer_id", "customer_id_old")
    ranked = dim.join(per_id, dim["customer_id_old"] == per_id["__sf_cid"]).select(
        "customer_id", "customer_id_old", F.col("revenue_all").alias("revenue"),
        F.col("sales").cast("long").alias("sales"),
    )
    order = [F.col("revenue").desc(), F.col("customer_id_old").asc_nulls_last(), F.col("customer_id").asc()]
    top = ranked.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id", "customer_id_old", "revenue", "sales",
    )


def online_share_by_segment(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer wealth segment: sales, flagged, online and the online share."""
    per_id = sales.groupBy(F.col("customer_id").alias("__sf_cid")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("online_order").alias("flagged"),
        F.count_if(F.col("online_order")).alias("online"),
    )
    seg = customers.select("customer_id_old", "wealth_segment")
    joined = seg.join(per_id, seg["customer_id_old"] == per_id["__sf_cid"])
    return joined.groupBy("wealth_segment").agg(
        F.sum("n").cast("long").alias("sales"),
        F.sum("flagged").cast("long").alias("flagged"),
        F.sum("online").cast("long").alias("online"),
    ).select(
        "wealth_segment", "sales", "flagged", "online",
        F.when(F.col("flagged") > 0, F.col("online") / F.col("flagged")).alias("online_share"),
    )


def product_margin_summary(sales: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Per product with sales: count, mean list price and mean margin (cost known)."""
    w = F.col("weight")
    with_cost = F.col("standard_cost").isNotNull()
    per_tuple = sales.groupBy(*PRODUCT_KEY).agg(
        F.sum(w).alias("n"),
        F.sum(F.col("list_price") * w).alias("list_total"),
        F.sum(F.when(with_cost, (F.col("list_price") - F.col("standard_cost")) * w)).alias("margin_total"),
        F.sum(F.when(with_cost, w)).alias("n_cost"),
    )
    pairs = [("product_id", "product_id_old")] + [(c, c) for c in PRODUCT_ATTRIBUTES]
    joined = lookup_key_null_safe(per_tuple, product_dim, pairs, "product_id", "product_key")
    return joined.select(
        F.col("product_key").alias("product_id"),
        F.col("product_id").alias("product_id_old"),
        F.col("n").cast("long").alias("sales"),
        (F.col("list_total") / F.col("n")).alias("avg_list_price"),
        (F.col("margin_total") / F.col("n_cost")).alias("avg_margin"),
    )


def monthly_customer_retention(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: customers who buy again, and revenue.

    Cancelled sales don't count. Sales become one row per source id and month before the join
    to the customers; each customer row that holds the id counts as a customer.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    per_id = sales.where(~is_cancelled()).groupBy("customer_id", month).agg(F.sum("list_price").alias("revenue"))
    rows = customer_multiplicity(customers)
    bought = per_id.join(rows, per_id["customer_id"] == rows["__sf_cid"]).withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    active = bought.groupBy("cohort_month", "month").agg(
        F.sum("weight").alias("active_customers"), F.sum(F.col("revenue") * F.col("weight")).alias("revenue"))
    first = F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))
    return active.withColumn("cohort_size", F.max(first).over(Window.partitionBy("cohort_month"))).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_later"), "cohort_size",
        "active_customers", (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue")


def rows_per_month(written: DataFrame) -> DataFrame:
    """Rows per ``month`` partition of a written folder."""
    return written.groupBy("month").agg(F.count(F.lit(1)).alias("row_count"))


def products_bought_together(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per pair of source product ids: customers who bought both, each one, and the lift over chance.

    ``sales`` are typed sales; cancelled ones and those without a product id don't count.
    Sales shrink to distinct products per customer before any pair is formed, so an account
    with very many sales costs no more than its products do.
    """
    bought = sales.where(~is_cancelled() & F.col("product_id").isNotNull() & ~is_blank("product_id"))
    bought = bought.select("customer_id", "product_id").distinct()
    rows = customer_multiplicity(customers)  # customers that share a source id all bought its products
    baskets = materialize(
        bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
        .join(rows, F.col("customer_id") == F.col("__sf_cid")).select("products", "weight"), "baskets")
    each = baskets.select("weight", F.explode("products").alias("product")).groupBy("product").agg(F.sum("weight").alias("customers"))
    later = lambda k: F.slice("products", k + 2, F.size("products"))
    pairs = F.flatten(F.transform("products", lambda a, k: F.transform(later(k), lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))))
    both = (baskets.where(F.size("products") > 1).select("weight", F.explode(pairs).alias("p")).select("weight", "p.*")
            .groupBy("product_a", "product_b").agg(F.sum("weight").alias("customers_both")))
    all_customers = baskets.agg(F.sum("weight")).scalar()
    one = lambda side: each.select(F.col("product").alias(f"product_{side}"), F.col("customers").alias(f"customers_{side}"))
    lift = F.col("customers_both") * all_customers / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return both.join(one("a"), "product_a").join(one("b"), "product_b").select(
        "product_a", "product_b", "customers_both", "customers_a", "customers_b", lift.alias("lift"))


def product_price_history(sales: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Periods in which a product kept its price, from sales with ``weight`` (see ``weighted_sales``).

    A product's price on a day is the most frequent one, the lowest of equally frequent
    ones. Days without sales don't end a period. Sales are counted per product, day and
    price first, so windows run over a product's days, not its sales.
    """
    counted = sales.groupBy(*PRODUCT_KEY, "transaction_date", "list_price").agg(F.sum("weight").alias("n"))
    days = resolve_products(counted, product_dim).groupBy("product_key", "product_id", "transaction_date").agg(
        F.max_by("list_price", F.struct("n", -F.col("list_price"))).alias("price"), F.sum("n").alias("sales"), F.max("n").alias("at_price"))
    by_day = Window.partitionBy("product_key").orderBy("transaction_date")
    changed = days.withColumn("changed", F.coalesce((F.col("price") != F.lag("price").over(by_day)).cast("int"), F.lit(0)))
    periods = changed.withColumn("period", F.sum("changed").over(by_day)).groupBy("product_key", "product_id", "period").agg(
        F.min("transaction_date").alias("valid_from"), F.max("transaction_date").alias("valid_to"), F.min("price").alias("list_price"),
        F.sum("sales").alias("sales"), F.sum(F.col("sales") - F.col("at_price")).alias("other_price_sales"))
    return periods.select(
        F.col("product_key").alias("product_id"), F.col("product_id").alias("product_id_old"), "valid_from", "valid_to", "list_price",
        F.lag("list_price").over(Window.partitionBy("product_key").orderBy("period")).alias("previous_price"), "sales", "other_price_sales")
