"""Candidate merges: source ids that probably name the same person or the same goods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions import parse_date
from starforge.operators.components import connected_components, star_edges
from starforge.spec import PRODUCT_ATTRIBUTES


def _fold(col: str):
    """Trimmed, case-folded text for matching; NULL stays NULL."""
    return F.lower(F.upper(F.trim(F.col(col))))  # by way of upper case, 'ß' equals 'SS'


def _components_table(ids: DataFrame, links: list[DataFrame], id_name: str, group_name: str, size_name: str):
    edges = links[0]
    for extra in links[1:]:
        edges = edges.unionByName(extra)
    comps = connected_components(ids.select(F.col(id_name).alias("id")), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias(size_name))
    return comps.join(sizes, "component").select(
        F.col("id").alias(id_name), F.col("component").alias(group_name), size_name)


def person_clusters(raw_customer: DataFrame) -> DataFrame:
    """Source customer ids linked by normalised names plus birth date, or by address."""
    rows = raw_customer.where(F.col("customer_id").isNotNull())
    ids = rows.select("customer_id").distinct()
    by_person = rows.select(
        "customer_id", _fold("first_name").alias("f"), _fold("last_name").alias("l"),
        parse_date("dob").alias("d")).where(F.col("f").isNotNull() & F.col("l").isNotNull() & F.col("d").isNotNull())
    by_address = rows.select("customer_id", _fold("address").alias("a"), _fold("postcode").alias("p")).where(
        F.col("a").isNotNull() & F.col("p").isNotNull())
    links = [star_edges(by_person, ["f", "l", "d"], "customer_id"),
             star_edges(by_address, ["a", "p"], "customer_id")]
    out = _components_table(ids, links, "customer_id", "cluster_id", "cluster_size")
    return out.select("customer_id", "cluster_id", F.col("cluster_size").cast("long"))


def product_merge_groups(raw_transaction: DataFrame) -> DataFrame:
    """Source product ids linked through identical complete attribute tuples."""
    rows = raw_transaction.where(F.col("product_id").isNotNull() & (F.trim("product_id") != ""))
    ids = rows.select("product_id").distinct()
    complete = rows.where(
        F.expr(" AND ".join(f"{c} IS NOT NULL AND trim({c}) <> ''" for c in PRODUCT_ATTRIBUTES))
    ).select("product_id", *PRODUCT_ATTRIBUTES).distinct()
    links = [star_edges(complete, PRODUCT_ATTRIBUTES, "product_id")]
    out = _components_table(ids, links, "product_id", "group_id", "group_size")
    return out.select("product_id", "group_id", F.col("group_size").cast("long"))
