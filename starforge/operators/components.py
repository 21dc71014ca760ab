"""Connected components of a graph given as an edge table, on Spark.

Linked groups are turned into star edges (each member to its group's smallest member)
rather than all pairs, so a group of n members costs n edges. Components are found by
repeated min-label propagation with pointer jumping: every vertex takes the smallest
label among itself and its neighbours, then the label of its label. The loop ends when a
round changes no label, however many rounds a long chain takes.

Each step is written to the checkpoint folder. That keeps plans short, and both sides of
every join are plain scans, so adaptive execution can split a vertex with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.materialize import materialize


def star_edges(memberships: DataFrame, group_cols: list[str], member: str) -> DataFrame:
    """Edges (src, dst) from each member of a group to the group's smallest member."""
    smallest = materialize(memberships.groupBy(*group_cols).agg(F.min(member).alias("__sf_root")), "groups")
    joined = memberships.join(smallest, group_cols)
    return joined.select(F.col(member).alias("src"), F.col("__sf_root").alias("dst")).where(
        F.col("src") != F.col("dst")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) where component is the smallest vertex of its component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (undirected).
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both.distinct(), "edges")
    own = vertices.select("id", F.col("id").alias("label"))
    nearest = both.select(F.col("src").alias("id"), F.col("dst").alias("label"))
    labels = materialize(own.unionByName(nearest).groupBy("id").agg(F.min("label").alias("label")), "labels")
    while True:
        offered = both.join(labels, both["src"] == labels["id"]).select(
            F.col("dst").alias("id"), "label", F.lit(None).alias("before"))
        best = materialize(
            labels.withColumn("before", F.col("label")).unionByName(offered)
            .groupBy("id").agg(F.min("label").alias("label"), F.max("before").alias("before")), "labels")
        hop = best.select(F.col("id").alias("__l"), F.col("label").alias("__ll"))
        labels = materialize(best.join(hop, best["label"] == hop["__l"], "left").select(
            "id", F.least("label", F.coalesce("__ll", "label")).alias("label"), "before"), "labels")
        if labels.where(F.col("label") != F.col("before")).isEmpty():
            return labels.select("id", F.col("label").alias("component"))
        labels = labels.drop("before")
