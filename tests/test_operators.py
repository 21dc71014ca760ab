"""Operators on small inputs built here, checked against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starforge.operators import constraints as K
from starforge.operators.components import connected_components, star_edges
from starforge.operators.keys import append_with_keys, assign_surrogate_keys
from starforge.operators.relational import distinct_on, except_union_chain, symmetric_difference


@pytest.mark.parametrize("partitions,ranges", [(1, 2), (3, 4), (7, 8), (5, None)])
def test_keys_are_dense_and_follow_the_order_under_any_partitioning(spark, partitions, ranges):
    rnd = random.Random(partitions)
    values = [(rnd.choice(["a", "b", None, "", "ä", "10", "9"]), rnd.randint(0, 5)) for _ in range(300)]
    df = spark.createDataFrame(values, "k string, n int").repartition(partitions)
    got = assign_surrogate_keys(df, "key", ["k", "n"], num_partitions=ranges).collect()
    ordered = sorted(values, key=lambda r: (r[0] is None, r[0] or "", r[1]))
    by_key = sorted(got, key=lambda r: r.key)
    assert [r.key for r in by_key] == list(range(1, 301))
    assert [(r.k, r.n) for r in by_key] == ordered


def test_append_continues_numbering(spark):
    old = spark.createDataFrame([(1, "x"), (2, "y")], "key long, v string")
    new = spark.createDataFrame([("b",), ("a",)], "v string")
    rows = sorted(tuple(r) for r in append_with_keys(old, new, "key", ["v"]).collect())
    assert rows == [(1, "x"), (2, "y"), (3, "a"), (4, "b")]


def test_numbering_writes_no_random_values(spark, monkeypatch):
    from starforge.operators import keys
    written = []
    monkeypatch.setattr(keys, "materialize", lambda df, label: written.append(df.columns) or df)
    assign_surrogate_keys(spark.range(3), "key", ["id"])
    assert written == [["id", "__sf_pid", "__sf_pos"]]


def test_a_frequent_key_is_joined_in_parts(spark):
    from starforge.operators.relational import frequent_values, join_spread
    fact = spark.range(2_000).withColumn("k", F.when(F.col("id") < 1_000, "hot").when(F.col("id") < 1_990, F.col("id").cast("string")))
    dim = spark.createDataFrame([("hot", 1), ("hot", 2), ("1500", 3), ("gone", 4), (None, 5)], "d string, v int")
    assert frequent_values(fact, "k") == ["hot"]
    joined = join_spread(fact, dim.hint("merge"), ("k", "d"), ["id"], ["hot"])
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, fact.join(dim, F.col("k") == F.col("d")).collect()))
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert max(sizes) < 1_000  # of 2,001 rows, all but one of the same key


def test_distinct_on_keeps_smallest_with_nulls_last(spark):
    df = spark.createDataFrame([("k", None, 1), ("k", "b", 2), ("k", "a", 3), (None, "z", 4), (None, "y", 5)],
                               "key string, o string, v int")
    rows = sorted((r.key or "", r.v) for r in distinct_on(df, ["key"], ["o"]).collect())
    assert rows == [("", 5), ("k", 3)]


def test_except_union_chain_is_one_directional(spark):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([(2,), (3,), (3,)], "x int")
    assert [r.x for r in except_union_chain(a, b).collect()] == [3]
    both = sorted(tuple(r) for r in symmetric_difference(a, b).collect())
    assert both == [("source_only", 1), ("target_only", 3)]


def test_constraint_checks_find_injected_faults(spark):
    df = spark.createDataFrame([(1, "abcd "), (1, "abcde"), (None, "ab")], "id int, code string")
    assert K.check_primary_key(df, "id").count() == 2
    lengths = {r.column_name: r.violations for r in K.check_lengths(df, {"code": 4}).collect()}
    assert lengths == {"code": 1}
    assert {r.column_name: r.missing for r in K.check_not_null(df, ["id", "code"]).collect()} == {"id": 1, "code": 0}
    parent = spark.createDataFrame([(1,)], "id int")
    child = spark.createDataFrame([(1,), (2,), (None,)], "id int")
    assert [tuple(r) for r in K.check_foreign_key(child, parent, ("id", "id")).collect()] == [(2, 1)]
    people = spark.createDataFrame([("a", "1"), ("a", "2"), ("b", "3"), ("b", "3")], "name string, id string")
    assert [r.name for r in K.check_candidate_key(people, ["name"], "id").collect()] == ["a"]
    dep = spark.createDataFrame([("p", "x"), ("p", None), ("q", "x"), ("q", "x")], "pid string, attr string")
    assert [r.pid for r in K.check_dependency(dep, ["pid"], ["attr"]).collect()] == ["p"]


def _union_find(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return [min(i for i in range(n) if find(i) == find(v)) for v in range(n)]


def test_connected_components_match_union_find(spark):
    rnd = random.Random(7)
    n = 120
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(80)] + [(i, i + 1) for i in range(30, 60)]
    expected = _union_find(n, edges)
    verts = spark.createDataFrame([(i,) for i in range(n)], "id int")
    e = spark.createDataFrame(edges, "src int, dst int")
    got = {r.id: r.component for r in connected_components(verts, e).collect()}
    assert [got[i] for i in range(n)] == expected


def test_star_edges_link_groups_without_all_pairs(spark):
    m = spark.createDataFrame([("g", 3), ("g", 1), ("g", 2), ("h", 5)], "grp string, id int")
    assert sorted(tuple(r) for r in star_edges(m, ["grp"], "id").collect()) == [(2, 1), (3, 1)]
