"""Merge candidates against union-find over the same links, computed in plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re

import pandas as pd

from starforge.plans import matching as M


def _components(nodes, groups):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups:
        members = sorted(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    out = {}
    for members in comp.values():
        for n in members:
            out[n] = (min(members), len(members))
    return out


def _rows(folder, name):
    df = pd.read_parquet(os.path.join(folder, f"{name}.parquet"))
    return df.astype(object).where(df.notna(), None)


def _date(text):
    if text is None:
        return None
    m = re.fullmatch(r"(?s)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( .*)?", text.strip(" "))
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3])) if m else None
    except ValueError:
        return None


def _fold(text):
    return None if text is None else text.strip(" ").lower()


def test_product_groups_match_union_find(spark, odd_dir):
    rows = _rows(odd_dir, "raw_transaction")
    rows = rows[rows.product_id.map(lambda v: v is not None and v.strip(" ") != "")]
    nodes = set(rows.product_id)
    attrs = ["brand", "product_line", "product_class", "product_size"]
    full = rows[rows[attrs].apply(lambda r: all(v is not None and v.strip(" ") != "" for v in r), axis=1)]
    groups = [set(g.product_id) for _, g in full.groupby(attrs)]
    expected = _components(nodes, groups)
    got = M.product_merge_groups(spark.read.parquet(os.path.join(odd_dir, "raw_transaction.parquet"))).collect()
    assert {r.product_id: (r.group_id, r.group_size) for r in got} == expected


def test_person_clusters_match_union_find(spark, small_dir):
    rows = _rows(small_dir, "raw_customer")
    rows = rows[rows.customer_id.notna()]
    nodes = set(rows.customer_id)
    groups = {}
    for r in rows.itertuples():
        key = (_fold(r.first_name), _fold(r.last_name), _date(r.dob))
        if None not in key:
            groups.setdefault(("p",) + key, set()).add(r.customer_id)
        addr = (_fold(r.address), _fold(r.postcode))
        if None not in addr:
            groups.setdefault(("a",) + addr, set()).add(r.customer_id)
    expected = _components(nodes, groups.values())
    got = M.person_clusters(spark.read.parquet(os.path.join(small_dir, "raw_customer.parquet"))).collect()
    assert {r.customer_id: (r.cluster_id, r.cluster_size) for r in got} == expected
