"""Later extracts: versions, change log and history against brute force; merges idempotent."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from starforge.plans import incremental as I
from starforge.spec import CUSTOMER_COLUMNS, TRANSACTION_COLUMNS


def _sheets(spark, folder):
    return {t: spark.read.parquet(os.path.join(folder, f"{t}.parquet"))
            for t in ("raw_customer", "raw_customer_next", "raw_transaction", "raw_transaction_next")}


def _asc(values):
    """Sort key: ascending, NULLs last."""
    return tuple((v is None, "" if v is None else v) for v in values)


def _candidates(folder):
    first = pd.read_parquet(os.path.join(folder, "raw_transaction.parquet"))[TRANSACTION_COLUMNS]
    first["extracted_at"] = None
    later = pd.read_parquet(os.path.join(folder, "raw_transaction_next.parquet"))
    later["extracted_at"] = later["extracted_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    rows = []
    for frame in (first, later):
        frame = frame.astype(object).where(frame.notna(), None)
        rows += [tuple(r) for r in frame[TRANSACTION_COLUMNS + ["extracted_at"]].itertuples(index=False, name=None)]
    return [r for r in rows if r[0] is not None]


def _newest_key(row):
    ts = row[-1]
    return ((ts is None, -(ts.value if ts is not None else 0)),) + _asc(row[1:-1])


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_latest_versions_match_brute_force(spark, dataset):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    best = {}
    for row in _candidates(folder):
        if row[0] not in best or _newest_key(row) < _newest_key(best[row[0]]):
            best[row[0]] = row
    s = _sheets(spark, folder)
    got = I.latest_transaction_versions(s["raw_transaction"], s["raw_transaction_next"]).collect()
    assert {r.transaction_id: tuple(r)[:-1] for r in got} == {k: v[:-1] for k, v in best.items()}


def test_change_log_matches_brute_force(spark, small_dir):
    per_id = {}
    for row in set(_candidates(small_dir)):
        per_id.setdefault(row[0], []).append(row)
    expected = set()
    for tid, versions in per_id.items():
        chosen = {}
        for version in sorted(versions, key=_newest_key):  # one version per stamp, the first sheet's included
            chosen.setdefault(str(version[-1]), version)
        versions = list(chosen.values())[::-1]
        for prev, cur in zip(versions, versions[1:]):
            for i, col in enumerate(TRANSACTION_COLUMNS[1:], start=1):
                if prev[i] != cur[i]:
                    expected.add((tid, cur[-1], col, prev[i], cur[i]))
    s = _sheets(spark, small_dir)
    got = {(r.transaction_id, pd.Timestamp(r.extracted_at) if r.extracted_at else None, r.column_name, r.old_value,
            r.new_value) for r in I.transaction_change_log(s["raw_transaction"], s["raw_transaction_next"]).collect()}
    assert got == expected
    assert all(stamp is not None for _, stamp, *_ in got) and len({g[:3] for g in got}) == len(got)


def test_customer_history_chains_versions(spark, small_dir):
    s = _sheets(spark, small_dir)
    hist = I.customer_history(s["raw_customer"], s["raw_customer_next"]).toPandas()
    for _, group in hist.groupby("customer_id"):
        group = group.sort_values("version")
        assert list(group.version) == list(range(1, len(group) + 1))
        assert group.is_current.tolist() == [False] * (len(group) - 1) + [True]
        attrs = group[CUSTOMER_COLUMNS[1:]].astype(object).where(group[CUSTOMER_COLUMNS[1:]].notna(), None)
        rows = [tuple(r) for r in attrs.itertuples(index=False, name=None)]
        assert all(a != b for a, b in zip(rows, rows[1:]))
        nxt = group.valid_to.tolist()[:-1]
        assert nxt == group.valid_from.tolist()[1:]
    ids = {r.customer_id for r in s["raw_customer"].union(s["raw_customer_next"].select(*CUSTOMER_COLUMNS))
           .where("customer_id IS NOT NULL").select("customer_id").distinct().collect()}
    assert set(hist.customer_id) == ids


def test_customer_merge_is_idempotent(spark, small_dir):
    s = _sheets(spark, small_dir)
    once = I.merge_customer_texts(I.customer_dim_texts(s["raw_customer"], ["5034"]), s["raw_customer_next"])
    once = spark.createDataFrame(once.collect(), once.schema)
    twice = I.merge_customer_texts(once, s["raw_customer_next"])
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
    keys = [r.customer_key for r in once.collect()]
    assert len(keys) == len(set(keys))


def test_fact_merge_is_idempotent_and_keeps_keys_unique(spark, small_dir):
    s = _sheets(spark, small_dir)
    customers, products, merged, _ = I.merge_transactions(
        s["raw_customer"], s["raw_customer_next"], s["raw_transaction"], s["raw_transaction_next"])
    merged = spark.createDataFrame(merged.collect(), merged.schema)
    latest = I.latest_per_id(s["raw_transaction_next"].select(*TRANSACTION_COLUMNS, "extracted_at"),
                             "transaction_id", TRANSACTION_COLUMNS)
    again = I.merge_fact(merged, latest, products, customers)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, merged.collect()), key=str)
    keys = [r.transaction_id for r in merged.collect()]
    assert len(keys) == len(set(keys))


def test_versioned_dimension_keys_every_version_once(spark, small_dir):
    s = _sheets(spark, small_dir)
    dim = I.customer_versions_dimension(s["raw_customer"], s["raw_customer_next"]).collect()
    hist = I.customer_history(s["raw_customer"], s["raw_customer_next"]).count()
    keys = sorted(r.customer_version_key for r in dim)
    assert keys == list(range(1, hist + 1))
    ordered = sorted(dim, key=lambda r: r.customer_version_key)
    assert [(r.customer_id, r.version) for r in ordered] == sorted((r.customer_id, r.version) for r in dim)


def _sorted_nulls_last(rows, key):
    return sorted(rows, key=lambda r: _asc(key(r)))


def _convertible(row):
    import re as _re
    dob, pv = row["dob"], row["property_valuation"]
    ok_dob = dob is None or dob.strip(" ") == "" or _py_date(dob) is not None
    ok_pv = pv is None or (_re.fullmatch(r"[+-]?[0-9]+", pv.strip(" ")) is not None
                           and -2**31 <= int(pv.strip(" ")) < 2**31)
    return ok_dob and ok_pv


def _py_date(text):
    import datetime as _dt
    import re as _re
    if text is None or text.strip(" ") == "":
        return None
    m = _re.fullmatch(r"(?s)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( .*)?", text.strip(" "))
    try:
        return _dt.date(int(m[1]), int(m[2]), int(m[3])) if m else None
    except ValueError:
        return None


def test_customer_upsert_matches_brute_force(spark, small_dir):
    raw = pd.read_parquet(os.path.join(small_dir, "raw_customer.parquet"))
    raw = [r for r in raw.astype(object).where(raw.notna(), None).to_dict("records") if _convertible(r)]
    people = {}
    for r in raw:
        people.setdefault((r["first_name"], r["last_name"], r["dob"]), []).append(r)
    order = ["customer_id"] + [c for c in CUSTOMER_COLUMNS if c not in ("customer_id", "first_name", "last_name", "dob")]
    survivors = [min(g, key=lambda r: _asc([r[c] for c in order])) for g in people.values()]
    survivors = _sorted_nulls_last(survivors, lambda r: [r[c] for c in CUSTOMER_COLUMNS])
    dim = [dict(r, key=i + 1) for i, r in enumerate(survivors)]
    dim.append(dict({c: None for c in CUSTOMER_COLUMNS}, customer_id="5034", key=len(dim) + 1))
    nxt = pd.read_parquet(os.path.join(small_dir, "raw_customer_next.parquet"))
    nxt = [r for r in nxt.astype(object).where(nxt.notna(), None).to_dict("records")
           if _convertible(r) and r["customer_id"] is not None]
    latest = {}
    for r in nxt:
        k = (-r["extracted_at"].value,) + _asc([r[c] for c in CUSTOMER_COLUMNS[1:]])
        if r["customer_id"] not in latest or k < latest[r["customer_id"]][0]:
            latest[r["customer_id"]] = (k, r)
    for d in dim:
        if d["customer_id"] in latest:
            d.update({c: latest[d["customer_id"]][1][c] for c in CUSTOMER_COLUMNS[1:]})
    known_ids = {d["customer_id"] for d in dim}
    persons = {(d["first_name"], d["last_name"], d["dob"]) for d in dim}
    fresh = {}
    for cid in sorted(i for i in latest if i not in known_ids):
        r = latest[cid][1]
        p = (r["first_name"], r["last_name"], r["dob"])
        if p not in persons and p not in fresh:
            fresh[p] = r
    top = max(d["key"] for d in dim)
    for i, r in enumerate(sorted(fresh.values(), key=lambda r: r["customer_id"])):
        dim.append(dict({c: r[c] for c in CUSTOMER_COLUMNS}, key=top + 1 + i))
    expected = {(d["key"], d["customer_id"], d["first_name"], d["last_name"], _py_date(d["dob"]),
                 d["wealth_segment"], d["address"],
                 None if d["property_valuation"] is None else int(d["property_valuation"].strip(" "))) for d in dim}
    s = _sheets(spark, small_dir)
    got = {(r.customer_id, r.customer_id_old, r.first_name, r.last_name, r.dob, r.wealth_segment, r.address,
            r.property_valuation) for r in I.upsert_customers(s["raw_customer"], s["raw_customer_next"]).collect()}
    assert got == expected
