"""Connected components of ids agree with a union-find over the same links."""

from __future__ import annotations

import os
import re

from petreach.operators import clusters
from petreach.operators.clusters import identity_clusters
from petreach.schemas import INPUT_SCHEMAS
from petreach.functions.text import WHITESPACE


def _brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for cid, email, phone, crm in rows:
        parent.setdefault(cid, cid)
        keys = []
        if email is not None:
            e = email.strip(WHITESPACE).lower()
            if e:
                keys.append("e:" + e)
        for p in (phone, crm):
            if p is not None:
                d = re.sub(r"[^0-9]", "", p)
                if len(d) >= 10:
                    keys.append("p:" + d[-10:])
        for k in keys:
            if k in owner:
                union(cid, owner[k])
            else:
                owner[k] = cid
    comp = {c: find(c) for c in parent}
    sizes = {}
    for r in comp.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {c: (r, sizes[r]) for c, r in comp.items()}


def test_clusters_match_union_find(spark, small_dir):
    ident = spark.read.schema(INPUT_SCHEMAS["identities"]).parquet(os.path.join(small_dir, "identities.parquet"))
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity_clusters(ident).collect()}
    rows = [(r[0], r[1], r[2], r[3]) for r in ident.select("customer_id", "email", "phone", "crm_phone").collect()]
    assert got == _brute_force(rows)


def test_chain_through_phone_and_email(spark):
    # Made-up identities: 1-2 share an address, 2-3 share a phone written two ways, 4 is alone,
    # 5 has a phone too short to count.
    rows = [
        (1, "A@x.com ", None, None, None),
        (2, "a@x.com", "+999 98765 43210", None, None),
        (3, None, None, "9876543210", None),
        (4, "d@x.com", "999 1111111111", None, None),
        (5, "", "12345", None, None),
        (5, "", "12345", None, None),
    ]
    ident = spark.createDataFrame(rows, INPUT_SCHEMAS["identities"])
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity_clusters(ident).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_long_chain_converges(spark):
    # Made-up identities: id i shares an address with id i+1, forming one chain of 40 ids,
    # listed in reverse so the smallest id starts at the far end.
    rows = [(i, f"k{i}@x", None, None, None) for i in range(40, 0, -1)]
    rows += [(i, f"k{i + 1}@x", None, None, None) for i in range(1, 40)]
    ident = spark.createDataFrame(rows, INPUT_SCHEMAS["identities"])
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity_clusters(ident).collect()}
    assert got == {i: (1, 40) for i in range(1, 41)}


def test_only_shared_keys_take_part_in_the_search(spark, monkeypatch):
    # Made-up identities: 1, 2 and 3 share an address, the other 50 share nothing.
    rows = [(i, "one@x" if i < 4 else f"{i}@x", None, None, None) for i in range(1, 54)]
    searched, search = [], clusters.components
    monkeypatch.setattr(clusters, "components", lambda edges: searched.append({tuple(r) for r in edges.collect()}) or search(edges))
    found = identity_clusters(spark.createDataFrame(rows, INPUT_SCHEMAS["identities"])).collect()
    assert searched == [{(1, 1), (2, 1), (3, 1)}]
    assert {tuple(r) for r in found} == {(i, 1, 3) if i < 4 else (i, i, 1) for i in range(1, 54)}
