"""Vendor identities against a plain union-find over the same links."""

import os
import re

import pandas as pd

from ledgerlens.operators.identity import vendor_identity_clusters
from ledgerlens.sources.tables import AuditTables

GSTIN = re.compile(r"[0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][A-Z0-9]Z[A-Z0-9]")


def _keys(df):
    name = df["vendor_name"].map(lambda s: s.strip().upper() if isinstance(s, str) else None)
    g = df["vendor_gstin"].map(lambda s: s.strip().upper() if isinstance(s, str) else None)
    g = g.map(lambda s: s if isinstance(s, str) and GSTIN.fullmatch(s) else None)
    out = pd.DataFrame({"name": name, "gstin": g})
    return out[out["name"].notna() & (out["name"] != "")]


def test_clusters_match_union_find(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = pd.concat([_keys(pd.read_parquet(os.path.join(folder, t)))
                      for t in ["purchase_register.parquet", "gstr2b_register.parquet"]])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for n, g in rows.dropna().itertuples(index=False):
        parent[find(("n", n))] = find(("g", g))
    comp = {}
    for node in list(parent):
        comp.setdefault(find(node), []).append(node)
    expect = {}
    counts = rows.groupby("name").size()
    for name, n_rows in counts.items():
        members = comp.get(find(("n", name)), [("n", name)])
        gstins = sorted(v for k, v in members if k == "g")
        expect[name] = (gstins[0] if gstins else None, sum(1 for k, _ in members if k == "n"), len(gstins), n_rows)
    t = AuditTables(spark, folder)
    got = {r.name_key: (r.cluster_id, r.n_names, r.n_gstins, r.n_rows)
           for r in vendor_identity_clusters(t.purchase, t.gstr2b).collect()}
    assert got == expect
