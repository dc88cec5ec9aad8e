"""Filter interactions against a plain replay of every order, and against SQL over whole tables."""

import os
import random
import re
from itertools import permutations

import duckdb
import pytest

from ledgerlens.llm.filter_audit import FILTER_INTERACTIONS_SQL, audit_document_filters, document_filter_interactions

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
           "shapley"]


def replay(rows, labels):
    """Run every order over the documents one by one."""
    first = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    fails = []
    for doc_id, text, source in rows:
        text = text or ""
        words = [w for w in re.split("[ \t-\r]+", text) if w]
        fails.append((doc_id, source or "", {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and first[text] < doc_id}))
    out, shapley = {}, {}
    for order in map("".join, permutations("ABCDE")):
        alive = fails
        for step, name in enumerate(order, 1):
            kept = [d for d in alive if not d[2][name]]
            for part in {d[1] for d in fails}:
                gone = [d for d in alive if d[2][name] and d[1] == part]
                failing = [d for d in fails if d[2][name] and d[1] == part]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                out[part, order, step] = [
                    sum(d[1] == part for d in kept), len(gone), len(failing) - len(gone),
                    sum(sum(d[2].values()) == 1 for d in failing),
                    *(sum(labels.get(d[0], (0, 0))[i] == 1 for d in gone) for i in (0, 1))]
            alive = kept
    return {(*key, *counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def test_every_order_is_replayed(spark):
    rng = random.Random(11)
    pool = ["a b c", "", None, "Ab " * 60, "x# y", " ".join(map(str, range(70))), " ".join(map(str, range(70))) + "|",
            "É " * 70, "WORD " * 3 + " ".join(map(str, range(60))), "\x1c ".join(map(str, range(55)))]
    rows = [(i, rng.choice(pool), rng.choice(["web", "web", "books", None, ""])) for i in range(300)]
    rows += [rows[7], rows[7], (None, "a b c", "web"), (9999, "long " * 100_000, "books")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 300, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 as fails", "2 as part")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] * 2, "doc_id long, quality int, toxic int")
    got = audit_document_filters(docs, marks)
    assert got.columns == COLUMNS
    assert {tuple(r) for r in got.collect()} == replay(rows, labels)
    assert audit_document_filters(docs.limit(0), marks).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_equals_sql(spark, data_dir, tables):
    folder = os.path.join(data_dir, tables)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    expected = con.execute(FILTER_INTERACTIONS_SQL).fetchall()
    assert sorted(map(tuple, document_filter_interactions(spark, folder).collect())) == sorted(expected)
