"""Like headers against all names, and assignments against trying every one."""

import random
from itertools import permutations

from pyspark.sql import functions as F

from ledgerlens.operators.headers import best_matching, compared, like_names
from ledgerlens.operators.mapping import match_headers, propose_column_mappings


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_like_names_equal_all_comparisons(spark):
    rng = random.Random(2)
    names = [("t", f"F{i % 9}", "".join(rng.choices("ABC1", k=rng.randrange(0, 24)))) for i in range(60)]
    headers = set()
    for _, _, name in names * 6:
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "A", "Z"]) + name[at + rng.randrange(2):]
        headers.add(("t", name))
    headers |= {("other", n) for _, _, n in names}
    got = like_names(spark.createDataFrame(list(headers), "doc_type string, header string"),
                     spark.createDataFrame(names, "doc_type string, field string, name string"))
    expected = {}
    for doc_type, header in headers:
        for other, field, name in names:
            d = edits(header, name)
            if doc_type == other and header and name and d * 5 <= len(header):
                expected[doc_type, header, field] = min(d, expected.get((doc_type, header, field), d))
    assert {(r.doc_type, r.header, r.field): r.distance for r in got.collect()} == expected


def test_assignment_equals_trying_all():
    rng = random.Random(6)
    for _ in range(300):
        fields, columns = "abcd"[:rng.randrange(1, 5)], range(rng.randrange(1, 5))
        cost = {(c, f): rng.randrange(4) for c in columns for f in fields if rng.random() < 0.6}
        got = best_matching([{"column_index": c, "field": f, "distance": d} for (c, f), d in cost.items()])
        assert all(cost[c, f] == d for f, c, d in got) and len({c for _, c, _ in got}) == len({f for f, _, _ in got}) == len(got)
        tries = []
        for order in permutations([*columns, *[None] * len(fields)], len(fields)):
            used = [cost[c, f] for f, c in zip(fields, order) if (c, f) in cost]
            tries.append((-len(used), sum(used)))
        assert (-len(got), sum(d for _, _, d in got)) == min(tries)


def test_files(spark):
    names = spark.createDataFrame([("purchase", "Vendor_GSTIN", "GSTIN No"), ("purchase", "Invoice_Date", "Invoice Date"),
                                   ("purchase", "Due_Date", "Date")], "doc_type string, field string, name string")
    files = spark.createDataFrame(
        [(1, "purchase", "a.csv", ["GSTN No.", "Invoce  Date", "date", "Date"]), (2, "purchase", "b.csv", ["Weather", "Mood", "", None]),
         (3, "purchase", None, ["Date"]), (4, "tds", "c.csv", ["Date"]), (5, "purchase", "d.csv", [])],
        "file_id long, doc_type string, file_name string, headers array<string>")
    got = {r.file_id: (r.matched_fields, r.total_distance, [tuple(m) for m in r.matches]) for r in match_headers(files, names).collect()}
    assert got == {1: (3, 2, [("Due_Date", 2, 0), ("Invoice_Date", 1, 1), ("Vendor_GSTIN", 0, 1)]),
                   2: (0, 0, []), 4: (0, 0, [])}
    assert spark.range(1).select(compared(F.lit(" É-mail №1 "))).first()[0] == "ÉMAIL1"


def test_proposals_recognise_misspelt_headers(spark):
    files = spark.createDataFrame(
        [(1, "purchase", "a.csv", ["Invoce Date", "GSTN No", "Bill Amount", "GST Amount", "Weather"]),
         (2, "purchase", "b.csv", ["Mood", "Colour", "Shoe size"])],
        "file_id long, doc_type string, file_name string, headers array<string>")
    got = {(r.file_id, r.field): r.source_column for r in propose_column_mappings(files).collect() if r.source_column}
    assert got == {(1, "Invoice_Date"): "Invoce Date", (1, "Vendor_GSTIN"): "GSTN No", (1, "Total_Invoice_Value"): "Bill Amount"}
