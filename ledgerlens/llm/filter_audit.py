"""What each filter of a cleaning chain removes, for every order of the filters.

A filter that removes much when it runs first may remove nothing when it runs
last. To tell them apart, every document's set of failed filters is mapped to
one big integer with a 64-bit field for each outcome of each step of each
order. The integers of a part of the corpus are added up, and the fields of the
sum are the part's counts. A field holds more documents than any corpus has, so
no count runs into the next.
"""

from __future__ import annotations

import hashlib
import re
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import map_rows
from ledgerlens.session import ensure_checkpoint_dir

# A: short. B: repeats its words. C: many capitals. D: holds signs of markup or code. E: a copy.
FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SIGNS = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(65, 91))

OUTCOMES = ["kept", "removed", "redundant", "unique_fails"]
FIELD = 8  # bytes


def failed(text: str) -> int:
    """Bit i is set when the text fails filter i of A to D. Words are split at space and the characters 9 to 13."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS_PERCENT * len(text)) << 2
            | bool(SIGNS.search(data)) << 3)


def document_failures(docs: DataFrame) -> DataFrame:
    """(doc_id, part, fails) of every row of ``docs``, with bit i of ``fails`` for filter i of A to E.

    ``part`` is the source, null as an empty string. A null text counts as
    empty. A document is a copy when a smaller doc_id has the same text
    anywhere in the table; rows that share the smallest one are no copies, nor
    are rows without a doc_id.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def start():
        def work(ids, parts, texts):
            texts = [t or "" for t in texts]
            digests = [hashlib.sha256(t.encode("utf-8", "surrogatepass")).digest() for t in texts]
            return ids, parts, digests, [failed(t) for t in texts]
        return work
    rows = map_rows(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text"), start,
                    f"doc_id {dict(docs.dtypes)['doc_id']}, part string, digest binary, fails int").checkpoint()
    originals = (rows.filter("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
                 .withColumn("original", F.lit(True)))
    copy = F.col("doc_id").isNotNull() & F.col("original").isNull()
    return (rows.join(originals, ["doc_id", "digest"], "left")
            .select("doc_id", "part", (F.col("fails") + F.when(copy, 16).otherwise(0)).alias("fails")))


def steps(filters: str) -> list[tuple[str, int, int, int]]:
    """(order, step from 1, the step's filter as a bit, the bits of the filters before it) of all orders."""
    out = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order, 1):
            out.append(("".join(filters[j] for j in order), step, 1 << i, before))
            before |= 1 << i
    return out


def pack(flags) -> int:
    """An integer with one field for each flag, holding 1 where the flag is set."""
    return int.from_bytes(np.array(flags, "<u8").tobytes(), "little")


def packed_outcomes(fails: int, plan: list[tuple[str, int, int, int]], lost: list[bool]) -> int:
    """All outcomes of one document: a run of fields, one for each step, for each of ``OUTCOMES``, then for each
    of ``lost``, which repeats the removals where it is true."""
    kept = [not fails & (own | before) for _, _, own, before in plan]
    removed = [bool(fails & own) and not fails & before for _, _, own, before in plan]
    redundant = [bool(fails & own) and bool(fails & before) for _, _, own, before in plan]
    alone = [fails == own for _, _, own, _ in plan]
    runs = [kept, removed, redundant, alone, *(removed if on else [False] * len(plan) for on in lost)]
    return pack([flag for run in runs for flag in run])


def filter_interactions(docs: DataFrame, filters: str, lost: list[str]) -> DataFrame:
    """Counts for every ``part``, order of the filters and step.

    ``docs`` has a column ``part``, an integer ``fails`` whose bit i tells that
    the document fails filter i, and a boolean column for each name in
    ``lost``; null counts as false there. Columns: part, filter_order, step;
    documents kept after the step, removed by it, redundant (failing its filter
    but removed before), unique_fails (failing no other filter); for each name
    in ``lost`` the removed documents that have it; and shapley, all removals
    of the step's filter over all orders. Repeated rows count each time. A
    table without rows has no parts.
    """
    marks = [F.coalesce(name, F.lit(False)).alias(name) for name in lost]
    counted = docs.select("part", "fails", *marks).groupBy("part", "fails", *lost).agg(F.count(F.lit(1)).alias("n"))
    counts = [*OUTCOMES, *lost, "shapley"]

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        # One row for each set of failed filters and marks, so a part has few rows however many documents it has.
        plan = steps(filters)
        total = sum(int(r.n) * packed_outcomes(int(r.fails), plan, [bool(getattr(r, name)) for name in lost])
                    for r in rows.itertuples())
        fields = np.frombuffer(total.to_bytes(FIELD * len(plan) * (len(OUTCOMES) + len(lost)), "little"), "<i8")
        order, step, own, _ = zip(*plan)
        out = pd.DataFrame(dict(zip(counts, fields.reshape(-1, len(plan)))))
        out["shapley"] = out.groupby(np.array(own))["removed"].transform("sum")
        return out.assign(part=rows["part"].iloc[0], filter_order=order, step=step)[["part", "filter_order", "step", *counts]]

    schema = "part string, filter_order string, step int, " + ", ".join(f"`{c}` long" for c in counts)
    return counted.groupBy("part").applyInPandas(add_up, schema)


def audit_document_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``filter_interactions`` of the filters A to E over ``docs``, with good and toxic documents lost.

    ``labels`` has doc_id, quality and toxic. A document labelled more than
    once takes its highest label; one without a label is neither good nor
    toxic.
    """
    marks = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good_lost"),
                                         (F.max("toxic") == 1).alias("toxic_lost"))
    return filter_interactions(document_failures(docs).join(marks, "doc_id", "left"), FILTERS,
                               ["good_lost", "toxic_lost"])


def document_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The filters' interactions over the tables ``documents`` and ``labels``."""
    return audit_document_filters(spark.read.parquet(f"{folder}/documents.parquet"),
                                  spark.read.parquet(f"{folder}/labels.parquet"))


FILTER_INTERACTIONS_SQL = r"""
WITH words AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS t,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w
    FROM documents
), fails AS (
    SELECT doc_id, part, concat(
        CASE WHEN len(w) < 50 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(w)) < 65 * len(w) THEN 'B' END,
        CASE WHEN 100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 5 * length(t) THEN 'C' END,
        CASE WHEN regexp_matches(t, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY t) THEN 'E' END) AS f
    FROM words
), marks AS (
    SELECT doc_id, max(quality) = 1 AS good, max(toxic) = 1 AS toxic FROM labels GROUP BY doc_id
), counted AS (
    SELECT part, f, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic, count(*) AS n
    FROM fails LEFT JOIN marks USING (doc_id) GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS o
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), steps AS (
    SELECT o, s::INT AS step, substr(o, s, 1) AS own, substr(o, 1, s - 1) AS earlier FROM orders, range(1, 6) r(s)
), outcomes AS (
    SELECT part, o, step, own, n, good, toxic, contains(f, own) AS hit, translate(f, earlier, '') = f AS still, f = own AS alone
    FROM counted, steps
), sums AS (
    SELECT part, o AS filter_order, step, own,
           coalesce(sum(n) FILTER (still AND NOT hit), 0)::BIGINT AS kept,
           coalesce(sum(n) FILTER (still AND hit), 0)::BIGINT AS removed,
           coalesce(sum(n) FILTER (hit AND NOT still), 0)::BIGINT AS redundant,
           coalesce(sum(n) FILTER (alone), 0)::BIGINT AS unique_fails,
           coalesce(sum(n) FILTER (still AND hit AND good), 0)::BIGINT AS good_lost,
           coalesce(sum(n) FILTER (still AND hit AND toxic), 0)::BIGINT AS toxic_lost
    FROM outcomes GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley
FROM sums
"""
