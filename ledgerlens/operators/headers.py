"""Column headers recognised by likeness, and the best assignment of columns to fields.

A header may differ from a known name by one letter in five. Such names are not
looked for one by one: a header of n letters with at most k edits is cut into
k + 1 fragments, of which one stands unchanged in the name, moved by at most k
letters. An equality join over these fragments brings like names together, and
the edit distance is computed for them only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A header of n letters may have n // LETTERS_PER_EDIT edits.
LETTERS_PER_EDIT = 5
MATCHES = "array<struct<field:string,column_index:int,distance:int>>"


def compared(header: Column) -> Column:
    """Upper case, letters and digits only: 'Invoice No.' -> 'INVOICENO'."""
    return F.regexp_replace(F.upper(header), r"[^\p{L}\p{Nd}]", "")


def like_names(headers: DataFrame, names: DataFrame) -> DataFrame:
    """(doc_type, header, field, distance) of every header and field with a name close enough.

    ``headers`` has doc_type and header, ``names`` doc_type, field and name,
    all of them as ``compared`` gives them. ``distance`` is the fewest edits to
    any name of the field.
    """
    def fragments(text: str, size: Column, moved: Column) -> Column:
        edits = (size / LETTERS_PER_EDIT).cast("int")
        start = F.floor(F.col("piece") * size / (edits + 1))
        length = F.floor((F.col("piece") + 1) * size / (edits + 1)) - start
        at = start + moved
        inside = (at >= 0) & (at + length <= F.length(text))
        return F.when(inside, F.substring(text, (at + 1).cast("int"), length.cast("int"))).alias("fragment")

    edits = (F.col("size") / LETTERS_PER_EDIT).cast("int")
    ours = (headers.filter("header != ''").distinct().withColumn("size", F.length("header"))
            .withColumn("piece", F.explode(F.sequence(F.lit(0), edits)))
            .select("doc_type", "header", "size", "piece", fragments("header", F.col("size"), F.lit(0))))
    length = F.length("name")
    theirs = (names.filter("name != ''").distinct()
              .withColumn("size", F.explode(F.sequence(F.lit(1), length + (length / (LETTERS_PER_EDIT - 1)).cast("int"))))
              .filter(F.abs(F.length("name") - F.col("size")) <= edits)
              .withColumn("piece", F.explode(F.sequence(F.lit(0), edits)))
              .withColumn("moved", F.explode(F.sequence(-edits, edits)))
              .select("doc_type", "field", "name", "size", "piece", fragments("name", F.col("size"), F.col("moved")))
              .filter("fragment is not null").distinct())
    distance = F.levenshtein("header", "name")
    return (ours.join(theirs, ["doc_type", "size", "piece", "fragment"])
            .filter(distance * LETTERS_PER_EDIT <= F.col("size"))
            .groupBy("doc_type", "header", "field").agg(F.min(distance).alias("distance")))


def best_matching(options: list) -> list[tuple[str, int, int]]:
    """The cheapest of the largest matchings of columns and fields, as (field, column_index, distance) by field.

    ``options`` are rows of column_index, field and distance. Each column and
    each field is used once at most. For every set of taken fields the best
    choice among the columns so far is kept; a file type has few fields.
    """
    columns: dict[int, list[tuple[int, str, int]]] = {}
    bit = {field: 1 << i for i, field in enumerate(sorted({o["field"] for o in options}))}
    for o in sorted(options, key=lambda o: (o["column_index"], o["field"])):
        columns.setdefault(o["column_index"], []).append((bit[o["field"]], o["field"], o["distance"]))
    best = {0: (0, ())}
    for index, fields in columns.items():
        for taken, (cost, chosen) in list(best.items()):
            for own, field, distance in fields:
                after = taken | own
                if not taken & own and (after not in best or cost + distance < best[after][0]):
                    best[after] = cost + distance, (*chosen, (field, index, distance))
    most = min(best, key=lambda taken: (-taken.bit_count(), best[taken][0]))
    return sorted(best[most][1])


def assign_columns(options: DataFrame) -> DataFrame:
    """(file_id, matches) from ``options`` (file_id, column_index, field, distance)."""
    pick = F.udf(best_matching, MATCHES, useArrow=False)
    return options.groupBy("file_id").agg(
        pick(F.collect_list(F.struct("column_index", "field", "distance"))).alias("matches"))
