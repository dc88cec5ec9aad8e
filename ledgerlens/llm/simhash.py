"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles. Two documents are linked when their fingerprints differ in at
most ``max_bits`` bits, and a group is everything that links connect.

Links are found without comparing all documents. The fingerprint is cut into so
few segments that one of them differs by at most one bit between any two linked
fingerprints. Every segment is indexed once per bit with that bit left out;
linked fingerprints agree on at least one such signature, an equality join
brings them together, and the full distance is verified inside the join.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import map_rows
from ledgerlens.operators.components import connected_components
from ledgerlens.session import ensure_checkpoint_dir

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
ONES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle: int) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of the text's word shingles.

    Words are runs of anything but space and the control characters 9 to 13,
    with A-Z in lower case. A text shorter than a shingle is hashed whole; one
    without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter([digest(line[a:b], 42) for a, b in
                          zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())], np.uint64)
    return majority(hashes)


def majority(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``.

    Each byte of a word counts one bit, so eight sums of up to 255 hashes at a
    time count all 64 bits.
    """
    blocks = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    blocks[:len(hashes)] = hashes
    blocks = blocks.reshape(-1, 255)
    out = 0
    for bit in range(8):
        lanes = ((blocks >> np.uint64(bit)) & ONES).sum(axis=1, dtype=np.uint64)
        counts = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > len(hashes)):
            out |= 1 << int(8 * byte + bit)
    return out


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fp) for every row of ``docs``; ``fp`` holds the 64 bits as a signed long.

    ``doc_id`` may be of any type.
    """
    def start():
        return lambda ids, texts: (ids, [v - (v >> 63 << 64) for v in (fingerprint(t, shingle) for t in texts)])
    return map_rows(docs.select("doc_id", "text"), start, f"doc_id {dict(docs.dtypes)['doc_id']}, fp long")


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first, after last) bits of the fewest segments of which one differs by at most one bit."""
    n = max_bits // 2 + 1
    return [(64 * i // n, 64 * (i + 1) // n) for i in range(n)]


def mask(bits) -> Column:
    value = sum(1 << b for b in bits)
    return F.lit(value - (value >> 63 << 64)).cast("long")


def signatures(nodes: DataFrame, max_bits: int) -> DataFrame:
    """``nodes`` (column ``fp``) once per bit, as ``value``: the bit's segment without that bit."""
    left_out = [F.col("fp").bitwiseAND(mask(b for b in range(lo, hi) if b != bit))
                for lo, hi in segments(max_bits) for bit in range(lo, hi)]
    return nodes.select("fp", F.posexplode(F.array(*left_out)).alias("bit", "value"))


def links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """(a, b): all pairs of different fingerprints at most ``max_bits`` apart, each once.

    A pair that agrees on several signatures is kept at the first of them, so
    groups of close copies do not repeat their links.
    """
    one = signatures(nodes, max_bits)
    a, b = one.alias("a"), one.alias("b")
    apart = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    bit = F.col("a.bit")
    first, earlier = F.lit(False), F.lit(True)
    for lo, hi in segments(max_bits):
        inside = F.bit_count(apart.bitwiseAND(mask(range(lo, hi))))
        at_bit = apart.bitwiseAND(F.expr("shiftleft(1L, a.bit)")) != 0
        first = first | (earlier & (bit >= lo) & (bit < hi) & (at_bit | ((bit == lo) & (inside == 0))))
        earlier = earlier & (inside > 1)
    close = (F.col("a.fp") < F.col("b.fp")) & (F.bit_count(apart) <= max_bits) & first
    return (a.join(b, (bit == F.col("b.bit")) & (F.col("a.value") == F.col("b.value")) & close)
            .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")))


def groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fp, root): fingerprints that links connect share the smallest one as root."""
    nodes = prints.select("fp").distinct().checkpoint()
    roots = connected_components(links(nodes, max_bits))
    return nodes.join(roots, nodes.fp == roots.node, "left").select("fp", F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits. ``component_id`` is the smallest
    doc_id in the document's group, itself included. A null text counts as
    empty, and texts without words link to each other like any others. Rows
    with a null doc_id take part; the group's id is null only if it has no
    other. Repeated rows stay. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    rooted = groups(prints, max_bits).join(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fp")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fp", "component_id"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the smallest doc_id, null last.

    Rows that share that id are told apart by a hash of their text, and one of
    several equal rows is kept.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    mark = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                    F.xxhash64("text").alias("text"))
    prints = fingerprints(docs.select(mark.alias("doc_id"), "text"), shingle).checkpoint()
    kept = (prints.groupBy("fp").agg(F.min("doc_id").alias("mark")).join(groups(prints, max_bits), "fp")
            .groupBy("root").agg(F.min("mark").alias("mark")).select("mark"))
    rows = docs.select(F.struct("*").alias("doc"), mark.alias("mark")).dropDuplicates(["mark"])
    return rows.join(kept, "mark", "left_semi").select("doc.*")


def near_duplicate_components(spark, folder: str) -> DataFrame:
    """The near-duplicate group of every document of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
