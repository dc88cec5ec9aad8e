"""Field presence and typed registers.

A register column is *absent* for an audit when it is null in every row of
that audit (the audit's file lacked the column). Rules are gated on presence,
so it is computed once per register as one small row per audit and joined back
on ``audit_id``. That table is broadcast: a few flags for each audit, while a
shuffle join would move every register line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import REGISTER_TABLES
from ledgerlens.functions import money, norm_key, parse_date, slash_dates

MONEY_COLUMNS = {
    "purchase": ["taxable_value", "total_invoice_value"],
    "tds": ["amount_paid", "tds_deducted"],
    "gstr2b": ["total_invoice_value"],
    "gstr3b": ["itc_available", "itc_claimed", "tax_paid_cash"],
}


TYPED_SUFFIX_AMOUNT = "__amt"
TYPED_SUFFIX_DATE = "__date"
DATE_COLUMNS = {"purchase": ["invoice_date"], "tds": ["payment_date"], "gstr2b": ["invoice_date"], "gstr3b": []}


def amount(df: DataFrame, c: str):
    """The money value of text column ``c``: its typed twin when the register
    was typed ahead (``with_typed_columns``), else parsed here."""
    t = c + TYPED_SUFFIX_AMOUNT
    return F.col(t) if t in df.columns else money(F.col(c))


def date(df: DataFrame, c: str):
    """The date value of text column ``c``, typed ahead or parsed here."""
    t = c + TYPED_SUFFIX_DATE
    return F.col(t) if t in df.columns else parse_date(F.col(c))


def typed_twins(df: DataFrame) -> list[str]:
    """Typed twins and presence flags: the columns an operator that reshapes a
    register carries along so later operators need not recompute them."""
    return [c for c in df.columns if c.endswith(TYPED_SUFFIX_AMOUNT) or c.endswith(TYPED_SUFFIX_DATE)
            or c.startswith("has_")]


def with_typed_columns(df: DataFrame, doc_type: str) -> DataFrame:
    """Add typed twins of the money and date columns, keeping the raw text.

    A batch types each register once this way and persists it; every
    operator then reads the twins instead of parsing text again. Twins that
    are there already stay as they are.
    """
    cols = {c + TYPED_SUFFIX_AMOUNT: money(F.col(c)) for c in MONEY_COLUMNS[doc_type]}
    cols.update({c + TYPED_SUFFIX_DATE: parse_date(F.col(c)) for c in DATE_COLUMNS[doc_type]})
    missing = {name: value for name, value in cols.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if f.name not in ("audit_id", "row_id") and f.dataType.simpleString() == "string"]


def presence(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per audit with rows: ``has_<col>`` true when the column is present.

    Presence of every text column is computed, whatever is asked for, so all
    the rules of one query share a single aggregate of each register (Spark
    reuses the identical exchange).
    """
    every = sorted(set(_text_columns(df)) | set(columns))
    agg = df.groupBy("audit_id").agg(*[F.max(F.col(c).isNotNull()).alias("has_" + c) for c in every])
    return agg.select("audit_id", *["has_" + c for c in columns])


HAS = "has_"


def with_presence(df: DataFrame) -> DataFrame:
    """The register with ``has_<col>`` flags (constant per audit) for every text column.

    One aggregate per register, joined back on ``audit_id``; operators given
    a register with flags filter on them instead of aggregating again.
    """
    cols = _text_columns(df)
    if all(HAS + c in df.columns for c in cols):
        return df
    agg = df.groupBy("audit_id").agg(*[F.max(F.col(c).isNotNull()).alias(HAS + c) for c in cols])
    return df.join(F.broadcast(agg), "audit_id")


def has_flags(df: DataFrame, columns) -> bool:
    return all(HAS + c in df.columns for c in columns)


def presence_condition(present=(), absent=()):
    cond = F.lit(True)
    for c in present:
        cond = cond & F.col(HAS + c)
    for c in absent:
        cond = cond & ~F.col(HAS + c)
    return cond


def gated(df: DataFrame, present=(), absent=()) -> DataFrame:
    """Rows of the audits where ``present`` columns are present and ``absent`` ones absent."""
    cond = presence_condition(present, absent)
    if has_flags(df, [*present, *absent]):
        return df.filter(cond)
    ok = presence(df, [*present, *absent]).filter(cond).select("audit_id")
    return df.join(F.broadcast(ok), "audit_id", "left_semi")


def eligible_audits(df: DataFrame, present=()) -> DataFrame:
    """Distinct audits of ``df`` where the ``present`` columns are present."""
    if has_flags(df, present):
        return df.filter(presence_condition(present)).select("audit_id").distinct()
    return presence(df, list(present)).filter(presence_condition(present)).select("audit_id")



def register_field_presence(registers: dict[str, DataFrame]) -> DataFrame:
    """Per audit and register type: the text columns present and the row count."""
    parts = []
    for doc_type, (_, cols) in REGISTER_TABLES.items():
        df = registers.get(doc_type)
        if df is None:
            continue
        agg = df.groupBy("audit_id").agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.max(F.col(c).isNotNull()).alias(c) for c in cols],
        )
        fields = F.array_sort(F.filter(
            F.array(*[F.when(F.col(c), F.lit(c)) for c in cols]), lambda x: x.isNotNull()))
        parts.append(agg.select("audit_id", F.lit(doc_type).alias("doc_type"),
                                fields.alias("fields"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def typed_purchase(purchase: DataFrame) -> DataFrame:
    """Purchase register with parsed date and amounts; raw text kept beside them."""
    return purchase.select(
        "row_id", "audit_id",
        parse_date(F.col("invoice_date")).alias("invoice_date"),
        F.col("invoice_date").alias("invoice_date_text"),
        "invoice_number", "vendor_name", "vendor_gstin",
        money(F.col("taxable_value")).alias("taxable_value"),
        money(F.col("total_invoice_value")).alias("total_invoice_value"),
        "has_po",
    )


def typed_tds(tds: DataFrame) -> DataFrame:
    """TDS register with parsed payment date and amounts and a normalised section."""
    return tds.select(
        "row_id", "audit_id",
        parse_date(F.col("payment_date")).alias("payment_date"),
        F.col("payment_date").alias("payment_date_text"),
        "vendor_name",
        money(F.col("amount_paid")).alias("amount_paid"),
        norm_key(F.col("tds_section")).alias("section"),
        F.col("tds_section").alias("tds_section_text"),
        money(F.col("tds_deducted")).alias("tds_deducted"),
    )


def typed_gstr2b(gstr2b: DataFrame) -> DataFrame:
    return gstr2b.select(
        "row_id", "audit_id",
        parse_date(F.col("invoice_date")).alias("invoice_date"),
        F.col("invoice_date").alias("invoice_date_text"),
        "invoice_number", "vendor_gstin",
        money(F.col("total_invoice_value")).alias("total_invoice_value"),
        F.col("total_invoice_value").alias("total_invoice_value_text"),
        "vendor_name",
    )


def typed_gstr3b(gstr3b: DataFrame) -> DataFrame:
    return gstr3b.select(
        "row_id", "audit_id", "return_period",
        money(F.col("itc_available")).alias("itc_available"),
        money(F.col("itc_claimed")).alias("itc_claimed"),
        money(F.col("tax_paid_cash")).alias("tax_paid_cash"),
    )


def column_dates(df: DataFrame, text: str, column: list[str]) -> DataFrame:
    """``df`` with ``date`` and ``day_first``: its date texts read in the order that their whole column shows.

    03/04/2024 is the third of April in a column that also holds 31/12/2024.
    ``column`` names what tells the columns apart. The day is first where more
    texts are dates only that way than are dates only with the month first. A
    text that is no date in its column's order is read in the other.
    """
    day, month = slash_dates(F.col(text))
    order = df.groupBy(*column).agg((F.count_if(day.isNotNull() & month.isNull())
                                     > F.count_if(month.isNotNull() & day.isNull())).alias("day_first"))
    either = F.when(F.col("day_first"), F.coalesce(day, month)).otherwise(F.coalesce(month, day))
    return df.join(order, column).withColumn("date", F.coalesce(either, parse_date(F.col(text))))
