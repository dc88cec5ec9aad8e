"""Uploaded files: the cell table, manifest checks, profiles and field mapping.

Uploaded registers arrive as one row per data line (``cells`` by header
position) plus one row per file (``headers``). Files are few and small next to
their lines, so every per-file lookup (headers, accepted mappings, column
positions) is computed on the file side and joined to the lines by
``file_id``; lines are never grouped by file except in partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import MONEY_FIELDS, REGISTER_FIELDS, REGISTER_TABLES, REQUIRED_TYPES
from ledgerlens.functions import (MONEY, dedupe_names, money, money_ok, parse_date, plain_amount,
                                  strip_ws, token_amount)
from ledgerlens.operators.headers import MATCHES, assign_columns, compared, like_names


def named_files(files: DataFrame) -> DataFrame:
    """Files with a non-empty name; unnamed uploads are skipped."""
    return files.filter(F.col("file_name").isNotNull() & (F.col("file_name") != ""))


def upload_cells(files: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per data line of a named file and header position.

    Repeated headers are named 'A', 'A.1', ... by occurrence; a short line's
    missing cells are ''; cells past the last header are dropped. Text is kept
    exactly as uploaded.
    """
    f = named_files(files).select("file_id", "audit_id", "doc_type", dedupe_names(F.col("headers")).alias("names"))
    j = rows.join(f, "file_id")
    j = j.select("audit_id", "file_id", "doc_type", "row_id", "line_no", "cells",
                 F.posexplode("names").alias("column_index", "column_name"))
    return j.select(
        "audit_id", "file_id", "doc_type", "row_id", "line_no", F.col("column_index").cast("int"), "column_name",
        F.coalesce(F.try_element_at("cells", F.col("column_index") + 1), F.lit("")).alias("value"))


def manifest_validation(runs: DataFrame, files: DataFrame) -> DataFrame:
    """Per upload run: accepted, unnamed and empty files, types present and missing."""
    named = F.col("file_name").isNotNull() & (F.col("file_name") != "")
    empty = named & ((F.col("n_bytes") == 0) | (F.size("headers") == 0))
    per = files.groupBy("audit_id").agg(
        F.count_if(named).alias("accepted_files"), F.count_if(~named).alias("skipped_unnamed"),
        F.count_if(empty).alias("empty_files"),
        F.array_sort(F.array_distinct(F.collect_list(F.when(named, F.col("doc_type"))))).alias("present_types"))
    out = runs.filter(F.col("source") == "uploads").select("audit_id").join(per, "audit_id", "left")
    present = F.coalesce("present_types", F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except(F.array(*[F.lit(t) for t in REQUIRED_TYPES]), present))
    return out.select(
        "audit_id", F.coalesce("accepted_files", F.lit(0)).cast("bigint").alias("accepted_files"),
        F.coalesce("skipped_unnamed", F.lit(0)).cast("bigint").alias("skipped_unnamed"),
        F.coalesce("empty_files", F.lit(0)).cast("bigint").alias("empty_files"),
        present.alias("present_types"), missing.alias("missing_required"), (F.size(missing) == 0).alias("valid"))


def _file_error(n_bytes: Column, n_headers: Column) -> Column:
    return (F.when(n_bytes == 0, F.lit("file is empty"))
            .when(n_headers == 0, F.lit("file has no header row")))


def ingest_status(files: DataFrame, rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per named file: lines and headers read, whether it loaded, and money cells
    that do not read as numbers in directly mapped money columns."""
    f = named_files(files)
    money_cols = (accepted.filter((F.col("kind") == "direct") & F.col("field").isin(*MONEY_FIELDS))
                  .join(f.select("file_id", "headers"), "file_id")
                  .groupBy("file_id").agg(F.collect_set(F.array_position("headers", F.col("source_column")))
                                          .alias("money_idx")))
    cell_stats = rows.join(money_cols, "file_id", "left").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.size(F.filter(F.coalesce("money_idx", F.array().cast("array<bigint>")), lambda i: _bad_cell(
            F.coalesce(F.try_element_at("cells", i.cast("int")), F.lit(""))))))
        .alias("bad_amount_cells"))
    out = f.join(cell_stats, "file_id", "left")
    n_cols = F.size("headers")
    ok = (F.col("n_bytes") > 0) & (n_cols > 0)
    return out.select(
        "audit_id", "file_id", "doc_type", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        n_cols.cast("int").alias("n_columns"), ok.alias("ok"),
        F.when(~ok, _file_error(F.col("n_bytes"), n_cols)).alias("error"),
        F.coalesce("bad_amount_cells", F.lit(0)).cast("bigint").alias("bad_amount_cells"))


def _bad_cell(v: Column) -> Column:
    return (strip_ws(v) != "") & ~money_ok(v)


def ingest_audit_status(status: DataFrame) -> DataFrame:
    """Per audit: success when any file loaded; file errors joined with '; ' in order."""
    return status.groupBy("audit_id").agg(
        F.bool_or("ok").alias("success"),
        F.array_join(F.array_sort(F.collect_list(
            F.when(F.col("error").isNotNull(), F.concat(F.col("file_id").cast("string"), F.lit(": "),
                                                        F.col("error"))))), "; ").alias("errors"))


# Shapes of values that identify a kind of field.
GSTIN_SHAPE = r"^[0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][A-Z0-9]Z[A-Z0-9]$"
PAN_SHAPE = r"^[A-Z]{5}[0-9]{4}[A-Z]$"
SECTION_SHAPE = r"^19[0-9][A-Z]{1,2}$"
FLAG_VALUES = ["Y", "N", "YES", "NO", "TRUE", "FALSE"]


def column_profiles(cells: DataFrame) -> DataFrame:
    """Per file column: blanks and the share of non-blank values shaped like each kind of field."""
    t = strip_ws(F.col("value"))
    u = F.upper(t)
    blank = t == ""

    def share(cond: Column) -> Column:
        k = F.count_if(~blank)
        return F.when(k > 0, F.count_if(~blank & cond) / k).cast("double")

    return cells.groupBy("file_id", "column_index", "column_name").agg(
        F.count(F.lit(1)).alias("n_values"), F.count_if(blank).alias("n_blank"),
        share(money_ok(F.col("value"))).alias("share_number"),
        share(parse_date(F.col("value")).isNotNull()).alias("share_date"),
        share(u.rlike(GSTIN_SHAPE)).alias("share_gstin"),
        share(u.rlike(PAN_SHAPE)).alias("share_pan"),
        share(F.regexp_replace(u, r"\s", "").rlike(SECTION_SHAPE)).alias("share_section"),
        share(u.isin(*FLAG_VALUES)).alias("share_flag"),
    ).select("file_id", "column_index", "column_name", F.col("n_values").cast("bigint"),
             F.col("n_blank").cast("bigint"), "share_number", "share_date", "share_gstin", "share_pan",
             "share_section", "share_flag")


def normalise_header(c: Column) -> Column:
    """Lower case, punctuation as spaces, single spaces: 'Invoice No.' -> 'invoice no'."""
    return F.trim(F.regexp_replace(F.lower(c), r"[^a-z0-9]+", " "))


# Header synonyms per register type and canonical field, as normalised text.
# Amount-like headers whose meaning depends on the other headers are decided
# by the context rules in ``propose_column_mappings``.
HEADER_SYNONYMS = {
    "purchase": {
        "Invoice_Date": ["date", "invoice date", "inv date", "bill date", "voucher date"],
        "Invoice_Number": ["invoice no", "invoice number", "bill no", "bill number", "ref no", "voucher no", "inv no"],
        "Vendor_Name": ["party", "vendor", "vendor name", "supplier", "supplier name", "ledger", "party name"],
        "Vendor_GSTIN": ["gstin", "supplier gstin", "vendor gstin", "gst no", "gst number", "gstin of supplier"],
        "Taxable_Value": ["taxable", "taxable value", "basic amount", "basic amt", "taxable amount"],
        "Total_Invoice_Value": ["total amount", "net amount", "final amount", "invoice value", "invoice total",
                                "total", "grand total", "bill amount"],
        "Has_PO": ["po", "po linked", "has po", "po number", "purchase order"],
    },
    "tds": {
        "Payment_Date": ["payment date", "paid on", "date", "date of payment"],
        "Vendor_Name": ["party", "vendor", "deductee", "vendor name", "party name", "deductee name"],
        "Amount_Paid": ["gross amount", "payment amount", "amount paid", "gross amt", "payment amt", "amount"],
        "TDS_Section": ["section", "tds section", "nature"],
        "TDS_Deducted": ["tds", "tds amount", "tax deducted", "tds deducted"],
    },
    "gstr2b": {
        "Invoice_Date": ["invoice date", "date", "inv date"],
        "Invoice_Number": ["invoice no", "invoice number", "inv no"],
        "Vendor_GSTIN": ["gstin", "supplier gstin", "gstin of supplier"],
        "Total_Invoice_Value": ["invoice value", "total invoice value", "invoice total"],
        "Vendor_Name": ["trade legal name", "trade name", "supplier name", "legal name"],
    },
    "gstr3b": {
        "Return_Period": ["period", "return period", "month", "tax period"],
        "ITC_Available": ["itc available", "eligible itc", "available itc"],
        "ITC_Claimed": ["itc claimed", "itc availed", "claimed itc"],
        "Tax_Paid_Cash": ["cash paid", "tax paid cash", "tax paid in cash"],
    },
    "vendor_master": {
        "Vendor_Code": ["vendor code", "code"],
        "Vendor_Name": ["vendor name", "name", "party"],
        "Vendor_GSTIN": ["gstin", "gst number", "gst no"],
        "Vendor_PAN": ["pan", "pan no"],
        "Vendor_Address": ["address", "city"],
        "Vendor_Bank_Account": ["bank a c", "bank account", "account no"],
    },
    "sales_register": {
        "Invoice_Date": ["date", "inv date", "invoice date"],
        "Invoice_Number": ["invoice no", "bill no", "invoice number"],
        "Customer_Name": ["customer", "buyer", "customer name", "party"],
        "Sales_Invoice_Value": ["invoice total", "invoice value", "total amount"],
    },
}
# Tax and discount headers; they never map to a field directly.
TAX_HEADERS = ["cgst", "sgst", "igst", "utgst", "cess", "central tax", "state ut tax", "integrated tax", "output gst",
               "gst", "gst amount", "total gst"]
DISCOUNT_HEADERS = ["discount", "round off", "less discount"]
BASE_HEADERS = ["amount", "basic amount", "basic amt", "taxable", "taxable value"]
# Words that mark such headers whatever stands beside them ('CGST Amount', 'IGST @ 18%', 'Taxable Amount').
TAX_WORDS = r"\b(cgst|sgst|igst|utgst|cess)\b"
BASE_WORDS = r"^(taxable|basic|assessable)\b"
DISCOUNT_WORDS = r"\b(discount|round(ing)? off)\b"
# Value shapes that stand in for a header when no header matches.
SHAPE_FIELDS = [("Vendor_GSTIN", "share_gstin"), ("Vendor_PAN", "share_pan"), ("TDS_Section", "share_section"),
                ("Has_PO", "share_flag")]


def tax_header(norm: Column) -> Column:
    return norm.isin(*TAX_HEADERS) | norm.rlike(TAX_WORDS)


def base_header(norm: Column) -> Column:
    return norm.isin(*BASE_HEADERS) | (norm.rlike(BASE_WORDS) & ~norm.rlike(TAX_WORDS))


def discount_header(norm: Column) -> Column:
    return norm.isin(*DISCOUNT_HEADERS) | norm.rlike(DISCOUNT_WORDS)


def synonym_table(spark) -> DataFrame:
    rows = [(d, f, s) for d, fields in HEADER_SYNONYMS.items() for f, syns in fields.items() for s in syns]
    return spark.createDataFrame(rows, "doc_type string, field string, synonym string")


def field_catalogue(spark) -> DataFrame:
    rows = [(d, f, i) for d, fields in REGISTER_FIELDS.items() for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "doc_type string, field string, field_order int")


def _file_columns(files: DataFrame) -> DataFrame:
    f = named_files(files).filter(F.size("headers") > 0)
    return f.select("file_id", "doc_type", "headers",
                    F.posexplode("headers").alias("column_index", "column_name")).withColumn(
        "norm", normalise_header(F.col("column_name")))


def propose_column_mappings(files: DataFrame, profiles: DataFrame | None = None) -> DataFrame:
    """For each named file and canonical field: the proposed source column,
    a confidence and a reason.

    Header synonyms decide first (exact 'high'); an amount-like header beside
    tax columns or a total is the taxable value, alone it is the invoice total;
    tax and discount columns never map directly; without a header match, a
    header spelled almost like a synonym, or a column whose values are shaped
    like the field (GSTIN, PAN, section, flag), is proposed with 'medium'. Each
    field takes at most one column and each column at most one field: as many
    as possible, by the best evidence. Fields left over get a null column.
    """
    spark = files.sparkSession
    cols = _file_columns(files)
    norm_headers = F.transform("headers", normalise_header)
    ctx = named_files(files).select(
        "file_id",
        F.exists(norm_headers, lambda h: tax_header(h)).alias("has_tax"),
        F.exists(norm_headers, lambda h: h.isin("total amount", "invoice total", "net amount", "invoice value"))
        .alias("has_total"))
    syn = F.broadcast(synonym_table(spark))
    by_header = cols.join(syn, ["doc_type"]).filter(F.col("norm") == F.col("synonym")).select(
        "file_id", "doc_type", "field", "column_index", "column_name",
        F.lit(3).alias("strength"), F.concat(F.lit("Header '"), F.col("column_name"),
                                             F.lit("' matches the field name")).alias("reason"))
    amount_like = cols.filter(base_header(F.col("norm")) & F.col("doc_type").isin("purchase", "sales_register",
                                                                                        "gstr2b")).join(ctx, "file_id")
    taxable_or_total = amount_like.select(
        "file_id", "doc_type",
        F.when(F.col("doc_type") == "sales_register",
               F.when(~F.col("has_tax"), F.lit("Sales_Invoice_Value")))
        .when(F.col("has_tax") | F.col("has_total"), F.lit("Taxable_Value"))
        .when(F.col("doc_type") == "purchase", F.lit("Total_Invoice_Value")).alias("field"),
        "column_index", "column_name", F.lit(2).alias("strength"),
        F.when(F.col("has_tax") | F.col("has_total"),
               F.concat(F.lit("Header '"), F.col("column_name"), F.lit("' beside tax or total columns is the base")))
        .otherwise(F.concat(F.lit("Header '"), F.col("column_name"), F.lit("' alone is the invoice total")))
        .alias("reason")).filter(F.col("field").isNotNull())
    named = cols.filter(~tax_header(F.col("norm")) & ~discount_header(F.col("norm"))).withColumn(
        "header", compared(F.col("column_name")))
    synonyms = synonym_table(spark).select("doc_type", "field", compared(F.col("synonym")).alias("name"))
    misspelt = named.join(like_names(named.select("doc_type", "header"), synonyms), ["doc_type", "header"]).select(
        "file_id", "doc_type", "field", "column_index", "column_name", F.lit(1).alias("strength"),
        F.concat(F.lit("Header '"), F.col("column_name"), F.lit("' is spelled almost like the field's name")).alias("reason"))
    parts = [by_header, taxable_or_total, misspelt]
    if profiles is not None:
        prof = profiles.join(cols.select("file_id", "column_index", "doc_type", "norm"),
                             ["file_id", "column_index"])
        for field, share in SHAPE_FIELDS:
            parts.append(prof.filter((F.col(share) >= 0.8) & ~tax_header(F.col("norm"))).select(
                "file_id", "doc_type", F.lit(field).alias("field"), "column_index", "column_name",
                F.lit(1).alias("strength"),
                F.concat(F.lit("Values of '"), F.col("column_name"), F.lit("' are shaped like "),
                         F.lit(field)).alias("reason")))
    cand = parts[0]
    for p in parts[1:]:
        cand = cand.unionByName(p)
    cat = F.broadcast(field_catalogue(spark))
    cand = cand.join(cat.select("doc_type", "field"), ["doc_type", "field"], "left_semi")
    # Several reasons for one column and field: the strongest counts.
    cand = cand.groupBy("file_id", "field", "column_index").agg(F.max(F.struct("strength", "column_name", "reason")).alias("why"))
    picked = assign_columns(cand.withColumn("distance", 3 - F.col("why.strength"))).select("file_id", F.explode("matches").alias("m"))
    best = cand.join(picked.select("file_id", "m.field", "m.column_index"), ["file_id", "field", "column_index"]).select(
        "file_id", "field", "why.*")
    files_fields = named_files(files).filter(F.size("headers") > 0).select("file_id", "doc_type").join(cat, "doc_type")
    out = files_fields.join(best, ["file_id", "field"], "left")
    conf = F.when(F.col("strength") == 3, "high").when(F.col("strength") == 2, "high").when(
        F.col("strength") == 1, "medium").otherwise("low")
    return out.select(
        "file_id", "doc_type", "field", F.col("column_name").alias("source_column"), conf.alias("confidence"),
        F.coalesce("reason", F.lit("No column found")).alias("reason"), "field_order")


def propose_amount_formulas(files: DataFrame, proposals: DataFrame) -> DataFrame:
    """Formulas for a missing invoice total: base + taxes - discounts.

    For each named purchase, GSTR-2B or sales file whose total field has no
    proposed column: the base column (amount, taxable, basic amount) plus the
    tax columns in file order, minus discount and round-off columns.
    """
    total_field = {"purchase": "Total_Invoice_Value", "gstr2b": "Total_Invoice_Value",
                   "sales_register": "Sales_Invoice_Value"}
    tf = F.create_map(*[x for k, v in total_field.items() for x in (F.lit(k), F.lit(v))])
    f = named_files(files).filter(F.col("doc_type").isin(*total_field) & (F.size("headers") > 0)).withColumn(
        "field", F.element_at(tf, F.col("doc_type")))
    unmapped = f.join(proposals.filter(F.col("source_column").isNotNull()).select("file_id", "field"),
                      ["file_id", "field"], "left_anti")
    u = unmapped
    base = F.filter("headers", lambda h: base_header(normalise_header(h)))
    taxes = F.filter("headers", lambda h: tax_header(normalise_header(h)))
    disc = F.filter("headers", lambda h: discount_header(normalise_header(h)))
    add = F.concat(F.slice(base, 1, 1), taxes)
    can = (F.size(base) > 0) & (F.size(taxes) > 0)
    return u.select(
        "file_id", "doc_type", "field", F.when(can, add).alias("columns_to_add"),
        F.when(can, disc).alias("columns_to_subtract"), can.alias("can_calculate"),
        F.when(can, F.lit("high")).otherwise(F.lit("low")).alias("confidence"),
        F.when(can, F.lit("Total is the base amount plus taxes less discounts"))
        .otherwise(F.lit("No base and tax columns to compute the total from")).alias("reason"))


def accepted_mappings(proposals: DataFrame, files: DataFrame, profile: str = "strict") -> DataFrame:
    """Accept proposals by confidence and header existence.

    Strict accepts 'high'; lenient 'high' or 'medium' (confidence trimmed and
    lower-cased, null as 'low'). A direct proposal needs its column among the
    file's headers; a formula needs ``can_calculate`` and its add columns among
    the headers (all of them strict, one lenient). Per field, direct beats
    formula, then the smallest proposal id; a column chosen by several fields
    goes to the smallest proposal id.
    """
    levels = ["high"] if profile == "strict" else ["high", "medium"]
    conf = F.coalesce(F.lower(F.trim(F.col("confidence"))), F.lit("low"))
    p = proposals.join(files.select("file_id", "headers"), "file_id").withColumn("conf", conf)
    direct = F.col("source_column").isNotNull()
    add = F.coalesce("columns_to_add", F.array().cast("array<string>"))

    def in_headers(arr: Column) -> Column:
        return F.filter(arr, lambda c: F.array_contains("headers", c))

    add_ok = (F.size(in_headers(add)) == F.size(add)) if profile == "strict" else (F.size(in_headers(add)) > 0)
    formula = ~direct & (F.size(add) > 0) & F.coalesce(F.col("can_calculate"), F.lit(False)) & add_ok
    ok = F.col("conf").isin(*levels) & ((direct & F.array_contains("headers", F.col("source_column"))) | formula)
    acc = p.filter(ok).withColumn("kind", F.when(direct, "direct").otherwise("formula"))
    w = Window.partitionBy("file_id", "field").orderBy(F.when(direct, 0).otherwise(1), "proposal_id")
    per_field = acc.withColumn("r", F.row_number().over(w)).filter("r = 1").drop("r")
    wc = Window.partitionBy("file_id", "source_column").orderBy("proposal_id")
    dedup = per_field.withColumn("r", F.when(F.col("kind") == "direct", F.row_number().over(wc)).otherwise(1)).filter(
        "r = 1")
    return dedup.select(
        "file_id", "field", "proposal_id", "kind", "source_column",
        F.when(F.col("kind") == "formula", in_headers(add)).alias("columns_to_add"),
        F.when(F.col("kind") == "formula",
               in_headers(F.coalesce("columns_to_subtract", F.array().cast("array<string>")))).alias(
            "columns_to_subtract"),
        "conf")


def missing_fields(files: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per named file with headers: catalogue fields of its type with no accepted mapping."""
    cat = F.broadcast(field_catalogue(files.sparkSession))
    f = named_files(files).filter(F.size("headers") > 0).select("file_id", "doc_type")
    return f.join(cat, "doc_type").join(accepted.select("file_id", "field"), ["file_id", "field"],
                                        "left_anti").select("file_id", "doc_type", "field")


def known_names(accepted: DataFrame, files: DataFrame) -> DataFrame:
    """(doc_type, field, name): each field's own name and the columns accepted for it in any file of the type."""
    used = accepted.filter("source_column is not null").join(files.select("file_id", "doc_type"), "file_id").select(
        "doc_type", "field", F.col("source_column").alias("name"))
    fields = field_catalogue(files.sparkSession).select("doc_type", "field")
    return used.join(fields, ["doc_type", "field"], "left_semi").unionByName(fields.withColumn("name", F.col("field")))


def match_headers(files: DataFrame, names: DataFrame) -> DataFrame:
    """(file_id, doc_type, matched_fields, total_distance, matches) of every named file with headers.

    As many columns and fields as possible match, with the fewest edits in all.
    """
    f = named_files(files).filter(F.size("headers") > 0)
    columns = f.select("file_id", "doc_type", F.posexplode("headers").alias("column_index", "header")).withColumn(
        "header", compared(F.col("header")))
    like = like_names(columns.select("doc_type", "header"), names.select("doc_type", "field", compared(F.col("name")).alias("name")))
    found = assign_columns(columns.join(like, ["doc_type", "header"]))
    matches = F.coalesce("matches", F.array().cast(MATCHES))
    return f.select("file_id", "doc_type").join(found, "file_id", "left").select(
        "file_id", "doc_type", F.size(matches).alias("matched_fields"),
        F.aggregate(matches, F.lit(0), lambda total, m: total + m["distance"]).alias("total_distance"), matches.alias("matches"))


def _position(headers: Column, name: Column) -> Column:
    return F.array_position(headers, name).cast("int")


def uploads_to_registers(files: DataFrame, rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Canonical register values per line and accepted field (long form).

    Direct fields take the cell under their column; formula fields are
    max(sum(add) - sum(subtract), 0) over first-number readings of the operand
    cells. Money fields carry the accounting amount.
    """
    f = named_files(files).select("file_id", "audit_id", "doc_type", "headers")
    spec = accepted.join(f, "file_id").select(
        "file_id", "audit_id", "doc_type", "field", "kind",
        _position(F.col("headers"), F.col("source_column")).alias("src_idx"),
        F.transform(F.coalesce("columns_to_add", F.array().cast("array<string>")),
                    lambda c: _position(F.col("headers"), c)).alias("add_idx"),
        F.transform(F.coalesce("columns_to_subtract", F.array().cast("array<string>")),
                    lambda c: _position(F.col("headers"), c)).alias("sub_idx"))
    j = rows.join(spec, "file_id")

    def cell(i: Column) -> Column:
        return F.coalesce(F.try_element_at("cells", i), F.lit(""))

    def total(idx: str) -> Column:
        return F.aggregate(F.transform(idx, lambda i: token_amount(cell(i))), F.lit(0).cast("decimal(20,4)"),
                           lambda acc, x: (acc + x).cast("decimal(20,4)"))

    text = F.when(F.col("kind") == "direct", cell(F.col("src_idx")))
    formula = F.greatest((total("add_idx") - total("sub_idx")), F.lit(0)).cast("decimal(20,4)")
    amt = F.when(F.col("kind") == "formula", formula).when(F.col("field").isin(*MONEY_FIELDS), money(text))
    return j.select("audit_id", "file_id", "doc_type", "row_id", "line_no", "field", text.alias("text"),
                    amt.cast("decimal(20,4)").alias("amount"))


def amount_parse_variants(purchase: DataFrame) -> DataFrame:
    """The three readings of every purchase total: plain, first-token, accounting."""
    c = F.col("total_invoice_value")
    return purchase.filter(c.isNotNull()).select(
        "row_id", "audit_id", c.alias("text"), plain_amount(c).alias("plain"), token_amount(c).alias("token"),
        money(c).alias("accounting"))


def file_sample_rows(rows: DataFrame, n: int = 3) -> DataFrame:
    """The first n data lines of every file. The rank limit is applied before
    the shuffle too, so a huge file ships only n lines per task."""
    w = Window.partitionBy("file_id").orderBy("line_no")
    return rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        "file_id", "line_no", F.col("rank").cast("int"), "cells")


def mapping_report(files: DataFrame, rows: DataFrame, accepted: DataFrame, missing: DataFrame) -> DataFrame:
    """Per named file with headers: original, mapped, derived and missing columns,
    a three-line sample and the accepted confidences."""
    f = named_files(files).filter(F.size("headers") > 0).select("file_id", "doc_type", "headers")
    acc = accepted.groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("kind") == "direct", F.col("field")))).alias("mapped_fields"),
        F.array_sort(F.collect_list(F.when(F.col("kind") == "formula", F.col("field")))).alias("derived_fields"),
        F.array_sort(F.collect_list(F.concat(F.col("field"), F.lit("="), F.col("conf")))).alias("confidences"))
    mis = missing.groupBy("file_id").agg(F.array_sort(F.collect_list("field")).alias("missing"))
    sample = file_sample_rows(rows, 3).groupBy("file_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "cells"))), lambda s: s["cells"]).alias("sample"))
    empty = F.array().cast("array<string>")
    out = f.join(acc, "file_id", "left").join(mis, "file_id", "left").join(sample, "file_id", "left")
    return out.select(
        "file_id", "doc_type", F.col("headers").alias("original_columns"),
        F.coalesce("mapped_fields", empty).alias("mapped_fields"),
        F.coalesce("derived_fields", empty).alias("derived_fields"), F.coalesce("missing", empty).alias("missing"),
        F.coalesce("sample", F.array().cast("array<array<string>>")).alias("sample"),
        F.coalesce("confidences", empty).alias("confidences"))


def register_lines(files: DataFrame, rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """The data lines of all uploaded registers, with the fields of every register type as columns.

    A file belongs to its type's register when at least one field of that type
    has an accepted mapping. Money columns hold amounts, the others the cell's
    text unchanged; a field without an accepted mapping is null on all lines of
    the file. The mapping of a file is one small map, joined to its lines once
    for all types.
    """
    catalogue = F.broadcast(field_catalogue(files.sparkSession)).select("doc_type", "field")
    f = named_files(files).filter(F.col("doc_type").isin(*REGISTER_TABLES)).select(
        "file_id", "audit_id", "doc_type", "headers")
    spec = accepted.join(f, "file_id").join(catalogue, ["doc_type", "field"], "left_semi").select(
        "file_id", "audit_id", "doc_type", "field",
        F.struct(F.col("kind"), _position(F.col("headers"), F.col("source_column")).alias("src"),
                 F.transform(F.coalesce("columns_to_add", F.array().cast("array<string>")),
                             lambda c: _position(F.col("headers"), c)).alias("add"),
                 F.transform(F.coalesce("columns_to_subtract", F.array().cast("array<string>")),
                             lambda c: _position(F.col("headers"), c)).alias("sub")).alias("how"))
    per_file = spec.groupBy("file_id", "audit_id", "doc_type").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "how"))).alias("spec"))

    def cell(i: Column) -> Column:
        return F.coalesce(F.try_element_at("cells", i), F.lit(""))

    def total(idx: Column) -> Column:
        return F.aggregate(F.transform(idx, lambda i: token_amount(cell(i))), F.lit(0).cast(MONEY),
                           lambda acc, x: (acc + x).cast(MONEY))

    def value(field: str) -> Column:
        how = F.element_at("spec", F.lit(field))
        direct = F.when(how["kind"] == "direct", cell(how["src"]))
        if field not in MONEY_FIELDS:
            return direct
        formula = F.greatest(total(how["add"]) - total(how["sub"]), F.lit(0)).cast(MONEY)
        return F.when(how["kind"] == "formula", formula).otherwise(money(direct))

    fields = dict.fromkeys(field for doc_type in REGISTER_TABLES for field in REGISTER_FIELDS[doc_type])
    return rows.join(per_file, "file_id").select(
        "audit_id", "doc_type", "file_id", "row_id", "line_no", *[value(field).alias(field.lower()) for field in fields])


def registers_of_lines(lines: DataFrame) -> dict[str, DataFrame]:
    """The four canonical registers in ``register_lines``, each with its own fields."""
    return {doc_type: lines.filter(F.col("doc_type") == doc_type).select(
                "audit_id", "doc_type", "file_id", "row_id", "line_no", *[f.lower() for f in REGISTER_FIELDS[doc_type]])
            for doc_type in REGISTER_TABLES}


def upload_registers(files: DataFrame, rows: DataFrame, accepted: DataFrame) -> dict[str, DataFrame]:
    """The four canonical registers of uploaded files, one row per data line."""
    return registers_of_lines(register_lines(files, rows, accepted))


def as_text(register: DataFrame, doc_type: str) -> DataFrame:
    """An uploaded register in the form of the stored ones, all values as text."""
    return register.select("row_id", "audit_id", *[F.col(c).cast("string") for c in REGISTER_TABLES[doc_type][1]])


def as_proposals(mappings: DataFrame, formulas: DataFrame) -> DataFrame:
    """Column and formula proposals in one table, for ``accepted_mappings``.

    A field's own column has the smaller id, so fields keep their catalogue
    order when several want the same column.
    """
    direct = mappings.filter(F.col("source_column").isNotNull()).select(
        "file_id", "field", "source_column", "confidence", F.col("field_order").cast("bigint").alias("proposal_id"))
    computed = formulas.select("file_id", "field", "columns_to_add", "columns_to_subtract", "can_calculate",
                               "confidence", F.lit(1000).cast("bigint").alias("proposal_id"))
    return direct.unionByName(computed, allowMissingColumns=True)
