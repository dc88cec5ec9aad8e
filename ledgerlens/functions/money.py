"""Amount parsers.

Three readings of a money cell are in use:

* ``money``: the accounting reading used to type registers. Currency marks and
  thousands separators go, ``(500)`` is -500, the rest must be a decimal number
  or the value is 0.
* ``plain_amount``: the trimmed text read as a number, else 0 (``1,200`` is 0).
* ``token_amount``: the first signed number in the text after dropping commas,
  else 0. Used for formula operands, so ``(500)`` is 500 and ``1e3`` is 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_ws

MONEY = "decimal(20,4)"

# A whole decimal number: optional sign, digits with optional fraction, optional exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Marks removed before reading an accounting amount, in this order.
_CURRENCY_MARKS = [",", "₹", "Rs.", "Rs", "INR"]


def clean_money_text(c: Column) -> Column:
    """Text of a money cell after the accounting clean-up, before parsing."""
    out = c
    for mark in _CURRENCY_MARKS:
        out = F.replace(out, F.lit(mark), F.lit(""))
    # '(' becomes '-', ')' is dropped.
    out = F.translate(out, "()", "-")
    return strip_ws(out)


def is_number_text(c: Column) -> Column:
    return c.rlike(_NUMBER)


def money(c: Column) -> Column:
    """Accounting amount as decimal(20,4); null stays null, unreadable is 0."""
    t = clean_money_text(c)
    return F.when(c.isNull(), F.lit(None).cast(MONEY)).otherwise(
        F.when(is_number_text(t), F.coalesce(t.try_cast(MONEY), F.lit(0).cast(MONEY)))
        .otherwise(F.lit(0).cast(MONEY))
    )


def money_ok(c: Column) -> Column:
    """True when a non-null cell reads as a number after the accounting clean-up."""
    return is_number_text(clean_money_text(c))


def plain_amount(c: Column) -> Column:
    """The trimmed text read as a decimal number, else 0."""
    t = strip_ws(c)
    return F.when(c.isNull(), F.lit(None).cast(MONEY)).otherwise(
        F.when(is_number_text(t), F.coalesce(t.try_cast(MONEY), F.lit(0).cast(MONEY)))
        .otherwise(F.lit(0).cast(MONEY))
    )


def token_amount(c: Column) -> Column:
    """First match of an optionally negative decimal after dropping commas, else 0."""
    tok = F.regexp_extract(F.replace(c, F.lit(","), F.lit("")), r"-?[0-9]+\.?[0-9]*", 0)
    return F.when(c.isNull(), F.lit(0).cast(MONEY)).otherwise(
        F.coalesce(F.when(tok != "", tok).try_cast(MONEY), F.lit(0).cast(MONEY))
    )
