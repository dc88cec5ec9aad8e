"""Column -> Column helpers used by every operator."""

from ledgerlens.functions.dates import parse_date, slash_dates, utc_format, weekend
from ledgerlens.functions.money import MONEY, clean_money_text, money, money_ok, plain_amount, token_amount
from ledgerlens.functions.text import blank_to_null, dedupe_names, norm_key, strip_ws

__all__ = [
    "MONEY", "blank_to_null", "clean_money_text", "dedupe_names",
    "money", "money_ok", "norm_key", "parse_date", "plain_amount", "slash_dates", "strip_ws",
    "token_amount", "utc_format", "weekend",
]
