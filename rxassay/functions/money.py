"""Detection and validation of manually entered currency amounts."""

import re

from rxassay.functions.numbers import is_decimal
from rxassay.functions.sql import literal, matches, full_match
from rxassay.functions.text import strip

# Column name substrings that indicate a monetary column.
MONEY_KEYWORDS = (
    "price",
    "amount",
    "cost",
    "fee",
    "charge",
    "payment",
    "salary",
    "wage",
    "income",
    "expense",
    "revenue",
    "$",
    "£",
    "€",
    "₹",
    "usd",
    "eur",
    "gbp",
    "inr",
)

# Currency symbols allowed in a valid amount, and the pattern it must match once they are removed.
SYMBOLS = "$€£₹"
AMOUNT_PATTERN = r"[0-9]{1,3}(?:,[0-9]{3})*+(?:\.[0-9]{2})?"

MONEY_COLUMN_PATTERN = re.compile("|".join(map(re.escape, MONEY_KEYWORDS)))


def is_money_column(column_name: str) -> str:
    return matches(f"lower({column_name})", MONEY_COLUMN_PATTERN.pattern)


def is_valid_amount(text: str) -> str:
    """Check for a non-negative amount with thousands separators and zero or two decimal places. Null is valid."""
    without_symbols = f"translate({strip(text)}, {literal(SYMBOLS)}, '')"
    return f"({text} IS NULL OR {full_match(without_symbols, AMOUNT_PATTERN)})"


def strip_amount_formatting(text: str) -> str:
    """Remove currency symbols, thousands separators and surrounding whitespace."""
    return strip(f"translate({text}, {literal(SYMBOLS + ',')}, '')")


def classify_amount_error(text: str, stripped_amount: str) -> str:
    """Return ``invalid``, ``negative``, ``zero`` or null, given a string and its ``strip_amount_formatting`` result."""
    return f"""CASE
        WHEN NOT {is_decimal(stripped_amount)} THEN 'invalid'
        WHEN NOT {matches(stripped_amount, r'\A[^eE1-9]*[1-9]')} THEN 'zero'
        WHEN startswith({stripped_amount}, '-') THEN 'negative'
        WHEN NOT {is_valid_amount(text)} THEN 'invalid'
    END"""
