"""Whitespace normalization and missing value detection."""

from rxassay.functions.sql import literal, full_match, is_in

# Cell values treated as null in input files. Matching is exact and case-sensitive.
NULL_TOKENS = (
    "",
    "NA",
    "NaN",
    "null",
    "NULL",
    "None",
    "N/A",
    "n/a",
    "nan",
    "-nan",
    "-NaN",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The subset that the completeness check counts as missing, in addition to nulls and blanks.
MISSING_TOKENS = ("NA", "NaN", "None")

# Length of a hex-encoded SHA-256 digest, so hashing shorter strings would not save space.
LONG_TEXT_BYTES = 64

SPACE = r"\p{IsWhite_Space}"
# The characters that have Unicode's White_Space property.
_SPACES = (
    "\t\n\v\f\r \x85\xa0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace. By default, SQL ``trim`` only removes ASCII spaces."""
    return f"trim(BOTH {literal(_SPACES)} FROM {text})"


def collapse_whitespace(text: str) -> str:
    """Trim the string and collapse each run of whitespace to a single space."""
    return f"trim(regexp_replace({text}, {literal(SPACE + '+')}, ' '))"


def normalize_for_matching(text: str) -> str:
    """Trim and lowercase a manually entered name for comparison."""
    return f"lower({strip(text)})"


def nullify(text: str, tokens: tuple[str, ...] = NULL_TOKENS) -> str:
    return f"if({is_in(text, tokens)}, NULL, {text})"


def hash_if_long(text: str) -> str:
    """Return a compact comparison key to reduce shuffle size: the string itself, or its SHA-256 if it is long."""
    return f"if(octet_length({text}) < {LONG_TEXT_BYTES}, {text}, sha2({text}, 256))"


def is_blank(text: str) -> str:
    return full_match(text, SPACE + "*")


def is_missing_text(text: str) -> str:
    """Check whether the string is null, blank or one of ``MISSING_TOKENS``. The result is never null."""
    is_definitely_present = f"octet_length({text}) > {max(map(len, MISSING_TOKENS))} AND {text} > '!' AND {text} < '~'"
    is_blank_or_missing_token = full_match(
        text, "|".join((SPACE + "*", *MISSING_TOKENS))
    )
    return f"({text} IS NULL OR (NOT ({is_definitely_present}) AND {is_blank_or_missing_token}))"
