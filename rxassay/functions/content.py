"""Pattern-based detection of PII, encoded values, currency amounts and measurements.

The catalog patterns are deliberately permissive because a data steward reviews the resulting flags. The quality
check patterns are stricter because their matches are counted in reports.
"""

from rxassay.functions.sql import literal, matches, full_match, is_in

# Values and patterns that set the catalog's content flags.
DEFAULT_VALUES = ("yes", "no", "true", "false", "1", "0")
EMAIL_FLAG_PATTERN = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b"
PHONE_FLAG_PATTERN = r"\(?\d{3}\)?[\s.-]?\d{3}[\s.-]?\d{4}"
SSN_FLAG_PATTERN = r"\b\d{3}-\d{2}-\d{4}\b"
ENCODED_FLAG_PATTERN = r"[A-Za-z0-9+/=]{8,}"
CURRENCY_SYMBOLS = "$€£¥₹"
CURRENCY_WORDS = "usd|eur|gbp|inr|dollars?|euros?|rupees?|cents?"
UNITS = "kg|lbs|m|cm|inches|ft|meter|km|mile"

# Patterns for the sensitive and encrypted data checks. Matching one character before the @ is enough to detect an email.
EMAIL_CHECK_PATTERN = r"[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}"
CARD_CHECK_PATTERN = r"\b\d{4}[- ]?\d{4}[- ]?\d{4}[- ]?\d{4}\b"
PHONE_CHECK_PATTERN = r"\b\d{3}[-.]?\d{3}[-.]?\d{4}\b"
HEX_CHECK_PATTERN = r"[A-Fa-f0-9]{32,}"
BASE64_CHECK_PATTERN = r"[A-Za-z0-9+/]{32,}={0,2}"

_WORD_CHAR = r"[\p{L}\p{N}_]"
_WORD_BOUNDARY = (
    f"(?:(?<={_WORD_CHAR})(?!{_WORD_CHAR})|(?<!{_WORD_CHAR})(?={_WORD_CHAR}))"
)
# Phone numbers and SSNs share this suffix, so a single search prefilters both.
_NUMBER_SUFFIX_PATTERN = r"\d\d[\s.-]?\d{4}"


def contains_pattern(text: str, pattern: str) -> str:
    """Search for a Unicode-aware regex, treating letters, digits and underscores as word characters.

    These word boundaries are expensive, so they are only evaluated on strings that match without them.
    """
    prefilter = matches(text, "(?U)" + pattern.replace(r"\b", ""))
    if r"\b" not in pattern:
        return prefilter
    return f"({prefilter} AND {matches(text, '(?U)' + pattern.replace(r'\b', _WORD_BOUNDARY))})"


def _first_letter_class(alternation: str) -> str:
    """Build a character class of each alternative's first letter. As a lookahead, it quickly rejects most positions."""
    return f"[{''.join(sorted({word[0] for word in alternation.split('|')}))}]"


def content_flags(text: str, lower_text: str | None = None) -> dict[str, str]:
    """Return the predicates for the catalog's five content flags. Pass ``lower_text`` to reuse a lowercased value."""
    lower_text = lower_text or f"lower({text})"
    amount_pattern = rf"\d ?(?:{CURRENCY_WORDS})\b|\b(?:{CURRENCY_WORDS}) ?\d"
    is_short = f"octet_length({text}) <= {max(map(len, DEFAULT_VALUES))}"
    has_currency_symbol = " OR ".join(
        f"contains({text}, {literal(symbol)})" for symbol in CURRENCY_SYMBOLS
    )
    has_currency_word = matches(
        lower_text, f"(?={_first_letter_class(CURRENCY_WORDS)})(?:{CURRENCY_WORDS})"
    )
    has_email = f"contains({text}, '@') AND {matches(text, EMAIL_FLAG_PATTERN.replace(r'\b', _WORD_BOUNDARY))}"
    has_long_number = f"octet_length({text}) >= 10 AND {contains_pattern(text, _NUMBER_SUFFIX_PATTERN)}"
    has_phone_or_ssn = f"{has_long_number} AND ({contains_pattern(text, PHONE_FLAG_PATTERN)} OR {contains_pattern(text, SSN_FLAG_PATTERN)})"
    return {
        "is_default": f"({is_short} AND {is_in(lower_text, DEFAULT_VALUES)})",
        "is_sensitive": f"(({has_email}) OR ({has_phone_or_ssn}))",
        "is_encrypted": full_match(text, ENCODED_FLAG_PATTERN),
        "is_currency": f"({has_currency_symbol} OR ({has_currency_word} AND {contains_pattern(lower_text, amount_pattern)}))",
        "is_measurement": matches(
            lower_text,
            f"(?={_first_letter_class(UNITS)})(?<!{_WORD_CHAR})(?:{UNITS})(?!{_WORD_CHAR})",
        ),
    }


def sensitive_tests(text: str) -> dict[str, str]:
    """Return the three predicates of the sensitive data check, keyed by metric name."""
    return {
        "email_rows": f"(contains({text}, '@') AND {matches(text, EMAIL_CHECK_PATTERN)})",
        "card_rows": f"(octet_length({text}) >= 16 AND {contains_pattern(text, CARD_CHECK_PATTERN)})",
        "phone_rows": f"(octet_length({text}) >= 10 AND {contains_pattern(text, PHONE_CHECK_PATTERN)})",
    }


def encrypted_tests(text: str) -> dict[str, str]:
    """Return the two predicates of the encrypted data check, keyed by metric name. Hex strings match both."""
    return {
        "hex_rows": f"(octet_length({text}) >= 32 AND {full_match(text, HEX_CHECK_PATTERN)})",
        "base64_rows": f"(octet_length({text}) >= 32 AND {full_match(text, BASE64_CHECK_PATTERN)})",
    }
