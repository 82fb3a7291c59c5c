"""Exact decimal handling for numeric strings. Doubles only guarantee 15 significant digits, and IDs can be longer.

String inputs must be valid decimal numbers or null.
"""

from rxassay.functions.numbers import finite_or_null, format_plain_decimal
from rxassay.functions.sql import let, literal, matches

DOUBLE_DIGITS = 15
# Maximum precision of Spark's DecimalType.
DECIMAL_DIGITS = 38

# Matches numbers that are already canonical apart from trailing fractional zeros.
_NEAR_CANONICAL_PATTERN = (
    r"\A(-?[1-9][0-9]{0,99}+(?:\.[0-9]*[1-9])?|-?0\.[0-9]{0,99}[1-9]|0(?!0))\.?0*\z"
)
# Numbers with more leading fractional zeros than this use exponent notation.
_MAX_ZEROS = 400
_MAX_EXPONENT = 10**18


def _mantissa_digits(text: str) -> str:
    return f"regexp_replace({text}, '[eE].*|[^0-9]', '')"


def _with_decimal_parts(text: str, body: str) -> str:
    """Evaluate ``body`` with ``parts`` bound so that the absolute value is ``0.<parts.digits> * 10^parts.point``."""
    exponent_text = f"regexp_extract(concat({text}, 'e0'), '[eE]([+-]?[0-9]+)')"
    exponent = (
        f"coalesce(bigint(try_cast({exponent_text} AS decimal(18))), -{_MAX_EXPONENT})"
    )
    leading_zeros = f"length(regexp_extract({_mantissa_digits(text)}, '^(0*)'))"
    point_position = f"length(regexp_extract({text}, '^ *[+-]?([0-9]*)')) - {leading_zeros} + {exponent}"
    return let(
        "parts",
        f"struct(btrim({_mantissa_digits(text)}, '0') AS digits, {point_position} AS point)",
        body,
    )


def _is_negative(text: str) -> str:
    return f"startswith(ltrim({text}), '-')"


def canonicalize_number(text: str) -> str:
    """Return the shortest plain decimal form, so equal values give equal strings. Null if it overflows a double."""
    magnitude = f"""CASE
        WHEN parts.point < -{_MAX_ZEROS} THEN concat('0.', parts.digits, 'e', string(parts.point))
        WHEN parts.point <= 0 THEN concat('0.', repeat('0', int(-parts.point)), parts.digits)
        WHEN parts.point >= length(parts.digits) THEN rpad(parts.digits, int(parts.point), '0')
        ELSE overlay(parts.digits, '.', int(parts.point) + 1, 0)
    END"""
    canonical = _with_decimal_parts(
        text,
        f"if(parts.digits = '', '0', concat(if({_is_negative(text)}, '-', ''), {magnitude}))",
    )
    return f"""CASE
        WHEN {matches(text, _NEAR_CANONICAL_PATTERN)}
            THEN if(contains({text}, '.'), regexp_extract({text}, {literal(_NEAR_CANONICAL_PATTERN)}), {text})
        WHEN {finite_or_null(f'try_cast({text} AS double)')} IS NOT NULL THEN {canonical}
    END"""


def format_canonical_double(number: str) -> str:
    """Format a double in the same form as ``canonicalize_number``."""
    return f"regexp_replace({format_plain_decimal(f'({number} + 0D)')}, '[.]0$', '')"


def exceeds_double_precision(text: str) -> str:
    """Check whether the number has too many digits, or is too large or small, to be represented safely as a double."""
    prefilter = f"octet_length({text}) > {DOUBLE_DIGITS} OR contains({text}, 'e') OR contains({text}, 'E')"
    in_safe_range = (
        f"abs(try_cast({text} AS double)) BETWEEN 1e-300 AND 1e{DOUBLE_DIGITS}"
    )
    return f"(({prefilter}) AND length(btrim({_mantissa_digits(text)}, '0')) > if({in_safe_range}, {DOUBLE_DIGITS}, 0))"


def sort_key(text: str) -> str:
    """Return a string key whose lexicographic order matches the exact numeric order."""
    magnitude = f"concat(lpad(string(parts.point + {2 * _MAX_EXPONENT}), 19, '0'), parts.digits)"
    key = f"""CASE
        WHEN parts.digits = '' THEN '1'
        WHEN {_is_negative(text)} THEN concat('0', translate({magnitude}, '0123456789', '9876543210'), '~')
        ELSE concat('2', {magnitude})
    END"""
    return _with_decimal_parts(text, key)
