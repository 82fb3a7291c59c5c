"""Strict number parsing, formatting and the rounding used in reports."""

from rxassay.functions.sql import let, literal, full_match, named_struct

INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
DECIMAL_PATTERN = r" *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)? *"

# Enough optional decimal places for the smallest double.
_PLAIN_FORMAT = "0.0" + "#" * 339


def finite_or_null(number: str) -> str:
    """Cast to double, mapping NaN and infinities to null and negative zero to zero."""
    return (
        f"if(abs(double({number})) < double('Infinity'), double({number}) + 0D, NULL)"
    )


def is_decimal(text: str) -> str:
    """Check whether the string is a decimal number. A plain cast would also accept ``1d`` and ``NaN``."""
    return full_match(text, DECIMAL_PATTERN)


def to_integer(text: str) -> str:
    """Parse the string as a 64-bit integer, or return null."""
    return f"if({full_match(text, INTEGER_PATTERN)}, try_cast({text} AS bigint), NULL)"


def to_number(text: str) -> str:
    """Parse the string as a finite double, or return null."""
    return (
        f"if({is_decimal(text)}, {finite_or_null(f'try_cast({text} AS double)')}, NULL)"
    )


def _mantissa_digits(text: str) -> str:
    return f"regexp_replace({text}, '[eE].*|[^0-9]', '')"


def _expand_decimal(text: str, max_zeros: str) -> str:
    """Split a decimal string into ``sign``, ``whole`` and ``fraction``, or return null if it needs too much padding."""
    exponent = f"coalesce(try_cast(regexp_extract({text}, '[eE]([+-]?[0-9]+)', 1) AS double), 0)"
    point_position = f"if(btrim(digits, '0') = '', 0, length(regexp_extract({text}, '^ *[+-]?([0-9]*)', 1)) + {exponent})"
    padded = "concat(repeat('0', int(-point)), digits, repeat('0', int(point) - length(digits)))"
    parts = named_struct(
        sign=f"CASE WHEN btrim(digits, '0') = '' THEN 0 WHEN startswith(ltrim({text}), '-') THEN -1 ELSE 1 END",
        whole=f"trim(LEADING '0' FROM left({padded}, int(point)))",
        fraction=f"trim(TRAILING '0' FROM substr({padded}, greatest(int(point), 0) + 1))",
    )
    return let(
        "digits",
        _mantissa_digits(text),
        let("point", point_position, f"if(abs(point) <= {max_zeros}, {parts}, NULL)"),
    )


def _increment_digits(digits: str) -> str:
    """Add one to a non-negative integer stored as a digit string."""
    incremented_head = "left(head, length(head) - 1), if(head = '', '1', translate(right(head, 1), '012345678', '123456789'))"
    incremented = (
        f"concat({incremented_head}, repeat('0', length({digits}) - length(head)))"
    )
    return let("head", f"trim(TRAILING '9' FROM {digits})", incremented)


def differ_by_one(previous: str, current: str) -> str:
    """Check whether ``current - previous`` is exactly 1 for two decimal strings. With doubles, 2.1 - 1.1 can't be trusted.

    Short numbers are subtracted as decimals, and all others are compared digit by digit. Zero padding can be capped
    by input length: if two numbers differ by 1, one is at least as long as the zeros implied by the other's exponent.
    """
    is_short = " AND ".join(
        f"length({text}) <= 18 AND NOT contains(lower({text}), 'e')"
        for text in (previous, current)
    )
    previous_decimal, current_decimal = (
        f"try_cast({text} AS decimal(37, 18))" for text in (previous, current)
    )
    complement = _increment_digits(
        "translate(pair[0].fraction, '0123456789', '9876543210')"
    )
    digit_comparison = f"""CASE
        WHEN pair[0].sign < 0 AND pair[1].sign > 0
            THEN pair[0].whole = '' AND pair[1].whole = '' AND pair[1].fraction = {complement}
        WHEN pair[0].sign > pair[1].sign OR pair[0].fraction != pair[1].fraction THEN false
        WHEN pair[0].sign < 0 THEN pair[0].whole = {_increment_digits('pair[1].whole')}
        ELSE pair[1].whole = {_increment_digits('pair[0].whole')}
    END"""
    pair = f"transform(array({previous}, {current}), text -> {_expand_decimal('text', f'length({previous} || {current})')})"
    return f"""CASE
        WHEN {previous} IS NULL OR {current} IS NULL THEN false
        WHEN {is_short} THEN {current_decimal} - {previous_decimal} <=> 1
        ELSE {let('pair', pair, digit_comparison)} <=> true
    END"""


def format_plain_decimal(number: str) -> str:
    """Format a double as its shortest decimal string, with at least one decimal place and no exponent."""
    text = f"string({number})"
    return f"if(contains({text}, 'E'), format_number({number}, {literal(_PLAIN_FORMAT)}), {text})"


def round_float_noise(number: str) -> str:
    """Round a computed double to 8 decimal places so that floating-point error does not affect comparisons."""
    return f"round({number}, 8)"


def round_half_even(number: str, scale: int = 2) -> str:
    """Round half to even after applying ``round_float_noise``."""
    return f"bround({round_float_noise(number)}, {scale})"


def unrounded_percent(count: str, total: str) -> str:
    """Return the unrounded percentage, or 0 if the total is zero or either input is null."""
    return f"coalesce(try_divide(100D * ({count}), {total}), 0D)"


def percent(count: str, total: str) -> str:
    """Return the percentage, rounded half to even to 2 decimal places."""
    return f"bround({unrounded_percent(count, total)}, 2)"
