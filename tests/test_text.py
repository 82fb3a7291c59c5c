"""Tests for whitespace handling and the fast prefilters that run before the content regexes."""

from rxassay.functions.content import CURRENCY_SYMBOLS, content_flags
from rxassay.functions.sql import matches, project
from rxassay.functions.text import SPACE, strip
from rxassay.sources.tables import create_local_df


def evaluate_expression(spark, expression, texts):
    return dict(
        project(
            create_local_df(spark, [(text,) for text in texts], "text string"),
            "text",
            expression,
        ).collect()
    )


def test_strip_removes_exactly_unicode_whitespace(spark):
    characters_df = create_local_df(
        spark, [(chr(code_point),) for code_point in range(0x3100)], "text string"
    )
    assert (
        characters_df.where(
            f"({strip('text')} = '') != {matches('text', SPACE)}"
        ).collect()
        == []
    )


def test_strip_preserves_inner_whitespace(spark):
    expected = {
        "\u00a0\t é \u2003😀\r\n": "é \u2003😀",
        "": "",
        " \u3000": "",
        None: None,
    }
    assert evaluate_expression(spark, strip("text"), expected) == expected


def test_all_phone_and_ssn_formats_are_flagged_as_sensitive(spark):
    # These numbers are synthetic test data.
    pii_values = [
        "(555) 010-0199",
        "555.010.0199",
        "5550100199",
        "555\u00a0010\u00a00199",
        "000-12-3456",
        "٥٥٥٠١٠٠١٩٩",
    ]
    expected = dict.fromkeys(pii_values, True) | dict.fromkeys(
        ["2024-01-31", "31-01-2024", "ORD-123456"], False
    )
    assert (
        evaluate_expression(spark, content_flags("text")["is_sensitive"], expected)
        == expected
    )


def test_all_currency_symbols_are_flagged_as_currency(spark):
    expected = {f"5{symbol}": True for symbol in CURRENCY_SYMBOLS} | {
        "5 EUR": True,
        "5¢": False,
        "Europe": False,
    }
    assert (
        evaluate_expression(spark, content_flags("text")["is_currency"], expected)
        == expected
    )
