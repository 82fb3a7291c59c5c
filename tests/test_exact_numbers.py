"""Test that numbers beyond double precision are handled consistently by cataloging, profiling and repair."""

import math
import random
from decimal import Decimal

import pytest

from rxassay.functions.decimals import (
    canonicalize_number,
    exceeds_double_precision,
    sort_key,
)
from rxassay.sources.tables import load, create_local_df
from tests.support import collect_rows

LONG_ID = 2 * 10**19
COLUMNS = {
    "Serial": [LONG_ID + offset for offset in (1, 2, 3, 4, 3000)],
    "Scan ID": [10**45 + offset for offset in (5, 1, 4, 2, 3)],
    "Key": [-(2**53) - offset for offset in range(5)],
    "Dose": ["0.1", "0.10000000000000000000", "1e-1", "0.10000000000000000001", ".2"],
}


def test_canonical_form_and_sort_key_match_exact_value(spark):
    rng = random.Random(0)

    def random_digits():
        return "".join(rng.choices("0000199", k=rng.choice([0, 1, 1, 2, 3, 22])))

    def random_number():
        mantissa = rng.choice(
            [
                f"{random_digits()}0",
                f"{random_digits()}1",
                f"{random_digits()}0.{random_digits()}",
                f"{random_digits()}.{random_digits()}5",
            ]
        )
        return (
            rng.choice(["", "", "-", " +"])
            + mantissa
            + rng.choice(["", "", "", " ", "e1", "E-02", "e+23", "e-410"])
        )

    texts = [random_number() for _ in range(3_000)] + [
        "1e999",
        "-0",
        "0e999999",
        "1e-501",
        "0." + "0" * 500 + "1",
        "9" * 400,
    ]
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    rows = collect_rows(
        df.selectExpr(
            "text",
            canonicalize_number("text"),
            sort_key("text"),
            exceeds_double_precision("text"),
        )
    )
    forms_by_value = {}
    for text, canonical, key, exceeds_precision in rows:
        assert (
            canonical is None
            if math.isinf(float(text))
            else Decimal(canonical) == Decimal(text)
        )
        assert forms_by_value.setdefault(Decimal(text), (canonical, key)) == (
            canonical,
            key,
        )
        assert exceeds_precision or Decimal(repr(float(text))) == Decimal(text)
    assert sorted(forms_by_value, key=lambda value: forms_by_value[value][1]) == sorted(
        forms_by_value
    )
