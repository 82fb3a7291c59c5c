"""Tests that typed tables preserve their schema and numeric precision from CSV scan through repair."""

import random
from decimal import Decimal

import pytest
from rxassay.operators.repair import TableRepair, cap_outliers, compute_table_fences
from rxassay.operators.table_catalog import profile_key_columns
from rxassay.sources.tables import load, create_local_df
from tests.brute_force.values import capped_at_scale
from tests.support import get_query_plan, collect_rows, settings

LONG_ID = 2 * 10**19
# Column name -> (raw cell values, expected inferred type, function that converts a cell to that type).
CSV_COLUMNS = {
    "Serial": (
        [str(LONG_ID + offset) for offset in (1, 2, 3, 4, 3000)],
        "decimal(38,0)",
        Decimal,
    ),
    "Key": ([str(2**53 + offset) for offset in range(5)], "bigint", int),
    "Holed": (
        [*(str(-(2**53) - offset) for offset in range(4)), ""],
        "decimal(38,0)",
        Decimal,
    ),
    "Dose": (
        ["0.1", "1e-1", " +0.10000000000000000001", "0e99", ".2"],
        "decimal(38,20)",
        Decimal,
    ),
    "Ratio": (
        [repr(0.1 + 0.2), repr(1 / 3), "1e30", "-0.0", "2.5e-30"],
        "double",
        float,
    ),
    "Scan ID": ([str(10**45 + offset) for offset in range(5)], "string", str),
    "Vast": (["1e999", "2e999", "1", "2", "3"], "string", str),
}


def collect_columns(df):
    return list(map(list, zip(*sorted(collect_rows(df)))))[1:]


@pytest.mark.parametrize(
    "size, limits", [(42, {}), (2_500, {"spark.rxassay.taskRows": "500"})]
)
def test_capping_exact_numeric_types_matches_decimal_arithmetic(spark, size, limits):
    rng = random.Random(size)

    def sample_heavy_tailed():
        return rng.choice([-1, 1]) * min(int(5 * rng.paretovariate(1)), 10**6)

    samplers_by_type = {
        "tinyint": lambda: rng.randint(-128, 127),
        "smallint": lambda: None,
        "int": lambda: rng.choice([None, sample_heavy_tailed()]),
        "bigint": lambda: 2**62 + sample_heavy_tailed(),
        "decimal(9,2)": lambda: Decimal(f"{sample_heavy_tailed()}e-2"),
        "decimal(38,0)": lambda: Decimal(10**38 - abs(sample_heavy_tailed())),
        "decimal(38,7)": lambda: Decimal(f"{sample_heavy_tailed() - 10**30}e-7"),
    }
    columns = [
        [sampler() for _ in range(size)] for sampler in samplers_by_type.values()
    ]
    schema = ", ".join(
        [
            "row_no int",
            *(f"`a.{i}` {data_type}" for i, data_type in enumerate(samplers_by_type)),
        ]
    )
    df = create_local_df(spark, list(zip(range(size), *columns)), schema)
    with settings(spark, limits):
        capped_df = cap_outliers(
            df, compute_table_fences({"all": df.drop("row_no")}, keep_types=True)["all"]
        )
    scales = [getattr(field.dataType, "scale", 0) for field in df.schema[1:]]
    assert (
        collect_columns(capped_df)
        == list(map(capped_at_scale, columns, scales))
        != columns
    )
    assert capped_df.dtypes == df.dtypes and "Exchange" not in get_query_plan(capped_df)


def test_fences_round_outward_when_no_integer_lies_between_them(spark):
    df = create_local_df(spark, [(1,), (2,)], "count int")
    assert compute_table_fences({"pair": df}, lower=0, upper=0, keep_types=True) == {
        "pair": {"count": (1, 2)}
    }
