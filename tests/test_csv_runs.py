"""Tests that the fast paths for parsing, formatting and sorting large CSV files match the reference behaviour."""

import random

from pyspark.sql.functions import expr, udf

from rxassay.operators.skew import sort_by_numeric_column
from rxassay.sources import csv_splits
from rxassay.sources.csv_files import format_csv_line, format_csv_lines
from rxassay.sources.splits import list_file
from rxassay.sources.tables import create_local_df
from tests.brute_force.sheets import read_csv


def test_well_formed_run_uses_columnar_fast_path(spark, tmp_path):
    (tmp_path / "stock.csv").write_bytes(b'a,"b,c"\n1,"x\r""y"\r\n\nNA,\xe9')
    run = (
        csv_splits.decode_in_splits(list_file(spark, f"{tmp_path}/stock.csv"), 1)
        .orderBy("run_no")
        .collect()[-1]
    )
    assert (run.header, run.records, run.by_column) == (
        ["a", "b,c"],
        [],
        [["1", None], ['x\r"y', "é"]],
    )


def test_arrow_parser_matches_reference_or_falls_back_to_regex():
    rng, num_parsed = random.Random(0), 0
    tokens = [
        b"a",
        b" ",
        b"NA",
        b",",
        b",",
        b'"',
        b'""',
        b"\n",
        b"\r\n",
        b"\r",
        b"\0",
        b"\xe9",
        b"\xef\xbb\xbf",
        b"\\",
    ]
    for _ in range(20_000):
        header = rng.choice([b"a\n", b'""\n', b"a,b\r\n", b'"a,\n"x",b"\n', b",,\n"])
        content = b"".join([header, *rng.choices(tokens, k=rng.randint(0, 9))])
        if csv_splits._BALANCED_QUOTES_RE.fullmatch(content):
            if columns := csv_splits._parse_columns_with_arrow(
                content, header, csv_splits._is_utf8(content)
            ):
                num_parsed += 1
                assert (
                    list(map(list, zip(*columns[0].as_py())))
                    == read_csv(content).records
                ), content
    assert num_parsed > 2_000


def test_columnar_formatting_matches_row_formatting(spark):
    blocks = [
        [[None, "", "a"]],
        [["a", "b", None], ['"', "\r", None], ["\ufeff", "", None], [",", "\n", None]],
    ]
    df = create_local_df(
        spark, [(cells,) for cells in blocks], "cells array<array<string>>"
    )
    records_expr = (
        "transform(array(0, 1, 2), row -> transform(cells, part -> part[row]))"
    )
    expected_expr = f"transform({records_expr}, fields -> {format_csv_line('fields')})"
    assert all(
        row[0] == row[1]
        for row in df.selectExpr(
            format_csv_lines("cells", "array(0, 1, 2)"), expected_expr
        ).collect()
    )


def test_sort_evaluates_each_row_once(spark):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda _: call_count.add(1), "string")
    df = spark.range(200).select(
        expr("nullif(id * 7 % 200, 0) AS place"), counting_udf("id").alias("text")
    )
    assert [row.place for row in sort_by_numeric_column(df, "place", 3).collect()] == [
        None,
        *range(1, 200),
    ]
    assert call_count.value == 200
