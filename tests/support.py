"""Shared test helpers."""

import io
import math
from collections import Counter
from contextlib import contextmanager, redirect_stdout, suppress
from operator import itemgetter
from pathlib import Path

import pyarrow as pa

from tests.brute_force import files, pages, tables
from tests.brute_force.values import group_by

# Limits low enough to salt every join and split every group, exercising the large-scale code paths.
TINY_LIMITS = {
    "spark.rxassay.taskRows": "25",
    "spark.rxassay.blockRecords": "500",
    "spark.rxassay.broadcastBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_reference_impl(job_name):
    """Return the brute-force reference implementation of a job, or None if there is none."""
    return next(
        (
            getattr(module, job_name)
            for module in (files, pages, tables)
            if hasattr(module, job_name)
        ),
        None,
    )


def collect_rows(result):
    """Return the rows of a DataFrame or Arrow table as tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing floats with a small tolerance."""
    actual, expected = (
        Counter(
            tuple(tuple(x) if isinstance(x, list) else x for x in row) for row in rows
        )
        for rows in (actual, expected)
    )

    def to_sorted_rows(counts):
        return sorted(
            counts.elements(),
            key=lambda row: (
                repr([x for x in row if not isinstance(x, float)]),
                repr(row),
            ),
        )

    unexpected = to_sorted_rows(actual - expected)
    missing = to_sorted_rows(expected - actual)
    assert len(unexpected) == len(
        missing
    ), f"unexpected {unexpected[:3]}, lacking {missing[:3]}"
    mismatches = [
        pair
        for pair in zip(unexpected, missing)
        if len(pair[0]) != len(pair[1]) or not all(map(_values_match, *pair))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, as (actual, expected): {mismatches[:3]}"


def assert_sheets_equal(sheets, expected):
    """Assert that each path's stored blocks match the reference reader's output, or hold an error if that is None."""
    blocks = sorted(sheets.blocks.toArrow().to_pylist(), key=itemgetter("first_record"))
    blocks_by_path = group_by(blocks, itemgetter("file_path"))
    assert blocks_by_path.keys() == expected.keys()
    for path, sheet in expected.items():
        if sheet is None:
            assert [
                (bool(block["error"]), block["columns"])
                for block in blocks_by_path[path]
            ] == [(True, None)], path
            continue
        records = []
        for block in blocks_by_path[path]:
            columns = block["columns"]
            assert block["error"] is None, path
            assert (block["first_record"], block["total_rows"]) == (
                len(records) + 1,
                len(sheet.records),
            ), path
            assert [column["column_name"] for column in columns] == sheet.header, path
            assert [column["data_type"] for column in columns] == sheet.types, path
            for i in filter(sheet.is_numeric, range(len(columns))):
                assert columns[i]["previous"] == (
                    records[-1][i] if records else None
                ), path
            records += map(list, zip(*(column["cells"] for column in columns)))
        assert records == sheet.records, path


def write_files(root, contents):
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)


def get_checkpoint_file_sizes(spark):
    """Return the size of each file in the session's checkpoint directory. Spark may delete old files concurrently."""
    sizes = {}
    for directory, _, names in Path(spark.conf.get("spark.checkpoint.dir")).walk():
        with suppress(FileNotFoundError):
            sizes |= {
                directory / name: (directory / name).stat().st_size for name in names
            }
    return sizes


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
