"""Tests that workbooks of any size are read in bounded blocks and that failures are isolated per workbook."""

import io
import zipfile
from datetime import datetime

from rxassay.jobs import JOBS
from rxassay.operators.intake import file_cells
from rxassay.sources.outputs import read_table
from rxassay.sources.sheets import Sheets
from rxassay.sources.tables import create_local_df
from rxassay.sources.workbooks import (
    densify_blocks,
    explode_non_null_cells,
    get_sheet_dimensions,
    read_sparse_blocks,
)
from tests.brute_force import files
from tests.brute_force.sheets import read_workbook
from tests.brute_force.values import InMemoryTables
from tests.odd_tables import build_workbook, write_tables
from tests.support import assert_same_rows, assert_sheets_equal, collect_rows, settings

SAMPLE_TIMESTAMP = datetime(2024, 2, 29, 8, 30)


def patch_workbook_xml(content, *replacements):
    """Return a copy of the workbook with each (old, new) replacement applied to its XML."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(content)) as source, zipfile.ZipFile(
        buffer, "w"
    ) as target:
        for name in source.namelist():
            text = source.read(name).decode()
            for old, new in replacements:
                text = text.replace(old, new)
            target.writestr(name, text)
    return buffer.getvalue()


MAX_DIMENSIONS_WORKBOOK = patch_workbook_xml(
    build_workbook([["x"], ["x"]]),
    ('"A1"', '"XFD1"'),
    ('"A2"', '"A1048576"'),
    ('r="2"', 'r="1048576"'),
)


def make_files_df(spark, contents):
    rows = [(path, None, content) for path, content in contents.items()]
    return create_local_df(
        spark, rows, "file_path string, modified_at timestamp_ntz, file_bytes binary"
    )


def test_max_dimensions_sheet_is_measured_and_read_sparsely(spark):
    blocks_df = read_sparse_blocks(
        make_files_df(spark, {"vast.xlsx": MAX_DIMENSIONS_WORKBOOK})
    )
    assert collect_rows(get_sheet_dimensions(blocks_df)) == [
        ("vast.xlsx", None, 1_048_575, 16_384, 1)
    ]
    assert collect_rows(explode_non_null_cells(blocks_df)) == [
        ("vast.xlsx", 1_048_575, 1, "x")
    ]
    assert collect_rows(densify_blocks(blocks_df).select("error")) == [
        ("17179852799 empty cells exceed spark.rxassay.emptyCells",)
    ]


def test_long_sheet_is_read_in_blocks_with_types_inferred_across_blocks(spark):
    header = ["Count", "Late float", "When", "Late date", "Text date", None, "Sparse"]
    records = [
        [
            *(i, i + 0.5 * (i > 300)),
            *(
                SAMPLE_TIMESTAMP,
                SAMPLE_TIMESTAMP if i > 250 else None,
                SAMPLE_TIMESTAMP if i else "2024-01-01",
            ),
            *(None, i % 90 or "x"),
        ]
        for i in range(350)
    ]
    sparse_rows = [["a", "b"], [1], *[[]] * 320, [None, 2]]
    contents = {
        "long.xlsx": build_workbook([header, *records]),
        "gaps.xlsx": build_workbook(sparse_rows),
    }
    expected = {path: read_workbook(content) for path, content in contents.items()}
    contents["damaged late.xlsx"] = patch_workbook_xml(
        contents["long.xlsx"], ("<v>349</v>", "<v>349</x>")
    )
    with settings(spark, {"spark.rxassay.taskRows": "200"}):
        files_df = make_files_df(spark, contents)
        blocks_df = read_sparse_blocks(files_df)
        assert blocks_df.where("size > 100").isEmpty()
        assert_sheets_equal(
            Sheets.read(files_df, workbooks=True),
            expected | {"damaged late.xlsx": None},
        )
    cells_df = (
        file_cells(densify_blocks(blocks_df))
        .where("cell_text IS NOT NULL")
        .drop("column_name")
    )
    assert_same_rows(
        collect_rows(cells_df), collect_rows(explode_non_null_cells(blocks_df))
    )


def test_corrupt_and_oversized_workbooks_do_not_block_curation(
    spark, schemas, tmp_path
):
    records = [
        [1, "Zorbatx", SAMPLE_TIMESTAMP, 5],
        [],
        [1, "Velo", None, 5],
        [2, "Velo", "junk", 5],
    ]
    records += [[3, None, None, 5], [4, None, None, 90]]
    stock_workbook = build_workbook(
        [["Item ID", "Product Name", "Expiry Date", "Quantity"], *records]
    )
    contents = {"A/Stock.xlsx": stock_workbook, "B/Stock.xlsx": stock_workbook[:99]}
    contents |= dict.fromkeys(("C/Stock.xlsx", "vast.xlsx"), MAX_DIMENSIONS_WORKBOOK)
    tables = {
        "landing_files": [
            {"file_path": path, "file_bytes": content}
            for path, content in contents.items()
        ],
        "file_rules": [
            {
                "rule_id": 1,
                "file_name": "stock",
                "column_name": "Item ID",
                "is_unique": "Yes",
            }
        ],
        "drug_dictionary": [{"entry_no": 1, "drug_name": "Zorbatex"}],
    }
    write_tables(tmp_path, schemas, tables)
    result = collect_rows(JOBS["curate_workbooks"](spark, str(tmp_path), str(tmp_path)))
    reference_data = InMemoryTables(
        write_tables(
            tmp_path, schemas, tables | {"landing_files": tables["landing_files"][:2]}
        )
    )
    oversized_stats = (1_048_575, 16_384, 1, *[None] * 4)
    assert_same_rows(
        result,
        [
            *files.curate_workbooks(reference_data),
            ("C/Stock.xlsx", "failed", *oversized_stats),
            ("vast.xlsx", "no_rules", *oversized_stats),
        ],
    )
    assert (tmp_path / "workbooks/curated/files/v000001/A/Stock.csv").read_text() == (
        "Item ID,Product Name,Expiry Date,Quantity\n1,Zorbatex,02/29/2024,5\n,,,\n2,Velo,junk,5\n3,,,5\n4,,,5\n"
    )
    assert dict(
        collect_rows(read_table(spark, f"{tmp_path}/workbooks/failed"))
    ).keys() == {"B/Stock.xlsx", "C/Stock.xlsx"}
