"""Tests that reading or writing a file in splits gives the same result as processing it in a single task."""

import json
import random

import pytest
from rxassay.sources import folders
from rxassay.sources.folders import list_folder, list_folder_from_manifest, write_folder
from rxassay.sources.sheets import Sheets
from rxassay.sources.tables import load, create_local_df
from tests.brute_force.sheets import read_csv
from tests.odd_tables import EDGE_CASE_CSV_FILES
from tests.support import assert_sheets_equal, settings, write_files

SPLIT_BYTES_KEY = "spark.rxassay.splitBytes"
LATE_TYPE_CHANGE_CSVS = [
    "a,b,c,d\n" + "1,1,true,1\n" * 5 + "2.5,x,maybe,12345678901234567890\n",
    "day first,month first,with gap\n31-12-2025,01-06-2025,2025-01-01\n01-06-2025,31-12-2025,\n",
]


def test_parsing_and_type_inference_are_independent_of_split_boundaries(
    spark, tmp_path
):
    rng = random.Random(0)
    tokens = [
        b"a",
        b"1",
        b"NA",
        b",",
        b'"',
        b'""',
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        "é😀".encode(),
        b"\xef\xbb\xbf",
    ]
    prefixes = [
        b"",
        b"a,b,c,d\n",
        b'\xef\xbb\xbf"a\n",b,c\r\n',
        b"\n\r\n\n\n\n\na,b,c\n",
    ]
    contents = [
        b"".join(
            [
                rng.choice(prefixes),
                *rng.choices(tokens, k=rng.randint(0, 14)),
                rng.choice([b"", b"", b"\xe9"]),
            ]
        )
        for _ in range(600)
    ]
    contents += [*EDGE_CASE_CSV_FILES.values(), *map(str.encode, LATE_TYPE_CHANGE_CSVS)]
    contents_by_path = {f"{i}.csv": content for i, content in enumerate(contents)}
    write_files(tmp_path, contents_by_path)
    with settings(spark, {SPLIT_BYTES_KEY: "5"}):
        sheets = Sheets.read(list_folder(spark, str(tmp_path)))
    assert_sheets_equal(
        sheets, {path: read_csv(content) for path, content in contents_by_path.items()}
    )


@pytest.mark.parametrize("is_mounted", [True, False])
def test_large_file_round_trips_in_chunks(spark, tmp_path, monkeypatch, is_mounted):
    monkeypatch.setattr(folders, "is_mounted", lambda *_: is_mounted)
    lines = [b"n,note\n", *(b'%d,"a\nb"\n' % i for i in range(500))]
    rows = [("a/big.csv", i, line, False) for i, line in enumerate(lines)] + [
        ("small.csv", 0, b"x\n1\n", True)
    ]
    chunks_df = create_local_df(
        spark, rows, "file_path string, piece_no int, content binary, is_whole boolean"
    ).repartition(5)
    with settings(spark, {SPLIT_BYTES_KEY: "30"}):
        write_folder(chunks_df, f"{tmp_path}/zone", has_large_files=True)
        sheets = Sheets.read(list_folder_from_manifest(spark, f"{tmp_path}/zone"))
    output_path = tmp_path / "zone/a/big.csv"
    part_files = [output_path] if is_mounted else sorted(output_path.iterdir())
    assert b"".join(part.read_bytes() for part in part_files) == b"".join(lines)
    assert_sheets_equal(
        sheets,
        {"a/big.csv": read_csv(b"".join(lines)), "small.csv": read_csv(b"x\n1\n")},
    )
    assert sheets.blocks.where("size(columns[0].cells) > 5").isEmpty()
