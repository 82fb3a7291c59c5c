"""Tests for reading folders, manually maintained files and large CSV files, and for the CLI that uses these readers."""

import json
import os
import random
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

import rxassay
from rxassay.cli import main
from rxassay.jobs import JOBS
from rxassay.sources import scratch
from rxassay.sources.folders import read_folder
from rxassay.sources.outputs import read_table
from tests.brute_force.sheets import read_csv
from tests.odd_tables import build_workbook
from tests.support import assert_same_rows, collect_rows, write_files

REGISTRY = [
    ["Source Name", "Source ID", "Source Type", "File Type"],
    ["North Rx", 4, "File", None],
]


def test_read_folder_returns_one_row_per_file(spark, tmp_path):
    contents = {
        "top.csv": b"a",
        "Süd/old/100% b+c.csv": b"\xff",
        "_b.csv": b"b",
        ".hidden/empty.csv": b"",
    }
    write_files(tmp_path / "raw zone", contents)
    assert_same_rows(
        collect_rows(read_folder(spark, f"{tmp_path}/raw zone/").drop("modified_at")),
        contents.items(),
    )


def test_cli_curates_single_file(spark, tmp_path):
    inputs = {
        "Stock.csv": b'Product Name,Note\nZorbatx,"two\nlines"\nZorbatex,again\n',
        "rules.csv": b"File Name,Column Name,Is Unique\nStock,Product Name,Yes\n",
        "names.json": b'{"Drug Name": "Zorbatex"}',
    }
    write_files(tmp_path, inputs)
    options = {"catalog": "rules.csv", "dictionary": "names.json", "output": "out"}
    main(
        [
            "file",
            f"{tmp_path}/Stock.csv",
            *(f"--{option}={tmp_path}/{path}" for option, path in options.items()),
        ]
    )
    part_files = sorted(
        tmp_path.glob("out/curated/large_file/v000001/Stock.csv/part-*")
    )
    assert (
        "".join(part.read_text() for part in part_files)
        == 'Product Name,Note\nZorbatex,"two\nlines"\n'
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        scratch.get_checkpoint_dir(
            SimpleNamespace(
                conf={scratch.CHECKPOINT_DIR_KEY: "hdfs:///work/"},
                sparkContext=spark_context,
            )
        )
        == "hdfs:///work"
    )
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_cli_runs_quality_loop_on_plain_folders_in_fresh_process(spark, tmp_path):
    header = "Item ID,Product Name,Quantity,Expiry Date\n"
    stock_csv = (
        header
        + "1,Zorbatx,5,15-01-2026\n2,Velo,5,junk\n3,,5,\n4,Velo,5,2025-6-1\n5,Other,9,\n"
    )
    inputs = {
        "raw/North Rx/Stock.csv": stock_csv.encode(),
        "raw/North Rx/_b.csv": b"a\n1\n",
        "raw/North Rx/empty.csv": b"",
        "sources.xlsx": build_workbook(REGISTRY),
        "names.json": b'[{"Drug Name": "Zorbatex"}]',
    }
    write_files(tmp_path, inputs)
    paths = {
        "raw": "raw",
        "registry": "sources.xlsx",
        "dictionary": "names.json",
        "output": "my output",
    }
    # Only the driver can import the package, so this also verifies that executors do not need it installed.
    driver_script = f"import sys; sys.path.append({str(Path(rxassay.__file__).parents[1])!r}); import rxassay.__main__"
    cli_args = [f"--{option}={path}" for option, path in paths.items()]
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    subprocess.run(
        [sys.executable, "-c", driver_script, "loop", *cli_args],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=900,
    )
    assert (
        tmp_path / "my output/curated/files/v000001/North Rx/Stock.csv"
    ).read_text() == (
        header
        + "1,Zorbatex,5,01/15/2026\n2,Velo,5,junk\n3,,5,\n4,Velo,5,06/01/2025\n5,Other,5,\n"
    )
    assert sorted(
        collect_rows(
            read_table(spark, f"{tmp_path}/my output/results/run_quality_loop")
        )
    ) == [
        ("North Rx/Stock.csv", "ok", 5, 1, 9.3, 5, 1, 10.0),
        ("North Rx/_b.csv", "ok", 1, 0, 10.0, 1, 0, 10.0),
        ("North Rx/empty.csv", "no_rules", *[None] * 6),
    ]


def test_cli_lists_and_runs_jobs_by_name(spark, cases, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    main(
        [
            "run",
            "table_shapes",
            "--data",
            cases["small"].folder,
            "--output",
            str(tmp_path),
        ]
    )
    assert read_table(spark, f"{tmp_path}/results/table_shapes").count() == 5
