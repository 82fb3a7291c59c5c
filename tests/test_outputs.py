"""Tests for job outputs, including behavior on reruns and interrupted writes."""

import csv
import json
from pathlib import Path

import pytest

from rxassay.jobs import JOBS
from rxassay.plans.updates import read_state, update_zone
from rxassay.sources import outputs
from rxassay.sources.tables import load, create_local_df
from tests.brute_force import files, pages, tables
from tests.brute_force.sheets import read_csv
from tests.support import assert_same_rows, collect_rows, settings


@pytest.fixture
def data(cases):
    return cases["odd"]


@pytest.fixture
def run(spark, data, tmp_path):
    return lambda job, **options: JOBS[job](
        spark, data.folder, str(tmp_path), **options
    )


@pytest.fixture
def folder(spark, tmp_path):
    return lambda output: Path(
        outputs.get_current_version(spark, f"{tmp_path}/{output}").removeprefix("file:")
    )


@pytest.fixture
def table(spark, tmp_path):
    return lambda output: outputs.read_table(spark, f"{tmp_path}/{output}")


def read_output_lines(output_dir):
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().split("\n")[:-1]
    ]


def saved_rules(output_dir):
    rules = []
    for part in sorted(output_dir.glob("part-*")):
        with part.open(newline="") as stream:
            rules += csv.DictReader(stream)
    return rules


def test_failed_write_keeps_previous_version(spark, tmp_path, table):
    def write_then_fail(path):
        spark.range(2).write.parquet(path)
        raise InterruptedError

    outputs.replace_table(spark.range(1), f"{tmp_path}/numbers")
    with pytest.raises(InterruptedError):
        outputs.publish(spark, f"{tmp_path}/numbers", write_then_fail)
    assert table("numbers").count() == 1
    outputs.replace_table(spark.range(3), f"{tmp_path}/numbers")
    assert table("numbers").count() == 3


def test_output_dir_defaults_to_spark_config(spark, data, tmp_path, table):
    with settings(spark, {"spark.rxassay.outputDir": str(tmp_path)}):
        JOBS["read_csv_files"](spark, data.folder)
    assert not table("intake/unreadable_csv_files").isEmpty()


def test_unreadable_files_are_reported_with_errors(run, table):
    run("read_csv_files")
    run("read_workbooks")
    errors_by_file = {
        Path(path).stem: error
        for path, error in collect_rows(table("intake/unreadable_csv_files"))
    }
    assert errors_by_file == {
        **dict.fromkeys(("empty", "blank lines", "only a mark"), "no header"),
        **dict.fromkeys(("unclosed", "unclosed at the end"), "unclosed quote"),
        "too long": "record longer than the header",
    }
    assert dict(collect_rows(table("intake/unreadable_workbooks"))).keys() == {
        "Süd/cut off.xlsx",
        "Süd/headless.xlsx",
    }


def test_invalid_cells_are_nulled_and_raw_text_is_preserved(run, table):
    run("consolidate_stock_files")
    stock_rows = table("curated/consolidated_stock").collect()
    assert any(row.bad_cells for row in stock_rows)
    assert all(
        len(row.bad_text) == row.bad_cells
        and all(row[name] is None for name in row.bad_text)
        for row in stock_rows
    )


@pytest.mark.parametrize(
    "job, settled",
    [("refresh_catalog", {"kept", "retired"}), ("merge_dictionary", {"unchanged"})],
)
def test_merge_is_idempotent(run, job, settled):
    first_df, second_df = run(job), run(job)
    assert_same_rows(
        collect_rows(second_df.drop("action")), collect_rows(first_df.drop("action"))
    )
    assert {row.action for row in second_df.collect()} == settled


def test_lineage_job_writes_nodes_and_unregistered_folders(run, table, data):
    run("build_lineage_graph")
    assert_same_rows(collect_rows(table("lineage/nodes")), files.lineage_nodes(data))
    unregistered_sources = {
        file[1] for file in files.discover_files(data) if file[3] == "unregistered"
    }
    assert {
        row.source_name for row in table("lineage/unregistered_folders").collect()
    } == unregistered_sources


def test_incremental_update_reprocesses_only_on_content_rule_or_dictionary_change(
    spark, cases, tmp_path
):
    def run_update(contents, is_unique_in_b, drug_name):
        rows = [(f"{stem}.csv", None, content) for stem, content in contents.items()]
        files_df = create_local_df(
            spark,
            rows,
            "file_path string, modified_at timestamp_ntz, file_bytes binary",
        )
        rule_schema = (
            "rule_id bigint, file_name string, column_name string, is_unique string"
        )
        rule_df = create_local_df(spark, [(1, "b", "x", is_unique_in_b)], rule_schema)
        rules_df = load(spark, cases["empty"].folder, "file_rules").unionByName(
            rule_df, allowMissingColumns=True
        )
        dictionary_df = create_local_df(
            spark, [(1, drug_name)], "entry_no bigint, drug_name string"
        )
        result_df = update_zone(files_df, rules_df, dictionary_df, str(tmp_path))
        return {
            row.file_path[0]: (row.action, row.curated_rows)
            for row in result_df.collect()
        }

    initial_contents = dict.fromkeys("abc", b"x\n1\n1\n")
    updated_contents = initial_contents | {"c": b"x\n1\n", "d": b'"'}
    assert run_update(initial_contents, None, "Velo") == dict.fromkeys(
        "abc", ("new", 2)
    )
    assert run_update(updated_contents, "Yes", "Velo") == {
        "a": ("unchanged", 2),
        "b": ("changed", 1),
        "c": ("changed", 1),
        "d": ("new", None),
    }
    outcomes = dict(
        read_state(spark, str(tmp_path)).select("file_path", "outcome").collect()
    )
    assert (outcomes["a.csv"].curated_file, outcomes["d.csv"].error) == (
        "v000001/files/a.csv",
        "unclosed quote",
    )
    assert sorted(
        path.name for path in tmp_path.glob("updates/v000002/files/*.csv")
    ) == ["b.csv", "c.csv"]
    assert {
        action for action, _ in run_update(updated_contents, "Yes", "Zorbatex").values()
    } == {"changed"}


def test_every_row_is_either_passed_or_quarantined(run, table, data):
    quarantined_keys = {row[:2] for row in collect_rows(run("quarantine_bad_rows"))}
    for name in tables.DATASETS:
        output_df = table(f"screened/{name}")
        assert output_df.columns == [
            *data.arrow(name).column_names,
            "reasons",
            "verdict",
        ]
        expected_verdicts = [
            (
                row["row_no"],
                (
                    "quarantined"
                    if (name, row["row_no"]) in quarantined_keys
                    else "passed"
                ),
            )
            for row in data[name]
        ]
        assert_same_rows(
            collect_rows(output_df.select("row_no", "verdict")), expected_verdicts
        )


def test_rewriting_raw_report_does_not_affect_curated_report(run, folder, table):
    row_counts = {
        row.dataset: row.curated_rows for row in run("raw_vs_curated_scores").collect()
    }
    assert row_counts == {
        name: table(f"curated/tables/{name}").count() for name in tables.DATASETS
    }
    run("write_quality_report")
    assert (folder("table_reports/raw").name, folder("table_reports/curated").name) == (
        "v000002",
        "v000001",
    )
    assert (folder("table_reports/raw") / "dataset=patients").is_dir()
    annotated_df = table("table_reports/raw").where(
        "note IS NOT NULL AND run_time IS NOT NULL"
    )
    assert {row.section for row in annotated_df.collect()} == {"rules", "finding"}


def test_fill_missing_dates_preserves_other_columns(run, table, data):
    filled_df = run("fill_missing_dates").select("row_no", "encounter_date")
    output_df = table("dated/encounters")
    assert_same_rows(
        collect_rows(output_df.select(filled_df.columns)), collect_rows(filled_df)
    )
    assert_same_rows(
        collect_rows(output_df.drop("encounter_date")),
        collect_rows(data.arrow("encounters").drop_columns("encounter_date")),
    )
