"""Tests that streaming results are unaffected by micro-batch boundaries or by replaying a batch after a crash."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rxassay.jobs import JOBS
from rxassay.operators.skew import last_per_key
from rxassay.sources.tables import create_local_df
from rxassay.streaming.upserts import UpsertTable
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, get_reference_impl, collect_rows, settings

SOURCE_TABLE_BY_JOB = {
    "stream_file_checks": "landing_files",
    "stream_page_records": "site_pages",
    "stream_stock_repair": "stock_lots",
    "stream_receipt_quarantine": "till_receipts",
    "stream_daily_quality": "encounters",
    "stream_first_prescriptions": "prescriptions",
    "stream_encounter_upsert": "encounters",
    "stream_rule_edits": "rule_edits",
}


@pytest.mark.parametrize("job, feed", SOURCE_TABLE_BY_JOB.items())
def test_restarted_stream_does_not_lose_or_duplicate_rows(
    spark, cases, schemas, tmp_path, job, feed
):
    data = cases["odd"]
    static_tables = ("file_rules", "table_rules", "drug_dictionary")
    write_tables(
        tmp_path,
        {name: schemas[name] for name in static_tables},
        {name: data[name] for name in static_tables},
    )
    (tmp_path / f"{feed}.parquet").mkdir()

    def write_parts_and_run(*part_ids):
        for part_id in part_ids:
            pq.write_table(
                pa.Table.from_pylist(data[feed][part_id::3], schemas[feed]),
                tmp_path / f"{feed}.parquet/{part_id}.parquet",
            )
        with settings(spark, {"spark.rxassay.batchBytes": "1"}):
            return JOBS[job](spark, str(tmp_path), str(tmp_path / "output"))

    write_parts_and_run(2, 0)
    # Delete the second batch's commit log entry to simulate a crash right after that batch was written.
    (commits_dir,) = tmp_path.glob("output/streams/*/progress/commits")
    assert (commits_dir / "1").exists()
    for commit_file in (*commits_dir.glob("1*"), *commits_dir.glob(".1*")):
        commit_file.unlink()
    assert_same_rows(
        collect_rows(write_parts_and_run(1)), get_reference_impl(job)(data)
    )


def test_upsert_table_keeps_one_row_per_key_and_writes_incrementally(spark, tmp_path):
    schema = create_local_df(spark, [], "key string, version int").schema
    table = UpsertTable(
        spark,
        str(tmp_path),
        schema,
        ["key"],
        lambda df: last_per_key(df, ["key"], "version"),
    )
    batches, latest_versions = [
        [("a", 1), (None, 5)],
        [("a", 3), ("b", 1)],
        [("a", 2), (None, 6)],
        [],
        [("c", 1)],
    ], {}
    for batch_id, rows in enumerate(batches, start=1):
        table.add(create_local_df(spark, rows, schema), f"{batch_id:03d}")
        latest_versions |= {
            key: max(version, latest_versions.get(key, 0)) for key, version in rows
        }
        assert_same_rows(collect_rows(table.read()), latest_versions.items())
        rows_written = sum(
            pq.read_metadata(part).num_rows for part in tmp_path.rglob("*.parquet")
        )
        assert rows_written == sum(map(len, batches[:batch_id]))
    table.compact()
    assert_same_rows(
        collect_rows(spark.read.parquet(*table.folders())), latest_versions.items()
    )
