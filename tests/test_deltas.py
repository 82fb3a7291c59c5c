"""Tests that upsert tables keep write amplification low and reads cheap as they grow."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rxassay.operators.skew import last_per_key
from rxassay.sources.tables import create_local_df
from rxassay.streaming.upserts import UpsertTable
from tests.support import assert_same_rows, get_query_plan, collect_rows, settings


def count_rows_on_disk(table_dir):
    return sum(
        pq.read_metadata(path).num_rows for path in Path(table_dir).rglob("*.parquet")
    )


def make_keyed_table(spark, table_dir):
    schema = create_local_df(spark, [], "key string, version int").schema
    return UpsertTable(
        spark,
        str(table_dir),
        schema,
        ["key"],
        lambda df: last_per_key(df, ["key"], "version"),
    )


def test_small_batch_writes_only_delta_and_read_shuffles_only_matching_keys(
    spark, tmp_path
):
    table = make_keyed_table(spark, tmp_path)
    table.add(spark.range(100_000).selectExpr("string(id) AS key", "1 AS version"))
    table.add(
        spark.range(99_950, 100_050).selectExpr("string(id) AS key", "2 AS version")
    )
    assert count_rows_on_disk(tmp_path) == 100_100
    assert sorted(collect_rows(table.read().groupBy("version").count())) == [
        (1, 99_950),
        (2, 100),
    ]
    assert "BroadcastHashJoin LeftAnti" in get_query_plan(table.read())


def test_buckets_are_compacted_incrementally_and_split_as_they_grow(spark, tmp_path):
    rng = random.Random(0)
    table = make_keyed_table(spark, tmp_path)
    latest_versions = {}
    manifests = []
    with settings(spark, {"spark.rxassay.folderRows": "100"}):
        for batch_size in (600, 10, 0, 10, 70, 400, 5):
            rows = [
                (rng.choice([None, *map(str, range(1_500))]), rng.randrange(10**6))
                for _ in range(batch_size)
            ]
            count_before = count_rows_on_disk(tmp_path)
            table.add(create_local_df(spark, rows, table.schema))
            assert count_rows_on_disk(tmp_path) - count_before <= 9 * batch_size + 200
            for key, version in rows:
                latest_versions[key] = max(version, latest_versions.get(key, 0))
            with settings(
                spark, {"spark.rxassay.broadcastBytes": str(rng.choice([0, 1 << 20]))}
            ):
                assert_same_rows(collect_rows(table.read()), latest_versions.items())
            manifests.append(table.manifest())
        table.compact()
    assert any(manifest["folding"] for manifest in manifests) and len(
        manifests[-1]["buckets"]
    ) > len(manifests[1]["buckets"])
    assert max(bucket["rows"] for bucket in table.manifest()["buckets"]) <= 140
    assert_same_rows(
        collect_rows(spark.read.parquet(*table.folders())), latest_versions.items()
    )
