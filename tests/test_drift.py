"""Test that drift is computed in tasks of bounded size."""

from pyspark.sql.functions import spark_partition_id

from rxassay.operators import drift
from rxassay.sources.scratch import stored_table
from tests.support import collect_rows, settings


def test_distinct_values_are_compared_within_task_row_limit(spark, monkeypatch):
    partition_sizes = []

    def stored_table_spy(df):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        )
        return stored_table(df)

    monkeypatch.setattr(drift, "stored_table", stored_table_spy)
    input_df = spark.range(6_000).selectExpr(
        "string(id) AS code", "add_months(DATE '2024-01-01', int(id % 2)) AS day"
    )
    with settings(spark, {"spark.rxassay.taskRows": "300"}):
        assert [
            row[1:]
            for row in collect_rows(drift.compute_monthly_drift(input_df, "day"))
        ] == [("code", 3_000, 3_000, 3_000, 1.0)]
    assert sum(partition_sizes) == 12_000 and max(partition_sizes) < 3 * 300
