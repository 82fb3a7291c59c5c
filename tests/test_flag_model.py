"""Test that column feature frequencies are computed in tasks of bounded size."""

from pyspark.sql.functions import count_distinct, spark_partition_id

from rxassay.functions.sql import project
from rxassay.operators import flag_model
from tests.support import collect_rows, settings


def segments(spark, num_files, num_blocks):
    """Build segments for single-column files that each hold the same 12 cells, split into `num_blocks` blocks."""
    cells_expr = "transform(sequence(0, 11), at -> if(at = 5, NULL, concat(repeat('7', at), ' mg')))"
    first_record_expr = f"int(id % {num_blocks} * {12 // num_blocks} + 1)"
    return project(
        spark.range(num_files * num_blocks),
        file_path=f"string(id div {num_blocks})",
        column_name=f"concat('dose ', id div {num_blocks})",
        **dict.fromkeys(("held_out", *flag_model.LEARNED_FLAGS), "false"),
        total_rows="12L",
        first_record=first_record_expr,
        cells=f"slice({cells_expr}, {first_record_expr}, {12 // num_blocks})",
    )


def test_task_count_scales_with_cell_count(spark):
    with settings(spark, {"spark.rxassay.taskRows": "600"}):
        frequencies_df = flag_model._compute_feature_frequencies(
            segments(spark, 1_500, 1)
        ).withColumn("task", spark_partition_id())
        cells_per_task = (
            frequencies_df.groupBy("task")
            .agg(12 * count_distinct("file_path"))
            .collect()
        )
    assert max(cell_count for _, cell_count in cells_per_task) < 2 * 600


def test_feature_frequencies_are_independent_of_block_count(spark):
    single_block, multi_block = (
        set(
            collect_rows(
                flag_model._compute_feature_frequencies(segments(spark, 2, num_blocks))
            )
        )
        for num_blocks in (1, 3)
    )
    assert single_block and single_block == multi_block
