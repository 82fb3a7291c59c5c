"""Helpers for reading tables as streams and running queries with the available-now trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rxassay.settings import BATCH_BYTES
from rxassay.sources.tables import load, table_path


def read_table_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table's Parquet files as a stream. No watermark is set because late rows must never be dropped."""
    reader = spark.readStream.schema(load(spark, data_dir, table_name).schema)
    reader = reader.options(
        maxBytesPerTrigger=BATCH_BYTES.of(spark), maxFileAge="36500d"
    )
    # The file source only accepts a single file via a glob, so write the last letter as a character class.
    return reader.parquet(table_path(data_dir, table_name)[:-1] + "[t]")


def run_available_now(writer: DataStreamWriter, job_dir: str) -> None:
    """Process all available data, checkpointing under ``job_dir`` so that the next call resumes from there."""
    query = (
        writer.option("checkpointLocation", f"{job_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream_df: DataFrame,
    job_dir: str,
    handler: Callable[[DataFrame, str], object],
    mode: str = "append",
) -> None:
    """Run the stream with ``run_available_now``, passing each micro-batch and its ID to ``handler``.

    The ID is zero-padded so that it sorts in batch order, and it is stable across replays.
    """
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(
        lambda df, batch_id: handler(df, f"{batch_id:012d}")
    )
    run_available_now(writer, job_dir)
