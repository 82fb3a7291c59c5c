"""Load input tables from ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxassay.session import run_concurrently, skip_low_column_ids

DATASETS = ("patients", "stock_lots", "prescriptions", "till_receipts", "encounters")

# Unique ingestion sequence number assigned by the loader. It orders rows and is not a data column.
ROW_NO = "row_no"

# Bytes read by each scan task.
SCAN_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    skip_low_column_ids(spark)
    return spark.read.parquet(table_path(data_dir, name))


def load_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return run_concurrently(
        spark, [partial(load, spark, data_dir, name) for name in names]
    )


def load_datasets(
    spark: SparkSession, data_dir: str, names: Sequence[str] = DATASETS
) -> dict[str, DataFrame]:
    return dict(zip(names, load_all(spark, data_dir, *names)))


def drop_row_numbers(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Drop the ingestion sequence number column from each table."""
    return {name: table.drop(ROW_NO) for name, table in tables.items()}


def load_data_columns(
    spark: SparkSession, data_dir: str, names: Sequence[str] = DATASETS
) -> dict[str, DataFrame]:
    return drop_row_numbers(load_datasets(spark, data_dir, names))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate without running a job. Use it to choose between safe plans, never to broadcast."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def repartition_if_small(
    df: DataFrame, *keys: str, bytes_per_task: int = 64 << 10
) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    An input large enough to have a split for every core is returned unchanged, so this never shuffles a large table.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(parallelism, size_bytes // bytes_per_task)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 1 and size_bytes < parallelism * SCAN_BYTES
        else df
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation from a few rows, such as one per schema column, without needing a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)
