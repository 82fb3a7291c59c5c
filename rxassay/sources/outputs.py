"""Atomic overwrite and append, so that an interrupted job never exposes a partially written output.

An output is a folder of numbered versions (``v000001``, ``v000002``, ...). A version is published once its marker file
exists, and the latest published version is the current one. This module never deletes data: old versions are left to
the storage retention policy.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxassay.settings import OUTPUT_DIR_KEY
from rxassay.sources.scratch import resolve_hadoop_path, new_scratch_path
from rxassay.sources.tables import create_local_df

logger = logging.getLogger(__name__)

PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_GLOB = "v" + "[0-9]" * 6


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's readers and writers would resolve it."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString().rstrip("/")


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob, on any file system that Spark can read."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, falling back to the configured output folder and then to a new scratch folder."""
    if configured_dir := output_dir or spark.conf.get(OUTPUT_DIR_KEY, None):
        return configured_dir.rstrip("/")
    scratch_dir = new_scratch_path(spark, "output")
    logger.warning(
        "%s is not set, so this job writes to %s and a rerun will start afresh",
        OUTPUT_DIR_KEY,
        scratch_dir,
    )
    return scratch_dir


def list_versions(spark: SparkSession, output_path: str) -> list[str]:
    """List all version folders, including unpublished ones, oldest first."""
    return find(spark, f"{output_path}/{_VERSION_GLOB}")


def list_published_versions(spark: SparkSession, output_path: str) -> list[str]:
    """List the published version folders, oldest first. ``output_path`` may be a glob."""
    return [
        marker.rpartition("/")[0]
        for marker in find(spark, f"{output_path}/{_VERSION_GLOB}/{PUBLISHED_MARKER}")
    ]


def get_current_version(spark: SparkSession, output_path: str) -> str:
    """Return the folder of the latest published version."""
    published_versions = list_published_versions(spark, output_path)
    if not published_versions:
        raise FileNotFoundError(f"nothing has been published at {output_path}")
    return published_versions[-1]


def get_next_version(spark: SparkSession, output_path: str) -> str:
    versions = list_versions(spark, output_path)
    return f"{output_path}/v{int(versions[-1].rpartition('/v')[2]) + 1 if versions else 1:06d}"


def publish(
    spark: SparkSession, output_path: str, write_fn: Callable[[str], object]
) -> str:
    """Call ``write_fn`` with a new version folder, mark that version as published, and return the folder."""
    version_dir = get_next_version(spark, output_path)
    write_fn(version_dir)
    write_text_file(spark, f"{version_dir}/{PUBLISHED_MARKER}")
    return version_dir


def replace_table(df: DataFrame, output_path: str, *partition_by: str) -> DataFrame:
    """Publish a new version of a Parquet table and return a DataFrame that reads it."""
    spark = df.sparkSession
    version_dir = publish(
        spark,
        output_path,
        lambda path: df.write.parquet(path, partitionBy=list(partition_by) or None),
    )
    return spark.read.schema(df.schema).parquet(version_dir)


def read_table(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(get_current_version(spark, output_path))


def append_batch(
    df: DataFrame, output_path: str, batch_id: str, file_format: str = "parquet"
) -> None:
    """Append a batch to a table unless ``batch_id`` is already published, which makes replays idempotent."""
    spark = df.sparkSession
    batch_dir = f"{output_path}/batch-{batch_id}"
    if not list_published_versions(spark, batch_dir):
        publish(
            spark,
            batch_dir,
            df.write.format(file_format).option("ignoreNullFields", False).save,
        )


def read_batches(
    spark: SparkSession,
    output_path: str,
    schema: str | StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read all batches that ``append_batch`` has published to a table."""
    batch_dirs = list_published_versions(spark, f"{output_path}/batch-*")
    return (
        spark.read.schema(schema).format(file_format).load(batch_dirs)
        if batch_dirs
        else create_local_df(spark, [], schema)
    )
