"""Intermediate results. They are kept in the shared ``spark.checkpoint.dir``, so they outlive any executor."""

import tempfile
import uuid
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Spark reads up to 4,096 rows of a row group at once, so multi-megabyte rows need small row groups.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 1 << 20,
    "parquet.block.row.count.limit": 128,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="rxassay-")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which may be left unset only in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_temp_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, so that a plan can read it several times without recomputing it."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(frame.sparkSession))
    return frame.checkpoint()


def observe_metrics(
    frame: DataFrame, aggregates: dict[str, str]
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to a DataFrame. Return it with the ``Observation`` that holds them after an action."""
    observation = Observation()
    return (
        frame.observe(
            observation, *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
        ),
        observation,
    )


def measured_checkpoint(frame: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and collect aggregate metrics in the same pass."""
    observed_df, observation = observe_metrics(frame, aggregates)
    return checkpoint(observed_df), observation.get


def _write_and_reload(
    frame: DataFrame,
    path: str,
    partition_by: str | None = None,
    has_large_rows: bool = False,
) -> DataFrame:
    writer = (
        frame.write.options(**_SMALL_ROW_GROUP_OPTIONS)
        if has_large_rows
        else frame.write
    )
    writer.parquet(path, partitionBy=partition_by, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def stored_table(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, which is smaller than a ``checkpoint`` and supports column pruning."""
    return _write_and_reload(frame, new_scratch_path(frame.sparkSession, "table"))


def materialize_with_metrics(
    frame: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame with ``stored_table`` and collect aggregate metrics in the same pass."""
    observed_df, observation = observe_metrics(frame, aggregates)
    return stored_table(observed_df), observation.get


def materialize_blocks(frame: DataFrame) -> DataFrame:
    """Materialize very large rows as Parquet. A checkpoint is uncompressed and takes twice the size of their text."""
    return _write_and_reload(
        frame, new_scratch_path(frame.sparkSession, "blocks"), has_large_rows=True
    )


def measured_blocks(frame: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame with ``materialize_blocks`` and collect aggregate metrics in the same pass."""
    observed_df, observation = observe_metrics(frame, aggregates)
    return materialize_blocks(observed_df), observation.get


class TempTables:
    """Context manager for temporary Parquet tables that are scoped to one computation and deleted on exit.

    Iterative algorithms use these because a checkpoint inherits its plan's size estimate, which repeated joins inflate
    without bound.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._delete_all_but(0)

    def _delete_all_but(self, keep_last: int) -> None:
        while len(self._made) > keep_last:
            filesystem, hadoop_path = resolve_hadoop_path(
                self._spark, self._made.pop(0)
            )
            filesystem.delete(hadoop_path, True)

    def stored(
        self,
        frame: DataFrame,
        partition_by: str | None = None,
        has_large_rows: bool = False,
    ) -> DataFrame:
        self._made.append(new_scratch_path(self._spark, "work"))
        return _write_and_reload(frame, self._made[-1], partition_by, has_large_rows)

    def measured(self, frame: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
        observed_df, observation = observe_metrics(frame, aggregates)
        return self.stored(observed_df), observation.get

    def next_round(self, frame: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
        """Materialize an iteration's state, collect its metrics, and delete all earlier tables."""
        state = self.measured(frame, **aggregates)
        self._delete_all_but(1)
        return state
