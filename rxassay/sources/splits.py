"""Read files in byte-range splits, so that no task has to load a whole file, regardless of its name or size.

A listing has one row per stored object: the ``file_path`` it belongs to, ``modified_at``, its full ``location``, its
``byte_count``, and ``is_part``, which marks the parts of a multi-part file. Parts are ordered by location.

A task cannot find the record boundaries in its split on its own, because they depend on all preceding quotes. Readers
therefore work in three steps: scan each split for every possible initial parser state; chain those small results
through each file to get record-aligned byte ranges; then read the ranges in parallel. File content is never shuffled.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxassay.functions.sql import with_columns, project
from rxassay.settings import SPLIT_BYTES
from rxassay.sources.outputs import qualify_path
from rxassay.sources.tables import SCAN_BYTES, create_local_df

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_LISTING_DDL = "file_path string, modified_at timestamp_ntz, location string, byte_count bigint, is_part boolean"
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 2_000
_READS_PER_TASK = 10_000


class FileSystemCache:
    """Resolves qualified paths to PyArrow file systems, caching one connection per store."""

    def __init__(self):
        self._connect = cache(fs.FileSystem.from_uri)

    def resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        """Return a location's file system and its path within that file system."""
        if location.startswith("file:"):
            return fs.LocalFileSystem(), re.sub("^file:/*", "/", location)
        store_uri, path = re.fullmatch(
            "(?s)([^/]+(?://[^/]*)?)/?(.*)", re.sub("^s3[an]:", "s3:", location)
        ).groups()
        filesystem, base_path = self._connect(quote(f"{store_uri}/", safe="/:@"))
        return filesystem, f"{base_path.rstrip('/')}/{path}"

    def open(self, location: str) -> pa.NativeFile:
        filesystem, path = self.resolve(location)
        return filesystem.open_input_file(path)

    def read(self, location: str, start: int, stop: int) -> bytes:
        with self.open(location) as stream:
            return stream.read_at(stop - start, start)


def list_file_parts(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Return the location and size of a file, or of a folder's files in name order, skipping those Spark hides."""
    location = qualify_path(spark, path)
    filesystem, fs_path = FileSystemCache().resolve(location)
    info = filesystem.get_file_info(fs_path)
    if info.type == fs.FileType.NotFound:
        raise FileNotFoundError(f"{path} does not exist")
    if info.is_file:
        return [(location, info.size)]
    parts = (
        part
        for part in filesystem.get_file_info(fs.FileSelector(fs_path))
        if part.is_file
    )
    return sorted(
        (f"{location}/{part.base_name}", part.size)
        for part in parts
        if part.base_name[0] not in "_."
    )


def list_file(spark: SparkSession, path: str) -> DataFrame:
    """Build the listing for one file or a folder of its consecutive parts, using the base name as ``file_path``."""
    name = path.rstrip("/").rpartition("/")[2]
    parts = list_file_parts(spark, path)
    return create_local_df(
        spark, [(name, None, *part, len(parts) > 1) for part in parts], _LISTING_DDL
    )


def get_read_task_count(listing: DataFrame) -> int:
    """Return the number of tasks to read the listed files with, or 0 for an empty listing."""
    spark = listing.sparkSession
    split_count = f"sum(coalesce(byte_count div {SPLIT_BYTES.of(spark)}, 0) + 1)"
    split_count, total_bytes = (
        total or 0 for total in project(listing, split_count, "sum(byte_count)").first()
    )
    return min(
        split_count,
        max(
            spark.sparkContext.defaultParallelism,
            total_bytes // SCAN_BYTES,
            split_count // _READS_PER_TASK,
        ),
    )


def plan_byte_splits(listing: DataFrame, num_tasks: int) -> DataFrame:
    """Split each object into ``start``/``stop`` byte ranges across ``num_tasks`` partitions. Empty objects get one."""
    split_bytes = max(SPLIT_BYTES.of(listing.sparkSession), len(BYTE_ORDER_MARK) + 1)
    splits = with_columns(
        listing,
        start=f"explode(sequence(0L, greatest(byte_count - 1, 0), {split_bytes}))",
    )
    return with_columns(
        splits, stop=f"least(start + {split_bytes}, byte_count)"
    ).repartition(num_tasks)


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row.values() if isinstance(value, (bytes, str))
        )
        if buffer_size >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[FileSystemCache, Iterator[dict]], Iterable[dict]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to the rows of each partition. Output keys that are not in the schema are dropped."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            func(
                FileSystemCache(),
                (row for batch in batches for row in batch.to_pylist()),
            ),
            arrow_schema,
        )

    return df.mapInArrow(process_batches, schema)


def flat_map_rows(
    df: DataFrame, func: Callable[[FileSystemCache, dict], Iterable[dict]], ddl: str
) -> DataFrame:
    return map_partitions(
        df,
        lambda storage, rows: (result for row in rows for result in func(storage, row)),
        ddl,
    )


def flat_map_files(
    splits: DataFrame,
    func: Callable[[FileSystemCache, list[list[dict]]], Iterable[dict]],
    ddl: str,
) -> DataFrame:
    """Call ``func`` once per file with its split metadata rows, in order, grouped into one list per part."""

    def process_files(storage: FileSystemCache, rows: Iterator[dict]) -> Iterator[dict]:
        for _, file_splits in groupby(rows, itemgetter("file_path")):
            yield from func(
                storage,
                [
                    list(part_splits)
                    for _, part_splits in groupby(file_splits, itemgetter("location"))
                ],
            )

    sorted_splits = splits.repartition("file_path").sortWithinPartitions(
        "file_path", "location", "start"
    )
    return map_partitions(sorted_splits, process_files, ddl)
