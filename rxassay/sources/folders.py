"""Read and write zones as directory trees, with each delivered file stored under its relative path."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from rxassay.functions.sql import with_columns, literal, matches, project
from rxassay.operators.skew import SkewAwareGroups, Lookup
from rxassay.settings import SPLIT_BYTES
from rxassay.sources.outputs import qualify_path
from rxassay.sources.scratch import TempTables, measured_checkpoint
from rxassay.sources.splits import (
    FileSystemCache,
    flat_map_rows,
    map_partitions,
    get_read_task_count,
)
from rxassay.sources.tables import create_local_df

MANIFEST_DIR = "_manifest"
_MANIFEST_DDL = "file_path string, location string, byte_count bigint, is_part boolean"
_SPLITS_PER_PART = 64

# Paths that would escape the zone root, collide with the manifest, or be rejected by the file system.
_UNSAFE_PATH_PATTERN = rf"(?:\A|/)\.{{0,2}}(?:/|\z)|\A{MANIFEST_DIR}/|\x00"


def _stream_files(
    root: str, storage: FileSystemCache, pieces: Iterator[dict]
) -> Iterator[dict]:
    """Stream sorted pieces to their files. Each file is written atomically, so task retries are safe."""
    filesystem, base_path = storage.resolve(root)
    for (file_path, location, is_part), file_pieces in groupby(
        pieces, itemgetter("file_path", "location", "is_part")
    ):
        folder = posixpath.dirname(f"{base_path}/{location}")
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            byte_count = sum(stream.write(piece["content"]) for piece in file_pieces)
        filesystem.move(temp_path, f"{base_path}/{location}")
        yield {
            "file_path": file_path,
            "location": location,
            "byte_count": byte_count,
            "is_part": is_part,
        }


def _write_at_offset(
    root: str, storage: FileSystemCache, piece: dict
) -> Iterator[dict]:
    """Write one piece at its byte offset in a file shared with other tasks. Retries are idempotent."""
    path = f"{storage.resolve(root)[1]}/{piece['location']}"
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as stream:
        stream.seek(piece["offset"])
        stream.write(piece["content"])
    if piece["is_first"]:
        yield {
            name: piece[name]
            for name in ("file_path", "location", "byte_count", "is_part")
        }


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on a local or mounted file system, which allows concurrent writes to one file."""
    return qualify_path(spark, path).startswith("file:")


def _with_offsets(pieces: DataFrame, temp_tables: TempTables) -> DataFrame:
    materialized = temp_tables.stored(pieces, has_large_rows=True)
    sizes = SkewAwareGroups.of(
        project(materialized, "file_path", "piece_no", size="bigint(length(content))"),
        "file_path",
    )
    running_totals = sizes.with_running_total("through", ["piece_no"], "size")
    offsets = project(
        running_totals.with_totals(
            byte_count="sum(size)", first_no="min(piece_no)"
        ).frame,
        *("file_path", "piece_no", "byte_count"),
        offset="through - size",
        is_first="piece_no = first_no",
    )
    return Lookup(offsets, "file_path", "piece_no").join(materialized)


def write_folder(pieces: DataFrame, root: str, has_large_files: bool = False) -> None:
    """Write rows of ``file_path``, ``piece_no`` and binary ``content`` as files under a new folder, with a manifest.

    Spark's writers cannot control file names, so tasks write the files directly. Pieces marked ``is_whole`` are written
    without a shuffle; for any other file, a single task concatenates the pieces. With ``has_large_files``, tasks instead
    write their pieces to the same file in parallel. If the storage does not support that, each large file is written
    as a folder of consecutive part files.

    Unsafe paths are replaced with a hash-based location. The manifest maps every path to its location.
    """
    spark = pieces.sparkSession
    qualified_root = qualify_path(pieces.sparkSession, root)
    is_too_long = "exists(split(file_path, '/'), name -> octet_length(name) > 255)"
    hashed_path = "concat('unsafe-paths/', sha2(file_path, 256), '.csv')"
    location = f"if({matches('file_path', _UNSAFE_PATH_PATTERN)} OR {is_too_long}, {hashed_path}, file_path)"
    with_location = project(
        pieces,
        "file_path",
        "piece_no",
        "content",
        "is_whole",
        location=location,
        is_part="false",
    )
    to_stream = with_location.where("is_whole")
    fragments = with_location.where("NOT is_whole")
    manifests = []
    with TempTables(spark) as temp_tables:
        if has_large_files and is_mounted(spark, root):
            with_offsets = _with_offsets(fragments, temp_tables)
            manifests.append(
                flat_map_rows(
                    with_offsets,
                    partial(_write_at_offset, qualified_root),
                    _MANIFEST_DDL,
                )
            )
        else:
            if has_large_files:
                part_bytes = _SPLITS_PER_PART * SPLIT_BYTES.of(spark)
                is_part = f"byte_count > {part_bytes}"
                part_location = f"if({is_part}, format_string('%s/part-%09d', location, offset div {part_bytes}), location)"
                with_offsets = _with_offsets(fragments, temp_tables)
                fragments = with_columns(
                    with_offsets, location=part_location, is_part=is_part
                ).select(with_location.columns)
            to_stream = to_stream.union(
                fragments.repartition("location").sortWithinPartitions(
                    "location", "piece_no"
                )
            )
        manifests.append(
            map_partitions(
                to_stream, partial(_stream_files, qualified_root), _MANIFEST_DDL
            )
        )
        reduce(DataFrame.union, manifests).write.parquet(f"{root}/{MANIFEST_DIR}")


def _read_file(storage: FileSystemCache, entry: dict) -> Iterator[dict]:
    with storage.open(entry["location"]) as stream:
        yield entry | {"file_bytes": stream.read()}


def load_file_bytes(listing: DataFrame) -> DataFrame:
    """Load the content of each listed file into ``file_bytes``. Each file must fit in a single task's memory."""
    entries = project(listing, "file_path", "modified_at", "location").repartition(
        max(get_read_task_count(listing), 1)
    )
    return flat_map_rows(
        entries,
        _read_file,
        "file_path string, modified_at timestamp_ntz, file_bytes binary",
    )


def _list_entries(root: str, storage: FileSystemCache, folder: dict) -> Iterator[dict]:
    filesystem, base_path = storage.resolve(root)
    for info in filesystem.get_file_info(
        fs.FileSelector(posixpath.join(base_path, folder["file_path"]))
    ):
        if info.type in (fs.FileType.File, fs.FileType.Directory):
            yield {
                "file_path": posixpath.join(folder["file_path"], info.base_name),
                "modified_micros": (info.mtime_ns or 0) // 1000,
                "byte_count": info.size,
                "is_folder": not info.is_file,
            }


def list_folder(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list all files under a folder. Only metadata is read, so files may be of any size.

    Tasks traverse the tree breadth-first. Spark's built-in sources would skip empty files and names starting with an
    underscore or a dot.
    """
    parallelism = spark.sparkContext.defaultParallelism
    qualified_root = qualify_path(spark, root)
    entry_ddl = (
        "file_path string, modified_micros bigint, byte_count bigint, is_folder boolean"
    )
    folders = create_local_df(spark, [("",)], "file_path string")
    files_by_level = []
    while True:
        entries = flat_map_rows(
            folders, partial(_list_entries, qualified_root), entry_ddl
        )
        level_entries, metrics = measured_checkpoint(
            entries, folders="count_if(is_folder)"
        )
        files_by_level.append(level_entries.where("NOT is_folder"))
        if not metrics["folders"]:
            break
        folders = level_entries.where("is_folder").repartition(
            min(parallelism, metrics["folders"]), "file_path"
        )
    return project(
        reduce(DataFrame.union, files_by_level),
        "file_path",
        "byte_count",
        modified_at="cast(timestamp_micros(modified_micros) AS timestamp_ntz)",
        location=f"concat({literal(qualified_root + '/')}, file_path)",
        is_part="false",
    )


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under a folder along with its content, for jobs that take a table of files."""
    return load_file_bytes(list_folder(spark, root))


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Read the manifest, which holds the relative ``location`` of each file or part written by ``write_folder``."""
    return spark.read.schema(_MANIFEST_DDL).parquet(f"{root}/{MANIFEST_DIR}")


def list_folder_from_manifest(spark: SparkSession, root: str) -> DataFrame:
    """List the files written by ``write_folder`` from its manifest, avoiding a directory traversal."""
    location = f"concat({literal(qualify_path(spark, root) + '/')}, location)"
    return with_columns(
        read_manifest(spark, root), modified_at="localtimestamp()", location=location
    )
