"""Product quantisation: split each vector into subvectors and encode each as the index of its nearest codebook entry.

Nearest entries are found by slicing (Nene and Nayar, TPAMI 1997). The distance to one likely entry gives a radius that
bounds the nearest entry in every coordinate. In each dimension, the entries within that radius form a range of the
sorted coordinates, which is the difference of two prefix bitmasks. Distances are computed only for entries in the AND
of all masks.

All arithmetic uses integers, so codebooks and codes do not depend on how the rows are partitioned.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, asc_nulls_last, explode

from rxassay.functions.sql import project, quoted, aggregate_by
from rxassay.llm.rows import pack_columns, unpacked
from rxassay.session import run_concurrently
from rxassay.sources.tables import create_local_df

# Codes use one byte per subspace.
MAX_CODEBOOK_ENTRIES = 256
# Maximum number of vector components from a batch to process at once.
_CHUNK_COMPONENTS = 1 << 18


class SubspaceIndex:
    """Exact nearest-neighbour index for one codebook. Entry ``e`` is bit ``e % 64`` of word ``e // 64`` in a mask."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        self._order = np.argsort(entries.T, axis=1)
        self._sorted = np.take_along_axis(entries.T, self._order, axis=1)
        one_hot = np.eye(len(entries), 64 * math.ceil(len(entries) / 64), dtype=bool)
        bits = np.packbits(one_hot, axis=1, bitorder="little").view(np.uint64)
        self._prefixes = np.pad(
            np.bitwise_or.accumulate(bits[self._order], axis=1),
            ((0, 0), (1, 0), (0, 0)),
        )

    def _radius(self, points: np.ndarray) -> np.ndarray:
        """Return the distance, rounded up, to the entry that is closest along the codebook's widest dimension."""
        widest_dim = np.ptp(self._sorted, axis=1).argmax()
        midpoints = self._sorted[widest_dim, :-1] + self._sorted[widest_dim, 1:]
        initial_guess = self._order[
            widest_dim, np.searchsorted(midpoints, 2 * points[:, widest_dim])
        ]
        return np.ceil(
            np.sqrt(np.square(points - self._entries[initial_guess]).sum(axis=1))
        ).astype(np.int64)

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """Return, for each point, a bitmask of the entries within its radius in every dimension."""
        radius = self._radius(points)
        masks = self._prefixes[0, -1]
        for entry_coords, prefixes, point_coords in zip(
            self._sorted, self._prefixes, points.T
        ):
            start = entry_coords.searchsorted(point_coords - radius)
            end = entry_coords.searchsorted(point_coords + radius, "right")
            masks = masks & (prefixes[end] ^ prefixes[start])
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest entry and its squared distance. Ties go to the lowest index."""
        is_candidate = np.unpackbits(
            self.candidates(points).view(np.uint8), axis=1, bitorder="little"
        )
        best_ids = np.zeros(len(points), np.uint8)
        min_distances = np.full(len(points), np.iinfo(np.int64).max)
        for entry_id, entry in enumerate(self._entries):
            rows = np.flatnonzero(is_candidate[:, entry_id])
            deltas = points[rows] - entry
            distances = np.einsum("ij,ij->i", deltas, deltas)
            is_closer = distances < min_distances[rows]
            best_ids[rows[is_closer]], min_distances[rows[is_closer]] = (
                entry_id,
                distances[is_closer],
            )
        return best_ids, min_distances


@dataclass(frozen=True, eq=False)
class Codebooks:
    """One codebook per subspace. ``entries`` is indexed by subspace, entry and dimension, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def integer_parts(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a validity mask and the valid vectors as integers, indexed by subspace, vector and dimension."""
        lengths = vectors.value_lengths().fill_null(0).to_numpy()
        values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False) & (
            lengths <= self.width
        )
        row_indices = np.repeat(np.arange(len(vectors)), lengths)
        is_valid[row_indices[~np.isfinite(values)]] = False
        padded = np.zeros((is_valid.sum(), self.width))
        padded[np.arange(self.width) < lengths[is_valid, None]] = values[
            is_valid[row_indices]
        ]
        limit = (math.isqrt(np.iinfo(np.int64).max // self.width) // 2 - 1) / self.scale
        integers = np.floor(padded.clip(-limit, limit) * self.scale).astype(np.int64)
        return is_valid, np.stack(np.split(integers, len(self.entries), axis=1))

    def assignments(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each chunk's ``integer_parts``, plus the nearest entry and squared distance for each subvector."""
        indexes = list(map(SubspaceIndex, self.entries))
        chunk_size = max(1, _CHUNK_COMPONENTS // self.width)
        for start in range(0, len(vectors), chunk_size):
            is_valid, subvectors = self.integer_parts(vectors.slice(start, chunk_size))
            entry_ids, distances = zip(*map(SubspaceIndex.nearest, indexes, subvectors))
            yield is_valid, subvectors, np.stack(entry_ids), np.stack(distances)

    def _task_totals(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(self.entries)
        counts = np.zeros_like(self.entries)
        for _, subvectors, entry_ids, _ in (
            chunk for batch in batches for chunk in self.assignments(batch["vector"])
        ):
            for subspace, (points, assigned_ids) in enumerate(
                zip(subvectors, entry_ids)
            ):
                np.add.at(sums[subspace], assigned_ids, points)
                counts[subspace] += np.bincount(
                    assigned_ids, minlength=counts.shape[1]
                )[:, None]
        used_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "slot": used_indices,
                "total": sums.flat[used_indices],
                "members": counts.flat[used_indices],
            }
        )

    def refined(self, vectors: DataFrame) -> Self:
        """Run one iteration of Lloyd's algorithm. A task emits one sum per codebook component, whatever its size."""
        partial_sums = vectors.mapInArrow(
            self._task_totals, "slot bigint, total bigint, members bigint"
        )
        totals = aggregate_by(
            partial_sums,
            ["slot"],
            total="sum(cast(total AS decimal(28)))",
            members="sum(members)",
        )
        entries = self.entries.copy()
        for flat_index, total, count in totals.collect():
            entries.flat[flat_index] = int(total) // count
        return replace(self, entries=entries)


def fit_codebooks(
    embeddings: DataFrame,
    num_subspaces: int = 8,
    entries: int = 16,
    num_iterations: int = 6,
    scale: int = 4096,
    vector_col: str = "embedding",
    key_col: str = "vec_id",
) -> Codebooks:
    """Train one codebook per subspace on all valid vectors: those that are non-null and contain only finite numbers.

    Each component ``x`` is converted to ``floor(scale * x)``, clipped so that squared distances fit in 64 bits. Vectors
    are zero-padded to the maximum length, rounded up to a multiple of ``num_subspaces``. Codebooks are initialised from
    the vectors with the lowest keys (nulls last, ties broken by vector). With fewer vectors than ``entries`` they are
    smaller, and with none they are empty. Each iteration moves an entry to the floored mean of its assigned subvectors
    and leaves unused entries unchanged. Rows are not deduplicated.
    """
    if not 1 <= entries <= MAX_CODEBOOK_ENTRIES or num_subspaces < 1:
        raise ValueError(
            f"a code needs at least one part, and 1 to {MAX_CODEBOOK_ENTRIES} entries for each"
        )
    rows = project(embeddings, key=quoted(key_col), vector=quoted(vector_col))
    valid_rows = rows.where(
        "forall(vector, component -> abs(double(component)) < double('Infinity'))"
    )
    seed_rows = project(
        valid_rows.orderBy(asc_nulls_last("key"), "vector").limit(entries),
        "cast(vector AS array<double>)",
    )
    seeds, (max_length,) = run_concurrently(
        rows.sparkSession,
        [seed_rows.collect, project(valid_rows, "max(size(vector))").first],
    )
    empty_codebooks = Codebooks(
        np.zeros(
            (num_subspaces, 0, math.ceil((max_length or 1) / num_subspaces)), np.int64
        ),
        scale,
    )
    if not seeds:
        return empty_codebooks
    _, seed_subvectors = empty_codebooks.integer_parts(
        pa.array([seed for (seed,) in seeds], pa.list_(pa.float64()))
    )
    codebooks = replace(empty_codebooks, entries=seed_subvectors)
    for _ in range(num_iterations):
        codebooks = codebooks.refined(rows.drop("key"))
    return codebooks


def codebook_table(spark: SparkSession, codebooks: Codebooks) -> DataFrame:
    """Return one row per subspace and entry. Store this table with the codes, which cannot be decoded without it."""
    rows = [
        (*index, codebooks.entries[index].tolist(), codebooks.scale)
        for index in np.ndindex(codebooks.entries.shape[:2])
    ]
    return create_local_df(
        spark, rows, "part int, entry int, components array<bigint>, scale bigint"
    )


def read_codebooks(table: DataFrame) -> Codebooks:
    """Load codebooks from a ``codebook_table``. Raises ``ValueError`` if an entry is missing or duplicated."""
    rows = sorted(project(table, "part", "entry", "components", "scale").collect())
    if not rows:
        return Codebooks(np.zeros((1, 0, 1), np.int64), scale=1)
    shape = (rows[-1].part + 1, rows[-1].entry + 1)
    if [row[:2] for row in rows] != list(np.ndindex(shape)):
        raise ValueError("a codebook table must hold every entry of every part once")
    return Codebooks(
        np.array([row.components for row in rows], np.int64).reshape(*shape, -1),
        rows[0].scale,
    )


def encode_vectors(
    embeddings: DataFrame, codebooks: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Return the rows with a valid vector, adding its ``code`` (one byte per subspace) and squared ``error``.

    Ties go to the lowest entry index, and duplicate rows get the same code. Vectors longer than the codebook width are
    invalid, and empty codebooks give an empty result. Existing columns with the same names as the outputs are replaced.
    No shuffle is needed.
    """
    result_type = pa.struct({"code": pa.binary(), "error": pa.int64()})

    def encode(vectors: pa.Array) -> pa.Array:
        chunks = [pa.array([], result_type)]
        for is_valid, _, entry_ids, distances in codebooks.assignments(vectors):
            codes = pa.array(map(np.ndarray.tobytes, entry_ids.T), pa.binary())
            encoded = pa.StructArray.from_arrays(
                [codes, pa.array(distances.sum(axis=0))], fields=list(result_type)
            )
            chunks.append(
                encoded.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
            )
        return pa.concat_arrays(chunks)

    rows = pack_columns(
        embeddings if codebooks.entries.size else embeddings.limit(0),
        vector=quoted(vector_col),
    )
    # Wrap the UDF in a generator so that filter pushdown cannot make Spark evaluate it twice.
    encoded_col = explode(
        array(arrow_udf(encode, "code binary, error bigint")("vector"))
    )
    return unpacked(
        rows.withColumn("found", encoded_col).where("found IS NOT NULL"),
        code="found.code",
        error="found.error",
    )


def decode_vectors(encoded: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``approximation``, the vector reconstructed from each row's ``code``. A null code decodes to null."""

    def decode(codes: pa.Array) -> pa.Array:
        num_subspaces = len(codebooks.entries)
        entry_ids = np.frombuffer(
            b"".join(codes.fill_null(bytes(num_subspaces)).to_pylist()), np.uint8
        ).reshape(-1, num_subspaces)
        components = (
            codebooks.entries[np.arange(num_subspaces), entry_ids].ravel()
            / codebooks.scale
        )
        offsets = np.arange(len(codes) + 1, dtype=np.int32) * codebooks.width
        return pa.ListArray.from_arrays(offsets, components, mask=codes.is_null())

    decoded = pack_columns(encoded, code="code").withColumn(
        "decoded", arrow_udf(decode, "array<double>")("code")
    )
    return unpacked(decoded, approximation="decoded")
