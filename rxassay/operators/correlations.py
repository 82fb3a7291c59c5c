"""Pairwise-complete Pearson correlation for every pair of columns in a dataset, computed in a single scan.

Each task reduces its rows to one co-moment matrix per dataset, using a few matrix products per batch. Only these
partial aggregates are shuffled, so rows are never exploded into column pairs.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxassay.functions.sql import with_columns, aggregate_by

PAIR_KEYS = ["dataset", "column1", "column2"]

_MOMENT_FIELDS = ("size", "mean1", "mean2", "squares1", "squares2", "products")
_PARTIAL_DDL = ", ".join(
    [
        *(f"{name} string" for name in PAIR_KEYS),
        *(f"{name} double" for name in _MOMENT_FIELDS),
    ]
)
# A sum of squares below this fraction of the raw sum has lost too much precision to catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-4
# Maximum number of matrix entries that a task buffers before flushing.
_MAX_BUFFERED_ENTRIES = 1 << 18


def _compute_pair_moments(
    x: np.ndarray, y: np.ndarray
) -> tuple[list[float], np.ndarray]:
    """Return two columns' means and co-moments. Shifting by the first row makes a constant column exactly zero."""
    offsets = np.stack([x - x[0], y - y[0]])
    mean_offset = offsets.mean(axis=1, keepdims=True)
    return [x[0] + mean_offset[0, 0], y[0] + mean_offset[1, 0]], (
        offsets - mean_offset
    ) @ (offsets - mean_offset).T


@dataclass(frozen=True)
class CoMoments:
    """Pairwise moments: entry ``[i, j]`` of each matrix covers the rows where columns ``i`` and ``j`` are non-null.

    ``means`` and ``squares`` describe column ``i``. ``squares`` and ``products`` are sums of squared deviations and
    cross-products about the means.
    """

    sizes: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Compute the co-moments of a rows-by-columns matrix, treating NaN as missing."""
        present = ~np.isnan(values)
        mask = present.astype(float)
        with np.errstate(all="ignore"):
            sizes = mask.T @ mask
            centres = np.nansum(values, axis=0) / np.maximum(present.sum(axis=0), 1)
            offsets = np.where(present, values - centres, 0)
            sums = offsets.T @ mask
            raw_squares = np.square(offsets).T @ mask
            mean_offsets = sums / np.maximum(sizes, 1)
            means = np.where(sizes > 0, centres[:, None] + mean_offsets, 0)
            squares = raw_squares - mean_offsets * sums
            products = offsets.T @ offsets - mean_offsets * sums.T
            is_unstable = squares < _CANCELLATION_TOLERANCE * raw_squares
            for i, j in (
                np.argwhere(np.triu(is_unstable | is_unstable.T, 1))
                if is_unstable.any()
                else ()
            ):
                both_present = present[:, i] & present[:, j]
                (means[i, j], means[j, i]), pair_moments = _compute_pair_moments(
                    values[both_present, i], values[both_present, j]
                )
                (squares[i, j], products[i, j]), (products[j, i], squares[j, i]) = (
                    pair_moments
                )
        return cls(sizes, means, squares, products)

    def merged(self, other: Self) -> Self:
        """Merge the co-moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        sizes = self.sizes + other.sizes
        with np.errstate(all="ignore"):
            deltas = other.means - self.means
            other_weight = other.sizes / np.maximum(sizes, 1)
            weighted_deltas = deltas * (self.sizes * other_weight)
            return type(self)(
                sizes,
                self.means + deltas * other_weight,
                self.squares + other.squares + weighted_deltas * deltas,
                self.products + other.products + weighted_deltas * deltas.T,
            )


def _compute_partial_moments(
    chunks: Iterable[tuple[str, tuple[str, ...], np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Reduce (dataset, column names, rows) chunks to partial aggregates per dataset and column pair."""
    buffer: dict[tuple[str, tuple[str, ...]], CoMoments] = {}
    upper_triangle = cache(partial(np.triu_indices, k=1))
    buffered_entries = 0

    def flush() -> pa.RecordBatch:
        pairs, moment_arrays = [], []
        while buffer:
            (dataset, names), state = buffer.popitem()
            i, j = upper_triangle(len(names))
            pairs += [
                (dataset, names[left], names[right])
                for left, right in zip(i.tolist(), j.tolist())
            ]
            matrices = (
                state.sizes,
                state.means,
                state.means.T,
                state.squares,
                state.squares.T,
                state.products,
            )
            moment_arrays.append(np.stack(matrices)[:, i, j])
        return pa.record_batch(
            [*map(list, zip(*pairs)), *np.hstack(moment_arrays)],
            [*PAIR_KEYS, *_MOMENT_FIELDS],
        )

    for dataset, names, values in chunks:
        moments = CoMoments.of(values)
        previous = buffer.get((dataset, names))
        buffer[dataset, names] = previous.merged(moments) if previous else moments
        buffered_entries += 0 if previous else len(names) ** 2
        if buffered_entries > _MAX_BUFFERED_ENTRIES and len(buffer) > 1:
            yield flush()
            buffered_entries = 0
    if buffer:
        yield flush()


def _merge_partial_moments(partials_df: DataFrame) -> DataFrame:
    """Merge each pair's partial aggregates into ``r``. A constant column yields null, whereas ``corr`` would fail."""
    window = f"OVER (PARTITION BY {', '.join(PAIR_KEYS)})"
    mean_template = f"least(max({{0}}) {window}, greatest(min({{0}}) {window}, sum(size * {{0}}) {window} / sum(size) {window}))"
    delta_exprs = {
        f"gap{side}": f"mean{side} - {mean_template.format(f'mean{side}')}"
        for side in (1, 2)
    }
    denominator = " * ".join(
        f"sqrt(sum(squares{side} + size * gap{side} * gap{side}))" for side in (1, 2)
    )
    r = f"nanvl(try_divide(sum(products + size * gap1 * gap2), {denominator}), NULL)"
    return aggregate_by(
        with_columns(partials_df.where("size > 0"), **delta_exprs), PAIR_KEYS, r=r
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def correlate_rows(rows_df: DataFrame, layouts: Sequence[Sequence[str]]) -> DataFrame:
    """Compute correlations from rows of ``dataset`` and two or more ``numbers``, named by ``layouts[layout]``."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in filter(len, batches):
            group_ids = (
                batch["dataset"].dictionary_encode().indices.to_numpy() * len(layouts)
                + batch["layout"].to_numpy()
            )
            order = np.argsort(group_ids, kind="stable")
            for row_indexes in np.split(
                order, np.flatnonzero(np.diff(group_ids[order])) + 1
            ):
                dataset, layout = (
                    batch[name][row_indexes[0]].as_py()
                    for name in ("dataset", "layout")
                )
                yield dataset, tuple(layouts[layout]), _to_matrix(
                    batch["numbers"].take(row_indexes)
                )

    return _merge_partial_moments(
        rows_df.mapInArrow(
            lambda batches: _compute_partial_moments(iter_chunks(batches)), _PARTIAL_DDL
        )
    )


def correlate_blocks(blocks_df: DataFrame) -> DataFrame:
    """Compute correlations from rows of ``dataset``, two or more ``names``, and equal-length ``numbers`` per name."""

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            labels = (batch[name].to_pylist() for name in ("dataset", "names"))
            for dataset, names, numbers in zip(*labels, batch["numbers"]):
                yield dataset, tuple(names), _to_matrix(numbers.values).T

    return _merge_partial_moments(
        blocks_df.mapInArrow(
            lambda batches: _compute_partial_moments(iter_chunks(batches)), _PARTIAL_DDL
        )
    )
