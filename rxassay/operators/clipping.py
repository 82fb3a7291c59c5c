"""Iterative sigma clipping. Large outliers inflate the standard deviation and mask smaller ones until removed."""

from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from rxassay.functions.sql import with_columns, aggregate_by
from rxassay.operators.cells import COLUMN_KEY
from rxassay.operators.statistics import IS_NOT_KEY, moment_aggs
from rxassay.sources.scratch import checkpoint
from rxassay.sources.tables import create_local_df

# Sums of deviations lose precision when their centre is more than this many standard deviations from the mean.
_RECENTRE_THRESHOLD = 100

_RANGE_DDL = (
    "dataset string, column_name string, lowest double, highest double, centre double"
)
_RESULT_DDL = (
    "dataset string, column_name string, rounds int, removed_count bigint, kept_count bigint, "
    "kept_min double, kept_max double, kept_mean double, kept_std double"
)


@dataclass
class _ClipRange:
    """The current clipping bounds of a measure column."""

    dataset: str
    column_name: str
    lowest: float | None
    highest: float | None
    centre: float | None
    value_count: int
    removals: int = 0

    def narrow(self, stats: Row, num_sigmas: float) -> bool:
        """Update the centre or bounds from the retained values' moments, and return whether to iterate again."""
        if stats["min"] == stats["max"]:
            return False
        if abs(stats.mean - self.centre) > _RECENTRE_THRESHOLD * stats.std:
            self.centre = stats.mean
            return True
        self.lowest = max(stats["min"], stats.mean - num_sigmas * stats.std)
        self.highest = min(stats["max"], stats.mean + num_sigmas * stats.std)
        has_outliers = (self.lowest, self.highest) != (stats["min"], stats["max"])
        self.removals += has_outliers
        return has_outliers

    def result(self, stats: Row) -> tuple:
        counts = self.removals, self.value_count - stats.value_count, stats.value_count
        return (
            self.dataset,
            self.column_name,
            *counts,
            stats["min"],
            stats["max"],
            stats.mean,
            stats.std,
        )


def _collect_initial_ranges(value_counts_df: DataFrame) -> list[_ClipRange]:
    column_stats_df = aggregate_by(
        value_counts_df,
        COLUMN_KEY,
        lowest="min(number)",
        highest="max(number)",
        centre="max_by(number, if(number IS NULL, 0, copies))",
        value_count="sum(if(number IS NULL, 0, copies))",
        is_measure=IS_NOT_KEY,
    )
    return [
        _ClipRange(*row)
        for row in column_stats_df.where("is_measure").drop("is_measure").collect()
    ]


def _collect_clipped_moments(
    value_counts_df: DataFrame, ranges: list[_ClipRange]
) -> list[Row]:
    bounds_df = broadcast(
        create_local_df(
            value_counts_df.sparkSession,
            [astuple(clip_range) for clip_range in ranges],
            _RANGE_DDL,
        )
    )
    clipped_df = with_columns(
        value_counts_df.join(bounds_df, list(COLUMN_KEY)),
        number="if(number BETWEEN lowest AND highest, number, NULL)",
    )
    stats_by_column = {
        row[:2]: row
        for row in aggregate_by(
            clipped_df, COLUMN_KEY, **moment_aggs("centre")
        ).collect()
    }
    return [
        stats_by_column[clip_range.dataset, clip_range.column_name]
        for clip_range in ranges
    ]


def sigma_clip(value_counts_df: DataFrame, num_sigmas: float = 3.0) -> DataFrame:
    """Iteratively drop values over ``num_sigmas`` standard deviations from the mean until each range converges.

    Ranges only ever narrow, so each iteration is one aggregation over the checkpointed value counts and collects one
    summary row per measure to the driver. Use it on tables, where the schema bounds the number of measures.
    """
    value_counts_df = checkpoint(value_counts_df)
    pending = _collect_initial_ranges(value_counts_df)
    results = []
    while pending:
        ranges, pending = pending, []
        for clip_range, stats in zip(
            ranges, _collect_clipped_moments(value_counts_df, ranges)
        ):
            if clip_range.narrow(stats, num_sigmas):
                pending.append(clip_range)
            else:
                results.append(clip_range.result(stats))
    return create_local_df(value_counts_df.sparkSession, results, _RESULT_DDL)
