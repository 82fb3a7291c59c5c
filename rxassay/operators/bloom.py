"""Bloom filters stored as DataFrames: built per task, merged by aggregation and probed with a join."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from rxassay.functions.sql import with_columns, project, aggregate_by
from rxassay.settings import BROADCAST_BYTES
from rxassay.sources.scratch import measured_checkpoint

# Three hashes per 64-bit word and five bits per hash give a false positive rate of about 1 in 600.
_HASHES_PER_WORD, _BITS_PER_HASH = 3, 5
_BROADCAST_BYTES_PER_WORD = 32


def _bit_mask(hash_expr: str) -> str:
    """Build SQL for a bitmask from the hash's high bits; the low bits select the word. Shifts are modulo 64."""
    return " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {58 - 6 * i})))"
        for i in range(_BITS_PER_HASH)
    )


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of ``size`` words. ``words`` holds the ``bits`` of each non-empty ``word``."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, hash_expr: str, size: int) -> Self:
        """Build a filter from the rows' 64-bit hashes, merging each task's partial filter with a bitwise OR."""
        masks = project(
            df, word=f"pmod({hash_expr}, {size})", bits=_bit_mask(hash_expr)
        )
        return cls(aggregate_by(masks, ["word"], bits="bit_or(bits)"), size)

    @classmethod
    def of_repeats(cls, df: DataFrame, hash_expr: str) -> Self:
        """Build a filter of the hashes that occur more than once. Only hashes are shuffled.

        The filter is sized for those hashes, up to the broadcast limit. Undersizing only adds false positives.
        """
        counts = aggregate_by(
            project(df, hashed=hash_expr), ["hashed"], copies="count(*)"
        )
        duplicates, metrics = measured_checkpoint(
            counts.where("copies > 1").drop("copies"), count="count(*)"
        )
        max_words = BROADCAST_BYTES.of(df.sparkSession) // _BROADCAST_BYTES_PER_WORD
        return cls.of(
            duplicates,
            "hashed",
            max(1, min(math.ceil(metrics["count"] / _HASHES_PER_WORD), max_words)),
        )

    def tested(self, df: DataFrame, hash_expr: str, output_col: str) -> DataFrame:
        """Flag rows whose hash may be in the filter. There are no false negatives, and a null hash gives false."""
        words = broadcast(project(self.words, _word="word", _bits="bits"))
        joined = with_columns(
            with_columns(df, _hash=hash_expr), _word=f"pmod(_hash, {self.size})"
        ).join(words, "_word", "left")
        return with_columns(
            joined, **{output_col: f"(({_bit_mask('_hash')}) & ~_bits) <=> 0"}
        ).drop("_hash", "_word", "_bits")
