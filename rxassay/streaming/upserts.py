"""A merge-on-read table for streaming upserts, with one row per key.

Batches are written as deltas and deduplicated against existing rows at read time. Once the deltas are large enough
relative to the table, they are compacted into buckets, each covering a range of key hashes. Compaction is incremental:
each batch rewrites a few buckets and splits oversized ones, so no batch blocks on a full table rewrite.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from rxassay.functions.sql import with_columns, project, quoted
from rxassay.settings import BROADCAST_BYTES, FOLDER_ROWS
from rxassay.sources.deltas import DeltaTable, total_rows

_HASH_SPACE_SIZE = 1 << 32
# Compaction starts when the ratio of delta rows to bucket rows reaches this threshold.
_COMPACTION_RATIO = 0.25
# Rows a batch may compact per row it adds, chosen so that one compaction finishes before the next is due.
_COMPACTION_RATE = 8
_BYTES_PER_HASH = 32


@dataclass(frozen=True)
class UpsertTable(DeltaTable):
    """A table that keeps one row per key.

    ``winners`` deduplicates by key using a total ordering, so arrival order and duplicates do not affect the result.
    """

    keys: Sequence[str]
    winners: Callable[[DataFrame], DataFrame]

    def manifest(self) -> dict:
        """Return the manifest, extended with the compaction state.

        ``buckets`` lists the hash buckets, ``folding`` lists the deltas being compacted into them, and ``cursor`` is
        the hash at which compaction resumes.
        """
        return {
            "buckets": [{"low": 0, "high": _HASH_SPACE_SIZE, "rows": 0}],
            "folding": [],
            "cursor": 0,
        } | super().manifest()

    def read(self) -> DataFrame:
        """Return the current row for each key.

        If the deltas' key hashes are small enough to broadcast, base rows with no match in the deltas are not shuffled.
        """
        manifest = self.manifest()
        entries = self._entries(manifest)
        base_entries = [
            bucket for bucket in manifest["buckets"] if bucket["rows"]
        ] or entries[:1]
        base_df = self._load(base_entries)
        delta_entries = entries[len(base_entries) :]
        if not delta_entries:
            return base_df
        delta_df = self._load(delta_entries)
        if total_rows(delta_entries) * _BYTES_PER_HASH > BROADCAST_BYTES.of(self.spark):
            return self.winners(base_df.unionByName(delta_df))
        hashed_df = with_columns(base_df, _hash=self._hash)
        delta_hashes_df = broadcast(project(delta_df, _hash=self._hash))
        matched_df, unmatched_df = (
            hashed_df.join(delta_hashes_df, "_hash", how).drop("_hash")
            for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(self.winners(matched_df.unionByName(delta_df)))

    def compact(self) -> None:
        """Compact all deltas now, leaving ``folders`` as plain Parquet with exactly one row per key."""
        manifest = self.manifest()
        while manifest["folding"] or manifest["deltas"]:
            manifest = self._commit(self._folded(manifest, math.inf))

    @property
    def _hash(self) -> str:
        return f"shiftrightunsigned(xxhash64({', '.join(map(quoted, self.keys))}), 32)"

    def _entries(self, manifest: dict) -> list[dict]:
        return [
            entry
            for section in ("buckets", "folding", "deltas")
            for entry in manifest[section]
            if entry["rows"]
        ]

    def _save(self, df: DataFrame, path: str) -> int:
        # Sort by hash so that compacting a bucket can skip most of a delta using Parquet statistics.
        return super()._save(
            with_columns(self.winners(df), _hash=self._hash).sortWithinPartitions(
                "_hash"
            ),
            path,
        )

    def _compacted(self, manifest: dict, added_rows: int) -> dict:
        threshold = max(
            FOLDER_ROWS.of(self.spark),
            _COMPACTION_RATIO * total_rows(manifest["buckets"]),
        )
        is_due = (
            total_rows(manifest["deltas"]) >= threshold
            and len(self._entries(manifest)) > 1
        )
        if added_rows and (manifest["folding"] or is_due):
            manifest = self._folded(manifest, _COMPACTION_RATE * added_rows)
        return super()._compacted(manifest, added_rows)

    def _folded(self, manifest: dict, row_budget: float) -> dict:
        """Compact the next buckets (at least one), repartitioning their hash range by the estimated row count."""
        if not manifest["folding"]:
            manifest = manifest | {
                "folding": manifest["deltas"],
                "deltas": [],
                "cursor": 0,
            }
        bucket_rows = FOLDER_ROWS.of(self.spark)
        rows_per_hash = total_rows(manifest["folding"]) / _HASH_SPACE_SIZE
        low = manifest["cursor"]
        selected = []
        estimated_rows = 0
        pending = [bucket for bucket in manifest["buckets"] if bucket["low"] >= low]
        if not total_rows(manifest["buckets"]) and not low:
            pending = _split_hash_range(
                0,
                _HASH_SPACE_SIZE,
                math.ceil(rows_per_hash * _HASH_SPACE_SIZE / bucket_rows),
            )
        while pending and estimated_rows < row_budget:
            selected.append(pending.pop(0))
            estimated_rows = total_rows(selected) + rows_per_hash * (
                selected[-1]["high"] - low
            )
        high = selected[-1]["high"]
        new_buckets = self._rewritten(
            selected,
            manifest["folding"],
            _split_hash_range(low, high, math.ceil(estimated_rows / bucket_rows)),
        )
        buckets = (
            [bucket for bucket in manifest["buckets"] if bucket["high"] <= low]
            + new_buckets
            + pending
        )
        return manifest | {
            "buckets": buckets,
            "cursor": high,
            "folding": manifest["folding"] if pending else [],
        }

    def _rewritten(
        self, buckets: list[dict], deltas: list[dict], ranges: list[dict]
    ) -> list[dict]:
        low = ranges[0]["low"]
        high = ranges[-1]["high"]
        width = ranges[0]["high"] - ranges[0]["low"]
        base_df = self._load(bucket for bucket in buckets if bucket["rows"])
        delta_df = self.spark.read.schema(
            with_columns(base_df, _hash="0L").schema
        ).parquet(*self._paths(deltas))
        merged_df = self.winners(
            base_df.unionByName(
                delta_df.where(f"_hash >= {low} AND _hash < {high}").drop("_hash")
            )
        )
        name = self._new_name(0)
        bucketed_df = with_columns(
            merged_df, key_bucket=f"({self._hash} - {low}) div {width}"
        )
        bucketed_df.hint("rebalance", "key_bucket").write.parquet(
            f"{self.folder}/{name}", partitionBy="key_bucket"
        )
        written_df = self.spark.read.schema(bucketed_df.schema).parquet(
            f"{self.folder}/{name}"
        )
        counts = dict(written_df.groupBy("key_bucket").count().collect())
        return [
            bucket | {"folder": f"{name}/key_bucket={i}", "rows": counts.get(i, 0)}
            for i, bucket in enumerate(ranges)
        ]


def _split_hash_range(low: int, high: int, num_buckets: int) -> list[dict]:
    """Split a hash range evenly into empty buckets."""
    width = math.ceil((high - low) / num_buckets)
    return [
        {"low": start, "high": min(start + width, high), "rows": 0}
        for start in range(low, high, width)
    ]
