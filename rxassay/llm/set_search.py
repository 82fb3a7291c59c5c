"""Cluster similar sets that share a blocking key, in bounded-size tasks and without enumerating all pairs.

1. Sets that share a key are assigned to one block, and a task searches the inverted index of a whole block.
2. A block too large for one task is re-blocked on its members' rarest shingles.
3. A block that is still too large is a dense group of near-duplicates. Searching it in overlapping cells connects most
   members, and only those outside its largest component are then compared against every cell.

For callers that need the pairs themselves, ``pairs`` instead compares every pair of cells in such a block.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rxassay.functions.sql import with_columns, project, aggregate_by
from rxassay.llm.divide_skip import (
    InvertedIndex,
    find_similar_pairs,
    find_spanning_pairs,
)
from rxassay.operators.graphs import find_component_roots
from rxassay.operators.skew import Lookup
from rxassay.sources.scratch import TempTables

CELL_SHINGLES = 1 << 19

_CELL_KEY = ("block", "cell", "visit")

ShingleSets = Sequence[np.ndarray]
# Takes a cell's inverted index and its members' nodes, labels and sets, and yields edge rows.
SearchFunction = Callable[
    [InvertedIndex, Sequence[int], Sequence[int], ShingleSets], Iterator[dict]
]


def _emit_spanning_edges(
    lists: InvertedIndex, nodes: Sequence[int], labels: Sequence[int], _: ShingleSets
) -> Iterator[dict]:
    return (
        {"node": nodes[i], "parent": nodes[j]}
        for i, j in find_spanning_pairs(lists, labels)
    )


def _emit_scored_pairs(
    lists: InvertedIndex, nodes: Sequence[int], labels: Sequence[int], sets: ShingleSets
) -> Iterator[dict]:
    for i, j in find_similar_pairs(lists, labels):
        overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        node, partner = sorted((nodes[i], nodes[j]))
        yield {
            "node": node,
            "partner": partner,
            "jaccard": overlap / (len(sets[i]) + len(sets[j]) - overlap),
        }


def _search_cells(
    search: SearchFunction,
    threshold: Fraction,
    index: type[InvertedIndex],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run ``search`` on each cell, holding one cell in memory at a time. Input rows must be sorted by cell."""

    def iter_members() -> Iterator[tuple]:
        for batch in batches:
            cell_keys = zip(*(batch[name].to_pylist() for name in _CELL_KEY))
            sets = (shingles.values.to_numpy() for shingles in batch["shingles"])
            yield from zip(
                cell_keys,
                batch["node"].to_pylist(),
                batch["class_no"].to_pylist(),
                sets,
            )

    def iter_edges() -> Iterator[dict]:
        for _, cell_rows in groupby(iter_members(), itemgetter(0)):
            _, nodes, labels, sets = zip(*cell_rows)
            yield from search(index(sets, threshold), nodes, labels, sets)

    return map(pa.RecordBatch.from_pylist, batched(iter_edges(), 10_000))


def with_component_id(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's component ID as ``class_no``: its root, or the node itself if it has none."""
    return with_columns(
        nodes.join(roots.hint("merge"), "node", "left"),
        class_no="coalesce(parent, node)",
    ).drop("parent")


def _with_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Join shingles to members, with members as the lookup side so that a few nodes don't force a full shuffle."""
    return Lookup(members, "node").join(sets)


@dataclass(frozen=True)
class SetSearch:
    """Distributed set similarity search.

    A task holds at most about twice ``cell_shingles`` shingles at a time. That setting does not affect the results.
    """

    work: TempTables
    threshold: Fraction
    cell_shingles: int = CELL_SHINGLES
    index: type[InvertedIndex] = InvertedIndex

    def blocks(self, node_keys: DataFrame) -> DataFrame:
        """Assign nodes to blocks, given rows of ``node``, ``size`` and ``key``. Nodes sharing a key share a ``block``.

        A node can be in several blocks. Each key maps to the lowest node within two hops, so the many keys of a
        near-duplicate group collapse into one block, while a long chain of chance collisions does not.
        """
        key_stats = aggregate_by(
            node_keys, ["key"], lowest="min(node)", is_shared="min(node) < max(node)"
        )
        shared_keys = Lookup(
            project(key_stats.where("is_shared"), "key", "lowest"), "key"
        ).join(node_keys)
        one_hop = self.work.stored(
            project(shared_keys, "node", "size", "lowest").distinct()
        )
        two_hop = one_hop.join(
            aggregate_by(one_hop, ["node"], reach="min(lowest)").hint("merge"), "node"
        )
        merged = Lookup(
            aggregate_by(two_hop, ["lowest"], block="min(reach)"), "lowest"
        ).join(one_hop)
        return project(merged, "node", "size", "block")

    def components(self, edges: DataFrame) -> DataFrame:
        """Return each non-root node with its connected component's root (the lowest node) as ``parent``."""
        stored_edges, metrics = self.work.measured(edges, size="count(*)")
        return find_component_roots(
            stored_edges,
            metrics["size"],
            edges.sparkSession.sparkContext.defaultParallelism,
        )

    def roots(
        self, blocks: DataFrame, sets: DataFrame, known: DataFrame | None = None
    ) -> DataFrame:
        """Compute ``components`` from ``known`` components and all in-block edges, given each node's ``shingles``."""
        members, has_oversized = self._dealt(blocks, sets)
        labelled = (
            with_columns(members, class_no="node")
            if known is None
            else with_component_id(members, known)
        )
        overlapping_cells = "explode(array_distinct(array(pmod(hash(node), cells), pmod(hash(node, block), cells))))"
        edges = self._links(
            with_columns(labelled, cell=overlapping_cells, visit="0"), sets
        )
        roots = self.components(edges if known is None else edges.unionByName(known))
        if not has_oversized:
            return roots
        clustered = self.work.stored(
            with_component_id(members.where("cells > 1"), roots)
        )
        assignments, metrics = self.work.measured(
            self._stray_visits(clustered), size="count(*)"
        )
        return (
            self.components(roots.unionByName(self._links(assignments, sets)))
            if metrics["size"]
            else roots
        )

    def pairs(self, blocks: DataFrame, sets: DataFrame) -> DataFrame:
        """Return each similar in-block pair once: the lower ``node``, its ``partner`` and their ``jaccard`` score."""
        members, _ = self._dealt(blocks, sets)
        assignments = with_columns(
            with_columns(
                members,
                home="pmod(hash(node), cells)",
                met="explode(sequence(0, cells - 1))",
            ),
            cell="least(home, met)",
            visit="greatest(home, met)",
            class_no="if(home = met, node, home)",
        )
        return self._searched(
            assignments,
            sets,
            _emit_scored_pairs,
            "node bigint, partner bigint, jaccard double",
        ).distinct()

    def _dealt(self, blocks: DataFrame, sets: DataFrame) -> tuple[DataFrame, bool]:
        """Re-block any blocks that span multiple cells, then return the result of ``_with_cell_counts``."""
        members, has_oversized = self._with_cell_counts(blocks)
        if not has_oversized:
            return members, False
        reblocked = self.blocks(self._rare_shingles(members.where("cells > 1"), sets))
        return self._with_cell_counts(
            members.where("cells = 1").drop("cells").unionByName(reblocked)
        )

    def _with_cell_counts(self, members: DataFrame) -> tuple[DataFrame, bool]:
        """Add the number of ``cells`` each member's block spans, and return whether any block spans more than one."""
        members = members.distinct()
        num_cells = (
            f"int(least(ceil(sum(size) / {self.cell_shingles}), count(*) div 2))"
        )
        block_sizes = aggregate_by(members, ["block"], cells=num_cells)
        stored_members, metrics = self.work.measured(
            Lookup(block_sizes, "block").join(members), large="count_if(cells > 1)"
        )
        return stored_members, metrics["large"] > 0

    def _rare_shingles(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Prefix filter: emit a ``key`` per shingle that could be the rarest in-block one shared with a match."""
        member_sets = _with_shingles(members, sets).repartition("node")
        exploded = project(
            member_sets, "node", "size", "block", shingle="explode(shingles)"
        )
        shingle_counts = aggregate_by(
            exploded, ["block", "shingle"], holders="count(*)"
        ).where("holders > 1")
        rank = "row_number() OVER (PARTITION BY node, block ORDER BY holders DESC, shingle)"
        ranked = with_columns(
            Lookup(shingle_counts, "block", "shingle").join(exploded), rank=rank
        )
        rare_shingles = ranked.where(
            f"{self.threshold.denominator}L * rank >= {self.threshold.numerator}L * size"
        )
        return self.work.stored(
            project(rare_shingles, "node", "size", key="xxhash64(block, shingle)")
        )

    def _searched(
        self,
        assignments: DataFrame,
        sets: DataFrame,
        search: SearchFunction,
        schema: str,
    ) -> DataFrame:
        cells = project(
            _with_shingles(assignments, sets),
            *_CELL_KEY,
            "node",
            "class_no",
            "shingles",
        )
        search_partition = partial(_search_cells, search, self.threshold, self.index)
        return (
            cells.repartition(*_CELL_KEY)
            .sortWithinPartitions(*_CELL_KEY)
            .mapInArrow(search_partition, schema)
        )

    def _links(self, assignments: DataFrame, sets: DataFrame) -> DataFrame:
        return self._searched(
            assignments, sets, _emit_spanning_edges, "node bigint, parent bigint"
        )

    def _stray_visits(self, clustered: DataFrame) -> DataFrame:
        """Replicate members outside a block's largest component to all its cells, in bounded batches (``visit``)."""
        component_sizes = aggregate_by(
            clustered, ["block", "class_no"], weight="sum(size)"
        )
        num_batches = f"int(ceil((sum(weight) - max(weight)) / {self.cell_shingles}))"
        block_stats = aggregate_by(
            component_sizes,
            ["block"],
            largest="max(struct(weight, class_no)).class_no",
            visits=num_batches,
        )
        members = Lookup(block_stats.where("visits > 0"), "block").join(clustered)
        build_side = with_columns(
            members,
            cell="pmod(hash(node), cells)",
            visit="explode(sequence(0, visits - 1))",
        )
        outliers = members.where("class_no != largest")
        probe_side = with_columns(
            outliers,
            cell="explode(sequence(0, cells - 1))",
            visit="pmod(hash(node), visits)",
        )
        return build_side.unionByName(
            probe_side.where("cell != pmod(hash(node), cells)")
        )
