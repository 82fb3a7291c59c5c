"""Connected components and link depths for graphs with paths of any length.

Traversing one edge per Spark job would take as many jobs as a path has edges. Instead, the graph is split into
partitions of bounded size, each task fully traverses its own, and only paths that cross partitions need another pass.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rxassay.functions.sql import with_columns, is_in, project, aggregate_by
from rxassay.operators.cells import union_all
from rxassay.operators.skew import (
    SkewAwareGroups,
    Lookup,
    with_row_number,
    get_task_count,
)
from rxassay.settings import TASK_ROWS
from rxassay.sources.scratch import TempTables, stored_table


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each non-root node to the smallest node in its local component."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.chunked_array(
        [batch[column] for column in ("node", "parent") for batch in batches]
    )
    nodes = pc.unique(endpoints).sort()
    left, right = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    children = np.flatnonzero(roots != np.arange(len(nodes)))
    yield pa.record_batch(
        {"node": nodes.take(children), "parent": nodes.take(roots[children])}
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one parent and every parent is a root."""
    memberships = project(edges, "explode(array(node, parent)) AS member", "parent")
    return memberships.distinct().groupBy("member").count().where("count > 1").isEmpty()


def find_component_roots(
    edges: DataFrame, edge_count: int, min_tasks: int = 1
) -> DataFrame:
    """Given ``node``-``parent`` edges, return each non-root node with its component's smallest node as ``parent``.

    Alternates partition-local contraction with the large-star step of Kiveris et al. (SoCC 2014). The first pass
    distributes edges evenly. After that, a node has at most one parent per partition, so there are no hot keys. Every
    pass uses at least ``min_tasks`` tasks, regardless of the edge count.
    """
    temp_tables = TempTables(edges.sparkSession)
    partition_columns = ["node", "parent"]
    while True:
        tasks = max(min_tasks, get_task_count(edges, edge_count))
        partitioned = (
            edges.repartition(tasks, *partition_columns)
            if tasks > 1
            else edges.repartition(1)
        )
        edges, metrics = temp_tables.next_round(
            partitioned.mapInArrow(_contract, edges.schema), size="count(*)"
        )
        if tasks == 1:
            return edges
        if _has_converged(edges):
            return edges.distinct()
        grandparents = aggregate_by(
            edges, ["node"], grandparent="min(parent)"
        ).withColumnRenamed("node", "parent")
        edges = project(
            Lookup(grandparents, "parent").join(edges, "left"),
            "node",
            parent="coalesce(grandparent, parent)",
        )
        edge_count = metrics["size"]
        partition_columns = ["node"]


def cluster_by_shared_keys(
    nodes: DataFrame, node: str, shared_keys: DataFrame
) -> SkewAwareGroups:
    """Group rows that are transitively connected by shared keys.

    ``shared_keys`` has the columns ``node`` and ``key``. Each row's ``cluster`` is the smallest node in its component.
    Nodes that share a key are linked to the smallest of them rather than pairwise, so a hot key causes no quadratic
    growth in edges.
    """
    key_groups = SkewAwareGroups.of(
        shared_keys.where("key IS NOT NULL"), "key"
    ).with_totals(parent="min(node)")
    roots = find_component_roots(
        project(key_groups.frame.where("node != parent"), "node", "parent"),
        key_groups.rows,
    )
    labelled = nodes.join(roots.withColumnRenamed("node", node), node, "left")
    return SkewAwareGroups.of(
        with_columns(labelled, cluster=f"coalesce(parent, {node})").drop("parent"),
        "cluster",
    )


def _search_partition_bfs(links: pa.Table) -> pa.Table:
    """Run a multi-source BFS over one partition, seeding each node that has a ``depth`` at that depth.

    A visited node is marked ``is_open`` unless this partition contains all of its outgoing links.
    """
    endpoints = pa.chunked_array([*links["node"].chunks, *links["target"].chunks])
    nodes = pc.unique(endpoints)
    sources, targets = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    local_degrees = np.bincount(sources, minlength=len(nodes))
    is_open = np.ones(len(nodes), bool)
    depths = np.full(len(nodes), -1, np.int32)
    is_open[sources] = local_degrees[sources] < links["degree"].to_numpy()
    seed_depths = links["depth"].fill_null(-1).to_numpy()
    pending_by_depth = {
        int(depth): sources[seed_depths == depth]
        for depth in np.unique(seed_depths[seed_depths >= 0])
    }
    targets = targets[np.argsort(sources)]
    end_offsets = np.cumsum(local_degrees)
    while pending_by_depth:
        frontier = np.unique(pending_by_depth.pop(depth := min(pending_by_depth)))
        frontier = frontier[depths[frontier] < 0]
        depths[frontier], counts = depth, local_degrees[frontier]
        neighbors = targets[
            np.repeat(end_offsets[frontier] - np.cumsum(counts), counts)
            + np.arange(counts.sum())
        ]
        if len(neighbors):
            pending_by_depth[depth + 1] = np.append(
                neighbors, pending_by_depth.get(depth + 1, neighbors[:0])
            )
    visited = np.flatnonzero(depths >= 0)
    return pa.table(
        {
            "node": nodes.take(visited),
            "depth": depths[visited],
            "is_open": is_open[visited],
        }
    )


def range_partition_links(pages: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``target``, assigned to a partition (``slice``) of at most ``TASK_ROWS`` links.

    Range partitioning by node name keeps a site's pages together unless the site is too large for one task.
    """
    links = project(pages, "node", degree="size(targets)", target="explode(targets)")
    partition_expr = f"(link_no - 1) div {TASK_ROWS.of(pages.sparkSession)}"
    return with_columns(
        with_row_number(links, "link_no", ["node", "target"]), slice=partition_expr
    ).drop("link_no")


def compute_link_depths(pages: DataFrame, start_condition: str) -> DataFrame:
    """Compute each node's ``depth``: its shortest distance along ``targets`` from a node matching ``start_condition``.

    Each iteration searches only the partitions with links from frontier nodes, and stores only the improved depths.
    """
    with TempTables(pages.sparkSession) as temp_tables:
        pages = temp_tables.stored(pages)
        links = temp_tables.stored(range_partition_links(pages))
        depth_updates = [
            project(pages.where(start_condition), "node", depth="0", is_open="true")
        ]
        while True:
            frontier = depth_updates[-1].where("is_open").drop("is_open")
            known_depths = aggregate_by(
                union_all(depth_updates), ["node"], known="min(depth)"
            )
            active_partitions = [
                row.slice
                for row in project(links.join(frontier, "node", "semi"), "slice")
                .distinct()
                .collect()
            ]
            if not active_partitions:
                return stored_table(
                    project(
                        pages.join(known_depths, "node", "left"), "node", depth="known"
                    )
                )
            grouped_links = (
                links.where(is_in("slice", active_partitions))
                .join(frontier, "node", "left")
                .groupBy("slice")
            )
            candidates = grouped_links.applyInArrow(
                _search_partition_bfs, "node string, depth int, is_open boolean"
            )
            min_depths = project(
                aggregate_by(candidates, ["node"], best="min(struct(depth, is_open))"),
                "node",
                "best.*",
            )
            improved = min_depths.join(known_depths, "node", "left").where(
                "known IS NULL OR depth < known"
            )
            depth_updates.append(temp_tables.stored(improved.drop("known")))
