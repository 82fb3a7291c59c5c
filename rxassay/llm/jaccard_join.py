"""Exact Jaccard similarity self-join of documents on word shingles, returning connected components or similar pairs.

All links are found by the T-occurrence search in ``divide_skip``. Spark handles blocking: it co-locates candidate sets
in the same task without missing any pair. Identical sets are deduplicated into one node. Each set is hash-partitioned
into more parts than two similar sets can differ in, so similar sets have at least one identical part (Arasu et al.,
VLDB 2006). Nodes that share a part are passed to ``set_search``; most documents share none.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from rxassay.functions.sql import with_columns, project, aggregate_by
from rxassay.llm.rows import apply_text_udf
from rxassay.llm.set_search import CELL_SHINGLES, SetSearch, with_component_id
from rxassay.operators.skew import Lookup
from rxassay.sources.scratch import TempTables, stored_table

# Odd multipliers for mixing the bits of a 64-bit hash.
_CHAIN = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
# Growth factor between consecutive size classes. Also the ratio of parts to required blocking keys, which lets a set
# skip its smallest parts.
_GROWTH_FACTOR = Fraction(5, 4)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> 32)) * _SPREAD
    return hashes ^ (hashes >> 32)


@dataclass(frozen=True)
class ShingleConfig:
    """Shingle length in ``words``, and the minimum Jaccard similarity (``threshold``) for two texts to be linked."""

    words: int = 3
    threshold: float = 0.9

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def _size_classes(self) -> list[tuple[int, int, int, int]]:
        """The minimum set size, maximum set size, number of parts and number of blocking keys for each size class."""
        classes, low = [], 1
        while low < 1 << 31:
            high = math.floor(low * _GROWTH_FACTOR)
            num_keys = math.floor(2 * high * (1 - self.ratio) / (1 + self.ratio)) + 1
            classes.append(
                (
                    math.ceil(low * self.ratio),
                    high,
                    math.ceil(num_keys * _GROWTH_FACTOR),
                    num_keys,
                )
            )
            low = high + 1
        return classes

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct shingles in a text."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.encode().lower().split()), np.uint64
        )
        width = min(self.words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (
                _mix_hashes(hashes) * _CHAIN
                + word_hashes[offset : offset + len(hashes)]
            )
        sorted_hashes = np.sort(_mix_hashes(hashes))
        return np.concatenate(
            [
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            ]
        )

    def part_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return the blocking keys of a shingle set: hashes of its largest parts in each applicable size class.

        Two similar sets share at least one key in the size class of the larger set. They differ in fewer parts than
        either emits, and both rank parts the same way, so both emit their highest-ranked common part.
        """
        keys = [shingles[:0]]
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
        for min_size, max_size, num_parts, num_keys in self._size_classes:
            if min_size > len(shingles):
                break
            if max_size >= len(shingles):
                lower_bounds = np.arange(num_parts, dtype=np.uint64) * np.uint64(
                    (1 << 64) // num_parts
                )
                offsets = np.append(
                    np.searchsorted(shingles, lower_bounds), len(shingles)
                )
                part_hashes = np.diff(prefix_sums[offsets]) + _mix_hashes(
                    lower_bounds + np.uint64(max_size)
                )
                keys.append(
                    part_hashes[np.argsort(-np.diff(offsets), kind="stable")[:num_keys]]
                )
        return np.concatenate(keys).view(np.int64)

    def outline(self, text: str) -> tuple[int, bytes, np.ndarray]:
        shingles = self.shingles(text)
        return (
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            self.part_keys(shingles),
        )

    def whole_set(self, text: str) -> tuple[bytes, np.ndarray]:
        shingles = self.shingles(text)
        return xxh3_128_digest(shingles.tobytes()), shingles.view(np.int64)


def _compute_shingle_sets(
    texts_df: DataFrame, candidates_df: DataFrame, config: ShingleConfig
) -> DataFrame:
    """Return the ``shingles`` of the candidate nodes. Recomputing is cheaper than storing them for every document."""
    matched_df = Lookup(project(candidates_df, "name").distinct(), "name").join(
        texts_df, "semi"
    )
    shingled_df = apply_text_udf(
        matched_df,
        "text",
        config.whole_set,
        "read struct<digest binary, shingles array<bigint>>",
    )
    distinct_df = project(shingled_df, "read.*").dropDuplicates(["digest"])
    return project(
        distinct_df.join(candidates_df.hint("merge"), "digest"), "node", "shingles"
    )


def _prepare_join_inputs(
    documents: DataFrame, config: ShingleConfig, search: SetSearch
) -> tuple[DataFrame, ...]:
    """Return per-row signatures, one node per distinct set, the candidate blocks, and the candidates' shingle sets."""
    texts_df = project(documents, "text", name="struct(doc_id)")
    temp_tables = search.work
    signature_schema = "outline struct<size bigint, digest binary, keys array<bigint>>"
    signatures_df = project(
        apply_text_udf(texts_df, "text", config.outline, signature_schema),
        "name",
        "outline.*",
    )
    rows_df = temp_tables.stored(
        with_columns(signatures_df, row_id="monotonically_increasing_id()")
    )
    node_aggs = {"node": "min(row_id)", "name": "struct(min(name.doc_id) AS doc_id)"}
    nodes_df = temp_tables.stored(
        aggregate_by(
            rows_df.where("size > 0"), ["digest"], **node_aggs, copies="count(*)"
        )
    )

    tagged_df = Lookup(
        project(nodes_df.where("copies > 1"), "digest", "node"), "digest"
    ).join(rows_df, "left")
    keys_df = project(
        tagged_df.where("node IS NULL OR node = row_id"),
        "size",
        node="row_id",
        key="explode(keys)",
    )
    blocks_df = search.blocks(keys_df)
    return (
        rows_df,
        nodes_df,
        blocks_df,
        temp_tables.stored(
            _compute_shingle_sets(
                texts_df, nodes_df.join(blocks_df.hint("merge"), "node", "semi"), config
            )
        ),
    )


def jaccard_components(
    documents: DataFrame,
    config: ShingleConfig = ShingleConfig(),
    cell_shingles: int = CELL_SHINGLES,
) -> DataFrame:
    """Assign each document to a connected component of the Jaccard similarity graph.

    Reads ``doc_id`` and ``text``, and returns ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size``.

    Texts are tokenized on ASCII whitespace, and only A to Z are lowercased. A text shorter than the shingle length
    yields one shingle. Texts are not truncated, and shingles are compared by their 64-bit hashes. The threshold is
    inclusive, and a component's id is its lowest non-null ``doc_id``.

    A null or blank text has no shingles and forms a singleton component. There is one output row per input row, so
    duplicates are preserved, and sharing an id does not link two rows. Other columns are ignored regardless of their
    names. Empty input produces empty output.
    """
    with TempTables(documents.sparkSession) as temp_tables:
        search = SetSearch(temp_tables, config.ratio, cell_shingles)
        rows_df, nodes_df, blocks_df, sets_df = _prepare_join_inputs(
            documents, config, search
        )
        components_df = temp_tables.stored(
            with_component_id(nodes_df, search.roots(blocks_df, sets_df))
        )

        stats_df = aggregate_by(
            components_df,
            ["class_no"],
            lowest="min(name.doc_id)",
            members="sum(copies)",
        ).where("members > 1")
        component_lookup = Lookup(
            project(
                Lookup(stats_df, "class_no").join(components_df),
                "digest",
                "lowest",
                "members",
            ),
            "digest",
        )
        labelled_df = project(
            component_lookup.join(rows_df.drop("keys"), "left"),
            "name.doc_id",
            n_shingles="size",
            component_id="coalesce(lowest, name.doc_id)",
            component_size="coalesce(members, 1L)",
        )
        return stored_table(labelled_df)


@dataclass(frozen=True)
class JaccardJoin:
    """Result of ``jaccard_join``. Rows with identical shingle sets share a ``set_key``; links connect sets, not rows.

    ``members`` has each row's ``doc_id``, ``n_shingles``, ``set_key`` and ``n_links`` (the number of other rows linked
    to it, including exact duplicates). ``links`` has ``set_key``, ``other_set_key``, the lowest id in each set as
    ``doc_id`` and ``other_doc_id`` (lower id first), and their ``jaccard`` similarity.
    """

    members: DataFrame
    links: DataFrame


def jaccard_join(
    documents: DataFrame,
    config: ShingleConfig = ShingleConfig(),
    cell_shingles: int = CELL_SHINGLES,
) -> JaccardJoin:
    """Return all similar pairs, handling texts, ids and other columns the same way as ``jaccard_components``.

    A row without shingles has a null ``set_key`` and no links. Exact duplicates add no pairs, but n distinct, mutually
    similar texts produce n(n - 1)/2 links, all of which are returned. Use ``jaccard_components`` if only the clusters
    are needed.
    """
    with TempTables(documents.sparkSession) as temp_tables:
        search = SetSearch(temp_tables, config.ratio, cell_shingles)
        rows_df, nodes_df, blocks_df, sets_df = _prepare_join_inputs(
            documents, config, search
        )
        pairs_df = temp_tables.stored(search.pairs(blocks_df, sets_df))
        for side in ("node", "partner"):
            side_df = project(
                nodes_df,
                **{side: "node", f"{side}_set": "struct(name.doc_id, digest, copies)"},
            )
            pairs_df = Lookup(
                side_df.join(project(sets_df, **{side: "node"}).hint("merge"), side),
                side,
            ).join(pairs_df)
        ordered_sides = {
            "low": "least(node_set, partner_set)",
            "high": "greatest(node_set, partner_set)",
        }
        edges_df = stored_table(project(pairs_df, "jaccard", **ordered_sides))

        unpivot_expr = "stack(2, low.digest, high.copies, high.digest, low.copies) AS (digest, links)"
        link_counts_df = project(edges_df, unpivot_expr).unionByName(
            project(nodes_df.where("copies > 1"), "digest", links="copies - 1")
        )
        members_df = project(
            Lookup(
                aggregate_by(link_counts_df, ["digest"], links="sum(links)"), "digest"
            ).join(rows_df.drop("keys"), "left"),
            "name.doc_id",
            n_shingles="size",
            set_key="if(size > 0, digest, NULL)",
            n_links="coalesce(links, 0L)",
        )
        key_columns = {"set_key": "low.digest", "other_set_key": "high.digest"}
        links_df = project(
            edges_df,
            **key_columns,
            doc_id="low.doc_id",
            other_doc_id="high.doc_id",
            jaccard="jaccard",
        )
        return JaccardJoin(stored_table(members_df), links_df)
