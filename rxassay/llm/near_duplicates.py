"""Cluster near-duplicate documents using banded DartMinHash signatures.

No step enumerates all pairs within a bucket, and bucket sizes are not capped:

1. Exact duplicates are collapsed into one text.
2. Each text is compared with the most central text in each of its buckets, which resolves nearly every bucket.
3. Buckets that still contain several clusters (form letters, for example) go to ``set_search``. It counts shared
   shingles using inverted lists, has no false negatives, and emits at most one edge per text and cell.

Every edge is verified against the full weighted shingle sets of both texts.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame

from rxassay.functions.sql import with_columns, let, literal, project, aggregate_by
from rxassay.llm.darts import band_keys, weighted_shingles
from rxassay.llm.divide_skip import ScanCountIndex
from rxassay.llm.rows import content_hash, apply_text_udf, pack_columns, unpacked
from rxassay.llm.set_search import SetSearch, with_component_id
from rxassay.operators.skew import Lookup, salted_join
from rxassay.sources.scratch import TempTables


@dataclass(frozen=True)
class NearDuplicateConfig:
    """When two texts are near duplicates. The default bands miss a pair at the threshold once in 20,000."""

    words: int = 5
    threshold: float = 0.8
    bands: int = 25
    rows: int = 5

    def units(self, text: str) -> np.ndarray:
        return weighted_shingles(text, self.words).view(np.int64)

    def buckets(self, text: str) -> np.ndarray:
        return band_keys(weighted_shingles(text, self.words), self.bands, self.rows)


def _has_duplicate_ids(documents: DataFrame) -> bool:
    """Check for duplicate ``doc_id`` values. Unique ids let callers skip shuffling texts to deduplicate rows."""
    return (
        not aggregate_by(documents, ["doc_id"], rows="count(*)")
        .where("rows > 1")
        .isEmpty()
    )


def _distinct_texts(documents: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return one ``node`` per distinct text, with its ``buckets``. Materialize the result: ids are nondeterministic."""
    bucketed_df = apply_text_udf(
        documents, "text", config.buckets, "buckets array<bigint>"
    )
    texts_df = aggregate_by(
        bucketed_df, ["digest", "buckets"], doc_id="min(doc_id)", copies="count(*)"
    )
    return with_columns(texts_df, node="monotonically_increasing_id()")


def _find_candidates(texts_df: DataFrame) -> DataFrame:
    """Return the nodes that share ``buckets``. Nodes nearer the centre of their cluster have larger buckets."""
    members_df = project(texts_df, "node", bucket="explode(buckets)")
    shared_buckets = Lookup(
        members_df.groupBy("bucket").count().where("count > 1"), "bucket"
    )
    centrality = "struct(sum(count) AS company, bit_xor(bucket) AS lot)"
    return aggregate_by(
        shared_buckets.join(members_df),
        ["node"],
        buckets="collect_list(bucket)",
        centrality=centrality,
    )


def _compute_shingles(
    documents: DataFrame,
    wanted: DataFrame,
    config: NearDuplicateConfig,
    has_duplicate_ids: bool,
) -> DataFrame:
    """Compute the shingles (``units``) of each text in ``wanted`` from one of its source documents."""
    join_key = "struct(doc_id, digest)"
    matched_df = Lookup(project(wanted, "node", source=join_key), "source").join(
        project(documents, "text", source=join_key)
    )
    texts_df = project(
        matched_df.dropDuplicates(["node"]) if has_duplicate_ids else matched_df,
        "node",
        "text",
    )
    shingles_df = apply_text_udf(texts_df, "text", config.units, "units array<bigint>")
    return project(shingles_df, "node", "units", size="size(units)")


def _links(pairs: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """Return the (``node``, ``parent``) pairs whose exact Jaccard similarity meets the threshold.

    Pairs are looked up against their nodes' shingles. On the parent side, only the few referenced rows are shuffled.
    """
    pair_lookup = Lookup(pairs, "node")
    parent_lookup = Lookup(project(pair_lookup.table, "parent").distinct(), "parent")
    nodes_df = pair_lookup.join(shingles)
    parents_df = parent_lookup.join(
        project(shingles, parent="node", others="units"), "semi"
    )
    joined_df = salted_join(nodes_df, parents_df, ["parent"], row_bytes="8L * size")
    similarity = let(
        "common",
        "size(array_intersect(units, others))",
        "common / (size(units) + size(others) - common)",
    )
    return project(
        joined_df.where(f"{similarity} >= {literal(threshold)}"), "node", "parent"
    )


def _find_unresolved_buckets(
    non_centres_df: DataFrame, roots_df: DataFrame
) -> DataFrame:
    """Return the non-centre members of each bucket (``key``) in which those members span several clusters."""
    members_df = with_component_id(
        project(non_centres_df, "node", key="bucket"), roots_df
    )
    mixed_buckets_df = aggregate_by(
        members_df, ["key"], is_mixed="min(class_no) != max(class_no)"
    ).where("is_mixed")
    return project(
        Lookup(mixed_buckets_df, "key").join(members_df, "semi"), "node", "key"
    )


def _build_clusters(
    documents: DataFrame, config: NearDuplicateConfig, has_duplicate_ids: bool
) -> Lookup:
    """Build a lookup from text ``digest`` to ``class_size`` and representative (``keeper``) for multi-row clusters."""
    documents = project(
        documents.where("text IS NOT NULL"),
        "doc_id",
        "text",
        digest=content_hash("text"),
    )
    with TempTables(documents.sparkSession) as temp_tables:
        search = SetSearch(
            temp_tables,
            Fraction(config.threshold).limit_denominator(10**6),
            index=ScanCountIndex,
        )
        texts_df = temp_tables.stored(_distinct_texts(documents, config))
        candidates_df = temp_tables.stored(_find_candidates(texts_df))
        shingles = temp_tables.stored(
            _compute_shingles(
                documents,
                texts_df.join(candidates_df, "node", "semi"),
                config,
                has_duplicate_ids,
            )
        )

        members_df = project(
            candidates_df, "node", "centrality", bucket="explode(buckets)"
        )
        centre_lookup = Lookup(
            aggregate_by(
                members_df, ["bucket"], parent="max(struct(centrality, node)).node"
            ),
            "bucket",
        )
        non_centres_df = centre_lookup.join(members_df.drop("centrality")).where(
            "node != parent"
        )
        star_pairs_df = project(non_centres_df, "node", "parent").distinct()
        roots_df = search.components(_links(star_pairs_df, shingles, config.threshold))

        with_sizes_df = _find_unresolved_buckets(non_centres_df, roots_df).join(
            shingles.drop("units").hint("merge"), "node"
        )
        unresolved_df, metrics = temp_tables.measured(with_sizes_df, members="count(*)")
        if metrics["members"]:
            roots_df = search.roots(
                search.blocks(unresolved_df),
                project(shingles, "node", shingles="units"),
                known=roots_df,
            )

        clustered_df = temp_tables.stored(
            with_component_id(texts_df.drop("buckets"), roots_df)
        )
        representative = "min(struct(doc_id IS NULL AS is_unnamed, doc_id, digest))"
        totals_df = aggregate_by(
            clustered_df, ["class_no"], class_size="sum(copies)", keeper=representative
        ).where("class_size > 1")
        return Lookup(
            project(
                Lookup(totals_df, "class_no").join(clustered_df),
                "digest",
                "class_size",
                "keeper",
            ),
            "digest",
        )


def _assign_clusters(documents: DataFrame, clusters: Lookup) -> DataFrame:
    joined_df = clusters.join(
        pack_columns(documents, digest=content_hash("text")), "left"
    )
    return with_columns(
        joined_df,
        is_kept="keeper IS NULL OR (keeper.doc_id <=> row.doc_id AND keeper.digest = digest)",
    )


def _find_modified_documents(documents: DataFrame, originals: DataFrame) -> Lookup:
    """Return the ``doc_id`` and original ``digest`` of each document whose text differs from its original."""

    def hash_unique_documents(df: DataFrame, hash_column: str) -> DataFrame:
        hashes_df = aggregate_by(
            df,
            ["doc_id"],
            rows="count(*)",
            **{hash_column: f"min({content_hash('text')})"},
        )
        return hashes_df.where("rows = 1").drop("rows")

    joined_df = hash_unique_documents(originals, "digest").join(
        hash_unique_documents(documents, "current").hint("merge"), "doc_id"
    )
    return Lookup(joined_df.where("digest != current").drop("current"), "doc_id")


def label_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Add ``class_id``, ``class_size`` and ``is_kept`` to rows with ``doc_id`` and ``text``.

    A cluster is a connected component of near-duplicate documents. Its id is its lowest ``doc_id``, and that document
    is kept. Ties between different texts with that id are broken by digest. Null ids sort last.

    Each null text forms its own cluster. Texts without words, including the empty string, match only exact duplicates.
    Duplicate rows get the same labels, existing columns with the output names are replaced, and texts are never
    truncated. Empty input produces empty output.
    """
    return unpacked(
        _assign_clusters(
            documents, _build_clusters(documents, config, _has_duplicate_ids(documents))
        ),
        class_id="coalesce(keeper.doc_id, row.doc_id)",
        class_size="coalesce(class_size, 1L)",
        is_kept="is_kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one unchanged row per ``label_near_duplicates`` cluster, even if that row is duplicated.

    Removing shared passages can hide a near duplicate. If ``originals`` with the same ids are given, a document is
    also dropped when its original text is in a cluster with a lower id. Null and duplicate ids have no original.
    """
    has_duplicate_ids = _has_duplicate_ids(documents)
    texts_df = project(documents, "doc_id", "text")
    if originals is None:
        retained_df = _assign_clusters(
            documents, _build_clusters(texts_df, config, has_duplicate_ids)
        ).where("is_kept")
    else:
        modified_lookup = _find_modified_documents(texts_df, originals)
        versions_df = texts_df.union(
            modified_lookup.join(project(originals, "doc_id", "text"), "semi")
        )
        clusters = _build_clusters(versions_df, config, has_duplicate_ids)
        is_representative = "coalesce(keeper.doc_id = doc_id, true)"
        original_labels = Lookup(
            project(
                clusters.join(modified_lookup.table, "left"),
                "doc_id",
                led=is_representative,
            ),
            "doc_id",
        )
        labelled_df = original_labels.join(
            with_columns(_assign_clusters(documents, clusters), doc_id="row.doc_id"),
            "left",
        )
        retained_df = labelled_df.where(
            f"if(led IS NULL, is_kept, led AND {is_representative})"
        )
    if not has_duplicate_ids:
        return unpacked(retained_df)
    representatives_df = retained_df.where("keeper IS NOT NULL").dropDuplicates(
        ["digest"]
    )
    return unpacked(
        retained_df.where("keeper IS NULL")
        .select("row")
        .union(representatives_df.select("row"))
    )
