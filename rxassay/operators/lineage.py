"""Build the directed lineage graph of sources, files and column names."""

from pyspark.sql import DataFrame

from rxassay.functions.sql import project, named_struct, aggregate_by
from rxassay.operators.discovery import SOURCE_DETAILS, Registry
from rxassay.operators.graphs import cluster_by_shared_keys
from rxassay.operators.rules import normalize_rule_names


def build_lineage_edges(discovered: DataFrame, decoded: DataFrame) -> DataFrame:
    """Return the distinct source-to-file and file-to-column edges for accepted files."""
    files = discovered.where("status = 'accepted'").join(
        project(decoded, "file_path", "header"), "file_path", "left"
    )
    file_edge = named_struct(
        from_type="'source'",
        from_name="source_name",
        to_type="'file'",
        to_name="file_name",
    )
    column_edge = named_struct(
        from_type="'file'", from_name="file_name", to_type="'column'", to_name="name"
    )
    edges_expr = f"concat(array({file_edge}), transform(coalesce(header, array()), name -> {column_edge}))"
    return project(files, f"inline({edges_expr})").distinct()


def build_lineage_nodes(
    edges: DataFrame, discovered: DataFrame, registry: Registry
) -> DataFrame:
    """Return every node with its degrees and attributes, including sources that sent only unsupported files."""
    endpoints = project(
        edges,
        "stack(2, from_type, from_name, 'from', to_type, to_name, 'to') AS (node_type, node_name, side)",
    )
    source_details = registry.with_details(
        project(discovered, "source_name").distinct()
    )
    source_nodes = project(
        source_details, *SOURCE_DETAILS, node_type="'source'", node_name="source_name"
    )
    accepted_files = discovered.where("status = 'accepted'")
    file_nodes = project(
        accepted_files,
        node_type="'file'",
        node_name="file_name",
        delivery="struct(source_name, file_id)",
    )
    return aggregate_by(
        endpoints.unionByName(source_nodes, allowMissingColumns=True).unionByName(
            file_nodes, allowMissingColumns=True
        ),
        ["node_type", "node_name"],
        **{name: f"max({name})" for name in SOURCE_DETAILS},
        file_id="max(delivery).file_id",
        in_degree="count_if(side = 'to')",
        out_degree="count_if(side = 'from')",
    )


def find_unregistered_folders(discovered: DataFrame) -> DataFrame:
    """Return the folders that contain files but are not in the registry, with their file counts."""
    return aggregate_by(
        discovered.where("status = 'unregistered'"),
        ["source_name"],
        file_count="count(*)",
    )


def cluster_datasets(rules: DataFrame) -> DataFrame:
    """Assign each catalogued dataset to a connected ``component``, linking datasets that share a column name."""
    normalized_rules = normalize_rule_names(rules.where("file_name IS NOT NULL"))
    shared_keys = project(
        normalized_rules, node="dataset", key="column_name"
    ).distinct()
    components = cluster_by_shared_keys(
        project(normalized_rules, "dataset").distinct(), "dataset", shared_keys
    )
    with_sizes = components.with_totals(component_size="count(*)").frame
    return project(with_sizes, "dataset", "cluster AS component", "component_size")
