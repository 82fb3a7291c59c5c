"""Jobs for column lineage and impact analysis."""

from pyspark.sql import DataFrame, SparkSession

from rxassay.operators import lineage
from rxassay.operators.discovery import Registry
from rxassay.session import run_concurrently
from rxassay.sources.outputs import resolve_output_root, replace_table
from rxassay.sources.sheets import decode_files
from rxassay.sources.tables import load, load_all


def _build_lineage_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, Registry]:
    files, registry_df = load_all(spark, data_dir, "landing_files", "source_registry")
    registry = Registry(registry_df)
    discovered_files = registry.discover(files)
    decoded_df = decode_files(registry.registered(files), workbooks=True)
    return (
        lineage.build_lineage_edges(discovered_files, decoded_df),
        discovered_files,
        registry,
    )


def build_lineage_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw zone's lineage graph of sources, files and columns, and the list of unregistered folders.

    Returns the edges.
    """
    lineage_dir = f"{resolve_output_root(spark, output_dir)}/lineage"
    edges, discovered_files, registry = _build_lineage_graph(spark, data_dir)
    saved_edges = replace_table(edges, f"{lineage_dir}/edges")
    run_concurrently(
        spark,
        [
            lambda: replace_table(
                lineage.build_lineage_nodes(saved_edges, discovered_files, registry),
                f"{lineage_dir}/nodes",
            ),
            lambda: replace_table(
                lineage.find_unregistered_folders(discovered_files),
                f"{lineage_dir}/unregistered_folders",
            ),
        ],
    )
    return saved_edges


def lineage_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lineage graph's nodes with their attributes and degrees."""
    return lineage.build_lineage_nodes(*_build_lineage_graph(spark, data_dir))


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the catalogued datasets into connected components linked by shared column names."""
    return lineage.cluster_datasets(load(spark, data_dir, "file_rules"))
