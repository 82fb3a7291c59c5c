"""Jobs that ingest the raw zone and validate it against the catalog."""

from pyspark.sql import DataFrame, SparkSession

from rxassay.functions.paths import IS_WORKBOOK
from rxassay.operators import intake
from rxassay.operators.discovery import Registry
from rxassay.operators.stock_sheets import consolidate_stock
from rxassay.sources.outputs import resolve_output_root, replace_table
from rxassay.sources.scratch import checkpoint
from rxassay.sources.sheets import Sheets, decode_files, failures
from rxassay.sources.tables import load, load_all, repartition_if_small
from rxassay.sources.workbooks import (
    decode_workbooks,
    explode_non_null_cells,
    read_sparse_blocks,
)


def _ingest(decoded_df: DataFrame, failures_path: str) -> DataFrame:
    checkpointed_df = checkpoint(decoded_df)
    replace_table(failures(checkpointed_df), failures_path)
    return intake.file_cells(checkpointed_df)


def _load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        load(spark, data_dir, "landing_files").where(IS_WORKBOOK), "file_path"
    )


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw zone, numbering each registered source's accepted files and giving a skip reason for the rest."""
    files, registry_df = load_all(spark, data_dir, "landing_files", "source_registry")
    return Registry(registry_df).discover(files)


def read_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all CSV files into one table of cells, and write a list of the unreadable ones."""
    decoded_df = decode_files(load(spark, data_dir, "landing_files"))
    return _ingest(
        decoded_df,
        f"{resolve_output_root(spark, output_dir)}/intake/unreadable_csv_files",
    )


def read_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the first sheet of all workbooks into one table of cells, and write a list of the unreadable ones."""
    decoded_df = decode_workbooks(_load_workbooks(spark, data_dir))
    return _ingest(
        decoded_df,
        f"{resolve_output_root(spark, output_dir)}/intake/unreadable_workbooks",
    )


def filled_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the non-null workbook cells, which keeps the cost low regardless of sheet dimensions."""
    return explode_non_null_cells(read_sparse_blocks(_load_workbooks(spark, data_dir)))


def file_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the size, encoding, readability and shape of every CSV file."""
    return intake.file_shapes(decode_files(load(spark, data_dir, "landing_files")))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the column names of every CSV file and report which column is kept when names collide."""
    return intake.clean_headers(decode_files(load(spark, data_dir, "landing_files")))


def bind_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve which catalog checks apply to each column of each CSV file."""
    files, rules = load_all(spark, data_dir, "landing_files", "file_rules")
    return intake.bind_rules_to_files(decode_files(files), rules)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each file's missing and additional columns relative to the catalog schema."""
    files, rules = load_all(spark, data_dir, "landing_files", "file_rules")
    return intake.detect_schema_drift(decode_files(files), rules)


def renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely renames behind schema drift by pairing each missing column with an additional one."""
    files, rules = load_all(spark, data_dir, "landing_files", "file_rules")
    return intake.detect_renamed_columns(decode_files(files), rules)


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells in each file that do not match their column's catalogued type."""
    files, rules = load_all(spark, data_dir, "landing_files", "file_rules")
    return intake.count_type_violations(Sheets.of(decode_files(files)), rules)


def consolidate_stock_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load every source's stock sheets into one typed table, which also retains the raw text of invalid cells."""
    stock = consolidate_stock(decode_files(load(spark, data_dir, "landing_files")))
    return replace_table(
        stock, f"{resolve_output_root(spark, output_dir)}/curated/consolidated_stock"
    ).drop("bad_text")
