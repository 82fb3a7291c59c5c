"""Jobs that infer, review and maintain the catalog of the raw zone."""

from pyspark.sql import DataFrame, SparkSession

from rxassay.functions.sql import project
from rxassay.operators import entities, file_catalog, rules
from rxassay.operators.checks import CHECKS
from rxassay.operators.discovery import Registry, skipped_files
from rxassay.session import run_concurrently
from rxassay.sources.catalogs import write_catalog
from rxassay.sources.outputs import (
    resolve_output_root,
    list_published_versions,
    read_table,
    replace_table,
)
from rxassay.sources.scratch import checkpoint
from rxassay.sources.sheets import FILE_COLUMN_KEY, IS_NUMERIC, Sheets, decode_files
from rxassay.sources.tables import load, load_all


def _load_all_sheets(spark: SparkSession, data_dir: str) -> Sheets:
    return Sheets.read(load(spark, data_dir, "landing_files"), workbooks=True)


def _select_column_flags(spark: SparkSession, data_dir: str, *flags: str) -> DataFrame:
    return project(
        file_catalog.column_flags(_load_all_sheets(spark, data_dir)),
        *FILE_COLUMN_KEY,
        *flags,
    )


def _load_registered_sheets(spark: SparkSession, data_dir: str) -> list:
    """Return the sheets of the registered sources and the file listing of the entire raw zone."""
    files, registry_df = load_all(spark, data_dir, "landing_files", "source_registry")
    registry = Registry(registry_df)
    read_tasks = [
        lambda: Sheets.read(registry.registered(files), workbooks=True),
        lambda: registry.discover(files),
    ]
    return run_concurrently(spark, read_tasks)


def save_catalog(sheets: Sheets, discovered_files: DataFrame, root: str) -> DataFrame:
    """Infer and save the catalog, along with the files that share each column name and the skipped files."""
    catalog = file_catalog.build_catalog(sheets, discovered_files)
    write_tasks = [
        lambda: write_catalog(
            file_catalog.as_rules(catalog), f"{root}/catalog/inferred"
        ),
        lambda: replace_table(
            file_catalog.shared_columns(catalog), f"{root}/catalog/shared_columns"
        ),
        lambda: replace_table(
            skipped_files(discovered_files, sheets.failures()),
            f"{root}/catalog/skipped_files",
        ),
    ]
    run_concurrently(catalog.sparkSession, write_tasks)
    return catalog


def build_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer and save a catalog row for each column of every registered CSV file and workbook, using all records."""
    return save_catalog(
        *_load_registered_sheets(spark, data_dir),
        resolve_output_root(spark, output_dir),
    )


def review_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the data stewards' edits into the catalog and save it. The new version's marker signals completion."""
    reviewed_df = checkpoint(
        rules.apply_edits(*load_all(spark, data_dir, "file_rules", "rule_edits"))
    )
    write_catalog(
        reviewed_df, f"{resolve_output_root(spark, output_dir)}/catalog/reviewed"
    )
    editable_columns = [
        name for name in reviewed_df.columns if name in rules.EDITABLE_FIELDS
    ]
    return project(reviewed_df, "rule_id", *rules.RULE_EDIT_KEYS, *editable_columns)


def refresh_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a newly inferred catalog into the stored one (seeded from the manual rules), preserving reviewed flags."""
    output_path = f"{resolve_output_root(spark, output_dir)}/catalog/entries"
    if list_published_versions(spark, output_path):
        existing_df = read_table(spark, output_path)
    else:
        existing_df = file_catalog.saved_entries(load(spark, data_dir, "file_rules"))
    inferred_df = file_catalog.build_catalog(*_load_registered_sheets(spark, data_dir))
    return replace_table(
        file_catalog.refresh_entries(existing_df, inferred_df), output_path
    )


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each column in every file from all of its values."""
    return project(
        _load_all_sheets(spark, data_dir).columns(),
        *FILE_COLUMN_KEY,
        "data_type",
        is_numeric=IS_NUMERIC,
    )


def flag_auto_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag file columns that increment by one, like auto-generated keys."""
    return _select_column_flags(
        spark, data_dir, "step_count", "unit_steps", "is_auto_gen"
    )


def flag_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag file columns that contain yes/no defaults, personal identifiers or encoded values."""
    return _select_column_flags(
        spark, data_dir, "is_default", "is_sensitive", "is_encrypted"
    )


def flag_money_and_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag file columns that contain currency amounts or physical measurements."""
    return _select_column_flags(spark, data_dir, "is_currency", "is_measurement")


def flag_file_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest primary and foreign keys for every file. The catalog leaves these two flags to the data stewards."""
    return file_catalog.key_flags(_load_all_sheets(spark, data_dir))


def tag_amount_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amounts and quantities in each file column using keyword lists, including spelled-out numbers."""
    return entities.count_money_and_quantity_cells(_load_all_sheets(spark, data_dir))


def sampled_catalog_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where a catalog inferred from each file's first 100 records differs from the full-scan catalog."""
    return file_catalog.sampling_errors(
        decode_files(load(spark, data_dir, "landing_files"), workbooks=True)
    )


def normalize_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manual rule in the form the checks use: dataset, normalized column name and boolean flags."""
    normalized_df = rules.normalize_rules(load(spark, data_dir, "file_rules"))
    return project(
        normalized_df,
        "rule_id",
        "dataset",
        "column_name",
        *(f"is_{check}" for check in CHECKS),
        "is_currency",
    )


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's mandatory, unique, sensitive, encrypted and currency columns."""
    return rules.summarize_rules(load(spark, data_dir, "file_rules"))


def unused_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets that have rules but no CSV file or workbook with a matching name in the raw zone."""
    return rules.find_unused_rules(
        *load_all(spark, data_dir, "file_rules", "landing_files")
    )


def rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find column names that are flagged in some datasets but not in others."""
    return rules.find_rule_conflicts(load(spark, data_dir, "file_rules"))


def similar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the catalog's shared column names and the files that contain them."""
    return rules.similar_columns(load(spark, data_dir, "file_rules"))


def currency_named_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules with a currency-like column name and report whether their currency flag is set."""
    return rules.find_currency_named_columns(load(spark, data_dir, "file_rules"))
