"""Jobs that profile the columns of the large datasets and the relationships between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from rxassay.functions.sql import project
from rxassay.functions.types import is_text
from rxassay.operators import (
    cells,
    dependencies,
    formats,
    relations,
    sketches,
    table_catalog,
)
from rxassay.operators.skew import with_row_number
from rxassay.sources.catalogs import write_catalog
from rxassay.sources.outputs import resolve_output_root
from rxassay.sources.tables import ROW_NO, load, load_data_columns, load_datasets


def _is_date_candidate(field: StructField) -> bool:
    return is_text(field) and ("date" in field.name or field.name.endswith("_on"))


def catalog_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the catalog from a full scan of the datasets and save it."""
    inferred_df = table_catalog.catalog_tables(load_datasets(spark, data_dir), ROW_NO)
    catalog = with_row_number(inferred_df, "rule_id", ["dataset", "column_sequence"])
    write_catalog(
        catalog.withColumnRenamed("dataset", "file_name"),
        f"{resolve_output_root(spark, output_dir)}/catalog/tables",
    )
    return catalog.drop("rule_id")


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's rows, columns and distinct column names."""
    return cells.table_shapes(load_data_columns(spark, data_dir))


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 encounters per pharmacy as a preview for catalog review."""
    sample = table_catalog.head_sample(
        load(spark, data_dir, "encounters"), ROW_NO, "pharmacy_code"
    )
    return project(
        sample,
        ROW_NO,
        "pharmacy_code",
        "sample_no",
        "encounter_number",
        "encounter_date",
        "drug_name",
        "qty",
    )


def column_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each column's maximum string length or numeric value, for sizing target schemas."""
    return table_catalog.column_extents(load_data_columns(spark, data_dir))


def flag_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag mandatory, unique and primary key candidate columns using exact counts."""
    return table_catalog.profile_key_columns(load_datasets(spark, data_dir))


def column_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values per format pattern, such as A-9999, in every text column, as a basis for format rules."""
    return formats.count_column_formats(load_data_columns(spark, data_dir))


def date_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the date formats and day/month-ambiguous values in each text column with a date-like name."""
    tables = load_data_columns(
        spark, data_dir, ("stock_lots", "prescriptions", "till_receipts", "encounters")
    )
    return table_catalog.count_date_layouts(
        cells.select_columns_where(tables, _is_date_candidate)
    )


def currency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, negative and zero amounts in every column with a currency-like name."""
    return table_catalog.audit_currency_columns(
        load_data_columns(
            spark, data_dir, ("stock_lots", "till_receipts", "encounters")
        )
    )


def flag_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns that share a value with another column in the same dataset."""
    return relations.foreign_key_flags(load_data_columns(spark, data_dir))


def discover_lookup_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest lookup columns: those whose values are almost all contained in a column of another dataset."""
    return relations.find_lookup_candidates(load_data_columns(spark, data_dir))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each catalogued foreign key that are missing from its lookup column."""
    return relations.find_orphan_references(
        load_data_columns(spark, data_dir), load(spark, data_dir, "table_rules")
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to cheaply screen wide datasets for candidate keys."""
    return sketches.approx_distinct_counts(load_data_columns(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent values in every text column, such as defaults and placeholders."""
    return sketches.approx_frequent_values(load_data_columns(spark, data_dir))


def approx_outlier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of every numeric column and count its outliers, without sorting."""
    return sketches.approx_outlier_profile(load_data_columns(spark, data_dir))


def approx_column_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text columns with similar content under different names, within and across datasets."""
    return sketches.approx_column_overlap(load_data_columns(spark, data_dir))


def discover_column_dependencies(
    spark: SparkSession, data_dir: str, max_pct: float = dependencies.MAX_VIOLATION_PCT
) -> DataFrame:
    """Find approximate functional dependencies between columns and count the rows that violate them."""
    return dependencies.find_approximate_dependencies(
        load_data_columns(spark, data_dir), max_pct
    )
