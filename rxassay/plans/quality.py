"""Data quality jobs that validate, profile and score the large datasets."""

from pyspark.sql import DataFrame, SparkSession

from rxassay.functions.money import is_valid_amount
from rxassay.functions.sql import with_columns, literal, project
from rxassay.operators import (
    checks,
    clipping,
    drift,
    formats,
    screening,
    statistics,
    table_profile,
    table_report,
)
from rxassay.operators.cells import COLUMN_KEY, TablesByName
from rxassay.operators.profile import explode_section
from rxassay.operators.rules import collect_table_checks
from rxassay.operators.scoring import SCORES
from rxassay.sources.outputs import resolve_output_root, replace_table
from rxassay.sources.tables import (
    DATASETS,
    ROW_NO,
    load,
    load_data_columns,
    load_datasets,
)

WAREHOUSE_TABLES = ("events", "orders", "lineitem", "customer", "part")

_COUNT_EXPRS = {name: f"bigint(size({name}))" for name in ("correlations", "findings")}


def _load_tables_with_rules(
    spark: SparkSession, data_dir: str, *names: str
) -> tuple[TablesByName, DataFrame]:
    tables = load_data_columns(spark, data_dir, [*(names or DATASETS), "table_rules"])
    rules = tables.pop("table_rules")
    return tables, rules


def _load_measure_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_profile.count_measure_values(load_data_columns(spark, data_dir))


def _describe_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_profile.describe_tables(load_data_columns(spark, data_dir))


def save_table_report(
    tables: TablesByName, rules: DataFrame, root: str, zone: str
) -> DataFrame:
    """Profile the tables and overwrite the zone's report, partitioned by dataset."""
    profiles = table_profile.profile_tables(tables, collect_table_checks(rules, tables))
    report = with_columns(
        table_report.build_report_rows(profiles, tables, rules), zone=literal(zone)
    )
    return replace_table(report, f"{root}/table_reports/{zone}", "dataset")


def null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column, including null placeholder strings."""
    return checks.null_check(load_data_columns(spark, data_dir))


def duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows and distinct duplicated values in every column."""
    return checks.duplicate_check(load_data_columns(spark, data_dir))


def sensitive_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count email addresses, card numbers and phone numbers in every column."""
    return checks.sensitive_check(load_data_columns(spark, data_dir))


def encrypted_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that look hashed or encoded in every column."""
    return checks.encrypted_check(load_data_columns(spark, data_dir))


def rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each of the four checks only on the columns it is enabled for in the rule catalog."""
    tables, rules = _load_tables_with_rules(spark, data_dir)
    return checks.rule_checks(tables, collect_table_checks(rules, tables))


def monthly_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly null rate of each mandatory encounter column."""
    tables, rules = _load_tables_with_rules(spark, data_dir, "encounters")
    mandatory_columns = [
        column
        for column, check_names in collect_table_checks(rules, tables)[
            "encounters"
        ].items()
        if "mandatory" in check_names
    ]
    return checks.monthly_null_trend(
        tables["encounters"], mandatory_columns, "created_at"
    )


def value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each encounter column, such as that caused by changed units or codes."""
    return drift.compute_monthly_drift(
        load(spark, data_dir, "encounters").drop(ROW_NO), "created_at"
    )


def find_format_outliers(
    spark: SparkSession,
    data_dir: str,
    rare_pct: float = formats.RARE_PCT,
    irregular_pct: float = formats.IRREGULAR_PCT,
) -> DataFrame:
    """Find strings that don't match their column's common formats, such as mistyped phone numbers, codes and dates."""
    return formats.format_outliers(
        load_datasets(spark, data_dir), ROW_NO, rare_pct, irregular_pct
    )


def validate_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each tendered amount is a valid currency value."""
    return project(
        load(spark, data_dir, "till_receipts"),
        ROW_NO,
        "amount_tendered",
        is_valid=is_valid_amount("amount_tendered"),
    )


def select_measure_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the measure columns: numeric columns that are neither named like a label nor unique in every row."""
    return statistics.find_measure_columns(_load_measure_values(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics for every measure column."""
    return project(
        _describe_datasets(spark, data_dir), *COLUMN_KEY, *statistics.STATISTICS
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values outside the IQR fences in every measure column."""
    return project(
        _describe_datasets(spark, data_dir), *COLUMN_KEY, *statistics.OUTLIER_METRICS
    )


def clip_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three-sigma clipping until convergence and return each measure column's final range."""
    return clipping.sigma_clip(_load_measure_values(spark, data_dir))


def product_sale_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts whose total is an outlier for their product."""
    columns = (ROW_NO, "product_id", "total_sale")
    receipts = project(load(spark, data_dir, "till_receipts"), *columns)
    outliers = screening.find_group_outliers(receipts, "product_id", "total_sale")
    return project(outliers, *columns, "lower_bound", "upper_bound")


def strong_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly correlated pairs of measure columns."""
    return table_profile.find_strong_correlations(load_data_columns(spark, data_dir))


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive findings for manual review from statistics, outlier rates and correlations."""
    return explode_section(
        table_profile.profile_tables(load_data_columns(spark, data_dir)), "findings"
    )


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five component scores and a weighted overall score for each dataset, on a scale of 0 to 10."""
    tables, rules = _load_tables_with_rules(spark, data_dir)
    return project(
        table_profile.profile_tables(tables, collect_table_checks(rules, tables)),
        "dataset",
        *SCORES,
    )


def pharmacy_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each pharmacy's encounters separately to identify sources of bad data."""
    tables, rules = _load_tables_with_rules(spark, data_dir, "encounters")
    column_checks = collect_table_checks(rules, tables)["encounters"]
    profiles = table_profile.profile_groups(
        tables["encounters"], "pharmacy_code", column_checks
    )
    return project(
        with_columns(profiles, **_COUNT_EXPRS),
        "pharmacy_code",
        "total_rows",
        "findings",
        *SCORES,
    )


def score_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tables that have no rule catalog, treating every column as mandatory and the first as unique."""
    tables = load_data_columns(spark, data_dir, WAREHOUSE_TABLES)
    rules = {
        name: {
            column: ["mandatory", "unique"] if i == 0 else ["mandatory"]
            for i, column in enumerate(table.columns)
        }
        for name, table in tables.items()
    }
    profiles = table_profile.profile_tables(tables, rules)
    return project(
        with_columns(profiles, **_COUNT_EXPRS),
        "dataset",
        "total_rows",
        *_COUNT_EXPRS,
        *SCORES,
    )


def write_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the datasets, write every report section as rows, and return the metrics."""
    report = save_table_report(
        *_load_tables_with_rules(spark, data_dir),
        resolve_output_root(spark, output_dir),
        "raw",
    )
    return project(
        report.where("section != 'rules'"),
        "dataset",
        "section",
        "column_name",
        "metric",
        "metric_value",
    )
