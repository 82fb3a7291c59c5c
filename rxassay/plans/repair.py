"""Jobs that run individual repair steps or the full repair pipeline on the large datasets."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rxassay.functions.dates import to_date, format_us_date
from rxassay.functions.sql import with_columns, literal, project, aggregate_by
from rxassay.functions.text import nullify
from rxassay.operators import duplicates, repair, screening
from rxassay.operators.cells import union_all
from rxassay.operators.matching import NameMatcher
from rxassay.operators.rules import collect_table_checks, collect_dedup_columns
from rxassay.plans.quality import save_table_report
from rxassay.session import run_concurrently
from rxassay.sources.outputs import resolve_output_root, replace_table
from rxassay.sources.tables import (
    DATASETS,
    ROW_NO,
    drop_row_numbers,
    load,
    load_all,
    load_datasets,
)


def _build_table_repairs(
    spark: SparkSession, data_dir: str, names: Sequence[str], keep_types: bool = False
) -> dict[str, repair.TableRepair]:
    tables = load_datasets(spark, data_dir, [*names, "table_rules", "drug_dictionary"])
    rules = tables.pop("table_rules")
    dictionary = tables.pop("drug_dictionary")
    data_tables = drop_row_numbers(tables)
    actions = [
        lambda: NameMatcher(dictionary),
        lambda: repair.compute_table_fences(data_tables, keep_types=keep_types),
        lambda: collect_dedup_columns(rules, data_tables),
    ]
    matcher, bounds, dedup_columns = run_concurrently(spark, actions)
    return {
        name: repair.TableRepair(
            table, ROW_NO, matcher, bounds[name], dedup_columns[name]
        )
        for name, table in tables.items()
    }


def nullify_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null placeholder strings in the patients table with nulls."""
    return repair.nullify_tokens(load(spark, data_dir, "patients"))


def fuzzy_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best dictionary match and its similarity score for every distinct product name."""
    stock, dictionary = load_all(spark, data_dir, "stock_lots", "drug_dictionary")
    matches = NameMatcher(dictionary).best_matches(project(stock, name="product_name"))
    return matches.withColumnRenamed("name", "product_name")


def correct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each encounter's drug name with its dictionary spelling when the match meets the similarity threshold."""
    encounters, dictionary = load_all(spark, data_dir, "encounters", "drug_dictionary")
    matched = repair.with_matched_name(
        project(encounters, ROW_NO, "drug_name"), "drug_name", NameMatcher(dictionary)
    )
    return project(
        matched,
        ROW_NO,
        original_name="drug_name",
        drug_name="coalesce(matched_name, drug_name)",
        matched="matched_name IS NOT NULL",
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format stock expiry dates as MM/DD/YYYY, leaving unparseable values unchanged."""
    parsed = with_columns(
        load(spark, data_dir, "stock_lots"), day=to_date("expiry_date")
    )
    return project(
        parsed,
        ROW_NO,
        original_date="expiry_date",
        expiry_date=f"coalesce({format_us_date('day')}, expiry_date)",
        parsed="day IS NOT NULL",
    )


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp every numeric encounter column to its IQR fences."""
    encounters = load(spark, data_dir, "encounters")
    bounds = repair.compute_table_fences({"encounters": encounters.drop(ROW_NO)})[
        "encounters"
    ]
    return repair.cap_outliers(project(encounters, ROW_NO, *bounds), bounds)


def cap_keeping_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp numeric till receipt columns to their IQR fences, preserving integer types and precision."""
    receipts = load(spark, data_dir, "till_receipts")
    bounds = repair.compute_table_fences(
        {"receipts": receipts.drop(ROW_NO)}, keep_types=True
    )["receipts"]
    numeric_columns = [column for column in receipts.columns if column in bounds]
    return repair.cap_outliers(project(receipts, ROW_NO, *numeric_columns), bounds)


def dedupe_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate on each unique column in turn, keeping the first row per value, and list the remaining rows."""
    tables = load_datasets(spark, data_dir)
    dedup_columns = collect_dedup_columns(
        load(spark, data_dir, "table_rules"), drop_row_numbers(tables)
    )
    return union_all(
        project(
            repair.get_deduplicated_row_ids(table, dedup_columns[name], ROW_NO),
            f"{literal(name)} AS dataset",
            ROW_NO,
        )
        for name, table in tables.items()
    )


def fill_missing_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Impute missing encounter dates with seeded random dates and write the updated dataset."""
    encounters = with_columns(
        load(spark, data_dir, "encounters"), original_date="encounter_date"
    )
    filled = repair.fill_missing_dates(encounters, "encounter_date", ROW_NO, seed=seed)
    replace_table(
        filled.drop("original_date"),
        f"{resolve_output_root(spark, output_dir)}/dated/encounters",
    )
    return project(
        filled,
        ROW_NO,
        "original_date",
        f"{nullify('original_date')} IS NULL AS was_filled",
        "encounter_date",
    )


def repair_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full repair on the stock table and overwrite its curated copy."""
    stock_repair = _build_table_repairs(spark, data_dir, ["stock_lots"])["stock_lots"]
    return replace_table(
        stock_repair.curated(),
        f"{resolve_output_root(spark, output_dir)}/curated/tables/stock_lots",
    )


def repair_stock_keeping_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full repair on the stock table without precision loss and write a curated copy with the raw schema."""
    stock_repair = _build_table_repairs(
        spark, data_dir, ["stock_lots"], keep_types=True
    )["stock_lots"]
    return replace_table(
        stock_repair.curated(),
        f"{resolve_output_root(spark, output_dir)}/curated/typed_tables/stock_lots",
    )


def repair_change_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the audit trail of the stock repair: every changed cell and every dropped row."""
    stock_repair = _build_table_repairs(spark, data_dir, ["stock_lots"])["stock_lots"]
    return replace_table(
        stock_repair.change_log(),
        f"{resolve_output_root(spark, output_dir)}/curated/change_logs/stock_lots",
    )


def raw_vs_curated_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair every dataset, write the curated tables and both reports, and compare row counts, findings and scores."""
    root = resolve_output_root(spark, output_dir)
    rules = load(spark, data_dir, "table_rules")

    def report_and_summarize(tables: dict[str, DataFrame], zone: str) -> DataFrame:
        agg_exprs = {
            f"{zone}_rows": "bigint(max(metric_value) FILTER (WHERE section = 'header' AND metric = 'total_rows'))",
            f"{zone}_findings": "bigint(sum(if(section = 'finding', metric_value, 0)))",
            f"{zone}_overall": "max(metric_value) FILTER (WHERE section = 'score' AND metric = 'overall')",
        }
        return aggregate_by(
            save_table_report(drop_row_numbers(tables), rules, root, zone),
            ["dataset"],
            **agg_exprs,
        )

    def write_curated_table(
        name: str, table_repair: repair.TableRepair
    ) -> tuple[str, DataFrame]:
        return name, replace_table(
            table_repair.curated(), f"{root}/curated/tables/{name}"
        )

    def repair_and_score() -> DataFrame:
        writes = [
            partial(write_curated_table, *item)
            for item in _build_table_repairs(spark, data_dir, DATASETS).items()
        ]
        return report_and_summarize(dict(run_concurrently(spark, writes)), "curated")

    raw, curated = run_concurrently(
        spark,
        [
            lambda: report_and_summarize(load_datasets(spark, data_dir), "raw"),
            repair_and_score,
        ],
    )
    return raw.join(curated, "dataset")


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each dataset into passing and quarantined rows, and return the violation reasons per quarantined row.

    A single write produces both partitions of a dataset, so every row ends up in exactly one of them.
    """
    root = resolve_output_root(spark, output_dir)
    tables = load_datasets(spark, data_dir)
    checks = collect_table_checks(
        load(spark, data_dir, "table_rules"), drop_row_numbers(tables)
    )

    def screen_table(name: str) -> DataFrame:
        with_reasons = screening.with_violation_reasons(
            tables[name], checks[name], ROW_NO
        )
        with_verdict = with_columns(
            with_reasons, verdict="if(size(reasons) = 0, 'passed', 'quarantined')"
        )
        written = replace_table(with_verdict, f"{root}/screened/{name}", "verdict")
        return project(
            written.where("verdict = 'quarantined'"),
            f"{literal(name)} AS dataset",
            ROW_NO,
            "reasons",
        )

    return union_all(
        run_concurrently(spark, [partial(screen_table, name) for name in tables])
    )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish exact duplicate prescriptions from reused IDs, where deduplication would lose data."""
    return duplicates.find_conflicting_duplicates(
        load(spark, data_dir, "prescriptions"), "prescription_id"
    )


def patient_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient rows that are transitively linked by shared IDs, phone numbers or email addresses."""
    return duplicates.cluster_patients(load(spark, data_dir, "patients"))


def name_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spellings that have no dictionary match and suggest a new entry for each cluster."""
    stock, encounters, dictionary = load_all(
        spark, data_dir, "stock_lots", "encounters", "drug_dictionary"
    )
    names = project(stock, name="product_name").unionByName(
        project(encounters, name="drug_name")
    )
    return duplicates.cluster_name_variants(names, NameMatcher(dictionary))
