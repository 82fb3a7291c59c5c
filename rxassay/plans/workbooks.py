"""Data quality pipeline for workbooks. Outputs go under ``workbooks`` to avoid clashing with same-named CSV files."""

from pyspark.sql import DataFrame, SparkSession

from rxassay.functions.paths import IS_WORKBOOK, with_extension
from rxassay.functions.sql import with_columns, project
from rxassay.operators.file_profile import profile_files
from rxassay.operators.file_repair import FileRepair, change_counts
from rxassay.operators.matching import NameMatcher
from rxassay.operators.rules import FileRules
from rxassay.plans.zones import curated_sheets, save_curated_files, save_reports
from rxassay.session import run_concurrently
from rxassay.sources.outputs import resolve_output_root, replace_table
from rxassay.sources.scratch import checkpoint
from rxassay.sources.sheets import Sheets, failures
from rxassay.sources.tables import load_all, repartition_if_small
from rxassay.sources.workbooks import (
    densify_blocks,
    get_sheet_dimensions,
    read_sparse_blocks,
)


def curate_workbook_files(
    files: DataFrame, catalog: DataFrame, dictionary: DataFrame, root: str
) -> DataFrame:
    """Compute the dimensions of every workbook, and profile, repair and score those that have rules.

    ``files`` is a table of files or a file listing. Dimensions are based on non-empty cells only. A workbook with
    rules is processed like a CSV file of its cell values as strings, including native dates, and its curated copy is
    written as CSV. Unreadable workbooks are reported as failures and don't affect the others.
    """
    spark = files.sparkSession
    folder = f"{root}/workbooks"
    loaders = [
        lambda: checkpoint(
            read_sparse_blocks(
                repartition_if_small(files.where(IS_WORKBOOK), "file_path")
            )
        ),
        lambda: FileRules(catalog),
        lambda: NameMatcher(dictionary),
    ]
    blocks, rules, matcher = run_concurrently(spark, loaders)
    blocks_with_rules = with_columns(
        densify_blocks(rules.attach(blocks, "semi")),
        native_dates="cast(NULL AS array<int>)",
    )
    sheets = Sheets.of(blocks_with_rules).stored()

    def report_and_summarize(zone_sheets: Sheets, zone: str) -> DataFrame:
        summary = save_reports(profile_files(zone_sheets, rules), folder, zone)
        return project(summary, "file_path", "status", **{f"{zone}_overall": "overall"})

    def repair_and_score() -> DataFrame:
        csv_path, xlsx_path = (
            with_extension("file_path", extension) for extension in ("csv", "xlsx")
        )
        repaired = save_curated_files(
            sheets.renamed(csv_path),
            FileRepair(rules, matcher, keeps_raw_cells=True),
            folder,
        )
        curated = report_and_summarize(
            curated_sheets(spark, folder).renamed(xlsx_path), "curated"
        ).drop("status")
        return curated.join(
            with_columns(change_counts(repaired), file_path=xlsx_path), "file_path"
        )

    failed_files = failures(blocks).union(sheets.failures()).distinct()
    actions = [
        lambda: report_and_summarize(sheets, "raw"),
        repair_and_score,
        lambda: replace_table(failed_files, f"{folder}/failed"),
    ]
    raw, curated, _ = run_concurrently(spark, actions)
    return project(
        get_sheet_dimensions(blocks)
        .join(raw, "file_path", "left")
        .join(curated, "file_path", "left"),
        "file_path",
        "if(error IS NULL, coalesce(status, 'no_rules'), 'failed') AS status",
        *("total_rows", "total_columns", "filled_cells"),
        *("raw_overall", "curated_rows", "changed_cells", "curated_overall"),
    )


def curate_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the dimensions of every workbook in the raw zone, and profile, repair and score those that have rules."""
    inputs = load_all(spark, data_dir, "landing_files", "file_rules", "drug_dictionary")
    return curate_workbook_files(*inputs, resolve_output_root(spark, output_dir))
