"""Streaming jobs. Each processes all available input and returns the output it has written so far.

Rerun a job with the same ``output_dir`` to resume from its checkpoint without losing or duplicating rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rxassay.functions.money import is_valid_amount
from rxassay.functions.sql import with_columns, project, aggregate_by
from rxassay.functions.text import is_missing_text
from rxassay.operators import repair, screening
from rxassay.operators.file_profile import check_files
from rxassay.operators.matching import NameMatcher
from rxassay.operators.pages import extract_page_records
from rxassay.operators.rules import (
    CELL_EDIT_KEYS,
    FileRules,
    latest_edits,
    collect_table_checks,
)
from rxassay.operators.skew import first_per_key, last_per_key
from rxassay.sources.deltas import DeltaTable
from rxassay.sources.dictionaries import JSON_KEYS
from rxassay.sources.outputs import resolve_output_root, read_table, replace_table
from rxassay.sources.sheets import Sheets
from rxassay.sources.tables import ROW_NO, load
from rxassay.streaming.feeds import run_available_now, for_each_batch, read_table_stream
from rxassay.streaming.upserts import UpsertTable


def _build_mandatory_violations(
    spark: SparkSession, data_dir: str, name: str, feed: DataFrame
) -> dict[str, str]:
    checks = collect_table_checks(
        load(spark, data_dir, "table_rules"), {name: feed.drop(ROW_NO)}
    )
    return screening.mandatory_violation_predicates(feed, checks[name])


def stream_file_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming CSV files against their rules, recording check results and unreadable files."""
    job_dir = f"{resolve_output_root(spark, output_dir)}/streams/file_checks"
    rules = FileRules(load(spark, data_dir, "file_rules"))
    schema = "file_path string, check_name string, column_name string, hits bigint, total_records bigint, pct double"
    history = DeltaTable(spark, f"{job_dir}/history", f"{schema}, detail string")
    unreadable = DeltaTable(
        spark, f"{job_dir}/unreadable", "file_path string, error string"
    )

    def check_batch(files_df: DataFrame, batch_id: str) -> None:
        sheets = Sheets.read(files_df)
        unreadable.add(sheets.failures(), batch_id)
        history.add(check_files(sheets, rules), batch_id)

    for_each_batch(
        read_table_stream(spark, data_dir, "landing_files"), job_dir, check_batch
    )
    return history.read().drop("detail")


def stream_page_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract a drug record from each incoming detail page and append it to a JSON Lines sink."""
    job_dir = f"{resolve_output_root(spark, output_dir)}/streams/page_records"
    records_df = extract_page_records(read_table_stream(spark, data_dir, "site_pages"))
    json_df = records_df.withColumnsRenamed(JSON_KEYS)
    run_available_now(
        json_df.writeStream.format("json").options(
            path=f"{job_dir}/records", ignoreNullFields=False
        ),
        job_dir,
    )
    return (
        spark.read.schema(json_df.schema)
        .json(f"{job_dir}/records")
        .toDF(*records_df.columns)
    )


def stream_stock_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct the product names and expiry dates of incoming stock rows, and append them to a curated table."""
    job_dir = f"{resolve_output_root(spark, output_dir)}/streams/stock_repair"
    feed = read_table_stream(spark, data_dir, "stock_lots")
    matcher = NameMatcher(load(spark, data_dir, "drug_dictionary"))
    curated = DeltaTable(
        spark,
        f"{job_dir}/curated",
        with_columns(feed, name_changed="false", date_changed="false").schema,
    )

    def repair_batch(batch_df: DataFrame, batch_id: str) -> None:
        original_df = with_columns(
            batch_df, old_name="product_name", old_date="expiry_date"
        )
        repaired_df = repair.normalize_dates(
            repair.correct_names(original_df, "product_name", matcher), "expiry_date"
        )
        flagged_df = with_columns(
            repaired_df,
            name_changed="NOT product_name <=> old_name",
            date_changed="NOT expiry_date <=> old_date",
        )
        curated.add(flagged_df.drop("old_name", "old_date"), batch_id)

    for_each_batch(feed, job_dir, repair_batch)
    return project(
        curated.read(),
        ROW_NO,
        "item_id",
        "product_name",
        "expiry_date",
        "name_changed",
        "date_changed",
    )


def stream_receipt_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route valid receipts to the accepted table, and invalid ones to quarantine with their violation reasons."""
    job_dir = f"{resolve_output_root(spark, output_dir)}/streams/receipt_quarantine"
    feed = read_table_stream(spark, data_dir, "till_receipts")
    violations = _build_mandatory_violations(spark, data_dir, "till_receipts", feed)
    violations["currency:amount_tendered"] = f"NOT {is_valid_amount('amount_tendered')}"
    checked_df = with_columns(
        feed, reasons=screening.violation_reasons_expr(violations)
    )
    accepted = DeltaTable(spark, f"{job_dir}/accepted", feed.schema)
    quarantine = DeltaTable(spark, f"{job_dir}/quarantine", checked_df.schema)

    def route_batch(batch_df: DataFrame, batch_id: str) -> None:
        accepted.add(batch_df.where("size(reasons) = 0").drop("reasons"), batch_id)
        quarantine.add(batch_df.where("size(reasons) > 0"), batch_id)

    for_each_batch(checked_df, job_dir, route_batch)
    accepted_df = project(
        accepted.read(),
        ROW_NO,
        destination="'accepted'",
        reasons="cast(array() AS array<string>)",
    )
    return accepted_df.unionByName(
        project(quarantine.read(), ROW_NO, "reasons", destination="'quarantine'")
    )


def stream_daily_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain completeness metrics for encounters by creation date. The streaming state is one row per day."""
    job_dir = f"{resolve_output_root(spark, output_dir)}/streams/daily_quality"
    feed = read_table_stream(spark, data_dir, "encounters")
    missing_count = f"size({screening.violation_reasons_expr(_build_mandatory_violations(spark, data_dir, 'encounters', feed))})"
    encounters_df = project(
        feed.where("created_at IS NOT NULL"),
        created_on="date(created_at)",
        missing=missing_count,
    )
    daily_df = aggregate_by(
        encounters_df,
        ["created_on"],
        total_rows="count(*)",
        missing_cells="sum(missing)",
        incomplete_rows="count_if(missing > 0)",
    )
    for_each_batch(
        daily_df,
        job_dir,
        lambda df, _: replace_table(df, f"{job_dir}/metrics"),
        mode="complete",
    )
    return read_table(spark, f"{job_dir}/metrics")


def stream_first_prescriptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate prescriptions by ID, keeping the first row no matter how late a duplicate arrives."""
    job_dir = f"{resolve_output_root(spark, output_dir)}/streams/first_prescriptions"
    feed = read_table_stream(spark, data_dir, "prescriptions")
    keys = ["prescription_id"]
    curated = UpsertTable(
        spark,
        f"{job_dir}/curated",
        feed.schema,
        keys,
        partial(first_per_key, keys=keys, order=ROW_NO),
    )
    for_each_batch(feed, job_dir, curated.add)
    return curated.read()


def stream_encounter_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest version of each encounter, and quarantine rows without an encounter number."""
    job_dir = f"{resolve_output_root(spark, output_dir)}/streams/encounter_upsert"
    feed = read_table_stream(spark, data_dir, "encounters")
    keys = ["encounter_number"]
    # Null timestamps sort first. The bitwise complement of the row number breaks ties in favor of the earlier row.
    keep_latest = partial(
        last_per_key, keys=keys, order=f"struct(modified_at, ~{ROW_NO})"
    )
    curated = UpsertTable(spark, f"{job_dir}/curated", feed.schema, keys, keep_latest)
    quarantine = DeltaTable(spark, f"{job_dir}/quarantine", feed.schema)
    is_key_missing = is_missing_text("encounter_number")

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        quarantine.add(batch_df.where(is_key_missing), batch_id)
        curated.add(batch_df.where(f"NOT {is_key_missing}"), batch_id)

    for_each_batch(feed, job_dir, upsert_batch)
    return project(
        curated.read(),
        *keys,
        ROW_NO,
        "pharmacy_code",
        "claim_number",
        "claim_status",
        "modified_at",
    )


def stream_rule_edits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest edit for each catalog cell. A late-arriving older edit never overwrites a newer one."""
    job_dir = f"{resolve_output_root(spark, output_dir)}/streams/rule_edits"
    feed = read_table_stream(spark, data_dir, "rule_edits")
    overrides = UpsertTable(
        spark, f"{job_dir}/overrides", feed.schema, CELL_EDIT_KEYS, latest_edits
    )
    for_each_batch(feed, job_dir, overrides.add)
    return project(
        overrides.read(), *CELL_EDIT_KEYS, "new_value", "edit_id", "edited_at"
    )
