"""Incremental updates of the curated zone and its reports, reprocessing only files whose inputs have changed.

Each run publishes one version under ``updates``. It contains the curated copies and reports of the reprocessed files,
plus a ``state`` table with one row per file in the zone, recording its input digest and the version that holds its
outputs. Runs never modify earlier versions, so an interrupted run leaves the zone unchanged.
"""

from pyspark.sql import DataFrame, SparkSession

from rxassay.functions.paths import IS_CSV, dataset_from_path
from rxassay.functions.sql import with_columns, literal, project, aggregate_by
from rxassay.functions.text import normalize_for_matching
from rxassay.operators.checks import CHECKS
from rxassay.operators.file_profile import profile_files
from rxassay.operators.file_repair import FileRepair, repaired_pieces
from rxassay.operators.matching import NameMatcher
from rxassay.operators.rules import FileRules, apply_edits
from rxassay.operators.skew import Lookup
from rxassay.plans.zones import write_reports, written_sheets
from rxassay.session import run_concurrently
from rxassay.sources.folders import read_manifest, write_folder
from rxassay.sources.outputs import (
    resolve_output_root,
    publish,
    list_published_versions,
)
from rxassay.sources.scratch import checkpoint
from rxassay.sources.sheets import Sheets
from rxassay.sources.tables import load_all, create_local_df

_OUTCOME_DDL = """status string, raw_overall double, curated_rows bigint, curated_overall double,
    error string, reports string, curated_file string"""
_STATE_DDL = (
    f"file_path string, action string, inputs string, outcome struct<{_OUTCOME_DDL}>"
)


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest state of every CSV file. The output paths in ``outcome`` are relative to ``updates``."""
    if versions := list_published_versions(spark, f"{root}/updates"):
        return spark.read.schema(_STATE_DDL).parquet(f"{versions[-1]}/state")
    return create_local_df(spark, [], _STATE_DDL)


def _row_set_digest_expr(*columns: str) -> str:
    """Build a SQL aggregate that computes an order-independent hash of the rows."""
    return f"string(sum(cast(xxhash64(to_json(struct({', '.join(columns)}))) AS decimal(28))))"


def _compute_input_digests(
    files: DataFrame, rules: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Compute each file's ``inputs`` digest from its content, its rules and the dictionary."""
    flag_exprs = (f"coalesce(is_{flag}, 'No')" for flag in (*CHECKS, "currency"))
    keyed_rules = with_columns(rules, dataset=normalize_for_matching("file_name"))
    rule_digests = aggregate_by(
        keyed_rules,
        ["dataset"],
        rules=_row_set_digest_expr("rule_id", "column_name", *flag_exprs),
    )
    dictionary_digest = project(
        dictionary, _row_set_digest_expr("entry_no", "drug_name")
    ).first()[0]
    file_digests = project(
        files,
        "file_path",
        dataset=dataset_from_path("file_path"),
        content="sha2(file_bytes, 256)",
    )
    inputs_expr = f"concat_ws(' ', content, coalesce(rules, ''), {literal(dictionary_digest or '')})"
    return project(
        Lookup(rule_digests, "dataset").join(file_digests, "left"),
        "file_path",
        inputs=inputs_expr,
    )


def _reprocess_files(
    files: DataFrame, catalog: DataFrame, dictionary: DataFrame, folder: str
) -> DataFrame:
    """Write the raw reports, curated copies and curated reports for the files, and return each file's ``outcome``."""
    spark = files.sparkSession
    version = folder.rpartition("/")[2]
    loaders = [
        lambda: Sheets.read(files),
        lambda: FileRules(catalog),
        lambda: NameMatcher(dictionary),
    ]
    sheets, rules, matcher = run_concurrently(spark, loaders)

    def report_and_summarize(zone_sheets: Sheets, zone: str) -> DataFrame:
        profiles = checkpoint(profile_files(zone_sheets, rules))
        write_reports(profiles, f"{folder}/reports/{zone}", zone)
        return project(
            profiles,
            "file_path",
            "status",
            "error",
            f"if(status = 'ok', overall, NULL) AS {zone}_overall",
        )

    def repair_and_score() -> DataFrame:
        blocks = FileRepair(rules, matcher).blocks(sheets)
        write_folder(repaired_pieces(blocks), f"{folder}/files")
        scores = report_and_summarize(
            written_sheets(spark, f"{folder}/files"), "curated"
        ).drop("status", "error")
        row_counts = aggregate_by(blocks, ["file_path"], curated_rows="sum(size(kept))")
        return scores.join(row_counts, "file_path").join(
            read_manifest(spark, f"{folder}/files"), "file_path"
        )

    raw, curated = run_concurrently(
        spark, [lambda: report_and_summarize(sheets, "raw"), repair_and_score]
    )
    outcome_expr = f"""struct(status, raw_overall, curated_rows, curated_overall, error,
        '{version}/reports' AS reports, concat('{version}/files/', location) AS curated_file)"""
    return project(
        raw.join(curated, "file_path", "left"), "file_path", outcome=outcome_expr
    )


def update_zone(
    files: DataFrame, rules: DataFrame, dictionary: DataFrame, root: str
) -> DataFrame:
    """Run one incremental update.

    Returns each CSV file's ``action`` (new, changed or unchanged), status, scores and curated row count.
    """
    spark = files.sparkSession
    files = files.where(IS_CSV)
    previous_state = project(
        read_state(spark, root), "file_path", "outcome", known="inputs"
    )
    action_expr = "CASE WHEN known IS NULL THEN 'new' WHEN known = inputs THEN 'unchanged' ELSE 'changed' END"
    joined = _compute_input_digests(files, rules, dictionary).join(
        previous_state, "file_path", "left"
    )
    file_actions = checkpoint(with_columns(joined, action=action_expr).drop("known"))
    pending = file_actions.where("action != 'unchanged'").drop("outcome")
    pending_files = Lookup(project(pending, "file_path"), "file_path").join(
        files, "semi"
    )

    def write_version(folder: str) -> None:
        reprocessed = pending.join(
            _reprocess_files(pending_files, rules, dictionary, folder), "file_path"
        )
        reprocessed.unionByName(
            file_actions.where("action = 'unchanged'")
        ).write.parquet(f"{folder}/state")

    publish(spark, f"{root}/updates", write_version)
    state = project(read_state(spark, root), "file_path", "action", "outcome.*")
    return state.drop("error", "reports", "curated_file")


def update_curated_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the curated zone and its reports using the reviewed rules."""
    files, dictionary, *rule_tables = load_all(
        spark, data_dir, "landing_files", "drug_dictionary", "file_rules", "rule_edits"
    )
    return update_zone(
        files,
        apply_edits(*rule_tables),
        dictionary,
        resolve_output_root(spark, output_dir),
    )
