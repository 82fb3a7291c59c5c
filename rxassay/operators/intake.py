"""Profile the dimensions and headers of decoded files and validate them against the catalog."""

from pyspark.sql import DataFrame

from rxassay.functions.names import clean_name, name_similarity
from rxassay.functions.paths import dataset_from_path
from rxassay.functions.sql import (
    with_columns,
    literal,
    evaluate_once,
    project,
    aggregate_by,
)
from rxassay.functions.types import fits_type
from rxassay.operators.cells import COLUMN_KEY
from rxassay.operators.matching import MATCH_THRESHOLD
from rxassay.operators.rules import (
    FileRules,
    merge_column_rules,
    unpivot_check_flags,
    with_schema_drift,
)
from rxassay.operators.skew import Lookup
from rxassay.sources.sheets import CLEAN_NAMES, IS_KEPT, Sheets


def file_shapes(decoded: DataFrame) -> DataFrame:
    """Return each decoded CSV file's size, encoding, readability, and row and column counts before header cleaning."""
    return project(
        decoded,
        "file_path",
        "byte_count",
        "encoding",
        readable="error IS NULL",
        total_rows="bigint(array_size(records))",
        total_columns="bigint(array_size(header))",
        distinct_columns="bigint(array_size(array_distinct(header)))",
    )


def file_cells(decoded: DataFrame) -> DataFrame:
    """Return one row per data cell of each readable file, excluding the header."""
    records = project(
        decoded,
        "file_path",
        "header",
        "skipped",
        "posexplode(records) AS (row, record)",
    )
    return project(
        project(records, "*", "posexplode(record) AS (at, cell)"),
        "file_path",
        record_no="skipped + row + 1",
        column_sequence="at + 1L",
        column_name="header[at]",
        cell_text="cell",
    )


def clean_headers(decoded: DataFrame) -> DataFrame:
    """Return one row per header field with its ``clean_name``. If clean names collide, only the first is ``kept``."""
    fields = project(
        with_columns(decoded, clean_names=CLEAN_NAMES),
        "*",
        "posexplode(header) AS (at, name)",
    )
    return project(
        fields,
        "file_path",
        column_sequence="at + 1L",
        column_name="name",
        clean_name="clean_names[at]",
        kept=IS_KEPT,
    )


def with_column_rules(columns: DataFrame, column_rules: DataFrame) -> DataFrame:
    """Join each file's ``kept`` columns to ``column_rules`` on ``dataset`` and the cleaned ``column_name``."""
    keyed_columns = with_columns(
        columns.where("kept"),
        dataset=dataset_from_path("file_path"),
        column_name="clean_name",
    )
    return Lookup(column_rules, *COLUMN_KEY).join(keyed_columns)


def bind_rules_to_files(decoded: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per file, check and existing column for which a rule enables the check."""
    columns_with_rules = with_column_rules(
        clean_headers(decoded), merge_column_rules(rules).drop("data_type")
    )
    enabled_checks = unpivot_check_flags(
        columns_with_rules, "file_path", "column_name"
    ).where("flagged")
    return project(enabled_checks, "file_path", "check_name", "column_name")


def _compare_headers_to_rules(decoded: DataFrame, rules: DataFrame) -> DataFrame:
    headers = project(
        decoded.where("error IS NULL"), "file_path", clean_names=CLEAN_NAMES
    )
    return with_schema_drift(FileRules(rules).attach(headers), "clean_names")


def detect_schema_drift(decoded: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``missing`` and ``additional`` columns of each readable file that has rules."""
    stack_expr = "stack(2, 'missing', missing_columns, 'additional', additional_columns) AS (status, names)"
    drift_by_status = project(
        _compare_headers_to_rules(decoded, rules), "file_path", stack_expr
    )
    return project(
        drift_by_status, "file_path", "explode(names) AS column_name", "status"
    )


def detect_renamed_columns(
    decoded: DataFrame, rules: DataFrame, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Match each missing column to the additional column in the same file that it was most likely renamed to.

    All candidates for a name come from one header, so they are scored within the row.
    """

    def clean_names_expr(names: str) -> str:
        name_structs = (
            f"transform({names}, name -> struct(name, {clean_name('name')} AS clean))"
        )
        return f"filter({name_structs}, item -> item.clean IS NOT NULL)"

    missing_columns = project(
        _compare_headers_to_rules(decoded, rules),
        "file_path",
        rivals=clean_names_expr("additional_columns"),
        missing=f"explode({clean_names_expr('missing_columns')})",
    )
    sort_key = f"struct(-{name_similarity('missing.clean', 'rival.clean')} AS shortfall, rival.name)"
    best_matches = with_columns(
        missing_columns,
        best=evaluate_once(f"array_min(transform(rivals, rival -> {sort_key}))"),
    )
    renames = project(
        best_matches,
        "file_path",
        missing_name="missing.name",
        additional_name="best.name",
        score="-best.shortfall",
    )
    return renames.where(f"score > {literal(float(threshold))}")


def count_type_violations(sheets: Sheets, rules: DataFrame) -> DataFrame:
    """For each column catalogued as int, float or date, count the non-null cells that do not match that type."""
    expected_types = project(
        merge_column_rules(rules).where("data_type IN ('int', 'float', 'date')"),
        *COLUMN_KEY,
        "data_type",
    )
    segments = with_column_rules(sheets.segments().drop("data_type"), expected_types)
    group_keys = ["file_path", "column_name", "data_type"]
    cells = project(
        segments, *group_keys, "first_record", "posexplode_outer(cells) AS (at, cell)"
    )
    return aggregate_by(
        with_columns(
            cells,
            bad_record=f"if(cell IS NULL OR {fits_type('cell', 'data_type')}, NULL, first_record + at)",
        ),
        group_keys,
        checked_cells="count(cell)",
        bad_cells="count(bad_record)",
        first_bad_record="min(bad_record)",
    )
