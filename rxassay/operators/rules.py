"""Read the catalog as a rule set. It is maintained by hand, so names and flags are parsed leniently."""

from collections import defaultdict

from pyspark.sql import DataFrame

from rxassay.functions.money import is_money_column
from rxassay.functions.paths import IS_CSV, IS_WORKBOOK, dataset_from_path
from rxassay.functions.sql import with_columns, is_in, project, aggregate_by
from rxassay.functions.text import normalize_for_matching, collapse_whitespace, strip
from rxassay.operators.cells import COLUMN_KEY, TablesByName, column_membership_expr
from rxassay.operators.checks import CHECKS
from rxassay.operators.skew import (
    Lookup,
    collect_ordered_expr,
    concat_values_by_key,
    last_per_key,
)

# Flag values treated as true, after trimming and upper-casing.
TRUTHY_VALUES = ("YES", "Y", "TRUE", "1")

FLAG_FIELDS = (
    "is_numeric",
    "is_mandatory",
    "is_unique",
    "is_primary_key",
    "is_foreign_key",
    "is_auto_gen",
    "is_default",
    "is_sensitive",
    "is_encrypted",
    "is_currency",
    "is_measurement",
)
EDITABLE_FIELDS = ("data_type", "lookup_column", *FLAG_FIELDS)
RULE_EDIT_KEYS = ("source_name", "file_name", "column_name")
CELL_EDIT_KEYS = (*RULE_EDIT_KEYS, "field_name")

_LISTED_FLAGS = {f"{name}_columns": f"is_{name}" for name in (*CHECKS, "currency")}
RULE_LISTS = tuple(_LISTED_FLAGS)


def flag_is_truthy(flag: str) -> str:
    return f"coalesce({is_in(f'upper({strip(flag)})', TRUTHY_VALUES)}, false)"


def flag_is_yes(flag: str) -> str:
    """Return a strict YES predicate, used for currency lists and for rules that make the repair drop rows."""
    return f"(upper({flag}) <=> 'YES')"


def normalize_rule_names(rules: DataFrame) -> DataFrame:
    """Add each rule's ``dataset`` and normalize whitespace in its column name."""
    return with_columns(
        rules,
        dataset=normalize_for_matching("file_name"),
        column_name=collapse_whitespace("column_name"),
    )


def normalize_rules(rules: DataFrame) -> DataFrame:
    """Apply ``normalize_rule_names`` and convert the four check flags and the currency flag to booleans."""
    flag_exprs = {f"is_{check}": flag_is_truthy(f"is_{check}") for check in CHECKS}
    return with_columns(
        normalize_rule_names(rules),
        **flag_exprs,
        is_currency=flag_is_yes("is_currency"),
    )


def merge_column_rules(rules: DataFrame) -> DataFrame:
    """Merge rules to one row per dataset and normalized column name (including null), combining flags with OR."""
    return aggregate_by(
        normalize_rules(rules.where("file_name IS NOT NULL")),
        COLUMN_KEY,
        rule_id="min(rule_id)",
        data_type="min_by(data_type, rule_id)",
        **{flag: f"bool_or({flag})" for flag in _LISTED_FLAGS.values()},
    )


def unpivot_check_flags(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the four check flags into rows of ``check_name`` and ``flagged``."""
    stack_args = ", ".join(f"'{check}', is_{check}" for check in CHECKS)
    return project(
        df, *id_columns, f"stack({len(CHECKS)}, {stack_args}) AS (check_name, flagged)"
    )


def build_rule_lists(rules: DataFrame) -> DataFrame:
    """Build the ``expected_columns`` and ``RULE_LISTS`` arrays for each dataset's report, in rule order.

    Duplicate rules are merged first, so array size is bounded by the dataset's column count, not its rule count.
    """
    list_aggs = {
        name: collect_ordered_expr(f"if({flag}, column_name, NULL)", "rule_id")
        for name, flag in _LISTED_FLAGS.items()
    }
    return aggregate_by(
        merge_column_rules(rules),
        ["dataset"],
        expected_columns=collect_ordered_expr("column_name", "rule_id"),
        **list_aggs,
    )


class FileRules:
    """Lookup of catalog rules that joins to files by dataset name."""

    def __init__(self, rules: DataFrame):
        dedup_columns_df = aggregate_by(
            get_ordered_dedup_columns(rules),
            ["dataset"],
            unique_turns=collect_ordered_expr("column_name", "turn"),
        )
        self._lists = Lookup(
            build_rule_lists(rules).join(
                dedup_columns_df.hint("merge"), "dataset", "left"
            ),
            "dataset",
        )

    def attach(self, files_df: DataFrame, how: str = "inner") -> DataFrame:
        """Add the ``build_rule_lists`` columns and ``unique_turns`` (ordered dedup columns) for each ``file_path``."""
        return self._lists.join(
            with_columns(files_df, dataset=dataset_from_path("file_path")), how
        ).drop("dataset")


def with_schema_drift(datasets_df: DataFrame, header_expr: str) -> DataFrame:
    """Compare an array of actual column names with the ``expected_columns`` from ``build_rule_lists``."""
    expected_expr = "coalesce(expected_columns, array())"
    return with_columns(
        datasets_df,
        missing_columns=f"array_except({expected_expr}, {header_expr})",
        additional_columns=f"array_except({header_expr}, {expected_expr})",
    )


def get_ordered_dedup_columns(rules: DataFrame) -> DataFrame:
    """Return the repair's deduplication columns, named exactly as in the rules. Lower ``turn`` values apply first."""
    unique_rules_df = rules.where(
        f"{flag_is_yes('is_unique')} AND file_name IS NOT NULL AND column_name IS NOT NULL"
    )
    return aggregate_by(
        with_columns(unique_rules_df, dataset=normalize_for_matching("file_name")),
        COLUMN_KEY,
        turn="min(rule_id)",
    )


def column_exists_predicate(tables: TablesByName) -> str:
    """Return a filter on ``dataset`` and ``column_name`` that bounds collected rules by the tables' column count."""
    return column_membership_expr({name: df.columns for name, df in tables.items()})


def collect_table_checks(
    rules: DataFrame, tables: TablesByName
) -> dict[str, dict[str, list[str]]]:
    """Collect the enabled checks by table and column, omitting columns that have none."""
    checks_by_table = {name: {} for name in tables}
    for row in (
        merge_column_rules(rules)
        .where(column_exists_predicate(tables))
        .drop("data_type")
        .collect()
    ):
        if enabled_checks := [check for check in CHECKS if row[f"is_{check}"]]:
            checks_by_table[row.dataset][row.column_name] = enabled_checks
    return checks_by_table


def collect_dedup_columns(
    rules: DataFrame, tables: TablesByName
) -> dict[str, list[str]]:
    """Collect each table's deduplication columns in the order they apply."""
    dedup_columns = defaultdict(list)
    for row in sorted(
        get_ordered_dedup_columns(rules)
        .where(column_exists_predicate(tables))
        .collect(),
        key=lambda row: row.turn,
    ):
        dedup_columns[row.dataset].append(row.column_name)
    return {name: dedup_columns[name] for name in tables}


def summarize_rules(rules: DataFrame) -> DataFrame:
    """Format each of ``RULE_LISTS`` per dataset as a string, in rule order with duplicates, or ``'None'`` if empty."""
    normalized_df = normalize_rules(rules.where("file_name IS NOT NULL"))
    item_exprs = {
        name: f"if({flag}, column_name, NULL)" for name, flag in _LISTED_FLAGS.items()
    }
    lists_df = concat_values_by_key(
        normalized_df, "dataset", "rule_id", ", ", **item_exprs
    )
    return project(
        lists_df,
        "dataset",
        *(f"coalesce({name}, 'None') AS {name}" for name in RULE_LISTS),
    )


def similar_columns(rules: DataFrame) -> DataFrame:
    """Count each exact column name in the catalog, and list the file IDs for names that occur more than once."""
    occurrences_df = concat_values_by_key(
        rules.where("column_name IS NOT NULL"),
        "column_name",
        "rule_id",
        "; ",
        file_ids="file_id",
    )
    return project(
        occurrences_df,
        "column_name",
        occurrences="row_count",
        similar_columns="row_count > 1",
        similar_file_ids="if(row_count > 1, coalesce(file_ids, ''), 'None')",
    )


def find_rule_conflicts(rules: DataFrame) -> DataFrame:
    """Find column names that are flagged for a check in some datasets and listed without the flag in others."""
    flags_df = unpivot_check_flags(
        merge_column_rules(rules.where("column_name IS NOT NULL")), *COLUMN_KEY
    )
    counts_df = aggregate_by(
        flags_df,
        ["column_name", "check_name"],
        flagged_datasets="count_if(flagged)",
        unflagged_datasets="count_if(NOT flagged)",
        first_unflagged="min(if(flagged, NULL, dataset))",
    )
    return counts_df.where("flagged_datasets > 0 AND unflagged_datasets > 0")


def find_unused_rules(rules: DataFrame, files_df: DataFrame) -> DataFrame:
    """Find the datasets whose rules match no CSV file or workbook, with their rule counts."""
    normalized_df = normalize_rule_names(rules.where("file_name IS NOT NULL"))
    rule_counts_df = aggregate_by(
        normalized_df, ["dataset"], rule_count="count(*)", first_rule_id="min(rule_id)"
    )
    delivered_df = project(
        files_df.where(f"{IS_CSV} OR {IS_WORKBOOK}"),
        dataset=dataset_from_path("file_path"),
    )
    return rule_counts_df.join(delivered_df.distinct(), "dataset", "anti")


def find_currency_named_columns(rules: DataFrame) -> DataFrame:
    """Find the rules whose column name suggests a monetary value, and whether each is ``flagged`` as currency."""
    money_rules_df = rules.where(is_money_column("column_name"))
    return project(
        money_rules_df,
        "rule_id",
        "file_name",
        "column_name",
        flagged=flag_is_yes("is_currency"),
    )


def latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each catalog cell, breaking ties by highest ID. Incomplete edits are ignored."""
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in (*RULE_EDIT_KEYS, "new_value")
    )
    valid_edits_df = edits.where(
        f"{is_complete} AND {is_in('field_name', EDITABLE_FIELDS)}"
    )
    return last_per_key(valid_edits_df, CELL_EDIT_KEYS, "struct(edited_at, edit_id)")


def fill_default_flags(rules: DataFrame) -> DataFrame:
    """Default null flags to ``No``."""
    return rules.fillna("No", list(FLAG_FIELDS))


def apply_edits(rules: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the latest edits to the catalog and default any remaining null flags to ``No``."""
    changes_expr = "map_from_entries(collect_list(struct(field_name, new_value)))"
    edits_lookup = Lookup(
        aggregate_by(latest_edits(edits), RULE_EDIT_KEYS, changes=changes_expr),
        *RULE_EDIT_KEYS,
    )
    update_exprs = {
        name: f"coalesce(changes['{name}'], {name})" for name in EDITABLE_FIELDS
    }
    edited_df = with_columns(edits_lookup.join(rules, "left"), **update_exprs)
    return fill_default_flags(project(edited_df, *rules.columns))
