"""Flatten table profiles into a long-format report with one row per metric."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from rxassay.functions.sql import literal, project, named_struct, aggregate_by
from rxassay.operators.cells import TablesByName, table_columns
from rxassay.operators.rules import RULE_LISTS, build_rule_lists, with_schema_drift
from rxassay.operators.scoring import SCORES
from rxassay.operators.skew import collect_ordered_expr
from rxassay.operators.statistics import OUTLIER_METRICS, STATISTICS


def _metric_struct_expr(
    section: str, metric: str, value: str, column: str = "''", note: str = "NULL"
) -> str:
    typed_fields = {"metric_value": f"double({value})", "note": f"string({note})"}
    return named_struct(
        section=section, column_name=column, metric=metric, **typed_fields
    )


def _table_metrics_expr() -> str:
    shape_metrics = [
        _metric_struct_expr("'header'", literal(name), name)
        for name in ("total_rows", "total_columns")
    ]
    score_metrics = [
        _metric_struct_expr("'score'", literal(name), name) for name in SCORES
    ]
    rule_metrics = [
        _metric_struct_expr(
            "'rules'",
            literal(name),
            f"array_size({name})",
            note=f"array_join({name}, ', ')",
        )
        for name in RULE_LISTS
    ]
    return f"array({', '.join(shape_metrics + score_metrics + rule_metrics)})"


def _drift_metrics_expr(drift_type: str) -> str:
    metric_struct = _metric_struct_expr(
        "'drift'", literal(drift_type), "1", column="name"
    )
    return f"transform({drift_type}_columns, name -> {metric_struct})"


def _column_metrics_expr(
    array_column: str, section: str, metrics: Iterable[str]
) -> str:
    metric_structs = (
        _metric_struct_expr(
            section, literal(metric), f"item.{metric}", "item.column_name"
        )
        for metric in metrics
    )
    return f"flatten(transform({array_column}, item -> array({', '.join(metric_structs)})))"


def _correlation_metrics_expr() -> str:
    metric_struct = _metric_struct_expr(
        "'correlation'", "item.column2", "item.correlation", column="item.column1"
    )
    return f"transform(correlations, item -> {metric_struct})"


def _finding_metrics_expr() -> str:
    """Build one metric per column and rule, since a column can trigger a correlation rule with several other columns."""
    distinct_keys = "array_distinct(transform(findings, item -> struct(item.column_name, item.rule)))"
    matching_findings = "filter(findings, item -> item.column_name = kind.column_name AND item.rule = kind.rule)"
    messages = f"array_join({matching_findings}.message, '; ')"
    metric_struct = _metric_struct_expr(
        "'finding'",
        "kind.rule",
        f"size({matching_findings})",
        "kind.column_name",
        messages,
    )
    return f"transform({distinct_keys}, kind -> {metric_struct})"


def build_report_rows(
    profiles: DataFrame, tables: TablesByName, rules: DataFrame
) -> DataFrame:
    """Return one row per metric, with ``section``, ``column_name``, ``metric``, ``metric_value`` and ``run_time``.

    ``note`` holds the finding messages or, in the ``rules`` section, the lists of flagged columns.
    """
    headers = aggregate_by(
        table_columns(tables),
        ["dataset"],
        header=collect_ordered_expr("column_name", "column_sequence"),
    )
    enriched_df = with_schema_drift(
        profiles.join(headers, "dataset").join(
            build_rule_lists(rules), "dataset", "left"
        ),
        "header",
    )
    sections = [
        _table_metrics_expr(),
        _drift_metrics_expr("missing"),
        _drift_metrics_expr("additional"),
        _column_metrics_expr("checks", "item.check_name", ("hits", "pct")),
        _column_metrics_expr("measures", "'statistics'", STATISTICS),
        _column_metrics_expr("measures", "'outliers'", OUTLIER_METRICS),
        _correlation_metrics_expr(),
        _finding_metrics_expr(),
    ]
    return project(
        enriched_df,
        "dataset",
        f"inline(concat({', '.join(sections)}))",
        run_time="current_timestamp()",
    )
