"""Brute-force reference implementations of the jobs that run on the large datasets."""

import math
import re
import statistics
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from functools import cache
from itertools import accumulate, groupby, permutations, product
from unicodedata import category

import pyarrow as pa

from tests.brute_force import values as v
from tests.brute_force.datasets import Profile, bind_checks, deduplicate, diff_columns

DATASETS = ("patients", "stock_lots", "prescriptions", "till_receipts", "encounters")
SCORE_NAMES = (
    "completeness",
    "uniqueness",
    "validity",
    "outliers",
    "consistency",
    "overall",
)


def kind(data, table, column):
    arrow_type = data.arrow(table).schema.field(column).type
    type_checks = {
        "int": pa.types.is_integer,
        "float": pa.types.is_floating,
        "datetime": pa.types.is_timestamp,
    }
    return next(
        (
            type_name
            for type_name, is_type in type_checks.items()
            if is_type(arrow_type)
        ),
        "string",
    )


@cache
def columns_of(data, table):
    return {
        name: [v.finite(row[name]) for row in data[table]]
        for name in data.arrow(table).column_names
        if name != "row_no"
    }


def list_columns(data, tables=DATASETS):
    return [
        (table, name, values)
        for table in tables
        for name, values in columns_of(data, table).items()
    ]


def _get_numeric_columns(data, table):
    return [
        name
        for name in columns_of(data, table)
        if kind(data, table, name) in ("int", "float")
    ]


def _get_table_rules(data, table):
    return [
        rule
        for rule in data["table_rules"]
        if v.normalize_case(rule["file_name"]) == table
    ]


def _get_table_checks(data, table):
    return bind_checks(_get_table_rules(data, table), columns_of(data, table))


def _get_mandatory_columns(data, table):
    return [
        name for check, name in _get_table_checks(data, table) if check == "mandatory"
    ]


def _profile_table(data, table, columns):
    return Profile(
        columns, _get_numeric_columns(data, table), _get_table_checks(data, table)
    )


@cache
def _profile_datasets(data):
    return [
        (table, _profile_table(data, table, columns_of(data, table)))
        for table in DATASETS
    ]


def _build_row_with_percent(table, name, counts, hits, values):
    return table, name, *counts, len(values), v.percent(hits, len(values))


def null_check(data):
    return [
        _build_row_with_percent(
            t, n, [hits := sum(map(v.is_missing, values))], hits, values
        )
        for t, n, values in list_columns(data)
    ]


def duplicate_check(data):
    return [
        _build_row_with_percent(
            t, n, counts := v.count_duplicates(values), counts[0], values
        )
        for t, n, values in list_columns(data)
    ]


def sensitive_check(data):
    return [
        _build_row_with_percent(
            t, n, [*(c := v.count_sensitive(values)), sum(c)], sum(c), values
        )
        for t, n, values in list_columns(data)
    ]


def encrypted_check(data):
    return [
        _build_row_with_percent(
            t, n, [*(c := v.count_encrypted(values)), sum(c)], sum(c), values
        )
        for t, n, values in list_columns(data)
    ]


def rule_checks(data):
    return [
        (table, *key, hits, profile.rows, v.percent(hits, profile.rows), detail)
        for table, profile in _profile_datasets(data)
        for key, (hits, detail) in profile.checks.items()
    ]


def _get_measure_stats(data):
    return [
        (table, name, list(stats.values()))
        for table, profile in _profile_datasets(data)
        for name, stats in profile.measures.items()
    ]


def select_measure_columns(data):
    return [
        (t, n, len(data[t]), len(set(columns_of(data, t)[n]) - {None}))
        for t, n, _ in _get_measure_stats(data)
    ]


def describe_numeric(data):
    return [
        (table, name, *stats[:7]) for table, name, stats in _get_measure_stats(data)
    ]


def iqr_outliers(data):
    return [
        (table, name, *stats[7:]) for table, name, stats in _get_measure_stats(data)
    ]


def strong_correlations(data):
    return [
        (table, *pair)
        for table, profile in _profile_datasets(data)
        for pair in profile.correlations
    ]


def quality_findings(data):
    return [
        (table, *finding)
        for table, profile in _profile_datasets(data)
        for finding in profile.findings
    ]


def quality_score(data):
    return [(table, *profile.scores) for table, profile in _profile_datasets(data)]


def write_quality_report(data):
    for table, profile in _profile_datasets(data):
        metrics = [
            ("header", "", "total_rows", profile.rows),
            ("header", "", "total_columns", len(columns_of(data, table))),
        ]
        metrics += [("score", "", *score) for score in zip(SCORE_NAMES, profile.scores)]
        for drift_type, names in zip(
            ("missing", "additional"),
            diff_columns(_get_table_rules(data, table), columns_of(data, table)),
        ):
            metrics += [("drift", name, drift_type, 1) for name in names]
        for key, (hits, _) in profile.checks.items():
            metrics += [
                (*key, "hits", hits),
                (*key, "pct", v.percent(hits, profile.rows)),
            ]
        for name, stats in profile.measures.items():
            metrics += [
                ("statistics" if i < 7 else "outliers", name, *stat)
                for i, stat in enumerate(stats.items())
            ]
        metrics += [("correlation", *pair) for pair in profile.correlations]
        metrics += [
            ("finding", *key, count)
            for key, count in Counter(
                (name, rule) for rule, name, _ in profile.findings
            ).items()
        ]
        yield from (
            (table, *key, None if value is None else float(value))
            for *key, value in metrics
        )


def pharmacy_scorecards(data):
    columns = columns_of(data, "encounters")
    for code, indices in v.group_by(
        range(len(data["encounters"])), columns["pharmacy_code"].__getitem__
    ).items():
        profile = _profile_table(
            data,
            "encounters",
            {name: [values[i] for i in indices] for name, values in columns.items()},
        )
        yield code, profile.rows, len(profile.findings), *profile.scores


def score_warehouse_tables(data):
    for table in ("events", "orders", "lineitem", "customer", "part"):
        columns = columns_of(data, table)
        profile = Profile(
            columns,
            _get_numeric_columns(data, table),
            [
                ("unique", next(iter(columns))),
                *(("mandatory", name) for name in columns),
            ],
        )
        yield table, profile.rows, len(profile.correlations), len(
            profile.findings
        ), *profile.scores


def monthly_quality_trend(data):
    dated_rows = (row for row in data["encounters"] if row["created_at"])
    rows_by_month = v.group_by(
        dated_rows, lambda row: row["created_at"].date().replace(day=1)
    )
    for name in _get_mandatory_columns(data, "encounters"):
        hits = {
            month: sum(v.is_missing(row[name]) for row in rows)
            for month, rows in rows_by_month.items()
        }
        missing_pct = {
            month: v.percent(hits[month], len(rows))
            for month, rows in rows_by_month.items()
        }
        for month, rows in rows_by_month.items():
            previous_pct = missing_pct.get((month - timedelta(1)).replace(day=1))
            yield month, name, len(rows), hits[month], missing_pct[month], (
                None
                if previous_pct is None
                else round(missing_pct[month] - previous_pct, 2)
            )


def clip_extremes(data):
    for table, name, _ in _get_measure_stats(data):
        all_values = retained = [
            float(value) for value in columns_of(data, table)[name] if value is not None
        ]
        iterations = 0
        while len(retained) > 1:
            mean, std = statistics.mean(retained), statistics.stdev(retained)
            inliers = [value for value in retained if abs(value - mean) <= 3 * std]
            if len(inliers) == len(retained):
                break
            retained, iterations = inliers, iterations + 1
        stats = (
            (min(retained), max(retained), statistics.mean(retained))
            if retained
            else (None,) * 3
        )
        yield table, name, iterations, len(all_values) - len(retained), len(
            retained
        ), *stats, (statistics.stdev(retained) if len(retained) > 1 else None)


def product_sale_outliers(data):
    valid_rows = (
        row
        for row in data["till_receipts"]
        if row["product_id"] is not None and v.finite(row["total_sale"]) is not None
    )
    for product_id, rows in v.group_by(
        valid_rows, lambda row: row["product_id"]
    ).items():
        low, high = v.iqr_fences(row["total_sale"] for row in rows)
        yield from (
            (row["row_no"], product_id, row["total_sale"], low, high)
            for row in rows
            if not low <= row["total_sale"] <= high
        )


def validate_currency(data):
    return [
        (
            row["row_no"],
            row["amount_tendered"],
            v.is_valid_amount(row["amount_tendered"]),
        )
        for row in data["till_receipts"]
    ]


def _format_value(value):
    return v.plain(value) if isinstance(value, float) else str(value)


def currency_audit(data):
    def classify_amount(text):
        amount = v.strip(re.sub("[$€£₹,]", "", text))
        if not v.is_decimal(amount):
            return "invalid"
        return (
            "negative"
            if Decimal(amount) < 0
            else (
                "zero"
                if Decimal(amount) == 0
                else None if v.is_valid_amount(text) else "invalid"
            )
        )

    for table, name, values in list_columns(data):
        if re.search("price|amount|payment", name):
            violations = Counter(
                classify_amount(_format_value(value))
                for value in values
                if value is not None
            )
            counts = [
                violations[violation] for violation in ("invalid", "negative", "zero")
            ]
            yield table, name, *counts, len(values), *(
                v.percent(count, len(values)) for count in counts
            )


def date_layout_audit(data):
    for table, name, values in list_columns(data):
        if kind(data, table, name) == "string" and (
            "date" in name or name.endswith("_on")
        ):
            for date_format, texts in v.group_by(
                values,
                lambda text: (
                    "missing" if v.is_missing(text) else v.layout_of(text) or "unparsed"
                ),
            ).items():
                dates = (
                    map(v.as_date, texts)
                    if date_format in ("M-d-yyyy", "M/d/yyyy")
                    else ()
                )
                yield table, name, date_format, len(texts), sum(
                    d.day <= 12 and d.day != d.month for d in dates
                )


def table_shapes(data):
    return [
        (table, len(data[table]), *[len(columns_of(data, table))] * 2)
        for table in DATASETS
    ]


def catalog_tables(data):
    for table in DATASETS:
        for ordinal, (name, values) in enumerate(
            columns_of(data, table).items(), start=1
        ):
            type_name = kind(data, table, name)
            is_numeric = type_name in ("int", "float")
            distinct_values = set(values) - {None}
            step_count, unit_step_count = v.steps(
                [None if value is None else Decimal(repr(value)) for value in values]
                if is_numeric
                else []
            )
            yield (
                table,
                name,
                ordinal,
                (
                    "date"
                    if type_name == "string" and v.is_date_column(values)
                    else type_name
                ),
                is_numeric,
                None not in values,
                len(distinct_values) == len(values),
                0 < step_count == unit_step_count,
                *v.content_flags(
                    []
                    if type_name == "datetime"
                    else map(_format_value, distinct_values)
                ),
            )


def head_sample(data):
    for code, rows in v.group_by(
        data["encounters"], lambda row: row["pharmacy_code"]
    ).items():
        for rank, row in enumerate(rows[:100], start=1):
            yield row["row_no"], code, rank, *map(
                row.get, ("encounter_number", "encounter_date", "drug_name", "qty")
            )


def column_extents(data):
    for table, name, values in list_columns(data):
        max_length = max(
            (len(value) for value in values if isinstance(value, str)), default=None
        )
        yield table, name, max_length, max(
            (float(value) for value in values if isinstance(value, (int, float))),
            default=None,
        )


def flag_key_columns(data):
    row_no_columns = [
        (table, "row_no", [row["row_no"] for row in data[table]]) for table in DATASETS
    ]
    for table, name, values in row_no_columns + list_columns(data):
        null_count = values.count(None)
        distinct_count = len(set(values) - {None})
        yield table, name, len(
            values
        ), null_count, distinct_count, not null_count, distinct_count == len(
            values
        ), not null_count and distinct_count == len(
            values
        )


def flag_foreign_keys(data):
    for table in DATASETS:
        distinct_values = {
            name: set(values) - {None}
            for name, values in columns_of(data, table).items()
        }
        columns_per_value = Counter(
            value for values in distinct_values.values() for value in values
        )
        for name, values in distinct_values.items():
            yield table, name, (
                overlap := sum(columns_per_value[value] > 1 for value in values)
            ), overlap > 0


def get_distinct_values(data, *kinds):
    return {
        (t, n): {value for value in set(values) if not v.is_missing(value)}
        for t, n, values in list_columns(data)
        if kind(data, t, n) in kinds
    }


def discover_lookup_columns(data):
    for (column, values), (lookup, lookup_values) in permutations(
        get_distinct_values(data, "string", "int").items(), 2
    ):
        if (
            column[0] != lookup[0]
            and values
            and 5 * (overlap := len(values & lookup_values)) >= 4 * len(values)
        ):
            yield *column, *lookup, len(values), len(
                lookup_values
            ), overlap, overlap / len(values)


def orphan_references(data):
    columns = {
        f"{table}.{name}": (kind(data, table, name), values)
        for table, name, values in list_columns(data)
    }
    foreign_key_rules = (
        rule for rule in data["table_rules"] if v.is_truthy(rule["is_foreign_key"])
    )
    for table, name, target in {
        (
            v.normalize_case(rule["file_name"]),
            v.collapse_whitespace(rule["column_name"]),
            rule["lookup_column"],
        )
        for rule in foreign_key_rules
    }:
        child, parent = columns.get(f"{table}.{name}"), columns.get(target)
        if child and parent and child[0] == parent[0]:
            child_keys, parent_keys = [
                value for value in child[1] if not v.is_missing(value)
            ], set(parent[1])
            orphans = [value for value in child_keys if value not in parent_keys]
            yield table, name, target, len(child_keys), len(orphans), len(set(orphans))


def nullify_tokens(data):
    def is_null(value):
        return value in v.NULL_TOKENS or (
            isinstance(value, float) and math.isnan(value)
        )

    return [
        tuple(None if is_null(value) else value for value in row.values())
        for row in data["patients"]
    ]


def fuzzy_best_match(data):
    matcher = v.saved_dictionary(data)
    names = set(columns_of(data, "stock_lots")["product_name"])
    return [
        (name, *matcher.best(name))
        for name in names
        if v.is_valid_name(name) and matcher.entries
    ]


def correct_names(data):
    matcher = v.saved_dictionary(data)
    return [
        (
            row["row_no"],
            name := row["drug_name"],
            matcher.correct(name),
            bool(matcher.match(name)),
        )
        for row in data["encounters"]
    ]


def normalize_dates(data):
    return [
        (
            row["row_no"],
            text := row["expiry_date"],
            v.us_date(text),
            bool(v.layout_of(text)),
        )
        for row in data["stock_lots"]
    ]


def _get_row_numbers(data, table):
    return [row["row_no"] for row in data[table]]


@cache
def _repaired(data, table, cap=v.capped):
    columns = dict(columns_of(data, table))
    for name, repair_fn in (
        ("product_name", v.saved_dictionary(data).correct),
        ("expiry_date", v.us_date),
    ):
        if name in columns:
            columns[name] = list(map(repair_fn, columns[name]))
    columns.update(
        {name: cap(columns[name]) for name in _get_numeric_columns(data, table)}
    )
    return columns, *deduplicate(
        columns, _get_table_rules(data, table), len(data[table])
    )


def cap_outliers(data):
    columns = columns_of(data, "encounters")
    return zip(
        _get_row_numbers(data, "encounters"),
        *(v.capped(columns[name]) for name in _get_numeric_columns(data, "encounters")),
    )


def cap_keeping_types(data):
    columns = columns_of(data, "till_receipts")
    capped_columns = (
        v.capped_keeping_type(columns[name])
        for name in _get_numeric_columns(data, "till_receipts")
    )
    return zip(_get_row_numbers(data, "till_receipts"), *capped_columns)


def dedupe_by_rules(data):
    for table in DATASETS:
        retained_indices, _ = deduplicate(
            columns_of(data, table), _get_table_rules(data, table), len(data[table])
        )
        yield from ((table, data[table][i]["row_no"]) for i in retained_indices)


def repair_stock(data, cap=v.capped):
    columns, retained_indices, _ = _repaired(data, "stock_lots", cap)
    return [
        (data["stock_lots"][i]["row_no"], *(values[i] for values in columns.values()))
        for i in retained_indices
    ]


def repair_stock_keeping_types(data):
    return repair_stock(data, v.capped_keeping_type)


def repair_change_log(data):
    (columns, _, dropped), row_numbers = _repaired(
        data, "stock_lots"
    ), _get_row_numbers(data, "stock_lots")
    for name, values in columns_of(data, "stock_lots").items():
        for row_no, old, new in zip(row_numbers, values, columns[name]):
            if isinstance(old, str) and old != new:
                yield row_no, (
                    "renamed" if name == "product_name" else "redated"
                ), name, old, new, None, None, None
            elif isinstance(old, (int, float)) and float(old) != new:
                yield row_no, "capped", name, None, None, float(old), new, None
    yield from (
        (
            row_numbers[i],
            "dropped",
            name,
            None,
            None,
            None,
            None,
            row_numbers[retained_index],
        )
        for i, (name, retained_index) in dropped.items()
    )


def raw_vs_curated_scores(data):
    for table, raw in _profile_datasets(data):
        columns, retained_indices, _ = _repaired(data, table)
        curated = _profile_table(
            data,
            table,
            {
                name: [values[i] for i in retained_indices]
                for name, values in columns.items()
            },
        )
        yield table, *(
            metric
            for profile in (raw, curated)
            for metric in (profile.rows, len(profile.findings), profile.scores[-1])
        )


def quarantine_bad_rows(data):
    for table in DATASETS:
        columns, checks = columns_of(data, table), _get_table_checks(data, table)
        value_counts = {
            name: Counter(columns[name]) for check, name in checks if check == "unique"
        }
        mandatory_columns = _get_mandatory_columns(data, table)
        for i, row_no in enumerate(_get_row_numbers(data, table)):
            reasons = [
                f"mandatory:{name}"
                for name in mandatory_columns
                if v.is_missing(columns[name][i])
            ]
            reasons += [
                f"unique:{name}"
                for name, counts in value_counts.items()
                if counts[columns[name][i]] > 1
            ]
            if reasons:
                yield table, row_no, sorted(reasons)


def conflicting_duplicates(data):
    compared_columns = (
        "customer_id",
        "medication_id",
        "dosage",
        "date_issued",
        "prescribed_by",
    )
    for key, rows in v.group_by(
        data["prescriptions"], lambda row: row["prescription_id"]
    ).items():
        if len(rows) > 1 and not v.is_missing(key):
            variants = {tuple(row[name] for name in compared_columns) for row in rows}
            yield key, len(rows), rows[0]["row_no"], len(variants), [
                name
                for name in compared_columns
                if len({row[name] for row in rows}) > 1
            ]


def patient_duplicate_clusters(data):
    keyed_rows = []
    for row in data["patients"]:
        digits = re.sub("[^0-9]", "", row["phone_number"] or "")
        match_keys = (
            ("id", row["customer_id"], re.search("[0-9]", row["customer_id"] or "")),
            ("phone", digits, len(digits) >= 10 and digits.strip("0")),
            ("mail", v.normalize_case(row["email"]), "@" in (row["email"] or "")),
        )
        keyed_rows += [
            (key, row["row_no"]) for *key, is_valid in match_keys if is_valid
        ]
    edges = (
        [row_no for _, row_no in group]
        for group in v.group_by(keyed_rows, lambda pair: tuple(pair[0])).values()
    )
    return [
        (row_no, min(cluster), len(cluster))
        for row_no, cluster in v.components(
            _get_row_numbers(data, "patients"), edges
        ).items()
    ]


def name_variant_clusters(data):
    names = (
        columns_of(data, "stock_lots")["product_name"]
        + columns_of(data, "encounters")["drug_name"]
    )
    counts = Counter(
        v.clean_name(name)
        for name in names
        if v.is_valid_name(name) and not v.saved_dictionary(data).match(name)
    )
    scorer = v.EditDistanceScorer(list(counts))
    edges = [
        (name, other)
        for name in counts
        for other, distance in zip(counts, scorer.distances(name))
        if distance == 1
    ]
    for name, cluster in v.components(counts, edges).items():
        yield name, counts[name], min(
            cluster, key=lambda member: (-counts[member], member)
        ), len(cluster)


def stream_stock_repair(data):
    for row in data["stock_lots"]:
        name = v.saved_dictionary(data).correct(row["product_name"])
        expiry_date = v.us_date(row["expiry_date"])
        yield row["row_no"], row["item_id"], name, expiry_date, name != row[
            "product_name"
        ], expiry_date != row["expiry_date"]


def stream_receipt_quarantine(data):
    mandatory_columns = _get_mandatory_columns(data, "till_receipts")
    for row in data["till_receipts"]:
        reasons = [
            f"mandatory:{name}" for name in mandatory_columns if v.is_missing(row[name])
        ]
        reasons += (
            []
            if v.is_valid_amount(row["amount_tendered"])
            else ["currency:amount_tendered"]
        )
        yield row["row_no"], "quarantine" if reasons else "accepted", sorted(reasons)


def stream_daily_quality(data):
    mandatory_columns = _get_mandatory_columns(data, "encounters")
    for day, rows in v.group_by(
        (row for row in data["encounters"] if row["created_at"]),
        lambda row: row["created_at"].date(),
    ).items():
        missing_counts = [
            sum(v.is_missing(row[name]) for name in mandatory_columns) for row in rows
        ]
        yield day, len(rows), sum(missing_counts), sum(map(bool, missing_counts))


def stream_first_prescriptions(data):
    return [
        tuple(rows[0].values())
        for rows in v.group_by(
            data["prescriptions"], lambda row: row["prescription_id"]
        ).values()
    ]


def stream_encounter_upsert(data):
    for key, rows in v.group_by(
        data["encounters"], lambda row: row["encounter_number"]
    ).items():
        if not v.is_missing(key):
            latest_row = max(rows, key=lambda row: row["modified_at"] or datetime.min)
            yield key, *(
                latest_row[name]
                for name in (
                    "row_no",
                    "pharmacy_code",
                    "claim_number",
                    "claim_status",
                    "modified_at",
                )
            )


def discover_column_dependencies(data):
    for table in DATASETS:
        columns = {
            name: [None if v.is_missing(x) else x for x in xs]
            for name, xs in columns_of(data, table).items()
        }
        for determinant, dependent in permutations(columns, 2):
            pair_counts = Counter(
                pair
                for pair in zip(columns[determinant], columns[dependent])
                if None not in pair
            )
            mode_counts = {
                lhs: pair_counts[lhs, rhs]
                for lhs, rhs in sorted(pair_counts, key=pair_counts.get)
            }
            row_count = sum(pair_counts.values())
            violation_count = row_count - sum(mode_counts.values())
            if (
                len({pair[1] for pair in pair_counts}) > 1
                and 2 * len(mode_counts) <= row_count
                and 20 * violation_count <= row_count
            ):
                yield table, determinant, dependent, row_count, len(
                    mode_counts
                ), violation_count


def _get_format_mask(text):
    char_classes = (
        "A" if category(character)[0] in "LM" else character for character in text
    )
    letter_mask = "".join(
        "A" if key == "A" else "".join(run) for key, run in groupby(char_classes)
    )
    return "".join(
        "9" if character.isdecimal() else character for character in letter_mask
    )


@cache
def _get_cell_formats(data):
    def get_masked_cells(table, values):
        cells = (
            (row["row_no"], text)
            for row, text in zip(data[table], values)
            if isinstance(text, str)
        )
        return [
            (row_no, text, _get_format_mask(text))
            for row_no, text in cells
            if v.strip(text) and text not in v.NULL_TOKENS
        ]

    return [
        (table, name, get_masked_cells(table, values))
        for table, name, values in list_columns(data)
    ]


def column_formats(data):
    counts = Counter(
        (table, name, cell[2])
        for table, name, cells in _get_cell_formats(data)
        for cell in cells
    )
    return [(*key, count) for key, count in counts.items()]


def find_format_outliers(data):
    for table, name, cells in _get_cell_formats(data):
        counts = Counter(cell[2] for cell in cells)
        outliers = [cell for cell in cells if 100 * counts[cell[2]] < len(cells)]
        if outliers and 100 * len(outliers) <= 5 * len(cells):
            dominant_mask = min(counts, key=lambda mask: (-counts[mask], mask))
            yield from (
                (table, name, *cell, dominant_mask, counts[cell[2]], len(cells))
                for cell in outliers
            )


def value_drift(data):
    dated_rows = (row for row in data["encounters"] if row["created_at"])
    rows_by_month = dict(
        v.group_by(dated_rows, lambda row: row["created_at"].date().replace(day=1))
    )
    for (month, rows), name in product(
        rows_by_month.items(), columns_of(data, "encounters")
    ):
        previous_rows = rows_by_month.get((month - timedelta(1)).replace(day=1), [])
        current, previous = (
            Counter(row[name] for row in month_rows if not v.is_missing(row[name]))
            for month_rows in (rows, previous_rows)
        )
        type_name, totals = kind(data, "encounters", name), (
            current.total(),
            previous.total(),
        )
        if current and previous and type_name != "datetime":
            frequency_diffs = [
                Fraction(current[x], totals[0]) - Fraction(previous[x], totals[1])
                for x in sorted(current | previous)
            ]
            distance = (
                sum(map(abs, frequency_diffs)) / 2
                if type_name == "string"
                else max(map(abs, accumulate(frequency_diffs)))
            )
            yield month, name, *totals, len(current.keys() - previous.keys()), float(
                distance
            )
