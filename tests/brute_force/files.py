"""Reference implementations of the raw zone and data catalog jobs."""

import re
from collections import Counter
from decimal import Decimal
from functools import cache

from tests.brute_force import pages
from tests.brute_force import values as v
from tests.brute_force.datasets import (
    CHECKS,
    Profile,
    bind_checks,
    deduplicate,
    diff_columns,
)
from tests.brute_force.sheets import Sheet, detect_encoding, read_csv, read_workbook

INFERRED_FLAGS = (
    "is_mandatory",
    "is_unique",
    "is_auto_gen",
    "is_default",
    "is_sensitive",
    "is_encrypted",
    "is_currency",
    "is_measurement",
)
EDITABLE_FIELDS = (
    "data_type",
    "is_numeric",
    *INFERRED_FLAGS[:2],
    "is_primary_key",
    "is_foreign_key",
    "lookup_column",
    *INFERRED_FLAGS[2:],
)
FILE_METADATA_FIELDS = (
    "file_path",
    "source_id",
    "source_name",
    "source_type",
    "file_type",
    "file_id",
    "file_name",
)
RULE_KEY = ("source_name", "file_name", "column_name")
ADVICE = {
    "completeness": "Address missing values in mandatory fields",
    "uniqueness": "Investigate and resolve duplicate records",
    "validity": "Review and clean invalid data values",
    "outliers": "Investigate outliers and extreme values",
    "consistency": "Review data consistency and correlation patterns",
}


@cache
def _read_sheets(data, extension):
    reader = read_csv if extension == ".csv" else read_workbook
    return {
        row["file_path"]: reader(row["file_bytes"])
        for row in data["landing_files"]
        if row["file_path"].endswith(extension)
    }


def get_readable_sheets(data, *extensions):
    return {
        path: sheet
        for extension in extensions or (".csv",)
        for path, sheet in _read_sheets(data, extension).items()
        if sheet
    }


def _list_columns(data):
    sheets = get_readable_sheets(data, ".csv", ".xlsx")
    return [
        ((path, idx + 1, name), sheet, idx)
        for path, sheet in sheets.items()
        for idx, name in enumerate(sheet.header)
    ]


def _get_file_stem(path):
    return re.sub(r"\.[^.]*\Z", "", path.split("/")[-1])


def _get_source_name(path):
    return v.strip(path.split("/")[-2]) if "/" in path else None


def make_rule_lookup(rules):
    rules_by_file = v.group_by(rules, lambda rule: v.normalize_case(rule["file_name"]))
    return lambda path: rules_by_file[_get_file_stem(path).lower()]


def _load_registry(data):
    return {
        row["source_name"]: (row["source_id"], row["source_type"], row["file_type"])
        for row in data["source_registry"]
    }


def discover_files(data):
    registry = _load_registry(data)
    file_counts = Counter()
    for path in sorted(row["file_path"] for row in data["landing_files"]):
        source = _get_source_name(path)
        if (
            source is not None
            and source in registry
            and path.endswith((".csv", ".xlsx"))
        ):
            file_counts[source] += 1
            yield path, source, _get_file_stem(path), "accepted", *registry[
                source
            ], file_counts[source]
        else:
            status = (
                "in_root"
                if source is None
                else "unsupported" if source in registry else "unregistered"
            )
            yield path, source, _get_file_stem(path), status, None, None, None, None


def _iter_cells(sheets):
    for path, sheet in sheets.items():
        for row_num, record in enumerate(sheet.records, start=1):
            yield from (
                (path, row_num, idx + 1, sheet.header[idx], cell)
                for idx, cell in enumerate(record)
            )


def read_csv_files(data):
    return _iter_cells(get_readable_sheets(data))


def read_workbooks(data):
    return _iter_cells(get_readable_sheets(data, ".xlsx"))


def filled_workbook_cells(data):
    return [
        (*cell[:3], cell[4]) for cell in read_workbooks(data) if cell[4] is not None
    ]


def file_shapes(data):
    contents = {row["file_path"]: row["file_bytes"] for row in data["landing_files"]}
    for path, sheet in _read_sheets(data, ".csv").items():
        shape = (
            (len(sheet.records), len(sheet.header), len(set(sheet.header)))
            if sheet
            else (None,) * 3
        )
        yield path, len(contents[path]), detect_encoding(contents[path]), bool(
            sheet
        ), *shape


def normalize_headers(data):
    for path, sheet in get_readable_sheets(data).items():
        yield from (
            (
                path,
                idx + 1,
                name,
                v.collapse_whitespace(name),
                idx in sheet.kept.values(),
            )
            for idx, name in enumerate(sheet.header)
        )


def bind_rules(data):
    rules = make_rule_lookup(data["file_rules"])
    return [
        (path, *binding)
        for path, sheet in get_readable_sheets(data).items()
        for binding in bind_checks(rules(path), sheet.kept)
    ]


def _diff_file_schemas(data):
    rules = make_rule_lookup(data["file_rules"])
    return [
        (path, *diff_columns(rules(path), sheet.kept))
        for path, sheet in get_readable_sheets(data).items()
        if rules(path)
    ]


def schema_drift(data):
    for path, missing, additional in _diff_file_schemas(data):
        yield from [(path, name, "missing") for name in missing] + [
            (path, name, "additional") for name in additional
        ]


def renamed_columns(data):
    for path, missing, additional in _diff_file_schemas(data):
        matcher = v.FuzzyMatcher(enumerate(filter(v.clean_name, additional)))
        yield from (
            (path, name, *matcher.best(name)[1:])
            for name in missing
            if v.clean_name(name) and matcher.best(name)[2] > 80
        )


def type_violations(data):
    rules = make_rule_lookup(data["file_rules"])
    validators = {
        "int": lambda cell: v.as_integer(cell) is not None,
        "float": v.is_decimal,
        "date": v.layout_of,
    }
    for path, sheet in get_readable_sheets(data).items():
        for name, idx in sheet.kept.items():
            data_type = next(
                (
                    rule["data_type"]
                    for rule in rules(path)
                    if v.collapse_whitespace(rule["column_name"]) == name
                ),
                None,
            )
            if data_type in validators:
                cells = {
                    row_num: cell
                    for row_num, cell in enumerate(sheet.cells[idx], start=1)
                    if cell is not None
                }
                invalid_rows = [
                    row_num
                    for row_num, cell in cells.items()
                    if not validators[data_type](cell)
                ]
                yield path, name, data_type, len(cells), len(invalid_rows), min(
                    invalid_rows, default=None
                )


def consolidate_stock_files(data):
    parsers = (
        v.as_integer,
        str,
        v.as_integer,
        lambda cell: v.finite(float(cell)) if v.is_decimal(cell) else None,
        v.as_date,
    )
    for path, sheet in get_readable_sheets(data).items():
        names = (
            "Item ID",
            "Product Name",
            "Quantity",
            "Price" if "Price" in sheet.kept else "Price ($)",
            "Expiry Date",
        )
        for row_num, record in enumerate(
            sheet.records if sheet.kept.keys() >= set(names[:2]) else (), start=1
        ):
            cells = [
                record[sheet.kept[name]] if name in sheet.kept else None
                for name in names
            ]
            parsed = [
                None if cell is None else parse(cell)
                for parse, cell in zip(parsers, cells)
            ]
            yield path, row_num, *parsed, parsed.count(None) - cells.count(None)


def infer_column_types(data):
    return [
        (*key, sheet.types[idx], sheet.is_numeric(idx))
        for key, sheet, idx in _list_columns(data)
    ]


def flag_auto_increment(data):
    return [
        (*key, *sheet.steps(idx), sheet.flags(idx)[2])
        for key, sheet, idx in _list_columns(data)
    ]


def flag_content(data):
    return [
        (*key, *sheet.content_flags(idx)[:3]) for key, sheet, idx in _list_columns(data)
    ]


def flag_money_and_units(data):
    return [
        (*key, *v.content_flags(sheet.cells[idx])[3:])
        for key, sheet, idx in _list_columns(data)
    ]


def flag_file_keys(data):
    for path, sheet in get_readable_sheets(data, ".csv", ".xlsx").items():
        indices = range(len(sheet.header))
        distinct_values = [
            set(sheet.typed[idx] if sheet.is_numeric(idx) else sheet.cells[idx])
            - {None}
            for idx in indices
        ]
        columns_per_value = Counter(
            value for values in distinct_values for value in values
        )
        for idx in indices:
            shared_count = sum(
                columns_per_value[value] > 1 for value in distinct_values[idx]
            )
            yield path, idx + 1, sheet.header[idx], all(
                sheet.flags(idx)[:2]
            ), shared_count, shared_count > 0


def sampled_catalog_errors(data):
    for (path, sequence, name), sheet, idx in _list_columns(data):
        if len(sheet.records) > 100:
            inferred = [
                (
                    variant.types[idx],
                    *("Yes" if flag else "No" for flag in variant.flags(idx)),
                )
                for variant in (Sheet(sheet.header, sheet.records[:100]), sheet)
            ]
            yield from (
                (path, sequence, field, name, sampled, full)
                for field, sampled, full in zip(
                    ("data_type", *INFERRED_FLAGS), *inferred
                )
                if sampled != full
            )


def _get_accepted_files(data):
    sheets = get_readable_sheets(data, ".csv", ".xlsx")
    return [
        (*file, sheets.get(file[0], Sheet([], [])))
        for file in discover_files(data)
        if file[3] == "accepted"
    ]


@cache
def _build_catalog(data):
    name_counts = Counter(
        name for *_, sheet in _get_accepted_files(data) for name in sheet.header
    )
    rows = [
        {
            **dict(
                zip(
                    FILE_METADATA_FIELDS,
                    (path, source_id, source, source_type, file_type, file_id, stem),
                )
            ),
            "column_name": name,
            "column_sequence": idx + 1,
            "similar_columns": name_counts[name] > 1,
            "data_type": sheet.types[idx],
            "is_numeric": sheet.is_numeric(idx),
            **dict(zip(INFERRED_FLAGS, sheet.flags(idx))),
        }
        for path, source, stem, _, source_id, source_type, file_type, file_id, sheet in _get_accepted_files(
            data
        )
        for idx, name in enumerate(sheet.header)
    ]
    return sorted(
        rows,
        key=lambda row: (row["source_name"], row["file_id"], row["column_sequence"]),
    )


def build_catalog(data):
    return [tuple(row.values()) for row in _build_catalog(data)]


def _get_effective_edits(data):
    edits = sorted(
        data["rule_edits"], key=lambda edit: (edit["edited_at"], edit["edit_id"])
    )
    valid_edits = (
        edit
        for edit in edits
        if edit["field_name"] in EDITABLE_FIELDS
        and None not in (edit[name] for name in (*RULE_KEY, "new_value"))
    )
    return {
        tuple(edit[name] for name in (*RULE_KEY, "field_name")): edit
        for edit in valid_edits
    }


def stream_rule_edits(data):
    return [
        (*key, edit["new_value"], edit["edit_id"], edit["edited_at"])
        for key, edit in _get_effective_edits(data).items()
    ]


def apply_rule_edits(data, rules):
    edits = _get_effective_edits(data)
    for rule in map(dict, rules):
        for field in EDITABLE_FIELDS:
            edit = edits.get((*(rule[name] for name in RULE_KEY), field))
            value = edit["new_value"] if edit else rule.get(field)
            rule[field] = "No" if value is None and field.startswith("is_") else value
        yield rule


def review_catalog(data):
    return [
        tuple(rule[name] for name in ("rule_id", *RULE_KEY, *EDITABLE_FIELDS))
        for rule in apply_rule_edits(data, data["file_rules"])
    ]


def refresh_catalog(data):
    def deduplicate_by_key(rows):
        groups = v.group_by(
            rows,
            lambda row: (
                row["source_name"],
                v.normalize_case(row["file_name"]),
                v.collapse_whitespace(row["column_name"]),
            ),
        )
        return {key: group[0] for key, group in groups.items() if None not in key}

    existing = deduplicate_by_key(data["file_rules"])
    incoming = deduplicate_by_key(_build_catalog(data))
    for key in existing | incoming:
        old, new = existing.get(key), incoming.get(key)
        if old and new:
            action = "kept" if old["data_type"] == new["data_type"] else "retyped"
        else:
            action = "inserted" if new else "retired"
        yield *key, action, (new or old)["data_type"], *(
            v.is_truthy(old[f"is_{check}"]) if old else new[f"is_{check}"]
            for check in CHECKS
        )


def normalize_rules(data):
    for rule in data["file_rules"]:
        flags = [v.is_truthy(rule[f"is_{check}"]) for check in CHECKS]
        yield rule["rule_id"], v.normalize_case(
            rule["file_name"]
        ), v.collapse_whitespace(rule["column_name"]), *flags, v.is_yes(
            rule["is_currency"]
        )


def _get_rules_with_dataset(data):
    return [rule[1:] for rule in normalize_rules(data) if rule[1] is not None]


def rule_summary(data):
    for dataset, rules in v.group_by(
        _get_rules_with_dataset(data), lambda rule: rule[0]
    ).items():
        columns_per_flag = (
            [name for _, name, *flags in rules if flags[idx] and name is not None]
            for idx in range(5)
        )
        yield dataset, *(
            ", ".join(names) if names else "None" for names in columns_per_flag
        )


def unused_rules(data):
    file_stems = {
        _get_file_stem(path).lower()
        for extension in (".csv", ".xlsx")
        for path in _read_sheets(data, extension)
    }
    rules_by_file = v.group_by(
        data["file_rules"], lambda rule: v.normalize_case(rule["file_name"])
    )
    return [
        (name, len(rules), rules[0]["rule_id"])
        for name, rules in rules_by_file.items()
        if name not in {None, *file_stems}
    ]


def rule_conflicts(data):
    for name, rules in v.group_by(
        _get_rules_with_dataset(data), lambda rule: rule[1]
    ).items():
        for idx, check in enumerate(CHECKS):
            flagged = {dataset for dataset, _, *flags in rules if flags[idx]}
            unflagged = {rule[0] for rule in rules} - flagged
            if name is not None and flagged and unflagged:
                yield name, check, len(flagged), len(unflagged), min(unflagged)


def similar_columns(data):
    for name, rules in v.group_by(
        data["file_rules"], lambda rule: rule["column_name"]
    ).items():
        file_ids = "; ".join(
            str(rule["file_id"]) for rule in rules if rule["file_id"] is not None
        )
        if name is not None:
            yield name, len(rules), len(rules) > 1, (
                file_ids if len(rules) > 1 else "None"
            )


def currency_named_columns(data):
    keywords = "price amount cost fee charge payment salary wage income expense revenue $ £ € ₹ usd eur gbp inr".split()
    matching_rules = (
        rule
        for rule in data["file_rules"]
        if any(keyword in (rule["column_name"] or "").lower() for keyword in keywords)
    )
    return [
        (
            rule["rule_id"],
            rule["file_name"],
            rule["column_name"],
            v.is_yes(rule["is_currency"]),
        )
        for rule in matching_rules
    ]


def lineage_components(data):
    rules = _get_rules_with_dataset(data)
    linked_datasets = (
        [rule[0] for rule in group]
        for name, group in v.group_by(rules, lambda rule: rule[1]).items()
        if name is not None
    )
    return [
        (name, min(component), len(component))
        for name, component in v.components(
            {rule[0] for rule in rules}, linked_datasets
        ).items()
    ]


def build_lineage_graph(data):
    edges = set()
    for _, source, stem, *_, sheet in _get_accepted_files(data):
        edges |= {
            ("source", source, "file", stem),
            *(("file", stem, "column", name) for name in sheet.header),
        }
    return edges


def lineage_nodes(data):
    edges = build_lineage_graph(data)
    registry = _load_registry(data)
    out_degree = Counter(edge[:2] for edge in edges)
    in_degree = Counter(edge[2:] for edge in edges)
    file_ids = {
        file[2]: file[7]
        for file in sorted(
            _get_accepted_files(data), key=lambda file: (file[1], file[7])
        )
    }
    for node_type, name in {
        *out_degree,
        *in_degree,
        *(
            ("source", file[1])
            for file in discover_files(data)
            if file[3] == "unsupported"
        ),
    }:
        source_metadata = registry[name] if node_type == "source" else (None,) * 3
        file_id = file_ids[name] if node_type == "file" else None
        yield node_type, name, *source_metadata, file_id, in_degree[
            node_type, name
        ], out_degree[node_type, name]


def _profile_sheet(sheet, rules):
    columns = {
        name: list(map(v.finite, sheet.typed[idx])) for name, idx in sheet.kept.items()
    }
    return Profile(
        columns,
        [name for name, idx in sheet.kept.items() if sheet.is_numeric(idx)],
        bind_checks(rules, columns),
    )


def _profile_zone(sheets, rules):
    for path, sheet in sheets.items():
        if not (rules(path) and sheet):
            yield path, "failed" if rules(path) else "no_rules", *[None] * 17
            continue
        profile = _profile_sheet(sheet, rules(path))
        yield (
            path,
            "ok",
            profile.rows,
            len(sheet.header),
            *map(len, diff_columns(rules(path), sheet.kept)),
            *map(profile.hits, CHECKS),
            sum(stats["hits"] for stats in profile.measures.values()),
            len(profile.correlations),
            len(profile.findings),
            *profile.scores,
        )


@cache
def profile_raw_zone(data):
    return list(
        _profile_zone(_read_sheets(data, ".csv"), make_rule_lookup(data["file_rules"]))
    )


@cache
def _profile_raw_files(data):
    rules = make_rule_lookup(data["file_rules"])
    return [
        (path, _profile_sheet(sheet, rules(path)))
        for path, sheet in get_readable_sheets(data).items()
        if rules(path)
    ]


def stream_file_checks(data):
    for path, profile in _profile_raw_files(data):
        yield from (
            (path, *key, hits, profile.rows, v.percent(hits, profile.rows))
            for key, (hits, _) in profile.checks.items()
        )


def file_statistics(data):
    for path, profile in _profile_raw_files(data):
        yield from (
            (path, name, *stats.values()) for name, stats in profile.measures.items()
        )


def file_findings(data):
    return [
        (path, *finding)
        for path, profile in _profile_raw_files(data)
        for finding in profile.findings
    ]


def score_advice(data):
    for path, profile in _profile_raw_files(data):
        for (dimension, advice), exact_score, score in zip(
            ADVICE.items(), profile.components, profile.scores
        ):
            if round(exact_score, 8) < 9:
                yield path, dimension, score, advice


def source_scoreboard(data):
    for source, files in v.group_by(
        profile_raw_zone(data), lambda file: _get_source_name(file[0]) or ""
    ).items():
        ok_files, status_counts = [file for file in files if file[1] == "ok"], Counter(
            file[1] for file in files
        )
        total_rows = sum(file[2] for file in ok_files)
        weighted_score = (
            sum(file[2] * file[-1] for file in ok_files) / total_rows
            if total_rows
            else None
        )
        worst_file = min(
            ((file[-1], file[0]) for file in ok_files), default=(None, None)
        )[1]
        yield source, len(ok_files), status_counts["failed"], status_counts[
            "no_rules"
        ], sum(
            any(file[4:6]) for file in ok_files
        ), total_rows, weighted_score, worst_file


def _repair_sheet(sheet, rules, dictionary):
    """Return repaired, deduplicated records keyed by row number. Numbers are exact decimals; other values are text."""
    column_indices = {name: sheet.header.index(name) for name in sheet.header}
    output_cols = list(sheet.cells)
    dedup_cols = list(sheet.typed)
    for name, repair in (
        ("Product Name", dictionary.correct),
        ("Expiry Date", v.us_date),
    ):
        if name in column_indices and sheet.types[idx := column_indices[name]] in (
            "string",
            "date",
        ):
            output_cols[idx] = dedup_cols[idx] = list(map(repair, output_cols[idx]))
    for idx in filter(sheet.is_numeric, range(len(output_cols))):
        output_cols[idx] = dedup_cols[idx] = v.capped(
            list(map(v.finite, dedup_cols[idx]))
        )
    retained_rows, _ = deduplicate(
        {name: dedup_cols[idx] for name, idx in column_indices.items()},
        rules,
        len(sheet.records),
    )
    return {
        row_idx + 1: [values[row_idx] for values in output_cols]
        for row_idx in retained_rows
    }


def repair_raw_zone(data):
    rules = make_rule_lookup(data["file_rules"])
    for path, sheet in get_readable_sheets(data).items():
        for row_num, record in _repair_sheet(
            sheet, rules(path), v.saved_dictionary(data)
        ).items():
            yield from (
                (
                    path,
                    row_num,
                    idx + 1,
                    *(
                        (None, float(cell))
                        if isinstance(cell, Decimal)
                        else (cell, None)
                    ),
                )
                for idx, cell in enumerate(record)
            )


def repair_from_pages(data):
    saved_names = [row["drug_name"] for row in data["drug_dictionary"]]
    extracted_names = [
        record[4]
        for record in sorted(
            pages.build_drug_dictionary(data), key=lambda record: record[:3]
        )
    ]
    dictionary = v.FuzzyMatcher(
        (idx, name)
        for idx, name in enumerate(saved_names + extracted_names)
        if v.is_valid_name(name)
    )
    rules = make_rule_lookup(data["file_rules"])
    for path, sheet in get_readable_sheets(data).items():
        idx = (
            sheet.header.index("Product Name")
            if "Product Name" in sheet.header
            else None
        )
        if idx is not None and sheet.types[idx] in ("string", "date"):
            for row_num, record in _repair_sheet(
                sheet, rules(path), dictionary
            ).items():
                name = sheet.cells[idx][row_num - 1]
                match_source = (
                    dictionary.match(name)
                    and ("saved", "pages")[dictionary.best(name)[0] >= len(saved_names)]
                )
                yield path, row_num, name, record[idx], match_source or "none"


def update_curated_zone(data):
    rules = make_rule_lookup(apply_rule_edits(data, data["file_rules"]))
    curated_scores = {file[0]: file[-1] for file in _profile_curated_files(data, rules)}
    for path, status, *_, overall_score in _profile_zone(
        _read_sheets(data, ".csv"), rules
    ):
        sheet = _read_sheets(data, ".csv")[path]
        row_count = (
            len(_repair_sheet(sheet, rules(path), v.saved_dictionary(data)))
            if sheet
            else None
        )
        yield path, "new", status, overall_score, row_count, curated_scores.get(path)


def _to_text_sheet(header, records):
    return Sheet(
        header,
        [
            [None if cell is None else str(cell) for cell in record]
            for record in records
        ],
    )


def _profile_curated_files(data, rules):
    def curate_sheet(path, sheet):
        return _to_text_sheet(
            sheet.header,
            _repair_sheet(sheet, rules(path), v.saved_dictionary(data)).values(),
        )

    return _profile_zone(
        {
            path: curate_sheet(path, sheet)
            for path, sheet in get_readable_sheets(data).items()
        },
        rules,
    )


def profile_curated_zone(data):
    return _profile_curated_files(data, make_rule_lookup(data["file_rules"]))


def run_quality_loop(data):
    catalog_rules = (
        {
            key: ("No", "Yes")[value] if isinstance(value, bool) else value
            for key, value in row.items()
        }
        for row in _build_catalog(data)
    )
    rules = make_rule_lookup(apply_rule_edits(data, catalog_rules))
    curated_profiles = {file[0]: file for file in _profile_curated_files(data, rules)}
    for raw_profile in _profile_zone(_read_sheets(data, ".csv"), rules):
        yield *raw_profile[:2], *(
            profile[idx]
            for profile in (
                raw_profile,
                curated_profiles.get(raw_profile[0], raw_profile),
            )
            for idx in (2, 12, -1)
        )


def curate_folder(data):
    columns_by_file = v.group_by(_build_catalog(data), lambda row: row["file_path"])
    for path, status, *metrics in run_quality_loop(data):
        unique_columns = [
            row["column_name"] for row in columns_by_file[path] if row["is_unique"]
        ]
        yield path, status, [
            row["data_type"] for row in columns_by_file[path]
        ], unique_columns, *metrics


def curate_workbooks(data):
    rules = make_rule_lookup(data["file_rules"])
    for path, workbook in _read_sheets(data, ".xlsx").items():
        if workbook is None:
            yield path, "failed", *[None] * 7
            continue
        shape = (
            len(workbook.records),
            len(workbook.header),
            sum(cell is not None for cells in workbook.cells for cell in cells),
        )
        if not rules(path):
            yield path, "no_rules", *shape, *[None] * 4
            continue
        raw = _to_text_sheet(workbook.header, workbook.records)
        records = _repair_sheet(raw, rules(path), v.saved_dictionary(data))
        changed_cell_count = sum(
            cell
            != v.finite(
                (raw.typed if raw.is_numeric(idx) else raw.cells)[idx][row_num - 1]
            )
            for row_num, record in records.items()
            for idx, cell in enumerate(record)
        )
        curated = _to_text_sheet(raw.header, records.values())
        raw_score, curated_score = (
            _profile_sheet(sheet, rules(path)).scores[-1] for sheet in (raw, curated)
        )
        yield path, "ok", *shape, raw_score, len(
            records
        ), changed_cell_count, curated_score
