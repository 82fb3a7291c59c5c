"""Detect duplicates that exact-match, keep-first deduplication would miss or mishandle."""

from pyspark.sql import DataFrame

from rxassay.functions.names import clean_value, one_edit_keys
from rxassay.functions.sql import with_columns, literal, project, quoted, aggregate_by
from rxassay.functions.text import normalize_for_matching
from rxassay.functions.types import is_missing
from rxassay.operators.graphs import cluster_by_shared_keys
from rxassay.operators.matching import NameMatcher
from rxassay.operators.skew import repartition_across_cores
from rxassay.sources.scratch import checkpoint
from rxassay.sources.tables import ROW_NO

MIN_PHONE_LENGTH = 10


def _conflicting_column_expr(column: str) -> str:
    # Wrap in a struct so that min and max do not skip nulls.
    wrapped = f"struct({quoted(column)})"
    return f"if(min({wrapped}) != max({wrapped}), {literal(column)}, NULL)"


def find_conflicting_duplicates(df: DataFrame, key_column: str) -> DataFrame:
    """For each duplicated key, return the number of distinct rows and the columns in which they differ."""
    value_columns = [name for name in df.columns if name not in (key_column, ROW_NO)]
    keyed_rows = df.where(f"NOT {is_missing(df.schema[key_column])}")
    variants = aggregate_by(
        keyed_rows,
        [key_column, *value_columns],
        row_count="count(*)",
        first_row_no=f"min({ROW_NO})",
    )
    return aggregate_by(
        variants,
        [key_column],
        row_count="sum(row_count)",
        first_row_no="min(first_row_no)",
        variants="count(*)",
        differing_columns=f"array_compact(array({', '.join(map(_conflicting_column_expr, value_columns))}))",
    ).where("row_count > 1")


def cluster_patients(patients: DataFrame) -> DataFrame:
    """Cluster patient rows transitively linked by a shared ID, phone number or email, ignoring placeholder values."""
    contacts = with_columns(
        patients, digits="regexp_replace(phone_number, '[^0-9]', '')"
    )
    match_keys = f"""array(
        if(customer_id RLIKE '[0-9]', concat('id:', customer_id), NULL),
        if(length(digits) >= {MIN_PHONE_LENGTH} AND digits RLIKE '[1-9]', concat('phone:', digits), NULL),
        if(contains(email, '@'), concat('mailbox:', {normalize_for_matching('email')}), NULL))"""
    clusters = cluster_by_shared_keys(
        project(patients, ROW_NO),
        ROW_NO,
        project(contacts, node=ROW_NO, key=f"explode({match_keys})"),
    )
    with_sizes = clusters.with_totals(cluster_size="count(*)").frame
    return project(with_sizes, ROW_NO, "cluster AS cluster_row_no", "cluster_size")


def cluster_name_variants(names: DataFrame, matcher: NameMatcher) -> DataFrame:
    """Cluster names with no close dictionary match by single-edit links and propose each cluster's most common name."""
    spellings = with_columns(
        aggregate_by(names, ["name"], row_count="count(*)"),
        clean_name=clean_value("name"),
    )
    name_counts = aggregate_by(
        spellings, ["clean_name"], row_count="sum(row_count)", name="min(name)"
    )
    valid_names = checkpoint(name_counts).where("clean_name IS NOT NULL")
    unmatched = valid_names.join(
        matcher.close_matches(valid_names), "name", "anti"
    ).drop("name")
    # A name explodes into two keys per character, so use a fixed-size digest as the node ID on those rows.
    nodes = checkpoint(
        repartition_across_cores(
            with_columns(unmatched, digest="unhex(md5(clean_name))"), "digest"
        )
    )
    shared_keys = project(
        nodes, node="digest", key=f"explode({one_edit_keys('clean_name')})"
    )
    clusters = cluster_by_shared_keys(nodes, "digest", shared_keys).with_totals(
        proposed_name="min_by(clean_name, struct(-row_count, clean_name))",
        cluster_size="count(*)",
    )
    return project(
        clusters.frame, "clean_name", "row_count", "proposed_name", "cluster_size"
    )
