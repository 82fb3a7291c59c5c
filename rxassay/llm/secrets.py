"""Incrementally scan every version of every file for credentials, without rescanning identical content.

Each file version is keyed by the SHA-256 of its text, and each rule by a digest of its definition. A ledger records the
rules applied to each blob and their findings. A run scans only the (blob, rule) pairs missing from the ledger, so a new
commit scans only its new blobs and a changed rule reruns only that rule. The ledger stores offsets, never secrets.
"""

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from rxassay.functions.sql import (
    with_columns,
    literal,
    matches,
    project,
    named_struct,
    aggregate_by,
)
from rxassay.llm.rows import content_hash, pack_columns, unpacked
from rxassay.operators.skew import Lookup
from rxassay.sources.outputs import append_batch, read_batches

_BLOB_HASH = content_hash("coalesce(text, '')")
_LEDGER_DDL = "blob binary, scanned array<string>, found array<struct<version string, start bigint, end bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule: a Java regex, matched left to right without overlaps. It must not match the empty string.

    The secret is capture group ``group``, which must end where the match ends. A match whose secret is shorter than
    ``min_length`` characters is discarded but still consumes its text. A finding spans the secret, or the entire match
    if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
# Password and key assignments, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, 2, 12, whole_match=True),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# The base rules plus credentials with a published format.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github_token", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1),
)


def _steps(rule: SecretRule) -> str:
    """Build SQL for each match's end offset relative to the previous match, its secret length and its span length.

    The expression evaluates to an empty array unless the rule is ``pending``.
    """
    pattern = literal(rule.pattern)
    segments = f"""arrays_zip(split(text, {pattern}), regexp_extract_all(text, {pattern}, 0),
        regexp_extract_all(text, {pattern}, {rule.group}))"""
    match_struct = named_struct(
        version=literal(rule.version),
        advance="length(piece['0']) + length(piece['1'])",
        size="length(piece['2'])",
        width="length(piece['1'])" if rule.whole_match else "length(piece['2'])",
    )
    should_scan = f"array_contains(pending, {literal(rule.version)}) AND {matches('text', rule.pattern)}"
    return f"if({should_scan}, transform({segments}, piece -> {match_struct}), array())"


def _lookup_by_rule_version(
    rules: Sequence[SecretRule], values: Sequence[object], version: str
) -> str:
    return f"map_from_arrays({literal([rule.version for rule in rules])}, {literal(values)})[{version}]"


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return one ledger row per blob. The input is partitioned by blob hash, so summing offsets needs no shuffle."""
    all_matches = f"concat({', '.join(map(_steps, rules))})"
    match_rows = project(
        blobs, "blob", "pending", f"posexplode_outer({all_matches}) AS (at, step)"
    )
    end_offset = "sum(step.advance) OVER (PARTITION BY blob, step.version ORDER BY at ROWS UNBOUNDED PRECEDING)"
    span = named_struct(version="step.version", start="end - step.width", end="end")
    meets_min_length = f"step.size >= {_lookup_by_rule_version(rules, [rule.min_length for rule in rules], 'step.version')}"
    spans = f"collect_list({span}) FILTER (WHERE {meets_min_length})"
    return aggregate_by(
        with_columns(match_rows, end=end_offset), ["blob", "pending"], found=spans
    ).withColumnRenamed("pending", "scanned")


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger: one row per blob and scan run, with the rule versions ``scanned`` and the spans ``found``."""
    return read_batches(spark, ledger_path, _LEDGER_DDL)


def _find_unscanned_blobs(
    file_versions: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the distinct blobs not yet scanned by every rule, with their ``text`` and ``pending`` rule versions."""
    contents = project(file_versions, "text", blob=_BLOB_HASH)
    rule_versions = literal([rule.version for rule in rules])
    if ledger.isEmpty():
        return with_columns(contents.dropDuplicates(["blob"]), pending=rule_versions)
    scanned_rules = aggregate_by(
        ledger, ["blob"], seen="flatten(collect_list(scanned))"
    )
    scan_history = (
        project(contents, "blob").distinct().join(scanned_rules, "blob", "left")
    )
    pending_rules = project(
        scan_history,
        "blob",
        pending=f"array_except({rule_versions}, coalesce(seen, array()))",
    )
    return (
        Lookup(pending_rules.where("size(pending) > 0"), "blob")
        .join(contents)
        .dropDuplicates(["blob"])
    )


def scan_secrets(
    file_versions: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Update the ledger in the ``ledger_path`` directory and add the ``findings`` for each row's full ``text``.

    Each finding has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets. Findings are
    sorted by start, then by rule order. Only the given rules are reported, even if the ledger has results for others.
    Each run's scans are committed atomically, so an interrupted run is safe to retry.

    All input rows and columns (such as path and commit) are preserved; an existing ``findings`` column is replaced.
    Null text is treated as empty and has no findings. Identical texts are scanned once. Empty input gives empty output.
    """
    spark, rules = file_versions.sparkSession, list(dict.fromkeys(rules))
    if not rules:
        raise ValueError("a scan needs at least one rule")
    append_batch(
        _scan_blobs(
            _find_unscanned_blobs(
                file_versions, read_ledger(spark, ledger_path), rules
            ),
            rules,
        ),
        ledger_path,
        uuid.uuid4().hex,
    )
    spans = project(read_ledger(spark, ledger_path), "blob", "inline(found)")
    active_spans = with_columns(
        spans,
        rule_no=_lookup_by_rule_version(rules, list(range(len(rules))), "version"),
    ).where("rule_no IS NOT NULL")
    spans_by_blob = Lookup(
        aggregate_by(
            active_spans,
            ["blob"],
            spans="sort_array(collect_set(struct(start, rule_no, end)))",
        ),
        "blob",
    )
    finding = named_struct(
        kind=f"{literal([rule.kind for rule in rules])}[span.rule_no]",
        start="span.start",
        end="span.end",
    )
    joined = spans_by_blob.join(pack_columns(file_versions, blob=_BLOB_HASH), "left")
    return unpacked(
        joined, findings=f"transform(coalesce(spans, array()), span -> {finding})"
    )
