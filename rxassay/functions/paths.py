"""File metadata derived from paths. Paths are relative to the zone root and use ``/`` as the separator."""

from rxassay.functions.sql import literal
from rxassay.functions.text import strip

IS_CSV = "endswith(file_path, '.csv')"
IS_WORKBOOK = "endswith(file_path, '.xlsx')"


def source_from_path(path: str) -> str:
    """Return the trimmed name of the parent directory, or null for files in the zone root."""
    return strip(f"try_element_at(split({path}, '/'), -2)")


def file_stem(path: str) -> str:
    """Return the base name without its last extension."""
    return (
        f"regexp_replace(substring_index({path}, '/', -1), {literal(r'\.[^.]*\z')}, '')"
    )


def with_extension(path: str, extension: str) -> str:
    """Replace the last extension of the path."""
    return (
        f"regexp_replace({path}, {literal(r'\.[^./]*\z')}, {literal('.' + extension)})"
    )


def dataset_from_path(path: str) -> str:
    """Return the dataset name used to look up the file's catalog rules, regardless of its source."""
    return f"lower({file_stem(path)})"
