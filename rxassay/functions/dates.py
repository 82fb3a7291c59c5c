"""Date parsing against an ordered list of formats, independent of the session time zone."""

from rxassay.functions.sql import literal, matches

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

_YEAR = r"(?<y>[1-9][0-9]{3})"
_MONTH = r"(?<m>0?[1-9]|1[0-2])"
_MONTH_NAME = rf"(?<m>(?i:{'|'.join(MONTHS)}))"
_DAY = r"(?<d>0?[1-9]|[12][0-9]|3[01])"
_TIME = r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"

# In priority order: ambiguous dates are parsed as month-first.
DATE_FORMATS = {
    "yyyy-M-d": f"{_YEAR}-{_MONTH}-{_DAY}",
    "M-d-yyyy": f"{_MONTH}-{_DAY}-{_YEAR}",
    "M/d/yyyy": f"{_MONTH}/{_DAY}/{_YEAR}",
    "d-M-yyyy": f"{_DAY}-{_MONTH}-{_YEAR}",
    "d/M/yyyy": f"{_DAY}/{_MONTH}/{_YEAR}",
    "d MMM yyyy": f"{_DAY} {_MONTH_NAME} {_YEAR}",
    "MMM d, yyyy": f"{_MONTH_NAME} {_DAY}, {_YEAR}",
}
MONTH_FIRST_FORMATS = ("M-d-yyyy", "M/d/yyyy")


def parse_date(text: str, date_format: str) -> str:
    """Parse the whole string in the given format, or return null. Surrounding spaces and a time of day are ignored."""
    pattern = rf"\A *{DATE_FORMATS[date_format]}{_TIME} *\z"

    def substitute_groups(template: str) -> str:
        return f"regexp_replace({text}, {literal(pattern)}, {literal(template)})"

    if "MMM" in date_format:
        month = f"string(array_position({literal(MONTHS)}, lower({substitute_groups('${m}')})))"
        iso_date = f"concat({substitute_groups('${y}-')}, {month}, {substitute_groups('-${d}')})"
    else:
        iso_date = substitute_groups("${y}-${m}-${d}")
    return f"if({matches(text, pattern)}, try_cast({iso_date} AS date), NULL)"


def matches_date_format(text: str, date_format: str) -> str:
    return f"({parse_date(text, date_format)} IS NOT NULL)"


def to_date(text: str) -> str:
    """Parse a date using the first matching format, or return null."""
    return f"coalesce({', '.join(parse_date(text, date_format) for date_format in DATE_FORMATS)})"


def detect_date_format(text: str) -> str:
    """Return the name of the first matching format, or null."""
    return f"CASE {' '.join(f'WHEN {matches_date_format(text, name)} THEN {literal(name)}' for name in DATE_FORMATS)} END"


def date_format_bitmask(text: str) -> str:
    """Return a bitmask of all matching formats, with the highest-priority format in the lowest bit."""
    bitmask = " + ".join(
        f"if({matches_date_format(text, name)}, {1 << bit}, 0)"
        for bit, name in enumerate(DATE_FORMATS)
    )
    return f"if({matches(text, r'\A *(?:[0-9]{1,4}[-/ ]|[A-Za-z]{3} [0-9])')}, {bitmask}, 0)"


def format_us_date(date: str) -> str:
    """Format a date as MM/DD/YYYY."""
    return f"regexp_replace(string({date}), '(.+)-(.+)-(.+)', '$2/$3/$1')"


def normalize_date(text: str) -> str:
    """Reformat a date string as MM/DD/YYYY, leaving it unchanged if no format matches."""
    return f"coalesce({format_us_date(to_date(text))}, {text})"
