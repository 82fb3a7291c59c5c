"""Detect monetary amounts and quantities in cells, including those with spelled-out numbers."""

from pyspark.sql import DataFrame

from rxassay.functions.content import CURRENCY_SYMBOLS, CURRENCY_WORDS, UNITS
from rxassay.functions.sql import with_columns, matches, aggregate_by
from rxassay.sources.sheets import FILE_COLUMN_KEY, Sheets

# Words that can end a spelled-out number, and the currency and unit words that can follow a number.
NUMBER_WORDS = (
    "zero|one|two|three|four|five|six|seven|eight|nine|ten|eleven|twelve|thirteen|fourteen|fifteen|sixteen|"
    "seventeen|eighteen|nineteen|twenty|thirty|forty|fifty|sixty|seventy|eighty|ninety|hundred|thousand|million|"
    "billion|dozen|half(?: an?)?"
)
MONEY_WORDS = f"{CURRENCY_WORDS}|pounds? sterling|pence|yen|bucks?"
UNIT_WORDS = (
    f"{UNITS}|mcg|mg|g|ml|l|mm|lb|oz|(?:kilo|centi|milli|micro)?(?:grams?|met(?:er|re)s?|lit(?:er|re)s?)|"
    "kilos?|pounds?(?! sterling)|ounces?|inch|foot|feet|miles"
)

_NUMBER = rf"(?:(?<![\w+/])\d[\d.,/]*+\s?|\b(?:{NUMBER_WORDS})[\s-])"
_SYMBOL = f"[{CURRENCY_SYMBOLS}]"
_MONEY = rf"(?iU){_NUMBER}(?:{_SYMBOL}|(?:{MONEY_WORDS})\b)|(?:{_SYMBOL}|\b(?:usd|eur|gbp|inr))\s?[-.]?\d"
_QUANTITY = rf"(?iU){_NUMBER}(?:{UNIT_WORDS})(?![\w+=])"


def count_money_and_quantity_cells(sheets: Sheets) -> DataFrame:
    """Count, per column, the cells containing a monetary amount and those containing a quantity with a unit."""

    def match_count_expr(pattern: str) -> str:
        return f"sum(size(filter(cells, cell -> {matches('cell', pattern)})))"

    counts = aggregate_by(
        sheets.segments(),
        FILE_COLUMN_KEY,
        money_cells=match_count_expr(_MONEY),
        unit_cells=match_count_expr(_QUANTITY),
    )
    return with_columns(
        counts, is_currency="money_cells > 0", is_measurement="unit_cells > 0"
    )
