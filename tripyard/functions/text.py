"""Text normalisation for the zone lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells read as missing by default by the common CSV readers (pandas' default
# NA tokens), compared whole and case-sensitively.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spellings the lookup uses for "no value" on top of the missing tokens.
SENTINELS: tuple[str, ...] = ("N/A", "NV")
UNKNOWN = "Unknown"

# Leading or trailing Unicode white space, tabs included.  Spark's trim() only
# removes spaces.
_OUTER_WHITESPACE = r"(?U)^\s+|\s+$"


def strip_whitespace(c: Column | str) -> Column:
    """The text without leading and trailing Unicode white space (tabs included)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _OUTER_WHITESPACE, "")


def null_if_missing(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL when the whole cell equals a missing-value token."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~c.isin(*tokens), c)
