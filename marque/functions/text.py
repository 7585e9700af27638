"""Column expressions for cleaning catalog text.

Every function takes and returns a ``Column`` built from Spark's own
functions, so the work stays in the JVM inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's ``str.isspace`` defines it (the export
# tooling splits and strips with it). Java's ``\s`` is ASCII only, so the
# class is spelled out for the JVM regex engine.
WS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
NOT_WS = "[^" + WS[1:]

# Cell texts that CSV readers take as a missing value (pandas' default
# na_values). A cell equal to one of them, untrimmed, is treated as null.
MISSING_TOKENS = [
    "", "NULL", "null", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Footer markers that SQL export tools append to a result file.
ROWS_AFFECTED_PATTERN = r"\(([0-9]+) rows affected\)"
COMPLETION_TIME_PATTERN = r"Completion time:" + WS + "*(" + NOT_WS + "+)"

# A bracketed option package: the shortest text between '[' and the next ']'.
# (?d) keeps '.' from stopping at \r or Unicode line separators, like Python.
PACKAGE_PATTERN = r"(?d)\[(.*?)\]"
PACKAGE_STRIP_PATTERN = r"(?d)" + WS + r"*\[.*?\]"

# A 21st-century ISO date inside free text.
CENTURY_DATE_PATTERN = r"20[0-9]{2}-[0-9]{2}-[0-9]{2}"


def first_group(c: Column, pattern: str) -> Column:
    """First capture group of the first match, or null when nothing matches.

    ``regexp_extract`` returns "" on no match, which would be ambiguous with
    an empty capture, so the match list is used instead.
    """
    return F.get(F.regexp_extract_all(c, F.lit(pattern), 1), 0)


def null_if_missing(c: Column) -> Column:
    """Null for a missing-value token, the text otherwise."""
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def trim_ws(c: Column) -> Column:
    """Strip Unicode white space at both ends."""
    return F.regexp_replace(c, "^" + WS + "+|" + WS + r"+\z", "")


def rows_affected(brand: Column) -> Column:
    """Row count stated by a ``(N rows affected)`` footer, as a double."""
    return first_group(brand, ROWS_AFFECTED_PATTERN).cast("double")


def completion_time(brand: Column) -> Column:
    """The token after ``Completion time:`` in a footer, as text."""
    return first_group(brand, COMPLETION_TIME_PATTERN)


def is_footer(brand: Column) -> Column:
    """True for a footer row; false (never null) otherwise."""
    return F.coalesce(
        rows_affected(brand).isNotNull() | completion_time(brand).isNotNull(),
        F.lit(False),
    )


def close_bracket(derivative: Column) -> Column:
    """Append ']' to a name that opens a bracket and never closes one."""
    return F.when(
        derivative.contains("[") & ~derivative.contains("]"), F.concat(derivative, F.lit("]"))
    ).otherwise(derivative)


def package_of(closed_derivative: Column) -> Column:
    """Content of the first bracket pair, untrimmed; null without a pair."""
    return first_group(closed_derivative, PACKAGE_PATTERN)


def strip_packages(closed_derivative: Column) -> Column:
    """Remove every bracket pair and the white space directly before it."""
    return F.regexp_replace(closed_derivative, PACKAGE_STRIP_PATTERN, "")


def clean_introduced(raw: Column) -> Column:
    """First ``20YY-MM-DD`` substring of a free-text launch date, else null."""
    return F.regexp_substr(raw, F.lit(CENTURY_DATE_PATTERN))


def clean_discontinued(raw: Column) -> Column:
    """One token of a free-text end date.

    The trimmed text is split on runs of white space; the second token is
    taken when the text starts with '0' (a leading time such as
    ``00:00:00.000``), the first otherwise. A missing token gives null.
    """
    tokens = F.regexp_extract_all(raw, F.lit("(" + NOT_WS + "+)"), 1)
    index = F.when(F.get(tokens, 0).startswith("0"), F.lit(1)).otherwise(F.lit(0))
    return F.get(tokens, index)
