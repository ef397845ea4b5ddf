"""Strict parsers for raw strings. Unparseable values become null instead of failing the job.

Spark's built-in casts are too lenient for billing data: they accept `NaN`, `1.5d`, `2024-1-2` and
`2024`. They are also very slow when they fail. Each parser therefore validates the format
before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

ISO_DATE = "yyyy-MM-dd"
ISO_TIME = "yyyy-MM-dd HH:mm:ss"
DAY_FIRST_TIME = "dd/MM/yyyy HH:mm"

# Possessive quantifiers prevent backtracking, so matching stays linear on long error dumps.
_NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?+\d++ *+\z"


def finite_or_null(number: str) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return expr(f"CASE WHEN {number} - {number} = 0 THEN {number} END")


def parse_number(text: str) -> Column:
    """Parse a finite decimal as a double, allowing a sign, an exponent and surrounding spaces."""
    return finite_or_null(
        f"try_cast(CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN {text} END AS double)"
    )


def parse_whole_number(text: str) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces."""
    return expr(
        f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS bigint) END"
    )


def parse_date(text: str) -> Column:
    """Parse a valid date that exactly matches yyyy-MM-dd."""
    return expr(
        f"CASE WHEN {_matches_format_sql(text, ISO_DATE)} THEN try_cast({text} AS date) END"
    )


def parse_timestamp(text: str, layout: str = ISO_TIME) -> Column:
    """Parse a UTC timestamp that exactly matches a numeric, fixed-width format, in any session time zone."""
    if layout == ISO_TIME:
        # Casting is three times as fast as pattern parsing. The time zone check is constant-folded.
        utc_text_sql = (
            f"IF(current_timezone() IN ('UTC', 'Etc/UTC'), {text}, concat({text}, 'Z'))"
        )
        parse_sql = f"try_cast({utc_text_sql} AS timestamp)"
    else:
        parse_sql = f"try_to_timestamp(concat({text}, 'Z'), '{layout}X')"
    return expr(f"CASE WHEN {_matches_format_sql(text, layout)} THEN {parse_sql} END")


def _matches_format_sql(text: str, layout: str) -> str:
    """Build a SQL predicate that checks the length, separators and last digit, and that the year is not 0.

    These checks enforce each field's width; the cast or pattern then validates the values. Checking
    these few bytes is ten times as fast as a regular expression.
    """

    def substr_sql(pos: int, length: int = 1) -> str:
        return f"substr(binary({text}), {pos}, {length})"

    conditions = [
        f"octet_length({text}) = {len(layout)}",
        *(
            f"{substr_sql(pos)} = binary('{char}')"
            for pos, char in enumerate(layout, 1)
            if not char.isalpha()
        ),
        f"{substr_sql(-1)} >= binary('0') AND {substr_sql(-1)} <= binary('9')",
        f"{substr_sql(layout.index('yyyy') + 1, 4)} > binary('0000')",
    ]
    return " AND ".join(conditions)


# The parser for each Spark type, narrowest type first.
PARSERS = {
    "bigint": parse_whole_number,
    "double": parse_number,
    "date": parse_date,
    "timestamp": parse_timestamp,
}
