"""Parse dates, numbers and timestamps from free-form strings.

Each function takes the name of a string column. None raises on malformed input, regardless of ANSI mode, and none
depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, when

QUANTITY_TYPE = "decimal(18,4)"

# Date formats used by the source systems.
DATE_PATTERNS = {
    "YYYY-MM-DD": r"\d{4}-\d\d-\d\d",
    "YYYY/MM/DD": r"\d{4}/\d\d/\d\d",
    "MM/DD/YYYY": r"\d\d/\d\d/\d{4}",
    "M/DD/YYYY": r"\d/\d\d/\d{4}",
}
_YEAR_FIRST_PATTERN = (
    rf"^(?!0000)(?:{DATE_PATTERNS['YYYY-MM-DD']}|{DATE_PATTERNS['YYYY/MM/DD']})\z"
)
_MONTH_FIRST_PATTERN = (
    rf"^(?:{DATE_PATTERNS['MM/DD/YYYY']}|{DATE_PATTERNS['M/DD/YYYY']})(?<!0000)\z"
)

_MANTISSA = r"[+-]?(?:\d++\.?+\d*+|\.\d++)"
_EXPONENT = r"[eE][+-]?\d++"
_NUMBER_PREFIX = rf"^\s*+({_MANTISSA})(?!{_EXPONENT})"
_SCIENTIFIC_PREFIX = rf"^\s*+({_MANTISSA}{_EXPONENT})"
_PLAIN_NUMBER = r"^\d++\.?+\d*+\z"

_TIME_OF_DAY_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d++)?)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-](?:0\d|1[0-4]):[0-5]\d)"
_TIMESTAMP_PATTERN = (
    rf"^(?!0000)\d{{4}}-\d\d-\d\d(?:[ T]{_TIME_OF_DAY_PATTERN}{_TIMEZONE_PATTERN}?)?\z"
)


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def read_date(column: str) -> Column:
    """Parse a date matching one of `DATE_PATTERNS`. Return null for other formats and invalid dates."""
    quoted = _quote_identifier(column)
    return expr(f"""
        try_cast(
            CASE
                WHEN {quoted} RLIKE r'{_YEAR_FIRST_PATTERN}' THEN replace({quoted}, '/', '-')
                WHEN {quoted} RLIKE r'{_MONTH_FIRST_PATTERN}'
                    THEN concat_ws('-', substring({quoted}, -4), replace(substring_index({quoted}, '/', 2), '/', '-'))
            END AS date)
    """)


def read_number(column: str) -> Column:
    """Parse the numeric prefix of a string: ``12 pcs`` yields 12 and ``1,200`` yields 1.

    Return 0 if there is no numeric prefix or it overflows `QUANTITY_TYPE`. Nulls are preserved.
    """
    quoted = _quote_identifier(column)
    # Casting to double detects overflow and underflow cheaply. Exact arithmetic on 1e-99999999 would take minutes.
    scientific = f"regexp_extract({quoted}, r'{_SCIENTIFIC_PREFIX}')"
    return expr(f"""
        CASE WHEN {quoted} IS NOT NULL THEN coalesce(
            try_cast(
                CASE
                    WHEN {quoted} RLIKE r'{_PLAIN_NUMBER}' THEN {quoted}
                    WHEN {quoted} RLIKE r'{_NUMBER_PREFIX}' THEN regexp_extract({quoted}, r'{_NUMBER_PREFIX}')
                    WHEN {quoted} RLIKE r'{_SCIENTIFIC_PREFIX}' AND abs(log10(abs(double({scientific})))) < 15 THEN {scientific}
                END AS {QUANTITY_TYPE}),
            0)
        END
    """)


def read_time(column: str) -> Column:
    """Parse an ISO date or datetime as a timezone-naive UTC timestamp truncated to seconds, or null if invalid."""
    quoted = _quote_identifier(column)
    local_timestamp = f"try_cast(substring({quoted}, 1, if(substring({quoted}, 17, 1) = ':', 19, 16)) AS timestamp_ntz)"
    # Parsing '-05:30' as the integer -530 preserves the sign for both hours and minutes.
    hhmm = f"int(replace(substring({quoted}, -6), ':'))"
    has_offset = f"length({quoted}) > 16 AND substring({quoted}, -6, 1) IN ('+', '-')"
    offset_minutes = f"if({has_offset}, {hhmm} div 100 * 60 + {hhmm} % 100, 0)"
    return expr(
        f"CASE WHEN {quoted} RLIKE r'{_TIMESTAMP_PATTERN}' THEN timestampadd(MINUTE, -{offset_minutes}, {local_timestamp}) END"
    )


def parse_date_columns(*columns: str) -> dict[str, Column]:
    """Return a `DataFrame.withColumns` mapping that parses each column as a date."""
    return {column: read_date(column) for column in columns}


def parse_number_columns(*columns: str) -> dict[str, Column]:
    """Return a `DataFrame.withColumns` mapping that parses each column as a number."""
    return {column: read_number(column) for column in columns}


def starts_with_digit(column: str) -> Column:
    return col(column).rlike(r"^\d")


def date_shape(column: str) -> Column:
    """Detect the date format: a `DATE_PATTERNS` key, or 'impossible', 'missing' or 'other' if it cannot be parsed."""
    text = col(column)
    date_format = coalesce(
        *[
            when(text.rlike(rf"^{pattern}\z"), name)
            for name, pattern in DATE_PATTERNS.items()
        ]
    )
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(date_format.isNull(), "other")
        .when(read_date(column).isNull(), "impossible")
        .otherwise(date_format)
    )


def number_kind(column: str) -> Column:
    """Classify how much `read_number` parses: 'clean' (all), 'cut' (a prefix), 'text' (nothing), 'empty' or 'null'."""
    text = col(column)
    return (
        when(text.isNull(), "null")
        .when(text == "", "empty")
        .when(text.rlike(rf"^\s*+{_MANTISSA}(?:{_EXPONENT})?\s*+\z"), "clean")
        .when(text.rlike(rf"^\s*+{_MANTISSA}"), "cut")
        .otherwise("text")
    )
