"""Strict parsing of manually entered cells, and number formatting for display and export."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    format_number,
    lit,
    regexp_extract,
    replace,
    when,
)

from quorumscope.functions.numbers import round_exact

# Matches from the first to the last non-whitespace character (Unicode-aware).
_TRIMMED_TEXT_PATTERN = r"(?Us)\S(?:.*\S)?"

# Spark's casts alone would also accept "nan", "inf", "1d", "2021-3-4" and "2021-03-04 00:00".
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace. Null becomes the empty string."""
    return regexp_extract(coalesce(text, lit("")), _TRIMMED_TEXT_PATTERN, 0)


def remove_commas(text: Column) -> Column:
    """Remove all thousands separators."""
    return replace(text, lit(","), lit(""))


def parse_number(text: Column) -> Column:
    """Parse a finite double with optional sign, exponent and commas. Return null if invalid."""
    cleaned = remove_commas(text)
    number = cleaned.try_cast("double")
    return when(cleaned.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format. Return null if invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def format_fixed_decimal(value: Column, places: int) -> Column:
    """Format a number with exactly ``places`` decimals and no commas, such as ``1048.1``."""
    return remove_commas(format_number(round_exact(value, places), places))


def format_plain_decimal(value: Column) -> Column:
    """Format a number with one or two decimals as needed and no exponent: ``100.0``, ``3.17``."""
    return call_function("format_number", value, lit("0.0#"))


def phrase(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. Return null if any column is null."""
    return concat(*(lit(part).cast("string") for part in parts))
