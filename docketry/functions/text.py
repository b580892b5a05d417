"""Expressions for parsing values from document text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.schema import SPARK_TYPES

# Valid number formats after stripping currency symbols and thousands separators.
NUMBER_PATTERNS = {"integer": r"^(-?[0-9]+)\z", "number": r"^(-?[0-9]+(?:\.[0-9]+)?)\z"}


def first_match(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of the first match, or null (rather than '') if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern)), 0)


def parse_printed_value(text: Column, field_type: str) -> Column:
    """Convert printed text such as "$1,234.50" to a field type. Malformed numbers and overflows are null."""
    if field_type == "string":
        return text
    digits = first_match(
        F.replace(F.replace(text, F.lit("$")), F.lit(",")), NUMBER_PATTERNS[field_type]
    )
    return digits.try_cast(SPARK_TYPES[field_type])


def normalize_identifier(text: Column | str) -> Column:
    """Trim and uppercase a VIN or license plate for comparison. Blank values become null."""
    return F.nullif(F.upper(F.trim(text)), F.lit(""))


def words(text: Column) -> Column:
    """Tokenize text into lowercase letter sequences, in order. Returns an empty array for null text."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(\p{L}+)")
    )
