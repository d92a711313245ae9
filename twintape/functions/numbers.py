"""Parsing, rounding and comparison of amounts. Missing or invalid numbers are null, never NaN."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from twintape.functions.columns import ColumnOrName, as_column

DECIMALS = 8

# Stricter than a cast, which also accepts '1d', '0x1p3', 'Infinity' and tabs.
_DECIMAL_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_LARGEST_EXACT_INTEGER = 2**53


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    # Infinity times zero is NaN. Unlike a CASE, this form lets Spark evaluate `number` only once.
    return F.nanvl(number + number * 0.0, F.lit(None))


def positive_or_null(number: ColumnOrName) -> Column:
    """Return the number if it is positive, otherwise null."""
    number = as_column(number)
    return F.when(number > 0, number)


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal as a double, allowing a sign, an exponent and surrounding spaces."""
    text = as_column(text)
    return finite(F.when(text.rlike(_DECIMAL_PATTERN), text).try_cast("double"))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an integer string with no decimal point or exponent as a bigint."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text).try_cast("bigint")


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse a whole number in integer, decimal or scientific notation ('1000', '1000.0', '1e3') as a bigint."""
    number = parse_number(text)
    is_whole = (number == F.rint(number)) & (F.abs(number) < _LARGEST_EXACT_INTEGER)
    # Doubles lose integer precision beyond 2**53, so parse larger values as decimals.
    large_decimal = F.when(
        F.abs(number).between(_LARGEST_EXACT_INTEGER, 2.0**63), as_column(text)
    ).try_cast("decimal(38, 19)")
    large_integer = F.when(large_decimal % 1 == 0, large_decimal).try_cast("bigint")
    return F.coalesce(
        parse_integer(text), F.when(is_whole, number).cast("bigint"), large_integer
    )


def round_amount(number: ColumnOrName) -> Column:
    """Round half to even at eight decimal places using double arithmetic, matching NumPy.

    Spark's `round` and `bround` convert via a decimal string and break ties differently.
    """
    scale = 10.0**DECIMALS
    return F.rint(as_column(number) * scale) / scale


def format_amount(number: ColumnOrName) -> Column:
    """Format a number with exactly eight decimal places and no exponent or thousands separators."""
    return F.when(F.isnotnull(number), F.format_string(f"%.{DECIMALS}f", number))


def relative_deviation(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the absolute difference of two prices divided by their mean, or null if they sum to zero."""
    left, right = as_column(left), as_column(right)
    return F.try_divide(2 * F.abs(left - right), left + right)


def log_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the natural log of the ratio, or null unless both inputs are positive."""
    return F.ln(positive_or_null(numerator) / positive_or_null(denominator))


def has_multiple_values(number: ColumnOrName) -> Column:
    """Return an aggregate expression that checks whether a group has more than one distinct value.

    Variance is unreliable here: merging partial aggregates introduces floating-point error even for equal values.
    """
    return F.min(number) < F.max(number)
