"""Parse prices, areas and room counts from listing card text. Malformed input never raises an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    when,
)

# Under the legacy currency rule, a price containing any of these characters is classified as USD.
DOLLAR_MARKS = "()?!USD.*$"


def clean_numeric_text(text: Column) -> Column:
    """Keep only ASCII digits and dots. Commas are always treated as thousands separators, and signs are dropped."""
    return regexp_replace(text, "[^0-9.]+", "")


def is_number(digits: Column) -> Column:
    """Check that ``clean_numeric_text`` output has at least one digit and at most one dot; false for null."""
    return coalesce(digits.rlike(r"^(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)\z"), lit(False))


def to_decimal(digits: Column, decimal_type: str) -> Column:
    """Cast ``clean_numeric_text`` output to a decimal type with precision up to 19, rounding half up.

    Returns null on invalid input or overflow.
    """
    # Parsing takes quadratic time, so truncate very long strings to the digits that can affect the result.
    truncated = regexp_extract(
        digits, r"^(?:0(?=[0-9]))*+([0-9]{0,20}+(?:\.[0-9]{0,20}+|\z))[0-9]*+\z", 1
    )
    return (
        when(octet_length(digits) > 64, truncated)
        .otherwise(digits)
        .try_cast(decimal_type)
    )


def to_bigint(digits: Column) -> Column:
    """Cast ``clean_numeric_text`` output to bigint, rounding half up; null on invalid input or overflow."""
    return to_decimal(digits, "decimal(19,0)").try_cast("bigint")


def exceeds_decimals(digits: Column, scale: int) -> Column:
    """Check whether rounding ``clean_numeric_text`` output to ``scale`` decimals would change it; false for null."""
    return coalesce(digits.rlike(rf"\.[0-9]{{{scale}}}0*+[1-9]"), lit(False))


def is_integer(text: Column) -> Column:
    """Check whether a string consists of ASCII digits with an optional sign and surrounding whitespace."""
    return text.rlike(r"^\s*+[+-]?[0-9]++\s*+\z")


def currency_code(price_text: Column) -> Column:
    """Return the currency code under the legacy rule that was used to write the stored history.

    The rule misclassifies 'Gs. 900' as USD because of the dot. Fixing it would create a new version of
    every affected listing, so the ingest keeps it and ``strict_currency_code`` exposes the difference.
    """
    return when(price_text.rlike(f"[{DOLLAR_MARKS}]"), "USD").otherwise("PYG")


def strict_currency_code(price_text: Column) -> Column:
    """Return 'USD' if the text contains 'USD' or '$', otherwise 'PYG'."""
    return when(price_text.contains("USD") | price_text.contains("$"), "USD").otherwise(
        "PYG"
    )
