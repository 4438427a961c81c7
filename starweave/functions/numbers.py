"""Strict number parsing and the numeric conventions shared by all operators."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits with optional sign, fraction, exponent and surrounding spaces. A plain cast would
# also accept "NaN", "inf", "4d" and hexadecimal.
DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
ZERO_PATTERN = r"\A *[+-]?[0.]+([eE][+-]?[0-9]+)? *\z"

COMPARISON_DECIMALS = 9


def is_finite(number: Column | str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    return F.abs(number) <= sys.float_info.max


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite double, returning null if invalid."""
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer ("12", "12.0", "1.2e1"), returning null if invalid."""
    as_double = parse_decimal(text)
    as_decimal = F.trim(text).try_cast("decimal(38,19)")
    as_bigint = F.when(as_decimal % 1 == 0, as_decimal.try_cast("bigint"))
    return F.when(
        (as_double == 0) & text.rlike(ZERO_PATTERN), F.lit(0).cast("bigint")
    ).when(F.abs(as_double).between(1, 2.0**63), as_bigint)


def round_for_comparison(score: Column | str) -> Column:
    """Round a score so that floating-point summation order does not affect ties."""
    return F.round(score, COMPARISON_DECIMALS)
