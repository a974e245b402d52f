"""Numeric parsing, guarded division and report rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A plain decimal number with optional sign and exponent ('85', '-1', '12.5', '.5', '1e3') or
# an infinity word, with optional outer whitespace. Everything else (words, 'NaN', thousands
# commas, Java's '1d' suffix, hex floats) is not a number, which keeps Spark's lenient
# string-to-double cast in check. One anchored pattern per value: the cast itself strips the
# whitespace, so no separate trim is needed.
NUMBER_PATTERN = r"^\s*[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))\s*$"


def number_or_null(col: Column | str) -> Column:
    """Text to double ignoring outer whitespace; unparseable text and NaN give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def number_or_zero(col: Column | str) -> Column:
    """As number_or_null, then NULL becomes 0.0; negatives pass through."""
    return F.coalesce(number_or_null(col), F.lit(0.0))


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator when the denominator is above zero, else NULL.

    Unlike try_divide this also rejects negative and NULL denominators.
    """
    return F.when(denominator > 0, numerator / denominator)


def round_half_away(col: Column | str, places: int) -> Column:
    """Report rounding: half away from zero, with a 1e-9 nudge away from zero.

    Sums and means of doubles differ in their last bits depending on the order of addition,
    which can move a value from one side of a rounding tie to the other. The nudge puts values
    within 1e-9 of a tie on the same side however the value was summed.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c + F.signum(c) * F.lit(1e-9), places)
