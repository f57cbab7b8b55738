"""Scalar column functions: number parsing, time offsets, ages and code truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
# Length of the year used for ages: 365.242 days.
SECONDS_PER_YEAR = 86400 * 365.242


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a Column -> Column function).

    The optimizer substitutes a projected column into every filter that refers to it; binding
    through a one-element array keeps an expensive expression (a regular expression, say) to a
    single evaluation per row wherever the optimizer moves it.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


MAX_DOUBLE = 1.7976931348623157e308
# Characters a decimal number with edge white space may contain.
NUMBER_CHARACTERS = "0123456789+-.eE \t\n\r\f\x0b"


def parse_decimal(text) -> Column:
    """Trimmed text read as a finite double; malformed, empty, NaN or infinite text gives null.

    The text may hold only digits, signs, points, exponent letters and white space, and Spark's
    cast (which trims edge white space) must accept it; together that is exactly an optional
    sign, digits with an optional fraction, and an optional exponent. Names such as NaN or
    Infinity, type suffixes, hexadecimal forms, thousands commas, comparison signs and non-ASCII
    minus signs all fail the character check, so no regular expression runs per row.
    """
    c = _col(text)
    number = F.when(F.length(F.translate(c, NUMBER_CHARACTERS, "")) == 0, c.try_cast("double"))
    return F.when(F.abs(number) <= F.lit(MAX_DOUBLE), number)


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def round_half_away(numerator, denominator: int) -> Column:
    """Integer ``numerator / denominator`` rounded half away from zero, in exact integer arithmetic."""
    num = _col(numerator)
    half = denominator // 2
    return (F.signum(num).cast("long") * F.floor((F.abs(num) + F.lit(half)) / F.lit(denominator))).cast("int")


def hours_since(anchor, ts) -> Column:
    """Hour offset of ``ts`` from ``anchor``: seconds / 3600 rounded half away from zero.

    -1800 s gives -1, -1799 s gives 0, 1799 s gives 0 and 1800 s gives 1, so hour 0 covers just
    under half an hour either side of the anchor.
    """
    return round_half_away(seconds_between(anchor, ts), SECONDS_PER_HOUR)


def hours_floor(anchor, ts) -> Column:
    """Whole hours elapsed since ``anchor``, rounded down (the alternative binning)."""
    return F.floor(seconds_between(anchor, ts) / F.lit(SECONDS_PER_HOUR)).cast("int")


def age_in_years(birth, at) -> Column:
    """Age in nearest whole years (not completed years), rounded half away from zero."""
    return F.round(seconds_between(birth, at) / F.lit(SECONDS_PER_YEAR)).cast("int")


def truncate_icd9(code) -> Column:
    """Diagnosis code to its category: first 4 characters of external-cause ``E`` codes, else first 3."""
    c = _col(code)
    return F.when(c.startswith("E"), F.substring(c, 1, 4)).otherwise(F.substring(c, 1, 3))
