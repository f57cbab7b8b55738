"""Column -> Column helpers, all built from Spark SQL built-ins so they stay inside code generation."""

from hourglass.functions.scalars import (
    age_in_years,
    hours_since,
    parse_decimal,
    round_half_away,
    seconds_between,
    truncate_icd9,
)

__all__ = [
    "age_in_years", "hours_since", "parse_decimal", "round_half_away", "seconds_between", "truncate_icd9",
]
