"""Small shared helpers: bounded collection of dictionary-sized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Upper bound on rows of a dictionary-sized table (rule table, category dictionary, feature list)
# that is read on the driver; anything larger is refused.
DICTIONARY_MAX_ROWS = 100_000


def collect_bounded(df: DataFrame, max_rows: int = DICTIONARY_MAX_ROWS, what: str = "table") -> list:
    """Collect a dictionary-sized frame, refusing when it is larger than ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is not a dictionary-sized table")
    return rows
