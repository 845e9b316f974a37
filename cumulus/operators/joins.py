"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap however
    large the table turns out to be; a larger table is left to the planner
    (AQE then broadcasts from measured sizes or sort-merges).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
