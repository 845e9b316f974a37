"""Stored daily snapshots of date lists: replacing those that late hits changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from cumulus.operators.datelist import datelist_rebuild
from cumulus.plans.calendar import days
from cumulus.sources.tables import PartitionedTable


def rebuild_snapshots(table: PartitionedTable, key_days: DataFrame, key: str, list_col: str,
                      first: dt.date, last: dt.date) -> DataFrame:
    """Replace the stored snapshots for ``first..last``; returns the new ones.

    Reads the stored snapshot of the day before ``first`` and the (key, day)
    pairs from ``first`` on; earlier snapshots stay as they are. A table without
    any earlier snapshot is built from the pairs alone. ``last`` should be the last
    stored day, since later snapshots build on the ones replaced.
    """
    stored = table.loaded_periods()
    before = first - dt.timedelta(days=1)
    previous = (table.read_period(before) if stored and stored[0] < first
                else table.read_periods([]))
    rebuilt = datelist_rebuild(previous, key_days, key, list_col, table.partition_col, first, last)
    return table.write(rebuilt.select(*table.columns), periods=days(first, last))
