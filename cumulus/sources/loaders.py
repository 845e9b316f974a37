"""Loading raw sources: typed read, quarantine of invalid rows, copies dropped.

A load splits its input into a clean table and a quarantine table. Each
quarantined row keeps its source columns and gains a ``reason``, so the
rows can be fixed and replayed. Each load replaces both tables, which makes
loading the same input twice give the same result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.sources.tables import VersionedTable


def split_invalid(df: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with every ``required`` column set, and the others with a reason.

    Both sides filter on the columns themselves, so the NOT NULL / IS NULL
    tests reach the Parquet scan; row groups without NULLs are skipped when
    reading the quarantine side.
    """
    valid = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required]))
    reason: Column = F.lit(None).cast("string")
    for c in reversed(required):
        reason = F.when(F.col(c).isNull(), F.lit(f"{c} is null")).otherwise(reason)
    invalid = df.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])) \
                .withColumn("reason", reason)
    return valid, invalid


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the current version of the table at ``path`` and read it
    back, its columns in their own order. Earlier loads stay on disk as
    earlier versions.

    A partitioned write is rebalanced on the partition columns first, so AQE
    sizes the files per partition instead of every task writing a small
    file into every partition.
    """
    table = VersionedTable(df.sparkSession, path)
    table.commit(df.hint("rebalance", *partition_by) if partition_by else df, partition_by)
    return table.read().select(*df.columns)
