"""Deduplication operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per key where rows sharing a key are exact copies.

    Spark plans this as a hash aggregate with a map-side partial step, so
    re-delivered copies collapse before the shuffle and a hot key never
    ships all of its copies to one task. Without ``keys`` whole rows compare.
    """
    return df.dropDuplicates(keys) if keys else df.distinct()


def keep_first(df: DataFrame, keys: list[str], order_by: list[Column | str]) -> DataFrame:
    """One row per key: the first under ``order_by``, which should be total.

    Use when rows sharing a key may differ; the survivor is then decided by
    the ordering instead of by partition layout. Spark limits each window
    group to one row before and after the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1).drop("_rank"))
