"""Connected components of links, distributed and within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.llm.storage import stored


def local_roots(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """The smallest node of the component of each of ``n`` nodes."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while (new != new[new]).any():
            new = new[new]
        if (new == root).all():
            break
        root = new
        open_ = root[left] != root[right]
        left, right = left[open_], right[open_]
    return root


def components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), two long columns.

    The component is its smallest node. Rounds of large and small stars shrink
    the links until each node is tied to the smallest one; hubs are handled by
    aggregation and joins, never as one group. Every round is stored. Nulls
    and links of a node with itself are ignored.
    """
    def low_ends(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))

    def star(df: DataFrame, large: bool) -> DataFrame:
        both = df.select("a", "b").union(df.select("b", "a")) if large else df
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")) \
            .withColumnRenamed("a", "at")
        tied = both.join(low, F.col("a") == F.col("at"))
        if large:
            return low_ends(tied.where(F.col("b") > F.col("a"))
                            .select(F.col("b").alias("a"), F.col("low").alias("b")))
        return low_ends(tied.select(F.explode(F.array("a", "b")).alias("a"),
                                    F.col("low").alias("b")))

    def tidy(df: DataFrame) -> DataFrame:
        return df.where(F.col("a") != F.col("b")).distinct()

    now, before = stored(tidy(low_ends(links.select("a", "b").dropna())), "links"), None
    for _ in range(max_rounds):
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if state == before or not state[0]:
            break
        before = state
        now = stored(tidy(star(tidy(star(now, large=True)), large=False)), "links")
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
