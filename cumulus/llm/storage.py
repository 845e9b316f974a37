"""Intermediate results kept in the folder all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cumulus.session import run_dir

RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_made: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("made", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage: work behind ``df`` runs once, and a lost executor costs
    only a reread. Every call writes into a new folder. The shuffles behind ``df``
    are removed from the executors' disks once it is written.
    """
    spark = df.sparkSession
    folder = run_dir(spark, name)
    path = f"{folder}/{name}"
    if (made := _made.get()) is not None:
        made.append((spark, folder))
    before = spark.conf.get(RELEASE)
    spark.conf.set(RELEASE, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(RELEASE, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Removes what ``stored`` writes inside the block when the block ends.

    Yields a function like ``stored`` whose results outlast the block; an
    enclosing block removes them in its turn.
    """
    outer, own = _made.get(), []

    def keep(df: DataFrame, name: str) -> DataFrame:
        inside = _made.set(outer)
        try:
            return stored(df, name)
        finally:
            _made.reset(inside)

    before = _made.set(own)
    try:
        yield keep
    finally:
        _made.reset(before)
        for spark, folder in own:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
