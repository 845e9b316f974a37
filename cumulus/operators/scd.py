"""Type-2 slowly changing dimension: runs of unchanged attributes.

Tracked attributes compare null-safely (NULL equals NULL and differs from
any value), and a missing period ends a run. Bounds are inclusive periods.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _same(left: list[Column], right: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, [l.eqNullSafe(r) for l, r in zip(left, right)])


def scd2_backfill(snapshots: DataFrame, key: str, tracked: list[str], period: str,
                  as_of: int, carry: dict[str, str] | None = None) -> DataFrame:
    """Collapse per-period snapshots into maximal runs (gaps and islands).

    Within one window partitioned by ``key`` and ordered by period, a row
    starts a run when its tracked values differ from the previous row's or
    the previous period is not the one just before; a running sum of those
    starts numbers the runs. The grouping reuses the window's partitioning,
    so the whole operator costs one shuffle. ``carry`` maps output names to
    columns whose value on the run's last period is kept (such as a name).
    Output: key, carried columns, tracked columns, ``start_date``,
    ``end_date`` and ``current_year`` = ``as_of``.
    """
    carry = carry or {}
    rows = snapshots.where(F.col(period) <= as_of)
    w = Window.partitionBy(key).orderBy(period)
    prev_same = _same([F.lag(c).over(w) for c in tracked], [F.col(c) for c in tracked])
    follows = F.lag(period).over(w) == F.col(period) - 1
    starts = F.when(follows & prev_same, 0).otherwise(1)
    runs = rows.withColumn("_start", starts) \
               .withColumn("_run", F.sum("_start").over(
                   w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    grouped = runs.groupBy(key, "_run").agg(
        F.min(period).alias("start_date"), F.max(period).alias("end_date"),
        *[F.max_by(F.col(src), F.col(period)).alias(out) for out, src in carry.items()],
        *[F.min_by(F.col(c), F.col(period)).alias(c) for c in tracked])
    return grouped.select(
        key, *carry.keys(), *tracked,
        F.col("start_date").cast("int").alias("start_date"),
        F.col("end_date").cast("int").alias("end_date"),
        F.lit(as_of).cast("int").alias("current_year"))


def scd2_increment(history: DataFrame, snapshot: DataFrame, key: str, tracked: list[str],
                   period_value: int, carry: dict[str, str] | None = None) -> DataFrame:
    """Apply one period's snapshot to the history as of the period before.

    Runs ending before the previous period pass through; a run ending at the
    previous period (or open, NULL end) is extended when the snapshot's
    values equal it, kept and followed by a new ``[Y, Y]`` run when they
    differ, and kept when the key is absent. New keys open ``[Y, Y]``. One
    full outer join on ``key`` decides all four cases; each joined row emits
    one or two output rows through ``inline``. Every row gets
    ``current_year = Y``.
    """
    carry = carry or {}
    y = period_value
    hist = history.withColumn("_open", F.coalesce(F.col("end_date") >= y - 1, F.lit(True)))
    closed = hist.where(~F.col("_open")).drop("_open")
    open_runs = hist.where(F.col("_open")).drop("_open").alias("h")
    snap = snapshot.select(key, *[F.col(src).alias(out) for out, src in carry.items()],
                           *tracked).alias("s")
    j = open_runs.join(snap, F.col(f"h.{key}") == F.col(f"s.{key}"), "full")

    has_h = F.col(f"h.{key}").isNotNull()
    has_s = F.col(f"s.{key}").isNotNull()
    unchanged = has_h & has_s & _same([F.col(f"h.{c}") for c in tracked],
                                      [F.col(f"s.{c}") for c in tracked])
    cols = [*carry.keys(), *tracked]

    def run(side: str, start: Column, end: Column) -> Column:
        return F.struct(*[F.col(f"{side}.{c}").alias(c) for c in cols],
                        start.cast("int").alias("start_date"), end.cast("int").alias("end_date"))

    old_row = run("h", F.col("h.start_date"), F.coalesce(F.col("h.end_date"), F.lit(y - 1)))
    extended = F.struct(*[(F.col(f"s.{c}") if c in carry else F.col(f"h.{c}")).alias(c)
                          for c in cols],
                        F.col("h.start_date").cast("int").alias("start_date"),
                        F.lit(y).cast("int").alias("end_date"))
    new_row = run("s", F.lit(y), F.lit(y))
    emitted = (F.when(unchanged, F.array(extended))
                .when(has_h & has_s, F.array(old_row, new_row))
                .when(has_h, F.array(old_row))
                .otherwise(F.array(new_row)))
    advanced = j.select(F.coalesce(F.col(f"h.{key}"), F.col(f"s.{key}")).alias(key),
                        F.inline(emitted))
    out_cols = [key, *carry.keys(), *tracked, "start_date", "end_date"]
    return (advanced.select(*out_cols)
            .unionByName(closed.select(*out_cols))
            .withColumn("current_year", F.lit(y).cast("int")))


def scd2_correct(history: DataFrame, snapshots: DataFrame, key: str, tracked: list[str],
                 period: str, first: int, as_of: int,
                 carry: dict[str, str] | None = None) -> DataFrame:
    """The history after its snapshots from period ``first`` on changed.

    Runs are cut before ``first``, the snapshots from ``first`` on are collapsed
    into runs, and runs that meet at ``first`` with equal values become one.
    Let ``first`` be a period whose snapshot is unchanged, the last such one: the
    carried columns of a cut run then come from that snapshot.
    """
    carry = carry or {}
    columns = [key, *carry, *tracked, "start_date", "end_date"]
    kept = history.where(F.col("start_date") < first).withColumn(
        "end_date", F.least(F.coalesce("end_date", F.lit(first - 1)), F.lit(first - 1)))
    anew = scd2_backfill(snapshots.where(F.col(period) >= first), key, tracked, period, as_of,
                         carry)
    w = Window.partitionBy(key).orderBy("start_date")
    same = ((F.lag("end_date").over(w) == F.col("start_date") - 1)
            & _same([F.lag(c).over(w) for c in tracked], [F.col(c) for c in tracked]))
    runs = (kept.select(*columns).unionByName(anew.select(*columns))
            .withColumn("_start", F.when(same, 0).otherwise(1))
            .withColumn("_run", F.sum("_start").over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    last = [F.max_by(c, "start_date").alias(c) for c in [*carry, *tracked]]
    return runs.groupBy(key, "_run").agg(
        *last, F.min("start_date").cast("int").alias("start_date"),
        F.max("end_date").cast("int").alias("end_date")) \
        .select(*columns, F.lit(as_of).cast("int").alias("current_year"))


def scd2_as_of(history: DataFrame, when: int, key: str, columns: list[str]) -> DataFrame:
    """The run of each key covering period ``when`` (inclusive bounds)."""
    return history.where((F.col("start_date") <= when) & (F.col("end_date") >= when)) \
                  .select(key, *columns, "start_date", "end_date")


def first_snapshot_history(snapshot: DataFrame, key: str, tracked: list[str], period: str,
                           carry: dict[str, str] | None = None) -> DataFrame:
    """History seeded from a single snapshot: one ``[Y, Y]`` run per key."""
    carry = carry or {}
    return snapshot.select(key, *[F.col(src).alias(out) for out, src in carry.items()],
                           *tracked, F.col(period).cast("int").alias("start_date"),
                           F.col(period).cast("int").alias("end_date"),
                           F.col(period).cast("int").alias("current_year"))
