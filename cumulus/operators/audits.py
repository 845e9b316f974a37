"""Data-quality checks. Each returns the offending rows (or counts), so an
empty result means the check passed; none of them fails the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.operators.joins import checked_broadcast


def duplicate_keys(df: DataFrame, keys: list[str], count_col: str = "n_rows") -> DataFrame:
    """Keys found on two or more rows, with their row count.

    NULL key parts group together, as in SQL ``GROUP BY``. Counting is a
    partial aggregate, so a hot key is summed map-side before the shuffle.
    """
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
              .where(F.col(count_col) > 1))


def orphan_rows(child: DataFrame, parent: DataFrame, child_key: str,
                parent_key: str | None = None, max_broadcast_keys: int = 1_000_000) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (a foreign-key check).

    Repeated child rows stay repeated. Unknown keys are found among the
    distinct child keys, so whole child rows are not shuffled for it; they are
    then looked up in the list of unknown keys, broadcast if it is short.
    """
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull()).distinct()
    unknown = (child.select(F.col(child_key).alias("_child_key")).dropna().distinct()
               .join(keys, F.col("_child_key") == F.col("_parent_key"), "left_anti"))
    return child.join(checked_broadcast(unknown, max_broadcast_keys),
                      F.col(child_key) == F.col("_child_key"), "left_semi")


def check_constraints(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Violations per rule: rows where the rule is FALSE (NULL passes, as in SQL).

    All rules are counted in one pass, then unpivoted to one row per rule.
    """
    counts = df.agg(*[F.count_if(~F.coalesce(rule, F.lit(True))).alias(name)
                      for name, rule in rules.items()])
    return counts.unpivot([], list(rules), "rule", "n_violations").select(
        "rule", F.col("n_violations").cast("long").alias("n_violations"))


def run_problems(history: DataFrame, key: str, tracked: list[str]) -> DataFrame:
    """Overlaps, gaps and unmerged neighbours between consecutive runs.

    Each run is compared with the previous run of its key by ``start_date``;
    the first problem that applies is reported: ``overlap`` (starts on or
    before the previous end), ``gap`` (starts after the day following it) or
    ``unmerged`` (follows directly with equal tracked values, null-safe).
    """
    w = Window.partitionBy(key).orderBy("start_date", "end_date")
    prev_end = F.lag("end_date").over(w)
    same = None
    for c in tracked:
        cond = F.lag(c).over(w).eqNullSafe(F.col(c))
        same = cond if same is None else same & cond
    problem = (F.when(prev_end.isNull(), F.lit(None))
                .when(F.col("start_date") <= prev_end, F.lit("overlap"))
                .when(F.col("start_date") > prev_end + 1, F.lit("gap"))
                .when(same, F.lit("unmerged")))
    return (history.select(key, "start_date", problem.alias("problem"))
                   .where(F.col("problem").isNotNull()))


def array_length_histogram(df: DataFrame, group: list[str], array_col: str,
                           companion: str | None = None) -> DataFrame:
    """Row count per (group, array length); optionally rows whose companion
    array has another length."""
    length = F.size(array_col).cast("int")
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    if companion:
        aggs.append(F.count_if(F.size(companion) != F.size(array_col)).alias("n_mismatched"))
    return df.groupBy(*group, length.alias("array_length")).agg(*aggs)


def normalised_map(col: str) -> Column:
    """A map as sorted entries with sorted values, so equal maps compare equal."""
    return F.array_sort(F.transform(F.map_entries(col), lambda e: F.struct(
        e["key"].alias("key"), F.array_sort(e["value"]).alias("value"))))


def table_diff(expected: DataFrame, actual: DataFrame, key: str, map_col: str) -> DataFrame:
    """Rows present on one side only, tagged ``expected_only`` / ``actual_only``.

    Set semantics over (key, map); maps compare by content, not key order.
    Each side is reduced to a normalised fingerprint so the comparison is a
    plain anti-join on hashable columns.
    """
    def prep(df: DataFrame) -> DataFrame:
        return df.select(key, map_col, normalised_map(map_col).alias("_norm"))

    e, a = prep(expected), prep(actual)
    on = [key, "_norm"]
    only_e = e.join(a.select(*on), on, "left_anti").withColumn("side", F.lit("expected_only"))
    only_a = a.join(e.select(*on), on, "left_anti").withColumn("side", F.lit("actual_only"))
    return (only_e.unionByName(only_a).dropDuplicates(["side", key, "_norm"])
                  .select("side", key, map_col))


def profile(df: DataFrame, ts: str) -> DataFrame:
    """Row count and the earliest and latest timestamp."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.min(ts).alias(f"min_{ts}"),
                  F.max(ts).alias(f"max_{ts}"))
