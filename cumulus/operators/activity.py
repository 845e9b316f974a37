"""Activity maps: per user, a map from a category (browser type) to the
ascending distinct days the user was active in it, and its calendar vectors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cumulus.functions.columns import calendar_vector, empty_dates, event_day


def category_days(events: DataFrame, dimension: DataFrame, user: str = "user_id",
                  item: str = "device_id", category: str = "browser_type",
                  ts: str = "event_time") -> DataFrame:
    """(user, category, day) triples of events joined to a dimension.

    Events lacking the user or item, and items without a dimension row with
    a category, drop out (inner join). Events are first reduced to distinct
    (user, item, day) so repeated hits never reach the join shuffle; the
    dimension is reduced to distinct (item, category) pairs, each of which
    pairs with the events of its item. Hot items (shared crawler devices)
    are split by AQE's skew-join handling. A triple repeats when several
    items of a user share a category on a day; consumers aggregate sets.
    """
    ev = (events.where(F.col(user).isNotNull() & F.col(item).isNotNull())
                .select(user, item, event_day(ts).alias("day")).distinct())
    dim = (dimension.where(F.col(item).isNotNull() & F.col(category).isNotNull())
                    .select(item, category).distinct())
    return ev.join(dim, item, "inner").select(user, category, "day")


def activity_map(triples: DataFrame, user: str = "user_id", category: str = "browser_type",
                 map_col: str = "device_activity_datelist") -> DataFrame:
    """One row per user: category -> ascending distinct days.

    A single aggregation by user collects its (category, day) pairs (at
    most categories x calendar days per user); the map is then built in
    place, one entry per distinct category.
    """
    per_user = triples.groupBy(user).agg(
        F.collect_set(F.struct(F.col(category).alias("c"), F.col("day").alias("d")))
         .alias("_pairs"))
    cats = F.array_sort(F.array_distinct(F.transform("_pairs", lambda p: p["c"])))
    entries = F.transform(cats, lambda c: F.struct(
        c.alias("key"),
        F.array_sort(F.transform(F.filter("_pairs", lambda p: p["c"] == c),
                                 lambda p: p["d"])).alias("value")))
    return per_user.select(user, F.map_from_entries(entries).alias(map_col))


def merge_activity_maps(state: DataFrame, batch: DataFrame, user: str = "user_id",
                        map_col: str = "device_activity_datelist") -> DataFrame:
    """Merge a batch of activity maps into the state.

    Per user, each category's list becomes the ascending distinct union of
    both sides; categories and users found on one side only are kept. The
    merge is a set union, so it is idempotent and order-independent, which
    makes replays of a batch harmless.
    """
    s = state.select(user, F.col(map_col).alias("_s"))
    b = batch.select(user, F.col(map_col).alias("_b"))
    empty_map = F.create_map().cast(state.schema[map_col].dataType)
    merged = F.map_zip_with(
        F.coalesce("_s", empty_map), F.coalesce("_b", empty_map),
        lambda k, v1, v2: F.array_sort(F.array_union(F.coalesce(v1, empty_dates()),
                                                     F.coalesce(v2, empty_dates()))))
    return s.join(b, user, "full").select(user, merged.alias(map_col))


def any_category_vector(maps: DataFrame, first: dt.date, last: dt.date,
                        user: str = "user_id",
                        map_col: str = "device_activity_datelist") -> DataFrame:
    """Per user, one 0/1 entry per day ``first..last``: active in any category."""
    all_days = F.array_distinct(F.flatten(F.map_values(map_col)))
    return maps.select(user, calendar_vector(all_days, first, last).alias("datelist_int"))


def per_category_vector(maps: DataFrame, first: dt.date, last: dt.date,
                        user: str = "user_id", category: str = "browser_type",
                        map_col: str = "device_activity_datelist") -> DataFrame:
    """Per (user, category) entry of the map, one 0/1 entry per day."""
    entries = maps.select(user, F.explode(map_col).alias(category, "_days"))
    return entries.select(user, category,
                          calendar_vector(F.col("_days"), first, last).alias("datelist_int"))
