"""Column expressions shared by the jobs. All are JVM built-ins (codegen-able)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating tiers of the quality class, best first: a yearly mean strictly above
# the threshold earns the class, so a mean on a boundary takes the lower one.
QUALITY_TIERS = [("star", 8), ("good", 7), ("average", 6)]
LOWEST_CLASS = "bad"

# Ratings carry one decimal; as decimals their sums are exact, which keeps a
# mean such as (7.9 + 8.3 + 7.8) / 3 exactly on the 8 boundary.
RATING_DECIMAL = "decimal(5,1)"


def exact_rating(col: Column | str) -> Column:
    return F.col(col).cast(RATING_DECIMAL) if isinstance(col, str) else col.cast(RATING_DECIMAL)


def quality_class(rating_sum: Column, n_rated: Column) -> Column:
    """Class of a mean given as an exact decimal sum and a count.

    ``mean > t`` is tested as ``sum > t * count``, so no division rounds.
    NULL when nothing was rated.
    """
    expr = F.when(n_rated.isNull() | (n_rated == 0), F.lit(None).cast("string"))
    for name, threshold in QUALITY_TIERS:
        expr = expr.when(rating_sum > F.lit(threshold) * n_rated, F.lit(name))
    return expr.otherwise(F.lit(LOWEST_CLASS))


def exact_mean(rating_sum: Column, n_rated: Column) -> Column:
    """Mean as a double from an exact sum: one rounding, at the end."""
    return F.when(n_rated > 0, rating_sum.cast("double") / n_rated)


# Minutes played are written ``M`` or ``M:SS``; anything else is unreadable.
# ``\z`` anchors at the true end of the text (``$`` would accept a final newline).
MINUTES_PATTERN = r"^[0-9]+(:[0-9]+)?\z"


def minutes_readable(text: Column) -> Column:
    return text.rlike(MINUTES_PATTERN)


def parse_minutes(text: Column) -> Column:
    """``M:SS`` as ``M + SS / 60`` in double; ``M`` alone as ``M``; else NULL."""
    whole = F.split_part(text, F.lit(":"), F.lit(1)).try_cast("double")
    seconds = F.coalesce(F.split_part(text, F.lit(":"), F.lit(2)).try_cast("double"),
                         F.lit(0.0))
    return F.when(minutes_readable(text), whole + seconds / 60.0)


def contains_flag(text: Column, token: str) -> Column:
    """Case-sensitive substring test; FALSE (not NULL) for a NULL text."""
    return F.coalesce(text.contains(token), F.lit(False))


def event_day(ts: Column | str = "event_time") -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def ntz(moment: dt.datetime) -> Column:
    """A zone-less timestamp literal. Built from text, so no session or
    process time zone shifts it (a Python datetime literal would be zoned)."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def day_range(ts_col: str, first: dt.date, last: dt.date | None = None) -> Column:
    """Predicate ``first <= date(ts) <= last`` written on the raw timestamp.

    Comparing the raw column with literals lets Parquet push the range into
    the scan, where ``to_date(ts) = ...`` could not be pushed.
    """
    cond = F.col(ts_col) >= ntz(dt.datetime.combine(first, dt.time()))
    if last is not None:
        cond = cond & day_before(ts_col, last)
    return cond


def day_before(ts_col: str, last: dt.date) -> Column:
    """Predicate ``date(ts) <= last`` on the raw timestamp (pushable)."""
    return F.col(ts_col) < ntz(dt.datetime.combine(last + dt.timedelta(days=1), dt.time()))


def activity_bitmap(dates: Column, as_of: Column, days: int = 31) -> Column:
    """Pack the dates of an array into a 32-bit pattern held in a long.

    A date ``age`` days before ``as_of`` (``0 <= age < days``) sets bit
    ``31 - age``: today is the highest bit. ``days`` may be at most 32.
    """
    if not 1 <= days <= 32:
        raise ValueError("days must lie in 1..32")
    return F.aggregate(
        dates, F.lit(0).cast("long"),
        lambda acc, d: acc.bitwiseOR(
            F.when(F.datediff(as_of, d).between(0, days - 1),
                   F.call_function("shiftleft", F.lit(1).cast("long"),
                                   F.lit(31) - F.datediff(as_of, d)))
             .otherwise(F.lit(0).cast("long"))))


def bits_text(bitmap: Column, width: int = 32) -> Column:
    """Binary text of a bitmap, most significant bit first, zero padded."""
    return F.lpad(F.bin(bitmap), width, "0")


def age_mask(first_age: int, last_age: int) -> int:
    """Bitmap mask of ages ``first_age..last_age`` (age 0 is bit 31)."""
    return sum(1 << (31 - age) for age in range(first_age, last_age + 1))


def any_bit(bitmap: Column, mask: int) -> Column:
    return bitmap.bitwiseAND(F.lit(mask).cast("long")) != 0


def calendar_vector(dates: Column, first: dt.date, last: dt.date) -> Column:
    """One 0/1 entry per day ``first..last``: 1 when the day is in ``dates``."""
    return F.transform(
        F.sequence(F.lit(first), F.lit(last)),
        lambda day: F.when(F.array_contains(F.coalesce(dates, F.array().cast("array<date>")),
                                            day), 1).otherwise(0))


def empty_dates() -> Column:
    return F.array().cast("array<date>")


def approx_distinct(col: str, lg_k: int = 14) -> Column:
    """Approximate distinct count from a mergeable HLL sketch (DataSketches).

    Small groups are counted from the sketch's exact coupon list, so they
    come out exact; large ones have a relative standard error of about
    ``1.04 / sqrt(2 ** lg_k)`` (0.8% at the default). Sketches combine
    map-side, so no group is ever gathered in one task. NULLs are skipped;
    a group with none left gives 0.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0)).cast("long")


def row_digest(*cols: str) -> Column:
    """A 128-bit digest of a row's values, for counting or deduplicating rows
    without moving them: two 64-bit xxHash values over the columns and their
    NULL flags, taken in opposite orders.

    Each column feeds the running hash separately (no concatenation, so
    values cannot run into each other), and the NULL flags tell a NULL from
    any value. Two distinct rows share a digest only if both hashes collide.
    """
    nulls = F.array(*[F.col(c).isNull() for c in cols])
    return F.struct(F.xxhash64(*cols, nulls).alias("h1"),
                    F.xxhash64(nulls, *reversed(cols)).alias("h2"))
