"""Web hit log jobs: the typed, deduplicated load and its quality profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.columns import event_day, row_digest
from cumulus.operators import audits
from cumulus.operators.dedupe import drop_copies
from cumulus.session import run_dir
from cumulus.sources.loaders import replace_table, split_invalid
from cumulus.sources.tables import read_raw

# A hit is late when it reached the collector more than this after it happened.
LATE_AFTER_SECONDS = 3600


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw web hits, typed."""
    return read_raw(spark, data_dir, "web_events")


def clean_web_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split hits into distinct valid rows with their event_date, and the
    rows without a host (quarantined with a reason)."""
    valid, invalid = split_invalid(raw, ["host"])
    clean = drop_copies(valid).withColumn("event_date", event_day("event_time"))
    return clean, invalid


def load_web_events(spark: SparkSession, data_dir: str,
                    target: str | None = None) -> DataFrame:
    """Typed load of the hit log: rows without a host quarantined, exact
    re-deliveries dropped, the rest stored partitioned by event date
    (replacing the load before) and read back. Late rows are kept. The tables
    lie in the folder ``target``, or in a new one."""
    raw = web_events(spark, data_dir)
    clean, invalid = clean_web_events(raw)
    root = target or run_dir(spark, "web_events")
    replace_table(invalid, f"{root}/quarantine")
    return replace_table(clean, f"{root}/web_events", ["event_date"])


def events_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and the earliest and latest event time of the raw log."""
    return audits.profile(web_events(spark, data_dir), "event_time")


def events_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event date: rows, distinct rows, anonymous, late and host-less hits.

    Each hit is reduced to its day, a digest of all its columns and its
    three flags; hits are grouped by (day, digest) with a map-side partial
    step, so repeats collapse early and only 32-byte digests -- not whole
    hits with their long URLs -- cross the shuffle. The per-day counts then
    come from one row per distinct hit weighted by its multiplicity.
    """
    ev = web_events(spark, data_dir)
    late = F.col("received_at") > F.col("event_time") + F.make_dt_interval(
        secs=F.lit(LATE_AFTER_SECONDS))
    per_row = ev.select(event_day("event_time").alias("event_date"),
                        row_digest(*ev.columns).alias("_digest"),
                        F.col("user_id").isNull().alias("_anonymous"), late.alias("_late"),
                        F.col("host").isNull().alias("_no_host")) \
                .groupBy("event_date", "_digest", "_anonymous", "_late", "_no_host") \
                .agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("event_date").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.sum(F.when(F.col("_anonymous"), F.col("_n")).otherwise(0)).alias("n_anonymous"),
        F.sum(F.when(F.col("_late"), F.col("_n")).otherwise(0)).alias("n_late"),
        F.sum(F.when(F.col("_no_host"), F.col("_n")).otherwise(0)).alias("n_null_host"))
