"""Learning jobs on the activity and actor tables, trained with Spark ML.

Both build their features with DataFrame operations, split by time (train
on earlier periods, hold out the later ones, so nothing from the future
leaks into training) and return the held-out rows with label, prediction
and probability. ``held_out_accuracy`` summarises such a result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions.columns import exact_mean, event_day
from cumulus.operators.dimension import yearly_credits
from cumulus.plans import actors
from cumulus.plans.calendar import SPAN_END
from cumulus.sources.schemas import QUALITY_CLASSES
from cumulus.sources.tables import read_raw


def held_out_accuracy(predictions: DataFrame) -> float:
    """Share of held-out rows whose prediction equals the label."""
    return predictions.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))) \
                      .first()[0]


def _fit_predict(train: DataFrame, test: DataFrame, features: list[str],
                 label: str = "label") -> DataFrame:
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)])
    return pipeline.fit(train).transform(test)


# ---- user return ----------------------------------------------------------

def user_week_features(events: DataFrame, last: dt.date = SPAN_END) -> DataFrame:
    """One row per (user, week) the user was active, with features from that
    week and earlier ones and the label "active again the next week".

    Weeks start on Monday. Only weeks whose following week lies within the
    log (ends by ``last``) are labelled.
    """
    hits = events.where(F.col("user_id").isNotNull()).select(
        "user_id", "host", event_day("event_time").alias("day"))
    weekly = hits.groupBy("user_id", F.date_trunc("week", "day").cast("date").alias("week")).agg(
        F.countDistinct("day").alias("days_active"), F.count(F.lit(1)).alias("hits"),
        F.countDistinct("host").alias("hosts"))
    w = Window.partitionBy("user_id").orderBy("week")
    running = Window.partitionBy("user_id").orderBy("week").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    feats = weekly.select(
        "user_id", "week", "days_active", "hits", "hosts",
        F.coalesce(F.datediff("week", F.lag("week").over(w)) / 7, F.lit(0.0)).alias("weeks_since_prev"),
        (F.datediff("week", F.min("week").over(running)) / 7).alias("weeks_since_first"),
        F.count(F.lit(1)).over(running).alias("active_weeks"),
        F.sum("days_active").over(running).alias("total_days"),
        (F.lead("week").over(w) == F.date_add("week", 7)).cast("double").alias("_next"))
    return feats.where(F.date_add("week", 13) <= F.lit(last)) \
                .withColumn("label", F.coalesce(F.col("_next"), F.lit(0.0))).drop("_next")


USER_FEATURES = ["days_active", "hits", "hosts", "weeks_since_prev", "weeks_since_first",
                 "active_weeks", "total_days"]


def user_return_model(spark: SparkSession, data_dir: str,
                      holdout_from: dt.date = dt.date(2023, 3, 6)) -> DataFrame:
    """Train on user-weeks before ``holdout_from``; predict the later ones."""
    feats = user_week_features(read_raw(spark, data_dir, "web_events"))
    train = feats.where(F.col("week") < F.lit(holdout_from))
    test = feats.where(F.col("week") >= F.lit(holdout_from))
    pred = _fit_predict(train, test, USER_FEATURES)
    return pred.select("user_id", "week", "label", "prediction",
                       vector_to_array("probability")[1].alias("probability"))


# ---- actor class ----------------------------------------------------------

def actor_year_features(credit_rows: DataFrame) -> DataFrame:
    """One row per actor snapshot year Y whose next year Y+1 has rated
    films, with history features up to Y and the class of Y+1 as label."""
    yearly = yearly_credits(credit_rows)
    ymax = actors.latest_year(credit_rows)
    snaps = actors.snapshots(credit_rows, ymax)
    per_year = yearly.select(F.col("actorid"), F.col("year").alias("current_year"),
                             "n_films", "rating_sum", "n_rated", "votes_sum", "period_class")
    running = Window.partitionBy("actorid").orderBy("current_year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    w = Window.partitionBy("actorid").orderBy("current_year")
    s = snaps.select("actorid", "current_year", "quality_class", "is_active") \
             .join(per_year, ["actorid", "current_year"], "left")
    feats = s.select(
        "actorid", "current_year", "quality_class",
        F.col("is_active").cast("double").alias("active"),
        F.sum("n_films").over(running).cast("double").alias("films_so_far"),
        F.coalesce("n_films", F.lit(0)).cast("double").alias("films_this_year"),
        F.coalesce(exact_mean(F.col("rating_sum"), F.col("n_rated")), F.lit(0.0)).alias("mean_this_year"),
        exact_mean(F.sum("rating_sum").over(running), F.sum("n_rated").over(running))
         .alias("mean_so_far"),
        F.log1p(F.coalesce(F.sum("votes_sum").over(running), F.lit(0))).alias("log_votes_so_far"),
        F.count(F.lit(1)).over(running).cast("double").alias("years_so_far"),
        F.lead("period_class").over(w).alias("next_class"),
        F.lead("current_year").over(w).alias("_next_year"))
    return feats.where(F.col("next_class").isNotNull()
                       & (F.col("_next_year") == F.col("current_year") + 1)) \
                .withColumn("mean_so_far", F.coalesce("mean_so_far", F.lit(0.0))) \
                .drop("_next_year")


ACTOR_FEATURES = ["active", "films_so_far", "films_this_year", "mean_this_year", "mean_so_far",
                  "log_votes_so_far", "years_so_far", "class_index"]


def actor_class_model(spark: SparkSession, data_dir: str, holdout_from: int = 2010) -> DataFrame:
    """Train on snapshot years before ``holdout_from``; predict the next-year
    class of the later ones. Classes map to fixed label indices."""
    feats = actor_year_features(actors.credits(spark, data_dir))
    order = F.array(*[F.lit(c) for c in QUALITY_CLASSES])
    feats = feats.withColumn("label", (F.array_position(order, F.col("next_class")) - 1).cast("double")) \
                 .withColumn("class_index", F.coalesce(
                     (F.array_position(order, F.col("quality_class")) - 1).cast("double"), F.lit(-1.0)))
    train = feats.where(F.col("current_year") < holdout_from)
    test = feats.where(F.col("current_year") >= holdout_from)
    pred = _fit_predict(train, test, ACTOR_FEATURES)
    return pred.select("actorid", "current_year", order[F.col("label").cast("int")].alias("next_class"),
                       order[F.col("prediction").cast("int")].alias("predicted_class"),
                       "label", "prediction")

