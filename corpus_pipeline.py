"""From raw documents to token files, in five stages.

Every stage takes what the one before it kept. All but the last return the
columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm import jobs, leaks, mixing, quality, set_join
from cumulus.llm.storage import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rule classifier accepts."""
    model = jobs.quality_model(docs, jobs.table(spark, sf_dir, "labels"))
    return (quality.scored(docs, model, score="_score")
            .where(F.col("_score") >= jobs.ACCEPTED).select(*docs.columns))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates: five-word
    shingles, four fifths of them shared. Repeated rows stay once, rows without
    an id stay."""
    groups = set_join.similar_documents(docs)
    first = groups.where(F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))) \
        .select(F.col("doc_id").alias("_kept")).distinct()
    return (docs.join(first, docs["doc_id"].eqNullSafe(F.col("_kept")), "left_semi")
            .dropDuplicates(["doc_id", "text"]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = leaks.with_leaks(docs, jobs.table(spark, sf_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places and checksums of the documents in the token file written."""
    return jobs.tokenized(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", weighted_mix),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored and reread."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
