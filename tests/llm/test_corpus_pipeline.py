"""The corpus pipeline on a small folder of tables made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cumulus.llm import mixing

RNG = random.Random(11)
SCHEMA = "doc_id long, text string, source string, _score string"
WORDS = "river stone light window garden letter morning paper bridge winter".split()
ITEM = "which of these birds can swim under the ice for more than ten minutes at once"


def prose(n=60):
    return " ".join(f"{RNG.choice(WORDS)}{RNG.randrange(900)}" for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose with ids below 200, shouted adverts from 200 on, and odd rows."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, prose(), "ab"[i % 2], "x") for i in range(200)]
    rows += [(i, "BUY!! NOW!! " * 9 + str(i), "a", "x") for i in range(200, 300)]
    rows += [(400, rows[7][1] + " Again.", "a", "x"), (401, f"{prose()} {ITEM} {prose()}", None, "x"),
             (402, None, "a", "x"), (403, "", None, None), (None, prose(), "b", "x"), rows[9]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(0, 300, 2)] + [(None, None, None)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string") \
        .write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)


def test_each_stage_decides_and_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = ids(docs)

    good = corpus_pipeline.good_quality(spark, docs, folder)
    assert good.columns == docs.columns
    assert set(range(200)) <= set(ids(good)) and not set(range(200, 300)) & set(ids(good))

    single = corpus_pipeline.one_of_each_group(spark, docs, folder)
    assert single.columns == docs.columns
    kept = ids(single)
    assert 7 in kept and 400 not in kept and kept.count(9) == 1
    assert {None, 402, 403} <= set(kept) and set(range(200)) <= set(kept)

    clean = corpus_pipeline.without_benchmarks(spark, docs, folder)
    assert clean.columns == docs.columns
    assert ids(clean) == [i for i in every if i != 401]

    mix = corpus_pipeline.weighted_mix(spark, docs, folder)
    assert mix.columns == docs.columns
    words = lambda df: df.agg(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words(mix) == pytest.approx(words(docs), rel=0.02)

    assert ids(corpus_pipeline.token_files(spark, docs, folder)) == every


def test_stages_take_empty_tables(spark, folder):
    none = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0, name


def test_run_applies_all_stages(spark, folder):
    kept = set(ids(corpus_pipeline.run(spark, folder)))
    assert kept and not kept & {*range(200, 300), 400, 401}
