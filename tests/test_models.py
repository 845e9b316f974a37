"""Learning jobs: held-out predictions beat always guessing the most common label."""

from cumulus.plans import models


def majority_share(pred):
    counts = [r["count"] for r in pred.groupBy("label").count().collect()]
    return max(counts) / sum(counts)


def test_user_return_model_beats_majority(spark, sf_small):
    pred = models.user_return_model(spark, sf_small).cache()
    assert pred.count() > 0
    assert models.held_out_accuracy(pred) > majority_share(pred)


def test_actor_class_model_beats_majority(spark, sf_small):
    pred = models.actor_class_model(spark, sf_small).cache()
    assert pred.count() > 0
    assert models.held_out_accuracy(pred) > majority_share(pred)


def test_a_model_works_after_a_table_was_written(spark, sf_small, tmp_path):
    from cumulus.plans import users
    users.users_cumulated_backfill(spark, sf_small, target=str(tmp_path))
    assert models.user_return_model(spark, sf_small).first() is not None
