"""Jobs write under the folder the session names in spark.checkpoint.dir."""

from cumulus.session import run_dir, shared_dir


def test_shared_dir_follows_the_session(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    root = shared_dir(spark)
    if configured:
        assert root == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_each_run_gets_its_own_folder(spark):
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b
    assert a.startswith(shared_dir(spark) + "/") and b.startswith(shared_dir(spark) + "/")
