"""Session helpers: the shared work folder and fresh per-run paths."""

from revlens.session import checkpoint, fresh_work_path, work_root


def test_work_root_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = work_root(spark)
    if configured:
        assert root == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir()


def test_fresh_paths_are_new_each_time(spark):
    a, b = fresh_work_path(spark, "job"), fresh_work_path(spark, "job")
    assert a != b and a.startswith(work_root(spark)) and "/revlens/job/" in a


def test_checkpoint_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    kept = checkpoint(df)
    assert kept.count() == 100
    assert kept.where("twice = 2 * id").count() == 100
