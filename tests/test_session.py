"""Session helpers: the shared folder comes from the session, scratch folders are unique per run."""

from eventide.session import ensure_checkpoint_dir, scratch_path, shared_dir


def test_scratch_folders_live_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(base.rstrip("/")) and "/eventide/job/" in a


def test_checkpoint_dir_is_available(spark):
    assert ensure_checkpoint_dir(spark)
    df = spark.range(10).checkpoint(eager=True)
    assert df.count() == 10
