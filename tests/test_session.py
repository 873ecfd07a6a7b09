from tripyard.session import checkpoint_root, ensure_checkpoint_dir, fresh_work_dir


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = fresh_work_dir(spark, "x"), fresh_work_dir(spark, "x")
    assert a != b and a.startswith(root + "/tripyard/x-") and b.startswith(root + "/tripyard/x-")


def test_checkpoint_dir_is_usable(spark):
    ensure_checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir()
    assert spark.range(5).checkpoint(eager=True).count() == 5
