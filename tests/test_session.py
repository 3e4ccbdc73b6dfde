"""The shared working folder comes from the session's spark.checkpoint.dir."""

from __future__ import annotations

from fareflow.session import new_work_dir, shared_dir


def test_shared_dir_is_the_sessions_checkpoint_folder(spark):
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_dir(spark) == named.rstrip("/")
    assert spark.sparkContext.getCheckpointDir().startswith(("file:" + named, named))


def test_work_dirs_are_fresh_and_under_the_shared_folder(spark):
    a, b = new_work_dir(spark, "load"), new_work_dir(spark, "load")
    assert a != b
    assert a.startswith(shared_dir(spark) + "/load-") and b.startswith(shared_dir(spark) + "/load-")
