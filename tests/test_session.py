"""Session settings: the cluster settings apply through build_session, scratch folders are fresh."""

from __future__ import annotations

from tillroll.session import CLUSTER_CONF, RECOMMENDED_CONF, checkpoint_dir, scratch_path


def test_cluster_settings_are_plain_spark_keys():
    assert all(key.startswith("spark.") for key in {**CLUSTER_CONF, **RECOMMENDED_CONF})
    assert CLUSTER_CONF["spark.sql.adaptive.coalescePartitions.initialPartitionNum"].isdigit()


def test_scratch_paths_are_fresh_and_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark)
    first, second = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert first != second
    assert first.startswith(base.rstrip("/")) and second.startswith(base.rstrip("/"))
