"""Where a session keeps checkpoints when none are configured."""

import pytest

from tillroll.session import _beside_warehouse, checkpoint_root, new_output_dir


def test_a_cluster_needs_shared_storage():
    assert _beside_warehouse("local[8]", "file:/tmp/warehouse") == "file:/tmp/warehouse/_checkpoints"
    assert _beside_warehouse("yarn", "hdfs:/warehouse/") == "hdfs:/warehouse/_checkpoints"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        _beside_warehouse("spark://host:7077", "file:/tmp/warehouse")


def test_output_folders_are_new_and_below_the_checkpoint_folder(spark):
    first, second = new_output_dir(spark, "x"), new_output_dir(spark, "x")
    assert first != second and first.startswith(checkpoint_root(spark)) and second.startswith(checkpoint_root(spark))
