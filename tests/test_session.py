"""Tests for session defaults and the shared scratch directory."""

from types import SimpleNamespace

import pytest

from tierhouse.session import QUERY_DEFAULTS, apply_defaults, settings
from tierhouse.sources.scratch import materialize, scratch_folder, temporary_folder


def fake_cluster_session(**conf):
    """Return a minimal stub of a SparkSession running on YARN."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    spark = fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = scratch_folder(spark)
    second_path = scratch_folder(spark)
    assert first_path != second_path
    assert first_path.startswith("hdfs:///shared/tierhouse-")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(fake_cluster_session())


def test_temporary_folder_deletes_materialized_data_on_exit(spark):
    with temporary_folder(spark) as scratch:
        df = materialize(spark.range(5), scratch)
        assert df.count() == 5
        assert df.inputFiles()
    assert not scratch.has("")


def test_apply_defaults_preserves_existing_session_config(spark):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert spark.conf.get(key) == QUERY_DEFAULTS[key]
    with settings(spark, {key: "false"}):
        apply_defaults(spark)
        assert spark.conf.get(key) == "false"
