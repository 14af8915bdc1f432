"""Tests for checkpoint directory resolution and caching of intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from creditproof.sources.workspace import (
    CHECKPOINT_SETTING,
    cached,
    materialize,
    resolve_output_dir,
    shared_folder,
)


def create_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value, session.sparkContext.master = checkpoint_dir, master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoints_and_default_output_use_configured_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 5
    )
    assert Path(resolve_output_dir(spark, None)).parent == checkpoint_dir


def test_checkpoint_dir_configured_after_startup_is_applied():
    session = create_session("yarn", "hdfs:///shared/")
    assert shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(create_session(master))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(shared_folder(create_session("local[2]"))).parent == tmp_path


def test_cached_unpersists_unless_already_persisted_by_caller(spark):
    uncached_df = spark.range(3)
    persisted_df = spark.range(4).persist()
    with cached(uncached_df), cached(persisted_df):
        assert uncached_df.storageLevel.useMemory
    assert (
        uncached_df.storageLevel.useMemory,
        persisted_df.storageLevel.useMemory,
    ) == (False, True)
    persisted_df.unpersist()
