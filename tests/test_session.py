"""Test that scratch space uses the shared directory, with no local fallback on a cluster."""

import tempfile
from unittest import mock

import pytest

from lotledger.session import (
    CHECKPOINT_SETTING,
    scratch_folder,
    shared_folder,
    ensure_min_partitions,
)


def unconfigured_session(master):
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = scratch_folder(spark, "x")
    second_path = scratch_folder(spark, "x")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(unconfigured_session(master))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    session = unconfigured_session("local[8]")
    checkpoint_dir = shared_folder(session)
    assert checkpoint_dir.startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_repartitions_only_scans_with_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=parallelism)
    assert ensure_min_partitions(partitioned_df) is partitioned_df
    assert (
        ensure_min_partitions(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )
