"""Tests for Spark session configuration, requirements and helpers."""

from unittest import mock

import pytest

from tests.support import Crash
from viewlake.session import configure, run_concurrently, temporary_settings, task_count
from viewlake.storage.scratch import get_checkpoint_folder


def test_configure_preserves_user_tuning_override(spark):
    key = "spark.sql.inMemoryColumnarStorage.compressed"
    with temporary_settings(spark, {key: "true"}):
        assert configure(spark).conf.get(key) == "true"
    assert spark.conf.get(key) == "false"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = master
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_task_count_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [task_count(spark, row_count) for row_count in (0, 10**6, 10**10)] == [
        1,
        cores,
        2001,
    ]


def test_run_concurrently_raises_after_other_actions_complete(spark):
    other_action = mock.Mock()
    with pytest.raises(Crash):
        run_concurrently(spark, mock.Mock(side_effect=Crash), other_action)
    other_action.assert_called_once()
