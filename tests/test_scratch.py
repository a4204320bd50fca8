"""Intermediate results are written to the cluster's shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tallypost.scratch import (
    CHECKPOINT_SETTING,
    new_work_folder,
    materialize,
    get_shared_folder,
)


def test_checkpoints_and_work_folders_use_shared_folder(spark):
    shared_folder = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(shared_folder.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert set(shared_folder.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5
    assert Path(new_work_folder(spark, "work")).parent == shared_folder


def session(master, setting=None, in_use=None):
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": in_use})
    return Mock(sparkContext=spark_context, **{"conf.get.return_value": setting})


def test_session_config_overrides_existing_checkpoint_dir():
    cluster_session = session(
        "yarn", setting="hdfs:///shared", in_use="file:/elsewhere/1"
    )
    assert get_shared_folder(cluster_session) == "hdfs:///shared"
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(get_shared_folder(session("local[2]"))).parent == tmp_path
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(session("yarn"))
