"""Tests for checkpoint directory resolution, with and without a configured shared directory."""

from unittest.mock import Mock

import pytest

from lintel.storage import get_shared_folder


def mock_session_without_checkpoint_dir(
    master: str, configured_dir: str | None
) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = configured_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = mock_session_without_checkpoint_dir("yarn", "/shared/checkpoints")
    assert get_shared_folder(spark).path == "/shared/checkpoints"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("/shared/checkpoints")


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_checkpoint_dir("yarn", None))


def test_local_mode_falls_back_to_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = mock_session_without_checkpoint_dir("local[2]", None)
    get_shared_folder(spark)
    assert spark.sparkContext.setCheckpointDir.call_args.args[0].startswith(
        str(tmp_path)
    )
