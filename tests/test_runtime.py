"""Tests for the storage locations of intermediate tables."""

from pathlib import Path
from unittest import mock

import pytest

from riskloom import runtime
from riskloom.runtime import (
    materialize,
    materialize_columnar,
    temp_shared_dir,
    get_shared_dir,
)
from riskloom.sources.files import scratch_area


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert (
        materialize(session.range(5)).count()
        == materialize_columnar(session.range(5)).count()
        == 5
    )
    assert {entry.name.split("-")[0] for entry in tmp_path.glob("*/*")} == {
        "rdd",
        "rows",
    }


def test_get_shared_dir_requires_checkpoint_dir_on_cluster(monkeypatch, spark):
    monkeypatch.setattr(runtime, "scratch_area", lambda _: scratch_area(spark))
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = (
        cluster_session.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_temp_shared_dir_is_deleted_on_exit(spark):
    with temp_shared_dir(spark, "trial") as temp_dir:
        spark.range(1).write.parquet(temp_dir)
        assert Path(temp_dir.removeprefix("file:")).exists()
    assert not Path(temp_dir.removeprefix("file:")).exists()
