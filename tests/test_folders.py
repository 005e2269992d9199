"""Tests for checkpoint directories and intermediate table storage."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from studypulse.storage.folders import (
    IterationCheckpointer,
    qualify_path,
    materialize,
    get_checkpoint_root,
)


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def get_table_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock_session_without_checkpoint_dir(master))


def test_local_session_gets_default_checkpoint_dir():
    assert Path(
        get_checkpoint_root(mock_session_without_checkpoint_dir("local[*]"))
    ).is_dir()


def test_materialize_writes_under_checkpoint_root(spark):
    assert get_table_folder(materialize(spark.range(3))).is_relative_to(
        urlparse(get_checkpoint_root(spark)).path
    )


def test_unqualified_path_resolves_to_default_filesystem(spark, tmp_path):
    assert qualify_path(spark, "/data/100% full") == "file:///data/100%25%20full"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.viewfs.mounttable.store.link./data", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://store/")
    try:
        assert qualify_path(spark, "/data/tokens") == "viewfs://store/data/tokens"
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer("numbers")
    first_df = checkpointer.store(spark.range(3))
    second_df = checkpointer.store(first_df.selectExpr("id + 1 AS id"))
    assert not get_table_folder(first_df).exists()
    assert sorted(row.id for row in second_df.collect()) == [1, 2, 3]
