"""Shared working folders: taken from the session, never a driver-local folder on a cluster."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from logtide.session import checkpoint_root


class _Context:
    """Stand-in for a SparkContext with a given master and checkpoint settings."""

    def __init__(self, master, configured=None, context_dir=None):
        self.master = master
        self._configured = configured
        self._context_dir = context_dir

    def getConf(self):
        return SimpleNamespace(get=lambda key, default=None: self._configured or default)

    def getCheckpointDir(self):
        return self._context_dir

    def setCheckpointDir(self, path):
        self._context_dir = path


def _session(context):
    return SimpleNamespace(sparkContext=context)


# The cluster masters and folder names below are made up for the test.


def test_configured_folder_wins():
    context = _Context("yarn", configured="hdfs://nn/shared/checkpoints/", context_dir="hdfs://nn/other")
    assert checkpoint_root(_session(context)) == "hdfs://nn/shared/checkpoints"


def test_context_folder_is_used_when_unset():
    assert checkpoint_root(_session(_Context("yarn", context_dir="s3a://bucket/ck"))) == "s3a://bucket/ck"


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_session(_Context("spark://master:7077")))


def test_local_session_gets_its_own_folder():
    context = _Context("local[2]")
    root = checkpoint_root(_session(context))
    assert root and context.getCheckpointDir() == root
