"""Where jobs keep checkpoints and intermediate tables."""

from __future__ import annotations

import os

import pytest

from sessionlens import runtime


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        if key == "spark.checkpoint.dir":
            raise RuntimeError("core settings cannot change at runtime")
        self.values[key] = value


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, path):
        self.folder = path


class _Session:
    def __init__(self, master, values=()):
        self.conf = _Conf(values)
        self.sparkContext = _Context(master)


def test_configured_folder_is_used():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert runtime.checkpoint_root(s) == "hdfs:///shared/ckpt"
    assert s.sparkContext.folder == "hdfs:///shared/ckpt"


def test_local_session_gets_its_own_folder_once():
    s = _Session("local[2]")
    first = runtime.checkpoint_root(s)
    assert os.path.isdir(first)
    assert runtime.checkpoint_root(s) == first


def test_cluster_session_without_a_folder_fails():
    with pytest.raises(RuntimeError):
        runtime.checkpoint_root(_Session("yarn"))


def test_new_output_dirs_are_fresh(spark):
    a, b = runtime.new_output_dir(spark, "x"), runtime.new_output_dir(spark, "x")
    assert a != b and not os.path.exists(a)
