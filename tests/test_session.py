"""Where jobs keep their files."""

from __future__ import annotations

import pytest

from quarry import session


class FakeConf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class FakeContext:
    def __init__(self):
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def getConf(self):
        return FakeConf({})

    def setCheckpointDir(self, path):
        self.dir = path


class FakeSession:
    def __init__(self, master):
        self.conf = FakeConf({"spark.master": master})
        self.sparkContext = FakeContext()


def test_cluster_sessions_need_a_shared_checkpoint_folder():
    with pytest.raises(RuntimeError):
        session.checkpoint_dir(FakeSession("yarn"))


def test_local_sessions_get_a_private_folder():
    fake = FakeSession("local[2]")
    path = session.checkpoint_dir(fake)
    assert path and session.checkpoint_dir(fake) == path


def test_output_folders_differ_per_input(spark):
    a = session.output_dir(spark, "job", "/data/a")
    assert a == session.output_dir(spark, "job", "/data/a/")
    assert a != session.output_dir(spark, "job", "/data/b")
