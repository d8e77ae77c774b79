"""Where intermediate tables go: the shared checkpoint folder, never one machine's disk."""

import os
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgerprint.session import checkpoint_root


def _session(master: str, configured: str | None):
    conf = SimpleNamespace(get=lambda key, default=None: configured, set=lambda k, v: None)
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None,
                              setCheckpointDir=lambda path: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_configured_folder_is_used_as_given():
    assert checkpoint_root(_session("yarn", "hdfs://shared/ckpt/")) == "hdfs://shared/ckpt"


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_session("spark://head:7077", None))


def test_local_run_without_setting_gets_a_fresh_folder():
    first = checkpoint_root(_session("local[2]", None))
    second = checkpoint_root(_session("local[2]", None))
    assert first != second


def test_first_job_works_without_any_setting(tmp_path):
    """In a process of its own, since a session keeps its folder."""
    code = """
from ledgerprint.session import local_session
from ledgerprint.tables import materialize
spark = local_session(2)
assert not spark.conf.get("spark.checkpoint.dir", None)
assert materialize(spark.range(5), "numbers").count() == 5
assert materialize(spark.range(6), "numbers").count() == 6
"""
    root = Path(__file__).resolve().parents[1]
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, capture_output=True, text=True, timeout=300,
                          env=os.environ | {"PYTHONPATH": str(root), "TMPDIR": str(tmp_path), "SPARK_CONF_DIR": str(tmp_path)})
    assert done.returncode == 0, done.stderr[-2000:]
