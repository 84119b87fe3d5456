"""Where jobs write: the work root comes from the session, or a fresh folder in local mode."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

from catalink.sources.storage import run_folder, work_root

REPO = Path(__file__).resolve().parents[1]


def test_work_root_is_the_checkpoint_dir(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second and first.startswith(root + "/job-")


def test_fresh_local_session_has_a_work_root(tmp_path):
    # The configured checkpoint folder when there is one, else a new folder of the session's own.
    code = f"""
import sys, os
sys.path.insert(0, {str(REPO)!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
configured = spark.sparkContext.getCheckpointDir()
from catalink.sources.storage import work_root
root = work_root(spark)
assert root and os.path.isdir(root.removeprefix("file:")), root
assert configured is None or root == configured.rstrip("/")
assert work_root(spark) == root
spark.stop()
"""
    subprocess.run([sys.executable, "-c", code], check=True, timeout=300, cwd=tmp_path)
