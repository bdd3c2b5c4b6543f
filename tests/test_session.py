"""Tests for scratch path allocation and cleanup."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from realyield.session import (
    CHECKPOINT_DIR,
    materialize,
    run_concurrently,
    new_scratch_path,
    scratch_scope,
)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark, "a")).is_relative_to(
        spark.conf.get(CHECKPOINT_DIR)
    )
    assert new_scratch_path(spark, "a") != new_scratch_path(spark, "a")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_path(cluster_session, "a")


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def write_scratch_file() -> Path:
        return Path(
            materialize(spark.range(3), "numbers")
            .inputFiles()[0]
            .removeprefix("file://")
        )

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)
