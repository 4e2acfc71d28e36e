from pathlib import Path
from types import SimpleNamespace

import pytest

from quorumscope.scratch import (
    CHECKPOINT_DIR_KEY,
    new_scratch_path,
    materialize,
    materialize_with_count,
    released_afterwards,
    shared_folder,
)
from quorumscope.threads import parallel_for_each


def stub_cluster_session(conf: dict) -> SimpleNamespace:
    """Return a minimal SparkSession stub with a fake cluster master URL."""
    context = SimpleNamespace(
        master="spark://cluster:7077", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_under_shared_dir():
    session = stub_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"})
    first = new_scratch_path(session, "report")
    second = new_scratch_path(session, "report")
    assert first.startswith("hdfs:///shared/report-")
    assert first != second


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(stub_cluster_session({}))


def test_cleanup_removes_only_intermediates_created_in_scope(spark):
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    existing_df, n_rows = materialize_with_count(spark.range(5))
    output_path = new_scratch_path(spark, "output")
    shared_dir = Path(shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())

    with pytest.raises(InterruptedError), released_afterwards():
        materialize(existing_df).write.parquet(output_path)
        parallel_for_each(spark, materialize, [existing_df, existing_df], threads=2)
        assert len(set(shared_dir.iterdir()) - existing_paths) == 4
        raise InterruptedError

    assert set(shared_dir.iterdir()) == {*existing_paths, Path(output_path)}
    assert existing_df.count() == n_rows == 5
    assert spark.sparkContext.getCheckpointDir() == checkpoint_dir
