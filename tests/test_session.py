from types import SimpleNamespace

import pytest

from pawledger.session import (
    SHARED_FOLDER_SETTING,
    cut_lineage,
    new_scratch_path,
    get_shared_dir,
)


def test_checkpoints_and_scratch_paths_use_shared_dir(spark):
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    assert cut_lineage(spark.range(3)).count() == 3
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark, "x").startswith(shared_dir)
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_cluster_session_requires_configured_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_dir(cluster_session)
