from types import SimpleNamespace

import pytest

from snapmart.sources import scratch


def make_session_without_shared_dir(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context), checkpoint_dirs


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    materialised_df = scratch.materialise(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialised_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(make_session_without_shared_dir(master)[0])


def test_local_mode_sets_default_checkpoint_dir():
    session, checkpoint_dirs = make_session_without_shared_dir("local[2]")
    assert [scratch.get_checkpoint_root(session)] == checkpoint_dirs


def test_temporary_folder_cleans_up_only_its_own_files(spark):
    retained_df = scratch.materialise(spark.range(3))
    with pytest.raises(ZeroDivisionError), scratch.temporary_folder(spark) as folder:
        scratch.materialise(spark.range(3), folder)
        raise ZeroDivisionError
    assert folder.glob("*") == []
    assert retained_df.count() == 3
