from types import SimpleNamespace

import pytest

from forecourt import settings
from forecourt.session import (
    CHECKPOINT_DIR,
    configured,
    map_concurrently,
    new_scratch_path,
    get_unset_conf,
)


def make_stub_session(master: str, conf: dict):
    """Return a stub SparkSession with the given master and configuration."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_shared_checkpoint_dir():
    session = make_stub_session("yarn", {CHECKPOINT_DIR: "hdfs:///shared/"})
    first = new_scratch_path(session, "step")
    second = new_scratch_path(session, "step")
    assert first.startswith("hdfs:///shared/forecourt/step-") and first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_path(make_stub_session(master, {}), "step")


def test_configured_restores_settings_on_exit(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.autoBroadcastJoinThreshold": "2m",
    }
    with configured(spark, overrides):
        assert (
            settings.shuffle_partitions(spark),
            settings.broadcast_threshold_bytes(spark),
        ) == (3, 2**21)
    assert settings.shuffle_partitions(spark) == 8
    assert list(get_unset_conf(spark, overrides)) == [
        "spark.sql.autoBroadcastJoinThreshold"
    ]


def test_map_concurrently_waits_for_all_tasks_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark, lambda divisor: results.append(20 // divisor), range(20)
        )
    assert len(results) == 19
