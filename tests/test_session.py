from unittest.mock import Mock

import pytest

from tallyhouse.session import (
    DEFAULT_SETTINGS,
    configure_session,
    new_run_folder,
    get_shared_folder,
)


def unconfigured_session(master: str) -> Mock:
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    return session


def test_configure_session_preserves_user_overrides(spark, set_conf):
    overrides = {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "7"}
    set_conf(overrides)
    configure_session(spark)
    assert {
        key: spark.conf.get(key) for key in DEFAULT_SETTINGS
    } == DEFAULT_SETTINGS | overrides


def test_uses_configured_checkpoint_dir():
    session = unconfigured_session("yarn")
    session.conf.get.return_value = "hdfs://cluster/shared"
    assert new_run_folder(session, "job").startswith("hdfs://cluster/shared/")
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs://cluster/shared")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(unconfigured_session(master))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    session = unconfigured_session("local[2]")
    checkpoint_dir = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
