import os
from contextlib import contextmanager, suppress
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.files import Folder
from tallyhouse.sources.warehouse import Warehouse
from tests.helpers import connect_duckdb
from tests.rough_data import write_rough_copy


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the sample tables with extra nulls and skewed keys."""
    folder = tmp_path_factory.mktemp("rough")
    write_rough_copy(data_root / "sf0.01", folder)
    return str(folder)


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(set_conf):
    """Disable automatic broadcast joins and partition coalescing so small tables behave like large ones."""
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stopped_before_publishing(monkeypatch):
    """Return a context manager that interrupts a job after it has written all its data, just before the commit."""

    @contextmanager
    def fail_before_commit():
        with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
            patcher.setattr(Folder, "create", Mock(side_effect=InterruptedError))
            yield

    return fail_before_commit


@pytest.fixture
def stop_at_each_statement(spark, monkeypatch):
    """Rerun a step until it completes, failing one SQL statement later each time and yielding after each run."""

    def run_with_failures(step):
        for n_allowed in count():
            handlers = [spark.sql] * n_allowed + [Mock(side_effect=InterruptedError)]
            with monkeypatch.context() as patcher, suppress(InterruptedError):
                patcher.setattr(
                    spark,
                    "sql",
                    lambda statement, handlers=handlers: handlers.pop(0)(statement),
                )
                step()
            yield
            if handlers:
                return

    return run_with_failures
