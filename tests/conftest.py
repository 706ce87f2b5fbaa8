"""Shared fixtures, including the Spark session and the captures that the tests run on."""

import os
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from glidepath.models import staging
from glidepath.session import start_session
from glidepath.storage.folders import Folder


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional UTC offset with daylight saving exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = start_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def captures() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(captures) -> str:
    return str(captures / "sf0.01")


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def many_tasks(spark):
    """Disable shuffle partition coalescing and automatic broadcast joins, so that plans match those on a cluster."""
    options = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in options.items():
        spark.conf.set(name, value)
    yield
    for name in options:
        spark.conf.unset(name)


@pytest.fixture
def staging_inputs(monkeypatch) -> list:
    """Record the DataFrame that each call to `stage` deduplicates, in call order."""
    inputs, original_latest = [], staging.latest
    monkeypatch.setattr(
        staging,
        "latest",
        lambda df, *args: inputs.append(df) or original_latest(df, *args),
    )
    return inputs


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stopped_at():
    """Return a context manager that injects a failure into a method and expects the job to fail.

    The failure is raised before the method runs, or once it has returned if `after` is set.
    """

    @contextmanager
    def inject_failure(target: object, method_name: str, after: bool = False):
        original_method = getattr(target, method_name)

        def raise_failure(*args, **kwargs):
            if after:
                original_method(*args, **kwargs)
            raise SimulatedJobFailure(f"stopped at {method_name}")

        with patch.object(target, method_name, raise_failure), pytest.raises(
            (SimulatedJobFailure, StreamingQueryException), match="stopped at"
        ):
            yield

    return inject_failure
