"""Shared fixtures: the Spark session, a stream runner and concurrent execution of slow cases."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from wardlight.session import build_session
from wardlight.streaming.runner import StreamRun


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch_dir}/derby.log",
        "spark.checkpoint.dir": f"{scratch_dir}/checkpoints",
        "spark.sql.warehouse.dir": f"{scratch_dir}/warehouse",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # This time zone has a DST transition in the sample week; results must not depend on it.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("wardlight-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def run(spark, tmp_path) -> StreamRun:
    """Return a stream runner with fresh directories. Input goes to ``tmp_path / "input"``."""
    return StreamRun(
        spark, *(str(tmp_path / name) for name in ("input", "output", "state"))
    )


@pytest.fixture(scope="module")
def side_by_side(request):
    """Yield a function that submits ``run_case(name)`` for every selected case in the module.

    Each test waits on its own future. Jobs on small inputs spend most of their time in query
    planning, so several can run concurrently on one machine.
    """
    cases = [item for item in request.session.items if item.module is request.module]
    names = [
        case.callspec.params["name"] for case in cases if "name" in case.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield lambda run_case: {
        name: pool.submit(run_case, name) for name in dict.fromkeys(names)
    }
    pool.shutdown(cancel_futures=True)
