"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds the sample tables at three scales."""

import os

import pytest

from tallyline.folders import Folder
from tallyline.session import create_session
from tallyline.workspace import Scratch
from tests.support.awkward import generate_edge_case_tables
from tests.support.replay import StreamReplay
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    """A local session in a zone with daylight saving, which would show any dependence on the time zone."""
    session = create_session(
        "tallyline-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def replay(spark, tmp_path):
    yield StreamReplay(spark, tmp_path)
    for query in spark.streams.active:
        query.stop()


@pytest.fixture
def losses(spark, monkeypatch):
    """Discards all cached blocks and shuffle outputs before each write, and lists the writes."""
    environment = spark.sparkContext._jsc.sc().env()
    writes = []

    def after_a_loss(write):
        def lose_and_write(*arguments):
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                environment.blockManager().master().removeRdd(rdd_id, True)
            environment.mapOutputTracker().removeOutputsOnExecutor(
                environment.executorId()
            )
            writes.append(write.__name__)
            return write(*arguments)

        return lose_and_write

    monkeypatch.setattr(Folder, "create_once", after_a_loss(Folder.create_once))
    monkeypatch.setattr(Scratch, "keep", after_a_loss(Scratch.keep))
    return writes
