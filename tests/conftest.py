from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from booktally.session import build_session
from booktally.sources.inputs import Inputs
from tests import datasets

# The suite runs thousands of tiny jobs, so the JVM's optimising JIT costs more time than it saves.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(samples, tmp_path_factory) -> str:
    """Path to the smallest sample dataset, extended with edge-case rows."""
    return datasets.write_edge_case_tables(
        samples / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def example(tmp_path_factory) -> str:
    """Path to a dataset of 13 positions, small enough to verify by hand."""
    return datasets.write_tables(
        tmp_path_factory.mktemp("example"), **datasets.EXAMPLE_TABLES
    )


@pytest.fixture(scope="session")
def example_inputs(spark, example) -> Inputs:
    return Inputs(spark, example)


@pytest.fixture
def hadoop_only(spark, tmp_path) -> str:
    """ViewFS URI for the test's temporary directory, which only Hadoop can resolve."""
    mount_table = f"t{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark.sparkContext._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/data"


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def nothing_fits_broadcast(configure) -> None:
    """Disable automatic broadcast joins so joins are planned as they are for very large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture(scope="class")
def side_by_side(request):
    """Yield a function that submits a check to a thread pool for each selected ``name`` in a class.

    The checks mostly wait on tiny sequential Spark jobs, so running them serially leaves cores idle.
    """
    selected_items = (item for item in request.session.items if item.cls is request.cls)
    names = [item.callspec.params["name"] for item in selected_items]
    pool = ThreadPoolExecutor(max_workers=4)
    yield lambda check: {name: pool.submit(check, name) for name in names}
    pool.shutdown(cancel_futures=True)
