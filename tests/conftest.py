"""Shared fixtures, including a session-scoped SparkSession and directories of generated tables."""

import re
import threading

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import physical_plan, write_tables
from watchfloor.session import build_session

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and single-partition windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)

NUM_FAILURES = 8
FAILURE_INTERVAL_SECONDS = 0.3


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "20",
        "spark.sql.maxMetadataStringLength": "1000",
        # A time zone with DST and a half-hour offset exposes code that assumes the session time zone is UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
        # The suite runs thousands of tiny queries, which don't benefit from large buffers or the optimising JIT.
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -Xmn400m",
    }
    session = build_session("watchfloor-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def only_scalable_plans(spark, monkeypatch):
    """Fail the test if it calls ``checkpoint`` or ``toArrow`` on a DataFrame whose physical plan wouldn't scale."""
    dataframe_class = type(spark.range(0))

    def with_plan_check(action):
        def wrapper(df):
            assert not UNSCALABLE_PLAN_PATTERN.search(physical_plan(df))
            return action(df)

        return wrapper

    for name in ("checkpoint", "toArrow"):
        monkeypatch.setattr(
            dataframe_class, name, with_plan_check(getattr(dataframe_class, name))
        )


@pytest.fixture
def shuffle_output_keeps_vanishing(spark):
    """Repeatedly unregister all shuffle output to force Spark to recompute completed stages."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(NUM_FAILURES):
            if not stop_event.wait(FAILURE_INTERVAL_SECONDS):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    yield
    stop_event.set()
    thread.join()
