import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ordermill.operators import joins
from ordermill.session import SETTINGS
from ordermill.sources.tables import Table
from ordermill.sources.warehouse import Warehouse
from tests import samples

# No test runs long enough for the JVM's optimising compiler to pay off.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config(map=SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    samples.write_tables(data_dir, samples.make_edge_case_tables(seed=1))
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory with requests and models, but no orders or order lines."""
    data_dir = tmp_path_factory.mktemp("empty")
    tables = samples.make_edge_case_tables(seed=1)
    samples.write_tables(
        data_dir, {name: tables[name] for name in tables if "order" not in name}
    )
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def without_broadcasts(spark, monkeypatch) -> Iterator[None]:
    """Force the large-data code paths: disable broadcast joins and treat repeated keys as hot."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_MIN_HITS", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def fixed_partitions(spark) -> Iterator[None]:
    """Disable AQE so small shuffle partitions aren't coalesced and tests can check for skew."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.fixture
def fail_commits(monkeypatch):
    """`fail_commits(table, ...)` makes commits fail after writing data but before publishing it."""
    original_publish = Table.publish
    failure_schedule: dict[str, list[bool]] = {}

    def publish_or_fail(table: Table, *args, **kwargs):
        failure_flags = failure_schedule.get(table.location.rpartition("/")[2])
        if failure_flags and failure_flags.pop(0):
            raise ConnectionError("storage went away")
        return original_publish(table, *args, **kwargs)

    def schedule_failures(table: str, times: int = 1, after: int = 0) -> None:
        failure_schedule[table] = [False] * after + [True] * times

    monkeypatch.setattr(Table, "publish", publish_or_fail)
    return schedule_failures
