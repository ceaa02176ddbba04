import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from loanbook.session import get_session
from loanbook.storage.scratch import CHECKPOINT_SETTING
from tests.builders import write_tables
from tests.messy_book import SCENARIOS, make_messy_tables


def samples_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The JVM's optimising JIT compiler costs more than it saves on thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # Use a large UTC offset to check that no result depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure: Callable[[str, object], None]) -> None:
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones do."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(samples_folder(), "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **make_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), stress_scenarios=SCENARIOS)


@pytest.fixture(params=["sample", "messy"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run a test on the sample tables, then on the messy tables with multiple partitions."""
    if request.param == "messy":
        request.getfixturevalue("many_partitions")
    return request.getfixturevalue(f"{request.param}_dir")
