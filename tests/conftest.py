import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chainmart.operators import sieve
from chainmart.plans.build import BuildResult, build
from chainmart.session import create_session
from chainmart.settings import TODAY_ENV_VAR
from tests.hostile import generate_adversarial_tables, write_extracts


@pytest.fixture(scope="session", autouse=True)
def year_end() -> Iterator[None]:
    """Pin the current date to 2025-12-31, the end of the sample data."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(TODAY_ENV_VAR, "2025-12-31")
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with DST to expose any dependence on the session time zone."""
    session = create_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "6g",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            # Shuffle metrics need the full stage history, and Spark retains only 1000 stages by default.
            "spark.ui.retainedStages": "100000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session config for one test, restoring it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def always_sieve(monkeypatch: pytest.MonkeyPatch) -> None:
    """Prefilter every file regardless of size, using filters small enough to produce false positives."""
    monkeypatch.setattr(sieve, "MIN_SIEVED_BYTES", 1)
    monkeypatch.setattr(sieve, "_WORDS", 16)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Return the path to a copy of the sample data with extra nulls, duplicate rows and duplicate keys."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(data_dir):
        pytest.skip(f"{data_dir} is not there")
    return data_dir


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("hostile"), generate_adversarial_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def sample_build(
    spark: SparkSession, sample_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> BuildResult:
    """Run a full build of the sample extracts. Tests must not modify its models."""
    return build(spark, sample_dir, str(tmp_path_factory.mktemp("warehouse")))
