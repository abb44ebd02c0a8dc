import os

import pytest

from stakewatch.session import LOCAL_DISK_CONFIG, build_session
from stakewatch.sources import folders
from stakewatch.streaming.run import STREAM_DEFAULTS
from tests import builders
from tests.streams import StreamHarness


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # A half-hour UTC offset with daylight saving time exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Allow two attempts per task so tests can fail the first one and exercise the retry.
    session = build_session(
        "stakewatch-tests", "local[*, 2]", **LOCAL_DISK_CONFIG, **spark_conf
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Sample dataset: two weeks of bets with typical data quality issues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Edge-case dataset: small tables with many nulls, duplicates, ties and boundary timestamps."""
    return builders.write_tables(
        tmp_path_factory.mktemp("odd"), builders.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return builders.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def scratch_left(spark, monkeypatch):
    """Return a function that counts this test's remaining scratch directories.

    They are tracked individually because their root directory may be shared.
    """
    created_dirs = []
    new_scratch = folders.new_scratch
    monkeypatch.setattr(
        folders,
        "new_scratch",
        lambda session: created_dirs.append(new_scratch(session)) or created_dirs[-1],
    )
    return lambda: sum(
        folders.exists(spark, f"{scratch_dir}/rows") for scratch_dir in created_dirs
    )


@pytest.fixture
def bench(spark, tmp_path):
    # The state store must be read with the same provider that wrote it.
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with builders.settings(spark, {provider_key: STREAM_DEFAULTS[provider_key]}):
        yield StreamHarness(spark, tmp_path)
