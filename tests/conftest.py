import os
from collections.abc import Callable
from pathlib import Path

import pytest

from duebook.parallel import parallel_map
from duebook.session import build_session
from tests import ledgers


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = build_session(
        "duebook-tests",
        {
            # Retry a failed task once to mimic task retries on a cluster.
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(root / "checkpoints"),
            "spark.sql.warehouse.dir": str(root / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return ledgers.write(
        tmp_path_factory.mktemp("awkward"), ledgers.make_edge_case_ledger()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return ledgers.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def on_every_ledger(spark, small, awkward, empty):
    """Run a check against the small, edge-case and empty ledgers in parallel."""

    def run(check: Callable[[str], None]) -> None:
        def check_ledger(folder: str) -> None:
            try:
                check(folder)
            except Exception as error:
                error.add_note(f"on the ledger in {folder}")
                raise

        parallel_map(spark, check_ledger, (small, awkward, empty))

    return run


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable auto-broadcast joins and AQE partition coalescing so that small inputs get large-scale query plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
