import pytest

from casetally import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "casetally-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a non-UTC zone with DST to check that results don't depend on the time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    """Session that simulates large tables by disabling auto-broadcast and partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["realistic", "awkward"])
def folder(request, awkward_folder):
    """Parametrize a test over the shared dataset and the edge-case dataset."""
    return awkward_folder if request.param == "awkward" else get_data_dir("sf0.01")


@pytest.fixture
def session(spark, large_spark, folder, awkward_folder):
    """Session for `folder`. The edge-case dataset exercises the code paths for large tables."""
    return large_spark if folder == awkward_folder else spark
