import pytest

from tallybook.session import get_session
from tallybook.sources.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Return the path to a small edge-case dataset covering all tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def warehouse_of(spark, tmp_path_factory):
    """Return a factory for warehouses seeded with the given rows, keyed by table name."""

    def make_warehouse(**rows) -> Warehouse:
        folder = tmp_path_factory.mktemp("tables")
        return Warehouse.create(
            spark, str(folder / "warehouse"), write_tables(folder / "source", **rows)
        )

    return make_warehouse


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
