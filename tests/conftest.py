import pytest

from patronlens.session import build_session
from patronlens.sources.warehouse import Warehouse
from tests.shop import Shop


@pytest.fixture(scope="session", autouse=True)
def spark():
    # Use a time zone with a large UTC offset and DST to expose any dependence on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def output(spark, tmp_path):
    return Warehouse(spark, tmp_path / "output")


@pytest.fixture
def shop(spark, tmp_path):
    return Shop(spark, tmp_path / "shop")
