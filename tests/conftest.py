from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.support import INTERPRETED_CONF, SPLIT_LIMITS, override_limits
from wristwise.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session whose time zone has a DST transition in the data's date range, to expose time zone bugs."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf | INTERPRETED_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_source(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["whole", "split"])
def any_layout(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Run a test twice: with each group in a single task, and with all but the smallest groups split into blocks."""
    with override_limits(spark, **SPLIT_LIMITS if request.param == "split" else {}):
        yield request.param
