import pytest

from tests.support import settings


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and auto-broadcast joins so small tables are shuffled like large ones."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield
