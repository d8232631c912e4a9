import pytest

from gaugeline.session import build_session
from tests.support import tiny_slices


@pytest.fixture(scope="session", autouse=True)
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Avoid local relations so that test data runs through tasks and codegen, like file-based data.
        "spark.sql.execution.arrow.localRelationThreshold": "0",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("gaugeline-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["whole keys", "sliced keys"])
def either_plan(request, spark):
    """Run a test twice: with plain window functions, and with every partition key split into slices."""
    if request.param == "whole keys":
        yield
    else:
        with tiny_slices(spark):
            yield
