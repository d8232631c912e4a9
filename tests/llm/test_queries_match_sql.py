import duckdb
import pytest

from gaugeline.llm import queries
from tests.support import assert_same_rows, get_data_dir


@pytest.mark.parametrize(
    "name", ["boilerplate_removal", "quality_verdicts", "benchmark_contamination"]
)
def test_query_matches_duckdb_reference(spark, name):
    data_dir = get_data_dir("sf0.01")
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.get_duckdb_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)
