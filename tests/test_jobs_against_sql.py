"""Every job with reference SQL gives the same rows as that SQL in DuckDB."""

import pytest

from matchup_features.plans import jobs
from matchup_features.streaming import jobs as stream_jobs
from matchup_features.plans.oracle import oracle_queries
from tests.compare import assert_same_rows, duckdb_result, rows_of, spark_rows

ALIASES = {"implied_probability": "implied_probability_by_side", "rolling_features": "rolling_points_for",
           "elo_ratings": "elo_ratings_job"}

QUERIES = oracle_queries()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, sf001, name):
    job = getattr(stream_jobs if name.startswith("stream_") else jobs, ALIASES.get(name, name))
    result = job(spark, sf001)
    expected = duckdb_result(QUERIES[name], sf001)
    assert list(result.columns) == list(expected.columns)
    assert_same_rows(spark_rows(result), rows_of(expected), result.columns)
