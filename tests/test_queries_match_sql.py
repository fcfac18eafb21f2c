"""Every query with a SQL statement returns what DuckDB computes from that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from paysieve.operators.ordered import MIN_BUCKET_ROWS_SETTING
from tests.helpers import assert_same_rows, run_sql
from tests.sql_cases import SQL_BY_QUERY


@pytest.fixture(scope="module")
def results(request, spark):
    """The selected queries' results. They mostly wait on small jobs, so several run at a time."""

    def run(query, data_dir):
        session = spark.newSession()
        session.conf.set(MIN_BUCKET_ROWS_SETTING, "8")
        if query.__name__.endswith("_stream"):
            session.conf.set("spark.sql.shuffle.partitions", "2")
        return query(session, data_dir).toArrow()

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["query"], case["data"]): pool.submit(
            run, case["query"], request.getfixturevalue(case["data"])
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
@pytest.mark.parametrize("data", ["awkward_data", "small_data", "empty_data"])
def test_query_matches_sql(request, results, query, data):
    expected = run_sql(SQL_BY_QUERY[query], request.getfixturevalue(data))
    assert_same_rows(results[query, data].result(), expected)
    if data == "awkward_data":
        assert expected.num_rows > 0
