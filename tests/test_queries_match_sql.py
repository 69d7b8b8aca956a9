"""Every query that has a SQL statement must return what the statement does, on every kind of data."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from groundswell.plans.catalog import all_queries
from tests.support.compare import assert_same_rows, run_sql

QUERIES_REJECTING_EMPTY_EXPORTS = ("split_history_live", "trends_end_to_end")


def iter_queries_with_reference_sql():
    for name, query in all_queries().items():
        beside = f"{query.__module__}_sql"
        statements = (
            vars(importlib.import_module(beside))
            if importlib.util.find_spec(beside)
            else {}
        )
        if name.upper() in statements:
            yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize(
    ("query", "statement"), list(iter_queries_with_reference_sql())
)
def test_query_returns_what_its_sql_states(
    spark, sample_dir, odd_dir, empty_dir, subtests, query, statement
):
    def compare(data_dir):
        session = spark.newSession()
        if data_dir == empty_dir and query.__name__ in QUERIES_REJECTING_EMPTY_EXPORTS:
            with pytest.raises(ValueError, match="no rows"):
                query(session, data_dir)
            return
        result = query(session, data_dir)
        expected = run_sql(statement, data_dir)
        assert result.columns == expected.column_names
        assert expected.num_rows or data_dir == empty_dir
        assert_same_rows(result, expected)

    # Tables this small leave most cores idle, so the three folders are checked side by side.
    with ThreadPoolExecutor() as pool:
        comparisons = {
            data_dir: pool.submit(compare, data_dir)
            for data_dir in (sample_dir, odd_dir, empty_dir)
        }
    for data_dir, comparison in comparisons.items():
        with subtests.test(data_dir):
            comparison.result()


@pytest.mark.parametrize(
    "other",
    [
        [],
        [("a", 1, 0.5)] * 2,
        [("a", 1, 0.500001)],
        [("a", 1.0, 0.5)],
        [("a", True, 0.5)],
        [("a", 1, None)],
    ],
)
def test_the_comparison_notices_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1, 0.5)], other)
