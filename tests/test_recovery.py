"""Check that the results of multi-step queries are recoverable after executor loss."""

import pytest

from groundswell.plans.catalog import find_query
from tests.support.compare import assert_same_rows
from tests.support.frames import simulate_executor_loss


@pytest.mark.parametrize(
    "name", ["trending_table", "surge_spread_groups", "cluster_daily_rhythms"]
)
def test_result_is_unchanged_after_executor_loss(spark, odd_dir, name):
    result = find_query(name)(spark, odd_dir)
    rows_before_loss = result.collect()
    simulate_executor_loss(spark)
    assert rows_before_loss
    assert_same_rows(result.collect(), rows_before_loss)
