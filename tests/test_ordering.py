import itertools
import random

import pytest
from pyspark.sql.functions import asc, col, desc

from groundswell.jobs.ingest import SplitReport, split_export
from groundswell.operators import ordering, split
from groundswell.operators.events import take_first_valid_comments
from groundswell.plans import ingest
from groundswell.session import session_settings
from tests.support.compare import assert_same_rows, read_stored_rows
from tests.support.frames import create_dataframe, stored

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def nulls_first(row):
    return [(value is not None, value or 0) for value in row]


@pytest.fixture(scope="module")
def pairs():
    """Return shuffled rows with nullable values, a third of which are duplicates of a single row."""
    rng = random.Random(3)
    rows = [
        (rng.choice([None, *range(30)]), rng.choice([None, *range(90)]))
        for _ in range(2000)
    ]
    return rng.sample(rows + [(20, 5)] * 1000, 3000)


def test_ranks_are_consecutive_across_partitions(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    with session_settings(spark, NO_COALESCE_CONF):
        ranked_df = ordering.with_rank(df, [asc("a"), asc("b")], "rank")
    assert len(ranked_df.inputFiles()) > 1
    assert_same_rows(
        ranked_df,
        [(*row, n) for n, row in enumerate(sorted(pairs, key=nulls_first), 1)],
    )


@pytest.mark.parametrize("sort_limit", [10, 1000])
def test_top_n_is_independent_of_single_task_sort_limit(spark, monkeypatch, sort_limit):
    monkeypatch.setattr(ordering, "SORT_LIMIT", sort_limit)
    top_df = ordering.top_n(spark.range(500), [desc("id")], 50, "rank")
    assert_same_rows(top_df, [(500 - rank, rank) for rank in range(1, 51)])


def test_offsets_accumulate_across_partitions(spark):
    df = spark.range(500).select("id", (col("id") % 7).alias("size")).repartition(5)
    with session_settings(spark, NO_COALESCE_CONF):
        actual_df = ordering.with_offset(df, [asc("id")], "size", "offset")
    offsets = itertools.accumulate((n % 7 for n in range(499)), initial=0)
    assert_same_rows(
        actual_df, [(n, n % 7, offset) for n, offset in enumerate(offsets)]
    )


@pytest.mark.parametrize("position", [0, 700, 1800, 2999])
def test_find_row_at_position_matches_full_sort(spark, pairs, position):
    df = spark.createDataFrame(pairs, "a long, b long").repartition(2).cache()
    actual = ordering.find_row_at_position(df, position, len(pairs), sort_limit=300)
    assert tuple(actual) == sorted(pairs, key=nulls_first)[position]


@pytest.mark.parametrize("ratio", [0, 0.01, 0.6, 1])
def test_split_handles_duplicates_at_boundary(spark, pairs, ratio):
    history_df, live_df = split.split_with_duplicates(
        spark.createDataFrame(pairs, "a long, b long"), ratio
    )
    sorted_rows = sorted(pairs, key=nulls_first)
    split_index = int(len(pairs) * ratio)
    assert_same_rows(history_df, sorted_rows[:split_index])
    assert_same_rows(live_df, sorted_rows[split_index:])


@pytest.mark.parametrize(
    ("rows", "ratio", "history"),
    [(1, 0.75, 0), (4, 0.75, 3), (10, 0.75, 7), (10, 1, 10)],
)
def test_split_export_overwrites_outputs_and_reports_row_counts(
    spark, tmp_path, rows, ratio, history
):
    export_path = stored(
        tmp_path / "export", "raw_comments", [{"row_no": -(n**2)} for n in range(rows)]
    )
    output_paths = [tmp_path / "history", tmp_path / "live"]
    for path in output_paths:
        spark.range(99).toDF("row_no").write.csv(str(path), header=True)

    first_live_row_no = -((rows - history - 1) ** 2) if history < rows else None
    report = split_export(spark, export_path, *map(str, output_paths), ratio)
    assert report == SplitReport(rows, history, rows - history, first_live_row_no)
    for path, expected_count in zip(output_paths, (history, rows - history)):
        output_df = spark.read.csv(str(path), header=True)
        assert (output_df.columns, output_df.count()) == (
            spark.read.parquet(export_path).columns,
            expected_count,
        )


def test_split_export_rejects_invalid_input_without_writing_output(spark, tmp_path):
    export_path = stored(tmp_path / "export", "raw_comments", [{"row_no": 1}] * 4)
    history_path = str(tmp_path / "history")
    live_path = str(tmp_path / "live")
    with pytest.raises(ValueError, match="repeats at the cut"):
        split_export(spark, export_path, history_path, live_path)
    with pytest.raises(ValueError, match="between 0 and 1"):
        split_export(spark, export_path, history_path, live_path, ratio=1.5)
    with pytest.raises(ValueError, match="overlap"):
        split_export(spark, export_path, str(tmp_path), live_path)
    assert [path.name for path in tmp_path.iterdir()] == ["export"]


def test_approximate_split_is_within_tolerance_and_reports_exact_counts(spark, any_dir):
    row_numbers = sorted(
        row["row_no"] for row in read_stored_rows(any_dir, "raw_comments")
    )
    total, first_live_row_no, history_count, live_count = ingest.approx_history_cut(
        spark, any_dir
    ).first()
    assert (total, history_count + live_count) == (len(row_numbers), len(row_numbers))
    assert first_live_row_no == (row_numbers[history_count] if row_numbers else None)
    assert abs(history_count - total * 3 // 4) <= 0.001 * total + 1


def test_approximate_split_handles_longs_beyond_double_precision(spark):
    df = spark.range(2**62, 2**62 + 1000)
    assert df.filter(split.approx_history_predicate(df, "id")).count() == 750


@pytest.mark.parametrize(
    ("limit", "sent"), [(2, [1, 5]), (9, [1, 5, 8]), (0, [1, 5, 8]), (None, [1, 5, 8])]
)
def test_invalid_comments_do_not_count_toward_send_limit(spark, limit, sent):
    rows = [
        {"row_no": 8},
        {"row_no": 2, "score": "inf"},
        {"row_no": 1},
        {"row_no": 5, "score": "nan"},
    ]
    actual_df = take_first_valid_comments(
        create_dataframe(spark, "raw_comments", rows), limit
    )
    assert_same_rows(actual_df.select("send_no", "row_no"), enumerate(sent, 1))
