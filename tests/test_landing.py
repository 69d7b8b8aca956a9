"""Tests for CSV export ingestion. All file contents are synthetic, and malformed data is intentional."""

import math
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from groundswell.jobs.ingest import land_exports, read_csv_comments, split_csv_export
from groundswell.operators import landing
from groundswell.plans import baselines, ingest
from groundswell.session import session_settings
from groundswell.sources.csv_files import stream_records
from groundswell.sources.csv_tables import read_csv_table, write_csv_table
from groundswell.streaming.runner import run_until_termination, start_file_sink
from tests.support import plain
from tests.support.compare import assert_same_rows, read_stored_rows, tuples
from tests.support.frames import create_dataframe


def parse_upload(spark, content: bytes) -> list[tuple]:
    uploads_df = create_dataframe(
        spark, "comment_files", [{"file_id": 1, "content": content}]
    )
    return [
        tuple(row)
        for row in landing.parse_uploads(uploads_df)
        .select("subreddit", "body")
        .collect()
    ]


def parse_file(spark, directory, content: bytes) -> list[tuple]:
    (directory / "export.csv").write_bytes(content)
    return tuples(read_csv_comments(spark, str(directory)).select("subreddit", "body"))


def group_by_key(records, key):
    groups = defaultdict(list)
    for record in records:
        groups[record[key]].append(record)
    return groups


def test_landing_table_contains_all_records_in_order(spark, any_dir):
    expected = [
        (n, *record.values())
        for n, record in enumerate(plain.read_uploaded_records(any_dir))
    ]
    assert_same_rows(ingest.land_comment_files(spark, any_dir), expected)


def test_batch_baseline_aggregates_uploaded_files(spark, any_dir):
    expected = []
    for name, records in group_by_key(
        plain.read_uploaded_records(any_dir), "subreddit"
    ).items():
        epochs = [
            t
            for r in records
            if (t := plain.parse_batch_epoch(r["created_utc"])) is not None
        ]
        if name and epochs:
            hours = (max(epochs) - min(epochs)) / 3600
            expected.append(
                (
                    name,
                    len(records),
                    min(epochs),
                    max(epochs),
                    hours,
                    len(records) / (hours + 0.0001),
                )
            )
        elif name:
            expected.append((name, len(records), None, None, None, None))
    assert_same_rows(baselines.batch_baseline_job(spark, any_dir), expected)


def test_csv_intake_reports_counts_per_non_empty_file(spark, any_dir):
    expected = []
    for file_id, records in group_by_key(
        plain.read_uploaded_records(any_dir), "file_id"
    ).items():
        valid = [
            r
            for r in records
            if not any(
                math.isinf(plain.parse_live_number(r[n]))
                for n in ("created_utc", "score")
            )
        ]
        subreddits = {(record["subreddit"] or "unknown").strip() for record in valid}
        expected.append(
            (file_id, len(valid), len(records) - len(valid), len(subreddits))
        )
    assert_same_rows(ingest.stream_csv_intake(spark, any_dir), expected)


def test_publishes_valid_records_with_file_id_and_record_number(spark, any_dir):
    expected = []
    for file_id, records in group_by_key(
        plain.read_uploaded_records(any_dir), "file_id"
    ).items():
        for record_no, record in enumerate(records):
            numbers = [
                plain.parse_live_number(record[field])
                for field in ("created_utc", "score")
            ]
            name = (record["subreddit"] or "unknown").strip()
            body = (record["body"] or "")[:500]
            if not any(map(math.isinf, numbers)):
                long_values = [
                    int(number) if -(2**63) <= number < 2**63 else None
                    for number in numbers
                ]
                author = record["author"] or "unknown"
                expected.append(
                    (
                        file_id,
                        record_no,
                        name[:256] or "default",
                        name,
                        body,
                        *long_values,
                        author,
                    )
                )
    assert_same_rows(ingest.publish_csv_exports(spark, any_dir), expected)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_split_preserves_columns_and_record_order(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    files = [
        file["content"]
        for file in sorted(
            read_stored_rows(data_dir, "comment_files"), key=lambda f: f["file_id"]
        )
    ]
    header = list(
        dict.fromkeys(
            name for content in files for name in plain.parse_csv_rows(content)[0]
        )
    )
    records = [
        list(record.values())
        for content in files
        for record in plain.parse_csv_records(content, header)
    ]
    splits = {
        "history": records[: len(records) * 3 // 4],
        "live": records[len(records) * 3 // 4 :],
    }
    expected = [
        (name, n, header, fields)
        for name, rows in splits.items()
        for n, fields in enumerate(rows)
    ]
    assert_same_rows(ingest.split_csv_exports(spark, data_dir), expected)


@pytest.mark.parametrize(
    "content", [b'only\n1\n""\n3\n""\n', b'ordinal,a.b\n1,"x\r"\n2,\n3,"\r\n"\n4,z\n']
)
def test_split_output_is_readable_by_standard_csv_parser(spark, tmp_path, content):
    (tmp_path / "in.csv").write_bytes(content)
    split_csv_export(
        spark, *(str(tmp_path / name) for name in ("in.csv", "history", "live"))
    )
    files = [
        plain.parse_csv_rows(path.read_bytes())
        for path in sorted(tmp_path.glob("*/part-*.csv"))
    ]
    header, *records = plain.parse_csv_rows(content)
    assert (
        all(rows[0] == header for rows in files)
        and [r for rows in files for r in rows[1:]] == records
    )


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (b"\xef\xbb\xbfsubreddit,body\na,b", [("a", "b")]),
        (b'body,subreddit\n5" disk,a\nnext,b\n', [("a", '5" disk'), ("b", "next")]),
        (b"subreddit,body\na,x\ry\r\n", [("a", "x\ry")]),
        (b'subreddit,body\r\n"","\r\n\r\n"\r\n', [(None, "\r\n\r\n")]),
        (b'subreddit,body\n"""","a\\"\n', [('"', "a\\")]),
        (b"subreddit,body\n#a, \n", [("#a", " ")]),
    ],
)
def test_parses_csv_edge_cases(spark, tmp_path, content, expected):
    assert (
        parse_upload(spark, content) == parse_file(spark, tmp_path, content) == expected
    )


def test_ten_million_character_field_is_not_truncated(spark, tmp_path):
    body = 'a",\n' * 2_500_000
    content = f'subreddit,body\na,"{body.replace('"', '""')}"\nb,c\n'.encode()
    assert (
        parse_upload(spark, content)
        == parse_file(spark, tmp_path, content)
        == [("a", body), ("b", "c")]
    )


@pytest.mark.parametrize("block_bytes", [61, 10**8])
def test_files_and_uploads_parse_to_same_records(spark, odd_dir, tmp_path, block_bytes):
    # Java decodes an encoded surrogate as one invalid sequence, whereas Python decodes it as three.
    contents = [
        file["content"].replace(b"\xed\xa0\x80", b"\xff")
        for file in read_stored_rows(odd_dir, "comment_files")
    ]
    contents.append(
        b'\xef\xbb\xbf"body",subreddit\n"'
        + b'spans ""many"" blocks\r\n\n' * 40
        + b'",a\nb,c'
    )
    for file_no, content in enumerate(contents):
        (tmp_path / f"{file_no:02}.csv").write_bytes(content)

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        actual = tuples(
            read_csv_comments(spark, str(tmp_path))
            .orderBy("file_name", "record_no")
            .drop("record_no")
        )
    assert actual == [
        (f"file:{tmp_path}/{file_no:02}.csv", *record.values())
        for file_no, content in enumerate(contents)
        for record in plain.parse_csv_records(content)
    ]


def test_unescaped_quote_does_not_shift_record_boundaries_in_large_file(
    spark, tmp_path
):
    body = "line one\r\nfake,record " * 20
    (tmp_path / "long.csv").write_bytes(
        ('subreddit,body\na,5" disk\n' + f'b,"{body}"\n' * 9000).encode()
    )
    expected = [(0, "a", '5" disk'), *((n, "b", body) for n in range(1, 9001))]

    stream_df = landing.extract_field_columns(
        stream_records(spark, f"{tmp_path}/long.csv")
    )
    run_until_termination(start_file_sink(stream_df, f"{tmp_path}/out", every=None))
    for records_df in (
        read_csv_comments(spark, f"{tmp_path}/long.csv"),
        spark.read.parquet(f"{tmp_path}/out"),
    ):
        assert_same_rows(records_df.select("record_no", "subreddit", "body"), expected)


def test_land_exports_orders_records_by_file_name(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "b.csv").write_text("id,subreddit\n3,third\n")
    (tmp_path / "in" / "a.csv").write_text("subreddit,id\nfirst,1\nsecond\n")
    landed_df = land_exports(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), columns=("subreddit", "id")
    )
    assert_same_rows(
        landed_df.drop("file_name"),
        [(0, "first", "1"), (1, "second", None), (2, "third", "3")],
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.none() | st.text('",\\\n\r \t#\0\ufeffa🙂', max_size=5)] * 2),
        min_size=40,
    )
)
def test_csv_table_round_trip(spark, tmp_path_factory, pairs):
    df = spark.createDataFrame(
        [(a, n, b) for n, (a, b) in enumerate(pairs)], "a string, n long, b string"
    )
    path = str(tmp_path_factory.mktemp("csv"))
    write_csv_table(df, path)
    expected = [(a or None, n, b or None) for n, (a, b) in enumerate(pairs)]
    assert_same_rows(read_csv_table(spark, path, df.schema), expected)
