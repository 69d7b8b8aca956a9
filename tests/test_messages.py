"""Tests for the message wire format. All payloads are synthetic, and malformed data is intentional."""

import itertools
import json
import math
import random
import re

from pyspark.sql.functions import col

from groundswell.operators.events import (
    clean_fields,
    filter_valid_comments,
    filter_invalid_comments,
    with_send_time,
)
from groundswell.operators.messages import (
    from_messages,
    validate_deliveries,
    to_messages,
)
from groundswell.schemas import EVENT_FIELDS
from groundswell.sources.tables import load_table
from tests.support.compare import assert_same_rows
from tests.support.frames import create_dataframe
from tests.support.odd_tables import EDGE_CASE_PAYLOADS, instant, message

RECEIVED_EPOCH = 1000


def parse_payload_strictly(payload: bytes) -> tuple:
    """Return (rejection reason, subreddit, epoch) using Python's JSON parser with NaN and Infinity disallowed."""
    try:
        document = json.loads(payload.decode(), parse_constant=int)
    except ValueError:
        return "bad_json", None, None
    if not isinstance(document, dict):
        return "bad_json", None, None
    name = document.get("subreddit", "unknown")
    epoch = document.get("ingested_epoch", RECEIVED_EPOCH)
    if type(epoch) not in (int, float) or not -(2**63) <= epoch < 2**63:
        return "bad_time", None, None
    return (
        (None, name, math.floor(epoch))
        if name and isinstance(name, str)
        else ("bad_key", None, None)
    )


def generate_corrupted_payloads():
    rng = random.Random(5)
    valid_payload = (
        b'{"subreddit": "a\\u00e9", "x": [1, {"y": null}], "ingested_epoch": 1234.5}'
    )
    tokens = [
        *(bytes([byte]) for byte in b'{}[],:"\\ \n\t0-.e\xff'),
        b"",
        b"null",
        b"NaN",
        b"{}",
        b"1e999",
    ]
    for _ in range(20_000):
        payload = valid_payload
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(payload) + 1)
            payload = (
                payload[:offset]
                + rng.choice(tokens)
                + payload[offset + rng.choice([0, 1, 9]) :]
            )
        yield payload


def test_message_validation_matches_strict_json_parser(spark):
    extra_payloads = [
        b'{}],"x":[{}',
        b'{"x":{"a":1,"a":2}}',
        b"\xef\xbb\xbf{}",
        b'{"subreddit":{"a":1,"a":2}}',
    ]
    payloads = [*EDGE_CASE_PAYLOADS, *extra_payloads, *generate_corrupted_payloads()]
    delivery = {
        "delivery_id": 1,
        "received_at": instant(RECEIVED_EPOCH + 0.9),
        "records": list(map(message, payloads)),
    }
    actual = (
        validate_deliveries(create_dataframe(spark, "deliveries", [delivery]))
        .orderBy("record_no")
        .collect()
    )

    assert len(actual) == len(payloads)
    for payload, row in zip(payloads, actual):
        outcome = (
            (row.reason, None, None)
            if row.reason
            else (None, row.subreddit, row.event_epoch)
        )
        assert outcome == parse_payload_strictly(payload), payload


def test_validation_handles_injected_duplicate_and_oversized_fields(spark):
    open_brackets = b"[" * 50_000
    valid_outcome = (None, "a", RECEIVED_EPOCH)
    expected = {
        b'{"subreddit":"x"},{"payload_end":1}]} junk': "bad_json",
        b'{"subreddit":"x"},{"~end":true}]} junk': "bad_json",
        b'{"subreddit":"x"},{"\\u007Eend":true}]} junk': "bad_json",
        b'{}],"\\u007eitems":[{"subreddit":"x"}': "bad_json",
        b'{"subreddit":"a","body":"~5 kg"}': valid_outcome,
        b'{"subreddit":"a","subreddit":{"k":1,"k":2}}': "bad_key",
        b'{"subreddit":{"k":1,"k":2},"subreddit":"a"}': valid_outcome,
        b'{"ingested_epoch":5,"ingested_epoch":{"k":1,"k":2}}': "bad_time",
        b'{"subreddit":"a","x":' + b"9" * 12_000 + b"}": valid_outcome,
        b'{"subreddit":"a","'
        + b"k" * 60_000
        + b'":1e99999999999999999999}': valid_outcome,
        b'{"subreddit":"a","x":'
        + open_brackets
        + open_brackets.replace(b"[", b"]")
        + b"}": valid_outcome,
        b'{"subreddit":"a","x":' + open_brackets + b"}": "bad_json",
        b'{"subreddit":"a","ingested_epoch":1716213599.9999999}': (
            None,
            "a",
            1716213599,
        ),
        b'{"subreddit":"a","ingested_epoch":1716213599.'
        + b"9" * 50
        + b"}": (None, "a", 1716213599),
        b'{"subreddit":"a","ingested_epoch":-1716213600.0000001}': (
            None,
            "a",
            -1716213601,
        ),
        b'{"subreddit":"a","ingested_epoch":9223372036854775807.5}': (
            None,
            "a",
            2**63 - 1,
        ),
        b'{"subreddit":"a","ingested_epoch":9223372036854775808.5}': "bad_time",
    }
    delivery = {
        "delivery_id": 1,
        "received_at": instant(RECEIVED_EPOCH),
        "records": list(map(message, expected)),
    }
    actual = (
        validate_deliveries(create_dataframe(spark, "deliveries", [delivery]))
        .orderBy("record_no")
        .collect()
    )
    assert [
        row.reason or (None, row.subreddit, row.event_epoch) for row in actual
    ] == list(expected.values())


def test_only_standard_padded_base64_is_decoded(spark):
    suffixes = (
        "".join(chars)
        for length in range(1, 6)
        for chars in itertools.product("e/= \n-é", repeat=length)
    )
    texts = [prefix + suffix for suffix in suffixes for prefix in ("", "e30")]
    delivery = {
        "delivery_id": 1,
        "received_at": instant(0),
        "records": [{"kinesis": {"data": t}} for t in texts],
    }
    base64_pattern = re.compile(
        r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
    )

    actual_df = validate_deliveries(
        create_dataframe(spark, "deliveries", [delivery])
    ).select("data", col("reason") == "bad_base64")
    assert_same_rows(
        actual_df.fillna(False),
        [(text, not base64_pattern.fullmatch(text)) for text in texts],
    )


def test_messages_match_event_schema_and_round_trip(spark, odd_dir):
    comments_df = filter_valid_comments(load_table(spark, odd_dir, "raw_comments"))
    events_df = with_send_time(clean_fields(comments_df), col("read_at")).select(
        *EVENT_FIELDS
    )
    messages_df = to_messages(events_df)

    documents = [json.loads(row.value) for row in messages_df.collect()]
    assert {tuple(document) for document in documents} == {EVENT_FIELDS}
    assert_same_rows(events_df, [document.values() for document in documents])
    assert_same_rows(from_messages(messages_df).drop("message_key"), events_df)


def test_union_of_valid_and_quarantined_comments_equals_input(spark, odd_dir):
    comments_df = load_table(spark, odd_dir, "raw_comments")
    quarantined_df = filter_invalid_comments(comments_df).drop("bad_field", "bad_value")
    assert not quarantined_df.isEmpty()
    assert_same_rows(
        filter_valid_comments(comments_df).union(quarantined_df), comments_df
    )
