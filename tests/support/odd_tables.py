"""Small test tables covering the edge cases that their schemas allow.

All names, text and messages are synthetic, and the malformed values are intentional.
"""

import base64
import csv
import io
import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# 2024-03-10 01:00 UTC. Read as local time, this is just before the DST gap in the test session's time zone.
START_EPOCH = 1_710_032_400

_LONG = pa.int64()
_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_MESSAGE_TYPE = pa.struct(
    {
        "kinesis": pa.struct(
            {"message_key": _TEXT, "sequence_number": _TEXT, "data": _TEXT}
        )
    }
)
_COMMENT_FIELDS = dict.fromkeys(
    ("subreddit", "body", "created_utc", "score", "author"), _TEXT
)
_EVENT_FIELDS = _COMMENT_FIELDS | {
    "created_utc": _LONG,
    "score": _LONG,
    "ingested_at": _TEXT,
    "ingested_epoch": _LONG,
}

SCHEMAS = {
    "raw_comments": {
        "row_no": _LONG,
        "read_at": _INSTANT,
        **_COMMENT_FIELDS,
        "comment_id": _TEXT,
    },
    "comment_files": {"file_id": _LONG, "file_name": _TEXT, "content": pa.binary()},
    "deliveries": {
        "delivery_id": _LONG,
        "received_at": _INSTANT,
        "records": pa.list_(_MESSAGE_TYPE),
    },
    "live_events": {"seq_no": _LONG, "arrived_at": _INSTANT, **_EVENT_FIELDS},
    "stored_baseline": {
        "subreddit": _TEXT,
        **dict.fromkeys(("total_comments", "earliest_ts", "latest_ts"), _LONG),
        **dict.fromkeys(("hours_covered", "avg_comments_per_hour"), pa.float64()),
    },
    "window_counters": {
        "subreddit": _TEXT,
        **dict.fromkeys(("window_start", "comment_count", "expiry_time"), _LONG),
    },
    "events": {"event_id": _LONG, "ts": pa.timestamp("us"), "user_id": _LONG},
}
SCHEMAS |= {
    "event_log": SCHEMAS["live_events"],
    "drifted_counters": SCHEMAS["window_counters"],
}

# The last two names sort differently by code point than by UTF-16 code unit.
SUBREDDITS = [
    "hot",
    "Hot",
    "unknown",
    'a"b,c\\',
    *(f"club{n}" for n in range(22)),
    "\uff5e",
    "\U0001f642",
]
EDGE_CASE_SUBREDDITS = [
    None,
    "",
    " ",
    " hot",
    "hot\n",
    "\u3000hot\xa0",
    "\x1chot\x85",
    "hot\u200b",
    "\U0001f642" * 300,
]
AUTHORS = [
    None,
    "",
    "unknown",
    "[deleted]",
    " ash ",
    "ash",
    "Ash",
    *(f"user{n}" for n in range(150)),
]
WORDS = [
    "Moon",
    "moon",
    "MOON",
    "ab",
    "жара",
    "Жара",
    "きぬも",
    "étude",
    "l33tcode",
    "tide_pool",
    "sea",
]
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    '"',
    '""',
    "\\",
    '\\"',
    "a,b",
    "x\r\ny",
    "\n",
    "x\r",
    '"\x00',
    "#",
    "\U0001f642" * 600,
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "0",
        "-1",
        "+5",
        "007",
        "12.9",
        "-12.9",
        "12.",
        ".5",
        "1e3",
        "1_000",
        "1__0",
        "_1",
    ),
    *(
        " 7 ",
        "\t7\n",
        "\xa07",
        "1,204",
        "1d",
        "0x1p3",
        "nan",
        "abc",
        "1e30",
        "7\n",
        "-",
        "2024-03-10",
    ),
    *(
        "inf",
        " -Infinity ",
        "+INF",
        "1e999",
        "infinit",
        "9223372036854775807",
        "-9223372036854775808",
    ),
    "9223372036854775808",
]
EDGE_CASE_EPOCHS = [
    None,
    0,
    -1,
    -301,
    253_402_300_799,
    253_402_300_800,
    2**62,
    -(2**62),
]
EDGE_CASE_PAYLOADS = [
    *(
        b"{}",
        b"null",
        b"[1]",
        b"[{}]",
        b"7",
        b'"text"',
        b" ",
        b"{",
        b"{} x",
        b"{}{}",
        b"{},{}",
        b"{}]}",
    ),
    *(
        b"{'subreddit':'hot'}",
        b'{"body":"\xff"}',
        b'{"body":"\\q"}',
        b' \n{"subreddit":" "}\r\n',
    ),
    *(
        b'{"subreddit":null}',
        b'{"subreddit":""}',
        b'{"subreddit":5}',
        b'{"subreddit":["hot"]}',
    ),
    *(
        b'{"Subreddit":"hot"}',
        b'{"x":{"subreddit":5}}',
        b'{"subreddit":5,"subreddit":"\\ud83d\\ude42"}',
    ),
    *(
        b'{"ingested_epoch":null}',
        b'{"ingested_epoch":"12"}',
        b'{"ingested_epoch":true}',
    ),
    *(
        b'{"ingested_epoch":299.9}',
        b'{"ingested_epoch":-0.5}',
        b'{"ingested_epoch":1e3}',
    ),
    *(
        b'{"ingested_epoch":9223372036854775807}',
        b'{"ingested_epoch":9223372036854775808}',
    ),
    *(b'{"ingested_epoch":1e30}', b'{"subreddit":null,"ingested_epoch":null}'),
]


def instant(epoch: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=epoch)


def message(
    payload: bytes | dict, number: str | None = None, key: str | None = "key"
) -> dict:
    """Build a Kinesis record for a delivery's ``records`` array."""
    data = payload if isinstance(payload, bytes) else json.dumps(payload).encode()
    return {
        "kinesis": {
            "message_key": key,
            "sequence_number": number,
            "data": base64.b64encode(data).decode(),
        }
    }


def make_event(
    seq_no: int,
    subreddit: str | None,
    sent: int | None,
    arrived: float | None = None,
    **fields,
) -> dict:
    """Build a ``live_events`` row. The arrival time defaults to the send time."""
    arrived_at = instant(sent if arrived is None else arrived)
    return {
        "seq_no": seq_no,
        "arrived_at": arrived_at,
        "subreddit": subreddit,
        "ingested_epoch": sent,
        **fields,
    }


def make_baseline_row(
    subreddit: str, hourly_rate: float | None, total: int = 1000, **fields
) -> dict:
    """Build a ``stored_baseline`` row."""
    return {
        "subreddit": subreddit,
        "total_comments": total,
        "avg_comments_per_hour": hourly_rate,
        **fields,
    }


def counter(
    subreddit: str, window_start: int, count: int, expiry_time: int = 4600
) -> dict:
    """Build a ``window_counters`` row."""
    return {
        "subreddit": subreddit,
        "window_start": window_start,
        "comment_count": count,
        "expiry_time": expiry_time,
    }


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are empty and omitted columns are null."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables with rows in random order. The data is skewed: ``hot`` gets a third of the traffic."""
    rng = random.Random(seed)
    tables = {
        "raw_comments": _generate_raw_comments(rng),
        "comment_files": _generate_comment_files(rng),
        "deliveries": _generate_deliveries(rng),
        "live_events": _generate_live_events(rng),
        "stored_baseline": _generate_stored_baseline(rng),
        "window_counters": _generate_window_counters(rng),
        "events": _generate_user_events(rng),
    }
    tables |= {
        "event_log": tables["live_events"],
        "drifted_counters": tables["window_counters"],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _maybe_inject_edge_case(
    rng: random.Random, value, edge_cases: list, probability: float = 0.1
):
    return rng.choice(edge_cases) if rng.random() < probability else value


def _generate_subreddit(rng: random.Random) -> str | None:
    return (
        "hot"
        if rng.random() < 1 / 3
        else _maybe_inject_edge_case(rng, rng.choice(SUBREDDITS), EDGE_CASE_SUBREDDITS)
    )


def _generate_body(rng: random.Random) -> str | None:
    return _maybe_inject_edge_case(
        rng, " ".join(rng.choices(WORDS, k=3)), EDGE_CASE_BODIES, 0.3
    )


def _generate_comment(rng: random.Random, created_epoch: int) -> dict:
    return {
        "subreddit": _generate_subreddit(rng),
        "body": _generate_body(rng),
        "created_utc": _maybe_inject_edge_case(
            rng, str(created_epoch), EDGE_CASE_NUMBERS
        ),
        "score": _maybe_inject_edge_case(
            rng, str(rng.randint(-3, 9)), EDGE_CASE_NUMBERS
        ),
        "author": rng.choice(AUTHORS[:12]),
        "comment_id": rng.choice(EDGE_CASE_BODIES[:-1]),
    }


def _generate_raw_comments(rng: random.Random) -> list[dict]:
    epochs = [START_EPOCH - rng.randrange(4 * 86400) for _ in range(1700)] + [
        START_EPOCH + 5400
    ] * 300
    return [
        {
            "row_no": n**3 - 50,
            "read_at": instant(epoch + rng.choice([0, 0.0004, 0.5])),
            **_generate_comment(rng, epoch),
        }
        for n, epoch in enumerate(sorted(epochs))
    ]


def _generate_comment_files(rng: random.Random) -> list[dict]:
    contents = [
        b"",
        b"subreddit,body\n",
        b'\r\n\nsubreddit\n\nhot\n \n""\n,\nlast',
        b"Subreddit, body\nhot,x\n",
    ]
    for _ in range(12):
        header = rng.sample([*_COMMENT_FIELDS, "comment_id"], rng.randint(4, 6))
        buffer = io.StringIO()
        csv.writer(buffer).writerow(header)
        for _ in range(rng.randint(0, 60)):
            comment = _generate_comment(rng, START_EPOCH + rng.randrange(9000))
            fields = [*(comment[name] for name in header), "surplus"][
                : _maybe_inject_edge_case(rng, len(header), [0, 2, 9])
            ]
            quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
            csv.writer(
                buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
            ).writerow(fields)
        invalid_utf8 = rng.choice(
            [b"\xff", b"\xe2\x82", b"\xed\xa0\x80", b"\xf0\x9f\x99"]
        )
        contents.append(buffer.getvalue().encode().replace(b"sea", invalid_utf8))
    contents.append(contents[-1])
    return [
        {"file_id": 7 * n - 20, "file_name": "export.csv", "content": c}
        for n, c in enumerate(contents)
    ]


def _generate_deliveries(rng: random.Random) -> list[dict]:
    def generate_record(received_epoch: int) -> dict | None:
        payload = {
            "subreddit": _generate_subreddit(rng),
            "ingested_epoch": received_epoch
            - _maybe_inject_edge_case(rng, 2, [400, 9000]),
        }
        sequence_number = _maybe_inject_edge_case(
            rng, str(rng.randrange(900)), [None, "copied"], 0.3
        )
        record = message(
            _maybe_inject_edge_case(rng, payload, EDGE_CASE_PAYLOADS, 0.3),
            sequence_number,
            _generate_subreddit(rng),
        )
        malformed_records = [
            {"kinesis": record["kinesis"] | {"data": d}}
            for d in (None, "", "e30", "e3 0", "e30=\n", "====")
        ]
        return _maybe_inject_edge_case(
            rng, record, [None, {"kinesis": None}, *malformed_records]
        )

    rows = []
    for n in range(60):
        received_epoch = START_EPOCH + 40 * n
        records = _maybe_inject_edge_case(
            rng, [generate_record(received_epoch) for _ in range(20)], [None, []]
        )
        rows.append(
            {
                "delivery_id": 3 * n,
                "received_at": instant(received_epoch + 0.7),
                "records": records,
            }
        )
    return rows


def _generate_live_events(rng: random.Random) -> list[dict]:
    rows = []
    # Leave a gap in the arrival times to simulate a feed outage.
    arrivals = sorted(
        START_EPOCH + 30 * rng.choice([*range(200), *range(230, 400)])
        for _ in range(2200)
    )
    for n, arrived in enumerate(arrivals):
        sent = arrived - _maybe_inject_edge_case(
            rng, 0, [-200, 1, 300, 3600, 3900, 7500], 0.2
        )
        fields = {
            "body": _generate_body(rng),
            "created_utc": _maybe_inject_edge_case(
                rng, sent - rng.randrange(200), EDGE_CASE_EPOCHS
            ),
            "score": _maybe_inject_edge_case(rng, rng.randint(-1, 2), [None, 2**40]),
            "author": rng.choice(AUTHORS),
            "ingested_at": rng.choice([None, "", "now"]),
        }
        sent = _maybe_inject_edge_case(rng, sent, EDGE_CASE_EPOCHS, 0.02)
        rows.append(
            make_event(
                5 * n - 9,
                _generate_subreddit(rng),
                sent,
                arrived + rng.choice([0, 0.9]),
                **fields,
            )
        )
    retries = [row | {"seq_no": row["seq_no"] + 1} for row in rng.sample(rows, 50)]
    return (
        rows
        + retries
        + rng.choices(rows, k=100)
        + [next(r for r in rows if r["subreddit"] == "hot")] * 300
    )


def _generate_stored_baseline(rng: random.Random) -> list[dict]:
    rates = [100.0, None, 0.0, -3.0, math.nan, math.inf, 1e-12, 1e300]
    rates += [rng.choice([6.0, 12.0, 12.0, 18.0, 21.6, 24.0]) for _ in range(23)]
    subreddits = [SUBREDDITS[0], *SUBREDDITS[2:], " hot", "", "gone", "gone too"]
    rows = []
    for n, (subreddit, rate) in enumerate(zip(subreddits, rates, strict=True)):
        hours = _maybe_inject_edge_case(
            rng,
            rng.uniform(1, 240),
            [None, 0.0, 0.5, -1.0, math.nan, math.inf, 4e5],
            0.3,
        )
        time_range = {
            "earliest_ts": rng.choice([None, 0, START_EPOCH - 9000]),
            "latest_ts": rng.choice([None, START_EPOCH - 600]),
        }
        total = (
            1000
            if n < 8
            else _maybe_inject_edge_case(
                rng, rng.choice([1000, 10000, 2**33]), [0, 99, 999], 0.2
            )
        )
        rows.append(
            make_baseline_row(subreddit, rate, total, hours_covered=hours, **time_range)
        )
    return rows


def _generate_window_counters(rng: random.Random) -> list[dict]:
    return [
        {
            "subreddit": subreddit,
            "window_start": START_EPOCH + offset,
            "comment_count": rng.choice([0, 1, 1, 2, 2, 4, 2**60]),
            "expiry_time": START_EPOCH + 17 + rng.choice([-1, 0, 1, 3600]),
        }
        for subreddit in (*SUBREDDITS, " hot", "", "new")
        for offset in (-3900, -600, -300, 0, 300)
    ]


def _generate_user_events(rng: random.Random) -> list[dict]:
    def generate_row(event_id: int) -> dict:
        event_time = instant(
            START_EPOCH - 86400 * 9 + 1000 * event_id + rng.random()
        ).replace(tzinfo=None)
        user_id = _maybe_inject_edge_case(rng, rng.randrange(6), [None])
        return {
            "event_id": event_id,
            "ts": _maybe_inject_edge_case(rng, event_time, [None]),
            "user_id": user_id,
        }

    # The split between historical and live data falls within these duplicates.
    duplicates = [
        {"event_id": 780, "ts": datetime(2024, 3, 10, 2, 30), "user_id": 1}
    ] * 400
    return [generate_row(rng.randrange(850)) for _ in range(900)] + duplicates
