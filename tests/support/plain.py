"""Row-by-row reference implementations in pure Python, used to verify the Spark results."""

import csv
import io
import math
import re
from collections import Counter

from groundswell.schemas import COMMENT_FIELDS
from tests.support.compare import read_stored_rows


def parse_csv_rows(content: bytes) -> list[list[str]]:
    """Parse CSV bytes into a header row followed by data rows, skipping blank lines."""
    csv.field_size_limit(20_000_000)
    buffer = io.StringIO(content.decode("utf-8-sig", "replace"), newline="")
    return [record for record in csv.reader(buffer) if record] or [[]]


def parse_csv_records(content: bytes, columns=COMMENT_FIELDS) -> list[dict]:
    header, *records = parse_csv_rows(content)
    return [
        {column: dict(zip(header, r)).get(column) or None for column in columns}
        for r in records
    ]


def read_uploaded_records(data_dir: str) -> list[dict]:
    files = sorted(
        read_stored_rows(data_dir, "comment_files"), key=lambda file: file["file_id"]
    )
    return [
        {"file_id": file["file_id"], **r}
        for file in files
        for r in parse_csv_records(file["content"])
    ]


def parse_live_number(text: str | None) -> float:
    """Parse a number using the live layer's rules. Return 0 for null or empty input and NaN for invalid input."""
    try:
        return float(text or 0) if (text or "").strip().isascii() else math.nan
    except ValueError:
        return math.nan


def parse_batch_epoch(text: str | None) -> int | None:
    """Parse epoch seconds using the batch layer's rules."""
    match = re.fullmatch(r"\s*([+-]?\d+)(\.\d*)?\s*", text or "", re.ASCII)
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def is_known_author(author: str | None) -> bool:
    return author not in (None, "", "unknown", "[deleted]")


def compute_hourly_counts(data_dir: str) -> Counter:
    parsed_rows = (
        (r["subreddit"], parse_batch_epoch(r["created_utc"]))
        for r in read_stored_rows(data_dir, "raw_comments")
    )
    return Counter(
        (subreddit, epoch // 3600 * 3600)
        for subreddit, epoch in parsed_rows
        if subreddit and epoch and epoch > 0
    )


def events(data_dir: str) -> list[dict]:
    """Return valid events in arrival order, each with a ``cell`` key of (subreddit, window start)."""
    rows = sorted(
        read_stored_rows(data_dir, "live_events"), key=lambda row: row["seq_no"]
    )
    valid_rows = (
        row for row in rows if row["subreddit"] and row["ingested_epoch"] is not None
    )
    return [
        row | {"cell": (row["subreddit"], row["ingested_epoch"] // 300 * 300)}
        for row in valid_rows
    ]


def compute_cell_counts(data_dir: str) -> Counter:
    return Counter(row["cell"] for row in events(data_dir))


def read_positive_baseline_rates(
    data_dir: str, min_support: float = 1000
) -> dict[str, float]:
    return {
        row["subreddit"]: row["avg_comments_per_hour"]
        for row in read_stored_rows(data_dir, "stored_baseline")
        if row["total_comments"] >= min_support
        and (row["avg_comments_per_hour"] or 0) > 0
    }


def trending_cells(data_dir: str) -> set[tuple[str, int]]:
    rates = read_positive_baseline_rates(data_dir)
    return {
        cell
        for cell, n in compute_cell_counts(data_dir).items()
        if n * 12 / rates.get(cell[0], math.inf) >= 2
    }


def find_connected_components(nodes, edges) -> list[set]:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        smaller, larger = sorted(
            (component_by_node[left], component_by_node[right]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )
