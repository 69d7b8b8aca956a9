"""Strict fallback JSON parser with no size or depth limits, for the few payloads Spark's parser cannot handle."""

import json
import math
import re
import sys
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Serialize this module's code with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RESULT_SCHEMA = (
    "is_object BOOLEAN, has_key BOOLEAN, key STRING, has_time BOOLEAN, time BIGINT"
)
_ARROW_RESULT_TYPE = pa.struct(
    {
        "is_object": pa.bool_(),
        "has_key": pa.bool_(),
        "key": pa.string(),
        "has_time": pa.bool_(),
        "time": pa.int64(),
    }
)
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[\[\]{}])')


def parse_strict_json(payload: Column) -> Column:
    """Check that a payload is one JSON object and extract ``key`` (string) and ``time`` (long), null if invalid."""
    return arrow_udf(_parse_payloads, _RESULT_SCHEMA)(payload)


def _parse_payloads(payloads: pa.Array) -> pa.Array:
    return pa.array(
        [
            None if payload is None else _parse_payload(payload)
            for payload in payloads.to_pylist()
        ],
        _ARROW_RESULT_TYPE,
    )


def _parse_payload(payload: bytes) -> tuple:
    try:
        document = _parse_top_level(payload.decode())
    except ValueError:
        document = None
    if not isinstance(document, dict):
        return False, False, None, False, None
    key = document.get("subreddit")
    time = document.get("ingested_epoch")
    key = key.encode(errors="replace").decode() if isinstance(key, str) else None
    time = _floor_to_long(time.decode()) if isinstance(time, bytes) else None
    return True, "subreddit" in document, key, "ingested_epoch" in document, time


def _parse_top_level(text: str) -> object:
    """Parse JSON, keeping numbers as raw bytes. Each nested container is validated, then replaced with ``[]``."""
    parse = json.JSONDecoder(
        parse_int=str.encode, parse_float=str.encode, parse_constant=int
    ).decode
    tokens, bracket_stack = [], []
    for token in _STRING_OR_BRACKET.split(text):
        tokens.append(token)
        if token in ("[", "{"):
            bracket_stack.append(len(tokens) - 1)
        elif token in ("]", "}") and len(bracket_stack) > 1:
            start = bracket_stack.pop()
            parse("".join(tokens[start:]))
            tokens[start:] = ["[]"]
    return parse("".join(tokens)) if len(bracket_stack) <= 1 else None


def _floor_to_long(numeric_text: str) -> int | None:
    approximation = float(numeric_text)
    exact = Decimal(numeric_text) if 0 < abs(approximation) <= 2**63 else approximation
    return math.floor(exact) if -(2**63) <= exact < 2**63 else None
