"""Aggregates with deterministic tie-breaking, so results do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when


def argmax(label: str, value: str | Column) -> Column:
    """Return the ``label`` with the largest non-null ``value``, breaking ties by the smallest label."""
    value = col(value) if isinstance(value, str) else value
    return F.min(when(value.isNotNull(), struct(-value, label)))[label]
