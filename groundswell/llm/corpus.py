"""Shared helpers for corpus operators: document keys, word splitting and materializing intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)

from groundswell.session import session_settings
from groundswell.sources.tables import repartition_if_small, table_path
from groundswell.sources.workspace import materialize, materialized

SPACES = r"\x20\x09-\x0D"
WORD = rf"[^{SPACES}]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ID_COLUMNS = {"documents": "doc_id", "pages": "page_id"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning small text tables to use all cores."""
    df = spark.read.parquet(table_path(data_dir, name))
    return repartition_if_small(df, _ID_COLUMNS[name]) if name in _ID_COLUMNS else df


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files.

    The result survives executor loss, and a job only needs enough disk space for its largest step.
    """
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


@contextmanager
def settled(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`settle`, for a large table that is needed only within a ``with`` block."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF), materialized(
        rows
    ) as materialized_df:
        yield materialized_df


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for every array element."""
    return transform(array(value), func)[0]


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return or_empty(text).cast("binary")


def words(text: Column | str) -> Column:
    """Split the text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(or_empty(text), lit(WORD), 0)


def word_count(text: Column | str) -> Column:
    """Return the number of :func:`words` in the text."""
    return array_size(words(text)).cast("long")


def document_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Build a non-null composite key for identifying and sorting documents.

    Keys sort by ascending id, nulls last. Different texts with the same id are distinct documents,
    ordered by text hash. Rows with the same id and text share a key.
    """
    return struct(
        isnull(doc_id).alias("unnamed"),
        coalesce(col(doc_id).cast("long"), lit(0)).alias("id"),
        xxhash64(text).alias("text_hash"),
    )


def doc_id_from_key(key: str) -> Column:
    """Extract the document id from a :func:`document_key` column."""
    return when(~col(f"{key}.unnamed"), col(f"{key}.id"))


def get_consistent_labels(labels: DataFrame, label: str) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, ignoring other values and dropping documents with conflicting labels."""
    valid_labels = labels.select("doc_id", col(label).alias("label")).filter(
        col("label").isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter(col("label") == col("highest")).drop("highest")
