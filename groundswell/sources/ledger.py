"""Idempotent merges, backed by a ledger of applied input IDs.

Merges add to stored totals, so reapplying an input would double-count it. Each merged table therefore
stores a ledger of IDs in a subfolder that Parquet readers ignore. Each ledger row is a bitmap of which
of 64 consecutive IDs were applied. The data and ledger are staged together and published in a single
rename, so neither is ever visible without the other.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, call_function, col, lit, pmod, shiftright

from groundswell.sources import storage
from groundswell.sources.tables import empty_table

_LEDGER_SCHEMA = "id_block BIGINT, id_bits BIGINT"


def merge_idempotently(
    inputs: DataFrame,
    id_column: str,
    merge_fn: Callable[[DataFrame], DataFrame],
    source: str,
    target: str,
) -> DataFrame:
    """Run ``merge_fn`` on inputs not yet applied to ``source``, write the result to ``target`` and read it back.

    ``source`` is never modified, so a failed merge is safe to retry. Only ledger rows within the
    input ID range are joined or shuffled; the rest are copied unchanged.
    """
    spark = inputs.sparkSession
    storage.require_disjoint_paths(spark, source, target)
    block = shiftright(id_column, 6)
    mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(id_column, lit(64)).cast("int")
    )

    ledger = _read_ledger(spark, source)
    in_range = out_of_range = empty_table(spark, _LEDGER_SCHEMA)
    if ledger is not None:
        min_block, max_block = inputs.agg(F.min(block), F.max(block)).first()
        is_in_range = col("id_block").between(min_block or 0, max_block or 0)
        in_range = ledger.filter(is_in_range)
        out_of_range = ledger.filter(~is_in_range)
        is_applied = (block == col("id_block")) & (mask.bitwiseAND(col("id_bits")) != 0)
        inputs = inputs.join(in_range, is_applied, "left_anti")

    bitmaps = (
        in_range.union(inputs.select(block, mask))
        .groupBy("id_block")
        .agg(bit_or("id_bits").alias("id_bits"))
    )
    return _publish(merge_fn(inputs), bitmaps.union(out_of_range), target)


def rewrite_table(df: DataFrame, source: str, target: str) -> DataFrame:
    """Write ``df`` to ``target`` with the ledger from ``source`` and read it back.

    ``df`` must cover the same inputs as the ``source`` table.
    """
    storage.require_disjoint_paths(df.sparkSession, source, target)
    return _publish(df, _read_ledger(df.sparkSession, source), target)


def _ledger_path(table_path: str) -> str:
    return storage.join_path(table_path, storage.LEDGER_FOLDER, "ids")


def _read_ledger(spark: SparkSession, table_path: str) -> DataFrame | None:
    path = _ledger_path(table_path)
    return (
        spark.read.schema(_LEDGER_SCHEMA).parquet(path)
        if storage.exists(spark, path)
        else None
    )


def _publish(df: DataFrame, ledger: DataFrame | None, target: str) -> DataFrame:
    """Stage and publish the data and ledger, backing up any existing table as ``<target>.replaced-...``."""
    spark = df.sparkSession
    base = target.rstrip("/")
    attempt_id = uuid.uuid4().hex
    storage.require_replaceable(spark, target)
    staging = storage.ManagedFolder(spark, f"{base}.draft-{attempt_id}")
    backup_path = f"{base}.replaced-{attempt_id}"
    try:
        df.write.mode("append").parquet(staging.path)
        if ledger is not None:
            ledger.sortWithinPartitions("id_block").write.parquet(
                _ledger_path(staging.path)
            )
        if storage.exists(spark, target):
            storage.rename(spark, target, backup_path)
        staging.move(target)
    except Exception:
        staging.remove()
        if storage.exists(spark, backup_path):
            storage.rename(spark, backup_path, target)
        raise
    return spark.read.schema(df.schema).parquet(target)
