"""Weighted source mixing with exact word budgets, using only built-in Spark functions.

Each document is hashed to a random sort key. A source is sampled in key order, for as many full
epochs as fit in its budget plus a partial epoch that ends at the exact word. That cutoff is found with
a distributed prefix sum: each source's keys are bucketed into equal-width ranges, each range is
sorted and summed independently, and only the range totals are accumulated across tasks.

Edge cases: null text has zero words, null sources and ids are treated as regular values, and duplicate
rows are counted individually. A source without a positive weight gets no budget. Results depend only on
the seed and the input rows, not on row order or partitioning.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    split,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from groundswell.llm.corpus import SPACES, WORD, settle, word_count
from groundswell.operators.ordering import with_rank

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightingFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The total budget is ``volume`` times the corpus word count, allocated to sources by weight. Each source
    is capped at ``max_epochs`` times its own word count; any excess is redistributed to the others by weight.
    """

    weighting: WeightingFn
    volume: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    range_rows: int = 2_000

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs < 1 or self.range_rows < 1:
            raise ValueError(
                "the volume must not be negative, and epochs and range rows must be positive"
            )


def named_weights(weights: Mapping[str | None, float]) -> WeightingFn:
    """Assign weights by source name, defaulting to 0."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def cycled_weights(weights: Sequence[float]) -> WeightingFn:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        index = ((col("place") - 1) % len(weights)).cast("int")
        ranked = with_rank(sources, [asc_nulls_last("source")], "place")
        return ranked.withColumn(
            "weight", get(lit([float(weight) for weight in weights]), index)
        ).drop("place")

    return add_weights


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of words to sample from each row.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, and
    ``taken``: the words sampled across all epochs. Per source, ``taken`` sums to the rounded target.
    """
    partial_words = greatest(least(col("remainder") - col("offset"), "size"), lit(0))
    taken = (col("epochs") * col("size") + partial_words).alias("taken")
    return _assign_offsets(docs, config).select(
        "doc_id", "source", "size", "source_size", "target", taken
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the mixed dataset, emitting each row with all its columns once per epoch that samples it.

    In each source, the document that exhausts the budget is truncated at a word boundary. Rows without
    words are dropped. The text needs no shuffle, since each row is only compared with its source's cutoff key.
    """
    cutoff = struct(
        col("key").alias("last_key"),
        (col("remainder") - col("offset")).alias("words_left"),
    )
    source_cutoffs = (
        _assign_offsets(docs, config)
        .groupBy("source", "epochs")
        .agg(F.max(when(col("offset") < col("remainder"), cutoff)).alias("cut"))
        .select("source", "epochs", "cut.*")
    )
    rows = docs.filter(col("text").rlike(WORD)).select(
        struct("*").alias("row"), "source", _random_key(config)
    )
    rows = _join_by_source(rows, settle(source_cutoffs))

    n_copies = col("epochs") + when(col("key") < col("last_key"), 1).otherwise(0)
    full_docs = rows.select(inline(array_repeat("row", n_copies.cast("int"))))

    last = rows.filter(col("key") == col("last_key")).withColumn(
        "size", word_count("row.text")
    )
    last = last.withColumn(
        "words_left",
        col("words_left") - _exclusive_prefix_sum("size", ["source"], ["size"]),
    )
    truncated = col("row").withField(
        "text", _truncate_to_words(col("row.text"), col("words_left"))
    )
    row = when(col("words_left") < col("size"), truncated).otherwise(col("row"))
    return full_docs.union(
        last.filter(col("words_left") > 0).select(row.alias("row")).select("row.*")
    )


def _assign_offsets(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each row's word ``offset`` within one epoch of its source, and attach the source's budget."""
    doc_sizes = settle(
        docs.select(
            "doc_id", "source", _random_key(config), word_count("text").alias("size")
        )
    )
    budgets = _compute_budgets(doc_sizes, config)
    normalized_key = shiftright("key", 11) / float(1 << 52)
    bucketed = _join_by_source(doc_sizes, budgets).withColumn(
        "range", floor(normalized_key * col("n_ranges"))
    )
    starts = (
        bucketed.groupBy("source", "range")
        .agg(F.sum("size").alias("words"))
        .select(
            "source",
            "range",
            _exclusive_prefix_sum("words", ["source"], ["range"]).alias("range_start"),
        )
    )
    df = bucketed.withColumn(
        "within",
        _exclusive_prefix_sum("size", ["source", "range"], ["key", "size", "doc_id"]),
    )
    return _join_by_source(df, settle(starts), "range").withColumn(
        "offset", col("range_start") + col("within")
    )


def _compute_budgets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count, split into full ``epochs`` and a ``remainder``."""
    # Cap at sqrt(rows); beyond that, one task would sum more range totals than there are rows to sort per range.
    n_ranges = ceil(least(count("*") / config.range_rows, sqrt(count("*")))).alias(
        "n_ranges"
    )
    sources = config.weighting(
        settle(
            doc_sizes.groupBy("source").agg(
                F.sum("size").alias("source_size"), n_ranges
            )
        )
    )
    sources = sources.withColumns(
        {
            "weight": greatest("weight", lit(0.0)),
            "ceiling": config.max_epochs * col("source_size"),
        }
    )
    target = least(
        col("ceiling").cast("double"),
        _solve_words_per_weight(sources, config.volume) * col("weight"),
    )
    budget = F.round(target).cast("long")
    epoch_size = greatest("source_size", lit(1))
    columns = {
        "target": target,
        "epochs": call_function("div", budget, epoch_size),
        "remainder": budget % epoch_size,
    }
    return settle(
        sources.withColumns(columns).select(
            "source", "source_size", "n_ranges", *columns
        )
    )


def _solve_words_per_weight(sources: DataFrame, volume: float) -> float:
    """Solve for the words per unit of weight by water-filling, iterating until no more sources hit their cap."""
    rate = 0.0
    while True:
        is_capped = rate * col("weight") > col("ceiling")
        remaining_budget = volume * F.sum("source_size") - F.sum(
            when(is_capped, col("ceiling")).otherwise(0)
        )
        next_rate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate


def _random_key(config: MixConfig) -> Column:
    return shiftrightunsigned(xxhash64(lit(config.seed), "doc_id", "text"), 1).alias(
        "key"
    )


def _exclusive_prefix_sum(
    value_col: str, keys: list[str], order_by: list[str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - col(value_col)


def _join_by_source(df: DataFrame, lookup: DataFrame, *extra_keys: str) -> DataFrame:
    aliases = {key: f"matched_{key}" for key in ("source", *extra_keys)}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions).drop(
        *aliases.values()
    )


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    word_end_pattern = rf"(?<=[^{SPACES}])(?=[{SPACES}])"
    return array_join(
        F.slice(split(text, word_end_pattern), 1, n_words.cast("int")), ""
    )
