"""Quality filters with a statistical bound on false rejections, using only built-in Spark functions.

Each rule rejects documents in which a ratio, such as the symbol ratio, exceeds a cutoff. Cutoffs are
calibrated per stratum on a labelled holdout set using "Learn then Test" (Angelopoulos et al., 2021):

1. Each cutoff on a fixed grid defines a null hypothesis: "its false rejection rate exceeds this rule's share
   of the allowed rate". The p-value is the exact binomial tail for the number of good documents rejected.
2. Hypotheses along a grid are nested and use fixed-sequence testing, which needs no correction. A
   Bonferroni correction is applied across rules and strata.
3. Every cutoff that passes satisfies the bound, so the one that best separates bad from good documents is used.

If only the combined rate matters, the rules can be tested jointly, which needs about a third of the labels.
Cutoffs that each reject at most ``k`` good documents exclude at most ``k + 1`` statistically
equivalent blocks per rule (Wald, 1943; Tukey, 1947). The probability that those blocks cover more than the
allowed rate is also an exact binomial tail, regardless of dependence between rules, so the correction
is only needed across strata.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    length,
    lit,
    map_from_entries,
    max_by,
    regexp_count,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from groundswell.llm.binomial import binomial_cdf
from groundswell.llm.corpus import (
    SPACES,
    WORD,
    get_consistent_labels,
    evaluate_once,
    or_empty,
    settle,
    words,
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

# Ratios are rounded up to a grid with this many steps, which are the candidate cutoffs.
GRID_STEPS = 1000

# Maps each rule to the (numerator, denominator) columns of the ratio it limits.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def screen_documents(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.1,
    confidence: float = 0.95,
    jointly: bool = False,
) -> DataFrame:
    """Compute metrics for all documents, calibrate on those with a ``quality`` label, and run :func:`apply_cutoffs`.

    Reads only ``doc_id``, ``text`` and ``stratum_col``. Null text is treated as empty and fails the base rules,
    null strata form their own group, null ids are unlabelled, and duplicate rows all get the same result.
    """
    metrics = settle(compute_metrics(docs, stratum_col))
    return apply_cutoffs(
        metrics,
        calibrate_cutoffs(metrics, labels, max_false_rejection, confidence, jointly),
    )


def compute_metrics(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Compute counts over each full text. ``base_failed`` flags too few words or too many repeated words."""
    text = col("text")
    tokenized = docs.select(
        "doc_id", col(stratum_col).alias("stratum"), or_empty("text").alias("text")
    ).withColumns(
        {
            "words": words(text),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    counts = {
        "n_words": array_size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": array_size("lines") - array_size(array_distinct("lines")),
        "n_repeat_words": evaluate_once(col("words"), _count_repeated_words),
        "n_lines": array_size("lines"),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(rf"[^\p{{L}}\p{{M}}{SPACES}]")),
    }
    metrics = tokenized.select(
        "doc_id",
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.1,
    confidence: float = 0.95,
    jointly: bool = False,
) -> DataFrame:
    """Return the ``cutoff``, in grid steps, for each ``stratum`` and ``rule``, with its test statistics.

    If the labelled documents are a random sample of their strata, then with probability ``confidence``
    the cutoffs together reject at most ``max_false_rejection`` of the good documents that pass the base
    rules, in all strata simultaneously. Unless tested ``jointly``, each rule is also limited to an equal share
    of that rate. A rule gets no cutoff if there are too few labels to establish the bound, or if it would
    reject no more bad documents than good ones. Duplicate rows are counted once.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "the false rejection rate and the confidence must lie between 0 and 1"
        )
    holdout = (
        metrics.filter(~col("base_failed"))
        .join(get_consistent_labels(labels, "quality"), "doc_id")
        .distinct()
    )
    histogram = settle(
        holdout.select("stratum", "label", inline(_rule_grid_steps()))
        .groupBy("stratum", "rule", "step")
        .agg(
            count_if(col("label") == 1).alias("good"),
            count_if(col("label") == 0).alias("bad"),
        )
    )
    rules_per_test, tests_per_stratum = (len(RULES), 1) if jointly else (1, len(RULES))
    alpha = (1 - confidence) / max(
        histogram.select("stratum").distinct().count() * tests_per_stratum, 1
    )

    rule_window = Window.partitionBy("stratum", "rule")
    descending_window = rule_window.orderBy(desc("step"))
    higher_steps_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    # All cutoffs between two observed steps reject the same documents; use the midpoint for a margin on both sides.
    candidates = histogram.select(
        "stratum",
        "rule",
        floor((col("step") + lag("step").over(descending_window)) / 2).alias("cutoff"),
        F.sum("good").over(rule_window).alias("n_good"),
        F.sum("good").over(higher_steps_window).alias("good_rejected"),
        F.sum("bad").over(higher_steps_window).alias("bad_rejected"),
    )
    gain = col("bad_rejected") - col("good_rejected")
    n_errors = rules_per_test * (col("good_rejected") + 1) - 1
    max_rate = max_false_rejection / tests_per_stratum
    # Error counts above the binomial mean are not significant, so skip their long CDF sums.
    p_value = when(
        n_errors <= max_rate * col("n_good"),
        binomial_cdf(n_errors, col("n_good"), max_rate),
    )
    # P-values increase monotonically along a grid, so filtering on alpha is equivalent to fixed-sequence testing.
    valid_cutoffs = (
        candidates.filter(gain > 0)
        .withColumn("p_value", p_value)
        .filter(col("p_value") <= alpha)
    )
    best = max_by(struct("*"), struct(gain, "cutoff")).alias("best")
    return settle(valid_cutoffs.groupBy("stratum", "rule").agg(best).select("best.*"))


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add the ``failed_rules`` and ``kept`` columns. A ratio equal to its cutoff passes."""
    stratum_cutoffs = cutoffs.groupBy(col("stratum").alias("calibrated")).agg(
        map_from_entries(collect_list(struct("rule", "cutoff"))).alias("cutoffs")
    )
    joined = metrics.join(
        stratum_cutoffs, col("stratum").eqNullSafe(col("calibrated")), "left"
    )
    failed_rules = F.filter(
        _rule_grid_steps(), lambda x: x["step"] > try_element_at("cutoffs", x["rule"])
    )["rule"]
    passes_all_rules = ~col("base_failed") & (array_size(failed_rules) == 0)
    return joined.select(
        *metrics.columns,
        passes_all_rules.alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def _rule_grid_steps() -> Column:
    """Return an array of (rule, step) structs, with each rule's ratio rounded up to a grid step."""

    def to_grid_step(numerator: str, denominator: str) -> Column:
        return ceil(GRID_STEPS * col(numerator) / greatest(denominator, lit(1))).alias(
            "step"
        )

    return array(
        *(
            struct(lit(rule).alias("rule"), to_grid_step(*columns))
            for rule, columns in RULES.items()
        )
    )


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by a sliding window (n-gram) that occurs more than once."""
    n_windows = array_size(all_words) - WINDOW_WORDS + 1
    starts = sequence(lit(1), n_windows)

    def get_window(start: Column) -> Column:
        return F.slice(all_words, start, WINDOW_WORDS)

    def build_window_struct(start: Column) -> Column:
        return struct(
            array_join(get_window(start), " ").alias("window"), start.alias("start")
        )

    # Fast path: hashes rule out duplicates in most texts. The rest fall back to comparing the actual words.
    n_distinct_hashes = array_size(
        array_distinct(transform(starts, lambda start: xxhash64(get_window(start))))
    )
    duplicate_starts = evaluate_once(
        sort_array(transform(starts, build_window_struct)), _duplicate_window_starts
    )
    return (
        when(n_windows < 2, 0)
        .when(n_distinct_hashes == n_windows, 0)
        .otherwise(evaluate_once(sort_array(duplicate_starts), _count_covered_words))
    )


def _duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            get(windows, i - 1)["window"], get(windows, i + 1)["window"]
        )

    return F.filter(windows, is_duplicate)["start"]


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
