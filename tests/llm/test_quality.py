import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import ceil, col, floor, lit, rand, when

from groundswell.llm import quality
from groundswell.llm.binomial import binomial_cdf
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text, table
from tests.support.compare import assert_same_rows


def test_computes_edge_case_metrics_and_applies_only_base_rules_without_usable_labels(
    spark, odd_docs, odd_rows
):
    labels = table(
        spark,
        "labels",
        [{}, {"doc_id": 1}, {"doc_id": 8, "quality": 0}, {"doc_id": 8, "quality": 1}],
    )
    actual = quality.screen_documents(odd_docs, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    counts = (
        (row["doc_id"], *brute_force.compute_quality_counts(row["text"]))
        for row in odd_rows
    )
    assert_same_rows(actual, [(*row, not row[-1]) for row in counts])


def test_base_rule_boundary_values(spark):
    def make_numbered_words(count):
        return " ".join(map(str, range(count)))

    texts = [
        make_numbered_words(9),
        make_numbered_words(10),
        *(f"a b c d e {make_numbered_words(count)} a b c d e" for count in (39, 40)),
    ]
    actual = quality.compute_metrics(documents(spark, texts)).select(
        "n_words", "n_repeat_words", "base_failed"
    )
    assert_same_rows(
        actual, [(9, 0, True), (10, 0, False), (49, 10, True), (50, 10, False)]
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [
        (0, 0),
        (0, 1),
        (0, 300),
        (3, 10),
        (9, 10),
        (10, 10),
        (21, 900),
        (5, 2000),
        (40, 2000),
        (150, 9000),
    ]
    df = spark.createDataFrame(cases, "k long, n long").select(
        "*", binomial_cdf(col("k"), col("n"), 0.02)
    )
    for k, n, probability in df.collect():
        expected = Fraction(
            sum(math.comb(n, count) * 49 ** (n - count) for count in range(k + 1)),
            50**n,
        )
        assert probability == pytest.approx(float(expected), rel=1e-9)


def test_cutoffs_are_calibrated_per_stratum_and_require_enough_labels(spark):
    # With zero false rejections, 0.98 ** n <= 0.05 / (3 strata * 5 rules) first holds at n = 283.
    rng = random.Random(2)
    rows = [
        (lang, 1, generate_text(rng, 20))
        for lang, n_good in [("enough", 283), ("too few", 282)]
        for _ in range(n_good)
    ]
    rows += [(None, 1, generate_text(rng, 20, "abc#$")) for _ in range(300)]
    rows += [
        (lang, 0, generate_text(rng, 20, "abc#$"))
        for lang in ("enough", "too few")
        for _ in range(20)
    ]
    rows += [(None, 0, generate_text(rng, 20, "ABC#$")) for _ in range(20)]
    langs, quality_labels, texts = zip(*rows)
    labels = table(
        spark,
        "labels",
        [{"doc_id": n, "quality": label} for n, label in enumerate(quality_labels)] * 2,
    )

    screened = quality.screen_documents(
        documents(spark, texts, lang=langs), labels
    ).collect()
    outcomes = {
        (row.stratum, quality_labels[row.doc_id], row.kept, tuple(row.failed_rules[:1]))
        for row in screened
    }
    assert {outcome[:3] for outcome in outcomes} == {
        *((lang, 1, True) for lang in langs),
        *(("enough", 0, False), ("too few", 0, True), (None, 0, False)),
    }
    assert ("enough", 0, False, ("symbols",)) in outcomes and (
        None,
        0,
        False,
        ("capitals",),
    ) in outcomes


def test_false_rejection_bound_holds_for_all_strata_simultaneously(spark):
    # Symbol ratios are uniform up to 0.5 for good documents and up to 0.6 for bad ones.
    # Bad documents dominate, so only the false rejection bound constrains the cutoff.
    is_good = col("id") % 4 == 0
    df = spark.range(400_000).select(
        col("id").alias("doc_id"),
        floor(col("id") / 10_000).alias("stratum"),
        ceil(rand(4) * when(is_good, 500).otherwise(600)).alias("n_symbols"),
        *(lit(1000).alias(name) for name in ("word_chars", "n_lines", "n_words")),
        *(
            lit(0).alias(name)
            for name in ("n_capitals", "n_non_letters", "n_dup_lines", "n_repeat_words")
        ),
        lit(False).alias("base_failed"),
        is_good.cast("int").alias("quality"),
    )
    cutoffs = quality.calibrate_cutoffs(
        df.drop("quality"), df, max_false_rejection=0.1
    ).collect()
    true_rates = [1 - row.cutoff / 500 for row in cutoffs]
    assert (
        len(true_rates) == 40 and 0 < min(true_rates) and max(true_rates) <= 0.02 + 1e-9
    )


def test_joint_calibration_requires_fewer_labels(spark):
    # For X ~ Binomial(n, 0.1), P(X <= 4) first drops below 0.05 / 2 strata at n = 100.
    rng = random.Random(2)
    rows = [
        (lang, 1, generate_text(rng, 20))
        for lang, n_good in [("enough", 100), ("too few", 99)]
        for _ in range(n_good)
    ]
    rows += [
        (lang, 0, generate_text(rng, 20, "abc#$"))
        for lang in ("enough", "too few")
        for _ in range(20)
    ]
    langs, quality_labels, texts = zip(*rows)
    labels = table(
        spark,
        "labels",
        [{"doc_id": n, "quality": label} for n, label in enumerate(quality_labels)],
    )

    screened = quality.screen_documents(
        documents(spark, texts, lang=langs), labels, jointly=True
    ).collect()
    outcomes = {(row.stratum, quality_labels[row.doc_id], row.kept) for row in screened}
    assert outcomes == {
        ("enough", 1, True),
        ("enough", 0, False),
        ("too few", 1, True),
        ("too few", 0, True),
    }


def test_joint_calibration_bounds_total_false_rejection_rate_across_all_rules(spark):
    # The five ratios are independent, so the rules reject different good documents.
    is_good = col("id") % 10 == 0
    max_count = when(is_good, 500).otherwise(600)
    df = spark.range(200_000).select(
        col("id").alias("doc_id"),
        floor(col("id") / 10_000).alias("stratum"),
        *(
            ceil(rand(100 * n) * max_count).alias(numerator_col)
            for n, (numerator_col, _) in enumerate(quality.RULES.values())
        ),
        *(lit(1000).alias(name) for name in ("word_chars", "n_lines", "n_words")),
        lit(False).alias("base_failed"),
        is_good.cast("int").alias("quality"),
    )
    cutoffs = quality.calibrate_cutoffs(
        df.drop("quality"), df, max_false_rejection=0.1, jointly=True
    ).collect()
    true_rates = [
        1 - math.prod(row.cutoff / 500 for row in cutoffs if row.stratum == n)
        for n in range(20)
    ]
    assert (
        len(cutoffs) == 20 * len(quality.RULES)
        and 0.02 < min(true_rates)
        and max(true_rates) <= 0.1
    )
