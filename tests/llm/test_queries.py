"""Tests for the queries and the pipeline with production settings, on sample and empty tables."""

import base64
import hashlib
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from groundswell.llm import corpus, queries, queries_sql
from tests.llm import brute_force, corpora
from tests.support.compare import assert_same_rows, run_sql, read_stored_rows


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def sample(sample_dir) -> list[dict]:
    return read_stored_rows(sample_dir, "documents")


def test_nearest_vectors_match_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.nearest_vectors(spark, sample_dir),
        run_sql(queries_sql.NEAREST_VECTORS, sample_dir),
    )


def test_tokens_match_reference_tokenizer(spark, sample_dir, sample, library):
    encodings = library.encode_batch(
        [row["text"] for row in sample], add_special_tokens=False
    )
    rows = [
        (row["doc_id"], row["text"].encode(), encoding.ids)
        for row, encoding in zip(sample, encodings)
    ]
    counts = [
        (doc_id, len(data), len(ids), len(ids) > 512) for doc_id, data, ids in rows
    ]
    digests = [
        (doc_id, len(ids), sha256(",".join(map(str, ids)).encode()), sha256(data))
        for doc_id, data, ids in rows
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), counts)
    assert_same_rows(queries.token_round_trip(spark, sample_dir), digests)


def test_repeated_passages_match_brute_force(spark, sample_dir, sample):
    expected = []
    for (doc_id, text), spans in brute_force.find_duplicate_spans(sample, 100).items():
        n_bytes = len(text.encode())
        deduplicated = b"".join(brute_force.remove_spans(text, spans))
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduplicated),
                len(spans),
                sha256(deduplicated),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_near_duplicates_match_brute_force(spark, sample_dir, sample):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir),
        brute_force.near_duplicate_groups(sample),
    )


def test_archive_round_trip_preserves_all_pages(spark, sample_dir):
    first_id_by_payload, expected = {}, []
    for page_id, payload in sorted(
        (row["page_id"], row["html"].encode())
        for row in read_stored_rows(sample_dir, "pages")
    ):
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
        first_id_by_payload.setdefault(payload, page_id)
    assert_same_rows(queries.archive_round_trip(spark, sample_dir), expected)


def test_quality_cutoffs_have_low_false_rejection_and_acceptance_rates(
    spark, large_sample_dir
):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_stored_rows(large_sample_dir, "labels")
    }
    verdicts = (
        queries.quality_verdicts(spark, large_sample_dir)
        .where("NOT base_failed")
        .collect()
    )
    confusion_matrix = Counter((labels.get(row.doc_id), row.kept) for row in verdicts)
    assert (
        confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
    )


def test_quality_cutoffs_calibrate_on_small_label_set(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(sample_dir, "labels")
    }
    rejected = (
        queries.quality_verdicts(spark, sample_dir)
        .where("NOT base_failed AND NOT kept")
        .collect()
    )
    rejected_by_label = Counter(labels.get(row.doc_id) for row in rejected)
    assert rejected_by_label[0] > 5 * rejected_by_label[1]


def test_detects_toxicity_in_held_out_documents(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_stored_rows(large_sample_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, large_sample_dir).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 0] < 0.25 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
    )


def test_detects_language_of_held_out_documents(spark, sample_dir, sample):
    expected = {
        row["doc_id"]: row["lang"]
        for row in sample
        if assign_fold(row["doc_id"], 4) == 2
    }
    actual = {
        row.doc_id: row.lang_pred
        for row in queries.languages(spark, sample_dir).collect()
        if row.held_out
    }
    assert actual.keys() == expected.keys() and len(
        actual.items() & expected.items()
    ) >= 0.99 * len(expected)


def test_held_out_rows_do_not_leak_into_training(spark, tmp_path):
    ids = [
        n for n in range(2000) if (assign_fold(n, 5) == 0) == (assign_fold(n, 4) == 2)
    ]
    is_held_out = {n: assign_fold(n, 5) == 0 for n in ids}
    docs = [
        {
            "doc_id": n,
            "text": "hidden" if is_held_out[n] else "seen",
            "lang": "xx" if is_held_out[n] else "aa",
        }
        for n in ids
    ]
    labels = [{"doc_id": n, "toxic": int(is_held_out[n])} for n in ids]
    data_dir = corpora.write_tables(tmp_path, documents=docs, labels=labels)
    assert {
        row.predicted for row in queries.toxicity_scores(spark, data_dir).collect()
    } == {0}
    assert {row.lang_pred for row in queries.languages(spark, data_dir).collect()} == {
        "aa"
    }


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.source_mix])
def test_quality_and_mixing_plans_have_no_python_operators(
    spark, sample_dir, monkeypatch, query
):
    captured_dfs, materialize = [], corpus.materialize
    monkeypatch.setattr(
        corpus, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    captured_dfs.append(query(spark, sample_dir))
    plans = "".join(
        df._jdf.queryExecution().sparkPlan().toString() for df in captured_dfs
    )
    assert len(captured_dfs) > 1 and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", plans
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = corpora.write_tables(tmp_path)
    all_queries = [
        *(
            corpus_pipeline.run,
            queries.near_duplicates,
            queries.repeated_passages,
            queries.quality_verdicts,
        ),
        *(
            queries.nearest_vectors,
            queries.source_mix,
            queries.token_counts,
            queries.toxicity_scores,
        ),
        *(queries.token_round_trip, queries.archive_round_trip, queries.languages),
    ]
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(
                lambda query: query(spark.newSession(), data_dir).collect(), all_queries
            )
        )


def test_pipeline_applies_every_stage(spark, tmp_path, odd_rows, library):
    # Inject synthetic documents: toxic text, a near-duplicate, and a passage shared by two different texts.
    base_texts = [
        row["text"]
        for row in odd_rows
        if 60 < len(brute_force.words(row["text"])) < 80 and row["doc_id"]
    ]
    injected_texts = {
        9000: f"{base_texts[0]} again",
        9001: f"{'fresh words ' * 4}{base_texts[1][:150]}|{' '.join('abcdefghijklmnop')}",
    }
    injected_texts |= {9100 + n: f"you wretched idiot {n}" for n in range(20)}
    docs = odd_rows + [
        {"doc_id": n, "text": text, "source": "planted"}
        for n, text in injected_texts.items()
    ]
    labels = [
        {"doc_id": row["doc_id"], "toxic": int((row["doc_id"] or 0) >= 9100)}
        for row in docs
    ]
    data_dir = corpora.write_tables(tmp_path, documents=docs, labels=labels)

    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in rows
    )
    retained_docs = [
        (row.doc_id, library.decode(row.token_ids))
        for row in rows
        if row.source == "planted"
    ]
    assert (
        retained_docs
        == [(9001, injected_texts[9001].replace(base_texts[1][:150], ""))] * 3
    )
