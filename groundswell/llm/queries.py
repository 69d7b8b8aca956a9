"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
)

from groundswell.llm import (
    bpe,
    jaccard,
    language,
    mixing,
    quality,
    repeats,
    search,
    toxicity,
    warc,
    warc_files,
)
from groundswell.llm.corpus import read_table, encode_utf8
from groundswell.llm.token_counts import token_count
from groundswell.llm.vocabulary import Vocabulary
from groundswell.sources.storage import join_path
from groundswell.sources.workspace import scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
QUERY_STRIDE = 50
MIX_CONFIG = mixing.MixConfig(
    mixing.cycled_weights([5, 2, 1]), volume=1.0, max_epochs=3
)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and its language's cutoffs."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    screened = quality.screen_documents(docs, labels, jointly=True)
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return screened.select("doc_id", *metric_cols, "base_failed", "kept")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding, ranked by inner product after quantization."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", search.quantize("embedding").alias("vector")
    )
    return search.top_k(vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, with round-robin source weights 5, 2, 1 and at most 3 epochs."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG).drop(
        "source"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context length."""
    counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        _n_bytes(),
        token_count("text", Vocabulary.load(TOKENIZER_FILE)).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a digest of the remainder."""
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return repeats.find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        array_size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the labels of the 20% holdout set."""
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        toxicity_model(spark, data_dir).score("text").alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the labels in ``data_dir``, excluding the 20% holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE)
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", bpe.encode("text", vocabulary).alias("ids")
    )
    return encoded.select(
        "doc_id",
        array_size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, with duplicate payloads as revisit records, then read and index them."""
    records = warc.build_page_records(read_table(spark, data_dir, "pages"))
    archives = warc_files.write_archives(
        records, join_path(scratch_folder(spark, "warc"), "archives"), in_order=True
    )
    index = warc.build_record_index(warc_files.read_archives(archives))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with context trees trained without the 25% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    model = language.train(docs.filter(~is_held_out))
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.identify("text").alias("found")
    )
    return predictions.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 on 5-word shingles."""
    return jaccard.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _n_bytes() -> Column:
    return octet_length(encode_utf8("text")).cast("long").alias("n_bytes")
