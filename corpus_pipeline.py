"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but the
last preserve the input schema and keep ``n_chars`` in sync with the text. See each operator for its
edge cases; a document with no words passes the filters and is dropped by the mixing stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, length, lit

from groundswell.llm import bpe, jaccard, mixing, repeats
from groundswell.llm.corpus import read_table, settle
from groundswell.llm.queries import MIX_CONFIG, TOKENIZER_FILE, toxicity_model
from groundswell.llm.vocabulary import Vocabulary
from groundswell.sources.tables import repartition_if_small


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled data in ``data_dir``."""
    return toxicity_model(spark, data_dir).reject_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return jaccard.deduplicate_by_similarity(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated passages of 100 bytes or more, keeping the first occurrence."""
    return _recompute_n_chars(repeats.remove_repeats(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of words."""
    return _recompute_n_chars(mixing.mix(docs, MIX_CONFIG))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` and flag whether they decode back to the original text."""
    vocabulary = Vocabulary.load(TOKENIZER_FILE)
    texts = repartition_if_small(docs, "doc_id").select(
        "doc_id", "lang", "source", "text"
    )
    return texts.withColumn("token_ids", bpe.encode("text", vocabulary)).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        array_size("token_ids").cast("long").alias("n_tokens"),
        (bpe.decode("token_ids", vocabulary) == coalesce("text", lit(""))).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, writing each stage's output to the shared directory."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
