"""Ingestion queries that land, split, validate and publish raw comment exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from groundswell import schemas
from groundswell.analysis import quality
from groundswell.jobs import ingest
from groundswell.operators import events, landing, split
from groundswell.operators.messages import from_messages
from groundswell.sources.csv_files import read_records
from groundswell.sources.csv_tables import read_csv_table
from groundswell.sources.queue import MessageQueue
from groundswell.sources.tables import load_table, stream_table, table_path
from groundswell.sources.workspace import scratch_folder
from groundswell.streaming import producer
from groundswell.streaming.runner import run_until_termination


def land_comment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all records from the uploaded CSV files into one table, numbered in upload order."""
    uploads_path = table_path(data_dir, "comment_files")
    output_path = scratch_folder(spark, "landed")
    return ingest.land_exports(spark, uploads_path, output_path, uploads_table=True)


def split_history_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the export into history and live CSV tables and read them back, tagged with ``portion``."""
    output_paths = {
        portion: scratch_folder(spark, portion) for portion in ("history", "live")
    }
    export_path = table_path(data_dir, "raw_comments")
    ingest.split_export(
        spark, export_path, output_paths["history"], output_paths["live"]
    )

    schema = spark.read.parquet(export_path).schema
    history, live = (
        read_csv_table(spark, path, schema).withColumn("portion", lit(portion))
        for portion, path in output_paths.items()
    )
    return history.union(live).select(
        "row_no", "portion", *schemas.COMMENT_FIELDS, "comment_id"
    )


def split_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the uploaded files into history and live CSV tables and read back their records."""
    output_paths = {
        portion: scratch_folder(spark, portion) for portion in ("history", "live")
    }
    ingest.split_csv_export(
        spark,
        table_path(data_dir, "comment_files"),
        *output_paths.values(),
        uploads_table=True,
    )

    def read_split(portion: str) -> DataFrame:
        records = read_records(spark, output_paths[portion]).withColumn(
            "names", col("header")
        )
        numbered_records = landing.with_ordinal(
            landing.extract_field_array(records, col("names")), "file_name"
        )
        return numbered_records.select(lit(portion), "ordinal", "names", "fields")

    return (
        read_split("history")
        .union(read_split("live"))
        .toDF("portion", "record_no", "header", "fields")
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's split sizes and the row numbers on either side of the split point."""
    comments = load_table(spark, data_dir, "raw_comments")
    split_point = split.find_split_point(comments, ["row_no"])
    return split.describe_split(comments, "row_no", split_point.is_history(comments))


def approx_history_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the split point in a single pass and return it with the exact resulting row counts."""
    comments = load_table(spark, data_dir, "raw_comments")
    summary = split.describe_split(
        comments, "row_no", split.approx_history_predicate(comments, "row_no")
    )
    return summary.select(
        "total_rows", "first_live_row_no", "history_rows", "live_rows"
    )


def skipped_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return comments that cannot become events due to an infinite timestamp or score."""
    export_path = table_path(data_dir, "raw_comments")
    output_path = scratch_folder(spark, "skipped")
    quarantined = ingest.quarantine_comments(spark, export_path, output_path)
    return quarantined.select("row_no", "subreddit", "bad_field", "bad_value")


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the export's rows and how many the producer would send, skip, default or truncate."""
    return events.summarise_ingest(load_table(spark, data_dir, "raw_comments"))


def first_sent_events(
    spark: SparkSession, data_dir: str, limit: int | None = 500
) -> DataFrame:
    """Return the first ``limit`` comments that a trial run of the producer would send."""
    valid_comments = events.take_first_valid_comments(
        load_table(spark, data_dir, "raw_comments"), limit
    )
    return valid_comments.select("send_no", "row_no", *schemas.COMMENT_FIELDS)


def publish_comment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export as a stream of keyed JSON messages, then read and decode them."""
    comments = stream_table(spark, data_dir, "raw_comments", spread_by="row_no")
    output_path = scratch_folder(spark, "messages")
    run_until_termination(
        producer.start_publishing(
            comments, output_path, col("read_at"), keep=["row_no"]
        )
    )
    messages = spark.read.schema(f"row_no BIGINT, {schemas.MESSAGES}").parquet(
        output_path
    )
    return from_messages(messages, keep=["row_no"])


def publish_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the uploaded CSV records as a stream of keyed JSON messages, then read and decode them."""
    comments = landing.parse_uploads(
        stream_table(spark, data_dir, "comment_files", spread_by="file_id")
    )
    queue = MessageQueue(scratch_folder(spark, "messages"))
    lineage_columns = ["file_id", "record_no"]
    run_until_termination(
        producer.start_publishing(comments, queue, keep=lineage_columns)
    )
    messages = queue.read(
        spark, f"file_id BIGINT, record_no BIGINT, {schemas.MESSAGES}"
    )
    return from_messages(messages, keep=lineage_columns).drop(
        "ingested_at", "ingested_epoch"
    )


def stream_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploads as a stream and return a summary for each file that has records."""
    uploads = stream_table(spark, data_dir, "comment_files", spread_by="file_id")
    # File names are not unique across uploads, so identify each file by its ID.
    files = uploads.withColumn("file_name", col("file_id").cast("string"))
    output_path = scratch_folder(spark, "intake")
    run_until_termination(
        producer.start_intake(landing.split_upload_records(files), output_path)
    )
    file_id = col("file_name").cast("long").alias("file_id")
    return producer.summarise_intake(spark, output_path).select(
        file_id, "sent", "skipped", "subreddits"
    )


def key_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw subreddit spellings whose history cannot join to the normalized keys of live counts."""
    return quality.find_spelling_mismatches(load_table(spark, data_dir, "raw_comments"))


def comment_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of each of the export's five fields."""
    return quality.profile_fields(load_table(spark, data_dir, "raw_comments"))


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads with duplicate content, regardless of file name."""
    return quality.find_duplicate_uploads(load_table(spark, data_dir, "comment_files"))
