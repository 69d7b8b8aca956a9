"""Source and sink for keyed messages."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from groundswell import schemas
from groundswell.sources.storage import to_stream_path
from groundswell.sources.tables import MAX_FILES_PER_BATCH, file_stream

# File-based formats need an explicit schema. Connectors provide their own.
FILE_FORMATS = ("avro", "json", "orc", "parquet")


@dataclass(frozen=True)
class MessageQueue:
    """A message queue backed by any Spark data source, such as a folder of files or a Kafka topic.

    ``path`` stores the data for file-based formats and, for all formats, the producer stream's checkpoint.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def sink_options(self) -> dict[str, str]:
        """Writer options, including ``path`` for file-based formats."""
        return (
            {**self.options, "path": self.path}
            if self.format in FILE_FORMATS
            else dict(self.options)
        )

    def write(self, messages: DataFrame) -> None:
        """Write one batch. File-based formats require a new folder, to avoid confusion with streaming output."""
        mode = "error" if self.format in FILE_FORMATS else "append"
        messages.write.format(self.format).mode(mode).options(
            **self.sink_options
        ).save()

    def read(self, spark: SparkSession, schema: str = schemas.MESSAGES) -> DataFrame:
        """Read all messages in the queue as a batch DataFrame."""
        reader = spark.read.format(self.format).options(**self.options)
        return (
            reader.schema(schema).load(self.path)
            if self.format in FILE_FORMATS
            else reader.load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read messages as a streaming DataFrame."""
        if self.format not in FILE_FORMATS:
            return spark.readStream.format(self.format).options(**self.options).load()
        reader = file_stream(spark, schemas.MESSAGES, MAX_FILES_PER_BATCH)
        return (
            reader.format(self.format)
            .options(**self.options)
            .load(to_stream_path(spark, self.path))
        )
