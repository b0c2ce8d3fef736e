"""Log topics as DataFrames, batch or streaming.

On a cluster the topics live in Kafka: records are read with the ``kafka``
source and only the value is kept, as text, with its position. Offline, a topic
is a folder of Parquet files with the columns of the ``topic_records`` table;
a stream over it takes files oldest first, ``max_files`` per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse import schemas

#: Name of the record header that carries a log's upload id.
UPLOAD_ID_HEADER = "upload_id"
PUBLISHED = "upload_id long, topic string, value string"


def _kafka_columns() -> list:
    return [
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    ]


def upload_id(headers: Column) -> Column:
    """The upload id that ``write_kafka_topics`` sent as a record header; NULL without one."""
    values = F.transform(F.filter(headers, lambda h: h["key"] == UPLOAD_ID_HEADER), lambda h: h["value"].cast("string"))
    return F.get(values, F.lit(0)).try_cast("long")


def read_kafka_topic(
    spark: SparkSession,
    topic: str,
    bootstrap_servers: str,
    starting_offsets: str = "latest",
    streaming: bool = True,
    upload_ids: bool = False,
    **options: str,
) -> DataFrame:
    """Subscribe to ``topic``; a new consumer starts at the latest offset.

    Output columns are those of ``topic_records``, and ``upload_id`` if ``upload_ids`` are asked for, which
    ``devpulse.streaming.delivery`` needs. ``topic`` may name several, parted by commas. Progress is kept in the
    stream's checkpoint, so a restart resumes where the last committed batch
    ended instead of auto-committing consumer offsets.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", str(upload_ids).lower())
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    ids = [upload_id(F.col("headers")).alias("upload_id")] if upload_ids else []
    return reader.load().select(*_kafka_columns(), *ids)


def read_topic_folder(
    spark: SparkSession,
    path: str,
    topic: str | None = None,
    streaming: bool = True,
    max_files: int | None = None,
    latest_first: bool = False,
) -> DataFrame:
    """Records from a folder of ``topic_records`` Parquet files.

    As a stream, files are taken oldest first (``latest_first`` takes only the
    newest, the file-source analogue of starting at the latest offset).
    """
    if streaming:
        reader = spark.readStream.schema(schemas.TOPIC_RECORDS).option("latestFirst", str(latest_first).lower())
        if max_files:
            reader = reader.option("maxFilesPerTrigger", str(max_files))
        df = reader.parquet(path)
    else:
        df = spark.read.schema(schemas.TOPIC_RECORDS).parquet(path)
    return df if topic is None else df.where(F.col("topic") == topic)


def topic_values(records: DataFrame, topic: str) -> DataFrame:
    """One topic's records with the value kept as text, unparsed:
    ``kafka_partition, kafka_offset, kafka_ts, value``."""
    return records.where(F.col("topic") == topic).select("kafka_partition", "kafka_offset", "kafka_ts", "value")


def write_kafka_topics(logs: DataFrame, bootstrap_servers: str) -> None:
    """Publish ``topic, value`` rows to Kafka without a key; ``upload_id`` rides
    along as a record header."""
    out = logs.select(
        "topic",
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.array(
            F.struct(F.lit(UPLOAD_ID_HEADER).alias("key"), F.col("upload_id").cast("string").cast("binary").alias("value"))
        ).alias("headers"),
    )
    out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()


def write_published_files(logs: DataFrame, path: str) -> None:
    """Append ``upload_id, topic, value`` as files, in Kafka's place: what is published twice is there twice."""
    logs.select("upload_id", "topic", "value").write.mode("append").parquet(path)


def read_published_files(spark: SparkSession, path: str) -> DataFrame:
    """A stream of what ``write_published_files`` appends."""
    return spark.readStream.schema(PUBLISHED).parquet(path)
