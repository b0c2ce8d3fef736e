"""Readers for the project's tables, each with its declared schema.

``tables_dir`` is a folder holding ``<name>.parquet`` for every table. Readers
only declare the scan; filters and projections written after them reach the
Parquet reader as pushed filters and a pruned read schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from devpulse import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def read_log_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_uploads")


def read_topic_records(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """Records of the log topics; only those of ``topic`` when it is given."""
    df = read_table(spark, tables_dir, "topic_records")
    return df if topic is None else df.where(F.col("topic") == topic)


def read_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table, every stored row, columns in serving order."""
    return read_table(spark, tables_dir, "active_devices").select(*schemas.ACTIVE_COLUMNS)


def read_seen_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seen_sets")


def read_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_requests")


def read_active_devices_jdbc(spark: SparkSession, url: str, table: str, **properties: str) -> DataFrame:
    """The serving table from a JDBC database, with the declared column types.

    ``customSchema`` keeps ``log_date`` and ``log_hour`` as text and ``ts`` as a
    long whatever the database reports; filters on ``log_date`` are pushed to
    the database as a WHERE clause.
    """
    custom = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.ACTIVE_DEVICES.fields)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("customSchema", custom)
    for key, value in properties.items():
        reader = reader.option(key, value)
    return reader.load().select(*schemas.ACTIVE_COLUMNS)
