"""The stores the jobs keep: serving table, seen sets, raw archive, topic files.

All are folders of files partitioned by date (seen sets by their key), so a report for one date reads one
partition, and a write touches only the dates present in its input:

- serving table (``log_date=<d>/`` Parquet): upsert by (log_date, mid): new
  device-days are appended, and only dates where a new pair is already stored
  are rewritten, with dynamic partition overwrite;
- seen sets (``set_key=<key>/`` Parquet of ``mid``): append only members not yet
  stored;
- raw archive (``log_date=<d>/load=<l>/`` text, a line for each log: its upload id, a tab, and the
  log as JSON): a rerun of a load replaces what it wrote, and other loads of the same day stay;
- topic files (``topic=<t>/log_date=<d>/`` Parquet): an offline stand-in for the
  log topics, holding ``upload_id``, a NULL ``key``, ``value`` and the ``load`` that added it per record;
  appends skip upload ids already stored.

Overwrites are not transactional: allow one writer per store. A date damaged by
a crash during its commit can be rebuilt from the raw archive (``devpulse.plans.replay``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from devpulse import schemas
from devpulse.operators.dedup import DAY_KEY_PREFIX, DEVICE_DAY, day_key, seen_pairs

# ``added_by`` is the stream batch that added a member (NULL for batch loads), so a
# replayed batch can see the sets as they stood when it first began.
SEEN_STORE = T.StructType(
    [
        T.StructField("mid", T.StringType()),
        T.StructField("added_by", T.LongType()),
        T.StructField("set_key", T.StringType()),
    ]
)
TOPIC_STORE = T.StructType(
    [
        T.StructField("upload_id", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.StringType()),
        T.StructField("load", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("log_date", T.StringType()),
    ]
)
COLLECTED = T.StructType([T.StructField(c, T.LongType() if c == "upload_id" else T.StringType()) for c in ("upload_id", "load", "log_date")])
ARCHIVE = T.StructType([T.StructField("value", T.StringType()), T.StructField("log_date", T.StringType())])


#: A version's tables, and the marker that is written last.
ACTIVES, SEEN, READY = "active_devices.parquet", "seen", "ready"


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a store with its schema; an empty frame when nothing was written yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text, as ``value``, that were written to ``path``; none before the first write."""
    return _read(spark, path, T.StructType([T.StructField("value", T.StringType())]), fmt="text")


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders and files at ``path``; none if it isn't there."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(status.getPath().getName()) for status in system.listStatus(at)] if system.exists(at) else []


def folder_numbers(spark: SparkSession, path: str, name: str, finished: bool = False) -> list[int]:
    """The numbers n of the folders ``name=n`` at ``path``; with ``finished``, only of those whose write was completed."""
    found = [folder for folder in folder_names(spark, path) if folder.startswith(f"{name}=")]
    if finished:
        found = [folder for folder in found if "_SUCCESS" in folder_names(spark, f"{path}/{folder}")]
    return sorted(int(folder.partition("=")[2]) for folder in found)


def _write(df: DataFrame, path: str, partition_by: list[str], mode: str, fmt: str = "parquet") -> None:
    """Write into partition folders; ``overwrite`` replaces only those that ``df`` holds.

    Rows are first gathered by partition, in tasks of even size, so that a day gets few
    files and a large day is still written by many tasks.
    """
    gathered = df.hint("rebalance", *partition_by)
    writer = gathered.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.format(fmt).save(path)


def _partition_values(df: DataFrame, cols: list[str]) -> list[tuple]:
    """Distinct partition values of ``df``. Partition columns are days from year 1 to 9999 (and
    topics), so the list is bounded by the calendar, not by the data."""
    return [tuple(r) for r in df.select(*cols).distinct().collect()]


def partition_folder(path: str, cols: list[str], value: tuple) -> str:
    name = lambda v: "__HIVE_DEFAULT_PARTITION__" if v is None else str(v).replace(":", "%3A")
    return "/".join([path, *(f"{c}={name(v)}" for c, v in zip(cols, value, strict=True))])


def read_partitions(
    spark: SparkSession, path: str, schema: T.StructType, cols: list[str], values: list[tuple], fmt: str = "parquet"
) -> DataFrame:
    """Stored rows of the partitions in ``values`` only. Their folders are loaded by
    path, so no other partition is even listed; folders not written yet are skipped."""
    folders = [partition_folder(path, cols, value) for value in values]
    jvm, conf = spark._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(folder) for folder in folders]
    stored = [folder for folder, at in zip(folders, paths, strict=True) if at.getFileSystem(conf).exists(at)]
    if not stored:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).format(fmt).load(stored)


# Serving table ------------------------------------------------------------


def read_actives(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row of the serving table, columns in serving order."""
    return _read(spark, path, schemas.ACTIVE_DEVICES).select(*schemas.ACTIVE_COLUMNS)


def save_actives(df: DataFrame, path: str) -> None:
    """Write rows as the serving table, replacing the dates they hold."""
    _write(df.select(*schemas.ACTIVE_COLUMNS), path, ["log_date"], "overwrite")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest finished version at ``root``, None before the first."""
    finished = [n for n in folder_numbers(spark, root, "version") if folder_names(spark, f"{root}/version={n}/{READY}")]
    return f"{root}/version={finished[-1]}" if finished else None


def publish_version(actives: DataFrame, root: str) -> str:
    """Write ``actives`` as a whole serving table, and its device-days as the seen sets, to a new version at ``root``.

    Readers go on with the version before until both are complete, and with it for good if the
    write fails, so ``actives`` may come from there. Returns the new version's folder; tables lie in it
    as ``active_devices.parquet`` and ``seen``.
    """
    spark = actives.sparkSession
    folder = f"{root}/version={max(folder_numbers(spark, root, 'version'), default=-1) + 1}"
    _write(actives.select(*schemas.ACTIVE_COLUMNS), f"{folder}/{ACTIVES}", ["log_date"], "overwrite")
    rows = read_actives(spark, f"{folder}/{ACTIVES}")
    sets = rows.select("mid", F.lit(None).cast("long").alias("added_by"), day_key(F.col("log_date")).alias("set_key"))
    _write(sets.distinct(), f"{folder}/{SEEN}", ["set_key"], "overwrite")
    spark.createDataFrame([(folder,)], "value string").coalesce(1).write.text(f"{folder}/{READY}")
    return folder


def upsert_actives(
    new_rows: DataFrame, path: str, materialized: bool = False, dates: list[str] | None = None
) -> None:
    """Merge ``new_rows`` into the serving table by (log_date, mid).

    Stored rows of a (log_date, mid) that ``new_rows`` holds are replaced; all
    other stored rows stay, repeats included, and running the same merge twice
    gives the same table.

    Only the key columns of the touched dates are read to find dates where a
    new pair is already stored. Rows of other dates are appended, so a stream
    adding new device-days never rewrites a day's partition. Dates with such
    conflicts (a replayed batch, seen sets that lost members) are rewritten with
    dynamic partition overwrite; their merged rows are checkpointed to the
    shared checkpoint folder first, which cuts their lineage to the files being
    replaced. ``materialized`` says ``new_rows`` already reads written files;
    otherwise they are checkpointed once, as they feed several passes.
    ``dates``, when the caller knows them, are the dates ``new_rows`` holds.
    """
    spark = new_rows.sparkSession
    new_rows = new_rows.select(*schemas.ACTIVE_COLUMNS)
    if not materialized:
        new_rows = new_rows.checkpoint(eager=True)
    touched = [(d,) for d in dates] if dates is not None else _partition_values(new_rows, ["log_date"])
    stored = read_partitions(spark, path, schemas.ACTIVE_DEVICES, ["log_date"], touched)
    new_keys = new_rows.select(*DEVICE_DAY).distinct()
    clash = _partition_values(stored.select(*DEVICE_DAY).join(new_keys, DEVICE_DAY, "left_semi"), ["log_date"])
    if clash:
        clashing = F.col("log_date").isin([date for (date,) in clash])
        kept = stored.where(clashing).join(new_keys, DEVICE_DAY, "left_anti").select(*schemas.ACTIVE_COLUMNS)
        save_actives(kept.unionByName(new_rows.where(clashing)).checkpoint(eager=True), path)
        new_rows = new_rows.where(~clashing)
    _write(new_rows, path, ["log_date"], "append")


def compact_actives(spark: SparkSession, path: str, dates: list[str], files_per_date: int = 1) -> None:
    """Rewrite closed dates of the serving table into few files.

    A stream appends files to a date every trigger; once the date stops
    receiving rows, its rows are checkpointed and written back with dynamic
    partition overwrite, ``files_per_date`` files each.
    """
    rows = read_partitions(spark, path, schemas.ACTIVE_DEVICES, ["log_date"], [(d,) for d in dates])
    rows = rows.select(*schemas.ACTIVE_COLUMNS).checkpoint(eager=True)
    _write_files(rows, path, "log_date", files_per_date * len(dates), files_per_date)


def compact_seen(spark: SparkSession, path: str, dates: list[str], files_per_date: int = 1) -> None:
    """Rewrite the seen sets of closed dates into few files, as ``compact_actives`` does."""
    keys = [(DAY_KEY_PREFIX + d,) for d in dates]
    rows = read_partitions(spark, path, SEEN_STORE, ["set_key"], keys).checkpoint(eager=True)
    _write_files(rows, path, "set_key", files_per_date * len(dates), files_per_date)


def _write_files(rows: DataFrame, path: str, partition: str, tasks: int, files: int) -> None:
    """Replace the partitions in ``rows``, each written as about ``files`` files by as many tasks."""
    part = F.pmod(F.xxhash64("mid"), F.lit(files))
    dealt = rows.withColumn("_part", part).repartitionByRange(max(1, tasks), partition, "_part").drop("_part")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


# Seen sets ----------------------------------------------------------------


def read_seen_store(spark: SparkSession, path: str) -> DataFrame:
    """Seen sets as ``set_key, mid``."""
    return _read(spark, path, SEEN_STORE).select("set_key", "mid")


def seen_store_pairs(
    spark: SparkSession, path: str, dates: list[str] | None = None, before_batch: int | None = None
) -> DataFrame:
    """Seen sets as ``log_date, mid``, of ``dates`` only if given; with ``before_batch``, as
    they stood before that stream batch first added members."""
    if dates is None:
        stored = _read(spark, path, SEEN_STORE)
    else:
        stored = read_partitions(spark, path, SEEN_STORE, ["set_key"], [(DAY_KEY_PREFIX + d,) for d in dates])
    if before_batch is not None:
        stored = stored.where(F.col("added_by").isNull() | (F.col("added_by") < before_batch))
    return seen_pairs(stored)


def save_seen(sets: DataFrame, path: str) -> None:
    """Replace the seen sets whose keys ``sets`` (``set_key, mid``) holds with them."""
    rows = sets.select("mid", F.lit(None).cast("long").alias("added_by"), "set_key").distinct()
    _write(rows, path, ["set_key"], "overwrite")


def mark_seen(
    pairs: DataFrame, path: str, batch_id: int | None = None, dates: list[str] | None = None
) -> None:
    """Add ``(log_date, mid)`` members; members already stored are skipped, so
    repeating an add changes nothing. ``batch_id`` records the stream batch;
    ``dates``, when the caller knows them, are the dates ``pairs`` holds."""
    spark = pairs.sparkSession
    new = pairs.select(*DEVICE_DAY).distinct()
    dates = [d for (d,) in _partition_values(new, ["log_date"])] if dates is None else dates
    fresh = new.join(seen_store_pairs(spark, path, dates), DEVICE_DAY, "left_anti")
    rows = fresh.select("mid", F.lit(batch_id).cast("long").alias("added_by"), day_key(F.col("log_date")).alias("set_key"))
    _write(rows, path, ["set_key"], "append")


def replace_partitions(rows: DataFrame, path: str, partition: str, values: list[str]) -> None:
    """Make ``rows``, a stored table, all that the partitions named by ``values`` hold; those without rows become empty."""
    _write(rows, path, [partition], "overwrite")
    empty = rows.drop(partition).limit(0)
    for value in set(values) - {v for (v,) in _partition_values(rows, [partition])}:
        empty.write.mode("overwrite").parquet(f"{path}/{partition}={value.replace(':', '%3A')}")


# Raw archive --------------------------------------------------------------


def archive_line(upload_id: Column, value: Column) -> Column:
    return F.concat(upload_id.cast("string"), F.lit("\t"), value)


def archive_logs(logs: DataFrame, path: str, load: str = "all") -> None:
    """Write ``upload_id`` and ``value`` as lines split by ``log_date``, in place of those that the same ``load`` wrote."""
    lines = logs.select(archive_line(F.col("upload_id"), F.col("value")).alias("value"), "log_date", F.lit(load).alias("load"))
    _write(lines, path, ["log_date", "load"], "overwrite", fmt="text")


def read_archive(spark: SparkSession, path: str, dates: list[str] | None = None) -> DataFrame:
    """Archived logs as ``upload_id, log_date, line``, of ``dates`` only if given."""
    if dates is None:
        lines = _read(spark, path, ARCHIVE, fmt="text")
    else:
        lines = read_partitions(spark, path, ARCHIVE, ["log_date"], [(d,) for d in dates], fmt="text")
    parts = F.split("value", "\t", 2)
    return lines.select(parts[0].cast("long").alias("upload_id"), "log_date", parts[1].alias("line"))


def archived_dates(spark: SparkSession, path: str) -> list[str]:
    """The dates that the archive holds, from its folders' names."""
    names = folder_names(spark, path)
    return sorted(name.removeprefix("log_date=") for name in names if name.startswith("log_date="))


# Topic files --------------------------------------------------------------


def append_topic_files(records: DataFrame, path: str, load: str | None = None) -> None:
    """Append ``upload_id, topic, log_date, value`` records without a key; ``load`` names what added them.

    Records whose ``upload_id`` is already stored in the same topic and date
    are skipped, so rewriting the same input adds nothing. ``records`` are read twice and should be a stored table.
    """
    spark = records.sparkSession
    rows = records.withColumns({"key": F.lit(None).cast("binary"), "load": F.lit(load).cast("string")})
    touched = _partition_values(rows, ["topic", "log_date"])
    stored = read_partitions(spark, path, TOPIC_STORE, ["topic", "log_date"], touched)
    fresh = rows.join(stored.select("topic", "log_date", "upload_id"), ["topic", "log_date", "upload_id"], "left_anti")
    _write(fresh.select(*TOPIC_STORE.fieldNames()), path, ["topic", "log_date"], "append")


def read_topic_files(spark: SparkSession, path: str) -> DataFrame:
    """Stored topic records: ``upload_id, key, value, load, topic, log_date``."""
    return _read(spark, path, TOPIC_STORE)


def collected_elsewhere(spark: SparkSession, topics: str, quarantine: str, dates: list[str], load: str) -> DataFrame:
    """``log_date`` and ``upload_id`` of what other loads than ``load`` have published or set aside on ``dates``."""
    places = [(topic, date) for topic in (schemas.STARTUP_TOPIC, schemas.EVENT_TOPIC) for date in dates]
    published = read_partitions(spark, topics, COLLECTED, ["topic", "log_date"], places).select(*COLLECTED.names)
    rejected = read_partitions(spark, quarantine, COLLECTED, ["log_date"], [(d,) for d in dates]).select(*COLLECTED.names)
    return published.unionByName(rejected).where(~F.col("load").eqNullSafe(F.lit(load))).select("log_date", "upload_id")
