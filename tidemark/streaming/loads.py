"""Delta loads run as Structured Streaming jobs over landing folders.

Files land in a folder; a file-source stream with a checkpoint remembers
which files it has processed, so a restart reads only new files.  Every
micro-batch is written idempotently, so a batch replayed after a crash
(between its write and the checkpoint commit) changes nothing:

* trip lines and prescribing rows overwrite the partition of their file or
  period and micro-batch, so a file or period may land in parts;
* prescribing files that come in versions overwrite the partition of their own
  period, version and part, and reading the target takes the highest version;
* Chicago deliveries: each micro-batch keeps its best row per trip, and reading
  the target settles which one counts; stored rows are never rewritten.

Batch numbers come from the checkpoint, so a target belongs to one checkpoint.

``trigger(availableNow=True)`` processes what has landed and stops, which
suits scheduled runs; the same code runs continuously with another trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.cleaning import month_start_from_yyyymm, parse_money, parse_ts12
from tidemark.operators.merge import latest_per_key
from tidemark.plans.uk import clean_prescribing, snapshot_pairs, with_chemical
from tidemark.sources.landed import trip_file_name
from tidemark.sources.trip_csv import parse_trip_lines

LINE_SCHEMA = "file_url string, line_no bigint, line string"


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    q.awaitTermination()


def _write_part(df: DataFrame, path: str, group: str, batch_id: int) -> None:
    """Write what micro-batch ``batch_id`` adds to each ``group``, replacing its own earlier try."""
    df.withColumn("part", F.lit(batch_id)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(group, "part").parquet(path)


def load_trip_stream(spark: SparkSession, landing: str, target: str, quarantine: str,
                     checkpoint: str, max_files_per_trigger: int = 50) -> None:
    """Parse landed trip-line files into ``target``; rejected lines go to ``quarantine``."""
    stream = spark.readStream.schema(LINE_SCHEMA) \
        .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Kept for both writes, so that the text is parsed once.
        parsed = parse_trip_lines(batch).select(
            "file_url", "line_no", "layout", "pickup_datetime", "dropoff_datetime", "total_amount", "accepted",
            F.when(~F.col("accepted"), F.col("text")).alias("line"), F.col("reject_reason").alias("reason"),
            trip_file_name(F.col("file_url")).alias("source_file")).persist()
        good = parsed.filter("accepted").drop("accepted", "line", "reason")
        bad = parsed.filter(~F.col("accepted")).select("file_url", "line_no", "line", "reason", "source_file")
        _write_part(good, target, "source_file", batch_id)
        _write_part(bad, quarantine, "source_file", batch_id)
        parsed.unpersist()

    _run(stream, handle, checkpoint)


def read_trip_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select("file_url", "line_no", "layout", "pickup_datetime",
                                             "dropoff_datetime", "total_amount")


PRESCRIBING_SCHEMA = ("sha string, pct string, practice string, bnf_code string, "
                      "bnf_name string, items bigint, nic decimal(10,2), act_cost decimal(10,2), "
                      "quantity bigint, period int")


def load_prescribing_stream(spark: SparkSession, landing: str, addresses: DataFrame,
                            chemicals: DataFrame, target: str, dropped: str,
                            checkpoint: str, max_files_per_trigger: int = 50) -> None:
    """Prescribing rows as they land, in files of any split, into the fact.

    Address snapshot pairs and chemical lookups are static inputs; each batch
    also records how many rows of a period it dropped for having no address
    that month.
    """
    pairs = snapshot_pairs(addresses).withColumn("_has", F.lit(True))
    stream = spark.readStream.schema(PRESCRIBING_SCHEMA)\
        .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = clean_prescribing(batch).join(pairs, ["practice", "period"], "left")
        kept = with_chemical(rows.filter(F.col("_has").isNotNull()), chemicals).select(
            "practice", "bnf_code", "items", "act_cost", "period",
            month_start_from_yyyymm(F.col("period")).alias("period_first_day_as_date"), "chem_sub")
        counts = rows.groupBy("period").agg(F.count_if(F.col("_has").isNull()).alias("dropped_rows"))
        _write_part(kept, target, "period", batch_id)
        _write_part(counts, dropped, "period", batch_id)

    _run(stream, handle, checkpoint)


def read_prescribing_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select("practice", "bnf_code", "items", "act_cost", "period",
                                             "period_first_day_as_date", "chem_sub")


PART_NAME = r"(\d{6})_v(\d+)_p(\d+)"


def load_corrected_stream(spark: SparkSession, landing: str, target: str, checkpoint: str,
                          max_files_per_trigger: int = 50) -> None:
    """Prescribing files of periods that arrive in parts and come again in corrected versions.

    A file's name tells its period, version and part (``201801_v2_p1``).  The
    stream is one of arrivals, so a file without rows counts too; it may replace a
    period with nothing.  Each file's rows go to a partition of their own, which a
    repeated arrival overwrites, and the file is marked in ``<target>/files`` after
    that.  :func:`read_corrected_target` settles which versions count.
    """
    arrivals = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary") \
        .option("maxFilesPerTrigger", max_files_per_trigger).load(landing).select("path")
    name = trip_file_name(F.col("path"))
    keys = ["period", "version", "part"]
    columns = [F.regexp_extract(name, PART_NAME, i).cast("int").alias(c) for i, c in enumerate(keys, 1)]

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.filter(F.regexp_like(name, F.lit(PART_NAME))).select("path", *columns) \
            .groupBy(*keys).agg(F.max("path").alias("path")).collect()
        if not files:
            return
        known = spark.createDataFrame([(f.path.rsplit("/", 1)[1], *f[:3]) for f in files],
                                      "name string, file_period int, version int, file_part int")
        rows = spark.read.schema(PRESCRIBING_SCHEMA).parquet(*[f.path for f in files]) \
            .withColumn("name", F.col("_metadata.file_name")).drop("period")
        rows.join(F.broadcast(known), "name").drop("name") \
            .withColumnsRenamed({"file_period": "period", "file_part": "part"}).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(*keys).parquet(f"{target}/rows")
        known.select(F.col("file_period").alias("period"), "version", F.col("file_part").alias("part")) \
            .write.mode("overwrite").parquet(f"{target}/files/batch={batch_id}")

    _run(arrivals, handle, checkpoint)


def read_corrected_target(spark: SparkSession, target: str) -> DataFrame:
    """Rows of every part of each period's highest version that has arrived, with ``version``."""
    latest = spark.read.parquet(f"{target}/files").groupBy("period").agg(F.max("version").alias("version"))
    return spark.read.parquet(f"{target}/rows").join(F.broadcast(latest), ["period", "version"], "left_semi")


def merge_delivery_stream(spark: SparkSession, landing: str, schema: str, target: str,
                          checkpoint: str, max_files_per_trigger: int = 50) -> None:
    """Collect the best row per trip of arriving Chicago deliveries, whole or in parts."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger) \
        .parquet(landing)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("batch_no", "trip_id", "trip_total", "tips", "trip_start_timestamp")
        _best_per_trip(rows).write.mode("overwrite").parquet(f"{target}/part={batch_id}")

    _run(stream, handle, checkpoint)


def _best_per_trip(rows: DataFrame) -> DataFrame:
    """Per trip the row of its earliest delivery with the greatest trip_total, then tips text."""
    return latest_per_key(rows.withColumn("_neg", -F.col("batch_no")), ["trip_id"],
                          ["_neg", "trip_total", "tips"]).drop("_neg")


def read_delivery_target(spark: SparkSession, target: str) -> DataFrame:
    """One row per trip id: the insert-only merge of all deliveries collected so far."""
    return _best_per_trip(spark.read.parquet(target).drop("part")).select(
        "trip_id", F.col("batch_no").cast("int"),
        parse_ts12(F.col("trip_start_timestamp")).alias("trip_start_timestamp"),
        parse_money(F.col("trip_total")).alias("trip_total"))
