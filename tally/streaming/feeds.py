"""Continuous ingestion of delivered feed files and running totals over them.

Delivered files land in a folder as Parquet files of their raw lines
(file_name, line_no, text, received_at), each with one or more whole deliveries. Spark's file
stream source picks them up oldest first; a file is never split across
micro-batches, so multi-line survey records are assembled inside one batch.

Exactly-once output comes from the streaming checkpoint plus idempotent
batch writes: every micro-batch writes its rows into the partition
`ingest_batch=<id>` of the good and bad tables, overwriting what is
there, so a batch replayed after a crash replaces its own partial output
instead of adding to it. Progress (which files were read) is recorded in the
checkpoint folder, so a restarted query resumes with the next file.

Running totals keep their per-key state in Spark's state store (complete
output mode) and publish the whole totals table after each batch as a new
partition `snapshot=<batch id>`; `read_latest_totals` reads the newest. The
watermarked variant keeps a small row per day and micro-batch instead: a tally
day closes at its end plus the allowed lateness, and its totals are appended
once arrivals pass its close.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tally.functions import parse_count, parse_tally_day
from tally.sinks.parquet import make_dirs, path_exists
from tally.sources.files import number_lines, raw_text_lines
from tally.sources.layouts import ENROLMENT_FEED, Layout, parse_lines
from tally.sources.records import CORRUPT_COLUMN, split_fields

BATCH_COLUMN = "ingest_batch"
# Files read per micro-batch unless the caller says otherwise.
DEFAULT_FILES_PER_BATCH = 8
# Files are taken by arrival order however old their timestamps are.
MAX_FILE_AGE = "36500d"
# Running totals are a row per key, and every micro-batch commits one state store per partition, however few keys it has.
TOTALS_PARTITIONS = 8


def lines_schema(layout: Layout) -> StructType:
    return StructType(
        [
            StructField("file_name", StringType(), False),
            StructField("line_no", LongType(), False),
            StructField(layout.text_col, StringType(), False),
            StructField("received_at", TimestampType(), False),
        ]
    )


def landed_lines(
    spark: SparkSession, landing_dir: str, layout: Layout, files_per_batch: int = DEFAULT_FILES_PER_BATCH
) -> DataFrame:
    """A stream of the raw lines of files landing in landing_dir, oldest file first.

    The folder is created when missing, so a stream can start before the
    first delivery.
    """
    make_dirs(spark, landing_dir)
    return (
        spark.readStream.schema(lines_schema(layout))
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(landing_dir)
    )


def _ensure_table(spark: SparkSession, path: str, schema: StructType) -> None:
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.parquet(path)


def _batch_writer(layout: Layout, good_path: str, bad_path: str, to_lines=None):
    columns = [*layout.columns, CORRUPT_COLUMN]

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = to_lines(batch) if to_lines else batch
        parsed = parse_lines(lines, layout).select(*columns).persist()
        try:
            for path, rows in (
                (good_path, parsed.where(F.col(CORRUPT_COLUMN).isNull())),
                (bad_path, parsed.where(F.col(CORRUPT_COLUMN).isNotNull())),
            ):
                # Straight into the batch's own folder: rows are not sorted by a column that is the same for all.
                rows.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
        finally:
            parsed.unpersist()

    return write


def start_quarantine_stream(
    spark: SparkSession,
    landing_dir: str,
    layout: Layout,
    good_path: str,
    bad_path: str,
    checkpoint_dir: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start appending good and malformed records of landing files to two Parquet tables.

    With available_now the query processes every file present and stops;
    otherwise it polls every processing_time. Restarting with the same
    checkpoint_dir resumes after the last completed batch.
    """
    schema = parse_lines(spark.createDataFrame([], lines_schema(layout)), layout).select(
        *layout.columns, CORRUPT_COLUMN
    ).schema
    _ensure_table(spark, good_path, schema)
    _ensure_table(spark, bad_path, schema)
    writer = (
        landed_lines(spark, landing_dir, layout, files_per_batch)
        .writeStream.foreachBatch(_batch_writer(layout, good_path, bad_path))
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"{layout.dataset}-ingest-{abs(hash(checkpoint_dir)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_csv_quarantine_stream(
    spark: SparkSession,
    landing_dir: str,
    layout: Layout,
    good_path: str,
    bad_path: str,
    checkpoint_dir: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """As `start_quarantine_stream`, for delivered CSV files landing as they are.

    Files are read with the text source; each micro-batch numbers its lines
    from the file metadata (`tally.sources.files.number_lines`) and parses
    them like the batch ingest, so multi-line records are assembled per file.
    """
    schema = parse_lines(spark.createDataFrame([], lines_schema(layout)), layout).select(
        *layout.columns, CORRUPT_COLUMN
    ).schema
    _ensure_table(spark, good_path, schema)
    _ensure_table(spark, bad_path, schema)
    make_dirs(spark, landing_dir)
    stream = raw_text_lines(
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", MAX_FILE_AGE)
        .load(landing_dir)
    )

    def to_lines(batch: DataFrame) -> DataFrame:
        return number_lines(batch).withColumnRenamed("text", layout.text_col)

    writer = (
        stream.writeStream.foreachBatch(_batch_writer(layout, good_path, bad_path, to_lines))
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"{layout.dataset}-csv-ingest-{abs(hash(checkpoint_dir)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """An ingested table without its batch partition column."""
    df = spark.read.parquet(path)
    return df.drop(BATCH_COLUMN) if BATCH_COLUMN in df.columns else df


def _good_feed_lines(stream: DataFrame) -> DataFrame:
    parsed = parse_lines(stream, ENROLMENT_FEED)
    return parsed.where(F.col(CORRUPT_COLUMN).isNull()).select(
        "state",
        "date",
        parse_count("generated").alias("gen_n"),
        parse_count("rejected").alias("rej_n"),
    )


SNAPSHOT_COLUMN = "snapshot"


def _good_feed_lines_with_arrival(stream: DataFrame) -> DataFrame:
    """Well-formed feed lines with their arrival time and typed measures (single-line records)."""
    records = stream.where(F.col(ENROLMENT_FEED.text_col) != "").select(
        F.col(ENROLMENT_FEED.text_col).alias("record"), "received_at"
    )
    fields = split_fields(records, ENROLMENT_FEED.columns, ENROLMENT_FEED.delimiter,
                          ENROLMENT_FEED.quote, keep=("received_at",))
    return fields.where(F.col(CORRUPT_COLUMN).isNull()).select(
        "date",
        "received_at",
        parse_count("generated").alias("gen_n"),
        parse_count("rejected").alias("rej_n"),
    )


def _publish_snapshot(path: str):
    # Each micro-batch writes the whole totals table as its own partition; a
    # replayed batch replaces only its own partition.
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(SNAPSHOT_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SNAPSHOT_COLUMN)
            .parquet(path)
        )

    return write


def _latest_folder(spark: SparkSession, path: str, column: str, before: int | None = None) -> str | None:
    """The partition folder under `path` with the greatest value of `column`, if wanted below `before`."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
    ids = [int(name.partition("=")[2]) for name in names if name.startswith(f"{column}=")]
    ids = [i for i in ids if before is None or i < before]
    return f"{path.rstrip('/')}/{column}={max(ids)}" if ids else None


def read_latest_totals(spark: SparkSession, path: str) -> DataFrame:
    """The totals published by the latest micro-batch (one partition folder is read)."""
    latest = _latest_folder(spark, path, SNAPSHOT_COLUMN)
    if latest is None:
        raise FileNotFoundError(f"no totals published under {path}")
    return spark.read.parquet(latest)


def _start_totals(
    totals: DataFrame, path: str, checkpoint_dir: str, name: str, available_now: bool, processing_time: str
) -> StreamingQuery:
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_publish_snapshot(path))
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"{name}-{abs(hash(checkpoint_dir)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    # A stream keeps the settings it starts with, and its checkpoint the number of partitions.
    conf, setting = totals.sparkSession.conf, "spark.sql.shuffle.partitions"
    partitions = conf.get(setting)
    conf.set(setting, min(int(partitions), TOTALS_PARTITIONS))
    try:
        return writer.start()
    finally:
        conf.set(setting, partitions)


def start_state_totals_stream(
    spark: SparkSession,
    landing_dir: str,
    totals_path: str,
    checkpoint_dir: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Running per-state records and totals over the feed; the table is republished each batch."""
    good = _good_feed_lines(landed_lines(spark, landing_dir, ENROLMENT_FEED, files_per_batch))
    totals = good.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("gen_n").alias("total_generated"),
        F.sum("rej_n").alias("total_rejected"),
    )
    return _start_totals(totals, totals_path, checkpoint_dir, "state-totals", available_now, processing_time)


def start_daily_totals_stream(
    spark: SparkSession,
    landing_dir: str,
    totals_path: str,
    checkpoint_dir: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Running totals per tally day; late lines update their (earlier) day, nothing is dropped."""
    good = _good_feed_lines(landed_lines(spark, landing_dir, ENROLMENT_FEED, files_per_batch))
    totals = good.groupBy(parse_tally_day("date").alias("tally_day")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("gen_n").alias("total_generated"),
        F.sum("rej_n").alias("total_rejected"),
    )
    return _start_totals(totals, totals_path, checkpoint_dir, "daily-totals", available_now, processing_time)


def _close_days(open_days: str, output_path: str, lateness_s: int):
    """Adds a batch's share to the totals of the open days and appends the days that it closes.

    Each batch writes the open days anew from those that the batch before it left, so it reads
    a row per open day however long the stream has run. A row without a day keeps the newest arrival.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = parse_tally_day("date")
        close = F.unix_date(day).cast("bigint") * 86_400 + 86_400 + lateness_s
        in_time = F.unix_seconds("received_at") <= close
        days = batch.groupBy(day.alias("tally_day")).agg(
            F.count_if(in_time).alias("n_records"),
            F.sum(F.when(in_time, F.col("gen_n"))).alias("total_generated"),
            F.sum(F.when(in_time, F.col("rej_n"))).alias("total_rejected"),
            F.max(F.unix_seconds("received_at")).alias("newest"),
            F.first(close).alias("close"),
        )
        schema, before = days.schema, None
        left = _latest_folder(spark, open_days, BATCH_COLUMN, before=batch_id)
        if left:
            earlier = spark.read.schema(schema).parquet(left)
            before = earlier.agg(F.max("newest")).first()[0]
        if before is not None:
            arrival = spark.range(1).select(F.lit(0).cast("bigint").alias("n_records"), F.lit(before).alias("newest"))
            days = days.unionByName(earlier.where(F.col("close") >= before)).unionByName(arrival, allowMissingColumns=True)
            sums = [F.sum(c).alias(c) for c in ("n_records", "total_generated", "total_rejected")]
            days = days.groupBy("tally_day").agg(*sums, F.max("newest").alias("newest"), F.max("close").alias("close"))
        folder = f"{open_days}/{BATCH_COLUMN}={batch_id}"
        days.write.mode("overwrite").parquet(folder)

        days = spark.read.schema(schema).parquet(folder)
        closing = F.col("close") < F.lit(days.agg(F.max("newest")).first()[0])
        if before is not None:
            closing &= F.col("close") >= before
        closed = days.where(closing & (F.col("n_records") > 0)).drop("newest", "close")
        closed.write.mode("overwrite").parquet(f"{output_path}/{BATCH_COLUMN}={batch_id}")

    return write


def start_watermarked_daily_totals(
    spark: SparkSession,
    landing_dir: str,
    output_path: str,
    checkpoint_dir: str,
    allowed_lateness: dt.timedelta = dt.timedelta(days=7),
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Final daily totals, appended once arrivals pass each day's close.

    A tally day closes at its end plus allowed_lateness, in arrival time
    (received_at). Once the newest arrival has passed a day's close, the day's
    totals are appended to the Parquet table, once; lines that arrive later
    than the close, or after the day was appended, are dropped, as are lines
    without a valid tally day. While a day is open, all its lines count, in
    whatever order and micro-batches their files come.

    The totals of open days are kept beside the checkpoint, a folder for each
    micro-batch; a batch that is run again replaces its own.
    `read_ingested` reads the table.
    """
    lateness_s = int(allowed_lateness.total_seconds())
    good = _good_feed_lines_with_arrival(landed_lines(spark, landing_dir, ENROLMENT_FEED, files_per_batch))
    writer = (
        good.writeStream.foreachBatch(_close_days(f"{checkpoint_dir}-open-days", output_path, lateness_s))
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"watermarked-daily-{abs(hash(checkpoint_dir)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
