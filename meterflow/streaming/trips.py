"""Streaming versions of the ingest, silver and monitoring jobs.

Sources read trip files from a landing folder with the trip schema
declared up front (no inference on a stream), oldest file first, a bounded
number of files per micro-batch. Every query keeps a checkpoint; a
restarted query resumes from it, and file sinks log their commits, so a
stop and restart neither loses nor repeats a file. Writers inside
``foreachBatch`` overwrite the partitions of their own files or batch, which
makes a replayed batch idempotent.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.lineage import period_from_name
from meterflow.functions.timeparts import wall_micros, wall_month
from meterflow.operators.dedup import keep_first
from meterflow.operators.quality import ERRORS, any_broken, quarantine_rows, tag_rules
from meterflow.plans.bronze import BRONZE_PARTITIONS, OPEN_FILES, bronze_trips, trip_file_audit
from meterflow.plans.silver import broken_rows, valid_candidates
from meterflow.plans.trips import BUSINESS_KEY, FILE_MONTH_PATTERN, PICKUP, TRIP_RULES, TRIP_SCHEMA, dedup_order
from meterflow.sources.sinks import open_writers, replace_partitions, replace_table

NO_ERROR = "NONE"


def trip_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Trip rows of files landing in ``landing_dir``, oldest file first.

    A file name seen once is not read again, so a file landed twice under
    the same name enters once; files are not skipped for their age, so a
    late delivery is still read. ``_source_file`` is the base name captured
    at the scan.
    """
    rows = (
        spark.readStream.schema(TRIP_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", "3650d")
        .option("pathGlobFilter", "*.parquet")
        .parquet(landing_dir)
    )
    return rows.withColumn("_source_file", F.col("_metadata.file_name"))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _start(writer, once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def bronze_stream(
    spark: SparkSession,
    landing_dir: str,
    bronze_dir: str,
    audit_dir: str,
    checkpoint_dir: str,
    once: bool = True,
) -> None:
    """Ingest landing trip files into bronze continuously.

    Every micro-batch holds whole files. It replaces their partitions of bronze
    and writes one audit row per file under the same run id, so a batch that is
    replayed after a stop leaves each row once. Later batches have larger ids.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        started = datetime.now(timezone.utc)
        run_id = f"{started:%Y%m%dT%H%M%S.%f}Z"
        with open_writers(batch.sparkSession, OPEN_FILES):
            replace_partitions(bronze_trips(batch, run_id, started), bronze_dir, BRONZE_PARTITIONS)
        replace_table(trip_file_audit(batch, run_id, started), f"{audit_dir}/batch={batch_id}")

    writer = trip_file_stream(spark, landing_dir).writeStream.foreachBatch(load)
    _run(_start(writer.option("checkpointLocation", f"{checkpoint_dir}/bronze"), once))


def first_arrivals(batch: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Valid trips of a batch, one row per business key, without those that are in ``earlier``.

    Copies in the batch and earlier trips are found by the same key, so the
    batch is shuffled once for both.
    """
    # Structs compare NULL fields as equal, as the business key needs.
    key = F.struct(*BUSINESS_KEY).alias("_key")
    trips = keep_first(valid_candidates(batch).select("*", key), ["_key"], dedup_order())
    if earlier is not None:
        trips = trips.join(earlier.select(key), "_key", "left_anti")
    return trips.drop("_key")


def silver_stream(
    spark: SparkSession,
    landing_dir: str,
    valid_dir: str,
    quarantine_dir: str,
    metrics_dir: str,
    checkpoint_dir: str,
    run_id: str,
    run_time: datetime,
    once: bool = True,
) -> None:
    """Validate and deduplicate trips as they land.

    The first arriving row of a business key survives. Each micro-batch is
    compared with what earlier batches stored for the same pickup months, so no
    state grows with the number of trips. Invalid rows go to the quarantine and
    the batch's quality counts are written beside it. All partitions carry the
    number of their batch; a batch that is replayed overwrites its own.
    """
    run_columns = {
        "_quality_run_id": F.lit(run_id),
        "_processed_at_utc": F.lit(run_time).cast("timestamp"),
    }

    def build(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("bigint")
        month = wall_month(F.col(PICKUP))
        earlier = None
        if batch_id > 0:
            months = [row[0] for row in batch.select(month).distinct().collect()]  # few for one delivery
            keys = batch.select(*BUSINESS_KEY, month.alias("pickup_month"), number.alias("_batch")).schema
            stored = batch.sparkSession.read.schema(keys).parquet(valid_dir)
            earlier = stored.where(F.col("pickup_month").isin(months) & (F.col("_batch") < batch_id))
        valid = first_arrivals(batch, earlier).withColumns(run_columns | {"pickup_month": month, "_batch": number})
        with open_writers(batch.sparkSession, OPEN_FILES):
            replace_partitions(valid, valid_dir, ["pickup_month", "_batch"])
        invalid = quarantine_rows(broken_rows(batch).withColumns(run_columns | {"_batch": number}))
        replace_partitions(invalid.hint("rebalance", "error_type"), quarantine_dir, ["error_type", "_batch"])
        counts = error_counts(tag_rules(batch, TRIP_RULES)).withColumn("batch_id", number)
        replace_table(counts, f"{metrics_dir}/batch={batch_id}")

    writer = trip_file_stream(spark, landing_dir).writeStream.foreachBatch(build)
    _run(_start(writer.option("checkpointLocation", f"{checkpoint_dir}/silver"), once))


def error_counts(tagged: DataFrame) -> DataFrame:
    """Rows per (file, rule broken), with 'NONE' counting rows breaking no rule."""
    codes = F.when(F.size(ERRORS) == 0, F.array(F.lit(NO_ERROR))).otherwise(F.col(ERRORS))
    return (
        tagged.select("_source_file", F.explode(codes).alias("error_type"))
        .groupBy("_source_file", "error_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def quality_metrics_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, once: bool = True
) -> None:
    """Running rows per (file, rule) kept up to date as batches arrive.

    The aggregate state is bounded by files x rules, so the complete result
    is rewritten in place after every micro-batch.
    """
    tagged = tag_rules(trip_file_stream(spark, landing_dir), TRIP_RULES)
    counts = error_counts(tagged)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{checkpoint_dir}/quality")
    )
    _run(_start(writer, once))


def event_time(ts: str) -> Column:
    """A wall-clock ``timestamp_ntz`` as the instant it denotes in UTC (tz-independent),
    the type watermarks and event-time windows need."""
    return F.timestamp_micros(wall_micros(F.col(ts)))


def _pickup_fits_file() -> Column:
    """TRUE where the pickup falls in the month that the file's name declares or the month before."""
    file_month = period_from_name(F.col("_source_file"), FILE_MONTH_PATTERN)
    pickup_month = wall_month(F.col(PICKUP))
    prior = F.date_format(F.add_months(F.to_date(F.concat(file_month, F.lit("-01"))), -1), "yyyy-MM")
    return F.coalesce((pickup_month == file_month) | (pickup_month == prior), F.lit(False))


def plausible_pickups(stream: DataFrame) -> DataFrame:
    """Valid rows whose pickup falls in the file's declared month or the month before.

    A watermark follows the largest event time seen, so a single pickup
    dated months ahead (a clock fault) would mark all later rows as late;
    such rows are kept out of event-time aggregates, see :func:`implausible_pickups`.
    """
    return stream.where(~any_broken(TRIP_RULES)).where(_pickup_fits_file())


def implausible_pickups(stream: DataFrame) -> DataFrame:
    """The valid rows that :func:`plausible_pickups` leaves out, files without a month included."""
    return stream.where(~any_broken(TRIP_RULES)).where(~_pickup_fits_file())


def _set_aside(stream: DataFrame, out_dir: str, checkpoint_dir: str):
    return (
        implausible_pickups(stream)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/set-aside")
        .outputMode("append")
    )


def windowed_zone_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    set_aside_dir: str,
    checkpoint_dir: str,
    window: str,
    slide: str | None = None,
    watermark: str = "180 days",
    once: bool = True,
) -> None:
    """Pickups and revenue per pickup zone and event-time window.

    Updated windows are written per micro-batch (update mode); a window's
    latest row is its current value, see :func:`latest_windows`. A month may be
    delivered again long after it ended, so the ``watermark`` covers half a
    year; the state is bounded by zones x windows of that time. Valid rows with
    an implausible pickup are stored in ``set_aside_dir`` instead, so that
    both tables together hold every valid row.
    """
    stream = trip_file_stream(spark, landing_dir)
    rows = plausible_pickups(stream).withColumn("event_time", event_time(PICKUP))
    win = F.window("event_time", window, slide) if slide else F.window("event_time", window)
    counts = (
        rows.withWatermark("event_time", watermark)
        .groupBy(win.alias("w"), "PULocationID")
        .agg(F.count(F.lit(1)).cast("bigint").alias("trips"), F.sum("total_amount").alias("revenue"))
        .select(
            "PULocationID",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "trips",
            "revenue",
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{out_dir}/batch={batch_id}"
        )

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{checkpoint_dir}/windows")
    )
    for query in (_start(writer, once), _start(_set_aside(stream, set_aside_dir, checkpoint_dir), once)):
        _run(query)


def latest_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current value of every (zone, window): its row from the latest batch."""
    updates = spark.read.parquet(out_dir)
    latest = updates.groupBy("PULocationID", "window_start", "window_end").agg(
        F.max_by(F.struct("trips", "revenue"), "batch_id").alias("v")
    )
    return latest.select("PULocationID", "window_start", "window_end", "v.trips", "v.revenue")


def zone_session_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    set_aside_dir: str,
    checkpoint_dir: str,
    gap: str = "30 minutes",
    watermark: str = "180 days",
    once: bool = True,
) -> None:
    """Session windows of pickups per zone; a session is written once the
    watermark closes it (append mode through the file sink).

    As with :func:`windowed_zone_stream`, the ``watermark`` covers months that
    are delivered again, and ``set_aside_dir`` gets the valid rows with an
    implausible pickup. :func:`zone_sessions` adds the sessions still open.
    """
    stream = trip_file_stream(spark, landing_dir)
    rows = plausible_pickups(stream).withColumn("event_time", event_time(PICKUP))
    sessions = (
        rows.withWatermark("event_time", watermark)
        .groupBy(F.session_window("event_time", gap).alias("s"), "PULocationID")
        .agg(F.count(F.lit(1)).cast("bigint").alias("trips"), F.sum("total_amount").alias("revenue"))
        .select(
            "PULocationID",
            F.col("s.start").alias("session_start"),
            F.col("s.end").alias("session_end"),
            "trips",
            "revenue",
        )
    )
    writer = (
        sessions.writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/sessions")
        .outputMode("append")
    )
    for query in (_start(writer, once), _start(_set_aside(stream, set_aside_dir, checkpoint_dir), once)):
        _run(query)


def zone_sessions(spark: SparkSession, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """All sessions that :func:`zone_session_stream` has seen.

    ``closed`` ones are final; the others come from the stream's state and may
    still grow or merge.
    """
    columns = "PULocationID int, session_start timestamp, session_end timestamp, trips long, revenue double"
    state = spark.read.format("statestore").load(f"{checkpoint_dir}/sessions").select("value.*")
    still_open = state.select(
        "PULocationID",
        F.col("session_window.start").alias("session_start"),
        F.col("session_window.end").alias("session_end"),
        F.col("count").alias("trips"),
        F.col("sum").alias("revenue"),
    )
    written = spark.read.schema(columns).parquet(out_dir)
    return written.withColumn("closed", F.lit(True)).unionByName(still_open.withColumn("closed", F.lit(False)))
