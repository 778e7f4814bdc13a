"""Streaming 15-minute bucket counts with an event-time delay."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.functions.columns import instant_to_ntz, ntz_to_instant
from kpiforge.operators.anomaly import _condition
from kpiforge.sources.storage import is_directory, path_exists, write_once


def event_stream(spark: SparkSession, path: str, schema: T.StructType, file_name: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream, oldest file first. ``file_name`` restricts the
    stream to matching files of the folder (a glob)."""
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, table: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``<data_dir>/<table>.parquet``, whether it is a folder of files or a single file."""
    target = f"{data_dir.rstrip('/')}/{table}.parquet"
    if is_directory(spark, target):
        return event_stream(spark, target, schema, None, max_files_per_trigger)
    return event_stream(spark, data_dir, schema, f"{table}.parquet", max_files_per_trigger)


def closed_bucket_counts(events: DataFrame, metrics: Mapping[str, object], ts: str = "time",
                         delay: str = "2 days", minutes: int = 15) -> DataFrame:
    """Per-bucket metric counts emitted once the watermark (latest event time minus ``delay``)
    passes the bucket's end. Rows further behind than ``delay`` may be dropped as late."""
    names = list(metrics)
    timed = events.withColumn("_event_time", ntz_to_instant(ts))
    return (timed.withWatermark("_event_time", delay)
            .groupBy(F.window("_event_time", f"{minutes} minutes").alias("_w"))
            .agg(*[F.count_if(_condition(metrics[m])).alias(f"_m{i}") for i, m in enumerate(names)])
            .select(instant_to_ntz(F.col("_w.start")).alias("ts"),
                    F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"_m{i}").cast("long").alias("value"))
                                       for i, m in enumerate(names)]))))


def run_bucket_stream(buckets: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True,
                      processing_time: str | None = None):
    """Append every closed bucket to ``sink_dir`` exactly once (one folder per micro-batch, written
    at most once) and keep progress in ``checkpoint_dir``. With ``available_now`` the query
    processes what is there, flushes closed buckets and stops; otherwise it runs on
    ``processing_time`` triggers and the caller owns the handle."""
    def write_batch(batch: DataFrame, batch_id: int):
        # Not coalesce: it would let one task hold the counts of all partitions.
        write_once(batch.repartition(1), f"{sink_dir}/batch={batch_id}")

    writer = (buckets.writeStream.outputMode("append").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_sink(spark: SparkSession, sink_dir: str, schema: str) -> DataFrame:
    """All rows committed to a per-batch sink folder (empty when nothing was written yet)."""
    if not path_exists(spark, sink_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(sink_dir).drop("batch")
