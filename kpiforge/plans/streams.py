"""Streaming jobs over the message log.

By default each call starts a new stream in a fresh run folder and consumes the log to its end
(``availableNow``). Pass ``run_dir`` to resume an earlier run from its checkpoint instead: only
files added since are read, and buckets already written are not written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiforge.operators.anomaly import MESSAGE_METRICS
from kpiforge.sources.schemas import MESSAGE_ACTIONS
from kpiforge.sources.storage import dataset_dir, new_run_id
from kpiforge.streaming import alerts as stream_alerts
from kpiforge.streaming import buckets as stream_buckets

DELAY = "2 days"


def _run_dir(spark, data_dir, name, run_dir):
    return run_dir or f"{dataset_dir(spark, data_dir)}/streams/{name}/{new_run_id()}"


def stream_message_bucket_counts(spark: SparkSession, data_dir: str, delay: str = DELAY, run_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Android and iOS messages per 15-minute bucket, each bucket appended once after it closes."""
    folder = _run_dir(spark, data_dir, "message_buckets", run_dir)
    events = stream_buckets.table_stream(spark, data_dir, "message_actions", MESSAGE_ACTIONS, max_files_per_trigger)
    counts = stream_buckets.closed_bucket_counts(events.select("time", "os"), MESSAGE_METRICS, delay=delay)
    stream_buckets.run_bucket_stream(counts, f"{folder}/buckets", f"{folder}/checkpoint")
    return stream_buckets.read_sink(spark, f"{folder}/buckets", stream_alerts.BUCKET_SCHEMA)


def message_alert_stream(spark: SparkSession, data_dir: str, delay: str = DELAY, run_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Every closed message bucket judged once against its trailing band; alerts go to the outbox."""
    folder = _run_dir(spark, data_dir, "message_alerts", run_dir)
    events = stream_buckets.table_stream(spark, data_dir, "message_actions", MESSAGE_ACTIONS, max_files_per_trigger)
    counts = stream_buckets.closed_bucket_counts(events.select("time", "os"), MESSAGE_METRICS, delay=delay)
    query = (counts.writeStream.outputMode("append")
             .foreachBatch(lambda batch, batch_id: stream_alerts.judge_batch(batch, batch_id, folder))
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return stream_buckets.read_sink(spark, f"{folder}/judged", stream_alerts.JUDGED_SCHEMA)
