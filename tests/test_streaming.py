"""Streaming jobs against their batch definitions: several input files read one per micro-batch,
a stop and a restart from the checkpoint, and a late row behind the watermark."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark import TaskContext
from pyspark.sql import functions as F

from kpiforge.operators import anomaly
from kpiforge.plans import alerts, streams
from kpiforge.sources.schemas import MESSAGE_ACTIONS
from kpiforge.streaming.alerts import judge_batch
from kpiforge.streaming.buckets import closed_bucket_counts, run_bucket_stream, table_stream


def _split_messages(spark, data_root, folder, parts):
    """Write the message log as ``parts`` files in time order (each file one month-ish slice)."""
    msgs = spark.read.schema(MESSAGE_ACTIONS).parquet(f"{data_root}/sf0.01/message_actions.parquet")
    bounds = [dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 25), dt.datetime(2025, 4, 20), dt.datetime(2025, 6, 1)]
    for i in range(parts):
        part = msgs.where((F.col("time") >= F.lit(bounds[i]).cast("timestamp_ntz")) &
                          (F.col("time") < F.lit(bounds[i + 1]).cast("timestamp_ntz")))
        part.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/message_actions.parquet/part={i}")
    return msgs


def _batch_closed(spark, msgs, delay_days=2):
    series = anomaly.bucket_counts(msgs.select("time", "os"), anomaly.MESSAGE_METRICS)
    last = msgs.agg(F.max("time")).first()[0]
    cutoff = last - dt.timedelta(days=delay_days)
    return series.where(F.col("ts") + F.expr("INTERVAL 15 MINUTES") <= F.lit(cutoff).cast("timestamp_ntz")), cutoff


def test_stream_buckets_with_restart(spark, data_root):
    folder = tempfile.mkdtemp(prefix="kpiforge-stream-")
    msgs = _split_messages(spark, data_root, folder, 2)
    run_dir = f"{folder}/run"
    first = streams.stream_message_bucket_counts(spark, folder, run_dir=run_dir, max_files_per_trigger=1)
    n_first = first.count()
    # New data arrives; the restarted stream reads only the new file and adds the buckets it closes.
    msgs3 = spark.read.schema(MESSAGE_ACTIONS).parquet(f"{data_root}/sf0.01/message_actions.parquet").where(
        F.col("time") >= F.lit(dt.datetime(2025, 4, 20)).cast("timestamp_ntz"))
    msgs3.coalesce(1).write.parquet(f"{folder}/message_actions.parquet/part=2")
    final = streams.stream_message_bucket_counts(spark, folder, run_dir=run_dir, max_files_per_trigger=1)
    expected, _ = _batch_closed(spark, msgs)
    got = sorted(tuple(r) for r in final.collect())
    assert len(got) == len(set(got)) and n_first < len(got)
    assert got == sorted(tuple(r) for r in expected.collect())


def test_stream_alerts_match_backtest(spark, data_root):
    folder = tempfile.mkdtemp(prefix="kpiforge-stream-")
    msgs = _split_messages(spark, data_root, folder, 3)
    judged = streams.message_alert_stream(spark, folder, max_files_per_trigger=1)
    backtest = alerts.message_anomaly_backtest(spark, f"{data_root}/sf0.01")
    last = msgs.agg(F.max("time")).first()[0]
    cutoff = F.lit(last - dt.timedelta(days=2)).cast("timestamp_ntz")
    expected = backtest.where(F.col("ts") + F.expr("INTERVAL 15 MINUTES") <= cutoff)

    def rows(df):
        return sorted((r["ts"], r["metric"], r["value"], None if r["lower"] is None else round(r["lower"], 6),
                       None if r["upper"] is None else round(r["upper"], 6), r["is_alert"]) for r in df.collect())

    assert rows(judged) == rows(expected)


def test_late_row_leaves_only_its_bucket_open(spark):
    folder = tempfile.mkdtemp(prefix="kpiforge-stream-")
    schema = MESSAGE_ACTIONS.simpleString()
    base = dt.datetime(2025, 3, 1)

    def write(rows, part):
        full = [(1, 2, t, "ads", 0, 0, 20, "X", "Y", os) for t, os in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{folder}/message_actions.parquet/part={part}")

    write([(base + dt.timedelta(hours=h), "iOS") for h in range(0, 100)], 0)
    # Made-up late row: in the second file, three days behind the newest event of the first.
    late = base + dt.timedelta(hours=1, minutes=5)
    write([(late, "iOS"), (base + dt.timedelta(hours=101), "iOS")], 1)
    out = [tuple(r) for r in streams.stream_message_bucket_counts(spark, folder, max_files_per_trigger=1).collect()]
    assert len(out) == len({(ts, m) for ts, m, _ in out})
    got = {(ts, m): v for ts, m, v in out}
    late_bucket = base + dt.timedelta(hours=1)
    assert got[(late_bucket, "sent_from_iOS")] in (1, 2)
    # Every other closed bucket holds exactly one row per hour, as in the batch count.
    closed_until = base + dt.timedelta(hours=101) - dt.timedelta(days=2)
    for h in range(0, 98):
        ts = base + dt.timedelta(hours=h)
        if ts != late_bucket and ts + dt.timedelta(minutes=15) <= closed_until:
            assert got[(ts, "sent_from_iOS")] == 1 and got[(ts, "sent_from_Android")] == 0


def test_batches_read_only_what_the_last_one_left(spark):
    start, draw = dt.datetime(2025, 3, 1), random.Random(1)
    series = [(start + dt.timedelta(minutes=15 * i), metric, draw.choice([10, 11, 12, 60]))
              for i in range(60) for metric in ("a", "b")]
    schema, store = "ts timestamp_ntz, metric string, value long", tempfile.mkdtemp(prefix="kpiforge-judge-")
    cuts = [0, 2, 2, 40, 42, 120]  # the second batch is empty
    for batch, (low, high) in enumerate(zip(cuts, cuts[1:])):
        for _ in range(2):  # a replay changes nothing
            judge_batch(spark.createDataFrame(series[low:high], schema), batch, store)
    whole = spark.createDataFrame(series, schema)
    expected = anomaly.anomaly_flags(anomaly.sigma_bands(whole, look_ahead=False)).select("ts", "metric", "lower", "upper", "is_alert")
    judged = spark.read.parquet(f"{store}/judged").select("ts", "metric", "lower", "upper", "is_alert")
    assert sorted(map(tuple, judged.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    alerts_found = spark.read.parquet(f"{store}/outbox").count()
    assert alerts_found == expected.where("is_alert").count() > 0
    assert spark.read.parquet(f"{store}/recent").groupBy("batch").count().agg(F.max("count")).first()[0] == 18


def _task(column):
    """The task that computes a row."""
    return F.udf(lambda _: TaskContext.get().taskAttemptId(), "long")(column)


def test_judged_buckets_are_counted_in_tasks_of_their_own(spark):
    store = tempfile.mkdtemp(prefix="kpiforge-judge-")
    batch = spark.range(0, 8, 1, 4).select(
        F.expr("timestamp_ntz '2025-03-01' + make_dt_interval(0, id)").alias("ts"), F.lit("a").alias("metric"), _task("id").alias("value"))
    judge_batch(batch, 0, store)
    assert spark.read.parquet(f"{store}/buckets/batch=0").select("value").distinct().count() == 4


def test_streamed_buckets_are_counted_in_tasks_of_their_own(spark):
    folder = tempfile.mkdtemp(prefix="kpiforge-stream-")
    spark.range(0, 96).select(F.expr("timestamp_ntz '2025-03-01' + make_dt_interval(0, id)").alias("time"), F.lit("iOS").alias("os")).write.parquet(
        f"{folder}/message_actions.parquet")
    events = table_stream(spark, folder, "message_actions", MESSAGE_ACTIONS).select("time", "os")
    counts = closed_bucket_counts(events, anomaly.MESSAGE_METRICS, delay="1 hour")
    run_bucket_stream(counts.withColumn("value", _task("value")), f"{folder}/buckets", f"{folder}/checkpoint")
    assert spark.read.parquet(f"{folder}/buckets").select("value").distinct().count() > 1
