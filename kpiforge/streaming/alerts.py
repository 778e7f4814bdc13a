"""Streaming alerts: each closed 15-minute bucket is judged once against its three-sigma band.

``foreachBatch`` receives the buckets the watermark closed in that micro-batch. A verdict depends on the
``2n - 3`` rows before it (9 for n = 6), so every batch leaves that many buckets of each series for the next
one, and reads only those of the batch before: its cost doesn't grow with the number of earlier batches. The
verdicts of the new buckets are stored, and the alerting ones in the outbox. Every write goes to a folder keyed
by batch id and is skipped if already committed, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.operators import anomaly
from kpiforge.sources.storage import write_once

BUCKET_SCHEMA = "ts timestamp_ntz, metric string, value long"
JUDGED_SCHEMA = "ts timestamp_ntz, metric string, value long, lower double, upper double, is_alert boolean"


def judge_batch(batch: DataFrame, batch_id: int, store_dir: str, a: float = 3.0, n: int = 6) -> None:
    """Store and judge the buckets of one micro-batch (see module notes). Batch ids count up from 0."""
    spark = batch.sparkSession
    # Not coalesce: it would let one task hold the counts of all partitions.
    write_once(batch.select("ts", "metric", "value").repartition(1), f"{store_dir}/buckets/batch={batch_id}")
    series = (spark.read.schema(BUCKET_SCHEMA).parquet(f"{store_dir}/buckets/batch={batch_id}").withColumn("_new", F.lit(True)))
    if batch_id > 0:
        earlier = spark.read.schema(BUCKET_SCHEMA).parquet(f"{store_dir}/recent/batch={batch_id - 1}")
        series = series.unionByName(earlier.withColumn("_new", F.lit(False)))
    newest = F.row_number().over(Window.partitionBy("metric").orderBy(F.desc("ts")))
    write_once(series.withColumn("_rank", newest).where(F.col("_rank") <= 2 * n - 3).select("ts", "metric", "value").coalesce(1),
               f"{store_dir}/recent/batch={batch_id}")
    judged = anomaly.with_deviation(anomaly.anomaly_flags(anomaly.sigma_bands(series, a, n, look_ahead=False))).where("_new")
    write_once(judged.select("ts", "metric", "value", "lower", "upper", "is_alert", "deviation").coalesce(1),
               f"{store_dir}/judged/batch={batch_id}")
    alerts = spark.read.parquet(f"{store_dir}/judged/batch={batch_id}").where("is_alert")
    write_once(anomaly.alert_text(alerts).select("ts", "metric", "value", "deviation", "text").coalesce(1),
               f"{store_dir}/outbox/batch={batch_id}")
