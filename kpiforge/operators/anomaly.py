"""Anomaly detection on bucketed event counts.

* ``bucket_counts``: conditional counts per fixed-width time bucket (15 minutes by default), as a
  long ``ts, metric, value`` series; empty buckets are absent unless ``fill_gaps``.
* ``sigma_bands``: for each series row, the mean (1 decimal) and sample std (2 decimals, ties to
  even) of the ``n`` previous rows, the raw band ``mean +/- a * std``, and the band smoothed by an
  average of the raw bounds over nearby rows. ``look_ahead=True`` is the centred chart band
  (rows i-3..i+2 for n = 6); ``look_ahead=False`` uses rows i-3..i only, so a verdict never depends
  on later buckets.
* ``anomaly_flags``: a value strictly outside its band; no band means no alert.
* ``alert_breakdown``: how much each country, city or other attribute contributed to an alert's jump.
* ``alert_messages``: deviation from the previous bucket (``1 - value / previous``) and a text line.

Series are already aggregated (one row per bucket), so each series window runs on one task with a
few thousand rows per year of 15-minute buckets; the raw events are never windowed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.columns import (drop_deviation, floor_minutes, ntz_literal, ratio, round_half_even,
                                        signed_percent)
from kpiforge.operators.ranking import join_group_rows

# Series of the two logs: metric name -> (column, value the column must equal exactly).
MESSAGE_METRICS = {"sent_from_Android": ("os", "Android"), "sent_from_iOS": ("os", "iOS")}
FEED_METRICS = {"views": ("action", "view"), "likes": ("action", "like")}


def _condition(spec) -> Column:
    if isinstance(spec, Column):
        return spec
    column, value = spec
    return F.col(column) == F.lit(value)


def bucket_counts(events: DataFrame, metrics: Mapping[str, Column | tuple[str, str]], ts: str = "time", minutes: int = 15,
                  start=None, end=None, fill_gaps: bool = False) -> DataFrame:
    """Rows per bucket meeting each metric's condition, for buckets in ``[start, end)``.

    A bucket with rows gets one row per metric (0 when none match); a bucket without rows has no
    row unless ``fill_gaps``, which needs ``start`` and ``end``."""
    if start is not None:
        events = events.where(F.col(ts) >= ntz_literal(start))
    if end is not None:
        events = events.where(F.col(ts) < ntz_literal(end))
    names = list(metrics)
    counts = (events.groupBy(floor_minutes(ts, minutes).alias("ts"))
              .agg(*[F.count_if(_condition(metrics[m])).alias(f"_m{i}") for i, m in enumerate(names)]))
    long = counts.select("ts", F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"_m{i}").cast("long").alias("value"))
        for i, m in enumerate(names)])))
    if fill_gaps:
        if start is None or end is None:
            raise ValueError("fill_gaps needs start and end")
        spark = events.sparkSession
        spine = spark.range(1).select(F.explode(F.sequence(
            ntz_literal(start), ntz_literal(end) - F.make_dt_interval(mins=F.lit(minutes)),
            F.make_dt_interval(mins=F.lit(minutes)))).alias("ts"))
        spine = spine.select("ts", F.explode(F.array(*[F.lit(m) for m in names])).alias("metric"))
        long = (spine.join(long, ["ts", "metric"], "left")
                .select("ts", "metric", F.coalesce("value", F.lit(0)).cast("long").alias("value")))
    return long


def with_labels(series: DataFrame) -> DataFrame:
    """Add the bucket's date and ``HH:mm`` label."""
    return series.select("ts", F.to_date("ts").alias("date"), F.date_format("ts", "HH:mm").alias("hm"),
                         "metric", "value")


#: Bounds are added up in units of one ten-thousandth.
_SCALE = 10_000


def sigma_bands(series: DataFrame, a: float = 3.0, n: int = 6, look_ahead: bool = True,
                key: str = "metric", order: str = "ts", value: str = "value") -> DataFrame:
    """Add ``mean, std, lower, upper`` to every series row (see module notes)."""
    w = Window.partitionBy(key).orderBy(order)
    prev = w.rowsBetween(-n, -1)
    full = F.count(F.col(value)).over(prev) == n
    mean = F.when(full, round_half_even(F.avg(F.col(value).cast("double")).over(prev), 1))
    std = F.when(full, round_half_even(F.stddev_samp(F.col(value).cast("double")).over(prev), 2))
    raw = series.withColumn("mean", mean).withColumn("std", std)
    # Mean and std have few decimals, so whole multiples of 1 / _SCALE are exact, their sums too. The one
    # division at the end gives a bound that equals a value exactly when it should.
    centre, spread = (F.rint(x * _SCALE).cast("long") for x in (F.col("mean"), F.lit(a) * F.col("std")))
    smooth = w.rowsBetween(-(n // 2), (n - 1) // 2 if look_ahead else 0)
    return raw.withColumns({"_upper": centre + spread, "_lower": centre - spread}).withColumns({
        bound: F.sum(f"_{bound}").over(smooth) / (F.count(f"_{bound}").over(smooth) * _SCALE)
        for bound in ("upper", "lower")}).drop("_upper", "_lower")


def anomaly_flags(bands: DataFrame, value: str = "value") -> DataFrame:
    """``is_alert``: value strictly above ``upper`` or below ``lower``; false without a band."""
    test = (F.col(value) > F.col("upper")) | (F.col(value) < F.col("lower"))
    return bands.withColumn("is_alert", F.coalesce(test, F.lit(False)))


def with_deviation(series: DataFrame, key: str = "metric", order: str = "ts", value: str = "value") -> DataFrame:
    """``deviation = 1 - value / previous row's value`` in the same series (positive for a drop)."""
    prev = F.lag(value).over(Window.partitionBy(key).orderBy(order))
    return series.withColumn("deviation", drop_deviation(F.col(value), prev))


def alert_text(df: DataFrame) -> DataFrame:
    text = F.format_string("Metric %s at %s: %d (deviation from previous bucket %s)",
                           F.col("metric"), F.date_format("ts", "yyyy-MM-dd HH:mm"), F.col("value"),
                           signed_percent("deviation"))
    return df.withColumn("text", text)


def alert_breakdown(events: DataFrame, judged: DataFrame, dimensions: Sequence[str], metrics: Mapping[str, tuple[str, str]],
                    ts: str = "time", minutes: int = 15) -> DataFrame:
    """What each value of each dimension contributed to the jump of every alert.

    ``judged`` is a series with ``ts, metric, is_alert``; an alert's bucket is compared with the series' row
    before it. One row per alert, dimension and value (``level``, NULL being one) found in either bucket:
    ``value_now``, ``value_before``, ``change`` and ``share`` of the dimension's whole change, NULL when that
    is 0. The alerts are a few buckets and sent to the events, of which only those in such buckets move."""
    before = F.lag("ts").over(Window.partitionBy("metric").orderBy("ts"))
    alerts = judged.withColumn("_before", before).where("is_alert").select("ts", "metric", F.inline(F.array(
        *[F.struct(F.col(bucket).alias("_bucket"), F.lit(now).alias("_now")) for bucket, now in (("ts", 1), ("_before", 0))])))
    matching = F.filter(F.array(*[F.when(_condition(spec), F.lit(name)) for name, spec in metrics.items()]),
                        lambda name: name.isNotNull())
    rows = events.select(floor_minutes(ts, minutes).alias("_bucket"), F.explode(matching).alias("metric"), *dimensions)
    counts = (join_group_rows(rows, alerts, ["_bucket", "metric"])
              .select("ts", "metric", "_now", F.inline(F.array(*[
                  F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("level")) for d in dimensions])))
              .groupBy("ts", "metric", "dimension", "level")
              .agg(F.count_if(F.col("_now") == 1).alias("value_now"), F.count_if(F.col("_now") == 0).alias("value_before"))
              .withColumn("change", F.col("value_now") - F.col("value_before")))
    return counts.withColumn("share", ratio("change", F.sum("change").over(Window.partitionBy("ts", "metric", "dimension"))))


def latest_per_series(df: DataFrame, key: str = "metric", order: str = "ts") -> DataFrame:
    """The last row of every series (a per-key top-1, planned as a group limit)."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def closed_bucket_range(now: dt.datetime, minutes: int = 15) -> tuple[dt.datetime, dt.datetime]:
    """From 00:00 of the day before ``now`` up to the start of ``now``'s (still open) bucket."""
    start = dt.datetime.combine(now.date() - dt.timedelta(days=1), dt.time())
    midnight = dt.datetime.combine(now.date(), dt.time())
    open_start = midnight + dt.timedelta(minutes=((now - midnight).seconds // 60 // minutes) * minutes)
    return start, open_start
