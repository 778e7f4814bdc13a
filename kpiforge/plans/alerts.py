"""Anomaly jobs over the message log (Android and iOS sends per 15 minutes) and the feed log
(views and likes per 15 minutes).

``now`` is the moment of a polling check. When it is not given, the jobs use the latest message
time, which replays the check as it would have run at the end of the log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators import anomaly
from kpiforge.sources import latest_time, read_table
from kpiforge.sources.storage import dataset_dir, materialize, write_once

BAND_SIGMAS = 3.0
BAND_ROWS = 6


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_actions").select("time", "os")


def _now(messages: DataFrame, now) -> dt.datetime:
    if now is not None:
        return now if isinstance(now, dt.datetime) else dt.datetime.fromisoformat(str(now))
    return latest_time(messages)


def message_bucket_counts(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """Android and iOS messages per closed 15-minute bucket since yesterday 00:00."""
    messages = _messages(spark, data_dir)
    start, end = anomaly.closed_bucket_range(_now(messages, now))
    return anomaly.with_labels(anomaly.bucket_counts(messages, anomaly.MESSAGE_METRICS, start=start, end=end))


def message_bucket_counts_filled(spark: SparkSession, data_dir: str, now=None) -> DataFrame:
    """As :func:`message_bucket_counts`, with empty buckets present as 0 so outages show."""
    messages = _messages(spark, data_dir)
    start, end = anomaly.closed_bucket_range(_now(messages, now))
    return anomaly.with_labels(anomaly.bucket_counts(messages, anomaly.MESSAGE_METRICS, start=start, end=end,
                                                     fill_gaps=True))


def _message_series(spark, data_dir) -> DataFrame:
    return anomaly.bucket_counts(_messages(spark, data_dir), anomaly.MESSAGE_METRICS)


def message_sigma_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred three-sigma chart bands for the whole message history."""
    bands = anomaly.sigma_bands(_message_series(spark, data_dir), BAND_SIGMAS, BAND_ROWS, look_ahead=True)
    return bands.select("ts", "metric", "value", "mean", "std", "lower", "upper")


def _backtest(series: DataFrame) -> DataFrame:
    bands = anomaly.sigma_bands(series, BAND_SIGMAS, BAND_ROWS, look_ahead=False)
    return anomaly.anomaly_flags(bands).select("ts", "metric", "value", "lower", "upper", "is_alert")


def message_anomaly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message bucket judged against a band built only from earlier buckets."""
    return _backtest(_message_series(spark, data_dir))


def feed_bucket_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 15-minute bucket of feed views and likes judged the same way."""
    feed = read_table(spark, data_dir, "feed_actions").select("time", "action")
    return _backtest(anomaly.bucket_counts(feed, anomaly.FEED_METRICS))


def message_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert lines for every alerting message bucket in history."""
    judged = anomaly.with_deviation(_backtest(_message_series(spark, data_dir)))
    return (anomaly.alert_text(judged.where("is_alert"))
            .select("ts", "metric", "value", "deviation", "text"))


def message_alert_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every message alert, what each country, city and acquisition source contributed to the jump."""
    messages = read_table(spark, data_dir, "message_actions")
    return anomaly.alert_breakdown(messages, _backtest(_message_series(spark, data_dir)), ["country", "city", "source"],
                                   anomaly.MESSAGE_METRICS)


def feed_bucket_alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert lines for every alerting 15-minute bucket of feed views and likes in history."""
    feed = read_table(spark, data_dir, "feed_actions").select("time", "action")
    judged = anomaly.with_deviation(_backtest(anomaly.bucket_counts(feed, anomaly.FEED_METRICS)))
    return (anomaly.alert_text(judged.where("is_alert"))
            .select("ts", "metric", "value", "deviation", "text"))


def message_alert_check(spark: SparkSession, data_dir: str, now=None, outbox_dir: str | None = None) -> DataFrame:
    """The polling check: judge the last closed bucket of each metric against its band, computed
    on the buckets since yesterday 00:00, and append alert lines to the outbox.

    The outbox folder of a check is keyed by the checked bucket and written at most once, so a
    rerun for the same ``now`` adds nothing."""
    messages = _messages(spark, data_dir)
    now = _now(messages, now)
    start, end = anomaly.closed_bucket_range(now)
    series = anomaly.bucket_counts(messages, anomaly.MESSAGE_METRICS, start=start, end=end)
    judged = anomaly.with_deviation(anomaly.anomaly_flags(
        anomaly.sigma_bands(series, BAND_SIGMAS, BAND_ROWS, look_ahead=False)))
    result = materialize(anomaly.latest_per_series(judged)
                         .select("ts", "metric", "value", "lower", "upper", "is_alert", "deviation"))
    alerts = anomaly.alert_text(result.where("is_alert")).select("ts", "metric", "value", "deviation", "text")
    if alerts.take(1):
        key = end.strftime("%Y%m%dT%H%M")
        write_once(alerts.coalesce(1), f"{outbox_dir or dataset_dir(spark, data_dir)}/alert_outbox/check={key}")
    return result


MESSAGE_SERIES_SQL = """
SELECT ts, metric, value FROM (
  SELECT date_trunc('hour', time) + INTERVAL (minute(time) // 15 * 15) MINUTE AS ts,
         CAST(count(*) FILTER (WHERE os = 'Android') AS BIGINT) AS sent_from_Android,
         CAST(count(*) FILTER (WHERE os = 'iOS') AS BIGINT) AS sent_from_iOS
  FROM message_actions GROUP BY 1) UNPIVOT (value FOR metric IN (sent_from_Android, sent_from_iOS))
"""

FEED_SERIES_SQL = """
SELECT ts, metric, value FROM (
  SELECT date_trunc('hour', time) + INTERVAL (minute(time) // 15 * 15) MINUTE AS ts,
         CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
         CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
  FROM feed_actions GROUP BY 1) UNPIVOT (value FOR metric IN (views, likes))
"""


def bands_sql(series_sql: str, look_ahead: bool, key: str = "metric", order: str = "ts") -> str:
    """Band columns over a ``key, order, value`` series in DuckDB SQL."""
    ahead = "2 FOLLOWING" if look_ahead else "CURRENT ROW"
    return f"""
WITH s AS ({series_sql}),
b AS (SELECT *,
   CASE WHEN count(value) OVER p = 6 THEN round_even(avg(value::DOUBLE) OVER p * 10, 0) / 10 END AS mean,
   CASE WHEN count(value) OVER p = 6 THEN round_even(stddev_samp(value::DOUBLE) OVER p * 100, 0) / 100 END AS std
 FROM s WINDOW p AS (PARTITION BY {key} ORDER BY {order} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)),
r AS (SELECT *, mean + 3 * std AS ru, mean - 3 * std AS rl FROM b)
SELECT *, avg(rl) OVER c AS lower, avg(ru) OVER c AS upper,
       coalesce(value > avg(ru) OVER c OR value < avg(rl) OVER c, false) AS is_alert
FROM r WINDOW c AS (PARTITION BY {key} ORDER BY {order} ROWS BETWEEN 3 PRECEDING AND {ahead})
"""


_NOW = "(SELECT max(time) FROM message_actions)"
_START = f"({_NOW}::DATE - 1)::TIMESTAMP"
_END = f"(date_trunc('hour', {_NOW}) + INTERVAL (minute({_NOW}) // 15 * 15) MINUTE)"

MESSAGE_BUCKET_COUNTS_SQL = f"""
SELECT ts, ts::DATE AS date, strftime(ts, '%H:%M') AS hm, metric, value FROM (
SELECT ts, metric, value FROM (
  SELECT date_trunc('hour', time) + INTERVAL (minute(time) // 15 * 15) MINUTE AS ts,
         CAST(count(*) FILTER (WHERE os = 'Android') AS BIGINT) AS sent_from_Android,
         CAST(count(*) FILTER (WHERE os = 'iOS') AS BIGINT) AS sent_from_iOS
  FROM message_actions WHERE time >= {_START} AND time < {_END} GROUP BY 1)
UNPIVOT (value FOR metric IN (sent_from_Android, sent_from_iOS)))
"""

MESSAGE_BUCKET_COUNTS_FILLED_SQL = f"""
WITH c AS ({MESSAGE_BUCKET_COUNTS_SQL}),
g AS (SELECT ts, metric FROM generate_series({_START}, {_END} - INTERVAL 15 MINUTE, INTERVAL 15 MINUTE) t(ts),
      (VALUES ('sent_from_Android'), ('sent_from_iOS')) m(metric))
SELECT g.ts, g.ts::DATE AS date, strftime(g.ts, '%H:%M') AS hm, g.metric, CAST(coalesce(c.value, 0) AS BIGINT) AS value
FROM g LEFT JOIN c ON c.ts = g.ts AND c.metric = g.metric
"""

MESSAGE_SIGMA_BANDS_SQL = f"""
SELECT ts, metric, value, mean, std, lower, upper FROM ({bands_sql(MESSAGE_SERIES_SQL, True)})
"""

MESSAGE_ANOMALY_BACKTEST_SQL = f"""
SELECT ts, metric, value, lower, upper, is_alert FROM ({bands_sql(MESSAGE_SERIES_SQL, False)})
"""

FEED_BUCKET_ANOMALIES_SQL = f"""
SELECT ts, metric, value, lower, upper, is_alert FROM ({bands_sql(FEED_SERIES_SQL, False)})
"""

MESSAGE_ALERT_CHECK_SQL = f"""
WITH j AS ({bands_sql("SELECT ts, metric, value FROM (" + MESSAGE_BUCKET_COUNTS_SQL + ")", False)}),
d AS (SELECT *, 1 - value::DOUBLE / NULLIF(lag(value) OVER (PARTITION BY metric ORDER BY ts), 0) AS deviation,
             row_number() OVER (PARTITION BY metric ORDER BY ts DESC) AS rn FROM j)
SELECT ts, metric, value, lower, upper, is_alert, deviation FROM d WHERE rn = 1
"""

# Buckets closed under a two-day event-time delay: those ending at or before max(time) - 2 days.
_CLOSED = "ts + INTERVAL 15 MINUTE <= (SELECT max(time) FROM message_actions) - INTERVAL 2 DAY"

STREAM_MESSAGE_BUCKET_COUNTS_SQL = f"SELECT ts, metric, value FROM ({MESSAGE_SERIES_SQL}) WHERE {_CLOSED}"

MESSAGE_ALERT_STREAM_SQL = f"SELECT * FROM ({MESSAGE_ANOMALY_BACKTEST_SQL}) WHERE {_CLOSED}"


def _signed_percent_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN 'n/a' ELSE printf('%+.2f%%', round_even({x} * 100 * 100, 0) / 100) END"


MESSAGE_ALERT_MESSAGES_SQL = f"""
WITH j AS ({bands_sql(MESSAGE_SERIES_SQL, False)}),
d AS (SELECT *, 1 - value::DOUBLE / NULLIF(lag(value) OVER (PARTITION BY metric ORDER BY ts), 0) AS deviation FROM j)
SELECT ts, metric, value, deviation,
       printf('Metric %s at %s: %d (deviation from previous bucket %s)', metric, strftime(ts, '%Y-%m-%d %H:%M'), value,
              {_signed_percent_sql('deviation')}) AS text
FROM d WHERE is_alert
"""


FEED_BUCKET_ALERT_MESSAGES_SQL = MESSAGE_ALERT_MESSAGES_SQL.replace(
    bands_sql(MESSAGE_SERIES_SQL, False), bands_sql(FEED_SERIES_SQL, False))
