"""Daily KPI report jobs over ``feed_actions`` and ``message_actions``.

``as_of`` is the day the report is produced; it covers the day before. When it is not given, the
jobs use the day after the latest event in the logs they read, searched from today backwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.columns import date_literal, ntz_literal
from kpiforge.operators import kpi
from kpiforge.sources import latest_time, read_table
from kpiforge.sources.storage import dataset_dir, has_version, materialize, read_latest, write_version

WINDOW_DAYS = 8
LOOKBACK_DAYS = 90
WEEK = 7


def _logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feed_actions"), read_table(spark, data_dir, "message_actions")


def report_date(as_of, *logs: DataFrame) -> dt.date:
    """``as_of``, or the day after the latest event in ``logs``."""
    if as_of is not None:
        return kpi.to_date(as_of)
    last = latest_time(*logs)
    return (last.date() if last is not None else dt.date.today()) + dt.timedelta(days=1)


def _window(as_of) -> tuple[dt.date, dt.date]:
    end = kpi.to_date(as_of)
    return end - dt.timedelta(days=WINDOW_DAYS), end


def _resolve(spark, data_dir, as_of):
    feed, messages = _logs(spark, data_dir)
    return feed, messages, report_date(as_of, feed, messages)


def dau_by_platform(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Daily active users over both logs for the 8 days before ``as_of``, total and per platform."""
    feed, messages, as_of = _resolve(spark, data_dir, as_of)
    return kpi.dau_by_platform(feed, messages, *_window(as_of))


def feed_daily_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Feed users, views, likes and CTR for the 8 days before ``as_of``."""
    feed = read_table(spark, data_dir, "feed_actions")
    return kpi.feed_daily(feed, *_window(report_date(as_of, feed)))


def messenger_daily_metrics(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Senders, messages and messages per sender for the 8 days before ``as_of``."""
    messages = read_table(spark, data_dir, "message_actions")
    return kpi.messenger_daily(messages, *_window(report_date(as_of, messages)))


def new_users_by_source(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """New users per report-window day, total and per source, from a 90-day lookback."""
    feed, messages, as_of = _resolve(spark, data_dir, as_of)
    return kpi.new_users(feed, messages, as_of, LOOKBACK_DAYS, WINDOW_DAYS)


def _period_change(feed, messages, as_of) -> DataFrame:
    start, end = _window(as_of)
    user_day = materialize(kpi.user_day_activity(feed, messages, end - dt.timedelta(days=LOOKBACK_DAYS), end))
    long = kpi.report_metrics_long(user_day, since=start, window_start=start)
    return kpi.period_change(long, end - dt.timedelta(days=1))


def kpi_period_change(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The 13 metrics of the report day with day-over-day and week-over-week change."""
    feed, messages, as_of = _resolve(spark, data_dir, as_of)
    return _period_change(feed, messages, as_of).select("metric", "value", "prev1", "prev7", "dod", "wow")


def daily_kpi_report(spark: SparkSession, data_dir: str, as_of=None, outbox_dir: str | None = None) -> DataFrame:
    """The report day's 13 lines, written to the report outbox (partitioned by report date).

    A rerun for the same ``as_of`` adds a newer version of that date's partition; readers of the
    outbox see only the newest, so the date keeps exactly one copy of its 13 rows."""
    feed, messages, as_of = _resolve(spark, data_dir, as_of)
    report_day = as_of - dt.timedelta(days=1)
    rows = (kpi.report_text(_period_change(feed, messages, as_of))
            .select(F.lit(report_day).alias("report_date"), "section", "metric", "value", "dod", "wow", "text"))
    path = f"{outbox_dir or dataset_dir(spark, data_dir)}/report_outbox"
    write_version(rows.coalesce(1), path, ("report_date",))
    return (read_latest(spark, path, rows.schema)
            .where(F.col("report_date") == F.lit(report_day))
            .select("report_date", "section", "metric", "value", "dod", "wow", "text"))


def kpi_report_outbox_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report date in the outbox with its 13 lines from the newest run, to audit reruns."""
    return kpi.newest_reports(read_table(spark, data_dir, "report_outbox"))


def user_first_seen(spark: SparkSession, data_dir: str, output_dir: str | None = None, since=None) -> DataFrame:
    """First date and time of every (user, source) pair over both logs, written as a table.

    With ``since`` (a date) and an existing table, only log rows from that date on are read and
    folded into the stored table (the earliest time of each pair wins), so later days are merged
    in without recomputing history; otherwise the table is built from the whole logs."""
    feed, messages = _logs(spark, data_dir)
    path = f"{output_dir or dataset_dir(spark, data_dir)}/user_first_seen"
    if since is not None and has_version(spark, path):
        start = kpi.to_date(since)
        fresh = kpi.first_seen(feed.where(F.col("time") >= F.lit(str(start)).cast("timestamp_ntz")),
                               messages.where(F.col("time") >= F.lit(str(start)).cast("timestamp_ntz")))
        table = kpi.merge_first_seen(read_latest(spark, path), fresh)
    else:
        table = kpi.first_seen(feed, messages)
    write_version(materialize(table), path)
    return read_latest(spark, path)


def _history(feed: DataFrame, messages: DataFrame, first_day: dt.date | None = None,
             last_day: dt.date | None = None) -> DataFrame:
    """Metrics and changes of the days from ``first_day`` to ``last_day`` within the logs' span. Only those
    days, the week before and the lookback of that week's new users are read."""
    start = (first_day or dt.date(1, 4, 11)) - dt.timedelta(days=WEEK + LOOKBACK_DAYS)
    end = (last_day or dt.date(9999, 12, 30)) + dt.timedelta(days=1)
    user_day = materialize(kpi.user_day_activity(feed, messages, start, end))
    first, last = user_day.agg(F.min("date"), F.max("date")).first()
    logs = kpi.activity(feed, messages)
    # Events beyond the days read mean that the span goes on there, even where those days are empty.
    if first_day and not kpi.in_days(logs, dt.date(1, 1, 1), start).isEmpty():
        first = first_day - dt.timedelta(days=WEEK)
    if last_day and not logs.where(F.col("time") >= ntz_literal(end)).isEmpty():
        last = last_day
    long = kpi.report_metrics_long(user_day, lookback=LOOKBACK_DAYS)
    if first is None or last is None:
        return kpi.history(long)
    rows = kpi.history(long, max(first, first_day - dt.timedelta(days=WEEK)) if first_day else first, max(first, last))
    return rows.where(F.col("date") >= date_literal(first_day)) if first_day else rows


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 metrics and their changes for every day from the first to the last event day."""
    feed, messages = _logs(spark, data_dir)
    return _history(feed, messages)


def kpi_history_backfill(spark: SparkSession, data_dir: str, first_day=None, last_day=None,
                         output_dir: str | None = None) -> DataFrame:
    """Write the metric history partitioned by date and return it.

    ``first_day``/``last_day`` limit the dates written (a rerun of a range replaces only those
    dates); values are always computed over enough history for the 90-day lookback and the
    week-over-week change."""
    feed, messages = _logs(spark, data_dir)
    first_day, last_day = (kpi.to_date(day) if day is not None else None for day in (first_day, last_day))
    hist = _history(feed, messages, first_day, last_day)
    path = f"{output_dir or dataset_dir(spark, data_dir)}/kpi_history"
    write_version(hist.repartition("date"), path, ("date",))
    out = read_latest(spark, path, hist.schema)
    if first_day is not None:
        out = out.where(F.col("date") >= date_literal(first_day))
    if last_day is not None:
        out = out.where(F.col("date") <= date_literal(last_day))
    return out.select("date", "metric", "value", "dod", "wow")


def dau_approx_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily users over the whole log (HyperLogLog++, about 1% relative error)."""
    feed, messages = _logs(spark, data_dir)
    return kpi.dau_approx_by_platform(feed, messages)


_AS_OF = "(SELECT max(time)::DATE + 1 FROM (SELECT time FROM feed_actions UNION ALL SELECT time FROM message_actions))"

DAU_BY_PLATFORM_SQL = f"""
WITH a AS (SELECT user_id, time, os FROM feed_actions UNION ALL SELECT user_id, time, os FROM message_actions)
SELECT time::DATE AS date, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT CASE WHEN os = 'iOS' THEN user_id END) AS BIGINT) AS users_ios,
       CAST(count(DISTINCT CASE WHEN os = 'Android' THEN user_id END) AS BIGINT) AS users_android
FROM a WHERE time::DATE BETWEEN {_AS_OF} - 8 AND {_AS_OF} - 1 GROUP BY 1
"""

FEED_DAILY_METRICS_SQL = f"""
SELECT time::DATE AS date, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       count(*) FILTER (WHERE action = 'like')::DOUBLE / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions WHERE time::DATE BETWEEN {_AS_OF} - 8 AND {_AS_OF} - 1 GROUP BY 1
"""

MESSENGER_DAILY_METRICS_SQL = f"""
SELECT time::DATE AS date, CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(*) AS BIGINT) AS messages,
       count(*)::DOUBLE / count(DISTINCT user_id) AS mpu
FROM message_actions WHERE time::DATE BETWEEN {_AS_OF} - 8 AND {_AS_OF} - 1 GROUP BY 1
"""

NEW_USERS_BY_SOURCE_SQL = f"""
WITH a AS (SELECT user_id, source, time FROM feed_actions UNION ALL SELECT user_id, source, time FROM message_actions),
f AS (SELECT user_id, source, min(time::DATE) AS d FROM a
      WHERE time::DATE BETWEEN {_AS_OF} - 90 AND {_AS_OF} - 1 GROUP BY user_id, source)
SELECT d AS date, CAST(count(DISTINCT user_id) AS BIGINT) AS new_users,
       CAST(count(DISTINCT CASE WHEN source = 'ads' THEN user_id END) AS BIGINT) AS new_ads,
       CAST(count(DISTINCT CASE WHEN source = 'organic' THEN user_id END) AS BIGINT) AS new_organic
FROM f WHERE d >= {_AS_OF} - 8 GROUP BY d
"""

USER_FIRST_SEEN_SQL = """
WITH a AS (SELECT user_id, source, time FROM feed_actions UNION ALL SELECT user_id, source, time FROM message_actions)
SELECT user_id, source, min(time)::DATE AS first_date, min(time) AS first_time FROM a GROUP BY user_id, source
"""

_DAILY_LONG = f"""
m AS (
  SELECT date, 'dau' AS metric, users::DOUBLE AS value FROM ({DAU_BY_PLATFORM_SQL})
  UNION ALL SELECT date, 'dau_ios', users_ios FROM ({DAU_BY_PLATFORM_SQL})
  UNION ALL SELECT date, 'dau_android', users_android FROM ({DAU_BY_PLATFORM_SQL})
  UNION ALL SELECT date, 'feed_users', users FROM ({FEED_DAILY_METRICS_SQL})
  UNION ALL SELECT date, 'views', views FROM ({FEED_DAILY_METRICS_SQL})
  UNION ALL SELECT date, 'likes', likes FROM ({FEED_DAILY_METRICS_SQL})
  UNION ALL SELECT date, 'ctr', ctr FROM ({FEED_DAILY_METRICS_SQL})
  UNION ALL SELECT date, 'messenger_users', users FROM ({MESSENGER_DAILY_METRICS_SQL})
  UNION ALL SELECT date, 'messages', messages FROM ({MESSENGER_DAILY_METRICS_SQL})
  UNION ALL SELECT date, 'messages_per_user', mpu FROM ({MESSENGER_DAILY_METRICS_SQL})
  UNION ALL SELECT date, 'new_users', new_users FROM ({NEW_USERS_BY_SOURCE_SQL})
  UNION ALL SELECT date, 'new_users_ads', new_ads FROM ({NEW_USERS_BY_SOURCE_SQL})
  UNION ALL SELECT date, 'new_users_organic', new_organic FROM ({NEW_USERS_BY_SOURCE_SQL})),
k AS (SELECT * FROM (VALUES ('dau','count'),('dau_ios','count'),('dau_android','count'),('feed_users','count'),
      ('views','count'),('likes','count'),('ctr','ratio'),('messenger_users','count'),('messages','count'),
      ('messages_per_user','ratio'),('new_users','count'),('new_users_ads','count'),('new_users_organic','count')) t(metric, kind))
"""

KPI_PERIOD_CHANGE_SQL = f"""
WITH {_DAILY_LONG},
v AS (SELECT k.metric, k.kind,
        max(value) FILTER (WHERE date = {_AS_OF} - 1) AS v0,
        max(value) FILTER (WHERE date = {_AS_OF} - 2) AS v1,
        max(value) FILTER (WHERE date = {_AS_OF} - 8) AS v7
      FROM k LEFT JOIN m USING (metric) GROUP BY k.metric, k.kind),
f AS (SELECT metric,
        CASE WHEN kind = 'count' THEN coalesce(v0, 0) ELSE v0 END AS value,
        CASE WHEN kind = 'count' THEN coalesce(v1, 0) ELSE v1 END AS prev1,
        CASE WHEN kind = 'count' THEN coalesce(v7, 0) ELSE v7 END AS prev7 FROM v)
SELECT metric, value, prev1, prev7, (value - prev1) / NULLIF(prev1, 0) AS dod, (value - prev7) / NULLIF(prev7, 0) AS wow FROM f
"""



def kpi_history_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a report metric leaves its three-sigma band of the previous six days.

    Each metric's series is its non-NULL daily values; the band is the trailing (no look-ahead)
    band of the alert job."""
    from kpiforge.operators import anomaly
    hist = kpi_history(spark, data_dir).where(F.col("value").isNotNull())
    bands = anomaly.sigma_bands(hist, 3.0, 6, look_ahead=False, key="metric", order="date")
    return anomaly.anomaly_flags(bands).select("date", "metric", "value", "lower", "upper", "is_alert")


KPI_HISTORY_BACKFILL_SQL = """
WITH a AS (SELECT user_id, time, os, source, action, true AS f FROM feed_actions
           UNION ALL SELECT user_id, time, os, source, NULL, false FROM message_actions),
span AS (SELECT min(time)::DATE AS lo, max(time)::DATE AS hi FROM a),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS date FROM span),
ud AS (SELECT time::DATE AS date, user_id, bool_or(os = 'iOS') AS ios, bool_or(os = 'Android') AS android,
              bool_or(f) AS in_feed, bool_or(NOT f) AS in_msg, count(*) FILTER (WHERE action = 'view') AS views,
              count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE NOT f) AS messages
       FROM a GROUP BY 1, 2),
d AS (SELECT date, count(*) AS dau, count(*) FILTER (WHERE ios) AS dau_ios, count(*) FILTER (WHERE android) AS dau_android,
             count(*) FILTER (WHERE in_feed) AS feed_users, sum(views) AS views, sum(likes) AS likes,
             count(*) FILTER (WHERE in_msg) AS messenger_users, sum(messages) AS messages
      FROM ud GROUP BY date),
p AS (SELECT DISTINCT user_id, source, time::DATE AS date FROM a),
pl AS (SELECT *, lag(date) OVER (PARTITION BY user_id, source ORDER BY date) AS prev FROM p),
n AS (SELECT date, count(DISTINCT user_id) AS new_users,
             count(DISTINCT CASE WHEN source = 'ads' THEN user_id END) AS new_users_ads,
             count(DISTINCT CASE WHEN source = 'organic' THEN user_id END) AS new_users_organic
      FROM pl WHERE prev IS NULL OR date - prev >= 90 GROUP BY date),
w AS (SELECT days.date,
        coalesce(d.dau, 0)::DOUBLE AS dau, coalesce(d.dau_ios, 0)::DOUBLE AS dau_ios, coalesce(d.dau_android, 0)::DOUBLE AS dau_android,
        coalesce(d.feed_users, 0)::DOUBLE AS feed_users, coalesce(d.views, 0)::DOUBLE AS views, coalesce(d.likes, 0)::DOUBLE AS likes,
        d.likes::DOUBLE / NULLIF(d.views, 0) AS ctr,
        coalesce(d.messenger_users, 0)::DOUBLE AS messenger_users, coalesce(d.messages, 0)::DOUBLE AS messages,
        d.messages::DOUBLE / NULLIF(d.messenger_users, 0) AS messages_per_user,
        coalesce(n.new_users, 0)::DOUBLE AS new_users, coalesce(n.new_users_ads, 0)::DOUBLE AS new_users_ads,
        coalesce(n.new_users_organic, 0)::DOUBLE AS new_users_organic
      FROM days LEFT JOIN d USING (date) LEFT JOIN n USING (date)),
l AS (SELECT date, metric, value FROM w UNPIVOT INCLUDE NULLS (value FOR metric IN
        (dau, dau_ios, dau_android, feed_users, views, likes, ctr, messenger_users, messages, messages_per_user,
         new_users, new_users_ads, new_users_organic)))
SELECT date, metric, value,
       (value - lag(value, 1) OVER m) / NULLIF(lag(value, 1) OVER m, 0) AS dod,
       (value - lag(value, 7) OVER m) / NULLIF(lag(value, 7) OVER m, 0) AS wow
FROM l WINDOW m AS (PARTITION BY metric ORDER BY date)
"""


def _history_anomalies_sql() -> str:
    from kpiforge.plans.alerts import bands_sql
    series = f"SELECT date, metric, value FROM ({KPI_HISTORY_BACKFILL_SQL}) WHERE value IS NOT NULL"
    return f"SELECT date, metric, value, lower, upper, is_alert FROM ({bands_sql(series, False, 'metric', 'date')})"


KPI_HISTORY_ANOMALIES_SQL = _history_anomalies_sql()


def _daily_report_sql() -> str:
    from kpiforge.operators.kpi import METRICS
    from kpiforge.plans.alerts import _signed_percent_sql
    labels = ", ".join(f"('{m}', '{s}', '{label}')" for m, s, _, label in METRICS)
    value = ("CASE WHEN c.metric IN ('ctr', 'messages_per_user') THEN CASE WHEN value IS NULL THEN 'n/a' "
             "ELSE printf('%.3f', round_even(value * 1000, 0) / 1000) END "
             "ELSE CASE WHEN value IS NULL THEN 'n/a' ELSE CAST(CAST(value AS BIGINT) AS VARCHAR) END END")
    return f"""
WITH c AS ({KPI_PERIOD_CHANGE_SQL}),
l AS (SELECT * FROM (VALUES {labels}) t(metric, section, label))
SELECT {_AS_OF} - 1 AS report_date, l.section, c.metric, c.value, c.dod, c.wow,
       printf('%s: %s (day over day %s, week over week %s)', l.label, {value}, {_signed_percent_sql('dod')},
              {_signed_percent_sql('wow')}) AS text
FROM c JOIN l USING (metric)
"""


DAILY_KPI_REPORT_SQL = _daily_report_sql()
