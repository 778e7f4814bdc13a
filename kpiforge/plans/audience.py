"""Audience jobs over both logs: the clean event table, retention, and the report's metrics per segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.columns import ntz_literal
from kpiforge.operators import audience, events
from kpiforge.sources import read_table
from kpiforge.sources.storage import append_new, dataset_dir, read_latest, write_version


def _logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feed_actions"), read_table(spark, data_dir, "message_actions")


def event_log_ingest(spark: SparkSession, data_dir: str, since=None, output_dir: str | None = None) -> DataFrame:
    """Load both logs into the table ``events``, one folder per event date, and return it.

    Rows of a log that are equal throughout are one event. Each load adds the events that the table doesn't
    hold yet to the folder of their own date, so late rows find their place and a rerun changes nothing. Feed
    rows with an unknown action go to the table ``set_aside`` in the same way. ``since`` (a date) reads only
    rows from then on, for loads that follow an earlier one."""
    feed, messages = _logs(spark, data_dir)
    if since is not None:
        feed, messages = (log.where(F.col("time") >= ntz_literal(since)) for log in (feed, messages))
    base = output_dir or dataset_dir(spark, data_dir)
    found = events.events(feed, messages)
    append_new(found, f"{base}/events", "event_date")
    append_new(feed.where(~events.usable()).withColumn("event_date", F.to_date("time")), f"{base}/set_aside", "event_date")
    return spark.read.schema(found.schema).parquet(f"{base}/events").select(*found.columns)


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New users per day and source, and how many of them come back on each later day."""
    return audience.retention_cohorts(*_logs(spark, data_dir))


def kpi_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily users, views, likes, CTR and messages by platform, source and country, with every subtotal."""
    return audience.metrics_by_segment(*_logs(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every user's visits to the app, written as a table with a folder per date on which they start."""
    path = f"{output_dir or dataset_dir(spark, data_dir)}/user_sessions"
    found = audience.sessions(*_logs(spark, data_dir)).withColumn("session_date", F.to_date("session_start"))
    write_version(found, path, folders=("session_date",))
    return read_latest(spark, path, found.schema).select(*found.columns[:-1])


def audience_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users for every day, and how many were gained, won back or lost."""
    return audience.growth(*_logs(spark, data_dir))


RETENTION_COHORTS_SQL = """
WITH a AS (SELECT user_id, source, time::DATE AS date FROM feed_actions
           UNION SELECT user_id, source, time::DATE FROM message_actions),
c AS (SELECT user_id, source, min(date) AS cohort_date FROM a GROUP BY ALL),
s AS (SELECT cohort_date, source, count(*) AS cohort_users FROM c GROUP BY ALL),
r AS (SELECT cohort_date, source, date - cohort_date AS day_number, count(DISTINCT user_id) AS active_users
      FROM c JOIN (SELECT DISTINCT user_id, date FROM a) USING (user_id) WHERE date >= cohort_date GROUP BY ALL)
SELECT r.cohort_date, r.source, CAST(r.day_number AS INTEGER) AS day_number, s.cohort_users, r.active_users,
       r.active_users / s.cohort_users AS retention
FROM r JOIN s ON r.cohort_date = s.cohort_date AND r.source IS NOT DISTINCT FROM s.source
"""

KPI_BY_SEGMENT_SQL = """
WITH a AS (SELECT time::DATE AS date, os, source, country, user_id, action FROM feed_actions
           UNION ALL SELECT time::DATE, os, source, country, user_id, 'message' FROM message_actions)
SELECT date, CASE WHEN grouping(os, source, country) = 7 THEN 'all' ELSE concat_ws('+', CASE WHEN grouping(os) = 0 THEN 'os' END,
         CASE WHEN grouping(source) = 0 THEN 'source' END, CASE WHEN grouping(country) = 0 THEN 'country' END) END AS slice,
       os, source, country, count(DISTINCT user_id) AS users, count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'like') / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
       count(*) FILTER (WHERE action = 'message') AS messages
FROM a GROUP BY date, CUBE (os, source, country)
"""
