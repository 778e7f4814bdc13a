"""Daily KPI report over the feed log (views and likes) and the message log.

Metrics per calendar day:

* app:       ``dau`` (distinct users over both logs), ``dau_ios``, ``dau_android``
* feed:      ``feed_users``, ``views``, ``likes``, ``ctr = likes / views``
* messenger: ``messenger_users`` (senders), ``messages``, ``messages_per_user``
* new users: ``new_users``, ``new_users_ads``, ``new_users_organic`` - users whose
  (user, source) pair is first seen that day within a 90-day lookback.

Plan notes: every date window is a half-open range on the raw ``time`` column, written once, so it
reaches both Parquet scans as pushed filters. Distinct counts per platform are computed from one
``(date, user)`` aggregate of boolean flags rather than several ``count(distinct)`` calls, which
would make Spark expand every row once per distinct aggregate. Heavy users cost nothing extra: the
first aggregate runs partially on each task before the shuffle.

The full report (all 13 metrics, or their history) reads the raw logs once, through
:func:`user_day_activity` - one row per (date, user, source) - and derives every metric from
that table; the single-table operators (``dau_by_platform``, ``feed_daily``, ...) read only the
columns they need for callers that want one table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.columns import date_literal, ntz_literal, ratio, relative_change

# The report's 13 metrics in report order: (metric, section, kind, label).
METRICS = [
    ("dau", "app", "count", "Daily active users"),
    ("dau_ios", "app", "count", "Daily active users, iOS"),
    ("dau_android", "app", "count", "Daily active users, Android"),
    ("feed_users", "feed", "count", "Feed users"),
    ("views", "feed", "count", "Views"),
    ("likes", "feed", "count", "Likes"),
    ("ctr", "feed", "ratio", "CTR"),
    ("messenger_users", "messenger", "count", "Messenger users"),
    ("messages", "messenger", "count", "Messages"),
    ("messages_per_user", "messenger", "ratio", "Messages per user"),
    ("new_users", "new_users", "count", "New users"),
    ("new_users_ads", "new_users", "count", "New users from ads"),
    ("new_users_organic", "new_users", "count", "New organic users"),
]


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def in_days(df: DataFrame, start: dt.date, end_exclusive: dt.date, ts: str = "time") -> DataFrame:
    """Rows whose ``ts`` falls on the days ``start`` .. ``end_exclusive - 1``."""
    return df.where((F.col(ts) >= ntz_literal(start)) & (F.col(ts) < ntz_literal(end_exclusive)))


def activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Both logs stacked as ``user_id, time, os, source``."""
    cols = ["user_id", "time", "os", "source"]
    return feed.select(*cols).unionByName(messages.select(*cols))


def dau_by_platform(feed: DataFrame, messages: DataFrame, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    """Distinct users per day over both logs, in total and per platform (exact ``os`` match).

    ``start``/``end`` (end exclusive) limit the days; ``None`` means the whole log.
    """
    both = activity(feed, messages)
    if start is not None:
        both = in_days(both, start, end)
    user_day = (both.groupBy(F.to_date("time").alias("date"), "user_id")
                .agg(F.bool_or(F.col("os") == "iOS").alias("ios"),
                     F.bool_or(F.col("os") == "Android").alias("android")))
    return (user_day.groupBy("date")
            .agg(F.count(F.lit(1)).alias("users"), F.count_if("ios").alias("users_ios"),
                 F.count_if("android").alias("users_android")))


def dau_approx_by_platform(feed: DataFrame, messages: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimates of daily users, in total and per platform, for every day.

    Uses mergeable Apache DataSketches HLL sketches (``lg_config_k = 14``: about 0.8% relative
    standard error, exact for small counts). Each task keeps one fixed-size sketch per day, so the
    shuffle carries sketches rather than users."""
    both = activity(feed, messages)

    def est(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))

    return (both.groupBy(F.to_date("time").alias("date"))
            .agg(est(F.col("user_id")).alias("users"),
                 est(F.when(F.col("os") == "iOS", F.col("user_id"))).alias("users_ios"),
                 est(F.when(F.col("os") == "Android", F.col("user_id"))).alias("users_android"))
            .select("date", *[F.col(c).cast("long").alias(c) for c in ("users", "users_ios", "users_android")]))


def feed_daily(feed: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Feed users, views, likes and CTR per day."""
    if start is not None:
        feed = in_days(feed, start, end)
    return (feed.groupBy(F.to_date("time").alias("date"))
            .agg(F.count_distinct("user_id").alias("users"),
                 F.count_if(F.col("action") == "view").alias("views"),
                 F.count_if(F.col("action") == "like").alias("likes"))
            .withColumn("ctr", ratio("likes", "views")))


def messenger_daily(messages: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Senders, messages and messages per sender per day."""
    if start is not None:
        messages = in_days(messages, start, end)
    return (messages.groupBy(F.to_date("time").alias("date"))
            .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("messages"))
            .withColumn("mpu", ratio("messages", "users")))


def first_seen(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Earliest date and time of every (user, source) pair over both logs; NULL source is a pair."""
    return (activity(feed, messages).groupBy("user_id", "source")
            .agg(F.min("time").alias("first_time"))
            .select("user_id", "source", F.to_date("first_time").alias("first_date"), "first_time"))


def merge_first_seen(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Fold newly arrived log rows (as a ``first_seen`` table) into an existing one."""
    return (existing.unionByName(new_rows).groupBy("user_id", "source")
            .agg(F.min("first_time").alias("first_time"))
            .select("user_id", "source", F.to_date("first_time").alias("first_date"), "first_time"))


def new_users(feed: DataFrame, messages: DataFrame, as_of, lookback: int = 90, days: int = 8) -> DataFrame:
    """New users per day of the ``days``-day report window before ``as_of``.

    A (user, source) pair is first seen on the earliest day it occurs within the ``lookback`` days
    before ``as_of``; a user is new on a day for each pair first seen then."""
    as_of = to_date(as_of)
    both = in_days(activity(feed, messages), as_of - dt.timedelta(days=lookback), as_of)
    firsts = (both.groupBy("user_id", "source").agg(F.min("time").alias("_first"))
              .withColumn("date", F.to_date("_first"))
              .where(F.col("date") >= date_literal(as_of - dt.timedelta(days=days))))
    per_user = (firsts.groupBy("date", "user_id")
                .agg(F.bool_or(F.col("source") == "ads").alias("ads"),
                     F.bool_or(F.col("source") == "organic").alias("organic")))
    return (per_user.groupBy("date")
            .agg(F.count(F.lit(1)).alias("new_users"), F.count_if("ads").alias("new_ads"),
                 F.count_if("organic").alias("new_organic")))


def user_day_activity(feed: DataFrame, messages: DataFrame, start: dt.date | None = None,
                      end: dt.date | None = None) -> DataFrame:
    """One row per (date, user, source) over both logs with platform flags and per-log counts.

    This is the only pass over the raw logs that the full report needs: every daily metric and the
    new-user counts are derived from it, so each log is scanned once and shuffled once, already
    reduced by partial aggregation on every task."""
    cols = ["user_id", "time", "os", "source"]
    both = (feed.select(*cols, F.col("action"), F.lit(True).alias("_feed"))
            .unionByName(messages.select(*cols, F.lit(None).cast("string").alias("action"), F.lit(False).alias("_feed"))))
    if start is not None:
        both = in_days(both, start, end)
    return (both.groupBy(F.to_date("time").alias("date"), "user_id", "source")
            .agg(F.bool_or(F.col("os") == "iOS").alias("ios"),
                 F.bool_or(F.col("os") == "Android").alias("android"),
                 F.bool_or("_feed").alias("in_feed"),
                 F.bool_or(~F.col("_feed")).alias("in_messenger"),
                 F.count_if(F.col("action") == "view").alias("views"),
                 F.count_if(F.col("action") == "like").alias("likes"),
                 F.count_if(~F.col("_feed")).alias("messages")))


def daily_metrics(user_day: DataFrame) -> DataFrame:
    """The ten activity metrics per day (``date`` plus one column per metric) from
    :func:`user_day_activity`."""
    per_user = (user_day.groupBy("date", "user_id")
                .agg(F.bool_or("ios").alias("ios"), F.bool_or("android").alias("android"),
                     F.bool_or("in_feed").alias("in_feed"), F.bool_or("in_messenger").alias("in_messenger"),
                     F.sum("views").alias("views"), F.sum("likes").alias("likes"),
                     F.sum("messages").alias("messages")))
    return (per_user.groupBy("date")
            .agg(F.count(F.lit(1)).alias("dau"), F.count_if("ios").alias("dau_ios"),
                 F.count_if("android").alias("dau_android"), F.count_if("in_feed").alias("feed_users"),
                 F.sum("views").alias("views"), F.sum("likes").alias("likes"),
                 F.count_if("in_messenger").alias("messenger_users"), F.sum("messages").alias("messages"))
            .withColumn("ctr", ratio("likes", "views"))
            .withColumn("messages_per_user", ratio("messages", "messenger_users")))


def new_users_from_days(user_day: DataFrame, lookback: int | None = None, since: dt.date | None = None) -> DataFrame:
    """New users per day from :func:`user_day_activity`.

    With ``lookback``, each day has its own window (a pair is new on D when not seen on the
    ``lookback - 1`` days before); otherwise a pair is new on its first day in ``user_day``.
    ``since`` keeps only days from that date on."""
    pairs = user_day.select("user_id", "source", "date")
    if lookback is None:
        flagged = pairs.groupBy("user_id", "source").agg(F.min("date").alias("date"))
    else:
        prev = F.lag("date").over(Window.partitionBy("user_id", "source").orderBy("date"))
        flagged = pairs.withColumn("_prev", prev).where(
            F.col("_prev").isNull() | (F.datediff("date", "_prev") >= lookback))
    if since is not None:
        flagged = flagged.where(F.col("date") >= date_literal(since))
    per_user = (flagged.groupBy("date", "user_id")
                .agg(F.bool_or(F.col("source") == "ads").alias("ads"),
                     F.bool_or(F.col("source") == "organic").alias("organic")))
    return (per_user.groupBy("date")
            .agg(F.count(F.lit(1)).alias("new_users"), F.count_if("ads").alias("new_users_ads"),
                 F.count_if("organic").alias("new_users_organic")))


def report_metrics_long(user_day: DataFrame, lookback: int | None = None, since: dt.date | None = None,
                        window_start: dt.date | None = None) -> DataFrame:
    """All 13 metrics as ``date, metric, value`` from one user-day aggregate. ``window_start``
    limits the activity metrics to the report window."""
    activity_days = user_day if window_start is None else user_day.where(F.col("date") >= date_literal(window_start))
    daily = daily_metrics(activity_days)
    new = new_users_from_days(user_day, lookback, since)
    names = [m[0] for m in METRICS]
    activity = [m for m in names if not m.startswith("new_users")]
    fresh = [m for m in names if m.startswith("new_users")]

    def long(df, cols):
        return df.select("date", F.inline(F.array(*[
            F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in cols])))

    return long(daily, activity).unionByName(long(new, fresh))


def metric_catalog(spark: SparkSession) -> DataFrame:
    """The 13 report metrics with their section, kind and report position."""
    return spark.createDataFrame([(m, s, k, label, i) for i, (m, s, k, label) in enumerate(METRICS)],
                                 "metric string, section string, kind string, label string, position int")


def _fill(value, kind):
    """A count missing for a day is 0; a ratio stays NULL."""
    return F.when(F.col(kind) == "count", F.coalesce(value, F.lit(0.0))).otherwise(value)


def period_change(long: DataFrame, report_day, offsets: tuple[int, int] = (1, 7)) -> DataFrame:
    """Each metric on ``report_day`` with its relative change against ``offsets`` days earlier."""
    day = to_date(report_day)
    d1, d7 = (day - dt.timedelta(days=o) for o in offsets)
    picked = (long.where(F.col("date").isin(day, d1, d7))
              .groupBy("metric")
              .agg(F.max(F.when(F.col("date") == date_literal(day), F.col("value"))).alias("_v"),
                   F.max(F.when(F.col("date") == date_literal(d1), F.col("value"))).alias("_p1"),
                   F.max(F.when(F.col("date") == date_literal(d7), F.col("value"))).alias("_p7")))
    return (metric_catalog(long.sparkSession).join(picked, "metric", "left")
            .select("metric", "section", "label", "position",
                    _fill(F.col("_v"), "kind").alias("value"),
                    _fill(F.col("_p1"), "kind").alias("prev1"),
                    _fill(F.col("_p7"), "kind").alias("prev7"))
            .withColumn("dod", relative_change("value", "prev1"))
            .withColumn("wow", relative_change("value", "prev7")))


def history(long: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None,
            offsets: tuple[int, int] = (1, 7)) -> DataFrame:
    """Every metric on every day of ``[first_day, last_day]`` (count metrics 0 on days without
    rows), with day-over-day and week-over-week changes; NULL where the earlier day is outside the
    span. Without explicit bounds the span is the range of dates present in ``long``."""
    spark = long.sparkSession
    if first_day is None:
        bounds = long.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    else:
        bounds = spark.range(1).select(date_literal(first_day).alias("lo"), date_literal(last_day).alias("hi"))
    # The span is one row; exploding it gives one row per day (a few hundred per year).
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    kinds = {m: k for m, _, k, _ in METRICS}
    grid = spine.select("date", F.explode(F.array(*[F.lit(m) for m in kinds])).alias("metric"))
    kind = F.col("metric").isin([m for m, k in kinds.items() if k == "count"])
    filled = (grid.join(long, ["date", "metric"], "left")
              .select("date", "metric", F.when(kind, F.coalesce("value", F.lit(0.0))).otherwise(F.col("value")).alias("value")))
    # The spine has no gaps, so the value k rows back is the value k days back.
    w = Window.partitionBy("metric").orderBy("date")
    return filled.select("date", "metric", "value",
                         relative_change("value", F.lag("value", offsets[0]).over(w)).alias("dod"),
                         relative_change("value", F.lag("value", offsets[1]).over(w)).alias("wow"))


def report_text(change: DataFrame) -> DataFrame:
    """A readable report line per metric: label, value (ratios with 3 decimals), then both changes
    as signed percentages with 2 decimals, ``n/a`` where a change is NULL."""
    from kpiforge.functions.columns import fixed, signed_percent
    value = F.when(F.col("metric").isin("ctr", "messages_per_user"), fixed("value", 3)).otherwise(
        F.when(F.col("value").isNull(), F.lit("n/a")).otherwise(F.col("value").cast("long").cast("string")))
    text = F.format_string("%s: %s (day over day %s, week over week %s)", F.col("label"), value,
                           signed_percent("dod"), signed_percent("wow"))
    return change.withColumn("text", text)


def newest_reports(outbox: DataFrame) -> DataFrame:
    """The 13 lines of every chat's report dates as the newest run wrote them.

    ``outbox`` holds the lines of all runs. ``version`` is the newest run of the chat and date, ``versions``
    the number of runs. A line that this run lacks (it broke off) has ``stored`` false and no values; older runs
    don't fill the gap. Of different lines for one metric in one run, the one written last counts, then the
    one with the greatest value, changes and text. Other metrics than the report's are ignored."""
    line = F.struct("written_at", "value", "dod", "wow", "text")
    names = [m for m, *_ in METRICS]
    lines = (outbox.where(F.col("metric").isin(names)).groupBy("chat_id", "report_date", "version", "metric")
             .agg(F.max(line).alias("line")))
    runs = lines.groupBy("chat_id", "report_date", "version").agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "line"))).alias("lines"))
    newest = runs.groupBy("chat_id", "report_date").agg(
        F.max_by("lines", "version").alias("lines"), F.max("version").alias("version"), F.count("*").alias("versions"))
    return (newest.withColumn("metric", F.explode(F.array(*map(F.lit, names))))
            .withColumn("line", F.try_element_at("lines", F.col("metric")))
            .select("chat_id", "report_date", "metric", "version", "versions", F.col("line").isNotNull().alias("stored"), "line.*"))
