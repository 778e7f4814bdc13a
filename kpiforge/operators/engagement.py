"""Feed engagement: per-user and per-post activity, hourly activity and publishing patterns.

All operators are single aggregations over the feed log (``user_id, post_id, action, time``),
partially aggregated per task before the shuffle, so a pinned post or a very active user holding
a large share of the rows does not overload one task. Global statistics (means, standard
deviations, spans) are one-row aggregates attached with a broadcast cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.columns import elapsed_days, floor_hour, ratio
from kpiforge.operators.ranking import join_group_rows, rows_before
from kpiforge.sources.storage import materialize


def _likes_views(key: str):
    return [F.count_if(F.col("action") == "like").alias("likes"),
            F.count_if(F.col("action") == "view").alias("views")]


def zscore(df: DataFrame, columns: list[str], prefix: str = "z_") -> DataFrame:
    """Standardise columns with the population standard deviation over all rows; NULL when it is 0."""
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_mean_{c}") for c in columns],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"_sd_{c}") for c in columns])
    out = df.crossJoin(F.broadcast(stats))
    for c in columns:
        sd = F.col(f"_sd_{c}")
        out = out.withColumn(f"{prefix}{c}", F.when(sd > 0, (F.col(c) - F.col(f"_mean_{c}")) / sd))
    return out.drop(*[f"_mean_{c}" for c in columns], *[f"_sd_{c}" for c in columns])


def user_engagement(feed: DataFrame) -> DataFrame:
    """Likes and views per user with their population z-scores."""
    per_user = feed.groupBy("user_id").agg(*_likes_views("user_id"))
    return zscore(per_user, ["likes", "views"]).select("user_id", "likes", "views", "z_likes", "z_views")


def post_ctr(feed: DataFrame) -> DataFrame:
    """Likes, views and CTR per post (CTR NULL without views)."""
    return (feed.groupBy("post_id").agg(*_likes_views("post_id"))
            .withColumn("ctr", ratio("likes", "views")))


def post_profile(feed: DataFrame) -> DataFrame:
    """Per-post likes, views, CTR and the number of distinct calendar dates with any action."""
    return (feed.groupBy("post_id")
            .agg(*_likes_views("post_id"), F.count_distinct(F.to_date("time")).alias("num_days"))
            .select("post_id", "likes", "views", ratio("likes", "views").alias("ctr"), "num_days"))


def hourly_activity(feed: DataFrame, fill_gaps: bool = False) -> DataFrame:
    """Actions per calendar hour; with ``fill_gaps`` every hour from the first to the last is present."""
    hourly = feed.groupBy(floor_hour("time").alias("hour")).agg(F.count(F.lit(1)).alias("num_actions"))
    if not fill_gaps:
        return hourly
    # Read twice (its span, then the join), so materialised once: one row per hour.
    hourly = materialize(hourly)
    span = hourly.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi", F.make_dt_interval(hours=F.lit(1)))).alias("hour"))
    return (spine.join(hourly, "hour", "left")
            .select("hour", F.coalesce("num_actions", F.lit(0)).alias("num_actions")))


def activity_by_hour_of_day(feed: DataFrame) -> DataFrame:
    """Mean actions per hour of day over the calendar hours that had any action."""
    return (hourly_activity(feed).groupBy(F.hour("hour").alias("hour_of_day"))
            .agg(F.avg("num_actions").alias("avg_actions")))


def publishing_by_hour_of_day(feed: DataFrame) -> DataFrame:
    """Mean posts published per hour of day, a post's first action being its publication."""
    published = feed.groupBy("post_id").agg(F.min("time").alias("published"))
    per_hour = published.groupBy(floor_hour("published").alias("hour")).agg(F.count(F.lit(1)).alias("posts"))
    return per_hour.groupBy(F.hour("hour").alias("hour_of_day")).agg(F.avg("posts").alias("avg_posts"))


def attention_curve(feed: DataFrame) -> DataFrame:
    """Views, likes and CTR of posts by their age in whole days since the first action on them.

    Only posts observed for the whole of a day count for it, so young posts don't lower later ages. One row per
    ``age_day`` with such a post: ``posts``, ``active_posts`` (with an action that day), ``views``, ``likes``,
    ``views_per_post``, ``median_views`` (posts without views included) and ``ctr``. Rows without a post count
    only for the end of the log."""
    spans = materialize(feed.groupBy("post_id").agg(F.min("time").alias("_published"), F.max("time").alias("_latest")))
    end = spans.agg(F.max("_latest").alias("_end"))
    posts = (spans.where("post_id is not null").crossJoin(F.broadcast(end))
             .select("post_id", "_published", elapsed_days("_published", "_end").alias("_days")).where("_days > 0"))
    observed = (posts.groupBy("_days").count()
                .select(F.explode(F.sequence(F.lit(0), F.col("_days").cast("int") - 1)).alias("age_day"), "count")
                .groupBy("age_day").agg(F.sum("count").alias("posts")))
    aged = (join_group_rows(feed.select("post_id", "action", "time"), posts, ["post_id"])
            .withColumn("age_day", elapsed_days("_published", "time").cast("int")).where("age_day < _days"))
    # One row per age and number of views, however many posts there are.
    counted = materialize(aged.groupBy("post_id", "age_day").agg(*_likes_views("post_id"))
                          .groupBy("age_day", "views").agg(F.count("*").alias("_posts"), F.sum("likes").alias("likes")))
    by_age = counted.groupBy("age_day").agg(F.sum("_posts").alias("active_posts"), F.sum("likes").alias("likes"),
                                            F.sum(F.col("views") * F.col("_posts")).alias("views"))
    ages = materialize(observed.join(by_age, "age_day", "left").na.fill(0))
    idle = ages.select("age_day", F.lit(0).cast("long").alias("views"), (F.col("posts") - F.col("active_posts")).alias("_posts"))
    every = (counted.select("age_day", "views", "_posts").union(idle)
             .groupBy("age_day", "views").agg(F.sum("_posts").alias("_posts")))
    ranked = rows_before(every, "views", "_posts", ["age_day"]).join(F.broadcast(ages.select("age_day", "posts")), "age_day")
    holds = lambda rank: (F.col("before") < rank) & (rank <= F.col("before") + F.col("_posts"))
    lower, upper = F.floor((F.col("posts") + 1) / 2), F.floor(F.col("posts") / 2) + 1
    medians = ranked.groupBy("age_day").agg(
        ((F.max(F.when(holds(lower), F.col("views"))) + F.max(F.when(holds(upper), F.col("views")))) / 2).alias("median_views"))
    return ages.join(medians, "age_day").select("age_day", "posts", "active_posts", "views", "likes",
                                                ratio("views", "posts").alias("views_per_post"), "median_views",
                                                ratio("likes", "views").alias("ctr"))


def top_by(df: DataFrame, k: int, order: list, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank (a distributed top-k: each task
    keeps its own k best before the final merge)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
