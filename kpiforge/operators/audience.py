"""Who uses the app: visits, retention of new users, growth of the audience, and the daily metrics for every slice
of it."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.columns import floor_minutes, ntz_micros, ratio
from kpiforge.operators.kpi import activity
from kpiforge.sources.storage import materialize

DIMENSIONS = ("os", "source", "country")


def retention_cohorts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """How many users of each cohort are active again ``day_number`` days later.

    A cohort is all users with the same first date for a source; NULL is a source of its own. Any row of a
    user counts as activity, whatever its source. Days without an active user of the cohort have no row.
    The logs are read once; what is joined afterwards has one row per user, source and day."""
    seen = materialize(activity(feed, messages).select("user_id", "source", F.to_date("time").alias("date")).distinct())
    joined = seen.groupBy("user_id", "source").agg(F.min("date").alias("cohort_date"))
    back = (joined.join(seen.select("user_id", "date").distinct(), "user_id").where(F.col("date") >= F.col("cohort_date"))
            .groupBy("cohort_date", "source", F.datediff("date", "cohort_date").alias("day_number"))
            .agg(F.count("*").alias("active_users")))
    # Everyone is active on the first day.
    users = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date", "source"))
    return (back.withColumn("cohort_users", users)
            .select("cohort_date", "source", "day_number", "cohort_users", "active_users",
                    ratio("active_users", "cohort_users").alias("retention")))


def metrics_by_segment(feed: DataFrame, messages: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Daily users, views, likes, CTR and messages for every combination of values of every subset of
    ``dimensions``. ``slice`` names the subset, so a NULL value differs from a subtotal.

    Rows are added up per day and combination of all ``dimensions``, which makes a small table. Users are counted
    from the combinations that each has on a day: one for every different one that is left in a subset."""
    rows = ["user_id", F.to_date("time").alias("date"), *dimensions]
    both = (feed.select(*rows, "action", F.lit(0).alias("_message"))
            .unionByName(messages.select(*rows, F.lit(None).cast("string").alias("action"), F.lit(1).alias("_message"))))
    subsets = [subset for size in range(len(dimensions) + 1) for subset in combinations(dimensions, size)]

    def inside(subset, of):
        return F.struct(F.lit("+".join(subset) or "all").alias("slice"), *[
            (of(name) if name in subset else F.lit(None).cast(feed.schema[name].dataType)).alias(name) for name in dimensions])

    def different(subset):
        return F.array_distinct(F.transform("seen", lambda one: inside(subset, one.getField)))

    counts = ["views", "likes", "messages"]
    each = materialize(both.groupBy("date", *dimensions, "user_id").agg(
        F.count_if(F.col("action") == "view").alias("views"), F.count_if(F.col("action") == "like").alias("likes"),
        F.sum("_message").alias("messages")))
    added = (each.groupBy("date", *dimensions).agg(*[F.sum(c).alias(c) for c in counts])
             .select("date", *counts, F.inline(F.array(*[inside(subset, F.col) for subset in subsets]))))
    seen = (each.where("user_id is not null")
            .groupBy("date", "user_id").agg(F.collect_list(F.struct(*dimensions)).alias("seen")))
    users = seen.select("date", F.inline(F.flatten(F.array(*map(different, subsets)))))
    return (added.withColumn("users", F.lit(0)).unionByName(users.withColumn("users", F.lit(1)), allowMissingColumns=True)
            .groupBy("date", "slice", *dimensions).agg(*[F.sum(c).alias(c) for c in ("users", *counts)])
            .select("date", "slice", *dimensions, "users", "views", "likes", ratio("likes", "views").alias("ctr"), "messages"))


def sessions(feed: DataFrame, messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Every user's visits: runs of rows of both logs, each less than ``gap_minutes`` after the one before.

    ``user_id, session_start, session_end, events, views, likes, messages``. Rows within one clock interval of that
    length always belong together, so they are added up first; what is put in order per user has one row per
    interval, however active the user is."""
    rows = feed.select("user_id", "time", "action").unionByName(
        messages.select("user_id", "time", F.lit(None).cast("string").alias("action"), F.lit(1).alias("message")), allowMissingColumns=True)
    slots = (rows.groupBy("user_id", floor_minutes("time", gap_minutes).alias("slot"))
             .agg(F.min("time").alias("start"), F.max("time").alias("end"), F.count("*").alias("events"),
                  F.count_if(F.col("action") == "view").alias("views"), F.count_if(F.col("action") == "like").alias("likes"),
                  F.count("message").alias("messages")))
    in_time = Window.partitionBy("user_id").orderBy("slot")
    waited = ntz_micros("start") - ntz_micros(F.lag("end").over(in_time))
    return (slots.withColumn("new", F.coalesce((waited >= gap_minutes * 60_000_000).cast("int"), F.lit(1)))
            .withColumn("session", F.sum("new").over(in_time)).groupBy("user_id", "session")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"),
                 *[F.sum(c).alias(c) for c in ("events", "views", "likes", "messages")]).drop("session"))


def growth(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Active users of every day, week and month up to each date, and who came and went.

    ``date, dau, wau, mau, stickiness, first_time, returned, lapsed`` for each date from the first to the last one
    with a row: ``first_time`` users were never active before, ``returned`` ones not within the 7 days before,
    ``lapsed`` ones were last active exactly 7 days before. Each active day of a user counts for the days on which
    it is the latest one; the dates on which it begins and stops to count are added up, and then their sums."""
    days = activity(feed, messages).where("user_id is not null").select("user_id", F.to_date("time").alias("date")).distinct()
    of_user = Window.partitionBy("user_id").orderBy("date")
    since = F.datediff("date", F.lag("date").over(of_user))
    until = F.datediff(F.lead("date").over(of_user), "date")

    def change(on, **counts):
        return F.struct(on.alias("date"), *[F.lit(counts.get(c, 0)).alias(c) for c in columns])

    columns = ["dau", "wau", "mau", "first_time", "returned", "lapsed"]
    gone = F.coalesce("until", F.lit(1 << 20))
    changes = days.withColumns({"since": since, "until": until}).select(F.inline(F.array(
        change(F.col("date"), dau=1, wau=1, mau=1), change(F.date_add("date", F.least(gone, F.lit(7))), wau=-1),
        change(F.date_add("date", F.least(gone, F.lit(30))), mau=-1),
        change(F.when(F.col("since").isNull(), F.col("date")), first_time=1),
        change(F.when(F.col("since") > 7, F.col("date")), returned=1),
        change(F.when(gone > 7, F.date_add("date", 7)), lapsed=1))))
    per_date = materialize(changes.where("date is not null").groupBy("date").agg(*[F.sum(c).alias(c) for c in columns]))
    spine = per_date.where("dau > 0").agg(F.min("date").alias("low"), F.max("date").alias("high")).where("low is not null").select(
        F.explode(F.sequence("low", "high")).alias("date"))
    # One row per date from here on.
    so_far = Window.orderBy("date")
    return (spine.join(per_date, "date", "left").na.fill(0)
            .withColumns({c: F.sum(c).over(so_far) for c in ("wau", "mau")})
            .select("date", "dau", "wau", "mau", ratio("dau", "mau").alias("stickiness"), "first_time", "returned", "lapsed"))
