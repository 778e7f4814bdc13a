"""One clean event table from the feed log and the message log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED_ACTIONS = ("view", "like")
_SHARED = ["os", "source", "country", "city", "age", "gender", "exp_group"]


def usable(action: str | Column = "action") -> Column:
    """Whether a feed row has a known action, matched exactly; false for NULL."""
    return F.coalesce((F.col(action) if isinstance(action, str) else action).isin(*FEED_ACTIONS), F.lit(False))


def events(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The usable rows of both logs as ``event_date, log, user_id, action, time, post_id, receiver_id`` and the
    user's attributes, as stored. Repeated rows stay repeated."""
    none = F.lit(None).cast("long")

    def rows(log, name, action, post, receiver):
        return log.select(F.to_date("time").alias("event_date"), F.lit(name).alias("log"), "user_id", action.alias("action"),
                          "time", post.alias("post_id"), receiver.alias("receiver_id"), *_SHARED)

    return (rows(feed.where(usable()), "feed", F.col("action"), F.col("post_id"), none)
            .unionByName(rows(messages, "message", F.lit("message"), none, F.col("receiver_id"))))
