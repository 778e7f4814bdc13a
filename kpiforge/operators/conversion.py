"""Conversion from a first purchase to a later one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.columns import ntz_micros, ratio
from kpiforge.operators.summary import exact_quantiles
from kpiforge.sources.storage import materialize

_DAY = 86_400_000_000


def conversion(payments: DataFrame, start: str, goal: str, by: Sequence[str], user: str = "uid",
               product: str = "product_type", ts: str = "paid_at") -> DataFrame:
    """Of the users who bought product ``start``, how many bought ``goal`` later than their first ``start``.

    One row per ``by`` group with such a user: ``buyers``, ``converted``, ``conversion`` and ``median_days``
    (fractions of 24 hours from the first ``start`` to the next ``goal``; NULL when nobody converted). A user
    counts in each group by itself. Rows without group, user or time don't count."""
    keys = [user, *by]
    bought = materialize(payments.where(F.col(product).isin(start, goal)).select(*keys, F.col(product).alias("_product"),
                                                                                 F.col(ts).alias("_at")).na.drop().distinct())
    first = bought.where(F.col("_product") == start).groupBy(*keys).agg(F.min("_at").alias("_start"))
    later = (bought.where(F.col("_product") == goal).join(first, keys).where(F.col("_at") > F.col("_start"))
             .groupBy(*keys).agg(F.min("_at").alias("_goal")))
    users = materialize(first.join(later, keys, "left").select(
        *by, ((ntz_micros("_goal") - ntz_micros("_start")) / F.lit(_DAY)).alias("_days")))
    medians = exact_quantiles(users, "_days", [0.5], ["median_days"], by).drop("n")
    return (users.groupBy(*by).agg(F.count("*").alias("buyers"), F.count("_days").alias("converted"))
            .join(medians, list(by), "left")
            .select(*by, "buyers", "converted", ratio("converted", "buyers").alias("conversion"), "median_days"))
