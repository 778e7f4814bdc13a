"""Tests of a ratio of two sums, such as clicks over views, between groups of users.

A user's rows depend on each other, so the user is the unit: the ratio's variance comes from how far each
user's numerator is from what the group's ratio predicts for their denominator (the delta method).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.columns import ratio
from kpiforge.functions.distributions import nan_safe, normal_two_sided_p
from kpiforge.operators.ranking import join_group_rows
from kpiforge.sources.storage import materialize

_EXACT = "decimal(38,0)"


def compare_ratios(users: DataFrame, group: str, numerator: str, denominator: str, alpha: float = 0.05) -> DataFrame:
    """Two-sided z-test of ``sum(numerator) / sum(denominator)`` between every two values of ``group``.

    ``users`` has one row per user with whole numbers. One row per pair: ``group_a`` < ``group_b``, ``n_a``,
    ``n_b`` (users), ``ratio_a``, ``ratio_b``, ``diff`` (b - a), ``z``, ``p``, ``alpha`` (shared out over the
    pairs) and ``reject``. A ratio without denominator is NULL, and so is what depends on it; ``z`` and ``p``
    are NULL, too, for groups of one user and without any variance."""
    rows = materialize(users.select(F.col(group).alias("group"), F.col(numerator).alias("_x"), F.col(denominator).alias("_y"))
                       .where("group is not null"))
    sums = rows.groupBy("group").agg(F.count("*").alias("n"), F.sum("_x").alias("_sx"), F.sum("_y").alias("_sy"))
    # Whole numbers until the last division, so users who all have the same ratio give exactly 0.
    off = (F.col("_x").cast(_EXACT) * F.col("_sy") - F.col("_y").cast(_EXACT) * F.col("_sx")).cast("double")
    groups = (join_group_rows(rows, sums, ["group"]).groupBy("group", "n", "_sx", "_sy")
              .agg(F.var_samp(F.try_divide(off, F.col("_sy").cast("double"))).alias("_s2"))
              .select("group", "n", ratio("_sx", "_sy").alias("ratio"),
                      F.when(F.col("n") >= 2, F.try_divide(F.col("n") * F.col("_s2"), F.pow(F.col("_sy").cast("double"), F.lit(2.0))))
                      .alias("u")))
    every = F.collect_list(F.struct("group", "n", "ratio", "u")).over(Window.partitionBy())
    pairs = (groups.withColumn("every", every)
             .withColumn("b", F.explode(F.filter("every", lambda other: other["group"] > F.col("group"))))
             .select(F.col("group").alias("group_a"), F.col("b.group").alias("group_b"), F.col("n").alias("n_a"),
                     F.col("b.n").alias("n_b"), F.col("ratio").alias("ratio_a"), F.col("b.ratio").alias("ratio_b"),
                     (F.col("b.ratio") - F.col("ratio")).alias("diff"), (F.col("u") + F.col("b.u")).alias("_u"),
                     (F.lit(alpha) / F.count("*").over(Window.partitionBy())).alias("alpha")))
    return (pairs.withColumn("z", F.try_divide(F.col("diff"), F.sqrt("_u")))
            .withColumn("p", F.when(F.col("z").isNotNull(), nan_safe(normal_two_sided_p(F.abs("z")))))
            .withColumn("reject", F.coalesce(F.col("p") <= F.col("alpha"), F.lit(False)))
            .select("group_a", "group_b", "n_a", "n_b", "ratio_a", "ratio_b", "diff", "z", "p", "alpha", "reject"))
