"""Bootstrap of the median difference between two groups, without drawing the rows.

A replicate draws N values from each side, pairs them and takes the median of the N differences. Such a
difference is one of all differences between a value of side 1 and one of side 2, so a replicate's median is
an order statistic of N draws from those. Its place among them follows the law of order statistics of uniform
numbers (a beta distribution) whatever the values are; what is left is to find the difference at that place.
That takes counts of equal values only: a difference d has as many pairs at or below it as there are, for each
value x of side 1, values of side 2 from x - d on.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.distributions import nan_safe, normal_two_sided_p
from kpiforge.operators.experiment import COMPARISONS, comparison_catalog, sides


def difference_at(places: np.ndarray, one: np.ndarray, count_one: np.ndarray, two: np.ndarray,
                  count_two: np.ndarray) -> np.ndarray:
    """For each place in (0, 1) the smallest whole number that at least that share of all differences
    ``one - two`` doesn't exceed. Values are whole, sorted and different; counts say how often each occurs."""
    from_here = np.append(np.cumsum(count_two[::-1])[::-1], 0).astype(float)
    pairs = float(count_one.sum()) * float(count_two.sum())
    low = np.full(len(places), one[0] - two[-1] - 1)
    high = np.full(len(places), one[-1] - two[0])
    while (high - low > 1).any():
        middle = (low + high) // 2
        tried, which = np.unique(middle, return_inverse=True)
        share = np.array([(count_one * from_here[np.searchsorted(two, one - d)]).sum() for d in tried]) / pairs
        enough = share[which] >= places
        low, high = np.where(enough, low, middle), np.where(enough, middle, high)
    return high


def middle_places(draws: int, reps: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Places of the two middle ones of ``draws`` uniform numbers (twice the same when odd), ``reps`` times."""
    rank = (draws + 1) // 2
    lower = rng.beta(rank, draws - rank + 1, reps)
    if draws % 2:
        return lower, lower
    # The next one is the smallest of those above, which are uniform there.
    return lower, 1 - (1 - lower) * rng.random(reps) ** (1 / (draws - rank))


def _replicates(reps: int, seed: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def medians(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        one, two = (rows[rows["side"] == side].sort_values("_v") for side in (1, 2))
        n1, n2 = int(one["_c"].sum()), int(two["_c"].sum())
        mean = std = None
        if n1 and n2:
            rng = np.random.default_rng([seed, *key[0].encode()])
            places = np.concatenate(middle_places(max(n1, n2), reps, rng))
            found = difference_at(places, *(side[c].to_numpy() for side in (one, two) for c in ("_v", "_c")))
            middle = (found[:reps] + found[reps:]) / 2
            mean, std = middle.mean(), middle.std()
        return pd.DataFrame([[key[0], n1, n2, mean, std]], columns=["comparison", "n1", "n2", "boot_mean", "boot_std"])

    return medians


def bootstrap_median_diff(df: DataFrame, value: str, arm: str = "arm",
                          comparisons: Mapping[str, tuple[Sequence[str], Sequence[str]]] = COMPARISONS,
                          reps: int = 1000, seed: int = 0) -> DataFrame:
    """Bootstrap of the median of ``side 1 - side 2`` for a column of whole numbers with a bounded range.

    ``comparison, n1, n2, boot_mean, boot_std, p``, with ``p = 2 Phi(-|mean| / std)`` over replicates.
    Statistics are NULL when a side is empty, ``p`` also when all replicates agree. Spark counts equal values;
    one task per comparison gets those counts, at most one row per side and whole number in the range."""
    counted = (sides(df, arm, comparisons).select("comparison", "side", F.col(value).cast("long").alias("_v"))
               .where("_v is not null").groupBy("comparison", "side", "_v").agg(F.count("*").alias("_c")))
    found = counted.groupBy("comparison").applyInPandas(
        _replicates(reps, seed), "comparison string, n1 long, n2 long, boot_mean double, boot_std double")
    z = F.try_divide(F.abs("boot_mean"), F.col("boot_std"))
    return (comparison_catalog(df.sparkSession, comparisons).join(found, "comparison", "left")
            .select("comparison", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n1", "n2")], "boot_mean", "boot_std")
            .withColumn("_z", z).withColumn("p", F.when(F.col("_z").isNotNull(), nan_safe(normal_two_sided_p(F.col("_z")))))
            .drop("_z"))
