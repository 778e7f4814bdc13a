"""A/A/B pricing experiment analysis.

Arms ``A1`` and ``A2`` are controls, ``B`` is the test arm. The operators clean the user and
payment tables, slice revenue, and test differences between *sides* of a comparison
(``A1_vs_A2``: A1 against A2; ``AA_vs_B``: both controls pooled against B).

Everything that touches rows is a Spark aggregation keyed by (comparison, side[, replicate]); only
the final per-comparison rows pass through small pandas UDFs for the t and normal distributions.

Resampling:

* ``bootstrap_mean_diff`` uses Poisson weights (Hanley and MacGibbon, 2006): in every replicate
  each value is drawn a Poisson number of times, at a rate of its count times N / n. The replicate
  mean of a side is ``mean + sum(w * (x - mean)) / N``, which has exactly the mean and variance
  (population variance / N) of the mean of N draws with replacement, even for tiny sides.
* ``aa_replicates`` ranks each control arm once and draws k different ranks per replicate.

Random draws depend on (seed, comparison, side, value or replicate) alone, so results do not depend on
partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.distributions import (chi2_sf_p, nan_safe, normal_two_sided_p, shapiro_m_udf,
                                              shapiro_p_udf, shapiro_sum_udf, t_two_sided_p)
from kpiforge.operators.ranking import join_group_rows, positions
from kpiforge.sources.storage import materialize

# Region of a payment's country, matched exactly; every other country is "other".
REGIONS = {
    "NA": ["United States of America", "Canada"],
    "EU": ["France", "Italy", "Spain", "United Kingdom (Great Britain)", "Germany", "Portugal",
           "Switzerland", "Belgium", "Ukraine", "Latvia", "Austria", "Lithuania", "Russian Federation"],
}
DEFAULT_REGION = "other"

# Sides of the standard comparisons: comparison -> (arms of side 1, arms of side 2).
COMPARISONS = {"A1_vs_A2": (["A1"], ["A2"]), "AA_vs_B": (["A1", "A2"], ["B"])}


def region_of(country: str | Column, regions: Mapping[str, Sequence[str]] = REGIONS,
              default: str = DEFAULT_REGION) -> Column:
    """Region label of a country column; the first matching region wins."""
    c = F.col(country) if isinstance(country, str) else country
    expr = None
    for name, members in regions.items():
        expr = (F.when(c.isin(list(members)), F.lit(name)) if expr is None
                else expr.when(c.isin(list(members)), F.lit(name)))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def _flag(c: str) -> Column:
    return F.coalesce(F.col(c) == F.lit(1.0), F.lit(False))


def clean_users(users: DataFrame, revenue_cap: int | None = 200000) -> DataFrame:
    """Zero-fill coins, turn premium flags into booleans, drop users above ``revenue_cap``."""
    out = users
    if revenue_cap is not None:
        out = out.where(F.col("total_revenue") <= F.lit(revenue_cap))
    coins = F.coalesce(F.nanvl(F.col("coins"), F.lit(None).cast("double")), F.lit(0.0))
    return out.select("uid", "age", "gender", "country", "visit_days", coins.alias("coins"),
                      _flag("was_premium").alias("was_premium"), _flag("is_premium").alias("is_premium"),
                      "total_revenue", "arm")


def clean_payments(payments: DataFrame, users: DataFrame, revenue_cap: int | None = 200000,
                   regions: Mapping[str, Sequence[str]] = REGIONS) -> DataFrame:
    """Drop incomplete payments and payments of users above the cap; add the payer's premium flag
    (NULL for an unknown payer) and the payment's region.

    One left join to the user table does both the outlier exclusion and the flag lookup; the join
    strategy is left to adaptive execution, which broadcasts the user side only when its measured
    size allows."""
    complete = payments.na.drop("any")
    payer = users.select("uid", F.col("total_revenue").alias("_user_revenue"),
                         F.col("is_premium").alias("_user_premium"))
    joined = complete.join(payer, "uid", "left")
    if revenue_cap is not None:
        joined = joined.where(F.col("_user_revenue").isNull() | (F.col("_user_revenue") <= F.lit(revenue_cap)))
    premium = F.when(F.col("_user_revenue").isNull(), F.lit(None).cast("boolean")).otherwise(_flag("_user_premium"))
    return joined.select("uid", "country", "joined_at", "paid_at", "revenue", "payment_id", "from_page",
                         "product_type", "arm", premium.alias("is_premium"),
                         region_of("country", regions).alias("region"))


def split_balance(df: DataFrame, attributes: Mapping[str, Column], arm: str = "arm") -> DataFrame:
    """How alike the arms are in categorical attributes, with Pearson's chi-square test of
    independence between arm and each attribute.

    One row per (attribute, level, arm) that has users: ``users``, their ``share`` of the arm, the
    ``expected`` users under independence, and per attribute ``chi2``, ``dof`` ((levels - 1) x
    (arms - 1)) and ``p_value`` (NULL when dof is 0). A NULL value is a level of its own.

    The rows are read once: each becomes one (attribute, level) pair per attribute and is counted
    with a map-side partial aggregate, so only levels x arms rows per task reach the shuffle. The
    statistic is taken as ``sum(O^2 / E) - N`` over the observed cells, which equals
    ``sum((O - E)^2 / E)`` over the full level x arm grid (an empty cell adds 0 to the first
    form), so no grid has to be built."""
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("attribute"), c.cast("string").alias("level"))
                                for name, c in attributes.items()]))
    cells = (df.select(F.col(arm).alias("arm"), pairs.alias("_pair"))
             .select("_pair.attribute", "_pair.level", "arm")
             .groupBy("attribute", "level", "arm").agg(F.count(F.lit(1)).alias("users")))
    by_attribute = Window.partitionBy("attribute")
    cells = cells.select(
        "*", F.sum("users").over(Window.partitionBy("attribute", "arm")).alias("_arm_users"),
        F.sum("users").over(Window.partitionBy("attribute", "level")).alias("_level_users"),
        F.sum("users").over(by_attribute).alias("_n"))
    expected = F.col("_level_users") * F.col("_arm_users") / F.col("_n")
    cells = cells.withColumn("expected", expected)
    chi2 = F.greatest(F.lit(0.0), F.sum(F.col("users") * F.col("users") / F.col("expected")).over(by_attribute)
                      - F.col("_n"))
    # collect_set of one-field structs keeps a NULL level as a distinct value.
    levels = F.size(F.collect_set(F.struct("level")).over(by_attribute))
    arms = F.size(F.collect_set("arm").over(by_attribute))
    out = cells.select("attribute", "level", "arm", "users", (F.col("users") / F.col("_arm_users")).alias("share"),
                       "expected", chi2.alias("chi2"), ((levels - 1) * (arms - 1)).cast("long").alias("dof"))
    return out.withColumn("p_value", nan_safe(chi2_sf_p(F.col("chi2"), F.col("dof").cast("double"))))


def sample_ratio_check(df: DataFrame, arm: str = "arm", weights: Mapping[str, float] | None = None) -> DataFrame:
    """Sample ratio mismatch check: do the arm sizes fit the intended split?

    One row per arm: ``users``, ``expected`` users (an equal split over the arms present, or
    ``weights`` normalised over the arms present), and Pearson's goodness-of-fit ``chi2`` with
    ``dof`` = arms - 1 and its ``p_value``. An arm missing from ``weights`` expects no users, so
    any user in it makes the statistic infinite and p 0 (as does a split where no arm present has
    a positive weight). Counting is a map-side partial
    aggregate; everything after it works on one row per arm."""
    counts = df.groupBy(F.col(arm).alias("arm")).agg(F.count(F.lit(1)).alias("users"))
    if weights:
        w = F.lit(0.0)
        for name, value in weights.items():
            w = F.when(F.col("arm") == F.lit(name), F.lit(float(value))).otherwise(w)
    else:
        w = F.lit(1.0)
    everyone = Window.partitionBy(F.lit(0))
    counts = counts.withColumn("_w", w)
    total_weight = F.sum("_w").over(everyone)
    expected = F.when(total_weight > 0, F.col("_w") / total_weight * F.sum("users").over(everyone))
    counts = counts.withColumn("expected", expected)
    term = F.when(F.col("expected") > 0, (F.col("users") - F.col("expected")) ** 2 / F.col("expected")).otherwise(
        F.lit(float("inf")))
    out = counts.select("arm", "users", "expected", F.sum(term).over(everyone).alias("chi2"),
                        (F.count(F.lit(1)).over(everyone) - 1).cast("long").alias("dof"))
    p = F.when(F.col("chi2") == F.lit(float("inf")), F.lit(0.0)).otherwise(
        nan_safe(chi2_sf_p(F.col("chi2"), F.col("dof").cast("double"))))
    return out.withColumn("p_value", p)


def revenue_per_user(payments: DataFrame, products: Sequence[str], regions: Sequence[str],
                     premium_only: bool) -> DataFrame:
    """Revenue per (uid, arm, region) over the payments of ``products`` in ``regions``."""
    rows = payments.where(F.col("product_type").isin(list(products)) & F.col("region").isin(list(regions)))
    if premium_only:
        rows = rows.where(F.col("is_premium"))
    return rows.groupBy("uid", "arm", "region").agg(F.sum("revenue").cast("long").alias("revenue"))


def sides(df: DataFrame, arm: str = "arm",
          comparisons: Mapping[str, tuple[Sequence[str], Sequence[str]]] = COMPARISONS) -> DataFrame:
    """One row per (input row, comparison it belongs to) with ``comparison`` and ``side`` (1 or 2)."""
    member = []
    for name, (left, right) in comparisons.items():
        member.append(F.when(F.col(arm).isin(list(left)), F.struct(F.lit(name).alias("comparison"), F.lit(1).alias("side"))))
        member.append(F.when(F.col(arm).isin(list(right)), F.struct(F.lit(name).alias("comparison"), F.lit(2).alias("side"))))
    return df.select("*", F.inline(F.filter(F.array(*member), lambda x: x.isNotNull())))


def comparison_catalog(spark, comparisons=COMPARISONS) -> DataFrame:
    return spark.createDataFrame([(c,) for c in comparisons], "comparison string")


def side_moments(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """n, mean and sample variance of both sides of every comparison, one row per comparison."""
    keys = [*by, "comparison"]
    v = F.col(value).cast("double")
    per_side = df.groupBy(*keys, "side").agg(F.count(v).alias("n"), F.avg(v).alias("mean"),
                                             F.var_samp(v).alias("var"))
    return per_side.groupBy(*keys).agg(
        *[F.coalesce(F.max(F.when(F.col("side") == s, F.col("n"))), F.lit(0)).cast("long").alias(f"n{s}") for s in (1, 2)],
        *[F.max(F.when(F.col("side") == s, F.col("mean"))).alias(f"mean{s}") for s in (1, 2)],
        *[F.max(F.when(F.col("side") == s, F.col("var"))).alias(f"v{s}") for s in (1, 2)])


def t_test(moments: DataFrame, equal_var: bool) -> DataFrame:
    """Two-sided two-sample t-test from side moments (pooled variance, or Welch)."""
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    enough = (F.col("n1") >= 2) & (F.col("n2") >= 2)
    diff = F.col("mean1") - F.col("mean2")
    if equal_var:
        sp2 = ((n1 - 1) * F.col("v1") + (n2 - 1) * F.col("v2")) / (n1 + n2 - 2)
        ok = enough & (sp2 > 0)
        t = F.when(ok, diff / F.sqrt(sp2 * (1 / n1 + 1 / n2)))
        dof = (n1 + n2 - 2)
    else:
        u1, u2 = F.col("v1") / n1, F.col("v2") / n2
        ok = enough & ((u1 + u2) > 0)
        t = F.when(ok, diff / F.sqrt(u1 + u2))
        dof = F.when(ok, (u1 + u2) * (u1 + u2) / (u1 * u1 / (n1 - 1) + u2 * u2 / (n2 - 1)))
    out = moments.withColumn("t", t).withColumn("dof", dof.cast("double"))
    return out.withColumn("p", F.when(F.col("t").isNotNull(), nan_safe(t_two_sided_p(F.col("t"), F.col("dof")))))


def two_sample_t_test(df: DataFrame, value: str, equal_var: bool, arm: str = "arm",
                      comparisons=COMPARISONS) -> DataFrame:
    """``comparison, n1, n2, mean1, mean2, t, dof, p`` for every comparison (empty sides included)."""
    moments = side_moments(sides(df, arm, comparisons), value)
    full = comparison_catalog(df.sparkSession, comparisons).join(moments, "comparison", "left")
    full = full.withColumn("n1", F.coalesce("n1", F.lit(0)).cast("long")).withColumn("n2", F.coalesce("n2", F.lit(0)).cast("long"))
    return t_test(full, equal_var).select("comparison", "n1", "n2", "mean1", "mean2", "t", "dof", "p")


def _uniform(*parts: Column) -> Column:
    """A uniform number in [0, 1) from a hash of ``parts`` (53 random bits)."""
    h = F.xxhash64(*parts)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def _resample(reps: int, seed: int, keys: list[str], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of the drawn deviations per replicate, over the values of each side in a batch."""
    for batch in batches:
        draws = np.stack([np.random.default_rng([seed, h & (2**64 - 1)]).poisson(rate, reps) * deviation
                          for h, rate, deviation in zip(batch["_hash"], batch["_rate"], batch["_dev"])]
                         or [np.zeros(reps)])
        for key, rows in batch.groupby(keys, dropna=False).indices.items():
            yield pd.DataFrame([[*(key if isinstance(key, tuple) else (key,)), draws[rows].sum(axis=0)]],
                               columns=[*keys, "_sums"])


def bootstrap_mean_diff(df: DataFrame, value: str, by: Sequence[str] = (), arm: str = "arm",
                        comparisons=COMPARISONS, reps: int = 1000, seed: int = 0) -> DataFrame:
    """Bootstrap of ``mean(side 1) - mean(side 2)`` with both sides resampled to the larger size.

    Returns ``by..., comparison, n1, n2, boot_mean, boot_std, p`` with ``p = 2 Phi(-|mean| / std)``
    over replicates (population std); NULL statistics when a side is empty. Equal values are drawn
    together, so the work grows with the number of different values."""
    keys = [*by, "comparison"]
    rows = sides(df, arm, comparisons).select(*keys, "side", F.col(value).cast("double").alias("_v"))
    counted = materialize(rows.where(F.col("_v").isNotNull()).groupBy(*keys, "side", "_v").agg(F.count("*").alias("_c")))
    sizes = counted.groupBy(*keys, "side").agg(F.sum("_c").alias("_n"),
                                               (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("_mean"))
    largest = sizes.groupBy(*keys).agg(F.max("_n").alias("_draws"))
    side = sizes.join(largest, keys)
    rated = counted.join(side, [*keys, "side"]).select(
        *keys, "side", F.xxhash64(*keys, "side", "_v").alias("_hash"), (F.col("_v") - F.col("_mean")).alias("_dev"),
        (F.col("_c") * F.col("_draws") / F.col("_n")).alias("_rate"))
    kinds = ", ".join(f"`{k}` {counted.schema[k].dataType.simpleString()}" for k in [*keys, "side"])
    sums = rated.mapInPandas(partial(_resample, reps, seed, [*keys, "side"]), f"{kinds}, _sums array<double>")
    reps_df = (sums.select(*keys, "side", F.posexplode("_sums").alias("rep", "_sum"))
               .groupBy(*keys, "side", "rep").agg(F.sum("_sum").alias("_swd")).join(side, [*keys, "side"]))
    rep_means = reps_df.withColumn("_m", F.col("_mean") + F.col("_swd") / F.col("_draws"))
    diffs = (rep_means.groupBy(*keys, "rep")
             .agg(F.max(F.when(F.col("side") == 1, F.col("_m"))).alias("_m1"),
                  F.max(F.when(F.col("side") == 2, F.col("_m"))).alias("_m2"))
             .withColumn("_d", F.col("_m1") - F.col("_m2")))
    stats = diffs.groupBy(*keys).agg(F.avg("_d").alias("boot_mean"), F.stddev_pop("_d").alias("boot_std"))
    counts = sizes.groupBy(*keys).agg(
        *[F.coalesce(F.max(F.when(F.col("side") == s, F.col("_n"))), F.lit(0)).cast("long").alias(f"n{s}") for s in (1, 2)])
    out = counts.join(stats, keys, "left")
    both = (F.col("n1") > 0) & (F.col("n2") > 0)
    out = (out.withColumn("boot_mean", F.when(both, F.col("boot_mean")))
           .withColumn("boot_std", F.when(both, F.col("boot_std"))))
    z = F.try_divide(F.abs(F.col("boot_mean")), F.col("boot_std"))
    out = out.withColumn("p", F.when(both & (F.col("boot_std") > 0), nan_safe(normal_two_sided_p(z)))
                         .when(both & (F.col("boot_std") == 0), F.when(F.col("boot_mean") == 0, F.lit(1.0)).otherwise(F.lit(0.0))))
    return out.select(*keys, "n1", "n2", "boot_mean", "boot_std", "p")


def decision(p_aa: Column, p_ab: Column, alpha: Column) -> list[Column]:
    """``aa_ok = p_aa > alpha`` and ``reject = aa_ok and p_ab <= alpha``; false when a p is NULL."""
    aa_ok = F.coalesce(p_aa > alpha, F.lit(False))
    reject = aa_ok & F.coalesce(p_ab <= alpha, F.lit(False))
    return [aa_ok.alias("aa_ok"), reject.alias("reject")]


def verdicts(boot: DataFrame, by: Sequence[str], alpha: Column | float) -> DataFrame:
    """One row per group: ``p_aa``, ``p_ab``, ``alpha`` and the decision."""
    a = alpha if isinstance(alpha, Column) else F.lit(float(alpha))
    wide = boot.groupBy(*by).agg(
        F.max(F.when(F.col("comparison") == "A1_vs_A2", F.col("p"))).alias("p_aa"),
        F.max(F.when(F.col("comparison") == "AA_vs_B", F.col("p"))).alias("p_ab"))
    wide = wide.withColumn("alpha", a.cast("double"))
    return wide.select(*by, "p_aa", "p_ab", "alpha", *decision(F.col("p_aa"), F.col("p_ab"), F.col("alpha")))


def _draw_ranks(k: int, seed: int, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for side, n, replicate in batch.itertuples(index=False):
            ranks = np.random.default_rng([seed, side, replicate]).choice(n, k, replace=False) + 1
            yield pd.DataFrame({"side": side, "replicate": replicate, "_pos": ranks})


def aa_replicates(df: DataFrame, value: str, key: str, arm: str = "arm", controls=("A1", "A2"),
                  reps: int = 1000, k: int = 40, seed: int = 0) -> DataFrame:
    """Welch t-tests between ``k`` different users drawn at random from each control arm: ``replicate``
    (from 1), ``mean1, var1, mean2, var2, t, dof, p``. No rows when an arm has fewer than ``k`` users.

    Users are ranked once per arm; each replicate draws ``k`` different ranks per arm, so the users
    are read once however many replicates there are."""
    side = F.when(F.col(arm) == controls[0], 1).when(F.col(arm) == controls[1], 2)
    rows = df.select(side.cast("int").alias("side"), F.col(key).alias("_key"), F.col(value).cast("double").alias("_v"))
    ranked = positions(rows.where("side is not null and _v is not null"), "_key", by=["side"], name="_pos")
    sizes = ranked.groupBy("side").agg(F.count("*").alias("_n")).where(F.col("_n") >= k)
    wanted = sizes.select("side", "_n", F.explode(F.sequence(F.lit(1), F.lit(reps))).alias("replicate"))
    ranks = wanted.mapInPandas(partial(_draw_ranks, k, seed), "side int, replicate int, _pos long")
    moments = (ranked.join(ranks, ["side", "_pos"]).groupBy("replicate", "side")
               .agg(F.avg("_v").alias("mean"), F.var_samp("_v").alias("var")))
    one, two = (moments.where(F.col("side") == n).select("replicate", F.col("mean").alias(f"mean{n}"),
                                                         F.col("var").alias(f"v{n}")) for n in (1, 2))
    tested = t_test(one.join(two, "replicate").withColumns({"n1": F.lit(k), "n2": F.lit(k)}), equal_var=False)
    return tested.select("replicate", "mean1", F.col("v1").alias("var1"), "mean2", F.col("v2").alias("var2"), "t", "dof", "p")


def aa_false_positive_rate(df: DataFrame, value: str, key: str, arm: str = "arm", controls=("A1", "A2"),
                           reps: int = 1000, k: int = 40, alpha: float = 0.05, seed: int = 0) -> DataFrame:
    """Share of the replicates of :func:`aa_replicates` with p < ``alpha``, and the arms' sizes. NULL rate
    when an arm has fewer than ``k`` users."""
    tested = aa_replicates(df, value, key, arm, controls, reps, k, seed)
    names = [f"n_{a.lower()}" for a in controls]
    sizes = df.where(F.col(value).isNotNull()).agg(*[F.count_if(F.col(arm) == a).alias(n) for a, n in zip(controls, names)])
    summary = tested.agg(F.count("*").alias("reps"), F.count_if(F.col("p") < alpha).alias("false_positives"))
    return sizes.crossJoin(summary).select(*names, F.lit(k).alias("k"), "reps", "false_positives",
                                           F.try_divide("false_positives", "reps").alias("fpr"))


def shapiro_wilk(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Shapiro-Wilk W and p-value per group (Royston 1995, AS R94).

    Ranks come from :func:`kpiforge.operators.ranking.positions`. The weights of all but the outermost
    values are their expected normal scores over one constant of the group, so one aggregation per group
    suffices. W and p are NULL when n < 3 or all values are equal; ``p_valid`` marks 3 <= n <= 5000,
    where the p-value approximation holds."""
    keys = list(by)
    vals = materialize(df.select(*keys, F.col(value).cast("double").alias("_x")).where(F.col("_x").isNotNull()))
    stats = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("_x").alias("_mean"), F.var_samp("_x").alias("_var"))
    ranked = join_group_rows(positions(vals, "_x", by=keys, name="_i"), stats.where("n > 0"), keys)
    scored = ranked.withColumns({"_m": shapiro_m_udf(F.col("_i"), F.col("n")), "_d": F.col("_x") - F.col("_mean")})
    weighted = F.col("_m") * F.col("_d")
    sums = scored.groupBy(*keys, "n", "_var").agg(
        F.sum(F.col("_m") * F.col("_m")).alias("ssq"), F.sum(weighted).alias("all"),
        *[F.sum(F.when(F.col("_i") == at, F.col("_d"))).alias(name)
          for name, at in (("x1", F.lit(1)), ("x2", F.lit(2)), ("y2", F.col("n") - 1), ("y1", F.col("n")))])
    valid = (F.col("n") >= 3) & (F.col("_var") > 0)
    total = shapiro_sum_udf(*[F.col(c) for c in ("n", "ssq", "all", "x1", "x2", "y2", "y1")])
    w = F.when(valid, F.least(F.lit(1.0), total * total / (F.col("_var") * (F.col("n") - 1))))
    out = sums.withColumn("w", w).withColumn("p", F.when(valid, nan_safe(shapiro_p_udf(F.col("w"), F.col("n")))))
    return out.select(*keys, F.col("n").cast("long"), "w", "p",
                      ((F.col("n") >= 3) & (F.col("n") <= 5000)).alias("p_valid"))


def bootstrap_paired_statistic(df: DataFrame, value: str, key: str,
                               statistic: Callable[[Column], Column] = F.avg, by: Sequence[str] = (),
                               arm: str = "arm", comparisons=COMPARISONS, reps: int = 1000,
                               seed: int = 0) -> DataFrame:
    """Bootstrap with any aggregate ``statistic`` of the paired differences of the draws.

    In each replicate both sides are drawn with replacement to the larger side's size N, draw j of
    side 1 is paired with draw j of side 2, and the replicate value is ``statistic(d1 - d2)`` (with
    the mean this is the difference of means). Output as :func:`bootstrap_mean_diff`.

    Draws are exact (multinomial): each is a hashed rank, joined to the side's rows ranked by
    :func:`kpiforge.operators.ranking.positions`, so only the drawn rows move; the cost is
    reps x N rows per comparison. Use :func:`bootstrap_mean_diff` for the mean, which needs no join.
    """
    keys = [*by, "comparison"]
    rows = (sides(df, arm, comparisons).select(*keys, "side", F.col(key).alias("_key"),
                                               F.col(value).cast("double").alias("_v"))
            .where(F.col("_v").isNotNull()))
    ranked = positions(rows, "_key", by=[*keys, "side"], name="_pos")
    sizes = ranked.groupBy(*keys, "side").agg(F.count(F.lit(1)).alias("_n"))
    largest = sizes.groupBy(*keys).agg(F.max("_n").alias("_draws"),
                                       F.count(F.lit(1)).alias("_sides"))
    plan = (sizes.join(largest, keys).where(F.col("_sides") == 2)
            .select(*keys, "side", "_n", "_draws", F.explode(F.sequence(F.lit(0), F.lit(reps - 1))).alias("rep"))
            .select(*keys, "side", "_n", "rep", F.explode(F.sequence(F.lit(1), F.col("_draws"))).alias("_j")))
    seed_parts = [F.lit(seed), F.col("comparison"), F.col("side"), F.col("rep"), F.col("_j"),
                  *[F.col(b).cast("string") for b in by]]
    draws = plan.withColumn("_pos", (F.floor(_uniform(*seed_parts) * F.col("_n")) + 1).cast("long"))
    valued = draws.join(ranked.select(*keys, "side", "_pos", "_v"), [*keys, "side", "_pos"])
    paired = (valued.groupBy(*keys, "rep", "_j")
              .agg(F.max(F.when(F.col("side") == 1, F.col("_v"))).alias("_v1"),
                   F.max(F.when(F.col("side") == 2, F.col("_v"))).alias("_v2")))
    per_rep = paired.groupBy(*keys, "rep").agg(statistic(F.col("_v1") - F.col("_v2")).alias("_d"))
    stats = per_rep.groupBy(*keys).agg(F.avg("_d").alias("boot_mean"), F.stddev_pop("_d").alias("boot_std"))
    counts = sizes.groupBy(*keys).agg(
        *[F.coalesce(F.max(F.when(F.col("side") == s, F.col("_n"))), F.lit(0)).cast("long").alias(f"n{s}") for s in (1, 2)])
    out = counts.join(stats, keys, "left")
    z = F.try_divide(F.abs(F.col("boot_mean")), F.col("boot_std"))
    out = out.withColumn("p", F.when(F.col("boot_std") > 0, nan_safe(normal_two_sided_p(z)))
                         .when(F.col("boot_std") == 0, F.when(F.col("boot_mean") == 0, F.lit(1.0)).otherwise(F.lit(0.0))))
    return out.select(*keys, "n1", "n2", "boot_mean", "boot_std", "p")
