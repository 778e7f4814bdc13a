"""Distribution summaries: the tables behind histograms, box plots, QQ plots and scatter matrices.

* ``histogram``: equal-width bins from each measure's min to max (bin b covers [lo, hi), the last
  bin also holds the max), a fixed bin count or automatic bins (the narrower of the Sturges and
  Freedman-Diaconis widths), optional group keys with their own edges, empty bins kept as 0.
* ``shared_histogram``: one set of bins for all groups.
* ``spread``, ``box_stats``: moments, quartiles, Tukey whiskers (farthest values within 1.5 IQR) and outlier counts.
* ``qq_pairs``: the i-th smallest of one column beside the i-th smallest of another.
* ``pair_density``: binned joint counts for every ordered pair of measures.

Values are brought into one long ``(keys, measure, v)`` frame so every measure shares one
statistics pass and one counting pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.operators.ranking import join_group_rows, positions
from kpiforge.operators.summary import counted_values, distribution, exact_quantiles
from kpiforge.sources.storage import materialize


def long_values(df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``by..., measure, v`` with NULL and NaN values dropped."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])
    return (df.select(*by, F.inline(pairs))
            .where(F.col("v").isNotNull() & ~F.isnan("v")))


def _bin_stats(values: DataFrame, bins: Mapping[str, int | str], keys: list[str]) -> DataFrame:
    stats = values.groupBy(*keys).agg(F.min("v").alias("lo_v"), F.max("v").alias("hi_v"),
                                      F.count(F.lit(1)).alias("n_v"))
    auto = [m for m, b in bins.items() if b == "auto"]
    if auto:
        quart = exact_quantiles(values.where(F.col("measure").isin(auto)), "v", [0.25, 0.75], ["_q1", "_q3"],
                                by=keys).drop("n")
        stats = stats.join(quart, keys, "left").withColumn("_q", F.array("_q1", "_q3")).drop("_q1", "_q3")
    else:
        stats = stats.withColumn("_q", F.array(F.lit(None).cast("double"), F.lit(None).cast("double")))
    fixed = F.create_map(*[x for m, b in bins.items() if b != "auto" for x in (F.lit(m), F.lit(int(b)))]) \
        if any(b != "auto" for b in bins.values()) else None
    span = F.col("hi_v") - F.col("lo_v")
    iqr = F.col("_q")[1] - F.col("_q")[0]
    # Bins are span / width, so the narrower width is the larger number of bins. A number within 1e-9 of a
    # whole one is taken as that one, whatever the rounding of the divisions before it.
    sturges = F.log2(F.col("n_v").cast("double")) + 1
    fd = F.try_divide(span, 2 * iqr) * F.pow(F.col("n_v").cast("double"), F.lit(1.0 / 3.0))
    exact = F.when(iqr > 0, F.greatest(sturges, fd)).otherwise(sturges)
    auto_bins = F.greatest(F.lit(1), F.ceil(exact - 1e-9)).cast("int")
    nbins = auto_bins if fixed is None else F.coalesce(fixed[F.col("measure")], auto_bins)
    return (stats.withColumn("nbins", F.when(span > 0, nbins).otherwise(F.lit(1)))
            .withColumn("step", span / F.col("nbins"))
            .drop("_q"))


def _assign_bin(v, lo, hi, nbins, step):
    """1-based bin of ``v`` consistent with the edges ``lo + i * step`` (last edge = ``hi``)."""
    raw = F.floor((v - lo) / step).cast("int")
    idx = F.when(step <= 0, F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)), nbins - 1))
    left = lo + idx * step
    right = F.when(idx + 1 >= nbins, hi).otherwise(lo + (idx + 1) * step)
    idx = F.when(v < left, idx - 1).when((v >= right) & (idx < nbins - 1), idx + 1).otherwise(idx)
    return idx + 1


def histogram(df: DataFrame, bins: Mapping[str, int | str], by: Sequence[str] = ()) -> DataFrame:
    """``by..., measure, bin, lo, hi, n`` for every bin of every measure (see module notes)."""
    keys = [*by, "measure"]
    # Read twice (edges first, then counts), so materialised once instead of recomputed.
    values = materialize(long_values(df, list(bins), by))
    stats = _bin_stats(values, bins, keys)
    binned = (join_group_rows(values, stats, keys)
              .select(*keys, _assign_bin(F.col("v"), F.col("lo_v"), F.col("hi_v"), F.col("nbins"),
                                         F.col("step")).alias("bin")))
    counts = binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"))
    spine = stats.select(*keys, "lo_v", "hi_v", "nbins", "step",
                         F.explode(F.sequence(F.lit(1), F.col("nbins"))).alias("bin"))
    lo = F.when(F.col("nbins") == 1, F.col("lo_v")).otherwise(F.col("lo_v") + (F.col("bin") - 1) * F.col("step"))
    hi = F.when(F.col("bin") == F.col("nbins"), F.col("hi_v")).otherwise(F.col("lo_v") + F.col("bin") * F.col("step"))
    return (spine.join(counts, [*keys, "bin"], "left")
            .select(*by, "measure", F.col("bin").cast("int"), lo.alias("lo"), hi.alias("hi"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def spread(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``by..., n, mean, std, min, q1, median, q3, max, whisker_lo, whisker_hi, n_outliers`` of ``value`` per group.

    The smallest value at or above ``q1 - 1.5 IQR`` is the low whisker, so a value is an outlier
    exactly when it lies outside the fences; whiskers and outliers come from one pass."""
    values = counted_values(df, value, by)
    q = distribution(values, [0.25, 0.5, 0.75], ["q1", "median", "q3"], by)
    fence = 1.5 * (F.col("q3") - F.col("q1"))
    inside = F.col("_v").between(F.col("q1") - fence, F.col("q3") + fence)
    return (join_group_rows(values, q, by).groupBy(*q.columns)
            .agg(F.min(F.when(F.col("_v") >= F.col("q1") - fence, F.col("_v"))).alias("whisker_lo"),
                 F.max(F.when(F.col("_v") <= F.col("q3") + fence, F.col("_v"))).alias("whisker_hi"),
                 F.sum(F.when(inside, 0).otherwise(F.col("_c"))).alias("n_outliers"))
            .select(*by, "n", "mean", "std", "min", "q1", "median", "q3", "max", "whisker_lo", "whisker_hi", "n_outliers"))


def box_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """n, quartiles, whiskers and outlier count of ``value`` per group."""
    return spread(df, value, by).select(*by, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


def shared_histogram(df: DataFrame, value: str, by: str, bins: int = 30) -> DataFrame:
    """``by, bin, lo, hi, n``: rows per group in ``bins`` equal bins from the smallest to the largest value of all
    groups, so that groups can be laid over each other. Empty bins have ``n`` 0."""
    counted = materialize(df.select(by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
                          .groupBy(by, "_v").agg(F.count("*").alias("_c")))
    ends = counted.agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi")).where("_lo is not null")
    ends = ends.withColumn("_step", (F.col("_hi") - F.col("_lo")) / bins)
    own = _assign_bin(F.col("_v"), F.col("_lo"), F.col("_hi"), F.lit(bins), F.col("_step")).alias("bin")
    found = counted.crossJoin(F.broadcast(ends)).groupBy(by, own).agg(F.sum("_c").alias("n"))
    every = (counted.select(by).distinct().crossJoin(F.broadcast(ends))
             .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))))
    hi = F.when(F.col("bin") == bins, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * F.col("_step"))
    return every.join(found, [by, "bin"], "left").select(
        by, "bin", (F.col("_lo") + (F.col("bin") - 1) * F.col("_step")).alias("lo"), hi.alias("hi"), F.coalesce("n", F.lit(0)).alias("n"))


def qq_pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    """``rank, x, y``: the rank-th smallest ``x`` beside the rank-th smallest ``y`` (independent
    sorts). NULL values sort first, so an all-NULL column gives NULL on its side of every row.

    Both columns are stacked and ranked in one distributed pass, keyed by column."""
    stacked = df.select(F.inline(F.array(F.struct(F.lit("x").alias("_side"), F.col(x).cast("double").alias("_v")),
                                         F.struct(F.lit("y").alias("_side"), F.col(y).cast("double").alias("_v")))))
    ranked = positions(stacked, "_v", by=["_side"], name="rank")
    return (ranked.groupBy("rank")
            .agg(F.max(F.when(F.col("_side") == "x", F.col("_v"))).alias("x"),
                 F.max(F.when(F.col("_side") == "y", F.col("_v"))).alias("y"))
            .select(F.col("rank").cast("long"), "x", "y"))


def pair_density(df: DataFrame, measures: Sequence[str], bins: int = 10) -> DataFrame:
    """``x_col, y_col, x_bin, y_bin, n`` over every ordered pair of different measures.

    Each measure is binned once on the rows where it is non-NULL (its own min..max), then the
    pairs are counted from one exploded frame."""
    stats = df.agg(*[F.min(F.col(m).cast("double")).alias(f"_lo_{m}") for m in measures],
                   *[F.max(F.col(m).cast("double")).alias(f"_hi_{m}") for m in measures])
    binned = df.crossJoin(F.broadcast(stats))
    for m in measures:
        lo, hi = F.col(f"_lo_{m}"), F.col(f"_hi_{m}")
        step = (hi - lo) / bins
        nb = F.when(hi > lo, F.lit(bins)).otherwise(F.lit(1))
        binned = binned.withColumn(f"_b_{m}", F.when(F.col(m).isNotNull(),
                                   _assign_bin(F.col(m).cast("double"), lo, hi, nb, F.when(hi > lo, step).otherwise(F.lit(0.0)))))
    pairs = F.array(*[F.struct(F.lit(a).alias("x_col"), F.lit(b).alias("y_col"),
                               F.col(f"_b_{a}").alias("x_bin"), F.col(f"_b_{b}").alias("y_bin"))
                      for a in measures for b in measures if a != b])
    return (binned.select(F.inline(pairs))
            .where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
            .groupBy("x_col", "y_col", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))
            .select("x_col", "y_col", F.col("x_bin").cast("int"), F.col("y_bin").cast("int"), "n"))
