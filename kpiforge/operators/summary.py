"""Grouped summaries: exact quantiles, describe-style statistics, null profiles, value counts,
correlation matrices.

Quantiles are exact, interpolated linearly between the order statistics at position ``p (n - 1)``.
Equal values are counted first; moments, extremes and order statistics then come from these counts and their
running sums (:func:`kpiforge.operators.ranking.rows_before`). So the input is computed once, and no task ever
holds a whole group's values, nor all rows of a frequent value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.operators.ranking import join_group_rows, rows_before


def counted_values(df: DataFrame, value: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """The different non-NULL, non-NaN values ``_v`` of each group, how many rows hold each (``_c``) and how many
    hold smaller ones (``_before``). ``df`` is computed once, however often the result is read."""
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    counted = (df.select(*by, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
               .groupBy(*by, "_v").agg(F.count("*").alias("_c")))
    return rows_before(counted, "_v", "_c", by, "_before")


def distribution(counted: DataFrame, probs: Sequence[float], names: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """One row per non-empty group of :func:`counted_values`: ``by..., n, mean, std, min, max, names...`` with the
    sample standard deviation (NULL for one row) and the exact quantiles."""
    targets = counted.groupBy(*by).agg(F.sum("_c").alias("n"), (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("mean"))
    for i, p in enumerate(probs):
        h = F.lit(float(p)) * (F.col("n") - 1)
        targets = (targets.withColumn(f"_lo{i}", F.floor(h) + 1).withColumn(f"_hi{i}", F.ceil(h) + 1)
                   .withColumn(f"_fr{i}", h - F.floor(h)))

    def value_at(position: str) -> Column:
        holds = (F.col(position) > F.col("_before")) & (F.col(position) <= F.col("_before") + F.col("_c"))
        return F.max(F.when(holds, F.col("_v"))).alias(f"_v{position[1:]}")

    squares = F.sum(F.col("_c") * (F.col("_v") - F.col("mean")) * (F.col("_v") - F.col("mean")))
    found = (join_group_rows(counted, targets.where("n > 0"), by)
             .groupBy(*by, "n", "mean", *[f"_fr{i}" for i in range(len(probs))])
             .agg(squares.alias("_squares"), F.min("_v").alias("min"), F.max("_v").alias("max"),
                  *[value_at(f"_{end}{i}") for i in range(len(probs)) for end in ("lo", "hi")]))
    return found.select(*by, "n", "mean", F.when(F.col("n") > 1, F.sqrt(F.try_divide("_squares", F.col("n") - 1))).alias("std"),
                        "min", "max", *[(F.col(f"_vlo{i}") + F.col(f"_fr{i}") * (F.col(f"_vhi{i}") - F.col(f"_vlo{i}"))).alias(name)
                                        for i, name in enumerate(names)])


def exact_quantiles(df: DataFrame, value: str | Column, probs: Sequence[float], names: Sequence[str],
                    by: Sequence[str] = ()) -> DataFrame:
    """One row per non-empty group: ``by..., n, names...`` with the exact quantiles of the
    non-NULL, non-NaN values of ``value``."""
    return distribution(counted_values(df, value, by), probs, names, by).select(*by, "n", *names)


def describe_numeric(df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """n, mean, sample std, min, quartiles and max of each measure (NULLs skipped), one row per
    (group, measure)."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])
    keys = [*by, "measure"]
    counted = counted_values(df.select(*by, F.inline(pairs)), "v", keys)
    return (distribution(counted, [0.25, 0.5, 0.75], ["q25", "q50", "q75"], keys)
            .select(*keys, "n", "mean", "std", "min", "q25", "q50", "q75", "max"))


def null_profile(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Missing values (NULL, or NaN in a floating column) and simple type of every column."""
    types = dict(df.dtypes)
    aggs = []
    for c, t in df.dtypes:
        missing = F.col(c).isNull()
        if t in ("double", "float"):
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.count_if(missing).alias(f"_nulls_{c}"))
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    cols = [c for c, _ in df.dtypes]
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`_nulls_{c}`").cast("long").alias("nulls"),
                               F.lit(types[c]).alias("data_type")) for c in cols])
    return grouped.select(*by, F.inline(pairs))


def value_counts(df: DataFrame, column: str, name: str = "n") -> DataFrame:
    """Frequency of each non-NULL value of ``column``."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))


def corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair (diagonal included) over pairwise-complete rows.

    Built from sample covariance and standard deviations with ``try_divide``, so a constant column
    gives NULL instead of an error. One aggregation pass over ``df``.
    """
    aggs = []
    pairs = [(x, y) for i, x in enumerate(columns) for y in columns[i:]]
    for x, y in pairs:
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xv = F.when(both, F.col(x).cast("double"))
        yv = F.when(both, F.col(y).cast("double"))
        aggs += [F.covar_samp(xv, yv).alias(f"{x}__{y}__cov"), F.stddev_samp(xv).alias(f"{x}__{y}__sx"),
                 F.stddev_samp(yv).alias(f"{x}__{y}__sy"), F.count(xv).alias(f"{x}__{y}__n")]
    stats = df.agg(*aggs)
    structs = []
    for x, y in pairs:
        sx, sy = F.col(f"{x}__{y}__sx"), F.col(f"{x}__{y}__sy")
        r = F.when((F.col(f"{x}__{y}__n") >= 2) & (sx > 0) & (sy > 0),
                   F.try_divide(F.col(f"{x}__{y}__cov"), sx * sy))
        # Clamp tiny rounding excursions beyond [-1, 1]; the diagonal is exactly 1.
        # least/greatest skip NULLs, so clamp only defined values.
        r = (F.when(r.isNull(), F.lit(None).cast("double"))
             .when(F.lit(x == y), F.lit(1.0))
             .otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))))
        structs.append(F.struct(F.lit(x).alias("x_col"), F.lit(y).alias("y_col"), r.alias("corr")))
        if x != y:
            structs.append(F.struct(F.lit(y).alias("x_col"), F.lit(x).alias("y_col"), r.alias("corr")))
    return stats.select(F.inline(F.array(*structs)))


def grain_check(keys: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """One row: distinct non-NULL ``key`` values of ``keys``, rows of ``table``, and whether they match."""
    distinct_keys = keys.where(F.col(key).isNotNull()).agg(F.count_distinct(key).alias("customers"))
    rows = table.agg(F.count(F.lit(1)).alias("rfm_rows"))
    return (distinct_keys.crossJoin(rows)
            .withColumn("ok", F.col("customers") == F.col("rfm_rows")))


__all__ = ["describe_numeric", "null_profile", "value_counts", "corr_matrix",
           "grain_check", "exact_quantiles", "counted_values", "distribution"]
