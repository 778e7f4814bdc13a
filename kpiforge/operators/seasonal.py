"""Seasonal-trend decomposition of keyed, regularly spaced series.

Spark reduces the events to one row per (series, period) first, so each series reaching the
Python worker is small (a year of hourly counts is 8,760 rows); ``applyInPandas`` then runs the
STL kernel once per series, in parallel across series.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.stl import stl


def seasonal_decompose(series: DataFrame, ts: str, value: str, by: Sequence[str] = (), period: int = 24,
                       seasonal: int = 7, trend: int | None = 47, low_pass: int | None = 25,
                       inner: int = 5) -> DataFrame:
    """``by..., ts, observed, trend, seasonal, resid`` with ``observed = trend + seasonal + resid``.

    The series must have no gaps (fill them first); rows are ordered by ``ts`` within each series."""
    keys = list(by)
    fields = [f for f in series.schema.fields if f.name in keys]
    ts_type = series.schema[ts].dataType.simpleString()
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
                       + [f"`{ts}` {ts_type}", "observed double", "trend double", "seasonal double", "resid double"])

    def decompose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        y = pdf[value].astype("float64").to_numpy()
        t, s, r = stl(y, period=period, seasonal=seasonal, trend=trend, low_pass=low_pass, inner=inner)
        out = pdf[keys + [ts]].copy()
        out["observed"], out["trend"], out["seasonal"], out["resid"] = y, t, s, r
        return out

    grouped = series.select(*keys, ts, value)
    if not keys:
        grouped = grouped.withColumn("_series", F.lit(0))
        return grouped.groupBy("_series").applyInPandas(
            lambda pdf: decompose(pdf.drop(columns="_series")), schema)
    return grouped.groupBy(*keys).applyInPandas(decompose, schema)
