"""Forecast of repeat purchases: the chance that a customer buys again within a horizon.

A customer is described at a snapshot by how long ago they last bought, how often and since when. The model
is a logistic regression fitted to earlier snapshots whose horizon had passed by then, so nothing after a
snapshot can reach its forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.columns import ntz_literal, ntz_micros
from kpiforge.sources.storage import materialize

#: Days before a snapshot's own horizon at which customers are looked at to learn from.
LEARN_FROM = (0, 30, 60)


def _features() -> dict[str, Column]:
    return {
        "recency": F.log1p("_since_last"),
        "rows": F.log1p("_rows"),
        "purchases": F.log1p("_purchases"),
        "tenure": F.log1p("_since_first"),
        "silence": F.col("_since_last") / (F.col("_since_first") + 30),
    }


def _at(snapshot: dt.datetime, horizon: dt.timedelta, ts: str) -> Column:
    """What is known of a customer at a snapshot, from one row per customer and time of purchase."""
    now = ntz_literal(snapshot)
    known = F.col(ts) <= now
    days = lambda moment: (ntz_micros(now) - ntz_micros(moment)) / 86_400e6
    later = (F.col(ts) > now) & (F.col(ts) <= ntz_literal(snapshot + horizon))
    return F.struct(now.alias("snapshot"), F.count_if(known).alias("_purchases"), F.sum(F.when(known, F.col("_n"))).alias("_rows"),
                    days(F.max(F.when(known, F.col(ts)))).alias("_since_last"), days(F.min(ts)).alias("_since_first"),
                    (F.count_if(later) > 0).alias("returned"))


def _chance(examples: DataFrame) -> Column:
    """Probability of a return as an expression of the features, fitted to ``examples``."""
    seen, returned = examples.agg(F.count("*"), F.count_if("returned")).first()
    if not 0 < returned < seen:
        return F.lit((returned + 1) / (seen + 2))
    features = _features()
    points = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        examples.select(F.col("returned").cast("double").alias("label"), *[x.alias(name) for name, x in features.items()]))
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(points)
    total = F.lit(float(model.intercept))
    for weight, feature in zip(model.coefficients, features.values()):
        total += F.lit(float(weight)) * feature
    return 1 / (1 + F.exp(-total))


def repurchase_forecast(sales: DataFrame, customer: str = "CustomerCode", ts: str = "InvoiceDate",
                        horizon_days: int = 90) -> DataFrame:
    """``snapshot, <customer>, p_return, returned`` at the ledger's last purchase and one horizon before it.

    One row per snapshot and customer with a purchase by then; any ledger row is a purchase. ``returned`` tells
    whether one followed within the horizon, NULL at the last snapshot. Rows without a customer only count for
    the ledger's end. Where earlier snapshots show no return, or nothing else, everybody gets their smoothed share."""
    horizon = dt.timedelta(days=horizon_days)
    # An empty ledger has no customers at any snapshot.
    last = sales.agg(F.max(ts)).first()[0] or dt.datetime(1970, 1, 1)
    snapshots = [last, last - horizon]
    learn = {s: [s - horizon - dt.timedelta(days=back) for back in LEARN_FROM] for s in snapshots}
    moments = sorted({*snapshots, *learn[snapshots[0]], *learn[snapshots[1]]})
    purchases = sales.where(F.col(customer).isNotNull()).groupBy(customer, ts).agg(F.count("*").alias("_n"))
    known = materialize(purchases.groupBy(customer).agg(F.array(*[_at(m, horizon, ts) for m in moments]).alias("_at"))
                        .select(customer, F.inline("_at")).where("_purchases > 0"))
    forecasts = []
    for snapshot in snapshots:
        chance = _chance(known.where(F.col("snapshot").isin([ntz_literal(m) for m in learn[snapshot]])))
        returned = F.col("returned") if snapshot < last else F.lit(None).cast("boolean")
        forecasts.append(known.where(F.col("snapshot") == ntz_literal(snapshot))
                         .select("snapshot", customer, chance.alias("p_return"), returned.alias("returned")))
    return forecasts[0].unionByName(forecasts[1])


def forecast_error(forecast: DataFrame) -> DataFrame:
    """Per snapshot with a known outcome: ``customers``, the ``share`` that returned, the mean squared ``error``
    of the forecast and ``guess_error``, that of giving everybody the same share."""
    hit = F.col("returned").cast("double")
    return (forecast.where("returned is not null").groupBy("snapshot")
            .agg(F.count("*").alias("customers"), F.avg(hit).alias("share"),
                 F.avg(F.pow(F.col("p_return") - hit, F.lit(2.0))).alias("error"))
            .withColumn("guess_error", F.col("share") * (1 - F.col("share"))))
