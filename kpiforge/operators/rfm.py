"""RFM segmentation of a sales ledger.

* ``rfm_table``: recency (whole days before the ledger's last purchase), frequency (ledger rows,
  or distinct invoices) and monetary value (sum of amounts, credit notes included) per customer.
* ``rfm_thresholds``: exact quartiles of each measure over customers.
* ``rfm_segments``: quartile scores (recency 1..4 as it grows, frequency and monetary 4..1) and the
  three-digit class; ``111`` is the best customer.
* ``rfm_migration``: customers per month, class before and class now.
* ``rfm_class_sizes``, ``rf_crosstab``, ``rf_median_spend``: the segment summaries and heat-map data.

Plan shape: one scan and one shuffle on the customer key (partial aggregation first, so a
customer holding a large share of the ledger costs no more than a small one). The per-customer
aggregate, guests (NULL customer) included, is materialised in the shared checkpoint folder; the
ledger's last purchase is the maximum over it, so the ledger is never scanned twice. The
thresholds are a single row and are attached with a broadcast cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.columns import elapsed_days, micros_to_ntz, ntz_micros
from kpiforge.operators.ranking import join_group_rows
from kpiforge.operators.summary import exact_quantiles
from kpiforge.sources.storage import materialize

MEASURES = ("recency", "frequency", "monetary")


def rfm_table(sales: DataFrame, customer: str = "CustomerCode", ts: str = "InvoiceDate",
              amount: str = "Amount", invoice: str = "InvoiceNo", frequency: str = "rows") -> DataFrame:
    """Recency, frequency and monetary value of every non-NULL customer.

    ``frequency="rows"`` counts ledger lines (repeats and credit-note lines included);
    ``frequency="invoices"`` counts distinct invoice numbers instead.
    """
    if frequency not in ("rows", "invoices"):
        raise ValueError("frequency must be 'rows' or 'invoices'")
    freq = F.count(F.lit(1)) if frequency == "rows" else F.count_distinct(invoice)
    # Materialised once: the ledger's last purchase and the customer rows both read this copy,
    # so the ledger is scanned a single time.
    per_customer = materialize(sales.groupBy(customer)
                               .agg(F.max(ts).alias("_last"), freq.alias("frequency"),
                                    F.sum(amount).alias("_monetary")))
    ledger_last = per_customer.agg(F.max("_last").alias("_ledger_last"))
    return (per_customer.where(F.col(customer).isNotNull())
            .crossJoin(F.broadcast(ledger_last))
            .select(customer,
                    elapsed_days("_last", "_ledger_last").cast("long").alias("recency"),
                    F.col("frequency").cast("long").alias("frequency"),
                    F.coalesce(F.col("_monetary"), F.lit(0)).cast("decimal(28,2)").alias("monetary")))


def rfm_thresholds_wide(rfm: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per ``by`` group with the exact 25th, 50th and 75th percentiles of each measure
    (distributed ranking, all three measures in one pass)."""
    long = rfm.select(*by, F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"))
                                              for m in MEASURES])))
    q = exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], by=[*by, "measure"])
    return q.groupBy(*by).agg(*[F.max(F.when(F.col("measure") == m, F.col(f"q{p}"))).alias(f"{m}_q{p}")
                                for m in MEASURES for p in (25, 50, 75)])


def rfm_thresholds_wide_approx(rfm: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles: each is an input value whose rank is within n / accuracy of p n."""
    aggs = []
    for m in MEASURES:
        arr = F.percentile_approx(F.col(m).cast("double"), [0.25, 0.5, 0.75], accuracy)
        aggs += [arr[i].alias(f"{m}_q{q}") for i, q in enumerate((25, 50, 75))]
    return rfm.agg(*aggs)


def thresholds_long(wide: DataFrame) -> DataFrame:
    """``measure, q25, q50, q75`` rows from the one-row wide thresholds."""
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}_q25").alias("q25"),
                              F.col(f"{m}_q50").alias("q50"), F.col(f"{m}_q75").alias("q75"))
                     for m in MEASURES])
    return wide.select(F.inline(rows))


def rfm_thresholds(rfm: DataFrame) -> DataFrame:
    return thresholds_long(rfm_thresholds_wide(rfm))


def _score(value: str, q25: str, q50: str, q75: str, ascending: bool):
    v = F.col(value).cast("double")
    scores = (1, 2, 3, 4) if ascending else (4, 3, 2, 1)
    return (F.when(v <= F.col(q25), scores[0]).when(v <= F.col(q50), scores[1])
            .when(v <= F.col(q75), scores[2]).otherwise(scores[3]))


def rfm_segments(rfm: DataFrame, thresholds_wide: DataFrame | None = None,
                 customer: str = "CustomerCode") -> DataFrame:
    """Scores and class of every customer. Comparisons are inclusive, so ties share a score."""
    wide = thresholds_wide if thresholds_wide is not None else rfm_thresholds_wide(rfm)
    return (_scored(rfm.crossJoin(F.broadcast(wide)))
            .select(customer, "recency", "frequency", "monetary", "r", "f", "m", "rfm_class"))


def _scored(rows: DataFrame) -> DataFrame:
    """Add ``r``, ``f``, ``m`` and ``rfm_class`` to rows that hold the measures and their thresholds."""
    score = {m[0]: _score(m, f"{m}_q25", f"{m}_q50", f"{m}_q75", ascending=m == "recency").cast("int") for m in MEASURES}
    return rows.withColumns(score).withColumn("rfm_class", F.concat(*[F.col(s).cast("string") for s in score]))


def rfm_migration(sales: DataFrame, customer: str = "CustomerCode", ts: str = "InvoiceDate",
                  amount: str = "Amount") -> DataFrame:
    """``month, from_class, to_class, customers``: every customer's class at the end of each month of the
    ledger and of the month before it, from the rows up to then. ``from_class`` is NULL for new customers.

    The ledger is added up per customer and month once. Running totals hold until the customer's next month
    with rows, and are repeated for the months in between; the list of months has one entry per month."""
    month = F.trunc(ts, "month").alias("month")
    monthly = materialize(sales.groupBy(customer, month).agg(
        F.max(ts).alias("_last"), F.count("*").alias("_rows"), F.sum(amount).alias("_amount")))
    months = monthly.groupBy("month").agg(F.max("_last").alias("end")).agg(
        F.sort_array(F.collect_list(F.struct("month", "end"))).alias("_months"))
    by_month = Window.partitionBy(customer).orderBy("month")
    totals = monthly.where(F.col(customer).isNotNull()).select(
        customer, F.col("month").alias("_from"), F.lead("month").over(by_month).alias("_until"), "_last",
        F.sum("_rows").over(by_month).alias("frequency"),
        F.coalesce(F.sum("_amount").over(by_month), F.lit(0)).alias("monetary"))
    holds = F.filter("_months", lambda m: (m["month"] >= F.col("_from"))
                     & (F.col("_until").isNull() | (m["month"] < F.col("_until"))))
    snapshots = materialize(totals.crossJoin(F.broadcast(months)).select("*", F.inline(holds))
                            .select(customer, "month", elapsed_days("_last", "end").alias("recency"), "frequency", "monetary"))
    classes = _scored(join_group_rows(snapshots, rfm_thresholds_wide(snapshots, ["month"]), ["month"]))
    return (classes.select("month", F.lag("rfm_class").over(by_month).alias("from_class"), F.col("rfm_class").alias("to_class"))
            .groupBy("month", "from_class", "to_class").agg(F.count("*").alias("customers")))


def rfm_class_sizes(segments: DataFrame) -> DataFrame:
    """Customers per class."""
    return segments.groupBy("rfm_class").agg(F.count(F.lit(1)).alias("customers"))


def score_grid(spark: SparkSession) -> DataFrame:
    """The 16 (r, f) cells of the recency-by-frequency grid."""
    return (spark.range(1)
            .select(F.explode(F.sequence(F.lit(1), F.lit(4))).alias("r"))
            .select("r", F.explode(F.sequence(F.lit(1), F.lit(4))).alias("f")))


def rf_crosstab(segments: DataFrame) -> DataFrame:
    """Customers per (r, f) cell; 0 for empty cells."""
    counts = segments.groupBy("r", "f").agg(F.count(F.lit(1)).alias("customers"))
    return (score_grid(segments.sparkSession).join(counts, ["r", "f"], "left")
            .select(F.col("r").cast("int"), F.col("f").cast("int"),
                    F.coalesce("customers", F.lit(0)).cast("long").alias("customers")))


def rf_median_spend(segments: DataFrame) -> DataFrame:
    """Median monetary value per (r, f) cell, truncated toward zero; NULL for an empty cell."""
    med = exact_quantiles(segments, "monetary", [0.5], ["_median"], by=["r", "f"])
    return (score_grid(segments.sparkSession).join(med, ["r", "f"], "left")
            .select(F.col("r").cast("int"), F.col("f").cast("int"),
                    F.col("_median").cast("long").alias("median_monetary")))


def timestamp_profile(df: DataFrame, ts: str) -> DataFrame:
    """Count, mean, min, quartiles and max of a timestamp column.

    Works on microseconds since the epoch; the mean is an exact decimal average and, like the
    interpolated quartiles, is rounded down to the microsecond.
    """
    micros = ntz_micros(ts)
    stats = df.agg(F.count(ts).alias("n"), F.avg(micros.cast("decimal(38,0)")).alias("mean_ts"),
                   F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts"))
    names = ["q25_ts", "q50_ts", "q75_ts"]
    # An empty column has no row of quartiles, but still a row of statistics.
    quartiles = exact_quantiles(df, micros, [0.25, 0.5, 0.75], names).agg(*[F.max(name).alias(name) for name in names])

    def to_ts(name):
        return micros_to_ntz(F.floor(name).cast("long")).alias(name)

    return stats.crossJoin(quartiles).select("n", to_ts("mean_ts"), "min_ts", *map(to_ts, names), "max_ts")
