"""RFM jobs over the ``invoices`` ledger (InvoiceNo, CustomerCode, InvoiceDate, Amount)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiforge.operators import forecast as forecasts
from kpiforge.operators import rfm as ops
from kpiforge.operators.summary import grain_check
from kpiforge.sources import read_table
from kpiforge.sources.storage import dataset_dir, ensure_checkpoint_dir, materialize, read_latest, write_version


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoices").select("InvoiceNo", "CustomerCode", "InvoiceDate", "Amount")


def rfm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency (ledger lines) and monetary value per customer."""
    return ops.rfm_table(_ledger(spark, data_dir))


def rfm_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartile thresholds of recency, frequency and monetary value."""
    return ops.rfm_thresholds(rfm_table(spark, data_dir))


def rfm_thresholds_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartile thresholds (Greenwald-Khanna sketch, rank error at most n / 10000)."""
    return ops.thresholds_long(ops.rfm_thresholds_wide_approx(rfm_table(spark, data_dir)))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile scores and class per customer."""
    return ops.rfm_segments(rfm_table(spark, data_dir))


def rfm_segments_by_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments with frequency counted as distinct invoices."""
    return ops.rfm_segments(ops.rfm_table(_ledger(spark, data_dir), frequency="invoices"))


def rfm_class_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rfm_class_sizes(rfm_segments(spark, data_dir))


def rfm_rf_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rf_crosstab(rfm_segments(spark, data_dir))


def rfm_rf_median_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rf_median_spend(rfm_segments(spark, data_dir))


def invoice_date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, extremes and quartiles of the invoice dates."""
    return ops.timestamp_profile(_ledger(spark, data_dir), "InvoiceDate")


def rfm_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers against RFM rows."""
    ledger = _ledger(spark, data_dir)
    return grain_check(ledger, ops.rfm_table(ledger), "CustomerCode")


def rfm_segmentation(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole RFM job: score every customer, check one row per customer, then write the segment
    table as a new version (readers see only the newest). Fails before writing on a grain error."""
    ledger = _ledger(spark, data_dir)
    segments = ops.rfm_segments(ops.rfm_table(ledger))
    path = f"{output_dir or dataset_dir(spark, data_dir)}/rfm_segments"
    # Stage the segments once, then check the grain against the staged copy so the check and the
    # written table are the same rows.
    ensure_checkpoint_dir(spark)
    staged = segments.checkpoint(eager=True)
    check = grain_check(ledger, staged, "CustomerCode").first()
    if not check["ok"]:
        raise ValueError(f"RFM grain check failed: {check['customers']} customers, {check['rfm_rows']} rows")
    write_version(staged, path)
    return read_latest(spark, path)


def rfm_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month by month, the customers that move from one RFM class to another or stay in theirs."""
    return ops.rfm_migration(_ledger(spark, data_dir))


def repurchase_forecast(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Chance that each customer buys again within 90 days, to choose whom to win back. The forecast's error on the
    ledger's last 90 days is written beside it, next to that of guessing the same share for everybody."""
    forecast = materialize(forecasts.repurchase_forecast(_ledger(spark, data_dir)))
    write_version(forecasts.forecast_error(forecast), f"{output_dir or dataset_dir(spark, data_dir)}/repurchase_forecast_error")
    return forecast


RFM_TABLE_SQL = """
WITH last AS (SELECT max(InvoiceDate) AS t FROM invoices)
SELECT CustomerCode,
       CAST((epoch_us((SELECT t FROM last)) - epoch_us(max(InvoiceDate))) // 86400000000 AS BIGINT) AS recency,
       CAST(count(*) AS BIGINT) AS frequency,
       CAST(coalesce(sum(Amount), 0) AS DECIMAL(28,2)) AS monetary
FROM invoices WHERE CustomerCode IS NOT NULL GROUP BY CustomerCode
"""

RFM_THRESHOLDS_SQL = f"""
WITH t AS ({RFM_TABLE_SQL})
SELECT 'recency' AS measure, quantile_cont(recency::DOUBLE, 0.25) AS q25, quantile_cont(recency::DOUBLE, 0.5) AS q50, quantile_cont(recency::DOUBLE, 0.75) AS q75 FROM t
UNION ALL
SELECT 'frequency', quantile_cont(frequency::DOUBLE, 0.25), quantile_cont(frequency::DOUBLE, 0.5), quantile_cont(frequency::DOUBLE, 0.75) FROM t
UNION ALL
SELECT 'monetary', quantile_cont(monetary::DOUBLE, 0.25), quantile_cont(monetary::DOUBLE, 0.5), quantile_cont(monetary::DOUBLE, 0.75) FROM t
"""


def _segments_sql(table_sql: str) -> str:
    return f"""
WITH t AS ({table_sql}),
q AS (SELECT quantile_cont(recency::DOUBLE, [0.25, 0.5, 0.75]) AS rq,
             quantile_cont(frequency::DOUBLE, [0.25, 0.5, 0.75]) AS fq,
             quantile_cont(monetary::DOUBLE, [0.25, 0.5, 0.75]) AS mq FROM t),
s AS (
SELECT CustomerCode, recency, frequency, monetary,
  CAST(CASE WHEN recency <= rq[1] THEN 1 WHEN recency <= rq[2] THEN 2 WHEN recency <= rq[3] THEN 3 ELSE 4 END AS INTEGER) AS r,
  CAST(CASE WHEN frequency <= fq[1] THEN 4 WHEN frequency <= fq[2] THEN 3 WHEN frequency <= fq[3] THEN 2 ELSE 1 END AS INTEGER) AS f,
  CAST(CASE WHEN monetary::DOUBLE <= mq[1] THEN 4 WHEN monetary::DOUBLE <= mq[2] THEN 3 WHEN monetary::DOUBLE <= mq[3] THEN 2 ELSE 1 END AS INTEGER) AS m
FROM t, q)
SELECT *, CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm_class FROM s
"""


RFM_SEGMENTS_SQL = _segments_sql(RFM_TABLE_SQL)

RFM_SEGMENTS_BY_INVOICE_SQL = _segments_sql(RFM_TABLE_SQL.replace(
    "CAST(count(*) AS BIGINT) AS frequency", "CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS frequency"))

RFM_CLASS_SIZES_SQL = f"""
SELECT rfm_class, CAST(count(*) AS BIGINT) AS customers FROM ({RFM_SEGMENTS_SQL}) GROUP BY rfm_class
"""

RFM_RF_CROSSTAB_SQL = f"""
WITH s AS ({RFM_SEGMENTS_SQL}),
g AS (SELECT r::INTEGER AS r, f::INTEGER AS f FROM range(1, 5) a(r), range(1, 5) b(f))
SELECT g.r, g.f, CAST(count(s.CustomerCode) AS BIGINT) AS customers
FROM g LEFT JOIN s ON s.r = g.r AND s.f = g.f GROUP BY g.r, g.f
"""

RFM_RF_MEDIAN_SPEND_SQL = f"""
WITH s AS ({RFM_SEGMENTS_SQL}),
g AS (SELECT r::INTEGER AS r, f::INTEGER AS f FROM range(1, 5) a(r), range(1, 5) b(f))
SELECT g.r, g.f, CAST(trunc(quantile_cont(s.monetary::DOUBLE, 0.5)) AS BIGINT) AS median_monetary
FROM g LEFT JOIN s ON s.r = g.r AND s.f = g.f GROUP BY g.r, g.f
"""

RFM_GRAIN_CHECK_SQL = f"""
SELECT c.customers, r.rfm_rows, c.customers = r.rfm_rows AS ok FROM
 (SELECT CAST(count(DISTINCT CustomerCode) AS BIGINT) AS customers FROM invoices) c,
 (SELECT CAST(count(*) AS BIGINT) AS rfm_rows FROM ({RFM_TABLE_SQL})) r
"""

INVOICE_DATE_PROFILE_SQL = """
WITH m AS (SELECT epoch_us(InvoiceDate) AS us, InvoiceDate FROM invoices)
SELECT CAST(count(*) AS BIGINT) AS n,
       make_timestamp(CAST(floor(avg(us::HUGEINT)) AS BIGINT)) AS mean_ts,
       min(InvoiceDate) AS min_ts,
       make_timestamp(CAST(floor(quantile_cont(us::DOUBLE, 0.25)) AS BIGINT)) AS q25_ts,
       make_timestamp(CAST(floor(quantile_cont(us::DOUBLE, 0.5)) AS BIGINT)) AS q50_ts,
       make_timestamp(CAST(floor(quantile_cont(us::DOUBLE, 0.75)) AS BIGINT)) AS q75_ts,
       max(InvoiceDate) AS max_ts
FROM m
"""
