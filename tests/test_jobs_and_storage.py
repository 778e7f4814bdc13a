"""Job behaviour that the results alone do not show: CSV round trip, reruns that must not
duplicate, range reruns, incremental first-seen merges and the RFM grain guard."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from kpiforge.operators import kpi, rfm
from kpiforge.plans import alerts, report
from kpiforge.plans import rfm as rfm_jobs
from kpiforge.sources import latest_time, read_csv, read_table
from kpiforge.sources.schemas import INVOICES
from kpiforge.sources.storage import read_latest, write_once, write_version


def test_csv_round_trip(spark, data_root):
    ledger = read_table(spark, f"{data_root}/sf0.01", "invoices")
    folder = tempfile.mkdtemp(prefix="kpiforge-csv-")
    (ledger.write.option("header", True).option("sep", ";")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(f"{folder}/invoices"))
    back = read_csv(spark, f"{folder}/invoices", INVOICES, sep=";")
    assert back.schema == ledger.schema
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, ledger.collect()), key=str)


def test_versions_and_write_once(spark):
    folder = tempfile.mkdtemp(prefix="kpiforge-store-")
    a = spark.createDataFrame([(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 2)], "d date, v int")
    b = spark.createDataFrame([(dt.date(2024, 1, 2), 20)], "d date, v int")
    write_version(a, f"{folder}/t", ("d",))
    write_version(b, f"{folder}/t", ("d",))
    got = sorted(tuple(r) for r in read_latest(spark, f"{folder}/t").select("d", "v").collect())
    assert got == [(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 20)]
    assert write_once(a, f"{folder}/once") and not write_once(b, f"{folder}/once")
    assert spark.read.parquet(f"{folder}/once").count() == 2


def test_empty_and_unfinished_versions(spark):
    folder = tempfile.mkdtemp(prefix="kpiforge-store-")
    rows = spark.createDataFrame([(1, "a:b"), (2, None)], "v int, k string")
    write_version(rows.limit(0), f"{folder}/t")
    assert read_latest(spark, f"{folder}/t").columns == ["v", "k"] and read_latest(spark, f"{folder}/t").isEmpty()
    write_version(rows, f"{folder}/t")
    assert read_latest(spark, f"{folder}/t").count() == 2
    write_version(rows.limit(0), f"{folder}/t")
    assert read_latest(spark, f"{folder}/t").isEmpty()
    write_version(rows.limit(0), f"{folder}/keyed", ("k",))
    assert read_latest(spark, f"{folder}/keyed", rows.schema).isEmpty()
    write_version(rows, f"{folder}/keyed", ("k",))
    # A write that stopped before its run was finished.
    rows.write.partitionBy("k").parquet(f"{folder}/keyed/rows/run_id=99999999T000000")
    write_version(rows.where("v = 2").withColumn("v", F.lit(3)), f"{folder}/keyed", ("k",))
    assert {tuple(r) for r in read_latest(spark, f"{folder}/keyed").collect()} == {(1, "a:b"), (3, None)}


def test_latest_time_in_widening_ranges(spark):
    now = dt.datetime(2025, 6, 1)
    for days in (0, 1, 30, 5000):
        last = now - dt.timedelta(days=days)
        log = spark.createDataFrame([(last,), (last - dt.timedelta(days=3),), (None,)], "time timestamp_ntz")
        assert latest_time(log, log.limit(0), now=now) == last
    assert latest_time(log.limit(0), now=now) is None


def test_daily_report_rerun_keeps_one_copy(spark, data_root):
    outbox = tempfile.mkdtemp(prefix="kpiforge-outbox-")
    first = report.daily_kpi_report(spark, f"{data_root}/sf0.01", as_of="2025-06-01", outbox_dir=outbox).collect()
    second = report.daily_kpi_report(spark, f"{data_root}/sf0.01", as_of="2025-06-01", outbox_dir=outbox).collect()
    report.daily_kpi_report(spark, f"{data_root}/sf0.01", as_of="2025-05-31", outbox_dir=outbox)
    assert len(first) == len(second) == 13
    all_rows = read_latest(spark, f"{outbox}/report_outbox")
    assert all_rows.count() == 26
    assert {r["report_date"] for r in all_rows.collect()} == {dt.date(2025, 5, 31), dt.date(2025, 5, 30)}


def test_alert_check_rerun_writes_no_second_copy(spark, data_root):
    outbox = tempfile.mkdtemp(prefix="kpiforge-alerts-")
    # Find a check time whose last closed bucket alerts, from the backtest.
    hit = (alerts.message_anomaly_backtest(spark, f"{data_root}/sf0.01").where("is_alert")
           .where(F.col("ts") >= F.lit("2025-05-01").cast("timestamp_ntz")).orderBy("ts").first())
    now = hit["ts"] + dt.timedelta(minutes=20)
    alerts.message_alert_check(spark, f"{data_root}/sf0.01", now=now, outbox_dir=outbox).collect()
    alerts.message_alert_check(spark, f"{data_root}/sf0.01", now=now, outbox_dir=outbox).collect()
    written = spark.read.parquet(f"{outbox}/alert_outbox")
    assert written.count() >= 1
    assert written.count() == written.select("check", "ts", "metric").distinct().count()


def test_history_range_rerun_replaces_only_its_dates(spark, data_root):
    out = tempfile.mkdtemp(prefix="kpiforge-hist-")
    data_dir = f"{data_root}/sf0.01"
    full = report.kpi_history_backfill(spark, data_dir, output_dir=out)
    part = report.kpi_history_backfill(spark, data_dir, first_day="2025-05-01", last_day="2025-05-07", output_dir=out)
    assert part.select("date").distinct().count() == 7
    again = read_latest(spark, f"{out}/kpi_history").select("date", "metric", "value", "dod", "wow")
    assert again.count() == full.count()
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, full.collect()))


def test_first_seen_merge_equals_recompute(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    feed, msgs = read_table(spark, data_dir, "feed_actions"), read_table(spark, data_dir, "message_actions")
    cut = F.lit("2025-05-01").cast("timestamp_ntz")
    old = kpi.first_seen(feed.where(F.col("time") < cut), msgs.where(F.col("time") < cut))
    new = kpi.first_seen(feed.where(F.col("time") >= cut), msgs.where(F.col("time") >= cut))
    merged = kpi.merge_first_seen(old, new)
    assert sorted(map(tuple, merged.collect()), key=str) == sorted(map(tuple, kpi.first_seen(feed, msgs).collect()), key=str)


def test_rfm_grain_guard(spark):
    # A table with a repeated customer row must fail the check before anything is written.
    ledger = spark.createDataFrame([("i1", "a", dt.datetime(2024, 1, 1), "1")],
                                   "InvoiceNo string, CustomerCode string, InvoiceDate timestamp_ntz, Amount string")
    table = rfm.rfm_table(ledger.withColumn("Amount", F.col("Amount").cast("decimal(18,2)")))
    from kpiforge.operators.summary import grain_check
    bad = grain_check(ledger, table.unionByName(table), "CustomerCode").first()
    assert not bad["ok"] and bad["customers"] == 1 and bad["rfm_rows"] == 2


def test_rfm_segmentation_writes_newest_version(spark, data_root):
    out = tempfile.mkdtemp(prefix="kpiforge-rfm-")
    a = rfm_jobs.rfm_segmentation(spark, f"{data_root}/sf0.001", output_dir=out).count()
    b = rfm_jobs.rfm_segmentation(spark, f"{data_root}/sf0.001", output_dir=out).count()
    assert a == b == read_latest(spark, f"{out}/rfm_segments").count()


@pytest.mark.parametrize("as_of", ["2025-06-01", dt.date(2025, 6, 1)])
def test_as_of_forms(spark, data_root, as_of):
    assert report.dau_by_platform(spark, f"{data_root}/sf0.001", as_of=as_of).count() <= 8


def test_first_seen_incremental_job(spark, data_root):
    out = tempfile.mkdtemp(prefix="kpiforge-first-")
    data_dir = f"{data_root}/sf0.01"
    full = report.user_first_seen(spark, data_dir, output_dir=out)
    expected = sorted(map(tuple, full.collect()), key=str)
    again = report.user_first_seen(spark, data_dir, output_dir=out, since="2025-05-20")
    assert sorted(map(tuple, again.collect()), key=str) == expected


def test_pricing_report_agrees_with_its_parts(spark, data_root):
    from kpiforge.plans import experiment as exp_jobs
    data_dir = f"{data_root}/sf0.01"
    out = tempfile.mkdtemp(prefix="kpiforge-exp-")
    report_rows = {(r["analysis"], r["region"]): r for r in
                   exp_jobs.pricing_experiment_report(spark, data_dir, output_dir=out).collect()}
    overall = exp_jobs.experiment_decision(spark, data_dir).first()
    assert report_rows[("overall", "ALL")]["p_aa"] == pytest.approx(overall["p_aa"])
    assert report_rows[("overall", "ALL")]["reject"] == overall["reject"]
    for r in exp_jobs.segmented_experiment(spark, data_dir).collect():
        mine = report_rows[(r["analysis"], r["region"])]
        assert (mine["p_aa"], mine["p_ab"], mine["aa_ok"], mine["reject"]) == (r["p_aa"], r["p_ab"], r["aa_ok"], r["reject"])
    assert len(report_rows) == 6
    assert read_latest(spark, f"{out}/experiment_split_check").count() == 1
    ratio = sorted(tuple(r) for r in read_latest(spark, f"{out}/experiment_sample_ratio").collect())
    assert ratio == sorted(tuple(r) for r in exp_jobs.experiment_sample_ratio(spark, data_dir).collect())
    balance = read_latest(spark, f"{out}/experiment_split_balance")
    assert balance.count() == exp_jobs.experiment_split_balance(spark, data_dir).count()


def test_feed_study_tables_match_single_jobs(spark, data_root):
    from kpiforge.plans import feed as feed_jobs
    data_dir = f"{data_root}/sf0.001"
    out = tempfile.mkdtemp(prefix="kpiforge-study-")
    inventory = {r["output"]: r for r in feed_jobs.feed_engagement_study(spark, data_dir, output_dir=out).collect()}
    for name in ("user_engagement", "post_profile", "engagement_correlation", "hourly_feed_activity",
                 "feed_activity_by_hour_of_day", "publishing_by_hour_of_day", "post_profile_histograms"):
        single = getattr(feed_jobs, name)(spark, data_dir)
        stored = read_latest(spark, inventory[name]["path"]).select(*single.columns)
        assert inventory[name]["rows"] == single.count()
        assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, single.collect()), key=str)
