"""Worked examples and edge cases on small frames built here (including odd rows: NULLs, repeats,
ties, empty groups)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kpiforge.operators import anomaly, engagement, experiment, kpi, rfm
from kpiforge.operators.distribution import histogram
from kpiforge.operators.summary import corr_matrix

T0 = dt.datetime(2024, 1, 1)


def _series(spark, values, metric="m"):
    rows = [(T0 + dt.timedelta(minutes=15 * i), metric, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "ts timestamp_ntz, metric string, value long")


def test_band_worked_example(spark):
    s = _series(spark, [10, 12, 11, 13, 12, 14, 13, 12, 14, 40])
    chart = {r["ts"]: r for r in anomaly.sigma_bands(s, 3, 6, look_ahead=True).collect()}
    judged = sorted(anomaly.anomaly_flags(anomaly.sigma_bands(s, 3, 6, look_ahead=False)).collect(),
                    key=lambda r: r["ts"])
    row6 = chart[T0 + dt.timedelta(minutes=90)]
    assert row6["mean"] == 12.0 and row6["std"] == 1.41
    assert row6["lower"] == pytest.approx(8.8233, abs=1e-4) and row6["upper"] == pytest.approx(15.8433, abs=1e-4)
    assert chart[T0 + dt.timedelta(minutes=60)]["lower"] == pytest.approx(7.77)
    last = judged[-1]
    assert last["lower"] == pytest.approx(9.2) and last["upper"] == pytest.approx(15.8) and last["is_alert"]
    assert [r["is_alert"] for r in judged[:-1]] == [False] * 9
    assert judged[6]["lower"] == pytest.approx(7.77) and judged[5]["lower"] is None


def test_value_on_bound_is_no_alert(spark):
    # Six equal values give std 0, so the band is the value itself: equal is not outside.
    s = _series(spark, [5, 5, 5, 5, 5, 5, 5, 5, 5, 5])
    judged = anomaly.anomaly_flags(anomaly.sigma_bands(s, 3, 6, look_ahead=False)).collect()
    assert not any(r["is_alert"] for r in judged)


def test_fewer_than_seven_buckets_no_alert(spark):
    s = _series(spark, [1, 100, 1, 100, 1, 1000])
    judged = anomaly.anomaly_flags(anomaly.sigma_bands(s, 3, 6, look_ahead=False)).collect()
    assert not any(r["is_alert"] for r in judged) and all(r["upper"] is None for r in judged)


def test_bucket_counts_open_bucket_and_gaps(spark):
    now = dt.datetime(2024, 1, 2, 0, 20)
    rows = [(dt.datetime(2024, 1, 1, 0, 1), "Android"), (dt.datetime(2024, 1, 1, 0, 14, 59), "iOS"),
            (dt.datetime(2024, 1, 1, 0, 14, 59), "iOS"), (dt.datetime(2024, 1, 1, 1, 0), None),
            (dt.datetime(2024, 1, 2, 0, 15), "Android"),  # in the open bucket
            (dt.datetime(2023, 12, 31, 23, 59), "Android")]  # before yesterday
    ev = spark.createDataFrame(rows, "time timestamp_ntz, os string")
    start, end = anomaly.closed_bucket_range(now)
    got = {(r["ts"], r["metric"]): r["value"]
           for r in anomaly.bucket_counts(ev, anomaly.MESSAGE_METRICS, start=start, end=end).collect()}
    assert got[(dt.datetime(2024, 1, 1), "sent_from_iOS")] == 2
    assert got[(dt.datetime(2024, 1, 1), "sent_from_Android")] == 1
    assert got[(dt.datetime(2024, 1, 1, 1), "sent_from_Android")] == 0
    assert len(got) == 4
    filled = anomaly.bucket_counts(ev, anomaly.MESSAGE_METRICS, start=start, end=end, fill_gaps=True)
    assert filled.count() == 2 * (24 * 4 + 1)


def _ledger(spark):
    rows = [("i1", "a", dt.datetime(2024, 1, 10, 1), "100"), ("i2", "a", dt.datetime(2024, 1, 5, 12), "50"),
            ("i2", "a", dt.datetime(2024, 1, 5, 12), "50"), ("i3", "b", dt.datetime(2024, 1, 9, 23), "40"),
            ("i4", "c", dt.datetime(2024, 1, 6, 1), "30"), ("C5", "c", dt.datetime(2024, 1, 2, 9), "-10"),
            ("i6", "d", dt.datetime(2024, 1, 1, 0), "80"), ("i7", None, dt.datetime(2024, 1, 3), "5")]
    return spark.createDataFrame(rows, "InvoiceNo string, CustomerCode string, InvoiceDate timestamp_ntz, Amount string") \
        .withColumn("Amount", F.col("Amount").cast("decimal(18,2)"))


def test_rfm_worked_example(spark):
    table = rfm.rfm_table(_ledger(spark))
    got = {r["CustomerCode"]: (r["recency"], r["frequency"], float(r["monetary"])) for r in table.collect()}
    assert got == {"a": (0, 3, 200.0), "b": (0, 1, 40.0), "c": (4, 2, 20.0), "d": (9, 1, 80.0)}
    th = {r["measure"]: (r["q25"], r["q50"], r["q75"]) for r in rfm.rfm_thresholds(table).collect()}
    assert th["recency"] == (0, 2, 5.25) and th["frequency"] == (1, 1.5, 2.25) and th["monetary"] == (35, 60, 110)
    classes = {r["CustomerCode"]: r["rfm_class"] for r in rfm.rfm_segments(table).collect()}
    assert classes == {"a": "111", "b": "143", "c": "324", "d": "442"}


def test_rfm_empty_cells(spark):
    seg = rfm.rfm_segments(rfm.rfm_table(_ledger(spark)))
    cross = {(r["r"], r["f"]): r["customers"] for r in rfm.rf_crosstab(seg).collect()}
    med = {(r["r"], r["f"]): r["median_monetary"] for r in rfm.rf_median_spend(seg).collect()}
    assert len(cross) == 16 and sum(cross.values()) == 4 and cross[(2, 2)] == 0
    assert med[(2, 2)] is None and med[(1, 1)] == 200


def _events(spark, rows):
    return spark.createDataFrame(rows, "user_id long, time timestamp_ntz, os string, source string")


def test_dau_user_on_both_platforms(spark):
    day = dt.datetime(2024, 1, 5, 10)
    feed = _events(spark, [(1, day, "iOS", "ads"), (1, day, "iOS", "ads")])
    msgs = _events(spark, [(1, day, "Android", "ads"), (2, day, None, "organic")])
    r = kpi.dau_by_platform(feed, msgs).collect()[0]
    assert (r["users"], r["users_ios"], r["users_android"]) == (2, 1, 1)


def test_new_user_per_source_on_different_days(spark):
    feed = _events(spark, [(1, dt.datetime(2024, 1, 3), "iOS", "ads"), (1, dt.datetime(2024, 1, 5), "iOS", "organic"),
                           (2, dt.datetime(2024, 1, 5), "iOS", None)])
    msgs = _events(spark, [(1, dt.datetime(2024, 1, 4), "iOS", "ads")])
    got = {r["date"]: (r["new_users"], r["new_ads"], r["new_organic"])
           for r in kpi.new_users(feed, msgs, dt.date(2024, 1, 7)).collect()}
    assert got == {dt.date(2024, 1, 3): (1, 1, 0), dt.date(2024, 1, 5): (2, 0, 1)}


def test_period_change_missing_day_and_zero(spark):
    long = spark.createDataFrame([(dt.date(2024, 1, 9), "views", 10.0), (dt.date(2024, 1, 10), "views", 0.0),
                                  (dt.date(2024, 1, 10), "ctr", 0.5)], "date date, metric string, value double")
    out = {r["metric"]: r for r in kpi.period_change(long, dt.date(2024, 1, 10)).collect()}
    assert len(out) == 13
    assert out["views"]["dod"] == -1.0 and out["views"]["wow"] is None
    assert out["likes"]["value"] == 0.0 and out["likes"]["dod"] is None
    assert out["ctr"]["prev1"] is None and out["ctr"]["dod"] is None
    text = {r["metric"]: r["text"] for r in kpi.report_text(kpi.period_change(long, dt.date(2024, 1, 10))).collect()}
    assert "n/a" in text["likes"]


def test_post_with_likes_and_no_views(spark):
    feed = spark.createDataFrame([(1, 7, "like", T0), (1, 8, "view", T0), (2, 8, "like", T0)],
                                 "user_id long, post_id long, action string, time timestamp_ntz")
    got = {r["post_id"]: (r["likes"], r["views"], r["ctr"]) for r in engagement.post_ctr(feed).collect()}
    assert got == {7: (1, 0, None), 8: (1, 1, 1.0)}


def test_constant_column(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 3.0), (3, 3.0)], "user_id long, likes double")
    z = engagement.zscore(df.withColumn("views", F.col("likes")), ["likes"]).collect()
    assert all(r["z_likes"] is None for r in z)
    corr = {(r["x_col"], r["y_col"]): r["corr"] for r in corr_matrix(df.withColumn("u", F.col("user_id").cast("double")), ["likes", "u"]).collect()}
    assert corr[("likes", "u")] is None and corr[("u", "u")] == 1.0
    h = histogram(df, {"likes": 10}).collect()
    assert [(r["bin"], r["lo"], r["hi"], r["n"]) for r in h] == [(1, 3.0, 3.0, 3)]


def test_histogram_edges_and_counts(spark):
    df = spark.createDataFrame([(None if v is None else float(v),) for v in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, None]], "x double")
    h = sorted(histogram(df, {"x": 5}).collect(), key=lambda r: r["bin"])
    assert [r["n"] for r in h] == [2, 2, 2, 2, 3]
    assert h[0]["lo"] == 0.0 and h[-1]["hi"] == 10.0 and sum(r["n"] for r in h) == 11


def test_unknown_payer_and_unlisted_country(spark):
    users = spark.createDataFrame([(1, 100, 1.0)], "uid long, total_revenue long, is_premium double")
    pays = spark.createDataFrame(
        [(1, "Canada", T0, T0, 10, 1, "p", "coins", "A1"), (2, "Narnia", T0, T0, 20, 1, "p", "coins", "B"),
         (3, "France", T0, None, 30, 1, "p", "coins", "A2")],
        "uid long, country string, joined_at timestamp_ntz, paid_at timestamp_ntz, revenue long, payment_id long, "
        "from_page string, product_type string, arm string")
    got = {r["uid"]: (r["is_premium"], r["region"]) for r in experiment.clean_payments(pays, users).collect()}
    assert got == {1: (True, "NA"), 2: (None, "other")}


def test_t_tests_worked_example(spark):
    df = spark.createDataFrame([("A", float(v)) for v in [1, 2, 3, 4, 5]] + [("B", float(v)) for v in [2, 4, 6, 8, 10]],
                               "arm string, x double")
    comp = {"A_vs_B": (["A"], ["B"])}
    pooled = experiment.two_sample_t_test(df, "x", True, comparisons=comp).collect()[0]
    welch = experiment.two_sample_t_test(df, "x", False, comparisons=comp).collect()[0]
    assert pooled["t"] == pytest.approx(-1.897367, abs=1e-6) and pooled["dof"] == 8
    assert pooled["p"] == pytest.approx(0.094350, abs=1e-6)
    assert welch["dof"] == pytest.approx(5.882353, abs=1e-6) and welch["p"] == pytest.approx(0.107531, abs=1e-6)
    swapped = experiment.two_sample_t_test(df, "x", False, comparisons={"B_vs_A": (["B"], ["A"])}).collect()[0]
    assert swapped["t"] == pytest.approx(-welch["t"]) and swapped["p"] == pytest.approx(welch["p"])


def test_bootstrap_limit(spark):
    df = spark.createDataFrame([("A", i, float(v)) for i, v in enumerate([1, 2, 3, 4, 5])] +
                               [("B", 10 + i, float(v)) for i, v in enumerate([2, 4, 6, 8, 10])],
                               "arm string, uid long, x double")
    b = experiment.bootstrap_mean_diff(df, "x", comparisons={"A_vs_B": (["A"], ["B"])}, reps=4000, seed=7).collect()[0]
    s = math.sqrt((2.0 + 8.0) / 5)
    assert abs(b["boot_mean"] + 3) <= 0.13 * s and abs(b["boot_std"] / s - 1) < 0.1
    assert b["p"] == pytest.approx(0.033895, abs=0.1)


def test_aa_rate_null_for_small_arm(spark):
    df = spark.createDataFrame([("A1", i, float(i)) for i in range(10)] + [("A2", 100 + i, float(i)) for i in range(50)],
                               "arm string, uid long, v double")
    r = experiment.aa_false_positive_rate(df, "v", "uid", reps=20, k=40).collect()[0]
    assert r["fpr"] is None and r["n_a1"] == 10 and r["n_a2"] == 50


def test_decision_when_aa_fails(spark):
    df = spark.createDataFrame([(0.01, 0.001, 0.05), (None, 0.001, 0.05), (0.5, 0.001, 0.05)],
                               "p_aa double, p_ab double, alpha double")
    got = [tuple(r) for r in df.select(*experiment.decision(F.col("p_aa"), F.col("p_ab"), F.col("alpha"))).collect()]
    assert got == [(False, False), (False, False), (True, True)]


def test_constant_column_automatic_bins(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    h = histogram(df, {"x": "auto"}).collect()
    assert [(r["bin"], r["lo"], r["hi"], r["n"]) for r in h] == [(1, 2.0, 2.0, 2)]


def test_paired_bootstrap_statistics(spark):
    rows = [("A", i, float(v)) for i, v in enumerate([1, 2, 3, 4, 5])] + \
           [("B", 10 + i, float(v)) for i, v in enumerate([2, 4, 6, 8, 10])]
    df = spark.createDataFrame(rows, "arm string, uid long, x double")
    comp = {"A_vs_B": (["A"], ["B"])}
    mean = experiment.bootstrap_paired_statistic(df, "x", "uid", reps=3000, seed=11, comparisons=comp).first()
    s = math.sqrt((2.0 + 8.0) / 5)
    assert abs(mean["boot_mean"] + 3) <= 0.13 * s and abs(mean["boot_std"] / s - 1) < 0.1
    # A side shifted by a constant: every paired median difference is built from the shift.
    shifted = spark.createDataFrame([("A", i, 7.0) for i in range(4)] + [("B", 10 + i, 2.0) for i in range(6)],
                                    "arm string, uid long, x double")
    med = experiment.bootstrap_paired_statistic(shifted, "x", "uid", statistic=F.median, reps=200,
                                                comparisons=comp).first()
    assert (med["n1"], med["n2"], med["boot_mean"], med["boot_std"], med["p"]) == (4, 6, 5.0, 0.0, 0.0)


def test_paired_bootstrap_empty_side(spark):
    df = spark.createDataFrame([("A", 1, 1.0), ("A", 2, 2.0)], "arm string, uid long, x double")
    r = experiment.bootstrap_paired_statistic(df, "x", "uid", comparisons={"A_vs_B": (["A"], ["B"])}, reps=10).collect()
    assert len(r) == 1 and r[0]["n2"] == 0 and r[0]["boot_mean"] is None and r[0]["p"] is None


def test_bootstrap_tiny_side_against_large_side(spark):
    # Made-up sides: 2 values against 5,000, so the small side's Poisson rate is 2,500.
    rows = [("A", i, float(i % 2)) for i in range(2)] + [("B", 10 + i, float(i % 10)) for i in range(5000)]
    df = spark.createDataFrame(rows, "arm string, uid long, x double")
    b = experiment.bootstrap_mean_diff(df, "x", comparisons={"A_vs_B": (["A"], ["B"])}, reps=2000, seed=3).first()
    pv1, pv2, n = 0.25, 8.25, 5000
    s = math.sqrt((pv1 + pv2) / n)
    assert abs(b["boot_mean"] - (0.5 - 4.5)) <= 0.13 * s and abs(b["boot_std"] / s - 1) < 0.1


def test_split_balance_worked_example(spark):
    # Arm A: x, x, x, y; arm B: x, x, NULL, NULL. Cells (y, B) and (NULL, A) are empty.
    rows = [("A", "x"), ("A", "x"), ("A", "x"), ("A", "y"), ("B", "x"), ("B", "x"), ("B", None), ("B", None)]
    df = spark.createDataFrame(rows, "arm string, flag string")
    got = experiment.split_balance(df, {"flag": F.col("flag"), "same": F.lit(1)}).collect()
    flag = {(r["level"], r["arm"]): r for r in got if r["attribute"] == "flag"}
    assert set(flag) == {("x", "A"), ("y", "A"), ("x", "B"), (None, "B")}
    assert flag[(None, "B")]["users"] == 2 and flag[(None, "B")]["share"] == 0.5
    assert flag[("y", "A")]["expected"] == pytest.approx(0.5)
    # Full-grid sum of (O - E)^2 / E: 0.1 + 0.1 + 0.5 + 0.5 + 1 + 1 over levels x, y, NULL.
    r = flag[("x", "A")]
    assert r["chi2"] == pytest.approx(3.2) and r["dof"] == 2 and r["p_value"] == pytest.approx(math.exp(-1.6))
    same = [r for r in got if r["attribute"] == "same"]
    assert len(same) == 2 and all(r["dof"] == 0 and r["p_value"] is None and r["chi2"] == 0.0 for r in same)


def test_chi2_tail_matches_closed_forms():
    from kpiforge.functions.distributions import chi2_sf
    for x in [0.05, 1.0, 3.0, 7.5, 20.0, 80.0]:
        assert chi2_sf(x, 1) == pytest.approx(math.erfc(math.sqrt(x / 2)), rel=1e-10, abs=1e-300)
        for k in [2, 4, 8]:
            even = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(k // 2))
            assert chi2_sf(x, k) == pytest.approx(even, rel=1e-10, abs=1e-300)
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-12)
    assert chi2_sf(0.0, 3) == 1.0 and math.isnan(chi2_sf(1.0, 0))


def test_sample_ratio_worked_example(spark):
    # 50 / 30 / 20 users against an equal split of 100: chi2 = (16.67^2 + 3.33^2 + 13.33^2) / 33.33 = 14.
    rows = [("A1", i) for i in range(50)] + [("A2", i) for i in range(30)] + [("B", i) for i in range(20)]
    df = spark.createDataFrame(rows, "arm string, uid long")
    got = {r["arm"]: r for r in experiment.sample_ratio_check(df).collect()}
    assert got["A1"]["expected"] == pytest.approx(100 / 3) and got["B"]["users"] == 20
    assert got["A1"]["chi2"] == pytest.approx(14.0) and got["A1"]["dof"] == 2
    assert got["A1"]["p_value"] == pytest.approx(math.exp(-7.0))
    weighted = {r["arm"]: r for r in experiment.sample_ratio_check(df, weights={"A1": 5, "A2": 3, "B": 2}).collect()}
    assert weighted["A1"]["expected"] == pytest.approx(50.0) and weighted["A1"]["chi2"] == pytest.approx(0.0)
    assert weighted["B"]["p_value"] == pytest.approx(1.0)
    missing = experiment.sample_ratio_check(df, weights={"A1": 1, "A2": 1}).collect()
    assert all(r["p_value"] == 0.0 for r in missing)
    none_expected = experiment.sample_ratio_check(df, weights={"C": 1}).collect()
    assert all(r["expected"] is None and r["p_value"] == 0.0 for r in none_expected)


def test_value_on_its_bound_is_no_alert(spark):
    for last, alert in ((52, False), (53, True)):
        rows = [(k, "m", v) for k, v in enumerate([3, 23, 1, 5, 8, 25, 23, 40, 15, last])]
        bands = anomaly.sigma_bands(spark.createDataFrame(rows, "ts int, metric string, value long"), look_ahead=False)
        judged = anomaly.anomaly_flags(bands).orderBy("ts").collect()[-1]
        assert judged["upper"] == 52.0 and judged["is_alert"] is alert


def test_separated_arms_always_differ(spark):
    for small in (42, 45):
        rows = [(k, "A1", float(k % 7)) for k in range(small)] + [(1000 + k, "A2", 500.0 + k % 7) for k in range(500)]
        df = spark.createDataFrame(rows, "uid long, arm string, v double")
        assert experiment.aa_false_positive_rate(df, "v", "uid", reps=200).first()["fpr"] == 1.0
