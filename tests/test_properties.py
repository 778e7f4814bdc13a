"""Properties: results do not depend on partitioning, z-scores are standardised, histogram counts
add up, distributed positions equal a brute-force sort, STL components add up and recover a known
trend and daily cycle, approximate DAU stays within its bound."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiforge.functions.stl import stl
from kpiforge.operators import engagement, experiment, kpi
from kpiforge.operators.distribution import histogram
from kpiforge.operators.ranking import positions
from kpiforge.operators.seasonal import seasonal_decompose
from kpiforge.operators.summary import exact_quantiles
from kpiforge.plans import experiment as exp_jobs
from kpiforge.plans import feed as feed_jobs
from kpiforge.sources import read_table


def test_bootstrap_same_at_any_partitioning(spark, data_root):
    payers = exp_jobs._payers(spark, f"{data_root}/sf0.01")
    a = experiment.bootstrap_mean_diff(payers.repartition(1), "total_revenue", reps=200, seed=3)
    b = experiment.bootstrap_mean_diff(payers.repartition(7, "uid"), "total_revenue", reps=200, seed=3)
    rows = lambda df: sorted((r["comparison"], r["n1"], r["n2"], round(r["boot_mean"], 9), round(r["boot_std"], 9))
                             for r in df.collect())
    assert rows(a) == rows(b)


def test_aa_rate_same_at_any_partitioning(spark, data_root):
    payers = exp_jobs._payers(spark, f"{data_root}/sf0.1")
    a = experiment.aa_false_positive_rate(payers.repartition(1), "total_revenue", "uid", reps=100).first()
    b = experiment.aa_false_positive_rate(payers.repartition(5, "uid"), "total_revenue", "uid", reps=100).first()
    assert tuple(a) == tuple(b) and a["reps"] == 100 and 0 <= a["fpr"] <= 1


def test_zscores_standardised(spark, data_root):
    z = feed_jobs.user_engagement(spark, f"{data_root}/sf0.01")
    s = z.agg(F.avg("z_likes"), F.stddev_pop("z_likes"), F.avg("z_views"), F.stddev_pop("z_views")).first()
    assert s[0] == pytest.approx(0, abs=1e-9) and s[1] == pytest.approx(1, abs=1e-9)
    assert s[2] == pytest.approx(0, abs=1e-9) and s[3] == pytest.approx(1, abs=1e-9)


def test_histogram_counts_add_up(spark, data_root):
    users = feed_jobs.user_engagement(spark, f"{data_root}/sf0.01")
    h = histogram(users, {"views": 50, "likes": 22, "z_views": "auto"})
    sums = {r["measure"]: r["s"] for r in h.groupBy("measure").agg(F.sum("n").alias("s")).collect()}
    n = users.count()
    assert sums == {"views": n, "likes": n, "z_views": n}
    bins = {r["measure"]: r["b"] for r in h.groupBy("measure").agg(F.max("bin").alias("b")).collect()}
    assert bins["views"] == 50 and bins["likes"] == 22


def test_positions_match_sorting(spark):
    rng = np.random.default_rng(5)
    # Made-up values with many ties, NULLs and two groups.
    rows = [("g1" if i % 3 else "g2", None if i % 17 == 0 else float(rng.integers(0, 6)), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v double, id long")
    got = positions(df, "v", by=["g"], partitions=6).collect()
    for g in ("g1", "g2"):
        mine = sorted((r["pos"], r["v"]) for r in got if r["g"] == g)
        vals = sorted((r[1] for r in rows if r[0] == g), key=lambda x: (x is not None, x if x is not None else 0))
        assert [p for p, _ in mine] == list(range(1, len(vals) + 1))
        assert [v for _, v in mine] == vals


def test_stl_recovers_line_and_cycle():
    x = np.arange(24 * 40)
    y = 5 + 0.1 * x + 3 * np.sin(2 * np.pi * x / 24)
    trend, seasonal, resid = stl(y, period=24, seasonal=7, trend=47, low_pass=25)
    assert np.allclose(trend + seasonal + resid, y)
    assert np.abs(seasonal[48:-48] - 3 * np.sin(2 * np.pi * x[48:-48] / 24)).max() < 1e-6
    assert np.abs(trend[48:-48] - (5 + 0.1 * x[48:-48])).max() < 1e-6


def test_seasonal_job_components_add_up(spark, data_root):
    out = feed_jobs.hourly_seasonal_decomposition(spark, f"{data_root}/sf0.01")
    worst = out.agg(F.max(F.abs(F.col("observed") - F.col("trend") - F.col("seasonal") - F.col("resid")))).first()[0]
    filled = engagement.hourly_activity(read_table(spark, f"{data_root}/sf0.01", "feed_actions"), fill_gaps=True)
    assert worst < 1e-6 and out.count() == filled.count()


def test_seasonal_by_key(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(k, t0 + dt.timedelta(hours=h), float(h % 24 + (5 if k == "b" else 0))) for k in ("a", "b") for h in range(24 * 10)]
    df = spark.createDataFrame(rows, "k string, hour timestamp_ntz, v double")
    out = seasonal_decompose(df, "hour", "v", by=["k"]).collect()
    assert len(out) == 480 and {r["k"] for r in out} == {"a", "b"}


def test_dau_estimates_within_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    feed, msgs = read_table(spark, data_dir, "feed_actions"), read_table(spark, data_dir, "message_actions")
    approx = {r["date"]: r for r in kpi.dau_approx_by_platform(feed, msgs).collect()}
    exact = {r["date"]: r for r in kpi.dau_by_platform(feed, msgs).collect()}
    assert approx.keys() == exact.keys()
    for d, r in exact.items():
        for c in ("users", "users_ios", "users_android"):
            bound = 2 if r[c] < 40 else 0.05 * r[c]
            assert abs(approx[d][c] - r[c]) <= bound


def test_results_do_not_depend_on_session_zone(spark):
    from kpiforge.functions.columns import elapsed_days, instant_to_ntz, micros_to_ntz, ntz_micros, ntz_to_instant
    rows = [(dt.datetime(2025, 3, 8, 12, 0), dt.datetime(2025, 3, 9, 12, 0)),       # spans a DST start
            (dt.datetime(2025, 3, 9, 2, 30, 0, 123456), dt.datetime(2025, 3, 10, 2, 29)),
            (dt.datetime(1969, 12, 31, 23, 0), dt.datetime(1970, 1, 2, 0, 0))]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
            results.append([tuple(r) for r in df.select(
                elapsed_days("a", "b"), ntz_micros("a"), micros_to_ntz(ntz_micros("a")),
                instant_to_ntz(ntz_to_instant("a"))).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1]
    assert [r[0] for r in results[0]] == [1, 0, 1]
    assert all(r[2] == a and r[3] == a for r, (a, _) in zip(results[0], rows))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_thresholds_within_rank_error(spark, data_root, scale):
    import math
    from kpiforge.plans import rfm as rfm_jobs
    table = rfm_jobs.rfm_table(spark, f"{data_root}/{scale}").collect()
    approx = {r["measure"]: r for r in rfm_jobs.rfm_thresholds_approx(spark, f"{data_root}/{scale}").collect()}
    n = len(table)
    for measure in ("recency", "frequency", "monetary"):
        values = sorted(float(r[measure]) for r in table)
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = approx[measure][col]
            assert q in values
            lo, hi = values.index(q) + 1, len(values) - values[::-1].index(q)
            slack = math.ceil(0.01 * n)
            assert lo - slack <= p * n <= hi + slack


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_split_balance_equals_full_grid_chi_square(spark, seed):
    """Random arms and levels with NULLs and a skewed level (so some cells are empty): counts,
    expected values, chi2 and dof equal a brute-force sum over the full level x arm grid."""
    from collections import Counter

    from kpiforge.functions.distributions import chi2_sf
    rng = np.random.default_rng(seed)
    arms = rng.choice(["A1", "A2", "B"], size=300, p=[0.5, 0.3, 0.2])
    levels = rng.choice(["a", "b", "c", "rare", None], size=300, p=[0.4, 0.3, 0.2, 0.005, 0.095])
    rows = [(str(a), None if v is None else str(v)) for a, v in zip(arms, levels)]
    df = spark.createDataFrame(rows, "arm string, level string").repartition(4)
    got = experiment.split_balance(df, {"level": F.col("level")}).collect()

    cells = Counter(rows)
    arm_names = sorted({a for a, _ in rows})
    level_names = sorted({v for _, v in rows}, key=lambda v: (v is None, v))
    n = len(rows)
    arm_n = Counter(a for a, _ in rows)
    level_n = Counter(v for _, v in rows)
    chi2 = sum((cells.get((a, v), 0) - level_n[v] * arm_n[a] / n) ** 2 / (level_n[v] * arm_n[a] / n)
               for a in arm_names for v in level_names)
    dof = (len(level_names) - 1) * (len(arm_names) - 1)
    assert len(cells) < len(arm_names) * len(level_names)
    assert {(r["arm"], r["level"]): r["users"] for r in got} == dict(cells)
    for r in got:
        assert r["expected"] == pytest.approx(level_n[r["level"]] * arm_n[r["arm"]] / n)
        assert r["share"] == pytest.approx(r["users"] / arm_n[r["arm"]])
        assert r["chi2"] == pytest.approx(chi2, rel=1e-9) and r["dof"] == dof
        assert r["p_value"] == pytest.approx(chi2_sf(chi2, dof), rel=1e-9)


def test_quantiles_of_mostly_equal_values(spark):
    rng = np.random.default_rng(8)
    # Made-up revenue: nine of ten values are equal.
    values = {g: np.where(rng.random(3000) < 0.9, 7.0, rng.integers(0, 50, 3000)).astype(float) for g in ("a", "b")}
    df = spark.createDataFrame([(g, float(v)) for g, vs in values.items() for v in vs], "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", [0.02, 0.5, 0.973], ["q1", "q2", "q3"], by=["g"]).collect()}
    for g, vs in values.items():
        assert np.allclose([got[g][q] for q in ("q1", "q2", "q3")], np.quantile(vs, [0.02, 0.5, 0.973]))
        assert got[g]["n"] == 3000
    ranked = positions(df, "v", by=["g"], partitions=8).withColumn("part", F.spark_partition_id())
    assert sorted(r["pos"] for r in ranked.where("g = 'a'").collect()) == list(range(1, 3001))


def test_equal_rows_are_ranked_in_many_tasks(spark):
    df = spark.range(20000).select(F.lit(1.0).alias("v"))
    ranked = positions(df, "v", partitions=8)
    sizes = [r["count"] for r in ranked.groupBy(F.floor((F.col("pos") - 1) / 2500)).count().collect()]
    assert sizes == [2500] * 8


def test_shapiro_wilk_of_published_sample(spark):
    weights = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    df = spark.createDataFrame([("men", w) for w in weights] + [("three", w) for w in (1, 2, 4)] + [("same", 5)] * 4,
                               "g string, w int")
    got = {r["g"]: r for r in experiment.shapiro_wilk(df, "w", by=["g"]).collect()}
    assert got["men"]["w"] == pytest.approx(0.78881, abs=1e-5) and got["men"]["p"] == pytest.approx(0.00670, abs=1e-5)
    assert got["three"]["w"] == pytest.approx(27 / 28)
    assert got["same"]["w"] is None and got["same"]["p"] is None
