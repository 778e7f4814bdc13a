"""Jobs against plain Python on small invented tables with NULLs, repeated rows and ties."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
import statistics
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from kpiforge.operators import medians, rfm
from kpiforge.operators.distribution import histogram, shared_histogram, spread
from kpiforge.operators.kpi import METRICS
from kpiforge.operators.ratio_test import compare_ratios
from kpiforge.plans import alerts, audience, experiment, feed, report
from kpiforge.plans import rfm as rfm_jobs
from kpiforge.sources.schemas import SCHEMAS
from kpiforge.sources.storage import append_new, read_latest

DAY = dt.datetime(2025, 3, 1)


def write(spark, folder, **tables):
    for name, rows in tables.items():
        full = [tuple(row.get(c) for c in SCHEMAS[name].names) for row in rows]
        spark.createDataFrame(full, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def invented_logs(seed, count=400):
    """Feed and message rows of a few users, a tenth of them repeated, in no order of time."""
    draw = random.Random(seed)

    def row():
        return {"user_id": draw.choice([1, 1, 1, 2, 3, 4, 5, 6]), "os": draw.choice(["iOS", "Android", "ios", None]),
                "source": draw.choice(["ads", "organic", None]), "country": draw.choice(["A", "B", None]),
                "city": draw.choice(["x", "", None]), "age": draw.choice([20, None]), "gender": draw.randrange(2),
                "exp_group": draw.choice([0, 1, None]),
                "time": DAY + dt.timedelta(days=draw.randrange(12), minutes=draw.choice([0, 5, 1439]))}

    views = [row() | {"post_id": draw.randrange(3), "action": draw.choice(["view", "view", "like", "View", "share"])}
             for _ in range(count)]
    sent = [row() | {"receiver_id": draw.randrange(3)} for _ in range(count // 2)]
    return views + views[::10], sent + sent[::10]


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_event_ingest_keeps_one_copy_and_takes_late_rows(spark):
    views, sent = invented_logs(1)
    out = tempfile.mkdtemp(prefix="kpiforge-events-")
    shared = ["os", "source", "country", "city", "age", "gender", "exp_group"]

    def expected(views, sent):
        return sorted({(r["time"].date(), log, r["user_id"], r.get("action", "message"), r["time"], r.get("post_id"),
                        r.get("receiver_id"), *(r[c] for c in shared))
                       for log, rows in (("feed", views), ("message", sent)) for r in rows
                       if log == "message" or r["action"] in ("view", "like")}, key=repr)

    early = write(spark, tempfile.mkdtemp(), feed_actions=views[::2], message_actions=sent[::3])
    whole = write(spark, tempfile.mkdtemp(), feed_actions=views, message_actions=sent)
    assert tuples(audience.event_log_ingest(spark, early, output_dir=out)) == expected(views[::2], sent[::3])
    for _ in range(2):
        assert tuples(audience.event_log_ingest(spark, whole, output_dir=out)) == expected(views, sent)
    assert tuples(audience.event_log_ingest(spark, whole, since="2025-03-05", output_dir=out)) == expected(views, sent)
    aside = spark.read.parquet(f"{out}/set_aside")
    odd = {tuple(r[c] for c in SCHEMAS["feed_actions"].names) for r in views if r["action"] not in ("view", "like")}
    assert aside.count() == len(odd) and {r["action"] for r in aside.collect()} == {"View", "share"}
    # Each date has a folder of its own.
    files = spark.read.parquet(f"{out}/events").select("event_date", F.input_file_name().alias("file")).distinct().collect()
    assert all(f"event_date={r['event_date']}" in r["file"] for r in files)


def test_stored_events_are_sent_once(spark, monkeypatch):
    written = []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: written.append(self._df))
    append_new(spark.createDataFrame([(DAY.date(), 1), (DAY.date(), 1)], "day date, id long"), tempfile.mkdtemp() + "/events", "day")
    assert written[0]._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_event_ingest_of_empty_logs(spark):
    empty = write(spark, tempfile.mkdtemp(), feed_actions=[], message_actions=[])
    out = tempfile.mkdtemp()
    assert audience.event_log_ingest(spark, empty, output_dir=out).isEmpty()
    assert audience.event_log_ingest(spark, empty, output_dir=out).isEmpty()


def test_retention(spark):
    views, sent = invented_logs(2, 60)
    days, first = defaultdict(set), {}
    for r in views + sent:
        key, date = (r["user_id"], r["source"]), r["time"].date()
        days[r["user_id"]].add(date)
        first[key] = min(first.get(key, date), date)
    cohorts, active = Counter(), Counter()
    for (user, source), start in first.items():
        cohorts[start, source] += 1
        for date in days[user]:
            if date >= start:
                active[start, source, (date - start).days] += 1
    expected = [(start, source, number, cohorts[start, source], n, n / cohorts[start, source])
                for (start, source, number), n in active.items()]
    found = audience.retention_cohorts(spark, write(spark, tempfile.mkdtemp(), feed_actions=views, message_actions=sent))
    assert tuples(found) == sorted(expected, key=repr)


def test_metrics_by_segment(spark):
    views, sent = invented_logs(3, 150)
    found, dims = defaultdict(lambda: [set(), Counter()]), ("os", "source", "country")
    for r in views + sent:
        for size in range(4):
            for subset in itertools.combinations(dims, size):
                users, counts = found[(r["time"].date(), "+".join(subset) or "all", *(r[d] if d in subset else None for d in dims))]
                users.add(r["user_id"])
                counts[r.get("action", "message")] += 1
    expected = [(*key, len(users), c["view"], c["like"], c["like"] / c["view"] if c["view"] else None, c["message"])
                for key, (users, c) in found.items()]
    data = write(spark, tempfile.mkdtemp(), feed_actions=views, message_actions=sent)
    segments = audience.kpi_by_segment(spark, data)
    assert tuples(segments) == sorted(expected, key=repr)
    # No task holds a row for each user and subset.
    assert "Expand" not in segments._jdf.queryExecution().executedPlan().toString()


def test_sessions(spark):
    draw = random.Random(11)
    views, sent = [], []
    for _ in range(500):
        time = DAY + dt.timedelta(minutes=draw.choice([1, 5, 30]) * draw.randrange(300), microseconds=draw.choice([0, 0, 1, 999_999]))
        if draw.random() < 0.6:
            views.append({"user_id": draw.choice([1, 2, 2, 3]), "post_id": 1, "action": draw.choice(["view", "like", "share"]), "time": time})
        else:
            sent.append({"user_id": draw.choice([1, 2, 4]), "receiver_id": 1, "time": time})
    views += views[::6]
    expected, events = [], defaultdict(list)
    for r in views + sent:
        events[r["user_id"]].append((r["time"], r.get("action", "message")))
    for user, rows in events.items():
        for time, action in sorted(rows):
            if not expected or expected[-1][0] != user or time - expected[-1][2] >= dt.timedelta(minutes=30):
                expected.append([user, time, time, 0, 0, 0, 0])
            expected[-1][2] = time
            for at, counted in ((3, True), (4, action == "view"), (5, action == "like"), (6, action == "message")):
                expected[-1][at] += counted
    out = tempfile.mkdtemp()
    data = write(spark, tempfile.mkdtemp(), feed_actions=views, message_actions=sent)
    for _ in range(2):
        assert tuples(audience.user_sessions(spark, data, output_dir=out)) == sorted(map(tuple, expected), key=repr)


def test_growth_of_the_audience(spark):
    draw = random.Random(12)
    views = [{"user_id": draw.randrange(15), "post_id": 1, "action": "view", "time": DAY + dt.timedelta(days=draw.choice([0, 1, 2, 9, 10, 17, 33, 64, 65]))}
             for _ in range(60)]
    sent = [{"user_id": draw.randrange(20), "receiver_id": 99, "time": DAY + dt.timedelta(days=draw.randrange(70))} for _ in range(30)]
    active = defaultdict(set)
    for r in views + sent:
        active[r["time"].date()].add(r["user_id"])

    def within(date, first, last):
        return set().union(*(active.get(date - dt.timedelta(days=back), set()) for back in range(first, last + 1)))

    expected, date = [], min(active)
    while date <= max(active):
        now, month, ever = within(date, 0, 0), within(date, 0, 29), within(date, 1, 100)
        expected.append((date, len(now), len(within(date, 0, 6)), len(month), len(now) / len(month) if month else None,
                         len(now - ever), len((now & ever) - within(date, 1, 7)), len(within(date, 7, 7) - within(date, 0, 6))))
        date += dt.timedelta(days=1)
    data = write(spark, tempfile.mkdtemp(), feed_actions=views, message_actions=sent)
    assert tuples(audience.audience_growth(spark, data)) == sorted(expected, key=repr)
    empty = write(spark, tempfile.mkdtemp(), feed_actions=[], message_actions=[])
    assert audience.audience_growth(spark, empty).isEmpty()


def test_exports_come_back_as_they_were(spark):
    # Invented texts that a careless reader would change.
    texts = [None, "", " ", " a ", ";", '"', '""', "\\", 'a\\"b', "line\nbreak", "back\r\n", "\r", "é;", "#", "NULL", "\t", "'", "1;2\n3;4"]
    draw, folder, expected = random.Random(13), tempfile.mkdtemp(), []
    names = ["uid", "country", "joined_at", "paid_at", "revenue", "payment_id", "from_page", "product_type"]

    def field(value):
        return "" if value is None else '"' + str(value).replace('"', '""') + '"' if isinstance(value, str) else str(value)

    for arm, number in (("A1", 0), ("A1", 1), ("B", 0)):
        os.makedirs(f"{folder}/trial_payments/arm={arm}", exist_ok=True)
        own = draw.sample(names, len(names))
        with open(f"{folder}/trial_payments/arm={arm}/{number}.csv", "w", newline="") as file:
            file.write(";".join(own) + "\n")
            for _ in range(40):
                row = {"uid": draw.randrange(5), "country": draw.choice(texts), "joined_at": DAY + dt.timedelta(microseconds=draw.randrange(9**9)),
                       "paid_at": draw.choice([None, DAY]), "revenue": draw.choice([None, 0, 7]), "payment_id": 1,
                       "from_page": draw.choice(texts), "product_type": "coins"}
                file.write(";".join(field(row[name]) for name in own) + "\n")
                expected.append((*(row[name] for name in names), arm))
            file.write(";".join("many" if name == "revenue" else "5" if name == "uid" else "" for name in own) + "\n")
    os.makedirs(f"{folder}/trial_users/arm=A2")
    with open(f"{folder}/trial_users/arm=A2/0.csv", "w") as file:
        file.write("uid;coins;total_revenue;visit_days\n1;2.5;3;\"1,2\"\n2;;0;\n3;x;0;\n")
    out = tempfile.mkdtemp()
    assert tuples(experiment.experiment_csv_load(spark, folder, out)) == sorted(expected, key=repr)
    aside = [(r["arm"], r["fields"]["uid"], r["fields"]["revenue"]) for r in read_latest(spark, f"{out}/payment_lines_set_aside").collect()]
    assert sorted(aside) == [("A1", "5", "many"), ("A1", "5", "many"), ("B", "5", "many")]
    users = read_latest(spark, f"{out}/users").select("uid", "coins", "total_revenue", "visit_days", "arm")
    assert tuples(users) == [(1, 2.5, 3, "1,2", "A2"), (2, None, 0, None, "A2")]
    assert read_latest(spark, f"{out}/user_lines_set_aside").count() == 1


def test_spread_and_shared_bins(spark):
    draw = random.Random(14)
    rows = [(group, draw.choice([None, 5.0, *map(float, range(20)), 300.0])) for group in "aab" for _ in range(60)] + [("c", 4.0), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    for r in spread(df, "v", ["g"]).collect():
        own = np.array([v for g, v in rows if g == r["g"] and v is not None])
        q1, q2, q3 = np.quantile(own, [0.25, 0.5, 0.75])
        low, high = (own[own >= q1 - 1.5 * (q3 - q1)].min(), own[own <= q3 + 1.5 * (q3 - q1)].max())
        std = own.std(ddof=1) if len(own) > 1 else None
        assert tuple(r)[1:] == pytest.approx((len(own), own.mean(), std, own.min(), q1, q2, q3, own.max(), low, high,
                                              ((own < low) | (own > high)).sum()))
    found = defaultdict(dict)
    for r in shared_histogram(df, "v", "g", bins=7).collect():
        found[r["g"]][r["bin"]] = r["n"]
    assert set(found) == {"a", "b", "c"}
    for group, bins in found.items():
        assert [bins[n] for n in range(1, 8)] == np.histogram([v for g, v in rows if g == group and v is not None], 7, (0, 300))[0].tolist()


def test_smallest_effect(spark):
    # 100 payers a side; variances 400 and 500.
    def around(mean, variance):
        step = math.sqrt(variance * 99 / 100)
        return [mean + step, mean - step] * 50

    users = [{"uid": n, "arm": arm, "total_revenue": round(1000 * value)} for n, (arm, value) in
             enumerate([("A1", v) for v in around(100, 400)[:50]] + [("A2", v) for v in around(100, 400)[50:]] + [("B", v) for v in around(90, 500)])]
    data = write(spark, tempfile.mkdtemp(), trial_users=users, trial_payments=[])
    found = {(r["analysis"], r["region"]): r for r in experiment.experiment_min_effect(spark, data).collect()}
    overall = found["overall", "ALL"]
    assert (overall["n_control"], overall["n_test"]) == (100, 100) and len(found) == 6
    assert overall["min_effect"] / 1000 == pytest.approx(8.4048, abs=1e-3) and overall["min_change"] == pytest.approx(0.084048, abs=1e-5)
    assert tuple(found["subscription", "EU"])[2:] == (0.025, 0, 0, None, None, None, None)


def test_slices_add_up(spark, data_root):
    found = {tuple(r)[:3]: r for r in experiment.revenue_slice_summary(spark, f"{data_root}/sf0.01", output_dir=tempfile.mkdtemp()).collect()}
    users = [r for r in experiment.revenue_per_user_subscription(spark, f"{data_root}/sf0.01").collect()]
    for arms, name in ((["A1"], "A1"), (["A1", "A2"], "AA"), (["B"], "B")):
        for region in ("EU", "NA", "ALL"):
            revenue = Counter()
            for r in users:
                if r["arm"] in arms and region in (r["region"], "ALL"):
                    revenue[r["uid"], r["arm"]] += r["revenue"]
            row = found["subscription", name, region]
            assert (row["n"], row["max"]) == (len(revenue), max(revenue.values()))
            assert row["q50"] == pytest.approx(statistics.median(revenue.values()))


def test_migration_follows_the_segments_of_each_month(spark):
    draw = random.Random(4)
    rows = [{"InvoiceNo": str(n), "CustomerCode": draw.choice(["a", "a ", "b", "c", "d", "e", "f", None]),
             "InvoiceDate": dt.datetime(2024, draw.choice([1, 2, 2, 4, 7]), draw.randint(1, 28), draw.randrange(24)),
             "Amount": draw.choice([Decimal("5"), Decimal("-2.50"), Decimal("80"), None])} for n in range(40)]
    # A month with a guest's row alone.
    rows.append({"InvoiceNo": "g", "InvoiceDate": dt.datetime(2024, 9, 3), "Amount": Decimal(1)})
    data = write(spark, tempfile.mkdtemp(), invoices=rows)
    ledger, expected, before = spark.read.parquet(f"{data}/invoices.parquet"), Counter(), {}
    for month in (1, 2, 4, 7, 9):
        up_to = ledger.where(F.col("InvoiceDate") < F.lit(f"2024-{month + 1:02}-01").cast("timestamp_ntz"))
        now = {r["CustomerCode"]: r["rfm_class"] for r in rfm.rfm_segments(rfm.rfm_table(up_to)).collect()}
        expected.update((dt.date(2024, month, 1), before.get(c), to) for c, to in now.items())
        before = now
    assert tuples(rfm_jobs.rfm_migration(spark, data)) == sorted(((*key, n) for key, n in expected.items()), key=repr)


def test_forecast_knows_nothing_later(spark):
    draw, end = random.Random(6), dt.datetime(2024, 12, 31)
    day = lambda back: end - dt.timedelta(days=back)
    # Regular customers buy every few weeks, the others once or twice.
    rows = [("regular%d" % c, day(back)) for c in range(60) for back in range(draw.randrange(40), 360, draw.randint(15, 40))]
    rows += [("rare%d" % c, day(draw.randrange(1, 360))) for c in range(90) for _ in range(draw.randint(1, 2))]
    rows += [(None, end), ("edge", day(90)), ("edge", end), ("new", day(1)), *rows[::9]]

    def forecast(kept):
        data = write(spark, tempfile.mkdtemp(), invoices=[{"InvoiceNo": "1", "CustomerCode": c, "InvoiceDate": t} for c, t in kept])
        return data, {(r["snapshot"], r["CustomerCode"]): r for r in rfm_jobs.repurchase_forecast(spark, data, f"{data}/out").collect()}

    data, found = forecast(rows)
    known = {s: {c for c, t in rows if c and t <= s} for s in (end, day(90))}
    later = {c for c, t in rows if t > day(90)}
    assert set(found) == {(s, c) for s in known for c in known[s]}
    assert all(r["returned"] == (None if s == end else c in later) and 0 <= r["p_return"] <= 1 for (s, c), r in found.items())
    error = read_latest(spark, f"{data}/out/repurchase_forecast_error").first()
    assert error["customers"] == len(known[day(90)]) and error["error"] < 0.9 * error["guess_error"]
    # Without most later rows the forecast of the earlier snapshot is the same.
    _, fewer = forecast([(c, t) for c, t in rows if t <= day(90) or t == end])
    assert all(fewer[day(90), c]["p_return"] == pytest.approx(found[day(90), c]["p_return"], abs=1e-6) for c in known[day(90)])


@pytest.mark.parametrize("days", [[], [0], [0, 0, 400]])
def test_forecast_of_short_ledgers(spark, days):
    rows = [{"InvoiceNo": "1", "CustomerCode": "a", "InvoiceDate": DAY + dt.timedelta(days=d)} for d in days]
    found = rfm_jobs.repurchase_forecast(spark, write(spark, tempfile.mkdtemp(), invoices=rows), tempfile.mkdtemp()).collect()
    assert len(found) == len(set(days)) and all(0 < r["p_return"] < 1 for r in found)


def test_median_replicates_follow_real_draws(spark):
    draw = np.random.default_rng(5)
    one, two = draw.integers(1, 60, 41) ** 2, draw.integers(1, 60, 36) ** 2
    users = [(i, int(v), arm) for arm, values in (("A1", one), ("A2", two)) for i, v in enumerate(values)] + [(0, None, "A1")]
    df = spark.createDataFrame(users, "uid int, value long, arm string")
    found = {r["comparison"]: r for r in medians.bootstrap_median_diff(df, "value", reps=4000, seed=1).collect()}
    drawn = np.median(draw.choice(one, (20_000, 41)) - draw.choice(two, (20_000, 41)), axis=1)
    row = found["A1_vs_A2"]
    assert (row["n1"], row["n2"]) == (41, 36)
    assert abs(row["boot_mean"] - drawn.mean()) <= 0.1 * drawn.std()
    assert row["boot_std"] == pytest.approx(drawn.std(), rel=0.06)
    assert row["p"] == pytest.approx(math.erfc(abs(row["boot_mean"]) / row["boot_std"] / math.sqrt(2)))
    # Nobody in arm B.
    assert tuple(found["AA_vs_B"])[1:] == (77, 0, None, None, None)


def test_places_among_all_differences():
    draw = np.random.default_rng(6)
    one, two = draw.integers(-5, 6, 9), draw.integers(0, 4, 7)
    every = np.sort(np.subtract.outer(one, two).ravel())
    places = np.append(draw.random(200), [1e-12, 1.0])
    (v1, c1), (v2, c2) = (np.unique(side, return_counts=True) for side in (one, two))
    assert list(medians.difference_at(places, v1, c1, v2, c2)) == list(every[np.ceil(places * len(every)).astype(int) - 1])


def test_ratio_test_of_groups(spark):
    draw, rows = random.Random(7), []
    for group in (0, 0, 0, 1, 1, 2, 3, 4):
        rows += [(group, draw.randrange(6), draw.randrange(1, 9)) for _ in range(6 if group < 3 else 1)]
    rows += [(5, 1, 0), (5, 2, 0), (6, 1, 3), (6, 2, 6), (7, 1, 3), (None, 1, 1)]
    found = compare_ratios(spark.createDataFrame(rows, "g long, x long, y long"), "g", "x", "y").collect()

    def moments(group):
        own = [(x, y) for g, x, y in rows if g == group]
        views = sum(y for _, y in own)
        if not views:
            return None, None
        ctr = sum(x for x, _ in own) / views
        spread = statistics.variance(x - ctr * y for x, y in own) if len(own) > 1 else None
        return ctr, None if spread is None else len(own) * spread / views**2

    assert [(r["group_a"], r["group_b"]) for r in sorted(found)] == list(itertools.combinations(range(8), 2))
    for r in found:
        (ctr_a, u_a), (ctr_b, u_b) = moments(r["group_a"]), moments(r["group_b"])
        assert r["alpha"] == pytest.approx(0.05 / 28)
        if None in (ctr_a, ctr_b, u_a, u_b) or u_a + u_b < 1e-12:
            assert (r["z"], r["p"], r["reject"]) == (None, None, False)
        else:
            z = (ctr_b - ctr_a) / math.sqrt(u_a + u_b)
            assert r["z"] == pytest.approx(z) and r["p"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))
            assert r["reject"] == (r["p"] <= r["alpha"])


def test_ctr_users_belong_to_one_group(spark):
    rows = [{"user_id": u, "post_id": 1, "time": DAY, "action": a, "exp_group": g}
            for u, a, g in [(1, "view", 0), (1, "like", None), (2, "view", 0), (2, "view", 1), (3, "view", None),
                            (4, "view", 1), (4, "view", 1), (5, "view", 0), (5, "Like", 0)]]
    found = feed.feed_ctr_experiment(spark, write(spark, tempfile.mkdtemp(), feed_actions=rows)).collect()
    assert [tuple(r)[:7] for r in found] == [(0, 1, 2, 1, 0.5, 0.0, -0.5)]


def test_conversion_of_trials(spark):
    draw = random.Random(8)
    rows = [{"uid": draw.randrange(12), "country": draw.choice(["Italy", "Canada", "Peru", None]), "joined_at": DAY,
             "paid_at": DAY + dt.timedelta(hours=draw.randrange(20)), "revenue": 1, "payment_id": 1, "from_page": "p",
             "product_type": draw.choice(["trial_premium", "premium_no_trial", "coins"]), "arm": draw.choice(["A1", "B"])}
            for _ in range(120)]
    rows += rows[::7]
    region = {"Italy": "EU", "Canada": "NA", "Peru": "other"}
    groups = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r["country"]:
            groups[r["arm"], region[r["country"]]][r["uid"]].append((r["product_type"], r["paid_at"]))
    expected = []
    for key, users in groups.items():
        waits, buyers = [], 0
        for bought in users.values():
            trials = [t for product, t in bought if product == "trial_premium"]
            if trials:
                buyers += 1
                later = [t for product, t in bought if product == "premium_no_trial" and t > min(trials)]
                waits += [(min(later) - min(trials)) / dt.timedelta(days=1)] if later else []
        if buyers:
            expected.append((*key, buyers, len(waits), len(waits) / buyers, statistics.median(waits) if waits else None))
    data = write(spark, tempfile.mkdtemp(), trial_payments=rows, trial_users=[])
    assert tuples(experiment.trial_conversion(spark, data)) == [pytest.approx(row) for row in sorted(expected, key=repr)]


def test_breakdown_adds_up_to_the_alerts(spark, data_root):
    data, got = f"{data_root}/odd", defaultdict(Counter)
    rows = spark.read.parquet(f"{data}/message_actions.parquet").collect()
    buckets = sorted({r["time"].replace(minute=r["time"].minute // 15 * 15, second=0, microsecond=0) for r in rows})
    os_of = {"sent_from_Android": "Android", "sent_from_iOS": "iOS"}
    for r in rows:
        bucket = r["time"].replace(minute=r["time"].minute // 15 * 15, second=0, microsecond=0)
        for dimension in ("country", "city", "source"):
            got[bucket, r["os"]][dimension, r[dimension]] += 1
    expected = []
    for alert in alerts.message_alert_messages(spark, data).collect():
        before = buckets[buckets.index(alert["ts"]) - 1]
        now, then = (got[b, os_of[alert["metric"]]] for b in (alert["ts"], before))
        change = (sum(now.values()) - sum(then.values())) // 3
        for level in now.keys() | then.keys():
            own = now[level] - then[level]
            expected.append((alert["ts"], alert["metric"], *level, now[level], then[level], own, own / change if change else None))
    assert expected
    assert tuples(alerts.message_alert_breakdown(spark, data)) == sorted(expected, key=repr)


def test_newest_report_of_every_date(spark):
    draw, names = random.Random(9), [m for m, *_ in METRICS]
    rows = [{"chat_id": draw.randrange(2), "report_date": DAY.date() + dt.timedelta(days=draw.randrange(3)),
             "version": draw.choice([3, 20, 100]), "metric": draw.choice([*names, "Views"]), "section": "s",
             "written_at": DAY + dt.timedelta(days=draw.randrange(2)), "value": draw.choice([None, 1.0, 2.0]),
             "dod": draw.choice([None, 0.5]), "wow": None, "text": draw.choice(["a", "b"])} for _ in range(150)]
    rows += rows[::5]
    # Its only run has no line of the report.
    rows.append(rows[0] | {"chat_id": 9, "metric": "Views"})
    reports = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r["metric"] in names:
            line = [r[c] for c in ("written_at", "value", "dod", "wow", "text")]
            reports[r["chat_id"], r["report_date"]][r["version"]].append((r["metric"], line))
    expected = []
    for key, runs in reports.items():
        for metric in names:
            lines = [line for name, line in runs[max(runs)] if name == metric]
            best = max(lines, key=lambda line: [(x is not None, x) if x is not None else (False, 0) for x in line], default=None)
            expected.append((*key, metric, max(runs), len(runs), best is not None, *(best or [None] * 5)))
    found = report.kpi_report_outbox_history(spark, write(spark, tempfile.mkdtemp(), report_outbox=rows))
    assert tuples(found) == sorted(expected, key=repr)


@pytest.mark.parametrize("count,bins", [(1000, 11), (1024, 11), (1025, 12)])
def test_automatic_bins(spark, count, bins):
    # Most values are spread evenly, so the width by the number of rows is the smaller one.
    rows = spark.range(count).select((F.col("id") * 1000 / (count - 1)).alias("v"))
    wide = rows.withColumn("v", F.when(F.col("v") < 500, F.col("v") / 100).otherwise(1000 - (1000 - F.col("v")) / 100))
    assert histogram(wide, {"v": "auto"}).count() == bins
