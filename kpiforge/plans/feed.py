"""Feed engagement jobs over ``feed_actions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators import distribution as dist
from kpiforge.operators import engagement as eng
from kpiforge.operators import ratio_test
from kpiforge.operators.summary import corr_matrix, describe_numeric
from kpiforge.sources import read_table

POST_MEASURES = ["likes", "views", "ctr", "num_days"]


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_actions").select("user_id", "post_id", "action", "time")


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes and views per user with population z-scores."""
    return eng.user_engagement(_feed(spark, data_dir))


def post_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    return eng.post_ctr(_feed(spark, data_dir)).select("post_id", "likes", "views", "ctr")


def post_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return eng.post_profile(_feed(spark, data_dir))


def hourly_feed_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return eng.hourly_activity(_feed(spark, data_dir))


def hourly_feed_activity_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return eng.hourly_activity(_feed(spark, data_dir), fill_gaps=True)


def feed_activity_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return eng.activity_by_hour_of_day(_feed(spark, data_dir))


def publishing_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return eng.publishing_by_hour_of_day(_feed(spark, data_dir))


def engagement_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of post likes, views, CTR and active days."""
    return corr_matrix(post_profile(spark, data_dir), POST_MEASURES)


def top_posts_by_views(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most viewed posts (ties to the smaller post id)."""
    top = eng.top_by(eng.post_ctr(_feed(spark, data_dir)), k, [F.col("views").desc(), F.col("post_id").asc()])
    return top.select(F.col("rank").cast("int"), "post_id", "views", "likes", "ctr")


def post_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_numeric(post_profile(spark, data_dir), POST_MEASURES).select(
        "measure", F.col("n").cast("long"), "mean", "std", "min", "q25", "q50", "q75", "max")


def user_engagement_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    bins = {"views": 50, "likes": 22, "z_views": 50, "z_likes": 50}
    return dist.histogram(user_engagement(spark, data_dir), bins)


def post_profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.histogram(post_profile(spark, data_dir), {"ctr": 50, "num_days": "auto"})


def likes_views_qq_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted standardised views against sorted standardised likes, rank by rank."""
    return dist.qq_pairs(user_engagement(spark, data_dir), "z_views", "z_likes")


def post_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return dist.pair_density(post_profile(spark, data_dir), POST_MEASURES, bins=10)


def post_attention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How views, likes and CTR of a post fade with each day since it was published, to decide how long the feed
    should keep showing posts."""
    return eng.attention_curve(_feed(spark, data_dir))


def feed_ctr_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-through rate between every two experiment groups. A user counts for the one group that their
    rows name; users of several groups or of none are left out."""
    feed = read_table(spark, data_dir, "feed_actions")
    users = (feed.groupBy("user_id")
             .agg(F.min("exp_group").alias("group"), F.max("exp_group").alias("_other"),
                  F.count_if(F.col("action") == "like").alias("likes"), F.count_if(F.col("action") == "view").alias("views"))
             .where(F.col("group") == F.col("_other")))
    return ratio_test.compare_ratios(users, "group", "likes", "views").withColumnsRenamed(
        {"ratio_a": "ctr_a", "ratio_b": "ctr_b"})


USER_ENGAGEMENT_SQL = """
WITH u AS (SELECT user_id, CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
                  CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views FROM feed_actions GROUP BY user_id),
s AS (SELECT avg(likes) AS ml, stddev_pop(likes) AS sl, avg(views) AS mv, stddev_pop(views) AS sv FROM u)
SELECT user_id, likes, views, (likes - ml) / NULLIF(sl, 0) AS z_likes, (views - mv) / NULLIF(sv, 0) AS z_views FROM u, s
"""

POST_CTR_SQL = """
SELECT post_id, CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       count(*) FILTER (WHERE action = 'like')::DOUBLE / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions GROUP BY post_id
"""

POST_PROFILE_SQL = """
SELECT post_id, CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       count(*) FILTER (WHERE action = 'like')::DOUBLE / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
       CAST(count(DISTINCT time::DATE) AS BIGINT) AS num_days
FROM feed_actions GROUP BY post_id
"""

POST_ATTENTION_CURVE_SQL = """
WITH p AS (SELECT post_id, min(time) AS published FROM feed_actions GROUP BY post_id),
o AS (SELECT post_id, published, unnest(range((SELECT (epoch_us(max(time)) - epoch_us(published)) // 86400000000 FROM feed_actions))) AS age_day FROM p),
d AS (SELECT o.age_day, o.post_id, count(f.action) AS acts, count(*) FILTER (WHERE f.action = 'view') AS views,
             count(*) FILTER (WHERE f.action = 'like') AS likes
      FROM o LEFT JOIN feed_actions f ON f.post_id = o.post_id
       AND (epoch_us(f.time) - epoch_us(o.published)) // 86400000000 = o.age_day GROUP BY o.age_day, o.post_id)
SELECT age_day::INTEGER AS age_day, CAST(count(*) AS BIGINT) AS posts, CAST(count(*) FILTER (WHERE acts > 0) AS BIGINT) AS active_posts,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes, sum(views)::DOUBLE / count(*) AS views_per_post,
       quantile_cont(views::DOUBLE, 0.5) AS median_views, sum(likes)::DOUBLE / NULLIF(sum(views), 0) AS ctr
FROM d GROUP BY age_day
"""

HOURLY_FEED_ACTIVITY_SQL = """
SELECT date_trunc('hour', time) AS hour, CAST(count(*) AS BIGINT) AS num_actions FROM feed_actions GROUP BY 1
"""

HOURLY_FEED_ACTIVITY_FILLED_SQL = f"""
WITH h AS ({HOURLY_FEED_ACTIVITY_SQL})
SELECT g.hour, CAST(coalesce(h.num_actions, 0) AS BIGINT) AS num_actions
FROM generate_series((SELECT min(hour) FROM h), (SELECT max(hour) FROM h), INTERVAL 1 HOUR) g(hour)
LEFT JOIN h ON h.hour = g.hour
"""

FEED_ACTIVITY_BY_HOUR_OF_DAY_SQL = f"""
SELECT CAST(hour(hour) AS INTEGER) AS hour_of_day, avg(num_actions) AS avg_actions FROM ({HOURLY_FEED_ACTIVITY_SQL}) GROUP BY 1
"""

PUBLISHING_BY_HOUR_OF_DAY_SQL = """
WITH p AS (SELECT post_id, min(time) AS t FROM feed_actions GROUP BY post_id),
h AS (SELECT date_trunc('hour', t) AS hour, count(*) AS posts FROM p GROUP BY 1)
SELECT CAST(hour(hour) AS INTEGER) AS hour_of_day, avg(posts) AS avg_posts FROM h GROUP BY 1
"""

TOP_POSTS_BY_VIEWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY views DESC, post_id) AS INTEGER) AS rank, post_id, views, likes, ctr
FROM ({POST_CTR_SQL}) ORDER BY views DESC, post_id LIMIT 10
"""


def _corr_sql() -> str:
    parts = []
    for x in POST_MEASURES:
        for y in POST_MEASURES:
            both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
            sx = f"stddev_samp({x}::DOUBLE) FILTER (WHERE {both})"
            sy = f"stddev_samp({y}::DOUBLE) FILTER (WHERE {both})"
            cov = f"covar_samp({x}::DOUBLE, {y}::DOUBLE) FILTER (WHERE {both})"
            n = f"count(*) FILTER (WHERE {both})"
            r = (f"CASE WHEN {n} >= 2 AND {sx} > 0 AND {sy} > 0 THEN "
                 + ("1.0" if x == y else f"CASE WHEN {cov} / ({sx} * {sy}) > 1 THEN 1.0 WHEN {cov} / ({sx} * {sy}) < -1 "
                                         f"THEN -1.0 ELSE {cov} / ({sx} * {sy}) END") + " END")
            parts.append(f"SELECT '{x}' AS x_col, '{y}' AS y_col, {r} AS corr FROM p")
    return f"WITH p AS ({POST_PROFILE_SQL})\n" + "\nUNION ALL\n".join(parts)


ENGAGEMENT_CORRELATION_SQL = _corr_sql()

POST_PROFILE_SUMMARY_SQL = f"""
WITH p AS ({POST_PROFILE_SQL}),
l AS (SELECT measure, v FROM (SELECT likes::DOUBLE AS likes, views::DOUBLE AS views, ctr, num_days::DOUBLE AS num_days FROM p)
      UNPIVOT (v FOR measure IN (likes, views, ctr, num_days)))
SELECT measure, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY measure
"""


def hourly_seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """STL of the gap-free hourly feed activity: period 24, spans 7 / 47 / 25, 5 inner passes."""
    from kpiforge.operators.seasonal import seasonal_decompose
    hourly = eng.hourly_activity(_feed(spark, data_dir), fill_gaps=True)
    return seasonal_decompose(hourly, "hour", "num_actions", period=24, seasonal=7, trend=47, low_pass=25, inner=5)


def feed_engagement_study(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole feed analysis from one feed export: per-user and per-post engagement, their
    distributions, correlations and summaries, hourly activity and its decomposition, and the
    publishing pattern. Every result is written as a table; the returned frame lists them with
    their row counts."""
    from kpiforge.operators.seasonal import seasonal_decompose
    from kpiforge.sources.storage import dataset_dir, materialize, read_latest, write_version
    base = f"{output_dir or dataset_dir(spark, data_dir)}/feed_study"
    feed = _feed(spark, data_dir)
    # The three base aggregates feed every output; each is computed once and materialised.
    users = materialize(eng.user_engagement(feed))
    posts = materialize(eng.post_profile(feed))
    hourly = materialize(eng.hourly_activity(feed, fill_gaps=True))
    by_hour = hourly.where(F.col("num_actions") > 0)
    outputs = {
        "user_engagement": users,
        "user_engagement_histograms": dist.histogram(users, {"views": 50, "likes": 22, "z_views": 50, "z_likes": 50}),
        "likes_views_qq_pairs": dist.qq_pairs(users, "z_views", "z_likes"),
        "post_profile": posts,
        "post_profile_summary": describe_numeric(posts, POST_MEASURES),
        "post_profile_histograms": dist.histogram(posts, {"ctr": 50, "num_days": "auto"}),
        "engagement_correlation": corr_matrix(posts, POST_MEASURES),
        "post_pair_density": dist.pair_density(posts, POST_MEASURES, bins=10),
        "hourly_feed_activity": by_hour,
        "feed_activity_by_hour_of_day": by_hour.groupBy(F.hour("hour").alias("hour_of_day"))
                                               .agg(F.avg("num_actions").alias("avg_actions")),
        "publishing_by_hour_of_day": eng.publishing_by_hour_of_day(feed),
        "hourly_seasonal_decomposition": seasonal_decompose(hourly, "hour", "num_actions", period=24),
    }
    rows = []
    for name, df in outputs.items():
        write_version(df, f"{base}/{name}")
        rows.append((name, f"{base}/{name}"))
    inventory = spark.createDataFrame(rows, "output string, path string")
    counts = [read_latest(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
              for name, path in rows]
    total = counts[0]
    for c in counts[1:]:
        total = total.unionByName(c)
    return inventory.join(total, "output").select("output", "rows", "path")


def histogram_sql(values_sql: str, bins: dict, by: tuple[str, ...] = ()) -> str:
    """DuckDB histogram over ``values_sql`` (columns ``by..., measure, v``), defined by joining each
    value to the bin whose edges hold it: bin b covers [lo + (b-1) step, lo + b step), the last bin
    is closed at the max, a constant measure is one bin."""
    keys = ", ".join([*by, "measure"])
    on = " AND ".join([f"v.{k} = e.{k}" for k in [*by, "measure"]])
    fixed = " ".join(f"WHEN '{m}' THEN {b}" for m, b in bins.items() if b != "auto")
    sturges = "(hi - lo) / (log2(n) + 1)"
    auto = (f"greatest(1, ceil((hi - lo) / CASE WHEN q3 - q1 > 0 THEN least({sturges}, 2 * (q3 - q1) / pow(n, 1.0 / 3)) "
            f"ELSE {sturges} END - 1e-9))::INTEGER")
    nbins = f"CASE measure {fixed} ELSE {auto} END" if fixed else auto
    return f"""
WITH v AS (SELECT * FROM ({values_sql}) WHERE v IS NOT NULL AND NOT isnan(v)),
s AS (SELECT {keys}, min(v) AS lo, max(v) AS hi, count(*) AS n, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY {keys}),
b AS (SELECT *, CASE WHEN hi > lo THEN {nbins} ELSE 1 END AS nb FROM s),
e AS (SELECT b.*, g.bin, (hi - lo) / nb AS step FROM b, LATERAL (SELECT unnest(range(1, nb + 1)) AS bin) g),
edges AS (SELECT *, CASE WHEN nb = 1 THEN lo ELSE lo + (bin - 1) * step END AS blo,
                 CASE WHEN bin = nb THEN hi ELSE lo + bin * step END AS bhi FROM e)
SELECT {", ".join(f"e.{k}" for k in [*by, "measure"])}, e.bin::INTEGER AS bin, e.blo AS lo, e.bhi AS hi,
       CAST(count(v.v) AS BIGINT) AS n
FROM edges e LEFT JOIN v ON {on} AND v.v >= e.blo AND (v.v < e.bhi OR (e.bin = e.nb AND v.v <= e.bhi))
GROUP BY ALL
"""


USER_ENGAGEMENT_HISTOGRAMS_SQL = histogram_sql(
    f"""SELECT measure, v FROM (SELECT views::DOUBLE AS views, likes::DOUBLE AS likes, z_views, z_likes
        FROM ({USER_ENGAGEMENT_SQL})) UNPIVOT INCLUDE NULLS (v FOR measure IN (views, likes, z_views, z_likes))""",
    {"views": 50, "likes": 22, "z_views": 50, "z_likes": 50})

POST_PROFILE_HISTOGRAMS_SQL = histogram_sql(
    f"""SELECT measure, v FROM (SELECT ctr, num_days::DOUBLE AS num_days FROM ({POST_PROFILE_SQL}))
        UNPIVOT INCLUDE NULLS (v FOR measure IN (ctr, num_days))""",
    {"ctr": 50, "num_days": "auto"})

LIKES_VIEWS_QQ_PAIRS_SQL = f"""
WITH u AS ({USER_ENGAGEMENT_SQL}),
x AS (SELECT row_number() OVER (ORDER BY z_views NULLS FIRST) AS rank, z_views AS x FROM u),
y AS (SELECT row_number() OVER (ORDER BY z_likes NULLS FIRST) AS rank, z_likes AS y FROM u)
SELECT CAST(rank AS BIGINT) AS rank, x, y FROM x JOIN y USING (rank)
"""

POST_PAIR_DENSITY_SQL = f"""
WITH p AS ({POST_PROFILE_SQL}),
l AS (SELECT post_id, measure, v FROM (SELECT post_id, likes::DOUBLE AS likes, views::DOUBLE AS views, ctr,
        num_days::DOUBLE AS num_days FROM p) UNPIVOT (v FOR measure IN (likes, views, ctr, num_days))),
s AS (SELECT measure, min(v) AS lo, max(v) AS hi FROM l GROUP BY measure),
e AS (SELECT s.*, g.bin, CASE WHEN hi > lo THEN 10 ELSE 1 END AS nb, (hi - lo) / 10 AS step
      FROM s, LATERAL (SELECT unnest(range(1, CASE WHEN hi > lo THEN 11 ELSE 2 END)) AS bin) g),
edges AS (SELECT *, lo + (bin - 1) * step AS blo, CASE WHEN bin = nb THEN hi ELSE lo + bin * step END AS bhi FROM e),
lb AS (SELECT l.post_id, l.measure, e.bin FROM l JOIN edges e ON e.measure = l.measure AND l.v >= e.blo
       AND (l.v < e.bhi OR (e.bin = e.nb AND l.v <= e.bhi)))
SELECT a.measure AS x_col, b.measure AS y_col, a.bin::INTEGER AS x_bin, b.bin::INTEGER AS y_bin, CAST(count(*) AS BIGINT) AS n
FROM lb a JOIN lb b ON a.post_id = b.post_id AND a.measure <> b.measure GROUP BY ALL
"""
