"""A/A/B pricing experiment jobs over ``trial_users`` and ``trial_payments``.

Users above the revenue cap (200,000 by default) are removed from both tables before any test.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators import distribution as dist
from kpiforge.operators import experiment as exp
from kpiforge.operators.conversion import conversion
from kpiforge.operators.medians import bootstrap_median_diff
from kpiforge.operators.summary import describe_numeric, null_profile, value_counts
from kpiforge.sources import SCHEMAS, read_exports, read_table
from kpiforge.sources.storage import dataset_dir, materialize, read_latest, write_version

REVENUE_CAP = 200000
ALPHA = 0.05
BOOT_REPS = 1000
BOOT_SEED = 20240901
SUBSCRIPTION = ["premium_no_trial"]
PREMIUM_COINS = ["premium_no_trial", "coins"]


def _users(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "trial_users")


def _payments(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "trial_payments")


def _clean_users(spark, data_dir) -> DataFrame:
    return exp.clean_users(_users(spark, data_dir), REVENUE_CAP)


def _payers(spark, data_dir) -> DataFrame:
    return _clean_users(spark, data_dir).where(F.col("total_revenue") > 0)


def _clean_payments(spark, data_dir) -> DataFrame:
    return exp.clean_payments(_payments(spark, data_dir), _users(spark, data_dir), REVENUE_CAP)


def experiment_ingest_users(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean users (filled coins, boolean flags, outliers dropped), written as a table."""
    path = f"{output_dir or dataset_dir(spark, data_dir)}/experiment_users"
    write_version(_clean_users(spark, data_dir), path)
    return read_latest(spark, path)


def experiment_ingest_payments(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean payments (complete rows, outliers dropped, premium flag, region), written as a table."""
    path = f"{output_dir or dataset_dir(spark, data_dir)}/experiment_payments"
    write_version(_clean_payments(spark, data_dir), path)
    return read_latest(spark, path)


def arppu_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per paying user in each arm, with count, spread and quartiles."""
    d = describe_numeric(_payers(spark, data_dir), ["total_revenue"], by=["arm"])
    return d.select("arm", F.col("n").cast("long"), "mean", "std", "min", "q25", "q50", "q75", "max")


def revenue_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of total revenue per arm (all users, outliers above the cap removed)."""
    return dist.box_stats(_clean_users(spark, data_dir), "total_revenue", by=["arm"])


def log_revenue_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of ln(total revenue) of paying users, automatic bins per arm."""
    logs = _payers(spark, data_dir).select("arm", F.ln(F.col("total_revenue").cast("double")).alias("log_revenue"))
    return dist.histogram(logs, {"log_revenue": "auto"}, by=["arm"]).select("arm", "bin", "lo", "hi", "n")


def revenue_per_user_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription revenue per user, arm and region (EU and NA), any premium flag."""
    return exp.revenue_per_user(_clean_payments(spark, data_dir), SUBSCRIPTION, ["EU", "NA"], premium_only=False)


def revenue_per_user_premium_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscription and coin revenue per premium user, arm and region (EU and NA)."""
    return exp.revenue_per_user(_clean_payments(spark, data_dir), PREMIUM_COINS, ["EU", "NA"], premium_only=True)


def ttest_pooled_log_arppu(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = _payers(spark, data_dir).withColumn("log_revenue", F.ln(F.col("total_revenue").cast("double")))
    return exp.two_sample_t_test(logs, "log_revenue", equal_var=True)


def ttest_welch_arppu(spark: SparkSession, data_dir: str) -> DataFrame:
    return exp.two_sample_t_test(_payers(spark, data_dir), "total_revenue", equal_var=False)


def ttest_pooled_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    rev = revenue_per_user_subscription(spark, data_dir)
    return exp.two_sample_t_test(rev, "revenue", equal_var=True,
                                 comparisons={"AA_vs_B": exp.COMPARISONS["AA_vs_B"]})


def bootstrap_arppu_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap test of the mean revenue per payer: A1 against A2, pooled controls against B."""
    boot = exp.bootstrap_mean_diff(_payers(spark, data_dir), "total_revenue", reps=BOOT_REPS, seed=BOOT_SEED)
    full = exp.comparison_catalog(spark).join(boot, "comparison", "left")
    return full.select("comparison", F.coalesce("n1", F.lit(0)).cast("long").alias("n1"),
                       F.coalesce("n2", F.lit(0)).cast("long").alias("n2"), "boot_mean", "boot_std", "p")


def bootstrap_median_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap test of the median revenue difference between payers, which a few very large payers can't sway.
    Revenue is whole and at most the cap, which bounds the different values."""
    return bootstrap_median_diff(_payers(spark, data_dir), "total_revenue", reps=BOOT_REPS, seed=BOOT_SEED)


def trial_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trial buyers who later pay for the full subscription, and after how many days, per arm and region."""
    found = conversion(_clean_payments(spark, data_dir), "trial_premium", "premium_no_trial", ["arm", "region"])
    return found.withColumnRenamed("buyers", "trial_buyers")


def normality_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk test of paying users' revenue per arm."""
    return exp.shapiro_wilk(_payers(spark, data_dir), "total_revenue", by=["arm"])


def experiment_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject the null only if the controls agree and the pooled controls differ from B."""
    boot = bootstrap_arppu_test(spark, data_dir).withColumn("_all", F.lit(1))
    return exp.verdicts(boot, ["_all"], ALPHA).drop("_all")


def _segment_rows(payments: DataFrame) -> DataFrame:
    """Revenue rows of every analysed segment with its (analysis, segment, alpha).

    One aggregation per (uid, arm, region) computes both slices' revenue; each user then appears
    once per segment it belongs to (the subscription slice overall and per region, the
    premium-and-coins slice per region). Materialised, because the bootstrap reads it several
    times."""
    sub_row = F.col("product_type").isin(SUBSCRIPTION)
    pc_row = F.col("is_premium") & F.col("product_type").isin(PREMIUM_COINS)
    per_user = (payments.where(F.col("region").isin("EU", "NA") & (sub_row | pc_row))
                .groupBy("uid", "arm", "region")
                .agg(F.sum(F.when(sub_row, F.col("revenue"))).alias("_sub"), F.count_if(sub_row).alias("_sub_n"),
                     F.sum(F.when(pc_row, F.col("revenue"))).alias("_pc"), F.count_if(pc_row).alias("_pc_n")))
    split = ALPHA / 2
    entries = F.array(
        F.when(F.col("_sub_n") > 0, F.struct(F.lit("subscription").alias("analysis"), F.lit("ALL").alias("segment"),
                                              F.lit(ALPHA).alias("alpha"), F.col("_sub").alias("revenue"))),
        F.when(F.col("_sub_n") > 0, F.struct(F.lit("subscription").alias("analysis"), F.col("region").alias("segment"),
                                              F.lit(split).alias("alpha"), F.col("_sub").alias("revenue"))),
        F.when(F.col("_pc_n") > 0, F.struct(F.lit("premium_coins").alias("analysis"), F.col("region").alias("segment"),
                                             F.lit(split).alias("alpha"), F.col("_pc").alias("revenue"))))
    rows = per_user.select("uid", "arm", F.inline(F.filter(entries, lambda e: e.isNotNull())))
    return materialize(rows.select("uid", "arm", F.col("revenue").cast("long").alias("revenue"), "analysis",
                                   "segment", "alpha"))


def _segment_catalog(spark) -> DataFrame:
    rows = [("subscription", "ALL", ALPHA), ("subscription", "NA", ALPHA / 2), ("subscription", "EU", ALPHA / 2),
            ("premium_coins", "NA", ALPHA / 2), ("premium_coins", "EU", ALPHA / 2)]
    return spark.createDataFrame(rows, "analysis string, region string, alpha double")


def _segmented(payments: DataFrame) -> DataFrame:
    spark = payments.sparkSession
    rows = _segment_rows(payments)
    by = ["analysis", "segment"]
    boot = exp.bootstrap_mean_diff(rows, "revenue", by=by, reps=BOOT_REPS, seed=BOOT_SEED)
    sizes = rows.groupBy(*by).agg(*[F.count_if(F.col("arm") == a).alias(f"n_{a.lower()}") for a in ("A1", "A2", "B")])
    ps = boot.groupBy(*by).agg(
        F.max(F.when(F.col("comparison") == "A1_vs_A2", F.col("p"))).alias("p_aa"),
        F.max(F.when(F.col("comparison") == "AA_vs_B", F.col("p"))).alias("p_ab"))
    out = (_segment_catalog(spark).withColumnRenamed("region", "segment")
           .join(sizes, by, "left").join(ps, by, "left"))
    return out.select("analysis", F.col("segment").alias("region"),
                      *[F.coalesce(F.col(f"n_{a}"), F.lit(0)).cast("long").alias(f"n_{a}") for a in ("a1", "a2", "b")],
                      "p_aa", "p_ab", "alpha", *exp.decision(F.col("p_aa"), F.col("p_ab"), F.col("alpha")))


def segmented_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap verdicts per revenue slice and region, alpha split across the two regions."""
    return _segmented(_clean_payments(spark, data_dir))


def revenue_slice_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Spread of revenue per user in each slice, arm and region, with the figures of its box plots.

    Region ``ALL`` adds up a user's regions first; arm ``AA`` pools both controls. A histogram of subscription revenue
    by arm, all arms on the same bins, is written beside the other experiment tables."""
    rows = _segment_rows(_clean_payments(spark, data_dir)).where(F.col("segment") != "ALL").select(
        "uid", "arm", F.col("segment").alias("region"), "revenue", "analysis")
    whole = rows.groupBy("uid", "arm", "analysis").agg(F.sum("revenue").alias("revenue")).withColumn("region", F.lit("ALL"))
    every = materialize(rows.unionByName(whole))
    pooled = every.where(F.col("arm").isin("A1", "A2")).withColumn("arm", F.lit("AA"))
    subscribed = every.where((F.col("analysis") == "subscription") & (F.col("region") == "ALL"))
    write_version(dist.shared_histogram(subscribed, "revenue", "arm"),
                  f"{output_dir or dataset_dir(spark, data_dir)}/subscription_revenue_histogram")
    return dist.spread(every.unionByName(pooled), "revenue", ["analysis", "arm", "region"]).withColumnsRenamed(
        {"q1": "q25", "median": "q50", "q3": "q75"})


def experiment_min_effect(spark: SparkSession, data_dir: str, power: float = 0.8) -> DataFrame:
    """Smallest revenue difference between controls and test that each comparison of the experiment report could
    have detected with probability ``power``, also relative to the controls' mean."""
    payers = _payers(spark, data_dir).select("arm", "total_revenue", F.lit("overall").alias("analysis"), F.lit("ALL").alias("segment"))
    rows = _segment_rows(_clean_payments(spark, data_dir)).select("arm", F.col("revenue").alias("total_revenue"), "analysis", "segment")
    by = ["analysis", "segment"]
    moments = exp.side_moments(exp.sides(payers.unionByName(rows), comparisons={"AA_vs_B": exp.COMPARISONS["AA_vs_B"]}),
                               "total_revenue", by)
    catalog = _segment_catalog(spark).unionByName(
        spark.createDataFrame([("overall", "ALL", ALPHA)], "analysis string, region string, alpha double"))
    quantile = F.when(F.col("region") == "ALL", _normal_quantile(ALPHA)).otherwise(_normal_quantile(ALPHA / 2)) + NormalDist().inv_cdf(power)
    enough = (F.col("n1") >= 2) & (F.col("n2") >= 2)
    effect = F.when(enough, quantile * F.sqrt(F.try_divide("v1", F.col("n1")) + F.try_divide("v2", F.col("n2"))))
    return (catalog.join(moments.withColumnRenamed("segment", "region"), ["analysis", "region"], "left")
            .select("analysis", "region", "alpha", *[F.coalesce(n, F.lit(0)).cast("long").alias(side) for n, side in
                                                     (("n1", "n_control"), ("n2", "n_test"))],
                    F.col("mean1").alias("mean_control"), F.col("mean2").alias("mean_test"), effect.alias("min_effect"))
            .withColumn("min_change", F.try_divide("min_effect", F.col("mean_control"))))


def _normal_quantile(alpha: float) -> float:
    """Distance from the mean, in standard deviations, that a normal value exceeds on either side with probability ``alpha``."""
    return NormalDist().inv_cdf(1 - alpha / 2)


def experiment_csv_load(spark: SparkSession, exports_dir: str, output_dir: str) -> DataFrame:
    """Load the experiment's exports, semicolon-separated files in a folder per arm below ``trial_payments`` and
    ``trial_users``, into typed tables below ``output_dir``; returns the payments. Lines that don't fit go, with
    their arm, to ``payment_lines_set_aside`` and ``user_lines_set_aside``."""
    for table, name, aside in (("trial_users", "users", "user_lines_set_aside"),
                               ("trial_payments", "payments", "payment_lines_set_aside")):
        rows, misfits = read_exports(spark, f"{exports_dir}/{table}", SCHEMAS[table], folder="arm")
        write_version(rows, f"{output_dir}/{name}")
        write_version(misfits, f"{output_dir}/{aside}")
    return read_latest(spark, f"{output_dir}/payments")


def slice_sample_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and revenue per (analysis, arm, region) of the two revenue slices (one pass over the
    cleaned payments, both slices from the same per-user aggregate)."""
    rows = _segment_rows(_clean_payments(spark, data_dir)).where(F.col("segment") != "ALL")
    return (rows.groupBy("analysis", "arm", F.col("segment").alias("region"))
            .agg(F.count(F.lit(1)).alias("users"), F.sum("revenue").cast("long").alias("revenue")))


def aa_false_positive_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """A/A check of the split: share of 1,000 draws of 40 payers per control arm whose Welch test
    gives p < 0.05."""
    return exp.aa_false_positive_rate(_payers(spark, data_dir), "total_revenue", "uid", reps=BOOT_REPS,
                                      k=40, alpha=ALPHA, seed=BOOT_SEED)


def aa_p_values(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """P-values of 1,000 A/A tests between the control arms. Their histogram in 30 equal bins, which should be
    flat, is written beside the other experiment tables."""
    tests = materialize(exp.aa_replicates(_payers(spark, data_dir), "total_revenue", "uid", reps=BOOT_REPS, seed=BOOT_SEED))
    bins = (tests.where("p is not null").groupBy(F.least(F.floor(F.col("p") * 30), F.lit(29)).alias("bin"))
            .agg(F.count("*").alias("tests")))
    write_version(bins, f"{output_dir or dataset_dir(spark, data_dir)}/aa_p_value_histogram")
    return tests


def experiment_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Were the three arms drawn alike? Share of payers, current and former premium users, user
    region and gender in each arm of the cleaned users, with a chi-square test of independence
    between arm and each attribute (a small p-value flags an unbalanced split)."""
    return _split_balance(_clean_users(spark, data_dir))


def _split_balance(clean_users: DataFrame) -> DataFrame:
    attributes = {"payer": F.col("total_revenue") > 0, "is_premium": F.col("is_premium"),
                  "was_premium": F.col("was_premium"), "region": exp.region_of("country"),
                  "gender": F.col("gender")}
    return exp.split_balance(clean_users, attributes)


def experiment_sample_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ratio mismatch check of the assignment: users per arm against an equal three-way
    split, over every assigned user (before cleaning, since the split happens at assignment)."""
    return exp.sample_ratio_check(_users(spark, data_dir))


def pricing_experiment_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole experiment: clean and store users and payments, check the split, then report the
    overall verdict and the five segment verdicts.

    The split checks are stored beside the cleaned tables: the A/A false-positive rate
    (``experiment_split_check``), the sample ratio of all assigned users
    (``experiment_sample_ratio``) and the attribute balance of the cleaned users
    (``experiment_split_balance``)."""
    base = output_dir or dataset_dir(spark, data_dir)
    write_version(_clean_users(spark, data_dir), f"{base}/experiment_users")
    write_version(_clean_payments(spark, data_dir), f"{base}/experiment_payments")
    users = read_latest(spark, f"{base}/experiment_users")
    payments = read_latest(spark, f"{base}/experiment_payments")
    payers = users.where(F.col("total_revenue") > 0)
    check = exp.aa_false_positive_rate(payers, "total_revenue", "uid", reps=BOOT_REPS, k=40, alpha=ALPHA,
                                       seed=BOOT_SEED)
    write_version(check, f"{base}/experiment_split_check")
    write_version(exp.sample_ratio_check(_users(spark, data_dir)), f"{base}/experiment_sample_ratio")
    write_version(_split_balance(users), f"{base}/experiment_split_balance")
    overall = exp.bootstrap_mean_diff(payers, "total_revenue", reps=BOOT_REPS, seed=BOOT_SEED)
    overall_row = exp.verdicts(overall.withColumn("_all", F.lit(1)), ["_all"], ALPHA).select(
        F.lit("overall").alias("analysis"), F.lit("ALL").alias("region"), "p_aa", "p_ab", "alpha", "aa_ok", "reject")
    segments = _segmented(payments).select("analysis", "region", "p_aa", "p_ab", "alpha", "aa_ok", "reject")
    return overall_row.unionByName(segments)


def trial_users_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(_users(spark, data_dir))


def trial_payments_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(_payments(spark, data_dir), by=["arm"]).select("arm", "column", "nulls", "data_type")


def coins_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    users = _users(spark, data_dir).where(~F.isnan("coins"))
    return value_counts(users, "coins")


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users above the revenue cap with a summary of their raw payment rows."""
    # A handful of users, read twice (to pick their payments, then to report them): materialised.
    outliers = materialize(_users(spark, data_dir).where(F.col("total_revenue") > REVENUE_CAP)
                           .select("uid", "arm", "total_revenue"))
    pays = (_payments(spark, data_dir).join(outliers.select("uid"), "uid", "left_semi")
            .groupBy("uid").agg(F.count(F.lit(1)).alias("payments"), F.min("paid_at").alias("first_paid_at"),
                                F.max("paid_at").alias("last_paid_at"), F.sum("revenue").alias("paid_revenue")))
    return (outliers.join(pays, "uid", "left")
            .select("uid", "arm", "total_revenue", F.coalesce("payments", F.lit(0)).cast("long").alias("payments"),
                    "first_paid_at", "last_paid_at", F.coalesce("paid_revenue", F.lit(0)).cast("long").alias("paid_revenue")))


_REGION_CASE = """CASE WHEN country IN ('United States of America', 'Canada') THEN 'NA'
  WHEN country IN ('France', 'Italy', 'Spain', 'United Kingdom (Great Britain)', 'Germany', 'Portugal', 'Switzerland',
                   'Belgium', 'Ukraine', 'Latvia', 'Austria', 'Lithuania', 'Russian Federation') THEN 'EU'
  ELSE 'other' END"""

EXPERIMENT_INGEST_USERS_SQL = """
SELECT uid, age, gender, country, visit_days, coalesce(CASE WHEN isnan(coins) THEN NULL ELSE coins END, 0.0) AS coins,
       coalesce(was_premium = 1.0, false) AS was_premium, coalesce(is_premium = 1.0, false) AS is_premium, total_revenue, arm
FROM trial_users WHERE total_revenue <= 200000
"""

EXPERIMENT_INGEST_PAYMENTS_SQL = f"""
SELECT p.uid, p.country, p.joined_at, p.paid_at, p.revenue, p.payment_id, p.from_page, p.product_type, p.arm,
       CASE WHEN u.uid IS NULL THEN NULL ELSE coalesce(u.is_premium = 1.0, false) END AS is_premium,
       {_REGION_CASE.replace('country', 'p.country')} AS region
FROM trial_payments p LEFT JOIN trial_users u ON u.uid = p.uid
WHERE p.uid IS NOT NULL AND p.country IS NOT NULL AND p.joined_at IS NOT NULL AND p.paid_at IS NOT NULL
  AND p.revenue IS NOT NULL AND p.payment_id IS NOT NULL AND p.from_page IS NOT NULL AND p.product_type IS NOT NULL
  AND p.arm IS NOT NULL AND (u.uid IS NULL OR u.total_revenue <= 200000)
"""

EXPERIMENT_SPLIT_BALANCE_SQL = f"""
WITH u AS (SELECT arm, total_revenue > 0 AS payer, coalesce(is_premium = 1.0, false) AS is_premium,
                  coalesce(was_premium = 1.0, false) AS was_premium, {_REGION_CASE} AS region, gender
           FROM trial_users WHERE total_revenue <= 200000),
pairs AS (SELECT 'payer' AS attribute, CAST(payer AS VARCHAR) AS level, arm FROM u
          UNION ALL SELECT 'is_premium', CAST(is_premium AS VARCHAR), arm FROM u
          UNION ALL SELECT 'was_premium', CAST(was_premium AS VARCHAR), arm FROM u
          UNION ALL SELECT 'region', region, arm FROM u
          UNION ALL SELECT 'gender', CAST(gender AS VARCHAR), arm FROM u),
observed AS (SELECT attribute, level, arm, count(*) AS users FROM pairs GROUP BY ALL),
levels AS (SELECT DISTINCT attribute, level FROM observed),
arms AS (SELECT DISTINCT attribute, arm FROM observed),
grid AS (SELECT l.attribute, l.level, a.arm, coalesce(o.users, 0) AS users
         FROM levels l JOIN arms a USING (attribute)
         LEFT JOIN observed o ON o.attribute = l.attribute AND o.level IS NOT DISTINCT FROM l.level AND o.arm = a.arm),
e AS (SELECT *, sum(users) OVER (PARTITION BY attribute, arm) AS arm_users,
             sum(users) OVER (PARTITION BY attribute, level) * sum(users) OVER (PARTITION BY attribute, arm)
               / sum(users) OVER (PARTITION BY attribute) AS expected FROM grid),
s AS (SELECT attribute, sum((users - expected) ^ 2 / expected) AS chi2,
             ((SELECT count(*) FROM levels v WHERE v.attribute = e.attribute) - 1)
               * ((SELECT count(*) FROM arms w WHERE w.attribute = e.attribute) - 1) AS dof
      FROM e GROUP BY attribute)
-- Chi-square tail for an even number of degrees of freedom (three arms always give one):
-- exp(-x / 2) * sum over i < dof / 2 of (x / 2)^i / i!
SELECT e.attribute, e.level, e.arm, CAST(e.users AS BIGINT) AS users, e.users / e.arm_users AS share, e.expected,
       s.chi2, CAST(s.dof AS BIGINT) AS dof,
       CASE WHEN s.dof > 0 THEN exp(-s.chi2 / 2) * list_sum(list_transform(range(CAST(s.dof / 2 AS BIGINT)),
            lambda i: pow(s.chi2 / 2, i) / CAST(factorial(CAST(i AS INTEGER)) AS DOUBLE))) END AS p_value
FROM e JOIN s USING (attribute) WHERE e.users > 0
"""

EXPERIMENT_SAMPLE_RATIO_SQL = """
WITH c AS (SELECT arm, count(*) AS users FROM trial_users GROUP BY arm),
e AS (SELECT arm, users, sum(users) OVER () / count(*) OVER () AS expected, count(*) OVER () - 1 AS dof FROM c),
s AS (SELECT sum((users - expected) ^ 2 / expected) AS chi2 FROM e)
-- Chi-square tail for an even number of degrees of freedom (three arms give two): exp(-x / 2) * sum over
-- i < dof / 2 of (x / 2)^i / i!
SELECT arm, CAST(users AS BIGINT) AS users, expected, chi2, CAST(dof AS BIGINT) AS dof,
       CASE WHEN dof > 0 THEN exp(-chi2 / 2) * list_sum(list_transform(range(CAST(dof / 2 AS BIGINT)),
            lambda i: pow(chi2 / 2, i) / CAST(factorial(CAST(i AS INTEGER)) AS DOUBLE))) END AS p_value
FROM e, s
"""

TRIAL_CONVERSION_SQL = f"""
WITH p AS ({EXPERIMENT_INGEST_PAYMENTS_SQL}),
t AS (SELECT uid, arm, region, min(paid_at) AS start FROM p WHERE product_type = 'trial_premium' GROUP BY ALL),
c AS (SELECT t.uid, t.arm, t.region, (epoch_us(min(p.paid_at)) - epoch_us(any_value(t.start))) / 86400000000 AS days
      FROM t LEFT JOIN p ON p.uid = t.uid AND p.arm = t.arm AND p.region = t.region AND p.paid_at > t.start
        AND p.product_type = 'premium_no_trial' GROUP BY ALL)
SELECT arm, region, count(*) AS trial_buyers, count(days) AS converted, count(days) / count(*) AS conversion,
       quantile_cont(days, 0.5) AS median_days FROM c GROUP BY arm, region
"""

_PAYERS = "(SELECT * FROM trial_users WHERE total_revenue > 0 AND total_revenue <= 200000)"

ARPPU_BY_ARM_SQL = f"""
SELECT arm, CAST(count(*) AS BIGINT) AS n, avg(total_revenue::DOUBLE) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(total_revenue::DOUBLE) END AS std, min(total_revenue)::DOUBLE AS min,
       quantile_cont(total_revenue::DOUBLE, 0.25) AS q25, quantile_cont(total_revenue::DOUBLE, 0.5) AS q50,
       quantile_cont(total_revenue::DOUBLE, 0.75) AS q75, max(total_revenue)::DOUBLE AS max
FROM {_PAYERS} GROUP BY arm
"""

REVENUE_BOX_STATS_SQL = """
WITH u AS (SELECT arm, total_revenue::DOUBLE AS v FROM trial_users WHERE total_revenue <= 200000),
q AS (SELECT arm, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM u GROUP BY arm),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.arm, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3, min(v) FILTER (WHERE v >= lf) AS whisker_lo,
       max(v) FILTER (WHERE v <= hf) AS whisker_hi, CAST(count(*) FILTER (WHERE v < lf OR v > hf) AS BIGINT) AS n_outliers
FROM f JOIN u USING (arm) GROUP BY f.arm, f.n, f.q1, f.median, f.q3
"""

REVENUE_PER_USER_SUBSCRIPTION_SQL = f"""
SELECT uid, arm, region, CAST(sum(revenue) AS BIGINT) AS revenue FROM ({EXPERIMENT_INGEST_PAYMENTS_SQL})
WHERE product_type = 'premium_no_trial' AND region IN ('EU', 'NA') GROUP BY uid, arm, region
"""

REVENUE_PER_USER_PREMIUM_COINS_SQL = f"""
SELECT uid, arm, region, CAST(sum(revenue) AS BIGINT) AS revenue FROM ({EXPERIMENT_INGEST_PAYMENTS_SQL})
WHERE is_premium AND product_type IN ('premium_no_trial', 'coins') AND region <> 'other' GROUP BY uid, arm, region
"""

SLICE_SAMPLE_SIZES_SQL = f"""
SELECT analysis, arm, region, CAST(count(*) AS BIGINT) AS users, CAST(sum(revenue) AS BIGINT) AS revenue FROM (
  SELECT 'subscription' AS analysis, * FROM ({REVENUE_PER_USER_SUBSCRIPTION_SQL})
  UNION ALL SELECT 'premium_coins', * FROM ({REVENUE_PER_USER_PREMIUM_COINS_SQL})) GROUP BY ALL
"""

TRIAL_USERS_NULL_PROFILE_SQL = """
SELECT "column", CAST(nulls AS BIGINT) AS nulls, data_type FROM (VALUES
 ('uid', (SELECT count(*) FILTER (WHERE uid IS NULL) FROM trial_users), 'bigint'),
 ('age', (SELECT count(*) FILTER (WHERE age IS NULL) FROM trial_users), 'bigint'),
 ('gender', (SELECT count(*) FILTER (WHERE gender IS NULL) FROM trial_users), 'bigint'),
 ('country', (SELECT count(*) FILTER (WHERE country IS NULL) FROM trial_users), 'string'),
 ('visit_days', (SELECT count(*) FILTER (WHERE visit_days IS NULL) FROM trial_users), 'string'),
 ('coins', (SELECT count(*) FILTER (WHERE coins IS NULL OR isnan(coins)) FROM trial_users), 'double'),
 ('was_premium', (SELECT count(*) FILTER (WHERE was_premium IS NULL OR isnan(was_premium)) FROM trial_users), 'double'),
 ('is_premium', (SELECT count(*) FILTER (WHERE is_premium IS NULL OR isnan(is_premium)) FROM trial_users), 'double'),
 ('total_revenue', (SELECT count(*) FILTER (WHERE total_revenue IS NULL) FROM trial_users), 'bigint'),
 ('arm', (SELECT count(*) FILTER (WHERE arm IS NULL) FROM trial_users), 'string')) t("column", nulls, data_type)
"""

COINS_VALUE_COUNTS_SQL = """
SELECT coins, CAST(count(*) AS BIGINT) AS n FROM trial_users WHERE coins IS NOT NULL AND NOT isnan(coins) GROUP BY coins
"""

REVENUE_OUTLIERS_SQL = """
SELECT u.uid, u.arm, u.total_revenue, CAST(count(p.uid) AS BIGINT) AS payments, min(p.paid_at) AS first_paid_at,
       max(p.paid_at) AS last_paid_at, CAST(coalesce(sum(p.revenue), 0) AS BIGINT) AS paid_revenue
FROM trial_users u LEFT JOIN trial_payments p ON p.uid = u.uid WHERE u.total_revenue > 200000
GROUP BY u.uid, u.arm, u.total_revenue
"""


def _ttest_sql(values_sql: str, value: str, equal_var: bool, comparisons=("A1_vs_A2", "AA_vs_B")) -> str:
    sides = {"A1_vs_A2": ("arm = 'A1'", "arm = 'A2'"), "AA_vs_B": ("arm IN ('A1', 'A2')", "arm = 'B'")}
    parts = []
    for c in comparisons:
        s1, s2 = sides[c]
        parts.append(f"""SELECT '{c}' AS comparison,
  count(*) FILTER (WHERE {s1}) AS n1, count(*) FILTER (WHERE {s2}) AS n2,
  avg({value}) FILTER (WHERE {s1}) AS mean1, avg({value}) FILTER (WHERE {s2}) AS mean2,
  var_samp({value}) FILTER (WHERE {s1}) AS v1, var_samp({value}) FILTER (WHERE {s2}) AS v2 FROM v""")
    if equal_var:
        tail = """SELECT comparison, CAST(n1 AS BIGINT) AS n1, CAST(n2 AS BIGINT) AS n2, mean1, mean2,
  CASE WHEN n1 >= 2 AND n2 >= 2 AND ((n1-1)*v1 + (n2-1)*v2) > 0
       THEN (mean1 - mean2) / sqrt(((n1-1)*v1 + (n2-1)*v2) / (n1+n2-2) * (1.0/n1 + 1.0/n2)) END AS t,
  (n1 + n2 - 2)::DOUBLE AS dof FROM m"""
    else:
        tail = """SELECT comparison, CAST(n1 AS BIGINT) AS n1, CAST(n2 AS BIGINT) AS n2, mean1, mean2,
  CASE WHEN n1 >= 2 AND n2 >= 2 AND v1/n1 + v2/n2 > 0 THEN (mean1 - mean2) / sqrt(v1/n1 + v2/n2) END AS t,
  CASE WHEN n1 >= 2 AND n2 >= 2 AND v1/n1 + v2/n2 > 0
       THEN (v1/n1 + v2/n2)^2 / ((v1/n1)^2/(n1-1) + (v2/n2)^2/(n2-1)) END AS dof FROM m"""
    return f"WITH v AS ({values_sql}),\nm AS ({' UNION ALL '.join(parts)})\n{tail}"


def _with_t_p(ttest_sql: str) -> str:
    """Add the two-sided Student t p-value by Simpson integration of
    p = 2 / B(dof/2, 1/2) * integral from |t| / sqrt(dof + t^2) to 1 of (1 - v^2)^(dof/2 - 1) dv."""
    return f"""
WITH r AS ({ttest_sql})
SELECT comparison, n1, n2, mean1, mean2, t, dof,
  CASE WHEN t IS NULL THEN NULL ELSE (
    SELECT 2.0 / exp(lgamma(r.dof / 2) + lgamma(0.5) - lgamma(r.dof / 2 + 0.5))
           * (1 - abs(r.t) / sqrt(r.dof + r.t * r.t)) / 3 / 20000
           * sum(CASE WHEN i = 0 OR i = 20000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
                 * pow(greatest(1 - v * v, 0), r.dof / 2 - 1))
    FROM (SELECT i, abs(r.t) / sqrt(r.dof + r.t * r.t) + (1 - abs(r.t) / sqrt(r.dof + r.t * r.t)) * i / 20000 AS v
          FROM range(0, 20001) g(i))) END AS p
FROM r"""


TTEST_POOLED_LOG_ARPPU_SQL = _with_t_p(_ttest_sql(f"SELECT arm, ln(total_revenue::DOUBLE) AS x FROM {_PAYERS}", "x", True))
TTEST_WELCH_ARPPU_SQL = _with_t_p(_ttest_sql(f"SELECT arm, total_revenue::DOUBLE AS x FROM {_PAYERS}", "x", False))
TTEST_POOLED_SUBSCRIPTION_SQL = _with_t_p(_ttest_sql(
    f"SELECT arm, revenue::DOUBLE AS x FROM ({REVENUE_PER_USER_SUBSCRIPTION_SQL})", "x", True, ("AA_vs_B",)))


def _log_revenue_histograms_sql() -> str:
    from kpiforge.plans.feed import histogram_sql
    inner = histogram_sql(f"SELECT arm, 'log_revenue' AS measure, ln(total_revenue::DOUBLE) AS v FROM {_PAYERS}",
                          {"log_revenue": "auto"}, by=("arm",))
    return f"SELECT arm, bin, lo, hi, n FROM ({inner})"


LOG_REVENUE_HISTOGRAMS_SQL = _log_revenue_histograms_sql()

TRIAL_PAYMENTS_NULL_PROFILE_SQL = """
SELECT arm, "column", CAST(nulls AS BIGINT) AS nulls, data_type FROM (
  SELECT arm,
    count(*) FILTER (WHERE uid IS NULL) AS uid, count(*) FILTER (WHERE country IS NULL) AS country,
    count(*) FILTER (WHERE joined_at IS NULL) AS joined_at, count(*) FILTER (WHERE paid_at IS NULL) AS paid_at,
    count(*) FILTER (WHERE revenue IS NULL) AS revenue, count(*) FILTER (WHERE payment_id IS NULL) AS payment_id,
    count(*) FILTER (WHERE from_page IS NULL) AS from_page, count(*) FILTER (WHERE product_type IS NULL) AS product_type,
    0 AS arm_nulls
  FROM trial_payments GROUP BY arm)
UNPIVOT (nulls FOR "column" IN (uid, country, joined_at, paid_at, revenue, payment_id, from_page, product_type, arm_nulls))
JOIN (VALUES ('uid', 'bigint'), ('country', 'string'), ('joined_at', 'timestamp_ntz'), ('paid_at', 'timestamp_ntz'),
             ('revenue', 'bigint'), ('payment_id', 'bigint'), ('from_page', 'string'), ('product_type', 'string'),
             ('arm_nulls', 'string')) t(c, data_type) ON t.c = "column"
"""
TRIAL_PAYMENTS_NULL_PROFILE_SQL = TRIAL_PAYMENTS_NULL_PROFILE_SQL.replace(
    'SELECT arm, "column",', "SELECT arm, CASE \"column\" WHEN 'arm_nulls' THEN 'arm' ELSE \"column\" END AS \"column\",")
