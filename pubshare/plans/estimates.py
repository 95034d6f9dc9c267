"""Approximate and sampled estimates, cheap enough for the whole history.

Distinct counts use HyperLogLog++ sketches and quantiles a Greenwald-Khanna
summary, both merged across partitions by Spark's partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubshare.functions import days
from pubshare.functions import measures as M
from pubshare.plans.ledger import valid_dt_sql
from pubshare.sources.feeds import valid_rows

VALID = valid_dt_sql()

#: Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
#: Rank accuracy of the quantile summaries (relative error 1/accuracy).
QUANTILE_ACCURACY = 10000


def approx_daily_distinct_earners(revenue: DataFrame) -> DataFrame:
    """Estimated distinct accounts with positive revenue lines per day."""
    pos = valid_rows(revenue).where(F.col("amount") > 0)
    return pos.groupBy("dt").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("earners_est"))


APPROX_DAILY_DISTINCT_EARNERS_EXACT_SQL = """
SELECT dt, CAST(COUNT(DISTINCT user_id) AS DOUBLE) AS earners_est FROM revenue_daily
WHERE """ + VALID + """ AND amount > 0 GROUP BY dt
"""


def approx_monthly_active_accounts(accounts: DataFrame) -> DataFrame:
    """Estimated distinct active accounts per month."""
    active = valid_rows(accounts).where(M.is_active())
    return active.groupBy(days.month_of().alias("month")).agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("active_est"))


def approx_revenue_quantiles_by_level(revenue: DataFrame) -> DataFrame:
    """Per day and tier: exact account count and estimated 50/90/99th percentiles."""
    per = valid_rows(revenue).groupBy("dt", "level", "user_id").agg(F.sum("amount").alias("amount")) \
        .where(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = per.groupBy("dt", "level").agg(F.count(F.lit(1)).alias("accounts"), q.alias("q"))
    return out.select("dt", "level", "accounts", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_heavy_hitter_accounts(revenue: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``min_share`` of a day's page views.

    Shares are computed exactly from a partial aggregate to (day, account),
    which meets any approximate bound.  Day totals come from their own
    partial aggregate (one row per day) joined back on the day, so no task
    ever holds all accounts of a day.  The totals are broadcast: they have one
    row of two numbers for each valid day, however large the feed is.
    """
    valid = valid_rows(revenue)
    per = valid.groupBy("dt", "user_id").agg(F.sum("pv").alias("pv"))
    totals = valid.groupBy("dt").agg(F.sum("pv").alias("day_pv"))
    share = M.ratio("pv", "day_pv")
    return per.join(F.broadcast(totals), "dt").select("dt", "user_id", share.alias("pv_share")) \
        .where(F.col("pv_share") >= min_share)


APPROX_HEAVY_HITTER_ACCOUNTS_SQL = """
WITH a AS (SELECT dt, user_id, SUM(pv) AS pv FROM revenue_daily WHERE """ + VALID + """ GROUP BY 1, 2),
s AS (SELECT dt, user_id, CAST(pv AS DOUBLE) / NULLIF(CAST(SUM(pv) OVER (PARTITION BY dt) AS DOUBLE), 0) AS pv_share FROM a)
SELECT * FROM s WHERE pv_share >= 0.01
"""


def sampled_revenue_estimate(revenue: DataFrame, rate: float = 0.01, seed: int = 7) -> DataFrame:
    """Monthly revenue estimated from a Bernoulli sample of settlement lines.

    A line is kept when a hash of its id and the seed falls below the rate,
    so copies of a line share the decision and reruns pick the same sample.
    Copies are dropped after sampling, on the kept lines only.  The estimate
    is the Horvitz-Thompson total of the kept amounts.

    The standard error is the design's: ``sqrt((1 - rate) / rate * sum(y^2))``
    with the sum of squared amounts taken over all the month's lines, each
    once: one row per line id is shuffled, with its month and amount only.
    Line amounts are heavy-tailed,
    so the same sum estimated from a 1% sample is usually far off; the known
    population moment gives the error of the design itself.
    """
    cut = int(rate * (1 << 53))
    if not 0 < cut <= 1 << 53:
        raise ValueError(f"a sampling rate must lie above 0 and at most at 1, not {rate}")
    rate = cut / (1 << 53)
    u = F.shiftrightunsigned(F.xxhash64(F.col("record_id"), F.lit(seed)), 11)
    valid = valid_rows(revenue)
    amount = F.coalesce(F.col("amount"), F.lit(0)).cast("double")
    kept = valid.where(u < F.lit(cut)).dropDuplicates(["record_id"])
    est = kept.groupBy(days.month_of().alias("month")).agg(
        (F.sum(amount) / F.lit(rate)).alias("amount_est"),
        F.count(F.lit(1)).alias("sampled_lines"))
    lines = valid.groupBy("record_id").agg(F.min(days.month_of()).alias("month"), F.max("amount").alias("amount"))
    moments = lines.groupBy("month").agg(F.sum(amount * amount).alias("sum_sq"))
    out = moments.join(est, "month", "left")
    return out.select(
        "month", F.coalesce("amount_est", F.lit(0.0)).alias("amount_est"),
        F.sqrt(F.lit((1 - rate) / rate) * F.col("sum_sq")).alias("std_error"),
        F.coalesce("sampled_lines", F.lit(0).cast("long")).alias("sampled_lines"))
