"""Money per account: earnings, fines, payouts and de-duplicated lines.

Re-delivered copies share their line id (``record_id``, ``penalty_id``);
jobs that must count each line once drop copies with a distinct over
that id and the columns they need, a hash aggregate before and after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pubshare.functions import days
from pubshare.functions import measures as M
from pubshare.sources.feeds import scan_day, scan_days, valid_rows

MONEY_SUM = "decimal(38,2)"


def zero():
    """Decimal zero for empty money sums."""
    return F.lit(0).cast(MONEY_SUM)


def valid_dt_sql(col: str = "dt") -> str:
    """DuckDB test of a valid day key (eight digits forming a real date), as
    text for the reference queries; braces are doubled for day binding."""
    return (f"COALESCE(regexp_full_match({col}, '[0-9]{{{{8}}}}') "
            f"AND strftime(try_strptime({col}, '%Y%m%d'), '%Y%m%d') = {col}, false)")


VALID_DT_SQL = valid_dt_sql()


def money_sum(col: str = "amount"):
    return F.sum(col).cast(MONEY_SUM)


def distinct_lines(df: DataFrame, line_id: str, *columns: str) -> DataFrame:
    """``columns`` of each line once.  Copies are identical in every column, so
    the few columns needed are hashed with the id and no line is sorted."""
    return df.select(line_id, *columns).distinct()


def dedup_redelivered_revenue(revenue: DataFrame) -> DataFrame:
    """Each settlement line once, columns unchanged, malformed days included.

    Copies are rare, so looking for them before the shuffle would only fill each task's
    memory with all the lines it reads; they are brought together by line id first.
    """
    return revenue.repartition("record_id").distinct()


DEDUP_REDELIVERED_REVENUE_SQL = """
SELECT DISTINCT * FROM revenue_daily
"""


def account_day_revenue(revenue: DataFrame) -> DataFrame:
    """Revenue and views per account and valid day; repeated rows count each time."""
    return valid_rows(revenue).groupBy("user_id", "dt").agg(
        money_sum("amount").alias("amount"),
        F.sum("pv").alias("pv"), F.sum("pc_pv").alias("pc_pv"),
        F.sum("wap_pv").alias("wap_pv"), F.sum("app_pv").alias("app_pv"),
        F.count(F.lit(1)).alias("lines"),
    )


ACCOUNT_DAY_REVENUE_SQL = """
SELECT user_id, dt, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount,
       CAST(SUM(pv) AS BIGINT) AS pv, CAST(SUM(pc_pv) AS BIGINT) AS pc_pv,
       CAST(SUM(wap_pv) AS BIGINT) AS wap_pv, CAST(SUM(app_pv) AS BIGINT) AS app_pv,
       COUNT(*) AS lines
FROM revenue_daily WHERE """ + VALID_DT_SQL + """
GROUP BY user_id, dt
"""


def net_earnings_daily(revenue: DataFrame, penalties: DataFrame) -> DataFrame:
    """Per account and valid day: earned, fined and net, each line once.

    Both feeds are stacked and aggregated in one pass, so there is a single
    shuffle on (account, day) instead of a full outer join.
    """
    earned = distinct_lines(valid_rows(revenue), "record_id", "user_id", "dt", "amount").select(
        "user_id", "dt", F.col("amount").alias("earned"), F.lit(None).cast("decimal(18,2)").alias("fined"))
    fined = distinct_lines(valid_rows(penalties), "penalty_id", "user_id", "dt", "amount").select(
        "user_id", "dt", F.lit(None).cast("decimal(18,2)").alias("earned"), F.col("amount").alias("fined"))
    both = earned.unionByName(fined).groupBy("user_id", "dt").agg(
        F.coalesce(money_sum("earned"), zero()).alias("earned"),
        F.coalesce(money_sum("fined"), zero()).alias("fined"),
    )
    return both.select("user_id", "dt", "earned", "fined",
                       (F.col("earned") - F.col("fined")).cast(MONEY_SUM).alias("net"))


NET_EARNINGS_DAILY_SQL = """
WITH r AS (SELECT DISTINCT record_id, user_id, dt, amount FROM revenue_daily WHERE """ + VALID_DT_SQL + """),
p AS (SELECT DISTINCT penalty_id, user_id, dt, amount FROM penalty_daily WHERE """ + VALID_DT_SQL + """),
u AS (SELECT user_id, dt, amount AS earned, NULL::DECIMAL(18,2) AS fined FROM r
      UNION ALL SELECT user_id, dt, NULL::DECIMAL(18,2), amount FROM p)
SELECT user_id, dt, CAST(COALESCE(SUM(earned), 0) AS DECIMAL(38,2)) AS earned,
       CAST(COALESCE(SUM(fined), 0) AS DECIMAL(38,2)) AS fined,
       CAST(COALESCE(SUM(earned), 0) - COALESCE(SUM(fined), 0) AS DECIMAL(38,2)) AS net
FROM u GROUP BY user_id, dt
"""


def penalty_monthly_by_account(penalties: DataFrame, revenue: DataFrame) -> DataFrame:
    """Per account and month with a fine: fines, fined amount, earnings and their ratio."""
    fines = distinct_lines(valid_rows(penalties), "penalty_id", "user_id", "dt", "amount").withColumn("month", days.month_of()) \
        .groupBy("user_id", "month").agg(
            F.count_distinct("penalty_id").alias("fines"),
            F.coalesce(money_sum("amount"), zero()).alias("fined"))
    earned = distinct_lines(valid_rows(revenue), "record_id", "user_id", "dt", "amount").withColumn("month", days.month_of()) \
        .groupBy("user_id", "month").agg(money_sum("amount").alias("earned_sum"))
    joined = fines.join(earned, ["user_id", "month"], "left")
    earned_col = F.coalesce(F.col("earned_sum"), zero())
    return joined.select(
        "user_id", "month", "fines", "fined", earned_col.alias("earned"),
        F.when(earned_col > 0, M.ratio("fined", earned_col)).alias("fine_ratio"))


PENALTY_MONTHLY_BY_ACCOUNT_SQL = """
WITH p AS (SELECT DISTINCT penalty_id, user_id, dt, amount FROM penalty_daily WHERE """ + VALID_DT_SQL + """),
r AS (SELECT DISTINCT record_id, user_id, dt, amount FROM revenue_daily WHERE """ + VALID_DT_SQL + """),
f AS (SELECT user_id, substr(dt, 1, 6) AS month, COUNT(DISTINCT penalty_id) AS fines,
             CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS fined FROM p GROUP BY 1, 2),
e AS (SELECT user_id, substr(dt, 1, 6) AS month, SUM(amount) AS earned FROM r GROUP BY 1, 2)
SELECT f.user_id, f.month, fines, fined, CAST(COALESCE(earned, 0) AS DECIMAL(38,2)) AS earned,
       CASE WHEN COALESCE(earned, 0) > 0 THEN CAST(fined AS DOUBLE) / CAST(earned AS DOUBLE) END AS fine_ratio
FROM f LEFT JOIN e ON f.user_id = e.user_id AND f.month = e.month
"""


def violators_with_revenue(applications: DataFrame, revenue: DataFrame, run_day: str) -> DataFrame:
    """Accounts punished on the run day that still earned that day."""
    punished = scan_day(applications, run_day).where(F.col("if_punish") == 1).select("user_id")
    earned = scan_day(revenue, run_day).groupBy("user_id").agg(money_sum("amount").alias("amount")) \
        .where(F.col("amount") > 0)
    return earned.join(punished, "user_id", "left_semi").select("user_id", "amount")


VIOLATORS_WITH_REVENUE_SQL = """
SELECT user_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount FROM revenue_daily
WHERE dt = '{d}' AND user_id IN (SELECT user_id FROM application_daily WHERE dt = '{d}' AND if_punish = 1)
GROUP BY user_id HAVING SUM(amount) > 0
"""


def inactive_approved_accounts(accounts: DataFrame, revenue: DataFrame, run_day: str) -> DataFrame:
    """Approved accounts of the run day with no revenue row in the trailing
    week, with the last earlier day they had one."""
    window = days.trailing_days(run_day, 7)
    week_start = window[0]
    approved = scan_day(accounts, run_day).where(M.status_is(M.APPROVED)).select("user_id").distinct()
    recent = scan_days(revenue, window).select("user_id")
    quiet = approved.join(recent, "user_id", "left_anti")
    earlier = valid_rows(revenue.where(F.col("dt") < F.lit(week_start))) \
        .groupBy("user_id").agg(F.max("dt").alias("last_revenue_dt"))
    return quiet.join(earlier, "user_id", "left").select("user_id", "last_revenue_dt")


INACTIVE_APPROVED_ACCOUNTS_SQL = """
SELECT a.user_id, MAX(CASE WHEN r.dt < '{d_7}' AND """ + valid_dt_sql("r.dt") + """ THEN r.dt END) AS last_revenue_dt
FROM (SELECT DISTINCT user_id FROM account_daily WHERE dt = '{d}' AND audit_status = '3') a
LEFT JOIN revenue_daily r ON a.user_id = r.user_id
WHERE a.user_id NOT IN (SELECT user_id FROM revenue_daily WHERE dt IN ({window}))
GROUP BY a.user_id
"""


def earnings_without_approval(revenue: DataFrame, accounts: DataFrame, run_day: str) -> DataFrame:
    """Accounts paid on the run day that no account record shows approved."""
    paid = scan_day(revenue, run_day).groupBy("user_id").agg(money_sum("amount").alias("amount"))
    status = scan_day(accounts, run_day).groupBy("user_id").agg(
        F.max(F.when(M.status_is(M.APPROVED), F.lit(1)).otherwise(F.lit(0))).alias("approved"))
    joined = paid.join(status, "user_id", "left")
    return joined.where(F.coalesce(F.col("approved"), F.lit(0)) == 0).select(
        "user_id", "amount", F.col("approved").isNotNull().alias("has_account_row"))


EARNINGS_WITHOUT_APPROVAL_SQL = """
WITH paid AS (SELECT user_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount FROM revenue_daily
              WHERE dt = '{d}' GROUP BY user_id),
s AS (SELECT user_id, MAX(CASE WHEN audit_status = '3' THEN 1 ELSE 0 END) AS approved
      FROM account_daily WHERE dt = '{d}' GROUP BY user_id)
SELECT paid.user_id, amount, s.user_id IS NOT NULL AS has_account_row
FROM paid LEFT JOIN s ON paid.user_id = s.user_id WHERE COALESCE(approved, 0) = 0
"""


def revenue_change_alert_weekly(revenue: DataFrame, run_day: str, min_change: float = 1000) -> DataFrame:
    """Accounts whose trailing-week earnings differ from the week before by
    at least ``min_change``.  One scan of the fourteen days."""
    this_week = days.trailing_days(run_day, 6)
    last_week = days.trailing_days(days.shift_day(run_day, -7), 6)
    rows = scan_days(revenue, last_week + this_week)
    in_this = days.in_days(this_week)
    per = rows.groupBy("user_id").agg(
        F.coalesce(F.sum(F.when(in_this, F.col("amount"))).cast(MONEY_SUM), zero()).alias("this_week"),
        F.coalesce(F.sum(F.when(~in_this, F.col("amount"))).cast(MONEY_SUM), zero()).alias("last_week"),
    )
    change = (F.col("this_week") - F.col("last_week")).cast(MONEY_SUM)
    return per.where(F.abs(change) >= F.lit(min_change)).select(
        "user_id", "this_week", "last_week", change.alias("change"),
        F.when(F.col("last_week") > 0, M.ratio(change, "last_week")).alias("change_ratio"))


REVENUE_CHANGE_ALERT_WEEKLY_SQL = """
WITH p AS (
  SELECT user_id,
         CAST(COALESCE(SUM(CASE WHEN dt >= '{d_6}' THEN amount END), 0) AS DECIMAL(38,2)) AS this_week,
         CAST(COALESCE(SUM(CASE WHEN dt < '{d_6}' THEN amount END), 0) AS DECIMAL(38,2)) AS last_week
  FROM revenue_daily
  WHERE dt IN ('{d_13}', '{d_12}', '{d_11}', '{d_10}', '{d_9}', '{d_8}', '{d_7}',
               '{d_6}', '{d_5}', '{d_4}', '{d_3}', '{d_2}', '{d_1}', '{d}')
  GROUP BY user_id)
SELECT user_id, this_week, last_week, CAST(this_week - last_week AS DECIMAL(38,2)) AS change,
       CASE WHEN last_week > 0 THEN CAST(this_week - last_week AS DOUBLE) / CAST(last_week AS DOUBLE) END AS change_ratio
FROM p WHERE ABS(this_week - last_week) >= 1000
"""


def monthly_payout_statement(revenue: DataFrame, penalties: DataFrame) -> DataFrame:
    """Per account and month: lines, earnings, clawbacks, fines, net and
    earning days, each line and fine once."""
    lines = distinct_lines(valid_rows(revenue), "record_id", "user_id", "dt", "amount").select(
        "user_id", days.month_of().alias("month"), "dt", "record_id",
        F.col("amount").alias("line_amount"), F.lit(None).cast("decimal(18,2)").alias("fine_amount"))
    fines = distinct_lines(valid_rows(penalties), "penalty_id", "user_id", "dt", "amount").select(
        "user_id", days.month_of().alias("month"), "dt", F.lit(None).cast("long").alias("record_id"),
        F.lit(None).cast("decimal(18,2)").alias("line_amount"), F.col("amount").alias("fine_amount"))
    amt = F.col("line_amount")
    out = lines.unionByName(fines).groupBy("user_id", "month").agg(
        F.count("record_id").alias("lines"),
        F.coalesce(F.sum(F.when(amt > 0, amt)).cast(MONEY_SUM), zero()).alias("earned"),
        F.coalesce(F.sum(F.when(amt < 0, amt)).cast(MONEY_SUM), zero()).alias("clawed_back"),
        F.coalesce(money_sum("fine_amount"), zero()).alias("fined"),
        F.count_distinct(F.when(amt > 0, F.col("dt"))).alias("earning_days"),
    )
    return out.select(
        "user_id", "month", "lines", "earned", "clawed_back", "fined",
        (F.col("earned") + F.col("clawed_back") - F.col("fined")).cast(MONEY_SUM).alias("net"),
        "earning_days")


MONTHLY_PAYOUT_STATEMENT_SQL = """
WITH r AS (SELECT DISTINCT record_id, user_id, dt, amount FROM revenue_daily WHERE """ + VALID_DT_SQL + """),
p AS (SELECT DISTINCT penalty_id, user_id, dt, amount FROM penalty_daily WHERE """ + VALID_DT_SQL + """),
u AS (SELECT user_id, substr(dt, 1, 6) AS month, dt, record_id, amount AS a, NULL::DECIMAL(18,2) AS f FROM r
      UNION ALL SELECT user_id, substr(dt, 1, 6), dt, NULL, NULL, amount FROM p),
g AS (SELECT user_id, month, COUNT(record_id) AS lines,
             CAST(COALESCE(SUM(CASE WHEN a > 0 THEN a END), 0) AS DECIMAL(38,2)) AS earned,
             CAST(COALESCE(SUM(CASE WHEN a < 0 THEN a END), 0) AS DECIMAL(38,2)) AS clawed_back,
             CAST(COALESCE(SUM(f), 0) AS DECIMAL(38,2)) AS fined,
             COUNT(DISTINCT CASE WHEN a > 0 THEN dt END) AS earning_days
      FROM u GROUP BY user_id, month)
SELECT user_id, month, lines, earned, clawed_back, fined,
       CAST(earned + clawed_back - fined AS DECIMAL(38,2)) AS net, earning_days FROM g
"""


def penalty_reason_counts(penalties: DataFrame) -> DataFrame:
    """Fines per month and stated reason item.

    A reason text is split at ``;``; each item is trimmed of white space at
    both ends (Unicode-aware) and empty items are dropped.  A fine counts
    once per item even if the item repeats in its text.
    """
    fines = distinct_lines(valid_rows(penalties).where(F.col("reason").isNotNull()),
                           "penalty_id", "dt", "amount", "reason")
    items = fines.select(
        "penalty_id", "amount", days.month_of().alias("month"),
        F.explode(F.split(F.col("reason"), ";")).alias("item"))
    trimmed = items.withColumn("reason", F.regexp_replace("item", r"(?U)^\s+|\s+$", "")) \
        .where(F.length("reason") > 0).select("month", "reason", "penalty_id", "amount").distinct()
    return trimmed.groupBy("month", "reason").agg(
        F.count_distinct("penalty_id").alias("fines"),
        F.coalesce(money_sum("amount"), zero()).alias("amount"))


def payout_by_channel_monthly(revenue: DataFrame) -> DataFrame:
    """Per month and content channel: lines, earning accounts, earnings,
    clawbacks, the net payout and the channel's share of the month's payout.

    Each settlement line counts once; a NULL channel is its own group.  The
    month total is a window over the (month, channel) aggregate, which has
    one row per channel.
    """
    lines = distinct_lines(valid_rows(revenue), "record_id", "user_id", "dt", "amount", "mp_channel_id_desc")
    amt = F.col("amount")
    per = lines.groupBy(days.month_of().alias("month"), "mp_channel_id_desc").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("user_id").alias("accounts"),
        F.coalesce(F.sum(F.when(amt > 0, amt)).cast(MONEY_SUM), zero()).alias("earned"),
        F.coalesce(F.sum(F.when(amt < 0, amt)).cast(MONEY_SUM), zero()).alias("clawed_back"))
    payout = (F.col("earned") + F.col("clawed_back")).cast(MONEY_SUM)
    month_total = F.sum(payout).over(Window.partitionBy("month"))
    return per.select("month", "mp_channel_id_desc", "lines", "accounts", "earned", "clawed_back",
                      payout.alias("payout"), M.ratio(payout, month_total).alias("payout_share"))


PAYOUT_BY_CHANNEL_MONTHLY_SQL = """
WITH l AS (SELECT DISTINCT record_id, user_id, dt, mp_channel_id_desc, amount FROM revenue_daily WHERE """ + VALID_DT_SQL + """),
p AS (SELECT substr(dt, 1, 6) AS month, mp_channel_id_desc, COUNT(*) AS lines, COUNT(DISTINCT user_id) AS accounts,
             CAST(COALESCE(SUM(CASE WHEN amount > 0 THEN amount END), 0) AS DECIMAL(38,2)) AS earned,
             CAST(COALESCE(SUM(CASE WHEN amount < 0 THEN amount END), 0) AS DECIMAL(38,2)) AS clawed_back
      FROM l GROUP BY 1, 2)
SELECT month, mp_channel_id_desc, lines, accounts, earned, clawed_back,
       CAST(earned + clawed_back AS DECIMAL(38,2)) AS payout,
       CAST(earned + clawed_back AS DOUBLE) / NULLIF(CAST(SUM(earned + clawed_back) OVER (PARTITION BY month) AS DOUBLE), 0) AS payout_share
FROM p
"""


PENALTY_REASON_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT penalty_id, dt, amount, reason FROM penalty_daily
           WHERE """ + VALID_DT_SQL + """ AND reason IS NOT NULL),
s AS (SELECT substr(dt, 1, 6) AS month, penalty_id, amount, unnest(string_split(reason, ';')) AS item FROM p),
i AS (SELECT DISTINCT month, penalty_id, amount,
             regexp_replace(item, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g') AS reason FROM s)
SELECT month, reason, COUNT(DISTINCT penalty_id) AS fines,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS amount
FROM i WHERE length(reason) > 0 GROUP BY month, reason
"""


def fine_recidivism_monthly(penalties: DataFrame) -> DataFrame:
    """Per month: accounts fined, how many of them were also fined the month
    before, their share, and how much more (or less) those repeat accounts
    were fined than in the previous month.  Each fine counts once."""
    fines = distinct_lines(valid_rows(penalties), "penalty_id", "user_id", "dt", "amount").groupBy(
        "user_id", days.month_of().alias("month")).agg(F.coalesce(money_sum("amount"), zero()).alias("fined"))
    prev_month = F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("01")), "yyyyMMdd"), 1), "yyyyMM")
    earlier = fines.select("user_id", prev_month.alias("month"), F.col("fined").alias("prev_fined"))
    joined = fines.join(earlier, ["user_id", "month"], "left")
    repeat = F.col("prev_fined").isNotNull()
    out = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("fined_accounts"),
        F.count(F.when(repeat, 1)).alias("repeat_accounts"),
        F.coalesce(F.sum(F.when(repeat, F.col("fined") - F.col("prev_fined"))).cast(MONEY_SUM), zero())
        .alias("repeat_fined_change"))
    return out.select("month", "fined_accounts", "repeat_accounts",
                      M.ratio("repeat_accounts", "fined_accounts").alias("repeat_share"), "repeat_fined_change")


FINE_RECIDIVISM_MONTHLY_SQL = """
WITH p AS (SELECT DISTINCT penalty_id, user_id, dt, amount FROM penalty_daily WHERE """ + VALID_DT_SQL + """),
m AS (SELECT user_id, substr(dt, 1, 6) AS month, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(38,2)) AS fined
      FROM p GROUP BY 1, 2),
j AS (SELECT m.*, prev.fined AS prev_fined FROM m LEFT JOIN m prev ON prev.user_id = m.user_id
        AND strftime(CAST(strptime(prev.month || '01', '%Y%m%d') AS DATE) + INTERVAL 1 MONTH, '%Y%m') = m.month)
SELECT month, COUNT(*) AS fined_accounts, COUNT(prev_fined) AS repeat_accounts,
       CAST(COUNT(prev_fined) AS DOUBLE) / COUNT(*) AS repeat_share,
       CAST(COALESCE(SUM(fined - prev_fined), 0) AS DECIMAL(38,2)) AS repeat_fined_change
FROM j GROUP BY month
"""
