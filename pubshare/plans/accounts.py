"""Account histories: audit status intervals and transitions, activity
streaks, tier changes, as-of status, identity clusters and name variants."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubshare import schemas
from pubshare.functions import days
from pubshare.functions import measures as M
from pubshare.operators.graph import connected_components
from pubshare.operators.history import as_of, changes, longest_streaks, runs_of_equal
from pubshare.operators.ranges import distinct_in_ranges, returns
from pubshare.plans.ledger import distinct_lines, money_sum, valid_dt_sql, zero
from pubshare.plans.trends import account_day_amounts, level_on
from pubshare.sources.feeds import valid_rows

VALID = valid_dt_sql()


def day_status(accounts: DataFrame) -> DataFrame:
    """An account's status per valid day: the greatest code among its rows,
    NULL only if all are NULL (so ``3`` wins over ``03`` and `` 3``)."""
    return valid_rows(accounts).groupBy("user_id", "dt").agg(F.max("audit_status").alias("audit_status"))


def account_status_history(accounts: DataFrame) -> DataFrame:
    """Intervals of unchanged audit status per account over its observed days."""
    runs = runs_of_equal(day_status(accounts), "user_id", "dt", "audit_status")
    return runs.select("user_id", "audit_status", F.col("first").alias("valid_from"),
                       F.col("last").alias("valid_to"), F.col("rows").alias("days_observed"))


ACCOUNT_STATUS_HISTORY_SQL = """
WITH s AS (SELECT user_id, dt, MAX(audit_status) AS audit_status FROM account_daily WHERE """ + VALID + """ GROUP BY 1, 2),
m AS (SELECT *, CASE WHEN LAG(dt) OVER w IS NOT NULL AND LAG(audit_status) OVER w IS NOT DISTINCT FROM audit_status
                     THEN 0 ELSE 1 END AS chg FROM s WINDOW w AS (PARTITION BY user_id ORDER BY dt)),
g AS (SELECT *, SUM(chg) OVER (PARTITION BY user_id ORDER BY dt ROWS UNBOUNDED PRECEDING) AS run FROM m)
SELECT user_id, MIN(audit_status) AS audit_status, MIN(dt) AS valid_from, MAX(dt) AS valid_to,
       COUNT(*) AS days_observed
FROM g GROUP BY user_id, run
"""


def audit_transitions_daily(accounts: DataFrame) -> DataFrame:
    """Per day, how many accounts moved from one audit status to another."""
    moved = changes(day_status(accounts), "user_id", "dt", "audit_status")
    return moved.groupBy("dt", F.col("_from").alias("from_status"), F.col("_to").alias("to_status")) \
        .agg(F.count(F.lit(1)).alias("accounts"))


AUDIT_TRANSITIONS_DAILY_SQL = """
WITH s AS (SELECT user_id, dt, MAX(audit_status) AS audit_status FROM account_daily WHERE """ + VALID + """ GROUP BY 1, 2),
m AS (SELECT user_id, dt, LAG(dt) OVER w AS prev_dt, LAG(audit_status) OVER w AS from_status,
             audit_status AS to_status FROM s WINDOW w AS (PARTITION BY user_id ORDER BY dt))
SELECT dt, from_status, to_status, COUNT(*) AS accounts FROM m
WHERE prev_dt IS NOT NULL AND from_status IS DISTINCT FROM to_status GROUP BY 1, 2, 3
"""


def status_change_events(accounts: DataFrame) -> DataFrame:
    """Every status change per account: (user_id, dt, from_status, to_status)."""
    moved = changes(day_status(accounts), "user_id", "dt", "audit_status")
    return moved.select("user_id", "dt", F.col("_from").alias("from_status"),
                        F.col("_to").alias("to_status"))


def active_streaks(accounts: DataFrame) -> DataFrame:
    """Each account's longest run of consecutive active days."""
    active = valid_rows(accounts).where(M.is_active()).select("user_id", "dt").distinct()
    return longest_streaks(active, "user_id")


ACTIVE_STREAKS_SQL = """
WITH a AS (SELECT DISTINCT user_id, dt FROM account_daily WHERE """ + VALID + """ AND user_active_state = 'yes'),
g AS (SELECT user_id, dt, date_diff('day', DATE '1970-01-01', CAST(strptime(dt, '%Y%m%d') AS DATE))
             - ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY dt) AS grp FROM a),
r AS (SELECT user_id, COUNT(*) AS len, MIN(dt) AS start FROM g GROUP BY user_id, grp),
b AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY len DESC, start) AS rk FROM r)
SELECT user_id, CAST(len AS INTEGER) AS longest_streak, start AS streak_start FROM b WHERE rk = 1
"""


def level_migration_weekly(accounts: DataFrame, run_day: str) -> DataFrame:
    """Accounts whose tier on the run day differs from a week earlier."""
    before = level_on(accounts, days.shift_day(run_day, -7)).withColumnRenamed("level", "level_before")
    after = level_on(accounts, run_day).withColumnRenamed("level", "level_after")
    both = before.join(after, "user_id")
    return both.where(F.col("level_before") != F.col("level_after")) \
        .select("user_id", "level_before", "level_after")


LEVEL_MIGRATION_WEEKLY_SQL = """
WITH b AS (SELECT user_id, MAX(level) AS l FROM account_daily WHERE dt = '{d_7}' GROUP BY 1 HAVING MAX(level) IS NOT NULL),
a AS (SELECT user_id, MAX(level) AS l FROM account_daily WHERE dt = '{d}' GROUP BY 1 HAVING MAX(level) IS NOT NULL)
SELECT b.user_id, b.l AS level_before, a.l AS level_after FROM b JOIN a ON a.user_id = b.user_id WHERE a.l <> b.l
"""


def revenue_with_status_asof(revenue: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account-day revenue with the audit status last known on or before that day."""
    facts = account_day_amounts(revenue).select("user_id", "dt", F.col("amount").cast("decimal(38,2)").alias("amount"))
    return as_of(facts, day_status(accounts), "user_id", "dt", ["audit_status"], "status_dt")


REVENUE_WITH_STATUS_ASOF_SQL = """
WITH f AS (SELECT user_id, dt, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount FROM revenue_daily WHERE """ + VALID + """ GROUP BY 1, 2),
s AS (SELECT user_id, dt, MAX(audit_status) AS audit_status FROM account_daily WHERE """ + VALID + """ GROUP BY 1, 2),
m AS (SELECT f.user_id, f.dt, f.amount, MAX(s.dt) AS status_dt FROM f LEFT JOIN s ON s.user_id = f.user_id AND s.dt <= f.dt
      GROUP BY f.user_id, f.dt, f.amount)
SELECT m.user_id, m.dt, m.amount, m.status_dt, s.audit_status
FROM m LEFT JOIN s ON s.user_id = m.user_id AND s.dt = m.status_dt
"""


# ---------------------------------------------------------------- identity clusters


def identity_links(revenue: DataFrame, accounts: DataFrame) -> DataFrame:
    """(identity, member) pairs: a shared passport or a shared self-registered mobile."""
    passports = revenue.where(F.col("passport").isNotNull()).select(
        F.concat(F.lit("p:"), F.col("passport")).alias("identity"), F.col("user_id").alias("member"))
    mobiles = accounts.where(F.length("mobile") > 5).select(
        F.concat(F.lit("m:"), F.col("mobile")).alias("identity"), F.col("user_id").alias("member"))
    return passports.unionByName(mobiles).distinct()


def account_identity_clusters(revenue: DataFrame, accounts: DataFrame) -> DataFrame:
    """Accounts in identity clusters of two or more, with cluster id and size."""
    labels = connected_components(identity_links(revenue, accounts))
    sized = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = labels.join(sized, "component").where(F.col("cluster_size") >= 2)
    return out.select(F.col("member").alias("user_id"), F.col("component").alias("cluster_id"),
                      "cluster_size")


def shared_identity_revenue(revenue: DataFrame, accounts: DataFrame, penalties: DataFrame,
                            applications: DataFrame) -> DataFrame:
    """Earnings, fines and punished accounts of each multi-account cluster, all days."""
    clusters = account_identity_clusters(revenue, accounts)
    earned = distinct_lines(revenue, "record_id", "user_id", "amount").groupBy("user_id").agg(F.sum("amount").alias("earned"))
    fined = distinct_lines(penalties, "penalty_id", "user_id", "amount").groupBy("user_id").agg(F.sum("amount").alias("fined"))
    punished = applications.where(F.col("if_punish") == 1).select("user_id").distinct() \
        .withColumn("punished", F.lit(1))
    per = clusters.join(earned, "user_id", "left").join(fined, "user_id", "left") \
        .join(punished, "user_id", "left")
    return per.groupBy("cluster_id").agg(
        F.first("cluster_size").alias("accounts"),
        F.coalesce(money_sum("earned"), zero()).alias("earned"),
        F.coalesce(money_sum("fined"), zero()).alias("fined"),
        F.count("punished").alias("punished_accounts"))


# ---------------------------------------------------------------- identities and names


def passport_attribute_conflicts(revenue: DataFrame) -> DataFrame:
    """Passports showing more than one account or attribute set on a day."""
    combos = valid_rows(revenue).where(F.col("passport").isNotNull()).select(
        "dt", "passport", "user_id", "user_name", "level", "mp_channel_id_desc", "home_page").distinct()
    per = combos.groupBy("dt", "passport").agg(
        F.count(F.lit(1)).alias("combos"), F.count_distinct("user_id").alias("accounts"))
    return per.where(F.col("combos") > 1)


PASSPORT_ATTRIBUTE_CONFLICTS_SQL = """
WITH c AS (SELECT DISTINCT dt, passport, user_id, user_name, level, mp_channel_id_desc, home_page
           FROM revenue_daily WHERE """ + VALID + """ AND passport IS NOT NULL)
SELECT dt, passport, COUNT(*) AS combos, COUNT(DISTINCT user_id) AS accounts FROM c
GROUP BY dt, passport HAVING COUNT(*) > 1
"""


@F.pandas_udf(T.StringType())
def normal_name(names: pd.Series) -> pd.Series:
    """NFKC compatibility form with white space removed at both ends."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).strip())


def account_name_variants(revenue: DataFrame) -> DataFrame:
    """Accounts with several display names, and how many remain once normalised.

    Names are first reduced to distinct (account, name) with row counts, so
    the normalisation runs once per distinct name, in Arrow batches.
    """
    names = revenue.where(F.col("user_name").isNotNull()).groupBy("user_id", "user_name") \
        .agg(F.count(F.lit(1)).alias("n"))
    normal = names.withColumn("normal", normal_name("user_name"))
    per_normal = normal.groupBy("user_id", "normal").agg(F.sum("n").alias("rows"))
    best = per_normal.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("normal_names"),
        F.max(F.struct(F.col("rows"), F.lit(0).alias("_"))).alias("_top_rows"))
    raw = names.groupBy("user_id").agg(F.count(F.lit(1)).alias("raw_names"))
    top = per_normal.join(best.select("user_id", F.col("_top_rows.rows").alias("top_rows")), "user_id") \
        .where(F.col("rows") == F.col("top_rows")).groupBy("user_id").agg(F.min("normal").alias("normal_name"))
    out = raw.where(F.col("raw_names") >= 2).join(best.select("user_id", "normal_names"), "user_id") \
        .join(top, "user_id")
    return out.select("user_id", "raw_names", "normal_names", "normal_name")


def active_account_days(accounts: DataFrame) -> DataFrame:
    """``dt, user_id, approved``: each account once on each valid day it was active."""
    return valid_rows(accounts).where(M.is_active()).groupBy("dt", "user_id").agg(
        F.max(F.coalesce(M.status_is(M.APPROVED), F.lit(False))).alias("approved"))


def active_accounts_in_ranges(active_days: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct active, and active approved, accounts of each range of days."""
    groups = {"active_accounts": F.lit(True), "approved_active_accounts": F.col("approved")}
    return distinct_in_ranges(returns(active_days, "user_id", groups), ranges, list(groups))


ACTIVE_ACCOUNTS_BY_RANGE_SQL = """
WITH a AS (SELECT *, CAST(strptime(dt, '%Y%m%d') AS DATE) AS d FROM account_daily WHERE """ + VALID + """),
r AS (SELECT DISTINCT unnest([d, d - 7, date_trunc('month', d)]) AS f, d AS t FROM a)
SELECT strftime(f, '%Y%m%d') AS from_dt, strftime(t, '%Y%m%d') AS to_dt, COUNT(DISTINCT user_id) AS active_accounts,
       COUNT(DISTINCT CASE WHEN audit_status = '3' THEN user_id END) AS approved_active_accounts
FROM r LEFT JOIN a ON a.d BETWEEN r.f AND r.t AND user_active_state = 'yes' GROUP BY f, t
"""


def audit_time_to_approval(applications: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per month of first application: applicants, how many reached approved
    status, the approval rate, and the mean and longest wait in days.

    An account's first application is its earliest valid day with
    ``if_apply = 1``; its approval is the earliest day on or after that whose
    day status is exactly ``3``.
    """
    applied = valid_rows(applications).where(F.col("if_apply") == 1).groupBy("user_id") \
        .agg(F.min("dt").alias("applied_dt"))
    approved_days = day_status(accounts).where(M.status_is(M.APPROVED)).select("user_id", F.col("dt").alias("ok_dt"))
    first_ok = applied.join(approved_days, "user_id", "left") \
        .where(F.col("ok_dt").isNull() | (F.col("ok_dt") >= F.col("applied_dt"))) \
        .groupBy("user_id", "applied_dt").agg(F.min("ok_dt").alias("approved_dt"))
    never = applied.join(first_ok.select("user_id"), "user_id", "left_anti") \
        .select("user_id", "applied_dt", F.lit(None).cast("string").alias("approved_dt"))
    per = first_ok.unionByName(never)
    wait = F.datediff(days.day_date("approved_dt"), days.day_date("applied_dt"))
    out = per.groupBy(days.month_of("applied_dt").alias("month")).agg(
        F.count(F.lit(1)).alias("applicants"),
        F.count("approved_dt").alias("approved"),
        F.avg(wait).alias("avg_days_to_approval"),
        F.max(wait).alias("max_days_to_approval"))
    return out.select("month", "applicants", "approved", M.ratio("approved", "applicants").alias("approval_rate"),
                      "avg_days_to_approval", "max_days_to_approval")


AUDIT_TIME_TO_APPROVAL_SQL = """
WITH a AS (SELECT user_id, MIN(dt) AS applied_dt FROM application_daily WHERE """ + VALID + """ AND if_apply = 1 GROUP BY 1),
s AS (SELECT user_id, dt, MAX(audit_status) AS st FROM account_daily WHERE """ + VALID + """ GROUP BY 1, 2),
f AS (SELECT a.user_id, a.applied_dt, MIN(s.dt) AS approved_dt FROM a LEFT JOIN s
        ON s.user_id = a.user_id AND s.st = '3' AND s.dt >= a.applied_dt GROUP BY 1, 2),
w AS (SELECT *, date_diff('day', CAST(strptime(applied_dt, '%Y%m%d') AS DATE),
                          CAST(strptime(approved_dt, '%Y%m%d') AS DATE)) AS wait FROM f)
SELECT substr(applied_dt, 1, 6) AS month, COUNT(*) AS applicants, COUNT(approved_dt) AS approved,
       CAST(COUNT(approved_dt) AS DOUBLE) / COUNT(*) AS approval_rate,
       AVG(wait) AS avg_days_to_approval, CAST(MAX(wait) AS INTEGER) AS max_days_to_approval
FROM w GROUP BY 1
"""


ACCOUNT_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT 'p:' || passport AS identity, user_id AS member FROM revenue_daily WHERE passport IS NOT NULL
  UNION SELECT DISTINCT 'm:' || mobile, user_id FROM account_daily WHERE length(mobile) > 5),
star AS (SELECT identity, MIN(member) AS hub FROM links GROUP BY identity),
edges AS (SELECT l.member AS x, s.hub AS y FROM links l JOIN star s ON l.identity = s.identity
          UNION SELECT s.hub, l.member FROM links l JOIN star s ON l.identity = s.identity),
walk(x, y) AS (SELECT x, y FROM edges UNION SELECT w.x, e.y FROM walk w JOIN edges e ON w.y = e.x),
comp AS (SELECT x AS user_id, LEAST(x, MIN(y)) AS cluster_id FROM walk GROUP BY x),
sized AS (SELECT user_id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp)
SELECT * FROM sized WHERE cluster_size >= 2
"""

SHARED_IDENTITY_REVENUE_SQL = """
WITH c AS ({clusters}),
e AS (SELECT user_id, SUM(amount) AS earned FROM (SELECT DISTINCT record_id, user_id, amount FROM revenue_daily) GROUP BY 1),
f AS (SELECT user_id, SUM(amount) AS fined FROM (SELECT DISTINCT penalty_id, user_id, amount FROM penalty_daily) GROUP BY 1),
p AS (SELECT DISTINCT user_id FROM application_daily WHERE if_punish = 1)
SELECT c.cluster_id, MIN(c.cluster_size) AS accounts,
       CAST(COALESCE(SUM(e.earned), 0) AS DECIMAL(38,2)) AS earned,
       CAST(COALESCE(SUM(f.fined), 0) AS DECIMAL(38,2)) AS fined,
       COUNT(p.user_id) AS punished_accounts
FROM c LEFT JOIN e ON e.user_id = c.user_id LEFT JOIN f ON f.user_id = c.user_id
LEFT JOIN p ON p.user_id = c.user_id
GROUP BY c.cluster_id
"""


# ---------------------------------------------------------------- account directory


#: Columns of the directory with the feed that names them.
PROFILE = {"user_name": "revenue_daily", "passport": "revenue_daily", "mp_channel_id_desc": "revenue_daily",
           "home_page": "revenue_daily", "level": "account_daily", "mobile": "account_daily"}


def account_directory(feeds: dict[str, DataFrame], run_day: str) -> DataFrame:
    """One record per account from what the feeds last said about it up to the run day.

    Each profile column takes its last known value: of the latest day, then the latest
    landing, then the greatest.  The audit status is that of the account's latest day,
    known or not.  All feeds go through one aggregate, which is reduced before its shuffle.
    """
    types = {f.name: f.dataType for name in set(PROFILE.values()) for f in feeds[name].schema}

    def rows(name: str) -> DataFrame:
        df = valid_rows(feeds[name].where(F.col("dt") <= run_day))
        said = (F.when(F.col(c).isNotNull(), F.struct("dt", "ingest_ts", c)) if source == name else F.lit(None).cast(
            T.StructType([T.StructField(k, t) for k, t in (("dt", T.StringType()), ("ingest_ts", T.TimestampNTZType()), (c, types[c]))])
        ) for c, source in PROFILE.items())
        status = F.struct("dt", "audit_status") if name == "account_daily" else F.lit(None).cast("struct<dt:string,audit_status:string>")
        return df.select("user_id", "dt", status.alias("audit_status"), *(s.alias(c) for s, c in zip(said, PROFILE, strict=True)))

    # The greatest struct is the latest; NULL orders below every value.
    last = {c: F.max(c)[c].alias(c) for c in (*PROFILE, "audit_status")}
    return reduce(DataFrame.unionByName, map(rows, feeds)).groupBy("user_id").agg(
        *last.values(), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))


def account_directory_sql() -> str:
    def last(column: str) -> str:
        return (f"first({column} ORDER BY dt DESC, ingest_ts DESC NULLS LAST, {column} DESC) "
                f"FILTER (WHERE {column} IS NOT NULL) AS {column}")

    known = f"WHERE {VALID} AND dt <= '{{d}}'"
    seen = " UNION ALL ".join(f"SELECT user_id, dt FROM {name} {known}" for name in schemas.FEEDS)
    profiles = " ".join(
        f"LEFT JOIN (SELECT user_id, {', '.join(last(c) for c, source in PROFILE.items() if source == name)} "
        f"FROM {name} {known} GROUP BY user_id) {name} USING (user_id)" for name in ("revenue_daily", "account_daily"))
    return (f"WITH seen AS (SELECT user_id, MIN(dt) AS first_dt, MAX(dt) AS last_dt FROM ({seen}) GROUP BY user_id), "
            f"status AS (SELECT user_id, first(audit_status ORDER BY dt DESC, audit_status DESC NULLS LAST) AS audit_status "
            f"FROM account_daily {known} GROUP BY user_id) "
            f"SELECT user_id, {', '.join(PROFILE)}, audit_status, first_dt, last_dt FROM seen {profiles} LEFT JOIN status USING (user_id)")
