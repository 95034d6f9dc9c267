"""Declared schemas of the daily feeds and of the stored reports.

Feeds are read with these schemas and never with inference, so a file whose
layout drifted fails loudly instead of silently changing a report.  Every
feed carries the day key ``dt`` (``yyyyMMdd`` text) and the landing time
``ingest_ts``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _fields(*spec: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


REVENUE_DAILY = _fields(
    ("record_id", T.LongType()),
    ("dt", T.StringType()),
    ("user_id", T.LongType()),
    ("user_name", T.StringType()),
    ("passport", T.StringType()),
    ("level", T.IntegerType()),
    ("mp_channel_id_desc", T.StringType()),
    ("home_page", T.StringType()),
    ("fc_level", T.StringType()),
    ("amount", MONEY),
    ("pv", T.LongType()),
    ("pc_pv", T.LongType()),
    ("wap_pv", T.LongType()),
    ("app_pv", T.LongType()),
    ("ingest_ts", T.TimestampNTZType()),
)

APPLICATION_DAILY = _fields(
    ("user_id", T.LongType()),
    ("dt", T.StringType()),
    ("if_apply", T.IntegerType()),
    ("if_noaudit", T.IntegerType()),
    ("if_access", T.IntegerType()),
    ("if_quit", T.IntegerType()),
    ("if_punish", T.IntegerType()),
    ("ingest_ts", T.TimestampNTZType()),
)

PENALTY_DAILY = _fields(
    ("penalty_id", T.LongType()),
    ("dt", T.StringType()),
    ("user_id", T.LongType()),
    ("amount", MONEY),
    ("reason", T.StringType()),
    ("ingest_ts", T.TimestampNTZType()),
)

CONTENT_DAILY = _fields(
    ("user_id", T.LongType()),
    ("dt", T.StringType()),
    ("user_active_state", T.StringType()),
    ("audit_status", T.StringType()),
    ("level", T.IntegerType()),
    ("fc_level", T.StringType()),
    ("pv", T.LongType()),
    ("published_paper_num", T.LongType()),
    ("ingest_ts", T.TimestampNTZType()),
)

ACCOUNT_DAILY = _fields(
    ("user_id", T.LongType()),
    ("dt", T.StringType()),
    ("audit_status", T.StringType()),
    ("user_active_state", T.StringType()),
    ("level", T.IntegerType()),
    ("mobile", T.StringType()),
    ("published_paper_num", T.LongType()),
    ("ingest_ts", T.TimestampNTZType()),
)

ELIGIBLE_DAILY = _fields(
    ("user_id", T.LongType()),
    ("dt", T.StringType()),
    ("level", T.IntegerType()),
    ("audit_status", T.StringType()),
    ("fc_level", T.StringType()),
    ("published_paper_num", T.LongType()),
    ("pv", T.LongType()),
    ("ingest_ts", T.TimestampNTZType()),
)

WORKDAY_CALENDAR = _fields(
    ("dt", T.StringType()),
    ("is_workday", T.BooleanType()),
    ("note", T.StringType()),
)

#: The six daily feeds, in the order reports and profiles list them.
FEEDS: dict[str, T.StructType] = {
    "revenue_daily": REVENUE_DAILY,
    "application_daily": APPLICATION_DAILY,
    "penalty_daily": PENALTY_DAILY,
    "content_daily": CONTENT_DAILY,
    "account_daily": ACCOUNT_DAILY,
    "eligible_daily": ELIGIBLE_DAILY,
}

#: Every table a run reads: the feeds plus the workday calendar.
TABLES: dict[str, T.StructType] = {**FEEDS, "workday_calendar": WORKDAY_CALENDAR}


def _commented(name: str, dtype: T.DataType, comment: str) -> T.StructField:
    return T.StructField(name, dtype, True, {"comment": comment})


#: Month-to-date cohort coverage, one partition per run day (without ``dt``).
COVERAGE_REPORT = T.StructType(
    [
        _commented("audit_status", T.StringType(), "audit cohort; 头部 for head accounts without status"),
        _commented("total_user_num", T.LongType(), "distinct accounts of the cohort this month"),
        _commented("ad_active_num", T.DoubleType(), "active account-days per elapsed day"),
        _commented("average_pv", T.DoubleType(), "page views per elapsed day"),
        _commented("average_a_pv", T.DoubleType(), "grade a page views per elapsed day"),
        _commented("average_b_pv", T.DoubleType(), "grade b page views per elapsed day"),
        _commented("average_c_pv", T.DoubleType(), "grade c page views per elapsed day"),
        _commented("average_d_pv", T.DoubleType(), "grade d page views per elapsed day"),
        _commented("average_paper_num", T.DoubleType(), "articles per elapsed day"),
        _commented("average_a_paper_num", T.DoubleType(), "grade a articles per elapsed day"),
        _commented("average_b_paper_num", T.DoubleType(), "grade b articles per elapsed day"),
        _commented("average_c_paper_num", T.DoubleType(), "grade c articles per elapsed day"),
        _commented("average_d_paper_num", T.DoubleType(), "grade d articles per elapsed day"),
    ]
)

#: Weekly publishing comparison, one partition per run day (without ``dt``).
PUBLISHING_REPORT = T.StructType(
    [
        _commented("dapan_paper_num", T.LongType(), "articles of the whole platform"),
        _commented("self_dapan_paper_num", T.LongType(), "articles of self-registered accounts"),
        _commented("self_head_paper_num", T.LongType(), "articles of self-registered head accounts"),
        _commented("average_dapan_paper_num", T.FloatType(), "articles per platform account"),
        _commented("average_self_dapan_paper_num", T.FloatType(), "articles per self-registered account"),
        _commented("average_self_head_paper_num", T.FloatType(), "articles per self-registered head account"),
        _commented("average_qualified_paper_num", T.FloatType(), "articles per eligible account"),
        _commented("average_pass_paper_num", T.FloatType(), "articles per approved account"),
        _commented("average_illegal_drop_paper_num", T.FloatType(), "articles per account removed for a violation"),
        _commented("average_non_qualified_paper_num", T.FloatType(), "articles per account not eligible"),
    ]
)

#: Accounts active on a day, one partition per day (without ``dt``).
ACTIVE_ACCOUNTS = T.StructType(
    [
        _commented("user_id", T.LongType(), "account with an active record that day"),
        _commented("approved", T.BooleanType(), "whether such a record shows it approved"),
    ]
)
