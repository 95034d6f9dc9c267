"""Small hand-made feed tables for edge tests.

The rows are made up for the tests: a handful of accounts on a few days
around the run day, with thresholds hit exactly, NULLs, negative amounts
and days without data.
"""

from __future__ import annotations

import datetime as dt
import decimal
import os

from pyspark.sql import SparkSession

from pubshare import schemas

D = "20240122"


def _ts(day: str, hour: int = 2) -> dt.datetime:
    return dt.datetime.strptime(day, "%Y%m%d") + dt.timedelta(days=1, hours=hour)


def money(x) -> decimal.Decimal | None:
    return None if x is None else decimal.Decimal(str(x)).quantize(decimal.Decimal("0.01"))


def revenue_rows():
    """Account 1 earns exactly 300 on D and 50 the day before; account 2 just
    under the threshold; account 4 has a clawback; account 5 a negative day."""
    spec = [
        (1, "20240122", "a", 200.00, 10, 5, 3, 2), (1, "20240122", "b", 100.00, 10, 5, 1, 4),
        (2, "20240122", None, 299.99, 0, 0, 0, 0), (3, "20240122", "c", 400.00, 0, 0, 0, 0),
        (4, "20240122", "d", -100.00, 0, 0, 0, 0), (1, "20240121", "a", 50.00, 0, 0, 0, 0),
        (2, "20240121", "a", 50.00, 0, 0, 0, 0), (5, "20240120", "a", -5.00, 0, 0, 0, 0),
        (5, "20240115", "a", 10.00, 0, 0, 0, 0), (5, "20240114", "a", 10.00, 0, 0, 0, 0),
    ]
    rows = []
    for i, (user, day, grade, amount, pv, pc, wap, app) in enumerate(spec):
        rows.append((i + 1, day, user, f"name{user}", f"u{user}@example.com", 1, "news",
                     f"https://example.com/u/{user}", grade, money(amount), pv, pc, wap, app, _ts(day)))
    return rows


def account_rows():
    spec = [
        (1, "20240122", "3", "yes", 1, "55500000001", 2), (1, "20240122", "3", "yes", 1, "55500000001", 1),
        (1, "20240121", "3", "no", 1, "55500000001", 4), (2, "20240122", "3", "no", 3, "00000", 0),
        (3, "20240122", None, "yes", 2, None, 5), (4, "20240122", None, "yes", 4, "55500000004", 6),
        (5, "20240122", "6", "yes", 5, None, 1),
    ]
    return [(u, d, s, a, lv, m, p, _ts(d)) for u, d, s, a, lv, m, p in spec]


def write_tables(spark: SparkSession, folder: str, revenue=None, accounts=None) -> str:
    """Write the six feeds and the calendar as ``<name>.parquet`` files."""
    data = {
        "revenue_daily": revenue if revenue is not None else revenue_rows(),
        "account_daily": accounts if accounts is not None else account_rows(),
        "application_daily": [], "penalty_daily": [],
        "content_daily": [(u, d, a, s, lv, "a", p * 3, p, ts) for u, d, s, a, lv, m, p, ts in account_rows()],
        "eligible_daily": [(u, d, lv, s, "a", p, p * 3, ts) for u, d, s, a, lv, m, p, ts in account_rows()
                           if s is not None],
        "workday_calendar": [(day, True, None) for day in ("20240115", "20240116")],
    }
    for name, rows in data.items():
        path = os.path.join(folder, f"{name}.parquet")
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.mode("overwrite").parquet(path)
    return folder
