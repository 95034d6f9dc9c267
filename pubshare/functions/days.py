"""Day keys: validation, shifting, windows and the workday split.

A day key is ``yyyyMMdd`` text.  Run days are validated in Python before any
Spark job starts; windows are turned into literal day lists so that the
``dt`` predicate folds to constants and prunes partitions.  Day keys held in
data are checked with native expressions (no Python UDF), which keeps the
filter inside generated code.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAY_KEY = re.compile(r"[0-9]{8}")
DAY_FORMAT = "yyyyMMdd"


def validate_day(day: str) -> str:
    """Return ``day`` if it is eight digits forming a real calendar date."""
    if not isinstance(day, str) or not _DAY_KEY.fullmatch(day):
        raise ValueError(f"run day must be yyyyMMdd digits, got {day!r}")
    try:
        _dt.datetime.strptime(day, "%Y%m%d")
    except ValueError as exc:
        raise ValueError(f"run day {day!r} is not a calendar date") from exc
    return day


def to_date(day: str) -> _dt.date:
    return _dt.datetime.strptime(validate_day(day), "%Y%m%d").date()


def from_date(value: _dt.date) -> str:
    return value.strftime("%Y%m%d")


def shift_day(day: str, days: int) -> str:
    """Shift a day key by whole calendar days (negative goes back)."""
    return from_date(to_date(day) + _dt.timedelta(days=days))


def day_range(first: str, last: str) -> list[str]:
    """Every calendar day key from ``first`` to ``last`` inclusive."""
    lo, hi = to_date(first), to_date(last)
    if hi < lo:
        raise ValueError(f"range end {last} is before its start {first}")
    return [from_date(lo + _dt.timedelta(days=i)) for i in range((hi - lo).days + 1)]


def trailing_days(day: str, days_back: int) -> list[str]:
    """The window ``day - days_back`` .. ``day``; ``days_back=7`` spans 8 days."""
    return day_range(shift_day(day, -days_back), day)


def month_start(day: str) -> str:
    """First day of the month of ``day``."""
    return validate_day(day)[:6] + "01"


def day_of_month(day: str) -> int:
    """Elapsed days of the month up to and including ``day``."""
    return to_date(day).day


def month_to_date(day: str) -> list[str]:
    return day_range(month_start(day), day)


# ---------------------------------------------------------------- columns


def is_valid_day(col: Column | str = "dt") -> Column:
    """True when the key is eight digits forming a real date.

    Parsing and re-formatting rejects keys such as ``20240230`` or
    ``2024131`` that a lenient parser could accept; the result is never NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_date(c, DAY_FORMAT)
    return F.coalesce(
        c.rlike("^[0-9]{8}$") & (F.date_format(parsed, DAY_FORMAT) == c),
        F.lit(False),
    )


def day_date(col: Column | str = "dt") -> Column:
    """The date of a day key, NULL for a malformed key."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_valid_day(c), F.try_to_date(c, DAY_FORMAT))


def month_of(col: Column | str = "dt") -> Column:
    """``yyyyMM`` month of a day key."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, 6)


def in_days(days: list[str], col: str = "dt") -> Column:
    """Exact membership in a list of validated day keys (prunes partitions)."""
    return F.col(col).isin([validate_day(d) for d in days])


def on_day(day: str, col: str = "dt") -> Column:
    return F.col(col) == F.lit(validate_day(day))


def workday_flag(df: DataFrame, calendar: DataFrame | None, days: list[str]) -> DataFrame:
    """Add ``is_workday`` for each row's ``dt``.

    The calendar decides where it has the day; otherwise Monday to Friday are
    workdays.  The calendar is cut down to the window's days before it is
    joined, and holds at most one row per day, so the broadcast side is
    bounded by the window length.
    """
    weekday_rule = F.dayofweek(F.to_date(F.col("dt"), DAY_FORMAT)).between(2, 6)
    if calendar is None:
        return df.withColumn("is_workday", weekday_rule)
    cal = (
        calendar.where(in_days(days))
        .select(F.col("dt").alias("_cal_dt"), F.col("is_workday").alias("_cal_workday"))
    )
    joined = df.join(F.broadcast(cal), F.col("dt") == F.col("_cal_dt"), "left")
    return joined.withColumn(
        "is_workday", F.coalesce(F.col("_cal_workday"), weekday_rule)
    ).drop("_cal_dt", "_cal_workday")


def quoted(day_keys: list[str]) -> str:
    """Day keys as a quoted SQL list."""
    return ", ".join(f"'{validate_day(d)}'" for d in day_keys)


def bind_days(sql: str, run_day: str, days_back: int = 7, **extra: str) -> str:
    """Fill the day placeholders of a reference query text.

    ``{d}`` is the run day, ``{d_N}`` the day N days earlier (N up to 31),
    ``{window}`` the quoted trailing window, ``{mtd}`` the quoted month to
    date, ``{month_start}`` the month's first day and ``{n}`` its day of
    month.
    """
    values = {"d": validate_day(run_day), "month_start": month_start(run_day),
              "n": str(day_of_month(run_day)),
              "window": quoted(trailing_days(run_day, days_back)),
              "mtd": quoted(month_to_date(run_day))}
    for back in range(1, 32):
        values[f"d_{back}"] = shift_day(run_day, -back)
    values.update(extra)
    return sql.format(**values)
