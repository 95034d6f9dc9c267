"""Reading the daily feeds.

A feed is read with its declared schema, never with inference.  Reports
filter on ``dt`` with literal day keys, so a scan of a day-partitioned table
only lists the partitions it needs; on an unpartitioned file the same
predicate is pushed to the Parquet reader as a row-group filter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pubshare import schemas
from pubshare.functions import days


def feed_path(tables_dir: str, name: str) -> str:
    """Location of a table under a folder holding ``<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def check_schema(spark: SparkSession, path: str, expected) -> None:
    """Fail when the file's own schema differs from the declared one.

    Only the file footer is read, on the driver.
    """
    found = spark.read.parquet(path).schema
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        raise ValueError(f"schema of {path} differs from the declared one: {got} != {want}")


class Feeds:
    """The tables of one installation, read lazily with declared schemas.

    ``tables_dir`` holds ``<name>.parquet`` for each table: a single file or
    a folder, flat or partitioned by ``dt`` (``dt=<day>/`` sub-folders).
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return feed_path(self.tables_dir, name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.schema(schemas.TABLES[name]).parquet(self.path(name))
        return self._cache[name]

    @property
    def revenue(self) -> DataFrame:
        return self.table("revenue_daily")

    @property
    def applications(self) -> DataFrame:
        return self.table("application_daily")

    @property
    def penalties(self) -> DataFrame:
        return self.table("penalty_daily")

    @property
    def content(self) -> DataFrame:
        return self.table("content_daily")

    @property
    def accounts(self) -> DataFrame:
        return self.table("account_daily")

    @property
    def eligible(self) -> DataFrame:
        return self.table("eligible_daily")

    @property
    def calendar(self) -> DataFrame:
        return self.table("workday_calendar")


class LandedFeeds(Feeds):
    """Feeds landed by the ingest job: ``<root>/<name>/dt=<day>/`` folders.

    Every ``dt`` filter of a report becomes a partition filter here, so a
    report reads only the day folders of its window.  ``calendar_dir`` holds
    ``workday_calendar.parquet``.
    """

    def __init__(self, spark: SparkSession, landed_root: str, calendar_dir: str):
        super().__init__(spark, landed_root)
        self.calendar_dir = calendar_dir

    def path(self, name: str) -> str:
        if name == "workday_calendar":
            return feed_path(self.calendar_dir, name)
        return os.path.join(self.tables_dir, name)


def scan_day(df: DataFrame, day: str) -> DataFrame:
    """Rows of one day."""
    return df.where(days.on_day(day))


def scan_days(df: DataFrame, day_keys: list[str]) -> DataFrame:
    """Rows of an explicit list of days (a window)."""
    return df.where(days.in_days(day_keys))


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows whose day key is eight digits forming a real date."""
    return df.where(days.is_valid_day("dt"))
