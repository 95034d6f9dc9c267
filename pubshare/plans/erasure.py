"""Erasing accounts from the stored day tables, as a privacy request demands.

An erasure goes through steps that are logged as they end: fix the accounts, count what
will go, set aside the rows that stay in each affected day, put them in place of the day.
A day is only replaced from rows that were set aside whole, so a run that stops at any
point loses nothing, and the next run goes on with the same accounts.  Days without these
accounts are never written.

Until a stopped erasure has been completed, its days must not be landed anew: the rows set
aside would replace them.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubshare import schemas
from pubshare.functions import days

STEPS = T.StructType([T.StructField("run", T.IntegerType()), T.StructField("step", T.StringType())])
ERASED_ROWS = "feed string, dt string, erased long, kept long"
#: Up to so many accounts to erase are sent to every task.
KNOWN_TO_TASKS = 2_000_000


class StepLog:
    """The steps that a request's runs have ended.

    Each is one row in a folder of its own: it is committed whole, and feeds that are
    erased side by side don't disturb each other.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        try:
            done = spark.read.schema(STEPS).option("recursiveFileLookup", "true").parquet(path).collect()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in (exc.getCondition() or ""):
                raise
            done = []
        self.done = {(r["run"], r["step"]) for r in done}
        #: The run that was stopped, or else a new one.
        self.run = sum(step == "end" for _, step in self.done)

    def once(self, step: str, work) -> None:
        """Do ``work`` unless an earlier attempt at this run has ended it."""
        if (self.run, step) not in self.done:
            work()
            folder = os.path.join(self.path, f"{self.run}-{step.replace(' ', '-')}")
            self.spark.createDataFrame([(self.run, step)], STEPS).coalesce(1).write.mode("overwrite").parquet(folder)


def withdrawn_accounts(applications: DataFrame) -> DataFrame:
    """Accounts that have withdrawn on any day, malformed day keys included."""
    return applications.where("if_quit = 1").select("user_id")


class StoredFeed:
    """One landed feed: its day partitions and its quarantined rows."""

    def __init__(self, spark: SparkSession, name: str, landed: str, quarantine: str):
        self.spark, self.name, self.landed, self.quarantine = spark, name, landed, quarantine
        self.schema = schemas.FEEDS[name]

    def read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(path).select(*self.schema.names)

    def is_stored(self) -> bool:
        """Whether the feed was landed; its quarantined rows are written last."""
        try:
            return self.read(self.quarantine) is not None
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in (exc.getCondition() or ""):
                raise
            return False

    def rows(self) -> DataFrame:
        return self.read(self.landed).unionByName(self.read(self.quarantine))

    def erase(self, accounts: DataFrame, report: DataFrame, log: StepLog, aside: str) -> None:
        """Replace the days that ``report`` names with their rows of other accounts."""
        mine = report.where(F.col("feed") == self.name)
        affected = mine.where(days.is_valid_day("dt")).collect()
        parts = []
        if affected:
            stored = self.read(self.landed).where(days.in_days([r["dt"] for r in affected]))
            parts.append((stored, "landed", lambda others: self._replace_days(others, [r["dt"] for r in affected if not r["kept"]])))
        if not mine.where(~days.is_valid_day("dt")).isEmpty():
            parts.append((self.read(self.quarantine), "quarantine", self._replace_quarantine))
        for rows, part, replace in parts:
            path = os.path.join(aside, self.name, part)
            others = self.rows_without(rows, accounts)
            log.once(f"{self.name} {part} set aside", lambda: others.write.mode("overwrite").parquet(path))
            log.once(f"{self.name} {part} replaced", lambda: replace(self.read(path)))

    def rows_without(self, rows: DataFrame, accounts: DataFrame) -> DataFrame:
        """The stored ``rows`` of other accounts, with each day's in few partitions.

        Stored files hold a day each.  Unless very many accounts go, every task knows them
        all, and the rows stay in the order of those files without a shuffle.
        """
        few = accounts.count() <= KNOWN_TO_TASKS
        others = rows.join(F.broadcast(accounts) if few else accounts, "user_id", "left_anti").select(*self.schema.names)
        return others if few else others.hint("rebalance", "dt")

    def _replace_days(self, others: DataFrame, emptied: list[str]) -> None:
        (others.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("dt").parquet(self.landed))
        for day in emptied:
            others.drop("dt").limit(0).write.mode("overwrite").parquet(os.path.join(self.landed, f"dt={day}"))

    def _replace_quarantine(self, others: DataFrame) -> None:
        others.write.mode("overwrite").parquet(self.quarantine)


def erased_rows(feeds: list[StoredFeed], accounts: DataFrame) -> DataFrame:
    """Rows to erase and to keep in each feed's days that have some to erase.

    Rows are counted by account first, so that one with very many joins as one row a day.
    """
    rows = reduce(DataFrame.unionByName, (f.rows().select(F.lit(f.name).alias("feed"), "dt", "user_id") for f in feeds))
    counts = rows.groupBy("feed", "dt", "user_id").agg(F.count("*").alias("n"))
    marked = counts.join(accounts.withColumn("gone", F.lit(True)), "user_id", "left")
    gone = F.sum(F.when(F.col("gone"), F.col("n")).otherwise(0))
    return marked.groupBy("feed", "dt").agg(gone.alias("erased"), (F.sum("n") - gone).alias("kept")).where("erased > 0")


def erase_accounts(feeds: list[StoredFeed], folder: str, user_ids: DataFrame | Iterable[int] | None = None) -> DataFrame:
    """Erase accounts (by default those that withdrew) from all ``feeds``; tell what went where.

    ``folder`` belongs to one request and keeps the log, the accounts and the report of
    its runs.  A stopped run is completed first, with the accounts it had.  Repeating a
    finished request also erases its accounts from days landed anew since; if there are none,
    the last report is returned again.
    """
    spark = feeds[0].spark
    log = StepLog(spark, os.path.join(folder, "steps"))

    def kept_in(run: int, name: str) -> str:
        return os.path.join(folder, f"run={run}", name)

    def accounts_of(run: int) -> DataFrame:
        return spark.read.schema("user_id long").parquet(kept_in(run, "accounts"))

    def report_of(run: int, name: str) -> DataFrame:
        return spark.read.schema(ERASED_ROWS).parquet(kept_in(run, name))

    def fix_accounts() -> None:
        if user_ids is None:
            named = withdrawn_accounts(next(f for f in feeds if f.name == "application_daily").rows())
        elif isinstance(user_ids, DataFrame):
            named = user_ids.select("user_id")
        else:
            named = spark.createDataFrame([(u,) for u in user_ids], "user_id long")
        if log.run:
            named = named.union(accounts_of(log.run - 1))
        named.where("user_id IS NOT NULL").distinct().write.mode("overwrite").parquet(kept_in(log.run, "accounts"))

    def count_rows() -> None:
        erased_rows(feeds, accounts_of(log.run)).write.mode("overwrite").parquet(kept_in(log.run, "counted"))

    log.once("accounts fixed", fix_accounts)
    log.once("rows counted", count_rows)
    counted = report_of(log.run, "counted")
    with ThreadPoolExecutor(max_workers=len(feeds)) as pool:
        list(pool.map(lambda f: f.erase(accounts_of(log.run), counted, log, kept_in(log.run, "aside")), feeds))
    told = report_of(log.run - 1, "report") if log.run and counted.isEmpty() else counted
    log.once("end", lambda: told.write.mode("overwrite").parquet(kept_in(log.run, "report")))
    return report_of(log.run, "report")


def erased_withdrawn_accounts_sql() -> str:
    """Rows of accounts that withdrew, by feed and day, and the rows left there."""
    gone = "user_id IN (SELECT user_id FROM application_daily WHERE if_quit = 1)"
    return " UNION ALL ".join(
        f"SELECT '{n}' AS feed, dt, COUNT(CASE WHEN {gone} THEN 1 END) AS erased, "
        f"COUNT(*) - COUNT(CASE WHEN {gone} THEN 1 END) AS kept FROM {n} GROUP BY dt HAVING erased > 0" for n in schemas.FEEDS)
