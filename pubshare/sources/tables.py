"""Stored reports, export and ad hoc SQL.

Reports that later reports read are kept as day-partitioned Parquet tables
declared in the session catalog at an explicit location.  A day is written
with ``INSERT OVERWRITE ... PARTITION (dt = :d)``: only that partition is
replaced, an empty result leaves it empty, and a rerun gives the same
files, so every job is safe to repeat after a failure.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from pubshare.functions import days

REPORTS_CONF = "pubshare.reports.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts, from the session.

    ``spark.checkpoint.dir`` names a folder every executor can reach; a run
    that did not set it falls back to the SparkContext's checkpoint folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    ctx = spark.sparkContext.getCheckpointDir()
    if ctx:
        return ctx
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` writes to the shared folder."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = shared_dir(spark)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def interim_folder(spark: SparkSession) -> str:
    """A new folder below ``spark.checkpoint.dir``; it may be deleted when the job that made it has ended."""
    ensure_checkpoint_dir(spark)
    return os.path.join(shared_dir(spark), "pubshare-interim", uuid.uuid4().hex)


def written(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in an interim folder and read back.

    Cuts the lineage like ``checkpoint()`` but computes the last stage only
    once, which matters when that stage is dear.
    """
    spark, path = df.sparkSession, interim_folder(df.sparkSession)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def reports_dir(spark: SparkSession) -> str:
    """Root of the stored reports: ``pubshare.reports.dir`` or a folder under
    the shared checkpoint folder."""
    conf = spark.conf.get(REPORTS_CONF, None)
    return conf if conf else os.path.join(shared_dir(spark), "pubshare-reports")


def _ddl(schema: T.StructType) -> str:
    cols = []
    for f in schema.fields:
        comment = f.metadata.get("comment") if f.metadata else None
        text = f"`{f.name}` {f.dataType.simpleString().upper()}"
        if comment:
            text += " COMMENT '" + comment.replace("'", "\\'") + "'"
        cols.append(text)
    return ", ".join(cols)


def table_location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{name}`").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def _same_path(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        return p[len("file:"):] if p.startswith("file:") else p
    return os.path.normpath(norm(a)) == os.path.normpath(norm(b))


def declare_report_table(spark: SparkSession, name: str, schema: T.StructType,
                         location: str) -> str:
    """Declare a day-partitioned Parquet table at ``location``.

    Column comments come from the schema's field metadata.  Dropping the
    table later keeps its files.  Partitions already stored there are
    registered, so a new session sees earlier runs.
    """
    current = table_location(spark, name)
    if current is not None and not _same_path(current, location):
        spark.sql(f"DROP TABLE `{name}`")
        current = None
    if current is None:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{name}` ({_ddl(schema)}, `dt` STRING) "
            f"USING parquet PARTITIONED BY (dt) LOCATION '{location}'"
        )
        try:
            spark.sql(f"ALTER TABLE `{name}` RECOVER PARTITIONS")
        except Exception as exc:  # a new location has nothing to register yet
            if "FileNotFoundException" not in str(exc) and "PATH_NOT_FOUND" not in str(exc):
                raise
    return name


def overwrite_partition(spark: SparkSession, table: str, df: DataFrame,
                        schema: T.StructType, day: str) -> None:
    """Replace partition ``dt = day`` of ``table`` with the rows of ``df``.

    Columns are inserted by position, so they are selected in the stored
    order and cast to the stored types first.
    """
    days.validate_day(day)
    view = f"_pubshare_insert_{uuid.uuid4().hex}"
    df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]) \
        .createOrReplaceTempView(view)
    cols = ", ".join(f"`{f.name}`" for f in schema.fields)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE `{table}` PARTITION (dt = :d) SELECT {cols} FROM `{view}`",
            args={"d": day},
        )
    finally:
        spark.catalog.dropTempView(view)


def register_days(spark: SparkSession, table: str, day_keys: list[str]) -> None:
    """Add the partitions of ``day_keys`` to the catalog entry of ``table``.

    Only the named days are registered, so the cost follows the days written
    rather than the whole history stored under the table's location.
    """
    if not day_keys:
        return
    for day in day_keys:
        days.validate_day(day)
    specs = " ".join(f"PARTITION (dt = '{day}')" for day in day_keys)
    spark.sql(f"ALTER TABLE `{table}` ADD IF NOT EXISTS {specs}")


def overwrite_days(spark: SparkSession, table: str, location: str, df: DataFrame,
                   schema: T.StructType, day_keys: list[str]) -> list[str]:
    """Replace the partitions of the days of ``day_keys`` that have rows in
    ``df`` (its ``dt`` column); return those days.

    Dynamic partition overwrite: partitions of other days are untouched and
    each written partition is replaced whole at job commit.  Rows are
    rebalanced by day first, so a day is written by few tasks (a hot day is
    split by adaptive execution) instead of every task writing every day.
    The rows are kept for the length of the call so that finding the days
    written does not build them twice.
    """
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    rows = df.where(days.in_days(day_keys)).select(*cols, F.col("dt")).persist()
    try:
        written = sorted(r["dt"] for r in rows.select("dt").distinct().collect())
        if written:
            (rows.hint("rebalance", "dt").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(location))
            register_days(spark, table, written)
        return written
    finally:
        rows.unpersist()


def replace_days(spark: SparkSession, table: str, location: str, df: DataFrame,
                 schema: T.StructType, day_keys: list[str]) -> None:
    """Replace the partitions of ``day_keys`` with the rows of ``df``.

    Days with rows are written in one dynamic overwrite; a stored day of the
    list without rows is cleared with a static overwrite of an empty result.
    """
    if not day_keys:
        return
    present = set(stored_days(spark, location, schema, day_keys))
    written = set(overwrite_days(spark, table, location, df, schema, day_keys))
    for day in sorted((set(day_keys) - written) & present):
        overwrite_partition(spark, table, df.limit(0), schema, day)


def read_report(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read a stored report by path, with ``dt`` as a string partition column."""
    full = T.StructType(list(schema.fields) + [T.StructField("dt", T.StringType(), True)])
    try:
        return spark.read.schema(full).option("basePath", location).parquet(location)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in (exc.getCondition() or ""):
            raise
        return spark.createDataFrame([], full)


def read_partition(spark: SparkSession, location: str, schema: T.StructType,
                   day: str) -> DataFrame:
    return read_report(spark, location, schema).where(days.on_day(day))


def stored_days(spark: SparkSession, location: str, schema: T.StructType,
                day_keys: list[str] | None = None) -> list[str]:
    """The days of ``day_keys`` (every day if None) that have a stored partition."""
    df = read_report(spark, location, schema)
    if day_keys is not None:
        df = df.where(days.in_days(day_keys))
    return sorted(r["dt"] for r in df.select("dt").distinct().collect())


BUILD_LOG = T.StructType([
    T.StructField("report", T.StringType()), T.StructField("dt", T.StringType()),
    T.StructField("feed", T.StringType()), T.StructField("read_to", T.TimestampNTZType()),
    T.StructField("rows", T.LongType()), T.StructField("built", T.TimestampNTZType()),
])


def record_builds(spark: SparkSession, log_path: str, report: str,
                  read: dict[str, dict[str, tuple[_dt.datetime | None, int]]]) -> None:
    """Append, for each stored day and input feed, the latest landing time and the
    number of rows that the build read (as many records as days built times feeds)."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = [(report, d, feed, *mark, now) for d, feeds in read.items() for feed, mark in feeds.items()]
    if rows:
        spark.createDataFrame(rows, BUILD_LOG).coalesce(1).write.mode("append").parquet(log_path)


def last_builds(spark: SparkSession, log_path: str,
                report: str) -> dict[str, dict[str, tuple[_dt.datetime | None, int | None]]]:
    """For each stored day of ``report`` and input feed, the latest landing time and the number
    of rows that its last build read (None for a record without a number)."""
    try:
        log = spark.read.schema(BUILD_LOG).parquet(log_path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in (exc.getCondition() or ""):
            raise
        return {}
    read: dict[str, dict[str, tuple[_dt.datetime | None, int | None]]] = {}
    last = F.max(F.struct("built", "read_to", "rows")).alias("last")
    for r in log.where(F.col("report") == report).groupBy("dt", "feed").agg(last).select("dt", "feed", "last.*").collect():
        read.setdefault(r["dt"], {})[r["feed"]] = r["read_to"], r["rows"]
    return read


MALFORMED = "_malformed"


def write_by_day(df: DataFrame, path: str, transform=None) -> None:
    """Write rows partitioned by ``dt``, replacing the folder.

    A malformed day key cannot name a partition (an empty key would come
    back as NULL), so those rows are kept whole in a ``_malformed`` folder,
    which partition discovery skips.  ``transform`` is applied to the valid
    and the malformed rows separately, which is exact for any per-row or
    per-day operation (such as dropping copies, which share their day key)
    and reads each row once.
    """
    transform = transform or (lambda x: x)
    valid = days.is_valid_day("dt")
    transform(df.where(valid)).hint("rebalance", "dt").write.mode("overwrite") \
        .partitionBy("dt").parquet(path)
    transform(df.where(~valid)).write.mode("overwrite").parquet(os.path.join(path, MALFORMED))


def read_by_day(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read what :func:`write_by_day` wrote, columns in ``schema`` order."""
    cols = [f.name for f in schema.fields]
    by_day = spark.read.schema(schema).option("basePath", path).parquet(path).select(*cols)
    malformed = spark.read.schema(schema).parquet(os.path.join(path, MALFORMED)).select(*cols)
    return by_day.unionByName(malformed)


# ---------------------------------------------------------------- export


#: One record: text outside quotes up to a line break, and quoted parts that may hold some.
TSV_RECORD = r'[^\n"]*+(?:"[^"]*+"[^\n"]*+)*+'
#: One field: quoted with inner quotes doubled, or plain.
TSV_FIELD = r'(?:^|\t)((?:"[^"]*+")++|[^\t"]++)'


def tsv_field(field: T.StructField) -> Column:
    """A column as text: NULL plainly, strings exactly and quoted only where needed."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        text = F.when(c.isin("", "NULL") | c.rlike('[\t\r\n"]'), quoted).otherwise(c)
    else:
        text = F.when(c.isNotNull(), F.to_csv(F.struct(c)))
    return F.coalesce(text, F.lit("NULL"))


def tsv_lines(df: DataFrame) -> DataFrame:
    """Each row as one headerless tab-separated record (column ``line``).

    NULL is written as ``NULL``.  Strings are written exactly, without
    trimming; they are quoted if they are empty, read ``NULL`` or hold a tab,
    line break, carriage return or quote, so every row reads back as it was.
    Decimals keep their scale; doubles use Java's shortest form.
    """
    return df.select(F.concat_ws("\t", *map(tsv_field, df.schema.fields)).alias("line"))


def export_tsv(df: DataFrame, path: str) -> int:
    """Write a report as headerless tab-separated text files, replacing the folder; gives the number of records."""
    seen = Observation()
    write_lines(tsv_lines(df).observe(seen, F.count(F.lit(1)).alias("n")), path)
    return seen.get.get("n", 0)


def write_lines(lines: DataFrame, path: str) -> None:
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def export_lines(spark: SparkSession, path: str) -> DataFrame:
    """The records of an export as written, one per row (quoted line breaks kept)."""
    files = spark.read.text(path, wholetext=True)
    return files.select(F.explode(F.regexp_extract_all("value", F.lit(TSV_RECORD), F.lit(0))).alias("line")) \
        .where("line <> ''")


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read exported text back with the report's types."""
    fields = export_lines(spark, path).select(F.regexp_extract_all("line", F.lit(TSV_FIELD), F.lit(1)).alias("f"))

    def value(k: int, field: T.StructField) -> Column:
        text = F.col("f")[k]
        inner = F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
        return F.when(text == "NULL", None).when(text.startswith('"'), inner).otherwise(text) \
            .cast(field.dataType).alias(field.name)

    return fields.select(*(value(k, field) for k, field in enumerate(schema.fields)))


# ---------------------------------------------------------------- ad hoc SQL


def register_tables(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames as temporary views under their table names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def register_day_functions(spark: SparkSession, calendar: DataFrame | None = None) -> None:
    """SQL helpers for ad hoc text: ``date_opts(key, n)`` shifts a day key by
    calendar days; ``work_day(key)`` is 1 on workdays, 0 on rest days and NULL
    for a malformed key.  Days that ``calendar`` doesn't list are workdays from
    Monday to Friday.

    Both are SQL-bodied functions, so they are inlined and a shifted bound
    still folds to a constant that prunes partitions.  Only the calendar's
    exceptions to the weekday rule go into the text, a few days a year.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION date_opts(k STRING, n INT) RETURNS STRING "
        "RETURN date_format(date_add(to_date(k, 'yyyyMMdd'), n), 'yyyyMMdd')"
    )
    weekday = "dayofweek(try_to_date(k, 'yyyyMMdd')) BETWEEN 2 AND 6"
    cases = ""
    if calendar is not None:
        listed = calendar.where(days.is_valid_day("dt") & F.col("is_workday").isNotNull()).select(F.col("dt").alias("k"), "is_workday")
        for workday, value in ((True, 1), (False, 0)):
            odd = listed.where(F.col("is_workday") == workday).where(F.expr(weekday) != workday).distinct().collect()
            if odd:
                keys = ", ".join(f"'{r['k']}'" for r in odd)
                cases += f"WHEN k IN ({keys}) THEN {value} "
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION work_day(k STRING) RETURNS INT RETURN CASE "
        "WHEN NOT coalesce(k RLIKE '^[0-9]{8}$' AND date_format(try_to_date(k, 'yyyyMMdd'), 'yyyyMMdd') = k, false) THEN NULL "
        f"{cases}WHEN {weekday} THEN 1 ELSE 0 END"
    )


def run_sql(spark: SparkSession, text: str, run_day: str,
            tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run caller-supplied SQL with the run day bound to ``:dt``.

    The text refers to the day as ``:dt``; it is bound as a literal, never
    pasted into the text.
    """
    days.validate_day(run_day)
    if tables:
        register_tables(tables)
    register_day_functions(spark, (tables or {}).get("workday_calendar"))
    return spark.sql(text, args={"dt": run_day})
